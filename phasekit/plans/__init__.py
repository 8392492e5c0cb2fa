"""Report builders: plan context, tiers, cohort, pay, phasing and catalogues."""
