WITH plan AS (
  SELECT freeze_date AS fz FROM comp_plans
  WHERE language = 'US' AND plan_name = 'Annual Salary Review' AND period_name = 'ASR - 2023'
)
SELECT a.assignment_id, a.person_id, a.assignment_type, a.assignment_status_type,
       a.business_unit_id, a.organization_id, a.contract_type, a.fte,
       a.effective_start_date, a.effective_end_date
FROM (SELECT DISTINCT * FROM assignment_versions) a, plan
WHERE a.effective_start_date <= plan.fz AND plan.fz <= COALESCE(a.effective_end_date, DATE '4712-12-31')
