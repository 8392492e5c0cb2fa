"""Runnable jobs: one function per report, each taking a session and the folder
that holds the extracts, and returning the report as a lazy DataFrame.

By default a job uses the default plan cycle and covers the whole population.
``plan_name`` and ``period_name`` choose another cycle. Jobs that cover a cohort
also take ``business_units``, ``situation_groups`` and ``person_pattern``; the
phasing jobs take all fields of :class:`phasekit.plans.phasing.PhasingParams`.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from phasekit.operators.temporal import CAMPAIGN, DEBUG
from phasekit.plans import audits, basic, campaign, catalogues, context, pay, phasing, profiles, workforce
from phasekit.plans.context import Plan
from phasekit.sources import loads
from phasekit.sources.tables import Tables


def _tables(spark: SparkSession, root: str, cleaned: bool = False) -> Tables:
    return Tables(spark, root, cleaned=cleaned)


def _plan(tables: Tables, plan_name: str | None, period_name: str | None) -> Plan:
    return context.resolve_plan(tables, plan_name, period_name)


# First-generation phasing ---------------------------------------------------


def stitch_intervals(
    spark: SparkSession, root: str, plan_name: str | None = None, period_name: str | None = None
) -> DataFrame:
    tables = _tables(spark, root)
    return basic.stitch_intervals(tables, _plan(tables, plan_name, period_name))


def quarter_grace(
    spark: SparkSession, root: str, plan_name: str | None = None, period_name: str | None = None
) -> DataFrame:
    tables = _tables(spark, root)
    return basic.quarter_grace(tables, _plan(tables, plan_name, period_name))


def report_phases_basic(
    spark: SparkSession, root: str, business_unit: str | None = None, plan_name: str | None = None, period_name: str | None = None
) -> DataFrame:
    tables = _tables(spark, root, cleaned=True)
    return basic.report_phases_basic(tables, _plan(tables, plan_name, period_name), business_unit)


# Plan context -------------------------------------------------------------


def plan_window(spark: SparkSession, root: str, plan_name: str | None = None, period_name: str | None = None) -> DataFrame:
    tables = _tables(spark, root)
    _plan(tables, plan_name, period_name)  # fails when the plan is ambiguous
    return context.plan_window(tables, plan_name, period_name)


def period_bounds(spark: SparkSession, root: str) -> DataFrame:
    return context.period_bounds(_tables(spark, root))


# Loads ----------------------------------------------------------------------


def load_assignment_versions(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    return loads.load_table(spark, root, "assignment_versions", out_dir)


def load_salary_history(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    return loads.load_table(spark, root, "salary_history", out_dir)


def load_persons(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    return loads.load_table(spark, root, "persons", out_dir)


def load_profile_items(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    return loads.load_table(spark, root, "profile_items", out_dir)


def load_element_entries(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    return loads.load_table(spark, root, "element_entries", out_dir)


# Workforce ------------------------------------------------------------------


def assignment_snapshot(
    spark: SparkSession, root: str, at: dt.date | None = None, plan_name: str | None = None, period_name: str | None = None
) -> DataFrame:
    tables = _tables(spark, root)
    if at is None:
        plan = _plan(tables, plan_name, period_name)
        return context.only_if_found(workforce.assignment_snapshot(tables, plan.freeze), plan)
    return workforce.assignment_snapshot(tables, at)


def assignments_in_plan(
    spark: SparkSession, root: str, plan_name: str | None = None, period_name: str | None = None
) -> DataFrame:
    tables = _tables(spark, root)
    return workforce.assignments_in_plan(tables, _plan(tables, plan_name, period_name))


def leavers_in_plan(
    spark: SparkSession, root: str, plan_name: str | None = None, period_name: str | None = None
) -> DataFrame:
    tables = _tables(spark, root)
    return workforce.leavers_in_plan(tables, _plan(tables, plan_name, period_name))


def latest_assignment_version(spark: SparkSession, root: str) -> DataFrame:
    return workforce.latest_assignment_version(_tables(spark, root))


def current_assignment(
    spark: SparkSession, root: str, plan_name: str | None = None, period_name: str | None = None
) -> DataFrame:
    tables = _tables(spark, root)
    return workforce.current_assignment(tables, _plan(tables, plan_name, period_name))


def person_name_at_date(
    spark: SparkSession, root: str, at: dt.date | None = None, plan_name: str | None = None, period_name: str | None = None
) -> DataFrame:
    tables = _tables(spark, root)
    if at is None:
        plan = _plan(tables, plan_name, period_name)
        return context.only_if_found(workforce.person_name_at_date(tables, plan.freeze), plan)
    return workforce.person_name_at_date(tables, at)


def enrich_assignment_at_start(spark: SparkSession, root: str) -> DataFrame:
    return workforce.enrich_assignment_at_start(_tables(spark, root))


def presence_in_window(
    spark: SparkSession, root: str, plan_name: str | None = None, period_name: str | None = None
) -> DataFrame:
    tables = _tables(spark, root)
    return workforce.presence_in_window(tables, _plan(tables, plan_name, period_name))


def first_per_state(spark: SparkSession, root: str) -> DataFrame:
    return workforce.first_per_state(_tables(spark, root))


def phase_starts(spark: SparkSession, root: str) -> DataFrame:
    return workforce.phase_starts(_tables(spark, root))


def select_cohort(
    spark: SparkSession,
    root: str,
    business_units: Sequence[int] | None = None,
    situation_groups: Sequence[str] | None = None,
    person_pattern: str | None = "%",
    settings: DataFrame | None = None,
    plan_name: str | None = None,
    period_name: str | None = None,
) -> DataFrame:
    tables = _tables(spark, root)
    plan = _plan(tables, plan_name, period_name)
    freeze = profiles.freeze_situation(profiles.situation_history(tables, plan))
    return context.only_if_found(
        workforce.select_cohort(tables, freeze, business_units, situation_groups, person_pattern, settings), plan)


def cohort_assignment_versions(spark: SparkSession, root: str, **cohort) -> DataFrame:
    return workforce.cohort_assignment_versions(_tables(spark, root), select_cohort(spark, root, **cohort))


def cohort_current_assignment(
    spark: SparkSession, root: str, plan_name: str | None = None, period_name: str | None = None, **cohort
) -> DataFrame:
    tables = _tables(spark, root)
    chosen = select_cohort(spark, root, plan_name=plan_name, period_name=period_name, **cohort)
    return workforce.cohort_current_assignment(tables, _plan(tables, plan_name, period_name), chosen)


def reasons_so_far(spark: SparkSession, root: str) -> DataFrame:
    return workforce.reasons_so_far(_tables(spark, root))


def headcount_bridge(
    spark: SparkSession, root: str, plan_name: str | None = None, period_name: str | None = None
) -> DataFrame:
    tables = _tables(spark, root)
    return campaign.headcount_bridge(tables, _plan(tables, plan_name, period_name))


def tiers_up_to_start(
    spark: SparkSession, root: str, plan_name: str | None = None, period_name: str | None = None
) -> DataFrame:
    tables = _tables(spark, root)
    plan = _plan(tables, plan_name, period_name)
    return workforce.tiers_up_to_start(tables, plan, profiles.situation_history(tables, plan))


def workforce_at_freeze(
    spark: SparkSession, root: str, plan_name: str | None = None, period_name: str | None = None
) -> DataFrame:
    tables = _tables(spark, root)
    plan = _plan(tables, plan_name, period_name)
    freeze = profiles.freeze_situation(profiles.situation_history(tables, plan))
    return workforce.workforce_at_freeze(tables, plan, pay.salary_at_freeze(tables, plan), freeze)


# Profiles -------------------------------------------------------------------


def tier_slots_unpivot(spark: SparkSession, root: str) -> DataFrame:
    return profiles.tier_slots_unpivot(_tables(spark, root))


def situation_history(
    spark: SparkSession, root: str, plan_name: str | None = None, period_name: str | None = None
) -> DataFrame:
    tables = _tables(spark, root)
    return profiles.situation_history(tables, _plan(tables, plan_name, period_name))


def freeze_situation(
    spark: SparkSession, root: str, plan_name: str | None = None, period_name: str | None = None
) -> DataFrame:
    return profiles.freeze_situation(situation_history(spark, root, plan_name, period_name))


def situation_pick(
    spark: SparkSession, root: str, plan_name: str | None = None, period_name: str | None = None
) -> DataFrame:
    tables = _tables(spark, root)
    return profiles.situation_pick(tables, _plan(tables, plan_name, period_name))


def report_profile_items(
    spark: SparkSession, root: str, category: str | None = None, people: Sequence[int] | None = None
) -> DataFrame:
    return profiles.report_profile_items(_tables(spark, root), category, people)


def report_absence_items(spark: SparkSession, root: str) -> DataFrame:
    return profiles.report_absence_items(_tables(spark, root))


def report_circle_items(spark: SparkSession, root: str) -> DataFrame:
    return profiles.report_circle_items(_tables(spark, root))


# Pay ------------------------------------------------------------------------


def target_rate_history(spark: SparkSession, root: str) -> DataFrame:
    return pay.target_rate_history(_tables(spark, root))


def target_rate_at_start(
    spark: SparkSession, root: str, plan_name: str | None = None, period_name: str | None = None
) -> DataFrame:
    tables = _tables(spark, root)
    return pay.target_rate_at_start(tables, _plan(tables, plan_name, period_name), pay.target_rate_history(tables))


def salary_at_freeze(
    spark: SparkSession, root: str, plan_name: str | None = None, period_name: str | None = None
) -> DataFrame:
    tables = _tables(spark, root)
    return pay.salary_at_freeze(tables, _plan(tables, plan_name, period_name))


def salaries_overlapping_window(
    spark: SparkSession, root: str, plan_name: str | None = None, period_name: str | None = None
) -> DataFrame:
    tables = _tables(spark, root)
    return pay.salaries_overlapping_window(tables, _plan(tables, plan_name, period_name))


def salary_neighbours(spark: SparkSession, root: str) -> DataFrame:
    return pay.salary_neighbours(_tables(spark, root))


def flag_latest_salary(spark: SparkSession, root: str) -> DataFrame:
    return pay.flag_latest_salary(_tables(spark, root))


def past_salary_versions(spark: SparkSession, root: str, mode: str = CAMPAIGN) -> DataFrame:
    return pay.past_salary_versions(_tables(spark, root), mode)


def drop_sandwiched_salaries(spark: SparkSession, root: str) -> DataFrame:
    return pay.drop_sandwiched_salaries(_tables(spark, root))


def last_currency_for_assignment(spark: SparkSession, root: str) -> DataFrame:
    return pay.last_currency_for_assignment(_tables(spark, root))


def convert_salary_versions(
    spark: SparkSession, root: str, plan_name: str | None = None, period_name: str | None = None
) -> DataFrame:
    tables = _tables(spark, root)
    plan = _plan(tables, plan_name, period_name)
    return pay.convert_salary_versions(
        tables, plan, workforce.current_assignment(tables, plan), pay.last_currency_for_assignment(tables)
    )


def average_pay_in_plan(
    spark: SparkSession, root: str, plan_name: str | None = None, period_name: str | None = None
) -> DataFrame:
    tables = _tables(spark, root)
    return campaign.average_pay_in_plan(tables, _plan(tables, plan_name, period_name))


def bonus_target_in_plan(
    spark: SparkSession, root: str, plan_name: str | None = None, period_name: str | None = None
) -> DataFrame:
    tables = _tables(spark, root)
    return campaign.bonus_target_in_plan(tables, _plan(tables, plan_name, period_name))


def pay_against_peers(
    spark: SparkSession, root: str, plan_name: str | None = None, period_name: str | None = None
) -> DataFrame:
    tables = _tables(spark, root)
    return campaign.pay_against_peers(tables, _plan(tables, plan_name, period_name))


def review_outcome_by_cycle(spark: SparkSession, root: str) -> DataFrame:
    return campaign.review_outcome_by_cycle(_tables(spark, root))


def campaign_budget_base(
    spark: SparkSession,
    root: str,
    currency: str = campaign.BUDGET_CURRENCY,
    plan_name: str | None = None,
    period_name: str | None = None,
) -> DataFrame:
    tables = _tables(spark, root)
    plan = _plan(tables, plan_name, period_name)
    freeze = profiles.freeze_situation(profiles.situation_history(tables, plan))
    return campaign.campaign_budget_base(tables, plan, freeze, currency)


# Checks around a phasing run --------------------------------------------------


def plan_coverage_audit(
    spark: SparkSession, root: str, plan_name: str | None = None, period_name: str | None = None
) -> DataFrame:
    tables = _tables(spark, root)
    return audits.plan_coverage_audit(tables, _plan(tables, plan_name, period_name))


def phasing_exclusions(
    spark: SparkSession, root: str, plan_name: str | None = None, period_name: str | None = None
) -> DataFrame:
    tables = _tables(spark, root)
    return audits.phasing_exclusions(tables, _plan(tables, plan_name, period_name))


def changes_after_freeze(
    spark: SparkSession, root: str, plan_name: str | None = None, period_name: str | None = None
) -> DataFrame:
    tables = _tables(spark, root)
    return audits.changes_after_freeze(tables, _plan(tables, plan_name, period_name))


def change_journal(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    return audits.change_journal(_tables(spark, root), out_dir)


def extract_quarantine(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    return audits.extract_quarantine(_tables(spark, root), out_dir)


# Catalogues -----------------------------------------------------------------


def custom_fields_context_branch(spark: SparkSession, root: str) -> DataFrame:
    return catalogues.custom_fields_context_branch(_tables(spark, root))


def custom_fields_global_branch(spark: SparkSession, root: str) -> DataFrame:
    return catalogues.custom_fields_global_branch(_tables(spark, root))


def report_custom_fields(spark: SparkSession, root: str) -> DataFrame:
    return catalogues.report_custom_fields(_tables(spark, root))


def report_formulas(spark: SparkSession, root: str) -> DataFrame:
    return catalogues.report_formulas(_tables(spark, root))



# Phasing --------------------------------------------------------------------


def _phasing(spark: SparkSession, root: str, **params) -> dict[str, DataFrame]:
    tables = _tables(spark, root, cleaned=True)
    return phasing.build_phases(phasing.phasing_inputs(tables, phasing.PhasingParams(**params)))


def changes_assignment(spark: SparkSession, root: str, **params) -> DataFrame:
    return _source(spark, root, phasing.ASSIGNMENT, **params)


def changes_situation(spark: SparkSession, root: str, **params) -> DataFrame:
    return _source(spark, root, phasing.SITUATION, **params)


def changes_salary(spark: SparkSession, root: str, **params) -> DataFrame:
    return _source(spark, root, phasing.SALARY, **params)


def changes_target(spark: SparkSession, root: str, **params) -> DataFrame:
    return _source(spark, root, phasing.TARGET, **params)


def _source(spark: SparkSession, root: str, src: str, **params) -> DataFrame:
    tables = _tables(spark, root, cleaned=True)
    inputs = phasing.phasing_inputs(tables, phasing.PhasingParams(**params))
    changed = phasing.changes(inputs)
    return changed.filter(changed["src"] == src).drop("src").distinct()


def merge_timeline(spark: SparkSession, root: str, **params) -> DataFrame:
    tables = _tables(spark, root, cleaned=True)
    return phasing.merge_timeline(phasing.phasing_inputs(tables, phasing.PhasingParams(**params)))


def timeline_context(spark: SparkSession, root: str, **params) -> DataFrame:
    return _phasing(spark, root, **params)["timeline_context"]


def correct_dates(spark: SparkSession, root: str, **params) -> DataFrame:
    return _phasing(spark, root, **params)["correct_dates"]


def first_per_state_phases(spark: SparkSession, root: str, **params) -> DataFrame:
    return _phasing(spark, root, **params)["first_per_state_phases"]


def close_phases(spark: SparkSession, root: str, **params) -> DataFrame:
    return _phasing(spark, root, **params)["close_phases"]


def attach_current_assignment(spark: SparkSession, root: str, **params) -> DataFrame:
    return _phasing(spark, root, **params)["attach_current_assignment"]


def report_phases(spark: SparkSession, root: str, mode: str = DEBUG, **params) -> DataFrame:
    return _phasing(spark, root, mode=mode, **params)["report"]


def report_campaign(spark: SparkSession, root: str, **params) -> DataFrame:
    return _phasing(spark, root, mode=CAMPAIGN, **params)["report"]


def report_phases_v4_rules(spark: SparkSession, root: str, **params) -> DataFrame:
    return _phasing(spark, root, rules="v4", **params)["report"]


def report_phases_targets_at_start(spark: SparkSession, root: str, **params) -> DataFrame:
    """The phasing report with each row reading only the bonus targets in
    force on its start, as the older report definitions did."""
    return _phasing(spark, root, targets="at_start", **params)["report"]
