"""Assignment-side reports: who worked where, when, and in which state.

Reads ``assignment_versions`` (one row per assignment version) with the
person, organisation and label tables. Every large join is keyed by person or
assignment; organisation and label tables are fixed-size reference data that
Spark broadcasts when its size statistics allow and AQE confirms at runtime.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from phasekit.functions.dates import end_or_open, overlaps, presence_days, valid_on
from phasekit.functions.text import blank_to_null
from phasekit.operators.filters import gate, in_situation_groups, matches_pattern, optional_isin
from phasekit.operators.temporal import earliest_per_key, first_per_group, last_running, latest_per_key
from phasekit.plans.context import Plan, only_if_found
from phasekit.sources.tables import Tables

EMPLOYEE = "E"
ACTIVE = "ACTIVE"
NAME_TYPE = "GLOBAL"
CONTRACT_LABEL_LANGUAGE = "F"


def assignment_snapshot(tables: Tables, at: dt.date) -> DataFrame:
    """Assignment versions in force on ``at``: the workforce as it stood."""
    av = tables.get("assignment_versions")
    return av.filter(valid_on(F.lit(at), "effective_start_date", "effective_end_date")).select(
        "assignment_id", "person_id", "assignment_type", "assignment_status_type",
        "business_unit_id", "organization_id", "contract_type", "fte",
        "effective_start_date", "effective_end_date",
    )


def active_employee() -> Column:
    """True for versions of employee assignments with the exact status ACTIVE."""
    return (F.col("assignment_type") == EMPLOYEE) & (F.col("assignment_status_type") == ACTIVE)


def plan_versions(tables: Tables, plan: Plan, cohort: DataFrame | None = None) -> DataFrame:
    """Active employee versions that touch the plan window, all columns; with a
    ``cohort`` (person and assignment ids) only those of its assignments."""
    return only_if_found(tables.get(
        "assignment_versions",
        active_employee() & overlaps("effective_start_date", "effective_end_date", plan.start, plan.end), cohort), plan)


def assignments_in_plan(tables: Tables, plan: Plan) -> DataFrame:
    return plan_versions(tables, plan).select(
        "assignment_id", "person_id", "business_unit_id", "organization_id", "contract_type",
        "fte", "reason_code", "effective_start_date", "effective_end_date",
    )


def leavers_in_plan(tables: Tables, plan: Plan) -> DataFrame:
    """Employee assignments whose period of service ends inside the window."""
    av = tables.get("assignment_versions")
    return only_if_found(
        av.filter(
            (F.col("assignment_type") == EMPLOYEE)
            & F.col("actual_termination_date").between(F.lit(plan.start), F.lit(plan.end))
        ).select("person_id", "assignment_id", "period_of_service_id", "actual_termination_date").distinct(),
        plan,
    )


def latest_assignment_version(tables: Tables) -> DataFrame:
    """The newest version of every assignment by start date, ties kept."""
    return latest_per_key(tables.get("assignment_versions"), ["assignment_id"], "effective_start_date").select(
        "assignment_id", "person_id", "assignment_status_type", "business_unit_id",
        "organization_id", "reason_code", "actual_termination_date",
        "effective_start_date", "effective_end_date",
    )


CURRENT_COLUMNS = ["person_id", "business_unit_id", "assignment_id", "assignment_number", "effective_start_date"]


def eligible_versions(tables: Tables, plan: Plan, columns: list[str] | None = None) -> DataFrame:
    """Active employee versions in a unit that start by the freeze date: all their
    columns, or the distinct values of some."""
    where = (active_employee() & F.col("business_unit_id").isNotNull()
             & (F.col("effective_start_date") <= F.lit(plan.freeze)))
    versions = tables.narrow("assignment_versions", columns, where) if columns else tables.get("assignment_versions", where)
    return only_if_found(versions, plan)


def current_assignment(tables: Tables, plan: Plan) -> DataFrame:
    """Per person and business unit, the active employee version with the
    latest start on or before the freeze date; ties all kept."""
    return latest_per_key(eligible_versions(tables, plan, CURRENT_COLUMNS), ["person_id", "business_unit_id"],
                          "effective_start_date")


def cohort_current_assignment(tables: Tables, plan: Plan, cohort: DataFrame) -> DataFrame:
    """Current assignments of a chosen part of the workforce.

    The cohort's (person_id, assignment_id) pairs decide on which date a person's
    current assignment in a unit starts. Every assignment of that person and unit
    that starts on it is returned; ``in_cohort`` tells which belong to the cohort.
    """
    chosen = cohort.withColumn("in_cohort", F.lit("Y"))
    versions = eligible_versions(tables, plan, CURRENT_COLUMNS).join(chosen, ["person_id", "assignment_id"], "left")
    own_start = F.when(F.col("in_cohort") == "Y", F.col("effective_start_date"))
    latest = F.max(own_start).over(Window.partitionBy("person_id", "business_unit_id"))
    return versions.withColumn("latest", latest).filter(F.col("effective_start_date") == F.col("latest")).select(
        *CURRENT_COLUMNS, F.coalesce("in_cohort", F.lit("N")).alias("in_cohort"))


def global_names(tables: Tables) -> DataFrame:
    """GLOBAL name versions, empty names as NULL."""
    return tables.get("persons").filter(F.col("name_type") == NAME_TYPE).select(
        "person_id", "person_number",
        blank_to_null("first_name").alias("first_name"),
        blank_to_null("last_name").alias("last_name"),
        "effective_start_date", "effective_end_date",
    )


def person_name_at_date(tables: Tables, at: dt.date) -> DataFrame:
    """Each person's GLOBAL name and number valid on ``at``."""
    return (
        global_names(tables)
        .filter(valid_on(F.lit(at), "effective_start_date", "effective_end_date"))
        .select("person_id", "person_number", "first_name", "last_name")
        .distinct()
    )


def departments(tables: Tables) -> DataFrame:
    return tables.get("organizations").filter(F.col("org_type") == "DEPARTMENT").select(
        F.col("org_id").alias("dept_id"), F.col("name").alias("department_name"),
        F.col("effective_start_date").alias("dept_start"), F.col("effective_end_date").alias("dept_end"),
    )


def business_units(tables: Tables) -> DataFrame:
    return tables.get("organizations").filter(F.col("org_type") == "BU").select(
        F.col("org_id").alias("bu_org_id"), F.col("name").alias("bu_name"),
        F.col("effective_start_date").alias("bu_start"), F.col("effective_end_date").alias("bu_end"),
    )


def contract_labels(tables: Tables) -> DataFrame:
    return tables.get("code_labels").filter(
        (F.col("lookup_type") == "CONTRACT_TYPE") & (F.col("language") == CONTRACT_LABEL_LANGUAGE)
    ).select(F.col("lookup_code").alias("contract_code"), F.col("meaning").alias("contract_label"))


def add_org_labels(
    df: DataFrame, tables: Tables, at: Column,
    org: str = "organization_id", bu: str = "business_unit_id", contract: str | None = "contract_type",
) -> DataFrame:
    """Left-joins, as of ``at``, the department name, the business-unit name
    and (when ``contract`` is given) the French contract label.

    The three inputs are fixed-size reference tables. Spark broadcasts them
    when their size statistics fall under the broadcast threshold (and AQE
    re-checks the real size at runtime); above it the joins fall back to
    sort-merge on the id, with the date test as residual.
    """
    d = departments(tables)
    b = business_units(tables)
    out = df.join(
        d,
        (F.col(org) == F.col("dept_id")) & (F.col("dept_start") <= at) & (at <= end_or_open(F.col("dept_end"))),
        "left",
    ).join(
        b,
        (F.col(bu) == F.col("bu_org_id")) & (F.col("bu_start") <= at) & (at <= end_or_open(F.col("bu_end"))),
        "left",
    ).drop("dept_id", "dept_start", "dept_end", "bu_org_id", "bu_start", "bu_end")
    if contract is not None:
        out = out.join(contract_labels(tables), F.col(contract) == F.col("contract_code"), "left").drop(
            "contract_code"
        )
    return out


def enrich_assignment_at_start(tables: Tables) -> DataFrame:
    """Each version with the GLOBAL name, department, unit and contract label
    valid on its start; versions without a valid name are dropped."""
    av = tables.get("assignment_versions")
    names = global_names(tables).select(
        F.col("person_id").alias("n_person_id"), "person_number", "first_name", "last_name",
        F.col("effective_start_date").alias("n_start"), F.col("effective_end_date").alias("n_end"),
    )
    t = F.col("effective_start_date")
    named = av.join(
        names,
        (F.col("person_id") == F.col("n_person_id")) & (F.col("n_start") <= t) & (t <= end_or_open(F.col("n_end"))),
        "inner",
    )
    return add_org_labels(named, tables, t).select(
        "assignment_id", "person_id", "effective_start_date", "person_number", "first_name",
        "last_name", "department_name", "bu_name", "contract_label",
    )


def presence_in_window(tables: Tables, plan: Plan) -> DataFrame:
    """Days each plan-window version is in force inside the window."""
    start = F.greatest(F.col("effective_start_date"), F.lit(plan.start))
    end = F.least(end_or_open("effective_end_date"), F.lit(plan.end))
    return plan_versions(tables, plan).select(
        "assignment_id", "person_id", "effective_start_date",
        start.alias("clipped_start"), end.alias("clipped_end"),
        presence_days(start, end).alias("presence_days"),
    )


WORK_STATE = ("person_id", "business_unit_id", "fte", "contract_type", "organization_id")


def first_per_state(tables: Tables) -> DataFrame:
    """Earliest version of each distinct work state. A return to an earlier
    state does not start a new one."""
    av = tables.get("assignment_versions")
    rest = [c for c in av.columns if c not in WORK_STATE + ("effective_start_date", "effective_end_date", "assignment_id")]
    order = [F.col("effective_start_date").asc(), F.col("effective_end_date").asc_nulls_last(),
             F.col("assignment_id").asc()] + [F.col(c).asc_nulls_last() for c in rest]
    return first_per_group(av, list(WORK_STATE), order).select(
        *WORK_STATE, "assignment_id", "effective_start_date", "effective_end_date"
    )


def reasons_so_far(tables: Tables) -> DataFrame:
    """Each assignment version with the first and the latest change reason that the
    person has on its start date, over all their assignments. Of versions that start
    on one day the one of the highest assignment id counts as the latest."""
    versions = tables.narrow("assignment_versions", ["person_id", "assignment_id", "effective_start_date", "reason_code"])
    versions = versions.withColumn("reason_code", blank_to_null("reason_code")).distinct()
    known = last_running(versions, "latest_reason", "reason_code", ["person_id"], ["effective_start_date"], ["assignment_id"])
    order = Window.partitionBy("person_id").orderBy("effective_start_date", "assignment_id", F.asc_nulls_last("reason_code"))
    return known.withColumn("first_reason", F.first("reason_code").over(order)).select(
        "person_id", "assignment_id", "effective_start_date", "reason_code", "first_reason", "latest_reason")


PHASE_START_STATE = ("person_id", "business_unit_id", "fte", "organization_id", "assignment_status_type")


def phase_starts(tables: Tables) -> DataFrame:
    """Versions that start on the first date of their state, ties kept."""
    return earliest_per_key(tables.get("assignment_versions"), list(PHASE_START_STATE), "effective_start_date").select(
        "assignment_id", "person_id", "business_unit_id", "fte", "organization_id",
        "assignment_status_type", "reason_code", "effective_start_date", "effective_end_date",
    )


def select_cohort(
    tables: Tables,
    freeze: DataFrame,
    business_units_param: Sequence[int] | None = None,
    situation_groups: Sequence[str] | None = None,
    person_pattern: str | None = "%",
    settings: DataFrame | None = None,
) -> DataFrame:
    """The (person_id, assignment_id) pairs a run covers.

    A pair qualifies through any of its versions: its person's number matches
    the pattern, its unit is among the chosen ones, and the person's freeze
    tier (any of them) is in a chosen group. Unset parameters do not filter.

    ``settings`` holds the settings rows that allow the run, such as those of the
    environment it is meant for: the cohort is empty if there are none.
    """
    av = tables.narrow("assignment_versions", ["person_id", "assignment_id", "business_unit_id"])
    people = (
        tables.get("persons")
        .filter(matches_pattern("person_number", person_pattern))
        .select("person_id")
        .distinct()
    )
    pairs = av.join(people, "person_id", "left_semi").filter(
        optional_isin("business_unit_id", business_units_param)
    )
    if situation_groups is not None:
        tiers = freeze.select("person_id", "freeze_situation")
        pairs = pairs.join(tiers, "person_id", "left").filter(
            in_situation_groups("freeze_situation", situation_groups)
        )
    pairs = pairs.select("person_id", "assignment_id").distinct()
    return pairs if settings is None else gate(pairs, settings)


def cohort_assignment_versions(tables: Tables, cohort: DataFrame) -> DataFrame:
    """All versions of the cohort's assignments, whatever their unit or dates."""
    return tables.get("assignment_versions", among=cohort.select("person_id", "assignment_id")).select(
        "assignment_id", "person_id", "business_unit_id", "assignment_status_type",
        "effective_start_date", "effective_end_date",
    )


def tiers_up_to_start(tables: Tables, plan: Plan, history: DataFrame) -> DataFrame:
    """Each plan-window version with every tier of the person dated on or
    before its start (all of them, not only the latest)."""
    left = assignments_in_plan(tables, plan).select("assignment_id", "person_id", "effective_start_date")
    right = history.select(F.col("person_id").alias("h_person_id"), "situation", "situation_date")
    return left.join(
        right,
        (F.col("person_id") == F.col("h_person_id")) & (F.col("situation_date") <= F.col("effective_start_date")),
        "left",
    ).select("assignment_id", "person_id", "effective_start_date", "situation", "situation_date")


def workforce_at_freeze(tables: Tables, plan: Plan, salaries: DataFrame, freeze: DataFrame) -> DataFrame:
    """Each person's current assignment per unit at the freeze date, with
    name, department, unit, FTE, contract, salary and tier as of that date.

    ``salaries`` are the salary versions in force on the freeze date and
    ``freeze`` the freeze tiers. Every match multiplies rows.
    """
    fz = F.lit(plan.freeze)
    base = latest_per_key(eligible_versions(tables, plan), ["person_id", "business_unit_id"], "effective_start_date")
    names = person_name_at_date(tables, plan.freeze).select(
        F.col("person_id").alias("n_person_id"), "first_name", "last_name"
    )
    sal = salaries.select(
        F.col("person_id").alias("s_person_id"), F.col("assignment_id").alias("s_assignment_id"),
        "salary_amount", "currency_code",
    )
    tiers = freeze.select(F.col("person_id").alias("f_person_id"), "freeze_situation").distinct()
    out = (
        base.join(names, F.col("person_id") == F.col("n_person_id"), "left")
        .join(sal, (F.col("person_id") == F.col("s_person_id")) & (F.col("assignment_id") == F.col("s_assignment_id")), "left")
        .join(tiers, F.col("person_id") == F.col("f_person_id"), "left")
    )
    out = add_org_labels(out, tables, fz)
    return only_if_found(out.select(
        "person_id", "business_unit_id", "assignment_id", "first_name", "last_name",
        "department_name", "bu_name", "fte", "contract_label", "salary_amount", "currency_code",
        "freeze_situation",
    ), plan)
