"""First-generation phasing: the simpler, older way of splitting a plan year.

A phase starts where an assignment version opens a new work state (unit,
FTE, department, status) or where a management tier takes effect. Phases are
then stitched end to end per person, clamped to the plan window, and two
transfer rules stretch them to the calendar year:

* a person without a tier whose first phase is a transfer in (``MIG``)
  during the first quarter is credited from the year start;
* a person without a tier whose last phase is a transfer out (``MOG``) that
  ends on or after the end of the third quarter is credited to the year end.

Quarter ends count from 1 January of the plan start's year. Presence is in
whole calendar days, both ends counted.

Every window is per person, so the whole job is one hash partitioning by
``person_id`` after the enrichment joins.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from phasekit.functions.dates import presence_days, valid_on
from phasekit.operators.partitions import spread
from phasekit.operators.temporal import latest_per_key
from phasekit.plans import profiles, workforce
from phasekit.plans.context import Plan, only_if_found
from phasekit.sources.tables import Tables

TRANSFER_IN = "MIG"
TRANSFER_OUT = "MOG"


def calendar_bounds(plan: Plan) -> dict[str, dt.date]:
    """Year start and the ends of the first quarter, third quarter and year of
    the calendar year holding the plan start."""
    y = plan.start.year
    return {
        "year_start": dt.date(y, 1, 1),
        "q1_end": dt.date(y, 3, 31),
        "q3_end": dt.date(y, 9, 30),
        "year_end": dt.date(y, 12, 31),
    }


def _order(tie_breakers: list[str], reverse: bool = False) -> list[Column]:
    """Start, end (NULL last), then the tie-breakers (NULL last); or the exact
    reverse of that order."""
    names = ["effective_start_date", "effective_end_date", *tie_breakers]
    if reverse:
        return [F.col(n).desc_nulls_first() for n in names]
    return [F.col(n).asc_nulls_last() for n in names]


def stitch(df: DataFrame, plan: Plan, tie_breakers: list[str]) -> DataFrame:
    """Clamps each phase start to the plan and ends each phase before the next
    one of the person.

    Adds ``next_start``, ``start_c`` and ``end_c``. End rules, first match
    wins (a NULL comparison never matches): the plan end when neither an end
    nor a next phase exists; the day before the next phase when the end is
    missing or does not abut it; the plan end when the end lies past it; else
    the end as stored.
    """
    ps, pe = F.lit(plan.start), F.lit(plan.end)
    start, end = F.col("effective_start_date"), F.col("effective_end_date")
    w = Window.partitionBy("person_id").orderBy(*_order(tie_breakers))
    nxt = F.col("next_start")
    out = df.withColumn("next_start", F.lead("effective_start_date").over(w))
    return out.withColumns({
        "start_c": F.when(start < ps, ps).otherwise(start),
        "end_c": (
            F.when(end.isNull() & nxt.isNull(), pe)
            .when(end.isNull() | (end != F.date_add(nxt, 1)), F.date_sub(nxt, 1))
            .when(end > pe, pe)
            .otherwise(end)
        ),
    })


def in_window(df: DataFrame, plan: Plan) -> DataFrame:
    """Phases that start by the plan end and end on or after its start; a
    NULL end is still open."""
    end = F.col("effective_end_date")
    return df.filter(
        (F.col("effective_start_date") <= F.lit(plan.end)) & (end.isNull() | (end >= F.lit(plan.start)))
    )


def stitch_intervals(tables: Tables, plan: Plan) -> DataFrame:
    """Stitched first-generation phases of every person: detected phase
    starts inside the plan window, clamped and closed before the next."""
    starts = in_window(workforce.phase_starts(tables), plan)
    stitched = stitch(starts, plan, ["assignment_id"])
    return only_if_found(stitched.select(
        "person_id", "assignment_id", "effective_start_date", "start_c", "end_c",
        presence_days("start_c", "end_c").alias("days"),
    ), plan)


def apply_quarter_grace(df: DataFrame, plan: Plan, tie_breakers: list[str]) -> DataFrame:
    """Stretches transfers to the calendar year on stitched phases.

    ``df`` carries ``effective_start_date``, ``start_c``, ``end_c``,
    ``reason_code`` and ``has_tier``. A transfer in counts by the phase's own
    start, not the clamped one: a transfer of an earlier year stays as it is.
    The person's first and last phase are taken in the stitching order.
    Adds ``start_adjusted`` and ``end_adjusted``.
    """
    b = calendar_bounds(plan)
    by_person = Window.partitionBy("person_id")
    first = F.row_number().over(by_person.orderBy(*_order(tie_breakers))) == 1
    last = F.row_number().over(by_person.orderBy(*_order(tie_breakers, reverse=True))) == 1
    no_tier = ~F.col("has_tier")
    reason = F.col("reason_code")
    out = df.withColumns({"_first": first, "_last": last})
    return out.withColumns({
        "start_adjusted": F.when(
            no_tier & F.col("_first") & (reason == TRANSFER_IN)
            & F.col("effective_start_date").between(F.lit(b["year_start"]), F.lit(b["q1_end"])),
            F.lit(b["year_start"]),
        ).otherwise(F.col("start_c")),
        "end_adjusted": F.when(
            no_tier & F.col("_last") & (reason == TRANSFER_OUT) & (F.col("end_c") >= F.lit(b["q3_end"])),
            F.lit(b["year_end"]),
        ).otherwise(F.col("end_c")),
    }).drop("_first", "_last")


def people_with_tier(tables: Tables, plan: Plan) -> DataFrame:
    """Persons with at least one tier picked by the freeze date."""
    return (
        profiles.situation_pick(tables, plan)
        .filter(F.col("situation").isNotNull())
        .select("person_id")
        .distinct()
        .withColumn("has_tier", F.lit(True))
    )


def quarter_grace(tables: Tables, plan: Plan) -> DataFrame:
    """Stitched first-generation phases after the two transfer rules."""
    starts = in_window(workforce.phase_starts(tables), plan)
    # Every other column breaks ties, so which phase is first or last never
    # depends on partitioning.
    ties = ["assignment_id", "reason_code", "business_unit_id", "fte", "organization_id",
            "assignment_status_type"]
    stitched = stitch(starts, plan, ties)
    tiered = stitched.join(people_with_tier(tables, plan), "person_id", "left").withColumn(
        "has_tier", F.coalesce(F.col("has_tier"), F.lit(False))
    )
    graced = apply_quarter_grace(tiered, plan, ties)
    return only_if_found(graced.select(
        "person_id", "assignment_id", "reason_code", "effective_start_date", "effective_end_date",
        "start_c", "end_c", "has_tier", "start_adjusted", "end_adjusted",
        presence_days("start_adjusted", "end_adjusted").alias("days"),
    ), plan)


BASIC_STATE = ("person_id", "bu_name", "fte", "department_name", "assignment_status_type")
BASIC_COLUMNS = (
    "person_number", "person_id", "last_name", "first_name", "effective_start_date",
    "effective_end_date", "presence_days", "bu_name", "fte", "department_name",
    "salary_amount", "situation", "current_situation",
)


def _names_and_orgs_at_freeze(tables: Tables, plan: Plan):
    fz = F.lit(plan.freeze)
    names = (
        workforce.global_names(tables)
        .filter(valid_on(fz, "effective_start_date", "effective_end_date"))
        .select(F.col("person_id").alias("n_person_id"), "person_number", "first_name", "last_name")
    )
    depts = (
        workforce.departments(tables)
        .filter(valid_on(fz, "dept_start", "dept_end"))
        .select("dept_id", "department_name")
    )
    units = (
        workforce.business_units(tables)
        .filter(valid_on(fz, "bu_start", "bu_end"))
        .select("bu_org_id", "bu_name")
    )
    return names, depts, units


def report_phases_basic(tables: Tables, plan: Plan, business_unit: str | None = None) -> DataFrame:
    """First-generation phasing report, 13 columns.

    Timeline rows are assignment versions that open a new work state (ties
    kept) and tier picks, each with the salary in force and the latest tier
    dated on or before its start. Names, departments and unit names are read
    at the freeze date; a row needs a name and a department valid then. The
    rows are stitched per person over their whole history; the phases that
    touch the plan window then get the transfer rules, and the result is
    restricted to one business unit (by name) when one is given.
    """
    names, depts, units = _names_and_orgs_at_freeze(tables, plan)
    employee = tables.get("assignment_versions", F.col("assignment_type") == workforce.EMPLOYEE)
    salaries = tables.get("salary_history").select(
        F.col("assignment_id").alias("s_assignment_id"), F.col("date_from").alias("s_from"),
        F.col("date_to").alias("s_to"), "salary_amount",
    )
    picks = profiles.situation_pick(tables, plan).filter(F.col("situation_date").isNotNull())
    tiers = picks.select(
        F.col("person_id").alias("t_person_id"), F.col("situation").alias("t_situation"),
        F.col("situation_date").alias("t_date"),
    ).distinct()

    # Assignment versions and tier picks as one set of rows, so that names, units
    # and salaries are joined once.
    shared = ["person_id", "assignment_id", "business_unit_id", "organization_id", "fte", "reason_code"]
    versions = employee.select(
        *shared, "effective_start_date", "effective_end_date", "assignment_status_type",
        F.lit(False).alias("is_tier"), F.lit(None).cast("string").alias("own_situation"),
    )
    picked = tiers.join(employee.select(
        *shared, F.col("effective_start_date").alias("v_start"), F.col("effective_end_date").alias("v_end"),
    ), (F.col("t_person_id") == F.col("person_id")) & valid_on(F.col("t_date"), "v_start", "v_end")).select(
        *shared, F.col("t_date").alias("effective_start_date"), F.lit(None).cast("date").alias("effective_end_date"),
        F.lit(None).cast("string").alias("assignment_status_type"), F.lit(True).alias("is_tier"),
        F.col("t_situation").alias("own_situation"),
    )
    t = F.col("effective_start_date")
    rows = (
        versions.unionByName(picked)
        .join(names, F.col("person_id") == F.col("n_person_id"))
        .join(depts, F.col("organization_id") == F.col("dept_id"))
        .join(units, F.col("business_unit_id") == F.col("bu_org_id"), "left")
        .join(salaries, (F.col("assignment_id") == F.col("s_assignment_id")) & valid_on(t, "s_from", "s_to"), "left")
        .select(
            "person_number", "person_id", "last_name", "first_name", "effective_start_date",
            "effective_end_date", "bu_name", "fte", "department_name", "salary_amount",
            "assignment_status_type", "reason_code", "is_tier", "own_situation",
        )
    )
    # All that follows is joined and sorted by person, in one stage.
    rows = spread(rows, "person_id", tables.count_rows("assignment_versions", "profile_items"))
    # A version takes the latest tier dated on or before its start (ties kept).
    latest = F.max("t_date").over(Window.partitionBy(*rows.columns))
    first_of_state = F.min("effective_start_date").over(Window.partitionBy(*BASIC_STATE, "is_tier"))
    timeline = (
        rows.join(tiers, (F.col("person_id") == F.col("t_person_id")) & (F.col("t_date") <= t) & ~F.col("is_tier"),
                  "left")
        .withColumn("_latest", latest)
        .filter(F.col("t_date").isNull() | (F.col("t_date") == F.col("_latest")))
        .withColumn("_first", first_of_state)
        .filter(F.col("is_tier") | (t == F.col("_first")))
        .withColumn("situation", F.coalesce("own_situation", "t_situation"))
        .drop("t_person_id", "t_situation", "t_date", "_latest", "_first", "assignment_status_type", "is_tier",
              "own_situation")
        .distinct()
    )
    ties = ["bu_name", "fte", "department_name", "salary_amount", "situation", "reason_code",
            "person_number", "last_name", "first_name"]
    # Stitch over the whole history, so each phase ends before the true next
    # change, then keep the phases that touch the plan window.
    stitched = stitch(timeline, plan, ties).filter(
        (F.col("effective_start_date") <= F.lit(plan.end)) & (F.col("end_c") >= F.lit(plan.start))
    )
    current = (
        latest_per_key(picks, ["person_id"], "situation_date")
        .select(F.col("person_id").alias("c_person_id"), F.col("situation").alias("current_situation"))
        .distinct()
    )
    with_current = stitched.join(current, F.col("person_id") == F.col("c_person_id"), "left").withColumn(
        "has_tier", F.col("current_situation").isNotNull()
    )
    # A person with several current tiers has one row per tier: the tier
    # breaks the tie between them, so which one is first or last is fixed.
    graced = apply_quarter_grace(with_current, plan, ties + ["current_situation"])
    if business_unit is not None:
        graced = graced.filter(F.col("bu_name") == business_unit)
    report = graced.withColumns({
        "effective_start_date": F.col("start_adjusted"),
        "effective_end_date": F.col("end_adjusted"),
        "presence_days": presence_days("start_adjusted", "end_adjusted"),
    })
    return only_if_found(report.select(*BASIC_COLUMNS), plan)
