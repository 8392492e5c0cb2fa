"""Checks around a phasing run: what is wrong with its input, whom it leaves out,
and what has changed since."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from phasekit.functions.dates import end_or_open, overlaps, valid_on
from phasekit.functions.text import blank_to_null
from phasekit.operators.intervals import count_changes, days_where, stretches
from phasekit.operators.temporal import lead_global
from phasekit.plans import pay, profiles, workforce
from phasekit.plans.context import Plan, only_if_found
from phasekit.sources.loads import new_folder, write_new
from phasekit.sources.tables import Tables

ASSIGNMENT_KEY = ["person_id", "assignment_id"]


def plan_coverage_audit(tables: Tables, plan: Plan) -> DataFrame:
    """Days of the plan on which each assignment is employed, has several versions
    in force at once, or has no salary. The last two lead to wrong phase lengths."""
    window = plan.start, plan.end
    versions = count_changes(workforce.plan_versions(tables, plan), ASSIGNMENT_KEY, "effective_start_date",
                             "effective_end_date", *window, "versions").withColumn("known", F.lit(1))
    # Copies do not matter here: a day is paid whether one salary covers it or two.
    salaries = tables.raw("salary_history").filter(overlaps("date_from", "date_to", *window) & pay.counts_as_pay())
    paid = count_changes(salaries, ASSIGNMENT_KEY, "date_from", "date_to", *window, "salaries")
    days = stretches(versions.unionByName(paid, allowMissingColumns=True), ASSIGNMENT_KEY,
                     ["versions", "salaries", "known"], plan.end)
    employed = F.col("versions") > 0
    return only_if_found(days.groupBy(*ASSIGNMENT_KEY).agg(
        F.max("known").alias("known"), days_where(employed).alias("employed_days"),
        days_where(F.col("versions") > 1).alias("conflict_days"),
        days_where(employed & (F.col("salaries") == 0)).alias("unpaid_days"),
    ).filter("known > 0").drop("known"), plan)


def changes_after_freeze(tables: Tables, plan: Plan) -> DataFrame:
    """Assignment and salary versions that touch the plan but were recorded after its
    freeze date: whoever they concern must be phased again."""

    def late(name: str, change: str, kind: Column, start: str, end: str, reason: str) -> DataFrame:
        recorded = F.col("last_update_date").cast("date")
        rows = tables.get(name, kind & overlaps(start, end, plan.start, plan.end) & (recorded > F.lit(plan.freeze)))
        return rows.select(
            F.lit(change).alias("change"), *ASSIGNMENT_KEY, blank_to_null(reason).alias("reason_code"),
            F.col(start).alias("start_date"), end_or_open(end).alias("end_date"), recorded.alias("recorded_on"),
            F.when(F.col(start) <= F.lit(plan.freeze), "Y").otherwise("N").alias("is_backdated"))

    employee = F.col("assignment_type") == workforce.EMPLOYEE
    return only_if_found(
        late("assignment_versions", "ASSIGNMENT", employee, "effective_start_date", "effective_end_date", "reason_code")
        .unionByName(late("salary_history", "SALARY", pay.counts_as_pay(), "date_from", "date_to", "salary_reason_code")),
        plan)


def phasing_exclusions(tables: Tables, plan: Plan) -> DataFrame:
    """Assignments of the plan year that the phasing report leaves out, each with the
    first cause that holds: no person record on the freeze date, no such unit, or no
    current assignment in the unit."""
    keys = ["person_id", "assignment_id", "business_unit_id"]
    where = workforce.active_employee() & overlaps("effective_start_date", "effective_end_date", plan.start, plan.end)
    wanted = tables.narrow("assignment_versions", keys, where)
    people = tables.narrow("persons", ["person_id"], valid_on(F.lit(plan.freeze), "effective_start_date", "effective_end_date"))
    units = tables.get("organizations", F.col("org_type") == "BU").select(F.col("org_id").alias("business_unit_id")).distinct()
    current = workforce.current_assignment(tables, plan).select("person_id", "business_unit_id").distinct()
    found = (
        wanted.join(people.withColumn("has_person", F.lit(True)), "person_id", "left")
        .join(units.withColumn("has_unit", F.lit(True)), "business_unit_id", "left")
        .join(current.withColumn("has_current", F.lit(True)), ["person_id", "business_unit_id"], "left")
    )
    cause = (F.when(F.col("has_person").isNull(), "NO_PERSON").when(F.col("has_unit").isNull(), "NO_UNIT")
             .when(F.col("has_current").isNull(), "NO_CURRENT_ASSIGNMENT"))
    return only_if_found(found.select(*keys, cause.alias("cause")).filter("cause IS NOT NULL"), plan)


def change_journal(tables: Tables, out_dir: str | None = None) -> DataFrame:
    """All assignment and salary changes, numbered in the order in which they were
    recorded. Writes the journal to a new folder under ``out_dir`` (default: the shared
    working folder) and returns it.

    Rows are sorted by range and written once. Their numbers follow from how many rows
    each part holds, so no task sees more than its part.
    """
    keep = [*ASSIGNMENT_KEY, "start_date", "end_date", "recorded_at"]
    versions = tables.get("assignment_versions").withColumnsRenamed(
        {"effective_start_date": "start_date", "effective_end_date": "end_date", "last_update_date": "recorded_at"})
    salaries = tables.get("salary_history").withColumnsRenamed(
        {"date_from": "start_date", "date_to": "end_date", "last_update_date": "recorded_at"})
    entries = versions.select(F.lit("ASSIGNMENT").alias("change"), *keep).unionByName(
        salaries.select(F.lit("SALARY").alias("change"), *keep))
    order = [F.col(c).asc_nulls_last() for c in ("recorded_at", "change", *ASSIGNMENT_KEY, "start_date", "end_date")]
    # The position counts rows within each part, whose number is in its upper bits.
    entries = write_new(entries.repartitionByRange(*order).sortWithinPartitions(*order).withColumn(
        "position", F.monotonically_increasing_id()), "journal-order", out_dir)
    part = F.shiftright("position", 33)
    parts = entries.groupBy(part.alias("part")).agg(F.count(F.lit(1)).alias("rows"))
    before = F.sum("rows").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    parts = parts.select("part", F.coalesce(before, F.lit(0)).alias("before"))
    numbered = lead_global(entries, "next_recorded_at", "recorded_at", ["position"], part).withColumn("part", part).join(
        parts, "part").withColumn("seq", F.col("before") + F.col("position").bitwiseAND((1 << 33) - 1) + 1)
    previous = F.lag("seq").over(Window.partitionBy("person_id").orderBy("seq"))
    return write_new(numbered.withColumn("previous_seq", previous).select(
        "seq", "change", *ASSIGNMENT_KEY, "start_date", "end_date", "recorded_at", "previous_seq", "next_recorded_at",
    ), "journal", out_dir)


def _unknown(df: DataFrame, keys: list[str], known: DataFrame, name: str) -> DataFrame:
    """Adds ``name``, true where no row of ``known`` has the row's keys; a NULL key is no fault."""
    known = known.select(*keys).distinct().withColumn("_known", F.lit(True))
    missing = F.col("_known").isNull()
    for key in keys:
        missing = missing & F.col(key).isNotNull()
    return df.join(known, keys, "left").withColumn(name, missing).drop("_known")


def _checked_assignments(tables: Tables) -> DataFrame:
    rows = _unknown(tables.raw("assignment_versions"), ["person_id"], tables.raw("persons"), "PERSON")
    units = tables.raw("organizations").filter("org_type = 'BU'").select(F.col("org_id").alias("business_unit_id"))
    rows = _unknown(rows, ["business_unit_id"], units, "UNIT")
    return rows.withColumn("UNIT", F.col("UNIT") | F.col("business_unit_id").isNull()).withColumn(
        "INTERVAL", F.col("effective_end_date") < F.col("effective_start_date"))


def _checked_salaries(tables: Tables) -> DataFrame:
    rows = _unknown(tables.raw("salary_history"), ASSIGNMENT_KEY, tables.raw("assignment_versions"), "ASSIGNMENT")
    currencies = tables.raw("currency_rates").select(F.col("from_currency").alias("currency_code"))
    return _unknown(rows, ["currency_code"], currencies, "CURRENCY").withColumn(
        "CURRENCY", F.col("CURRENCY") & (F.col("currency_code") != "")).withColumn(
        "INTERVAL", F.col("date_to") < F.col("date_from"))


def _checked_entries(tables: Tables) -> DataFrame:
    rows = _unknown(tables.raw("element_entries"), ASSIGNMENT_KEY, tables.raw("assignment_versions"), "ASSIGNMENT")
    value = F.col("screen_entry_value")
    target = (F.col("element_name") == pay.TARGET_ELEMENT) & (F.col("input_name") == pay.TARGET_INPUT)
    return rows.withColumn("RATE", target & (value != "") & ~pay.is_rate(value))


def _checked_items(tables: Tables) -> DataFrame:
    rows = _unknown(tables.raw("profile_items"), ["profile_id"], tables.raw("talent_profiles"), "PROFILE")
    sections = profiles.tier_sections(tables).withColumn("_tiers", F.lit(True)).distinct()
    rows = rows.join(sections, F.col("section_id").cast("string") == F.col("section_code"), "left").drop("section_code")
    codes = tables.raw("code_labels").filter("lookup_type = 'TIER'")
    fault = F.lit(False)
    for slot in ("attribute1", "attribute2"):
        rows = _unknown(rows, [slot], codes.select(F.col("lookup_code").alias(slot)), f"_{slot}")
        fault = fault | (F.col(f"_{slot}") & (F.col(slot) != ""))
    return rows.withColumn("TIER", F.col("_tiers").isNotNull() & fault).drop("_tiers", "_attribute1", "_attribute2")


#: The checked tables with their rules, which are columns of what each function returns.
CHECKS = {
    "assignment_versions": (_checked_assignments, ("PERSON", "UNIT", "INTERVAL")),
    "salary_history": (_checked_salaries, ("ASSIGNMENT", "CURRENCY", "INTERVAL")),
    "element_entries": (_checked_entries, ("ASSIGNMENT", "RATE")),
    "profile_items": (_checked_items, ("PROFILE", "TIER")),
}


def extract_quarantine(tables: Tables, out_dir: str | None = None) -> DataFrame:
    """Sets aside the rows of four extracts that break a rule, and counts them by rule."""
    return fault_counts(tables, set_aside(tables, out_dir))


def set_aside(tables: Tables, out_dir: str | None = None) -> str:
    """Writes the checked extracts to a new folder under ``out_dir`` (default: the
    shared working folder) and returns it. Each table has its sound rows in
    ``state=sound``, which ``Tables(..., sound=folder)`` reads, and the others, with the
    ``rules`` they break, in ``state=broken``."""
    folder = new_folder(tables.spark, "extracts", out_dir)
    for name, (check, rules) in CHECKS.items():
        broken = F.array_compact(F.array(*(F.when(F.col(rule), rule) for rule in rules)))
        rows = check(tables).withColumn("rules", broken).drop(*rules)
        state = F.when(F.size("rules") == 0, "sound").otherwise("broken")
        rows.withColumn("state", state).write.partitionBy("state").parquet(f"{folder}/{name}.parquet")
    return folder


def fault_counts(tables: Tables, folder: str) -> DataFrame:
    """One row per table and rule: ``checked_rows`` and ``failed_rows``."""
    found = None
    for name, (_, rules) in CHECKS.items():
        written = tables.spark.read.schema("rules array<string>, state string").parquet(f"{folder}/{name}.parquet")
        counts = written.agg(F.count(F.lit(1)).alias("checked_rows"), *(
            F.count_if(F.array_contains("rules", rule)).alias(rule) for rule in rules))
        one = counts.select(F.lit(name).alias("table_name"), "checked_rows", F.inline(F.array(*(
            F.struct(F.lit(rule).alias("rule"), F.col(rule).alias("failed_rows")) for rule in rules))))
        found = one if found is None else found.unionByName(one)
    return found.select("table_name", "rule", "checked_rows", "failed_rows")
