"""Fixed cases for the audit, pay and headcount reports, on a few people made up here."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from phasekit import jobs
from phasekit.functions.dates import OPEN
from phasekit.operators.intervals import count_changes, running_counts, stretches
from phasekit.operators.temporal import last_running
from phasekit.plans import audits, context, workforce
from phasekit.plans.sql import check_sql
from phasekit.sources.schemas import SCHEMAS
from phasekit.sources.tables import Tables
from tests.compare import diff, duckdb_over, rows_of_duckdb, rows_of_spark
from tests.conftest import data_dir

D = dt.date
RECORDED = dt.datetime(2023, 1, 1)
PLAN = (1, "US", "Annual Salary Review", "ASR - 2023", D(2023, 1, 1), D(2023, 12, 31), D(2023, 11, 30))
UNITS = [(unit, "BU", f"Unit {unit}", D(2000, 1, 1), OPEN) for unit in (10, 20)]


def person(number: int, start=D(2000, 1, 1), end=OPEN) -> tuple:
    return (number, str(number), "GLOBAL", "First", "Last", start, end)


def version(person: int, assignment: int, unit: int | None, start: dt.date, end: dt.date | None = OPEN,
            number: str = "A", recorded: dt.datetime = RECORDED, kind: str = "E") -> tuple:
    return (assignment, person, number, kind, "ACTIVE", unit, 500, "CDI", Decimal(1), "HIRE", 1, None, start, end, recorded)


def salary(number: int, person: int, assignment: int, start: dt.date, amount: int, end: dt.date | None = OPEN,
           currency: str = "EUR", kind: str | None = "E") -> tuple:
    return (number, person, assignment, kind, start, end, Decimal(amount), currency, "", RECORDED)


@pytest.fixture
def extracts(spark):
    def write(**rows) -> str:
        root = tempfile.mkdtemp(prefix="extracts-")
        rows = {"comp_plans": [PLAN], "organizations": UNITS, **rows}
        for name, schema in SCHEMAS.items():
            spark.createDataFrame(rows.get(name, []), schema).coalesce(1).write.parquet(os.path.join(root, f"{name}.parquet"))
        return root

    return write


def values(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=repr)


def test_days_with_conflicts_and_without_salary(spark, extracts):
    copy = version(1, 101, 10, D(2023, 1, 1), D(2023, 1, 31))
    root = extracts(
        assignment_versions=[copy, copy, version(1, 101, 10, D(2023, 1, 22), D(2023, 2, 10)),
                             version(2, 201, 10, D(2022, 5, 1), None), version(3, 301, 10, D(2023, 5, 2), D(2023, 5, 1))],
        salary_history=[salary(1, 1, 101, D(2023, 1, 1), 5, D(2023, 2, 5)), salary(2, 1, 101, D(2023, 1, 1), 5, D(2023, 1, 3)),
                        salary(3, 2, 201, D(2023, 1, 1), 5, kind="O"), salary(4, 2, 201, D(2023, 12, 31), 0, None)])
    assert values(jobs.plan_coverage_audit(spark, root)) == [(1, 101, 41, 10, 5), (2, 201, 365, 0, 364), (3, 301, 0, 0, 0)]


def test_each_cause_of_exclusion(spark, extracts):
    root = extracts(
        persons=[person(1), person(2), person(3), person(4, end=D(2023, 6, 1))],
        assignment_versions=[version(1, 101, 10, D(2023, 1, 1)), version(2, 201, 99, D(2023, 1, 1)), version(2, 202, None, D(2023, 1, 1)),
                             version(3, 301, 20, D(2023, 12, 15)), version(4, 401, 99, D(2023, 1, 1))])
    assert values(jobs.phasing_exclusions(spark, root)) == [
        (2, 201, 99, "NO_UNIT"), (2, 202, None, "NO_UNIT"), (3, 301, 20, "NO_CURRENT_ASSIGNMENT"), (4, 401, 99, "NO_PERSON")]


def test_a_tie_outside_the_cohort_is_kept(spark, extracts):
    root = extracts(persons=[person(1)], assignment_versions=[
        version(1, 101, 10, D(2020, 1, 1)), version(1, 102, 10, D(2020, 1, 1)), version(1, 103, 10, D(2022, 1, 1)), version(1, 104, 20, D(2022, 1, 1))])
    tables = Tables(spark, root)
    cohort = spark.createDataFrame([(1, 101)], "person_id long, assignment_id long")
    found = workforce.cohort_current_assignment(tables, context.resolve_plan(tables), cohort)
    assert values(found.select("assignment_id", "in_cohort")) == [(101, "Y"), (102, "N")]
    assert values(jobs.cohort_current_assignment(spark, root, business_units=[20]).select("assignment_id", "in_cohort")) == [(104, "Y")]


def test_units_that_start_on_one_date_do_not_mix(spark, extracts):
    root = extracts(persons=[person(1)], assignment_versions=[version(1, 101, 10, D(2020, 1, 1)), version(1, 101, 20, D(2020, 1, 1))])
    found = jobs.workforce_at_freeze(spark, root).select("business_unit_id", "bu_name")
    assert values(found) == [(10, "Unit 10"), (20, "Unit 20")]


def test_a_cohort_needs_a_settings_row(spark, extracts):
    root = extracts(persons=[person(1)], assignment_versions=[version(1, 101, 10, D(2020, 1, 1))])
    settings = spark.createDataFrame([("host", "production")], "name string, value string")
    for wanted, count in (("production", 1), ("test", 0)):
        assert jobs.select_cohort(spark, root, settings=settings.where(F.col("value") == wanted)).count() == count


def test_late_changes_and_the_journal(spark, extracts):
    late, later = dt.datetime(2023, 12, 1), dt.datetime(2024, 2, 1)
    rows = [version(1, 101, 10, D(2023, 1, 1), recorded=late), version(1, 101, 10, D(2023, 12, 5), None, recorded=later),
            version(1, 101, 20, D(2023, 1, 1), recorded=dt.datetime(2023, 11, 30, 23)), version(2, 201, 10, D(2024, 1, 1), recorded=late)]
    root = extracts(assignment_versions=rows + rows[:1], salary_history=[salary(1, 2, 201, D(2023, 1, 1), 5)])
    assert values(jobs.changes_after_freeze(spark, root).select("start_date", "end_date", "is_backdated")) == [
        (D(2023, 1, 1), OPEN, "Y"), (D(2023, 12, 5), OPEN, "N")]
    journal = jobs.change_journal(spark, root).orderBy("seq").select("seq", "person_id", "previous_seq", "next_recorded_at").collect()
    assert [tuple(r)[:3] for r in journal] == [(1, 2, None), (2, 1, None), (3, 1, 2), (4, 2, 1), (5, 1, 3)]
    assert journal[3].next_recorded_at == later and journal[4].next_recorded_at is None


def test_splitting_a_salary_does_not_change_the_average(spark, extracts):
    versions = [version(p, 100 * p, 10, D(2022, 1, 1)) for p in (1, 2)]
    root = extracts(assignment_versions=versions, salary_history=[
        salary(1, 1, 100, D(2023, 7, 1), 300), salary(2, 1, 100, D(2022, 1, 1), 100, D(2023, 6, 30)),
        salary(3, 2, 200, D(2023, 7, 1), 300), salary(4, 2, 200, D(2022, 1, 1), 100, D(2023, 3, 3)), salary(5, 2, 200, D(2023, 3, 4), 100, D(2023, 6, 30))])
    first, second = jobs.average_pay_in_plan(spark, root).collect()
    assert first.paid_days == second.paid_days == 365
    assert first.average_salary == second.average_salary == pytest.approx((181 * 100 + 184 * 300) / 365)


def test_checked_extracts_are_read_without_broken_rows(spark, extracts):
    root = extracts(persons=[person(1)], assignment_versions=[version(1, 101, 10, D(2020, 1, 1)), version(2, 201, None, D(2020, 1, 1), D(2019, 1, 1))],
                    salary_history=[salary(1, 1, 101, D(2020, 1, 1), 5), salary(2, 1, 109, D(2020, 1, 1), 5, currency="XXX")])
    tables = Tables(spark, root)
    folder = audits.set_aside(tables)
    failed = {(r.table_name, r.rule): r.failed_rows for r in audits.fault_counts(tables, folder).collect()}
    assert failed["assignment_versions", "UNIT"] == failed["assignment_versions", "PERSON"] == failed["assignment_versions", "INTERVAL"] == 1
    assert failed["salary_history", "ASSIGNMENT"] == 1 and failed["salary_history", "CURRENCY"] == 2
    sound = Tables(spark, root, sound=folder)
    assert values(sound.raw("assignment_versions").select("assignment_id")) == [(101,)]
    broken = spark.read.parquet(f"{folder}/assignment_versions.parquet").where("state = 'broken'")
    assert sorted(broken.first().rules) == ["INTERVAL", "PERSON", "UNIT"]


def test_counts_over_days_and_values(spark):
    rows = spark.createDataFrame([(None, 3, 5), (None, 5, 9), (None, 8, 8)], "k long, a int, b int")
    rows = rows.select("k", *(F.date_add(F.lit(D(2023, 1, 1)), F.col(c)).alias(c) for c in "ab"))
    lo, hi = D(2023, 1, 5), D(2023, 1, 9)
    found = stretches(count_changes(rows, ["k"], "a", "b", lo, hi, "n"), ["k"], ["n"], hi)
    assert [tuple(r) for r in found.where("days > 0").orderBy("day").select("days", "n").collect()] == [(1, 1), (1, 2), (2, 1), (1, 2)]
    counts = spark.createDataFrame([(k % 3 or None, k, k % 5 + 1) for k in range(60)], "g int, v int, n int")
    got = {(r.g, r.v): r.lower for r in running_counts(counts, ["g"], "v", "n", F.floor(F.col("v") / 7), "lower").collect()}
    assert got == {(g, v): sum(k % 5 + 1 for k in range(v) if (k % 3 or None) == g) for g, v in got} and len(got) == 60


def test_last_running_settles_ties(spark):
    rows = spark.createDataFrame([(1, 1, 5, "a"), (1, 1, 7, "b"), (1, 2, 1, "c")], "k int, o int, t int, v string")
    assert [r.x for r in last_running(rows, "x", "v", ["k"], ["o"], ["t"]).orderBy("o", "t").collect()] == ["b", "b", "c"]


@pytest.mark.parametrize("name", ["current_assignment", "plan_coverage_audit", "campaign_budget_base", "report_phases"])
def test_jobs_run_for_another_cycle(spark, name):
    root = data_dir("sf0.001")
    sql = check_sql()[name].replace("'ASR - 2023'", "'ASR - FY2024'")
    _, got = rows_of_spark(getattr(jobs, name)(spark, root, period_name="ASR - FY2024"))
    problem = diff(got, rows_of_duckdb(duckdb_over(root), sql)[1])
    assert got and not problem, problem


def test_a_chosen_unit_is_phased_alone(spark):
    root = data_dir("sf0.001")
    unit = jobs.current_assignment(spark, root).groupBy("business_unit_id").count().orderBy(F.desc("count")).first()[0]
    part, every = jobs.report_phases(spark, root, business_units=[unit]), jobs.report_phases(spark, root)
    own = jobs.select_cohort(spark, root, business_units=[unit]).select("person_id").distinct()
    assert 0 < part.count() <= every.join(own, "person_id", "left_semi").count() < every.count()


@pytest.mark.parametrize("name, table, pushed", [
    ("salary_at_freeze", "salary_history", ["EqualTo(assignment_type", "date_from", "date_to"]),
    ("salaries_overlapping_window", "salary_history", ["date_from", "date_to"]),
    ("convert_salary_versions", "salary_history", ["date_from", "date_to"]),
    ("workforce_at_freeze", "salary_history", ["EqualTo(assignment_type", "date_from", "date_to"]),
])
def test_filters_reach_the_scan(spark, name, table, pushed):
    assert any(all(x in line for x in pushed) for line in scans(spark, getattr(jobs, name)(spark, data_dir("sf0.001")), table))


def test_filters_of_the_phasing_input_reach_the_scan(spark):
    tables = Tables(spark, data_dir("sf0.001"), cleaned=True)
    lines = scans(spark, workforce.plan_versions(tables, context.resolve_plan(tables)), "assignment_versions")
    wanted = ("EqualTo(assignment_type,E)", "EqualTo(assignment_status_type,ACTIVE)", "LessThanOrEqual(effective_start_date", "GreaterThanOrEqual(effective_end_date")
    assert all(x in lines[0] for x in wanted), lines


def scans(spark, df, table: str) -> list[str]:
    before = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        plan = df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", before)
    return [line.split("PushedFilters: ")[1].split("ReadSchema")[0] for line in plan.splitlines() if "FileScan parquet" in line and table in line]
