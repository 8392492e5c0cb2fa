"""Properties of the phasing report and its physical plan, on the smallest
extracts (and, for partitioning and campaign mode, on the small copy with
nulls, repeated rows and repeated keys), plus the plan-resolution edge
cases."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from phasekit import jobs
from phasekit.operators.temporal import CAMPAIGN, DEBUG
from phasekit.plans import context, phasing, workforce
from phasekit.sources.schemas import COPY_KEY, SCHEMAS
from phasekit.sources.tables import Tables
from tests.conftest import data_dir

SMALL = "sf0.001"


def bag(df) -> Counter:
    return Counter(tuple(r) for r in df.collect())


def report(spark, folder=SMALL, **params):
    tables = Tables(spark, data_dir(folder), cleaned=True)
    return phasing.report_phases(tables, phasing.PhasingParams(**params))


# The small copy with nulls, repeated rows and repeated keys.
FOLDERS = [SMALL, "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_result_does_not_depend_on_partition_count(spark, folder):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        few = bag(report(spark, folder))
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = bag(report(spark, folder))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert few == many
    assert sum(few.values()) > 0


@pytest.mark.parametrize("folder", FOLDERS)
def test_campaign_is_debug_without_each_assignments_newest_phase(spark, folder):
    debug = report(spark, folder, mode=DEBUG)
    campaign = report(spark, folder, mode=CAMPAIGN)
    assert bag(campaign) == bag(debug.filter(F.col("row_num") != 1))


def test_people_do_not_affect_one_another(spark):
    full = report(spark)
    numbers = [r["person_number"] for r in full.select("person_number").distinct().limit(3).collect()]
    for number in numbers:
        alone = report(spark, person_pattern=number)
        assert bag(alone) == bag(full.filter(F.col("person_number") == number))


def test_unknown_mode_is_rejected(spark):
    with pytest.raises(ValueError):
        report(spark, mode="Everything")


def executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_plan_has_no_product_single_partition_or_python(spark):
    plan = executed_plan(jobs.report_phases(spark, data_dir(SMALL)))
    for node in ("CartesianProduct", "BroadcastNestedLoopJoin", "SinglePartition",
                 "BatchEvalPython", "ArrowEvalPython"):
        assert node not in plan, node


def test_phases_are_numbered_without_a_shuffle_of_their_own(spark):
    # Without broadcasts, as for population-sized tables: the numbering window
    # reads the re-keyed phases as the last join partitioned them, and the
    # rate lookup is the report's final join.
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = executed_plan(jobs.report_phases(spark, data_dir(SMALL)))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    plan = text.splitlines()
    numbering = [i for i, line in enumerate(plan)
                 if "row_number()" in line and "effective_start_date_corrected" in line and "DESC" in line]
    assert numbering, text
    below = plan[numbering[0] + 1:numbering[0] + 4]
    assert not any("Exchange" in line for line in below), below
    joins = [line for line in plan if "SortMergeJoin" in line or "BroadcastHashJoin" in line]
    assert "rate_from" in joins[0], text


def test_versions_of_a_cohort_move_once(spark):
    tables = Tables(spark, data_dir(SMALL), cleaned=True)
    plan = context.resolve_plan(tables)
    cohort = tables.raw("assignment_versions").select("person_id", "assignment_id").where("person_id % 3 = 0")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = workforce.plan_versions(tables, plan, cohort)
        text = executed_plan(found)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    # One exchange for the versions, one for the cohort, none to remove copies.
    assert text.count("Exchange hashpartitioning(") == 2, text
    assert bag(found) == bag(workforce.plan_versions(tables, plan).where("person_id % 3 = 0"))


def test_a_replaced_extract_gives_new_phases(spark, tmp_path):
    folder = str(tmp_path)
    for name in SCHEMAS:
        os.symlink(os.path.join(data_dir(SMALL), f"{name}.parquet"), os.path.join(folder, f"{name}.parquet"))
    versions = os.path.join(folder, "assignment_versions.parquet")
    os.remove(versions)
    every = spark.read.parquet(os.path.join(data_dir(SMALL), "assignment_versions.parquet"))
    every.where("person_id % 2 = 0").write.parquet(versions)
    few = jobs.report_phases(spark, folder).count()
    every.write.mode("overwrite").parquet(versions)
    assert few < jobs.report_phases(spark, folder).count() == report(spark).count()
    assert spark._jsparkSession.sharedState().cacheManager().isEmpty()


def test_plan_window_filters_reach_the_scan(spark):
    before = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        plan = executed_plan(jobs.assignments_in_plan(spark, data_dir(SMALL)))
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", before)
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line and "assignment_versions" in line]
    assert scan and "PushedFilters: [" in scan[0]
    assert "LessThanOrEqual(effective_start_date" in scan[0]
    assert "ReadSchema" in scan[0]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(COPY_KEY))
def test_copy_key_de_duplication_equals_whole_row_de_duplication(spark, folder, name):
    tables = Tables(spark, data_dir(folder))
    assert bag(tables.rows(name)) == bag(tables.raw(name).distinct())
    key = COPY_KEY[name]
    columns = [key] + [c for c in SCHEMAS[name].fieldNames() if c != key][:2]
    cleaned = Tables(spark, data_dir(folder), cleaned=True)
    assert bag(cleaned.narrow(name, columns)) == bag(cleaned.get(name).select(*columns))


def write_plans(spark, rows) -> str:
    root = tempfile.mkdtemp(prefix="plans-")
    spark.createDataFrame(rows, SCHEMAS["comp_plans"]).write.parquet(os.path.join(root, "comp_plans.parquet"))
    return root


def plan_row(period="ASR - 2023"):
    d = dt.date
    return (1, "US", "Annual Salary Review", period, d(2023, 1, 1), d(2023, 12, 31), d(2023, 11, 30))


def test_several_matching_plan_rows_fail(spark):
    root = write_plans(spark, [plan_row(), (2,) + plan_row()[1:]])
    with pytest.raises(ValueError):
        jobs.plan_window(spark, root)


def test_no_matching_plan_empties_downstream_reports(spark):
    root = write_plans(spark, [plan_row("ASR - 2022")])
    tables = Tables(spark, root)
    plan = context.resolve_plan(tables)
    assert not plan.found
    assert jobs.plan_window(spark, root).count() == 0
    for name in SCHEMAS:
        if name != "comp_plans":
            os.symlink(os.path.join(data_dir(SMALL), f"{name}.parquet"), os.path.join(root, f"{name}.parquet"))
    for job in (jobs.select_cohort, jobs.cohort_assignment_versions, jobs.report_phases):
        assert job(spark, root).count() == 0
