"""Tasks of the phasing reports stay small however many rows the extracts have."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest

from phasekit.operators import partitions
from phasekit.plans import basic, phasing
from phasekit.plans.context import resolve_plan
from phasekit.sources.tables import Tables
from tests.test_worked_cases import PERIOD, base_case, version, write_tables

VERSIONS = 30


def close_phases(tables):
    return phasing.build_phases(phasing.phasing_inputs(tables, phasing.PhasingParams(period_name=PERIOD)))["close_phases"]


def report_phases_basic(tables):
    return basic.report_phases_basic(tables, resolve_plan(tables, period_name=PERIOD))


@pytest.mark.parametrize("report", [close_phases, report_phases_basic])
def test_more_rows_are_sorted_in_more_tasks(spark, monkeypatch, report):
    case = base_case()
    first = dt.date(2022, 1, 1)
    case["versions"] = [version(first + dt.timedelta(7 * k), first + dt.timedelta(7 * k + 6), fte=f"0.{k + 10}") for k in range(VERSIONS)]
    tables = Tables(spark, write_tables(spark, case), cleaned=True)
    few = report(tables)
    assert few.rdd.getNumPartitions() < VERSIONS
    monkeypatch.setattr(partitions, "ROWS_PER_TASK", 1)
    many = report(tables)
    assert many.rdd.getNumPartitions() >= VERSIONS
    assert Counter(map(tuple, many.collect())) == Counter(map(tuple, few.collect())) != Counter()


def test_rows_of_a_key_stay_together(spark, monkeypatch):
    monkeypatch.setattr(partitions, "ROWS_PER_TASK", 10)
    rows = spark.range(2000).selectExpr("id % 500 AS person_id")
    assert partitions.spread(rows, "person_id", 10) is rows
    spread = partitions.spread(rows, "person_id", 2000)
    places = spread.selectExpr("person_id", "spark_partition_id() AS place").distinct().collect()
    assert spread.rdd.getNumPartitions() == 200 and len(places) == 500
