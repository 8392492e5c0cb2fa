"""First-generation phasing report on one made-up person (see the base data
of the hand-traced phasing cases)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from phasekit.plans import basic, context
from phasekit.sources.tables import Tables
from tests.test_worked_cases import OPEN, PERIOD, base_case, version, write_tables, y

D = dt.date


def run(spark, case, business_unit=None):
    tables = Tables(spark, write_tables(spark, case), cleaned=True)
    plan = context.resolve_plan(tables, period_name=PERIOD)
    out = basic.report_phases_basic(tables, plan, business_unit)
    assert len(out.columns) == 13
    return sorted(
        (tuple(r) for r in out.select(
            "effective_start_date", "effective_end_date", "presence_days", "department_name",
            "salary_amount", "situation", "current_situation").collect()),
        key=lambda r: (r[0], r[1]),
    )


def test_unchanged_year_is_one_phase(spark):
    assert run(spark, base_case()) == [(y(1, 1), y(12, 31), 365, "D1", Decimal("50000.00"), None, None)]
    assert run(spark, base_case(), business_unit="Another Unit") == []


def test_department_moves_end_at_the_next_change_and_history_stays_out(spark):
    case = base_case()
    case["versions"] = [
        version(D(2015, 1, 1), D(2019, 12, 31), fte="0.5"),
        version(D(2020, 1, 1), y(3, 31)),
        version(y(4, 1), OPEN, org=4002, reason="DEPT"),
    ]
    got = run(spark, case)
    assert [(r[0], r[1], r[2], r[3]) for r in got] == [
        (y(1, 1), y(3, 31), 90, "D1"), (y(4, 1), y(12, 31), 275, "D2"),
    ]


def test_first_quarter_transfer_in_without_tier_starts_at_year_start(spark):
    case = base_case()
    case["versions"] = [version(y(2, 1), OPEN, reason="MIG")]
    case["salaries"] = [(y(2, 1), OPEN, "50000.00", "EUR")]
    assert [(r[0], r[1], r[2]) for r in run(spark, case)] == [(y(1, 1), y(12, 31), 365)]
    case["tiers"] = [("C1", D(2019, 1, 1))]
    got = run(spark, case)
    assert [(r[0], r[1], r[2], r[5], r[6]) for r in got] == [(y(2, 1), y(12, 31), 334, "C1", "C1")]


def test_tier_change_is_its_own_phase(spark):
    case = base_case()
    case["tiers"] = [("C2", y(10, 1))]
    got = run(spark, case)
    assert [(r[0], r[1], r[2], r[5], r[6]) for r in got] == [
        (y(1, 1), y(9, 30), 273, None, "C2"), (y(10, 1), y(12, 31), 92, "C2", "C2"),
    ]
