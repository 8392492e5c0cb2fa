"""Hand-traced phasing cases on one person.

Base data (all made up for these tests): a calendar-2022 plan frozen on
31 December; one person with one active assignment in department D1 and a
salary of 50,000 EUR, all from 2020-01-01 with no end, no tier and no
target. Each case changes that base; a change closes the earlier version on
the day before.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest

from phasekit.operators.temporal import CAMPAIGN, DEBUG
from phasekit.plans import phasing
from phasekit.sources.schemas import SCHEMAS
from phasekit.sources.tables import Tables

D = dt.date
OPEN = D(4712, 12, 31)
PERSON, ASSIGNMENT, BU, D1, D2 = 1001, 2001, 3001, 4001, 4002
TIER_SECTION, CONTENT_TYPE = 5001, 6001
PERIOD = "ASR - 2022"


def y(m: int, d: int) -> dt.date:
    return D(2022, m, d)


def version(start, end, org=D1, reason="HIRE", term=None, fte="1"):
    return dict(start=start, end=end, org=org, reason=reason, term=term, fte=fte)


def base_case() -> dict:
    return {
        "versions": [version(D(2020, 1, 1), OPEN)],
        "salaries": [(D(2020, 1, 1), OPEN, "50000.00", "EUR")],
        "tiers": [],
        "targets": [],
        "rates": [],
    }


def write_tables(spark, case: dict) -> str:
    root = tempfile.mkdtemp(prefix="phasing-case-")
    ts = dt.datetime(2022, 1, 1)
    rows = {
        "comp_plans": [
            (900, "US", "Annual Salary Review", PERIOD, D(2022, 1, 1), D(2022, 12, 31), D(2022, 12, 31)),
            (900, "F", "Revue salariale annuelle", PERIOD, D(2022, 1, 1), D(2022, 12, 31), D(2022, 12, 31)),
        ],
        "organizations": [
            (BU, "BU", "Unit One", D(2000, 1, 1), OPEN),
            (D1, "DEPARTMENT", "D1", D(2000, 1, 1), OPEN),
            (D2, "DEPARTMENT", "D2", D(2000, 1, 1), OPEN),
        ],
        "code_labels": [
            ("CONTRACT_TYPE", "CDI", "F", "Contrat à durée indéterminée"),
            ("PROFILE_SECTION", str(TIER_SECTION), "F", "Cercle dirigeants Groupe"),
            ("CONTENT_TYPE", str(CONTENT_TYPE), "F", "Cercle"),
        ],
        "currency_rates": [
            (f, t, "Corporate", day, Decimal(r)) for f, t, day, r in case["rates"]
        ],
        "flex_segments": [],
        "formulas": [],
        "persons": [(PERSON, "1001", "GLOBAL", "Ana", "Test", D(2000, 1, 1), OPEN)],
        "assignment_versions": [
            (ASSIGNMENT, PERSON, "E1001", "E", "ACTIVE", BU, v["org"], "CDI", Decimal(v["fte"]), v["reason"],
             7001, v["term"], v["start"], v["end"], ts)
            for v in case["versions"]
        ],
        "salary_history": [
            (8000 + i, PERSON, ASSIGNMENT, "E", f, t, Decimal(a), c, "ANNUAL", ts)
            for i, (f, t, a, c) in enumerate(case["salaries"])
        ],
        "element_entries": [
            (9000 + i, PERSON, ASSIGNMENT, "Bonus Target", "Target Rate", value, f, f, t, f, t)
            for i, (f, t, value) in enumerate(case["targets"])
        ],
        "talent_profiles": [(9500, PERSON, "ACTIVE")],
        "profile_items": [
            (9600 + i, 9500, CONTENT_TYPE, TIER_SECTION, f"ACCOMPLISHMENT_{TIER_SECTION}", code, None, day, None, None)
            for i, (code, day) in enumerate(case["tiers"])
        ],
    }
    for name, data in rows.items():
        spark.createDataFrame(data, SCHEMAS[name]).write.parquet(os.path.join(root, f"{name}.parquet"))
    return root


def run(spark, case: dict, rules: str = "v5", mode: str = DEBUG, targets: str = "overlap") -> list[tuple]:
    root = write_tables(spark, case)
    tables = Tables(spark, root, cleaned=True)
    params = phasing.PhasingParams(period_name=PERIOD, rules=rules, mode=mode, targets=targets)
    report = phasing.report_phases(tables, params)
    out = report.select(
        "effective_start_date_corrected", "effective_end_date_adjusted", "presence_days",
        "department_name", "salary_amount_converted", "situation", "target_rate",
    ).collect()
    return sorted((tuple(r) for r in out), key=lambda r: (r[0], r[1] or OPEN, str(r[3:])))


def phases(rows: list[tuple]) -> list[tuple]:
    return [(r[0], r[1], r[2]) for r in rows]


def test_g1_unchanged_year_is_one_phase(spark):
    rows = run(spark, base_case())
    assert phases(rows) == [(y(1, 1), y(12, 31), 365)]
    assert run(spark, base_case(), mode=CAMPAIGN) == []


def raise_mid_year() -> dict:
    case = base_case()
    case["salaries"] = [(D(2020, 1, 1), y(6, 30), "50000.00", "EUR"), (y(7, 1), OPEN, "55000.00", "EUR")]
    return case


@pytest.mark.parametrize("rules", ["v5", "v4"])
def test_g2_raise_splits_the_year(spark, rules):
    rows = run(spark, raise_mid_year(), rules)
    assert phases(rows) == [(y(1, 1), y(6, 30), 181), (y(7, 1), y(12, 31), 184)]
    assert [r[4] for r in rows] == [Decimal("50000"), Decimal("55000")]


def test_g3_department_move(spark):
    case = base_case()
    case["versions"] = [version(D(2020, 1, 1), y(3, 31)), version(y(4, 1), OPEN, org=D2, reason="DEPT")]
    rows = run(spark, case)
    assert [(r[0], r[1], r[2], r[3]) for r in rows] == [
        (y(1, 1), y(3, 31), 90, "D1"), (y(4, 1), y(12, 31), 275, "D2"),
    ]


def test_g4_return_to_an_earlier_state_is_not_a_new_phase(spark):
    case = base_case()
    case["versions"] = [
        version(D(2020, 1, 1), y(3, 31)),
        version(y(4, 1), y(8, 31), org=D2, reason="DEPT"),
        version(y(9, 1), OPEN, reason="DEPT"),
    ]
    rows = run(spark, case)
    assert [(r[0], r[1], r[2], r[3]) for r in rows] == [
        (y(1, 1), y(12, 31), 365, "D1"), (y(4, 1), None, None, "D2"),
    ]
    v4 = run(spark, case, "v4")
    assert [(r[0], r[1], r[2], r[3]) for r in v4] == [
        (y(1, 1), y(3, 31), 90, "D1"), (y(4, 1), y(12, 31), 275, "D2"),
    ]


def transfer_in(day: dt.date) -> dict:
    case = base_case()
    case["versions"] = [version(day, OPEN, reason="MIG")]
    case["salaries"] = [(day, OPEN, "50000.00", "EUR")]
    return case


def test_g5_first_quarter_transfer_in_counts_from_year_start(spark):
    assert phases(run(spark, transfer_in(y(3, 15)))) == [(y(1, 1), y(12, 31), 365)]


def test_g6_later_transfer_in_keeps_its_start(spark):
    assert phases(run(spark, transfer_in(y(4, 1)))) == [(y(4, 1), y(12, 31), 275)]


def leaver(tiers=()) -> dict:
    case = base_case()
    case["versions"] = [version(D(2020, 1, 1), y(5, 31), term=y(5, 31))]
    case["salaries"] = [(D(2020, 1, 1), y(5, 31), "50000.00", "EUR")]
    case["tiers"] = list(tiers)
    return case


def test_g7_leaver_without_tier_runs_to_year_end(spark):
    assert phases(run(spark, leaver())) == [(y(1, 1), y(12, 31), 365)]


def test_g8_leaver_with_tier_ends_at_termination(spark):
    rows = run(spark, leaver([("C1", D(2019, 1, 1))]))
    assert phases(rows) == [(y(1, 1), y(5, 31), 151)]
    assert rows[0][5] == "C1"


def test_g9_new_tier_in_autumn(spark):
    case = base_case()
    case["tiers"] = [("C2", y(10, 1))]
    rows = run(spark, case)
    assert [(r[0], r[1], r[2], r[5]) for r in rows] == [
        (y(1, 1), y(12, 31), 365, None), (y(10, 1), y(12, 31), 92, "C2"),
    ]
    v4 = run(spark, case, "v4")
    assert [(r[0], r[1], r[2], r[5]) for r in v4] == [
        (y(1, 1), y(9, 30), 273, None), (y(10, 1), y(12, 31), 92, "C2"),
    ]


def pound_start(rates) -> dict:
    case = raise_mid_year()
    case["salaries"][0] = (D(2020, 1, 1), y(6, 30), "40000.00", "GBP")
    case["rates"] = rates
    return case


@pytest.mark.parametrize(
    "rates, first",
    [
        ([("GBP", "EUR", D(2020, 1, 1), "1.2")], Decimal("48000")),
        ([("GBP", "EUR", D(2020, 1, 1), "0")], Decimal("40000")),
        ([], None),
    ],
)
def test_g10_salary_restated_in_latest_currency(spark, rates, first):
    rows = run(spark, pound_start(rates))
    amounts = [r[4] for r in rows]
    assert amounts[0] == first
    assert amounts[1] == Decimal("55000")


def test_g11_version_ending_after_the_plan_without_termination(spark):
    case = base_case()
    case["versions"] = [version(D(2020, 1, 1), D(2023, 6, 30))]
    case["salaries"] = [(D(2020, 1, 1), D(2023, 6, 30), "50000.00", "EUR")]
    assert phases(run(spark, case)) == [(y(1, 1), None, None)]
    assert phases(run(spark, case, "v4")) == [(y(1, 1), y(12, 31), 365)]


def test_g12_all_plan_targets_attach_to_every_row(spark):
    case = base_case()
    case["targets"] = [(D(2020, 1, 1), y(6, 30), "10"), (y(7, 1), OPEN, "15")]
    rows = run(spark, case)
    assert [(r[0], r[1], r[2], r[6]) for r in rows] == [(y(1, 1), y(12, 31), 365, "15")]


def test_g12_with_targets_read_at_each_start(spark):
    case = base_case()
    case["targets"] = [(D(2020, 1, 1), y(6, 30), "10"), (y(7, 1), OPEN, "15")]
    rows = run(spark, case, targets="at_start")
    assert [(r[0], r[1], r[2], r[6]) for r in rows] == [
        (y(1, 1), y(6, 30), 181, "10"), (y(7, 1), y(12, 31), 184, "15"),
    ]
