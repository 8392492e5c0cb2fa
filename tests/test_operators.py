"""Operators and column helpers against brute-force answers on small inputs
built here, including NULLs, repeated rows and ties."""

from __future__ import annotations

import datetime as dt
import os
import random
import tempfile

import pytest
from pyspark.sql import Row, Window
from pyspark.sql import functions as F

from phasekit.functions.dates import (
    OPEN,
    parse_day_month_year,
    period_last_second,
    presence_days,
    shift_months,
    valid_on,
)
from phasekit.functions.text import as_id, concat_key
from phasekit.operators.filters import gate, in_situation_groups, matches_pattern
from phasekit.operators.temporal import (
    all_prior_join,
    drop_sandwiched,
    earliest_per_key,
    first_per_group,
    flag_latest,
    last_running,
    latest_per_key,
    lead_global,
    point_in_time_join,
    unpivot_slots,
)
from phasekit.sources.loads import export
from phasekit.sources.schemas import SCHEMAS
from phasekit.sources.tables import read_table

D = dt.date


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_shift_months_keeps_month_ends(spark):
    df = spark.createDataFrame(
        [(D(2022, 6, 30), 6), (D(2022, 1, 31), 1), (D(2022, 2, 15), 1), (D(2024, 2, 29), 12), (None, 3)],
        "d date, n int",
    )
    got = [r[0] for r in df.select(*[shift_months(F.col("d"), n).alias(f"m{n}") for n in (6,)]).collect()]
    assert got[0] == D(2022, 12, 31)
    one = df.select(shift_months("d", 1).alias("x")).collect()
    assert [r.x for r in one] == [D(2022, 7, 31), D(2022, 2, 28), D(2022, 3, 15), D(2024, 3, 31), None]
    year = df.select(shift_months("d", 12).alias("x")).collect()
    assert year[3].x == D(2025, 2, 28)


def test_period_last_second_and_day_count(spark):
    df = spark.createDataFrame([(D(2022, 1, 1),)], "d date")
    r = df.select(
        period_last_second("d", 12).alias("end"),
        presence_days(F.lit(D(2022, 1, 1)), F.lit(D(2022, 12, 31))).alias("days"),
    ).first()
    assert r.end == dt.datetime(2022, 12, 31, 23, 59, 59)
    assert r.days == 365


def test_parse_day_month_year_reads_months_not_minutes(spark):
    df = spark.createDataFrame([("31/12/4712",), ("05/05/2022",), (None,)], "t string")
    assert [r.d for r in df.select(parse_day_month_year("t").alias("d")).collect()] == [
        OPEN, D(2022, 5, 5), None,
    ]


def test_concat_key_skips_nulls_and_as_id(spark):
    df = spark.createDataFrame([(None, "a", 1), (None, None, None), ("x", "", 2)], "a string, b string, c int")
    assert [r.k for r in df.select(concat_key(["a", "b", "c"]).alias("k")).collect()] == ["a1", None, "x2"]
    ids = spark.createDataFrame([("300",), ("x1",), (None,), (" 7",)], "t string")
    assert [r.i for r in ids.select(as_id("t").alias("i")).collect()] == [300, None, None, None]


def test_gate_passes_all_or_nothing(spark):
    df = spark.range(5)
    settings = spark.createDataFrame([("host-a",), ("host-b",)], "name string")
    assert gate(df, settings, F.col("name").like("%-b")).count() == 5
    assert gate(df, settings, F.col("name") == "host-c").count() == 0
    assert gate(df, settings.limit(0)).count() == 0


def test_export_round_trip(spark):
    df = spark.createDataFrame([(1, "é, x", D(2022, 1, 1)), (2, None, None)], "id long, t string, d date")
    folder = tempfile.mkdtemp(prefix="export-")
    export(df, os.path.join(folder, "p"))
    back = spark.read.parquet(os.path.join(folder, "p"))
    assert rows(back, "id", "t", "d") == rows(df, "id", "t", "d")
    export(df, os.path.join(folder, "c"), "csv")
    csv = spark.read.option("header", "true").schema(df.schema).csv(os.path.join(folder, "c"))
    assert rows(csv, "id", "t", "d") == rows(df, "id", "t", "d")
    with pytest.raises(ValueError):
        export(df, os.path.join(folder, "x"), "xml")


def test_filters(spark):
    df = spark.createDataFrame([("C1",), ("C3a",), ("DG",), (None,), ("c1",), (" C1",)], "s string")

    def pick(groups):
        return sorted((r.s for r in df.filter(in_situation_groups("s", groups)).collect()), key=str)

    assert pick(["C1"]) == ["C1"]
    assert pick(["PI", "DIR"]) == ["C3a", "DG"]
    assert pick(["ToutCollab"]) == [None]
    assert len(pick(None)) == 6
    with pytest.raises(ValueError):
        pick(["Everyone"])
    nums = spark.createDataFrame([("10_0",), ("1000",), ("a\\b",)], "n string")
    assert [r.n for r in nums.filter(matches_pattern("n", "10\\_0")).collect()] == []
    assert sorted(r.n for r in nums.filter(matches_pattern("n", "10_0")).collect()) == ["1000", "10_0"]
    assert [r.n for r in nums.filter(matches_pattern("n", "a\\b")).collect()] == ["a\\b"]


# Made-up versions: key, start, end, value; with a tie, a NULL end and a copy.
VERSIONS = [
    (1, D(2020, 1, 1), D(2020, 6, 30), "a"),
    (1, D(2020, 7, 1), None, "b"),
    (1, D(2020, 7, 1), D(2021, 1, 1), "c"),
    (2, D(2019, 1, 1), D(2019, 12, 31), "d"),
    (2, D(2019, 1, 1), D(2019, 12, 31), "d"),
    (3, None, D(2019, 12, 31), "e"),
]


@pytest.fixture
def versions(spark):
    return spark.createDataFrame(VERSIONS, "k long, s date, e date, v string")


def test_latest_and_earliest_per_key_keep_ties(versions):
    assert rows(latest_per_key(versions, ["k"], "s"), "k", "v") == [(1, "b"), (1, "c"), (2, "d"), (2, "d")]
    assert rows(earliest_per_key(versions, ["k"], "s"), "k", "v") == [(1, "a"), (2, "d"), (2, "d")]


def test_first_per_group_and_flag_latest(versions):
    first = first_per_group(versions, ["k"], [F.col("s").asc_nulls_last(), F.col("v").desc()])
    assert rows(first, "k", "v") == [(1, "a"), (2, "d"), (3, "e")]
    flagged = flag_latest(versions, ["k"], "s")
    assert rows(flagged, "v", "is_latest") == [
        ("a", "N"), ("b", "Y"), ("c", "Y"), ("d", "Y"), ("d", "Y"), ("e", "N"),
    ]


def test_per_key_extremes_match_brute_force_with_null_keys_and_dates(spark):
    rng = random.Random(7)
    data = [
        (rng.choice([None, 1, 2, 3]), rng.choice([None, "x", "y"]),
         rng.choice([None, D(2020, 1, 1), D(2020, 6, 1), D(2021, 1, 1)]), i % 5)
        for i in range(300)
    ]
    data += data[:40]
    df = spark.createDataFrame(data, "a long, b string, s date, v long")
    keys = ["a", "b"]
    per_key = {}
    for a, b, s, _ in data:
        per_key.setdefault((a, b), []).append(s)
    dated = {k: [s for s in v if s is not None] for k, v in per_key.items()}
    latest = {k: max(v) for k, v in dated.items() if v}
    earliest = {k: min(v) for k, v in dated.items() if v}
    full = sorted(data, key=repr)
    got = lambda out, *cols: sorted((tuple(r) for r in out.select(*cols).collect()), key=repr)
    assert got(latest_per_key(df, keys, "s"), "a", "b", "s", "v") == [
        r for r in full if r[2] is not None and r[2] == latest.get((r[0], r[1]))
    ]
    assert got(earliest_per_key(df, keys, "s"), "a", "b", "s", "v") == [
        r for r in full if r[2] is not None and r[2] == earliest.get((r[0], r[1]))
    ]
    flagged = flag_latest(df, keys, "s")
    assert flagged.columns == df.columns + ["is_latest"]
    assert got(flagged, "a", "b", "s", "v", "is_latest") == sorted(
        (r + ("Y" if r[2] is not None and r[2] == latest.get((r[0], r[1])) else "N",) for r in data), key=repr
    )


def test_point_in_time_and_all_prior_joins(spark, versions):
    left = spark.createDataFrame([(1, D(2020, 8, 1)), (1, D(2025, 1, 1)), (2, D(2018, 1, 1)), (4, D(2020, 1, 1))],
                                 "lk long, at date")
    pit = point_in_time_join(left.alias("l"), versions.alias("r"), [("lk", "k")], F.col("l.at"), "s", "e", "left")
    assert rows(pit, "lk", "at", "v") == [
        (1, D(2020, 8, 1), "b"), (1, D(2020, 8, 1), "c"), (1, D(2025, 1, 1), "b"),
        (2, D(2018, 1, 1), None), (4, D(2020, 1, 1), None),
    ]
    prior = all_prior_join(left.alias("l"), versions.alias("r"), [("lk", "k")], F.col("l.at"), "s")
    assert rows(prior.filter(F.col("lk") == 1), "at", "v") == [
        (D(2020, 8, 1), "a"), (D(2020, 8, 1), "b"), (D(2020, 8, 1), "c"),
        (D(2025, 1, 1), "a"), (D(2025, 1, 1), "b"), (D(2025, 1, 1), "c"),
    ]
    at = D(2020, 8, 1)
    brute = [(1, at, v) for (kk, s, e, v) in VERSIONS if kk == 1 and s is not None and s <= at <= (e or OPEN)]
    assert sorted(brute) == sorted(t for t in rows(pit, "lk", "at", "v") if t[0] == 1 and t[1] == at)


def test_valid_on_treats_null_end_as_open(spark):
    df = spark.createDataFrame([(D(2020, 1, 1), None), (D(2020, 1, 1), D(2020, 1, 1))], "s date, e date")
    got = [r.ok for r in df.select(valid_on(F.lit(D(2030, 1, 1)), "s", "e").alias("ok")).collect()]
    assert got == [True, False]


def test_drop_sandwiched_keeps_ends(spark):
    data = [
        (1, 1, D(2020, 1, 1), D(2020, 12, 31)),
        (1, 2, D(2020, 1, 1), D(2021, 12, 31)),
        (1, 3, D(2021, 1, 1), D(2021, 12, 31)),
        (1, 4, D(2021, 1, 1), D(2021, 12, 31)),
        (2, 5, D(2020, 1, 1), None),
        (2, 6, D(2020, 1, 1), None),
        (2, 7, D(2020, 1, 1), None),
    ]
    df = spark.createDataFrame(data, "k long, id long, s date, e date")
    kept = drop_sandwiched(df, ["k"], ["s", F.col("e").asc_nulls_last(), "id"], "s", "e")
    # Row 2 shares its start with row 1 and its end with row 3; NULL ends never match.
    assert sorted(r.id for r in kept.collect()) == [1, 3, 4, 5, 6, 7]


def test_unpivot_slots(spark):
    df = spark.createDataFrame(
        [(1, "C1", D(2020, 1, 1), "C2", None), (2, None, D(2020, 1, 1), "DG", D(2021, 1, 1)), (3, None, None, None, None)],
        "id long, a1 string, d1 date, a2 string, d2 date",
    )
    out = unpivot_slots(df, ["id"], [(1, "a1", "d1"), (2, "a2", "d2")])
    assert rows(out, "id", "slot", "value") == [(1, 1, "C1"), (2, 2, "DG")]


def test_last_running_returns_last_peer(spark):
    df = spark.createDataFrame([(1, 1, "a"), (1, 2, "b"), (1, 2, "c"), (1, 3, "d")], "k long, o int, v string")
    out = last_running(df, "lv", "v", ["k"], ["o"])
    got = {(r.o, r.v): r.lv for r in out.collect()}
    assert got[(1, "a")] == "a" and got[(3, "d")] == "d"
    assert got[(2, "b")] == got[(2, "c")] in ("b", "c")


@pytest.mark.parametrize("n, buckets", [(0, 4), (3, 8), (500, 7), (2000, 16)])
def test_lead_global_matches_one_window(spark, n, buckets):
    rnd = random.Random(n)
    data = [(i, rnd.randint(0, 50), rnd.choice([None, "x", "y", str(i)])) for i in range(n)]
    df = spark.createDataFrame(data, "id long, g int, v string")
    bucket = F.floor(F.col("g") * buckets / 51)
    got = {r.id: r.nxt for r in lead_global(df, "nxt", "v", ["g", "id"], bucket).collect()}
    ordered = sorted(data, key=lambda t: (t[1], t[0]))
    want = {t[0]: (ordered[i + 1][2] if i + 1 < len(ordered) else None) for i, t in enumerate(ordered)}
    assert got == want
    plan = lead_global(df, "nxt", "v", ["g", "id"], bucket)._jdf.queryExecution().executedPlan().toString()
    big_single = [line for line in plan.splitlines() if "SinglePartition" in line]
    # Only the one-row-per-range step may run in a single partition.
    assert len(big_single) <= 1


def test_window_helpers_do_not_mix_keys(spark):
    df = spark.createDataFrame([Row(k=1, s=D(2020, 1, 1)), Row(k=2, s=D(2021, 1, 1))])
    w = Window.partitionBy("k")
    assert df.select(F.max("s").over(w).alias("m")).count() == 2


def test_a_renamed_column_fails_at_read_time(spark, tmp_path):
    made = spark.createDataFrame([], SCHEMAS["comp_plans"]).withColumnRenamed("freeze_date", "frozen")
    made.write.parquet(f"{tmp_path}/comp_plans.parquet")
    with pytest.raises(ValueError, match="freeze_date"):
        read_table(spark, str(tmp_path), "comp_plans")
