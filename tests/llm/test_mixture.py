"""Mixing of sources. All rows are made up for the tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from phasekit.llm import mixture


def test_places_are_permuted(spark):
    for n in (1, 2, 3, 7, 64, 1000, 4099):
        rows = spark.range(n).select(F.col("id").alias("at"), F.lit(n).cast("long").alias("n"))
        orders = [[r[0] for r in rows.select(mixture.permuted(F.col("at"), F.col("n"), F.lit(key))).collect()] for key in (1, 2)]
        assert all(sorted(order) == list(range(n)) for order in orders)
        assert n < 64 or orders[0] != orders[1] != list(range(n))


@pytest.mark.parametrize("weights, sizes", [((3, 1, 2), (100, 100, 100, 100)), ((3, 1, 2), (5, 0, 1000, 40)), ((1, 50), (10, 1000, 10, 2000))])
def test_targets_share_what_others_cannot_take(spark, weights, sizes):
    own = {k: weights[k % len(weights)] for k in range(len(sizes))}
    full: set = set()
    while True:  # shares all, then fixes the sources above their limit, and again
        rest = 1.5 * sum(sizes) - sum(2 * sizes[k] for k in full)
        level = rest / (sum(w for k, w in own.items() if k not in full) or 1)
        above = {k for k in own if k not in full and level * own[k] > 2 * sizes[k]}
        if not above:
            break
        full |= above
    want = {k: 2.0 * sizes[k] if k in full else level * own[k] for k in own}
    rows = spark.createDataFrame([(k, sizes[k], own[k]) for k in own], "source long, size long, weight int")
    assert {r.source: r.target for r in mixture.targets(rows, 1.5, 2.0).collect()} == pytest.approx(want)


def test_no_documents(spark):
    measured = mixture.measure(spark.createDataFrame([], "doc_id long, text string, source string"))
    assert mixture.mix(measured, mixture.weigh(measured, [1])).count() == 0
