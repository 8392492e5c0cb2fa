"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phasekit.llm.common import cut


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``component``, the smallest id reachable, for every id that
    ``links`` (a, b) joins to a smaller one; all other ids are their own component.

    Alternates two steps until nothing changes: each node's larger neighbours move
    to the least node around it, then each node's smaller neighbours do. The graph
    never grows, and a few turns make every component a star.
    """
    pairs = cut(links.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
                .where("high > low").distinct())
    before = None
    while (now := pairs.agg(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()) != before:
        before = now
        around = pairs.union(pairs.select("low", "high")).toDF("node", "other")
        least = around.groupBy("node").agg(F.least("node", F.min("other")).alias("least"))
        larger = around.where("other > node").join(least, "node").select(F.col("other").alias("high"), F.col("least").alias("low")).distinct()
        least = larger.groupBy("high").agg(F.min("low").alias("least"))
        smaller = larger.join(least, "high").select(F.explode(F.array("high", "low")).alias("high"), F.col("least").alias("low"))
        pairs = cut(smaller.where("high > low").distinct())
    return pairs.select(F.col("high").alias("id"), F.col("low").alias("component"))
