"""Mixes sources of text to given shares of the whole.

The words of each source, document after document, are cut into blocks of equal
length. Every output shard draws how many of its slots each source fills, and the
draws of a source run through a pseudorandom order of its blocks, then through
another one: a block is used again only when all others have been used as often.

Texts are never moved. The result names the document, the first word and the
number of words of each piece, in the order of the shards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from phasekit.llm.common import cut, whole

WORDS = r"[^\x20\x09-\x0D]+"
#: Words of a block and slots of an output shard.
BLOCK_WORDS = 64
SHARD_SLOTS = 1 << 16
#: Documents of a source whose places are found in one sorted run.
RUN_DOCUMENTS = 10_000
#: A prime above any number of blocks, so that its remainder can step through all of them.
STEP = 2**61 - 1
EXACT = "decimal(18,0)"


def permuted(place: Column, size: Column, *keys: Column | str) -> Column:
    """Where a pseudorandom permutation of 0 to ``size`` - 1, one for each value of
    ``keys``, takes ``place``. Each of its turns steps and shifts all places around
    the circle, then swaps those pairs that differ by a random pattern of bits."""
    step = F.pmod(F.lit(STEP), size).cast(EXACT)

    def turn(at: Column, number: Column) -> Column:
        shift = F.pmod(F.xxhash64(*keys, number), size).cast(EXACT)
        bits = F.pmod(F.xxhash64(*keys, -number), size)
        stepped = ((at.cast(EXACT) * step + shift) % size.cast(EXACT)).cast("long")
        return F.transform(F.array(stepped), lambda x: F.when(x.bitwiseXOR(bits) < size, x.bitwiseXOR(bits)).otherwise(x))[0]

    return F.aggregate(F.array(*map(F.lit, (1, 2, 3))), place, turn)


def targets(sizes: DataFrame, share: float, most: float) -> DataFrame:
    """Adds ``target`` to ``sizes`` (source, weight, size; one row for each source):
    ``share`` times all sizes, divided by weight, but at most ``most`` times a source's
    own size; what others cannot take is divided by weight again.

    Sources meet that limit in the order of size to weight, so one pass in this order
    finds which do.
    """
    every = Window.orderBy(F.col("size") / F.col("weight"), "source")
    before, whole_table = every.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    limit = most * F.col("size")
    left = share * F.sum("size").over(whole_table) - F.coalesce(F.sum(limit).over(before), F.lit(0.0))
    weights = F.sum("weight").over(whole_table) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    level = F.when(left / weights * F.col("weight") < limit, left / weights)
    ranked = sizes.withColumn("level", level)
    # Beyond the first source below its limit, all are.
    first = F.first("level", ignorenulls=True).over(every.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return ranked.withColumn("target", F.least(limit, F.coalesce(first * F.col("weight"), limit))).drop("level")


def measure(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """``row`` (unique), ``id``, ``source`` and ``size`` in words of each document, as a
    written table. Null texts have no words; documents without a source share one."""
    return cut(docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), F.col(source_col).alias("source"),
        F.regexp_count(whole(text_col), F.lit(WORDS)).cast("long").alias("size")))


def weigh(measured: DataFrame, weights: list[int], share: float = 1.5, most: float = 2.0) -> DataFrame:
    """``source``, ``size``, ``weight`` and ``target`` of each source, as a written table.
    Sources in the order of their names, null last, take ``weights`` in turn."""
    sizes = measured.groupBy("source").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("documents"))
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int"))
    return cut(targets(sizes.withColumn("weight", weight), share, most))


def placed(measured: DataFrame, sources: DataFrame) -> DataFrame:
    """Documents with words, and ``start``, the number of words before each one in its
    source. The order follows a hash of the ids, so it is the same in every run, and a
    large source is sorted in many parts."""
    runs = sources.select("source", (1 + F.col("documents") / RUN_DOCUMENTS).cast("long").alias("runs"))
    rows = measured.where("size > 0").withColumn("hash", F.xxhash64("id"))
    rows = rows.join(runs, rows.source.eqNullSafe(runs.source)).drop(runs.source).withColumn("run", F.pmod("hash", "runs"))
    earlier = Window.unboundedPreceding, -1
    sums = rows.groupBy("source", "run").agg(F.sum("size").alias("words"))
    sums = sums.select(F.col("source").alias("of"), F.col("run").alias("in"), F.coalesce(
        F.sum("words").over(Window.partitionBy("source").orderBy("run").rowsBetween(*earlier)), F.lit(0)).alias("before"))
    own = Window.partitionBy("source", "run").orderBy("hash", "id", "size").rowsBetween(*earlier)
    rows = rows.withColumn("within", F.coalesce(F.sum("size").over(own), F.lit(0)))
    return rows.join(sums, F.col("source").eqNullSafe(F.col("of")) & (F.col("run") == F.col("in"))).select(
        "row", "id", "source", "size", (F.col("before") + F.col("within")).alias("start"))


def draws(sources: DataFrame, most: float, seed: int) -> DataFrame:
    """One row for each slot of the mix: ``shard``, ``place`` (by which a shard is sorted),
    ``source`` and ``block``.

    A shard's draws are spread evenly from one random start, which keeps the count of
    each source within one of what its share promises; independent draws would stray
    from small targets.
    """
    blocks = sources.where("size > 0").withColumn("blocks", F.ceil(F.col("size") / BLOCK_WORDS))
    wanted = F.col("target") / F.col("size") * F.col("blocks")
    order, everything = Window.orderBy(F.asc_nulls_last("source")), Window.partitionBy()
    blocks = blocks.withColumn("upto", F.sum(wanted).over(order)).withColumn("slots", F.max("upto").over(everything))
    blocks = blocks.withColumn("from", F.lag("upto", 1, 0.0).over(order)).withColumn("slots", F.round("slots").cast("long"))
    shards = F.sequence(F.lit(0).cast("long"), F.floor((F.col("slots") - 1) / SHARD_SLOTS))
    counts = blocks.withColumn("all", F.max("upto").over(everything)).where("slots > 0").withColumn("shard", F.explode(shards))
    size = F.least(F.lit(SHARD_SLOTS), F.col("slots") - F.col("shard") * SHARD_SLOTS)
    start = F.pmod(F.xxhash64(F.lit(seed), "shard"), F.lit(1 << 30)) / (1 << 30)
    count = F.floor(F.col("upto") / F.col("all") * size + start) - F.floor(F.col("from") / F.col("all") * size + start)
    counts = counts.withColumn("count", count)
    earlier = Window.partitionBy("source").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.withColumn("drawn", F.coalesce(F.sum("count").over(earlier), F.lit(0))).where("count > 0")
    # Without this step one task would list all slots of a large source. The number of
    # parts is given, as Spark would join them again for their small size.
    parts = int(sources.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    slots = counts.repartition(parts, "source", "shard").select("shard", "source", "blocks", F.explode(
        F.sequence("drawn", F.col("drawn") + F.col("count") - 1)).alias("draw")).where(F.col("draw") < most * F.col("blocks"))
    block = permuted(F.col("draw") % F.col("blocks"), F.col("blocks"), F.lit(seed), "source", F.floor(F.col("draw") / F.col("blocks")))
    return slots.select("shard", F.xxhash64(F.lit(seed), "source", "draw").alias("place"), "source", block.alias("block"))


def mix(measured: DataFrame, sources: DataFrame, most: float = 2.0, seed: int = 1) -> DataFrame:
    """The pieces of the mix: ``shard``, ``place``, ``row`` and ``id`` of a document, its word
    ``first`` (from 0) and the number of ``words`` taken from there.

    Takes what ``measure`` and ``weigh`` return. No word is used more than ``most`` times.
    Documents without words are in no piece.
    """
    end = F.col("start") + F.col("size")
    pieces = placed(measured, sources).withColumn("block", F.explode(F.sequence(
        F.floor(F.col("start") / BLOCK_WORDS), F.floor((end - 1) / BLOCK_WORDS))))
    first = F.greatest(F.col("start"), F.col("block") * BLOCK_WORDS)
    pieces = pieces.select(F.col("source").alias("of"), F.col("block").alias("held"), "row", "id", (first - F.col("start")).alias("first"),
                           (F.least(end, (F.col("block") + 1) * BLOCK_WORDS) - first).alias("words"))
    # Spark takes the slots for as few as the counts they come from and would broadcast them.
    return draws(sources, most, seed).hint("merge").join(pieces, F.col("source").eqNullSafe(F.col("of")) & (F.col("block") == F.col("held"))).select(
        "shard", "place", "row", "id", "first", "words")
