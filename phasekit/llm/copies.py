"""Finds documents whose texts are equal apart from white space, by sorting.

Sampled splitters range-partition the normalised texts, Spark's external sort
places equal texts next to each other, and a window compares neighbours in full
and elects the row that stays.

A text that a large share of all rows repeats would fill one range. A sample
finds such texts; their rows get one of many salts, so that they spread over
ranges, and the few rows elected under each salt are merged afterwards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from phasekit.llm.common import SPACES, cut, whole

#: A text is split if it has over this share of the sampled rows, which bounds
#: the number of such texts by 1000.
HOT_SHARE = 0.001
HOT_SALTS = 256
#: Characters of a text that splitters see: enough to order by content while
#: the splitters of many ranges stay small on the driver.
SPLITTER_CHARS = 32


def normalised(text: str) -> Column:
    return F.regexp_replace(whole(text), SPACES, "")


def frequent_texts(docs: DataFrame, text_col: str, share: float = 0.01) -> list[int]:
    """Hashes of the texts that hold over ``HOT_SHARE`` of the rows of a sample.
    They only steer how rows are spread, never which rows are copies."""
    sample = docs.sample(share, seed=7).select(F.xxhash64(normalised(text_col)).alias("hash"))
    counts = cut(sample.groupBy("hash").count())
    total = counts.agg(F.sum("count")).first()[0] or 0
    return [row.hash for row in counts.where(F.col("count") > max(5, HOT_SHARE * total)).collect()]


def mark_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: ``id``, ``keep_id`` (the row that stays for this
    text), ``group_size``, ``kept`` and ``text_sha256`` of the normalised text.

    Of equal texts the one with the most characters before normalising stays,
    then the smallest id, null ids last. Null and blank texts all equal the
    empty text. If rows repeat an id and its text, one of them is kept. Other
    columns are not read.
    """
    hot = frequent_texts(docs, text_col)
    rows = docs.select(
        F.col(id_col).alias("id"), F.char_length(whole(text_col)).alias("chars"), normalised(text_col).alias("text"))
    rows = rows.withColumn("hash", F.xxhash64("text")).withColumn("start", F.substring("text", 1, SPLITTER_CHARS))
    spread = F.pmod(F.xxhash64("id"), F.lit(HOT_SALTS))
    rows = rows.withColumn("salt", F.when(F.col("hash").isin(hot), spread).otherwise(F.lit(-1).cast("long")))

    # Equal rows share a range, as the window's keys include all range keys.
    equal = Window.partitionBy("start", "hash", "salt", "text").orderBy(F.desc("chars"), F.asc_nulls_last("id"))
    group = equal.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    found = rows.repartitionByRange("start", "hash", "salt").select(
        "id", "salt",
        F.row_number().over(equal).alias("place"),
        F.first("id").over(group).alias("keep_id"),
        F.first("chars").over(group).alias("keep_chars"),
        F.count(F.lit(1)).over(group).alias("group_size"),
        "text",
    ).withColumn("text_sha256", F.sha2("text", 256)).drop("text")
    kept = F.col("place") == 1
    if hot:
        found = cut(found)
        elected = F.struct((-F.col("keep_chars")).alias("chars"), F.col("keep_id").isNull().alias("none"), F.col("keep_id").alias("id"))
        merged = found.where("salt >= 0").groupBy("text_sha256").agg(
            F.min(elected).alias("best"), F.count(F.lit(1)).alias("size"))  # at most 1000 rows
        found = found.join(F.broadcast(merged), "text_sha256", "left")
        kept = kept & (F.col("best").isNull() | F.col("keep_id").eqNullSafe(F.col("best.id")) & F.col("id").eqNullSafe(F.col("keep_id")))
        found = found.withColumn("kept", kept).withColumn(
            "keep_id", F.when(F.col("best").isNull(), F.col("keep_id")).otherwise(F.col("best.id"))
        ).withColumn("group_size", F.coalesce("size", "group_size"))
    else:
        found = found.withColumn("kept", kept)
    return found.select("id", "keep_id", "group_size", "kept", "text_sha256")
