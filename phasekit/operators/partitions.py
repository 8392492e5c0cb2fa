"""Partition counts that follow the size of the input."""

from __future__ import annotations

from pyspark.sql import DataFrame

#: Input rows behind one task of a stage that sorts a person's rows several times over.
#: Each sort keeps its rows, so a task holds them about ten times.
ROWS_PER_TASK = 250_000


def spread(df: DataFrame, key: str, rows: int) -> DataFrame:
    """``df`` hash-partitioned by ``key``, in tasks that stay small however large the input is.

    ``rows`` is the number of input rows behind ``df``. By itself Spark joins shuffle
    partitions until a task reads tens of megabytes, compressed, and never makes more
    of them than the session's setting. An input that gives each core no more than
    ``ROWS_PER_TASK`` is left to it. Joins and windows on ``key`` that follow use these
    partitions.
    """
    spark = df.sparkSession
    if rows <= ROWS_PER_TASK * spark.sparkContext.defaultParallelism:
        return df
    # With fewer partitions than the setting, a join would shuffle both sides anew.
    least = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(max(least, -(-rows // ROWS_PER_TASK)), key)
