"""Operators that count what is in force day by day without listing days.

An interval changes a count twice: on its first day and on the day after its
last. Changes of one key and day are summed before they are shuffled, so a key
sends at most one row for each day of the window, however many rows it has.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from phasekit.functions.dates import end_or_open


def count_changes(
    df: DataFrame, keys: Sequence[str], start: str, end: str, lo: dt.date, hi: dt.date, name: str
) -> DataFrame:
    """``keys``, ``day`` and ``name``: by how much each row changes the number of
    intervals in force, seen through the window [lo, hi].

    A NULL end is open. An interval that ends before it starts changes nothing,
    but its key stays known. Rows must touch the window.
    """
    first = F.greatest(F.col(start), F.lit(lo))
    after = F.date_add(F.least(end_or_open(end), F.lit(hi)), 1)
    by = F.when(first < after, 1).otherwise(0)
    return df.select(*keys, F.inline(F.array(
        F.struct(first.alias("day"), by.alias(name)), F.struct(after.alias("day"), (-by).alias(name)))))


def stretches(changes: DataFrame, keys: Sequence[str], names: Sequence[str], hi: dt.date) -> DataFrame:
    """Stretches of days on which no count changes: ``keys``, ``day`` (the first),
    ``days`` and the counts in ``names``. Takes the union of several
    :func:`count_changes`, in which missing counts are NULL."""
    daily = changes.groupBy(*keys, "day").agg(*(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in names))
    in_order = Window.partitionBy(*keys).orderBy("day")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    until = F.coalesce(F.lead("day").over(in_order), F.lit(hi + dt.timedelta(days=1)))
    return daily.select(*keys, "day", F.greatest(F.datediff(until, "day"), F.lit(0)).alias("days"),
                        *(F.sum(name).over(so_far).alias(name) for name in names))


def days_where(condition: Column) -> Column:
    """Number of days in the stretches of a group that meet ``condition``."""
    return F.sum(F.when(condition, F.col("days")).otherwise(0)).cast("long")


def running_counts(counts: DataFrame, keys: Sequence[str], value: str, count: str, band: Column, name: str) -> DataFrame:
    """Adds ``name``: the sum of ``count`` over the key's rows with a lower ``value``.

    ``band`` is an expression that never falls as the value grows. Sums run over the
    bands of a key first and then inside each band, so no task sorts all values of a
    large key.
    """
    banded = counts.withColumn("_band", band)
    earlier = (Window.unboundedPreceding, -1)
    bands = banded.groupBy(*keys, "_band").agg(F.sum(count).alias("_in_band"))
    below = F.sum("_in_band").over(Window.partitionBy(*keys).orderBy("_band").rowsBetween(*earlier))
    bands = bands.select(*(F.col(k).alias(f"_{k}") for k in keys), F.col("_band").alias("_of"), F.coalesce(below, F.lit(0)).alias("_below"))
    within = F.sum(count).over(Window.partitionBy(*keys, "_band").orderBy(value).rowsBetween(*earlier))
    same = F.col("_band") == F.col("_of")
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col(f"_{k}"))
    return banded.withColumn("_within", F.coalesce(within, F.lit(0))).join(bands, same).withColumn(
        name, F.col("_below") + F.col("_within")).drop("_band", "_of", "_below", "_within", *(f"_{k}" for k in keys))
