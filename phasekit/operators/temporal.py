"""Operators for effective-dated tables.

Each function is DataFrame in, DataFrame out, built from joins, windows and
filters that Catalyst plans and Tungsten runs; none leaves the JVM.

Scale notes that hold for every operator here:

* Range joins always carry an equality key (person, assignment, ...), so
  Spark plans a hash or sort-merge join with the date test as a residual
  instead of a nested loop.
* "Latest per key" uses ``rank() == 1``. Spark inserts a partial
  ``WindowGroupLimit`` below the exchange, so each map task forwards only
  its own top rows per key: a hot key is cut down before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from phasekit.functions.dates import end_or_open


def _cols(names: Sequence[str | Column]) -> list[Column]:
    return [F.col(n) if isinstance(n, str) else n for n in names]


def latest_per_key(df: DataFrame, keys: Sequence[str], date: str) -> DataFrame:
    """Rows whose ``date`` is their key's greatest; ties all kept.

    Rows with a NULL date never qualify, as with a comparison to ``max``.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(date).desc())
    return (
        df.filter(F.col(date).isNotNull())
        .withColumn("_rank", F.rank().over(w))
        .filter(F.col("_rank") == 1)
        .drop("_rank")
    )


def earliest_per_key(df: DataFrame, keys: Sequence[str], date: str) -> DataFrame:
    """Rows whose ``date`` is their key's smallest; ties all kept."""
    w = Window.partitionBy(*keys).orderBy(F.col(date).asc())
    return (
        df.filter(F.col(date).isNotNull())
        .withColumn("_rank", F.rank().over(w))
        .filter(F.col("_rank") == 1)
        .drop("_rank")
    )


def first_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """Exactly one row per group: the first in ``order`` (a total order)."""
    w = Window.partitionBy(*keys).orderBy(*_cols(order))
    return (
        df.withColumn("_row", F.row_number().over(w))
        .filter(F.col("_row") == 1)
        .drop("_row")
    )


def flag_latest(df: DataFrame, keys: Sequence[str], date: str, name: str = "is_latest") -> DataFrame:
    """Adds a Y/N column: Y on every row at its key's greatest date."""
    latest = F.max(date).over(Window.partitionBy(*keys))
    return df.withColumn(name, F.when(F.col(date) == latest, "Y").otherwise("N"))


def point_in_time_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[tuple[str, str]],
    at: Column,
    start: str,
    end: str,
    how: str = "inner",
) -> DataFrame:
    """Joins each left row to the right versions valid on ``at``.

    ``on`` pairs left and right key columns; ``start`` and ``end`` are the right
    side's closed validity interval, a NULL end being open. ``right`` must be
    aliased ``r`` and ``left`` aliased ``l``.
    """
    cond = [F.col(f"l.{lk}") == F.col(f"r.{rk}") for lk, rk in on]
    cond.append((F.col(f"r.{start}") <= at) & (at <= end_or_open(F.col(f"r.{end}"))))
    return left.join(right, on=_and(cond), how=how)


def all_prior_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[tuple[str, str]],
    at: Column,
    date: str,
    how: str = "left",
) -> DataFrame:
    """Joins each left row to every right event dated on or before ``at``.

    Not an as-of join: all earlier events match, not only the latest.
    """
    cond = [F.col(f"l.{lk}") == F.col(f"r.{rk}") for lk, rk in on]
    cond.append(F.col(f"r.{date}") <= at)
    return left.join(right, on=_and(cond), how=how)


def neighbours(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    prev: dict[str, Column | str] | None = None,
    nxt: dict[str, Column | str] | None = None,
) -> DataFrame:
    """Adds values of the previous and next row within each key.

    ``prev`` and ``nxt`` map new column names to the value to read there.
    """
    w = Window.partitionBy(*keys).orderBy(*_cols(order))
    cols: dict[str, Column] = {}
    for name, value in (prev or {}).items():
        cols[name] = F.lag(_cols([value])[0]).over(w)
    for name, value in (nxt or {}).items():
        cols[name] = F.lead(_cols([value])[0]).over(w)
    return df.withColumns(cols)


def drop_sandwiched(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    start: str,
    end: str,
) -> DataFrame:
    """Drops a row that shares its start with the previous row and its end
    with the next one. NULL never equals, and the first and last row of a key
    are always kept."""
    w = Window.partitionBy(*keys).orderBy(*_cols(order))
    sandwiched = (F.lag(start).over(w) == F.col(start)) & (F.lead(end).over(w) == F.col(end))
    return (
        df.withColumn("_sandwiched", F.coalesce(sandwiched, F.lit(False)))
        .filter(~F.col("_sandwiched"))
        .drop("_sandwiched")
    )


def unpivot_slots(
    df: DataFrame,
    ids: Sequence[str],
    slots: Sequence[tuple[int, str, str]],
    value: str = "value",
    date: str = "value_date",
    extra: dict[int, Column] | None = None,
) -> DataFrame:
    """Turns (value, date) column pairs into one row per filled slot.

    ``slots`` lists (slot number, value column, date column). A slot gives a
    row when both its value and date are non-NULL. ``extra`` may attach a
    per-slot Boolean column named ``slot_ok``. One scan, no union.
    """
    structs = []
    for number, vcol, dcol in slots:
        fields = [F.lit(number).alias("slot"), F.col(vcol).alias(value), F.col(dcol).alias(date)]
        if extra is not None:
            fields.append(extra[number].alias("slot_ok"))
        structs.append(F.struct(*fields))
    return (
        df.select(*ids, F.inline(F.array(*structs)))
        .filter(F.col(value).isNotNull() & F.col(date).isNotNull())
    )


def last_running(
    df: DataFrame, name: str, value: str, keys: Sequence[str], order: Sequence[str], ties: Sequence[str] = ()
) -> DataFrame:
    """``value`` of the current row's last peer within each key: the running frame
    up to the current row, with the rows that are equal in ``order``, which is what
    a LAST_VALUE with no explicit frame returns. ``ties`` order such rows, NULLs
    first, then ``value`` does."""
    w = (Window.partitionBy(*keys).orderBy(*order)
         .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    return df.withColumn(name, F.max(F.struct(*order, *ties, F.col(value).alias("_value"))).over(w)["_value"])


def lead_global(df: DataFrame, name: str, value: str, order: Sequence[str], bucket: Column) -> DataFrame:
    """The next row's ``value`` over the whole table in ``order`` (a total
    order of ascending columns), without a window over one partition.

    ``bucket`` cuts the order into ranges: an expression that never falls along
    ``order`` and takes few values, such as the month of a leading date. A
    window per range gives the next value inside it, and each range's last row
    takes the first value of the next range. Ranges come from the rows alone,
    so every evaluation of the plan, also after a lost executor, agrees on them.
    """
    w = Window.partitionBy("_range").orderBy(*[F.col(c).asc_nulls_last() for c in order])
    within = df.withColumn("_range", bucket).withColumns({
        "_next": F.lead(value).over(w), "_pos": F.row_number().over(w), "_last": F.lead(F.lit(1)).over(w).isNull(),
    })
    firsts = within.filter(F.col("_pos") == 1).select("_range", F.col(value).alias("_first"))
    linked = firsts.select(
        F.col("_range").alias("_of"), F.lead("_first").over(Window.orderBy(F.col("_range").asc_nulls_last())).alias("_following")
    )
    out = within.join(linked, F.col("_range").eqNullSafe(F.col("_of")), "left")
    return out.withColumn(
        name, F.when(F.col("_last"), F.col("_following")).otherwise(F.col("_next"))
    ).drop("_range", "_of", "_next", "_pos", "_last", "_following")


def newest_first_number(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], name: str = "row_num"
) -> DataFrame:
    """Numbers rows within each key, 1 being the first in ``order``."""
    w = Window.partitionBy(*keys).orderBy(*_cols(order))
    return df.withColumn(name, F.row_number().over(w))


CAMPAIGN = "Campagne"
DEBUG = "Debug"


def check_mode(mode: str) -> str:
    if mode not in (CAMPAIGN, DEBUG):
        raise ValueError(f"unknown mode {mode!r}: expected {CAMPAIGN!r} or {DEBUG!r}")
    return mode


def keep_for_mode(df: DataFrame, mode: str, row_num: str = "row_num") -> DataFrame:
    """Campaign mode drops each key's newest row (row number 1); debug keeps all."""
    if check_mode(mode) == CAMPAIGN:
        return df.filter(F.col(row_num) != 1)
    return df


def union_distinct(*dfs: DataFrame) -> DataFrame:
    """Union by column name with each distinct row once."""
    out = dfs[0]
    for other in dfs[1:]:
        out = out.unionByName(other)
    return out.distinct()


def _and(conds: Sequence[Column]) -> Column:
    out = conds[0]
    for c in conds[1:]:
        out = out & c
    return out
