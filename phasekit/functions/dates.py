"""Date column expressions shared by the reports.

All of them are native Spark expressions, so they stay inside whole-stage
code generation, and conditions test plain columns, so that scans can apply them. Effective-dated versions are valid over a closed day
interval, and an end of 4712-12-31 (``OPEN``) means the version never ends.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# "No end" sentinel used by the source systems for open versions.
OPEN = dt.date(4712, 12, 31)


def open_date() -> Column:
    return F.lit(OPEN)


def end_or_open(end: Column | str) -> Column:
    """The end of a version, with a missing end read as open."""
    return F.coalesce(_c(end), open_date())


def valid_on(at: Column | str, start: Column | str, end: Column | str) -> Column:
    """True when ``at`` lies in the closed interval [start, end], NULL end open."""
    at, end = _c(at), _c(end)
    return (_c(start) <= at) & (end.isNull() | (at <= end))


def overlaps(start: Column | str, end: Column | str, lo, hi) -> Column:
    """True when [start, end] touches the window [lo, hi]; a NULL end is open."""
    end = _c(end)
    return (_c(start) <= _lit(hi)) & (end.isNull() | (end >= _lit(lo)))


def quarter_start(d: Column | str) -> Column:
    return F.trunc(_c(d), "quarter")


def year_start(d: Column | str) -> Column:
    return F.trunc(_c(d), "year")


def months_on_last_day(first_of_month: Column, months: int) -> Column:
    """Day before ``first_of_month`` plus ``months`` months, kept on a month end.

    Counting from the first of the month and stepping back one day keeps the
    result on the last day of its month, which is what period ends need.
    """
    return F.date_sub(F.add_months(first_of_month, months), 1)


def shift_months(d: Column | str, months: int) -> Column:
    """``d`` plus ``months`` months, a month end staying a month end.

    Spark's ``add_months`` maps 30 June plus six months to 30 December; HR
    period arithmetic expects 31 December, so month ends are re-anchored.
    """
    d = _c(d)
    moved = F.add_months(d, months)
    return F.when(d == F.last_day(d), F.last_day(moved)).otherwise(moved)


def period_last_second(d: Column | str, months: int) -> Column:
    """The last second (23:59:59) of the day before ``d`` plus ``months``
    months, as a timestamp without time zone: a period end with a time."""
    start_next = F.add_months(_c(d), months).cast("timestamp_ntz")
    return start_next - F.expr("INTERVAL 1 SECOND")


def parse_day_month_year(text: Column | str) -> Column:
    """Parses day/month/year text such as 31/12/4712 into a date."""
    return F.to_date(_c(text), "dd/MM/yyyy")


def presence_days(start: Column | str, end: Column | str) -> Column:
    """Calendar days from start to end, both counted."""
    return (F.datediff(_c(end), _c(start)) + F.lit(1)).cast("int")


def day_month_year(d: Column | str) -> Column:
    """Renders the date part as 05-MAY-2022 (English upper-case month)."""
    return F.upper(F.date_format(_c(d), "dd-MMM-yyyy"))


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def _lit(x) -> Column:
    return x if isinstance(x, Column) else F.lit(x)
