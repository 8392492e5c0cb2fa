"""Compensation plan context: the reporting window and freeze date of a run.

A run is parameterised by a plan name and a cycle (period) name. They resolve
to one ``comp_plans`` row, whose start (PS), end (PE) and freeze date (FZ)
then bound every other table of the run.

The window is resolved once, to Python dates, and enters every later plan as
literals. That lets Catalyst fold it into the Parquet scans (``PushedFilters``)
instead of joining a one-row context table to every input, and it lets a
partitioned lake prune files by date.
"""

from __future__ import annotations

import dataclasses
import datetime as dt

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from phasekit.functions.dates import months_on_last_day, quarter_start, year_start
from phasekit.sources.tables import Tables

DEFAULT_PLAN_NAME = "Annual Salary Review"
DEFAULT_PERIOD_NAME = "ASR - 2023"
PLAN_LANGUAGE = "US"


@dataclasses.dataclass(frozen=True)
class Plan:
    """A resolved plan cycle. ``found`` is False when no plan row matched;
    every report of such a run is empty."""

    plan_id: int | None
    start: dt.date
    end: dt.date
    freeze: dt.date
    found: bool = True

    @property
    def q_start(self) -> dt.date:
        """First day of the calendar quarter holding the plan start."""
        month = (self.start.month - 1) // 3 * 3 + 1
        return dt.date(self.start.year, month, 1)

    def _months_from_q(self, months: int) -> dt.date:
        q = self.q_start
        total = q.month - 1 + months
        first = dt.date(q.year + total // 12, total % 12 + 1, 1)
        return first - dt.timedelta(days=1)

    @property
    def year_start(self) -> dt.date:
        return dt.date(self.start.year, 1, 1)

    @property
    def q1_end(self) -> dt.date:
        return self._months_from_q(3)

    @property
    def q3_end(self) -> dt.date:
        return self._months_from_q(9)

    @property
    def year_end(self) -> dt.date:
        return self._months_from_q(12)


# Placeholder window for a run whose plan did not resolve; its reports are
# emptied by ``Plan.found`` and never read these dates.
_NO_PLAN = Plan(None, dt.date(1900, 1, 1), dt.date(1900, 1, 1), dt.date(1900, 1, 1), found=False)


def plan_window(
    tables: Tables, plan_name: str | None = None, period_name: str | None = None
) -> DataFrame:
    """The ``comp_plans`` row of the plan and cycle, in the plan language.

    NULL parameters take their defaults; names compare exactly.
    """
    name = plan_name if plan_name is not None else DEFAULT_PLAN_NAME
    period = period_name if period_name is not None else DEFAULT_PERIOD_NAME
    return tables.raw("comp_plans").filter(
        (F.col("language") == PLAN_LANGUAGE)
        & (F.col("plan_name") == name)
        & (F.col("period_name") == period)
    ).select("plan_id", "plan_name", "period_name", "start_date", "end_date", "freeze_date")


def resolve_plan(
    tables: Tables, plan_name: str | None = None, period_name: str | None = None
) -> Plan:
    """Resolves the plan cycle to its dates; fails when several rows match.

    Reads at most two rows of the small, fixed-size plan table.
    """
    rows = plan_window(tables, plan_name, period_name).limit(2).collect()
    if len(rows) > 1:
        raise ValueError(
            f"plan {plan_name or DEFAULT_PLAN_NAME!r} / {period_name or DEFAULT_PERIOD_NAME!r} "
            "matches several plan rows"
        )
    if not rows:
        return _NO_PLAN
    r = rows[0]
    return Plan(r["plan_id"], r["start_date"], r["end_date"], r["freeze_date"])


def cycles(tables: Tables) -> list[Row]:
    """plan_id, period_name, start_date and end_date of every plan cycle. The plan
    table has one row per plan, cycle and language: a few hundred at most."""
    return (
        tables.raw("comp_plans").filter(F.col("language") == PLAN_LANGUAGE)
        .select("plan_id", "period_name", "start_date", "end_date").distinct().collect()
    )


def only_if_found(df: DataFrame, plan: Plan) -> DataFrame:
    """Empties a report whose plan did not resolve (folded away by Catalyst)."""
    return df if plan.found else df.filter(F.lit(False))


def period_bounds(tables: Tables) -> DataFrame:
    """Year start and the ends of the first quarter, third quarter and year of
    every plan cycle, counted from the calendar quarter holding its start."""
    plans = (
        tables.raw("comp_plans")
        .filter(F.col("language") == PLAN_LANGUAGE)
        .select("plan_id", "period_name", "start_date", "end_date", "freeze_date")
    )
    q = quarter_start("start_date")
    return plans.select(
        "plan_id", "period_name", "start_date", "end_date", "freeze_date",
        year_start("start_date").alias("year_start"),
        months_on_last_day(q, 3).alias("q1_end"),
        months_on_last_day(q, 9).alias("q3_end"),
        months_on_last_day(q, 12).alias("year_end"),
    )
