"""Row filters driven by report parameters."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from phasekit.functions.text import like_pattern

# Management-tier groups a phasing run can be restricted to, as the tier codes
# each one covers. "ToutCollab" stands for staff without any tier.
SITUATION_GROUPS: dict[str, tuple[str, ...]] = {
    "PI": ("C3a", "C3b", "C3c", "C3d", "C4", "C5", "C6", "C7", "C8", "C9",
           "C10", "C11", "C12", "C13", "C14", "C15"),
    "DIR": ("DG", "DGA", "DR"),
    "C1": ("C1",),
    "C2": ("C2",),
}
NO_SITUATION_GROUP = "ToutCollab"


def optional_isin(c: Column | str, values: Sequence | None) -> Column:
    """Membership in ``values``; always true when no values are given."""
    c = F.col(c) if isinstance(c, str) else c
    if values is None:
        return F.lit(True)
    return c.isin(list(values))


def in_situation_groups(situation: Column | str, groups: Sequence[str] | None) -> Column:
    """True when the tier falls in one of the chosen groups; always true when unset."""
    s = F.col(situation) if isinstance(situation, str) else situation
    if groups is None:
        return F.lit(True)
    unknown = set(groups) - set(SITUATION_GROUPS) - {NO_SITUATION_GROUP}
    if unknown:
        raise ValueError(f"unknown situation groups: {sorted(unknown)}")
    cond = F.lit(False)
    codes = sorted({code for g in groups if g in SITUATION_GROUPS for code in SITUATION_GROUPS[g]})
    if codes:
        cond = cond | s.isin(codes)
    if NO_SITUATION_GROUP in groups:
        cond = cond | s.isNull()
    return cond


def situation_group(situation: Column | str, other: str) -> Column:
    """The group a tier belongs to; ``other`` for tiers in none."""
    s = F.col(situation) if isinstance(situation, str) else situation
    group = F.when(s.isNull(), NO_SITUATION_GROUP)
    for name, codes in SITUATION_GROUPS.items():
        group = group.when(s.isin(list(codes)), name)
    return group.otherwise(other)


def matches_pattern(c: Column | str, pattern: str | None) -> Column:
    """Case-sensitive LIKE with ``%`` and ``_`` only; unset means everything."""
    c = F.col(c) if isinstance(c, str) else c
    return c.like(like_pattern(pattern if pattern is not None else "%"))


def gate(df: DataFrame, settings: DataFrame, condition: Column | None = None) -> DataFrame:
    """Passes every row of ``df`` when ``settings`` has a row meeting
    ``condition`` (any row when None), and no row otherwise.

    At most one settings row is kept and broadcast, so the gate costs one tiny
    broadcast whatever the size of either input.
    """
    chosen = settings if condition is None else settings.filter(condition)
    one = F.broadcast(chosen.limit(1).select(F.lit(1).alias("_gate")))
    return df.join(one, F.lit(True), "left_semi")
