"""Text column expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def blank_to_null(c: Column | str) -> Column:
    """The empty string as NULL; every other text, blanks included, as stored."""
    c = F.col(c) if isinstance(c, str) else c
    return F.nullif(c, F.lit(""))


def blanks_to_null(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Applies :func:`blank_to_null` to the given, or all, string columns."""
    names = columns or [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    return df.withColumns({n: blank_to_null(n) for n in names})


def like_pattern(pattern: str) -> str:
    """A LIKE pattern with only ``%`` and ``_`` special: backslashes are literal."""
    return pattern.replace("\\", "\\\\")


def concat_key(cols: list[Column | str]) -> Column:
    """Concatenates values of mixed types into one text key, a NULL counting
    as empty text; a key of only NULLs is NULL."""
    parts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in cols]
    return F.nullif(F.concat_ws("", *parts), F.lit(""))


def as_id(c: Column | str) -> Column:
    """An id held as digits in text (a lookup code, a category suffix) as a
    long, so it compares with numeric ids; other text gives NULL."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c.rlike("^[0-9]+$"), c.cast("long"))
