"""Access to the extracts of one environment, as raw rows or as clean tables.

``Tables`` hands out three views of every extract:

* ``raw(name)``: the file as delivered, read with its declared schema;
* ``rows(name)``: each distinct row once, values untouched. Catalogue-style
  queries that promise to copy values "as stored" start from here;
* ``clean(name)``: the normalised table the phasing report runs on: empty
  strings as NULL, open ends as 4712-12-31, re-sent copies once.

``get(name)`` picks ``clean`` or ``rows`` by the mode the object was built
with, so one set of report builders serves both audiences.

The same DataFrame object is returned for repeated requests, so one report
that reads a table in several roles shares one scan and, where Spark can,
one exchange.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from phasekit.functions.dates import open_date
from phasekit.functions.text import blanks_to_null
from phasekit.sources.schemas import CHECKED, COPY_KEY, MAY_REPEAT_ROWS, OPEN_END_COLUMN, SCHEMAS


def read_table(spark: SparkSession, root: str, name: str, part: str = "") -> DataFrame:
    """Reads ``{root}/{name}.parquet``, or one part of it, with the table's declared schema.

    Fails if the file lacks a declared column or holds it with another type,
    which Spark would otherwise read as NULL or fail on much later.
    """
    path = f"{root.rstrip('/')}/{name}.parquet/{part}".rstrip("/")
    found = {field.name: field.dataType for field in spark.read.parquet(path).schema}
    wrong = [field.name for field in SCHEMAS[name] if found.get(field.name) != field.dataType]
    if wrong:
        raise ValueError(f"{path}: columns missing or of another type: {', '.join(wrong)}")
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def distinct_rows(df: DataFrame, name: str) -> DataFrame:
    """Each distinct row once, for tables whose extracts may repeat rows.

    Where equal values of one column mark copies and that column is read,
    rows are de-duplicated on it alone: the shuffle carries one key, and
    columns no report reads are pruned from the scan.
    """
    if name not in MAY_REPEAT_ROWS:
        return df
    key = COPY_KEY.get(name)
    if key is not None and key in df.columns:
        return df.dropDuplicates([key])
    return df.distinct()


def clean_table(df: DataFrame, name: str) -> DataFrame:
    """Normalises one extract: empty text to NULL, open ends closed, copies once."""
    out = blanks_to_null(df)
    end = OPEN_END_COLUMN.get(name)
    if end in out.columns:
        out = out.withColumn(end, F.coalesce(F.col(end), open_date()))
    return distinct_rows(out, name)


class Tables:
    """The extracts of one environment, rooted at a folder of Parquet files."""

    def __init__(self, spark: SparkSession, root: str, cleaned: bool = False, sound: str | None = None):
        """``sound`` names a folder of checked extracts; tables found there are read
        without the rows that broke a rule."""
        self.spark = spark
        self.root = root
        self.cleaned = cleaned
        self.sound = sound
        self._cache: dict[tuple[str, str], DataFrame] = {}

    def _read(self, name: str) -> DataFrame:
        if self.sound is not None and name in CHECKED:
            return read_table(self.spark, self.sound, name, "state=sound")
        return read_table(self.spark, self.root, name)

    def _get(self, kind: str, name: str) -> DataFrame:
        key = (kind, name)
        if key not in self._cache:
            raw = self._read(name)
            if kind == "raw":
                df = raw
            elif kind == "rows":
                df = distinct_rows(raw, name)
            else:
                df = clean_table(raw, name)
            self._cache[key] = df
        return self._cache[key]

    def raw(self, name: str) -> DataFrame:
        return self._get("raw", name)

    def rows(self, name: str) -> DataFrame:
        return self._get("rows", name)

    def clean(self, name: str) -> DataFrame:
        return self._get("clean", name)

    def count_rows(self, *names: str) -> int:
        """Rows of some extracts as delivered. Parquet files state theirs, so no column is read."""
        every = [self.raw(name).select(F.lit(1)) for name in names]
        return functools.reduce(DataFrame.union, every).count()

    def narrow(self, name: str, columns: list[str], where: Column | None = None) -> DataFrame:
        """The distinct values of a few columns, read and shuffled without the
        others (normalised as ``get`` would in cleaned mode).

        Use it where the reader ignores how often a row repeats (semi-joins,
        distinct results, maxima), or where ``columns`` include a key whose
        equal rows are whole copies: then it equals ``get(name)`` projected.
        """
        return self._chosen(self._read(name), name, where, columns)

    def get(self, name: str, where: Column | None = None, among: DataFrame | None = None) -> DataFrame:
        """The clean table in cleaned mode, else the distinct raw rows.

        ``where`` restricts the rows as delivered, so that the scan applies it and
        only what it leaves is cleaned and shuffled. Copies are whole rows, so
        none changes the result. It must read a missing end as open and must not
        ask for empty text.

        ``among`` restricts them further, to rows whose values in its columns (ids)
        are among its rows. Copies share their ids, so the shuffle that brings both
        tables together also brings copies together, and rows move once.
        """
        if where is not None or among is not None:
            found = self._read(name)
            if where is not None:
                found = found.filter(where)
            if among is not None:
                found = found.join(among, among.columns, "left_semi").select(*found.columns)
            return self._chosen(found, name)
        return self.clean(name) if self.cleaned else self.rows(name)

    def _chosen(self, df: DataFrame, name: str, where: Column | None = None, columns: list[str] | None = None) -> DataFrame:
        if where is not None:
            df = df.filter(where)
        if columns is not None:
            df = df.select(*columns)
        return clean_table(df, name) if self.cleaned else distinct_rows(df, name)
