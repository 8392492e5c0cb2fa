"""Load jobs: raw extracts in, clean tables out.

A load reads an extract with its declared schema, normalises it (empty text
to NULL, open ends to 4712-12-31, re-sent copies once) and writes the result
as Parquet to a new folder. It returns the written table, so whatever is
built on it starts from durable files rather than from the lineage of the
load: a lost executor then costs a re-read, not a re-run.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from phasekit.sources.tables import clean_table, read_table


def configured_shared_dir(spark: SparkSession) -> str | None:
    """The cluster's shared working folder (``spark.checkpoint.dir``), if set."""
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    return folder.rstrip("/") if folder else None


def shared_dir(spark: SparkSession) -> str:
    """Where load jobs write when no folder is given: the shared working
    folder, else the session's warehouse folder (shared storage on a
    cluster, like every managed table)."""
    folder = configured_shared_dir(spark)
    if folder:
        return folder
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` to a new folder in the shared working folder and returns
    the written table, cutting the lineage of a long plan: later stages, and
    their retries after a lost executor, restart from these files.

    Without a configured shared folder the plan is returned unchanged.
    """
    folder = configured_shared_dir(df.sparkSession)
    return df if folder is None else write_new(df, name, folder)


def new_folder(spark: SparkSession, name: str, out_dir: str | None = None) -> str:
    """A path not used before, under ``out_dir`` (default: :func:`shared_dir`)."""
    return f"{(out_dir or shared_dir(spark)).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def write_new(df: DataFrame, name: str, out_dir: str | None = None) -> DataFrame:
    """Writes ``df`` to a new folder and returns the written table."""
    target = new_folder(df.sparkSession, name, out_dir)
    df.write.mode("errorifexists").parquet(target)
    return df.sparkSession.read.parquet(target)


def load_table(spark: SparkSession, root: str, name: str, out_dir: str | None = None) -> DataFrame:
    """Cleans one extract and writes it to a new folder under ``out_dir``
    (default: :func:`shared_dir`); returns the written table."""
    return write_new(clean_table(read_table(spark, root, name), name), f"clean-{name}", out_dir)


def export(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "errorifexists") -> None:
    """Writes a report to ``path`` as Parquet, CSV (with a header) or JSON."""
    writer = df.write.mode(mode)
    if fmt == "csv":
        writer = writer.option("header", "true")
    elif fmt not in ("parquet", "json"):
        raise ValueError(f"unsupported format {fmt!r}")
    writer.format(fmt).save(path)
