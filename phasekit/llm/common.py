"""Helpers shared by the corpus operators."""

from __future__ import annotations

import os
import tempfile
from collections.abc import Callable, Hashable, Iterable, Iterator
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

T = TypeVar("T")

#: The ASCII white space that separates words and is ignored in comparisons.
SPACES = r"[\x20\x09-\x0D]+"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def whole(text: str | Column) -> Column:
    """A text column in which null counts as the empty text."""
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))


def work_folder(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    A session without one (a single-machine test) gets a new temporary folder.
    """
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not folder:
        if not context.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        folder = tempfile.mkdtemp(prefix="corpus-work-")
    if not context.getCheckpointDir():
        context.setCheckpointDir(folder)
    return folder.rstrip("/")


def cut(df: DataFrame) -> DataFrame:
    """Writes ``df`` to the shared folder and reads it from there: what follows,
    and any repeat after a lost executor, starts from those files. Spark removes
    them once nothing refers to them if its checkpoint cleaning is on."""
    work_folder(df.sparkSession)
    return df.checkpoint()


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """A vocabulary file's content, read once on the driver; jobs carry it to
    the executors, which need no copy of the file. ``folder`` defaults to the
    environment variable TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


_held: dict = {}


def remembered(key: Hashable, make: Callable[[], T]) -> T:
    """What ``make`` returns, kept in this Python worker for later calls with the same
    key. Only one thing is kept: Spark hands its workers from stage to stage, and each
    operator lets go of the tokenizer and the words that the one before it held."""
    if key not in _held:
        _held.clear()
        _held[key] = make()
    return _held[key]


def in_slices(batches: Iterable[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """Arrow batches of at most ``rows`` rows, so that what a task makes of one
    batch stays small beside long texts."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)
