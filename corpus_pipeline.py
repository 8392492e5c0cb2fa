"""Turns raw documents into packed training sequences, stage by stage.

Each stage takes the documents that the one before kept and is written before the
next one starts, so that a lost executor costs a part of one stage.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phasekit.llm import copies, languages, near_copies, packing, personal
from phasekit.llm.common import table, tokenizer_file, work_folder

#: Documents whose words are less likely than this, on average, to be of any known
#: language are not kept.
LEAST_CERTAINTY = 0.4


def in_known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps documents whose words belong to languages that the labels name, also to
    several of them. Without labels no language is known, and all documents stay."""
    model = languages.learn(docs, "doc_id", "text", "lang")
    if model is None:
        return docs
    found = languages.identify(docs, model)
    return found.where((F.col("lang") != languages.UNKNOWN) & (F.col("certainty") >= LEAST_CERTAINTY)).select("row.*")


def keyed(docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` in ``doc``, and a ``key`` for each row, which is unique and
    sorts by document id, null ids last. Ids may be null or repeated, so the copy stages
    decide on rows; a row's place in its file names it."""
    missing = F.when(F.col("doc_id").isNull(), 1)  # null sorts before 1
    place = F.struct("_metadata.file_name", "_metadata.row_index")
    try:
        return docs.select(F.struct(missing.alias("missing"), "doc_id", place.alias("place")).alias("key"), F.struct(docs.columns).alias("doc"))
    except AnalysisException:  # rows that come from no file are written to one first
        written = f"{work_folder(docs.sparkSession)}/documents-{uuid.uuid4().hex}"
        docs.write.parquet(written)
        return keyed(docs.sparkSession.read.parquet(written))


def only_kept(rows: DataFrame, marked: DataFrame) -> DataFrame:
    return rows.join(marked.where("kept").select(F.col("id").alias("key")), "key", "left_semi").select("doc.*")


def without_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of those that are equal apart from white space."""
    rows = keyed(docs)
    return only_kept(rows, copies.mark_copies(rows.select("key", "doc.text"), "key"))


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of near copies."""
    rows = keyed(docs)
    return only_kept(rows, near_copies.group_near_copies(rows.select("key", "doc.text"), "key"))


def without_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps all documents, with personal data in their texts replaced."""
    return personal.mask_personal_data(docs).withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token sequences of 2048 with all documents in them."""
    return packing.pack(docs, tokenizer_file("word_bpe_49k.json"), end_id=1)


STAGES = [
    ("language", in_known_language),
    ("exact copies", without_copies),
    ("near copies", without_near_copies),
    ("personal data", without_personal_data),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over ``documents``; their tables go to a new folder under the shared one."""
    base = f"{work_folder(spark)}/corpus-{uuid.uuid4().hex}"
    docs = table(spark, folder, "documents")
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, folder).write.parquet(f"{base}/stage{number}")
        docs = spark.read.parquet(f"{base}/stage{number}")
    return docs
