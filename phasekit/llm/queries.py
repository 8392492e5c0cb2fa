"""The corpus operators over whole tables, with production parameters.

Each function takes a session and the folder of the corpus tables. The results
carry ids, counts and digests; the operators' own modules return the texts,
spans and sequences.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from phasekit.llm import (chat, copies, languages, mixture, near_copies, packing, personal, pieces, repair, search,
                          secrets, vectors, warc)
from phasekit.llm.common import cut, table, tokenizer_file, work_folder


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded by SentencePiece and decoded again, with a hash of the
    bytes where its pieces start and end."""
    model = tokenizer_file("piece_bpe_32k.model")
    rows = pieces.encode(table(spark, folder, "documents"), model).select("id", "ids", F.xxhash64("starts", "ends").alias("spans_hash"))
    return pieces.decode(rows, model).select(
        F.col("id").alias("doc_id"),
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"), "spans_hash",
    )


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    pieces_of = packing.pack(table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"), end_id=1)
    return pieces_of.select(
        F.col("id").alias("doc_id"), "start", "length", F.crc32("ids").alias("ids_crc32"),
        "doc_tokens", "sequence_id", "offset",
    )


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are copies of another apart from white space."""
    return copies.mark_copies(table(spark, folder, "documents")).withColumnRenamed("id", "doc_id")


def counted(kinds: list[str]) -> list[Column]:
    """A column with the number of spans of each kind."""

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda span: span["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return [count(kind) for kind in kinds]


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in all documents. A document is the repository and its source the owner."""
    forms = [kind for kind, *_ in secrets.FORMS]
    base = F.filter("spans", lambda span: span["rank"] < len(forms))
    return secrets.find_secrets(table(spark, folder, "documents")).select(
        F.col("id").alias("doc_id"), *counted(forms),
        F.sha2(secrets.listed(base), 256).alias("base_sha256"), secrets.listed(F.col("spans")).alias("spans"),
        F.size(F.filter("spans", lambda span: span["live"])).cast("long").alias("n_live"))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in all documents."""
    forms = personal.KINDS[:4]
    base = F.filter("spans", lambda span: span["rank"] < len(forms))
    return personal.find_personal_data(table(spark, folder, "documents")).select(
        F.col("id").alias("doc_id"), *counted(forms),
        F.sha2(secrets.listed(base), 256).alias("base_sha256"), secrets.listed(F.col("spans")).alias("spans"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of all documents, by a model that saw two thirds of the labels."""
    docs = table(spark, folder, "documents")
    model = languages.learn(docs.where(~languages.held_out("doc_id")), "doc_id", "text", "lang")
    return languages.identify(docs.select("doc_id", "text"), model).select(
        F.col("id").alias("doc_id"), languages.held_out("id").alias("held_out"), F.col("lang").alias("lang_pred"), "score")


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """Conversations formatted for training and read back from their format."""
    rows = chat.read_back(chat.format_conversations(turns, tokenizer_file("byte_bpe_50k.json")))
    turn = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    loss = F.array_join("trained_texts", "")
    return rows.select(
        F.col("id").alias("conv_id"), F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(turn, ""), 256).alias("turns_sha256"),
        F.char_length(loss).cast("long").alias("loss_chars"), F.sha2(loss, 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"))


def archived_records(spark: SparkSession, archives: str) -> DataFrame:
    """Type, size and digest of every page record in a folder of archives whose
    record ids end in a page number."""
    number = "[0-9-]+(?=>$)"
    return warc.read_archives(spark, archives).where(F.col("record_type").isin("response", "revisit")).select(
        F.regexp_extract("record_id", number, 0).cast("long").alias("page_id"), "payload_bytes", "payload_digest",
        "record_type", F.regexp_extract("refers_to", number, 0).cast("long").alias("refers_to"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written to web archives and read back from them."""
    records = table(spark, folder, "pages").select(
        "page_id", F.format_string("<urn:page:%d>", "page_id").alias("record_id"), "url",
        F.lit("2025-01-01T00:00:00Z").alias("date"), F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload"))
    archives = f"{work_folder(spark)}/archives-{uuid.uuid4().hex}"
    warc.write_archives(warc.mark_revisits(records, "page_id"), archives)
    return archived_records(spark, archives)


def near_document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share three quarters of their shingles."""
    return near_copies.group_near_copies(table(spark, folder, "documents")).select(
        F.col("id").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"), "kept")


def near_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links between embeddings with a cosine of 0.9 or more, and their components."""
    return vectors.link_vectors(table(spark, folder, "embeddings")).select(
        F.col("id").alias("vec_id"), "n_links", F.col("component").alias("component_id"),
        (F.col("id") == F.col("component")).alias("kept"))


def documents_of_items(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that share most with each benchmark item."""
    return search.rank_documents(table(spark, folder, "documents"), table(spark, folder, "benchmark")).select(
        F.col("item").alias("item_id"), "rank", F.col("id").alias("doc_id"), "score")


def repaired_conversations(turns: DataFrame) -> DataFrame:
    """What was wrong with each conversation, the edits that repair it, and a digest
    of the result."""
    found = repair.inspect(turns)
    planned = cut(repair.plan_edits(found))
    counts = found.groupBy(F.col("id").alias("conv_id")).agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps"),
        *(F.count_if(F.col("fault") == fault).alias(fault) for fault in ("blank", "duplicate", "truncated")))
    repaired = repair.digests(repair.apply_edits(found, planned)).withColumnRenamed("id", "repaired_id")
    return counts.join(planned, F.col("conv_id").eqNullSafe(F.col("id"))).join(
        repaired, F.col("conv_id").eqNullSafe(F.col("repaired_id")), "left").select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit",
        F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How often a mix of one and a half times the corpus takes each document's words.
    Sources weigh 3, 1 and 2 in turn."""
    measured = mixture.measure(table(spark, folder, "documents"))
    sources = mixture.weigh(measured, [3, 1, 2])
    taken = mixture.mix(measured, sources).groupBy("row").agg(F.sum("words").alias("taken"))
    of = sources.select(F.col("source").alias("of"), F.col("size").alias("source_size"), "target")
    return measured.join(of, F.col("source").eqNullSafe(F.col("of"))).join(taken, "row", "left").select(
        F.col("id").alias("doc_id"), "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"))
