"""The stages that turn documents into training sequences. All rows are made up for the tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline


WORDS = {"en": "the of and with from house", "de": "der und nicht haus mit von", "fr": "le et avec maison dans pour", "es": "el casa con para los pero"}


def sentence(lang: str, n: int) -> str:
    words = WORDS[lang].split()
    return " ".join(words[k * 7 % len(words)] for k in range(n))


def labelled(spark):
    rows = [(k, sentence(lang, 20 + k), lang) for k, lang in enumerate(list(WORDS) * 20)]
    rows += [(900, " ".join(sentence(lang, 30) for lang in WORDS), None), (901, "12 34", None), (None, None, None)]
    return spark.createDataFrame([(*row, "src", 9, "clash") for row in rows],
                                 "doc_id long, text string, lang string, source string, n_chars int, row string")


def test_mixed_languages_stay_and_texts_without_letters_go(spark):
    docs = labelled(spark)
    kept = corpus_pipeline.in_known_language(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [*range(80), 900]
    assert corpus_pipeline.in_known_language(spark, docs.withColumn("lang", F.lit(None).cast("string")), "").count() == 83


def test_all_stages(spark, tmp_path):
    docs = labelled(spark)
    wanted = docs.where("doc_id >= 900").union(docs.where("doc_id < 4")).union(docs.where("doc_id < 4"))
    mail = docs.where("doc_id = 70").withColumn("text", F.concat("text", F.lit(" someone@example.test " * 2)))
    wanted.union(docs.where("doc_id BETWEEN 40 AND 79")).union(mail).write.parquet(str(tmp_path / "documents.parquet"))
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {0, 1, 2, 3, 900} <= {p.id for p in pieces} and 901 not in {p.id for p in pieces}
    assert all(p.offset + p.length <= 2048 for p in pieces)
    assert sum(p.id == 0 for p in pieces) == 1
