"""Ranked search against scoring every document. All rows are made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from phasekit.llm import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def found(text: str | None) -> list[str]:
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def score_all(docs: list, items: dict, top: int) -> list[tuple]:
    counts = [(k, Counter(found(text))) for k, text in docs]
    counts = [(k, own) for k, own in counts if own]
    total = sum(own.total() for _, own in counts)
    having = Counter(term for _, own in counts for term in own)
    ranked = []
    for item, texts in items.items():
        weights = {t: math.floor(1000 * math.log((2 * len(counts) + 2) / (2 * having[t] + 1))) for text in texts for t in found(text)}
        scores = []
        for k, own in counts:
            damping = 10 + 90 * own.total() * len(counts) // total
            score = sum(w * (10**9 * own[t] // (1000 * own[t] + 8 * damping)) for t, w in weights.items() if t in own)
            scores += [(-score, k is None, k)] * (score > 0)
        ranked += [(item, rank, k, -score) for rank, (score, _, k) in enumerate(sorted(scores, key=str if None in docs else None)[:top], 1)]
    return ranked


def test_empty_tables_and_null_ids(spark):
    docs = spark.createDataFrame([(None, "one two"), ("b", "one two"), ("a", "one two"), ("c", "three")], "doc_id string, text string")
    items = spark.createDataFrame([(1, "one")], "item_id int, text string")
    assert [(r.rank, r.id) for r in search.rank_documents(docs, items).orderBy("rank").collect()] == [(1, "a"), (2, "b"), (3, None)]
    assert search.rank_documents(docs.limit(0), items).count() == 0
    assert search.rank_documents(docs, items.limit(0)).count() == 0
