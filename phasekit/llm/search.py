"""Ranks documents by the words they share with each of a set of items.

A document's score for an item is a sum over the item's terms: rare terms count
more, repeats count ever less, and long documents need more of them. Every
document is scored against every item, in two steps:

1. One pass over the texts keeps, for each document, its length and how often it
   holds the items' terms. Corpus statistics come from these small rows.
2. Each task takes its documents block by block. A bitmap over an item's terms
   says which of them a document holds, and documents with equal bitmaps form a
   group. No document scores more than its group's terms can add at most, so the
   groups are scored from the highest bound down until the bound falls below
   the scores already found.

Only the best few documents of each task and item are shuffled.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from phasekit.llm.common import cut, in_slices, whole

#: Letters, digits and everything beyond ASCII belong to terms; A-Z are lower-cased.
TERM_BYTES = bytes(
    (c + 32 if 65 <= c <= 90 else c) if c >= 128 or chr(c).isalnum() else 32 for c in range(256))
#: Text of the items that one pass over the documents serves. More items take more
#: passes, so that their terms always fit in a task.
PASS_BYTES = 16 << 20
#: Documents whose bitmaps are compared at a time.
BLOCK = 4096


def terms(text: bytes) -> list[bytes]:
    """All terms of a UTF-8 text, in order."""
    return text.translate(TERM_BYTES).split()


def count_terms(docs: DataFrame, vocabulary: dict[bytes, int], id_col: str, text_col: str) -> DataFrame:
    """``id``, ``size`` (terms with repeats), and the numbers (``terms``) and
    ``counts`` of those in ``vocabulary``, for each document with a term."""
    rows = docs.select(F.col(id_col).alias("id"), F.encode(whole(text_col), "UTF-8").alias("text"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            sizes, numbers, counts = [], [], []
            for text in batch.column(1):
                found = terms(text.as_py())
                held = Counter(filter(vocabulary.__contains__, found))
                sizes.append(len(found))
                numbers.append([vocabulary[term] for term in held])
                counts.append(list(held.values()))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(numbers, pa.list_(pa.int32())),
                 pa.array(counts, pa.list_(pa.int64()))], names=["id", "size", "terms", "counts"])

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, size long, terms array<int>, counts array<long>").where("size > 0")


class Item:
    """An item's terms with a weight, and the best documents found so far."""

    def __init__(self, numbers: list[int], weights: np.ndarray):
        self.numbers = np.array([n for n in numbers if weights[n] > 0], np.int64)
        self.weights = weights[self.numbers]
        self.scores, self.ids = np.zeros(0, np.int64), []


class Block:
    """The occurrences of terms in some documents, ordered by term."""

    def __init__(self, sizes: np.ndarray, lengths: np.ndarray, numbers: np.ndarray, counts: np.ndarray, documents: int, total: int):
        doc = np.repeat(np.arange(len(sizes)), lengths)
        damping = 10 + 90 * sizes * documents // total
        order = np.argsort(numbers, kind="stable")
        self.size, self.numbers, self.docs = len(sizes), numbers[order], doc[order]
        self.parts = (1_000_000_000 * counts // (1000 * counts + 8 * damping[doc]))[order]

    def search(self, item: Item, top: int) -> tuple[np.ndarray, np.ndarray]:
        """Places and scores of the documents that can be among the item's ``top``."""
        starts = np.searchsorted(self.numbers, item.numbers)
        ends = np.searchsorted(self.numbers, item.numbers, "right")
        masks = np.zeros((self.size, -(-len(starts) // 8)), np.uint8)
        most = np.zeros(len(starts), np.int64)
        for k, (start, end) in enumerate(zip(starts, ends, strict=True)):
            if start < end:
                masks[self.docs[start:end], k // 8] |= 128 >> k % 8
                most[k] = item.weights[k] * self.parts[start:end].max()
        with_terms = np.flatnonzero(masks.any(axis=1))
        if not len(with_terms):
            return with_terms, np.zeros(0, np.int64)
        keys = masks[with_terms].view(f"V{masks.shape[1]}").ravel()
        _, first, group = np.unique(keys, return_index=True, return_inverse=True)
        bounds = np.unpackbits(masks[with_terms[first]], axis=1, count=len(starts)) @ most

        # Documents in the order of their groups' bounds, scored in growing steps.
        order = np.argsort(-bounds[group], kind="stable")
        least = item.scores[-1] if len(item.scores) == top else 1
        places, scores, done, step = [], [], 0, 4 * top
        while done < len(order) and bounds[group[order[done]]] >= least:
            now = np.sort(with_terms[order[done:done + step]])
            found = np.zeros(len(now), np.int64)
            wanted = np.full(self.size, -1)
            wanted[now] = np.arange(len(now))
            for weight, start, end in zip(item.weights, starts, ends, strict=True):
                at = wanted[self.docs[start:end]]
                found[at[at >= 0]] += weight * self.parts[start:end][at >= 0]
            places.append(now)
            scores.append(found)
            reached = np.concatenate([item.scores, *scores])
            if len(reached) >= top:
                least = max(1, np.partition(reached, -top)[-top])
            done, step = done + step, 2 * step
        return np.concatenate([*places, np.zeros(0, np.int64)]), np.concatenate([*scores, np.zeros(0, np.int64)])


def best_in_task(counted: DataFrame, items: list[list[int]], weights: np.ndarray, documents: int, total: int, top: int) -> DataFrame:
    """``item`` (its place in ``items``), ``id`` and ``score`` of each task's best
    documents. Rows must be sorted by id in each task: of equal scores the first stay."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, schema = [Item(numbers, weights) for numbers in items], None
        for batch in in_slices(batches, BLOCK):
            schema, ids = batch.schema.types[0], batch.column(0)
            numbers, counts = batch.column(2), batch.column(3)
            block = Block(batch.column(1).to_numpy(), numbers.value_lengths().to_numpy(),
                          numbers.flatten().to_numpy(), counts.flatten().to_numpy(), documents, total)
            for item in own:
                places, scores = block.search(item, top)
                places, scores = places[scores > 0], scores[scores > 0]
                best = np.lexsort((places, -scores))[:top]
                merged = np.concatenate([item.scores, scores[best]])
                names = item.ids + [ids[int(k)] for k in places[best]]
                stay = np.argsort(-merged, kind="stable")[:top]
                item.scores, item.ids = merged[stay], [names[k] for k in stay]
        for k, item in enumerate(own):
            if item.ids:
                yield pa.RecordBatch.from_arrays(
                    [pa.array([k] * len(item.ids), pa.int32()), pa.array([x.as_py() for x in item.ids], schema),
                     pa.array(item.scores)], names=["item", "id", "score"])

    kind = counted.schema["id"].dataType.simpleString()
    return counted.mapInArrow(run, f"item int, id {kind}, score long")


def rank_documents(docs: DataFrame, items: DataFrame, top: int = 10, id_col: str = "doc_id", text_col: str = "text",
                   item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """``item``, ``rank`` (from 1), ``id`` and ``score`` of the ``top`` documents of
    each item, equal scores by ascending id, null ids last.

    With N documents that hold a term, L terms in them and df documents with a
    term t, t weighs floor(1000 ln((2N + 2) / (2df + 1))); a document of n terms,
    tf of them t, scores weight * (10^9 tf div (1000 tf + 8 (10 + 90 n N div L))).
    Documents without a score above 0 are not returned, so an item without terms,
    as a null text, has no rows. Items with equal ids are one item with the terms
    of all their rows, null ids too; repeated documents are ranked each.
    """
    sizes = items.agg(F.sum(F.octet_length(whole(item_text_col)))).first()[0] or 0
    passes = 1 + sizes // PASS_BYTES
    wanted = items.select(F.col(item_col).alias("item"), F.encode(whole(item_text_col), "UTF-8").alias("text"))
    found = []
    for number in range(passes):
        texts: dict = {}
        for row in wanted.where(F.pmod(F.xxhash64("item"), F.lit(passes)) == number).toLocalIterator():
            texts.setdefault(row.item, set()).update(terms(bytes(row.text)))
        vocabulary = {term: k for k, term in enumerate(sorted(set().union(*texts.values())))}
        counted = cut(count_terms(docs, vocabulary, id_col, text_col))
        documents, total = counted.agg(F.count(F.lit(1)), F.sum("size")).first()
        weights = np.full(len(vocabulary), 0, np.int64)
        for row in counted.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
            weights[row.term] = math.floor(1000 * math.log((2 * documents + 2) / (2 * row["count"] + 1)))
        numbers = [sorted(vocabulary[term] for term in held) for held in texts.values()]
        best = best_in_task(counted.sortWithinPartitions(F.asc_nulls_last("id")), numbers, weights, documents, total or 1, top)
        names = docs.sparkSession.createDataFrame(
            [(k, item) for k, item in enumerate(texts)], f"item int, name {wanted.schema['item'].dataType.simpleString()}")
        order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("id"))
        found.append(best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
                     .join(names, "item").select(F.col("name").alias("item"), "rank", "id", "score"))
    ranked = found[0]
    for more in found[1:]:
        ranked = ranked.unionByName(more)
    return ranked
