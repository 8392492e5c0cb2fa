"""Packs tokenised documents into training sequences by best-fit decreasing.

Documents longer than a sequence are first cut into full windows. What is left
of them, and all shorter documents, are placed longest first into the tightest
open window, found by a segment tree over remaining capacity.

Packing needs no shuffle: each task packs what it reads, in blocks of a bounded
number of tokens, and every block closes all its windows but the last few full.
"""

from __future__ import annotations

import itertools
import unicodedata
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from phasekit.llm.common import in_slices, remembered, whole

#: Tokens a task holds before it packs them: about 64 MB of ids.
BLOCK_TOKENS = 1 << 24
#: Words whose ids a Python worker remembers: about 200 MB of them.
KNOWN_WORDS = 1_000_000


class OpenWindows:
    """Open windows by remaining capacity. Leaf ``size + c`` of the segment tree
    counts the windows with ``c`` tokens left; inner nodes hold sums."""

    def __init__(self, capacity: int):
        self.size = 1 << capacity.bit_length()
        self.count = [0] * (2 * self.size)
        self.windows: list[list[int]] = [[] for _ in range(capacity + 1)]

    def add(self, window: int, capacity: int) -> None:
        self.windows[capacity].append(window)
        self._change(capacity, 1)

    def take_tightest(self, need: int) -> tuple[int, int] | None:
        """Removes the window with the least capacity that is at least ``need``."""
        node = self.size + need
        if not self.count[node]:
            while node > 1 and (node & 1 or not self.count[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.size:
                node = 2 * node if self.count[2 * node] else 2 * node + 1
        capacity = node - self.size
        self._change(capacity, -1)
        return self.windows[capacity].pop(), capacity

    def _change(self, capacity: int, by: int) -> None:
        node = self.size + capacity
        while node:
            self.count[node] += by
            node >>= 1


def best_fit_decreasing(lengths: list[int], capacity: int) -> list[tuple[int, int]]:
    """The window and the offset in it of each piece; no piece exceeds ``capacity``."""
    places: list[tuple[int, int]] = [(0, 0)] * len(lengths)
    still, windows = OpenWindows(capacity), 0
    for k in sorted(range(len(lengths)), key=lambda k: -lengths[k]):
        window, left = still.take_tightest(lengths[k]) or (windows, capacity)
        windows += window == windows
        places[k] = window, capacity - left
        if left > lengths[k]:
            still.add(window, left - lengths[k])
    return places


class WordIds:
    """Ids of texts by a tokenizer that never joins text across white space, so
    that each word is encoded once and then remembered."""

    def __init__(self, vocabulary: bytes):
        self.tokenizer = Tokenizer.from_buffer(vocabulary)
        self.added = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.known: dict[str, bytes] = {}

    def words(self, text: str) -> list[str]:
        """Lower-casing first makes words repeat more often; it is skipped where
        it could change what the tokenizer's own normaliser returns, or which
        added tokens, such as an end of text, the tokenizer finds before that."""
        lower = text.lower()
        same_added = all(text.count(token) == lower.count(token) for token in self.added)
        if same_added and "Σ" not in text and unicodedata.is_normalized("NFC", text) and unicodedata.is_normalized("NFC", lower):
            text = lower
        return text.replace("\n", " ").split(" ")

    def encode(self, texts: list[str]) -> list[bytes]:
        """Little-endian 32-bit ids of each text."""
        if len(self.known) > KNOWN_WORDS:
            self.known.clear()
        split = [self.words(x) for x in texts]
        new = list(set(itertools.chain.from_iterable(split)).difference(self.known))
        made = self.tokenizer.encode_batch_fast(new, add_special_tokens=False)
        self.known.update((w, np.array(e.ids, "<u4").tobytes()) for w, e in zip(new, made, strict=True))
        return [b"".join(map(self.known.__getitem__, words)) for words in split]


def pack(docs: DataFrame, vocabulary: bytes, end_id: int, length: int = 2048,
         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece of a document: ``id``, ``start`` (tokens of the document
    before it), ``length``, ``ids`` (little-endian 32-bit unsigned), ``doc_tokens``,
    ``sequence_id`` and ``offset`` in that sequence.

    Each document is its tokens and ``end_id``; a null or empty text is the end
    id alone. Every input row is packed once, so a repeated row gives repeated
    pieces; columns other than the two named are not read. The vocabulary must
    drop white space between words.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    end = np.array([end_id], "<u4").tobytes()
    names = ["id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, types = remembered(("packing", vocabulary), lambda: WordIds(vocabulary)), None
        first = TaskContext.get().partitionId() << 33
        held: list[tuple] = []
        tokens = 0

        def packed() -> Iterator[pa.RecordBatch]:
            nonlocal first
            places = best_fit_decreasing([row[2] for row in held], length)
            for k in range(0, len(held), 2000):
                rows = [(*row, first + window, offset)
                        for row, (window, offset) in zip(held[k:k + 2000], places[k:k + 2000], strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, t) for column, t in zip(zip(*rows, strict=True), types, strict=True)], names=names)
            first += 1 + max((window for window, _ in places), default=-1)
            held.clear()

        for batch in in_slices(batches):
            types = types or [batch.schema.types[0], pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            for key, ids in zip(batch.column(0).to_pylist(), own.encode(batch.column(1).to_pylist()), strict=True):
                ids += end
                total = len(ids) // 4
                for start in range(0, total, length):
                    piece = ids[4 * start:4 * (start + length)]
                    held.append((key, start, len(piece) // 4, piece, total))
                tokens += total
            if tokens >= BLOCK_TOKENS:
                yield from packed()
                tokens = 0
        if held:
            yield from packed()

    return docs.select(F.col(id_col).alias("id"), whole(text_col).alias("text")).mapInArrow(
        run, f"id {kind}, start long, length long, ids binary, doc_tokens long, sequence_id long, `offset` long")
