"""SentencePiece encoding that keeps the byte span of every piece, and decoding.

The library's own encoder chooses the pieces. It sees the text through the
model's normaliser, so a piece's place in the original text has to be found
again: :class:`Alignment` repeats the normalisation by longest prefix through
the model's compiled character map, noting for every normalised byte the source
byte it came from, and each piece's run of normalised bytes is projected
through that record.
"""

from __future__ import annotations

import functools
import itertools
import re
import struct
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from phasekit.llm.common import in_slices, whole

SPACE = "▁"
USER_DEFINED, BYTE = 4, 6
WORD = re.compile(" +[^ ]*")
#: Characters of the words whose ids a Python worker remembers.
KNOWN_CHARACTERS = 4_000_000


class CharacterMap:
    """The compiled map of a model: a double-array trie of source byte strings
    whose values are offsets into a pool of NUL-ended replacements."""

    def __init__(self, blob: bytes):
        size = struct.unpack_from("<I", blob)[0] if blob else 0
        self.units = np.frombuffer(blob, "<u4", size // 4, 4).tolist() if blob else []
        self.pool = blob[4 + size:]

    def longest(self, data: bytes, start: int) -> tuple[int, bytes] | None:
        """Length and replacement of the longest mapped prefix at ``start``."""
        if not self.units:
            return None

        def child(unit: int) -> int:
            return (unit >> 10) << ((unit & 0x200) >> 6)

        at, found = child(self.units[0]), None
        for place in range(start, len(data)):
            byte = data[place]
            at ^= byte
            unit = self.units[at] if at < len(self.units) else 0
            if unit & 0x800000FF != byte:
                break
            at ^= child(unit)
            if unit & 0x100:
                found = place + 1 - start, self.units[at] & 0x7FFFFFFF
        if found is None:
            return None
        length, value = found
        return length, self.pool[value:self.pool.index(b"\0", value)]


class Alignment:
    """Source byte offsets of a normalised text, by the rules of one model."""

    def __init__(self, spec):
        self.map = CharacterMap(spec.precompiled_charsmap)
        self.prefix, self.squeeze = spec.add_dummy_prefix, spec.remove_extra_whitespaces

    def starts(self, text: str) -> np.ndarray:
        """The source byte where each normalised byte (a space counting as one)
        begins, then the source's end."""
        data = text.encode()
        if not self.map.units and not self.squeeze:
            every = np.arange(len(data) + 1, dtype=np.int64)
            return np.concatenate([[0], every]) if self.prefix and data else every
        made, source, at = bytearray(), [], 0
        while at < len(data):
            step = self.map.longest(data, at)
            if step is None:  # no rule: the character stays
                lead = data[at]
                length = 1 if lead < 0x80 else 2 if lead < 0xE0 else 3 if lead < 0xF0 else 4
                step = length, data[at:at + length]
            for k, byte in enumerate(step[1]):
                if self.squeeze and byte == 0x20 and (not made or made[-1] == 0x20):
                    continue
                made.append(byte)
                source.append(at + (k if step[1] == data[at:at + step[0]] else 0))
            at += step[0]
        end = len(data)
        while self.squeeze and made and made[-1] == 0x20:
            made.pop()
            end = source.pop()
        return np.array([source[0]] * bool(self.prefix and made) + source + [end], np.int64)


class Encoder:
    def __init__(self, model: bytes):
        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        if proto.trainer_spec.treat_whitespace_as_suffix or any(p.type == USER_DEFINED for p in proto.pieces):
            raise ValueError("models with user-defined pieces or spaces as suffixes are not supported")
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.align = Alignment(proto.normalizer_spec)
        self.end = self.library.eos_id()
        self.unknown = self.library.unk_id()
        #: Normalised bytes that each piece covers.
        self.bytes = np.array([
            1 if p.type == BYTE else len(p.piece.replace(SPACE, " ").encode()) for p in proto.pieces
        ], np.int64)

        #: Whether no piece spans the start of a word, so that words can be encoded one by one.
        self.by_word = self.align.prefix and not self.align.squeeze and not self.align.map.units and (
            self.library.piece_to_id(SPACE) != self.unknown) and not any(SPACE in p.piece.lstrip(SPACE) for p in proto.pieces)
        self.known: dict[str, bytes] = {}
        self.characters = 0

    def ids(self, texts: list[str]) -> list[np.ndarray]:
        """The library's ids of each text. Where the model allows it, each word is
        encoded once and then remembered."""
        if not self.by_word or any(SPACE in text for text in texts):
            return [np.array(ids, np.int32) for ids in self.library.encode(texts, num_threads=1)]
        if self.characters > KNOWN_CHARACTERS:
            self.known.clear()
            self.characters = 0
        words = [WORD.findall(f" {text}") if text else [] for text in texts]
        new = list(set(itertools.chain.from_iterable(words)).difference(self.known))
        self.characters += sum(map(len, new))
        # The library puts a space before what it encodes, but gives nothing for an empty text.
        made = self.library.encode([word[1:] for word in new], num_threads=1)
        lone = [self.library.piece_to_id(SPACE)]
        self.known.update((word, np.array(ids or lone, np.int32).tobytes()) for word, ids in zip(new, made, strict=True))
        return [np.frombuffer(b"".join(map(self.known.__getitem__, own)), np.int32) for own in words]

    def encode(self, texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For each text, ids with the end id, and the source bytes where each piece starts and ends."""
        for text, ids in zip(texts, self.ids(texts), strict=True):
            sizes = self.bytes[ids]
            if (unknown := ids == self.unknown).any():
                pieces = self.library.encode(text, out_type=str)
                sizes[unknown] = [len(pieces[k].replace(SPACE, " ").encode()) for k in np.flatnonzero(unknown)]
            at, ends = self.align.starts(text), np.cumsum(sizes)
            starts, ends = at[ends - sizes], at[ends]
            yield np.append(ids, self.end), np.append(starts, at[-1]), np.append(ends, at[-1])


@functools.lru_cache(maxsize=2)
def encoder(model: bytes) -> Encoder:
    """One encoder for all tasks that a Python worker runs."""
    return Encoder(model)


def lists(parts: list[np.ndarray]) -> pa.ListArray:
    offsets = np.cumsum([0, *map(len, parts)], dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(parts).astype(np.int32)))


def encode(docs: DataFrame, model: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: ``id``, ``ids`` (pieces, then the end id) and, in
    bytes of the original UTF-8 text, ``starts`` and ``ends`` of each piece.

    A null text counts as empty and has the end id alone. Rows are handled one
    by one, so repeated ids and an empty table need no care; columns other than
    the two named are not read.
    """
    kind = docs.schema[id_col].dataType.simpleString()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(model)
        for batch in in_slices(batches):
            ids, starts, ends = zip(*own.encode(batch.column(1).to_pylist()), strict=True)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), lists(ids), lists(starts), lists(ends)], names=["id", "ids", "starts", "ends"])

    return docs.select(F.col(id_col).alias("id"), whole(text_col).alias("text")).mapInArrow(
        run, f"id {kind}, ids array<int>, starts array<int>, ends array<int>")


def decode(encoded: DataFrame, model: bytes) -> DataFrame:
    """Adds ``decoded``, the library's text for each row's ``ids``; null ids give null."""
    names = encoded.columns

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(model).library
        for batch in in_slices(batches):
            ids = batch.column(names.index("ids")).to_pylist()
            text = pa.array([None if x is None else own.decode(x) for x in ids], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, text], names=[*names, "decoded"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema)
    return encoded.mapInArrow(run, f"{fields}, decoded string")
