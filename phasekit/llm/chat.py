"""Formats conversations for training, with a loss mask aligned to tokens.

A conversation is rendered whole and encoded once. The tokenizer returns each
token's place in the text, and a binary search over these finds the tokens of
each assistant turn. Turn markers are tokens of their own, so that no token
reaches from a marker into a turn.

A text may contain what looks like a marker. Every marker starts with ``<|``;
inside texts a backslash goes between the two, and one more where backslashes
stand there already, which is undone exactly.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, processors

from phasekit.llm.common import in_slices

START, TEXT, END = "<|start|>", "<|text|>", "<|end|>"
TURN = re.compile(r"<\|start\|>(.*?)<\|text\|>(.*?)<\|end\|>", re.DOTALL)

TURNS = "array<struct<role:string,text:string>>"
TURN_TYPE = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))


def escape(text: str) -> str:
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def render(turns: list[dict], trained: str) -> tuple[str, list[tuple[int, int]]]:
    """The formatted conversation and the places of the texts whose role is ``trained``."""
    parts, spans, at = [], [], 0
    for turn in turns:
        head, text = f"{START}{escape(turn['role'])}{TEXT}", escape(turn["text"])
        if turn["role"] == trained:
            spans.append((at + len(head), at + len(head) + len(text)))
        parts += [head, text, END]
        at += len(head) + len(text) + len(END)
    return "".join(parts), spans


@functools.lru_cache(maxsize=1)
def tokenizer(vocabulary: bytes) -> Tokenizer:
    """The vocabulary with the markers as further tokens, whose ids follow its own."""
    own = Tokenizer.from_buffer(vocabulary)
    own.add_special_tokens([START, TEXT, END])
    own.post_processor = processors.ByteLevel(trim_offsets=False)
    return own


def format_conversations(turns: DataFrame, vocabulary: bytes, trained: str = "assistant", id_col: str = "conv_id",
                         turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row per conversation: ``id``, ``formatted``, ``ids``, the place of each
    token in ``formatted`` (``starts``, ``ends``, in characters) and ``mask``, true
    for the tokens of ``trained`` turns.

    Turns are ordered by number, nulls first, and those with equal numbers by role
    and text, repeated rows being kept. Null roles and texts count as empty; rows
    with a null id form one conversation. One conversation must fit in a task's
    memory, as it is encoded whole.
    """
    kind = turns.schema[id_col].dataType.simpleString()
    turn = F.struct(F.col(turn_col).alias("turn"), F.coalesce(role_col, F.lit("")).alias("role"), F.coalesce(text_col, F.lit("")).alias("text"))
    whole = turns.groupBy(F.col(id_col).alias("id")).agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = tokenizer(vocabulary)
        for batch in in_slices(batches, 200):
            texts, spans = zip(*(render(x, trained) for x in batch.column(1).to_pylist()), strict=True)
            columns = [[], [], [], []]
            for encoding, wanted in zip(own.encode_batch(list(texts), add_special_tokens=False), spans, strict=True):
                places = np.array(encoding.offsets, np.int32).reshape(-1, 2)
                mask = np.zeros(len(places), bool)
                for start, end in wanted:
                    mask[np.searchsorted(places[:, 1], start, "right"):np.searchsorted(places[:, 0], end, "left")] = True
                for column, values in zip(columns, (encoding.ids, places[:, 0], places[:, 1], mask), strict=True):
                    column.append(values)
            numbers = [pa.array(c, pa.list_(pa.int32())) for c in columns[:3]]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts), *numbers, pa.array(columns[3], pa.list_(pa.bool_()))],
                                             names=["id", "formatted", "ids", "starts", "ends", "mask"])

    return whole.mapInArrow(
        run, f"id {kind}, formatted string, ids array<int>, starts array<int>, ends array<int>, mask array<boolean>")


def read_back(formatted: DataFrame) -> DataFrame:
    """Adds what a formatted conversation says: ``turns`` (role, text), and
    ``trained_texts``, the unescaped text under each run of masked tokens."""
    names = formatted.columns

    def trained(text: str, starts: list[int], ends: list[int], mask: list[bool]) -> list[str]:
        edges = np.flatnonzero(np.diff(np.concatenate([[0], np.array(mask, np.int8), [0]])))
        return [unescape(text[starts[a]:ends[b - 1]]) for a, b in edges.reshape(-1, 2)]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches, 200):
            text, *places = (batch.column(names.index(c)).to_pylist() for c in ("formatted", "starts", "ends", "mask"))
            turns = [[{"role": unescape(role), "text": unescape(x)} for role, x in TURN.findall(t)] for t in text]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(turns, TURN_TYPE), pa.array(list(map(trained, text, *places)), pa.list_(pa.string()))],
                names=[*names, "turns", "trained_texts"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in formatted.schema)
    return formatted.mapInArrow(run, f"{fields}, turns {TURNS}, trained_texts array<string>")
