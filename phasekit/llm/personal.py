"""Finds personal data in texts and learns where more of it stands.

Mail addresses, IP addresses, card and phone numbers have a form of their own.
They are the seeds: the words in front of them become lexical patterns, and
Spark scores the graph of patterns and the identifiers that follow them in
turns. A pattern counts as much as the identifiers it introduces, an identifier
as much as the patterns that introduce it. Identifiers of no known form behind a
pattern with a high score, such as customer numbers, are reported as well.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

from phasekit.llm.common import cut, in_slices, whole

KINDS = ("email", "ip", "card", "phone", "identifier")
#: Words that form a pattern.
PATTERN_WORDS = 2
#: A pattern is trusted from this share of known identifiers and this many different ones.
TRUST, SUPPORT = 0.9, 5

DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
#: A match that fails at the start of a run of digits fails at every later digit
#: of it, so the run is tried once.
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
DIGITS = re.compile(r"[0-9][A-Za-z0-9_-]*")

Span = tuple[int, int, int]


def emails(text: str) -> Iterator[tuple[int, int]]:
    """A search from each @ sign, as a plain search tries every letter of every word."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and (text[start - 1].isascii() and text[start - 1].isalnum() or text[start - 1] in "._%+-"):
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            done = domain.end()
            yield start, done
        at = text.find("@", max(at + 1, done))


def luhn(digits: str) -> bool:
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def known_forms(text: str) -> list[Span]:
    """(kind, start, end) of the leftmost non-overlapping matches of each kind."""
    found = [(0, *span) for span in emails(text)]
    found += [(1, *m.span()) for m in IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p.lstrip("0") or 0) < 256 for p in m[0].split("."))]
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 16 <= len(digits) <= 19 and luhn(digits):
            found.append((2, *m.span()))
    if "+" in text:
        found += [(3, *m.span()) for m in PHONE.finditer(text) if 8 <= sum(map(str.isdigit, m[0])) <= 15]
    return found


def other_identifiers(text: str, known: list[Span]) -> Iterator[tuple[int, int]]:
    """Tokens of six characters or more with four digits or more, outside ``known``."""
    taken = sorted(span[1:] for span in known)
    k = 0
    for m in DIGITS.finditer(text):
        start, end = m.span()
        while start and (text[start - 1].isascii() and text[start - 1].isalpha() or text[start - 1] in "_-"):
            start -= 1
        while k < len(taken) and taken[k][1] <= start:
            k += 1
        if end - start >= 6 and sum(map(str.isdigit, m[0])) >= 4 and not (k < len(taken) and taken[k][0] < end):
            yield start, end


def pattern_before(text: str, start: int) -> str:
    """The whole words in front of ``start``, in lower case."""
    size = 40
    while True:
        words = text[max(0, start - size):start].split()
        # The first of the words may be cut off.
        if len(words) > PATTERN_WORDS or size >= start:
            return " ".join(words[-PATTERN_WORDS:]).lower()
        size *= 4


SPAN = pa.struct([("kind", pa.int32()), ("start", pa.int32()), ("end", pa.int32()), ("value", pa.string()), ("pattern", pa.string())])


def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in in_slices(batches):
        rows = []
        for text in batch.column(2).to_pylist():
            known = known_forms(text)
            known += [(4, *span) for span in other_identifiers(text, known)]
            rows.append([{"kind": k, "start": a, "end": b, "value": text[a:b], "pattern": pattern_before(text, a)} for k, a, b in known])
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(rows, pa.list_(SPAN))], names=["row", "id", "spans"])


def trusted_patterns(spans: DataFrame) -> DataFrame:
    """Patterns that introduce personal identifiers, from the (pattern, value, kind) of all spans."""
    seed = F.max((F.col("kind") < 4).cast("double"))
    graph = cut(spans.where("pattern != ''").groupBy("pattern", F.xxhash64("value").alias("value")).agg(seed.alias("seed")))
    scored, trusted = graph.withColumn("score", F.col("seed")), 0
    while True:
        patterns = cut(scored.groupBy("pattern").agg(F.avg("score").alias("trust"), F.sum("score").alias("support"))
                       .where((F.col("trust") >= TRUST) & (F.col("support") >= SUPPORT)))
        # Scores never fall, so no pattern loses its trust, and equal numbers are equal sets.
        if (now := patterns.count()) == trusted:
            return patterns
        trusted = now
        # An identifier is doubtful only as far as all its patterns are.
        values = cut(graph.join(patterns, "pattern").groupBy("value").agg(F.max("trust").alias("trust")))
        scored = graph.join(values, "value", "left").withColumn(
            "score", F.greatest("seed", F.coalesce("trust", F.lit(0.0))))


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: ``id``, ``text_hash`` and ``spans``, an array of
    (rank, start, end, kind) in order of kind and start; ends are exclusive and
    both count characters.

    A null text counts as empty and has no spans; repeated rows are reported
    each; columns other than the two named are not read.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    text = whole(text_col)
    found = cut(docs.select(F.col(id_col).alias("id"), F.xxhash64(text).alias("row"), text.alias("text")).select("row", "id", "text").mapInArrow(
        scan, f"row long, id {kind}, spans array<struct<kind:int,start:int,end:int,value:string,pattern:string>>",
    ).withColumnRenamed("row", "text_hash").withColumn("row", F.monotonically_increasing_id()))
    spans = found.select("row", F.explode("spans").alias("span")).select("row", "span.*")
    new = spans.where("kind = 4").join(trusted_patterns(spans).select("pattern"), "pattern").groupBy("row").agg(
        F.collect_list(F.struct("kind", "start", "end")).alias("new"))
    none = F.array().cast("array<struct<kind:int,start:int,end:int>>")
    known = F.transform(F.filter("spans", lambda s: s["kind"] < 4), lambda s: F.struct(s["kind"], s["start"], s["end"]))
    every = F.sort_array(F.concat(known.cast("array<struct<kind:int,start:int,end:int>>"), F.coalesce("new", none)))
    names = F.array(*map(F.lit, KINDS))
    return found.join(new, "row", "left").select("id", "text_hash", F.transform(every, lambda s: F.struct(
        s["kind"].alias("rank"), s["start"].alias("start"), s["end"].alias("end"), names[s["kind"]].alias("kind"))).alias("spans"))


@pandas_udf(StringType())
def masked(texts: pd.Series, spans: pd.Series) -> pd.Series:
    """Texts with each span, or run of overlapping spans, replaced by its kind in angle brackets."""

    def mask(text: str, own) -> str:
        out, done = [], 0
        for start, end, kind in sorted((s["start"], s["end"], s["kind"]) for s in own):
            if start >= done:
                out += [text[done:start], f"<{kind}>"]
            done = max(done, end)
        return "".join([*out, text[done:]])

    return pd.Series([x if own is None or x is None else mask(x, own) for x, own in zip(texts, spans, strict=True)], dtype=object)


def mask_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The input rows and columns, with personal data in the text replaced. Null texts stay null."""
    found = find_personal_data(docs, id_col, text_col).where(F.size("spans") > 0)
    # Rows that repeat an id and its text have the same spans.
    spans = found.dropDuplicates(["id", "text_hash"]).select(
        F.col("id").alias("_id"), F.col("text_hash").alias("_hash"), F.col("spans").alias("_spans"))
    same = F.col(id_col).eqNullSafe(F.col("_id")) & (F.xxhash64(whole(text_col)) == F.col("_hash"))
    return docs.join(spans, same, "left").withColumn(text_col, masked(text_col, "_spans")).select(docs.columns)
