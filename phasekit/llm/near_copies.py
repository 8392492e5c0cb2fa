"""Finds documents that share most of their five-word shingles.

Every document gets a signature of 64 short MinHash values, split into 16 chunks
of four. If two signatures differ in at most 31 values, then by the pigeonhole
principle some chunk differs in at most one. So each chunk gives four keys, each
leaving one value out, and all such pairs meet under an equal key. Documents at
the least similarity of 0.75 differ in 16 values on average, and in more than 31
about once in 100,000 pairs.

A key that many documents share is not turned into all its pairs. The documents
under a key are first compared with the most central of them, and components are
formed from the links that the full shingle sets confirm. Only what is left under
a key in different components is then compared pair by pair. Two sketches rule out
most unlike pairs inside that join: bits of MinHash values, and the parity of the
shingles in each of 512 cells. Cells that differ in parity are never more than the
shingles that only one of two documents has, so this second test loses no link.
"""

from __future__ import annotations

import functools
import operator
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from phasekit.llm.common import cut, in_slices, whole
from phasekit.llm.links import components

WORDS = 5
#: Links need 100 * shared >= LEAST * all different shingles.
LEAST = 75
CHUNKS, CHUNK = 16, 4
#: Bits of the sketch, and how many may differ: 16 do on average at the least
#: similarity, more than 36 about once in a million pairs.
SKETCH, SKETCH_DISTANCE = 128, 36
#: Cells of the parity sketch, 64 to a column. It tells documents of up to about
#: 900 shingles apart; longer ones rely on the first sketch.
CELLS = 512
#: Shingles that a task remembers, about 8 MB and as much text.
KNOWN_SHINGLES = 1_000_000
PARITY = [f"p{k}" for k in range(CELLS // 64)]

FACTORS = np.random.default_rng(11).integers(1, 1 << 63, SKETCH, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
STEP = np.uint64(0x9E3779B97F4A7C15)


def shingles(text: str) -> np.ndarray:
    """Sorted 64-bit hashes of the different shingles of a text. Words are what
    ASCII white space separates, in ASCII lower case; fewer than ``WORDS`` words
    are one shingle."""
    words = text.encode("utf-8", "replace").lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    size = min(WORDS, len(words))
    mixed = np.full(len(words) - size + 1, size, np.uint64)
    for k in range(size):
        mixed = (mixed ^ hashes[k:len(words) - size + 1 + k]) * STEP
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed)


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """MinHash values of non-empty sets: a row for each of ``FACTORS``."""
    every = np.concatenate(sets)
    starts = np.cumsum([0, *map(len, sets[:-1])])
    return np.stack([np.minimum.reduceat(every * factor, starts) for factor in FACTORS])


def chunk_keys(least: np.ndarray) -> np.ndarray:
    """The keys of each document (rows): 16 bits of three values, chunk and place left out."""
    values = (least[:CHUNKS * CHUNK] >> np.uint64(8)) & np.uint64(0xFFFF)
    keys = []
    for chunk in range(CHUNKS):
        for out in range(CHUNK):
            key = np.full(least.shape[1], chunk * CHUNK + out, np.uint64)
            for k in range(CHUNK):
                if k != out:
                    key = (key << np.uint64(16)) | values[chunk * CHUNK + k]
            keys.append(key)
    return np.stack(keys, axis=1).view(np.int64)


def sketches(least: np.ndarray) -> np.ndarray:
    """One bit of every value, packed into 64-bit numbers: a row per document."""
    bits = ((least >> np.uint64(30)) & np.uint64(1)).astype(np.uint8)
    return np.packbits(bits, axis=0).T.copy().view(np.int64)


def parities(sets: list[np.ndarray]) -> np.ndarray:
    """For each set, whether each cell holds an odd number of shingles, packed into 64-bit numbers."""
    cells = np.concatenate(sets) >> np.uint64(64 - CELLS.bit_length() + 1)
    owner = np.repeat(np.arange(len(sets)), list(map(len, sets)))
    counts = np.bincount(owner * CELLS + cells.astype(np.int64), minlength=len(sets) * CELLS)
    return np.packbits((counts & 1).astype(np.uint8).reshape(len(sets), CELLS), axis=1).view(np.int64)


def with_hashes(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return docs.select(F.col(id_col).alias("id"), F.xxhash64(whole(text_col)).alias("text_hash"), whole(text_col).alias("text"))


def sign(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``id``, ``text_hash``, ``n_shingles``, ``same`` (equal for equal sets), ``keys`` and the sketches (``s0``, ``s1`` and ``PARITY``)."""
    kind = docs.schema[id_col].dataType.simpleString()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches, 250):
            sets = [shingles(text) for text in batch.column(2).to_pylist()]
            full = np.array([k for k, x in enumerate(sets) if len(x)], int)
            keys: list = [None] * len(sets)
            sketch = np.zeros((len(sets), 2 + len(PARITY)), np.int64)
            if len(full):
                least = signatures([sets[k] for k in full])
                sketch[full] = np.hstack([sketches(least), parities([sets[k] for k in full])])
                for k, own in zip(full, chunk_keys(least), strict=True):
                    keys[k] = own
            same = [xxhash.xxh3_128_digest(x.tobytes()) for x in sets]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:2], pa.array(list(map(len, sets)), pa.int64()), pa.array(same, pa.binary()),
                 pa.array(keys, pa.list_(pa.int64())), *map(pa.array, np.ascontiguousarray(sketch.T))],
                names=["id", "text_hash", "n_shingles", "same", "keys", "s0", "s1", *PARITY])

    return with_hashes(docs, id_col, text_col).mapInArrow(
        run, f"id {kind}, text_hash long, n_shingles long, same binary, keys array<long>, s0 long, s1 long, " + ", ".join(f"{p} long" for p in PARITY))


class KnownShingles(dict):
    """Shingles of the texts seen last, up to ``KNOWN_SHINGLES`` of them: many pairs have
    one document in common."""

    held = 0

    def __missing__(self, text: str) -> np.ndarray:
        if self.held > KNOWN_SHINGLES:
            self.clear()
            self.held = 0
        self[text] = found = shingles(text)
        self.held += len(found)
        return found


def confirmed(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are similar enough."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = KnownShingles()
        for batch in in_slices(batches, 250):
            links = []
            for x, y in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist(), strict=True):
                x, y = known[x], known[y]
                shared = len(np.intersect1d(x, y, assume_unique=True))
                links.append(100 * shared >= LEAST * (len(x) + len(y) - shared))
            yield pa.RecordBatch.from_arrays(batch.columns[:2], names=["a", "b"]).filter(pa.array(links))

    kind = texts.schema["id"].dataType.simpleString()
    both = pairs.join(texts.toDF("b", "text_b"), "b").join(texts.toDF("a", "text_a"), "a")
    return both.select("a", "b", "text_a", "text_b").mapInArrow(run, f"a {kind}, b {kind}")


def different_bits(left: str, right: str, columns: Iterable[str]) -> Column:
    bits = [F.bit_count(F.col(f"{left}.{c}").bitwiseXOR(F.col(f"{right}.{c}"))) for c in columns]
    return functools.reduce(operator.add, bits)


def close(left: str, right: str) -> Column:
    return different_bits(left, right, ("s0", "s1")) <= SKETCH_DISTANCE


def may_link(left: str, right: str) -> Column:
    """False only where the sizes or the parities show that a pair is no link: a
    link leaves at most (100 - LEAST) / (100 + LEAST) of both sizes unshared."""
    both = F.col(f"{left}.n_shingles") + F.col(f"{right}.n_shingles")
    apart = F.greatest(different_bits(left, right, PARITY), F.abs(F.col(f"{left}.n_shingles") - F.col(f"{right}.n_shingles")))
    return apart * (100 + LEAST) <= both * (100 - LEAST)


def values(keys: Column) -> Column:
    """The four 16-bit values of each chunk in one number, put together from a document's keys."""
    return F.transform(F.sequence(F.lit(0), F.lit(CHUNKS - 1)), lambda chunk: F.shiftleft(
        keys[chunk * CHUNK + CHUNK - 1], 16).bitwiseOR(keys[chunk * CHUNK].bitwiseAND(F.lit(0xFFFF))))


def first_shared_key(left: str, right: str) -> Column:
    """The number, from 1, of the first key that two documents share."""

    def shared(chunk: Column) -> Column:
        left_out = [F.shiftleft(F.lit(0xFFFF).cast("long"), 16 * (CHUNK - 1 - k)) for k in range(CHUNK)]
        return F.array(*[chunk.bitwiseAND(F.bitwise_not(value)) == 0 for value in left_out])

    apart = F.zip_with(f"{left}.values", f"{right}.values", lambda a, b: a.bitwiseXOR(b))
    return F.array_position(F.flatten(F.transform(apart, shared)), True)


def with_components(rows: DataFrame, found: DataFrame) -> DataFrame:
    return rows.join(found, "id", "left").withColumn("component", F.coalesce("component", "id"))


def compare_with_one(rows: DataFrame) -> DataFrame:
    """Pairs each document with the most central one under one of its keys."""
    first = rows.groupBy("key").agg(F.max(F.struct("weight", "id", "s0", "s1")).alias("first"))
    pairs = rows.alias("one").join(first, "key").where((F.col("one.id") != F.col("first.id")) & close("first", "one"))
    return pairs.groupBy(F.col("one.id").alias("b")).agg(
        F.max(F.struct("first.weight", "first.id")).alias("first")).select(F.col("first.id").alias("a"), "b")


def compare_rest(rows: DataFrame, sketched: DataFrame) -> DataFrame:
    """All pairs under a key that are in different components and have close
    sketches. The key's largest component is not compared with itself, and a pair
    with several common keys comes from the first of them alone."""
    sizes = rows.groupBy("key", "component").count()
    largest = cut(sizes.groupBy("key").agg(F.max(F.struct("count", "component")).alias("top"), F.count(F.lit(1)).alias("n")).where("n > 1"))
    mixed = rows.join(largest.select("key", F.col("top.component").alias("top")), "key")
    mixed = cut(mixed.join(sketched.select("id", "n_shingles", *PARITY, values(F.col("keys")).alias("values")), "id"))
    few = mixed.where("component != top").alias("x")
    once = (F.col("y.component") == F.col("y.top")) | (F.col("x.id") < F.col("y.id"))
    apart = F.col("x.component") != F.col("y.component")
    first = F.shiftrightunsigned("x.key", 16 * (CHUNK - 1)) + 1 == first_shared_key("x", "y")
    return few.join(mixed.alias("y"), (F.col("x.key") == F.col("y.key")) & apart & once & close("x", "y") & may_link("x", "y") & first).select(
        F.col("x.id").alias("a"), F.col("y.id").alias("b"))


def group_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: ``id``, ``n_shingles``, ``component`` (the smallest id
    reachable by links) and ``kept``, true where that is the row's own id.

    Null, empty and blank texts have no shingles and are linked with nothing.
    Rows with a null id are linked like all others, but name a component only if
    none of its rows has an id: ``component`` is then null and one row is kept.
    Rows that repeat an id are compared each by its own text. Other columns are
    not read.
    """
    signed = cut(sign(docs, id_col, text_col).withColumn("row", F.monotonically_increasing_id()))
    # Equal sets are one document from here on, however many rows have them. It has
    # a number of its own, as ids may be null or repeated.
    first = F.struct(F.col("id").isNull().alias("none"), "id", "row", "text_hash")
    classes = cut(signed.where("n_shingles > 0").groupBy("same").agg(
        F.min(F.struct(first.alias("first"), "n_shingles", "s0", "s1", *PARITY, "keys")).alias("one"))
        .select("same", "one.*", F.monotonically_increasing_id().alias("id")))
    rows = classes.select("id", F.explode("keys").alias("key"))
    shared = cut(rows.groupBy("key").count().where("count > 1"))
    rows = cut(rows.join(shared, "key"))
    # Copies of one original keep most of its values, each losing others. So the
    # original has the fullest keys, and is the one to compare them with.
    weights = rows.groupBy("id").agg(F.sum("count").alias("weight")).join(classes.select("id", "s0", "s1"), "id")
    rows = cut(rows.drop("count").join(weights, "id"))
    read = classes.join(rows.select("id").distinct(), "id", "left_semi").select("id", "first").alias("class")
    own = F.col("doc.id").eqNullSafe(F.col("first.id")) & (F.col("doc.text_hash") == F.col("first.text_hash"))
    texts = cut(with_hashes(docs, id_col, text_col).alias("doc").join(read, own).select("class.id", "doc.text").dropDuplicates(["id"]))

    links = cut(confirmed(compare_with_one(rows), texts))
    rest = confirmed(compare_rest(with_components(rows.drop("weight"), components(links)), classes), texts)
    found = components(links.union(rest))

    classes = cut(with_components(classes.select("same", "id", "first"), found))
    # Cut off before the join, so that Spark can split a large component over tasks.
    firsts = cut(classes.groupBy("component").agg(F.min("first").alias("first")))
    classes = cut(classes.select("same", "component").join(firsts, "component").select("same", "first"))
    own = F.when(F.col("first.id").isNull(), F.col("row") == F.col("first.row")).otherwise(F.col("id").eqNullSafe(F.col("first.id")))
    return signed.select("id", "n_shingles", "same", "row").join(classes, "same", "left").select(
        "id", "n_shingles", F.when(F.col("first").isNull(), F.col("id")).otherwise(F.col("first.id")).alias("component"),
        (F.col("first").isNull() | own).alias("kept"))
