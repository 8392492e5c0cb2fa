"""Finds near-equal embeddings through small-world graphs.

Vectors are dealt over shards, and each shard gets a hierarchical navigable
small-world graph. All vectors then search every shard. A search keeps a beam of
the best vectors met so far; it is repeated with a wider beam while links fill
over half of it, and for all vectors of a shard while an audit against exact
search finds links missing. Beyond a certain width, as in dense groups, comparing
with the whole shard costs less and is done instead. Links are confirmed by cosine
in double precision. Equal vectors are one, with a weight.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phasekit.llm.common import cut
from phasekit.llm.links import components

#: Shards are at least this many, and more where one would exceed SHARD_VECTORS.
SHARDS, SHARD_VECTORS = 8, 50_000
#: Neighbours on upper levels (twice as many on the lowest), and the beam while building.
NEIGHBOURS, BUILD_BEAM = 12, 48
#: The first beam of a search, and the queries that move together.
BEAM, TOGETHER = 32, 256
#: The widest beam; searches that need more compare with all vectors of the shard.
WIDEST = 256
#: Vectors of each search that are audited, as many made near the shard's own, and the
#: share of their links to find.
AUDIT, RECALL = 64, 0.99


class SmallWorld:
    """A graph over unit vectors. ``levels[k]`` has the neighbours of each vector on
    level k, -1 where there are none; the first vector is on all levels."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors.astype(np.float32)
        n = len(vectors)
        height = np.random.default_rng(5).geometric(1 - 1 / NEIGHBOURS, n) - 1
        height[0] = height.max(initial=0)
        self.levels = [np.full((n, NEIGHBOURS * (2 if k == 0 else 1)), -1, np.int32) for k in range(height[0] + 1)]
        done = 1
        while done < n:  # each batch is at most as large as the graph it joins
            batch = np.arange(done, min(n, 2 * done, done + 1024))
            entry = np.zeros((len(batch), 1), np.int64)
            for k in range(len(self.levels) - 1, -1, -1):
                found, near = self.search_level(self.vectors[batch], k, entry, BUILD_BEAM if k <= height[batch].max() else 1)
                entry = found[:, :4]
                own = height[batch] >= k
                if own.any():
                    self.join(batch[own], found[own], near[own], k)
            done = batch[-1] + 1
        self.open_ways_in()

    def open_ways_in(self) -> None:
        """Pruning can leave a vector that no other points to, which no search would
        reach. Each gets a place of its own beside the neighbours of a near vector."""
        lowest = self.levels[0]
        extra = np.full((len(lowest), 2), -1, np.int32)
        for lost in np.setdiff1d(np.arange(1, len(lowest)), lowest):
            for near in lowest[lost][lowest[lost] >= 0]:
                if (free := np.flatnonzero(extra[near] < 0)).size:
                    extra[near, free[0]] = lost
                    break
        self.levels[0] = np.concatenate([lowest, extra], axis=1)

    def join(self, new: np.ndarray, found: np.ndarray, near: np.ndarray, level: int) -> None:
        """Links new vectors with diverse ones of those found, of the batch, and back."""
        among = self.vectors[new] @ self.vectors[new].T
        np.fill_diagonal(among, -2)
        few = min(len(new), BUILD_BEAM)
        best = np.argpartition(-among, few - 1, axis=1)[:, :few]
        ids = np.concatenate([found, np.where(np.take_along_axis(among, best, 1) > -2, new[best], -1)], axis=1)
        near = np.concatenate([near, np.take_along_axis(among, best, 1)], axis=1)
        self.levels[level][new] = self.diverse(new, ids, near, level)
        source = np.repeat(new, self.levels[level].shape[1])
        target = self.levels[level][new].ravel()
        source, target = source[target >= 0], target[target >= 0]
        order = np.argsort(target, kind="stable")
        source, target = source[order], target[order]
        old, first, counts = np.unique(target, return_index=True, return_counts=True)
        back = np.full((len(old), min(counts.max(initial=0), 64)), -1, np.int64)
        place = np.arange(len(target)) - np.repeat(first, counts)
        fits = place < back.shape[1]
        back[np.repeat(np.arange(len(old)), counts)[fits], place[fits]] = source[fits]
        for part in np.array_split(np.arange(len(old)), len(old) // TOGETHER + 1):
            ids = np.concatenate([self.levels[level][old[part]], back[part]], axis=1)
            near = np.einsum("qcd,qd->qc", self.vectors[ids], self.vectors[old[part]])
            self.levels[level][old[part]] = self.diverse(old[part], ids, near, level)

    def diverse(self, of: np.ndarray, ids: np.ndarray, near: np.ndarray, level: int) -> np.ndarray:
        """Picks neighbours nearest first, passing over those nearer to one already
        picked, and fills what room is left with the nearest of these."""
        room = self.levels[level].shape[1]
        near = np.where((ids >= 0) & (ids != of[:, None]), near, -2)
        order = np.argsort(-near, axis=1)[:, :BUILD_BEAM]
        ids, near = np.take_along_axis(ids, order, 1), np.take_along_axis(near, order, 1)
        picked = np.zeros(ids.shape, bool)
        for part in np.array_split(np.arange(len(ids)), len(ids) // TOGETHER + 1):
            own = self.vectors[ids[part]]
            between = own @ own.transpose(0, 2, 1)
            for c in range(ids.shape[1]):
                covered = ((between[:, c] > near[part, c, None]) & picked[part]).any(axis=1)
                repeated = (ids[part, c, None] == ids[part, :c]).any(axis=1)
                near[part[repeated], c] = -2
                picked[part, c] = ~covered & ~repeated & (near[part, c] > -2)
        rank = np.where(near > -2, np.where(picked, near + 4, near), -9)
        # A few plain nearest neighbours keep dense groups connected within.
        order = np.argsort(-rank, axis=1, kind="stable")[:, :room]
        out = np.where(np.take_along_axis(rank, order, 1) > -9, np.take_along_axis(ids, order, 1), -1)
        return np.pad(out, ((0, 0), (0, room - out.shape[1])), constant_values=-1)

    def search_level(self, queries: np.ndarray, level: int, entry: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        parts = [self.beams(queries[k:k + TOGETHER], level, entry[k:k + TOGETHER], beam) for k in range(0, len(queries), TOGETHER)]
        return np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts])

    def beams(self, queries: np.ndarray, level: int, entry: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """The best ``beam`` vectors met from ``entry``, nearest first, -1 and -2 where
        there are fewer. All queries move one step at a time, each from the nearest
        vectors of its beam that it has not left yet."""
        rows = np.arange(len(queries))[:, None]
        seen = np.zeros((len(queries), len(self.vectors) + 1), bool)  # the last column is for -1
        seen[:, -1] = True
        ids = np.full((len(queries), beam), -1, np.int64)
        near = np.full((len(queries), beam), -2, np.float32)
        left = np.ones((len(queries), beam), bool)
        new = entry
        active = np.arange(len(queries))
        while len(active):
            at = rows[:len(active)]
            new = np.sort(new, axis=1)
            new[:, 1:][new[:, 1:] == new[:, :-1]] = -1
            fresh = ~seen[active[:, None], new]
            seen[active[:, None], new] = True
            score = np.where(fresh, np.einsum("qcd,qd->qc", self.vectors[new], queries[active]), -2)
            every_id = np.concatenate([ids[active], np.where(fresh, new, -1)], axis=1)
            every_near = np.concatenate([near[active], score], axis=1)
            every_left = np.concatenate([left[active], ~fresh], axis=1)
            order = np.argsort(-every_near, axis=1, kind="stable")[:, :beam]
            ids[active], near[active] = every_id[at, order], every_near[at, order]
            left[active] = every_left[at, order]
            open_ = ~left[active]
            going = open_.any(axis=1)
            active, open_ = active[going], open_[going]
            if not len(active):
                break
            # The nearest few that are still open; a closed one repeats the nearest.
            first = np.argsort(~open_, axis=1, kind="stable")[:, :4]
            first = np.where(np.take_along_axis(open_, first, 1), first, first[:, :1])
            left[active[:, None], first] = True
            new = self.levels[level][ids[active[:, None], first]].reshape(len(active), -1).astype(np.int64)
        return ids, near

    def search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        entry = np.zeros((len(queries), 1), np.int64)
        for level in range(len(self.levels) - 1, 0, -1):
            entry = self.beams(queries, level, entry, 4)[0]
        return self.beams(queries, 0, entry, min(beam, len(self.vectors)))


def audit_queries(graph: SmallWorld, queries: np.ndarray, least: float) -> np.ndarray:
    """Some of the queries, and vectors that are sure to have links: some of the graph's
    own, each turned half way to where its link would end."""
    picked = queries[np.unique(np.linspace(0, len(queries) - 1, AUDIT).astype(int))]
    own = graph.vectors[np.unique(np.linspace(0, len(graph.vectors) - 1, AUDIT).astype(int))]
    aside = np.random.default_rng(7).normal(size=own.shape)
    aside -= np.einsum("nd,nd->n", aside, own)[:, None] * own
    aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-9)
    cosine = (1 + least) / 2
    return np.concatenate([picked, cosine * own + np.sqrt(1 - cosine**2) * aside]).astype(np.float32)


def links(graph: SmallWorld, queries: np.ndarray, least: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs (query, vector) with a cosine of ``least`` or more, a block of queries at a time."""
    n, beam = len(graph.vectors), BEAM

    def find(asked: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        if beam > WIDEST:
            return np.nonzero(asked @ graph.vectors.T >= least - 1e-4)
        ids, near = graph.search(asked, beam)
        hit = (near >= least - 1e-4) & (ids >= 0)
        full = (hit.sum(axis=1) > beam // 2) & (ids.shape[1] < n)
        own, column = np.nonzero(hit & ~full[:, None])
        other = ids[own, column]
        if full.any():  # a beam that links nearly fill may have missed some at its edge
            more = find(asked[full], 2 * beam)
            own, other = np.concatenate([own, np.flatnonzero(full)[more[0]]]), np.concatenate([other, more[1]])
        return own, other

    audited = audit_queries(graph, queries, least)
    truth = audited @ graph.vectors.T >= least
    while beam <= WIDEST and truth[find(audited, beam)].sum() < RECALL * truth.sum():
        beam *= 2
    for start in range(0, len(queries), TOGETHER):
        own, other = find(queries[start:start + TOGETHER].astype(np.float32), beam)
        yield start + own, other


class Forest:
    """Joined numbers; each tree hangs from its least number."""

    def __init__(self, n: int):
        self.up = np.arange(n)

    def root(self, x: np.ndarray) -> np.ndarray:
        while (self.up[x] != x).any():
            x = self.up[x]
        return x

    def join(self, a: np.ndarray, b: np.ndarray) -> None:
        while len(a):
            a, b = self.root(a), self.root(b)
            apart = a != b
            a, b = a[apart], b[apart]
            np.minimum.at(self.up, np.maximum(a, b), np.minimum(a, b))


def build(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
    group = group.sort_values("id")
    vectors = np.stack(group["vector"].to_numpy()).astype(np.float64)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)  # squares of tiny or huge components stay finite
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    packed = pickle.dumps((group["id"].to_numpy(), group["copies"].to_numpy(), vectors, SmallWorld(vectors)))
    return pd.DataFrame({"size": [key[0]], "shard": [key[1]], "graph": [packed]})


def link_vectors(vectors: DataFrame, least: float = 0.9, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """One row per input row: ``id``, ``n_links`` (other rows with a cosine of
    ``least`` or more) and ``component`` (the smallest id reachable by links).

    Vectors that are null, empty, all zero, or hold a null or a non-finite number are
    linked with nothing, and only vectors of one length with each other. Ids may be of
    any type that sorts. Rows that repeat an id are linked each by its own vector; a
    null id names a component only if none of its rows has another. Other columns are
    not read.
    """
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    usable = F.coalesce(finite & F.exists("vector", lambda x: x != 0), F.lit(False))
    rows = cut(vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector")).select(
        F.monotonically_increasing_id().alias("row"), "id", F.when(usable, F.col("vector")).alias("vector")))
    different = cut(rows.where("vector IS NOT NULL").groupBy("vector").agg(F.count(F.lit(1)).alias("copies"))
                    .withColumn("id", F.monotonically_increasing_id()))
    shards = max(SHARDS, -(-different.count() // SHARD_VECTORS))
    dealt = different.withColumn("size", F.size("vector")).withColumn("shard", F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int"))
    graphs = cut(dealt.groupBy("size", "shard").applyInPandas(build, "size int, shard int, graph binary"))

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for queries, graph in zip(batch.column(0), batch.column(1), strict=True):
                ids, _, own, _ = pickle.loads(queries.as_py())
                others, copies, exact, world = pickle.loads(graph.as_py())
                counts = np.zeros(len(ids), np.int64)
                # Equal ids on both sides are one number, so that the forest joins them.
                names, place = np.unique(np.concatenate([ids, others]), return_inverse=True)
                left, right = place[:len(ids)], place[len(ids):]
                forest = Forest(len(names))
                for a, b in links(world, own, least):
                    real = (np.einsum("nd,nd->n", own[a], exact[b]) >= least) & (left[a] != right[b])
                    a, b = a[real], b[real]
                    np.add.at(counts, a, copies[b])
                    forest.join(left[a], right[b])
                root = forest.root(np.arange(len(names)))
                tied = np.flatnonzero(root != np.arange(len(names)))
                linked = np.flatnonzero(counts)
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.concatenate([ids[linked], names[tied]])),
                    pa.array(np.concatenate([names[root[left[linked]]], names[root[tied]]])),
                    pa.array(np.concatenate([counts[linked], np.zeros(len(tied), np.int64)])),
                ], names=["a", "b", "n"])

    every = F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))
    queries = graphs.select("size", F.col("shard").alias("i"), every.alias("j"), F.col("graph").alias("queries"))
    searched = graphs.select("size", every.alias("i"), F.col("shard").alias("j"), "graph")
    found = cut(queries.join(searched, ["size", "i", "j"]).select("queries", "graph").mapInArrow(search, "a long, b long, n long"))
    counts = found.groupBy(F.col("a").alias("id")).agg(F.sum("n").alias("n"))
    groups = cut(different.join(counts, "id", "left").join(components(found.select("a", "b")), "id", "left").select(
        "vector", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("group")))
    # Written before each join, so that Spark can split a large group over tasks.
    rows = cut(rows.join(groups, "vector", "left").select("id", "n_links", "group"))
    least_ids = cut(rows.where("group IS NOT NULL").groupBy("group").agg(F.min("id").alias("component")))
    return rows.join(least_ids, "group", "left").select(
        "id", F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"), F.coalesce("component", "id").alias("component"))
