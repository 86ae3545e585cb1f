"""Approximate nearest neighbours by cosine: one hierarchical navigable small-world graph per shard.

A graph's nodes are numbered in random order and every upper layer holds the
first nodes of the layer below, so a layer is one flat array of neighbour
numbers.  Nodes are inserted, and queries answered, hundreds at a time: each
NumPy step expands the best open candidates of all of them.  Equal vectors
share a node.  Every query visits every shard; the shards' answers are merged.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.llm.staging import stored

SHARD_ROWS = 8_192
QUERY_ROWS = 2_048
LINKS = 24
BEAM = 96
_SHRINK = 16
_INSERT = 256


class Graph:
    """``vectors``: unit vectors in the order of the nodes; ``layers``: neighbours by node, -1 for none, top layer first."""

    def __init__(self, vectors: np.ndarray, layers: list[np.ndarray] | None = None):
        self.vectors = vectors.astype(np.float32)
        self.layers = layers if layers is not None else []
        if layers is None:
            sizes = [len(vectors)]
            while sizes[-1] > 2 * _SHRINK:
                sizes.append(sizes[-1] // _SHRINK)
            for size in reversed(sizes):
                self._build(size)

    def _build(self, size: int) -> None:
        links = np.full((size, LINKS), -1, np.int32)
        above = len(self.layers)
        self.layers.append(links)
        done = 0
        while done < size:
            new = np.arange(done, min(size, done + min(_INSERT, max(1, done))))
            own = self.vectors[new]
            among = own @ own.T
            np.fill_diagonal(among, -np.inf)
            near = np.argsort(-among, 1)[:, :LINKS]
            ids, sims = new[near], np.take_along_axis(among, near, 1)
            if done:
                entry = self._descend(own, above) if above else np.zeros((len(new), 1), np.int64)
                entry = np.where(entry < done, entry, 0)
                old, old_sims = self._search(own, links, entry, min(BEAM, done))
                ids, sims = np.concatenate([old, ids], 1), np.concatenate([old_sims, sims], 1)
            links[new] = self._spread(ids, sims, LINKS // 2 if done else LINKS)
            self._link_back(links, new)
            done = int(new[-1]) + 1

    def _spread(self, ids: np.ndarray, sims: np.ndarray, most: int) -> np.ndarray:
        """Choose up to ``most`` neighbours, each nearer to the node than to any chosen before; then the nearest others."""
        order = np.argsort(-sims, 1, kind="stable")[:, : 3 * LINKS]
        ids, sims = np.take_along_axis(ids, order, 1), np.take_along_axis(sims, order, 1)
        real = np.isfinite(sims) & (ids >= 0)
        points = self.vectors[np.where(real, ids, 0)]
        between = points @ points.transpose(0, 2, 1)
        chosen = np.zeros(ids.shape, bool)
        for k in range(ids.shape[1]):
            hidden = (chosen & (between[:, k] > sims[:, k : k + 1])).any(1)
            chosen[:, k] = real[:, k] & ~hidden & (chosen.sum(1) < most)
        rank = np.argsort(np.where(chosen, 0, np.where(real, 1, 2)), 1, kind="stable")[:, :most]
        out = np.full((len(ids), LINKS), -1, np.int32)
        out[:, : rank.shape[1]] = np.where(np.take_along_axis(real, rank, 1), np.take_along_axis(ids, rank, 1), -1)
        return out

    def _link_back(self, links: np.ndarray, new: np.ndarray) -> None:
        to, source = links[new].ravel(), np.repeat(new, LINKS)
        to, source = to[to >= 0], source[to >= 0]
        order = np.argsort(to, kind="stable")
        nodes, first, counts = np.unique(to[order], return_index=True, return_counts=True)
        place = np.arange(len(order)) - np.repeat(first, counts)
        added = np.full((len(nodes), int(counts.max(initial=0))), -1, np.int64)
        added[np.repeat(np.arange(len(nodes)), counts), place] = source[order]
        for at in range(0, len(nodes), 1024):
            some = nodes[at : at + 1024]
            ids = np.concatenate([links[some], added[at : at + 1024]], 1)
            ids.sort(1)
            ids[:, 1:][ids[:, 1:] == ids[:, :-1]] = -1
            sims = np.einsum("nkd,nd->nk", self.vectors[ids], self.vectors[some])
            links[some] = self._spread(ids, np.where(ids >= 0, sims, -np.inf), LINKS)

    def _search(self, queries: np.ndarray, links: np.ndarray, entry: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``beam`` best nodes found for each query, best first; -1 where fewer were found."""
        n = len(queries)
        ids = np.full((n, beam), -1, np.int64)
        sims = np.full((n, beam), -np.inf, np.float32)
        entry = entry[:, :beam]
        ids[:, : entry.shape[1]] = entry
        sims[:, : entry.shape[1]] = np.einsum("nkd,nd->nk", self.vectors[entry], queries)
        seen = np.zeros((n, len(links)), bool)
        seen[np.arange(n)[:, None], entry] = True
        ids[:, 1 : entry.shape[1]][entry[:, 1:] == entry[:, :1]] = -1
        sims[ids < 0] = -np.inf
        open_ = ids >= 0
        live = np.arange(n)
        while len(live):
            width = min(4, beam)
            best = np.argsort(np.where(open_[live], -sims[live], np.inf), 1)[:, :width]
            rows = live[:, None]
            valid = open_[rows, best]
            open_[rows, best] = False
            near = np.where(valid[:, :, None], links[np.where(valid, ids[rows, best], 0)], -1).reshape(len(live), -1).astype(np.int64)
            near.sort(1)
            near[:, 1:][near[:, 1:] == near[:, :-1]] = -1
            near[(near >= 0) & seen[rows, near]] = -1
            row, col = np.nonzero(near >= 0)
            seen[live[row], near[row, col]] = True
            fresh = np.full(near.shape, -np.inf, np.float32)
            fresh[row, col] = np.einsum("nd,nd->n", self.vectors[near[row, col]], queries[live[row]])
            all_sims = np.concatenate([sims[live], fresh], 1)
            top = np.argpartition(-all_sims, beam - 1, 1)[:, :beam]
            sims[live] = np.take_along_axis(all_sims, top, 1)
            ids[live] = np.take_along_axis(np.concatenate([ids[live], near], 1), top, 1)
            open_[live] = np.take_along_axis(np.concatenate([open_[live], near >= 0], 1), top, 1)
            live = live[open_[live].any(1)]
        order = np.argsort(-sims, 1, kind="stable")
        return np.take_along_axis(ids, order, 1), np.take_along_axis(sims, order, 1)

    def _descend(self, queries: np.ndarray, layers: int) -> np.ndarray:
        """Entry points for the layer below the first ``layers`` ones."""
        entry = np.zeros((len(queries), 1), np.int64)
        for links in self.layers[:layers]:
            found, _ = self._search(queries, links, entry, min(8, len(links)))
            entry = np.where(found[:, :4] >= 0, found[:, :4], found[:, :1])
            entry = np.concatenate([entry[:, :1], np.where(entry[:, 1:] == entry[:, :1], entry[:, :1], entry[:, 1:])], 1)
        return entry

    def nearest(self, queries: np.ndarray, beam: int = BEAM) -> np.ndarray:
        """Node numbers by query, best first."""
        queries = queries.astype(np.float32)
        return self._search(queries, self.layers[-1], self._descend(queries, len(self.layers) - 1), min(beam, len(self.vectors)))[0]


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _build(table: pa.Table) -> pa.Table:
    """One shard's graph as flat arrays."""
    table = table.sort_by("id").combine_chunks()
    order = np.random.default_rng(3).permutation(len(table))
    table = table.take(pa.array(order)).combine_chunks()
    vectors = _matrix(table["embedding"].combine_chunks())
    graph = Graph(_unit(vectors))
    return pa.table(
        {
            "shard": table["shard"][:1],
            "ids": pa.array([table["id"].to_pylist()], pa.list_(pa.int64())),
            "vectors": [vectors.astype("<f8").tobytes()],
            "layers": pa.array([[layer.astype("<i4").tobytes() for layer in graph.layers]], pa.list_(pa.binary())),
        }
    )


def _answer(k: int):
    def run(queries: pa.Table, graphs: pa.Table) -> pa.Table:
        ids, scores, found = [], [], []
        for row in graphs.to_pylist() if len(queries) else ():
            nodes = np.array(row["ids"])
            vectors = np.frombuffer(row["vectors"], "<f8").reshape(len(nodes), -1)
            graph = Graph(_unit(vectors), [np.frombuffer(x, "<i4").reshape(-1, LINKS) for x in row["layers"]])
            asked = _matrix(queries["embedding"].combine_chunks())
            for at in range(0, len(asked), _INSERT):
                some = asked[at : at + _INSERT]
                near = graph.nearest(_unit(some))[:, : 2 * k]
                rows, cols = np.nonzero(near >= 0)
                hit = near[rows, cols]
                exact = np.einsum("nd,nd->n", some[rows], vectors[hit])
                exact /= np.linalg.norm(some[rows], axis=1) * np.linalg.norm(vectors[hit], axis=1)
                ids.append(queries["vec_id"].to_numpy()[at + rows])
                found.append(nodes[hit])
                scores.append(exact)
        join = lambda parts, kind: pa.array(np.concatenate(parts) if parts else [], kind)
        return pa.table({"query_id": join(ids, pa.int64()), "id": join(found, pa.int64()), "score": join(scores, pa.float64())})

    return run


def usable(vectors: DataFrame) -> DataFrame:
    """Rows whose vector has a direction: no null, no null or non-finite component, not all zero, as wide as most."""
    fine = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = vectors.where(fine & F.exists("embedding", lambda x: x != 0)).select("vec_id", "embedding")
    width = vectors.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return vectors.where(F.size("embedding") == (width["n"] if width else 0))


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` rows of ``vectors`` nearest to each query by cosine, without the query's own row.

    Both have ``vec_id`` (never null, no value twice) and ``embedding`` (array of numbers).  Vectors that have no direction, or
    another width than most, take no part.  Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, ties by the smaller id.
    """
    vectors = usable(vectors)
    first = Window.partitionBy("embedding").orderBy("vec_id")
    # Of equal vectors no more than k + 1 can be in an answer: those with the smallest ids.
    members = vectors.withColumn("n", F.row_number().over(first)).where(F.col("n") <= k + 1)
    nodes = stored(members.groupBy("embedding").agg(F.min("vec_id").alias("id"), F.collect_list("vec_id").alias("members")), "nodes")
    shards = max(1, math.ceil(nodes.count() / SHARD_ROWS))
    queries = stored(usable(queries), "queries")
    blocks = max(1, math.ceil(queries.count() / QUERY_ROWS))
    dealt = nodes.select("id", "embedding", F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int").alias("shard"))
    graphs = dealt.groupBy("shard").applyInArrow(_build, "shard int, ids array<long>, vectors binary, layers array<binary>")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    graphs = stored(graphs, "graphs").withColumn("block", every(blocks))
    asked = queries.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")).withColumn("shard", every(shards))
    by = ["shard", "block"]
    found = asked.groupBy(*by).cogroup(graphs.groupBy(*by)).applyInArrow(_answer(k), "query_id long, id long, score double")
    found = found.join(nodes.select("id", "members"), "id").select("query_id", "score", F.explode("members").alias("vec_id"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.where("vec_id <> query_id").withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
