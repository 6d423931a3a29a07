"""Approximate nearest neighbours: one navigable small-world graph per shard.

Each vector is a node linked to close and mutually diverse vectors; sparser upper
layers lead a search near its target.  A shard stores its graph as flat arrays of
neighbour numbers.  Every query searches every shard, and the shards' results are
merged, so shards are built and searched independently.
"""

from __future__ import annotations

import heapq
import pickle

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadpulse.llm.common import ship_package, stored

SHARD_VECTORS = 4_000
QUERY_BLOCK = 4_000


class Graph:
    """A hierarchical small-world graph over unit vectors."""

    def __init__(self, vectors: np.ndarray, links: int = 16, breadth: int = 96, seed: int = 7):
        self.vectors = vectors.astype(np.float32)
        self.links, self.breadth = links, breadth
        size = len(vectors)
        levels = np.random.default_rng(seed).exponential(1 / np.log(links), size).astype(int)
        # layers[l][node]: its neighbours there, -1 where there are fewer.
        self.layers = [
            np.full((size, (2 if level == 0 else 1) * links), -1, np.int32)
            for level in range(int(levels.max(initial=0)) + 1)
        ]
        self.entry, self.top = 0, int(levels[0]) if size else 0
        for node in range(1, size):
            self._insert(node, int(levels[node]))

    def _search(self, query: np.ndarray, starts: list[int], level: int, breadth: int) -> list[tuple[float, int]]:
        """The ``breadth`` nearest nodes found, as (similarity, node), best first."""
        neighbours = self.layers[level]
        seen = np.zeros(len(self.vectors), bool)
        seen[starts] = True
        near = (self.vectors[starts] @ query).tolist()
        best = list(zip(near, starts, strict=True))
        heapq.heapify(best)
        open_ = [(-s, n) for s, n in best]
        heapq.heapify(open_)
        while open_:
            distance, node = heapq.heappop(open_)
            if len(best) >= breadth and -distance < best[0][0]:
                break
            around = neighbours[node]
            around = around[around >= 0]
            around = around[~seen[around]]
            if not len(around):
                continue
            seen[around] = True
            for s, n in zip((self.vectors[around] @ query).tolist(), around.tolist(), strict=True):
                if len(best) < breadth:
                    heapq.heappush(best, (s, n))
                elif s > best[0][0]:
                    heapq.heapreplace(best, (s, n))
                else:
                    continue
                heapq.heappush(open_, (-s, n))
        return sorted(best, reverse=True)

    def _diverse(self, found: list[tuple[float, int]], count: int) -> list[int]:
        """Neighbours that are closer to the node than to each other; then the closest."""
        nodes = np.array([n for _, n in found])
        if len(nodes) <= count:
            return nodes.tolist()
        between = self.vectors[nodes] @ self.vectors[nodes].T
        kept: list[int] = []
        closest = np.full(len(nodes), -2.0)
        for i, (similarity, _) in enumerate(found):
            if closest[i] < similarity:
                kept.append(i)
                if len(kept) == count:
                    break
                np.maximum(closest, between[i], out=closest)
        taken = set(kept)
        kept += [i for i in range(len(nodes)) if i not in taken][: count - len(kept)]
        return nodes[kept].tolist()

    def _insert(self, node: int, level: int) -> None:
        query, starts = self.vectors[node], [self.entry]
        for upper in range(self.top, level, -1):
            starts = [self._search(query, starts, upper, 1)[0][1]]
        for layer in range(min(level, self.top), -1, -1):
            found = self._search(query, starts, layer, self.breadth)
            neighbours, width = self.layers[layer], self.layers[layer].shape[1]
            chosen = self._diverse(found, self.links)
            neighbours[node, : len(chosen)] = chosen
            for other in chosen:
                row = neighbours[other]
                free = np.flatnonzero(row < 0)
                if len(free):
                    row[free[0]] = node
                    continue
                all_ = np.append(row, node)
                near = (self.vectors[all_] @ self.vectors[other]).tolist()
                ranked = sorted(zip(near, all_.tolist(), strict=True), reverse=True)
                row[:] = self._diverse(ranked, width)
            starts = [n for _, n in found]
        if level > self.top:
            self.entry, self.top = node, level

    def nearest(self, query: np.ndarray, breadth: int) -> list[int]:
        starts = [self.entry]
        for upper in range(self.top, 0, -1):
            starts = [self._search(query, starts, upper, 1)[0][1]]
        return [n for _, n in self._search(query, starts, 0, breadth)]


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def usable(vectors: DataFrame) -> DataFrame:
    """(vec_id, vector) of the rows whose vector is finite, complete and not zero."""
    vector = F.col("embedding").cast("array<double>")
    rows = vectors.where("vec_id IS NOT NULL").select("vec_id", vector.alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return rows.where(finite & F.exists("vector", lambda x: x != 0))


def build_index(rows: DataFrame, count: int, shard_vectors: int = SHARD_VECTORS) -> DataFrame:
    """One row per shard: (shard, graph).  Equal vectors are one node, which keeps
    their ``count + 1`` smallest ids: no search returns more of them."""
    ship_package(rows.sparkSession)
    ranked = Window.partitionBy("vector").orderBy("vec_id")
    nodes = rows.withColumn("n", F.row_number().over(ranked)).where(F.col("n") <= count + 1)
    nodes = nodes.groupBy("vector").agg(F.sort_array(F.collect_list("vec_id")).alias("ids"))
    nodes = stored(nodes, "vectors")
    shards = max(1, -(-nodes.count() // shard_vectors))

    def build(table: pa.Table) -> pa.Table:
        vectors = np.array(table.column("vector").to_pylist(), np.float64)
        graph = Graph(unit(vectors))
        data = pickle.dumps((graph, vectors, table.column("ids").to_pylist()))
        return pa.table({"shard": table.column("shard")[:1], "graph": pa.array([data], pa.binary())})

    shard = F.pmod(F.xxhash64(F.col("ids")[0]), F.lit(shards)).alias("shard")
    return stored(
        nodes.select("vector", "ids", shard).groupBy("shard").applyInArrow(build, "shard long, graph binary"),
        "graphs",
    )


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, count: int = 5, breadth: int = 128,
    shard_vectors: int = SHARD_VECTORS,
) -> DataFrame:
    """The ``count`` rows of ``vectors`` found with the largest cosine to each query.

    Both tables need ``vec_id`` and ``embedding``, of one dimension; other columns are
    not read.  Vectors that are null, zero, or hold null or non-finite components take
    no part.  A query does not find the row with its own vec_id.  Returns query_id,
    rank from 1, vec_id and score: the cosine of the original vectors in double
    precision, ties to the smaller vec_id.  Without vectors or queries there are no rows.
    Rows repeated under one vec_id are one row: of different vectors, any one of them.
    """
    index = build_index(stored(usable(vectors).dropDuplicates(["vec_id"]), "usable"), count, shard_vectors)
    asked = stored(usable(queries).dropDuplicates(["vec_id"]), "asked")
    blocks = max(1, -(-asked.count() // QUERY_BLOCK))
    shards = [r.shard for r in index.select("shard").collect()]

    def search(index_rows: pa.Table, query_rows: pa.Table) -> pa.Table:
        out: list[tuple[int, int, float]] = []
        if index_rows.num_rows and query_rows.num_rows:
            graph, originals, ids = pickle.loads(index_rows.column("graph")[0].as_py())
            norms = np.linalg.norm(originals, axis=1)
            asked_vectors = np.array(query_rows.column("vector").to_pylist(), np.float64)
            units = unit(asked_vectors).astype(np.float32)
            for query_id, vector, one in zip(
                query_rows.column("vec_id").to_pylist(), asked_vectors, units, strict=True
            ):
                found = graph.nearest(one, breadth)
                scores = (originals[found] * vector).sum(1) / (norms[found] * np.linalg.norm(vector))
                rows = [(-s, i) for s, n in zip(scores.tolist(), found, strict=True) for i in ids[n] if i != query_id]
                out += [(query_id, i, -s) for s, i in heapq.nsmallest(count, rows)]
        columns = list(zip(*out, strict=True)) or [[], [], []]
        kinds = (pa.int64(), pa.int64(), pa.float64())
        return pa.table(
            [pa.array(c, t) for c, t in zip(columns, kinds, strict=True)], names=["query_id", "vec_id", "score"]
        )

    per_block = index.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    block = F.pmod(F.hash("vec_id"), F.lit(blocks)).alias("block")
    everywhere = F.explode(F.array(*map(F.lit, shards)).cast("array<bigint>")).alias("shard")
    per_shard = asked.select("vec_id", "vector", block, everywhere)
    found = per_block.groupBy("shard", "block").cogroup(per_shard.groupBy("shard", "block")).applyInArrow(
        search, "query_id long, vec_id long, score double"
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")
