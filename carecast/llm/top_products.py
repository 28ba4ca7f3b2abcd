"""Exact top-k search by inner product: branch and bound in a ball tree per shard.

Vectors are dealt into shards, and each shard builds a ball tree. A block of queries walks
the tree node by node, highest upper bound first, and leaves out every node that cannot
reach a query's k-th best score. Queries first search one shard each; the k-th score found
there goes along to all other shards, which prune with it from the start.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carecast.llm.frames import read_table, stored
from carecast.llm.vectors import block_of, matrix, usable_vectors

SHARD_ROWS = 20_000
QUERY_BLOCK = 1000
LEAF_ROWS = 256
SCALE = 256
FOUND = "query_id long, vec_id long, score double"


class BallTree:
    """Balls around nested halves of a matrix's rows; leaves hold row numbers."""

    def __init__(self, rows: np.ndarray):
        self.rows, self.centres, self.radii, self.parts = rows, [], [], []
        self._grow(np.arange(len(rows)))
        self.centres, self.radii = np.array(self.centres), np.array(self.radii)

    def _grow(self, members: np.ndarray) -> int:
        node, points = len(self.centres), self.rows[members]
        centre = points.mean(0)
        away = np.linalg.norm(points - centre, axis=1)
        self.centres.append(centre)
        self.radii.append(away.max())
        self.parts.append(members)
        if len(members) > LEAF_ROWS and away.max() > 0:
            far = points[away.argmax()]
            other = points[np.linalg.norm(points - far, axis=1).argmax()]
            order = np.argsort(points @ (far - other), kind="stable")
            half = len(members) // 2
            self.parts[node] = self._grow(members[order[:half]]), self._grow(members[order[half:]])
        return node

    def upper_bounds(self, queries: np.ndarray) -> np.ndarray:
        """Highest inner product each query could have inside each ball, rounded up a little."""
        bound = queries @ self.centres.T + np.linalg.norm(queries, axis=1)[:, None] * self.radii
        return bound + 1e-9 * np.abs(bound) + 1e-9


def search_tree(tree: BallTree, ids: np.ndarray, queries: np.ndarray, query_ids: np.ndarray, floor: np.ndarray,
                k: int) -> pd.DataFrame:
    """Each query's best ``k`` rows that score at least its ``floor``; ties go to smaller ids."""
    bounds = tree.upper_bounds(queries)
    best = np.full((len(queries), k), -np.inf)
    best_ids = np.full((len(queries), k), np.iinfo(np.int64).max)
    floor, queue = floor.copy(), [(-bounds[:, 0].max(), 0)]
    while queue:
        _, node = heapq.heappop(queue)
        active = np.flatnonzero(bounds[:, node] >= floor)
        if not len(active):
            continue
        part = tree.parts[node]
        if isinstance(part, tuple):
            for child in part:
                heapq.heappush(queue, (-bounds[active, child].max(), child))
            continue
        for start in range(0, len(part), LEAF_ROWS):
            rows = part[start:start + LEAF_ROWS]
            scores = queries[active] @ tree.rows[rows].T
            scores[query_ids[active, None] == ids[rows]] = -np.inf
            merged = np.hstack([best[active], scores])
            named = np.hstack([best_ids[active], np.broadcast_to(ids[rows], scores.shape)])
            top = np.lexsort((named, -merged), axis=1)[:, :k]
            best[active] = np.take_along_axis(merged, top, 1)
            best_ids[active] = np.take_along_axis(named, top, 1)
        floor[active] = np.maximum(floor[active], best[active, -1])
    q, c = np.nonzero(np.isfinite(best))
    return pd.DataFrame({"query_id": query_ids[q], "vec_id": best_ids[q, c], "score": best[q, c]})


def top_products(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` highest inner products of each query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both frames have ``vec_id`` and ``embedding`` and come from ``usable_vectors``; a query
    never finds its own id. Scores of whole-number vectors are exact below 2^53.
    """
    shards = F.lit(max(1, -(-vectors.count() // SHARD_ROWS)))
    blocks = F.lit(max(1, -(-queries.count() // QUERY_BLOCK)))
    shard, block = block_of(F.col("vec_id"), shards), F.pmod(F.xxhash64("vec_id", F.lit(1)), blocks.cast("long"))
    dealt = vectors.withColumn("shard", shard)
    # names of their own: both frames may come from one table
    blocked = queries.select(F.col("vec_id").alias("query_id"), F.col("embedding").alias("query"),
                             block.cast("int").alias("block"), shard.alias("home"))

    def search(v: pd.DataFrame, q: pd.DataFrame) -> pd.DataFrame:
        if not len(v) or not len(q):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        return search_tree(BallTree(matrix(v["embedding"])), v["vec_id"].to_numpy(), matrix(q["query"]),
                           q["query_id"].to_numpy(), q["floor"].to_numpy(np.float64), k)

    def search_shards(asked: DataFrame) -> DataFrame:
        every_block = F.explode(F.sequence(F.lit(0), blocks.cast("int") - 1))
        return (dealt.withColumn("block", every_block).groupBy("shard", "block")
                .cogroup(asked.select("shard", "block", "query_id", "query", "floor").groupBy("shard", "block"))
                .applyInPandas(search, FOUND))

    first = stored(search_shards(blocked.withColumn("shard", F.col("home")).withColumn("floor", F.lit(float("-inf")))),
                   "first-shard")
    reached = first.groupBy("query_id").agg(F.when(F.count(F.lit(1)) >= k, F.min("score")).alias("kth"))
    others = (blocked.join(reached, "query_id", "left")
              .withColumn("floor", F.coalesce("kth", F.lit(float("-inf"))))
              .withColumn("shard", F.explode(F.sequence(F.lit(0), shards.cast("int") - 1))).where("shard != home"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return (first.union(search_shards(others)).select("query_id", rank.alias("rank"), "vec_id", "score")
            .where(F.col("rank") <= k))


def embedding_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """5 highest whole-number inner products of every embedding whose id is divisible by 50."""
    usable = usable_vectors(read_table(spark, source_dir, "embeddings"), allow_zero=True)
    whole = usable.select("vec_id", F.transform("embedding", lambda x: F.floor(x * SCALE).cast("double")).alias("embedding"))
    found = top_products(whole, whole.where("vec_id % 50 = 0"), 5)
    return found.withColumn("score", F.col("score").cast("long"))
