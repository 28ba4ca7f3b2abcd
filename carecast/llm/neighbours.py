"""Approximate nearest neighbours with a forest of random-projection trees.

The trees are grown on a bounded sample and sent to every task; every vector is then filed
under its leaf of each tree. A query walks all trees through one priority queue, nearest
splits first, until the leaves it has reached hold the wanted share of the distinct vectors. Queries
meet vectors leaf by leaf, where inner products are computed exactly.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carecast.llm.frames import read_table
from carecast.llm.vectors import best_matches, block_of, matrix, usable_vectors

LEAF_BLOCK = 4000
QUERY_BLOCK = 2000


@dataclass
class Forest:
    """Split planes of all trees; a child number below zero is leaf ``-child - 1``.

    ``members`` has a row per leaf that marks the sample's vectors in it.
    """
    roots: list[int]
    planes: np.ndarray
    offsets: np.ndarray
    children: np.ndarray
    members: np.ndarray

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """Leaf of every vector in every tree."""
        right = vectors @ self.planes.T > self.offsets
        out = np.zeros((len(vectors), len(self.roots)), np.int64)
        for t, root in enumerate(self.roots):
            at = np.full(len(vectors), root)
            while (inner := np.flatnonzero(at >= 0)).size:
                at[inner] = self.children[at[inner], right[inner, at[inner]].astype(int)]
            out[:, t] = -at - 1
        return out

    def search(self, vectors: np.ndarray, share: float, least: int) -> list[list[int]]:
        """Leaves that each query visits, until they hold ``share`` of the sample and ``least`` vectors of it.

        A vector counts once, however many trees lead to it.
        """
        margins = vectors @ self.planes.T - self.offsets
        wanted = max(share * self.members.shape[1], least)
        found = []
        for margin in margins:
            queue, leaves = [(0.0, root) for root in self.roots], []
            heapq.heapify(queue)
            seen = np.zeros(self.members.shape[1], bool)
            while queue and np.count_nonzero(seen) < wanted:
                far, node = heapq.heappop(queue)
                if node < 0:
                    leaves.append(-node - 1)
                    seen |= self.members[-node - 1]
                    continue
                m = float(margin[node])
                left, right = self.children[node].tolist()
                heapq.heappush(queue, (max(far, m), left))
                heapq.heappush(queue, (max(far, -m), right))
            found.append(leaves)
        return found


def grow_forest(sample: np.ndarray, trees: int, leaves: int, seed: int = 11) -> Forest:
    """Split at the median along the line between two random vectors, until a tree has ``leaves`` leaves."""
    rng = np.random.default_rng(seed)
    planes, offsets, children, members = [], [], [], []

    def grow(rows: np.ndarray, leaves: int) -> int:
        if leaves > 1 and len(rows) > 1:
            a, b = sample[rng.choice(rows, 2, replace=False)]
            length = np.linalg.norm(a - b)
            plane = (a - b) / length if length > 0 else a
            at = sample[rows] @ plane
            cut = float(np.median(at))
            if (at > cut).any():
                node = len(planes)
                planes.append(plane)
                offsets.append(cut)
                children.append((0, 0))
                children[node] = grow(rows[at <= cut], leaves // 2), grow(rows[at > cut], leaves - leaves // 2)
                return node
        members.append(np.isin(np.arange(len(sample)), rows))
        return -len(members)

    roots = [grow(np.arange(len(sample)), leaves) for _ in range(trees)]
    width = sample.shape[1]
    return Forest(roots, np.array(planes).reshape(-1, width), np.array(offsets), np.array(children).reshape(-1, 2),
                  np.array(members))


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int, trees: int = 2, leaves: int = 64,
                       share: float = 0.85, sample_rows: int = 10_000) -> DataFrame:
    """The ``k`` nearest found for each query: ``query_id``, ``rank`` (from 1), ``vec_id``, ``score``.

    Both frames have ``vec_id`` and ``embedding`` and come from ``usable_vectors``; a query
    never finds its own id. The sample holds the rows with the smallest hashed ids.
    Copies of a vector count as one in ``share``, so they take no search away from other
    rows. It trades time for recall: embeddings with clear clusters need far less than evenly
    spread ones. A query finds fewer than ``k`` only if there are no more.
    """
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample_rows).select("embedding").collect()
    if not sample:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    forest = grow_forest(np.unique([r["embedding"] for r in sample], axis=0), trees, leaves)
    # room for the query itself and for rows that rounding files in the next leaf
    least = 2 * (k + 1)

    @F.pandas_udf("array<int>")
    def filed_under(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for b in batches:
            yield pd.Series(list(forest.leaves(matrix(b)).astype(np.int32)))

    @F.pandas_udf("array<int>")
    def visited(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for b in batches:
            yield pd.Series(forest.search(matrix(b), share, least))

    filed = vectors.select("vec_id", "embedding", F.explode(filed_under("embedding")).alias("leaf"))
    # names of their own: both frames may come from one table
    asked = queries.select(F.col("vec_id").alias("query_id"), F.col("embedding").alias("query"),
                           F.explode(visited("embedding")).alias("leaf"))

    def blocks(rows: DataFrame, size: int, name: str) -> DataFrame:
        return rows.groupBy("leaf").agg(F.ceil(F.count(F.lit(1)) / size).alias(name))

    # a row per leaf at most, and the forest bounds the number of leaves
    grid = F.broadcast(blocks(filed, LEAF_BLOCK, "v_blocks").join(blocks(asked, QUERY_BLOCK, "q_blocks"), "leaf"))
    every = {n: F.explode(F.sequence(F.lit(0), F.col(n).cast("int") - 1)) for n in ("v_blocks", "q_blocks")}
    left = filed.join(grid, "leaf").select("leaf", "vec_id", "embedding", every["q_blocks"].alias("q"),
                                           block_of(F.col("vec_id"), F.col("v_blocks")).alias("v"))
    right = asked.join(grid, "leaf").select("leaf", "query_id", "query", every["v_blocks"].alias("v"),
                                            block_of(F.col("query_id"), F.col("q_blocks")).alias("q"))

    def rerank(v: pd.DataFrame, q: pd.DataFrame) -> pd.DataFrame:
        ids, query_ids = v["vec_id"].to_numpy(), q["query_id"].to_numpy()
        if not len(ids) or not len(query_ids):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        scores = matrix(q["query"]) @ matrix(v["embedding"]).T
        scores[query_ids[:, None] == ids] = -np.inf
        return best_matches(query_ids, scores, ids, k)

    key = ["leaf", "v", "q"]
    found = (left.groupBy(*key).cogroup(right.groupBy(*key))
             .applyInPandas(rerank, "query_id long, vec_id long, score double")
             # trees overlap: the same pair may come from several leaves
             .groupBy("query_id", "vec_id").agg(F.max("score").alias("score")))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= k)


def embedding_neighbours(spark: SparkSession, source_dir: str) -> DataFrame:
    """20 nearest rows, by inner product, of every embedding whose id is divisible by 20."""
    vectors = usable_vectors(read_table(spark, source_dir, "embeddings"), allow_zero=False)
    return nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"), 20)
