"""Vector rows: which take part, how they are dealt into blocks, sums over tasks, and best matches."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable_vectors(table: DataFrame, allow_zero: bool, keep: tuple[str, ...] = ()) -> DataFrame:
    """``vec_id``, ``embedding`` (doubles) and the columns of ``keep``, for the rows that take part.

    Null vectors and those with a null, NaN or infinite component are left out, and so are
    zero vectors unless allowed. If lengths differ, the commonest counts (the larger of two
    equally common ones) and the rest are left out.
    """
    v = F.col("embedding").cast("array<double>")
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = table.where("vec_id is not null and size(embedding) > 0").select("vec_id", v.alias("embedding"), *keep).where(finite)
    if not allow_zero:
        rows = rows.where(F.exists("embedding", lambda x: x != 0))
    lengths = rows.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), F.desc("n")).first()
    return rows.where(F.size("embedding") == (lengths["n"] if lengths else 0))


def column_matrix(column: pa.Array) -> np.ndarray:
    """An Arrow column of number lists of one length as a matrix with a row per list."""
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1) if len(column) else flat.reshape(0, 1)


def summed_rows(partial: DataFrame, shape: tuple[int, int]) -> np.ndarray:
    """Sum over tasks of matrices that each task returns as rows of ``row`` and ``values``.

    Only the matrix of sums reaches the driver, however many tasks and vectors there are.
    """
    sums = np.zeros(shape)
    places = partial.select("row", F.posexplode("values")).groupBy("row", "pos").agg(F.sum("col").alias("total"))
    for r in places.collect():
        sums[r["row"], r["pos"]] = r["total"]
    return sums


def matrix(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors.to_numpy()) if len(vectors) else np.zeros((0, 1))


def block_of(row_id: Column, blocks: Column) -> Column:
    """One of ``blocks`` numbers for a row, by its hashed id."""
    return F.pmod(F.xxhash64(row_id), blocks.cast("long")).cast("int")


def best_matches(query_ids: np.ndarray, scores: np.ndarray, ids: np.ndarray, k: int) -> pd.DataFrame:
    """Each query's ``k`` highest finite scores, ties to smaller ids; scores has a row per query."""
    if scores.shape[1] > k:
        least = np.partition(scores, scores.shape[1] - k, axis=1)[:, scores.shape[1] - k]
    else:
        least = np.full(len(scores), -np.inf)
    q, c = np.nonzero((scores >= least[:, None]) & np.isfinite(scores))
    order = np.lexsort((ids[c], -scores[q, c], q))
    q, c = q[order], c[order]
    rank = np.arange(len(q)) - np.searchsorted(q, q)
    q, c = q[rank < k], c[rank < k]
    return pd.DataFrame({"query_id": query_ids[q], "vec_id": ids[c], "score": scores[q, c]})
