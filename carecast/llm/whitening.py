"""Whitening of embeddings: decorrelated components of unit variance.

Equal vectors are grouped first and carry their number as a weight, so copies cost nothing
in the matrix products. Tasks return weighted sums and centred products of their vectors;
only those sums reach the driver, where the covariance is split into eigenvectors. Each
distinct vector is whitened once and handed to all rows that hold it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carecast.llm.frames import read_table, stored
from carecast.llm.vectors import column_matrix, summed_rows, usable_vectors

COMPONENTS = 8
SCALE, SHIFT = 1024, 100_000
# Eigenvalues below this share of the variance are rounding noise.
NOISE = 1e-12
WHITENED = ("vec_id long, component int, n long, deviation long, whitened double, explained double, "
            "identity_error double")


def covariance(vectors: DataFrame, column: str, width: int) -> tuple[float, np.ndarray, np.ndarray]:
    """Total weight, weighted sums and weighted covariance of a list column; weights are in ``copies``.

    Vectors are centred before they are multiplied. Sums of whole numbers are exact below 2^53.
    """

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(width + 1)
        for b in batches:
            weights = b.column("copies").to_numpy(zero_copy_only=False).astype(float)
            total += np.append(weights.sum(), weights @ column_matrix(b.column(column)) if len(b) else np.zeros(width))
        yield pa.RecordBatch.from_pydict({"row": pa.array([0], pa.int32()), "values": [total]})

    chosen = vectors.select("copies", column)
    n, *total = summed_rows(chosen.mapInArrow(sums, "row int, values array<double>"), (1, width + 1))[0]
    total = np.array(total)
    if not n:
        return 0.0, total, np.zeros((width, width))
    mean = total / n

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = np.zeros((width, width))
        for b in batches:
            if len(b):
                centred = column_matrix(b.column(column)) - mean
                weights = b.column("copies").to_numpy(zero_copy_only=False).astype(float)
                out += (centred * weights[:, None]).T @ centred
        yield pa.RecordBatch.from_pydict({"row": pa.array(range(width), pa.int32()), "values": list(out)})

    return n, total, summed_rows(chosen.mapInArrow(products, "row int, values array<double>"), (width, width)) / n


def _name(vector: Column) -> list[Column]:
    """Two 64-bit hashes that name a vector; joining on them moves no vectors."""
    return [F.xxhash64(vector).alias("name"), F.xxhash64(F.lit(1), vector).alias("name_too")]


def whiten(vectors: DataFrame, components: int = COMPONENTS, count_copies: bool = True) -> DataFrame:
    """Whitened components of every row of ``vectors`` (``vec_id`` and ``embedding``, whole numbers as doubles).

    Copies of a vector count as often as they occur, or once without ``count_copies``. One row
    per vector and component, from 1 by falling variance: ``n`` (fitted vectors), ``deviation``
    (squared distance of n times the vector from the sum of all, null from 2^63 on), ``whitened``,
    ``explained`` (share of the variance) and ``identity_error`` (how far the covariance of the
    whitened vectors is from the identity at most). Components without variance are left out, so
    equal vectors alone give no rows. Repeated ``vec_id``s are rows of their own.
    """
    spark = vectors.sparkSession
    copies = F.count(F.lit(1)) if count_copies else F.max(F.lit(1)).cast("long")
    distinct = stored(vectors.groupBy("embedding").agg(copies.alias("copies")), "distinct-vectors")
    first = distinct.select(F.size("embedding").alias("width")).first()
    if first is None:
        return spark.createDataFrame([], WHITENED)
    n, total, spread = covariance(distinct, "embedding", first["width"])
    values, axes = np.linalg.eigh(spread)
    found = [i for i in np.argsort(-values)[:components] if values[i] > NOISE * np.trace(spread)]
    if not found:
        return spark.createDataFrame([], WHITENED)
    mean, turn, explained = total / n, axes[:, found] / np.sqrt(values[found]), values[found] / np.trace(spread)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            x = column_matrix(b.column("embedding")) if len(b) else np.zeros((0, len(mean)))
            away = n * x - total
            fits = (away ** 2).sum(1) < 2.0 ** 63
            squares = (np.where(fits[:, None], away, 0).astype(np.int64) ** 2).sum(1)
            yield pa.RecordBatch.from_arrays(
                [b.column("name"), b.column("name_too"), b.column("copies"), pa.array(squares, mask=~fits),
                 pa.array(list((x - mean) @ turn), pa.list_(pa.float64()))],
                names=["name", "name_too", "copies", "deviation", "whitened"])

    whitened = stored(distinct.select(*_name(F.col("embedding")), "copies", "embedding").mapInArrow(
        project, "name long, name_too long, copies long, deviation long, whitened array<double>"), "whitened-vectors")
    error = float(np.abs(covariance(whitened, "whitened", len(found))[2] - np.eye(len(found))).max())
    rows = vectors.select("vec_id", *_name(F.col("embedding"))).join(whitened, ["name", "name_too"])
    return rows.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(int(n)).cast("long").alias("n"), "deviation", "whitened",
        F.get(F.array(*map(F.lit, explained.tolist())), F.col("at")).alias("explained"),
        F.lit(error).alias("identity_error"))


def whitened_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The first 8 whitened components of every embedding, each entry scaled to a whole number first."""
    usable = usable_vectors(read_table(spark, source_dir, "embeddings"), allow_zero=True)
    whole = F.transform("embedding", lambda c: (F.floor(c * SCALE) + SHIFT).cast("double"))
    return whiten(usable.select("vec_id", whole.alias("embedding")))
