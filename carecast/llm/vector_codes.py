"""Compression of embeddings to short codes: each part of a vector becomes the number of its nearest codebook entry.

Codebooks are refined in rounds over all vectors. Each part keeps the distance to its
second-nearest entry and the round in which it was measured. The codebooks of all rounds are
kept too, so a later round knows how far every entry has really moved since then, which is
never more than the sum of its single moves. A part whose own entry is still nearer than any
other can have come keeps its code; only the rest are compared with the whole codebook.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carecast.llm.frames import read_table, stored
from carecast.llm.vectors import column_matrix, summed_rows, usable_vectors

PARTS, ENTRIES, ROUNDS = 4, 256, 4
SCALE = 1024
# Distances are rounded; a bound must win by more than that.
SLACK = 1e-6
STATE = ["codes", "bounds", "stamps"]


def squared_distances(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """All squared distances, exact for whole numbers while they stay below 2^52."""
    return (points ** 2).sum(1)[:, None] - 2 * (points @ entries.T) + (entries ** 2).sum(1)


def assign(points: np.ndarray, codes: np.ndarray, bounds: np.ndarray, stamps: np.ndarray,
           history: list[np.ndarray]) -> int:
    """Update each point's nearest entry of the newest codebook, in place; ties go to the lower number.

    ``bounds`` holds the distance to the second-nearest entry in round ``stamps``, -1 for never.
    Returns how many points had to be compared with all entries.
    """
    entries, stale = history[-1], stamps < 0
    own = np.sqrt(((points - entries[codes]) ** 2).sum(1))
    for stamp in np.unique(stamps[~stale]):
        moved = np.linalg.norm(entries - history[stamp], axis=1)
        farthest = int(moved.argmax())
        others = np.where(codes == farthest, np.delete(moved, farthest).max(initial=0), moved[farthest])
        stale |= (stamps == stamp) & (own * (1 + SLACK) + SLACK >= bounds - others)
    if rescanned := int(np.count_nonzero(stale)):
        away = squared_distances(points[stale], entries)
        best = away.argmin(1)
        away[np.arange(rescanned), best] = np.inf
        codes[stale], bounds[stale], stamps[stale] = best, np.sqrt(away.min(1)), len(history) - 1
    return rescanned


def _cut(width: int, parts: int) -> list[slice]:
    ends = np.cumsum([len(p) for p in np.array_split(np.arange(width), parts)]).tolist()
    return [slice(a, b) for a, b in zip([0, *ends], ends, strict=False)]


def _lists(values: np.ndarray, kind: pa.DataType) -> pa.Array:
    offsets = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.ravel(), kind))


def _assigned(rows: DataFrame, spans: list[slice], history: list[list[np.ndarray]]) -> DataFrame:
    """``rows`` with codes, bounds and stamps for the newest codebooks, and the squared distance left."""

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            if not len(b):
                continue
            x = column_matrix(b.column("x")).astype(float)
            codes, bounds, stamps = (column_matrix(b.column(c)).copy() for c in STATE)
            error = np.zeros(len(x))
            for p, span in enumerate(spans):
                code, bound, stamp = codes[:, p].copy(), bounds[:, p].copy(), stamps[:, p].copy()
                assign(x[:, span], code, bound, stamp, history[p])
                error += ((x[:, span] - history[p][-1][code]) ** 2).sum(1)
                codes[:, p], bounds[:, p], stamps[:, p] = code, bound, stamp
            yield pa.RecordBatch.from_arrays(
                [b.column("vec_id"), b.column("label"), b.column("x"), _lists(codes, pa.int32()),
                 _lists(bounds, pa.float64()), _lists(stamps, pa.int32()), pa.array(error.astype(np.int64))],
                names=["vec_id", "label", "x", *STATE, "error"])

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.select("vec_id", "label", "x", *STATE).schema)
    return rows.select("vec_id", "label", "x", *STATE).mapInArrow(step, f"{schema}, error long")


def _entry_sums(rows: DataFrame, spans: list[slice], entries: int) -> np.ndarray:
    """Count and sums of the parts assigned to each entry, a row per part and entry."""
    longest = max(s.stop - s.start for s in spans)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(spans) * entries, longest + 1))
        for b in batches:
            if not len(b):
                continue
            x, codes = column_matrix(b.column("x")).astype(float), column_matrix(b.column("codes"))
            for p, span in enumerate(spans):
                at = slice(p * entries, (p + 1) * entries)
                chosen = (codes[:, p, None] == np.arange(entries)).astype(float)
                sums[at, 0] += chosen.sum(0)
                sums[at, 1:1 + span.stop - span.start] += chosen.T @ x[:, span]
        used = np.flatnonzero(sums[:, 0])
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), _lists(sums[used], pa.float64())],
                                         names=["row", "values"])

    return summed_rows(rows.select("x", "codes").mapInArrow(add, "row int, values array<double>"),
                       (len(spans) * entries, longest + 1))


def compress(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES,
             rounds: int = ROUNDS) -> tuple[DataFrame, list[np.ndarray]]:
    """Codes of all ``vectors`` (``vec_id``, ``label``, ``x``: whole numbers, one length) and the codebooks.

    The first codebooks are the parts of the vectors with the ``entries`` smallest ids, fewer
    if there are fewer vectors; of repeated ids the smaller vector comes first. Every round
    assigns all parts and moves each used entry to the mean of its parts, rounded down. The
    frame has ``vec_id``, ``label``, ``codes`` (an entry number per part) and ``error`` (squared
    distance between a vector and its entries). Vectors whose length is no multiple of
    ``parts`` have earlier parts one longer. Without vectors there are no codebooks.
    """
    first = np.array([r["x"] for r in vectors.orderBy("vec_id", "x").select("x").limit(entries).collect()], float)
    if not len(first):
        return vectors.select("vec_id", "label", F.array().cast("array<int>").alias("codes"),
                              F.lit(0).cast("long").alias("error")), []
    spans = _cut(first.shape[1], parts)
    history = [[first[:, s]] for s in spans]
    start = {"codes": "array<int>", "bounds": "array<double>", "stamps": "array<int>"}
    rows = vectors.withColumns({c: F.array_repeat(F.lit(-1 if c == "stamps" else 0), len(spans)).cast(t)
                                for c, t in start.items()})
    for _ in range(rounds):
        rows = stored(_assigned(rows, spans, history).drop("error"), "vector-codes")
        sums = _entry_sums(rows, spans, len(first))
        for p, span in enumerate(spans):
            part = sums[p * len(first):(p + 1) * len(first), :1 + span.stop - span.start].astype(np.int64)
            means = part[:, 1:] // np.maximum(part[:, :1], 1)
            history[p].append(np.where(part[:, :1] > 0, means, history[p][-1]).astype(float))
    coded = stored(_assigned(rows, spans, history).select("vec_id", "label", "codes", "error"), "vector-codes")
    return coded, [h[-1].astype(np.int64) for h in history]


def embedding_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Four-byte codes of all embeddings, their errors alone and per label, and a digest of the codebooks."""
    usable = usable_vectors(read_table(spark, source_dir, "embeddings"), allow_zero=True, keep=("label",))
    coded, codebooks = compress(usable.select("vec_id", "label", F.transform(
        "embedding", lambda c: F.floor(c * SCALE)).alias("x")))
    digest = hashlib.sha256(",".join(str(v) for book in codebooks for v in book.ravel().tolist()).encode()).hexdigest()
    totals = coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    hexed = F.transform("codes", lambda c: F.lpad(F.lower(F.hex(c)), 2, "0"))
    return coded.join(totals, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", F.array_join(hexed, "").alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
