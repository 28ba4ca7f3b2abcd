"""Text quality by a vote of the nearest labelled documents in a latent-semantic space.

A document's terms are the triples of neighbouring character classes in its whole text and
how often a word repeats the one before it. A singular value decomposition of a bounded
labelled sample gives the latent space; the sample's latent vectors go to every task, and
each document is compared with all of them in blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carecast.llm.frames import held_out, learning_sample, read_table, slices

# Characters of each class; further classes are non-ASCII bytes and all other ASCII bytes.
CLASSES = ["abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " ", "\n\r\t",
           ".,;:?", "!", "'\"-()", "|"]
N_CLASSES = len(CLASSES) + 2
N_TERMS = N_CLASSES ** 3 + 2
KEEP_SCORE = 0.3
BLOCK = 512


def _class_table() -> np.ndarray:
    table = np.full(256, N_CLASSES - 1, np.uint16)
    table[128:] = N_CLASSES - 2
    for i, chars in enumerate(CLASSES):
        table[[ord(c) for c in chars]] = i
    return table


BYTE_CLASS = _class_table()


def term_weights(text: str | None) -> np.ndarray:
    """Square roots of the term shares of a text; all zero when it has fewer than three bytes."""
    out = np.zeros(N_TERMS, np.float32)
    c = BYTE_CLASS[np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)]
    if len(c) < 3:
        return out
    out[:-2] = np.bincount(c[:-2] * (N_CLASSES * N_CLASSES) + c[1:-1] * N_CLASSES + c[2:], minlength=N_TERMS - 2)
    out[:-2] /= len(c) - 2
    words = text.split()
    repeated = sum(map(str.__eq__, words, words[1:])) / max(1, len(words))
    out[-2:] = repeated, 1 - repeated
    return np.sqrt(out)


def _unit(m: np.ndarray) -> np.ndarray:
    return m / np.maximum(np.linalg.norm(m, axis=1, keepdims=True), 1e-12)


@dataclass
class QualityModel:
    """Labelled latent vectors and the projection that puts any text beside them."""
    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    neighbours: int = 7

    def vote(self, terms: np.ndarray) -> np.ndarray:
        """Similarity-weighted share of label 1 among each row's nearest labelled vectors.

        Rows that resemble none of them get the share of label 1 in the sample; a model
        without labelled rows gives 0.5.
        """
        if not len(self.labels):
            return np.full(len(terms), 0.5)
        near = _unit(terms @ self.projection) @ self.vectors.T
        k = min(self.neighbours, len(self.labels))
        best = np.argpartition(-near, k - 1, axis=1)[:, :k]
        weight = np.take_along_axis(near, best, 1).clip(0).astype(np.float64)
        total = weight.sum(1)
        voted = (weight * self.labels[best]).sum(1) / np.maximum(total, 1e-12)
        return np.where(total > 1e-9, voted, self.labels.mean()).clip(0, 1)

    def score(self, text: Column) -> Column:
        """Probability-like score (0 to 1) that a text is of good quality."""
        model = self

        @F.pandas_udf("double")
        def quality_score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            for texts in slices(batches, BLOCK):
                yield pd.Series(model.vote(np.stack([term_weights(t) for t in texts])))

        return quality_score(text)


def fit_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = 2000, dimensions: int = 32,
                neighbours: int = 7) -> QualityModel:
    """Fit on at most ``sample_rows`` labelled documents (``labels.quality``, 1 is good)."""

    @F.pandas_udf("binary")
    def weights(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: term_weights(t).tobytes(), na_action=None)

    # coalesce keeps a null text from reaching the function as NaN
    rows = (learning_sample(docs, labels, ["quality"], sample_rows)
            .select("quality", weights(F.coalesce("text", F.lit(""))).alias("terms")).collect())
    if not rows:
        return QualityModel(np.zeros((N_TERMS, 1), np.float32), np.zeros((0, 1), np.float32), np.zeros(0), neighbours)
    terms = np.stack([np.frombuffer(r["terms"], np.float32) for r in rows])
    rarity = np.log((1 + len(terms)) / (1 + (terms > 0).sum(0))) + 1
    _, _, axes = np.linalg.svd(terms * rarity, full_matrices=False)
    projection = (rarity[:, None] * axes[:dimensions].T).astype(np.float32)
    return QualityModel(projection, _unit(terms @ projection), np.array([r["quality"] for r in rows], np.float64),
                        neighbours)


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality score of every document; null and empty texts get the sample's share of good ones."""
    docs = read_table(spark, source_dir, "documents")
    model = fit_quality(docs, read_table(spark, source_dir, "labels"))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                         model.score(F.coalesce("text", F.lit(""))).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= KEEP_SCORE).cast("int"))
