"""Toxicity by a classifier chain over presence of telling terms.

Categories are predicted one after another: the linear model of each category sees the
terms found in the whole text and the probabilities of the categories before it. While
training, those earlier probabilities are out-of-fold predictions, so that a later model
does not learn to trust them more than it should.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carecast.llm.frames import WordCache, held_out, learning_sample, read_table, slices

LETTERS = re.compile(r"[^\W\d_]+")
SIGNS = re.compile(r"[^\w\s.,;:]+")
STEMS = (4, 5, 6)
REJECT_SCORE = 0.5


def terms_of(token: str) -> tuple:
    """Terms of one lower-case token: its words, their first 4 to 6 letters, and its runs of signs."""
    out = []
    for word in LETTERS.findall(token):
        out.append(word)
        out += [f"{word[:n]}-" for n in STEMS if len(word) >= n]
    return (*out, *SIGNS.findall(token))


@dataclass
class ToxicityModel:
    """Term positions and, per category in chain order, weights over terms, earlier categories and bias."""
    categories: list[str]
    terms: dict[str, int]
    weights: list[np.ndarray]

    def positions(self, token: str) -> tuple:
        return tuple(self.terms[t] for t in terms_of(token) if t in self.terms)

    def probabilities(self, found: list[int]) -> list[float]:
        earlier: list[float] = []
        for w in self.weights:
            n = len(self.terms)
            z = w[found].sum() + np.dot(w[n:n + len(earlier)], earlier) + w[-1]
            earlier.append(float(1 / (1 + np.exp(-np.clip(z, -50, 50)))))
        return earlier

    def score(self, text: Column) -> Column:
        """Struct with one probability per category; null and empty texts contain no term."""
        model = self

        @F.pandas_udf(", ".join(f"`{c}` double" for c in self.categories))
        def toxicity_scores(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
            cache = WordCache(model.positions)
            for texts in slices(batches):
                rows = []
                for t in texts:
                    found = {i for hit in map(cache.__getitem__, set((t or "").lower().split())) if hit for i in hit}
                    rows.append(model.probabilities(sorted(found)))
                    cache.trim()
                yield pd.DataFrame(np.array(rows, np.float64).reshape(-1, len(model.categories)),
                                   columns=model.categories)

        return toxicity_scores(text)


def _fit_linear(x: np.ndarray, y: np.ndarray, penalty: float = 0.1, steps: int = 12) -> np.ndarray:
    """Ridge-penalised logistic regression by Newton steps; the last weight is the bias."""
    x = np.hstack([x, np.ones((len(x), 1))])
    w = np.zeros(x.shape[1])
    w[-1] = np.log((y.sum() + 0.5) / (len(y) - y.sum() + 0.5))
    ridge = np.full(len(w), penalty)
    ridge[-1] = 1e-3
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -50, 50)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(ridge), x.T @ (p - y) + ridge * w)
        w -= step
        if np.abs(step).max() < 1e-6:
            break
    return w


def _predict(w: np.ndarray, x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x @ w[:-1] + w[-1], -50, 50)))


def fit_chain(x: np.ndarray, labels: np.ndarray, fold: np.ndarray) -> list[np.ndarray]:
    """Weights of each link; ``fold`` says which rows a helper model must not see when it predicts them."""
    weights = []
    for j in range(labels.shape[1]):
        y = labels[:, j].astype(np.float64)
        weights.append(_fit_linear(x, y))
        unseen = np.zeros(len(x))
        for f in np.unique(fold):
            rest = fold != f
            unseen[~rest] = _predict(_fit_linear(x[rest], y[rest]), x[~rest]) if rest.any() else y.mean()
        x = np.hstack([x, unseen[:, None]])
    return weights


def _telling_terms(sample: DataFrame, categories: list[str], most: int, least_docs: int = 3) -> list[str]:
    """Per category the ``most`` terms that mark it best by log-likelihood, counted per document."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            seen = [Counter() for _ in range(len(categories) + 1)]
            marks = [b.column(c).to_pylist() for c in categories]
            for i, text in enumerate(b.column("text").to_pylist()):
                terms = {t for token in set((text or "").lower().split()) for t in terms_of(token)}
                seen[0].update(terms)
                for j, mark in enumerate(marks):
                    if mark[i]:
                        seen[j + 1].update(terms)
            names = list(seen[0])
            yield pa.RecordBatch.from_arrays([pa.array(names, pa.string())] + [
                pa.array([s[t] for t in names], pa.int64()) for s in seen], names=["term", "docs", *counted])

    counted = [f"in_{i}" for i in range(len(categories))]
    schema = "term string, docs long, " + ", ".join(f"{c} long" for c in counted)
    counts = (sample.select("text", *categories).mapInArrow(count, schema)
              .groupBy("term").agg(F.sum("docs").alias("docs"), *[F.sum(c).alias(c) for c in counted]))
    totals = sample.agg(F.count(F.lit(1)), *[F.sum(c) for c in categories]).first()
    chosen = []
    for c, n in zip(counted, totals[1:], strict=True):
        expected = F.col("docs") * F.lit((n or 0) / max(1, totals[0]))
        gain = F.col(c) * F.log((F.col(c) + 0.5) / (expected + 0.5))
        best = (counts.where((F.col(c) >= least_docs) & (F.col(c) > 2 * expected)).select("term", gain.alias("gain"))
                .orderBy(F.desc("gain"), "term").limit(most))
        chosen += [r["term"] for r in best.collect()]
    return sorted(set(chosen))


def fit_toxicity(docs: DataFrame, labels: DataFrame, categories: list[str], sample_rows: int = 8000,
                 terms_per_category: int = 300, folds: int = 4) -> ToxicityModel:
    """Fit on at most ``sample_rows`` labelled documents; ``categories`` are 0/1 columns of ``labels``.

    Without labelled rows every text gets a probability close to zero in every category.
    """
    sample = learning_sample(docs, labels, categories, sample_rows).persist()
    try:
        terms = {t: i for i, t in enumerate(_telling_terms(sample, categories, terms_per_category))}
        shell = ToxicityModel(categories, terms, [])

        @F.pandas_udf("array<int>")
        def found(texts: pd.Series) -> pd.Series:
            return texts.map(lambda t: sorted({i for w in set(t.lower().split()) for i in shell.positions(w)}))

        rows = sample.select("doc_id", *categories, found(F.coalesce("text", F.lit(""))).alias("found"),
                             F.pmod(F.xxhash64("doc_id"), F.lit(folds)).alias("fold")).collect()
    finally:
        sample.unpersist()
    if not rows:
        return ToxicityModel(categories, {}, [np.append(np.zeros(j), -6.0) for j in range(len(categories))])
    x = np.zeros((len(rows), len(terms)))
    for i, r in enumerate(rows):
        x[i, r["found"]] = 1
    marks = np.array([[r[c] for c in categories] for r in rows])
    return ToxicityModel(categories, terms, fit_chain(x, marks, np.array([r["fold"] for r in rows])))


def document_labels(labels: DataFrame) -> DataFrame:
    """The chain's categories as 0/1 columns: junk text first, then toxic text."""
    return labels.select("doc_id", (1 - F.col("quality")).alias("junk"), "toxic")


def fit_document_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    return fit_toxicity(docs, document_labels(labels), ["junk", "toxic"])


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of every document: probability, decision and the earlier category's probability."""
    docs = read_table(spark, source_dir, "documents")
    model = fit_document_toxicity(docs, read_table(spark, source_dir, "labels"))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                         model.score(F.coalesce("text", F.lit(""))).alias("p"))
    return scored.select("doc_id", "held_out", F.col("p.toxic").alias("score"),
                         (F.col("p.toxic") >= REJECT_SCORE).cast("int").alias("predicted"),
                         F.col("p.junk").alias("junk_score"))
