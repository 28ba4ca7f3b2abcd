"""Language identification by unigram pieces, summed over every way to segment a text.

Each language has a probability for every piece of a fixed public vocabulary. A word's
likelihood, with the space before it, is the sum over all its segmentations into pieces,
found by the forward algorithm; a text's is the product over its words. Words are scored together, all
languages at once, and each distinct word once per task.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carecast.llm.frames import held_out, learning_sample, read_table, slices
from carecast.llm.vocabulary import MULTILINGUAL_RANKS, token_ranks, vocabulary_path

UNKNOWN = "und"
LETTER = re.compile(r"[^\W\d_]")
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
WORD_PART = 256
GROUP_BYTES = 200_000
RESCALE_EVERY = 24  # bytes; the product of as many rare pieces is still a normal number
CACHED_WORDS = 300_000


class Pieces:
    """Looks up the vocabulary's pieces inside many words at once."""

    def __init__(self, path: str):
        pieces = list(token_ranks(path))
        self.lengths = set(map(len, pieces))
        self.longest = max(self.lengths)
        hashes = np.zeros(len(pieces), np.uint64)
        for i, p in enumerate(pieces):
            h = 0
            for byte in p:
                h = (h + byte + 1) * int(MULTIPLIER) % 2 ** 64
            hashes[i] = h
        self.order = np.argsort(hashes)
        self.hashes = hashes[self.order]
        self.maybe = np.zeros(1 << 22, bool)
        self.maybe[hashes >> np.uint64(42)] = True

    def __len__(self):
        return len(self.order)

    def inside(self, data: np.ndarray, start: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Rows, ends, lengths and numbers of all pieces that end in the ``WORD_PART`` bytes after ``start``.

        ``data`` holds a word per row, padded with zeros, which no piece here contains.
        Pieces may begin before ``start``; ends count from there.
        """
        first = max(0, start - self.longest + 1)
        data = data[:, first:start + WORD_PART]
        codes = data.astype(np.uint64) + np.uint64(1)
        h, found = np.zeros_like(codes), []
        for length in range(1, min(self.longest, data.shape[1]) + 1):
            h = ((h[:, :-1] if length > 1 else h) + codes[:, length - 1:]) * MULTIPLIER
            if length not in self.lengths:
                continue
            rows, starts = np.nonzero(self.maybe[h >> np.uint64(42)] & (data[:, length - 1:] > 0))
            wanted = h[rows, starts]
            at = np.searchsorted(self.hashes, wanted).clip(max=len(self.hashes) - 1)
            ends = starts + (length + first - start)
            hit = (self.hashes[at] == wanted) & (ends > 0)
            found.append((rows[hit], ends[hit], np.full(hit.sum(), length), self.order[at[hit]]))
        return tuple(map(np.concatenate, zip(*found, strict=True)))


def groups(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Words with a space before each, as rows of bytes: (word numbers, byte lengths, rows), shortest first."""
    coded = [b" " + w.encode("utf-8", "replace").replace(b"\0", b" ") for w in words]
    lengths = np.fromiter(map(len, coded), np.int64, len(coded))
    order, at = np.argsort(lengths, kind="stable"), 0
    while at < len(order):
        size = lengths[order[at:]]
        n = max(1, int(np.searchsorted(size * np.arange(1, len(size) + 1), GROUP_BYTES, "right")))
        chosen, width = order[at:at + n], int(size[n - 1])
        yield chosen, size[:n], np.frombuffer(b"".join(coded[i].ljust(width, b"\0") for i in chosen),
                                              np.uint8).reshape(-1, width)
        at += n


@dataclass
class LanguageModel:
    """Probability of each vocabulary piece in each language; ``path`` names the vocabulary file."""
    languages: list[str]
    probabilities: np.ndarray
    path: str

    def word_scores(self, pieces: Pieces, words: list[str]) -> np.ndarray:
        """Log-likelihood of each word in each language, over all segmentations."""
        out = np.zeros((len(words), len(self.languages)))
        for numbers, lengths, data in groups(words):
            n, width = data.shape
            back = min(pieces.longest, width)
            # forward[back + e] is for the first e bytes of a part; the places before it come from the last part
            forward = np.zeros((back + min(WORD_PART, width) + 1, n, len(self.languages)))
            forward[back] = 1
            taken_out = np.zeros((n, len(self.languages)))
            for start in range(0, width, WORD_PART):
                rows, ends, sizes, found = pieces.inside(data, start)
                order = np.argsort(ends * n + rows, kind="stable")
                rows, ends, sizes, found = rows[order], ends[order], sizes[order], found[order]
                cuts = np.searchsorted(ends, np.arange(WORD_PART + 2))
                done = np.searchsorted(lengths, start + np.arange(WORD_PART + 2))
                for end in range(1, min(WORD_PART, width - start) + 1):
                    part = slice(cuts[end], cuts[end + 1])
                    row = rows[part]
                    terms = forward[back + end - sizes[part], row] * self.probabilities[found[part]]
                    # every single byte is a piece, so each unfinished word has a term here
                    first = np.flatnonzero(np.diff(row, prepend=-1))
                    forward[back + end, row[first]] = np.add.reduceat(terms, first)
                    over = slice(done[end], done[end + 1])
                    out[numbers[over]] = np.log(forward[back + end, over]) + taken_out[over]
                    if end % RESCALE_EVERY == 0 or end == WORD_PART:
                        recent = forward[end + 1:back + end + 1, done[end + 1]:]
                        top = recent.max(0)
                        recent /= top
                        taken_out[done[end + 1]:] += np.log(top)
                if start + WORD_PART < width:
                    forward[:back + 1] = forward[WORD_PART:].copy()
        return out

    def predict(self, text: Column) -> Column:
        """Struct (lang, score): the likeliest language and its posterior probability.

        Texts without a letter get ``und`` and score 0, and so do all when no language was learned.
        """
        model = self

        @F.pandas_udf("lang string, score double")
        def language(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
            pieces, known = Pieces(model.path), {}
            scores = np.zeros((0, len(model.languages)))
            for texts in slices(batches):
                split = [t.split() for t in texts]
                new = [w for w in {w for words in split for w in words} if w not in known]
                if len(known) > CACHED_WORDS:
                    known, scores = {}, scores[:0]
                    new = list({w for words in split for w in words})
                known.update(zip(new, range(len(known), len(known) + len(new)), strict=True))
                scores = np.concatenate([scores, model.word_scores(pieces, new)])
                rows = []
                for text, words in zip(texts, split, strict=True):
                    if not model.languages or not LETTER.search(text):
                        rows.append((UNKNOWN, 0.0))
                        continue
                    total = scores[np.fromiter(map(known.__getitem__, words), np.int64, len(words))].sum(0)
                    best = int(total.argmax())
                    rows.append((model.languages[best], float(1 / np.exp(total - total[best]).sum())))
                yield pd.DataFrame(rows, columns=["lang", "score"])

        return language(text)


def fit_language(docs: DataFrame, path: str, sample_rows: int = 4000, smoothing: float = 0.5) -> LanguageModel:
    """Count each piece wherever it occurs in at most ``sample_rows`` documents of each language."""
    known = docs.select("doc_id", "lang")
    sample = learning_sample(docs, known, ["lang"], sample_rows, per_label=True)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = Pieces(path)
        for b in batches:
            languages = b.column("lang").to_pylist()
            for lang in sorted(set(languages)):
                words = " ".join(t or "" for t, x in zip(b.column("text").to_pylist(), languages, strict=True)
                                 if x == lang).split()
                total = np.zeros(len(pieces), np.int64)
                for _, _, data in groups(words):
                    for start in range(0, data.shape[1], WORD_PART):
                        total += np.bincount(pieces.inside(data, start)[3], minlength=len(pieces))
                used = np.flatnonzero(total)
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(used), pa.string()), pa.array(used, pa.int32()),
                                                  pa.array(total[used])], names=["lang", "piece", "n"])

    rows = (sample.select("lang", "text").mapInArrow(count, "lang string, piece int, n long")
            .groupBy("lang", "piece").agg(F.sum("n").alias("n"))
            .groupBy("lang").agg(F.collect_list(F.struct("piece", "n")).alias("pieces")).orderBy("lang").collect())
    counts = np.full((len(Pieces(path)), len(rows)), smoothing)
    for i, r in enumerate(rows):
        found = np.array(r["pieces"])
        counts[found[:, 0], i] += found[:, 1]
    return LanguageModel([r["lang"] for r in rows], counts / counts.sum(0), path)


def document_languages(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Predicted language of every document."""
    docs = read_table(spark, source_dir, "documents")
    model = fit_language(docs, vocabulary_path(MULTILINGUAL_RANKS, tokenizer_dir))
    return (docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                        model.predict(F.coalesce("text", F.lit(""))).alias("p"))
            .select("doc_id", "held_out", F.col("p.lang").alias("lang_pred"), "p.score"))
