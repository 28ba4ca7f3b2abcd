"""Credentials in texts: fixed patterns, and values that would be hard to guess.

Patterns find assignments to credential names, access keys and long hexadecimal runs.
Beyond them, any value given to a credential-like name is judged by the least number of
guesses that reaches it: a dynamic programme splits the value into dictionary words,
dates, repeats, keyboard walks and brute-force spans, and takes the cheapest split.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_right
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carecast.llm.frames import read_table, slices
from carecast.llm.vocabulary import ENGLISH_RANKS, token_ranks, vocabulary_path

KINDS = ("assign", "access", "hex", "guess")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
# Names whose values are judged by guess cost, then the value: quoted, or up to white space. Up to eight
# more parts may follow in a name, as in SECRET_KEY or aws_secret_access_key.
CONTEXT = re.compile(r"""(?:pass(?:word|wd|phrase|code)?|pwd|secret|token|api_?key|credentials?|auth_?key|private_?key)"""
                     r"""(?:[_-][a-z0-9]{1,32}){0,8}"""
                     r"""["']?\x20*[:=]\x20*(?:"([^"\n]{6,})"|'([^'\n]{6,})'|([^\s"']{6,}))""",
                     re.IGNORECASE | re.ASCII)
ASSIGN_HINTS = ("password", "passwd", "secret", "token", "api")
CONTEXT_HINTS = ("pass", "pwd", "secret", "token", "api", "credential", "auth", "private")
KEY_ROWS = ("`1234567890-=", "qwertyuiop[]\\", "asdfghjkl;'", "zxcvbnm,./")
DATE = re.compile(r"(?:19|20)\d\d([-/.]?)(?:0[1-9]|1[0-2])\1(?:0[1-9]|[12]\d|3[01])|(?:19|20)\d\d"
                  r"|(?:0[1-9]|[12]\d|3[01])([-/.]?)(?:0[1-9]|1[0-2])\2(?:19|20)\d\d")
HARD_TO_GUESS = 33.0  # bits: about ten billion guesses
LONGEST_WORD = 16


def _alphabet_bits(ch: str) -> float:
    """Bits for one brute-force character, by the alphabet it comes from."""
    size = 10 if ch.isdigit() else 26 if ch.isalpha() and ch.isascii() else 33 if ch.isascii() else 100
    return math.log2(size)


@lru_cache(maxsize=4)
def word_bits(path: str) -> dict[str, float]:
    """Guess cost of dictionary words: the bits of a word's place in the vocabulary, commonest first."""
    words: dict[str, float] = {}
    for token, rank in token_ranks(path).items():
        word = token.decode("utf-8", "replace").strip().lower()
        if len(word) >= 3 and word.isalpha() and word not in words:
            words[word] = math.log2(rank + 2)
    return words


def _walk_end(text: str, start: int) -> int:
    """End of the run of neighbouring keys (or of successive characters) that begins at ``start``."""
    end, step = start + 1, None
    while end < len(text):
        a, b = text[end - 1], text[end]
        row = next((r for r in KEY_ROWS if a in r), "")
        move = row.index(b) - row.index(a) if row and b in row else 2 * (ord(b) - ord(a))
        if move not in (1, -1, 2, -2) or step not in (None, move):
            break
        step, end = move, end + 1
    return end


def guess_bits(value: str, words: dict[str, float]) -> float:
    """Least bits over all segmentations of ``value``; each further segment costs one bit,
    but characters tried by brute force cost only their own.

    Repeats and keyboard walks are tried only from the first ``LONGEST_WORD`` places of a run.
    No other segment reaches further into one, and starting later costs no less, so the
    least is exact and the time grows with the length of the value.
    """
    # a character for each of the value's, also where lower case has more
    low, n = "".join(c.lower()[0] for c in value), len(value)
    best = [0.0] + [math.inf] * n
    walk, walk_end = 0, 0
    for i in range(n):
        def reach(end: int, bits: float, i=i):
            best[end] = min(best[end], best[i] + bits + (i > 0))

        best[i + 1] = min(best[i + 1], best[i] + _alphabet_bits(value[i]))
        for end in range(i + 3, min(n, i + LONGEST_WORD) + 1):
            if low[i:end] in words:
                capitals = 0 if value[i:end] == low[i:end] else 1 if value[i:end].istitle() else 3
                reach(end, words[low[i:end]] + capitals)
        if date := DATE.match(value, i):
            reach(date.end(), math.log2(365 * 130) if date.end() - i > 4 else math.log2(130))
        if i + 1 >= walk_end:
            walk, walk_end = i, _walk_end(low, i)
        if i - walk < LONGEST_WORD:
            for stop in range(i + 3, walk_end + 1):
                reach(stop, math.log2(47 * 4 * (stop - i)))
        for size in range(1, min(8, (n - i) // 2) + 1):
            unit, end = value[i:i + size], i + size
            if i >= LONGEST_WORD and value[i - LONGEST_WORD:i] == value[i - LONGEST_WORD + size:end]:
                continue
            while value.startswith(unit, end):
                end += size
                reach(end, sum(map(_alphabet_bits, unit)) + math.log2((end - i) / size))
    return best[n]


def _joined(spans: list[tuple[int, int, str]]) -> list[list[int]]:
    """Start and end of the runs that overlapping or touching spans form, in order."""
    runs: list[list[int]] = []
    for start, end, _ in sorted(spans):
        if runs and start <= runs[-1][1]:
            runs[-1][1] = max(runs[-1][1], end)
        else:
            runs.append([start, end])
    return runs


def find_secrets(text: str, words: dict[str, float]) -> list[tuple[int, int, str]]:
    """(start, end, kind) of all secrets, in characters, by start and then kind.

    ``guess`` spans are values of credential-like names that pattern spans do not cover whole
    and that cost ``HARD_TO_GUESS`` bits or more. A quoted value whose start a pattern found is a
    secret up to its closing quote, whatever it costs.
    """
    lower = text.lower()
    found = [(*m.span(), "access") for m in ACCESS.finditer(text)] + [(*m.span(), "hex") for m in HEX.finditer(text)]
    if any(h in lower for h in ASSIGN_HINTS):
        found += [(*m.span(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if any(h in lower for h in CONTEXT_HINTS):
        runs = _joined(found)
        starts = [r[0] for r in runs]
        for m in CONTEXT.finditer(text):
            start, end = m.span(m.lastindex)
            at = bisect_right(starts, start)
            covered = max(start, runs[at - 1][1]) if at else start
            if covered < end and (start < covered and m.lastindex < 3
                                  or guess_bits(text[start:end], words) >= HARD_TO_GUESS):
                found.append((start, end, "guess"))
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def secret_spans(text: Column, path: str) -> Column:
    """Array of (start, end, kind) for each whole text; empty for null texts."""

    @F.pandas_udf("array<struct<start: int, end: int, kind: string>>")
    def spans(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        words = word_bits(path)
        for texts in slices(batches):
            yield texts.map(lambda t: [dict(zip(("start", "end", "kind"), s, strict=True))
                                       for s in find_secrets(t, words)])

    return spans(F.coalesce(text, F.lit("")))


def masked(text: Column, path: str, mark: str = "[secret]") -> Column:
    """The text with every secret replaced by ``mark``; overlapping secrets give one mark."""

    @F.pandas_udf("string")
    def mask(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        words = word_bits(path)

        def replace(t: str | None) -> str | None:
            out, at = [], 0
            for start, end, _ in find_secrets(t, words) if t else []:
                if start >= at:
                    out += [t[at:start], mark]
                at = max(at, end)
            return "".join([*out, t[at:]]) if out else t

        for texts in slices(batches):
            yield texts.map(replace)

    return F.when(text.isNotNull(), mask(F.coalesce(text, F.lit(""))))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def document_secrets(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Secrets of every document: counts per pattern, a digest of the pattern spans, and all spans."""
    docs = read_table(spark, source_dir, "documents")
    found = docs.select("doc_id", secret_spans(F.col("text"), vocabulary_path(ENGLISH_RANKS, tokenizer_dir)).alias("s"))
    kinds = F.col("s.kind")
    count = {k: (F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in KINDS}
    fixed = F.filter("s", lambda s: s.kind != "guess")
    return found.select("doc_id", *[count[k] for k in KINDS[:3]], F.sha2(_listed(fixed), 256).alias("base_sha256"),
                        _listed(F.col("s")).alias("spans"), count["guess"])
