"""Byte-level BPE encoding and decoding of texts of any length as a tree reduction.

A text is halved until its parts are short; each part is encoded on its own, and
neighbours are joined on the way up. At a join only a window around the seam is encoded
again. The window grows on both sides until it ends where a word meets white space: the
split pattern never matches across such a place and looks no further than one character
past a match, so tokens beyond it are the same whatever lies on the other side. Token
lists thus form a monoid under ``join``, and the result equals encoding the text in one go.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carecast.llm.frames import read_table, slices
from carecast.llm.vocabulary import ENGLISH_RANKS, SPACE, encoding, token_ids, vocabulary_path

SEAM = re.compile(f"(?<=[^{SPACE}])[{SPACE}]")
PART_CHARS = 1024
PART_TOKENS = 4096
WINDOW = 32


class TreeEncoder:
    """Encodes one text after another with the vocabulary in ``path``."""

    def __init__(self, path: str, part_chars: int = PART_CHARS):
        self.path, self.codec, self.part_chars = path, encoding(path), part_chars

    def part(self, text: str) -> np.ndarray:
        if len(text) > self.part_chars:
            return np.array(token_ids(self.path, text), np.uint32)
        return self.codec.encode_to_numpy(text, disallowed_special=()) if text else np.zeros(0, np.uint32)

    def encode(self, text: str) -> np.ndarray:
        return self._reduce(text, 0, len(text))

    def _reduce(self, text: str, start: int, end: int) -> np.ndarray:
        if end - start <= self.part_chars:
            return self.part(text[start:end])
        middle = (start + end) // 2
        return self.join(text, start, middle, end, self._reduce(text, start, middle), self._reduce(text, middle, end))

    def join(self, text: str, start: int, middle: int, end: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Tokens of ``text[start:end]`` from those of its two parts on either side of ``middle``."""
        low, high = self._stable_before(text, start, middle), self._stable_after(text, middle, end)
        if low == high:
            return np.concatenate([left, right])
        keep = len(left) - len(self.part(text[low:middle]))
        skip = len(self.part(text[middle:high]))
        return np.concatenate([left[:keep], self.part(text[low:high]), right[skip:]])

    @staticmethod
    def _stable_before(text: str, start: int, middle: int) -> int:
        reach = WINDOW
        while True:
            low = max(start, middle - reach)
            # one more character, so that the seam at ``middle`` itself can match
            found = [m.start() for m in SEAM.finditer(text, low, middle + 1) if m.start() > start]
            if found:
                return found[-1]
            if low == start:
                return start
            reach *= 2

    @staticmethod
    def _stable_after(text: str, middle: int, end: int) -> int:
        found = SEAM.search(text, middle, end)
        return found.start() if found else end

    def decode(self, ids: np.ndarray) -> bytes:
        """Bytes of a token list, halves joined by concatenation."""
        if len(ids) <= PART_TOKENS:
            return self.codec.decode_bytes(ids.tolist())
        middle = len(ids) // 2
        return self.decode(ids[:middle]) + self.decode(ids[middle:])


def encode_texts(text: Column, path: str) -> Column:
    """Token ids (array<int>) of each whole text; a null text gives no tokens."""

    @F.pandas_udf("array<int>")
    def encoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = TreeEncoder(path)
        for texts in slices(batches):
            yield texts.map(lambda t: encoder.encode(t).view(np.int32))

    return encoded(F.coalesce(text, F.lit("")))


def decode_tokens(ids: Column, path: str) -> Column:
    """Bytes of each token list; they need not be valid UTF-8 when a list was cut."""

    @F.pandas_udf("binary")
    def token_bytes(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = TreeEncoder(path)
        for lists in slices(batches):
            yield lists.map(encoder.decode)

    return token_bytes(ids)


def document_tokens(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count and digests of each document's token ids and of the bytes they decode to."""
    path = vocabulary_path(ENGLISH_RANKS, tokenizer_dir)
    docs = read_table(spark, source_dir, "documents")
    encoded = docs.select("doc_id", encode_texts(F.col("text"), path).alias("ids"))
    decoded = encoded.select("doc_id", "ids", decode_tokens(F.col("ids"), path).alias("bytes"))
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                          F.sha2("bytes", 256).alias("decoded_sha256"))
