"""Access to the rank files of public byte-level BPE vocabularies."""

from __future__ import annotations

import base64
import os
import re
from functools import lru_cache

import tiktoken

# The split pattern published with the vocabulary: contractions, letters, numbers, signs, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# White space as that pattern sees it (the Unicode property White_Space).
SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# The pattern fails on runs of about a million; such runs go straight to the merging of bytes.
LONG_SPACE = re.compile(f"[{SPACE}]{{10000,}}")
ENGLISH_RANKS = "byte_bpe_50k.tiktoken"
MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@lru_cache(maxsize=4)
def token_ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as f:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}


@lru_cache(maxsize=4)
def encoding(path: str) -> tiktoken.Encoding:
    return tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT_PATTERN, mergeable_ranks=token_ranks(path),
                             special_tokens={})


@lru_cache(maxsize=4)
def unsplit(path: str) -> tiktoken.Encoding:
    """The same vocabulary for texts that are one match of the split pattern."""
    return tiktoken.Encoding(f"{os.path.basename(path)}-unsplit", pat_str=r"[\s\S]+", mergeable_ranks=token_ranks(path),
                             special_tokens={})


def token_ids(path: str, text: str) -> list[int]:
    """Ids of a text of any length and kind, as the split pattern and the ranks define them."""
    ids, at = [], 0
    for run in LONG_SPACE.finditer(text):
        # the last character of a run belongs to the word that follows
        end = run.end() - (run.end() < len(text))
        ids += encoding(path).encode_ordinary(text[at:run.start()]) + unsplit(path).encode_ordinary(text[run.start():end])
        at = end
    return ids + encoding(path).encode_ordinary(text[at:])
