"""Credentials against plain patterns and against all segmentations. Every credential here is made up."""

import math
import random
import re
import time

import numpy as np
import pytest

from carecast.llm import byte_pairs, credentials, packing
from carecast.llm.vocabulary import ENGLISH_RANKS, encoding, token_ids, vocabulary_path

WORDS = {"pass": 5.0, "word": 6.0, "password": 3.0, "dog": 7.0, "the": 1.0}


def segment_bits(value, i, j):
    """Cheapest single segment for value[i:j], or infinity."""
    part, low = value[i:j], value[i:j].lower()
    found = [math.inf]
    alphabet = [math.log2(10 if c.isdigit() else 26 if c.isalpha() else 33) for c in part]
    if j - i == 1:
        found.append(alphabet[0])
    if low in WORDS:
        found.append(WORDS[low] + (0 if part == low else 1 if part.istitle() else 3))
    if re.fullmatch(r"(19|20)\d\d", part):
        found.append(math.log2(130))
    if (d := credentials.DATE.match(value, i)) and d.end() == j and j - i > 4:
        found.append(math.log2(365 * 130))
    if j - i >= 3 and credentials._walk_end(low, 0) == j - i:
        found.append(math.log2(47 * 4 * (j - i)))
    for size in range(1, (j - i) // 2 + 1):
        if part == part[:size] * ((j - i) // size) and size <= 8:
            found.append(sum(alphabet[:size]) + math.log2((j - i) / size))
    return min(found)


def least_bits(value):
    best = [0.0]
    for j in range(1, len(value) + 1):
        best.append(min(best[i] + segment_bits(value, i, j) + (i > 0 and j - i > 1) for i in range(j)))
    return best[-1]


def test_guess_cost_is_the_least_over_all_segmentations():
    rnd = random.Random(6)
    parts = ["password", "Dog", "qwert", "1999", "2001-12-31", "aaaa", "abab", "x", "7", "!", "321", "the", "zx"]
    for _ in range(400):
        value = "".join(rnd.choices(parts, k=rnd.randint(1, 4)))
        assert credentials.guess_bits(value, WORDS) == pytest.approx(least_bits(value)), value


def test_pattern_spans_equal_plain_patterns():
    rnd = random.Random(7)
    parts = ["password", "API_KEY", "apikey", "token", '"', "'", " ", "  ", ":", "=", "abc", "abcdefgh", "AKIA", "AKIA" + "Z9" * 8,
             "0123456789abcdef", "deadbeef", "\n", ".", "é", "Secret"]
    plain = [("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""),
             ("access", r"AKIA[A-Z0-9]+"), ("hex", r"[0-9a-f]+")]
    long_enough = {"assign": lambda m: len(m[1]) >= 6, "access": lambda m: len(m[0]) >= 20, "hex": lambda m: len(m[0]) >= 24}
    for _ in range(600):
        text = "".join(rnd.choices(parts, k=rnd.randint(0, 30)))
        want = sorted((*m.span(), kind) for kind, p in plain for m in re.finditer(p, text) if long_enough[kind](m))
        assert sorted(s for s in credentials.find_secrets(text, WORDS) if s[2] != "guess") == want


@pytest.mark.parametrize("text", ["SECRET_KEY = '{}'", "aws_secret_access_key = {}", "export db-password-main={}", "auth_key: \"{}\""])
def test_names_with_more_parts_are_found(text):
    value = "v8$kQ2!zLw9#Tr4"
    (start, end, kind), = credentials.find_secrets(text.format(value), WORDS)
    assert text.format(value)[start:end] == value and kind == "guess"


def test_time_grows_with_the_number_of_secrets():
    took = []
    for n in (4000, 16000):
        text = "".join(f"token = abcdef{i:07d}\nSECRET_KEY = 'k{i}$Zq'\n" for i in range(n))
        start = time.process_time()
        assert len(credentials.find_secrets(text, WORDS)) >= n
        took.append(time.process_time() - start)
    assert took[1] < 8 * took[0]


@pytest.mark.parametrize("run", [" ", "\n"])
def test_a_million_blanks_are_encoded(run):
    path = vocabulary_path(ENGLISH_RANKS)
    text = "before" + run * 1_000_000 + "after the gap"
    encoder, ids = byte_pairs.TreeEncoder(path), token_ids(path, text)
    assert encoder.encode(text).tolist() == ids and encoder.decode(np.array(ids)) == text.encode()
    assert np.frombuffer(packing.token_bytes(path, text), "<u4").tolist() == ids
    # a shorter run shows that the ids are those of the split pattern
    short = "before" + run * 50_000 + "after the gap"
    assert token_ids(path, short) == encoding(path).encode_ordinary(short)


def test_packing_reads_special_text_as_the_tokenizer_does():
    tokenizers = pytest.importorskip("tokenizers")
    whole = tokenizers.Tokenizer.from_file(vocabulary_path("byte_bpe_50k.json"))
    path = vocabulary_path(ENGLISH_RANKS)
    for text in ("one <|endoftext|> two", "<|endoftext|><|endoftext|>", "a \n<|endoftext|>  b", "<|endoftext"):
        assert np.frombuffer(packing.token_bytes(path, text), "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids
