"""Benchmark passages against a plain search. All texts are made up for the tests."""

import random
import re

import pytest

from carecast.llm.decontamination import benchmark_hits

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_hits(docs, items):
    windows = {}
    for item, text in items:
        w = words(text)
        for k in range(max(1, len(w) - 9) if w else 0):
            windows.setdefault(tuple(w[k:k + 10]), set()).add(item)
    out = []
    for doc, text in docs:
        w, hit, found = words(text), set(), set()
        for size in {len(x) for x in windows}:
            for k in range(len(w) - size + 1):
                if (run := tuple(w[k:k + size])) in windows:
                    hit |= set(range(k, k + size))
                    found |= windows[run] - {None}
        out.append((doc, len(w), len(hit), sorted(map(str, found))))
    return sorted(out, key=str)


@pytest.fixture(scope="module")
def texts():
    rnd = random.Random(4)
    vocabulary = ["the", "of", "É", "é", "Straße", "ß", "漢字", "42", "x"] + [f"w{i}" for i in range(30)]

    def run(n):
        return [rnd.choice(vocabulary) for _ in range(n)]

    items = [(i, " ".join(run(rnd.choice((1, 3, 4, 5, 7, 9, 10, 11, 40))))) for i in range(60)]
    items += [(7, " ".join(run(30))), (7, items[20][1]), (None, " ".join(run(12))), (70, None), (71, "..."), (72, "")]
    docs = [(1000, None), (1001, ""), (1002, " \x00\n!?"), (1003, " " * 100_000 + items[60][1])]
    for i in range(120):
        parts = run(rnd.randint(0, 60))
        for _ in range(rnd.randint(0, 3)):
            source = (rnd.choice(items)[1] or "").split(" ")
            cut = rnd.randint(0, 3)
            at = rnd.randint(0, len(parts))
            parts[at:at] = source[cut:]
        docs.append((i, rnd.choice([" ", ", ", "\n", "_", " - "]).join(parts).upper() if i % 3 else " ".join(parts)))
    return docs + docs[-2:], items


def test_hits_equal_a_plain_search(spark, texts):
    docs, items = texts
    df = spark.createDataFrame([(i, t, 1, "r") for i, t in docs], "doc_id long, text string, row int, window string")
    got = benchmark_hits(df, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted([(r.doc_id, r.n_words, r.n_hit, r.item_ids) for r in got], key=str) == plain_hits(docs, items)


def test_long_items_only(spark, texts):
    docs, items = texts
    items = [(i, t) for i, t in items if len(words(t)) >= 10]
    df = spark.createDataFrame(docs, "doc_id long, text string")
    got = benchmark_hits(df, spark.createDataFrame(items, "item_id long, text string")).collect()
    want = plain_hits(docs, items)
    assert sorted([(r.doc_id, r.n_words, r.n_hit, r.item_ids) for r in got], key=str) == want
    assert any(hit for _, _, hit, _ in want)


def test_without_items_nothing_is_hit(spark, texts):
    df = spark.createDataFrame(texts[0], "doc_id long, text string")
    got = benchmark_hits(df, spark.createDataFrame([(1, None), (2, "!")], "item_id long, text string")).collect()
    assert len(got) == len(texts[0]) and not any(r.n_hit or r.item_ids for r in got)
    assert {r.doc_id: r.n_words for r in got} == {i: len(words(t)) for i, t in texts[0]}
