"""Whitening and vector codes against plain NumPy. All vectors are made up for the tests."""

import hashlib

import numpy as np
import pytest

from carecast.llm import vector_codes, whitening


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(3)
    found = rng.normal(0, 0.2, (400, 12)) @ rng.normal(0, 1, (12, 12))
    # a third are copies of one vector
    found[::3] = found[0]
    return found


@pytest.fixture(scope="module")
def table_dir(spark, vectors, tmp_path_factory):
    """The vectors with odd rows, and a column named like one that the operators make."""
    rows = [(i, v.tolist(), i % 5 if i % 7 else None, 1) for i, v in enumerate(vectors)]
    odd = [None, [float("nan")] + [0.0] * 11, [None] + [0.0] * 11, [float("inf")] + [0.0] * 11, []]
    rows += [(1000 + i, v, 1, 1) for i, v in enumerate(odd)]
    folder = str(tmp_path_factory.mktemp("vectors"))
    spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, codes int") \
        .write.parquet(f"{folder}/embeddings.parquet")
    return folder


def test_whitening_equals_numpy(spark, table_dir, vectors):
    x = np.floor(1024 * vectors) + 100_000
    n, centred = len(x), x - x.mean(0)
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    values, axes = values[::-1], axes[:, ::-1]
    rows = whitening.whitened_embeddings(spark, table_dir).collect()
    assert len(rows) == 8 * n and {r.component for r in rows} == set(range(1, 9)) and {r.n for r in rows} == {n}
    got = np.zeros((n, 8))
    whole = [[int(v) for v in row] for row in x]
    sums = [sum(column) for column in zip(*whole, strict=True)]
    for r in rows:
        got[r.vec_id, r.component - 1] = r.whitened
        assert r.explained == pytest.approx(values[r.component - 1] / values.sum(), rel=1e-9)
        if r.component == 1:
            assert r.deviation == sum((n * a - b) ** 2 for a, b in zip(whole[r.vec_id], sums, strict=True))
    want = centred @ axes[:, :8] / np.sqrt(values[:8])
    signs = np.sign((got * want).sum(0))
    assert np.abs(got - want * signs).max() < 1e-9
    assert rows[0].identity_error < 1e-9
    assert np.abs(got.T @ got / n - np.eye(8)).max() < 1e-9


def test_whitening_can_count_copies_once(spark):
    rows = [(i, [float(i % 4), float(i % 4 == 2), 0.0]) for i in range(40)] + [(0, [9.0, 0.0, 0.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = whitening.whiten(df, count_copies=False).collect()
    # five distinct vectors; the third dimension has no variance; the repeated id keeps both rows
    assert {r.n for r in found} == {5} and {r.component for r in found} == {1, 2} and len(found) == 2 * len(rows)
    equal = df.where("vec_id % 4 = 0 and vec_id > 0")
    assert whitening.whiten(equal).collect() == []


def plain_codes(x, parts, entries, rounds):
    """Every round compares every part with every entry."""
    codebooks = [p[:entries].copy() for p in np.split(x, parts, axis=1)]
    for r in range(rounds + 1):
        codes, error = [], np.zeros(len(x), np.int64)
        for p, points in enumerate(np.split(x, parts, axis=1)):
            away = ((points[:, None] - codebooks[p]) ** 2).sum(2)
            codes.append(away.argmin(1))
            error += away.min(1)
            if r < rounds:
                for e in np.unique(codes[p]):
                    mine = points[codes[p] == e]
                    codebooks[p][e] = mine.sum(0) // len(mine)
    return np.stack(codes, 1), error, codebooks


def test_codes_equal_plain_rounds(spark, table_dir, vectors):
    x = np.floor(1024 * vectors).astype(np.int64)
    codes, error, codebooks = plain_codes(x, 4, 256, 4)
    rows = {r.vec_id: r for r in vector_codes.embedding_codes(spark, table_dir).collect()}
    assert {i: r.code for i, r in rows.items()} == {i: bytes(c).hex() for i, c in enumerate(codes.tolist())}
    assert {i: r.error for i, r in rows.items()} == dict(enumerate(error.tolist()))
    label = np.array([i % 5 if i % 7 else -1 for i in range(len(x))])
    assert all(r.label_error == error[label == label[i]].sum() for i, r in rows.items())
    text = ",".join(str(v) for book in codebooks for v in book.ravel().tolist())
    assert {r.codebooks_sha256 for r in rows.values()} == {hashlib.sha256(text.encode()).hexdigest()}


def test_few_entries_and_uneven_parts(spark, vectors):
    x = np.floor(1024 * vectors).astype(np.int64)
    df = spark.createDataFrame([(i, None, v.tolist()) for i, v in enumerate(x)], "vec_id long, label int, x array<long>")
    coded, codebooks = vector_codes.compress(df, parts=5, entries=7, rounds=6)
    assert [b.shape for b in codebooks] == [(7, 3), (7, 3), (7, 2), (7, 2), (7, 2)]
    ends = np.cumsum([0, 3, 3, 2, 2, 2])
    for r in coded.collect():
        parts = [x[r.vec_id, a:b] for a, b in zip(ends, ends[1:], strict=False)]
        away = [((book - part) ** 2).sum(1) for book, part in zip(codebooks, parts, strict=True)]
        assert r.codes == [int(a.argmin()) for a in away] and r.error == sum(a.min() for a in away)


def test_bounds_save_comparisons_and_change_nothing():
    rng = np.random.default_rng(1)
    centres = rng.integers(-1000, 1000, (20, 4)).astype(float)
    points = np.floor(centres[rng.integers(0, 20, 3000)] + rng.normal(0, 20, (3000, 4)))
    history = [centres]
    codes, bounds, stamps = np.zeros(3000, np.int32), np.zeros(3000), np.full(3000, -1, np.int32)
    compared = []
    for _ in range(6):
        compared.append(vector_codes.assign(points, codes, bounds, stamps, history))
        assert codes.tolist() == vector_codes.squared_distances(points, history[-1]).argmin(1).tolist()
        history.append(history[-1] + rng.integers(-5, 6, centres.shape))
    assert compared[0] == 3000 and max(compared[1:]) < 600
