"""Gradient-boosted trees for a yes-or-no label, in few and short steps per tree.

Rows are binned once. Each level of a tree takes one job, in which every task sums its rows by node,
column and bin. Of two sibling nodes only the smaller one is summed; the other is what remains of their parent.
Flags that exclude each other, such as those of one category, share a column that names the one that is set.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel, TaskContext
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carecast.operators.forest import BINS, _cuts, _matrix
from carecast.session import checkpointed

RESTART = 50  # trees after which the scores are computed afresh, so that a lost task repeats no more than these


def _walk(bins: np.ndarray, feature: np.ndarray, right: np.ndarray, levels: int) -> np.ndarray:
    """The node of each row after ``levels`` steps. Node i has the children 2i and 2i + 1; ``bins`` has a row per feature."""
    n, flat, way, width = bins.shape[1], bins.ravel(), right.ravel(), right.shape[1]
    at, rows = np.ones(n, np.int64), np.arange(n)
    for _ in range(levels):
        at = 2 * at + way[at * width + flat[feature[at] * n + rows]]
    return at


def _score(bins: np.ndarray, trees, depth: int) -> np.ndarray:
    return sum((value[_walk(bins, feature, right, depth)] for feature, right, value in trees), np.zeros(bins.shape[1]))


def _layout(rows: DataFrame, width: int) -> tuple:
    """(numeric features, columns of up to ``BINS`` flags of which no row sets two)."""
    def together(batches):
        other, both = np.zeros(width), np.zeros((width, width))
        for batch in batches:
            x = _matrix(batch.column(0))
            flags = (x == 1).astype(np.float32)
            other += ((x != 0) & (x != 1)).sum(axis=0)
            both += flags.T @ flags
        yield pa.RecordBatch.from_pydict({"found": [np.vstack([other, both]).tobytes()]})

    found = rows.select("x").mapInArrow(together, "found binary").collect()
    other, *both = sum(np.frombuffer(r["found"]).reshape(-1, width) for r in found)
    columns = []
    for i in np.flatnonzero(other == 0).tolist():
        fitting = next((c for c in columns if len(c) < BINS and not both[i][c].any()), None)
        if fitting is None:
            columns.append(fitting := [])
        fitting.append(i)
    return np.flatnonzero(other).tolist(), columns


def _columns(x: np.ndarray, numeric, cuts, flags) -> np.ndarray:
    """Each row's bin in every column. In a column of flags, bin i + 1 says that flag i is set."""
    columns = [np.searchsorted(c, x[:, i]) for i, c in zip(numeric, cuts)]
    return np.column_stack(columns + [(x[:, c] == 1) @ np.arange(1, len(c) + 1) for c in flags]).astype(np.uint8)


def _pairs(bins: np.ndarray, types: int) -> np.ndarray:
    """Each row once per type, whose number is the last feature. Without types, the rows as they are."""
    if not types:
        return np.ascontiguousarray(bins.T)
    number = np.tile(np.arange(types), len(bins))
    return np.vstack([np.repeat(bins.T, types, axis=1), number]).astype(np.min_scalar_type(max(BINS, types)))


def _splits(count: np.ndarray, total: np.ndarray, allowed: np.ndarray, flags: slice, types: int) -> list:
    """Per node (column, bins that go right, rows and sum of the left side) of the split that lowers the variance
    most, or None. In the columns ``flags`` one bin goes left and all others right. Types have no order of their own;
    they are tried in the order of their means."""
    order = np.broadcast_to(np.arange(count.shape[2]), count.shape).copy()
    if types:
        means = np.divide(total[:, -1], count[:, -1], out=np.full(count[:, -1].shape, np.inf), where=count[:, -1] > 0)
        order[:, -1] = np.argsort(means, axis=1, kind="stable")
    n_left, left = (np.take_along_axis(t, order, 2).cumsum(axis=2) for t in (count, total))
    n, whole = n_left[:, :1, -1:], left[:, :1, -1:]
    n_left[:, flags], left[:, flags] = count[:, flags], total[:, flags]
    n_right = n - n_left
    with np.errstate(divide="ignore", invalid="ignore"):
        gain = left ** 2 / n_left + (whole - left) ** 2 / n_right - whole ** 2 / n
    gain[(n_left == 0) | (n_right == 0) | ~allowed] = 0
    found = []
    for i, best in enumerate(gain.reshape(len(gain), -1).argmax(axis=1)):
        f, cut = divmod(int(best), gain.shape[2])
        ways = np.delete(order[i, f], cut) if flags.start <= f < flags.stop else order[i, f, cut + 1:]
        found.append((f, ways, n_left[i, f, cut], left[i, f, cut]) if gain[i, f, cut] > 1e-9 * n[i, 0, 0] else None)
    return found


class Boosted:
    """A fitted ensemble: how features become columns and, per tree, its nodes' columns, ways and values."""

    def __init__(self, spark, layout, trees, depth: int, types: int):
        self._parts = spark.sparkContext.broadcast((layout, trees, depth, types))
        self.types = types

    def probability(self, df: DataFrame, out: str) -> DataFrame:
        """``df`` with the chance of the label in ``out`` or, for types, the array of their chances, which add up to 1."""
        parts = self._parts

        def chances(x: pa.Array) -> pa.Array:
            layout, trees, depth, types = parts.value
            bins = _columns(_matrix(x), *layout)
            score = 2 * _score(_pairs(bins, types), trees, depth)  # the score is half the log-odds
            if not types:
                return pa.array(1 / (1 + np.exp(-score)))
            odds = score.reshape(-1, types)
            odds = np.exp(odds - odds.max(axis=1, keepdims=True))
            odds /= odds.sum(axis=1, keepdims=True)
            return pa.ListArray.from_arrays(np.arange(len(bins) + 1, dtype=np.int32) * types, odds.ravel())

        kind = "array<double>" if self.types else "double"
        return df.withColumn(out, F.arrow_udf(chances, kind)(vector_to_array("features")))


def fit(data: DataFrame, label: str, rounds: int, depth: int, rate: float, sample: float, seed: int, types: int = 0) -> Boosted:
    """Fit ``rounds`` trees one after the other to the gradient of the log loss.

    ``data`` has ``features`` and a label of 0 or 1. With ``types`` the label is a class number below it; every row
    is then paired with every type, and the trees learn which pair is the true one. Each tree sees the share
    ``sample`` of the rows and each node that share of the features. The driver gets one table of sums per task and step.
    """
    spark = data.sparkSession
    rows = data.where(F.col(label).isNotNull()).select(vector_to_array("features").alias("x"), F.col(label).cast("int"))
    inputs = len(rows.first()[0])
    numeric, flags = _layout(rows, inputs)
    layout = numeric, _cuts(rows, numeric), flags
    columns, width, size = len(numeric) + len(flags) + bool(types), max(BINS + 1, types), 2 ** (depth + 1)
    # the feature that a split at each bin stands for; none where no flag is set
    owner = np.full((columns, width), inputs)
    owner[:len(numeric)] = np.array(numeric, int)[:, None]
    for i, column in enumerate(flags, len(numeric)):
        owner[i] = inputs + 1
        owner[i, 1:len(column) + 1] = column
    one_apart = slice(len(numeric), len(numeric) + len(flags))

    def pack(batches):
        for i, batch in enumerate(batches):
            if batch.num_rows:
                y = np.asarray(batch.column(1)).astype(np.int32)
                yield pa.RecordBatch.from_pydict({"part": [TaskContext.get().partitionId()], "number": [i],
                                                  "bins": [_columns(_matrix(batch.column(0)), *layout).tobytes()], "label": [y.tobytes()]})

    def opened(block):
        bins, y = np.frombuffer(block["bins"], np.uint8).reshape(-1, columns - bool(types)), np.frombuffer(block["label"], np.int32)
        true = (y[:, None] == np.arange(types)).ravel() if types else y == 1
        return block["part"], block["number"], _pairs(bins, types), np.where(true, 1.0, -1.0), np.zeros(len(true))

    blocks = checkpointed(rows.mapInArrow(pack, "part long, number long, bins binary, label binary")).rdd.map(opened)

    def scored(source, newest, tree):
        """Blocks with the scores raised by the ``newest`` trees, and what the next ``tree`` is fitted to."""
        def step(block):
            part, number, bins, sign, score = block[:5]
            score = score + _score(bins, newest, depth)
            drawn = np.random.default_rng([seed, tree, part, number]).random(len(sign)) < sample
            return part, number, bins, sign, score, 4 * sign / (1 + np.exp(2 * sign * score)) if tree else sign, drawn
        return source.map(step).persist(StorageLevel.MEMORY_AND_DISK)

    def sums(state, nodes, feature, right, level):
        """Rows and sum of the gradient by node of ``nodes``, column and bin."""
        place = np.full(size, -1)
        place[nodes] = np.arange(len(nodes)) * width

        def tables(found):
            table = np.zeros((2, columns, len(nodes) * width))
            for _, _, bins, _, _, gradient, drawn in found:
                at = place[_walk(bins, feature, right, level)]
                here = np.flatnonzero(drawn & (at >= 0))
                at, gradient = at[here], gradient[here]
                for f in range(columns):
                    cell = at + bins[f, here]
                    table[0, f] += np.bincount(cell, minlength=table.shape[2])
                    table[1, f] += np.bincount(cell, gradient, table.shape[2])
            yield table

        return sum(state.mapPartitions(tables).collect()).reshape(2, columns, len(nodes), width).transpose(0, 2, 1, 3)

    trees, state = [], None
    for tree in range(rounds):
        before, afresh = state, tree % RESTART == 0
        state = scored(blocks if afresh else before, trees[:] if afresh else trees[-1:], tree)
        feature, right, value = np.zeros(size, np.int64), np.zeros((size, width), np.int8), np.zeros(size)
        nodes, rng = [1], np.random.default_rng([seed, tree])
        table = sums(state, nodes, feature, right, 0)
        if before:
            before.unpersist()
        value[1], inner = table[1, 0, 0].sum() / max(1, table[0, 0, 0].sum()), set()
        for level in range(depth):
            drawn = rng.random((len(nodes), inputs + bool(types))).argsort(axis=1) < np.ceil(sample * (inputs + bool(types)))
            allowed = np.pad(drawn, ((0, 0), (0, 2)))[:, owner]
            smaller, larger, parents = [], [], []
            for i, split in enumerate(_splits(*table, allowed, one_apart, types)):
                if split:
                    (feature[nodes[i]], ways, n_left, left), (n, whole) = split, table[:, i, 0].sum(axis=1)
                    right[nodes[i], ways] = 1
                    children = [2 * nodes[i], 2 * nodes[i] + 1]
                    value[children] = left / n_left, (whole - left) / (n - n_left)
                    inner.add(nodes[i])
                    parents.append(i)
                    smaller.append(children.pop(0 if 2 * n_left <= n else 1))
                    larger += children
            if not parents or level + 1 == depth:
                break
            part = sums(state, smaller, feature, right, level + 1)
            nodes, table = smaller + larger, np.concatenate([part, table[:, parents] - part], axis=1)
        for node in range(1, 2 ** depth):  # rows of a node without a split go left down to the last level
            if node not in inner:
                value[2 * node] = value[node]
        trees.append((feature, right, value * (rate if tree else 1.0)))
    state.unpersist()
    return Boosted(spark, layout, trees, depth, types)
