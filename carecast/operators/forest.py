"""Random forest for two or more classes.

A node's split table has a number for every feature, bin and class. In deep trees these tables
outgrow the rows they count, so only large nodes are split by tables summed over all tasks.
The rows of a smaller node meet in one task, which grows the rest of that branch.
"""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carecast.session import checkpointed

BINS = 32
BRANCH_ROWS = 200_000  # drawn rows of a node that one task may hold


def _binned(x: np.ndarray, cuts) -> np.ndarray:
    """The number of the bin of each value: how many of its feature's cuts lie below it."""
    return np.column_stack([np.searchsorted(c, x[:, i]) for i, c in enumerate(cuts)]).astype(np.uint8)


def _cuts(rows: DataFrame, features) -> list:
    """Cuts at even ranks of each feature, the least value included, so that rare levels can be told apart."""
    ranks = [i / BINS for i in range(BINS)]
    found = rows.agg(*[F.percentile_approx(F.col("x")[i], ranks).alias(f"c{i}") for i in features]).first() if features else []
    return [np.unique(c) for c in found]


def _matrix(column) -> np.ndarray:
    return np.asarray(column.flatten()).reshape(len(column), -1)


def _reached(bins: np.ndarray, feature: np.ndarray, cut: np.ndarray) -> np.ndarray:
    """The last node of one tree that each row reaches. Node i has the children 2i and 2i + 1."""
    at, rows = np.ones(len(bins), np.int64), np.arange(len(bins))
    while True:
        f = feature[at]
        inner = f >= 0
        if not inner.any():
            return at
        at = np.where(inner, 2 * at + (bins[rows, f] > cut[at]), at)


def _table(bins, label, draws, features, classes: int) -> np.ndarray:
    """Drawn rows by feature, bin and class."""
    size = (BINS + 1) * classes
    counts = [np.bincount(bins[:, f].astype(np.intp) * classes + label, draws, size) for f in features]
    return np.array(counts).reshape(len(features), BINS + 1, classes)


def _split(table: np.ndarray, weights: np.ndarray):
    """(feature position, bin) of the split with the least weighted Gini impurity, or None if no split lowers it."""
    left = np.cumsum(table * weights, axis=1)
    total, left = left[0, -1], left[:, :-1]
    right = total - left
    n_left, whole = left.sum(axis=2), total.sum()
    n_right = whole - n_left
    with np.errstate(divide="ignore", invalid="ignore"):
        purity = np.einsum("fbc,fbc->fb", left, left) / n_left + np.einsum("fbc,fbc->fb", right, right) / n_right
    purity[(n_left < 1e-9 * whole) | (n_right < 1e-9 * whole)] = 0
    best = np.unravel_index(purity.argmax(), purity.shape)
    return best if purity[best] > (1 + 1e-9) * (total @ total) / whole else None


def _grow(bins, label, draws, root: int, weights, depth: int, tried: int, rng) -> tuple:
    """Nodes (number, feature or -1, bin) of the branch below ``root`` and the class chances of its leaves."""
    nodes, leaves, waiting = [], [], [(root, np.arange(len(bins)))]
    while waiting:
        node, rows = waiting.pop()
        counts, found = np.bincount(label[rows], draws[rows], len(weights)), None
        if node < 2 ** depth and np.count_nonzero(counts) > 1:
            features = rng.choice(bins.shape[1], tried, replace=False)
            found = _split(_table(bins[rows], label[rows], draws[rows], features, len(weights)), weights)
        if found is None:
            nodes.append((node, -1, 0))
            leaves.append(counts * weights / (counts @ weights))
        else:
            feature, cut = features[found[0]], found[1]
            right = bins[rows, feature] > cut
            nodes.append((node, feature, cut))
            waiting += [(2 * node, rows[~right]), (2 * node + 1, rows[right])]
    return np.array(nodes, np.int32), np.array(leaves, np.float32)


class Forest:
    """A fitted forest: per tree its nodes' features and bins, and the class chances of all leaves."""

    def __init__(self, spark, cuts, feature, cut, leaf, chances):
        self._parts = spark.sparkContext.broadcast((cuts, feature, cut, leaf, chances))

    def probabilities(self, df: DataFrame, out: str) -> DataFrame:
        """``df`` with the mean class chances over the trees in ``out``."""
        parts = self._parts

        def mean_chances(x: pa.Array) -> pa.Array:
            cuts, feature, cut, leaf, chances = parts.value
            bins = _binned(_matrix(x), cuts)
            total = np.zeros((len(bins), chances.shape[1]))
            for f, c, at in zip(feature, cut, leaf):
                total += chances[at[_reached(bins, f, c)]]
            total /= total.sum(axis=1, keepdims=True)
            return pa.ListArray.from_arrays(np.arange(len(bins) + 1, dtype=np.int32) * total.shape[1], total.ravel())

        return df.withColumn(out, F.arrow_udf(mean_chances, "array<double>")(vector_to_array("features")))


def fit(data: DataFrame, label: str, classes: int, trees: int, depth: int, seed: int,
        branch_rows: int = BRANCH_ROWS) -> Forest:
    """Grow ``trees`` trees on rows drawn with replacement, classes weighted to balance each tree's draw.

    ``data`` has ``features`` and class numbers from 0. Each node tries the square root of the number of
    features. The driver gets the finished trees.
    """
    spark = data.sparkSession
    rows = data.where(F.col(label).isNotNull()).select(vector_to_array("features").alias("x"), F.col(label).cast("int"))
    width = len(rows.first()[0])
    cuts, tried = _cuts(rows, range(width)), math.ceil(math.sqrt(width))

    def pack(batches):
        for i, batch in enumerate(batches):
            if batch.num_rows:
                bins, y = _binned(_matrix(batch.column(0)), cuts), np.asarray(batch.column(1)).astype(np.int32)
                yield pa.RecordBatch.from_pydict({"part": [TaskContext.get().partitionId()], "number": [i],
                                                  "bins": [bins.tobytes()], "label": [y.tobytes()]})

    blocks = checkpointed(rows.mapInArrow(pack, "part long, number long, bins binary, label binary"))

    def drawn(part, number, bins, y, tree):
        """The block's rows that ``tree`` draws, and how often."""
        draws = np.random.default_rng([seed, tree, part, number]).poisson(1.0, len(y))
        return bins[draws > 0], y[draws > 0], draws[draws > 0]

    def opened(block):
        return (block["part"], block["number"], np.frombuffer(block["bins"], np.uint8).reshape(-1, width),
                np.frombuffer(block["label"], np.int32))

    def class_counts(found):
        total = np.zeros((trees, classes))
        for block in map(opened, found):
            for tree in range(trees):
                _, y, draws = drawn(*block, tree)
                total[tree] += np.bincount(y, draws, classes)
        yield total

    counts = blocks.rdd.mapPartitions(class_counts).treeReduce(np.add)
    weights = np.divide(1.0, counts, out=np.zeros_like(counts), where=counts > 0)
    feature, cut = np.full((trees, 2 ** (depth + 1)), -1, np.int16), np.zeros((trees, 2 ** (depth + 1)), np.uint8)

    def tried_features(tree, node):
        return np.random.default_rng([seed, tree, node]).choice(width, tried, replace=False)

    large = {tree: [1] for tree in range(trees) if counts[tree].sum() > branch_rows and depth}
    while large:
        def tables(block, large=large, feature=feature, cut=cut):
            block = opened(block)
            for tree, nodes in large.items():
                bins, y, draws = drawn(*block, tree)
                at = _reached(bins, feature[tree], cut[tree])
                for node in nodes:
                    here = at == node
                    yield (tree, node), _table(bins[here], y[here], draws[here], tried_features(tree, node), classes)

        def best(item):
            (tree, node), table = item
            found = _split(table, weights[tree])
            if found is None:
                return tree, node, None, 0, (0, 0)
            left = table[found[0], :found[1] + 1].sum()
            return tree, node, int(tried_features(tree, node)[found[0]]), int(found[1]), (left, table[0].sum() - left)

        next_large = defaultdict(list)
        for tree, node, f, c, sizes in blocks.rdd.flatMap(tables).reduceByKey(np.add).map(best).collect():
            if f is not None:
                feature[tree, node], cut[tree, node] = f, c
                next_large[tree] += [2 * node + i for i in (0, 1) if sizes[i] > branch_rows and 2 * node < 2 ** depth]
        large = {tree: nodes for tree, nodes in next_large.items() if nodes}

    def deal(batches):
        for batch in batches:
            for block in map(opened, batch.to_pylist()):
                for tree in range(trees):
                    bins, y, draws = drawn(*block, tree)
                    at = _reached(bins, feature[tree], cut[tree])
                    parts = [(int(node), at == node) for node in np.unique(at)]
                    yield pa.RecordBatch.from_pydict({
                        "tree": [tree] * len(parts), "node": [node for node, _ in parts],
                        "bins": [bins[here].tobytes() for _, here in parts], "label": [y[here].tobytes() for _, here in parts],
                        "draws": [draws[here].astype(np.uint8).tobytes() for _, here in parts]})

    def branch(key, table):
        tree, node = (k.as_py() for k in key)
        bins, y, draws = (np.frombuffer(b"".join(table[c].to_pylist()), kind)
                          for c, kind in (("bins", np.uint8), ("label", np.int32), ("draws", np.uint8)))
        nodes, leaves = _grow(bins.reshape(-1, width), y, draws, node, weights[tree], depth, tried,
                              np.random.default_rng([seed, tree, node]))
        return pa.table({"tree": [tree], "nodes": [nodes.tobytes()], "leaves": [leaves.tobytes()]})

    tasks = 4 * spark.sparkContext.defaultParallelism
    branches = (blocks.mapInArrow(deal, "tree long, node long, bins binary, label binary, draws binary")
                .repartition(tasks, "tree", "node").groupBy("tree", "node")
                .applyInArrow(branch, "tree long, nodes binary, leaves binary"))
    leaf, chances, n = np.zeros(feature.shape, np.int32), [], 0
    for tree, nodes, leaves in branches.collect():
        nodes, leaves = np.frombuffer(nodes, np.int32).reshape(-1, 3), np.frombuffer(leaves, np.float32).reshape(-1, classes)
        feature[tree, nodes[:, 0]], cut[tree, nodes[:, 0]] = nodes[:, 1], nodes[:, 2]
        leaf[tree, nodes[nodes[:, 1] < 0, 0]] = n + np.arange(len(leaves))
        chances.append(leaves)
        n += len(leaves)
    return Forest(spark, cuts, feature, cut, leaf, np.concatenate(chances))
