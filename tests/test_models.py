"""Model fitting, persistence and scoring.

The small training tables below are made up for the tests.
"""

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import types as T
from pyspark.sql import functions as F

from carecast.operators import forest, metrics, models
from carecast.operators.panel import TARGET, TYPE_TARGET
from carecast.plans import modeling


def _schema(label):
    return T.StructType([T.StructField("features", VectorUDT()), T.StructField(label[0], label[1])])


def _numpy_logit(X, y, w, lam_sum=1.0, iters=50):
    """Newton solution of sum_i w_i logloss_i + 0.5 * ||beta||^2 (intercept unpenalised)."""
    Xb = np.hstack([X, np.ones((len(X), 1))])
    beta = np.zeros(Xb.shape[1])
    pen = np.eye(Xb.shape[1]) / lam_sum
    pen[-1, -1] = 0.0
    for _ in range(iters):
        p = 1 / (1 + np.exp(-Xb @ beta))
        grad = Xb.T @ (w * (p - y)) + pen @ beta
        hess = Xb.T @ (Xb * (w * p * (1 - p))[:, None]) + pen
        beta -= np.linalg.solve(hess, grad)
    return beta


def test_logit_matches_numpy(spark):
    rng = np.random.default_rng(7)
    X = rng.normal(size=(200, 3)) * [1.0, 5.0, 0.2]
    y = (X[:, 0] + 0.2 * X[:, 1] + rng.normal(size=200) > 1.2).astype(float)
    n, n1 = len(y), y.sum()
    w = np.where(y == 1, n / (2 * n1), n / (2 * (n - n1)))
    df = spark.createDataFrame([(Vectors.dense(x.tolist()), int(t)) for x, t in zip(X, y)], _schema(("y", T.IntegerType())))
    model = models.fit_claim_logit(df, "y")
    beta = _numpy_logit(X, y, w)
    got = np.append(model.coefficients.toArray(), model.intercept)
    assert np.allclose(got, beta, atol=2e-3)


def test_type_logit_with_rare_types_needs_few_steps(spark):
    rng = np.random.default_rng(11)
    base = rng.normal(size=(604, 1))
    X = np.hstack([base, *[base + 0.01 * rng.normal(size=(604, 1)) for _ in range(3)], 50 * rng.normal(size=(604, 4))])
    y = np.append(np.digitize(base[:600, 0] + rng.normal(size=600), [-0.5, 0.5]), [3, 4, 5, 6])
    labels = [str(k) for k in range(7)]
    df = spark.createDataFrame([(Vectors.dense(x.tolist()), labels[t]) for x, t in zip(X, y)],
                               _schema((TYPE_TARGET, T.StringType()))).coalesce(1)
    weight = len(y) / (7 * np.bincount(y))[y]

    def loss(max_iter):
        model = models.fit_type_logit(df, TYPE_TARGET, labels, max_iter=max_iter)
        B = model.coefficientMatrix.toArray()
        Z = X @ B.T + model.interceptVector.toArray()
        top = Z.max(axis=1)
        chances = np.log(np.exp(Z - top[:, None]).sum(axis=1)) + top - Z[np.arange(len(y)), y]
        return weight @ chances + (B ** 2).sum() / 2

    assert loss(40) < loss(3000) + 0.1


def test_boosted_and_forest_beat_chance_on_planted_signal(spark):
    rng = np.random.default_rng(3)
    X = rng.normal(size=(400, 2))
    y = (X[:, 0] > 0.3).astype(int)
    df = spark.createDataFrame([(Vectors.dense(x.tolist()), int(t)) for x, t in zip(X, y)],
                               _schema((TARGET, T.IntegerType())))
    for model in (models.fit_claim_boosted(df, TARGET, rounds=10, depth=3),
                  models.fit_forest(df, TARGET, ["0", "1"], trees=20, depth=4)):
        scored = models.claim_probability(model, df)
        auc = metrics.ranking_metrics(scored, TARGET, "p_claim").first().roc_auc
        assert auc > 0.9


def test_boosting_takes_one_job_per_level_of_a_tree(spark):
    rng = np.random.default_rng(17)
    X = np.column_stack([rng.normal(size=(400, 2)), np.eye(4)[rng.integers(0, 4, 400)]])
    flags = X[:, 2] + X[:, 4]
    y = ((X[:, 0] > 0.3) ^ (flags > 0)).astype(int)
    df = spark.createDataFrame([(Vectors.dense(x.tolist()), int(t)) for x, t in zip(X, y)],
                               _schema((TARGET, T.IntegerType()))).repartition(3).localCheckpoint()

    def fitted(rounds):
        spark.sparkContext.setJobGroup(f"boosting-{rounds}", "count jobs")
        model = models.fit_claim_boosted(df, TARGET, rounds=rounds, depth=3, rate=0.3)
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        return model, len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"boosting-{rounds}"))

    (_, few), (model, many) = fitted(2), fitted(12)
    assert 0 < many - few <= 10 * 3
    scored = models.claim_probability(model, df).select(TARGET, "p_claim").collect()
    assert np.mean([(r.p_claim > 0.5) == r[TARGET] for r in scored]) > 0.95


def test_type_models_probabilities_sum_to_one(spark):
    rng = np.random.default_rng(5)
    X = rng.normal(size=(300, 2))
    labels = ["a", "b", "c"]
    y = [labels[int(v)] for v in np.digitize(X[:, 0], [-0.5, 0.5])]
    df = spark.createDataFrame([(Vectors.dense(x.tolist()), t) for x, t in zip(X, y)],
                               _schema((TYPE_TARGET, T.StringType())))
    for model in (models.fit_type_logit(df, TYPE_TARGET, labels, max_iter=200),
                  models.fit_forest(df, TYPE_TARGET, labels, trees=10, depth=4),
                  models.fit_type_boosted(df, TYPE_TARGET, labels, rounds=5, depth=3)):
        scored = models.type_probabilities(model, df, len(labels))
        best, _ = models.argmax_label("p_type", labels)
        rows = scored.select("p_type", best.alias("pred"), TYPE_TARGET).collect()
        assert all(abs(sum(r.p_type) - 1.0) < 1e-9 and len(r.p_type) == 3 for r in rows)
        assert np.mean([r.pred == r[TYPE_TARGET] for r in rows]) > 0.6


def _many_types(spark, rows=1500, types=40):
    """Rows whose type follows from their first two features, and the types."""
    rng = np.random.default_rng(13)
    X = rng.normal(size=(rows, 12))
    y = np.digitize(X[:, 0], np.linspace(-1.2, 1.2, types // 2 - 1)) * 2 + (X[:, 1] > 0)
    labels = [f"type {k:02}" for k in range(types)]
    return spark.createDataFrame([(Vectors.dense(x.tolist()), labels[t]) for x, t in zip(X, y)],
                                 _schema((TYPE_TARGET, T.StringType()))).repartition(3).localCheckpoint(), labels


def test_forest_of_many_types_takes_as_many_jobs_for_more_trees(spark):
    df, labels = _many_types(spark)

    def jobs(trees):
        spark.sparkContext.setJobGroup(f"forest-{trees}", "count jobs")
        models.fit_forest(df, TYPE_TARGET, labels, trees=trees)
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"forest-{trees}"))

    assert 0 < jobs(150) == jobs(3)


def test_claim_forest_takes_as_many_jobs_for_deeper_trees(spark):
    rng = np.random.default_rng(23)
    X = rng.normal(size=(600, 6))
    df = spark.createDataFrame([(Vectors.dense(x.tolist()), int(t)) for x, t in zip(X, X[:, 0] * X[:, 1] > 0)],
                               _schema((TARGET, T.IntegerType()))).repartition(3).localCheckpoint()

    def jobs(depth):
        spark.sparkContext.setJobGroup(f"claim-forest-{depth}", "count jobs")
        models.fit_forest(df, TARGET, ["0", "1"], trees=20, depth=depth)
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"claim-forest-{depth}"))

    assert 0 < jobs(9) == jobs(3)


def test_forest_splits_large_nodes_over_tasks_as_small_ones_within(spark):
    df, labels = _many_types(spark)
    indexed = models.label_index(df, TYPE_TARGET, labels)
    right = {}
    for branch_rows in (100, 10_000):
        model = forest.fit(indexed, models.LABEL, len(labels), trees=30, depth=10, seed=1, branch_rows=branch_rows)
        best, _ = models.argmax_label("p_type", labels)
        right[branch_rows] = model.probabilities(df, "p_type").where(best == F.col(TYPE_TARGET)).count() / df.count()
    assert min(right.values()) > 0.8 and abs(right[100] - right[10_000]) < 0.05


@pytest.fixture(scope="module")
def trained(spark, sf_dir):
    md = modeling.model_data(spark, sf_dir)
    bundle, values = modeling.train_two_stage(md)
    return md, bundle, values


def test_training_metrics_are_in_range(trained):
    _, _, values = trained
    grid = metrics.threshold_grid()
    assert any(abs(values["claim_threshold"] - t) < 1e-12 for t in grid)
    for k, v in values.items():
        if v is not None and ("auc" in k or "accuracy" in k):
            assert 0.0 <= v <= 1.0


def test_training_stats_ignore_held_out_rows(spark, trained):
    md, bundle, _ = trained
    changed = md.panel.withColumn("pulse_mean", F.when(F.col("split") != "train", F.lit(1e9))
                                  .otherwise(F.col("pulse_mean")))
    from carecast.operators.features import training_medians
    assert training_medians(changed.where(F.col("split") == "train"), ["pulse_mean"]) == \
        {"pulse_mean": bundle.spec.medians["pulse_mean"]}
