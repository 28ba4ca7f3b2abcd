"""Every model job, with fewer trees and rounds, on one shared panel."""

import math
from functools import partial

import pytest
from pyspark.sql import functions as F

from carecast.functions.claims import NO_CLAIM
from carecast.operators import features as fx
from carecast.operators import metrics, models
from carecast.operators.panel import TARGET, TYPE_TARGET
from carecast.plans import modeling as M
from carecast.plans.panel import panel_frame
from carecast.session import stored


@pytest.fixture(scope="module")
def data(spark, sf_dir):
    return M.ModelData(spark, stored(panel_frame(spark, sf_dir), "panel"))


@pytest.fixture(autouse=True)
def short_fits(monkeypatch, data):
    monkeypatch.setattr(M, "model_data", lambda spark, source_dir: data)
    monkeypatch.setattr(models, "fit_claim_boosted", partial(models.fit_claim_boosted, rounds=8))
    monkeypatch.setattr(models, "fit_type_boosted", partial(models.fit_type_boosted, rounds=5))
    monkeypatch.setattr(models, "fit_claim_logit", partial(models.fit_claim_logit, max_iter=30))
    monkeypatch.setattr(models, "fit_type_logit", partial(models.fit_type_logit, max_iter=30))
    forest = models.fit_forest
    monkeypatch.setattr(models, "fit_forest", lambda train, label, labels, trees: forest(train, label, labels, trees=15))


def keys(rows):
    return sorted((r.resident_id, r.week_start) for r in rows)


def later_weeks(data, positive=False):
    rows = data.panel.where("split in ('val', 'test')")
    return keys((rows.where(F.col(TARGET) == 1) if positive else rows).collect())


@pytest.mark.parametrize("job", [M.claim_logit_model, M.claim_boosted_model, M.claim_forest_model], ids=lambda j: j.__name__)
def test_claim_models_score_every_later_week(spark, data, job):
    rows = job(spark, "").collect()
    assert keys(rows) == later_weeks(data)
    assert all(0 <= r.p_claim <= 1 for r in rows) and len({r.p_claim for r in rows}) > 10


@pytest.mark.parametrize("job", [M.claim_type_logit_model, M.claim_type_forest_model, M.claim_type_boosted_model],
                         ids=lambda j: j.__name__)
def test_type_models_score_every_claim_week(spark, data, job):
    rows = job(spark, "").collect()
    assert keys(rows) == later_weeks(data, positive=True)
    for r in rows:
        assert len(r.p_type) == len(data.type_labels) and sum(r.p_type) == pytest.approx(1)
        assert r.y_type_pred == data.type_labels[r.p_type.index(max(r.p_type))]


def test_leaderboards_rank_three_models(spark):
    for job, best in ((M.claim_model_leaderboard, "pr_auc"), (M.type_model_leaderboard, "f1_macro")):
        rows = job(spark, "").collect()
        assert {(r.split, r.model) for r in rows} == {(s, m) for s in ("val", "test") for m in ("main", "logit_balanced", "prior")}
        for split in ("val", "test"):
            values = [r[best] for r in rows if r.split == split]
            assert values == sorted(values, reverse=True)
    prior = [r for r in M.claim_model_leaderboard(spark, "").collect() if r.model == "prior"]
    assert all(r.roc_auc == pytest.approx(0.5) and r.pr_auc == pytest.approx(r.prevalence) for r in prior)


def test_exports_and_strategy_rows_agree(spark, data, tmp_path):
    claims = M.export_claim_predictions(spark, "", str(tmp_path)).collect()
    assert keys(claims) == later_weeks(data) and len({r.threshold_used for r in claims}) == 1
    assert all(r.y_claim_pred == (r.p_claim_pred >= r.threshold_used) for r in claims)
    types = M.export_claim_type_predictions(spark, "", str(tmp_path)).collect()
    assert keys(types) == later_weeks(data, positive=True) and all(r.p_type_max == max(r.p_type) for r in types)
    for name, rows in (("claim", claims), ("claim_type", types)):
        written = [spark.read.parquet(f"{tmp_path}/{s}_{name}_predictions").count() for s in ("val", "test")]
        assert sum(written) == len(rows)
    business = M.main_model_business_predictions(spark, "").collect()
    assert keys(business) == later_weeks(data)
    assert all((r.y_type_true == NO_CLAIM) == (r.y_claim_true == 0) for r in business)


def test_two_stage_jobs_share_their_results(spark, data, sf_dir):
    found = {r.metric: r.value for r in M.train_two_stage_models(spark, "").collect()}
    assert 0.05 <= found["claim_threshold"] <= 0.95 and 0 <= found["claim_test_roc_auc"] <= 1
    rows = sorted(M.score_two_stage_batch(spark, "").collect())
    assert keys(rows) == keys(data.panel.collect())
    assert all(r.y_claim_pred == (r.p_claim_pred >= r.threshold_used) for r in rows)
    assert rows == sorted(M.model_bundle_roundtrip(spark, "").collect())
    logged = {(r.kind, r.key): r.value for r in M.log_training_run(spark, "").collect()}
    assert float(logged["metric", "claim_threshold"]) == found["claim_threshold"] and ("artifact", "bundle") in logged
    newest = M.score_latest_weeks(spark, sf_dir).collect()
    # the newest week follows every labelled one of the resident
    labelled = {r.resident_id: r.last for r in data.panel.groupBy("resident_id").agg(F.max("week_start").alias("last")).collect()}
    assert newest and all(r.resident_id not in labelled or r.week_start > labelled[r.resident_id] for r in newest)


def test_type_log_loss_of_the_prior(spark, data):
    rows = {(r.split, r.model): r for r in M.claim_type_log_loss(spark, "").collect()}
    assert set(rows) == {(s, m) for s in ("val", "test") for m in ("logit_balanced", "prior")}
    truth = [r[TYPE_TARGET] for r in data.panel.where(f"split = 'val' and {TARGET} = 1").collect()]
    shares = {label: p for label, p, _ in fx.prior_table(fx.class_counts(fx.positive_rows(data.train), TYPE_TARGET))}
    want = sum(-math.log(max(shares.get(t, 0), 2.220446049250313e-16)) for t in truth) / len(truth)
    assert rows["val", "prior"].log_loss == pytest.approx(want)


def test_token_fill_and_approximate_medians(spark, data, sf_dir):
    filled = M.missing_token_fill(spark, sf_dir)
    names = fx.feature_columns(data.panel_in)[1]
    gaps = data.panel_in.where(F.col(names[0]).isNull() | F.col(names[0]).isin("", "nan", "None")).count()
    assert filled.where(F.col(names[0]) == fx.MISSING_TOKEN).count() == gaps
    exact = {r.feature: r for r in M.median_imputation_values(spark, "").collect()}
    rough = M.approx_median_imputation_values(spark, "").collect()
    assert {r.feature for r in rough} == set(exact)
    for r in rough:
        values = data.train.where(F.col(r.feature).isNotNull())
        below = values.where(F.col(r.feature) <= r.median).count() / values.count()
        assert r["values"] == exact[r.feature]["values"] and below == pytest.approx(0.5, abs=0.51 if values.count() < 3 else 0.2)


def test_crowded_scores_are_dealt_evenly(spark):
    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"
    was = spark.conf.get(coalesce)
    spark.conf.set(coalesce, "false")  # otherwise so few rows share one bucket
    # nearly all scores lie within a millionth of the range
    rows = spark.range(8000).select((F.col("id") % 7 == 0).cast("int").alias("y"),
                                    F.when(F.col("id") < 5, 0.9).otherwise(F.col("id") * 1e-10).alias("s"))
    sizes = [r["count"] for r in metrics.score_buckets(rows, "y", "s").groupBy("_bucket").count().collect()]
    spark.conf.set(coalesce, was)
    assert len(sizes) > 4 and max(sizes) < 2.5 * sum(sizes) / len(sizes)
