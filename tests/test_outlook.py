"""Claim forecasts, reasons for scores, the replay of history and the gain of feature groups."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from carecast.functions.claims import claim_cost
from carecast.operators import models
from carecast.operators.panel import TARGET, TYPE_TARGET
from carecast.plans import modeling, review
from carecast.plans.panel import panel_frame
from carecast.session import stored


@pytest.fixture(scope="module")
def panel(spark, sf_dir):
    return stored(panel_frame(spark, sf_dir), "panel")


@pytest.fixture(scope="module")
def model_data(spark, panel):
    return modeling.ModelData(spark, panel)


@pytest.fixture(scope="module")
def weeks(spark, sf_dir):
    return stored(panel_frame(spark, sf_dir, keep_unlabelled=True, keep_claim_columns=True), "weeks")


def by_key(df):
    return {(r.split, r.facility_id, r.week_start): r for r in df.collect()}


def test_past_panels_equal_panels_built_then(spark, sf_dir, weeks):
    first_unseen = dt.date(2024, 6, 10)
    built = panel_frame(spark, sf_dir, end=first_unseen - dt.timedelta(days=1))
    got = review.panel_until(weeks, first_unseen).select(*built.columns)
    assert got.count() == built.count() > 0
    assert got.exceptAll(built).count() == 0


def test_replay_never_looks_ahead(weeks):
    dates = sorted(r[0] for r in weeks.select("week_start").distinct().collect())
    sizes = {"first_weeks": 40, "block_weeks": 13}
    got = {(r.block_start, r.model): r for r in review.replay(weeks, **sizes).collect()}
    assert {b for b, _ in got} == {dates[40], dates[53]}
    first = got[dates[40], "first"]
    assert first[2:] == got[dates[40], "retrained"][2:] and first.train_rows < got[dates[53], "retrained"].train_rows
    assert got[dates[53], "first"].train_rows == first.train_rows and first.block_end == dates[52]
    # claims from the second block on are turned round: the first block's fit and its scores stay
    late = F.col("week_start") >= F.lit(dates[53])
    turned = weeks.withColumn("claim_count", F.when(late, F.lit(1)).otherwise(F.col("claim_count")))
    other = {(r.block_start, r.model): r for r in review.replay(stored(turned, "weeks"), **sizes).collect()}
    assert other[dates[53], "first"].train_rows == first.train_rows
    assert other[dates[53], "retrained"].claim_rows == other[dates[53], "retrained"].rows > 0
    assert review.replay(weeks, first_weeks=len(dates)).count() == 0


def test_wide_features_keep_kinds_apart(spark):
    week = dt.date(2024, 1, 1)
    long = spark.createDataFrame([("r1", week, "a.b", 1.0, None), ("r1", week, "A.B", 2.0, 5.0), ("r2", week, "a.b", 3.0, 4.0)],
                                 "resident_id string, week_start date, kind string, x double, y double")
    got = {r.resident_id: tuple(r)[2:] for r in review.wide_features(long, ["kind"], ["x", "y"], "f").collect()}
    assert got == {"r1": (2.0, 5.0, 1.0, None), "r2": (None, None, 3.0, 4.0)}
    assert review.wide_features(long.limit(0), ["kind"], ["x"], "f").count() == 0


def test_feature_groups_are_compared_with_the_base(panel, model_data):
    # a made-up feature that gives the target away, so it must help
    hint = panel.groupBy("resident_id", "week_start").agg(F.max(F.col(TARGET).cast("double")).alias("hint"))
    got = {(r.feature_set, r.split): r for r in review.group_gain(panel, {"hints": hint}).collect()}
    assert {s for s, _ in got} == {"base", "hints", "all"}
    plain = modeling._claim_scores(model_data, models.fit_claim_logit(model_data.rows("train"), TARGET), "_p")
    for r in review._ranking(plain, ["split"]).collect():
        base, hints = got["base", r.split], got["hints", r.split]
        assert (base.rows, base.claim_rows) == (hints.rows, hints.claim_rows) == (r.rows, r.claim_rows)
        assert (base.roc_auc, base.pr_auc) == pytest.approx((r.roc_auc, r.pr_auc)) and base.pr_auc_gain == 0
        assert hints.pr_auc > 0.9 and hints.pr_auc_gain == pytest.approx(hints.pr_auc - base.pr_auc)
