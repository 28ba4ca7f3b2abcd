"""Trained strategies, triage lists, the model matrix, drift and calibration.

Rows that do not come from the source tables are made up for the tests.
"""

import datetime as dt

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from carecast.operators import features as fx
from carecast.operators import models
from carecast.operators.drift import feature_drift
from carecast.operators.panel import TARGET, TYPE_TARGET
from carecast.plans import modeling, strategies
from carecast.plans.panel import panel_frame
from carecast.session import stored


@pytest.fixture(scope="module")
def panel(spark, sf_dir):
    return stored(panel_frame(spark, sf_dir), "panel")


@pytest.fixture(scope="module")
def model_data(spark, panel):
    return modeling.ModelData(spark, panel)


def test_matrix_fills_gaps_from_training_weeks(panel, tmp_path):
    rows = [r.asDict() for r in fx.with_split(panel).collect()]
    numeric, categorical = fx.feature_columns(panel)
    train = [r for r in rows if r["split"] == "train"]
    median = {c: np.median([r[c] for r in train if r[c] is not None]) for c in numeric
              if any(r[c] is not None for r in train)}
    levels = {c: sorted({r[c] for r in train} - {None}) for c in categorical}
    mode = {c: max(levels[c], key=lambda v: (sum(r[c] == v for r in train), [-ord(x) for x in v])) for c in categorical}
    want = [(r["resident_id"], r["week_start"], r["split"],
             [float(median[c] if r[c] is None else r[c]) for c in median]
             + [float((mode[c] if r[c] is None else r[c]) == v) for c in categorical for v in levels[c]]) for r in rows]
    got = modeling.write_feature_matrix(panel, str(tmp_path)).collect()
    assert len(got) == len(want)
    for g, w in zip(sorted((r.resident_id, r.week_start, r.split, r.features) for r in got), sorted(want), strict=True):
        assert g[:3] == w[:3] and g[3] == pytest.approx(w[3], rel=1e-12)
    names = panel.sparkSession.read.parquet(f"{tmp_path}/positions").orderBy("position").collect()
    assert [(r.feature, r.level) for r in names] == [(c, None) for c in median] + [(c, v) for c in categorical for v in levels[c]]


def test_later_weeks_change_no_training_row(panel, tmp_path):
    last = max(r.week_start for r in panel.select("week_start").distinct().collect())
    later = F.col("week_start") >= F.lit(last - dt.timedelta(days=7 * 10))
    changed = panel.withColumns({"resident_age": F.when(later, F.lit(500.0)).otherwise(F.col("resident_age")),
                                 "facility_id": F.when(later, F.lit("elsewhere")).otherwise(F.col("facility_id"))})
    runs = []
    for i, p in enumerate([panel, stored(changed, "panel")]):
        rows = modeling.write_feature_matrix(p, f"{tmp_path}/{i}").where("split = 'train'").collect()
        runs.append(sorted((r.resident_id, r.week_start, r.features) for r in rows))
    assert runs[0] == runs[1]


def test_boosted_types_learn_from_one_ensemble(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(240, 3))
    kind = np.where(x[:, 0] > 0.5, "fall", np.where(x[:, 1] > 0, "wound", "other"))
    rows = [(i, "train" if i < 160 else "test", k, Vectors.dense(v)) for i, (k, v) in enumerate(zip(kind.tolist(), x, strict=True))]
    df = stored(spark.createDataFrame(rows, ["row", "split", TYPE_TARGET, "features"]), "rows")
    labels = sorted(set(kind.tolist()))
    model = models.fit_type_boosted(df.where("split = 'train'"), TYPE_TARGET, labels, rounds=12, depth=4, rate=0.3)
    best, _ = models.argmax_label("p_type", labels)
    got = models.type_probabilities(model, df.where("split = 'test'"), 3).withColumn("best", best).collect()
    assert len(got) == 80 and all(sum(r.p_type) == pytest.approx(1) for r in got)
    assert np.mean([r.best == r[TYPE_TARGET] for r in got]) > 0.85
    with pytest.raises(ValueError):
        models.fit_type_boosted(df, TYPE_TARGET, ["fall"])


def plain_isotonic(points):
    """Pool adjacent violators over (score, truth), equal scores together."""
    blocks = []
    for score in sorted({s for s, _ in points}):
        truths = [t for s, t in points if s == score]
        blocks.append([sum(truths), len(truths), [score]])
        while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
            total, n, scores = blocks.pop()
            blocks[-1] = [blocks[-1][0] + total, blocks[-1][1] + n, blocks[-1][2] + scores]
    return zip(*[(s, total / n) for total, n, scores in blocks for s in scores], strict=True)


def test_drift_equals_the_largest_gap_of_cumulative_shares(spark):
    rng = np.random.default_rng(8)
    rows = []
    for split, shift, n in (("train", 0, 300), ("val", 0.4, 80), ("test", 9, 50)):
        rows += [(split, None if rng.random() < 0.2 else round(float(rng.normal() + shift), 1), 1, 1.0 if split == "train" else None)
                 for _ in range(n)]
    df = spark.createDataFrame(rows, "split string, `a.b` double, same int, gone double")
    got = {(r.feature, r.split): r for r in feature_drift(df, ["a.b", "same", "gone"]).collect()}
    assert len(got) == 6
    values = {s: np.array([r[1] for r in rows if r[0] == s], float) for s in ("train", "val", "test")}
    for split in ("val", "test"):
        base, later = (np.sort(v[~np.isnan(v)]) for v in (values["train"], values[split]))
        at = np.union1d(base, later)
        gap = np.abs(np.searchsorted(base, at, "right") / len(base) - np.searchsorted(later, at, "right") / len(later)).max()
        r = got["a.b", split]
        assert r.drift == pytest.approx(gap) and r.missing_share == pytest.approx(np.isnan(values[split]).mean())
        assert r.train_missing_share == pytest.approx(np.isnan(values["train"]).mean())
        assert got["same", split].drift == 0 and got["gone", split].drift is None and got["gone", split].missing_share == 1


def test_a_split_without_claims_leaves_no_old_type_table(spark, tmp_path):
    rows = spark.createDataFrame([("val", "r1", "Fall"), ("test", "r2", "Fall")], "split string, resident_id string, y_type_true string")
    out = str(tmp_path)
    modeling._write_type_tables(rows, out)
    modeling._write_type_tables(rows.where("split = 'val'"), out)
    assert spark.read.parquet(f"{out}/val_claim_type_predictions").count() == 1
    assert spark.read.parquet(f"{out}/test_claim_type_predictions").count() == 0
    modeling._write_type_tables(rows.where("split = 'val'"), f"{out}/fresh")
    assert [p.name for p in (tmp_path / "fresh").iterdir()] == ["val_claim_type_predictions"]
