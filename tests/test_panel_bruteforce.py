"""Panel-based jobs without reference SQL, checked against brute-force pandas and
NumPy computations over the collected (small) panel."""

import numpy as np
import pandas as pd
import pytest

from carecast.operators.panel import TARGET, TYPE_TARGET
from carecast.plans import modeling as M
from carecast.plans import panel_profile as PP
from carecast.plans.panel import panel_frame


@pytest.fixture(scope="module")
def frame(spark, sf_dir):
    return panel_frame(spark, sf_dir).toPandas()


@pytest.fixture(scope="module")
def split_frame(spark, sf_dir, frame):
    weeks = sorted(frame["week_start"].unique())
    n = len(weeks)
    cut1, cut2 = int(n * 0.70), int(n * 0.85)
    label = {w: ("train" if i < cut1 else "val" if i < cut2 else "test") for i, w in enumerate(weeks)}
    out = frame.copy()
    out["split"] = out["week_start"].map(label)
    return out


def _numeric(frame):
    return [c for c in frame.columns if c not in ("resident_id", "facility_id", "week_start", "week_end", "split", TARGET, TYPE_TARGET)]


def _pearson(x, y):
    ok = x.notna() & y.notna()
    x, y = x[ok].astype(float), y[ok].astype(float)
    if len(x) < 2 or x.std() == 0 or y.std() == 0:
        return None
    return float(np.corrcoef(x, y)[0, 1])


def _hist(values, bins):
    lo, hi = values.min(), values.max()
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    counts, edges = np.histogram(values, bins=bins, range=(lo, hi))
    return counts.tolist(), edges


def test_time_split(spark, sf_dir, split_frame):
    got = {r.week_start: (r.split, r.rows) for r in M.time_split_weeks(spark, sf_dir).collect()}
    want = split_frame.groupby("week_start").agg(split=("split", "first"), rows=("split", "size"))
    assert got == {w: (r.split, r.rows) for w, r in want.iterrows()}


def test_correlations_and_class_histograms(spark, sf_dir, frame):
    r = {c: _pearson(frame[c], frame[TARGET]) for c in _numeric(frame)}
    got = {row.feature: row.r for row in PP.target_correlations(spark, sf_dir).collect()}
    for f, v in got.items():
        assert (v is None and r[f] is None) or v == pytest.approx(r[f], abs=1e-9)
    top6 = sorted((k for k in r), key=lambda k: (r[k] is None, -abs(r[k] or 0), k))[:6]
    hist = PP.class_feature_histograms(spark, sf_dir).toPandas()
    assert set(hist["feature"]) == set(top6)
    for (f, t), part in hist.groupby(["feature", "target"]):
        vals = frame.loc[frame[TARGET] == t, f].dropna().astype(float)
        counts, edges = _hist(vals.to_numpy(), 40)
        part = part.sort_values("bin")
        assert part["rows"].tolist() == counts
        assert np.allclose(part["lower"], edges[:-1]) and np.allclose(part["upper"], edges[1:])


def test_decile_lift(spark, sf_dir, frame):
    r = {c: _pearson(frame[c], frame[TARGET]) for c in _numeric(frame)}
    best = sorted(r, key=lambda k: (r[k] is None, -abs(r[k] or 0), k))[0]
    vals = frame[[best, TARGET]].dropna(subset=[best])
    got = PP.decile_lift(spark, sf_dir).toPandas().sort_values("bin")
    if vals[best].nunique() <= 10:
        assert got.empty
        return
    cats = pd.qcut(vals[best].astype(float), q=[i / 10 for i in range(11)], duplicates="drop")
    want = vals.groupby(cats, observed=True)[TARGET].agg(["size", "mean"])
    assert got["rows"].tolist() == want["size"].tolist()
    assert np.allclose(got["claim_rate"], want["mean"])


def test_categorical_signal(spark, sf_dir, frame):
    rates = frame.assign(facility_id=frame["facility_id"].fillna("Unknown")).groupby("facility_id")[TARGET].mean()
    got = {r.feature: r for r in PP.categorical_signal(spark, sf_dir).collect()}
    assert set(got) == {"facility_id"}
    assert got["facility_id"].rate_span == pytest.approx(rates.max() - rates.min())
    assert got["facility_id"].levels == len(rates)
    levels = {r.level: r.claim_rate for r in PP.categorical_level_rates(spark, sf_dir).collect()}
    assert levels == pytest.approx(rates.to_dict())


def test_claim_type_correlations(spark, sf_dir, frame):
    pos = frame[frame[TARGET] == 1]
    counts = pos[TYPE_TARGET].fillna("Unknown").value_counts()
    types = sorted(counts.index, key=lambda t: (-counts[t], t))[:5]
    feats = [c for c in _numeric(frame) if pos[c].notna().sum() > 20]
    got = {(r.claim_type, r.feature): r.r for r in PP.claim_type_correlations(spark, sf_dir).collect()}
    for t in types:
        y = (pos[TYPE_TARGET].fillna("Unknown") == t).astype(float)
        rs = {f: _pearson(pos[f], y) for f in feats}
        rs = {f: v for f, v in rs.items() if v is not None and np.isfinite(v)}
        top = sorted(rs, key=lambda f: (-abs(rs[f]), f))[:10]
        assert {f for (tt, f) in got if tt == t} == set(top)
        for f in top:
            assert got[(t, f)] == pytest.approx(rs[f], abs=1e-9)


def test_training_statistics(spark, sf_dir, split_frame):
    train = split_frame[split_frame["split"] == "train"]
    meds = {r.feature: (r.median, r.values) for r in M.median_imputation_values(spark, sf_dir).collect()}
    for c in _numeric(split_frame):
        vals = train[c].dropna()
        if len(vals):
            assert meds[c][0] == pytest.approx(float(np.median(vals))) and meds[c][1] == len(vals)
        else:
            assert c not in meds
    modes = {r.feature: (r.mode, r.rows) for r in M.mode_imputation_values(spark, sf_dir).collect()}
    vc = train["facility_id"].dropna().value_counts()
    top = sorted(vc.index, key=lambda v: (-vc[v], v))[0]
    assert modes["facility_id"] == (top, vc[top])
    levels = M.one_hot_levels(spark, sf_dir).toPandas().sort_values("slot")
    filled = train["facility_id"].where(train["facility_id"].notna() & ~train["facility_id"].isin(["", "nan", "None"]),
                                        "__MISSING__")
    assert levels["level"].tolist() == sorted(filled.unique())
    assert set(levels["offset"]) == {len(meds)}

    w = {(r.stage, r.label): (r.rows, r.weight) for r in M.balanced_class_weights(spark, sf_dir).collect()}
    prior = {(r.stage, r.label): (r.probability, r.predicted) for r in M.claim_prior_model(spark, sf_dir).collect()}
    y = train[TARGET].astype(str).value_counts()
    for lab, n in y.items():
        assert w[("claim", lab)] == (n, pytest.approx(len(train) / (len(y) * n)))
        assert prior[("claim", lab)][0] == pytest.approx(n / len(train))
    pos = train[train[TARGET] == 1][TYPE_TARGET].value_counts()
    best = sorted(pos.index, key=lambda v: (-pos[v], v))[0]
    assert prior[("type", best)][1] is True
    idx = {r["label"]: r["index"] for r in M.claim_type_label_index(spark, sf_dir).collect()}
    assert idx == {lab: i for i, lab in enumerate(sorted(pos.index))}


def test_latest_weeks_complete_the_labelled_panel(spark, sf_dir, frame):
    from carecast.operators.panel import latest_weeks
    full = panel_frame(spark, sf_dir, keep_unlabelled=True).toPandas()
    newest = latest_weeks(panel_frame(spark, sf_dir, keep_unlabelled=True)).toPandas()
    assert len(frame) + len(newest) == len(full)
    last = full.groupby("resident_id")["week_start"].max()
    assert (newest["week_start"] == newest["resident_id"].map(last)).all()
    assert set(newest["resident_id"]) == set(full["resident_id"])
