"""Panel profiling jobs: reference SQL where it states the result, properties elsewhere."""

import os

import pytest

from carecast.plans import panel_profile as PP
from tests.compare import assert_same
from tests.conftest import duck_views

CASES = [
    (PP.weekly_target_rate, PP.WEEKLY_TARGET_RATE_SQL),
    (PP.top_target_types, PP.TOP_TARGET_TYPES_SQL),
    (PP.panel_target_overview, PP.PANEL_TARGET_OVERVIEW_SQL),
    (PP.target_correlations, PP.TARGET_CORRELATIONS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, job, sql, sf_dir):
    assert_same(job(spark, sf_dir), duck_views(sf_dir), sql, rel=1e-5)


def test_class_histograms_cover_rows(spark, sf_dir):
    hist = PP.class_feature_histograms(spark, sf_dir).collect()
    feats = {r.feature for r in hist}
    assert 1 <= len(feats) <= 6
    for f in feats:
        for t in (0, 1):
            bins = sorted((r.bin, r.lower, r.upper) for r in hist if r.feature == f and r.target == t)
            if bins:
                assert [b[0] for b in bins] == list(range(1, 41))
                assert all(b[1] <= b[2] for b in bins)


def test_decile_lift_bins_are_ordered(spark, sf_dir):
    rows = sorted(PP.decile_lift(spark, sf_dir).collect(), key=lambda r: r.bin)
    assert rows
    assert all(0.0 <= r.claim_rate <= 1.0 for r in rows)
    assert all(a.upper <= b.lower + 1e-12 for a, b in zip(rows, rows[1:]))


def test_categorical_signal_and_levels(spark, sf_dir):
    sig = PP.categorical_signal(spark, sf_dir).collect()
    assert all(r.levels >= 2 and r.rate_span >= 0 for r in sig)
    levels = PP.categorical_level_rates(spark, sf_dir).collect()
    assert {r.feature for r in levels} <= {r.feature for r in sig if r.rank <= 3}


def test_claim_type_correlations_are_finite(spark, sf_dir):
    rows = PP.claim_type_correlations(spark, sf_dir).collect()
    assert all(-1.0 - 1e-9 <= r.r <= 1.0 + 1e-9 for r in rows)
    assert len({r.claim_type for r in rows}) <= 5
