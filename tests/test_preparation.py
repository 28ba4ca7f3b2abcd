"""Exact quantiles, repeatable fits, and options of the panel, costing and entry-check jobs.

All rows written out below are made up for the tests.
"""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from carecast.operators import models, panel, vitals
from carecast.operators.quantiles import exact_quantiles
from carecast.plans import modeling
from carecast.plans.panel import panel_frame, validate_job
from carecast.session import stored
from carecast.sources.tables import read_table
from carecast.streaming.claims_stream import WeeklyClaimsStore
from carecast.streaming.panel_upsert import PanelStore
from carecast.streaming.vitals_stream import WeeklyVitalsStore


def test_quantiles_match_numpy_with_ties_nulls_and_odd_names(spark):
    rng = np.random.default_rng(1)
    a, b = rng.normal(size=999), rng.integers(0, 5, 999).astype(float)
    rows = [(float(x), float(y) if i % 3 else None, None) for i, (x, y) in enumerate(zip(a, b))]
    df = spark.createDataFrame(rows, "`a.b` double, b double, empty double").repartition(7)
    fractions = [0.0, 0.1, 0.25, 0.5, 0.9, 1.0]
    got = exact_quantiles(df, ["a.b", "b", "empty"], fractions)
    kept = b[np.arange(999) % 3 > 0]
    assert set(got) == {"a.b", "b"} and got["a.b"][1] == 999 and got["b"][1] == len(kept)
    assert np.allclose(got["a.b"][0], np.quantile(a, fractions), rtol=1e-12)
    assert np.allclose(got["b"][0], np.quantile(kept, fractions), rtol=1e-12)
    assert exact_quantiles(df.limit(0), ["b"], fractions) == {} == exact_quantiles(df, [], fractions)


def test_forest_refit_gives_equal_rows(spark, small_dir):
    written = stored(panel_frame(spark, small_dir), "panel")

    def scores(rows):
        md = modeling.ModelData(spark, rows, partitions=3)
        model = models.fit_forest(md.rows("train"), panel.TARGET, ["0", "1"], trees=5)
        scored = models.claim_probability(model, md.rows(modeling.EVAL_SPLITS))
        return sorted((r.resident_id, r.week_start, r.p_claim) for r in scored.collect())

    assert scores(written) == scores(written.repartition(11))


def test_types_that_differ_by_case_stay_apart(spark):
    at = dt.datetime(2024, 1, 1, 5)
    v = spark.createDataFrame([("r", "bp", at, "120", None), ("r", "BP", at, "90", None)],
                              "resident_id string, vital_type string, measured_at timestamp_ntz, value string, "
                              "dystolic_value double")
    row = vitals.weekly_vitals(v).first()
    assert (row["bp_mean"], row["BP~2_mean"]) == (120.0, 90.0)


def test_strict_targets_need_the_very_next_week(spark):
    weeks = [dt.date(2024, 1, 1), dt.date(2024, 1, 8), dt.date(2024, 3, 4), dt.date(2024, 3, 11)]
    df = spark.createDataFrame([("r", "f", w, n, "Fall" if n else "NoClaim") for w, n in zip(weeks, (0, 1, 1, 0))],
                               "resident_id string, facility_id string, week_start date, claim_count int, "
                               "incident_type_primary string")

    def targets(**options):
        rows = panel.next_week_targets(df, **options).orderBy("week_start").collect()
        return [(r[panel.TARGET], r[panel.TYPE_TARGET]) for r in rows]

    assert targets() == [(1, "Fall"), (1, "Fall"), (0, "NoClaim")]
    assert targets(strict=True) == [(1, "Fall"), (0, "NoClaim"), (0, "NoClaim")]


def test_clean_tables_keep_undeclared_columns(spark, small_dir, tmp_path):
    validate_job(spark, small_dir, str(tmp_path))
    raw = read_table(spark, small_dir, "incidents")
    clean = spark.read.parquet(f"{tmp_path}/incidents_clean")
    bad = spark.read.parquet(f"{tmp_path}/incidents_quarantine")
    assert "description" in clean.columns and set(raw.columns) <= set(clean.columns)
    assert clean.count() + bad.count() == raw.count()
    assert clean.where("description is not null").count() > 0


@pytest.mark.parametrize("empty", ["vitals", "incidents"])
def test_stores_take_an_empty_first_batch(spark, small_dir, tmp_path, empty):
    batch = {n: read_table(spark, small_dir, n) for n in ("vitals", "incidents")}
    first = batch | {empty: batch[empty].limit(0)}
    store = PanelStore(spark, str(tmp_path / "panel"), small_dir)
    store.apply_batch(0, first["vitals"], first["incidents"])
    store.apply_batch(1, batch["vitals"].limit(0) if empty == "incidents" else batch["vitals"],
                      batch["incidents"].limit(0) if empty == "vitals" else batch["incidents"])
    want = panel_frame(spark, small_dir)
    touched = (batch["vitals"].select("resident_id").union(batch["incidents"].select("resident_id"))).distinct()
    same = ["resident_id", "week_start", panel.TARGET, F.round("pulse_mean", 6)]
    got = store.result().join(touched, "resident_id", "left_semi").select(*same)
    assert sorted(map(str, got.collect())) == sorted(map(str, want.join(touched, "resident_id", "left_semi")
                                                         .select(*same).collect()))
    weekly = (WeeklyVitalsStore(spark, str(tmp_path / "weekly")) if empty == "vitals"
              else WeeklyClaimsStore(spark, str(tmp_path / "weekly"), small_dir))
    weekly.apply(first[empty], 0)
    weekly.apply(batch[empty], 1)
    assert weekly.result().count() > 0
