"""Hand-built inputs for the semantic traps of each operator.

All rows below are made up for the tests.
"""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from carecast.functions.claims import claim_cost, normalize_claim_type
from carecast.functions.text import clean_label, parse_decimal
from carecast.operators import claims, metrics, panel, profile, stays, vitals
from carecast.operators.features import feature_columns, fit_preprocessor, split_weeks, training_medians

D = dt.datetime


def test_spine_partial_weeks(spark):
    st = spark.createDataFrame([("r1", "f1", D(2024, 1, 7, 15), D(2024, 1, 8, 9), D(1940, 5, 1))],
                               "resident_id string, facility_id string, admission_date timestamp_ntz, "
                               "end_date timestamp_ntz, date_of_birth timestamp_ntz")
    weeks = [r.week_start for r in stays.week_spine(st).orderBy("week_start").collect()]
    assert weeks == [dt.date(2024, 1, 1), dt.date(2024, 1, 8)]


def test_spine_clamps_far_future_end(spark):
    st = spark.createDataFrame([("r1", "f1", D(2024, 12, 1), D(2999, 1, 1), None)],
                               "resident_id string, facility_id string, admission_date timestamp_ntz, "
                               "end_date timestamp_ntz, date_of_birth timestamp_ntz")
    weeks = [r.week_start for r in stays.week_spine(st).collect()]
    assert min(weeks) == dt.date(2024, 11, 25) and max(weeks) == dt.date(2024, 12, 30) and len(weeks) == 6


def test_age_floors_time_of_day(spark):
    st = spark.createDataFrame([("r1", "f1", D(2024, 1, 1), D(2024, 1, 2), D(2023, 1, 1, 10))],
                               "resident_id string, facility_id string, admission_date timestamp_ntz, "
                               "end_date timestamp_ntz, date_of_birth timestamp_ntz")
    age = stays.week_spine(st).first().resident_age
    assert age == pytest.approx(364 / 365.25)


def test_stay_windows_rules(spark):
    res = spark.createDataFrame([
        ("bad", None, D(2024, 3, 1), D(2024, 2, 1), None, None),
        ("open", None, D(2024, 1, 1), None, None, None),
        ("died", None, D(2024, 1, 1), D(2024, 6, 1), D(2024, 5, 1), None),
        ("noadm", None, None, D(2025, 1, 1), None, None),
    ], "resident_id string, facility_id string, admission_date timestamp_ntz, discharge_date timestamp_ntz, "
       "deceased_date timestamp_ntz, date_of_birth timestamp_ntz")
    got = {r.resident_id: r.end_date for r in stays.stay_windows(res).collect()}
    assert "bad" not in got and "noadm" not in got
    assert got["open"] == D(2024, 6, 1)  # the cutoff ignores the row without admission
    assert got["died"] == D(2024, 5, 1)


def test_interval_link_bounds(spark):
    inc = spark.createDataFrame([("i1", "r1", "f1", D(2024, 1, 1, 12))],
                                "incident_id string, resident_id string, facility_id string, occurred_at timestamp_ntz")
    ev = spark.createDataFrame([
        ("e_week", "r1", "f1", D(2024, 1, 8, 12), None),
        ("e_late", "r1", "f1", D(2024, 1, 8, 12, 0, 1), None),
        ("e_open_old", "r1", "f1", D(2023, 1, 1), None),
        ("e_other_fac", "r1", "f2", D(2023, 1, 1), None),
        ("e_null_fac", "r1", None, D(2023, 1, 1), D(2024, 2, 1)),
        ("e_ended", "r1", "f1", D(2023, 1, 1), D(2024, 1, 1, 11)),
    ], "admission_id string, resident_id string, facility_id string, effective_date timestamp_ntz, "
       "ineffective_date timestamp_ntz")
    row = claims.interval_links(inc, ev, "admission_id", "n", "first").first()
    assert row.n == 3 and row.first == D(2023, 1, 1)


def test_weekly_vitals_weighs_each_time_once(spark):
    v = spark.createDataFrame([
        ("r1", D(2024, 1, 2, 8), "pulse", "10", None),
        ("r1", D(2024, 1, 2, 8), "pulse", " 20 ", None),
        ("r1", D(2024, 1, 3, 8), "pulse", "30", None),
        ("r1", D(2024, 1, 4, 8), "pulse", "n/a", 70.0),
    ], "resident_id string, measured_at timestamp_ntz, vital_type string, value string, dystolic_value double")
    per_time = vitals.vitals_per_timestamp(v, ["pulse"])
    assert per_time.count() == 2  # the unparsable time with a diastolic reading is dropped
    row = vitals.weekly_vitals(v, ["pulse"]).first()
    assert row.pulse_mean == pytest.approx(22.5)
    assert row.pulse_std == pytest.approx(10.6066, abs=1e-4)
    assert row.dystolic_value_mean is None


def test_parse_decimal(spark):
    texts = ["1", " -2.5 ", ".5", "5.", "1e3", "NaN", "inf", "128/82", "", None, "1d", "\t3 "]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.v for r in df.select(parse_decimal("t").alias("v")).collect()]
    assert got == [1.0, -2.5, 0.5, 5.0, 1000.0, None, None, None, None, None, None, 3.0]


def test_clean_label_strips_unicode_space(spark):
    df = spark.createDataFrame([("\tFall ",), ("  ",), (None,), ("fall",)], "t string")
    assert [r.v for r in df.select(clean_label("t").alias("v")).collect()] == ["Fall", "Unknown", "Unknown", "fall"]


def test_weekly_claim_list_and_primary(spark):
    e = spark.createDataFrame([
        ("i1", "r1", "Wound", dt.date(2024, 1, 1)), ("i2", "r1", "Fall", dt.date(2024, 1, 1)),
        ("i3", "r2", "nan", dt.date(2024, 1, 1)),
    ], "incident_id string, resident_id string, incident_type string, week_start date")
    e = e.withColumns({c: F.lit(0).cast("long") for c in ("injury_count", "admission_count", "transfer_count")}) \
        .withColumns({c: F.lit(0).cast("tinyint") for c in ("had_injury", "had_admission", "had_transfer")})
    got = {r.resident_id: r for r in claims.weekly_claims(e).collect()}
    assert got["r1"].incident_type_list == "Fall|Wound" and got["r1"].incident_type_primary == "Fall"
    assert got["r2"].incident_type_list == "Unknown" and got["r2"].incident_type_primary == "nan"


def test_next_week_targets(spark):
    p = spark.createDataFrame([
        ("r1", "f", dt.date(2024, 1, 1), 0, "NoClaim"), ("r1", "f", dt.date(2024, 1, 8), 2, "Fall"),
        ("r1", "f", dt.date(2024, 1, 15), 0, "NoClaim"),
    ], "resident_id string, facility_id string, week_start date, claim_count int, incident_type_primary string")
    rows = panel.next_week_targets(p).orderBy("week_start").collect()
    assert [r.target_claim_next_week for r in rows] == [1, 0]
    assert [r.target_claim_type_next_week for r in rows] == ["Fall", "NoClaim"]


def _weeks_frame(spark, n):
    start = dt.date(2023, 1, 2)
    return spark.createDataFrame([(start + dt.timedelta(weeks=i),) for i in range(n)], "week_start date")


def test_time_split_counts(spark):
    with pytest.raises(ValueError):
        split_weeks(_weeks_frame(spark, 9))
    for n, want in ((65, (45, 10, 10)), (90, (62, 14, 14))):
        s = [x for _, x in split_weeks(_weeks_frame(spark, n))]
        assert (s.count("train"), s.count("val"), s.count("test")) == want


def test_exact_median(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,)], "x double")
    assert training_medians(df, ["x"]) == {"x": (2.5, 4)}


def test_one_hot_unseen_level_is_zero(spark):
    train = spark.createDataFrame([("a", 1.0), ("b", 2.0)], "c string, x double")
    model, spec = fit_preprocessor(train, ["x"], ["c"])
    test = spark.createDataFrame([("z", None), ("b", 5.0)], "c string, x double")
    rows = {r.c: r.features.toArray().tolist() for r in model.transform(test).collect()}
    assert rows["z"] == [1.5, 0.0, 0.0] and rows["b"] == [5.0, 0.0, 1.0]
    assert spec.slot_table() == [("c", "a", 0, 1), ("c", "b", 1, 1)]


def test_feature_columns_excludes_outcomes(spark):
    df = spark.createDataFrame([], "resident_id string, facility_id string, week_start date, resident_age double, "
                                   "claim_count int, had_injury_week int, target_claim_next_week int, x boolean")
    assert feature_columns(df) == (["resident_age", "x"], ["facility_id"])


def test_ranking_metrics_small(spark):
    df = spark.createDataFrame([(0.1, 0), (0.4, 0), (0.35, 1), (0.8, 1)], "s double, y int")
    row = metrics.ranking_metrics(df, "y", "s").first()
    assert row.roc_auc == pytest.approx(0.75) and row.average_precision == pytest.approx(0.8333, abs=1e-4)


def test_ranking_metrics_ties_and_one_class(spark):
    df = spark.createDataFrame([("a", 0.5, 1), ("a", 0.5, 0), ("b", 0.3, 0)], "g string, s double, y int")
    got = {r.g: r for r in metrics.ranking_metrics(df, "y", "s", ["g"]).collect()}
    assert got["a"].roc_auc == pytest.approx(0.5)
    assert got["b"].roc_auc is None and got["b"].average_precision is None


def test_tune_threshold_prefers_lowest_on_tie(spark):
    df = spark.createDataFrame([(0.99, 1), (0.01, 0)], "s double, y int")
    row = metrics.tune_threshold(df, "y", "s").first()
    assert row.threshold == pytest.approx(0.05) and row.f1 == 1.0


def test_claim_type_rules(spark):
    df = spark.createDataFrame([("Fall with wound",), ("birth",), ("Choking",), (None,), (" NoClaim ",)], "t string")
    got = [(r.c, r.k) for r in df.select(normalize_claim_type("t").alias("c"))
           .select("c", claim_cost("c").alias("k")).collect()]
    assert got[0] == ("falls", 3500.0) and got[1][1] == 20000.0
    assert got[2][1] == pytest.approx(281000 / 44) and got[3] == ("NoClaim", 0.0) and got[4][1] == 0.0


def test_histogram_constant_series(spark):
    df = spark.createDataFrame([(3.0,), (3.0,)], "v double")
    rows = sorted(profile.histogram(df, "v", 4).collect(), key=lambda r: r.bin)
    assert rows[0].lower == 2.5 and rows[-1].upper == 3.5
    assert [r.rows for r in rows] == [0, 0, 2, 0]


def test_pearson_constant_is_null(spark):
    df = spark.createDataFrame([(1.0, 0.0), (1.0, 1.0), (1.0, 1.0)], "x double, y double")
    assert df.agg(profile.pearson(F.col("x"), F.col("y")).alias("r")).first().r is None


def test_multiclass_metrics(spark):
    df = spark.createDataFrame([("a", "a"), ("a", "b"), ("b", "b"), ("c", "a")], "t string, p string")
    r = metrics.multiclass_metrics(df, "t", "p").first()
    assert r.accuracy == 0.5
    assert r.balanced_accuracy == pytest.approx((0.5 + 1.0 + 0.0) / 3)
    f1a, f1b, f1c = 2 * 1 / (2 + 2), 2 * 1 / (1 + 2), 0.0
    assert r.f1_macro == pytest.approx((f1a + f1b + f1c) / 3)
    assert r.f1_weighted == pytest.approx((2 * f1a + f1b + f1c) / 4)
    assert math.isclose(r.rows, 4)
