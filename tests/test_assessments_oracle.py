"""Assessment and lookup jobs agree with their reference SQL."""

import datetime as dt
import os

import pytest

from carecast.operators import adl
from carecast.plans import assessments as A
from tests.compare import assert_same
from tests.conftest import duck_views

CASES = [
    (A.adl_completion_flags, A.ADL_COMPLETION_FLAGS_SQL),
    (A.daily_adl_summary, A.DAILY_ADL_SUMMARY_SQL),
    (A.resident_day_lookup, A.RESIDENT_DAY_LOOKUP_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, job, sql, folder, sf_dir):
    path = os.path.join(os.path.dirname(sf_dir), folder)
    assert_same(job(spark, path), duck_views(path), sql)


def test_weekly_adl_features_flag_becomes_share(spark, sf_dir):
    wide = A.weekly_adl_features(spark, sf_dir)
    flags = [c for c in wide.columns if c.startswith("status_non_complete_flag__")]
    assert flags
    for row in wide.select(*flags).collect():
        for v in row:
            assert v is None or 0.0 <= v <= 1.0


def test_adl_panel_features_keep_panel_rows(spark, sf_dir):
    from carecast.plans.panel import build_weekly_panel
    joined = A.adl_panel_features(spark, sf_dir)
    assert joined.count() == build_weekly_panel(spark, sf_dir).count()
    assert any(c.startswith("response_mean__") for c in joined.columns)


def test_weekly_assessments_stay_narrow_and_keep_every_mean(spark, capsys):
    pairs = [(f"act.{i}", "self") for i in range(12)]
    # made up for the test: two days of one week, the second without a response for the first activity
    rows = [("r", dt.date(2024, 1, day), a, c, None if day == 3 and i == 0 else float(i + day), 0.0, 1.0, float(day == 3))
            for day in (2, 3) for i, (a, c) in enumerate(pairs)]
    daily = spark.createDataFrame(rows, "resident_id string, day date, activity string, category string, response_mean double, "
                                        "adl_change_mean double, status_complete_rate double, status_non_complete_flag double")
    wide = adl.weekly_assessments(daily, pairs)
    capsys.readouterr()
    wide.explain()
    assert capsys.readouterr().out.count("partial_") == len(adl.METRICS) + 1  # no aggregate per pair
    (row,) = wide.collect()
    assert [row[f"response_mean__{a}__{c}"] for a, c in pairs] == [2.0] + [i + 2.5 for i in range(1, 12)]
    assert row["status_non_complete_flag__act.0__self"] == 0.5
