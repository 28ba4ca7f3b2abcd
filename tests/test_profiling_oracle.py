"""Raw-table profiling jobs agree with their reference SQL."""

import os

import pytest

from carecast.plans import profiling as X
from tests.compare import assert_same
from tests.conftest import duck_views

CASES = [
    (X.table_summaries, X.TABLE_SUMMARIES_SQL),
    (X.resident_coverage, X.RESIDENT_COVERAGE_SQL),
    (X.column_missingness, X.COLUMN_MISSINGNESS_SQL),
    (X.monthly_volume, X.MONTHLY_VOLUME_SQL),
    (X.top_incident_types, X.TOP_INCIDENT_TYPES_SQL),
    (X.top_incident_locations, X.TOP_INCIDENT_LOCATIONS_SQL),
    (X.top_vital_types, X.TOP_VITAL_TYPES_SQL),
    (X.incident_weekday_profile, X.INCIDENT_WEEKDAY_PROFILE_SQL),
    (X.incident_hour_profile, X.INCIDENT_HOUR_PROFILE_SQL),
    (X.vital_value_histogram, X.VITAL_VALUE_HISTOGRAM_SQL),
    (X.age_at_admission_histogram, X.AGE_AT_ADMISSION_HISTOGRAM_SQL),
    (X.length_of_stay_profile, X.LENGTH_OF_STAY_PROFILE_SQL),
    (X.vitals_per_resident, X.VITALS_PER_RESIDENT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, job, sql, folder, sf_dir):
    path = os.path.join(os.path.dirname(sf_dir), folder)
    assert_same(job(spark, path), duck_views(path), sql)


def test_approx_quantiles_within_rank_error(spark, sf_dir):
    con = duck_views(sf_dir)
    counts = sorted(r[0] for r in con.execute(
        "SELECT count(*) FROM vitals WHERE resident_id IS NOT NULL GROUP BY resident_id").fetchall())
    m = len(counts)
    for row in X.approx_vitals_per_resident_quantiles(spark, sf_dir).collect():
        assert row.residents == m
        ranks = [i for i, c in enumerate(counts, start=1) if c == row.value]
        assert ranks and min(abs(r - row.quantile * m) for r in ranks) <= 0.01 * m + 1
