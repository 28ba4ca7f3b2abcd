"""Monitoring and policy jobs agree with their reference SQL."""

import os

import pytest

from carecast.plans import monitoring as M
from carecast.plans import reserves as R
from carecast.plans import strategies as S
from tests.compare import assert_same
from tests.conftest import duck_views

CASES = [
    (M.unreported_hospital_events, M.UNREPORTED_HOSPITAL_EVENTS_SQL),
    (M.vital_trend_features, M.VITAL_TREND_FEATURES_SQL),
    (M.strict_week_targets, M.STRICT_WEEK_TARGETS_SQL),
    (M.facility_exposure_report, M.FACILITY_EXPOSURE_REPORT_SQL),
    (M.lost_record_report, M.LOST_RECORD_REPORT_SQL),
    (M.return_to_hospital_curve, M.RETURN_TO_HOSPITAL_CURVE_SQL),
    (R.strategy_cost_sensitivity, R.STRATEGY_COST_SENSITIVITY_SQL),
    (R.late_claim_reserve, R.LATE_CLAIM_RESERVE_SQL),
    (S.strategy_cost_by_facility, S.STRATEGY_COST_BY_FACILITY_SQL),
    (S.intervention_policy_search, S.INTERVENTION_POLICY_SEARCH_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, job, sql, folder, sf_dir):
    path = os.path.join(os.path.dirname(sf_dir), folder)
    assert_same(job(spark, path), duck_views(path), sql)
