"""Costing and evaluation jobs agree with their reference SQL."""

import os

import pytest

from carecast.plans import strategies as S
from tests.compare import assert_same
from tests.conftest import duck_views

CASES = [
    (S.claim_type_normalization, S.CLAIM_TYPE_NORMALIZATION_SQL),
    (S.strategy_row_costs, S.STRATEGY_ROW_COSTS_SQL),
    (S.rank_strategies_by_val_cost, S.RANK_STRATEGIES_BY_VAL_COST_SQL),
    (S.strategy_cost_summary, S.STRATEGY_COST_SUMMARY_SQL),
    (S.single_strategy_cost_summary, S.SINGLE_STRATEGY_COST_SUMMARY_SQL),
    (S.policy_cost_scenarios, S.POLICY_COST_SCENARIOS_SQL),
    (S.distinct_scored_observations, S.DISTINCT_SCORED_OBSERVATIONS_SQL),
    (S.incident_cost_by_facility_month, S.INCIDENT_COST_BY_FACILITY_MONTH_SQL),
    (S.tune_claim_threshold, S.TUNE_CLAIM_THRESHOLD_SQL),
    (S.roc_auc_by_strategy, S.ROC_AUC_BY_STRATEGY_SQL),
    (S.average_precision_by_strategy, S.AVERAGE_PRECISION_BY_STRATEGY_SQL),
    (S.binary_metrics_by_strategy, S.BINARY_METRICS_BY_STRATEGY_SQL),
    (S.claim_type_metrics_by_strategy, S.CLAIM_TYPE_METRICS_BY_STRATEGY_SQL),
    (S.strategy_confusion_counts, S.STRATEGY_CONFUSION_COUNTS_SQL),
    (S.facility_claim_type_mix, S.FACILITY_CLAIM_TYPE_MIX_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, job, sql, folder, sf_dir):
    path = os.path.join(os.path.dirname(sf_dir), folder)
    assert_same(job(spark, path), duck_views(path), sql)
