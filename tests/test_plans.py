"""Plan shape: jobs stay inside the JVM and never form Cartesian products."""

import pytest

from carecast.plans import assessments, panel, panel_profile, profiling, strategies

JOBS = [
    panel.build_weekly_panel, panel.weekly_vitals, panel.weekly_claims, panel.enriched_incidents,
    panel.incident_admission_links, panel.facility_week_claims, panel.resident_week_spine,
    strategies.strategy_cost_summary, strategies.binary_metrics_by_strategy, strategies.tune_claim_threshold,
    strategies.roc_auc_by_strategy, strategies.claim_type_metrics_by_strategy,
    profiling.vital_value_histogram, profiling.age_at_admission_histogram, profiling.column_missingness,
    profiling.table_summaries, assessments.daily_adl_summary, panel_profile.target_correlations,
    panel_profile.weekly_target_rate,
]
FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_plan_has_no_python_or_cartesian_nodes(spark, sf_dir, job):
    plan = job(spark, sf_dir)._jdf.queryExecution().executedPlan().toString()
    for node in FORBIDDEN:
        assert node not in plan, node


def test_vitals_time_range_reaches_the_scan(spark, sf_dir):
    plan = panel.build_weekly_panel(spark, sf_dir)._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(measured_at" in plan and "LessThan(measured_at" in plan
