"""Physical plan checks: no Python UDFs, no Cartesian products, no nested
loop joins, and filters and column pruning reach the Parquet scans."""

from __future__ import annotations

import pytest

from leakwise.plans import cost, funnel, outlook, reliability, reports
from leakwise.plans.build import FunnelBuild
from leakwise.sources.leads import funnel_leads

FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"]

JOBS = [
    funnel.lead_account_resolution,
    funnel.fuzzy_match_candidates,
    funnel.lead_opportunity_stitch,
    funnel.revenue_funnel_fact,
    funnel.executive_overview,
    reports.kpi_anomalies,
    reports.question_routing,
    cost.cost_attribution,
    cost.scan_savings,
    cost.daily_cost_outliers,
    cost.table_read_costs,
    outlook.open_pipeline_forecast,
    outlook.kpi_change_drivers,
    reliability.failure_patterns,
    reliability.alert_fatigue,
    reliability.incident_timeline,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def lead_preparation(spark, data_dir):
    """What the first job over an input computes before it stores the leads."""
    return funnel_leads(FunnelBuild(spark, data_dir).bronze_leads)


@pytest.mark.parametrize("job", [*JOBS, lead_preparation], ids=lambda j: j.__name__)
def test_plan_has_no_slow_operators(spark, small_dir, job):
    plan = _plan(job(spark, small_dir))
    assert [op for op in FORBIDDEN if op in plan] == []


def test_query_log_scan_is_pruned_and_filtered(spark, small_dir):
    plan = _plan(cost.cost_attribution(spark, small_dir))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "GreaterThanOrEqual(start_time" in scan
    assert "user_name" not in scan


def test_reports_read_the_stored_fact_once(spark, small_dir):
    assert _plan(reports.kpi_anomalies(spark, small_dir)).count("FileScan parquet") <= 2


def test_current_pipeline_skips_older_extracts(spark, small_dir):
    plan = _plan(FunnelBuild(spark, small_dir).current)
    assert "Join" not in plan
    assert "DataFilters: [isnotnull(extract_date" in plan
