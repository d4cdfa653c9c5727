"""Spark queries against brute-force DuckDB statements of the same result."""

from __future__ import annotations

import os

import pytest

from leakwise.plans import cost, funnel, history, ingest, quality, reliability, reports
from leakwise.plans.oracle_sql import ORACLE_SQL
from data_folders import data_root
from oracle_compare import diff, duckdb_rows

MODULES = (funnel, reports, cost, reliability, ingest, history, quality)
QUERIES = {
    name: next(getattr(m, name) for m in MODULES if hasattr(m, name)) for name in ORACLE_SQL
}


#: Queries also compared on the table copy with nulls, repeated rows and
#: repeated keys: those whose inputs carry the dirty values.
DIRTY_CASES = [
    "sanitized_leads",
    "lead_batch_ingest",
    "staged_accounts",
    "staged_opportunities",
    "lead_account_resolution",
    "fuzzy_match_candidates",
    "enriched_opportunities",
    "lead_opportunity_stitch",
    "revenue_funnel_fact",
    "executive_overview",
    "sales_team_scorecard",
    "campaign_cac",
    "prepared_query_log",
    "cost_attribution",
    "table_freshness_health",
    "run_health_rollup",
    "failure_patterns",
    "alert_suppression",
    "opportunity_history",
    "duplicate_key_violations",
    "funnel_rule_violations",
    "question_routing",
]

CASES = [(name, "sf0.001") for name in sorted(ORACLE_SQL)] + [(name, "odd") for name in DIRTY_CASES]


@pytest.mark.parametrize(("name", "folder"), CASES)
def test_query_equals_reference_sql(spark, name, folder):
    data_dir = os.path.join(data_root(), folder)
    if not os.path.isdir(data_dir):
        data_dir = os.path.join(os.path.dirname(data_root()), folder)
    got = QUERIES[name](spark, data_dir).collect()
    want = duckdb_rows(data_dir, ORACLE_SQL[name])
    assert diff(got, want) == []
