"""Scheduled jobs: gate history, exit statuses, reports, refresh, history."""

from __future__ import annotations

import datetime as dt
import json
import tempfile

import pytest
from leakwise import commands
from leakwise.operators.cost import backtest_gate_runs, cost_outliers
from leakwise.operators.history import SnapshotError
from leakwise.operators.history import check_snapshot
from leakwise.plans.cost import run_cost_review
from leakwise.plans.reports import run_anomaly_check
from leakwise.sources.bronze import crm_full_refresh
from leakwise.sources.table_sets import TableSet
from leakwise.sources.schemas import COST_GATE_RUNS
from pyspark.errors import PySparkException


def test_gate_runs_are_judged_by_their_own_usable_history(spark):
    at = dt.datetime(2024, 7, 1, 10)
    hour, day = dt.timedelta(hours=1), dt.timedelta(days=1)
    rows = [
        (1, "main", at, "ok", 10.0, 100.0, 8.0, 90.0, "regression-detected", False),
        (2, "main", at + hour, "error", 900.0, 900.0, 10.0, 100.0, None, None),
        (3, "main", at + hour, "OK", 11.0, 100.0, 10.0, 100.0, "ok", False),
        (4, "main", at + day, None, 13.0, 100.0, 1.0, 1.0, "ok", False),
        (5, "side", at + day, "ok", 13.0, 100.0, None, 0.0, "ok", True),
    ]
    got = {r["gate_run_id"]: r for r in backtest_gate_runs(spark.createDataFrame(rows, COST_GATE_RUNS)).collect()}
    assert [got[i]["history_runs"] for i in range(1, 6)] == [0, 1, 1, 2, 0]
    assert got[4]["baseline_credits"] == 10.5
    assert [got[i]["backtest_blocked"] for i in range(1, 6)] == [True, True, False, True, False]
    assert [got[i]["agrees"] for i in range(1, 6)] == [True, None, True, False, False]


@pytest.mark.parametrize(("check", "job"), [("cost-gate", "run_regression_gate"), ("quality-audit", "run_quality_audit"), ("anomaly-check", "run_anomaly_check"), ("stop-gate", "run_stop_gate")])
def test_commands_exit_with_the_verdict(spark, monkeypatch, check, job):
    for verdict in (True, False):
        monkeypatch.setattr(commands, job, lambda *_, v=verdict: (None, v))
        bad = not verdict if check in ("quality-audit", "stop-gate") else verdict
        assert commands.main([check, "data", "reports"]) == int(bad)


def test_anomaly_report_holds_every_finding(spark, small_dir):
    folder = tempfile.mkdtemp(prefix="leakwise-report-")
    findings, _ = run_anomaly_check(spark, small_dir, folder)
    report = json.loads(spark.read.text(f"{folder}/report_json").first()[0])
    lines = [r[0] for r in spark.read.text(f"{folder}/report_md").collect() if r[0].startswith("- ")]
    assert findings.count() == len(report["findings"]) == len(lines) == report["summary"]["finding_count"] > 5


def test_failed_refresh_leaves_all_tables_and_reruns_agree(spark):
    folder = tempfile.mkdtemp(prefix="leakwise-refresh-")
    old = spark.createDataFrame([(1,), (1,)], "x int")
    first = crm_full_refresh({"a": old, "b": old}, folder + "/bronze", folder + "/audit").collect()
    again = crm_full_refresh({"a": old, "b": old}, folder + "/bronze", folder + "/audit").collect()
    assert [r["row_count"] for r in first] == [r["row_count"] for r in again] == [2, 2]
    broken = old.selectExpr("assert_true(x > 1, 'unreadable')", "x")
    with pytest.raises(PySparkException):
        crm_full_refresh({"a": old.limit(1), "b": broken.select("x", broken[0].cast("string").alias("y"))}, folder + "/bronze", folder + "/audit")
    assert TableSet(spark, folder + "/bronze").read("a").count() == 2


def test_constant_spend_has_no_z_score(spark):
    days = [("t", dt.date(2024, 12, d), 0.1) for d in range(1, 4)] + [("t", dt.date(2024, 12, 4), 5.0)]
    assert cost_outliers(spark.createDataFrame(days, "query_tag string, day date, spend double")).first()["z_score"] == 0


def test_conflicting_keys_are_rejected(spark):
    rows = spark.createDataFrame([("O1", "Won"), ("O1", "Lost")], "opportunity_id string, deal_stage string")
    with pytest.raises(SnapshotError):
        check_snapshot(None, rows, "opportunity_id", dt.date(2025, 1, 1))


def test_cost_review_adds_up_and_lists_every_flagged_query(spark, small_dir):
    folder = tempfile.mkdtemp(prefix="leakwise-review-")
    tags = run_cost_review(spark, small_dir, folder).collect()
    savings = spark.read.parquet(f"{folder}/scan_savings").collect()
    runbook = [json.loads(r[0]) for r in spark.read.text(f"{folder}/runbook").collect()]
    assert len({r["query_tag"] for r in tags}) == len(tags)
    assert sum(r["flagged_queries"] for r in tags) == len(savings) == len(runbook) > 0
    assert sum(r["potential_savings"] for r in tags) == pytest.approx(savings[0]["total_savings"])
