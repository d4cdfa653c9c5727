"""Governed metrics and the on-call job's alert history."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from leakwise.operators.metrics import FUNNEL_METRICS, VALUE_METRICS
from leakwise.plans import funnel
from leakwise.plans.build import FunnelBuild
from leakwise.plans.reliability import Reliability, record_alerts, run_oncall


def test_metrics_are_approved_and_computed_from_their_formulas(spark, small_dir):
    rows = {r.metric_name: r for r in funnel.metric_contract(spark, small_dir).collect()}
    assert len(rows) == 6 and all(r.approved for r in rows.values())
    fact = FunnelBuild(spark, small_dir).fact.toPandas()
    engaged, won = fact.engaged_at.notna(), fact.deal_stage == "Won"
    spend = FunnelBuild(spark, small_dir).table("campaign_spend").toPandas().drop_duplicates().marketing_spend.sum()
    want = {
        "win_rate": won.mean(),
        "leakage_ratio": (fact.is_leakage_point == True).mean(),  # nulls aren't leaks
        "avg_cycle_days": fact.total_cycle_days.mean(),
        "conversion_ratio_lead_to_engaged": engaged.mean(),
        "cac_proxy": spend / engaged.sum(),
        "ltv_proxy": fact.close_value[won].mean(),
    }
    assert {name: r.current_value for name, r in rows.items()} == pytest.approx(want)


def test_a_changed_formula_loses_its_approval():
    for metric in [*FUNNEL_METRICS, *VALUE_METRICS]:
        assert metric.version == metric.approved_version
        assert metric._replace(formula=metric.formula + " + 0").version != metric.approved_version


def test_a_repeated_oncall_run_leaves_the_alert_history(spark, small_dir):
    base = tempfile.mkdtemp(prefix="oncall-")
    detected = Reliability(spark, small_dir).patterns.count()
    for _ in range(2):
        run_oncall(spark, small_dir, f"{base}/report", f"{base}/history")
        assert spark.read.parquet(f"{base}/history").count() == detected > 0


def test_the_alert_history_has_a_folder_for_each_day(spark):
    history = tempfile.mkdtemp(prefix="alerts-") + "/history"

    def record(runs: range, severity: str) -> None:
        times = [(run, dt.datetime(2024, 12, 1 + run % 3)) for run in runs]
        evaluated = spark.createDataFrame(times, "run_id long, detected_at timestamp").selectExpr(
            "*", "to_date(detected_at) AS run_date"
        )
        record_alerts(evaluated.selectExpr("*", "'late' AS pattern_id", f"'{severity}' AS severity"), evaluated, history)

    record(range(60), "P2")
    record(range(50, 70), "P1")  # ten runs again and ten new ones
    assert len([f for f in os.listdir(history) if f.startswith("run_date=")]) == 3
    rows = spark.read.parquet(history).select("run_id", "severity").collect()
    assert sorted(map(tuple, rows)) == [(run, "P2" if run < 50 else "P1") for run in range(70)]
