"""Query-cost jobs over the warehouse query history.

The reporting window ends at the reporting date; November 2024 is the
baseline month and December 2024 the current month of the regression gate.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leakwise.operators import cost
from leakwise.sources.tables import read_table, scratch_dir

AS_OF_TS = dt.datetime(2025, 1, 1)
LOOKBACK_HOURS = 1464
BASELINE_MONTH = (dt.date(2024, 11, 1), dt.date(2024, 12, 1))
CURRENT_MONTH = (dt.date(2024, 12, 1), dt.date(2025, 1, 1))
BUDGET_PERIOD_START = dt.date(2024, 12, 1)


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return cost.prepare_query_log(read_table(spark, data_dir, "query_history"), AS_OF_TS, LOOKBACK_HOURS)


def _attributions(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    log = _log(spark, data_dir)
    base = cost.cost_attribution(cost.month_window(log, *BASELINE_MONTH))
    cur = cost.cost_attribution(cost.month_window(log, *CURRENT_MONTH))
    return cur, base


def prepared_query_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The normalised query log, newest first."""
    log = cost.prepare_query_log(
        read_table(spark, data_dir, "query_history"), AS_OF_TS, LOOKBACK_HOURS, newest_first=True
    )
    return cost.log_view(log)


def cost_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cost by total, tag, warehouse and layer."""
    return cost.cost_attribution(_log(spark, data_dir))


def table_read_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the queries of each table cost, and who still reads it."""
    return cost.table_read_costs(_log(spark, data_dir))


def top_expensive_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty most credit-expensive queries."""
    return cost.top_expensive_queries(_log(spark, data_dir))


def cost_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credit and time growth from November to December beyond limits."""
    cur, base = _attributions(spark, data_dir)
    return cost.cost_regressions(cur, base)


def new_cost_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tags spending in December that were absent in November."""
    cur, base = _attributions(spark, data_dir)
    return cost.new_cost_tags(cur, base)


def run_regression_gate(spark: SparkSession, data_dir: str, report_dir: str) -> tuple[DataFrame, bool]:
    """Compare current against baseline cost, write the comparison report
    and tell whether the release is blocked."""
    cur, base = _attributions(spark, data_dir)
    regs = cost.cost_regressions(cur, base)
    new = cost.new_cost_tags(cur, base)
    regs.write.mode("overwrite").parquet(f"{report_dir}/regressions")
    new.write.mode("overwrite").parquet(f"{report_dir}/new_tags")
    gate = cost.regression_gate(
        spark.read.parquet(f"{report_dir}/regressions"), spark.read.parquet(f"{report_dir}/new_tags")
    )
    gate.write.mode("overwrite").parquet(f"{report_dir}/gate")
    stored = spark.read.parquet(f"{report_dir}/gate")
    return stored, bool(stored.first()["blocked"])


def cost_regression_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row release gate verdict on query cost."""
    gate, _ = run_regression_gate(spark, data_dir, scratch_dir(spark, "cost-gate"))
    return gate


def run_cost_report(spark: SparkSession, data_dir: str, report_dir: str) -> DataFrame:
    """Scheduled cost report: attribution and top queries of the window,
    written with the window used; returns the attribution rows."""
    log = _log(spark, data_dir)
    cost.cost_attribution(log).write.mode("overwrite").parquet(f"{report_dir}/attribution")
    cost.top_expensive_queries(log).write.mode("overwrite").parquet(f"{report_dir}/top_queries")
    window = {
        "window_end": AS_OF_TS.isoformat(),
        "lookback_hours": LOOKBACK_HOURS,
        "window_start": (AS_OF_TS - dt.timedelta(hours=LOOKBACK_HOURS)).isoformat(),
    }
    spark.createDataFrame([(json.dumps(window),)], "window string").coalesce(1).write.mode(
        "overwrite"
    ).text(f"{report_dir}/window")
    return spark.read.parquet(f"{report_dir}/attribution")


def query_cost_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the scheduled cost report and return its attribution rows."""
    return run_cost_report(spark, data_dir, scratch_dir(spark, "cost-report"))


def daily_cost_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest daily spend of each tag against its earlier days."""
    return cost.cost_outliers(cost.daily_spend(_log(spark, data_dir)))


def daily_cost_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linear trend of each tag's daily spend."""
    return cost.cost_trend(cost.daily_spend(_log(spark, data_dir)))


def budget_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Period forecast, owner and budget status of each tag."""
    return cost.budget_forecast(_log(spark, data_dir), BUDGET_PERIOD_START)


def seasonal_weekly_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly spend per tag with its seasonal factor."""
    return cost.seasonal_spend(_log(spark, data_dir))


def prod_spend_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Production spend projected from non-production spend per tag."""
    return cost.project_prod_spend(_log(spark, data_dir))


def scan_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wasteful scans ranked by saving per hour of effort."""
    return cost.scan_savings(_log(spark, data_dir))


def peer_scan_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Queries scanning far more per row than their tag's median."""
    return cost.peer_scan_outliers(_log(spark, data_dir))


def query_join_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explicit join phrases per query."""
    return cost.query_join_counts(_log(spark, data_dir))


def regression_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every run of the cost gate judged again by its line's usable history."""
    return cost.backtest_gate_runs(read_table(spark, data_dir, "cost_gate_runs"))


def forecast_alert_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Budget alerts scored against the tags that regressed or appeared."""
    log = _log(spark, data_dir)
    alerted = cost.budget_forecast(log, BUDGET_PERIOD_START).filter(
        F.col("status") == "trending-over-budget"
    )
    cur = cost.cost_attribution(cost.month_window(log, *CURRENT_MONTH))
    base = cost.cost_attribution(cost.month_window(log, *BASELINE_MONTH))
    regressed = (
        cost.cost_regressions(cur, base)
        .filter(F.col("scope") == "query_tag")
        .select(F.col("scope_key").alias("query_tag"))
        .unionByName(cost.new_cost_tags(cur, base).select("query_tag"))
    )
    return cost.forecast_accuracy(alerted, regressed)


def run_cost_review(spark: SparkSession, data_dir: str, report_dir: str) -> DataFrame:
    """Scheduled cost review: write the budget forecast, the production
    projection, the wasteful scans and their runbook; return a row per tag."""
    log = _log(spark, data_dir)
    found = {
        "budget_forecast": cost.budget_forecast(log, BUDGET_PERIOD_START),
        "prod_projection": cost.project_prod_spend(log),
        "scan_savings": cost.scan_savings(log),
    }
    for name, report in found.items():
        report.write.mode("overwrite").parquet(f"{report_dir}/{name}")
    forecast, projection, savings = [spark.read.parquet(f"{report_dir}/{name}") for name in found]
    cost.runbook_entries(savings).write.mode("overwrite").json(f"{report_dir}/runbook")
    return cost.tag_review(log, forecast, projection, savings)


def cost_optimization_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the scheduled cost review and return its summary per query tag."""
    return run_cost_review(spark, data_dir, scratch_dir(spark, "cost-review"))
