"""BI templates, dashboard query packs, executive brief and anomaly jobs.

Each function takes (spark, data_dir) and builds on the office-month
overview or the funnel fact of the funnel build.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession

from leakwise import AS_OF
from leakwise.operators import anomalies, reports
from leakwise.plans.build import FunnelBuild
from leakwise.sources.bronze import export_results, read_exported_csv
from leakwise.sources.tables import scratch_dir


def monthly_overview_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Office-month KPIs of all offices over the 90 days up to the
    reporting date, capped at 5000 rows."""
    return reports.monthly_overview(FunnelBuild(spark, data_dir).overview, AS_OF)


def public_monthly_overview_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monthly overview template over public-sector accounts."""
    return reports.monthly_overview(FunnelBuild(spark, data_dir).public_overview, AS_OF)


def team_performance_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales-team scorecard rows of all offices."""
    return reports.team_performance(FunnelBuild(spark, data_dir).scorecard)


def leakage_reason_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leakage points by reason and office."""
    return reports.leakage_reasons(FunnelBuild(spark, data_dir).fact)


def velocity_bucket_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leads by stage-age bucket and office."""
    return reports.pipeline_velocity(FunnelBuild(spark, data_dir).fact)


def trailing_twelve_month_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rounded office-month KPIs of the trailing twelve months."""
    return reports.trailing_kpis(FunnelBuild(spark, data_dir).overview, AS_OF)


def public_trailing_twelve_month_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rounded public-sector KPIs of the trailing twelve months."""
    return reports.trailing_kpis(FunnelBuild(spark, data_dir).public_overview, AS_OF)


def prolonged_stage_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recent office-months with mean stage age over ten days."""
    return reports.prolonged_stage_age(FunnelBuild(spark, data_dir).overview, AS_OF)


def leakage_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leakage per office-month of the last six months."""
    return reports.leakage_by_month(FunnelBuild(spark, data_dir).overview, AS_OF)


def win_rate_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Win rate per office-month of the last six months."""
    return reports.win_rate_by_month(FunnelBuild(spark, data_dir).overview, AS_OF)


def distinct_offices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Office picker values."""
    return reports.distinct_offices(FunnelBuild(spark, data_dir).overview)


def executive_brief(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row brief of the latest month against the previous one."""
    return reports.executive_brief(FunnelBuild(spark, data_dir).overview)


def office_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommended action per office for the latest month."""
    return reports.office_actions(FunnelBuild(spark, data_dir).overview)


def top_leaking_offices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight offices leaking most in the latest month."""
    return reports.top_leaking_offices(
        reports.office_actions(FunnelBuild(spark, data_dir).overview)
    )


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Company-wide monthly trend."""
    return reports.monthly_trend(FunnelBuild(spark, data_dir).overview)


def selection_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline KPIs over the default monthly overview selection."""
    sel = reports.monthly_overview(FunnelBuild(spark, data_dir).overview, AS_OF)
    return reports.selection_kpis(sel)


def question_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Template and named offices of every logged analytics question."""
    b = FunnelBuild(spark, data_dir)
    return reports.route_questions(b.table("prompt_log"), reports.distinct_offices(b.overview))


def kpi_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Office KPIs whose latest value departs from their history."""
    return anomalies.kpi_anomalies(FunnelBuild(spark, data_dir).overview)


def anomaly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row summary of the anomaly findings."""
    return anomalies.anomaly_summary(anomalies.kpi_anomalies(FunnelBuild(spark, data_dir).overview))


def top_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five most severe findings with alert lines."""
    return anomalies.top_anomalies(anomalies.kpi_anomalies(FunnelBuild(spark, data_dir).overview))


def anomaly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Findings per office and metric."""
    return anomalies.anomaly_counts(anomalies.kpi_anomalies(FunnelBuild(spark, data_dir).overview))


def run_anomaly_check(
    spark: SparkSession,
    data_dir: str,
    report_dir: str,
    sensitivity: float = 2.0,
    cadence_hours: int = 24,
) -> tuple[DataFrame, bool]:
    """Scheduled anomaly check: compute the findings, write a JSON and a
    Markdown report, and tell whether any finding is severe.

    The findings are written once as Parquet and read back, so the report
    files and the returned rows come from one evaluation.
    """
    overview = FunnelBuild(spark, data_dir).overview
    findings = anomalies.report_order(anomalies.kpi_anomalies(overview, sensitivity))
    findings.write.mode("overwrite").parquet(f"{report_dir}/findings")
    stored = spark.read.parquet(f"{report_dir}/findings")
    summary = anomalies.anomaly_summary(stored).first()
    ordered = anomalies.report_order(stored)
    # At most one finding for each office and metric, so the report stays short.
    found = [r.asDict() for r in ordered.withColumn("alert_line", anomalies.alert_line()).collect()]
    payload = {
        "source": data_dir,
        "sensitivity": sensitivity,
        "cadence_hours": cadence_hours,
        "summary": {k: summary[k] for k in summary.asDict()},
        "findings_path": f"{report_dir}/findings",
        "findings": found,
    }
    spark.createDataFrame([(json.dumps(payload, default=str),)], "report string").coalesce(1).write.mode(
        "overwrite"
    ).text(f"{report_dir}/report_json")
    lines = ["# KPI anomaly report", "", f"Findings: {summary['finding_count']}, severe: {summary['severe_count']}", ""]
    lines += [f"- {t['alert_line']}" for t in found]
    spark.createDataFrame([("\n".join(lines),)], "report string").coalesce(1).write.mode("overwrite").text(
        f"{report_dir}/report_md"
    )
    severe = (summary["severe_count"] or 0) > 0
    return ordered, severe


def kpi_anomaly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the scheduled anomaly check and return its ordered findings."""
    ordered, _ = run_anomaly_check(spark, data_dir, scratch_dir(spark, "anomaly-report"))
    return ordered.select(
        "regional_office", "metric", "latest_month", "latest_value",
        "z_score", "change_pct", "direction", "severity",
    )


def run_result_export(spark: SparkSession, data_dir: str, export_dir: str) -> DataFrame:
    """Write the whole result of every governed template as one headed CSV
    file each, and return what the files hold.

    Templates are sums over offices, agents or reasons, so a single file holds
    them; one funnel fact serves all.
    """
    b = FunnelBuild(spark, data_dir)
    results = {
        "Executive Monthly Overview": reports.monthly_overview(b.overview, AS_OF, limit=None),
        "Public Sector Monthly Overview": reports.monthly_overview(b.public_overview, AS_OF, limit=None),
        "Sales Team Performance": reports.team_performance(b.scorecard, limit=None),
        "Leakage Reason Analysis": reports.leakage_reasons(b.fact, limit=None),
        "Pipeline Velocity": reports.pipeline_velocity(b.fact, limit=None),
    }
    exported = []
    for template, result in results.items():
        path = f"{export_dir}/{template.lower().replace(' ', '_')}"
        export_results(result.coalesce(1), path)
        exported.append((template, read_exported_csv(spark, path, result.schema).count(), result.columns))
    return spark.createDataFrame(exported, "template_key string, row_count bigint, column_names array<string>")


def query_result_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the governed templates as CSV; one row per exported template."""
    return run_result_export(spark, data_dir, scratch_dir(spark, "csv"))
