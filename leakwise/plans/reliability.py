"""Reliability jobs over pipeline runs, task runs, telemetry and the
incident log."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import cached_property

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leakwise.operators import reliability as rel
from leakwise.sources.tables import checkpoint_root, read_table, scratch_dir

AS_OF_TS = dt.datetime(2025, 1, 1)
SLA_CHECK_TIME = dt.datetime(2024, 12, 31, 9, 0, 0)
EXPECTED_LOAD_JOBS = ["land_leads", "load_crm", "load_leads"]

#: Every pattern detected so far; ``run_date`` is the day on which its run started.
ALERT_HISTORY = T.StructType(
    [
        T.StructField("pattern_id", T.StringType()),
        T.StructField("severity", T.StringType()),
        T.StructField("detected_at", T.TimestampType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("run_date", T.DateType()),
    ]
)


@dataclass
class Reliability:
    """The reliability tables of one data folder, wired lazily."""

    spark: SparkSession
    data_dir: str

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    @cached_property
    def runs(self) -> DataFrame:
        return self.table("pipeline_runs")

    @cached_property
    def tasks(self) -> DataFrame:
        return self.table("task_runs")

    @cached_property
    def points(self) -> DataFrame:
        return self.table("metric_points")

    @cached_property
    def incidents(self) -> DataFrame:
        return self.table("incident_log")

    @cached_property
    def evaluations(self) -> DataFrame:
        return rel.run_evaluation(self.runs, self.tasks)

    @cached_property
    def freshness(self) -> DataFrame:
        return rel.table_health(self.runs, self.tasks)

    @cached_property
    def durations(self) -> DataFrame:
        return rel.job_health(self.tasks)

    @cached_property
    def checks(self) -> DataFrame:
        """All checks with a readable description of what was checked."""
        f = self.freshness.select(
            "run_id", "status", F.concat(F.lit("freshness of "), F.col("target_table")).alias("check")
        )
        d = self.durations.select(
            "run_id", "status", F.concat(F.lit("duration of "), F.col("job_name")).alias("check")
        )
        return f.unionByName(d)

    @cached_property
    def rollup(self) -> DataFrame:
        return rel.health_rollup(self.runs, self.checks)

    @cached_property
    def run_slis(self) -> DataFrame:
        return rel.sli_status_per_run(self.evaluations, self.points)

    @cached_property
    def patterns(self) -> DataFrame:
        return rel.failure_patterns(self.runs, self.rollup, self.run_slis)

    @cached_property
    def kept(self) -> DataFrame:
        return rel.suppress_alerts(self.patterns, self.runs, self.incidents)

    @cached_property
    def radius(self) -> DataFrame:
        return rel.blast_radius(rel.sli_status(self.points))

    @cached_property
    def escalation(self) -> DataFrame:
        return rel.escalate_alerts(self.kept, self.rollup, self.run_slis, self.radius, self.runs)

    @cached_property
    def timeline(self) -> DataFrame:
        return rel.incident_timeline(self.checks, self.kept, self.evaluations, self.incidents)


def table_freshness_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staleness grade of each task's target table."""
    return Reliability(spark, data_dir).freshness


def job_duration_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Duration grade of each job."""
    return Reliability(spark, data_dir).durations


def run_health_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checks by status and liveness per run."""
    return Reliability(spark, data_dir).rollup


def error_budget_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error-budget consumption and burn per run."""
    return rel.error_budget(Reliability(spark, data_dir).rollup)


def run_health_checks(
    spark: SparkSession, data_dir: str, report_dir: str, strict: bool = False
) -> DataFrame:
    """Scheduled health check: grade, roll up, compute the error budget and
    write a machine-readable report per run.  In strict mode a run without
    checks fails the job."""
    r = Reliability(spark, data_dir)
    budget = rel.error_budget(r.rollup)
    report = r.rollup.join(
        budget.select("run_id", F.col("status").alias("budget_status"), "burn_rate_24h"), "run_id"
    ).select(
        "run_id", "service", "overall_status", "total_checks", "degraded",
        "unhealthy", "budget_status", "burn_rate_24h",
    )
    report.write.mode("overwrite").json(f"{report_dir}/health_report")
    stored = spark.read.schema(report.schema).json(f"{report_dir}/health_report")
    if strict:
        empty = stored.filter(F.col("total_checks") == 0).limit(1).count()
        if empty:
            raise RuntimeError("a pipeline run has no health checks")
    return stored


def run_health_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the scheduled health check and return its rows."""
    return run_health_checks(spark, data_dir, scratch_dir(spark, "health-report"))


def metric_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recent telemetry statistics and trend per service and metric."""
    return rel.metric_trends(Reliability(spark, data_dir).points, AS_OF_TS)


def sli_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest indicator grades and service status."""
    return rel.sli_status(Reliability(spark, data_dir).points)


def cost_latency_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of hourly cost per record and latency per service."""
    return rel.cost_latency_correlation(Reliability(spark, data_dir).points)


def reliability_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean cost per record, mean latency and their ratio per service."""
    return rel.reliability_cost(Reliability(spark, data_dir).points)


def blast_radius(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dependants reached by each service's impaired indicators."""
    return Reliability(spark, data_dir).radius


def failure_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failure patterns detected per pipeline run."""
    return Reliability(spark, data_dir).patterns


def alert_suppression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patterns kept after dropping flapping ones."""
    return Reliability(spark, data_dir).kept


def alert_escalation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Escalated severities summarised per run."""
    return Reliability(spark, data_dir).escalation


def alert_fatigue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of repeating patterns per run."""
    r = Reliability(spark, data_dir)
    return rel.alert_fatigue(r.patterns, r.runs, r.incidents)


def remediation_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detection to acknowledgement and mitigation per incident."""
    return rel.remediation_latency(Reliability(spark, data_dir).incidents)


def incident_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Health signals, detected patterns and actions per run, in order."""
    return Reliability(spark, data_dir).timeline


def record_alerts(detected: DataFrame, evaluated: DataFrame, alert_history: str) -> None:
    """Put the patterns of the ``evaluated`` runs into the alert history.

    The history has a folder for each day on which runs started, however many
    runs there are.  Patterns that other runs of these days had are kept, those
    recorded for an evaluated run are replaced.
    """
    rows = detected.select(*ALERT_HISTORY.names)
    try:
        earlier = detected.sparkSession.read.schema(ALERT_HISTORY).parquet(alert_history)
    except AnalysisException:
        pass  # the first run of the job
    else:
        days = evaluated.select(F.col("run_date").alias("_day")).distinct()
        others = earlier.join(days, F.col("run_date").eqNullSafe(F.col("_day")), "left_semi")
        rows = rows.unionByName(others.join(evaluated, "run_id", "left_anti"))
    # Only folders of days with rows are replaced, after all rows have been read.
    history = rows.hint("rebalance", "run_date").write.partitionBy("run_date").mode("overwrite")
    history.option("partitionOverwriteMode", "dynamic").parquet(alert_history)


def run_oncall(spark: SparkSession, data_dir: str, report_dir: str, alert_history: str) -> DataFrame:
    """Scheduled on-call job: detect, suppress and escalate patterns, write
    the runbook report with the timeline and record all detected patterns in
    the alert history.  Returns the escalation summary per run.

    A rerun replaces what the history holds of its runs, so the history grows
    by new runs alone.
    """
    checkpoint_root(spark)
    r = Reliability(spark, data_dir)
    # Each of the four tables written below needs these.
    r.run_slis = r.run_slis.checkpoint()
    r.patterns = r.patterns.checkpoint()
    r.kept.write.mode("overwrite").parquet(f"{report_dir}/patterns")
    r.timeline.write.mode("overwrite").parquet(f"{report_dir}/timeline")
    r.escalation.write.mode("overwrite").parquet(f"{report_dir}/escalation")
    evaluated = r.evaluations.select(
        "run_id", F.col("evaluated_at").alias("detected_at"), F.to_date("started_at").alias("run_date")
    )
    record_alerts(r.patterns.join(evaluated, "run_id"), evaluated, alert_history)
    return spark.read.parquet(f"{report_dir}/escalation")


def oncall_alert_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the scheduled on-call job and return its escalation summary."""
    base = scratch_dir(spark, "oncall")
    return run_oncall(spark, data_dir, f"{base}/report", f"{base}/alert_history")


def ingestion_sla_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each service's load jobs last succeeded within two hours."""
    r = Reliability(spark, data_dir)
    return rel.ingestion_sla(r.runs, r.tasks, SLA_CHECK_TIME, EXPECTED_LOAD_JOBS)
