"""KPI anomaly detection over the office-month overview.

Each (office, metric) series is compared with its own history: the latest
non-null value against the mean and population standard deviation of all
earlier values.  The overview is unpivoted to a long table and one
aggregation per series computes everything; no series is gathered into a
Python object.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KPI_METRICS = ["win_rate", "leakage_ratio", "avg_cycle_days"]


def require_columns(df: DataFrame, columns: list[str]) -> None:
    """Fail instead of silently finding nothing when a KPI is missing."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"overview lacks KPI columns: {', '.join(missing)}")


def kpi_anomalies(
    overview: DataFrame,
    sensitivity: float = 2.0,
    metrics: list[str] | None = None,
    min_points: int = 4,
) -> DataFrame:
    """Flag office KPIs whose latest value departs from their history."""
    metrics = metrics or KPI_METRICS
    require_columns(overview, ["regional_office", "metric_month", *metrics])
    long = overview.select(
        "regional_office",
        "metric_month",
        F.stack(
            F.lit(len(metrics)),
            *[x for m in metrics for x in (F.lit(m), F.col(m).cast("double"))],
        ).alias("metric", "value"),
    ).filter(F.col("value").isNotNull())
    return _score(long, sensitivity, min_points)


def _score(long: DataFrame, sensitivity: float, min_points: int) -> DataFrame:
    """Latest point against the moments of all earlier points, per series.

    The series are office-month KPIs: a window holds the months of one.
    """
    series = Window.partitionBy("regional_office", "metric")
    hist = long.select(
        "*",
        F.count(F.lit(1)).over(series).alias("n"),
        F.max("metric_month").over(series).alias("latest_month"),
    ).filter(F.col("n") >= min_points)
    is_last = F.col("metric_month") == F.col("latest_month")
    g = hist.groupBy("regional_office", "metric", "latest_month").agg(
        F.max(F.when(is_last, F.col("value"))).alias("latest_value"),
        F.avg(F.when(~is_last, F.col("value"))).alias("m_raw"),
        F.stddev_pop(F.when(~is_last, F.col("value"))).alias("s_raw"),
        F.min(F.when(~is_last, F.col("value"))).alias("h_min"),
        F.max(F.when(~is_last, F.col("value"))).alias("h_max"),
    )
    flat = F.col("h_min") == F.col("h_max")
    m = F.when(flat, F.col("h_min")).otherwise(F.col("m_raw"))
    s = F.when(flat, F.lit(0.0)).otherwise(F.col("s_raw"))
    scored = g.withColumn("baseline_mean", m).withColumn("baseline_stddev", s)
    delta = F.col("latest_value") - F.col("baseline_mean")
    z = (
        F.when(F.col("baseline_stddev") == 0, F.when(delta != 0, F.lit(float("inf"))).otherwise(0.0))
        .otherwise(F.try_divide(F.abs(delta), F.col("baseline_stddev")))
    )
    change = F.when(
        F.col("baseline_mean") == 0,
        F.when(F.col("latest_value") != 0, F.lit(1.0)).otherwise(F.lit(0.0)),
    ).otherwise(F.try_divide(delta, F.abs(F.col("baseline_mean"))))
    scored = scored.withColumn("z_score", z.cast("double")).withColumn(
        "change_pct", change.cast("double")
    )
    zc, ch = F.col("z_score"), F.abs(F.col("change_pct"))
    severity = (
        F.when((zc == float("inf")) | (ch >= 0.5), "critical")
        .when((zc >= 1.5 * sensitivity) | (ch >= 0.3), "high")
        .when((zc >= sensitivity) | (ch >= 0.2), "medium")
    )
    return scored.select(
        "regional_office",
        "metric",
        F.col("latest_month").cast("date"),
        F.col("latest_value").cast("double"),
        F.col("baseline_mean").cast("double"),
        F.col("baseline_stddev").cast("double"),
        "z_score",
        "change_pct",
        F.when(delta >= 0, "increase").otherwise("decrease").alias("direction"),
        severity.alias("severity"),
    ).filter(F.col("severity").isNotNull())


def severity_rank(col: Column) -> Column:
    """critical 0, high 1, medium 2, anything else 3."""
    return (
        F.when(col == "critical", 0).when(col == "high", 1).when(col == "medium", 2).otherwise(3)
    )


def report_order(findings: DataFrame) -> DataFrame:
    """Findings ordered by severity, then absolute change descending, then
    office and metric."""
    return findings.orderBy(
        severity_rank(F.col("severity")),
        F.abs(F.col("change_pct")).desc(),
        F.col("regional_office").asc(),
        F.col("metric").asc(),
    )


def anomaly_summary(findings: DataFrame) -> DataFrame:
    """One row: counts and the distinct offices and metrics involved."""
    return findings.agg(
        F.count(F.lit(1)).cast("bigint").alias("finding_count"),
        F.count_if(F.col("severity").isin("high", "critical")).cast("bigint").alias("severe_count"),
        F.array_sort(F.collect_set("regional_office")).alias("offices"),
        F.array_sort(F.collect_set("metric")).alias("metrics"),
    )


def alert_line() -> Column:
    """A finding in one line for people on call."""
    return F.format_string(
        "[%s] %s %s %s by %.1f%% (z=%.2f)",
        F.upper(F.col("severity")),
        F.col("regional_office"),
        F.col("metric"),
        F.col("direction"),
        F.col("change_pct") * 100,
        F.col("z_score"),
    )


def top_anomalies(findings: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most severe findings, each with an alert line."""
    return report_order(findings).limit(k).select(
        "regional_office",
        "metric",
        "severity",
        "direction",
        "change_pct",
        alert_line().alias("alert_line"),
    )


def anomaly_counts(findings: DataFrame) -> DataFrame:
    """Findings per office and metric."""
    return findings.groupBy("regional_office", "metric").agg(
        F.count(F.lit(1)).cast("bigint").alias("findings")
    )
