"""Jobs on how the funnel moves: quartiles, cohorts, activity, restatements."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leakwise import AS_OF
from leakwise.operators import marts, progress
from leakwise.operators.reports import months_back
from leakwise.plans.build import FunnelBuild, builds_by_extract
from leakwise.plans.history import extract_dates
from leakwise.sources.tables import scratch_dir


def velocity_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles of stage age and cycle days per office and month."""
    return progress.velocity_quartiles(FunnelBuild(spark, data_dir).fact)


def lead_cohort_progression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly lead cohorts followed to the last full month."""
    return progress.lead_cohort_progression(FunnelBuild(spark, data_dir).fact, months_back(AS_OF, 1))


def sales_activity_by_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deals created, progressed, closed and removed per agent and extract."""
    return progress.sales_activity(FunnelBuild(spark, data_dir).opportunities)


def campaign_revenue_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """What campaigns earned, by shares in won deals, and what they cost."""
    b = FunnelBuild(spark, data_dir)
    return progress.campaign_revenue(b.fact, b.table("campaign_spend"))


def kpi_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Office-month KPIs as each extract showed them, with their changes.

    The leads are prepared once for all extracts.  Each overview is written
    before the next is built, so the plan doesn't grow with their number.
    """
    path = scratch_dir(spark, "restated-overviews")
    previous: dt.date | None = None
    for day, build in builds_by_extract(spark, data_dir, extract_dates(spark, data_dir)).items():
        marts.executive_overview(build.build_fact()).select(
            F.lit(day).alias("extract_date"), F.lit(previous).cast("date").alias("previous_extract"), "*"
        ).write.mode("append").parquet(path)
        previous = day
    if previous is None:
        raise ValueError("the pipeline has no extract")
    return progress.restated_kpis(spark.read.parquet(path))
