"""Type-2 history jobs for opportunities and for the resolution of leads.

Extracts of the pipeline are full snapshots and are applied in order.  Every
applied one is written to a new location below the checkpoint root and read
back, so each step starts from a short lineage and a failed step can be rerun
from the previous history.  Leads only ever come in, so their history is worked
out for all dates at once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leakwise.operators.history import apply_snapshot, check_snapshot
from leakwise.operators.matching import resolve_leads
from leakwise.plans.build import FunnelBuild
from leakwise.sources.leads import funnel_leads_by_extract, sanitize_leads
from leakwise.sources.tables import read_table, scratch_dir

OPPORTUNITY_TRACKED = ["deal_stage", "close_date", "close_value", "is_open", "sales_agent", "account"]
OPPORTUNITY_STORED = [
    "deal_stage", "close_date", "close_value", "is_open", "sales_agent",
    "account", "product", "engage_date", "regional_office",
]
RESOLUTION_TRACKED = [
    "account", "match_type", "match_strategy", "match_confidence", "match_confidence_band",
]
RESOLUTION_STORED = [*RESOLUTION_TRACKED, "company_name", "created_at"]


def extract_dates(spark: SparkSession, data_dir: str) -> list[dt.date]:
    """The distinct extract dates, ascending: one per monthly extract, so
    the list is bounded by the calendar."""
    rows = (
        read_table(spark, data_dir, "crm_opportunities")
        .select("extract_date").distinct().orderBy("extract_date").collect()
    )
    return [r["extract_date"] for r in rows if r["extract_date"] is not None]


def fold_snapshots(
    spark: SparkSession,
    snapshots: list[tuple[dt.date, DataFrame]],
    key: str,
    tracked: list[str],
    stored: list[str],
    out_dir: str,
) -> DataFrame:
    """Apply snapshots in date order, writing each history to a new folder."""
    history: DataFrame | None = None
    for i, (day, snap) in enumerate(snapshots):
        check_snapshot(history, snap, key, day)
        nxt = apply_snapshot(history, snap, key, tracked, stored, day)
        path = f"{out_dir}/v{i:04d}_{day.isoformat()}"
        nxt.write.mode("overwrite").parquet(path)
        history = spark.read.parquet(path)
    if history is None:
        raise ValueError("no snapshot to apply")
    return history


def build_opportunity_history(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Opportunity history after applying every extract in order."""
    snaps = [
        (d, FunnelBuild(spark, data_dir, extract_date=d).enriched)
        for d in extract_dates(spark, data_dir)
    ]
    h = fold_snapshots(spark, snaps, "opportunity_id", OPPORTUNITY_TRACKED, OPPORTUNITY_STORED, out_dir)
    return h.select("opportunity_id", "valid_from", "valid_to", *OPPORTUNITY_STORED)


def opportunity_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type-2 history of opportunities over all extracts."""
    return build_opportunity_history(spark, data_dir, scratch_dir(spark, "opportunity-history"))


def resolution_versions(resolved: DataFrame) -> DataFrame:
    """Type-2 versions from resolved leads with the ``extract_date`` at which
    each came in or changed.

    A lead opens a version at its first date and another whenever a tracked
    column differs from the date before.  A window holds one lead's dates.
    """
    dates = Window.partitionBy("lead_id").orderBy("extract_date")
    state = F.struct(*RESOLUTION_TRACKED)
    changed = resolved.withColumn("_changed", ~state.eqNullSafe(F.lag(state).over(dates))).filter("_changed")
    return changed.select(
        "lead_id",
        F.col("extract_date").alias("valid_from"),
        F.lead("extract_date").over(dates).alias("valid_to"),
        *RESOLUTION_STORED,
    )


def build_resolution_history(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Lead-resolution history as of each extract date.

    Leads never leave the bronze table, so the history follows from the leads
    that are new or changed at each date.  Their names are matched together,
    once, however many extracts there are.
    """
    build = FunnelBuild(spark, data_dir)
    sanitized = sanitize_leads(build.raw_leads, keep_file=True)
    leads = funnel_leads_by_extract(sanitized, extract_dates(spark, data_dir))
    leads.write.parquet(f"{out_dir}/leads")  # names and leads are read apart
    leads = spark.read.schema(leads.schema).parquet(f"{out_dir}/leads")
    versions = resolution_versions(resolve_leads(leads, build.raw_accounts, keep=("extract_date",)))
    return versions.withColumn("created_at", F.col("created_at").cast("timestamp"))


def lead_resolution_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type-2 history of lead-to-account resolution."""
    return build_resolution_history(spark, data_dir, scratch_dir(spark, "resolution-history"))
