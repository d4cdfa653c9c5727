"""Data-quality jobs over the funnel tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leakwise import AS_OF
from leakwise.operators import marts, quality, stitching
from leakwise.plans.build import FunnelBuild
from leakwise.plans.history import build_opportunity_history
from leakwise.sources.tables import scratch_dir

AS_OF_TS = dt.datetime(2025, 1, 1)
#: Extract used as the second build of the parity check.
PARITY_EXTRACT = dt.date(2024, 12, 1)


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def stored_build(spark: SparkSession, data_dir: str) -> FunnelBuild:
    """A funnel whose stage times are written once, so that the checks of all
    tables read them instead of building them again."""
    build = FunnelBuild(spark, data_dir)
    build.store(scratch_dir(spark, "data-tests"), "velocity")
    return build


def not_null_violations(
    spark: SparkSession, data_dir: str, build: FunnelBuild | None = None
) -> DataFrame:
    """Null counts of required columns across the funnel tables."""
    b = build or stored_build(spark, data_dir)
    history = build_opportunity_history(spark, data_dir, scratch_dir(spark, "not-null-history"))
    return _union(
        [
            quality.null_counts(b.raw_accounts, "crm_accounts", ["account"]),
            quality.null_counts(b.table("crm_products"), "crm_products", ["product"]),
            quality.null_counts(b.table("crm_agents"), "crm_agents", ["sales_agent"]),
            quality.null_counts(b.current, "staged_opportunities", ["opportunity_id", "deal_stage"]),
            quality.null_counts(b.bronze_leads, "lead_batch_ingest", ["lead_id", "created_at"]),
            quality.null_counts(
                b.fact,
                "revenue_funnel_fact",
                ["lead_id", "is_open", "is_mid_funnel_stalled", "was_slow_closed", "is_leakage_point"],
            ),
            quality.null_counts(
                b.resolved,
                "lead_account_resolution",
                ["match_type", "match_strategy", "match_confidence_band"],
            ),
            quality.null_counts(history, "opportunity_history", ["valid_from"]),
        ]
    )


def duplicate_key_violations(
    spark: SparkSession, data_dir: str, build: FunnelBuild | None = None
) -> DataFrame:
    """Repeated keys where a table's grain requires them unique."""
    b = build or FunnelBuild(spark, data_dir)
    current_raw = (
        b.opportunities.join(
            b.opportunities.agg(F.max("extract_date").alias("_m")),
            F.col("extract_date") == F.col("_m"),
        )
    )
    return _union(
        [
            quality.duplicate_keys(b.raw_accounts, "crm_accounts", "account"),
            quality.duplicate_keys(b.table("crm_products"), "crm_products", "product"),
            quality.duplicate_keys(b.table("crm_agents"), "crm_agents", "sales_agent"),
            quality.duplicate_keys(current_raw, "staged_opportunities", "opportunity_id"),
            quality.duplicate_keys(b.load_keys, "lead_batch_ingest", "lead_id"),
            quality.duplicate_keys(b.resolved, "lead_account_resolution", "lead_id"),
            quality.duplicate_keys(b.fact, "revenue_funnel_fact", "lead_id"),
        ]
    )


def accepted_value_violations(
    spark: SparkSession, data_dir: str, build: FunnelBuild | None = None
) -> DataFrame:
    """Values outside the controlled vocabularies."""
    b = build or stored_build(spark, data_dir)
    matches = {
        "match_type": quality.MATCH_TYPES,
        "match_strategy": quality.MATCH_STRATEGIES,
        "match_confidence_band": quality.CONFIDENCE_BANDS,
    }
    reasons = {"leakage_reason": marts.LEAKAGE_REASONS, "stage_age_bucket": marts.STAGE_AGE_BUCKETS}
    events = stitching.stage_events(b.velocity)
    return _union(
        [
            quality.unaccepted_values(b.current, "staged_opportunities", {"deal_stage": quality.DEAL_STAGES}),
            quality.unaccepted_values(b.resolved, "lead_account_resolution", matches),
            quality.unaccepted_values(events, "funnel_stage_events", {"stage_event": quality.STAGE_EVENTS}),
            quality.unaccepted_values(b.fact, "revenue_funnel_fact", reasons),
        ]
    )


def range_violations(
    spark: SparkSession, data_dir: str, build: FunnelBuild | None = None
) -> DataFrame:
    """Numeric values outside their inclusive bounds."""
    b = build or stored_build(spark, data_dir)
    office_month = quality.office_month_key()
    counts = ["total_opportunities", "won_opportunities", "lost_opportunities", "leakage_points"]
    kpis = {"win_rate": (0, 1), "leakage_ratio": (0, 1)} | dict.fromkeys(counts, (0, None))
    return _union(
        [
            quality.out_of_range(
                b.current, "staged_opportunities", F.col("opportunity_id"), {"close_value": (0, 1_000_000)}
            ),
            quality.out_of_range(
                b.resolved, "lead_account_resolution", F.col("lead_id"), {"match_confidence": (0, 1)}
            ),
            quality.out_of_range(b.overview, "executive_overview", office_month, kpis),
            quality.out_of_range(b.public_overview, "public_sector_overview", office_month, kpis),
        ]
    )


def funnel_rule_violations(
    spark: SparkSession, data_dir: str, build: FunnelBuild | None = None
) -> DataFrame:
    """Rows breaking the funnel's business rules."""
    b = build or stored_build(spark, data_dir)
    return quality.funnel_rule_violations(
        b.current, b.resolved, b.velocity, b.overview, b.public_overview, b.fact
    )


def run_quality_audit(spark: SparkSession, data_dir: str, audit_path: str) -> tuple[DataFrame, bool]:
    """Run the default suite over current opportunities, append the audit
    rows and tell whether every check passed."""
    rows = quality.quality_audit(FunnelBuild(spark, data_dir).enriched)
    rows.write.mode("append").parquet(audit_path)
    stored = spark.read.parquet(audit_path)
    latest = stored.filter(F.col("checked_at") == stored.agg(F.max("checked_at")).scalar())
    failed = latest.filter(F.col("status") == "failed").limit(1).count() > 0
    return latest, not failed


def quality_audit_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the default quality suite and return this run's audit rows."""
    rows, _ = run_quality_audit(spark, data_dir, f"{scratch_dir(spark, 'quality')}/audit")
    return rows.select("check_name", "failed_rows", "status", "checked_at", "details")


def lead_source_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Age of the newest recent lead against warn and error limits."""
    return quality.source_freshness(FunnelBuild(spark, data_dir).sanitized_leads, AS_OF_TS)


def metric_parity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline KPIs of the latest build against the December build."""
    left = FunnelBuild(spark, data_dir).fact
    # Nobody else reads the December build, so only the columns compared here are built.
    right = FunnelBuild(spark, data_dir, as_of=AS_OF, extract_date=PARITY_EXTRACT).build_fact()
    return quality.metric_parity(left, right)


def backfill_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the overview has enough history and volume for reporting."""
    return quality.backfill_coverage(FunnelBuild(spark, data_dir).overview)


def run_stop_gate(spark: SparkSession, data_dir: str, report_dir: str) -> tuple[DataFrame, bool]:
    """Evaluate all release gates, write their report below ``report_dir`` and
    tell whether every one passed.

    The data tests share one build, so leads and fact are prepared once.  A gate that
    fails doesn't keep the others from running.
    """
    build = stored_build(spark, data_dir)

    def failures(found: DataFrame, failed: Column) -> int:
        return found.filter(failed).count()

    always = F.lit(True)
    tests = [duplicate_key_violations, accepted_value_violations, range_violations, funnel_rule_violations]
    audit, _ = run_quality_audit(spark, data_dir, f"{report_dir}/audit")
    counts = {
        "data_tests": sum(failures(test(spark, data_dir, build), always) for test in tests)
        + failures(not_null_violations(spark, data_dir, build), F.col("null_rows") > 0),
        "quality_checks": failures(audit, F.col("status") == "failed"),
        "metric_parity": failures(metric_parity_check(spark, data_dir), ~F.col("passed")),
    }
    rows = [(gate, n, n == 0) for gate, n in counts.items()]
    report = spark.createDataFrame(rows, "gate string, failures bigint, passed boolean")
    report.coalesce(1).write.mode("overwrite").json(f"{report_dir}/gates")
    return report, not any(counts.values())


def production_stop_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the release gates and return their verdicts."""
    return run_stop_gate(spark, data_dir, scratch_dir(spark, "stop-gate"))[0]
