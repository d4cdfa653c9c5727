"""Load jobs: CRM full refresh, insert-only lead loads, audits, exports and
the daily funnel build."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leakwise.operators import marts, quality
from leakwise.operators.staging import latest_extract
from leakwise.plans.build import FunnelBuild
from leakwise.sources import bronze
from leakwise.sources.tables import read_table, scratch_dir


def crm_sources(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The four CRM sources, each read with its declared schema; the
    pipeline file is the latest extract.  A missing source raises here."""
    return {
        "crm_accounts": read_table(spark, data_dir, "crm_accounts"),
        "crm_products": read_table(spark, data_dir, "crm_products"),
        "crm_sales_teams": read_table(spark, data_dir, "crm_agents"),
        "crm_sales_pipeline": latest_extract(read_table(spark, data_dir, "crm_opportunities")).drop(
            "extract_date"
        ),
    }


def run_crm_refresh(spark: SparkSession, data_dir: str, bronze_dir: str, audit_path: str) -> DataFrame:
    """Full refresh of the CRM bronze tables with audit rows."""
    return bronze.crm_full_refresh(crm_sources(spark, data_dir), bronze_dir, audit_path)


def crm_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the four CRM bronze tables; one audit row per source."""
    base = scratch_dir(spark, "crm-refresh")
    audit = run_crm_refresh(spark, data_dir, f"{base}/bronze", f"{base}/audit")
    return audit.select("source_name", "row_count", "status", "loaded_at", "details")


def run_lead_load(spark: SparkSession, data_dir: str, base: str) -> DataFrame:
    """Load all landed lead events into a bronze lead table below ``base``
    and return the load's audit rows."""
    raw = read_table(spark, data_dir, "lead_events")
    return bronze.ingest_lead_batch(
        spark, raw, f"{base}/bronze_leads", f"{base}/audit/leads", f"{base}/quarantine"
    )


def lead_batch_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The bronze lead table after an insert-only load of every file."""
    base = scratch_dir(spark, "lead-load")
    run_lead_load(spark, data_dir, base)
    return bronze.bronze_lead_table(spark, f"{base}/bronze_leads")


def ingestion_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit rows of the CRM refresh and of every lead file load."""
    base = scratch_dir(spark, "ingestion")
    crm = run_crm_refresh(spark, data_dir, f"{base}/bronze", f"{base}/audit/crm")
    crm = crm.select(
        "source_name", F.col("source_name").alias("details"), "row_count", "status", "loaded_at"
    )
    leads = run_lead_load(spark, data_dir, base)
    return crm.unionByName(leads.select("source_name", "details", "row_count", "status", "loaded_at"))


def agent_pseudonyms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales roster with hashed agent and manager names."""
    return bronze.pseudonymize_teams(read_table(spark, data_dir, "crm_agents"))


def bronze_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the five bronze datasets and return the exported pipeline."""
    base = scratch_dir(spark, "bronze-export")
    run_lead_load(spark, data_dir, f"{base}/load")
    src = crm_sources(spark, data_dir)
    paths = bronze.export_bronze(
        src["crm_sales_pipeline"],
        src["crm_accounts"],
        src["crm_products"],
        bronze.bronze_lead_table(spark, f"{base}/load/bronze_leads"),
        src["crm_sales_teams"],
        f"{base}/export",
    )
    return spark.read.parquet(paths["sales_pipeline"])


def run_daily_build(spark: SparkSession, data_dir: str, base: str) -> DataFrame:
    """The daily job: load CRM and lead sources, build and write the staged,
    intermediate and gold tables, run the data tests and audits, and
    publish the office-month overview (returned, read back from gold)."""
    read_table(spark, data_dir, "lead_events")  # a missing source stops the job before it writes
    run_crm_refresh(spark, data_dir, f"{base}/bronze", f"{base}/audit/ingestion")
    run_lead_load(spark, data_dir, f"{base}/leads")
    b = FunnelBuild(
        spark, data_dir, bronze=bronze.bronze_lead_table(spark, f"{base}/leads/bronze_leads")
    )
    # Each stage is read back, so the later ones and the tests don't build it again.
    for stage, path in {
        "accounts": "staging/accounts",
        "current": "staging/opportunities",
        "resolved": "intermediate/lead_account_resolution",
        "enriched": "intermediate/enriched_opportunities",
    }.items():
        getattr(b, stage).write.mode("overwrite").parquet(f"{base}/{path}")
        setattr(b, stage, spark.read.parquet(f"{base}/{path}"))
    b.fact.write.mode("overwrite").parquet(f"{base}/gold/revenue_funnel_fact")
    fact = spark.read.parquet(f"{base}/gold/revenue_funnel_fact")
    leads = b.leads.select("lead_id").distinct().count()
    if fact.count() != leads or fact.select("lead_id").distinct().count() != leads:
        raise RuntimeError("the gold fact must hold exactly one row per funnel lead")
    overview = marts.executive_overview(fact)
    overview.write.mode("overwrite").parquet(f"{base}/gold/executive_overview")
    published = spark.read.parquet(f"{base}/gold/executive_overview")
    violations = quality.funnel_rule_violations(
        b.current, b.resolved, b.velocity, published,
        marts.public_sector_overview(fact), fact,
    )
    violations.write.mode("overwrite").parquet(f"{base}/quality/funnel_rule_violations")
    quality.quality_audit(b.enriched).write.mode("append").parquet(f"{base}/audit/quality")
    return published


def daily_funnel_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily funnel build and return the published overview."""
    return run_daily_build(spark, data_dir, scratch_dir(spark, "daily-build"))
