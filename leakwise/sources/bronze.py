"""Bronze loads and exports: CRM full refresh, insert-only lead loads,
load audits and columnar exports.

Every load writes to paths it is given and appends one audit row per
source or landed file to an audit table, so a rerun can be traced.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leakwise.functions.text import sha256_normalized
from leakwise.sources.leads import (
    BRONZE_LEAD_COLUMNS,
    append_new_leads,
    created_days,
    quarantined_leads,
    sanitize_leads,
)
from leakwise.sources.table_sets import TableSet
from leakwise.sources.tables import list_folders_in_groups

AUDIT_SCHEMA = T.StructType(
    [
        T.StructField("source_name", T.StringType()),
        T.StructField("details", T.StringType()),
        T.StructField("row_count", T.LongType()),
        T.StructField("status", T.StringType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

#: The stored lead table; ``load_id`` names the load that added a row.
BRONZE_LEADS = T.StructType(
    [T.StructField(c, T.TimestampType() if c.endswith("_at") else T.StringType()) for c in BRONZE_LEAD_COLUMNS]
    + [
        T.StructField("landed_file", T.StringType()),
        T.StructField("load_id", T.StringType()),
        T.StructField("created_date", T.DateType()),
    ]
)


def read_crm_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A headed CSV export read with its declared schema (CRLF endings are
    handled by the reader)."""
    return spark.read.schema(schema).option("header", True).csv(path)


def crm_full_refresh(
    sources: dict[str, DataFrame], bronze_dir: str, audit_path: str
) -> DataFrame:
    """Replace all CRM bronze tables with their source rows, unchanged.

    ``sources`` maps source names (crm_accounts, crm_products,
    crm_sales_teams, crm_sales_pipeline) to DataFrames.  They are written as the
    next version of the table set in ``bronze_dir``, which is published when all
    of them are complete.  Wherever the job dies, readers find the old tables
    or the new ones, never a mixture.  Returns this run's audit rows, which
    are also appended to ``audit_path``.
    """
    spark = next(iter(sources.values())).sparkSession
    rows = TableSet(spark, bronze_dir).publish(sources)
    loaded_at = spark.range(1).select(F.current_timestamp()).first()[0]
    counts = [(name, f"{bronze_dir}: {name}", n, "success", loaded_at) for name, n in rows.items()]
    audit = spark.createDataFrame(counts, AUDIT_SCHEMA)
    audit.write.mode("append").parquet(audit_path)
    return audit


def read_bronze_leads(spark: SparkSession, bronze_path: str) -> DataFrame | None:
    """The bronze lead table, or None before the first load."""
    list_folders_in_groups(spark)
    try:
        return spark.read.schema(BRONZE_LEADS).parquet(bronze_path)
    except AnalysisException:
        return None


def ingest_lead_batch(
    spark: SparkSession,
    raw: DataFrame,
    bronze_path: str,
    audit_path: str,
    quarantine_path: str,
    source_name: str = "marketing_leads",
    load_id: str | None = None,
) -> DataFrame:
    """Insert-only load of raw lead events (with ``landed_file``).

    Invalid rows go to the quarantine with their e-mail hashed; valid rows
    are hashed, reduced to the first row per load key in landing order and
    appended when their key is new.  The bronze table is partitioned by
    created date, so only the batch's dates are read and written.  One audit
    row per landed file records the rows it added.  Returns the audit rows of
    this load.

    A load that died may run again under its ``load_id``: rows that it had
    stored are not added twice, its quarantine and audit are replaced, and the
    audit counts what both attempts stored.
    """
    load_id = load_id or uuid.uuid4().hex
    batch = sanitize_leads(raw, keep_file=True)
    days = created_days(batch)
    quarantined_leads(raw).write.mode("overwrite").parquet(f"{quarantine_path}/load={load_id}")
    new_rows = append_new_leads(batch, read_bronze_leads(spark, bronze_path), days)
    # Few files a date: small dates share a task, and a large one is split.
    new_rows.select(*BRONZE_LEADS.names[:-2], F.lit(load_id).alias("load_id"), "created_date").hint(
        "rebalance", "created_date"
    ).write.mode("append").partitionBy("created_date").parquet(bronze_path)
    added = (
        read_bronze_leads(spark, bronze_path)
        .filter(F.col("created_date").isin(days) & (F.col("load_id") == load_id))
        .groupBy("landed_file")
        .agg(F.count("*").alias("row_count"))
    )
    audit = raw.select("landed_file").distinct().join(added, "landed_file", "left").select(
        F.lit(source_name).alias("source_name"),
        F.col("landed_file").alias("details"),
        F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count"),
        F.lit("success").alias("status"),
        F.current_timestamp().alias("loaded_at"),
    )
    audit.write.mode("overwrite").parquet(f"{audit_path}/load={load_id}")
    return spark.read.schema(AUDIT_SCHEMA).parquet(f"{audit_path}/load={load_id}")


def bronze_lead_table(spark: SparkSession, bronze_path: str) -> DataFrame:
    """The published bronze lead columns."""
    return spark.read.schema(BRONZE_LEADS).parquet(bronze_path).select(*BRONZE_LEAD_COLUMNS)


def pseudonymize_teams(teams: DataFrame) -> DataFrame:
    """Sales roster with agent and manager names replaced by hashes."""
    return teams.select(
        sha256_normalized(F.col("sales_agent")).alias("sales_agent_hash"),
        sha256_normalized(F.col("manager")).alias("manager_hash"),
        "regional_office",
    )


def export_bronze(
    pipeline: DataFrame,
    accounts: DataFrame,
    products: DataFrame,
    leads: DataFrame,
    teams: DataFrame,
    out_dir: str,
) -> dict[str, str]:
    """Write the five bronze datasets as Parquet: the pipeline with its
    currency, accounts, products, hashed leads and pseudonymised teams.

    Leads must already be the hashed bronze table; a raw ``email`` column
    is refused.
    """
    if "email" in leads.columns:
        raise ValueError("raw e-mail addresses must not be exported")
    paths = {
        "sales_pipeline": f"{out_dir}/sales_pipeline",
        "accounts": f"{out_dir}/accounts",
        "products": f"{out_dir}/products",
        "marketing_leads": f"{out_dir}/marketing_leads",
        "sales_teams": f"{out_dir}/sales_teams",
    }
    pipeline.withColumn("currency_iso", F.lit("USD")).write.mode("overwrite").parquet(paths["sales_pipeline"])
    accounts.write.mode("overwrite").parquet(paths["accounts"])
    products.write.mode("overwrite").parquet(paths["products"])
    leads.write.mode("overwrite").parquet(paths["marketing_leads"])
    pseudonymize_teams(teams).write.mode("overwrite").parquet(paths["sales_teams"])
    return paths


#: Quotes are doubled and blanks kept, so any text reads back as it was.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def export_results(df: DataFrame, path: str, fmt: str = "csv") -> str:
    """Write query results as headed CSV or as JSON lines."""
    writer = df.write.mode("overwrite")
    if fmt == "csv":
        writer.options(**CSV_OPTIONS).csv(path)
    elif fmt == "json":
        writer.json(path)
    else:
        raise ValueError(f"unknown result format {fmt}")
    return path


def read_exported_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a CSV export back, with line breaks inside texts.

    The reader takes the null value for absent fields.  It must differ from
    the empty string, or quoted empty texts would turn into nulls too.
    """
    return spark.read.schema(schema).options(**CSV_OPTIONS, multiLine=True, nullValue="\0").csv(path)
