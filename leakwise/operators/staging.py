"""Staging: typed, cleaned projections of the CRM exports.

Staging never drops or merges source rows; it fixes types, trims labels and
maps known aliases.  Dimension lookups that must not fan out a join use the
``*_dimension`` helpers, which keep one row per key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leakwise.functions.text import blank_to_null

#: Product spellings the CRM uses for a catalogue product.
PRODUCT_ALIASES = {"OrbitPro": "Orbit Pro"}


def stage_accounts(raw: DataFrame) -> DataFrame:
    """Account dimension: sector trimmed and lower-cased, revenue renamed to
    revenue_musd, subsidiary_of trimmed with blanks as null."""
    return raw.select(
        F.col("account").cast("string"),
        F.lower(F.trim(F.col("sector"))).alias("sector"),
        F.col("year_established").cast("int"),
        F.col("revenue").cast("double").alias("revenue_musd"),
        F.col("employees").cast("int"),
        F.col("office_location").cast("string"),
        blank_to_null(F.col("subsidiary_of")).alias("subsidiary_of"),
    )


def stage_products(raw: DataFrame) -> DataFrame:
    """Product catalogue with a double price."""
    return raw.select(
        F.col("product").cast("string"),
        F.col("series").cast("string"),
        F.col("sales_price").cast("double"),
    )


def stage_sales_teams(raw: DataFrame) -> DataFrame:
    """Sales roster: agent, manager and regional office."""
    return raw.select(
        F.col("sales_agent").cast("string"),
        F.col("manager").cast("string"),
        F.col("regional_office").cast("string"),
    )


def _map_aliases(col: Column, aliases: dict[str, str]) -> Column:
    out = col
    for alias, canonical in aliases.items():
        out = F.when(col == F.lit(alias), F.lit(canonical)).otherwise(out)
    return out


def stage_opportunities(
    raw: DataFrame, product_aliases: dict[str, str] | None = None
) -> DataFrame:
    """Opportunities of every extract: product aliases mapped, account
    trimmed with blanks as null; stage labels stay as written."""
    aliases = PRODUCT_ALIASES if product_aliases is None else product_aliases
    cols = [F.col("extract_date").cast("date")] if "extract_date" in raw.columns else []
    return raw.select(
        *cols,
        F.col("opportunity_id").cast("string"),
        F.col("sales_agent").cast("string"),
        _map_aliases(F.col("product"), aliases).alias("product"),
        blank_to_null(F.col("account")).alias("account"),
        F.col("deal_stage").cast("string"),
        F.col("engage_date").cast("date"),
        F.col("close_date").cast("date"),
        F.col("close_value").cast("double"),
    )


def latest_extract(opportunities: DataFrame) -> DataFrame:
    """Rows of the latest extract_date: the current pipeline.

    The latest date is a scalar subquery, known before the rows are read, so
    the scan leaves out the files and row groups of older extracts.
    """
    latest = opportunities.agg(F.max("extract_date")).scalar()
    return opportunities.filter(F.col("extract_date") == latest)


def extract_as_of(opportunities: DataFrame, extract_date) -> DataFrame:
    """Rows of one given extract_date."""
    return opportunities.filter(F.col("extract_date") == F.lit(extract_date))


def current_pipeline(raw_opportunities: DataFrame) -> DataFrame:
    """Staged current opportunities, one row per opportunity_id.

    Rows that repeat (extract_date, opportunity_id) are copies, so keeping
    one of them loses nothing.
    """
    staged = stage_opportunities(raw_opportunities)
    return (
        latest_extract(staged)
        .dropDuplicates(["extract_date", "opportunity_id"])
        .drop("extract_date")
    )


def one_per_key(df: DataFrame, key: str) -> DataFrame:
    """One deterministic row per non-null key (the smallest row), so a
    dimension lookup never multiplies the rows it enriches."""
    others = [c for c in df.columns if c != key]
    return (
        df.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.min(F.struct(*[F.col(c) for c in others])).alias("_r"))
        .select(key, *[F.col(f"_r.{c}").alias(c) for c in others])
    )
