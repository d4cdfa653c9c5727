"""Lead events: validation, pseudonymisation and insert-only bronze loads.

Raw lead events carry personal data (the e-mail address) and arrive as
hourly landed files, sometimes late, sometimes replayed.  The bronze lead
table keeps one row per load key ``(lead_id, created_at, campaign)``, where
a null campaign equals the empty string; the first row of a key in landing
order wins and is never updated afterwards.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leakwise.functions.text import email_company, sha256_normalized
from leakwise.sources.schemas import LANDED_LEAD

#: Columns of the bronze lead table, in order.
BRONZE_LEAD_COLUMNS = [
    "lead_id",
    "company_name",
    "email_hash",
    "utm_source",
    "utm_campaign",
    "country",
    "created_at",
    "ingested_at",
]

#: created_at must be an existing ISO date-time of this exact shape.
CREATED_AT_FORMAT = "yyyy-MM-dd'T'HH:mm:ss"


def read_landed_leads(spark: SparkSession, path: str) -> DataFrame:
    """Read landed JSON Lines lead files; absent fields become null.

    ``landed_file`` is the file each row came from.
    """
    return (
        spark.read.schema(LANDED_LEAD)
        .json(path)
        .withColumn("landed_file", F.col("_metadata.file_path"))
    )


def _created_ts(col: Column) -> Column:
    return F.try_to_timestamp(col, F.lit(CREATED_AT_FORMAT))


def _ingested_ts(col: Column) -> Column:
    # ISO time with fraction and zone offset; the cast honours the offset.
    return F.try_to_timestamp(col)


def is_valid_lead(raw: DataFrame) -> Column:
    """A lead row passes when lead_id is non-null and non-empty (blank ids
    pass) and created_at is an existing ISO date-time."""
    return (
        F.col("lead_id").isNotNull()
        & (F.col("lead_id") != "")
        & _created_ts(F.col("created_at")).isNotNull()
    )


def sanitize_leads(raw: DataFrame, keep_file: bool = False) -> DataFrame:
    """Validate raw lead events and replace the e-mail by its hash.

    Rows without a lead_id or with a missing or impossible created_at are
    dropped; repeated rows stay.  A null or empty company becomes the e-mail
    domain up to its first dot.  The raw e-mail never leaves this function.
    """
    cols = [
        F.col("lead_id"),
        F.when(
            F.col("company_name").isNull() | (F.col("company_name") == ""),
            email_company(F.col("email")),
        )
        .otherwise(F.col("company_name"))
        .alias("company_name"),
        sha256_normalized(F.col("email")).alias("email_hash"),
        F.col("utm_source"),
        F.col("utm_campaign"),
        F.col("country"),
        _created_ts(F.col("created_at")).alias("created_at"),
        _ingested_ts(F.col("ingested_at")).alias("ingested_at"),
    ]
    if keep_file:
        cols.append(F.col("landed_file"))
    # The id test is cheap and runs first; created_at is parsed once and
    # the parsed value is both the validity test and the output column.
    return (
        raw.filter(F.col("lead_id").isNotNull() & (F.col("lead_id") != ""))
        .select(*cols)
        .filter(F.col("created_at").isNotNull())
    )


def quarantined_leads(raw: DataFrame) -> DataFrame:
    """Rows failing validation, with the e-mail already hashed."""
    return raw.filter(~is_valid_lead(raw)).select(
        "lead_id",
        "company_name",
        sha256_normalized(F.col("email")).alias("email_hash"),
        "utm_source",
        "utm_campaign",
        "country",
        "created_at",
        "ingested_at",
        "landed_file",
    )


def load_key(df: DataFrame) -> list[Column | str]:
    """The insert-only key: lead_id, created_at and campaign (null = '')."""
    return ["lead_id", "created_at", F.coalesce(F.col("utm_campaign"), F.lit(""))]


#: Rows of one load key in the order in which their files were landed.
LANDING_ORDER = [
    "landed_file", "ingested_at", "company_name", "email_hash", "utm_source", "utm_campaign", "country",
]


#: Rows of one lead id, the one that the funnel takes first.
FUNNEL_ORDER = [
    "created_at", "ingested_at", "utm_campaign", "company_name", "utm_source", "country", "email_hash",
]


#: What the funnel reads of a lead.
FUNNEL_LEAD_COLUMNS = ["lead_id", "company_name", "utm_source", "utm_campaign", "created_at"]


def first_per_load_key(sanitized: DataFrame) -> DataFrame:
    """Reduce sanitized rows (with ``landed_file``) to the first row of each
    load key in landing order: file name, ingested_at, then the remaining
    columns ascending with nulls first.

    This is exactly what applying the files one at a time, insert-only,
    produces, computed in one shuffle on the key.
    """
    return _first_of_each(sanitized, load_key(sanitized), LANDING_ORDER)


def _first_of_each(rows: DataFrame, key: list[Column | str], order: list[str]) -> DataFrame:
    """The smallest row of each key by ``order``, then by all other columns,
    nulls first.  A grouped minimum is found before the shuffle too, so a key
    that very many rows share costs its task one row from every other task.
    Columns that the key names are not carried a second time."""
    named = [k for k in key if isinstance(k, str)]
    ordered = [c for c in order if c in rows.columns]
    others = [c for c in rows.columns if c not in order]
    carried = [c for c in [*ordered, *others] if c not in named]
    return rows.groupBy(*key).agg(F.min(F.struct(*carried)).alias("_first")).select(
        *[c if c in named else F.col(f"_first.{c}").alias(c) for c in rows.columns]
    )


def bronze_leads(raw: DataFrame) -> DataFrame:
    """The bronze lead table that file-by-file insert-only loads of ``raw``
    produce: one row per load key."""
    return first_per_load_key(sanitize_leads(raw, keep_file=True)).select(
        *BRONZE_LEAD_COLUMNS
    )


def funnel_leads(bronze: DataFrame) -> DataFrame:
    """One lead per lead_id for the funnel: the earliest created_at, then
    the earliest ingested_at, then utm_campaign ascending with nulls first.
    """
    return _first_of_each(bronze, ["lead_id"], FUNNEL_ORDER)


def funnel_rows(sanitized: DataFrame, *dates: str) -> DataFrame:
    """Sanitized rows with only what the funnel reads and what decides which of
    them is first.  The first 64 bits do for that of the e-mail's hash."""
    short_hash = F.unhex(F.substring("email_hash", 1, 16)).alias("email_hash")
    return sanitized.select(*FUNNEL_LEAD_COLUMNS, "ingested_at", "landed_file", short_hash, *dates)


def funnel_candidates(rows: DataFrame, *dates: str) -> DataFrame:
    """The rows among which the funnel finds its lead: of each lead id and
    campaign (null = ''), the first in landing order of the earliest created_at.

    However often a lead was sent, it has at most one such row for each campaign
    and value of the columns ``dates``.
    """
    return _first_of_each(rows, ["lead_id", load_key(rows)[2], *dates], ["created_at", *LANDING_ORDER])


def funnel_leads_by_extract(sanitized: DataFrame, dates: list[dt.date]) -> DataFrame:
    """The funnel leads as they stood at each of several dates, changes only.

    A row counts from the first date after its ``ingested_at``.  Returns one row
    for each lead id and each date (``extract_date``) by which rows had come in
    for it since the date before.  The lead stays as it was until
    ``next_extract``, null for its last row.  All dates are worked out in one
    pass: the leads are shuffled twice, however many dates there are.
    """
    days = F.array(*[F.lit(day) for day in sorted(dates)])
    since = F.get(F.filter(days, lambda day: F.col("ingested_at") < day.cast("timestamp")), F.lit(0))
    dated = funnel_rows(sanitized.withColumn("_since", since), "_since").filter("_since is not null")
    rows = funnel_candidates(dated, "_since")
    # All that follows is grouped by lead, so Spark leaves the rows where they are.
    lead = Window.partitionBy("lead_id")
    touched = rows.withColumn("_dates", F.collect_set("_since").over(lead))
    later = F.explode(F.filter("_dates", lambda day: day >= F.col("_since"))).alias("extract_date")
    standing = funnel_candidates(touched.select(*rows.columns, later).drop("_since"), "extract_date")
    firsts = _first_of_each(
        standing.select(*FUNNEL_LEAD_COLUMNS, "ingested_at", "extract_date"), ["lead_id", "extract_date"], FUNNEL_ORDER
    )
    following = F.lead("extract_date").over(lead.orderBy("extract_date"))
    return firsts.select(*FUNNEL_LEAD_COLUMNS, "extract_date", following.alias("next_extract"))


def created_days(batch: DataFrame) -> list:
    """The days on which a batch's leads were created, one entry for each."""
    return [r[0] for r in batch.select(F.to_date("created_at")).distinct().collect()]


def append_new_leads(batch: DataFrame, existing: DataFrame | None, days: list | None = None) -> DataFrame:
    """Rows of a sanitized batch (with ``landed_file``) whose load key is not
    in ``existing`` yet, first per key in landing order.

    Of a bronze table partitioned by ``created_date`` only the folders of the
    batch's own dates (``days``) are read.
    """
    firsts = first_per_load_key(batch).withColumn(
        "created_date", F.to_date("created_at")
    )
    if existing is None:
        return firsts
    days = created_days(batch) if days is None else days
    keys = existing.filter(F.col("created_date").isin(days)).select(
        F.col("created_date"),
        F.col("lead_id").alias("_lid"),
        F.col("created_at").alias("_cat"),
        F.coalesce(F.col("utm_campaign"), F.lit("")).alias("_camp"),
    )
    return firsts.join(
        keys,
        (firsts["created_date"] == keys["created_date"])
        & (firsts["lead_id"] == keys["_lid"])
        & (firsts["created_at"] == keys["_cat"])
        & (F.coalesce(firsts["utm_campaign"], F.lit("")) == keys["_camp"]),
        "left_anti",
    )
