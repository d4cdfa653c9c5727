"""Data-quality checks: generic constraints, business rules, freshness,
load objectives, KPI parity and backfill coverage.

Checks return the violating rows (or counts) as DataFrames; an empty result
means the check passed.  Many checks over many tables are unioned into one
result, and each check is a filter or a grouped count that Spark runs
map-side.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leakwise.operators.matching import MATCH_RULES, UNMATCHED

DEAL_STAGES = ["Prospecting", "Engaging", "Won", "Lost"]
MATCH_TYPES = [name for name, _ in MATCH_RULES] + [UNMATCHED]
MATCH_STRATEGIES = ["deterministic", "fuzzy", UNMATCHED]
CONFIDENCE_BANDS = ["high", "medium", "low"]
STAGE_EVENTS = ["lead_created", "opportunity_engaged", "opportunity_closed"]


def null_counts(df: DataFrame, table_name: str, columns: Sequence[str]) -> DataFrame:
    """Null values per required column, one row per column (0 included).

    One aggregation scans the table once for all its columns.
    """
    counts = df.agg(
        *[F.count_if(F.col(c).isNull()).cast("bigint").alias(c) for c in columns]
    )
    return counts.select(
        F.lit(table_name).alias("table_name"),
        F.stack(
            F.lit(len(columns)), *[x for c in columns for x in (F.lit(c), F.col(c))]
        ).alias("column_name", "null_rows"),
    )


def duplicate_keys(df: DataFrame, table_name: str, key: str) -> DataFrame:
    """Non-null key values that occur more than once, with their count."""
    return (
        df.filter(F.col(key).isNotNull())
        .groupBy(F.col(key).cast("string").alias("key_value"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("occurrences"))
        .filter(F.col("occurrences") > 1)
        .select(F.lit(table_name).alias("table_name"), "key_value", "occurrences")
    )


def findings(df: DataFrame, found: Sequence[Column]) -> DataFrame:
    """One row per finding: ``found`` holds structs of equal fields, null where
    a row of ``df`` passes.  One scan serves all checks of a table."""
    return df.select(F.inline(F.array_compact(F.array(*found))))


def unaccepted_values(df: DataFrame, table_name: str, accepted: dict[str, Sequence[str]]) -> DataFrame:
    """Values outside each column's vocabulary (null passes), with counts."""
    found = [
        F.when(
            ~F.col(column).isin(list(values)),
            F.struct(F.lit(column).alias("column_name"), F.col(column).cast("string").alias("bad_value")),
        )
        for column, values in accepted.items()
    ]
    return (
        findings(df, found)
        .groupBy("column_name", "bad_value")
        .agg(F.count("*").alias("row_count"))
        .select(F.lit(table_name).alias("table_name"), "column_name", "bad_value", "row_count")
    )


def out_of_range(
    df: DataFrame, table_name: str, record_key: Column, bounds: dict[str, tuple[float, float | None]]
) -> DataFrame:
    """Values outside each column's inclusive bounds (null passes), one row
    per value; an upper bound of None is open."""

    def outside(column: str, low: float, high: float | None) -> Column:
        value = F.col(column)
        return value < low if high is None else (value < low) | (value > high)

    found = [
        F.when(
            outside(column, low, high),
            F.struct(
                F.lit(table_name).alias("table_name"),
                F.lit(column).alias("column_name"),
                record_key.cast("string").alias("record_key"),
                F.col(column).cast("double").alias("bad_value"),
            ),
        )
        for column, (low, high) in bounds.items()
    ]
    return findings(df, found)


def failing_rows(df: DataFrame, predicate: Column) -> DataFrame:
    """Rows where a predicate that must hold is false; null doesn't fail."""
    return df.filter(~predicate)


def office_month_key() -> Column:
    """Record key of an overview row: office, a bar, the month."""
    return F.concat_ws("|", F.col("regional_office"), F.date_format("metric_month", "yyyy-MM-dd"))


def broken_rules(df: DataFrame, record_key: Column, rules: dict[str, Column]) -> DataFrame:
    """Rows that meet a rule's violation condition, one per rule and record."""
    return findings(
        df,
        [
            F.when(broken, F.struct(F.lit(rule).alias("rule"), record_key.cast("string").alias("record_key")))
            for rule, broken in rules.items()
        ],
    )


def funnel_rule_violations(
    current: DataFrame,
    resolved: DataFrame,
    velocity: DataFrame,
    overview: DataFrame,
    public_overview: DataFrame,
    fact: DataFrame,
) -> DataFrame:
    """Rows breaking the funnel's business rules, one per rule and record."""
    stage = F.col("deal_stage")
    conf, band = F.col("match_confidence"), F.col("match_confidence_band")
    office_ratio = fact.groupBy(
        F.coalesce(F.col("regional_office"), F.lit("Unknown")).alias("regional_office")
    ).agg(F.try_divide(F.count_if(F.col("is_leakage_point")), F.count(F.lit(1))).alias("ratio"))

    def no_share(column: str) -> Column:
        return F.col(column).isNull() | (F.col(column) < 0) | (F.col(column) > 1)

    deal_rules = {
        "close_before_engage": F.col("close_date") < F.col("engage_date"),
        "terminal_without_close_date": stage.isin("Won", "Lost") & F.col("close_date").isNull(),
        "value_out_of_bounds": (F.col("close_value") < 0) | (F.col("close_value") > 1_000_000),
        "engaged_stage_without_engage_date": (stage != "Prospecting") & F.col("engage_date").isNull(),
    }
    band_rules = {
        "band_inconsistent": ((band == "high") & (conf < 0.95))
        | ((band == "medium") & ((conf < 0.85) | (conf >= 0.95)))
        | ((band == "low") & (conf >= 0.85)),
    }
    lead_rules = {
        "negative_days_to_engage": F.col("days_to_engage") < 0,
        "negative_velocity": (F.col("lead_to_engage_days") < 0)
        | (F.col("engage_to_close_days") < 0)
        | (F.col("total_cycle_days") < 0),
    }
    return (
        broken_rules(current, F.col("opportunity_id"), deal_rules)
        .unionByName(broken_rules(resolved, F.col("lead_id"), band_rules))
        .unionByName(broken_rules(velocity, F.col("lead_id"), lead_rules))
        .unionByName(broken_rules(overview, office_month_key(), {"executive_win_rate_bounds": no_share("win_rate")}))
        .unionByName(broken_rules(public_overview, office_month_key(), {"public_win_rate_bounds": no_share("win_rate")}))
        .unionByName(
            broken_rules(office_ratio, F.col("regional_office"), {"office_leakage_ratio_bounds": no_share("ratio")})
        )
    )


def default_checks() -> list[tuple[str, Column, str]]:
    """The default audited checks over enriched opportunities."""
    return [
    (
        "int_opportunity_enriched_opportunity_id_not_null",
        F.col("opportunity_id").isNull(),
        "opportunity_id must not be null",
    ),
    (
        "int_opportunity_enriched_close_value_between_0_and_1m",
        F.col("close_value").isNotNull()
        & ((F.col("close_value") < 0) | (F.col("close_value") > 1_000_000)),
        "close_value must lie between 0 and 1,000,000",
    ),
    (
        "int_opportunity_enriched_close_after_engage",
        F.col("close_date").isNotNull()
        & F.col("engage_date").isNotNull()
        & (F.col("close_date") < F.col("engage_date")),
        "close_date must not precede engage_date",
    ),
    ]


def quality_audit(df: DataFrame, checks=None) -> DataFrame:
    """Run checks of (name, violation predicate, description) over ``df``
    in one scan; one audit row per check."""
    checks = default_checks() if checks is None else checks
    counts = df.agg(
        *[F.count_if(cond).cast("bigint").alias(f"c{i}") for i, (_, cond, _) in enumerate(checks)]
    )
    rows = counts.select(
        F.stack(
            F.lit(len(checks)),
            *[
                x
                for i, (name, _, detail) in enumerate(checks)
                for x in (F.lit(name), F.col(f"c{i}"), F.lit(detail))
            ],
        ).alias("check_name", "failed_rows", "details")
    )
    return rows.select(
        "check_name",
        "failed_rows",
        F.when(F.col("failed_rows") == 0, "passed").otherwise("failed").alias("status"),
        F.current_timestamp().alias("checked_at"),
        "details",
    )


def source_freshness(
    leads: DataFrame,
    as_of: dt.datetime,
    warn_hours: float = 48,
    error_hours: float = 96,
    lookback_days: int = 30,
) -> DataFrame:
    """Age of the newest recent lead against warn and error limits; exactly
    one row, an error when no lead qualifies."""
    start = as_of - dt.timedelta(days=lookback_days)
    newest = leads.filter(F.col("created_at") >= F.lit(start)).agg(
        F.max("created_at").alias("newest_created_at")
    )
    age = (
        F.unix_micros(F.lit(as_of).cast("timestamp")) - F.unix_micros(F.col("newest_created_at"))
    ) / 3.6e9
    return newest.select(
        F.col("newest_created_at").cast("timestamp"),
        age.cast("double").alias("age_hours"),
        F.when(age.isNull(), "error")
        .when(age <= warn_hours, "pass")
        .when(age <= error_hours, "warn")
        .otherwise("error")
        .alias("status"),
    )


def metric_parity(left_fact: DataFrame, right_fact: DataFrame, tolerance: float = 0.02) -> DataFrame:
    """Differential check of win rate, leakage ratio and mean cycle days
    between two builds of the funnel fact."""

    def headline(fact: DataFrame, side: str) -> DataFrame:
        n = F.count(F.lit(1))
        m = fact.agg(
            F.try_divide(F.count_if(F.col("deal_stage") == "Won"), n).cast("double").alias("win_rate"),
            F.try_divide(F.count_if(F.col("is_leakage_point")), n).cast("double").alias("leakage_ratio"),
            F.avg("total_cycle_days").cast("double").alias("avg_cycle_days"),
        )
        return m.select(
            F.stack(
                F.lit(3),
                F.lit("win_rate"), F.col("win_rate"),
                F.lit("leakage_ratio"), F.col("leakage_ratio"),
                F.lit("avg_cycle_days"), F.col("avg_cycle_days"),
            ).alias("metric", f"{side}_value")
        )

    j = headline(left_fact, "left").join(headline(right_fact, "right"), "metric")
    diff = F.abs(F.col("left_value") - F.col("right_value"))
    return j.select(
        "metric",
        "left_value",
        "right_value",
        diff.cast("double").alias("abs_diff"),
        F.when(F.col("left_value").isNull() & F.col("right_value").isNull(), True)
        .when(F.col("left_value").isNull() | F.col("right_value").isNull(), False)
        .otherwise(diff <= tolerance)
        .alias("passed"),
    )


def backfill_coverage(overview: DataFrame) -> DataFrame:
    """Whether the overview can support reporting: months, offices, deals,
    outcomes, Unknown share, plausible KPI levels and non-zero durations.

    One row per rule and scope with the observed value, the requirement and
    whether it passed.  The per-month table is bounded by the calendar, so
    the ordered pass that measures the longest run of consecutive months
    handles a few dozen rows.
    """
    per_month = overview.groupBy("metric_month").agg(
        F.countDistinct(
            F.when(F.col("regional_office") != "Unknown", F.col("regional_office"))
        ).alias("offices"),
        F.sum("total_opportunities").alias("deals"),
        F.sum("won_opportunities").alias("won"),
        F.sum("lost_opportunities").alias("lost"),
        F.avg("win_rate").alias("wr"),
        F.avg("leakage_ratio").alias("lr"),
    )
    by_month = Window.orderBy("metric_month")
    gap = F.months_between(F.col("metric_month"), F.lag("metric_month").over(by_month))
    islands = per_month.withColumn(
        "_brk", F.when(gap.isNull() | (gap != 1), 1).otherwise(0)
    ).withColumn("_island", F.sum("_brk").over(by_month.rowsBetween(Window.unboundedPreceding, 0)))
    longest_run = islands.groupBy("_island").count().agg(F.max("count").alias("run")).scalar()
    totals = overview.agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("total_opportunities").alias("all_deals"),
        F.sum(
            F.when(F.col("regional_office") == "Unknown", F.col("total_opportunities")).otherwise(0)
        ).alias("unknown_deals"),
        F.avg(
            F.when(
                (F.col("avg_cycle_days") > 0)
                & (F.col("avg_stage_age_days").isNull() | (F.col("avg_stage_age_days") > 0)),
                1.0,
            ).otherwise(0.0)
        ).alias("nonzero_share"),
        F.min(
            F.when(F.col("regional_office") != "Unknown", F.col("total_opportunities"))
        ).alias("min_cell"),
    )
    checks_total = totals.select(
        F.stack(
            F.lit(5),
            F.lit("consecutive_months"), F.coalesce(longest_run, F.lit(0)).cast("double"), F.lit(6.0),
            F.lit("office_month_rows"), F.col("rows").cast("double"), F.lit(18.0),
            F.lit("min_deals_per_office_month"), F.col("min_cell").cast("double"), F.lit(30.0),
            F.lit("unknown_share_max"),
            F.try_divide(F.col("unknown_deals"), F.col("all_deals")).cast("double"), F.lit(0.05),
            F.lit("nonzero_duration_share"), F.col("nonzero_share").cast("double"), F.lit(0.8),
        ).alias("rule", "observed", "required")
    ).select(
        "rule",
        F.lit("all").alias("scope"),
        "observed",
        "required",
        F.coalesce(
            F.when(F.col("rule") == "unknown_share_max", F.col("observed") <= F.col("required"))
            .otherwise(F.col("observed") >= F.col("required")),
            F.lit(False),
        ).alias("passed"),
    )
    checks_month = per_month.select(
        F.date_format("metric_month", "yyyy-MM-dd").alias("scope"),
        F.stack(
            F.lit(5),
            F.lit("named_offices"), F.col("offices").cast("double"), F.lit(3.0),
            F.col("offices") >= 3,
            F.lit("deals"), F.col("deals").cast("double"), F.lit(90.0),
            F.col("deals") >= 90,
            F.lit("wins_and_losses"), F.least("won", "lost").cast("double"), F.lit(1.0),
            (F.col("won") > 0) & (F.col("lost") > 0),
            F.lit("win_rate_level"), F.col("wr").cast("double"), F.lit(0.05),
            F.col("wr").between(0.05, 0.85),
            F.lit("leakage_level"), F.col("lr").cast("double"), F.lit(0.05),
            F.col("lr").between(0.05, 0.80),
        ).alias("rule", "observed", "required", "passed"),
    ).select(
        "rule", "scope", "observed", "required",
        F.coalesce("passed", F.lit(False)).alias("passed"),
    )
    return checks_total.unionByName(checks_month)
