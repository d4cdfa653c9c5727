"""Warehouse query-cost analytics over the query history.

Cost is attributed per query log row and rolled up with grouping sets;
trends, outliers and forecasts work on daily or weekly spend per tag, which
is bounded by the calendar and the number of tags however many queries run.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leakwise.functions.stats import (
    exclusive_quantile,
    global_row_number,
    group_median,
    wilson_interval,
)
from leakwise.functions.text import strip_ws

UNTAGGED = "un-tagged"

#: Team owning a query tag, by tag prefix (first match, case ignored).
DEFAULT_OWNERS = [
    ("stg_", "data-platform"),
    ("int_", "analytics-eng"),
    ("fct_", "sales-analytics"),
    ("dim_", "sales-analytics"),
    ("bi_", "bi-team"),
]
UNOWNED = "unowned"

#: Period budgets in credits per owning team.
DEFAULT_BUDGETS = {
    "data-platform": 40.0,
    "analytics-eng": 60.0,
    "sales-analytics": 120.0,
    "bi-team": 30.0,
    "unowned": 20.0,
}

#: Regression limits in percent per metric.
DEFAULT_LIMITS = {"credits_used": 20.0, "elapsed_seconds": 25.0}

#: Explicit join phrases counted in query text.
JOIN_PHRASES = ["inner join", "left join", "right join", "full join", "cross join"]

_COMMENT = r"--[^\n]*+|/\*(?s:.*?)(?:\*/|\z)"
_GAP = rf"(?:\s|{_COMMENT})"
#: A table name after "from" or "join" (group 1), or a stretch of SQL in which
#: these words name no table: comments, quoted text, extract() and the like.
TABLE_READ = (
    rf"(?i){_COMMENT}|'[^']*+'|\"[^\"]*+\"|\bdistinct{_GAP}++from\b"
    rf"|\b(?:extract|trim){_GAP}*+\((?:'[^']*+'|\([^()]*+\)|(?!\bfrom\b)[^()'])*+from\b"
    rf"|\b(?:from|join)\b{_GAP}++([a-z0-9_]++(?:\.[a-z0-9_]++)++)"
)


def transformation_layer(path: Column, tag: Column) -> Column:
    """Layer by the first substring hit on the lower-cased, stripped model
    path or tag: staging, intermediate, marts, utils, else unknown."""
    p = F.lower(strip_ws(F.coalesce(path, F.lit(""))))
    t = F.lower(strip_ws(F.coalesce(tag, F.lit(""))))
    return (
        F.when(p.contains("staging") | t.contains("stg_"), "staging")
        .when(p.contains("intermediate") | t.contains("int_"), "intermediate")
        .when(p.contains("marts") | t.contains("fct_") | t.contains("dim_"), "marts")
        .when(p.contains("utils") | p.contains("macro"), "utils")
        .otherwise("unknown")
    )


def prepare_query_log(
    history: DataFrame,
    as_of: dt.datetime,
    lookback_hours: int = 1464,
    tag_prefix: str | None = None,
    newest_first: bool = False,
) -> DataFrame:
    """Normalised query log of the lookback window before ``as_of``.

    Queries without text are dropped; tags are stripped with empty as
    un-tagged; warehouse and user default to unknown; elapsed time is in
    seconds and credits are cloud plus compute, unclamped.
    """
    end = F.lit(as_of).cast("timestamp_ntz")
    start = F.lit(as_of - dt.timedelta(hours=lookback_hours)).cast("timestamp_ntz")
    df = history.filter(
        (F.col("start_time") >= start)
        & (F.col("start_time") < end)
        & F.col("query_text").isNotNull()
    )
    if tag_prefix and tag_prefix.strip():
        df = df.filter(F.coalesce(F.col("query_tag"), F.lit("")).startswith(tag_prefix.strip()))
    tag = strip_ws(F.coalesce(F.col("query_tag"), F.lit("")))
    out = df.select(
        "query_id",
        F.when(tag == "", UNTAGGED).otherwise(tag).alias("query_tag"),
        F.coalesce("warehouse_name", F.lit("unknown")).alias("warehouse_name"),
        F.coalesce("user_name", F.lit("unknown")).alias("user_name"),
        "environment",
        transformation_layer(F.col("dbt_model_path"), F.col("query_tag")).alias("layer"),
        (F.col("total_elapsed_time") / 1000.0).cast("double").alias("elapsed_seconds"),
        F.col("bytes_scanned").cast("bigint"),
        F.col("rows_produced").cast("bigint"),
        (
            F.coalesce("credits_used_cloud_services", F.lit(0.0))
            + F.coalesce("credits_used_compute", F.lit(0.0))
        ).cast("double").alias("credits_used"),
        F.col("start_time").cast("timestamp").alias("started_at_utc"),
        F.col("query_text"),
        F.col("execution_status"),
    )
    if newest_first:
        out = out.orderBy(F.col("started_at_utc").desc(), F.col("query_id").asc())
    return out


def log_view(log: DataFrame) -> DataFrame:
    """The published log columns."""
    return log.select(
        "query_id", "query_tag", "warehouse_name", "user_name", "environment",
        "layer", "elapsed_seconds", "bytes_scanned", "rows_produced",
        "credits_used", "started_at_utc",
    )


def clamped_credits() -> Column:
    return F.greatest(F.lit(0.0), F.coalesce(F.col("credits_used"), F.lit(0.0)))


def cost_attribution(log: DataFrame) -> DataFrame:
    """Query counts, time, bytes and credits for the total, each tag, each
    warehouse and each layer, with credit shares.

    Negative values are clamped to 0 per row.  One grouping-sets aggregate
    computes all four scopes in a single pass with map-side combining.
    """
    rows = log.select(
        "query_tag",
        "warehouse_name",
        "layer",
        F.greatest(F.lit(0.0), F.coalesce("elapsed_seconds", F.lit(0.0))).alias("e"),
        F.greatest(F.lit(0), F.coalesce("bytes_scanned", F.lit(0))).cast("bigint").alias("b"),
        clamped_credits().alias("c"),
    )
    g = rows.groupingSets(
        [[], ["query_tag"], ["warehouse_name"], ["layer"]],
        "query_tag",
        "warehouse_name",
        "layer",
    ).agg(
        F.count(F.lit(1)).cast("bigint").alias("query_count"),
        F.sum("e").cast("double").alias("elapsed_seconds"),
        F.sum("b").cast("bigint").alias("bytes_scanned"),
        F.sum("c").cast("double").alias("credits_used"),
        F.grouping_id().alias("_gid"),
    )
    scope = (
        F.when(F.col("_gid") == 7, "total")
        .when(F.col("_gid") == 3, "query_tag")
        .when(F.col("_gid") == 5, "warehouse")
        .otherwise("layer")
    )
    key = (
        F.when(F.col("_gid") == 7, F.lit("all"))
        .when(F.col("_gid") == 3, F.col("query_tag"))
        .when(F.col("_gid") == 5, F.col("warehouse_name"))
        .otherwise(F.col("layer"))
    )
    # The rolled-up result has one row per tag, warehouse and layer: small.
    total = F.max(F.when(F.col("_gid") == 7, F.col("credits_used"))).over(Window.partitionBy())
    return g.select(
        scope.alias("scope"),
        key.alias("scope_key"),
        "query_count",
        "elapsed_seconds",
        "bytes_scanned",
        "credits_used",
        F.when(total > 0, F.try_divide(F.col("credits_used"), total)).otherwise(0.0).cast("double").alias("credits_share"),
        F.try_divide(F.col("credits_used"), F.col("query_count")).cast("double").alias("avg_credits_per_query"),
    )


def tables_read(sql: Column) -> Column:
    """Distinct lower-case names with a dot that a query reads."""
    names = F.regexp_extract_all(sql, F.lit(TABLE_READ), F.lit(1))
    return F.array_distinct(F.filter(F.transform(names, F.lower), lambda name: name != ""))


def table_read_costs(log: DataFrame) -> DataFrame:
    """Queries, users, credits and last use of every table that queries read.

    A query's credits are shared equally among its tables; the null row holds
    the queries that read none, so credits add up to those of the log.
    """
    read = log.select("user_name", "credits_used", "started_at_utc", tables_read(F.col("query_text")).alias("tables"))
    return (
        read.select(
            "user_name",
            "started_at_utc",
            (F.col("credits_used") / F.greatest(F.size("tables"), F.lit(1))).alias("share"),
            F.explode_outer("tables").alias("table_name"),
        )
        .groupBy("table_name")
        .agg(
            F.count("*").alias("queries"),
            F.count_distinct("user_name").alias("users"),
            F.sum("share").alias("credits"),
            F.max("started_at_utc").alias("last_read_at"),
        )
    )


def top_expensive_queries(log: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most credit-expensive queries (unclamped credits, then
    elapsed time, then id)."""
    return (
        log.orderBy(
            F.col("credits_used").desc(),
            F.col("elapsed_seconds").desc(),
            F.col("query_id").asc(),
        )
        .limit(k)
        .select(
            "query_id", "query_tag", "warehouse_name", "layer",
            "elapsed_seconds", "bytes_scanned", "credits_used",
        )
    )


def month_window(log: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Log rows started in [start, end)."""
    return log.filter(
        (F.col("started_at_utc") >= F.lit(start).cast("timestamp"))
        & (F.col("started_at_utc") < F.lit(end).cast("timestamp"))
    )


def _metrics_long(attr: DataFrame, side: str) -> DataFrame:
    return attr.select(
        "scope",
        "scope_key",
        F.stack(
            F.lit(2),
            F.lit("credits_used"), F.col("credits_used"),
            F.lit("elapsed_seconds"), F.col("elapsed_seconds"),
        ).alias("metric", f"{side}_value"),
    )


def cost_regressions(
    current: DataFrame, baseline: DataFrame, limits: dict[str, float] | None = None
) -> DataFrame:
    """Growth beyond the limits from the baseline attribution to the current
    attribution, for totals, tags, layers and warehouses."""
    limits = DEFAULT_LIMITS if limits is None else limits
    j = _metrics_long(baseline, "baseline").join(
        _metrics_long(current, "current"), ["scope", "scope_key", "metric"]
    )
    limit = F.lit(None).cast("double")
    for metric, pct in limits.items():
        limit = F.when(F.col("metric") == metric, F.lit(float(pct))).otherwise(limit)
    j = j.withColumn("threshold_pct", limit).filter(F.col("baseline_value") > 0)
    change = F.try_divide(F.col("current_value") - F.col("baseline_value"), F.col("baseline_value")) * 100
    j = j.withColumn("change_pct", change.cast("double")).filter(
        F.col("change_pct") > F.col("threshold_pct")
    )
    severity = F.when(
        F.col("scope") != "total",
        F.least(F.lit(100.0), F.greatest(F.lit(0.0), 100 * F.col("change_pct") / F.col("threshold_pct"))),
    )
    return j.select(
        "scope",
        "scope_key",
        "metric",
        F.col("baseline_value").cast("double"),
        F.col("current_value").cast("double"),
        "change_pct",
        "threshold_pct",
        severity.cast("double").alias("severity"),
    )


def new_cost_tags(current: DataFrame, baseline: DataFrame) -> DataFrame:
    """Tags of the current attribution absent from the baseline's tags."""
    cur = current.filter(F.col("scope") == "query_tag")
    base = baseline.filter(F.col("scope") == "query_tag").select("scope_key")
    return cur.join(base, "scope_key", "left_anti").select(
        F.col("scope_key").alias("query_tag"), "query_count", "credits_used"
    )


def regression_gate(
    regressions: DataFrame, new_tags: DataFrame, max_new_tags: int = 0, check_new_tags: bool = True
) -> DataFrame:
    """One-row release verdict: blocked on any regression or on more new tags
    than allowed."""
    n_new = new_tags.agg(F.count(F.lit(1))).scalar()
    counts = regressions.agg(F.count(F.lit(1)).cast("bigint").alias("regression_count")).select(
        "regression_count", n_new.cast("bigint").alias("new_tag_count")
    )
    reg = F.col("regression_count") > 0
    new = F.lit(check_new_tags) & (F.col("new_tag_count") > max_new_tags)
    return counts.select(
        "regression_count",
        "new_tag_count",
        (reg | new).alias("blocked"),
        F.when(reg & new, "regressions_and_new_tags")
        .when(reg, "regressions")
        .when(new, "new_tags")
        .otherwise("none")
        .alias("reason"),
    )


def daily_spend(log: DataFrame) -> DataFrame:
    """Clamped credits per tag and UTC day; days without queries are absent."""
    return log.groupBy("query_tag", F.to_date("started_at_utc").alias("day")).agg(
        F.sum(clamped_credits()).cast("double").alias("spend")
    )


def cost_outliers(daily: DataFrame, z_limit: float = 3.0, fence_k: float = 1.5) -> DataFrame:
    """Is each tag's latest daily spend an outlier against its earlier days?

    A tag's days are bounded by the calendar, so its history is gathered as
    a sorted array of at most one value per day.
    """
    per_tag = daily.groupBy("query_tag").agg(
        F.max_by(F.struct("day", "spend"), "day").alias("last"),
        F.array_sort(F.collect_list(F.struct("day", "spend"))).alias("_days"),
    )
    hist = F.transform(
        F.filter(F.col("_days"), lambda d: d["day"] < F.col("last.day")), lambda d: d["spend"]
    )
    df = per_tag.select(
        "query_tag",
        F.col("last.day").alias("latest_day"),
        F.col("last.spend").alias("latest_spend"),
        F.array_sort(hist).alias("h"),
    ).withColumn("n", F.size("h"))
    n = F.col("n")
    # Divisions are guarded: a tag whose only day is its latest has no
    # history, and common subexpressions may be evaluated before the CASE.
    mean = F.try_divide(F.aggregate("h", F.lit(0.0), lambda a, x: a + x), n)
    sq = F.aggregate("h", F.lit(0.0), lambda a, x: a + (x - mean) * (x - mean))
    sd = F.sqrt(F.try_divide(sq, n - 1))
    # Rounding leaves a tiny deviation on equal values, so compare the ends.
    constant = F.array_min("h") == F.array_max("h")
    z = F.when((n < 2) | constant | sd.isNull(), F.lit(0.0)).otherwise(
        F.try_divide(F.col("latest_spend") - mean, sd)
    )
    q1 = exclusive_quantile(F.col("h"), n, 0.25)
    q3 = exclusive_quantile(F.col("h"), n, 0.75)
    iqr = q3 - q1
    lower = F.when(n >= 4, q1 - fence_k * iqr).when(n > 0, F.array_min("h"))
    upper = F.when(n >= 4, q3 + fence_k * iqr).when(n > 0, F.array_max("h"))
    smaller = F.size(F.filter("h", lambda x: x < F.col("latest_spend")))
    df = df.select(
        "query_tag",
        "latest_day",
        "latest_spend",
        n.cast("bigint").alias("history_days"),
        z.alias("_z"),
        lower.alias("_lo"),
        upper.alias("_hi"),
        (100.0 * smaller / (n + 1)).alias("_pr"),
    )
    status = (
        F.when(F.col("history_days") == 0, "insufficient-history")
        .when(
            (F.abs(F.col("_z")) > z_limit)
            | (F.col("latest_spend") < F.col("_lo"))
            | (F.col("latest_spend") > F.col("_hi")),
            "anomaly",
        )
        .otherwise("ok")
    )
    return df.select(
        "query_tag",
        "latest_day",
        F.col("latest_spend").cast("double"),
        "history_days",
        F.round("_z", 2).cast("double").alias("z_score"),
        F.round("_lo", 2).cast("double").alias("lower_fence"),
        F.round("_hi", 2).cast("double").alias("upper_fence"),
        F.round("_pr", 1).cast("double").alias("percentile_rank"),
        status.alias("status"),
    )


def cost_trend(daily: DataFrame) -> DataFrame:
    """Least-squares line of each tag's daily spend on its day position
    0..n-1 (gaps not counted); one day gives slope 0 and that spend."""
    pos = F.row_number().over(Window.partitionBy("query_tag").orderBy("day")) - 1
    ranked = daily.withColumn("pos", pos.cast("double"))
    g = ranked.groupBy("query_tag").agg(
        F.count(F.lit(1)).cast("bigint").alias("days"),
        F.regr_slope("spend", "pos").alias("_s"),
        F.regr_intercept("spend", "pos").alias("_i"),
        F.avg("spend").alias("_m"),
    )
    return g.select(
        "query_tag",
        "days",
        F.coalesce("_s", F.lit(0.0)).cast("double").alias("slope"),
        F.coalesce("_i", F.col("_m")).cast("double").alias("intercept"),
    )


def owner_of(tag: Column, owners: list[tuple[str, str]] | None = None) -> Column:
    """Owning team by the first matching tag prefix, case ignored."""
    owners = DEFAULT_OWNERS if owners is None else owners
    t = F.lower(tag)
    out = F.lit(UNOWNED)
    for prefix, team in reversed(owners):
        out = F.when(t.startswith(prefix.lower()), F.lit(team)).otherwise(out)
    return out


def budget_forecast(
    log: DataFrame,
    period_start: dt.date,
    period_days: int = 30,
    elapsed_days: int = 15,
    alert_pct: float = 80.0,
    owners: list[tuple[str, str]] | None = None,
    budgets: dict[str, float] | None = None,
) -> DataFrame:
    """Forecast each tag's period spend from its burn and trend and flag tags
    trending over their owner's budget.

    Each tag's series is densified to one value per elapsed day (0 for days
    without queries): at most ``elapsed_days`` rows per tag.
    """
    budgets = DEFAULT_BUDGETS if budgets is None else budgets
    end = period_start + dt.timedelta(days=elapsed_days)
    window = month_window(log, period_start, end)
    daily = daily_spend(window)
    tags = window.select("query_tag").distinct()
    grid = tags.select(
        "query_tag",
        F.posexplode(
            F.sequence(F.lit(period_start), F.lit(end - dt.timedelta(days=1)))
        ).alias("pos", "day"),
    )
    dense = grid.join(daily, ["query_tag", "day"], "left").select(
        "query_tag", F.col("pos").cast("double"), F.coalesce("spend", F.lit(0.0)).alias("spend")
    )
    g = dense.groupBy("query_tag").agg(
        F.sum("spend").alias("burn"),
        F.coalesce(F.regr_slope("spend", "pos"), F.lit(0.0)).alias("slope"),
        F.coalesce(F.regr_intercept("spend", "pos"), F.avg("spend")).alias("intercept"),
        F.count(F.lit(1)).alias("_pts"),
    )
    rate = F.when(F.col("slope") > 0, F.col("slope")).otherwise(F.col("burn") / elapsed_days)
    remaining = period_days - elapsed_days
    forecast = F.col("burn") + rate * remaining
    confidence = F.when(
        F.col("_pts") < 2, F.lit(0.75)
    ).otherwise(F.lit(min(0.95, 0.7 + 0.25 * elapsed_days / period_days)))
    pos_sum = period_days * (period_days - 1) / 2
    fitted = F.col("intercept") * period_days + F.col("slope") * pos_sum
    budget = F.lit(None).cast("double")
    owner = owner_of(F.col("query_tag"), owners)
    for team, amount in budgets.items():
        budget = F.when(owner == team, F.lit(float(amount))).otherwise(budget)
    out = g.select(
        "query_tag",
        owner.alias("owner"),
        F.col("burn").cast("double"),
        F.col("slope").cast("double"),
        forecast.cast("double").alias("forecast"),
        fitted.cast("double").alias("fitted_total"),
        confidence.cast("double").alias("confidence"),
        budget.alias("budget"),
    )
    return out.withColumn(
        "status",
        F.when(F.col("forecast") > alert_pct / 100.0 * F.col("budget"), "trending-over-budget").otherwise(
            "within-budget"
        ),
    )


def seasonal_factor(week: Column) -> Column:
    """1.25 in ISO weeks 42-52, 0.85 in weeks 1-4, else 1.0."""
    return F.when(week.between(42, 52), 1.25).when(week.between(1, 4), 0.85).otherwise(1.0)


def seasonal_spend(log: DataFrame) -> DataFrame:
    """Weekly clamped spend per tag with its seasonal factor."""
    g = log.groupBy(
        "query_tag", F.to_date(F.date_trunc("week", "started_at_utc")).alias("week_start")
    ).agg(F.sum(clamped_credits()).cast("double").alias("spend"))
    week = F.weekofyear("week_start")
    return g.select(
        "query_tag",
        "week_start",
        week.cast("int").alias("week_of_year"),
        "spend",
        seasonal_factor(week).cast("double").alias("seasonal_factor"),
    )


def project_prod_spend(log: DataFrame, multiplier: float = 5.0, trend: float = 0.5) -> DataFrame:
    """Project production spend per tag from its staging, ci and dev spend."""
    env = F.col("environment")
    g = log.groupBy("query_tag").agg(
        F.sum(F.when(env.isin("staging", "ci", "dev"), clamped_credits()).otherwise(0.0)).alias("staging_spend"),
        F.sum(F.when(env == "prod", clamped_credits()).otherwise(0.0)).alias("prod_spend"),
    )
    steady = (F.col("staging_spend") + trend) * multiplier
    return g.select(
        "query_tag",
        F.col("staging_spend").cast("double"),
        F.col("prod_spend").cast("double"),
        (F.col("staging_spend") * multiplier).cast("double").alias("estimated_prod_today"),
        steady.cast("double").alias("estimated_prod_steady_state"),
        F.least(
            F.lit(0.95),
            0.75 + 0.1 * abs(trend) / F.greatest(F.col("staging_spend"), F.lit(1.0)),
        ).cast("double").alias("confidence"),
        F.when(F.col("prod_spend") > 0, steady - F.col("prod_spend")).otherwise(0.0).cast("double").alias("delta_vs_prod"),
    )


def scan_savings(log: DataFrame, effort_hours: float = 2.0) -> DataFrame:
    """Queries scanning far more bytes than they return, or costly wide
    scans, ranked by estimated saving per hour of effort."""
    bpr = F.when(
        F.col("rows_produced") > 0, F.try_divide(F.col("bytes_scanned"), F.col("rows_produced"))
    ).otherwise(F.col("bytes_scanned").cast("double"))
    flagged = log.filter(F.col("bytes_scanned").isNotNull()).withColumn("bytes_per_row", bpr.cast("double"))
    flagged = flagged.filter(
        (F.col("bytes_per_row") > 1_000_000)
        | ((F.col("credits_used") >= 15) & (F.col("bytes_scanned") >= 100_000))
    ).select(
        "query_id",
        "query_tag",
        "bytes_per_row",
        "credits_used",
        (F.col("credits_used") / 2).cast("double").alias("estimated_savings"),
        F.lit(float(effort_hours)).alias("effort_hours"),
    ).withColumn(
        "roi", (F.col("estimated_savings") / F.greatest(F.col("effort_hours"), F.lit(1.0))).cast("double")
    )
    total = flagged.agg(F.sum("estimated_savings")).scalar()
    ranked = global_row_number(
        flagged, [F.col("roi").desc(), F.col("query_id").asc()], "roi_rank"
    )
    return ranked.select(
        *[c for c in ranked.columns if c != "roi_rank"],
        F.col("roi_rank").cast("int").alias("roi_rank"),
        total.cast("double").alias("total_savings"),
    )


def peer_scan_outliers(log: DataFrame, limit: float = 3.0) -> DataFrame:
    """Queries whose bytes per returned row sit far above their tag's
    median.  The median is exact and computed without gathering a tag's
    queries into one task, since one tag may hold a third of the log."""
    rows = log.filter((F.col("rows_produced") > 0) & F.col("bytes_scanned").isNotNull()).withColumn(
        "bytes_per_row", F.try_divide(F.col("bytes_scanned"), F.col("rows_produced")).cast("double")
    )
    med = group_median(rows, "query_tag", "bytes_per_row", "query_id").withColumnRenamed(
        "median", "peer_median"
    )
    j = rows.join(med, "query_tag")
    dev = (F.col("bytes_per_row") - F.col("peer_median")) / F.greatest(
        0.2 * F.col("peer_median"), F.lit(1.0)
    )
    return j.withColumn("deviation", dev.cast("double")).filter(F.col("deviation") > limit).select(
        "query_id",
        "query_tag",
        "bytes_per_row",
        F.col("peer_median").cast("double"),
        "deviation",
        F.least(F.lit(70.0), 10 * (F.col("deviation") - 2)).cast("double").alias("estimated_savings_pct"),
    )


def query_join_counts(log: DataFrame) -> DataFrame:
    """Explicit join phrases per query, in lower-cased text."""
    text = F.lower(F.coalesce("query_text", F.lit("")))
    pattern = "|".join(JOIN_PHRASES)
    return log.select(
        "query_id",
        "query_tag",
        F.regexp_count(text, F.lit(pattern)).cast("int").alias("join_count"),
    )


def backtest_gate_runs(runs: DataFrame, limits: dict[str, float] | None = None) -> DataFrame:
    """Judge every run of the release gate again by its own line's history.

    A run's baseline is the mean of the usable earlier runs of its release
    line: those with an ok or missing status and some credits or seconds.
    Without any, the fixed baseline that was in force applies.  The run should
    have been blocked if its credits or seconds grew beyond ``limits``.
    ``agrees`` is null where the gate recorded no verdict.

    Totals of whole days are summed up first, so a line's history is a short
    series of days plus the runs of one day, however many runs it has.
    """
    limits = DEFAULT_LIMITS if limits is None else limits
    ok = F.lower(F.trim(F.coalesce("report_status", F.lit("")))).isin("", "ok")
    usable = F.coalesce(ok & ((F.col("credits_used") > 0) | (F.col("elapsed_seconds") > 0)), F.lit(False))
    line = F.coalesce("release_line", F.lit(""))
    runs = runs.withColumns(
        {
            "_line": line,
            "_day": F.to_date("run_at"),
            "_second": F.unix_timestamp(F.col("run_at").cast("timestamp")),
            "_n": usable.cast("int"),
            "_c": F.when(usable, F.coalesce("credits_used", F.lit(0.0))).otherwise(0.0),
            "_e": F.when(usable, F.coalesce("elapsed_seconds", F.lit(0.0))).otherwise(0.0),
        }
    )
    sums = ["_n", "_c", "_e"]
    before_day = Window.partitionBy("_line").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = (
        runs.groupBy("_line", "_day")
        .agg(*[F.sum(c).alias(c) for c in sums])
        .select("_line", "_day", *[F.coalesce(F.sum(c).over(before_day), F.lit(0)).alias(f"{c}_days") for c in sums])
    )
    same_day = Window.partitionBy("_line", "_day").orderBy("_second").rangeBetween(Window.unboundedPreceding, -1)
    judged = runs.withColumns({f"{c}_today": F.coalesce(F.sum(c).over(same_day), F.lit(0)) for c in sums}).join(
        days, ["_line", "_day"]
    )
    n, credits, elapsed = (F.col(f"{c}_days") + F.col(f"{c}_today") for c in sums)
    base_credits = F.coalesce(F.try_divide(credits, n), F.col("baseline_credits"))
    base_elapsed = F.coalesce(F.try_divide(elapsed, n), F.col("baseline_elapsed_seconds"))

    def grows(value: str, base: Column, limit: float) -> Column:
        growth = F.try_divide(F.col(value) - base, base) * 100
        return F.coalesce((base > 0) & (growth > limit), F.lit(False))

    should = grows("credits_used", base_credits, limits["credits_used"]) | grows(
        "elapsed_seconds", base_elapsed, limits["elapsed_seconds"]
    )
    recorded = F.when(F.col("verdict_status") == "regression-detected", True).otherwise(
        F.coalesce("blocked", F.when(F.col("verdict_status").isNotNull(), False))
    )
    return judged.select(
        "gate_run_id",
        "release_line",
        "run_at",
        n.cast("bigint").alias("history_runs"),
        base_credits.alias("baseline_credits"),
        base_elapsed.alias("baseline_elapsed_seconds"),
        recorded.alias("recorded_blocked"),
        should.alias("backtest_blocked"),
        (recorded == should).alias("agrees"),
    )


def forecast_accuracy(alerted: DataFrame, regressed: DataFrame, z: float = 1.96) -> DataFrame:
    """Hits, false alarms and misses of budget alerts against regressed tags,
    with precision, recall, Wilson intervals and the gap; one row."""
    a = alerted.select(F.col("query_tag").alias("t"), F.lit(True).alias("a")).distinct()
    r = regressed.select(F.col("query_tag").alias("t"), F.lit(True).alias("r")).distinct()
    j = a.join(r, "t", "full")
    c = j.agg(
        F.count_if(F.col("a") & F.col("r")).cast("bigint").alias("hits"),
        F.count_if(F.col("a") & F.col("r").isNull()).cast("bigint").alias("false_alarms"),
        F.count_if(F.col("r") & F.col("a").isNull()).cast("bigint").alias("misses"),
    )
    pn = F.col("hits") + F.col("false_alarms")
    rn = F.col("hits") + F.col("misses")
    precision = F.when(pn > 0, F.try_divide(F.col("hits"), pn))
    recall = F.when(rn > 0, F.try_divide(F.col("hits"), rn))
    c = c.withColumn("precision", precision.cast("double")).withColumn("recall", recall.cast("double"))
    p_lo, p_hi = wilson_interval(F.col("precision"), pn.cast("double"), z)
    r_lo, r_hi = wilson_interval(F.col("recall"), rn.cast("double"), z)
    return c.select(
        "hits",
        "false_alarms",
        "misses",
        "precision",
        "recall",
        p_lo.cast("double").alias("precision_low"),
        p_hi.cast("double").alias("precision_high"),
        r_lo.cast("double").alias("recall_low"),
        r_hi.cast("double").alias("recall_high"),
        F.when(
            F.col("precision").isNotNull() & F.col("recall").isNotNull(),
            100 * (1 - F.least("precision", "recall")),
        ).cast("double").alias("gap"),
    )


def tag_review(log: DataFrame, forecast: DataFrame, projection: DataFrame, savings: DataFrame) -> DataFrame:
    """One row per query tag with its budget forecast, its distance from the
    projected production spend and what its wasteful scans could save.

    Every input is summed to one row per tag before they meet.
    """
    flagged = savings.groupBy("query_tag").agg(
        F.count("*").alias("flagged_queries"), F.sum("estimated_savings").alias("potential_savings")
    )
    return (
        log.select("query_tag")
        .distinct()
        .join(forecast.select("query_tag", "owner", "forecast", F.col("status").alias("budget_status")), "query_tag", "left")
        .join(projection.select("query_tag", "delta_vs_prod"), "query_tag", "left")
        .join(flagged, "query_tag", "left")
        .fillna(0, ["flagged_queries", "potential_savings"])
    )


def runbook_entries(savings: DataFrame) -> DataFrame:
    """One entry to work through for every wasteful query, best return first."""
    return savings.orderBy("roi_rank").select(
        "query_id",
        "query_tag",
        F.col("estimated_savings").alias("expected_saving"),
        "effort_hours",
        F.col("roi").alias("return_per_hour"),
        F.lit("ready-for-review").alias("status"),
    )
