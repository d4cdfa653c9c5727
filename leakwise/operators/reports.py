"""Governed BI templates, dashboard query packs and the executive brief.

Every template is a function returning a lazy DataFrame; filters are
applied before grouping and results are ordered on their keys, so a row cap
always keeps the same rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Default row cap of the governed templates.
MAX_ROWS = 5000

#: Keyword routes of analytics questions, first hit wins.
QUESTION_ROUTES = [
    ("Public Sector Monthly Overview", ["public sector", "government", "federal", "municipal"]),
    ("Pipeline Velocity", ["velocity", "stage"]),
    ("Sales Team Performance", ["team", "agent", "manager"]),
    ("Leakage Reason Analysis", ["leak", "loss", "stalled"]),
]
DEFAULT_ROUTE = "Executive Monthly Overview"

MONTHLY_COLUMNS = [
    "metric_month",
    "regional_office",
    "total_opportunities",
    "won_opportunities",
    "lost_opportunities",
    "win_rate",
    "leakage_ratio",
    "avg_cycle_days",
    "avg_stage_age_days",
]


def _office_filter(df: DataFrame, offices: Sequence[str] | None) -> DataFrame:
    if offices:
        return df.filter(F.col("regional_office").isin(list(offices)))
    return df


def _capped(df: DataFrame, limit: int | None) -> DataFrame:
    return df if limit is None else df.limit(limit)


def monthly_overview(
    overview: DataFrame,
    as_of: dt.date,
    offices: Sequence[str] | None = None,
    start: dt.date | None = None,
    end: dt.date | None = None,
    limit: int | None = MAX_ROWS,
) -> DataFrame:
    """Office-month KPIs filtered by offices and an inclusive date range
    (default: the 90 days up to ``as_of``), ordered and capped."""
    start = start or as_of - dt.timedelta(days=90)
    end = end or as_of
    df = _office_filter(overview, offices).filter(
        F.col("metric_month").between(F.lit(start), F.lit(end))
    )
    return _capped(
        df.select(*MONTHLY_COLUMNS)
        .orderBy(F.col("metric_month").asc(), F.col("regional_office").asc()),
        limit,
    )


def team_performance(
    scorecard: DataFrame, offices: Sequence[str] | None = None, limit: int | None = MAX_ROWS
) -> DataFrame:
    """Scorecard rows of the chosen offices, by agent, manager and office."""
    return _capped(
        _office_filter(scorecard, offices)
        .orderBy(
            F.col("sales_agent").asc_nulls_first(),
            F.col("manager").asc_nulls_first(),
            F.col("regional_office").asc_nulls_first(),
        ),
        limit,
    )


def leakage_reasons(
    fact: DataFrame, offices: Sequence[str] | None = None, limit: int | None = MAX_ROWS
) -> DataFrame:
    """Leakage points by reason and office with mean stage age."""
    df = _office_filter(fact.filter(F.col("is_leakage_point")), offices)
    return _capped(
        df.groupBy("leakage_reason", "regional_office")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("leakage_events"),
            F.avg("current_stage_age_days").cast("double").alias("avg_stage_age_days"),
        )
        .orderBy(F.col("leakage_reason").asc(), F.col("regional_office").asc_nulls_first()),
        limit,
    )


def pipeline_velocity(
    fact: DataFrame, offices: Sequence[str] | None = None, limit: int | None = MAX_ROWS
) -> DataFrame:
    """Leads by stage-age bucket and office with mean total cycle days."""
    df = _office_filter(fact, offices)
    return _capped(
        df.groupBy("stage_age_bucket", "regional_office")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("opportunities"),
            F.avg("total_cycle_days").cast("double").alias("avg_total_cycle_days"),
        )
        .orderBy(F.col("stage_age_bucket").asc(), F.col("regional_office").asc_nulls_first()),
        limit,
    )


def months_back(as_of: dt.date, months: int) -> dt.date:
    """First day of ``as_of``'s month minus ``months`` months."""
    total = as_of.year * 12 + (as_of.month - 1) - months
    return dt.date(total // 12, total % 12 + 1, 1)


def trailing_kpis(overview: DataFrame, as_of: dt.date, months: int = 12) -> DataFrame:
    """Office-month KPIs from ``months`` months before the current month,
    rates rounded to 4 places and days to 2 (half away from zero)."""
    start = months_back(as_of, months)
    return (
        overview.filter(F.col("metric_month") >= F.lit(start))
        .select(
            "metric_month",
            "regional_office",
            "total_opportunities",
            "won_opportunities",
            "lost_opportunities",
            "leakage_points",
            F.round("win_rate", 4).alias("win_rate"),
            F.round("leakage_ratio", 4).alias("leakage_ratio"),
            F.round("avg_cycle_days", 2).alias("avg_cycle_days"),
            F.round("avg_stage_age_days", 2).alias("avg_stage_age_days"),
        )
        .orderBy(F.col("metric_month").desc(), F.col("regional_office").asc())
    )


def prolonged_stage_age(overview: DataFrame, as_of: dt.date, days: float = 10) -> DataFrame:
    """Office-months of the last six months with mean stage age above
    ``days``, oldest age first."""
    return (
        overview.filter(
            (F.col("metric_month") >= F.lit(months_back(as_of, 6)))
            & (F.col("avg_stage_age_days") > days)
        )
        .select("regional_office", "metric_month", "avg_stage_age_days", "leakage_ratio")
        .orderBy(
            F.col("avg_stage_age_days").desc(),
            F.col("metric_month").asc(),
            F.col("regional_office").asc(),
        )
    )


def leakage_by_month(overview: DataFrame, as_of: dt.date) -> DataFrame:
    """Leakage per office-month of the last six months."""
    return (
        overview.filter(F.col("metric_month") >= F.lit(months_back(as_of, 6)))
        .select(
            "metric_month", "regional_office", "leakage_points",
            "total_opportunities", "leakage_ratio",
        )
        .orderBy(
            F.col("metric_month").desc(),
            F.col("leakage_ratio").desc(),
            F.col("regional_office").asc(),
        )
    )


def win_rate_by_month(overview: DataFrame, as_of: dt.date) -> DataFrame:
    """Wins and win rate per office-month of the last six months."""
    return (
        overview.filter(F.col("metric_month") >= F.lit(months_back(as_of, 6)))
        .select(
            "metric_month", "regional_office", "won_opportunities",
            "total_opportunities", "win_rate",
        )
        .orderBy(
            F.col("metric_month").desc(),
            F.col("win_rate").desc(),
            F.col("regional_office").asc(),
        )
    )


def distinct_offices(overview: DataFrame) -> DataFrame:
    """Sorted distinct non-null offices."""
    return (
        overview.select("regional_office")
        .filter(F.col("regional_office").isNotNull())
        .distinct()
        .orderBy("regional_office")
    )


def _unweighted(col: str) -> Column:
    return F.avg(col).cast("double").alias(col)


def monthly_trend(overview: DataFrame) -> DataFrame:
    """Per month: summed volume and unweighted office means of the KPIs."""
    return (
        overview.groupBy("metric_month")
        .agg(
            F.sum("total_opportunities").cast("bigint").alias("total_opportunities"),
            _unweighted("win_rate"),
            _unweighted("leakage_ratio"),
            _unweighted("avg_cycle_days"),
        )
        .orderBy("metric_month")
    )


def executive_brief(overview: DataFrame) -> DataFrame:
    """Latest month against the previous month present: volume, unweighted
    KPI means and their changes, in exactly one row.

    The overview is first reduced to one row per month; the ordered lag
    that finds the previous month then runs over a few dozen rows.
    """
    months = overview.groupBy("metric_month").agg(
        F.sum("total_opportunities").cast("bigint").alias("total"),
        F.coalesce(F.avg("win_rate"), F.lit(0.0)).alias("wr"),
        F.coalesce(F.avg("leakage_ratio"), F.lit(0.0)).alias("lr"),
        F.avg("avg_cycle_days").alias("cyc"),
    )
    rec = F.struct("metric_month", "total", "wr", "lr", "cyc")
    paired = months.select(
        "metric_month",
        rec.alias("l"),
        F.lag(rec).over(Window.orderBy("metric_month")).alias("p"),
    )
    last = paired.agg(F.max_by(F.struct("l", "p"), "metric_month").alias("b"))
    l, p = F.col("b.l"), F.col("b.p")
    return last.select(
        l["metric_month"].alias("latest_month"),
        p["metric_month"].alias("previous_month"),
        F.coalesce(l["total"], F.lit(0)).cast("bigint").alias("total_opportunities"),
        F.coalesce(l["wr"], F.lit(0.0)).cast("double").alias("win_rate"),
        F.coalesce(l["lr"], F.lit(0.0)).cast("double").alias("leakage_ratio"),
        l["cyc"].cast("double").alias("avg_cycle_days"),
        (l["total"] - p["total"]).cast("bigint").alias("volume_delta"),
        ((l["wr"] - p["wr"]) * 100).cast("double").alias("win_rate_delta_pp"),
        ((l["lr"] - p["lr"]) * 100).cast("double").alias("leakage_delta_pp"),
        (l["cyc"] - p["cyc"]).cast("double").alias("cycle_delta_days"),
    )


def office_actions(overview: DataFrame) -> DataFrame:
    """Recommended action per office for the latest month, with the change
    in leakage against the office's previous row.

    The lag runs per office over its months (bounded by the calendar); the
    latest month is a one-row aggregate joined back by broadcast.
    """
    w = Window.partitionBy("regional_office").orderBy("metric_month")
    with_prev = overview.withColumn("_prev_lr", F.lag("leakage_ratio").over(w))
    latest = overview.agg(F.max("metric_month").alias("_latest"))
    cur = with_prev.join(
        F.broadcast(latest), F.col("metric_month") == F.col("_latest")
    )
    decided = F.col("won_opportunities") + F.col("lost_opportunities")
    intervene = (
        (F.col("leakage_ratio") >= 0.5)
        | (F.col("win_rate") <= 0.25)
        | (F.col("avg_cycle_days") >= 60)
    )
    action = (
        F.when(decided < 3, "Insufficient Data")
        .when(F.coalesce(intervene, F.lit(False)), "Intervene")
        .otherwise("Monitor")
    )
    return cur.select(
        "regional_office",
        "metric_month",
        "total_opportunities",
        "win_rate",
        "leakage_ratio",
        "avg_cycle_days",
        ((F.col("leakage_ratio") - F.col("_prev_lr")) * 100).cast("double").alias("leakage_change_pp"),
        action.alias("action"),
    ).orderBy(F.col("leakage_ratio").desc(), F.col("regional_office").asc())


def top_leaking_offices(actions: DataFrame, k: int = 8) -> DataFrame:
    """The ``k`` offices with the highest leakage ratio in the latest month."""
    return (
        actions.orderBy(F.col("leakage_ratio").desc(), F.col("regional_office").asc())
        .limit(k)
        .select("regional_office", "leakage_ratio", "win_rate", "action")
    )


def selection_kpis(selection: DataFrame) -> DataFrame:
    """Headline KPIs over a selected set of overview rows: summed volume,
    unweighted means; zero rates and null cycle for an empty selection."""
    return selection.agg(
        F.coalesce(F.sum("total_opportunities"), F.lit(0)).cast("bigint").alias("total_opportunities"),
        F.coalesce(F.avg("win_rate"), F.lit(0.0)).cast("double").alias("win_rate"),
        F.coalesce(F.avg("leakage_ratio"), F.lit(0.0)).cast("double").alias("leakage_ratio"),
        F.avg("avg_cycle_days").cast("double").alias("avg_cycle_days"),
    )


def route_questions(prompts: DataFrame, offices: DataFrame) -> DataFrame:
    """Route each logged question to a governed template by keywords and
    list the offices it names, in office order.

    The office list is the distinct offices of the overview: a handful of
    values, aggregated into one array and broadcast to every prompt.
    """
    text = F.lower(F.coalesce(F.col("prompt"), F.lit("")))
    route = F.lit(DEFAULT_ROUTE)
    for name, words in reversed(QUESTION_ROUTES):
        hit = F.lit(False)
        for wd in words:
            hit = hit | text.contains(wd)
        route = F.when(hit, F.lit(name)).otherwise(route)
    office_list = offices.agg(
        F.array_sort(F.collect_list("regional_office"))
    ).scalar()
    with_offices = prompts.select(
        "prompt_id",
        route.alias("template_key"),
        text.alias("_text"),
        F.coalesce(office_list, F.array().cast("array<string>")).alias("_offices"),
    )
    named = F.filter(F.col("_offices"), lambda o: F.col("_text").contains(F.lower(o)))
    return with_offices.select(
        F.col("prompt_id").cast("bigint"),
        "template_key",
        named.alias("named_offices"),
    )
