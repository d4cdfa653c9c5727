"""How the funnel moves over time: spread of stage ages, lead cohorts, sales
activity between extracts, and what campaigns earned."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leakwise.operators.marts import office_or_unknown
from leakwise.operators.stitching import deal_stage_rank


def _month(day: Column) -> Column:
    return F.trunc(day, "month").cast("date")


def velocity_quartiles(fact: DataFrame) -> DataFrame:
    """Quartiles of stage age and cycle days per office and month.

    A quartile is the value at rank p(n + 1), interpolated and clamped to the
    ends; nulls are left out.  Leads are first counted by value, so ranks are
    found among the distinct day counts, however many leads a month holds.
    """
    measures = {"stage_age": "current_stage_age_days", "cycle": "total_cycle_days"}
    values = [F.struct(F.lit(m).alias("measure"), F.col(c).cast("double").alias("value")) for m, c in measures.items()]
    group = ["regional_office", "metric_month"]
    counted = (
        fact.select(
            office_or_unknown(F.col("regional_office")).alias("regional_office"),
            _month(F.coalesce("engaged_at", "lead_created_at")).alias("metric_month"),
            F.explode(F.array(*values)).alias("m"),
        )
        .groupBy(*group, "m.measure", "m.value")
        .agg(F.count("*").alias("leads"))
        .withColumn("leads", F.when(F.col("value").isNotNull(), F.col("leads")).otherwise(0))
    )
    same = Window.partitionBy(*group, "measure")
    ranked = counted.withColumns(
        {"n": F.sum("leads").over(same), "upto": F.sum("leads").over(same.orderBy(F.col("value").asc_nulls_last()))}
    )
    quartiles = []
    for name, p in [("q1", 0.25), ("median", 0.5), ("q3", 0.75)]:
        rank = p * (F.col("n") + 1)
        low, high = [
            F.min(F.when(F.col("upto") >= F.greatest(F.least(r, F.col("n")), F.lit(1)), F.col("value")))
            for r in (F.floor(rank), F.ceil(rank))
        ]
        part = F.max(rank - F.floor(rank))
        quartiles.append((low + part * (high - low)).alias(name))
    found = ranked.groupBy(*group, "measure").agg(F.max("n").alias("leads"), *quartiles)
    return found.groupBy(*group).agg(
        *[
            F.max(F.when(F.col("measure") == m, F.col(c))).alias(f"{m}_{c}")
            for m in measures
            for c in ["leads", "q1", "median", "q3"]
        ]
    )


def lead_cohort_progression(fact: DataFrame, last_month: dt.date) -> DataFrame:
    """Per month of lead creation and months since: how many leads are
    engaged, won or lost by then, and the value of the deals won.

    A deal shared by several leads of a cohort adds its value once.  Leads are
    first summed per cohort and deal, then per cohort and month; running
    totals pass over months only.
    """
    cohort = _month(F.col("lead_created_at"))

    def since(day: str) -> Column:
        months = F.months_between(_month(F.col(day)), F.col("cohort_month")).cast("int")
        return F.when(months < 0, 0).otherwise(months)  # stays null without a date

    deals = (
        fact.withColumn("cohort_month", cohort)
        .groupBy("cohort_month", "opportunity_id", "deal_stage", "close_value", since("engaged_at").alias("engaged_after"),
                 since("closed_at").alias("closed_after"))
        .agg(F.count("*").alias("leads"))
    )
    return _running_cohorts(deals, last_month)


def _running_cohorts(deals: DataFrame, last_month: dt.date) -> DataFrame:
    leads, stage = F.col("leads"), F.col("deal_stage")
    nothing = F.lit(0).cast("bigint")

    def event(after: Column, engaged=nothing, won=nothing, lost=nothing, value=F.lit(0.0)) -> Column:
        return F.struct(
            after.alias("months_since"), engaged.alias("engaged"), won.alias("won"), lost.alias("lost"), value.alias("won_value")
        )

    is_won = stage.eqNullSafe("Won")
    events = F.array(
        event(F.col("engaged_after"), engaged=leads),
        event(
            F.col("closed_after"),
            won=F.when(is_won, leads).otherwise(0),
            lost=F.when(stage.eqNullSafe("Lost"), leads).otherwise(0),
            value=F.when(is_won, F.coalesce("close_value", F.lit(0.0))).otherwise(0.0),
        ),
    )
    sums = ["engaged", "won", "lost", "won_value"]
    monthly = (
        deals.select("cohort_month", F.explode(events).alias("e"))
        .select("cohort_month", "e.*")
        .groupBy("cohort_month", "months_since")
        .agg(*[F.sum(c).alias(c) for c in sums])
    )
    months = F.months_between(F.lit(last_month), F.col("cohort_month")).cast("int")
    grid = (
        deals.groupBy("cohort_month")
        .agg(F.sum("leads").alias("leads"))
        .filter(F.col("cohort_month") <= F.lit(last_month))
        .select("cohort_month", "leads", F.explode(F.sequence(F.lit(0), months)).alias("months_since"))
    )
    so_far = Window.partitionBy("cohort_month").orderBy("months_since")
    running = {c: F.sum(F.coalesce(c, F.lit(0))).over(so_far) for c in sums}
    return grid.join(monthly, ["cohort_month", "months_since"], "left").withColumns(running).select(
        "cohort_month",
        "months_since",
        "leads",
        "engaged",
        "won",
        "lost",
        (F.col("engaged") / F.col("leads")).alias("engaged_rate"),
        (F.col("won") / F.col("leads")).alias("won_rate"),
        "won_value",
    )


def sales_activity(opportunities: DataFrame) -> DataFrame:
    """Deals created, progressed, closed and removed per agent from each
    extract to the next.

    Each deal row stands for itself in its own extract and as the earlier
    state in the following one, so one grouping by extract and deal compares
    all extracts.
    """
    by_date = Window.orderBy("extract_date")  # one row per extract
    dates = opportunities.select("extract_date").distinct().select(
        "extract_date",
        F.lag("extract_date").over(by_date).isNotNull().alias("compared"),
        F.lead("extract_date").over(by_date).alias("following"),
    )
    stage = F.col("deal_stage")
    deal = F.struct(
        deal_stage_rank(stage).alias("rank"),
        F.coalesce(stage.isin("Won", "Lost"), F.lit(False)).alias("closed"),
        stage.eqNullSafe("Won").alias("won"),
        F.coalesce("close_value", F.lit(0.0)).alias("value"),
        "sales_agent",
    )
    views = F.array(
        F.struct(F.when(F.col("compared"), F.col("extract_date")).alias("at"), deal.alias("now"), F.lit(None).alias("before")),
        F.struct(F.col("following").alias("at"), F.lit(None).alias("now"), deal.alias("before")),
    )
    changes = (
        opportunities.join(F.broadcast(dates), "extract_date")
        .select("opportunity_id", F.explode(views).alias("v"))
        .filter("v.at is not null")
        .groupBy(F.col("v.at").alias("extract_date"), "opportunity_id")
        .agg(F.max("v.now").alias("now"), F.max("v.before").alias("before"))
    )
    now, before = F.col("now").isNotNull(), F.col("before").isNotNull()
    closed = now & F.col("now.closed") & ~F.coalesce("before.closed", F.lit(False))
    return (
        changes.groupBy("extract_date", F.when(now, F.col("now.sales_agent")).otherwise(F.col("before.sales_agent")).alias("sales_agent"))
        .agg(
            F.count_if(now & ~before).alias("created"),
            F.count_if(now & before & (F.col("now.rank") > F.col("before.rank"))).alias("progressed"),
            F.count_if(closed).alias("closed"),
            F.count_if(before & ~now).alias("removed"),
            F.sum(F.when(closed & F.col("now.won"), F.col("now.value")).otherwise(0.0)).alias("won_value"),
        )
        .filter("created + progressed + closed + removed > 0")
    )


def campaign_revenue(fact: DataFrame, spend: DataFrame) -> DataFrame:
    """Value of won deals shared equally among their leads, per campaign,
    beside what the campaign cost.  Null and empty campaigns are one."""
    campaign = F.nullif(F.col("utm_campaign"), F.lit("")).alias("utm_campaign")
    deals = (
        fact.filter(F.col("deal_stage") == "Won")
        .groupBy("opportunity_id", campaign)
        .agg(F.count("*").alias("won_leads"), F.max(F.coalesce("close_value", F.lit(0.0))).alias("value"))
        .withColumn("share", F.col("won_leads") / F.sum("won_leads").over(Window.partitionBy("opportunity_id")))
    )
    earned = deals.select(
        "utm_campaign",
        "won_leads",
        F.col("share").alias("attributed_deals"),
        (F.col("share") * F.col("value")).alias("attributed_value"),
        F.lit(None).cast("double").alias("marketing_spend"),
    )
    spent = spend.distinct().select(
        campaign,
        F.lit(0).cast("bigint").alias("won_leads"),
        F.lit(0.0).alias("attributed_deals"),
        F.lit(0.0).alias("attributed_value"),
        "marketing_spend",
    )
    sums = ["won_leads", "attributed_deals", "attributed_value", "marketing_spend"]
    both = earned.unionByName(spent).groupBy("utm_campaign").agg(*[F.sum(c).alias(c) for c in sums])
    worth = F.when(F.col("marketing_spend") > 0, F.try_divide("attributed_value", "marketing_spend"))
    return both.withColumn("return_on_spend", worth)


def restated_kpis(overviews: DataFrame) -> DataFrame:
    """Change of each office-month's KPIs since the extract before.

    ``overviews`` holds the overview of every extract with ``extract_date``
    and ``previous_extract``.  An office-month that the previous build lacks
    has no change.
    """
    history = Window.partitionBy("regional_office", "metric_month").orderBy("extract_date")
    follows = F.lag("extract_date").over(history) == F.col("previous_extract")
    kpis = {"total_opportunities": "total_change", "win_rate": "win_rate_change", "leakage_ratio": "leakage_ratio_change"}
    return overviews.select(
        "extract_date",
        "regional_office",
        "metric_month",
        "total_opportunities",
        "won_opportunities",
        "win_rate",
        "leakage_ratio",
        *[F.when(follows, F.col(k) - F.lag(k).over(history)).alias(name) for k, name in kpis.items()],
    )
