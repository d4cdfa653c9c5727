"""What open deals are likely to bring, what moved the KPIs, and which leads
changed from one build of the funnel to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leakwise.operators.marts import office_or_unknown
from leakwise.operators.staging import latest_extract, one_per_key

HORIZON_DAYS = 30
DRIVER_DIMENSIONS = ["regional_office", "product", "sector", "utm_source"]
FEED_COLUMNS = ["account", "opportunity_id", "deal_stage", "close_value", "leakage_reason"]


def win_chances(deals: DataFrame, horizon: int = HORIZON_DAYS) -> DataFrame:
    """(extract_date, day, chance): how likely a deal that has been open for
    ``day`` days is won within the next ``horizon`` days.

    ``deals`` has extract_date, deal_stage, age (days since engagement) and
    cycle_days.  The chance is the share of winners among the extract's deals
    that were still open at that age and were engaged long enough ago to have
    shown the outcome.  Each deal is such a peer for all ages up to a day of
    its own, so running totals over days replace a comparison of deals.
    """
    closed = F.col("deal_stage").isin("Won", "Lost")
    seen = F.col("age") - horizon
    won = (F.col("deal_stage") == "Won").cast("int")
    peer_until = F.when(closed, F.least("cycle_days", seen)).otherwise(seen)
    nothing = F.lit(0)
    events = F.array(
        F.struct(peer_until.alias("day"), F.lit(1).alias("peers"), won.alias("winners")),
        # A win later than the horizon isn't one yet for the youngest ages.
        F.struct(F.least(F.col("cycle_days") - horizon, seen).alias("day"), nothing.alias("peers"), (-won).alias("winners")),
        F.struct(F.when(~closed, F.col("age")).alias("day"), nothing.alias("peers"), nothing.alias("winners")),
    )
    known = deals.filter((F.col("deal_stage") == "Engaging") | (closed & F.col("cycle_days").isNotNull()))
    daily = (
        known.select("extract_date", F.explode(events).alias("e"))
        .filter("e.day >= 0")
        .groupBy("extract_date", "e.day")
        .agg(F.sum("e.peers").alias("peers"), F.sum("e.winners").alias("winners"))
    )
    later = Window.partitionBy("extract_date").orderBy(F.desc("day"))
    share = F.try_divide(F.sum("winners").over(later), F.sum("peers").over(later))
    return daily.select("extract_date", "day", F.coalesce(share, F.lit(0.0)).alias("chance"))


def open_pipeline_forecast(
    opportunities: DataFrame, products: DataFrame, teams: DataFrame, horizon: int = HORIZON_DAYS
) -> DataFrame:
    """Deals and value that each office's open deals should bring within
    ``horizon`` days of every extract, beside what they did bring.

    The actual figures come from the latest extract; they are null for
    extracts whose horizon it doesn't cover yet.
    """
    day = F.col("extract_date")
    deals = (
        opportunities.dropDuplicates(["extract_date", "opportunity_id"])
        .withColumn("age", F.datediff(day, "engage_date"))
        .withColumn("cycle_days", F.datediff("close_date", "engage_date"))
    )
    won = (
        latest_extract(opportunities)
        .filter("deal_stage = 'Won' and opportunity_id is not null")
        .dropDuplicates(["opportunity_id"])
        .select("opportunity_id", F.col("close_date").alias("won_on"), F.col("close_value").alias("won_value"))
    )
    offices = one_per_key(teams.select("sales_agent", "regional_office"), "sales_agent")
    prices = one_per_key(products.select("product", "sales_price"), "product")
    in_time = F.col("won_on").between(day, F.date_add(day, horizon - 1))
    groups = (
        deals.filter("deal_stage = 'Engaging' and age >= 0")
        .select("extract_date", "opportunity_id", "sales_agent", "product", "age")
        .join(won, "opportunity_id", "left")
        .join(F.broadcast(offices), "sales_agent", "left")
        .join(F.broadcast(prices), "product", "left")
        .groupBy("extract_date", office_or_unknown(F.col("regional_office")).alias("regional_office"), F.col("age").alias("day"))
        .agg(
            F.count("*").alias("deals"),
            F.sum(F.coalesce("sales_price", F.lit(0.0))).alias("price"),
            F.count_if(in_time).alias("won"),
            F.sum(F.when(in_time, F.coalesce("won_value", F.lit(0.0))).otherwise(0.0)).alias("value"),
        )
    )
    covered = F.date_add(day, horizon) <= opportunities.agg(F.max("extract_date")).scalar()
    return (
        groups.join(win_chances(deals, horizon), ["extract_date", "day"])
        .groupBy("extract_date", "regional_office")
        .agg(
            F.sum("deals").alias("open_deals"),
            F.sum(F.col("deals") * F.col("chance")).alias("expected_deals"),
            F.sum(F.col("price") * F.col("chance")).alias("expected_value"),
            F.sum("won").alias("actual_deals"),
            F.sum("value").alias("actual_value"),
        )
        .withColumn("actual_deals", F.when(covered, F.col("actual_deals")))
        .withColumn("actual_value", F.when(covered, F.col("actual_value")))
    )


def kpi_change_drivers(fact: DataFrame) -> DataFrame:
    """How much each office, product, sector and source moved the win rate
    and the leakage ratio from one month to the next, in percentage points.

    The rate effect is what its own rate changed, the mix effect what its
    share of all leads did; together they add up to the whole change.  Leads
    are counted once by month and value; everything else is over those counts.
    """
    month = F.trunc(F.coalesce("engaged_at", "lead_created_at"), "month").cast("date")
    values = [F.struct(F.lit(d).alias("dimension"), F.coalesce(d, F.lit("Unknown")).alias("dimension_value")) for d in DRIVER_DIMENSIONS]
    counts = (
        fact.select(
            month.alias("month"),
            (F.col("deal_stage") == "Won").alias("won"),
            F.col("is_leakage_point").alias("leaks"),
            F.explode(F.array(*values)).alias("d"),
        )
        .filter("month is not null")
        .groupBy("month", "d.dimension", "d.dimension_value")
        .agg(F.count("*").alias("n"), F.count_if("won").alias("win_rate"), F.count_if("leaks").alias("leakage_ratio"))
    )
    # One row a month.
    months = counts.select("month").distinct()
    months = months.select("month", F.lead("month").over(Window.orderBy("month")).alias("next"))
    metric = F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).alias("hits")) for m in ("win_rate", "leakage_ratio")]))
    side = F.explode(F.array(F.struct(F.col("month").alias("m"), F.lit(1).alias("now")), F.struct(F.col("next").alias("m"), F.lit(0).alias("now"))))
    sides = (
        counts.join(F.broadcast(months), "month")
        .select("dimension", "dimension_value", "n", side.alias("s"), "win_rate", "leakage_ratio")
        .select("*", metric.alias("k"))
        .filter("s.m is not null")
    )

    def total(column: str, now: int):
        return F.sum(F.when(F.col("s.now") == now, F.col(column)).otherwise(0))

    figures = [total("n", 0).alias("n0"), total("n", 1).alias("n1"), total("k.hits", 0).alias("h0"), total("k.hits", 1).alias("h1")]
    group = [F.col("s.m").alias("metric_month"), F.col("k.metric").alias("metric"), "dimension"]
    each = sides.groupBy(*group, "dimension_value").agg(*figures)
    whole = each.groupBy("metric_month", "metric", "dimension").agg(*[F.sum(c).alias(f"all_{c}") for c in ("n0", "n1", "h0", "h1")])
    w0, w1 = F.col("n0") / F.col("all_n0"), F.col("n1") / F.col("all_n1")
    own0, own1 = F.try_divide("h0", "n0"), F.try_divide("h1", "n1")
    r0, r1 = F.coalesce(own0, own1), F.coalesce(own1, own0)
    mean = (F.col("all_h0") / F.col("all_n0") + F.col("all_h1") / F.col("all_n1")) / 2
    return (
        each.join(F.broadcast(whole.filter("all_n0 > 0")), ["metric_month", "metric", "dimension"])
        .select(
            "metric_month",
            "metric",
            "dimension",
            "dimension_value",
            F.round(100 * (w0 + w1) / 2 * (r1 - r0), 6).alias("rate_effect"),
            F.round(100 * (w1 - w0) * ((r0 + r1) / 2 - mean), 6).alias("mix_effect"),
        )
    )


def funnel_changes(build: DataFrame, previous: DataFrame | None) -> DataFrame:
    """Leads of a funnel build that the ``previous`` one lacks (added) or
    shows with another account, deal, stage, value or leakage reason."""
    now = build.select("lead_id", *FEED_COLUMNS)
    if previous is None:
        return now.select("lead_id", F.lit("added").alias("change"), *FEED_COLUMNS)
    before = previous.select("lead_id", F.struct(*FEED_COLUMNS).alias("before"))
    return (
        now.join(before, "lead_id", "left")
        .filter(~F.struct(*FEED_COLUMNS).eqNullSafe(F.col("before")))
        .select("lead_id", F.when(F.col("before").isNull(), "added").otherwise("changed").alias("change"), *FEED_COLUMNS)
    )
