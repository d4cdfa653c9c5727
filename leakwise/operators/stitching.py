"""From resolved leads and opportunities to lead-grain funnel timelines.

The forward as-of join (a lead takes the first opportunity of its account
engaged within 120 days) is the expensive step: one large account holds a
tenth of all leads and deals, so joining leads with deals per account is
quadratic.  Instead, deals are reduced to one per account and engage day
(the smallest id wins a tie), and each such day becomes the interval of
lead days whose answer it is: from the day after the account's previous
engage day (at most 120 days back) to the engage day itself.  The intervals
of one account are disjoint, so every lead matches at most one.  Intervals
are replicated into fixed-length day blocks so the join is an equi-join on
(account, block) with a range check, and the hot account spreads over as
many keys as it has blocks.

Everything after the join (milestones, transitions, velocity) is computed
within the lead's own row, without another shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leakwise.operators.staging import one_per_key

TERMINAL_STAGES = ["Won", "Lost"]

#: Context of the attached opportunity carried through the funnel.
OPPORTUNITY_CONTEXT = [
    "opportunity_id",
    "sales_agent",
    "manager",
    "regional_office",
    "sector",
    "product",
    "product_series",
    "deal_stage",
    "engage_date",
    "close_date",
    "close_value",
    "is_open",
]


def deal_stage_rank(stage: Column) -> Column:
    """Prospecting 1, Engaging 2, Won or Lost 3, anything else 0."""
    return (
        F.when(stage == "Prospecting", 1)
        .when(stage == "Engaging", 2)
        .when(stage.isin(*TERMINAL_STAGES), 3)
        .otherwise(0)
    )


def is_open(stage: Column) -> Column:
    """False only for Won or Lost; null and unknown stages are open."""
    return F.coalesce(~stage.isin(*TERMINAL_STAGES), F.lit(True))


def enrich_opportunities(
    current: DataFrame,
    accounts: DataFrame,
    products: DataFrame,
    teams: DataFrame,
) -> DataFrame:
    """Current opportunities with account, product and sales-team attributes.

    Exact-text left joins; a missing partner leaves nulls.  Products and the
    sales roster are small catalogues and are broadcast; the account
    dimension grows with the data and is left to the planner.
    """
    acc = one_per_key(
        accounts.select("account", "sector", "office_location", "employees"),
        "account",
    )
    prod = one_per_key(
        products.select(
            "product", F.col("series").alias("product_series"), "sales_price"
        ),
        "product",
    )
    team = one_per_key(
        teams.select("sales_agent", "manager", "regional_office"), "sales_agent"
    )
    stage = F.col("deal_stage")
    return (
        current.join(acc, "account", "left")
        .join(F.broadcast(prod), "product", "left")
        .join(F.broadcast(team), "sales_agent", "left")
        .select(
            "opportunity_id",
            "sales_agent",
            "product",
            "account",
            "deal_stage",
            "engage_date",
            "close_date",
            "close_value",
            "manager",
            "regional_office",
            "product_series",
            "sales_price",
            "sector",
            "office_location",
            "employees",
            deal_stage_rank(stage).cast("int").alias("deal_stage_rank"),
            is_open(stage).alias("is_open"),
            F.datediff("close_date", "engage_date").cast("int").alias("cycle_days"),
        )
    )


def _block(day: Column, block_days: int) -> Column:
    return F.floor(F.datediff(day, F.lit(dt.date(1970, 1, 1))) / block_days).cast("int")


def engage_intervals(
    enriched: DataFrame, window_days: int = 120, block_days: int = 32
) -> DataFrame:
    """Disjoint lead-day intervals per account with the opportunity each
    interval's leads attach to, replicated into day blocks.

    Per account and engage day only the smallest opportunity_id survives.
    The window over one account's engage days is bounded by the calendar,
    not by the data volume.
    """
    dated = enriched.filter(
        F.col("account").isNotNull() & F.col("engage_date").isNotNull()
    )
    ctx = [c for c in OPPORTUNITY_CONTEXT if c != "engage_date"]
    per_day = dated.groupBy("account", "engage_date").agg(
        F.min(F.struct(*[F.col(c) for c in ctx])).alias("opp")
    )
    prev = F.lag("engage_date").over(
        Window.partitionBy("account").orderBy("engage_date")
    )
    lo = F.date_sub(F.col("engage_date"), window_days)
    intervals = per_day.withColumn(
        "lo",
        F.when(prev.isNull(), lo).otherwise(F.greatest(lo, F.date_add(prev, 1))),
    ).withColumn("hi", F.col("engage_date"))
    return intervals.withColumn(
        "block",
        F.explode(
            F.sequence(_block(F.col("lo"), block_days), _block(F.col("hi"), block_days))
        ),
    )


def stitch_leads(
    resolved: DataFrame,
    enriched: DataFrame,
    window_days: int = 120,
    block_days: int = 32,
) -> DataFrame:
    """Attach each resolved lead to the first opportunity of its account
    engaged from the lead's date through ``window_days`` later (ties by
    opportunity_id); leads without one keep null opportunity fields.

    Returns one row per lead with the lead's fields and the attached
    opportunity's context.
    """
    leads = resolved.withColumn("_d", F.to_date("created_at")).withColumn(
        "_block", _block(F.col("_d"), block_days)
    )
    iv = engage_intervals(enriched, window_days, block_days).select(
        F.col("account").alias("_acct"),
        F.col("block").alias("_iblock"),
        "lo",
        "hi",
        F.col("engage_date").alias("_engage"),
        "opp",
    )
    joined = leads.join(
        iv,
        (leads["account"] == iv["_acct"])
        & (leads["_block"] == iv["_iblock"])
        & (leads["_d"] >= iv["lo"])
        & (leads["_d"] <= iv["hi"]),
        "left",
    )
    ctx = [c for c in OPPORTUNITY_CONTEXT if c != "engage_date"]
    lead_cols = [
        F.col(c).alias(f"lead_{c}") if c in ctx else F.col(c)
        for c in resolved.columns
    ]
    return joined.select(
        *lead_cols,
        *[F.col(f"opp.{c}").alias(c) for c in ctx],
        F.col("_engage").alias("engage_date"),
        F.datediff(F.col("_engage"), F.col("_d")).cast("int").alias("days_to_engage"),
    )


def stitched_view(stitched: DataFrame) -> DataFrame:
    """The published stitch columns, one row per lead."""
    return stitched.select(
        "lead_id",
        F.col("created_at").alias("lead_created_at"),
        "utm_source",
        "utm_campaign",
        "match_strategy",
        "match_confidence",
        "match_confidence_band",
        "account",
        "opportunity_id",
        "engage_date",
        "close_date",
        "deal_stage",
        "close_value",
        "days_to_engage",
    )


def _milestones() -> Column:
    """The lead's 1-3 milestones as an array ordered by stage_order."""
    created = F.struct(
        F.lit(1).alias("stage_order"),
        F.lit("lead_created").alias("stage_event"),
        F.col("created_at").cast("timestamp").alias("event_ts"),
    )
    engaged = F.when(
        F.col("opportunity_id").isNotNull() & F.col("engage_date").isNotNull(),
        F.struct(
            F.lit(2).alias("stage_order"),
            F.lit("opportunity_engaged").alias("stage_event"),
            F.col("engage_date").cast("timestamp").alias("event_ts"),
        ),
    )
    closed = F.when(
        F.col("close_date").isNotNull(),
        F.struct(
            F.lit(3).alias("stage_order"),
            F.lit("opportunity_closed").alias("stage_event"),
            F.col("close_date").cast("timestamp").alias("event_ts"),
        ),
    )
    return F.filter(F.array(created, engaged, closed), lambda e: e.isNotNull())


def with_transitions(stitched: DataFrame) -> DataFrame:
    """Add ``events``: each milestone with its previous and next milestone
    and the calendar-day gaps, computed inside the lead's row."""
    ms = _milestones()

    def step(e: Column, i: Column) -> Column:
        prev = F.get(F.col("_ms"), i - 1)
        nxt = F.get(F.col("_ms"), i + 1)
        return F.struct(
            e["stage_order"].alias("stage_order"),
            e["stage_event"].alias("stage_event"),
            e["event_ts"].alias("event_ts"),
            prev["stage_event"].alias("prev_stage_event"),
            prev["event_ts"].alias("prev_event_ts"),
            nxt["stage_event"].alias("next_stage_event"),
            nxt["event_ts"].alias("next_event_ts"),
            F.datediff(F.to_date(e["event_ts"]), F.to_date(prev["event_ts"]))
            .cast("int")
            .alias("days_since_prev_event"),
            F.datediff(F.to_date(nxt["event_ts"]), F.to_date(e["event_ts"]))
            .cast("int")
            .alias("days_to_next_event"),
        )

    return (
        stitched.withColumn("_ms", ms)
        .withColumn("events", F.transform(F.col("_ms"), step))
        .drop("_ms")
    )


def stage_events(stitched: DataFrame) -> DataFrame:
    """One row per lead and milestone with the opportunity context."""
    ev = with_transitions(stitched)
    return ev.select(
        "lead_id",
        "opportunity_id",
        F.inline("events"),
        "account",
        "sales_agent",
        "manager",
        "regional_office",
        "sector",
        "product",
        "utm_campaign",
        "deal_stage",
        "close_value",
        "is_open",
    ).select(
        "lead_id",
        "opportunity_id",
        F.col("stage_order").cast("int"),
        "stage_event",
        "event_ts",
        "account",
        "sales_agent",
        "manager",
        "regional_office",
        "sector",
        "product",
        "utm_campaign",
        "deal_stage",
        "close_value",
        "is_open",
    )


def stage_transitions(stitched: DataFrame) -> DataFrame:
    """Previous and next milestone of each funnel event."""
    return with_transitions(stitched).select(
        "lead_id", "opportunity_id", F.inline("events")
    ).select(
        "lead_id",
        "opportunity_id",
        F.col("stage_order").cast("int"),
        "stage_event",
        "event_ts",
        "prev_stage_event",
        "prev_event_ts",
        "next_stage_event",
        "next_event_ts",
        "days_since_prev_event",
        "days_to_next_event",
    )


def with_velocity(
    stitched: DataFrame,
    as_of: dt.date,
    stall_days: int = 10,
    slow_days: int = 30,
) -> DataFrame:
    """Milestone times, stage durations, stage age and stall and slow-close
    flags per lead, as of the reporting date."""
    engaged = F.col("opportunity_id").isNotNull() & F.col("engage_date").isNotNull()
    engaged_at = F.when(engaged, F.col("engage_date").cast("timestamp"))
    closed_at = F.col("close_date").cast("timestamp")
    lead_to_engage = F.when(
        engaged, F.datediff(F.col("engage_date"), F.to_date("created_at"))
    ).cast("int")
    engage_to_close = F.when(
        engaged & F.col("close_date").isNotNull(),
        F.datediff(F.col("close_date"), F.col("engage_date")),
    ).cast("int")
    open_flag = F.coalesce(F.col("is_open"), F.lit(False))
    age = F.when(
        open_flag & engaged, F.datediff(F.lit(as_of), F.col("engage_date"))
    ).cast("int")
    stalled = F.coalesce(age > stall_days, F.lit(False))
    slow = F.coalesce(~open_flag & (engage_to_close > slow_days), F.lit(False))
    # One projection for all derived columns keeps the plan flat.
    return stitched.withColumns(
        {
            "is_open": open_flag,
            "lead_created_at": F.col("created_at").cast("timestamp"),
            "engaged_at": engaged_at,
            "closed_at": closed_at,
            "lead_to_engage_days": lead_to_engage,
            "engage_to_close_days": engage_to_close,
            "total_cycle_days": (lead_to_engage + engage_to_close).cast("int"),
            "current_stage_age_days": age,
            "is_mid_funnel_stalled": stalled,
            "was_slow_closed": slow,
        }
    )


def velocity_view(velocity: DataFrame) -> DataFrame:
    """The published velocity columns, one row per lead."""
    return velocity.select(
        "lead_id",
        "opportunity_id",
        "deal_stage",
        "is_open",
        "lead_created_at",
        "engaged_at",
        "closed_at",
        "lead_to_engage_days",
        "engage_to_close_days",
        "total_cycle_days",
        "current_stage_age_days",
        "is_mid_funnel_stalled",
        "was_slow_closed",
    )
