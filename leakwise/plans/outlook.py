"""Jobs on the pipeline's outlook, KPI drivers, funnel changes and merged accounts."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leakwise.operators import consolidation, outlook
from leakwise.plans.build import FunnelBuild, builds_by_extract
from leakwise.plans.history import extract_dates
from leakwise.sources.table_sets import TableSet
from leakwise.sources.tables import scratch_dir


def open_pipeline_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each office's open deals should bring within 30 days, and did."""
    b = FunnelBuild(spark, data_dir)
    return outlook.open_pipeline_forecast(b.opportunities, b.products, b.teams)


def kpi_change_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """What moved the company-wide win rate and leakage from month to month."""
    return outlook.kpi_change_drivers(FunnelBuild(spark, data_dir).fact)


def run_account_consolidation(spark: SparkSession, data_dir: str, out_dir: str) -> TableSet:
    """Merge the accounts and publish ``companies``, ``account_survivors``
    (old name, survivor) and the current ``opportunities`` under surviving
    names, all at once."""
    b = FunnelBuild(spark, data_dir)
    survivors = consolidation.account_survivors(b.accounts, b.current)
    out = TableSet(spark, out_dir)
    out.publish(
        {
            "companies": consolidation.consolidated_accounts(survivors),
            "account_survivors": survivors.select("account", "surviving_account").distinct(),
            "opportunities": consolidation.under_surviving_names(b.current, survivors),
        }
    )
    return out


def account_consolidation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Companies whose accounts the CRM holds under several spellings."""
    return run_account_consolidation(spark, data_dir, scratch_dir(spark, "companies")).read("companies")


def _changes_since(previous: DataFrame | None, written: dict[str, DataFrame]) -> DataFrame:
    """The changes of a build that has just been written."""
    return outlook.funnel_changes(written["build"], previous)


def run_change_feed(spark: SparkSession, data_dir: str, feed_dir: str) -> DataFrame:
    """Publish the funnel build of every extract together with its changes,
    and return all changes.

    Extracts already published in ``feed_dir`` are left as they are, so a run
    after a stop goes on where the last one ended, and a repeated run adds
    nothing.
    """
    feeds, previous = None, None
    days = extract_dates(spark, data_dir)
    sets = {day: TableSet(spark, f"{feed_dir}/{day}") for day in days}
    due = any(kept.published() is None for kept in sets.values())
    builds = builds_by_extract(spark, data_dir, days) if due else {}
    for day, kept in sets.items():
        if kept.published() is None:
            fact = builds[day].build_fact().select("lead_id", *outlook.FEED_COLUMNS)
            kept.publish({"build": fact, "changes": partial(_changes_since, previous)})
        previous = kept.read("build")
        changes = kept.read("changes").select(F.lit(day).alias("extract_date"), "*")
        feeds = changes if feeds is None else feeds.unionByName(changes)
    if feeds is None:
        raise ValueError("the pipeline has no extract")
    return feeds


def funnel_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leads that are new or changed in the funnel at each extract."""
    return run_change_feed(spark, data_dir, scratch_dir(spark, "change-feed"))
