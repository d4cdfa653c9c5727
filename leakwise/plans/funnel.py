"""Funnel jobs: staging, entity resolution, stitching, velocity and marts.

Each function takes (spark, data_dir) and returns the named table of the
funnel build over the tables in ``data_dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leakwise.operators import groups, marts, matching, stitching
from leakwise.operators.metrics import metric_catalogue
from leakwise.plans.build import FunnelBuild
from leakwise.sources.leads import BRONZE_LEAD_COLUMNS


def sanitized_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid lead events with hashed e-mails and derived companies."""
    return FunnelBuild(spark, data_dir).sanitized_leads.select(*BRONZE_LEAD_COLUMNS)


def staged_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed, cleaned account dimension."""
    return FunnelBuild(spark, data_dir).accounts


def staged_opportunities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed, cleaned opportunities of every extract."""
    return FunnelBuild(spark, data_dir).opportunities


def exact_name_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every lead with the accounts of equal normalised name."""
    b = FunnelBuild(spark, data_dir)
    return matching.exact_matches(b.leads, b.raw_accounts)


def fuzzy_match_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every lead-account pair whose names contain one another."""
    b = FunnelBuild(spark, data_dir)
    return matching.fuzzy_candidates(b.leads, b.raw_accounts)


def best_fuzzy_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best fuzzy candidate per lead."""
    b = FunnelBuild(spark, data_dir)
    return matching.best_fuzzy(b.leads, b.raw_accounts)


def unmatched_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leads no rule attaches to an account."""
    return matching.unmatched(FunnelBuild(spark, data_dir).resolved)


def lead_account_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """One resolved account (or none) per funnel lead."""
    return FunnelBuild(spark, data_dir).resolve()


def enriched_opportunities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current opportunities with account, product and team attributes."""
    return FunnelBuild(spark, data_dir).enriched


def lead_opportunity_stitch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each resolved lead with the first opportunity engaged after it."""
    return stitching.stitched_view(FunnelBuild(spark, data_dir).stitched)


def funnel_stage_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Created, engaged and closed milestones per lead."""
    return stitching.stage_events(FunnelBuild(spark, data_dir).stitched)


def stage_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Previous and next milestone of every funnel event."""
    return stitching.stage_transitions(FunnelBuild(spark, data_dir).stitched)


def funnel_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage durations, stage age and stall flags per lead."""
    return stitching.velocity_view(FunnelBuild(spark, data_dir).velocity)


def revenue_funnel_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lead-grain revenue funnel fact."""
    return FunnelBuild(spark, data_dir).build_fact()


def executive_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Office-month funnel KPIs."""
    return FunnelBuild(spark, data_dir).overview


def public_sector_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Office-month funnel KPIs of public-sector accounts."""
    return FunnelBuild(spark, data_dir).public_overview


def sales_team_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deal outcomes and values per agent, manager and office."""
    return FunnelBuild(spark, data_dir).scorecard


def corporate_group_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deals of each corporate group, subsidiaries included."""
    b = FunnelBuild(spark, data_dir)
    return groups.group_rollup(b.accounts, b.enriched)


def funnel_metrics_by_office(spark: SparkSession, data_dir: str) -> DataFrame:
    """Governed funnel metrics per office."""
    return marts.funnel_metrics_by_office(FunnelBuild(spark, data_dir).fact)


def funnel_metrics_by_dimension(
    spark: SparkSession,
    data_dir: str,
    columns: tuple[str, ...] = ("manager", "sales_agent", "sector", "product", "utm_source", "utm_campaign"),
) -> DataFrame:
    """Governed funnel metrics by each of the given fact columns."""
    return marts.funnel_metrics_by(FunnelBuild(spark, data_dir).fact, list(columns))


def campaign_cac(spark: SparkSession, data_dir: str) -> DataFrame:
    """Marketing spend per engaged lead by campaign and month."""
    b = FunnelBuild(spark, data_dir)
    return marts.campaign_cac(b.fact, b.table("campaign_spend"))


def sector_ltv_proxy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean won value times repeat factor by sector and quarter."""
    b = FunnelBuild(spark, data_dir)
    return marts.sector_ltv_proxy(b.fact, marts.repeat_factor_table(spark))


def metric_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """The governed metrics: formula, version, approval, owner and the present
    company-wide value."""
    b = FunnelBuild(spark, data_dir)
    return metric_catalogue(b.fact, b.table("campaign_spend"))
