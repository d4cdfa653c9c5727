"""The funnel build: sources to gold tables, as lazily composed DataFrames.

``FunnelBuild`` wires the operators once; every named funnel job reads the
stage it needs from it.  The leads, their resolution and the funnel fact are
stored as Parquet below the checkpoint folder, under the versions of the input
tables that they come from.  The first job over an input builds them and later
ones read them, with the columns they need; a changed input gets new ones.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leakwise import AS_OF
from leakwise.operators import marts, matching, stitching
from leakwise.operators.staging import (
    current_pipeline,
    extract_as_of,
    stage_accounts,
    stage_opportunities,
    stage_products,
    stage_sales_teams,
)
from leakwise.sources.leads import (
    BRONZE_LEAD_COLUMNS,
    FUNNEL_LEAD_COLUMNS,
    first_per_load_key,
    funnel_candidates,
    funnel_leads,
    funnel_leads_by_extract,
    funnel_rows,
    load_key,
    sanitize_leads,
)
from leakwise.sources.table_sets import TableSet, input_versions
from leakwise.sources.tables import checkpoint_root, read_table, table_path

#: Raised whenever stored stages would come out otherwise for the same input.
STAGE_RULES = 2
LEAD_INPUT = ("lead_events",)
RESOLUTION_INPUT = (*LEAD_INPUT, "crm_accounts")
FACT_INPUT = (*RESOLUTION_INPUT, "crm_products", "crm_agents", "crm_opportunities")


class FunnelBuild:
    """All funnel stages over one data folder.

    ``extract_date`` picks the pipeline extract used as the current one
    (default: the latest); ``lead_cutoff`` keeps only leads ingested before
    a time, to rebuild the funnel as it stood then; ``bronze`` supplies an
    already loaded bronze lead table instead of deriving it from the raw
    lead events.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        as_of: dt.date = AS_OF,
        extract_date: dt.date | None = None,
        lead_cutoff: dt.date | None = None,
        bronze: DataFrame | None = None,
    ) -> None:
        self.spark = spark
        self.data_dir = data_dir
        self.as_of = as_of
        self.extract_date = extract_date
        self.lead_cutoff = lead_cutoff
        self._bronze = bronze
        self._versions: dict[str, str] = {}

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    # -- sources -------------------------------------------------------
    @cached_property
    def raw_leads(self) -> DataFrame:
        return self.table("lead_events")

    @cached_property
    def sanitized_leads(self) -> DataFrame:
        return sanitize_leads(self.raw_leads)

    @cached_property
    def bronze_leads(self) -> DataFrame:
        """Bronze lead table, one row per load key, first in landing order."""
        if self._bronze is not None:
            return self._bronze.select(*BRONZE_LEAD_COLUMNS)
        return first_per_load_key(self.landed_leads).select(*BRONZE_LEAD_COLUMNS)

    @cached_property
    def load_keys(self) -> DataFrame:
        """The keys of the bronze lead table, one row each."""
        if self._bronze is not None:
            return self._bronze.select(*load_key(self._bronze))
        return self.landed_leads.select(*load_key(self.landed_leads)).distinct()

    @cached_property
    def landed_leads(self) -> DataFrame:
        """Sanitized leads with their file, up to the cutoff."""
        sanitized = sanitize_leads(self.raw_leads, keep_file=True)
        if self.lead_cutoff is None:
            return sanitized
        return sanitized.filter(F.col("ingested_at") < F.lit(self.lead_cutoff).cast("timestamp"))

    def _stored(self, stage: str, tables: tuple[str, ...], build: Callable[[], DataFrame], *settings) -> DataFrame:
        """The stage as stored for these settings and this state of its input
        ``tables``; built and stored first if no job has done so yet."""
        missing = {t: table_path(self.data_dir, t) for t in tables if t not in self._versions}
        self._versions |= input_versions(self.spark, missing)
        state = [STAGE_RULES, self.data_dir, *settings]
        state += [self._versions.get(t) for t in tables]
        key = hashlib.sha256(repr(state).encode()).hexdigest()[:24]
        kept = TableSet(self.spark, f"{checkpoint_root(self.spark)}/leakwise/funnel/{stage}-{key}")
        if kept.published() is None:
            kept.publish({stage: build()})
        return kept.read(stage)

    @cached_property
    def leads(self) -> DataFrame:
        """Funnel leads: one per lead_id.

        Leads of a given bronze table have no input version, so they are only
        checkpointed for this build.
        """
        if self._bronze is not None:
            checkpoint_root(self.spark)
            return funnel_leads(self.bronze_leads).select(*FUNNEL_LEAD_COLUMNS).checkpoint()
        return self._stored("leads", LEAD_INPUT, self._first_leads, self.lead_cutoff)

    def _first_leads(self) -> DataFrame:
        """The funnel leads straight from the landed rows, which spares the
        whole bronze table."""
        rows = funnel_candidates(funnel_rows(self.landed_leads))
        return funnel_leads(rows.select(*FUNNEL_LEAD_COLUMNS, "ingested_at")).select(*FUNNEL_LEAD_COLUMNS)

    @cached_property
    def raw_accounts(self) -> DataFrame:
        return self.table("crm_accounts")

    @cached_property
    def accounts(self) -> DataFrame:
        return stage_accounts(self.raw_accounts)

    @cached_property
    def products(self) -> DataFrame:
        return stage_products(self.table("crm_products"))

    @cached_property
    def teams(self) -> DataFrame:
        return stage_sales_teams(self.table("crm_agents"))

    @cached_property
    def opportunities(self) -> DataFrame:
        """Staged opportunities of every extract."""
        return stage_opportunities(self.table("crm_opportunities"))

    @cached_property
    def current(self) -> DataFrame:
        """The current pipeline, one row per opportunity."""
        raw = self.table("crm_opportunities")
        if self.extract_date is None:
            return current_pipeline(raw)
        return (
            extract_as_of(stage_opportunities(raw), self.extract_date)
            .distinct()  # copies only: the history rejects keys that conflict
            .drop("extract_date")
        )

    # -- resolution and stitching --------------------------------------
    def resolve(self) -> DataFrame:
        """Resolve the leads now, whatever is stored."""
        return matching.resolve_leads(self.leads, self.raw_accounts)

    @cached_property
    def resolved(self) -> DataFrame:
        """One resolved account (or none) per lead."""
        if self._bronze is not None:
            return self.resolve()
        return self._stored("resolved", RESOLUTION_INPUT, self.resolve, self.lead_cutoff)

    @cached_property
    def enriched(self) -> DataFrame:
        return stitching.enrich_opportunities(
            self.current, self.accounts, self.products, self.teams
        )

    @cached_property
    def stitched(self) -> DataFrame:
        return stitching.stitch_leads(self.resolved, self.enriched)

    @cached_property
    def velocity(self) -> DataFrame:
        return stitching.with_velocity(self.stitched, self.as_of)

    def build_fact(self) -> DataFrame:
        """Build the funnel fact now, whatever is stored."""
        return marts.revenue_funnel(self.velocity)

    @cached_property
    def fact(self) -> DataFrame:
        """The lead-grain funnel fact that marts and reports read."""
        if self._bronze is not None:
            return self.build_fact()
        return self._stored("fact", FACT_INPUT, self.build_fact, self.lead_cutoff, self.as_of, self.extract_date)

    def store(self, folder: str, *stages: str) -> None:
        """Write stages once, for jobs that read them several times.  Later
        stages are then derived from the stored ones."""
        for stage in stages:
            getattr(self, stage).write.parquet(f"{folder}/{stage}")
            setattr(self, stage, self.spark.read.parquet(f"{folder}/{stage}"))

    @cached_property
    def overview(self) -> DataFrame:
        return marts.executive_overview(self.fact)

    @cached_property
    def public_overview(self) -> DataFrame:
        return marts.public_sector_overview(self.fact)

    @cached_property
    def scorecard(self) -> DataFrame:
        return marts.sales_team_scorecard(self.enriched)


def builds_by_extract(spark: SparkSession, data_dir: str, days: list[dt.date]) -> dict[dt.date, FunnelBuild]:
    """The funnel as it stood at each extract date, with the leads, the pipeline
    and the reporting date of then.

    Few leads differ from one date to the next.  So all dates share one table of
    resolved leads, in which a lead has another row only where it changed.
    """
    now = FunnelBuild(spark, data_dir)

    def prepare() -> DataFrame:
        return funnel_leads_by_extract(now.landed_leads, days)

    def resolve() -> DataFrame:
        leads = now._stored("leads-by-extract", LEAD_INPUT, prepare, days)
        resolved = matching.resolve_leads(leads, now.raw_accounts, keep=("extract_date", "next_extract"))
        return resolved.drop("company_name", "office_location")  # no fact has them

    shared = now._stored("resolved-by-extract", RESOLUTION_INPUT, resolve, days)
    builds = {}
    for day in days:
        build = FunnelBuild(spark, data_dir, as_of=day, extract_date=day, lead_cutoff=day)
        standing = (F.col("extract_date") <= day) & (F.col("next_extract").isNull() | (F.col("next_extract") > day))
        build.resolved = shared.filter(standing).drop("extract_date", "next_extract")
        builds[day] = build
    return builds
