"""The governed funnel metrics: what reports compute, and who stands for it.

A metric's formula is the SQL that computes it, so what is documented can't
differ from what is reported.  Its version is a hash of the formula.  Owners
approve versions; whoever changes a formula makes the metric unapproved until
its owner has entered the new version.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class GovernedMetric(NamedTuple):
    """A metric as an aggregate over the funnel fact."""

    name: str
    formula: str
    approved_version: str
    valid_since: dt.date
    owner: str
    grain: str
    caveat: str

    @property
    def version(self) -> str:
        return hashlib.sha256(self.formula.encode()).hexdigest()[:8]

    def value(self) -> Column:
        return F.expr(self.formula).cast("double")


FIRST_RELEASE = dt.date(2024, 1, 1)

#: Reported for any group of leads.
FUNNEL_METRICS = [
    GovernedMetric(
        "win_rate", "try_divide(count_if(deal_stage = 'Won'), count(*))", "28e7a715", FIRST_RELEASE,
        "sales", "any group of leads", "leads without a deal lower it",
    ),
    GovernedMetric(
        "leakage_ratio", "try_divide(count_if(is_leakage_point), count(*))", "f3e26fe4", FIRST_RELEASE,
        "sales", "any group of leads", "a deal counts once for each of its leads",
    ),
    GovernedMetric(
        "avg_cycle_days", "avg(total_cycle_days)", "b90e640b", FIRST_RELEASE,
        "sales", "any group of leads", "leads whose deal is open are left out",
    ),
    GovernedMetric(
        "conversion_ratio_lead_to_engaged", "try_divide(count_if(engaged_at is not null), count(*))", "a1416ba8", FIRST_RELEASE,
        "marketing", "any group of leads", "a deal engaged over 120 days after the lead doesn't count",
    ),
]

#: Reported for campaigns and sectors; ``total_spend`` is the marketing spend of
#: the same period.
VALUE_METRICS = [
    GovernedMetric(
        "cac_proxy", "try_divide(max(total_spend), count_if(engaged_at is not null))", "f7a35182", FIRST_RELEASE,
        "marketing", "campaign and month", "spend isn't known for single leads",
    ),
    GovernedMetric(
        "ltv_proxy", "avg(close_value) filter (where deal_stage = 'Won')", "175efea4", FIRST_RELEASE,
        "finance", "sector and quarter", "before the sector's assumed repeat factor",
    ),
]


def metric_catalogue(fact: DataFrame, spend: DataFrame) -> DataFrame:
    """One row per governed metric with its present company-wide value.

    Columns: metric_name, current_value, formula, version, approved,
    valid_since, owner, grain, caveat.
    """
    metrics = [*FUNNEL_METRICS, *VALUE_METRICS]
    total_spend = spend.distinct().agg(F.sum("marketing_spend")).scalar()
    values = fact.withColumn("total_spend", total_spend).agg(*[m.value().alias(m.name) for m in metrics])
    rows = [
        F.struct(
            F.lit(m.name).alias("metric_name"),
            F.col(m.name).alias("current_value"),
            F.lit(m.formula).alias("formula"),
            F.lit(m.version).alias("version"),
            F.lit(m.version == m.approved_version).alias("approved"),
            F.lit(m.valid_since).alias("valid_since"),
            F.lit(m.owner).alias("owner"),
            F.lit(m.grain).alias("grain"),
            F.lit(m.caveat).alias("caveat"),
        )
        for m in metrics
    ]
    return values.select(F.inline(F.array(*rows)))
