"""Quartiles, cohorts, sales activity, campaign revenue and restatements
against rows worked out by hand, and CSV exports read back."""

from __future__ import annotations

import datetime as dt
import statistics
import tempfile

import pytest
from leakwise.operators import progress
from leakwise.plans.funnel import executive_overview, revenue_funnel_fact
from leakwise.plans.progress import kpi_restatement
from leakwise.sources.bronze import export_results, read_exported_csv
from leakwise.sources.leads import append_new_leads

FACT = (
    "regional_office string, opportunity_id string, deal_stage string, close_value double, utm_campaign string, "
    "lead_created_at timestamp, engaged_at timestamp, closed_at timestamp, current_stage_age_days int, total_cycle_days int"
)


def fact(spark, *rows):
    names = [c.split()[0] for c in FACT.split(", ")]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], FACT)


def day(month, number=1, year=2024):
    return dt.datetime(year, month, number)


def test_quartiles_interpolate_and_keep_empty_groups(spark):
    rows = [{"regional_office": "East", "lead_created_at": day(3), "current_stage_age_days": v} for v in (10, 1, 3, 2, None)]
    rows += [{"lead_created_at": day(3), "engaged_at": day(4, 9), "total_cycle_days": 7}]
    got = {r[0]: tuple(r)[1:] for r in progress.velocity_quartiles(fact(spark, *rows)).collect()}
    assert got["East"] == (dt.date(2024, 3, 1), 4, 1.25, 2.5, 8.25, 0, None, None, None)
    assert got["Unknown"] == (dt.date(2024, 4, 1), 0, None, None, None, 1, 7.0, 7.0, 7.0)


def test_quartiles_of_all_leads_equal_those_of_sorted_lists(spark, small_dir):
    leads = revenue_funnel_fact(spark, small_dir).selectExpr(
        "coalesce(regional_office, 'Unknown')",
        "cast(trunc(coalesce(engaged_at, lead_created_at), 'month') as date)",
        "total_cycle_days",
    )
    groups = {}
    for office, month, days in leads.collect():
        groups.setdefault((office, month), []).append(days)
    got = progress.velocity_quartiles(revenue_funnel_fact(spark, small_dir)).collect()
    assert {(r["regional_office"], r["metric_month"]) for r in got} == set(groups)
    for r in got:
        values = [v for v in groups[r["regional_office"], r["metric_month"]] if v is not None]
        assert r["cycle_leads"] == len(values)
        if len(values) > 2:  # below that the standard library extrapolates
            assert [r["cycle_q1"], r["cycle_median"], r["cycle_q3"]] == pytest.approx(statistics.quantiles(values, n=4))


def test_cohorts_count_leads_and_each_deal_once(spark):
    won = {"opportunity_id": "A", "deal_stage": "Won", "close_value": 50.0, "engaged_at": day(10, 20), "closed_at": day(12, 1)}
    rows = [
        won | {"lead_created_at": day(10, 2)},
        won | {"lead_created_at": day(10, 9)},
        {"lead_created_at": day(10, 9)},
        {"lead_created_at": day(10, 9), "opportunity_id": "B", "deal_stage": "Lost", "engaged_at": day(11), "closed_at": None},
        {"lead_created_at": day(1, year=2025)},
    ]
    got = progress.lead_cohort_progression(fact(spark, *rows), dt.date(2024, 12, 1)).orderBy("months_since").collect()
    assert [tuple(r)[1:6] for r in got] == [(0, 4, 2, 0, 0), (1, 4, 3, 0, 0), (2, 4, 3, 2, 0)]
    assert [r["won_value"] for r in got] == [0, 0, 50]
    assert (got[2]["engaged_rate"], got[2]["won_rate"]) == (0.75, 0.5)


def test_sales_activity_balances(spark):
    d1, d2, d3 = dt.date(2024, 11, 1), dt.date(2024, 12, 1), dt.date(2025, 1, 1)
    rows = [
        (d1, "1", "Ann", "Prospecting", None), (d2, "1", "Ann", "Engaging", None), (d3, "1", "Bo", "Won", 9.0),
        (d1, "2", "Ann", "Won", 5.0), (d2, "2", "Ann", "Won", 5.0), (d2, "2", "Ann", "Won", 5.0),
        (d2, "3", None, "Lost", None), (d3, "3", None, "Lost", None),
    ]
    deals = spark.createDataFrame(rows, "extract_date date, opportunity_id string, sales_agent string, deal_stage string, close_value double")
    got = {tuple(r)[:2]: tuple(r)[2:] for r in progress.sales_activity(deals).collect()}
    assert got == {
        (d2, "Ann"): (0, 1, 0, 0, 0.0),
        (d2, None): (1, 0, 1, 0, 0.0),
        (d3, "Bo"): (0, 1, 1, 0, 9.0),
        (d3, "Ann"): (0, 0, 0, 1, 0.0),
    }


def test_campaigns_share_deals(spark):
    rows = [("A", "x", 90.0), ("A", "x", 90.0), ("A", "", 90.0), ("B", None, None)]
    won = fact(spark, *[{"opportunity_id": o, "utm_campaign": c, "close_value": v, "deal_stage": "Won"} for o, c, v in rows])
    m = dt.date(2024, 1, 1)
    spend = spark.createDataFrame([("x", m, 30.0), ("x", m, 30.0), ("y", m, None)], "utm_campaign string, month date, marketing_spend double")
    got = {r[0]: tuple(r)[1:] for r in progress.campaign_revenue(won, spend).collect()}
    assert got["x"] == pytest.approx((2, 2 / 3, 60.0, 30.0, 2.0))
    assert got["y"] == (0, 0.0, 0.0, None, None)
    assert got[None][:3] == pytest.approx((2, 4 / 3, 30.0)) and got[None][3:] == (None, None)


def test_restatement_ends_at_the_current_overview(spark, small_dir):
    got = kpi_restatement(spark, small_dir).collect()
    dates = sorted({r["extract_date"] for r in got})
    state = {(r[0], r[1], r[2]): r for r in got}
    for r in got:
        before = state.get((dates[dates.index(r[0]) - 1], r[1], r[2])) if r[0] != dates[0] else None
        assert r["total_change"] == (r["total_opportunities"] - before["total_opportunities"] if before else None)
    current = executive_overview(spark, small_dir).filter("metric_month < '2024-12-01'").collect()
    assert {(r["regional_office"], r["metric_month"]) for r in current} == {k[1:] for k in state if k[0] == dates[-1] and k[2] < dt.date(2024, 12, 1)}


def test_csv_reads_back_as_written(spark):
    texts = ['a,"b"', "line\nbreak", " padded ", "Ünï", "back\\slash", 'ends in \\"', "", None]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    for df in (rows, rows.filter("i < 0")):
        path = tempfile.mkdtemp(prefix="leakwise-csv-") + "/out"
        export_results(df.coalesce(1), path)
        assert sorted(read_exported_csv(spark, path, df.schema).collect()) == sorted(df.collect())
        assert spark.read.text(path).first()[0] == "i,t"


def test_loads_read_only_the_dates_of_the_batch(spark):
    schema = "lead_id string, company_name string, email_hash string, utm_source string, utm_campaign string, country string, created_at timestamp, ingested_at timestamp, landed_file string"
    def lead(i, d):
        return (i, None, None, None, None, None, d, d, "f")
    path = tempfile.mkdtemp(prefix="leakwise-bronze-") + "/leads"
    old = append_new_leads(spark.createDataFrame([lead("1", day(1)), lead("2", day(2))], schema), None)
    old.write.partitionBy("created_date").parquet(path)
    new = append_new_leads(spark.createDataFrame([lead("1", day(1)), lead("3", day(1))], schema), spark.read.parquet(path))
    assert [r["lead_id"] for r in new.collect()] == ["3"]
    plan = new._jdf.queryExecution().executedPlan().toString()
    assert "2024-01-01" in plan.split("PartitionFilters: [")[1].split("PushedFilters")[0]
