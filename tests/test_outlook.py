"""Forecasts, KPI drivers, change feeds, merged accounts and table costs
against slow plain versions and rows worked out by hand."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest
from leakwise.operators import consolidation, cost
from leakwise.plans import outlook as jobs
from leakwise.plans.build import FunnelBuild
from leakwise.plans.cost import prepared_query_log, table_read_costs


def test_forecast_equals_a_comparison_of_all_deals(spark, small_dir):
    b = FunnelBuild(spark, small_dir)
    office = {r["sales_agent"]: r["regional_office"] for r in b.teams.collect()}
    price = {r["product"]: r["sales_price"] for r in b.products.collect()}
    extracts = defaultdict(dict)
    for r in b.opportunities.collect():
        extracts[r["extract_date"]][r["opportunity_id"]] = r
    last = max(extracts)
    want = defaultdict(lambda: [0, 0.0, 0.0, 0, 0.0])
    for day, deals in extracts.items():
        engaged = [r for r in deals.values() if r["engage_date"]]
        for r in engaged:
            age = (day - r["engage_date"]).days
            if r["deal_stage"] != "Engaging" or age < 0:
                continue
            peers = wins = 0
            for p in engaged:
                cycle = (p["close_date"] - p["engage_date"]).days if p["close_date"] else None
                if (day - p["engage_date"]).days < age + 30:
                    continue
                if p["deal_stage"] == "Engaging":
                    peers += 1
                elif p["deal_stage"] in ("Won", "Lost") and cycle is not None and cycle >= age:
                    peers += 1
                    wins += p["deal_stage"] == "Won" and cycle < age + 30
            chance = wins / peers if peers else 0
            row = want[day, office.get(r["sales_agent"]) or "Unknown"]
            end = extracts[last].get(r["opportunity_id"])
            won = end and end["deal_stage"] == "Won" and end["close_date"] and 0 <= (end["close_date"] - day).days < 30
            added = [1, chance, chance * (price.get(r["product"]) or 0), int(bool(won)), (end["close_value"] or 0) if won else 0]
            row[:] = [x + y for x, y in zip(row, added)]
    got = {(r[0], r[1]): list(r)[2:] for r in jobs.open_pipeline_forecast(spark, small_dir).collect()}
    assert set(got) == set(want) and any(w[1] for w in want.values())
    for key, row in want.items():
        if key[0] + dt.timedelta(30) > last:
            row[3:] = [None, None]
        assert got[key] == pytest.approx(row)


def test_drivers_add_up_to_the_change_of_the_whole(spark, small_dir):
    months = defaultdict(lambda: [0, 0, 0])
    for r in FunnelBuild(spark, small_dir).fact.collect():
        row = months[(r["engaged_at"] or r["lead_created_at"]).date().replace(day=1)]
        row[:] = [row[0] + 1, row[1] + (r["deal_stage"] == "Won"), row[2] + bool(r["is_leakage_point"])]
    sums, n = defaultdict(float), 0
    for r in jobs.kpi_change_drivers(spark, small_dir).collect():
        sums[r["metric_month"], r["metric"], r["dimension"]] += r["rate_effect"] + r["mix_effect"]
    order = sorted(months)
    for before, month in zip(order, order[1:]):
        for i, metric in ((1, "win_rate"), (2, "leakage_ratio")):
            change = 100 * (months[month][i] / months[month][0] - months[before][i] / months[before][0])
            for dimension in ("regional_office", "product", "sector", "utm_source"):
                assert sums[month, metric, dimension] == pytest.approx(change, abs=1e-3)
                n += 1
    assert n == len(sums)


def test_change_feed_rebuilds_every_build_and_resumes(spark, small_dir, tmp_path):
    feed = jobs.run_change_feed(spark, small_dir, str(tmp_path)).collect()
    assert sorted(map(str, jobs.run_change_feed(spark, small_dir, str(tmp_path)).collect())) == sorted(map(str, feed))
    state = {}
    for day in sorted({r["extract_date"] for r in feed}):
        for r in (r for r in feed if r["extract_date"] == day):
            assert (r["change"] == "added") == (r["lead_id"] not in state)
            assert state.get(r["lead_id"]) != tuple(r)[3:]
            state[r["lead_id"]] = tuple(r)[3:]
        fact = FunnelBuild(spark, small_dir, as_of=day, extract_date=day, lead_cutoff=day).fact
        columns = ["lead_id", "account", "opportunity_id", "deal_stage", "close_value", "leakage_reason"]
        assert state == {r[0]: tuple(r)[1:] for r in fact.select(*columns).collect()}


def test_spellings_merge_under_the_busiest_account(spark):
    accounts = spark.createDataFrame(
        [
            ("Acme Inc", None, "Rome", 5, None, "Acme, Inc"), ("ACME Inc.", "retail", None, None, 2.0, None),
            ("Acme, Inc", "media", "Oslo", 7, None, "Group"), ("Sub", "media", None, None, None, "Acme, Inc"),
            ("--", None, None, None, None, None), ("??", None, None, None, None, "Elsewhere"), (None, None, None, None, None, None),
        ],
        "account string, sector string, office_location string, employees int, revenue_musd double, subsidiary_of string",
    )
    deals = spark.createDataFrame([("1", "Acme Inc"), ("2", "Acme Inc"), ("3", "Acme, Inc"), ("4", None), ("5", "Gone")], "opportunity_id string, account string")
    survivors = consolidation.account_survivors(accounts, deals)
    got = {r[0]: tuple(r)[1:] for r in consolidation.consolidated_accounts(survivors).collect()}
    assert got == {
        "Acme Inc": (3, 3, "retail", "Rome", 5, 2.0, None),
        "Sub": (1, 0, "media", None, None, None, "Acme Inc"),
        "--": (1, 0, None, None, None, None, None),
        "??": (1, 0, None, None, None, None, "Elsewhere"),
        None: (1, 0, None, None, None, None, None),
    }
    renamed = consolidation.under_surviving_names(deals, survivors).collect()
    assert sorted(r["account"] or "" for r in renamed) == ["", "Acme Inc", "Acme Inc", "Acme Inc", "Gone"]


def test_merging_loses_no_account_or_deal(spark, small_dir, tmp_path):
    b, out = FunnelBuild(spark, small_dir), jobs.run_account_consolidation(spark, small_dir, str(tmp_path))
    assert sum(r["merged_accounts"] for r in out.read("companies").collect()) == b.accounts.count()
    assert out.read("opportunities").count() == b.current.count()
    assert out.read("account_survivors").count() == b.accounts.select("account").distinct().count()


@pytest.mark.parametrize(
    ("sql", "tables"),
    [
        ("select 1 FROM\n Gold.Funnel t join gold.funnel u on 1 = 1 left join a.b.c x", ["gold.funnel", "a.b.c"]),
        ("select extract(year from t.day), trim(both ' ' from t.name), trim(t.x) from s.t", ["s.t"]),
        ("select 1 from s.t where a is not distinct from t.b -- from c.d\n and x = 'it''s from e.f' /* join\n g.h */", ["s.t"]),
        ("select \"it's\" from /* the */ s.t, u.v where x = '--' and exists (select 1 from w.x)", ["s.t", "w.x"]),
        ("select 1 from orders join_x.y xfrom a.b", []),
        ("select '" + "x(" * 50_000 + "' from s.t where trim(" + "y " * 50_000 + ")", ["s.t"]),
    ],
)
def test_tables_are_found_only_where_queries_read_them(spark, sql, tables):
    df = spark.createDataFrame([(sql,)], "q string")
    assert df.select(cost.tables_read(df["q"])).first()[0] == tables


def test_table_costs_add_up_to_the_log(spark, small_dir):
    rows = table_read_costs(spark, small_dir).collect()
    total = prepared_query_log(spark, small_dir).groupBy().sum("credits_used").first()[0]
    assert sum(r["credits"] for r in rows) == pytest.approx(total)
    assert len(rows) > 3 and all(r["users"] <= r["queries"] for r in rows)
