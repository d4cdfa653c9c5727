"""Boundary cases of the operators on small hand-made rows.

Company names, e-mail addresses and identifiers below are made up for the
tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from leakwise.functions.stats import global_row_number
from leakwise.functions.text import email_company, norm_name, sha256_normalized
from leakwise.operators import anomalies, cost, matching, reliability, stitching
from leakwise.operators.history import SnapshotError, apply_snapshot, check_snapshot
from leakwise.sources.leads import (
    bronze_leads,
    first_per_load_key,
    funnel_candidates,
    funnel_leads,
    funnel_rows,
    sanitize_leads,
)


def _leads(spark, names):
    rows = [(f"L{i}", n, None, None, dt.datetime(2024, 1, 1)) for i, n in enumerate(names)]
    return spark.createDataFrame(
        rows, "lead_id string, company_name string, utm_source string, utm_campaign string, created_at timestamp"
    )


def _accounts(spark, names):
    return spark.createDataFrame(
        [(n, "Software ", "Norway") for n in names], "account string, sector string, office_location string"
    )


def test_match_tiers_and_bands(spark):
    leads = _leads(
        spark,
        ["NOVA NORTH CO.", "Nova North Co Ltd", "Nova", "New Nova North Co", "North",
         "The Nova North Co", "!!!", None],
    )
    res = {r["company_name"]: r for r in matching.resolve_leads(leads, _accounts(spark, ["Nova North Co"])).collect()}
    assert (res["NOVA NORTH CO."]["match_confidence"], res["NOVA NORTH CO."]["match_confidence_band"]) == (1.0, "high")
    assert res["NOVA NORTH CO."]["match_strategy"] == "deterministic"
    assert (res["Nova North Co Ltd"]["match_confidence"], res["Nova North Co Ltd"]["match_confidence_band"]) == (0.92, "medium")
    assert (res["Nova"]["match_confidence"], res["Nova"]["match_confidence_band"]) == (0.90, "medium")
    assert (res["New Nova North Co"]["match_confidence"], res["New Nova North Co"]["match_confidence_band"]) == (0.82, "low")
    assert (res["North"]["match_confidence"], res["North"]["match_confidence_band"]) == (0.80, "low")
    assert res["The Nova North Co"]["match_strategy"] == "unmatched"
    assert res["!!!"]["match_confidence"] == 0.0
    assert res[None]["match_confidence_band"] == "low"


def test_fuzzy_pairs_equal_brute_force(spark):
    import random

    rnd = random.Random(7)
    alphabet = "ab c"
    lnames = sorted({"".join(rnd.choice(alphabet) for _ in range(rnd.randint(1, 6))).strip() or "a" for _ in range(120)})
    anames = sorted({"".join(rnd.choice(alphabet) for _ in range(rnd.randint(1, 6))).strip() or "b" for _ in range(80)})
    got = {
        (r["L"], r["A"])
        for r in matching.name_pairs(
            spark.createDataFrame([(x,) for x in lnames], "L string"),
            spark.createDataFrame([(x,) for x in anames], "A string"),
        ).collect()
    }
    want = {(lv, av) for lv in lnames for av in anames if lv[0] == av[0] and (av in lv or lv in av)}
    assert got == want


def test_stitch_window_and_ties(spark):
    accounts = _accounts(spark, ["Acme"])
    leads = spark.createDataFrame(
        [("A", "Acme", None, None, dt.datetime(2024, 1, 10, 23, 0)),
         ("B", "Acme", None, None, dt.datetime(2024, 1, 10, 9, 0))],
        "lead_id string, company_name string, utm_source string, utm_campaign string, created_at timestamp",
    )
    resolved = matching.resolve_leads(leads, accounts)

    def opp(oid, eng):
        return (oid, "agent", "P", "Acme", "Engaging", eng, None, None, None, "Gulf", None, None,
                "software", "Norway", 1, 2, True, None)

    enriched = spark.createDataFrame(
        [opp("O2", dt.date(2024, 1, 9)), opp("O3", dt.date(2024, 1, 11)), opp("O1", dt.date(2024, 1, 11)),
         opp("O4", dt.date(2024, 5, 10))],
        "opportunity_id string, sales_agent string, product string, account string, deal_stage string, "
        "engage_date date, close_date date, close_value double, manager string, regional_office string, "
        "product_series string, sales_price double, sector string, office_location string, employees int, "
        "deal_stage_rank int, is_open boolean, cycle_days int",
    )
    st = {r["lead_id"]: r for r in stitching.stitched_view(stitching.stitch_leads(resolved, enriched)).collect()}
    assert st["A"]["opportunity_id"] == "O1" and st["A"]["days_to_engage"] == 1
    assert st["B"]["opportunity_id"] == "O1"


def test_sanitize_hash_and_company(spark):
    raw = spark.createDataFrame(
        [("x1", None, " Me@Contoso.io ", "2024-01-01T10:00:00", "2024-01-01T10:00:01.000001+00:00", "f1"),
         ("x2", "", "me@contoso.io", "2024-02-30T10:00:00", "2024-01-01T10:00:01.000001+00:00", "f1"),
         ("", "Acme", "a@b.c", "2024-01-01T10:00:00", "2024-01-01T10:00:01.000001+00:00", "f1"),
         (" ", "Acme", "no-at-sign", "2024-01-01T10:00:00", "2024-01-01T10:00:01.000001+00:00", "f1")],
        "lead_id string, company_name string, email string, created_at string, ingested_at string, landed_file string",
    ).withColumn("utm_source", F.lit(None).cast("string")).withColumn(
        "utm_campaign", F.lit(None).cast("string")).withColumn("country", F.lit(None).cast("string"))
    out = {r["lead_id"]: r for r in sanitize_leads(raw).collect()}
    assert set(out) == {"x1", " "}
    assert out["x1"]["company_name"] == "Contoso"
    import hashlib

    assert out["x1"]["email_hash"] == hashlib.sha256(b"me@contoso.io").hexdigest()


def test_replayed_file_adds_nothing(spark):
    row = ("x1", "Acme", "a@b.c", "web", None, "NO", "2024-01-01T10:00:00", "2024-01-01T10:00:01.000001+00:00")
    raw = spark.createDataFrame(
        [(*row, "f1"), (*row[:4], "", *row[5:], "f2"), (*row, "f3")],
        "lead_id string, company_name string, email string, utm_source string, utm_campaign string, "
        "country string, created_at string, ingested_at string, landed_file string",
    )
    assert bronze_leads(raw).count() == 1


def test_type2_history(spark):
    schema = "k string, stage string, mgr string"
    s1 = spark.createDataFrame([("a", "Engaging", "m1"), ("b", "Won", "m1"), ("c", "Lost", "m1")], schema)
    s2 = spark.createDataFrame([("a", "Won", "m1"), ("b", "Won", "m2")], schema)
    h1 = apply_snapshot(None, s1, "k", ["stage"], ["stage", "mgr"], dt.date(2024, 1, 1))
    h2 = apply_snapshot(h1, s2, "k", ["stage"], ["stage", "mgr"], dt.date(2024, 2, 1))
    rows = sorted((r["k"], str(r["valid_from"]), str(r["valid_to"]), r["stage"], r["mgr"]) for r in h2.collect())
    assert rows == [
        ("a", "2024-01-01", "2024-02-01", "Engaging", "m1"),
        ("a", "2024-02-01", "None", "Won", "m1"),
        ("b", "2024-01-01", "None", "Won", "m1"),
        ("c", "2024-01-01", "2024-02-01", "Lost", "m1"),
    ]
    replay = apply_snapshot(h2, s2, "k", ["stage"], ["stage", "mgr"], dt.date(2024, 2, 1))
    assert sorted(map(tuple, replay.collect())) == sorted(map(tuple, h2.collect()))
    try:
        check_snapshot(h2, s2, "k", dt.date(2023, 12, 1))
        raise AssertionError("older snapshot accepted")
    except SnapshotError:
        pass


def test_anomaly_severity(spark):
    def series(vals):
        return [("London", dt.date(2024, m + 1, 1), v, 0.1, 10.0) for m, v in enumerate(vals)]

    schema = "regional_office string, metric_month date, win_rate double, leakage_ratio double, avg_cycle_days double"
    ov = spark.createDataFrame(series([0.40, 0.42, 0.41, 0.68]), schema)
    found = {(r["metric"], r["severity"]) for r in anomalies.kpi_anomalies(ov, 1.0).collect()}
    assert ("win_rate", "critical") in found
    flat = spark.createDataFrame(series([0.1, 0.1, 0.1, 0.2]), schema)
    crit = {r["metric"]: r for r in anomalies.kpi_anomalies(flat).collect()}
    assert crit["win_rate"]["severity"] == "critical"
    assert "leakage_ratio" not in crit
    short = spark.createDataFrame(series([0.1, 0.5, 0.9]), schema)
    assert anomalies.kpi_anomalies(short).count() == 0


def test_exclusive_quartiles_and_outliers(spark):
    days = [dt.date(2024, 12, d) for d in range(1, 7)]
    daily = spark.createDataFrame(
        [("t", d, v) for d, v in zip(days, [45.0, 47.0, 46.0, 48.0, 45.0, 100.0])],
        "query_tag string, day date, spend double",
    )
    assert cost.cost_outliers(daily).first()["status"] == "anomaly"
    from leakwise.functions.stats import exclusive_quantile

    arr = spark.createDataFrame([([1.0, 2.0, 3.0, 10.0],)], "h array<double>")
    q = arr.select(exclusive_quantile(F.col("h"), F.size("h"), 0.25).alias("q1"),
                   exclusive_quantile(F.col("h"), F.size("h"), 0.75).alias("q3")).first()
    assert (q["q1"], q["q3"]) == (1.25, 8.25)


def test_health_grades(spark):
    tasks = spark.createDataFrame(
        [(1, 10, "j", "t", dt.datetime(2024, 1, 3, 0, 0), d, "success", u)
         for d, u in [(90.0, "2024-01-03T01:30:00Z"), (150.0, "2024-01-02 02:30:00"),
                      (250.0, "2024-01-01T04:10:00Z"), (None, "n/a")]],
        "task_run_id bigint, run_id bigint, job_name string, target_table string, started_at timestamp_ntz, "
        "duration_minutes double, status string, table_updated_at string",
    )
    assert [r["status"] for r in reliability.job_health(tasks).collect()] == [
        "healthy", "degraded", "unhealthy", "skipped"]
    runs = spark.createDataFrame([(10, "svc", dt.datetime(2024, 1, 3, 0, 0))],
                                 "run_id bigint, service string, started_at timestamp_ntz")
    ages = [r["status"] for r in reliability.table_health(runs, tasks).collect()]
    assert ages == ["healthy", "degraded", "unhealthy", "skipped"]


def test_global_row_number(spark):
    df = spark.range(0, 1000).select((F.col("id") % 97).alias("v"), F.col("id").cast("string").alias("k"))
    ranked = global_row_number(df.repartition(7), [F.col("v").desc(), F.col("k").asc()], "rank")
    got = [r["rank"] for r in ranked.orderBy(F.col("v").desc(), F.col("k").asc()).collect()]
    assert got == list(range(1, 1001))


def test_text_helpers(spark):
    df = spark.createDataFrame([("  Nova  North, Co. ", "a@b", "\tX@Y.z ")], "n string, e string, h string")
    r = df.select(norm_name(F.col("n")).alias("n"), email_company(F.col("e")).alias("c"),
                  sha256_normalized(F.col("h")).alias("h")).first()
    import hashlib

    assert r["n"] == "nova  north co"
    assert r["c"] == "b"
    assert r["h"] == hashlib.sha256(b"x@y.z").hexdigest()


def test_funnel_leads_need_one_row_for_each_campaign(spark):
    import itertools

    times = [dt.datetime(2024, 1, d) for d in (1, 2)]
    made_up = itertools.product(["a", " "], ["X", None], [None, "", "c"], times, times, ["f1", "f2"])
    rows = [(i, n, f"{k % 7:x}".ljust(64, "0"), f"s{k % 3}", c, None, t, u, f) for k, (i, n, c, t, u, f) in enumerate(made_up)]
    for part in (rows, rows[1::2], rows[::5], rows[2::7]):
        landed = spark.createDataFrame(
            part,
            "lead_id string, company_name string, email_hash string, utm_source string, utm_campaign string, "
            "country string, created_at timestamp, ingested_at timestamp, landed_file string",
        )
        candidates = funnel_candidates(funnel_rows(landed))
        assert candidates.count() <= 4
        kept = ["lead_id", "company_name", "utm_source", "utm_campaign", "created_at"]
        whole = funnel_leads(first_per_load_key(landed).drop("landed_file")).select(*kept).collect()
        got = funnel_leads(candidates.drop("landed_file", "email_hash")).select(*kept).collect()
        assert sorted(map(str, got)) == sorted(map(str, whole))
