"""Versioned table sets, stored funnel stages and the resolution history."""

from __future__ import annotations

import datetime as dt
import os
import shutil
import tempfile

import pytest
from leakwise.operators.history import apply_snapshot
from leakwise.plans import build, history, ingest, quality
from leakwise.plans.build import FunnelBuild
from leakwise.plans.outlook import funnel_change_feed
from leakwise.plans.progress import kpi_restatement
from leakwise.sources.lead_log import LeadLog
from leakwise.sources.table_sets import TableSet, input_versions
from pyspark.errors import PySparkException


def test_a_set_switches_as_a_whole(spark):
    tables = TableSet(spark, tempfile.mkdtemp(prefix="set-") + "/tables")
    with pytest.raises(FileNotFoundError):
        tables.read("a")
    one, two = (spark.createDataFrame([(x,)], "x int") for x in (1, 2))
    assert tables.publish({"a": one, "b": one}, "7") == {"a": 1, "b": 1}
    broken = two.selectExpr("raise_error('unreadable') as x")
    with pytest.raises(PySparkException):
        tables.publish({"a": two, "b": broken}, "8")
    assert [tables.read(t).first().x for t in "ab"] == [1, 1] and tables.label() == "7"
    tables.publish({"a": two, "b": two})
    assert [tables.read(t).first().x for t in "ab"] == [2, 2] and tables.label() == ""


def test_input_versions_follow_the_files(spark):
    path = tempfile.mkdtemp(prefix="input-") + "/t"
    spark.range(3).write.json(path)
    first = input_versions(spark, {"t": path})
    assert first == input_versions(spark, {"t": path})
    spark.range(1).write.mode("append").json(path)
    assert input_versions(spark, {"t": path}) != first and input_versions(spark, {}) == {}


def test_two_reports_prepare_leads_once(spark, small_dir, monkeypatch):
    folder = tempfile.mkdtemp(prefix="inputs-") + "/data"
    shutil.copytree(small_dir, folder)
    prepared = []
    funnel_leads = build.funnel_leads
    monkeypatch.setattr(build, "funnel_leads", lambda leads: prepared.append(1) or funnel_leads(leads))
    first = FunnelBuild(spark, folder).overview.collect()
    assert FunnelBuild(spark, folder).public_overview.count() and len(prepared) == 1
    assert sorted(FunnelBuild(spark, folder).overview.collect()) == sorted(first) and len(prepared) == 1
    earlier = FunnelBuild(spark, folder, extract_date=dt.date(2024, 12, 1)).overview
    assert earlier.count() and len(prepared) == 1  # another extract has the same leads
    os.utime(f"{folder}/lead_events.parquet", (1_800_000_000, 1_800_000_000))
    assert FunnelBuild(spark, folder).overview.count() == len(first) and len(prepared) == 2


def test_all_extracts_share_one_preparation_of_leads(spark, small_dir, monkeypatch):
    folder = tempfile.mkdtemp(prefix="inputs-") + "/data"
    shutil.copytree(small_dir, folder)
    prepared = []
    sanitize_leads = build.sanitize_leads
    monkeypatch.setattr(build, "sanitize_leads", lambda *a, **k: prepared.append(1) or sanitize_leads(*a, **k))
    restated = kpi_restatement(spark, folder).select("extract_date", "regional_office", "metric_month", "win_rate")
    assert len(prepared) == 1
    for day in history.extract_dates(spark, folder):
        alone = FunnelBuild(spark, folder, as_of=day, extract_date=day, lead_cutoff=day).overview
        got = restated.filter(restated.extract_date == day).drop("extract_date").collect()
        assert sorted(got) == sorted(alone.select("regional_office", "metric_month", "win_rate").collect())


def test_resolution_history_equals_snapshots_applied_in_order(spark, small_dir):
    folded = None
    for day in history.extract_dates(spark, small_dir):
        resolved = FunnelBuild(spark, small_dir, lead_cutoff=day).resolved
        folded = apply_snapshot(
            folded, resolved, "lead_id", history.RESOLUTION_TRACKED, history.RESOLUTION_STORED, day
        ).checkpoint()
    at_once = history.lead_resolution_history(spark, small_dir)
    folded = folded.select(*at_once.columns)
    assert at_once.count() == folded.count() > 0
    assert at_once.exceptAll(folded).isEmpty()


def test_a_missing_lead_table_leaves_the_crm_tables(spark, small_dir):
    folder, base = tempfile.mkdtemp(prefix="inputs-") + "/data", tempfile.mkdtemp(prefix="daily-")
    shutil.copytree(small_dir, folder, ignore=shutil.ignore_patterns("lead_events*"))
    with pytest.raises(PySparkException):
        ingest.run_daily_build(spark, folder, base)
    assert TableSet(spark, f"{base}/bronze").published() is None


def test_the_change_feed_prepares_leads_once(spark, small_dir, monkeypatch):
    folder = tempfile.mkdtemp(prefix="inputs-") + "/data"
    shutil.copytree(small_dir, folder)
    prepared = []
    sanitize_leads = build.sanitize_leads
    monkeypatch.setattr(build, "sanitize_leads", lambda *a, **k: prepared.append(1) or sanitize_leads(*a, **k))
    assert funnel_change_feed(spark, folder).count() and len(prepared) == 1


def test_checks_store_no_tables_that_nobody_reads(spark, small_dir, monkeypatch):
    stored, publish = [], TableSet.publish
    monkeypatch.setattr(TableSet, "publish", lambda self, tables, *a: stored.extend(tables) or publish(self, tables, *a))
    monkeypatch.setattr(FunnelBuild, "store", lambda self, folder, *stages: stored.extend(stages))
    folder = tempfile.mkdtemp(prefix="inputs-") + "/data"
    shutil.copytree(small_dir, folder)
    assert quality.metric_parity_check(spark, folder).count() == 3
    assert sorted(stored) == ["fact", "leads", "resolved"]
    assert quality.duplicate_key_violations(spark, folder).count() and len(stored) == 3


def test_the_daily_build_tests_the_tables_that_it_wrote(spark, small_dir, monkeypatch):
    tested, violations = [], ingest.quality.funnel_rule_violations
    monkeypatch.setattr(ingest.quality, "funnel_rule_violations", lambda *t: tested.extend(t) or violations(*t))
    base = tempfile.mkdtemp(prefix="daily-")
    ingest.run_daily_build(spark, small_dir, base)
    current, resolved = ({f.split(base)[1].split("/part-")[0] for f in t.inputFiles()} for t in tested[:2])
    assert current == {"/staging/opportunities"} and resolved == {"/intermediate/lead_account_resolution"}


def test_a_compacted_lead_log_is_read_as_it_stands(spark, small_dir):
    log = LeadLog(spark, tempfile.mkdtemp(prefix="lead-log-"))
    leads = build.sanitize_leads(FunnelBuild(spark, small_dir).raw_leads, keep_file=True)
    for number in (0, 1):
        log.append(leads, number)
    before = log.read()
    rows = before.collect()
    log.compact(1)
    after = log.read()
    assert "Exchange" not in after._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(str, after.collect())) == sorted(map(str, rows))
    log.append(leads.limit(1), 2)
    assert log.read().count() == len(rows)


def test_stored_ids_are_compressed(spark):
    ids = spark.range(20_000).selectExpr("sha2(string(id), 256) AS id")  # 64 characters hold 32 bytes
    tables = TableSet(spark, tempfile.mkdtemp(prefix="set-"))
    tables.publish({"t": ids})
    size = sum(os.path.getsize(f.removeprefix("file://")) for f in tables.read("t").inputFiles())
    assert size < 20_000 * 45
