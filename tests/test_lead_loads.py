"""Lead loads that are repeated, or run again after they died halfway."""

from __future__ import annotations

import json
import os
import tempfile

import pytest
from leakwise.sources.bronze import ingest_lead_batch, read_bronze_leads
from leakwise.sources.lead_log import LeadLog
from leakwise.sources.leads import sanitize_leads
from leakwise.sources.schemas import LANDED_LEAD
from leakwise.streaming.lead_stream import start_lead_ingest


# The leads in this file are made up for the tests.
def lead(lead_id, created_at="2024-03-05T10:00:00", company="Acme", **more):
    return {"lead_id": lead_id, "created_at": created_at, "company_name": company, "email": "a@b.example"} | more


def landed(spark, file, *leads):
    schema = LANDED_LEAD.simpleString()[len("struct<"):-1] + ",landed_file:string"
    return spark.createDataFrame([lead | {"landed_file": file} for lead in leads], f"struct<{schema}>")


def test_a_replayed_load_keeps_its_audit_and_quarantine(spark):
    base = tempfile.mkdtemp(prefix="loads-")
    paths = [f"{base}/bronze", f"{base}/audit", f"{base}/quarantine"]
    first = landed(spark, "f1", lead("1"), lead("2"), lead("3", "not a date"))
    second = landed(spark, "f2", lead("2"), lead("4", "2024-04-01T00:00:00"))
    for _ in range(2):
        audit = ingest_lead_batch(spark, first, *paths, load_id="one")
        assert [(r.details, r.row_count) for r in audit.collect()] == [("f1", 2)]
    audit = ingest_lead_batch(spark, second, *paths, load_id="two")
    assert [(r.details, r.row_count) for r in audit.collect()] == [("f2", 1)]
    assert sorted(r.lead_id for r in read_bronze_leads(spark, paths[0]).collect()) == ["1", "2", "4"]
    assert [r.lead_id for r in spark.read.parquet(paths[2]).collect()] == ["3"]
    assert spark.read.parquet(paths[1]).count() == 2


def test_a_load_of_invalid_rows_only_leaves_an_empty_table(spark):
    base = tempfile.mkdtemp(prefix="loads-")
    audit = ingest_lead_batch(spark, landed(spark, "f1", lead("", "x")), f"{base}/b", f"{base}/a", f"{base}/q")
    assert audit.first().row_count == 0
    assert read_bronze_leads(spark, f"{base}/b").isEmpty()


@pytest.mark.parametrize("files_per_batch, compact_every", [(1000, 1000), (1, 1000), (1, 2)])
def test_stream_takes_files_by_name_whatever_their_times_and_batches(spark, files_per_batch, compact_every):
    base = tempfile.mkdtemp(prefix="stream-")
    os.mkdir(f"{base}/landing")

    def land(name, written, *leads):
        with open(f"{base}/landing/{name}", "w") as file:
            file.writelines(json.dumps(lead) + "\n" for lead in leads)
        os.utime(f"{base}/landing/{name}", (written, written))

    def run():
        paths = [f"{base}/{part}" for part in ("landing", "leads", "checkpoint", "audit", "quarantine")]
        options = {"files_per_batch": files_per_batch, "compact_every": compact_every}
        start_lead_ingest(spark, *paths, **options).awaitTermination()
        return {r.lead_id: r.company_name for r in LeadLog(spark, f"{base}/leads").read().collect()}

    land("10.jsonl", 1_700_000_900, lead("1", company="first"))
    land("11.jsonl", 1_700_000_100, lead("1", company="second"), lead("2"), lead("", company="invalid"))
    assert run() == {"1": "first", "2": "Acme"}
    land("12.jsonl", 1_700_001_000, lead("2", company="late"), lead("3"))
    assert run() == {"1": "first", "2": "Acme", "3": "Acme"}
    batches = spark.read.parquet(f"{base}/audit").collect()
    assert sum(r.row_count for r in batches) == 3
    assert len(batches) == (3 if files_per_batch == 1 else 2)
    assert spark.read.parquet(f"{base}/quarantine").count() == 1


def test_a_log_read_before_between_and_after_compactions(spark):
    log = LeadLog(spark, tempfile.mkdtemp(prefix="log-") + "/leads")
    assert log.read().isEmpty() and log.last_compacted() == -1

    def append(number, file, *leads):
        log.append(sanitize_leads(landed(spark, file, *leads), keep_file=True), number)

    def companies():
        return sorted((r.lead_id, r.company_name) for r in log.read().collect())

    append(0, "b", lead("1", company="b"), lead("2", company="b"))
    append(1, "c", lead("1", company="c"), lead("3", company="c"))
    assert [r.lead_id for r in log.added_by(1).collect()] == ["3"]
    before = companies()
    log.compact(1)
    assert companies() == before == [("1", "b"), ("2", "b"), ("3", "c")]
    for _ in range(2):  # a repeated load replaces itself
        append(2, "a", lead("1", company="a"), lead("4", company="a"))
        assert [r.lead_id for r in log.added_by(2).collect()] == ["4"]
        assert companies() == [("1", "a"), ("2", "b"), ("3", "c"), ("4", "a")]
    log.compact(2)
    assert companies() == [("1", "a"), ("2", "b"), ("3", "c"), ("4", "a")]
