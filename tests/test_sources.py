"""File sources and sinks: headed CSV with CRLF endings, landed JSON Lines,
result exports and the Parquet bronze export.

Names and addresses below are made up for the tests.
"""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from leakwise.operators.quality import failing_rows
from leakwise.sources.bronze import export_bronze, export_results, pseudonymize_teams, read_crm_csv
from leakwise.sources.leads import read_landed_leads, sanitize_leads
from leakwise.sources.schemas import CRM_ACCOUNTS, CRM_AGENTS


def _scratch() -> str:
    return tempfile.mkdtemp(prefix="leakwise-src-")


def test_crm_csv_with_crlf(spark):
    folder = _scratch()
    with open(os.path.join(folder, "accounts.csv"), "w", newline="") as fh:
        fh.write("account,sector,year_established,revenue,employees,office_location,subsidiary_of\r\n")
        fh.write("Acme Corp,Retail ,1999,12.5,40,Norway,\r\n")
        fh.write('"Nova, North",software,2001,,7,Chile,Acme Corp\r\n')
    df = read_crm_csv(spark, os.path.join(folder, "accounts.csv"), CRM_ACCOUNTS)
    rows = {r["account"]: r for r in df.collect()}
    assert set(rows) == {"Acme Corp", "Nova, North"}
    assert rows["Acme Corp"]["year_established"] == 1999
    assert rows["Nova, North"]["subsidiary_of"] == "Acme Corp"
    assert rows["Nova, North"]["revenue"] is None


def test_landed_json_keeps_file_and_hashes(spark):
    folder = _scratch()
    with open(os.path.join(folder, "07.jsonl"), "w") as fh:
        fh.write('{"lead_id": "a1", "email": "x@acme.test", "created_at": "2024-01-02T03:04:05", '
                 '"ingested_at": "2024-01-02T04:00:00.000001+00:00"}\n')
        fh.write('{"lead_id": "a2", "created_at": "not-a-date", "ingested_at": "2024-01-02T04:00:00.000001+00:00"}\n')
    raw = read_landed_leads(spark, folder)
    assert raw.filter(F.col("landed_file").endswith("07.jsonl")).count() == 2
    out = sanitize_leads(raw, keep_file=True).collect()
    assert [r["lead_id"] for r in out] == ["a1"]
    assert out[0]["company_name"] == "acme" and "email" not in out[0].asDict()


def test_result_exports_round_trip(spark):
    folder = _scratch()
    df = spark.createDataFrame([("Gulf", 0.5), ("Andes", None)], "regional_office string, win_rate double")
    csv_path = export_results(df, os.path.join(folder, "csv"), "csv")
    back = spark.read.option("header", True).schema(df.schema).csv(csv_path)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)
    json_path = export_results(df, os.path.join(folder, "json"), "json")
    assert spark.read.schema(df.schema).json(json_path).count() == 2


def test_bronze_export_refuses_raw_email_and_hashes_names(spark):
    folder = _scratch()
    teams = spark.createDataFrame([(" Ana Example", "Bo Example ", "Gulf")], CRM_AGENTS)
    pipeline = spark.createDataFrame([("O1", 1.0)], "opportunity_id string, close_value double")
    leads = spark.createDataFrame([("L1", "h")], "lead_id string, email_hash string")
    paths = export_bronze(pipeline, pipeline, pipeline, leads, teams, folder)
    assert spark.read.parquet(paths["sales_pipeline"]).first()["currency_iso"] == "USD"
    hashed = spark.read.parquet(paths["sales_teams"]).first()
    assert hashed == pseudonymize_teams(teams).first()
    raw = spark.createDataFrame([("L1", "x@y.z")], "lead_id string, email string")
    try:
        export_bronze(pipeline, pipeline, pipeline, raw, teams, os.path.join(folder, "again"))
        raise AssertionError("raw e-mails exported")
    except ValueError:
        pass


def test_expression_check(spark):
    df = spark.createDataFrame(
        [("O1", "Prospecting", None), ("O2", "Engaging", None), ("O3", "Won", "2024-01-01")],
        "opportunity_id string, deal_stage string, engage_date string",
    )
    bad = failing_rows(df, (F.col("deal_stage") == "Prospecting") | F.col("engage_date").isNotNull())
    assert [r["opportunity_id"] for r in bad.collect()] == ["O2"]
