"""Scheduled checks as commands that tell a scheduler how they ended.

``python -m leakwise.commands cost-gate DATA_DIR REPORT_DIR`` (or
``quality-audit``, ``anomaly-check``, ``stop-gate``) exits with 0 when all is well and with 1
when the release is blocked, a check failed or a finding is severe.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from leakwise.plans.cost import run_regression_gate
from leakwise.plans.quality import run_quality_audit, run_stop_gate
from leakwise.plans.reports import run_anomaly_check


def cost_gate(spark: SparkSession, data_dir: str, report_dir: str) -> bool:
    """May the release go ahead?"""
    return not run_regression_gate(spark, data_dir, report_dir)[1]


def quality_audit(spark: SparkSession, data_dir: str, report_dir: str) -> bool:
    """Did every data-quality check pass?"""
    return run_quality_audit(spark, data_dir, f"{report_dir}/audit")[1]


def anomaly_check(spark: SparkSession, data_dir: str, report_dir: str) -> bool:
    """Are all KPI findings below high severity?"""
    return not run_anomaly_check(spark, data_dir, report_dir)[1]


def stop_gate(spark: SparkSession, data_dir: str, report_dir: str) -> bool:
    """Did data tests, quality checks and metric parity all pass?"""
    return run_stop_gate(spark, data_dir, report_dir)[1]


COMMANDS = {
    "cost-gate": cost_gate,
    "quality-audit": quality_audit,
    "anomaly-check": anomaly_check,
    "stop-gate": stop_gate,
}


def main(arguments: list[str] | None = None) -> int:
    """Run one check and return its exit status."""
    parser = argparse.ArgumentParser(prog="leakwise.commands", description=__doc__)
    parser.add_argument("check", choices=COMMANDS)
    parser.add_argument("data_dir")
    parser.add_argument("report_dir")
    given = parser.parse_args(arguments)
    spark = SparkSession.builder.config("spark.sql.session.timeZone", "UTC").getOrCreate()
    return 0 if COMMANDS[given.check](spark, given.data_dir, given.report_dir) else 1


if __name__ == "__main__":
    sys.exit(main())
