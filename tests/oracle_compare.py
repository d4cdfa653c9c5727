"""Compare a Spark result with DuckDB reference SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = [
    "crm_products", "crm_agents", "crm_accounts", "crm_opportunities", "lead_events",
    "campaign_spend", "prompt_log", "query_history", "pipeline_runs", "task_runs",
    "metric_points", "incident_log",
]


def duckdb_rows(data_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "__float__") and not isinstance(v, (int, bool)):
        return round(float(v), 9)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def normalized(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def diff(spark_rows, oracle_rows, limit: int = 5) -> list[str]:
    """Rows present on one side only, as printable lines."""
    a = normalized(tuple(r) for r in spark_rows)
    b = normalized(oracle_rows)
    if a == b:
        return []
    sa, sb = set(a), set(b)
    out = [f"spark {len(a)} rows, oracle {len(b)} rows"]
    out += [f"spark only: {r}" for r in list(sa - sb)[:limit]]
    out += [f"oracle only: {r}" for r in list(sb - sa)[:limit]]
    return out
