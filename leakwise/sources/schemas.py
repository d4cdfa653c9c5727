"""Declared schemas of every input table.

Inputs are always read with these schemas, never inferred, so a drifted
export fails at the scan instead of deep inside a job.  Times that arrive as
zone-less microseconds are ``timestamp_ntz``; jobs convert them to
``timestamp`` in a UTC session.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, D, I, L, B, DT, TS_NTZ = (
    T.StringType(),
    T.DoubleType(),
    T.IntegerType(),
    T.LongType(),
    T.BooleanType(),
    T.DateType(),
    T.TimestampNTZType(),
)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


CRM_PRODUCTS = _schema(("product", S), ("series", S), ("sales_price", D))

CRM_AGENTS = _schema(("sales_agent", S), ("manager", S), ("regional_office", S))

CRM_ACCOUNTS = _schema(
    ("account", S),
    ("sector", S),
    ("year_established", I),
    ("revenue", D),
    ("employees", I),
    ("office_location", S),
    ("subsidiary_of", S),
)

#: One row per opportunity per monthly extract of the sales pipeline.
CRM_OPPORTUNITIES = _schema(
    ("extract_date", DT),
    ("opportunity_id", S),
    ("sales_agent", S),
    ("product", S),
    ("account", S),
    ("deal_stage", S),
    ("engage_date", DT),
    ("close_date", DT),
    ("close_value", D),
)

#: The sales-pipeline file of one extract, as the CRM delivers it.
SALES_PIPELINE = _schema(*[(f.name, f.dataType) for f in CRM_OPPORTUNITIES.fields[1:]])

#: Raw lead events as they land; both times are ISO strings.
LEAD_EVENTS = _schema(
    ("lead_id", S),
    ("company_name", S),
    ("email", S),
    ("utm_source", S),
    ("utm_campaign", S),
    ("country", S),
    ("created_at", S),
    ("ingested_at", S),
    ("landed_file", S),
)

#: A landed lead file holds the event fields without the file name.
LANDED_LEAD = _schema(*[(f.name, f.dataType) for f in LEAD_EVENTS.fields[:-1]])

CAMPAIGN_SPEND = _schema(("utm_campaign", S), ("month", DT), ("marketing_spend", D))

PROMPT_LOG = _schema(
    ("prompt_id", L),
    ("logged_at", TS_NTZ),
    ("source", S),
    ("prompt", S),
    ("offices", T.ArrayType(S)),
    ("mode", S),
    ("date_start", DT),
    ("date_end", DT),
)

QUERY_HISTORY = _schema(
    ("query_id", S),
    ("query_tag", S),
    ("warehouse_name", S),
    ("user_name", S),
    ("environment", S),
    ("dbt_model_path", S),
    ("query_text", S),
    ("execution_status", S),
    ("total_elapsed_time", L),
    ("bytes_scanned", L),
    ("rows_produced", L),
    ("credits_used_cloud_services", D),
    ("credits_used_compute", D),
    ("start_time", TS_NTZ),
)

PIPELINE_RUNS = _schema(
    ("run_id", L),
    ("service", S),
    ("run_date", DT),
    ("started_at", TS_NTZ),
    ("execution_mode", S),
    ("execution_enabled", B),
    ("dispatch_status", S),
    ("incident_webhook_configured", B),
    ("dead_letter_found", B),
    ("escalation_status", S),
)

TASK_RUNS = _schema(
    ("task_run_id", L),
    ("run_id", L),
    ("job_name", S),
    ("target_table", S),
    ("started_at", TS_NTZ),
    ("duration_minutes", D),
    ("status", S),
    ("table_updated_at", S),
)

METRIC_POINTS = _schema(
    ("service", S), ("metric_type", S), ("ts", TS_NTZ), ("value", D), ("unit", S)
)

INCIDENT_LOG = _schema(
    ("event_id", L),
    ("incident_id", L),
    ("run_id", L),
    ("event_ts", TS_NTZ),
    ("source", S),
    ("event_type", S),
    ("severity", S),
    ("pattern_id", S),
    ("summary", S),
)

COST_GATE_RUNS = _schema(
    ("gate_run_id", L),
    ("release_line", S),
    ("run_at", TS_NTZ),
    ("report_status", S),
    ("credits_used", D),
    ("elapsed_seconds", D),
    ("baseline_credits", D),
    ("baseline_elapsed_seconds", D),
    ("verdict_status", S),
    ("blocked", T.BooleanType()),
)

TABLES: dict[str, T.StructType] = {
    "crm_products": CRM_PRODUCTS,
    "crm_agents": CRM_AGENTS,
    "crm_accounts": CRM_ACCOUNTS,
    "crm_opportunities": CRM_OPPORTUNITIES,
    "lead_events": LEAD_EVENTS,
    "campaign_spend": CAMPAIGN_SPEND,
    "prompt_log": PROMPT_LOG,
    "query_history": QUERY_HISTORY,
    "pipeline_runs": PIPELINE_RUNS,
    "task_runs": TASK_RUNS,
    "metric_points": METRIC_POINTS,
    "incident_log": INCIDENT_LOG,
    "cost_gate_runs": COST_GATE_RUNS,
}
