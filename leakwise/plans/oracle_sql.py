"""Reference SQL (DuckDB dialect) stating what some queries return.

Each statement reads the input tables registered as views under their own
names.  The funnel statements are written by brute force (every lead name
against every account name of the same first character, every lead against
every deal of its account), independently of the Spark plans, and tests
compare the Spark queries with them.
"""

from __future__ import annotations

#: Shared steps of the funnel: sanitized and deduplicated leads, name
#: resolution, enriched current deals, stitching and velocity.
FUNNEL_CTES = r"""
s AS (
  SELECT lead_id,
    CASE WHEN company_name IS NOT NULL AND company_name <> '' THEN company_name
         WHEN email IS NULL OR email = '' OR strpos(email, '@') = 0 THEN NULL
         ELSE split_part(substr(email, strpos(email, '@') + 1), '.', 1) END AS company_name,
    CASE WHEN email IS NULL OR email = '' THEN NULL
         ELSE sha256(lower(regexp_replace(email, '^\s+|\s+$', '', 'g'))) END AS email_hash,
    utm_source, utm_campaign, country,
    try_strptime(created_at, '%Y-%m-%dT%H:%M:%S') AS created_at,
    strptime(substr(ingested_at, 1, 26), '%Y-%m-%dT%H:%M:%S.%f') AS ingested_at,
    landed_file
  FROM lead_events
  WHERE lead_id IS NOT NULL AND lead_id <> ''
    AND try_strptime(created_at, '%Y-%m-%dT%H:%M:%S') IS NOT NULL
),
bronze AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY lead_id, created_at, coalesce(utm_campaign, '')
      ORDER BY landed_file, ingested_at, company_name NULLS FIRST, email_hash NULLS FIRST,
               utm_source NULLS FIRST, utm_campaign NULLS FIRST, country NULLS FIRST) AS rn
    FROM s) WHERE rn = 1
),
leads AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY lead_id
      ORDER BY created_at, ingested_at, utm_campaign NULLS FIRST, company_name NULLS FIRST,
               utm_source NULLS FIRST, country NULLS FIRST, email_hash NULLS FIRST) AS rn
    FROM bronze) WHERE rn = 1
),
ln AS (
  SELECT *, nullif(lower(trim(regexp_replace(company_name, '[^A-Za-z0-9 ]', '', 'g'))), '') AS L
  FROM leads
),
an AS (
  SELECT DISTINCT account, lower(trim(regexp_replace(account, '[^A-Za-z0-9 ]', '', 'g'))) AS A
  FROM crm_accounts WHERE account IS NOT NULL
),
pairs AS (
  SELECT ln.lead_id, ln.L, an.account, an.A,
    CASE WHEN L = A THEN 'exact_name_match'
         WHEN starts_with(L, A) THEN 'lead_prefix_account_match'
         WHEN starts_with(A, L) THEN 'account_prefix_lead_match'
         WHEN contains(L, A) THEN 'lead_contains_account_match'
         WHEN contains(A, L) THEN 'account_contains_lead_match' END AS match_type
  FROM ln JOIN an ON ln.L IS NOT NULL AND an.A <> '' AND left(ln.L, 1) = left(an.A, 1)
),
scored AS (
  SELECT *, CAST(CASE match_type WHEN 'exact_name_match' THEN 1.0
      WHEN 'lead_prefix_account_match' THEN 0.92 WHEN 'account_prefix_lead_match' THEN 0.90
      WHEN 'lead_contains_account_match' THEN 0.82 ELSE 0.80 END AS DOUBLE) AS match_confidence
  FROM pairs WHERE match_type IS NOT NULL
),
best AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY lead_id ORDER BY match_confidence DESC, length(A) DESC, account) AS rn
    FROM scored) WHERE rn = 1
),
exact AS (
  SELECT lead_id, min(account) AS account FROM scored
  WHERE match_type = 'exact_name_match' GROUP BY lead_id
),
acct AS (
  SELECT account, lower(trim(sector)) AS sector, office_location, employees FROM crm_accounts
  WHERE account IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY account ORDER BY lower(trim(sector)) NULLS FIRST,
      office_location NULLS FIRST, employees NULLS FIRST) = 1
),
acct_loc AS (
  SELECT account, lower(trim(sector)) AS sector, office_location FROM crm_accounts
  WHERE account IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY account ORDER BY lower(trim(sector)) NULLS FIRST,
      office_location NULLS FIRST) = 1
),
resolved AS (
  SELECT ln.lead_id, ln.company_name, ln.utm_source, ln.utm_campaign, ln.created_at,
    coalesce(e.account, b.account) AS account,
    CASE WHEN e.account IS NOT NULL THEN 'exact_name_match'
         WHEN b.account IS NOT NULL THEN b.match_type ELSE 'unmatched' END AS match_type,
    CASE WHEN e.account IS NOT NULL THEN 'deterministic'
         WHEN b.account IS NOT NULL THEN 'fuzzy' ELSE 'unmatched' END AS match_strategy,
    CAST(CASE WHEN e.account IS NOT NULL THEN 1.0
         WHEN b.account IS NOT NULL THEN b.match_confidence ELSE 0.0 END AS DOUBLE) AS match_confidence
  FROM ln LEFT JOIN exact e USING (lead_id) LEFT JOIN best b USING (lead_id)
),
resolved_full AS (
  SELECT r.*, a.sector, a.office_location,
    CASE WHEN r.match_confidence >= 0.95 THEN 'high'
         WHEN r.match_confidence >= 0.85 THEN 'medium' ELSE 'low' END AS match_confidence_band
  FROM resolved r LEFT JOIN acct_loc a USING (account)
),
opp AS (
  SELECT DISTINCT opportunity_id, sales_agent,
    CASE WHEN product = 'OrbitPro' THEN 'Orbit Pro' ELSE product END AS product,
    nullif(trim(account), '') AS account, deal_stage, engage_date, close_date, close_value
  FROM crm_opportunities
  WHERE extract_date = (SELECT max(extract_date) FROM crm_opportunities)
),
prod AS (
  SELECT product, series, sales_price FROM crm_products WHERE product IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY product ORDER BY series NULLS FIRST, sales_price NULLS FIRST) = 1
),
team AS (
  SELECT sales_agent, manager, regional_office FROM crm_agents WHERE sales_agent IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY sales_agent ORDER BY manager NULLS FIRST,
      regional_office NULLS FIRST) = 1
),
enr AS (
  SELECT o.*, t.manager, t.regional_office, p.series AS product_series, p.sales_price,
    a.sector, a.office_location, a.employees,
    coalesce(o.deal_stage NOT IN ('Won', 'Lost'), true) AS is_open
  FROM opp o LEFT JOIN acct a ON a.account = o.account
  LEFT JOIN prod p ON p.product = o.product
  LEFT JOIN team t ON t.sales_agent = o.sales_agent
),
cand AS (
  SELECT r.lead_id, e.opportunity_id, e.sales_agent, e.manager, e.regional_office,
    e.sector AS opp_sector, e.product, e.deal_stage, e.engage_date, e.close_date,
    e.close_value, e.is_open,
    row_number() OVER (PARTITION BY r.lead_id ORDER BY e.engage_date, e.opportunity_id) AS rn
  FROM resolved r JOIN enr e ON e.account = r.account
   AND e.engage_date BETWEEN CAST(r.created_at AS DATE) AND CAST(r.created_at AS DATE) + 120
),
st AS (
  SELECT r.*, c.* EXCLUDE (lead_id, rn)
  FROM resolved_full r LEFT JOIN (SELECT * FROM cand WHERE rn = 1) c USING (lead_id)
),
vel AS (
  SELECT *,
    CASE WHEN opportunity_id IS NOT NULL AND engage_date IS NOT NULL
         THEN CAST(engage_date AS TIMESTAMP) END AS engaged_at,
    CAST(close_date AS TIMESTAMP) AS closed_at,
    CASE WHEN opportunity_id IS NOT NULL AND engage_date IS NOT NULL
         THEN engage_date - CAST(created_at AS DATE) END AS l2e,
    CASE WHEN opportunity_id IS NOT NULL AND engage_date IS NOT NULL AND close_date IS NOT NULL
         THEN close_date - engage_date END AS e2c,
    coalesce(is_open, false) AS open_flag,
    CASE WHEN coalesce(is_open, false) AND opportunity_id IS NOT NULL AND engage_date IS NOT NULL
         THEN DATE '2025-01-01' - engage_date END AS age
  FROM st
),
fact AS (
  SELECT *, l2e + e2c AS total_cycle_days,
    coalesce(age > 10, false) AS stalled,
    CASE WHEN coalesce(age > 10, false) THEN 'stalled_mid_funnel'
         WHEN NOT open_flag AND deal_stage = 'Lost' AND (close_value IS NULL OR close_value = 0)
           THEN 'closed_lost_no_value'
         WHEN NOT open_flag AND deal_stage = 'Lost' THEN 'closed_lost_with_value'
         ELSE 'healthy_or_won' END AS leakage_reason
  FROM vel
),
fact2 AS (
  SELECT *, leakage_reason IN ('stalled_mid_funnel', 'closed_lost_no_value') AS is_leakage_point
  FROM fact
)
"""

OVERVIEW_SELECT = """
SELECT coalesce(regional_office, 'Unknown') AS regional_office,
  CAST(date_trunc('month', coalesce(engaged_at, created_at)) AS DATE) AS metric_month,
  CAST(count(*) AS BIGINT) AS total_opportunities,
  CAST(count(*) FILTER (WHERE deal_stage = 'Won') AS BIGINT) AS won_opportunities,
  CAST(count(*) FILTER (WHERE deal_stage = 'Lost') AS BIGINT) AS lost_opportunities,
  CAST(count(*) FILTER (WHERE is_leakage_point) AS BIGINT) AS leakage_points,
  CAST(avg(total_cycle_days) AS DOUBLE) AS avg_cycle_days,
  CAST(avg(age) AS DOUBLE) AS avg_stage_age_days,
  CAST(count(*) FILTER (WHERE deal_stage = 'Won') / count(*) AS DOUBLE) AS win_rate,
  CAST(count(*) FILTER (WHERE is_leakage_point) / count(*) AS DOUBLE) AS leakage_ratio
FROM {source}
GROUP BY ALL
"""

PUBLIC_SECTOR_FILTER = """
(SELECT * FROM fact2 WHERE
  lower(trim(coalesce(opp_sector, ''))) IN ('public', 'public sector', 'government', 'federal',
    'state', 'municipal', 'education', 'nonprofit')
  OR contains(lower(trim(coalesce(opp_sector, ''))), 'gov')
  OR contains(lower(trim(coalesce(opp_sector, ''))), 'public')
  OR contains(lower(trim(coalesce(opp_sector, ''))), 'municip'))
"""

EXECUTIVE_OVERVIEW = "WITH " + FUNNEL_CTES + OVERVIEW_SELECT.format(source="fact2")

PUBLIC_SECTOR_OVERVIEW = "WITH " + FUNNEL_CTES + OVERVIEW_SELECT.format(source=PUBLIC_SECTOR_FILTER)

LEAD_ACCOUNT_RESOLUTION = "WITH " + FUNNEL_CTES + """
SELECT lead_id, company_name, utm_source, utm_campaign, created_at, account, sector,
  office_location, match_type, match_strategy, match_confidence, match_confidence_band
FROM resolved_full
"""

FUZZY_MATCH_CANDIDATES = "WITH " + FUNNEL_CTES + """
SELECT lead_id, account, match_type, match_confidence FROM scored
"""

LEAD_OPPORTUNITY_STITCH = "WITH " + FUNNEL_CTES + """
SELECT lead_id, created_at AS lead_created_at, utm_source, utm_campaign, match_strategy,
  match_confidence, match_confidence_band, account, opportunity_id, engage_date, close_date,
  deal_stage, close_value, CAST(engage_date - CAST(created_at AS DATE) AS INTEGER) AS days_to_engage
FROM st
"""

FUNNEL_METRICS_BY_OFFICE = "WITH " + FUNNEL_CTES + """
SELECT coalesce(regional_office, 'Unknown') AS regional_office,
  CAST(count(*) AS BIGINT) AS leads,
  CAST(count(*) FILTER (WHERE deal_stage = 'Won') / count(*) AS DOUBLE) AS win_rate,
  CAST(count(*) FILTER (WHERE is_leakage_point) / count(*) AS DOUBLE) AS leakage_ratio,
  CAST(avg(total_cycle_days) AS DOUBLE) AS avg_cycle_days,
  CAST(count(*) FILTER (WHERE engaged_at IS NOT NULL) / count(*) AS DOUBLE) AS conversion_ratio_lead_to_engaged
FROM fact2 GROUP BY ALL
"""

#: The prepared query log shared by the cost statements.
QUERY_LOG_CTE = r"""
log AS (
  SELECT query_id,
    CASE WHEN regexp_replace(coalesce(query_tag, ''), '^\s+|\s+$', '', 'g') = '' THEN 'un-tagged'
         ELSE regexp_replace(query_tag, '^\s+|\s+$', '', 'g') END AS query_tag,
    coalesce(warehouse_name, 'unknown') AS warehouse_name,
    coalesce(user_name, 'unknown') AS user_name,
    environment,
    CASE WHEN contains(lower(trim(coalesce(dbt_model_path, ''))), 'staging')
              OR contains(lower(trim(coalesce(query_tag, ''))), 'stg_') THEN 'staging'
         WHEN contains(lower(trim(coalesce(dbt_model_path, ''))), 'intermediate')
              OR contains(lower(trim(coalesce(query_tag, ''))), 'int_') THEN 'intermediate'
         WHEN contains(lower(trim(coalesce(dbt_model_path, ''))), 'marts')
              OR contains(lower(trim(coalesce(query_tag, ''))), 'fct_')
              OR contains(lower(trim(coalesce(query_tag, ''))), 'dim_') THEN 'marts'
         WHEN contains(lower(trim(coalesce(dbt_model_path, ''))), 'utils')
              OR contains(lower(trim(coalesce(dbt_model_path, ''))), 'macro') THEN 'utils'
         ELSE 'unknown' END AS layer,
    CAST(total_elapsed_time / 1000.0 AS DOUBLE) AS elapsed_seconds,
    bytes_scanned, rows_produced,
    CAST(coalesce(credits_used_cloud_services, 0) + coalesce(credits_used_compute, 0) AS DOUBLE)
      AS credits_used,
    start_time AS started_at_utc
  FROM query_history
  WHERE start_time >= TIMESTAMP '2025-01-01 00:00:00' - INTERVAL 1464 HOUR
    AND start_time < TIMESTAMP '2025-01-01 00:00:00'
    AND query_text IS NOT NULL
)
"""

COST_ATTRIBUTION = "WITH " + QUERY_LOG_CTE + """,
c AS (
  SELECT query_tag, warehouse_name, layer,
    greatest(0.0, coalesce(elapsed_seconds, 0.0)) AS e,
    greatest(0, coalesce(bytes_scanned, 0)) AS b,
    greatest(0.0, coalesce(credits_used, 0.0)) AS cr
  FROM log
),
g AS (
  SELECT 'total' AS scope, 'all' AS scope_key, count(*) AS n, sum(e) AS e, sum(b) AS b, sum(cr) AS cr FROM c
  UNION ALL SELECT 'query_tag', query_tag, count(*), sum(e), sum(b), sum(cr) FROM c GROUP BY query_tag
  UNION ALL SELECT 'warehouse', warehouse_name, count(*), sum(e), sum(b), sum(cr) FROM c GROUP BY warehouse_name
  UNION ALL SELECT 'layer', layer, count(*), sum(e), sum(b), sum(cr) FROM c GROUP BY layer
)
SELECT scope, scope_key, CAST(n AS BIGINT) AS query_count, CAST(e AS DOUBLE) AS elapsed_seconds,
  CAST(b AS BIGINT) AS bytes_scanned, CAST(cr AS DOUBLE) AS credits_used,
  CAST(CASE WHEN (SELECT sum(cr) FROM c) > 0 THEN cr / (SELECT sum(cr) FROM c) ELSE 0 END AS DOUBLE)
    AS credits_share,
  CAST(cr / n AS DOUBLE) AS avg_credits_per_query
FROM g
"""

QUERY_JOIN_COUNTS = "WITH " + QUERY_LOG_CTE.replace(
    "start_time AS started_at_utc", "start_time AS started_at_utc, query_text"
) + """
SELECT query_id, query_tag,
  CAST(len(regexp_extract_all(lower(query_text),
    'inner join|left join|right join|full join|cross join')) AS INTEGER) AS join_count
FROM log
"""

#: Each run's evaluation time: its latest task finish, else its start.
RUN_EVALUATION_CTE = r"""
fin AS (
  SELECT run_id, max(CASE WHEN duration_minutes > 0
      THEN started_at + to_microseconds(CAST(round(duration_minutes * 60 * 1000000) AS BIGINT))
      ELSE started_at END) AS fin
  FROM task_runs GROUP BY run_id
),
ev AS (
  SELECT r.run_id, r.service, r.started_at, coalesce(f.fin, r.started_at) AS evaluated_at
  FROM pipeline_runs r LEFT JOIN fin f USING (run_id)
),
fresh AS (
  SELECT t.task_run_id, t.run_id, t.target_table, ev.evaluated_at,
    epoch_us(ev.evaluated_at - try_strptime(
      regexp_replace(regexp_replace(trim(t.table_updated_at), 'Z$', ''),
                     '^(\d{4}-\d{2}-\d{2}) ', '\1T'),
      ['%Y-%m-%dT%H:%M:%S', '%Y-%m-%dT%H:%M:%S.%f'])) / 3.6e9 AS age_hours
  FROM task_runs t LEFT JOIN ev USING (run_id)
),
fresh_graded AS (
  SELECT *, CASE WHEN age_hours IS NULL THEN 'skipped' WHEN age_hours <= 24 THEN 'healthy'
                 WHEN age_hours <= 36 THEN 'degraded' ELSE 'unhealthy' END AS status
  FROM fresh
),
dur AS (
  SELECT task_run_id, run_id, job_name, duration_minutes,
    CASE WHEN duration_minutes IS NULL OR duration_minutes <= 0 THEN 'skipped'
         WHEN duration_minutes <= 120 THEN 'healthy'
         WHEN duration_minutes <= 180 THEN 'degraded' ELSE 'unhealthy' END AS status
  FROM task_runs
),
checks AS (
  SELECT run_id, status FROM fresh_graded UNION ALL SELECT run_id, status FROM dur
),
rollup AS (
  SELECT r.run_id, r.service,
    count(c.status) AS total_checks,
    count(*) FILTER (WHERE c.status = 'healthy') AS healthy,
    count(*) FILTER (WHERE c.status = 'degraded') AS degraded,
    count(*) FILTER (WHERE c.status = 'unhealthy') AS unhealthy,
    count(*) FILTER (WHERE c.status = 'skipped') AS skipped
  FROM pipeline_runs r LEFT JOIN checks c USING (run_id)
  GROUP BY r.run_id, r.service
)
"""

TABLE_FRESHNESS_HEALTH = "WITH " + RUN_EVALUATION_CTE + """
SELECT task_run_id, run_id, target_table, evaluated_at, CAST(age_hours AS DOUBLE) AS age_hours, status
FROM fresh_graded
"""

RUN_HEALTH_ROLLUP = "WITH " + RUN_EVALUATION_CTE + """
SELECT run_id, service, CAST(total_checks AS BIGINT) AS total_checks,
  CAST(healthy AS BIGINT) AS healthy, CAST(degraded AS BIGINT) AS degraded,
  CAST(unhealthy AS BIGINT) AS unhealthy, CAST(skipped AS BIGINT) AS skipped,
  CASE WHEN unhealthy > 0 THEN 'unhealthy' WHEN degraded > 0 THEN 'degraded'
       WHEN healthy > 0 THEN 'healthy' WHEN skipped > 0 THEN 'skipped' ELSE 'healthy' END
    AS overall_status
FROM rollup
"""

ERROR_BUDGET_STATUS = "WITH " + RUN_EVALUATION_CTE + """
SELECT run_id,
  CAST(15 * degraded + 45 * unhealthy AS DOUBLE) AS consumed_minutes,
  CAST(greatest(720 - (15 * degraded + 45 * unhealthy), 0) AS DOUBLE) AS remaining_minutes,
  CAST(0.5 * degraded + 1.5 * unhealthy AS DOUBLE) AS burn_rate_24h,
  CAST((0.5 * degraded + 1.5 * unhealthy) / 2 AS DOUBLE) AS burn_rate_7d,
  CASE WHEN 0.5 * degraded + 1.5 * unhealthy >= 2 THEN 'critical'
       WHEN 0.5 * degraded + 1.5 * unhealthy >= 1 THEN 'warning' ELSE 'healthy' END AS status
FROM rollup
"""

METRIC_TRENDS = """
WITH p AS (SELECT * FROM metric_points WHERE value IS NOT NULL),
g AS (
  SELECT service, metric_type,
    arg_max(value, (ts, value)) AS last_value,
    avg(value) FILTER (WHERE ts >= TIMESTAMP '2024-12-25 00:00:00' AND ts < TIMESTAMP '2025-01-01 00:00:00') AS recent_mean,
    max(value) FILTER (WHERE ts >= TIMESTAMP '2024-12-25 00:00:00' AND ts < TIMESTAMP '2025-01-01 00:00:00') AS recent_max,
    min(value) FILTER (WHERE ts >= TIMESTAMP '2024-12-25 00:00:00' AND ts < TIMESTAMP '2025-01-01 00:00:00') AS recent_min,
    count(*) FILTER (WHERE ts >= TIMESTAMP '2024-12-25 00:00:00' AND ts < TIMESTAMP '2025-01-01 00:00:00') AS recent_count,
    avg(value) FILTER (WHERE ts < TIMESTAMP '2024-12-25 00:00:00') AS older_mean
  FROM p GROUP BY service, metric_type
),
c AS (
  SELECT *, CASE WHEN older_mean <> 0 THEN (recent_mean - older_mean) / older_mean * 100 END AS change_pct
  FROM g
),
t AS (
  SELECT *, CASE WHEN recent_mean IS NULL OR older_mean IS NULL THEN 'insufficient_data'
                 WHEN older_mean = 0 OR abs(change_pct) < 2 THEN 'stable'
                 WHEN change_pct > 0 THEN 'degrading' ELSE 'improving' END AS trend
  FROM c
)
SELECT service, metric_type, CAST(last_value AS DOUBLE) AS last_value,
  CAST(recent_mean AS DOUBLE) AS recent_mean, CAST(recent_max AS DOUBLE) AS recent_max,
  CAST(recent_min AS DOUBLE) AS recent_min, CAST(recent_count AS BIGINT) AS recent_count,
  CAST(older_mean AS DOUBLE) AS older_mean, CAST(change_pct AS DOUBLE) AS change_pct, trend,
  CASE WHEN metric_type <> 'latency_minutes' THEN NULL
       WHEN change_pct > 5 THEN 'scale_up'
       WHEN trend IN ('stable', 'improving') THEN 'monitor' ELSE 'no_action' END AS recommendation
FROM t
"""

SLI_STATUS = """
WITH latest AS (
  SELECT service, metric_type AS indicator, arg_max(value, (ts, value)) AS current_value
  FROM metric_points
  WHERE value IS NOT NULL AND metric_type IN ('freshness_hours', 'latency_minutes', 'cost_per_record')
  GROUP BY ALL
),
g AS (
  SELECT *, CASE indicator WHEN 'freshness_hours' THEN 24.0 WHEN 'latency_minutes' THEN 120.0
                           ELSE 0.001 END AS slo_threshold
  FROM latest
),
s AS (
  SELECT *, CASE WHEN current_value <= slo_threshold THEN 'healthy'
                 WHEN current_value <= 1.5 * slo_threshold THEN 'degraded' ELSE 'unhealthy' END AS status
  FROM g
)
SELECT service, indicator, CAST(current_value AS DOUBLE) AS current_value,
  CAST(slo_threshold AS DOUBLE) AS slo_threshold, status,
  CASE WHEN count(*) FILTER (WHERE status = 'unhealthy') OVER (PARTITION BY service) > 0 THEN 'critical'
       WHEN count(*) FILTER (WHERE status = 'degraded') OVER (PARTITION BY service)
            / count(*) OVER (PARTITION BY service) > 0.3 THEN 'degraded'
       ELSE 'healthy' END AS service_status
FROM s
"""

RELIABILITY_COST = """
SELECT service,
  CAST(avg(value) FILTER (WHERE metric_type = 'cost_per_record') AS DOUBLE) AS mean_cost_per_record,
  CAST(avg(value) FILTER (WHERE metric_type = 'latency_minutes') AS DOUBLE) AS mean_latency_minutes,
  CAST(CASE WHEN avg(value) FILTER (WHERE metric_type = 'latency_minutes') > 0
       THEN avg(value) FILTER (WHERE metric_type = 'cost_per_record')
            / avg(value) FILTER (WHERE metric_type = 'latency_minutes') END AS DOUBLE)
    AS cost_per_latency_minute
FROM metric_points WHERE value IS NOT NULL GROUP BY service
"""

REMEDIATION_LATENCY = """
WITH g AS (
  SELECT incident_id,
    min(event_ts) FILTER (WHERE event_type IN ('pattern_detected', 'health_signal')) AS detected_at,
    min(event_ts) FILTER (WHERE contains(lower(coalesce(summary, '')), 'acknowledge incident')) AS ack,
    min(event_ts) FILTER (WHERE contains(lower(coalesce(summary, '')), 'validate rollback stabilization')
      OR contains(lower(coalesce(summary, '')), 'regenerate strict operational dashboard')
      OR contains(lower(coalesce(summary, '')), 'run targeted production health checks')
      OR contains(lower(coalesce(summary, '')), 'retry')) AS mit
  FROM incident_log GROUP BY incident_id
)
SELECT incident_id, detected_at,
  CAST(CASE WHEN ack >= detected_at THEN round(epoch_us(ack - detected_at) / 6e7, 3) END AS DOUBLE)
    AS detection_to_ack_minutes,
  CAST(CASE WHEN mit >= detected_at THEN round(epoch_us(mit - detected_at) / 6e7, 3) END AS DOUBLE)
    AS detection_to_mitigation_minutes
FROM g
"""

INGESTION_SLA_CHECK = """
WITH ok AS (
  SELECT r.service, t.job_name,
    max(t.started_at + to_microseconds(CAST(round(t.duration_minutes * 60 * 1000000) AS BIGINT))) AS last_success_at
  FROM task_runs t JOIN pipeline_runs r USING (run_id)
  WHERE t.status = 'success' AND t.duration_minutes > 0
    AND t.started_at + to_microseconds(CAST(round(t.duration_minutes * 60 * 1000000) AS BIGINT))
        <= TIMESTAMP '2024-12-31 09:00:00'
  GROUP BY ALL
),
expected AS (
  SELECT DISTINCT service, j.job_name FROM pipeline_runs,
    (VALUES ('land_leads'), ('load_crm'), ('load_leads')) AS j(job_name)
)
SELECT e.service, e.job_name, ok.last_success_at,
  CAST(epoch_us(TIMESTAMP '2024-12-31 09:00:00' - ok.last_success_at) / 3.6e9 AS DOUBLE) AS age_hours,
  ok.last_success_at IS NULL
    OR epoch_us(TIMESTAMP '2024-12-31 09:00:00' - ok.last_success_at) / 3.6e9 > 2 AS breached
FROM expected e LEFT JOIN ok USING (service, job_name)
"""

COST_LATENCY_CORRELATION = """
WITH h AS (
  SELECT service, date_trunc('hour', ts) AS hour,
    avg(value) FILTER (WHERE metric_type = 'cost_per_record') AS c,
    avg(value) FILTER (WHERE metric_type = 'latency_minutes') AS l
  FROM metric_points
  WHERE value IS NOT NULL AND metric_type IN ('cost_per_record', 'latency_minutes')
  GROUP BY ALL
),
g AS (
  SELECT service, count(*) AS n, covar_samp(c, l) AS cov, stddev_samp(c) AS sc, stddev_samp(l) AS sl
  FROM h WHERE c IS NOT NULL AND l IS NOT NULL GROUP BY service
),
s AS (SELECT DISTINCT service FROM metric_points)
SELECT s.service, CAST(coalesce(g.n, 0) AS BIGINT) AS pairs,
  CAST(CASE WHEN g.n >= 2 AND g.sc > 0 AND g.sl > 0 THEN round(g.cov / (g.sc * g.sl), 3) END AS DOUBLE)
    AS correlation,
  CAST(CASE WHEN g.n >= 2 AND g.sc > 0 AND g.sl > 0
       THEN round(g.cov / (g.sc * g.sl) * (g.n - 1) / g.n, 3) END AS DOUBLE) AS scaled_correlation
FROM s LEFT JOIN g USING (service)
"""

SALES_TEAM_SCORECARD = "WITH " + FUNNEL_CTES + """
SELECT sales_agent, manager, regional_office,
  CAST(count(*) AS BIGINT) AS opportunities_total,
  CAST(count(*) FILTER (WHERE deal_stage = 'Won') AS BIGINT) AS opportunities_won,
  CAST(count(*) FILTER (WHERE deal_stage = 'Lost') AS BIGINT) AS opportunities_lost,
  CAST(count(*) FILTER (WHERE deal_stage IS NOT NULL AND deal_stage NOT IN ('Won', 'Lost')) AS BIGINT)
    AS opportunities_open,
  CAST(count(*) FILTER (WHERE deal_stage = 'Won') / count(*) AS DOUBLE) AS win_rate,
  CAST(avg(close_value) AS DOUBLE) AS avg_close_value,
  CAST(max(close_value) AS DOUBLE) AS max_close_value
FROM enr GROUP BY sales_agent, manager, regional_office
"""

CAMPAIGN_CAC = "WITH " + FUNNEL_CTES + """,
spend AS (
  SELECT utm_campaign, month, sum(marketing_spend) AS marketing_spend
  FROM (SELECT DISTINCT * FROM campaign_spend) WHERE utm_campaign IS NOT NULL GROUP BY ALL
),
lead_side AS (
  SELECT utm_campaign, CAST(date_trunc('month', created_at) AS DATE) AS month,
    count(*) FILTER (WHERE engaged_at IS NOT NULL) AS engaged_leads
  FROM fact2 WHERE utm_campaign IS NOT NULL GROUP BY ALL
)
SELECT coalesce(s.utm_campaign, l.utm_campaign) AS utm_campaign, coalesce(s.month, l.month) AS month,
  CAST(s.marketing_spend AS DOUBLE) AS marketing_spend, CAST(l.engaged_leads AS BIGINT) AS engaged_leads,
  CAST(CASE WHEN l.engaged_leads > 0 THEN s.marketing_spend / l.engaged_leads END AS DOUBLE) AS cac_proxy
FROM spend s FULL JOIN lead_side l ON s.utm_campaign = l.utm_campaign AND s.month = l.month
"""

COST_REGRESSIONS_CTE = QUERY_LOG_CTE + """,
sides AS (
  SELECT CASE WHEN started_at_utc < TIMESTAMP '2024-12-01 00:00:00' THEN 'b' ELSE 'c' END AS side,
    query_tag, warehouse_name, layer,
    greatest(0.0, coalesce(elapsed_seconds, 0.0)) AS e, greatest(0.0, coalesce(credits_used, 0.0)) AS cr
  FROM log WHERE started_at_utc >= TIMESTAMP '2024-11-01 00:00:00'
),
attr AS (
  SELECT side, 'total' AS scope, 'all' AS scope_key, sum(cr) AS credits_used, sum(e) AS elapsed_seconds,
    count(*) AS query_count FROM sides GROUP BY side
  UNION ALL SELECT side, 'query_tag', query_tag, sum(cr), sum(e), count(*) FROM sides GROUP BY side, query_tag
  UNION ALL SELECT side, 'warehouse', warehouse_name, sum(cr), sum(e), count(*) FROM sides GROUP BY side, warehouse_name
  UNION ALL SELECT side, 'layer', layer, sum(cr), sum(e), count(*) FROM sides GROUP BY side, layer
)
"""

COST_REGRESSIONS = "WITH " + COST_REGRESSIONS_CTE + """,
long AS (
  SELECT side, scope, scope_key, 'credits_used' AS metric, credits_used AS v, 20.0 AS lim FROM attr
  UNION ALL SELECT side, scope, scope_key, 'elapsed_seconds', elapsed_seconds, 25.0 FROM attr
),
j AS (
  SELECT b.scope, b.scope_key, b.metric, b.v AS baseline_value, c.v AS current_value, b.lim,
    (c.v - b.v) / b.v * 100 AS change_pct
  FROM long b JOIN long c USING (scope, scope_key, metric)
  WHERE b.side = 'b' AND c.side = 'c' AND b.v > 0
)
SELECT scope, scope_key, metric, CAST(baseline_value AS DOUBLE) AS baseline_value,
  CAST(current_value AS DOUBLE) AS current_value, CAST(change_pct AS DOUBLE) AS change_pct,
  CAST(lim AS DOUBLE) AS threshold_pct,
  CAST(CASE WHEN scope <> 'total' THEN least(100.0, greatest(0.0, 100 * change_pct / lim)) END AS DOUBLE)
    AS severity
FROM j WHERE change_pct > lim
"""

NEW_COST_TAGS = "WITH " + COST_REGRESSIONS_CTE + """
SELECT c.scope_key AS query_tag, CAST(c.query_count AS BIGINT) AS query_count,
  CAST(c.credits_used AS DOUBLE) AS credits_used
FROM attr c
WHERE c.side = 'c' AND c.scope = 'query_tag'
  AND NOT EXISTS (SELECT 1 FROM attr b WHERE b.side = 'b' AND b.scope = 'query_tag' AND b.scope_key = c.scope_key)
"""

DAILY_COST_TREND = "WITH " + QUERY_LOG_CTE + """,
d AS (
  SELECT query_tag, CAST(started_at_utc AS DATE) AS day, sum(greatest(0.0, coalesce(credits_used, 0.0))) AS spend
  FROM log GROUP BY ALL
),
p AS (SELECT *, row_number() OVER (PARTITION BY query_tag ORDER BY day) - 1 AS pos FROM d)
SELECT query_tag, CAST(count(*) AS BIGINT) AS days,
  CAST(CASE WHEN count(*) > 1 THEN regr_slope(spend, pos) ELSE 0.0 END AS DOUBLE) AS slope,
  CAST(CASE WHEN count(*) > 1 THEN regr_intercept(spend, pos) ELSE avg(spend) END AS DOUBLE) AS intercept
FROM p GROUP BY query_tag
"""

PROD_SPEND_PROJECTION = "WITH " + QUERY_LOG_CTE + """,
g AS (
  SELECT query_tag,
    coalesce(sum(greatest(0.0, coalesce(credits_used, 0.0))) FILTER (WHERE environment IN ('staging', 'ci', 'dev')), 0.0) AS st,
    coalesce(sum(greatest(0.0, coalesce(credits_used, 0.0))) FILTER (WHERE environment = 'prod'), 0.0) AS pr
  FROM log GROUP BY query_tag
)
SELECT query_tag, CAST(st AS DOUBLE) AS staging_spend, CAST(pr AS DOUBLE) AS prod_spend,
  CAST(st * 5 AS DOUBLE) AS estimated_prod_today,
  CAST((st + 0.5) * 5 AS DOUBLE) AS estimated_prod_steady_state,
  CAST(least(0.95, 0.75 + 0.1 * 0.5 / greatest(st, 1.0)) AS DOUBLE) AS confidence,
  CAST(CASE WHEN pr > 0 THEN (st + 0.5) * 5 - pr ELSE 0 END AS DOUBLE) AS delta_vs_prod
FROM g
"""

PEER_SCAN_OUTLIERS = "WITH " + QUERY_LOG_CTE + """,
r AS (
  SELECT query_id, query_tag, CAST(bytes_scanned AS DOUBLE) / rows_produced AS bytes_per_row
  FROM log WHERE rows_produced > 0 AND bytes_scanned IS NOT NULL
),
m AS (SELECT query_tag, median(bytes_per_row) AS peer_median FROM r GROUP BY query_tag),
d AS (
  SELECT r.*, m.peer_median,
    (r.bytes_per_row - m.peer_median) / greatest(0.2 * m.peer_median, 1.0) AS deviation
  FROM r JOIN m USING (query_tag)
)
SELECT query_id, query_tag, CAST(bytes_per_row AS DOUBLE) AS bytes_per_row,
  CAST(peer_median AS DOUBLE) AS peer_median, CAST(deviation AS DOUBLE) AS deviation,
  CAST(least(70.0, 10 * (deviation - 2)) AS DOUBLE) AS estimated_savings_pct
FROM d WHERE deviation > 3
"""

#: The office-month overview as a reusable step.
OVERVIEW_CTES = FUNNEL_CTES + ",\nov AS (" + OVERVIEW_SELECT.format(source="fact2") + ")\n"

MONTHLY_OVERVIEW_QUERY = "WITH " + OVERVIEW_CTES + """
SELECT metric_month, regional_office, total_opportunities, won_opportunities, lost_opportunities,
  win_rate, leakage_ratio, avg_cycle_days, avg_stage_age_days
FROM ov WHERE metric_month BETWEEN DATE '2024-10-03' AND DATE '2025-01-01'
ORDER BY metric_month, regional_office LIMIT 5000
"""

TRAILING_TWELVE_MONTH_KPIS = "WITH " + OVERVIEW_CTES + """
SELECT metric_month, regional_office, total_opportunities, won_opportunities, lost_opportunities,
  leakage_points, round(win_rate, 4) AS win_rate, round(leakage_ratio, 4) AS leakage_ratio,
  round(avg_cycle_days, 2) AS avg_cycle_days, round(avg_stage_age_days, 2) AS avg_stage_age_days
FROM ov WHERE metric_month >= DATE '2024-01-01'
"""

PROLONGED_STAGE_AGE = "WITH " + OVERVIEW_CTES + """
SELECT regional_office, metric_month, avg_stage_age_days, leakage_ratio
FROM ov WHERE metric_month >= DATE '2024-07-01' AND avg_stage_age_days > 10
"""

DISTINCT_OFFICES = "WITH " + OVERVIEW_CTES + """
SELECT DISTINCT regional_office FROM ov WHERE regional_office IS NOT NULL
"""

MONTHLY_TREND = "WITH " + OVERVIEW_CTES + """
SELECT metric_month, CAST(sum(total_opportunities) AS BIGINT) AS total_opportunities,
  CAST(avg(win_rate) AS DOUBLE) AS win_rate, CAST(avg(leakage_ratio) AS DOUBLE) AS leakage_ratio,
  CAST(avg(avg_cycle_days) AS DOUBLE) AS avg_cycle_days
FROM ov GROUP BY metric_month
"""

EXECUTIVE_BRIEF = "WITH " + OVERVIEW_CTES + """,
m AS (
  SELECT metric_month, sum(total_opportunities) AS total, coalesce(avg(win_rate), 0.0) AS wr,
    coalesce(avg(leakage_ratio), 0.0) AS lr, avg(avg_cycle_days) AS cyc
  FROM ov GROUP BY metric_month
),
l AS (SELECT * FROM m ORDER BY metric_month DESC LIMIT 1),
p AS (SELECT * FROM m WHERE metric_month < (SELECT metric_month FROM l) ORDER BY metric_month DESC LIMIT 1)
SELECT l.metric_month AS latest_month, p.metric_month AS previous_month,
  CAST(l.total AS BIGINT) AS total_opportunities, CAST(l.wr AS DOUBLE) AS win_rate,
  CAST(l.lr AS DOUBLE) AS leakage_ratio, CAST(l.cyc AS DOUBLE) AS avg_cycle_days,
  CAST(l.total - p.total AS BIGINT) AS volume_delta,
  CAST((l.wr - p.wr) * 100 AS DOUBLE) AS win_rate_delta_pp,
  CAST((l.lr - p.lr) * 100 AS DOUBLE) AS leakage_delta_pp,
  CAST(l.cyc - p.cyc AS DOUBLE) AS cycle_delta_days
FROM l LEFT JOIN p ON true
"""

OFFICE_ACTIONS = "WITH " + OVERVIEW_CTES + """,
w AS (
  SELECT *, lag(leakage_ratio) OVER (PARTITION BY regional_office ORDER BY metric_month) AS prev_lr
  FROM ov
)
SELECT regional_office, metric_month, total_opportunities, win_rate, leakage_ratio, avg_cycle_days,
  CAST((leakage_ratio - prev_lr) * 100 AS DOUBLE) AS leakage_change_pp,
  CASE WHEN won_opportunities + lost_opportunities < 3 THEN 'Insufficient Data'
       WHEN coalesce(leakage_ratio >= 0.5, false) OR coalesce(win_rate <= 0.25, false)
            OR coalesce(avg_cycle_days >= 60, false) THEN 'Intervene'
       ELSE 'Monitor' END AS action
FROM w WHERE metric_month = (SELECT max(metric_month) FROM ov)
"""

SELECTION_KPIS = "WITH " + OVERVIEW_CTES + """,
sel AS (SELECT * FROM ov WHERE metric_month BETWEEN DATE '2024-10-03' AND DATE '2025-01-01')
SELECT CAST(coalesce(sum(total_opportunities), 0) AS BIGINT) AS total_opportunities,
  CAST(coalesce(avg(win_rate), 0.0) AS DOUBLE) AS win_rate,
  CAST(coalesce(avg(leakage_ratio), 0.0) AS DOUBLE) AS leakage_ratio,
  CAST(avg(avg_cycle_days) AS DOUBLE) AS avg_cycle_days
FROM sel
"""

LEAKAGE_REASON_QUERY = "WITH " + FUNNEL_CTES + """
SELECT leakage_reason, regional_office, CAST(count(*) AS BIGINT) AS leakage_events,
  CAST(avg(age) AS DOUBLE) AS avg_stage_age_days
FROM fact2 WHERE is_leakage_point GROUP BY ALL
"""

VELOCITY_BUCKET_QUERY = "WITH " + FUNNEL_CTES + """
SELECT CASE WHEN age IS NULL THEN 'not_applicable' WHEN age < 5 THEN '0_to_4_days'
            WHEN age < 10 THEN '5_to_9_days' WHEN age < 20 THEN '10_to_19_days'
            ELSE '20_plus_days' END AS stage_age_bucket,
  regional_office, CAST(count(*) AS BIGINT) AS opportunities,
  CAST(avg(total_cycle_days) AS DOUBLE) AS avg_total_cycle_days
FROM fact2 GROUP BY ALL
"""

QUESTION_ROUTING = "WITH " + OVERVIEW_CTES + """,
offices AS (SELECT DISTINCT regional_office AS o FROM ov WHERE regional_office IS NOT NULL),
p AS (SELECT prompt_id, lower(coalesce(prompt, '')) AS t FROM prompt_log),
named AS (
  SELECT p.prompt_id, list(o ORDER BY o) AS offices
  FROM p JOIN offices ON contains(p.t, lower(offices.o)) GROUP BY p.prompt_id
)
SELECT p.prompt_id,
  CASE WHEN contains(t, 'public sector') OR contains(t, 'government') OR contains(t, 'federal')
            OR contains(t, 'municipal') THEN 'Public Sector Monthly Overview'
       WHEN contains(t, 'velocity') OR contains(t, 'stage') THEN 'Pipeline Velocity'
       WHEN contains(t, 'team') OR contains(t, 'agent') OR contains(t, 'manager') THEN 'Sales Team Performance'
       WHEN contains(t, 'leak') OR contains(t, 'loss') OR contains(t, 'stalled') THEN 'Leakage Reason Analysis'
       ELSE 'Executive Monthly Overview' END AS template_key,
  coalesce(n.offices, []) AS named_offices
FROM p LEFT JOIN named n USING (prompt_id)
"""

KPI_ANOMALIES = "WITH " + OVERVIEW_CTES + """,
long AS (
  SELECT regional_office, metric_month, 'win_rate' AS metric, win_rate AS v FROM ov
  UNION ALL SELECT regional_office, metric_month, 'leakage_ratio', leakage_ratio FROM ov
  UNION ALL SELECT regional_office, metric_month, 'avg_cycle_days', avg_cycle_days FROM ov
),
pts AS (
  SELECT *, row_number() OVER (PARTITION BY regional_office, metric ORDER BY metric_month DESC) AS rk,
    count(*) OVER (PARTITION BY regional_office, metric) AS n
  FROM long WHERE v IS NOT NULL
),
g AS (
  SELECT regional_office, metric,
    max(metric_month) FILTER (WHERE rk = 1) AS latest_month,
    max(v) FILTER (WHERE rk = 1) AS latest_value,
    CASE WHEN min(v) FILTER (WHERE rk > 1) = max(v) FILTER (WHERE rk > 1)
         THEN min(v) FILTER (WHERE rk > 1) ELSE avg(v) FILTER (WHERE rk > 1) END AS m,
    CASE WHEN min(v) FILTER (WHERE rk > 1) = max(v) FILTER (WHERE rk > 1)
         THEN 0.0 ELSE stddev_pop(v) FILTER (WHERE rk > 1) END AS sd
  FROM pts WHERE n >= 4 GROUP BY regional_office, metric
),
z AS (
  SELECT *, latest_value - m AS delta,
    CASE WHEN sd = 0 THEN (CASE WHEN latest_value - m <> 0 THEN 'inf'::DOUBLE ELSE 0.0 END)
         ELSE abs(latest_value - m) / sd END AS z_score,
    CASE WHEN m = 0 THEN (CASE WHEN latest_value <> 0 THEN 1.0 ELSE 0.0 END)
         ELSE (latest_value - m) / abs(m) END AS change_pct
  FROM g
),
sev AS (
  SELECT *, CASE WHEN z_score = 'inf'::DOUBLE OR abs(change_pct) >= 0.5 THEN 'critical'
                 WHEN z_score >= 3.0 OR abs(change_pct) >= 0.3 THEN 'high'
                 WHEN z_score >= 2.0 OR abs(change_pct) >= 0.2 THEN 'medium' END AS severity
  FROM z
)
SELECT regional_office, metric, latest_month, CAST(latest_value AS DOUBLE) AS latest_value,
  CAST(m AS DOUBLE) AS baseline_mean, CAST(sd AS DOUBLE) AS baseline_stddev,
  CAST(z_score AS DOUBLE) AS z_score, CAST(change_pct AS DOUBLE) AS change_pct,
  CASE WHEN delta >= 0 THEN 'increase' ELSE 'decrease' END AS direction, severity
FROM sev WHERE severity IS NOT NULL
"""

SEASONAL_WEEKLY_SPEND = "WITH " + QUERY_LOG_CTE + """
SELECT query_tag, CAST(date_trunc('week', started_at_utc) AS DATE) AS week_start,
  CAST(weekofyear(date_trunc('week', started_at_utc)) AS INTEGER) AS week_of_year,
  CAST(sum(greatest(0.0, coalesce(credits_used, 0.0))) AS DOUBLE) AS spend,
  CAST(CASE WHEN weekofyear(date_trunc('week', started_at_utc)) BETWEEN 42 AND 52 THEN 1.25
            WHEN weekofyear(date_trunc('week', started_at_utc)) BETWEEN 1 AND 4 THEN 0.85
            ELSE 1.0 END AS DOUBLE) AS seasonal_factor
FROM log GROUP BY ALL
"""

TOP_EXPENSIVE_QUERIES = "WITH " + QUERY_LOG_CTE + """
SELECT query_id, query_tag, warehouse_name, layer, elapsed_seconds, bytes_scanned, credits_used
FROM log ORDER BY credits_used DESC, elapsed_seconds DESC, query_id LIMIT 20
"""

SCAN_SAVINGS = "WITH " + QUERY_LOG_CTE + """,
f AS (
  SELECT query_id, query_tag,
    CAST(CASE WHEN rows_produced > 0 THEN CAST(bytes_scanned AS DOUBLE) / rows_produced
         ELSE bytes_scanned END AS DOUBLE) AS bytes_per_row,
    credits_used, bytes_scanned
  FROM log WHERE bytes_scanned IS NOT NULL
),
g AS (
  SELECT query_id, query_tag, bytes_per_row, credits_used, credits_used / 2 AS estimated_savings,
    2.0 AS effort_hours, credits_used / 2 / 2.0 AS roi
  FROM f WHERE bytes_per_row > 1000000 OR (credits_used >= 15 AND bytes_scanned >= 100000)
)
SELECT query_id, query_tag, bytes_per_row, CAST(credits_used AS DOUBLE) AS credits_used,
  CAST(estimated_savings AS DOUBLE) AS estimated_savings, CAST(effort_hours AS DOUBLE) AS effort_hours,
  CAST(roi AS DOUBLE) AS roi,
  CAST(row_number() OVER (ORDER BY roi DESC, query_id) AS INTEGER) AS roi_rank,
  CAST(sum(estimated_savings) OVER () AS DOUBLE) AS total_savings
FROM g
"""

DAILY_COST_OUTLIERS = "WITH " + QUERY_LOG_CTE + """,
d AS (
  SELECT query_tag, CAST(started_at_utc AS DATE) AS day,
    sum(greatest(0.0, coalesce(credits_used, 0.0))) AS spend
  FROM log GROUP BY ALL
),
l AS (SELECT query_tag, max(day) AS latest_day FROM d GROUP BY query_tag),
lv AS (SELECT d.query_tag, d.day AS latest_day, d.spend AS latest_spend FROM d JOIN l
       ON d.query_tag = l.query_tag AND d.day = l.latest_day),
h AS (
  SELECT d.query_tag, d.spend, row_number() OVER (PARTITION BY d.query_tag ORDER BY d.spend) AS r,
    count(*) OVER (PARTITION BY d.query_tag) AS n
  FROM d JOIN l ON d.query_tag = l.query_tag AND d.day < l.latest_day
),
hs AS (
  SELECT query_tag, n, avg(spend) AS mean, stddev_samp(spend) AS sd, min(spend) AS mn, max(spend) AS mx,
    list(spend ORDER BY spend) AS vals
  FROM h GROUP BY query_tag, n
),
q AS (
  SELECT *,
    vals[CAST(greatest(least(floor(0.25 * (n + 1)), n), 1) AS INTEGER)]
      + (0.25 * (n + 1) - floor(0.25 * (n + 1)))
      * (vals[CAST(greatest(least(ceil(0.25 * (n + 1)), n), 1) AS INTEGER)]
         - vals[CAST(greatest(least(floor(0.25 * (n + 1)), n), 1) AS INTEGER)]) AS q1,
    vals[CAST(greatest(least(floor(0.75 * (n + 1)), n), 1) AS INTEGER)]
      + (0.75 * (n + 1) - floor(0.75 * (n + 1)))
      * (vals[CAST(greatest(least(ceil(0.75 * (n + 1)), n), 1) AS INTEGER)]
         - vals[CAST(greatest(least(floor(0.75 * (n + 1)), n), 1) AS INTEGER)]) AS q3
  FROM hs
),
j AS (
  SELECT lv.*, coalesce(q.n, 0) AS n,
    CASE WHEN coalesce(q.n, 0) < 2 OR q.sd = 0 OR q.sd IS NULL THEN 0.0
         ELSE (lv.latest_spend - q.mean) / q.sd END AS z,
    CASE WHEN q.n >= 4 THEN q.q1 - 1.5 * (q.q3 - q.q1) WHEN q.n > 0 THEN q.mn END AS lo,
    CASE WHEN q.n >= 4 THEN q.q3 + 1.5 * (q.q3 - q.q1) WHEN q.n > 0 THEN q.mx END AS hi,
    100.0 * coalesce(len(list_filter(q.vals, lambda x: x < lv.latest_spend)), 0) / (coalesce(q.n, 0) + 1) AS pr
  FROM lv LEFT JOIN q USING (query_tag)
)
SELECT query_tag, latest_day, CAST(latest_spend AS DOUBLE) AS latest_spend,
  CAST(n AS BIGINT) AS history_days, CAST(round(z, 2) AS DOUBLE) AS z_score,
  CAST(round(lo, 2) AS DOUBLE) AS lower_fence, CAST(round(hi, 2) AS DOUBLE) AS upper_fence,
  CAST(round(pr, 1) AS DOUBLE) AS percentile_rank,
  CASE WHEN n = 0 THEN 'insufficient-history'
       WHEN abs(z) > 3 OR latest_spend < lo OR latest_spend > hi THEN 'anomaly' ELSE 'ok' END AS status
FROM j
"""

BUDGET_FORECAST = "WITH " + QUERY_LOG_CTE + """,
w AS (SELECT * FROM log WHERE started_at_utc >= TIMESTAMP '2024-12-01' AND started_at_utc < TIMESTAMP '2024-12-16'),
tags AS (SELECT DISTINCT query_tag FROM w),
days AS (SELECT CAST(d AS DATE) AS day, row_number() OVER (ORDER BY d) - 1 AS pos
         FROM range(DATE '2024-12-01', DATE '2024-12-16', INTERVAL 1 DAY) t(d)),
d AS (SELECT query_tag, CAST(started_at_utc AS DATE) AS day, sum(greatest(0.0, coalesce(credits_used, 0.0))) AS spend
      FROM w GROUP BY ALL),
dense AS (
  SELECT t.query_tag, days.pos, coalesce(d.spend, 0.0) AS spend
  FROM tags t CROSS JOIN days LEFT JOIN d ON d.query_tag = t.query_tag AND d.day = days.day
),
g AS (
  SELECT query_tag, sum(spend) AS burn, coalesce(regr_slope(spend, pos), 0.0) AS slope,
    coalesce(regr_intercept(spend, pos), avg(spend)) AS intercept
  FROM dense GROUP BY query_tag
),
o AS (
  SELECT *, CASE WHEN starts_with(lower(query_tag), 'stg_') THEN 'data-platform'
                 WHEN starts_with(lower(query_tag), 'int_') THEN 'analytics-eng'
                 WHEN starts_with(lower(query_tag), 'fct_') OR starts_with(lower(query_tag), 'dim_')
                   THEN 'sales-analytics'
                 WHEN starts_with(lower(query_tag), 'bi_') THEN 'bi-team' ELSE 'unowned' END AS owner,
    burn + (CASE WHEN slope > 0 THEN slope ELSE burn / 15 END) * 15 AS forecast
  FROM g
),
b AS (
  SELECT *, CASE owner WHEN 'data-platform' THEN 40.0 WHEN 'analytics-eng' THEN 60.0
                       WHEN 'sales-analytics' THEN 120.0 WHEN 'bi-team' THEN 30.0 ELSE 20.0 END AS budget
  FROM o
)
SELECT query_tag, owner, CAST(burn AS DOUBLE) AS burn, CAST(slope AS DOUBLE) AS slope,
  CAST(forecast AS DOUBLE) AS forecast, CAST(30 * intercept + 435 * slope AS DOUBLE) AS fitted_total,
  CAST(0.825 AS DOUBLE) AS confidence, CAST(budget AS DOUBLE) AS budget,
  CASE WHEN forecast > 0.8 * budget THEN 'trending-over-budget' ELSE 'within-budget' END AS status
FROM b
"""

#: Failure patterns per run and the detections that came before each run.
FAILURE_CTES = RUN_EVALUATION_CTE + r""",
rs AS (
  SELECT *, CASE WHEN unhealthy > 0 THEN 'unhealthy' WHEN degraded > 0 THEN 'degraded'
                 WHEN healthy > 0 THEN 'healthy' WHEN skipped > 0 THEN 'skipped' ELSE 'healthy' END
    AS overall_status
  FROM rollup
),
pts AS (
  SELECT service, metric_type AS indicator, ts, value FROM metric_points
  WHERE value IS NOT NULL AND metric_type IN ('freshness_hours', 'latency_minutes', 'cost_per_record')
),
run_sli AS (
  SELECT ev.run_id, ev.service, p.indicator, arg_max(p.value, (p.ts, p.value)) AS cv
  FROM ev JOIN pts p ON p.service = ev.service AND p.ts <= ev.evaluated_at
  GROUP BY ALL
),
graded AS (
  SELECT *, CASE WHEN cv <= lim THEN 'healthy' WHEN cv <= 1.5 * lim THEN 'degraded' ELSE 'unhealthy' END AS status
  FROM (SELECT *, CASE indicator WHEN 'freshness_hours' THEN 24.0 WHEN 'latency_minutes' THEN 120.0
                                 ELSE 0.001 END AS lim FROM run_sli)
),
dash AS (
  SELECT run_id,
    CASE WHEN count(*) FILTER (WHERE status = 'unhealthy') > 0 THEN 'critical'
         WHEN count(*) FILTER (WHERE status = 'degraded') / count(*) > 0.3 THEN 'degraded'
         ELSE 'healthy' END AS service_status
  FROM graded GROUP BY run_id
),
fp AS (
  SELECT DISTINCT run_id, pattern_id, severity FROM (
    SELECT run_id, 'health_unhealthy' AS pattern_id, 'P1' AS severity FROM rs WHERE overall_status = 'unhealthy'
    UNION ALL SELECT run_id, 'health_degraded', 'P2' FROM rs WHERE overall_status = 'degraded'
    UNION ALL SELECT run_id, 'dashboard_critical', 'P1' FROM dash WHERE service_status = 'critical'
    UNION ALL SELECT run_id, 'dashboard_degraded', 'P2' FROM dash WHERE service_status = 'degraded'
    UNION ALL SELECT run_id, 'sli_unhealthy_' || indicator, 'P1' FROM graded WHERE status = 'unhealthy'
    UNION ALL SELECT run_id, 'sli_degraded_' || indicator, 'P2' FROM graded WHERE status = 'degraded'
    UNION ALL SELECT run_id, 'rollback_executed', 'P1' FROM pipeline_runs
      WHERE execution_mode = 'controlled' AND coalesce(execution_enabled, false)
    UNION ALL SELECT run_id, 'incident_dispatch_failed', 'P1' FROM pipeline_runs
      WHERE coalesce(incident_webhook_configured, false) AND coalesce(dispatch_status <> 'sent', true)
    UNION ALL SELECT run_id, 'dead_letter_escalation_failed', 'P1' FROM pipeline_runs
      WHERE coalesce(dead_letter_found, false) AND coalesce(escalation_status <> 'sent', true)
  )
),
det AS (
  SELECT r.service, i.pattern_id, i.event_ts FROM incident_log i JOIN pipeline_runs r USING (run_id)
  WHERE i.event_type = 'pattern_detected' AND i.run_id IS NOT NULL
),
pr AS (SELECT f.*, r.service, r.started_at FROM fp f JOIN pipeline_runs r USING (run_id)),
recent AS (
  SELECT pr.run_id, pr.pattern_id, pr.severity, count(d.event_ts) AS recent_count
  FROM pr LEFT JOIN det d ON d.service = pr.service AND d.pattern_id = pr.pattern_id
    AND d.event_ts >= pr.started_at - INTERVAL 24 HOUR AND d.event_ts < pr.started_at
  GROUP BY ALL
),
kept AS (SELECT * FROM recent WHERE recent_count < 3)
"""

FAILURE_PATTERNS = "WITH " + FAILURE_CTES + "SELECT run_id, pattern_id, severity FROM fp"

ALERT_SUPPRESSION = "WITH " + FAILURE_CTES + """
SELECT run_id, pattern_id, severity, CAST(recent_count AS BIGINT) AS recent_count FROM kept
"""

ALERT_FATIGUE = "WITH " + FAILURE_CTES + """,
hist AS (
  SELECT pr.run_id, pr.pattern_id, count(d.event_ts) AS n,
    coalesce(sum(CASE WHEN d.event_ts IS NULL THEN 0
                      ELSE power(0.5, epoch_us(pr.started_at - d.event_ts) / 3.6e9 / 24) END), 0) AS w
  FROM pr LEFT JOIN det d ON d.service = pr.service AND d.pattern_id = pr.pattern_id
    AND d.event_ts >= pr.started_at - INTERVAL 168 HOUR AND d.event_ts < pr.started_at
  GROUP BY ALL
),
per_run AS (
  SELECT run_id, count(*) AS p, count(*) FILTER (WHERE n >= 3) AS c, count(*) FILTER (WHERE w >= 3) AS wc
  FROM hist GROUP BY run_id
)
SELECT r.run_id, CAST(coalesce(p, 0) AS BIGINT) AS pattern_count,
  CAST(CASE WHEN p > 0 THEN c / p ELSE 0 END AS DOUBLE) AS count_score,
  CAST(CASE WHEN p > 0 THEN wc / p ELSE 0 END AS DOUBLE) AS weighted_score
FROM pipeline_runs r LEFT JOIN per_run USING (run_id)
"""

BLAST_RADIUS = SLI_STATUS.replace("\nSELECT service, indicator,", ",\nsli AS (SELECT service, indicator,", 1).rstrip() + """),
dep AS (
  SELECT * FROM (VALUES
    ('freshness_hours', 'bi-refresh'), ('freshness_hours', 'funnel-build'), ('freshness_hours', 'quality-suite'),
    ('latency_minutes', 'funnel-build'), ('latency_minutes', 'bi-refresh'), ('latency_minutes', 'cost-monitor'),
    ('latency_minutes', 'lead-ingest'), ('latency_minutes', 'crm-load'), ('cost_per_record', 'cost-monitor')
  ) AS t(indicator, dependant)
),
imp AS (SELECT service, indicator FROM sli WHERE status IN ('degraded', 'unhealthy')),
br AS (
  SELECT s.service,
    coalesce(list(DISTINCT i.indicator ORDER BY i.indicator) FILTER (WHERE i.indicator IS NOT NULL), []) AS impaired_indicators,
    coalesce(list(DISTINCT d.dependant ORDER BY d.dependant) FILTER (WHERE d.dependant IS NOT NULL), []) AS dependants
  FROM (SELECT DISTINCT service FROM sli) s LEFT JOIN imp i USING (service) LEFT JOIN dep d USING (indicator)
  GROUP BY s.service
)
SELECT service, impaired_indicators, dependants, CAST(len(dependants) AS INTEGER) AS dependant_count,
  CASE WHEN len(dependants) >= 5 THEN 'high' WHEN len(dependants) >= 2 THEN 'medium'
       WHEN len(dependants) >= 1 THEN 'low' ELSE 'none' END AS blast_radius
FROM br
"""

SANITIZED_LEADS = "WITH " + FUNNEL_CTES + """
SELECT lead_id, company_name, email_hash, utm_source, utm_campaign, country, created_at, ingested_at FROM s
"""

LEAD_BATCH_INGEST = "WITH " + FUNNEL_CTES + """
SELECT lead_id, company_name, email_hash, utm_source, utm_campaign, country, created_at, ingested_at FROM bronze
"""

STAGED_ACCOUNTS = """
SELECT account, lower(trim(sector)) AS sector, year_established, revenue AS revenue_musd, employees,
  office_location, nullif(trim(subsidiary_of), '') AS subsidiary_of
FROM crm_accounts
"""

STAGED_OPPORTUNITIES = """
SELECT extract_date, opportunity_id, sales_agent,
  CASE WHEN product = 'OrbitPro' THEN 'Orbit Pro' ELSE product END AS product,
  nullif(trim(account), '') AS account, deal_stage, engage_date, close_date, close_value
FROM crm_opportunities
"""

EXACT_NAME_MATCHES = "WITH " + FUNNEL_CTES + """
SELECT ln.lead_id, e.account,
  CASE WHEN e.account IS NULL THEN 'unmatched' ELSE 'exact_name_match' END AS match_type,
  CAST(CASE WHEN e.account IS NULL THEN 0.0 ELSE 1.0 END AS DOUBLE) AS match_confidence
FROM ln LEFT JOIN (SELECT lead_id, account FROM scored WHERE match_type = 'exact_name_match') e
  USING (lead_id)
"""

BEST_FUZZY_MATCH = "WITH " + FUNNEL_CTES + """
SELECT lead_id, account, match_type, match_confidence FROM best
"""

UNMATCHED_LEADS = "WITH " + FUNNEL_CTES + """
SELECT lead_id, company_name, CAST(NULL AS VARCHAR) AS account, 'unmatched' AS match_type,
  'unmatched' AS match_strategy, CAST(0.0 AS DOUBLE) AS match_confidence
FROM resolved WHERE match_strategy = 'unmatched'
"""

ENRICHED_OPPORTUNITIES = "WITH " + FUNNEL_CTES + """
SELECT opportunity_id, sales_agent, product, account, deal_stage, engage_date, close_date, close_value,
  manager, regional_office, product_series, sales_price, sector, office_location, employees,
  CAST(CASE WHEN deal_stage = 'Prospecting' THEN 1 WHEN deal_stage = 'Engaging' THEN 2
            WHEN deal_stage IN ('Won', 'Lost') THEN 3 ELSE 0 END AS INTEGER) AS deal_stage_rank,
  is_open, CAST(close_date - engage_date AS INTEGER) AS cycle_days
FROM enr
"""

FUNNEL_VELOCITY = "WITH " + FUNNEL_CTES + """
SELECT lead_id, opportunity_id, deal_stage, open_flag AS is_open, created_at AS lead_created_at,
  engaged_at, closed_at, CAST(l2e AS INTEGER) AS lead_to_engage_days,
  CAST(e2c AS INTEGER) AS engage_to_close_days, CAST(total_cycle_days AS INTEGER) AS total_cycle_days,
  CAST(age AS INTEGER) AS current_stage_age_days, stalled AS is_mid_funnel_stalled,
  coalesce(NOT open_flag AND e2c > 30, false) AS was_slow_closed
FROM fact2
"""

REVENUE_FUNNEL_FACT = "WITH " + FUNNEL_CTES + """
SELECT lead_id, opportunity_id, account, sales_agent, manager, regional_office, opp_sector AS sector,
  product, utm_source, utm_campaign, match_strategy, match_confidence_band, deal_stage, close_value,
  open_flag AS is_open, created_at AS lead_created_at, engaged_at, closed_at,
  CAST(total_cycle_days AS INTEGER) AS total_cycle_days, CAST(age AS INTEGER) AS current_stage_age_days,
  stalled AS is_mid_funnel_stalled, coalesce(NOT open_flag AND e2c > 30, false) AS was_slow_closed,
  leakage_reason,
  CASE WHEN age IS NULL THEN 'not_applicable' WHEN age < 5 THEN '0_to_4_days'
       WHEN age < 10 THEN '5_to_9_days' WHEN age < 20 THEN '10_to_19_days' ELSE '20_plus_days' END
    AS stage_age_bucket,
  is_leakage_point
FROM fact2
"""

#: One row per lead and milestone, in stage order.
EVENTS_CTE = FUNNEL_CTES + """,
ev AS (
  SELECT lead_id, opportunity_id, 1 AS stage_order, 'lead_created' AS stage_event, created_at AS event_ts
  FROM st
  UNION ALL
  SELECT lead_id, opportunity_id, 2, 'opportunity_engaged', CAST(engage_date AS TIMESTAMP) FROM st
  WHERE opportunity_id IS NOT NULL AND engage_date IS NOT NULL
  UNION ALL
  SELECT lead_id, opportunity_id, 3, 'opportunity_closed', CAST(close_date AS TIMESTAMP) FROM st
  WHERE close_date IS NOT NULL
)
"""

FUNNEL_STAGE_EVENTS = "WITH " + EVENTS_CTE + """
SELECT ev.lead_id, ev.opportunity_id, CAST(ev.stage_order AS INTEGER) AS stage_order, ev.stage_event,
  ev.event_ts, st.account, st.sales_agent, st.manager, st.regional_office, st.opp_sector AS sector,
  st.product, st.utm_campaign, st.deal_stage, st.close_value, st.is_open
FROM ev JOIN st USING (lead_id)
"""

STAGE_TRANSITIONS = "WITH " + EVENTS_CTE + """
SELECT lead_id, opportunity_id, CAST(stage_order AS INTEGER) AS stage_order, stage_event, event_ts,
  lag(stage_event) OVER w AS prev_stage_event, lag(event_ts) OVER w AS prev_event_ts,
  lead(stage_event) OVER w AS next_stage_event, lead(event_ts) OVER w AS next_event_ts,
  CAST(CAST(event_ts AS DATE) - CAST(lag(event_ts) OVER w AS DATE) AS INTEGER) AS days_since_prev_event,
  CAST(CAST(lead(event_ts) OVER w AS DATE) - CAST(event_ts AS DATE) AS INTEGER) AS days_to_next_event
FROM ev
WINDOW w AS (PARTITION BY lead_id, opportunity_id ORDER BY stage_order, event_ts)
"""

SECTOR_LTV_PROXY = "WITH " + FUNNEL_CTES + """,
f AS (SELECT * FROM fact2 WHERE deal_stage = 'Won' AND closed_at IS NOT NULL),
g AS (
  SELECT opp_sector AS sector, CAST(date_trunc('quarter', closed_at) AS DATE) AS quarter,
    count(*) AS won_deals, avg(close_value) AS avg_won_value
  FROM f GROUP BY ALL
),
rf AS (SELECT * FROM (VALUES ('technology', 1.4), ('software', 1.6), ('medical', 1.3), ('finance', 1.5))
       AS t(sector, factor))
SELECT g.sector, g.quarter, CAST(won_deals AS BIGINT) AS won_deals,
  CAST(avg_won_value AS DOUBLE) AS avg_won_value, CAST(rf.factor AS DOUBLE) AS expected_repeat_factor,
  CAST(avg_won_value * rf.factor AS DOUBLE) AS ltv_proxy
FROM g LEFT JOIN rf USING (sector)
"""

AGENT_PSEUDONYMS = r"""
SELECT CASE WHEN sales_agent IS NULL OR sales_agent = '' THEN NULL
            ELSE sha256(lower(regexp_replace(sales_agent, '^\s+|\s+$', '', 'g'))) END AS sales_agent_hash,
  CASE WHEN manager IS NULL OR manager = '' THEN NULL
       ELSE sha256(lower(regexp_replace(manager, '^\s+|\s+$', '', 'g'))) END AS manager_hash,
  regional_office
FROM crm_agents
"""

JOB_DURATION_HEALTH = "WITH " + RUN_EVALUATION_CTE + """
SELECT task_run_id, run_id, job_name, duration_minutes, status FROM dur
"""

ANOMALY_COUNTS = KPI_ANOMALIES.replace(
    "\nSELECT regional_office, metric, latest_month,", "\n, found AS (SELECT regional_office, metric, latest_month,", 1
) + """)
SELECT regional_office, metric, CAST(count(*) AS BIGINT) AS findings FROM found GROUP BY ALL
"""

ANOMALY_SUMMARY = KPI_ANOMALIES.replace(
    "\nSELECT regional_office, metric, latest_month,", "\n, found AS (SELECT regional_office, metric, latest_month,", 1
) + """)
SELECT CAST(count(*) AS BIGINT) AS finding_count,
  CAST(count(*) FILTER (WHERE severity IN ('high', 'critical')) AS BIGINT) AS severe_count,
  coalesce(list(DISTINCT regional_office ORDER BY regional_office), []) AS offices,
  coalesce(list(DISTINCT metric ORDER BY metric), []) AS metrics
FROM found
"""

LEAKAGE_BY_MONTH = "WITH " + OVERVIEW_CTES + """
SELECT metric_month, regional_office, leakage_points, total_opportunities, leakage_ratio
FROM ov WHERE metric_month >= DATE '2024-07-01'
"""

WIN_RATE_BY_MONTH = "WITH " + OVERVIEW_CTES + """
SELECT metric_month, regional_office, won_opportunities, total_opportunities, win_rate
FROM ov WHERE metric_month >= DATE '2024-07-01'
"""

TOP_LEAKING_OFFICES = OFFICE_ACTIONS.replace(
    "\nSELECT regional_office, metric_month, total_opportunities,", "\n, act AS (SELECT regional_office, metric_month, total_opportunities,", 1
) + """)
SELECT regional_office, leakage_ratio, win_rate, action FROM act
ORDER BY leakage_ratio DESC, regional_office LIMIT 8
"""

TEAM_PERFORMANCE_QUERY = SALES_TEAM_SCORECARD

PUBLIC_MONTHLY_OVERVIEW_QUERY = "WITH " + FUNNEL_CTES + ",\npov AS (" + OVERVIEW_SELECT.format(
    source=PUBLIC_SECTOR_FILTER
) + """)
SELECT metric_month, regional_office, total_opportunities, won_opportunities, lost_opportunities,
  win_rate, leakage_ratio, avg_cycle_days, avg_stage_age_days
FROM pov WHERE metric_month BETWEEN DATE '2024-10-03' AND DATE '2025-01-01'
"""

PREPARED_QUERY_LOG = "WITH " + QUERY_LOG_CTE + """
SELECT query_id, query_tag, warehouse_name, user_name, environment, layer, elapsed_seconds,
  bytes_scanned, rows_produced, credits_used, started_at_utc
FROM log
"""

COST_REGRESSION_GATE = """
WITH r AS (""" + COST_REGRESSIONS + """),
n AS (""" + NEW_COST_TAGS + """)
SELECT CAST((SELECT count(*) FROM r) AS BIGINT) AS regression_count,
  CAST((SELECT count(*) FROM n) AS BIGINT) AS new_tag_count,
  (SELECT count(*) FROM r) > 0 OR (SELECT count(*) FROM n) > 0 AS blocked,
  CASE WHEN (SELECT count(*) FROM r) > 0 AND (SELECT count(*) FROM n) > 0 THEN 'regressions_and_new_tags'
       WHEN (SELECT count(*) FROM r) > 0 THEN 'regressions'
       WHEN (SELECT count(*) FROM n) > 0 THEN 'new_tags' ELSE 'none' END AS reason
"""

LEAD_SOURCE_FRESHNESS = "WITH " + FUNNEL_CTES + """,
n AS (SELECT max(created_at) AS newest FROM bronze WHERE created_at >= TIMESTAMP '2024-12-02 00:00:00')
SELECT newest AS newest_created_at,
  CAST(epoch_us(TIMESTAMP '2025-01-01 00:00:00' - newest) / 3.6e9 AS DOUBLE) AS age_hours,
  CASE WHEN newest IS NULL THEN 'error'
       WHEN epoch_us(TIMESTAMP '2025-01-01 00:00:00' - newest) / 3.6e9 <= 48 THEN 'pass'
       WHEN epoch_us(TIMESTAMP '2025-01-01 00:00:00' - newest) / 3.6e9 <= 96 THEN 'warn'
       ELSE 'error' END AS status
FROM n
"""

KPI_ANOMALY_REPORT = KPI_ANOMALIES.replace(
    "\nSELECT regional_office, metric, latest_month,", "\n, found AS (SELECT regional_office, metric, latest_month,", 1
) + """)
SELECT regional_office, metric, latest_month, latest_value, z_score, change_pct, direction, severity
FROM found
"""

QUERY_COST_REPORT = COST_ATTRIBUTION

DAILY_FUNNEL_BUILD = EXECUTIVE_OVERVIEW

BRONZE_EXPORT = """
SELECT DISTINCT opportunity_id, sales_agent, product, account, deal_stage, engage_date, close_date,
  close_value, 'USD' AS currency_iso
FROM crm_opportunities WHERE extract_date = (SELECT max(extract_date) FROM crm_opportunities)
"""

RUN_HEALTH_REPORT = "WITH " + RUN_EVALUATION_CTE + """
SELECT run_id, service,
  CASE WHEN unhealthy > 0 THEN 'unhealthy' WHEN degraded > 0 THEN 'degraded'
       WHEN healthy > 0 THEN 'healthy' WHEN skipped > 0 THEN 'skipped' ELSE 'healthy' END AS overall_status,
  CAST(total_checks AS BIGINT) AS total_checks, CAST(degraded AS BIGINT) AS degraded,
  CAST(unhealthy AS BIGINT) AS unhealthy,
  CASE WHEN 0.5 * degraded + 1.5 * unhealthy >= 2 THEN 'critical'
       WHEN 0.5 * degraded + 1.5 * unhealthy >= 1 THEN 'warning' ELSE 'healthy' END AS budget_status,
  CAST(0.5 * degraded + 1.5 * unhealthy AS DOUBLE) AS burn_rate_24h
FROM rollup
"""

ALERT_ESCALATION = "WITH " + FAILURE_CTES + """,
svc_latest AS (
  SELECT service, metric_type AS indicator, arg_max(value, (ts, value)) AS cv FROM metric_points
  WHERE value IS NOT NULL AND metric_type IN ('freshness_hours', 'latency_minutes', 'cost_per_record')
  GROUP BY ALL
),
svc_graded AS (
  SELECT *, CASE WHEN cv <= lim THEN 'healthy' WHEN cv <= 1.5 * lim THEN 'degraded' ELSE 'unhealthy' END AS status
  FROM (SELECT *, CASE indicator WHEN 'freshness_hours' THEN 24.0 WHEN 'latency_minutes' THEN 120.0
                                 ELSE 0.001 END AS lim FROM svc_latest)
),
dep AS (
  SELECT * FROM (VALUES
    ('freshness_hours', 'bi-refresh'), ('freshness_hours', 'funnel-build'), ('freshness_hours', 'quality-suite'),
    ('latency_minutes', 'funnel-build'), ('latency_minutes', 'bi-refresh'), ('latency_minutes', 'cost-monitor'),
    ('latency_minutes', 'lead-ingest'), ('latency_minutes', 'crm-load'), ('cost_per_record', 'cost-monitor')
  ) AS t(indicator, dependant)
),
radius AS (
  SELECT g.service, count(DISTINCT d.dependant) AS n
  FROM svc_graded g LEFT JOIN dep d ON d.indicator = g.indicator AND g.status IN ('degraded', 'unhealthy')
  GROUP BY g.service
),
esc AS (
  SELECT k.run_id, k.severity,
    CASE WHEN k.severity = 'P2' AND rs.overall_status IN ('degraded', 'unhealthy')
              AND d.service_status IN ('degraded', 'critical') THEN 'P1'
         WHEN k.severity IN ('P2', 'P3') AND coalesce(ra.n, 0) >= 5 THEN 'P1'
         ELSE k.severity END AS new_sev
  FROM kept k JOIN pipeline_runs r USING (run_id)
  LEFT JOIN rs ON rs.run_id = k.run_id LEFT JOIN dash d ON d.run_id = k.run_id
  LEFT JOIN radius ra ON ra.service = r.service
)
SELECT run_id, CAST(count(*) AS BIGINT) AS pattern_count,
  CAST(count(*) FILTER (WHERE new_sev <> severity) AS BIGINT) AS escalated_count,
  min(new_sev) AS highest_severity
FROM esc GROUP BY run_id
"""

ONCALL_ALERT_RUN = ALERT_ESCALATION

OPPORTUNITY_HISTORY = """
WITH acct AS (
  SELECT account, lower(trim(sector)) AS sector FROM crm_accounts WHERE account IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY account ORDER BY lower(trim(sector)) NULLS FIRST) = 1
),
team AS (
  SELECT sales_agent, manager, regional_office FROM crm_agents WHERE sales_agent IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY sales_agent ORDER BY manager NULLS FIRST,
      regional_office NULLS FIRST) = 1
),
o AS (
  SELECT DISTINCT extract_date, opportunity_id, sales_agent,
    CASE WHEN product = 'OrbitPro' THEN 'Orbit Pro' ELSE product END AS product,
    nullif(trim(account), '') AS account, deal_stage, engage_date, close_date, close_value
  FROM crm_opportunities
),
e AS (
  SELECT o.*, t.regional_office, coalesce(o.deal_stage NOT IN ('Won', 'Lost'), true) AS is_open,
    dense_rank() OVER (ORDER BY o.extract_date) AS k
  FROM o LEFT JOIN team t ON t.sales_agent = o.sales_agent
),
dates AS (SELECT DISTINCT k, extract_date FROM e),
w AS (
  SELECT *,
    lag(k) OVER x AS pk,
    lag(deal_stage) OVER x AS p_stage, lag(close_date) OVER x AS p_close, lag(close_value) OVER x AS p_value,
    lag(is_open) OVER x AS p_open, lag(sales_agent) OVER x AS p_agent, lag(account) OVER x AS p_account
  FROM e WINDOW x AS (PARTITION BY opportunity_id ORDER BY k)
),
st AS (
  SELECT *, CASE WHEN pk IS NULL OR pk <> k - 1
      OR deal_stage IS DISTINCT FROM p_stage OR close_date IS DISTINCT FROM p_close
      OR close_value IS DISTINCT FROM p_value OR is_open IS DISTINCT FROM p_open
      OR sales_agent IS DISTINCT FROM p_agent OR account IS DISTINCT FROM p_account
    THEN 1 ELSE 0 END AS is_start
  FROM w
),
grp AS (SELECT *, sum(is_start) OVER (PARTITION BY opportunity_id ORDER BY k) AS g FROM st),
v AS (
  SELECT opportunity_id, g, min(k) AS k0, max(k) AS k1, arg_min(
    {'deal_stage': deal_stage, 'close_date': close_date, 'close_value': close_value, 'is_open': is_open,
     'sales_agent': sales_agent, 'account': account, 'product': product, 'engage_date': engage_date,
     'regional_office': regional_office}, k) AS r
  FROM grp GROUP BY opportunity_id, g
)
SELECT v.opportunity_id, d0.extract_date AS valid_from, d1.extract_date AS valid_to,
  r.deal_stage, r.close_date, r.close_value, r.is_open, r.sales_agent, r.account, r.product,
  r.engage_date, r.regional_office
FROM v JOIN dates d0 ON d0.k = v.k0 LEFT JOIN dates d1 ON d1.k = v.k1 + 1
"""

DUPLICATE_KEY_VIOLATIONS = "WITH " + FUNNEL_CTES + """,
cur AS (
  SELECT opportunity_id FROM crm_opportunities
  WHERE extract_date = (SELECT max(extract_date) FROM crm_opportunities)
),
keys AS (
  SELECT 'crm_accounts' AS table_name, account AS k FROM crm_accounts
  UNION ALL SELECT 'crm_products', product FROM crm_products
  UNION ALL SELECT 'crm_agents', sales_agent FROM crm_agents
  UNION ALL SELECT 'staged_opportunities', opportunity_id FROM cur
  UNION ALL SELECT 'lead_batch_ingest', lead_id FROM bronze
  UNION ALL SELECT 'lead_account_resolution', lead_id FROM resolved
  UNION ALL SELECT 'revenue_funnel_fact', lead_id FROM fact2
)
SELECT table_name, k AS key_value, CAST(count(*) AS BIGINT) AS occurrences
FROM keys WHERE k IS NOT NULL GROUP BY ALL HAVING count(*) > 1
"""

ACCEPTED_VALUE_VIOLATIONS = "WITH " + EVENTS_CTE + """,
vals AS (
  SELECT 'staged_opportunities' AS table_name, 'deal_stage' AS column_name, deal_stage AS v,
    deal_stage IN ('Prospecting', 'Engaging', 'Won', 'Lost') AS ok FROM opp
  UNION ALL SELECT 'lead_account_resolution', 'match_type', match_type,
    match_type IN ('exact_name_match', 'lead_prefix_account_match', 'account_prefix_lead_match',
                   'lead_contains_account_match', 'account_contains_lead_match', 'unmatched') FROM resolved_full
  UNION ALL SELECT 'lead_account_resolution', 'match_strategy', match_strategy,
    match_strategy IN ('deterministic', 'fuzzy', 'unmatched') FROM resolved_full
  UNION ALL SELECT 'lead_account_resolution', 'match_confidence_band', match_confidence_band,
    match_confidence_band IN ('high', 'medium', 'low') FROM resolved_full
  UNION ALL SELECT 'funnel_stage_events', 'stage_event', stage_event,
    stage_event IN ('lead_created', 'opportunity_engaged', 'opportunity_closed') FROM ev
  UNION ALL SELECT 'revenue_funnel_fact', 'leakage_reason', leakage_reason,
    leakage_reason IN ('stalled_mid_funnel', 'closed_lost_no_value', 'closed_lost_with_value',
                       'healthy_or_won') FROM fact2
)
SELECT table_name, column_name, v AS bad_value, CAST(count(*) AS BIGINT) AS row_count
FROM vals WHERE v IS NOT NULL AND NOT ok GROUP BY ALL
"""

RANGE_VIOLATIONS = "WITH " + OVERVIEW_CTES + """,
pov AS (""" + OVERVIEW_SELECT.format(source=PUBLIC_SECTOR_FILTER) + """),
ovs AS (SELECT 'executive_overview' AS t, * FROM ov UNION ALL SELECT 'public_sector_overview', * FROM pov),
vals AS (
  SELECT 'staged_opportunities' AS table_name, 'close_value' AS column_name, opportunity_id AS record_key,
    close_value AS v, close_value < 0 OR close_value > 1000000 AS bad FROM opp
  UNION ALL SELECT 'lead_account_resolution', 'match_confidence', lead_id, match_confidence,
    match_confidence < 0 OR match_confidence > 1 FROM resolved_full
  UNION ALL SELECT t, 'win_rate', regional_office || '|' || strftime(metric_month, '%Y-%m-%d'), win_rate,
    win_rate < 0 OR win_rate > 1 FROM ovs
  UNION ALL SELECT t, 'leakage_ratio', regional_office || '|' || strftime(metric_month, '%Y-%m-%d'), leakage_ratio,
    leakage_ratio < 0 OR leakage_ratio > 1 FROM ovs
  UNION ALL SELECT t, 'total_opportunities', regional_office || '|' || strftime(metric_month, '%Y-%m-%d'),
    total_opportunities, total_opportunities < 0 FROM ovs
  UNION ALL SELECT t, 'won_opportunities', regional_office || '|' || strftime(metric_month, '%Y-%m-%d'),
    won_opportunities, won_opportunities < 0 FROM ovs
  UNION ALL SELECT t, 'lost_opportunities', regional_office || '|' || strftime(metric_month, '%Y-%m-%d'),
    lost_opportunities, lost_opportunities < 0 FROM ovs
  UNION ALL SELECT t, 'leakage_points', regional_office || '|' || strftime(metric_month, '%Y-%m-%d'),
    leakage_points, leakage_points < 0 FROM ovs
)
SELECT table_name, column_name, record_key, CAST(v AS DOUBLE) AS bad_value
FROM vals WHERE v IS NOT NULL AND bad
"""

FUNNEL_RULE_VIOLATIONS = "WITH " + OVERVIEW_CTES + """,
pov AS (""" + OVERVIEW_SELECT.format(source=PUBLIC_SECTOR_FILTER) + """),
office_ratio AS (
  SELECT coalesce(regional_office, 'Unknown') AS o,
    count(*) FILTER (WHERE is_leakage_point) / count(*) AS r
  FROM fact2 GROUP BY 1
)
SELECT 'close_before_engage' AS rule, opportunity_id AS record_key FROM opp WHERE close_date < engage_date
UNION ALL SELECT 'terminal_without_close_date', opportunity_id FROM opp
  WHERE deal_stage IN ('Won', 'Lost') AND close_date IS NULL
UNION ALL SELECT 'value_out_of_bounds', opportunity_id FROM opp WHERE close_value < 0 OR close_value > 1000000
UNION ALL SELECT 'engaged_stage_without_engage_date', opportunity_id FROM opp
  WHERE deal_stage <> 'Prospecting' AND engage_date IS NULL
UNION ALL SELECT 'band_inconsistent', lead_id FROM resolved_full
  WHERE (match_confidence_band = 'high' AND match_confidence < 0.95)
     OR (match_confidence_band = 'medium' AND (match_confidence < 0.85 OR match_confidence >= 0.95))
     OR (match_confidence_band = 'low' AND match_confidence >= 0.85)
UNION ALL SELECT 'negative_days_to_engage', lead_id FROM st
  WHERE engage_date - CAST(created_at AS DATE) < 0
UNION ALL SELECT 'negative_velocity', lead_id FROM fact2 WHERE l2e < 0 OR e2c < 0 OR total_cycle_days < 0
UNION ALL SELECT 'executive_win_rate_bounds', regional_office || '|' || strftime(metric_month, '%Y-%m-%d')
  FROM ov WHERE win_rate IS NULL OR win_rate < 0 OR win_rate > 1
UNION ALL SELECT 'public_win_rate_bounds', regional_office || '|' || strftime(metric_month, '%Y-%m-%d')
  FROM pov WHERE win_rate IS NULL OR win_rate < 0 OR win_rate > 1
UNION ALL SELECT 'office_leakage_ratio_bounds', o FROM office_ratio WHERE r IS NULL OR r < 0 OR r > 1
"""

#: The funnel with the extract of 2024-12-01 as the current pipeline.
FUNNEL_CTES_DECEMBER = FUNNEL_CTES.replace(
    "WHERE extract_date = (SELECT max(extract_date) FROM crm_opportunities)",
    "WHERE extract_date = DATE '2024-12-01'",
)

METRIC_PARITY_CHECK = "WITH " + FUNNEL_CTES + """,
l AS (SELECT count(*) FILTER (WHERE deal_stage = 'Won') / count(*) AS wr,
        count(*) FILTER (WHERE is_leakage_point) / count(*) AS lr, avg(total_cycle_days) AS cy FROM fact2),
r AS (""" + "WITH " + FUNNEL_CTES_DECEMBER + """
      SELECT count(*) FILTER (WHERE deal_stage = 'Won') / count(*) AS wr,
        count(*) FILTER (WHERE is_leakage_point) / count(*) AS lr, avg(total_cycle_days) AS cy FROM fact2),
m AS (
  SELECT 'win_rate' AS metric, l.wr AS lv, r.wr AS rv FROM l, r
  UNION ALL SELECT 'leakage_ratio', l.lr, r.lr FROM l, r
  UNION ALL SELECT 'avg_cycle_days', l.cy, r.cy FROM l, r
)
SELECT metric, CAST(lv AS DOUBLE) AS left_value, CAST(rv AS DOUBLE) AS right_value,
  CAST(abs(lv - rv) AS DOUBLE) AS abs_diff,
  CASE WHEN lv IS NULL AND rv IS NULL THEN true WHEN lv IS NULL OR rv IS NULL THEN false
       ELSE abs(lv - rv) <= 0.02 END AS passed
FROM m
"""

FORECAST_ALERT_ACCURACY = """
WITH bf AS (""" + BUDGET_FORECAST + """),
r AS (""" + COST_REGRESSIONS + """),
n AS (""" + NEW_COST_TAGS + """),
alerted AS (SELECT DISTINCT query_tag AS t FROM bf WHERE status = 'trending-over-budget'),
regressed AS (
  SELECT DISTINCT t FROM (SELECT scope_key AS t FROM r WHERE scope = 'query_tag' UNION ALL SELECT query_tag FROM n)
),
c AS (
  SELECT count(*) FILTER (WHERE a.t IS NOT NULL AND g.t IS NOT NULL) AS hits,
    count(*) FILTER (WHERE a.t IS NOT NULL AND g.t IS NULL) AS fa,
    count(*) FILTER (WHERE a.t IS NULL AND g.t IS NOT NULL) AS mi
  FROM alerted a FULL JOIN regressed g ON a.t = g.t
),
p AS (
  SELECT *, hits + fa AS pn, hits + mi AS rn,
    CASE WHEN hits + fa > 0 THEN hits / (hits + fa) END AS prec,
    CASE WHEN hits + mi > 0 THEN hits / (hits + mi) END AS rec
  FROM c
)
SELECT CAST(hits AS BIGINT) AS hits, CAST(fa AS BIGINT) AS false_alarms, CAST(mi AS BIGINT) AS misses,
  CAST(prec AS DOUBLE) AS precision, CAST(rec AS DOUBLE) AS recall,
  CAST(CASE WHEN pn > 0 THEN ((prec + 1.96 * 1.96 / (2 * pn)) - 1.96 * sqrt(prec * (1 - prec) / pn + 1.96 * 1.96 / (4 * pn * pn)))
       / (1 + 1.96 * 1.96 / pn) END AS DOUBLE) AS precision_low,
  CAST(CASE WHEN pn > 0 THEN ((prec + 1.96 * 1.96 / (2 * pn)) + 1.96 * sqrt(prec * (1 - prec) / pn + 1.96 * 1.96 / (4 * pn * pn)))
       / (1 + 1.96 * 1.96 / pn) END AS DOUBLE) AS precision_high,
  CAST(CASE WHEN rn > 0 THEN ((rec + 1.96 * 1.96 / (2 * rn)) - 1.96 * sqrt(rec * (1 - rec) / rn + 1.96 * 1.96 / (4 * rn * rn)))
       / (1 + 1.96 * 1.96 / rn) END AS DOUBLE) AS recall_low,
  CAST(CASE WHEN rn > 0 THEN ((rec + 1.96 * 1.96 / (2 * rn)) + 1.96 * sqrt(rec * (1 - rec) / rn + 1.96 * 1.96 / (4 * rn * rn)))
       / (1 + 1.96 * 1.96 / rn) END AS DOUBLE) AS recall_high,
  CAST(CASE WHEN prec IS NOT NULL AND rec IS NOT NULL THEN 100 * (1 - least(prec, rec)) END AS DOUBLE) AS gap
FROM p
"""

def _resolution_as_of(day: str) -> str:
    """Lead resolution over the lead rows ingested before ``day``."""
    ctes = FUNNEL_CTES.replace(
        "  WHERE lead_id IS NOT NULL AND lead_id <> ''\n",
        f"  WHERE lead_id IS NOT NULL AND lead_id <> ''\n"
        f"    AND strptime(substr(ingested_at, 1, 26), '%Y-%m-%dT%H:%M:%S.%f') < TIMESTAMP '{day} 00:00:00'\n",
        1,
    )
    return (
        "(WITH " + ctes + f"SELECT DATE '{day}' AS d, lead_id, account, match_type, match_strategy, "
        "match_confidence, match_confidence_band, company_name, created_at FROM resolved_full)"
    )


#: The monthly extract dates of the pipeline, which are also the snapshot
#: dates of the lead-resolution history.
EXTRACT_DATES = ["2024-11-01", "2024-12-01", "2025-01-01"]

LEAD_RESOLUTION_HISTORY = (
    "WITH snaps AS ("
    + " UNION ALL ".join(f"SELECT * FROM {_resolution_as_of(d)}" for d in EXTRACT_DATES)
    + r"""),
e AS (SELECT *, dense_rank() OVER (ORDER BY d) AS k FROM snaps),
dates AS (SELECT DISTINCT k, d FROM e),
w AS (
  SELECT *, lag(k) OVER x AS pk, lag(account) OVER x AS p_account, lag(match_type) OVER x AS p_type,
    lag(match_strategy) OVER x AS p_strategy, lag(match_confidence) OVER x AS p_conf,
    lag(match_confidence_band) OVER x AS p_band
  FROM e WINDOW x AS (PARTITION BY lead_id ORDER BY k)
),
st AS (
  SELECT *, CASE WHEN pk IS NULL OR pk <> k - 1 OR account IS DISTINCT FROM p_account
      OR match_type IS DISTINCT FROM p_type OR match_strategy IS DISTINCT FROM p_strategy
      OR match_confidence IS DISTINCT FROM p_conf OR match_confidence_band IS DISTINCT FROM p_band
    THEN 1 ELSE 0 END AS is_start
  FROM w
),
grp AS (SELECT *, sum(is_start) OVER (PARTITION BY lead_id ORDER BY k) AS g FROM st),
v AS (
  SELECT lead_id, g, min(k) AS k0, max(k) AS k1,
    arg_min({'account': account, 'match_type': match_type, 'match_strategy': match_strategy,
             'match_confidence': match_confidence, 'match_confidence_band': match_confidence_band,
             'company_name': company_name, 'created_at': created_at}, k) AS r
  FROM grp GROUP BY lead_id, g
)
SELECT v.lead_id, d0.d AS valid_from, d1.d AS valid_to, r.account, r.match_type, r.match_strategy,
  r.match_confidence, r.match_confidence_band, r.company_name, r.created_at
FROM v JOIN dates d0 ON d0.k = v.k0 LEFT JOIN dates d1 ON d1.k = v.k1 + 1
"""
)

ORACLE_SQL: dict[str, str] = {
    "executive_overview": EXECUTIVE_OVERVIEW,
    "public_sector_overview": PUBLIC_SECTOR_OVERVIEW,
    "lead_account_resolution": LEAD_ACCOUNT_RESOLUTION,
    "fuzzy_match_candidates": FUZZY_MATCH_CANDIDATES,
    "lead_opportunity_stitch": LEAD_OPPORTUNITY_STITCH,
    "funnel_metrics_by_office": FUNNEL_METRICS_BY_OFFICE,
    "cost_attribution": COST_ATTRIBUTION,
    "query_join_counts": QUERY_JOIN_COUNTS,
    "table_freshness_health": TABLE_FRESHNESS_HEALTH,
    "run_health_rollup": RUN_HEALTH_ROLLUP,
    "error_budget_status": ERROR_BUDGET_STATUS,
    "metric_trends": METRIC_TRENDS,
    "sli_status": SLI_STATUS,
    "reliability_cost": RELIABILITY_COST,
    "remediation_latency": REMEDIATION_LATENCY,
    "ingestion_sla_check": INGESTION_SLA_CHECK,
    "cost_latency_correlation": COST_LATENCY_CORRELATION,
    "sales_team_scorecard": SALES_TEAM_SCORECARD,
    "campaign_cac": CAMPAIGN_CAC,
    "cost_regressions": COST_REGRESSIONS,
    "new_cost_tags": NEW_COST_TAGS,
    "daily_cost_trend": DAILY_COST_TREND,
    "prod_spend_projection": PROD_SPEND_PROJECTION,
    "peer_scan_outliers": PEER_SCAN_OUTLIERS,
    "monthly_overview_query": MONTHLY_OVERVIEW_QUERY,
    "trailing_twelve_month_kpis": TRAILING_TWELVE_MONTH_KPIS,
    "prolonged_stage_age": PROLONGED_STAGE_AGE,
    "distinct_offices": DISTINCT_OFFICES,
    "monthly_trend": MONTHLY_TREND,
    "executive_brief": EXECUTIVE_BRIEF,
    "office_actions": OFFICE_ACTIONS,
    "selection_kpis": SELECTION_KPIS,
    "leakage_reason_query": LEAKAGE_REASON_QUERY,
    "velocity_bucket_query": VELOCITY_BUCKET_QUERY,
    "question_routing": QUESTION_ROUTING,
    "kpi_anomalies": KPI_ANOMALIES,
    "seasonal_weekly_spend": SEASONAL_WEEKLY_SPEND,
    "top_expensive_queries": TOP_EXPENSIVE_QUERIES,
    "scan_savings": SCAN_SAVINGS,
    "daily_cost_outliers": DAILY_COST_OUTLIERS,
    "budget_forecast": BUDGET_FORECAST,
    "failure_patterns": FAILURE_PATTERNS,
    "alert_suppression": ALERT_SUPPRESSION,
    "alert_fatigue": ALERT_FATIGUE,
    "blast_radius": BLAST_RADIUS,
    "sanitized_leads": SANITIZED_LEADS,
    "lead_batch_ingest": LEAD_BATCH_INGEST,
    "staged_accounts": STAGED_ACCOUNTS,
    "staged_opportunities": STAGED_OPPORTUNITIES,
    "exact_name_matches": EXACT_NAME_MATCHES,
    "best_fuzzy_match": BEST_FUZZY_MATCH,
    "unmatched_leads": UNMATCHED_LEADS,
    "enriched_opportunities": ENRICHED_OPPORTUNITIES,
    "funnel_velocity": FUNNEL_VELOCITY,
    "revenue_funnel_fact": REVENUE_FUNNEL_FACT,
    "funnel_stage_events": FUNNEL_STAGE_EVENTS,
    "stage_transitions": STAGE_TRANSITIONS,
    "sector_ltv_proxy": SECTOR_LTV_PROXY,
    "agent_pseudonyms": AGENT_PSEUDONYMS,
    "job_duration_health": JOB_DURATION_HEALTH,
    "anomaly_counts": ANOMALY_COUNTS,
    "anomaly_summary": ANOMALY_SUMMARY,
    "leakage_by_month": LEAKAGE_BY_MONTH,
    "win_rate_by_month": WIN_RATE_BY_MONTH,
    "top_leaking_offices": TOP_LEAKING_OFFICES,
    "team_performance_query": TEAM_PERFORMANCE_QUERY,
    "public_monthly_overview_query": PUBLIC_MONTHLY_OVERVIEW_QUERY,
    "prepared_query_log": PREPARED_QUERY_LOG,
    "cost_regression_gate": COST_REGRESSION_GATE,
    "lead_source_freshness": LEAD_SOURCE_FRESHNESS,
    "kpi_anomaly_report": KPI_ANOMALY_REPORT,
    "query_cost_report": QUERY_COST_REPORT,
    "daily_funnel_build": DAILY_FUNNEL_BUILD,
    "bronze_export": BRONZE_EXPORT,
    "run_health_report": RUN_HEALTH_REPORT,
    "alert_escalation": ALERT_ESCALATION,
    "oncall_alert_run": ONCALL_ALERT_RUN,
    "opportunity_history": OPPORTUNITY_HISTORY,
    "duplicate_key_violations": DUPLICATE_KEY_VIOLATIONS,
    "accepted_value_violations": ACCEPTED_VALUE_VIOLATIONS,
    "range_violations": RANGE_VIOLATIONS,
    "funnel_rule_violations": FUNNEL_RULE_VIOLATIONS,
    "metric_parity_check": METRIC_PARITY_CHECK,
    "forecast_alert_accuracy": FORECAST_ALERT_ACCURACY,
    "lead_resolution_history": LEAD_RESOLUTION_HISTORY,
}

#: Statements whose double results sum or average non-integer doubles: the
#: values agree with the Spark jobs only up to floating-point summation
#: order, so they are compared with a tolerance rather than bit for bit.
ORDER_SENSITIVE = {
    "cost_attribution",
    "query_cost_report",
    "cost_regressions",
    "new_cost_tags",
    "daily_cost_outliers",
    "daily_cost_trend",
    "budget_forecast",
    "seasonal_weekly_spend",
    "prod_spend_projection",
    "scan_savings",
    "sales_team_scorecard",
    "team_performance_query",
    "sector_ltv_proxy",
    "campaign_cac",
    "monthly_trend",
    "executive_brief",
    "selection_kpis",
    "kpi_anomalies",
    "kpi_anomaly_report",
    "metric_trends",
    "reliability_cost",
    "cost_latency_correlation",
}

#: Statements whose results the Spark jobs reproduce exactly.
EXACT_SQL: dict[str, str] = {k: v for k, v in ORACLE_SQL.items() if k not in ORDER_SENSITIVE}

