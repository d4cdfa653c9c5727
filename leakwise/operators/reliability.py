"""Pipeline reliability: health grading, error budgets, telemetry trends,
service objectives, failure patterns, alert handling and incident latency.

Every run of every service is scored from telemetry tables.  Time-window
lookups (points before a run, alerts in the day before a run) are written
as equi-joins on (service, day) with a range check, so a busy service is
spread over many keys instead of forming one large group.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Objective per service-level indicator.
DEFAULT_OBJECTIVES = {
    "freshness_hours": 24.0,
    "latency_minutes": 120.0,
    "cost_per_record": 0.001,
}

#: Components each indicator reaches when it is impaired.
DEFAULT_DEPENDENCIES = {
    "freshness_hours": ["bi-refresh", "funnel-build", "quality-suite"],
    "latency_minutes": ["funnel-build", "bi-refresh", "cost-monitor", "lead-ingest", "crm-load"],
    "cost_per_record": ["cost-monitor"],
}

#: Summary phrases that mark acknowledgement and mitigation of an incident.
ACK_PHRASES = ["acknowledge incident"]
MITIGATION_PHRASES = [
    "validate rollback stabilization",
    "regenerate strict operational dashboard",
    "run targeted production health checks",
    "retry",
]


def grade(value: Column, limit: float) -> Column:
    """healthy at or below the limit, degraded up to 1.5 times it, else
    unhealthy; null stays null."""
    return (
        F.when(value.isNull(), F.lit(None).cast("string"))
        .when(value <= limit, "healthy")
        .when(value <= 1.5 * limit, "degraded")
        .otherwise("unhealthy")
    )


def hours_between(later: Column, earlier: Column) -> Column:
    """Fractional hours from ``earlier`` to ``later``."""
    return (
        F.unix_micros(later.cast("timestamp")) - F.unix_micros(earlier.cast("timestamp"))
    ) / 3.6e9


def parse_iso_utc(text: Column) -> Column:
    """ISO time with ``T`` or a blank between date and time and an optional
    trailing ``Z``; null when missing or unparsable."""
    t = F.regexp_replace(F.trim(text), "Z$", "")
    t = F.regexp_replace(t, "^(\\d{4}-\\d{2}-\\d{2}) ", "$1T")
    return F.try_to_timestamp(t, F.lit("yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]"))


def task_finish(duration: Column, started: Column) -> Column:
    """started_at plus the duration, or started_at without a positive one."""
    return F.when(
        duration > 0, started.cast("timestamp") + F.make_dt_interval(mins=F.lit(0), secs=duration * 60)
    ).otherwise(started.cast("timestamp"))


def run_evaluation(runs: DataFrame, tasks: DataFrame) -> DataFrame:
    """Per run: its evaluated_at, the latest task finish, or started_at for
    a run without tasks."""
    fin = tasks.groupBy("run_id").agg(
        F.max(task_finish(F.col("duration_minutes"), F.col("started_at"))).alias("_fin")
    )
    return runs.join(fin, "run_id", "left").select(
        "run_id",
        "service",
        F.col("started_at").cast("timestamp").alias("started_at"),
        F.coalesce("_fin", F.col("started_at").cast("timestamp")).alias("evaluated_at"),
    )


def table_health(runs: DataFrame, tasks: DataFrame, max_hours: float = 24.0) -> DataFrame:
    """Staleness of each task's target table when its run finished."""
    ev = run_evaluation(runs, tasks).select("run_id", "evaluated_at")
    j = tasks.join(ev, "run_id", "left")
    updated = parse_iso_utc(F.col("table_updated_at"))
    age = hours_between(F.col("evaluated_at"), updated)
    return j.select(
        "task_run_id",
        "run_id",
        "target_table",
        "evaluated_at",
        age.cast("double").alias("age_hours"),
        F.coalesce(grade(age, max_hours), F.lit("skipped")).alias("status"),
    )


def job_health(tasks: DataFrame, max_minutes: float = 120.0) -> DataFrame:
    """Each job's duration against the limit; skipped without a positive
    duration."""
    d = F.col("duration_minutes")
    return tasks.select(
        "task_run_id",
        "run_id",
        "job_name",
        d.cast("double").alias("duration_minutes"),
        F.when(d.isNull() | (d <= 0), "skipped").otherwise(grade(d, max_minutes)).alias("status"),
    )


def health_rollup(runs: DataFrame, checks: DataFrame) -> DataFrame:
    """Per run: checks by status and the overall liveness (worst status;
    a run without checks is healthy)."""
    c = checks.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("total_checks"),
        *[F.count_if(F.col("status") == s).alias(s) for s in ["healthy", "degraded", "unhealthy", "skipped"]],
    )
    j = runs.select("run_id", "service").join(c, "run_id", "left")
    n = {s: F.coalesce(F.col(s), F.lit(0)).cast("bigint") for s in ["healthy", "degraded", "unhealthy", "skipped"]}
    overall = (
        F.when(n["unhealthy"] > 0, "unhealthy")
        .when(n["degraded"] > 0, "degraded")
        .when(n["healthy"] > 0, "healthy")
        .when(n["skipped"] > 0, "skipped")
        .otherwise("healthy")
    )
    return j.select(
        "run_id",
        "service",
        F.coalesce("total_checks", F.lit(0)).cast("bigint").alias("total_checks"),
        n["healthy"].alias("healthy"),
        n["degraded"].alias("degraded"),
        n["unhealthy"].alias("unhealthy"),
        n["skipped"].alias("skipped"),
        overall.alias("overall_status"),
    )


def run_checks(runs: DataFrame, tasks: DataFrame) -> DataFrame:
    """All health checks of all runs: table freshness and job duration."""
    fresh = table_health(runs, tasks).select("run_id", "status")
    dur = job_health(tasks).select("run_id", "status")
    return fresh.unionByName(dur)


def error_budget(
    rollup: DataFrame, budget_minutes: float = 720.0, warn_burn: float = 1.0, critical_burn: float = 2.0
) -> DataFrame:
    """Error-budget consumption and burn rate per run from its degraded and
    unhealthy checks."""
    d, u = F.col("degraded"), F.col("unhealthy")
    consumed = 15 * d + 45 * u
    burn = (0.5 * d + 1.5 * u) / (budget_minutes / 720.0)
    return rollup.select(
        "run_id",
        consumed.cast("double").alias("consumed_minutes"),
        F.greatest(F.lit(budget_minutes) - consumed, F.lit(0.0)).cast("double").alias("remaining_minutes"),
        burn.cast("double").alias("burn_rate_24h"),
        (burn / 2).cast("double").alias("burn_rate_7d"),
        F.when(burn >= critical_burn, "critical").when(burn >= warn_burn, "warning").otherwise("healthy").alias("status"),
    )


def metric_trends(points: DataFrame, as_of: dt.datetime, lookback_hours: int = 168) -> DataFrame:
    """Recent statistics per service and metric and the change of the recent
    mean against older points, with a trend label and latency advice."""
    end = F.lit(as_of).cast("timestamp")
    start = F.lit(as_of - dt.timedelta(hours=lookback_hours)).cast("timestamp")
    p = points.filter(F.col("value").isNotNull()).withColumn("ts", F.col("ts").cast("timestamp"))
    recent = (F.col("ts") >= start) & (F.col("ts") < end)
    older = F.col("ts") < start
    g = p.groupBy("service", "metric_type").agg(
        F.max(F.struct("ts", "value")).alias("_last"),
        F.avg(F.when(recent, F.col("value"))).alias("recent_mean"),
        F.max(F.when(recent, F.col("value"))).alias("recent_max"),
        F.min(F.when(recent, F.col("value"))).alias("recent_min"),
        F.count_if(recent).cast("bigint").alias("recent_count"),
        F.avg(F.when(older, F.col("value"))).alias("older_mean"),
    )
    change = F.try_divide(F.col("recent_mean") - F.col("older_mean"), F.col("older_mean")) * 100
    g = g.withColumn("change_pct", change.cast("double"))
    trend = (
        F.when(F.col("recent_mean").isNull() | F.col("older_mean").isNull(), "insufficient_data")
        .when((F.col("older_mean") == 0) | (F.abs(F.col("change_pct")) < 2), "stable")
        .when(F.col("change_pct") > 0, "degrading")
        .otherwise("improving")
    )
    g = g.withColumn("trend", trend)
    advice = F.when(
        F.col("metric_type") == "latency_minutes",
        F.when(F.col("change_pct") > 5, "scale_up")
        .when(F.col("trend").isin("stable", "improving"), "monitor")
        .otherwise("no_action"),
    )
    return g.select(
        "service",
        "metric_type",
        F.col("_last.value").cast("double").alias("last_value"),
        F.col("recent_mean").cast("double"),
        F.col("recent_max").cast("double"),
        F.col("recent_min").cast("double"),
        "recent_count",
        F.col("older_mean").cast("double"),
        "change_pct",
        "trend",
        advice.alias("recommendation"),
    )


def _objective(indicator: Column, objectives: dict[str, float]) -> Column:
    out = F.lit(None).cast("double")
    for name, limit in objectives.items():
        out = F.when(indicator == name, F.lit(float(limit))).otherwise(out)
    return out


def _grade_by_objective(value: Column, limit: Column) -> Column:
    return (
        F.when(value <= limit, "healthy").when(value <= 1.5 * limit, "degraded").otherwise("unhealthy")
    )


def _service_status(keys: list[str]) -> Column:
    w = Window.partitionBy(*keys)
    n = F.count(F.lit(1)).over(w)
    unhealthy = F.count_if(F.col("status") == "unhealthy").over(w)
    degraded = F.count_if(F.col("status") == "degraded").over(w)
    return (
        F.when(unhealthy > 0, "critical")
        .when(F.try_divide(degraded, n) > 0.3, "degraded")
        .otherwise("healthy")
    )


def sli_status(points: DataFrame, objectives: dict[str, float] | None = None) -> DataFrame:
    """Latest value of each service indicator graded against its objective,
    with the service's status on every row."""
    objectives = DEFAULT_OBJECTIVES if objectives is None else objectives
    p = points.filter(
        F.col("value").isNotNull() & F.col("metric_type").isin(list(objectives))
    )
    latest = p.groupBy("service", F.col("metric_type").alias("indicator")).agg(
        F.max(F.struct("ts", "value")).alias("_l")
    )
    limit = _objective(F.col("indicator"), objectives)
    graded = latest.select(
        "service",
        "indicator",
        F.col("_l.value").cast("double").alias("current_value"),
        limit.alias("slo_threshold"),
    ).withColumn("status", _grade_by_objective(F.col("current_value"), F.col("slo_threshold")))
    # A service has at most one row per indicator: tiny window groups.
    return graded.withColumn("service_status", _service_status(["service"]))


def sli_status_per_run(
    evaluations: DataFrame, points: DataFrame, objectives: dict[str, float] | None = None
) -> DataFrame:
    """For each run, its service's indicators graded on the latest points at
    or before the run's evaluated_at (an as-of join).

    The lookup is split by day so that no group grows with the telemetry
    volume: within one (service, indicator, day) the points and runs are
    merged in time order and the last point is carried forward to each run;
    a run with no earlier point that day falls back to the last point of
    the latest earlier day, found over one summary row per day.
    """
    objectives = DEFAULT_OBJECTIVES if objectives is None else objectives
    keys = ["service", "indicator"]
    p = points.filter(
        F.col("value").isNotNull() & F.col("metric_type").isin(list(objectives))
    ).select(
        "service",
        F.col("metric_type").alias("indicator"),
        F.col("ts").cast("timestamp").alias("ts"),
        F.lit(0).alias("_kind"),
        F.col("value"),
        F.lit(None).cast("bigint").alias("run_id"),
    ).withColumn("day", F.to_date("ts"))
    indicators = F.array(*[F.lit(k) for k in objectives])
    r = evaluations.select(
        "service",
        F.explode(indicators).alias("indicator"),
        F.col("evaluated_at").alias("ts"),
        F.lit(1).alias("_kind"),
        F.lit(None).cast("double").alias("value"),
        "run_id",
    ).withColumn("day", F.to_date("ts"))

    # Carry-in per run day: the last point of the latest earlier day.
    daily = p.groupBy(*keys, "day").agg(F.max(F.struct("ts", "value")).alias("_last"))
    run_days = r.select(*keys, "day").distinct().select(
        *keys, "day", F.lit(None).cast(daily.schema["_last"].dataType).alias("_last")
    )
    by_day = (
        Window.partitionBy(*keys)
        .orderBy("day", F.col("_last").isNotNull())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carry = (
        run_days.unionByName(daily)
        .withColumn("_carry", F.last("_last", ignorenulls=True).over(by_day))
        .filter(F.col("_last").isNull())
        .select(*keys, "day", F.col("_carry.value").alias("_carry"))
    )

    # Within one day: the last point at or before each run.
    within = (
        Window.partitionBy(*keys, "day")
        .orderBy("ts", "_kind", "value")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    merged = p.unionByName(r).withColumn("_same_day", F.last("value", ignorenulls=True).over(within))
    runs = (
        merged.filter(F.col("_kind") == 1)
        .join(carry, [*keys, "day"], "left")
        .withColumn("current_value", F.coalesce("_same_day", "_carry"))
        .filter(F.col("current_value").isNotNull())
    )
    limit = _objective(F.col("indicator"), objectives)
    graded = runs.select(
        "run_id",
        "service",
        "indicator",
        "current_value",
        limit.alias("slo_threshold"),
    ).withColumn("status", _grade_by_objective(F.col("current_value"), F.col("slo_threshold")))
    return graded.withColumn("service_status", _service_status(["run_id"]))


def blast_radius(slis: DataFrame, dependencies: dict[str, list[str]] | None = None) -> DataFrame:
    """Per service: impaired indicators, the distinct components they reach
    and a radius class."""
    deps = DEFAULT_DEPENDENCIES if dependencies is None else dependencies
    dep_map = F.create_map(
        *[x for k, v in deps.items() for x in (F.lit(k), F.array(*[F.lit(d) for d in v]))]
    ) if deps else None
    impaired = F.col("status").isin("degraded", "unhealthy")
    g = slis.groupBy("service").agg(
        F.array_sort(F.collect_set(F.when(impaired, F.col("indicator")))).alias("impaired_indicators")
    )
    if dep_map is None:
        reached = F.array().cast("array<string>")
    else:
        reached = F.array_sort(
            F.array_distinct(
                F.flatten(
                    F.transform(
                        F.col("impaired_indicators"),
                        lambda i: F.coalesce(dep_map[i], F.array().cast("array<string>")),
                    )
                )
            )
        )
    g = g.withColumn("dependants", reached).withColumn("dependant_count", F.size("dependants").cast("int"))
    n = F.col("dependant_count")
    radius = (
        F.lit("unknown")
        if not deps
        else F.when(n >= 5, "high").when(n >= 2, "medium").when(n >= 1, "low").otherwise("none")
    )
    return g.withColumn("blast_radius", radius)


def _not_sent(status: Column) -> Column:
    """A delivery counts as failed unless its status is exactly sent."""
    return F.coalesce(status != "sent", F.lit(True))


def failure_patterns(runs: DataFrame, rollup: DataFrame, run_slis: DataFrame) -> DataFrame:
    """Standard failure patterns per run from health, dashboard, rollback,
    dispatch and dead-letter signals; one row per run and pattern."""
    health = rollup.select(
        "run_id",
        F.when(F.col("overall_status") == "unhealthy", F.struct(F.lit("health_unhealthy").alias("p"), F.lit("P1").alias("s")))
        .when(F.col("overall_status") == "degraded", F.struct(F.lit("health_degraded").alias("p"), F.lit("P2").alias("s")))
        .alias("x"),
    )
    dash = run_slis.select("run_id", "service_status").distinct().select(
        "run_id",
        F.when(F.col("service_status") == "critical", F.struct(F.lit("dashboard_critical").alias("p"), F.lit("P1").alias("s")))
        .when(F.col("service_status") == "degraded", F.struct(F.lit("dashboard_degraded").alias("p"), F.lit("P2").alias("s")))
        .alias("x"),
    )
    sli = run_slis.select(
        "run_id",
        F.when(
            F.col("status") == "unhealthy",
            F.struct(F.concat(F.lit("sli_unhealthy_"), F.col("indicator")).alias("p"), F.lit("P1").alias("s")),
        )
        .when(
            F.col("status") == "degraded",
            F.struct(F.concat(F.lit("sli_degraded_"), F.col("indicator")).alias("p"), F.lit("P2").alias("s")),
        )
        .alias("x"),
    )
    ops = runs.select(
        "run_id",
        F.explode(
            F.array(
                F.when(
                    (F.col("execution_mode") == "controlled") & F.coalesce(F.col("execution_enabled"), F.lit(False)),
                    F.struct(F.lit("rollback_executed").alias("p"), F.lit("P1").alias("s")),
                ),
                F.when(
                    F.coalesce(F.col("incident_webhook_configured"), F.lit(False)) & _not_sent(F.col("dispatch_status")),
                    F.struct(F.lit("incident_dispatch_failed").alias("p"), F.lit("P1").alias("s")),
                ),
                F.when(
                    F.coalesce(F.col("dead_letter_found"), F.lit(False)) & _not_sent(F.col("escalation_status")),
                    F.struct(F.lit("dead_letter_escalation_failed").alias("p"), F.lit("P1").alias("s")),
                ),
            )
        ).alias("x"),
    )
    allp = health.unionByName(dash).unionByName(sli).unionByName(ops)
    return allp.filter(F.col("x").isNotNull()).select(
        "run_id", F.col("x.p").alias("pattern_id"), F.col("x.s").alias("severity")
    ).distinct()


def _detections_by_service(incidents: DataFrame, runs: DataFrame) -> DataFrame:
    """pattern_detected events with the service of the run they name."""
    ev = incidents.filter(
        (F.col("event_type") == "pattern_detected") & F.col("run_id").isNotNull()
    ).select("run_id", "pattern_id", F.col("event_ts").cast("timestamp").alias("event_ts"))
    return ev.join(runs.select("run_id", "service"), "run_id").select(
        "service", "pattern_id", "event_ts"
    )


def _prior_events(
    patterns: DataFrame, events: DataFrame, hours: int
) -> DataFrame:
    """Pairs of (run pattern, earlier detection of the same pattern in the
    same service within ``hours`` before the run's start).

    Each run pattern is replicated to the days its window touches, so the
    join is an equi-join on (service, pattern, day) with a range check.
    """
    days = hours // 24 + 1
    p = patterns.select(
        "run_id",
        "service",
        "pattern_id",
        "started_at",
        F.explode(
            F.sequence(F.date_sub(F.to_date("started_at"), days), F.to_date("started_at"))
        ).alias("_day"),
    )
    e = events.select(
        F.col("service").alias("_svc"),
        F.col("pattern_id").alias("_pat"),
        "event_ts",
        F.to_date("event_ts").alias("_eday"),
    )
    start = F.col("started_at") - F.make_dt_interval(hours=F.lit(hours))
    return p.join(
        e,
        (p["service"] == e["_svc"])
        & (p["pattern_id"] == e["_pat"])
        & (p["_day"] == e["_eday"])
        & (e["event_ts"] >= start)
        & (e["event_ts"] < p["started_at"]),
    ).select("run_id", "pattern_id", "started_at", "event_ts")


def suppress_alerts(
    patterns: DataFrame, runs: DataFrame, incidents: DataFrame, flap_threshold: int = 3
) -> DataFrame:
    """Failure patterns whose recent count (same pattern, same service, day
    before the run) stays below the flap threshold."""
    pr = patterns.join(
        runs.select("run_id", "service", F.col("started_at").cast("timestamp").alias("started_at")),
        "run_id",
    )
    prior = _prior_events(pr, _detections_by_service(incidents, runs), 24)
    counts = prior.groupBy("run_id", "pattern_id").agg(F.count(F.lit(1)).alias("_n"))
    j = pr.join(counts, ["run_id", "pattern_id"], "left").withColumn(
        "recent_count", F.coalesce("_n", F.lit(0)).cast("bigint")
    )
    if flap_threshold > 1:
        j = j.filter(F.col("recent_count") < flap_threshold)
    return j.select("run_id", "pattern_id", "severity", "recent_count")


def escalate_alerts(
    kept: DataFrame, rollup: DataFrame, run_slis: DataFrame, radius: DataFrame, runs: DataFrame
) -> DataFrame:
    """Raise P2 to P1 when health and dashboard are both impaired, and P2 or
    P3 to P1 on a high blast radius; summarise per run."""
    dash = run_slis.select("run_id", "service_status").distinct()
    ctx = (
        runs.select("run_id", "service")
        .join(rollup.select("run_id", "overall_status"), "run_id", "left")
        .join(dash, "run_id", "left")
        .join(radius.select("service", "blast_radius"), "service", "left")
    )
    j = kept.join(ctx, "run_id", "left")
    both = F.col("overall_status").isin("degraded", "unhealthy") & F.col("service_status").isin(
        "degraded", "critical"
    )
    sev = F.col("severity")
    new = (
        F.when((sev == "P2") & F.coalesce(both, F.lit(False)), "P1")
        .when(sev.isin("P2", "P3") & (F.coalesce(F.col("blast_radius"), F.lit("")) == "high"), "P1")
        .otherwise(sev)
    )
    j = j.withColumn("_new", new)
    return j.groupBy("run_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("pattern_count"),
        F.count_if(F.col("_new") != sev).cast("bigint").alias("escalated_count"),
        F.min("_new").alias("highest_severity"),
    )


def alert_fatigue(
    patterns: DataFrame,
    runs: DataFrame,
    incidents: DataFrame,
    repeats: int = 3,
    half_life_hours: float = 24.0,
    history_hours: int = 168,
) -> DataFrame:
    """Per run, the share of its patterns that keep repeating, by plain count
    and by time-decayed weight."""
    pr = patterns.join(
        runs.select("run_id", "service", F.col("started_at").cast("timestamp").alias("started_at")),
        "run_id",
    )
    prior = _prior_events(pr, _detections_by_service(incidents, runs), history_hours)
    age = hours_between(F.col("started_at"), F.col("event_ts"))
    weight = F.when(age < 0, 1.0).otherwise(F.pow(F.lit(0.5), age / half_life_hours))
    per_pattern = prior.groupBy("run_id", "pattern_id").agg(
        F.count(F.lit(1)).alias("_n"), F.sum(weight).alias("_w")
    )
    j = pr.join(per_pattern, ["run_id", "pattern_id"], "left")
    per_run = j.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("_p"),
        F.count_if(F.coalesce(F.col("_n"), F.lit(0)) >= repeats).alias("_c"),
        F.count_if(F.coalesce(F.col("_w"), F.lit(0.0)) >= repeats).alias("_wc"),
    )
    out = runs.select("run_id").join(per_run, "run_id", "left")
    p = F.coalesce(F.col("_p"), F.lit(0))
    return out.select(
        "run_id",
        p.cast("bigint").alias("pattern_count"),
        F.when(p > 0, F.try_divide(F.col("_c"), p)).otherwise(0.0).cast("double").alias("count_score"),
        F.when(p > 0, F.try_divide(F.col("_wc"), p)).otherwise(0.0).cast("double").alias("weighted_score"),
    )


def _contains_any(text: Column, phrases: list[str]) -> Column:
    out = F.lit(False)
    for ph in phrases:
        out = out | text.contains(ph)
    return out


def remediation_latency(incidents: DataFrame) -> DataFrame:
    """Minutes from first detection to first acknowledgement and to first
    mitigation per incident."""
    s = F.lower(F.coalesce(F.col("summary"), F.lit("")))
    ts = F.col("event_ts").cast("timestamp")
    g = incidents.groupBy("incident_id").agg(
        F.min(F.when(F.col("event_type").isin("pattern_detected", "health_signal"), ts)).alias("detected_at"),
        F.min(F.when(_contains_any(s, ACK_PHRASES), ts)).alias("_ack"),
        F.min(F.when(_contains_any(s, MITIGATION_PHRASES), ts)).alias("_mit"),
    )

    def minutes(col: str) -> Column:
        m = (F.unix_micros(F.col(col)) - F.unix_micros(F.col("detected_at"))) / 6e7
        return F.when(F.col(col) >= F.col("detected_at"), F.round(m, 3))

    return g.select(
        "incident_id",
        "detected_at",
        minutes("_ack").cast("double").alias("detection_to_ack_minutes"),
        minutes("_mit").cast("double").alias("detection_to_mitigation_minutes"),
    )


def incident_timeline(
    health_rows: DataFrame, kept: DataFrame, evaluations: DataFrame, incidents: DataFrame
) -> DataFrame:
    """One ordered event table of health signals, detected patterns and
    recommended actions per run."""
    ev = evaluations.select("run_id", "evaluated_at")
    health = (
        health_rows.filter(F.col("status").isin("degraded", "unhealthy"))
        .join(ev, "run_id")
        .select(
            "run_id",
            F.col("evaluated_at").alias("event_ts"),
            F.lit("health_signal").alias("event_type"),
            F.lit("health_report").alias("source"),
            F.when(F.col("status") == "unhealthy", "P1").otherwise("P2").alias("severity"),
            F.concat_ws(" ", F.col("check"), F.lit("is"), F.col("status")).alias("summary"),
        )
    )
    detected = kept.join(ev, "run_id").select(
        "run_id",
        F.col("evaluated_at").alias("event_ts"),
        F.lit("pattern_detected").alias("event_type"),
        F.lit("oncall_runbook").alias("source"),
        "severity",
        F.concat(F.lit("Pattern "), F.col("pattern_id"), F.lit(" detected")).alias("summary"),
    )
    actions = incidents.filter(
        (F.col("event_type") == "action_recommended") & F.col("run_id").isNotNull()
    ).select(
        "run_id",
        F.col("event_ts").cast("timestamp").alias("event_ts"),
        F.lit("action_recommended").alias("event_type"),
        F.lit("oncall_runbook").alias("source"),
        F.lit(None).cast("string").alias("severity"),
        "summary",
    )
    return health.unionByName(detected).unionByName(actions).orderBy("run_id", "event_ts", "event_type")


def ingestion_sla(
    runs: DataFrame,
    tasks: DataFrame,
    check_time: dt.datetime,
    jobs: list[str],
    max_hours: float = 2.0,
) -> DataFrame:
    """Per service and expected load job: the last successful finish before
    the check time and whether it breaches the objective."""
    t = F.lit(check_time).cast("timestamp")
    fin = task_finish(F.col("duration_minutes"), F.col("started_at"))
    ok = (
        tasks.filter((F.col("status") == "success") & (F.col("duration_minutes") > 0))
        .withColumn("_fin", fin)
        .filter(F.col("_fin") <= t)
        .join(runs.select("run_id", "service"), "run_id")
        .groupBy("service", "job_name")
        .agg(F.max("_fin").alias("last_success_at"))
    )
    expected = runs.select("service").distinct().select(
        "service", F.explode(F.array(*[F.lit(j) for j in jobs])).alias("job_name")
    )
    j = expected.join(ok, ["service", "job_name"], "left")
    age = hours_between(t, F.col("last_success_at"))
    return j.select(
        "service",
        "job_name",
        "last_success_at",
        age.cast("double").alias("age_hours"),
        (F.col("last_success_at").isNull() | (age > max_hours)).alias("breached"),
    )


def reliability_cost(points: DataFrame) -> DataFrame:
    """Per service: mean cost per record, mean latency and their ratio."""
    v = F.col("value")
    g = points.filter(v.isNotNull()).groupBy("service").agg(
        F.avg(F.when(F.col("metric_type") == "cost_per_record", v)).alias("mean_cost_per_record"),
        F.avg(F.when(F.col("metric_type") == "latency_minutes", v)).alias("mean_latency_minutes"),
    )
    return g.select(
        "service",
        F.col("mean_cost_per_record").cast("double"),
        F.col("mean_latency_minutes").cast("double"),
        F.when(
            F.col("mean_latency_minutes") > 0,
            F.try_divide(F.col("mean_cost_per_record"), F.col("mean_latency_minutes")),
        ).cast("double").alias("cost_per_latency_minute"),
    )


def cost_latency_correlation(points: DataFrame) -> DataFrame:
    """Per service, Pearson's r between hourly mean cost per record and
    hourly mean latency over hours having both."""
    hourly = (
        points.filter(F.col("value").isNotNull() & F.col("metric_type").isin("cost_per_record", "latency_minutes"))
        .groupBy("service", F.date_trunc("hour", F.col("ts").cast("timestamp")).alias("hour"))
        .agg(
            F.avg(F.when(F.col("metric_type") == "cost_per_record", F.col("value"))).alias("c"),
            F.avg(F.when(F.col("metric_type") == "latency_minutes", F.col("value"))).alias("l"),
        )
        .filter(F.col("c").isNotNull() & F.col("l").isNotNull())
    )
    g = hourly.groupBy("service").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.covar_samp("c", "l").alias("_cov"),
        F.stddev_samp("c").alias("_sc"),
        F.stddev_samp("l").alias("_sl"),
    )
    services = points.select("service").distinct()
    j = services.join(g, "service", "left")
    n = F.coalesce(F.col("pairs"), F.lit(0))
    r = F.when(
        (n >= 2) & (F.col("_sc") > 0) & (F.col("_sl") > 0),
        F.try_divide(F.col("_cov"), F.col("_sc") * F.col("_sl")),
    )
    return j.select(
        "service",
        n.cast("bigint").alias("pairs"),
        F.round(r, 3).cast("double").alias("correlation"),
        F.round(F.try_divide(r * (n - 1), n), 3).cast("double").alias("scaled_correlation"),
    )
