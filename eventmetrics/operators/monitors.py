"""Freshness and conversion-anomaly monitors, alert building, load and alert history."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventmetrics.functions.columns import (first_day_on_or_after, hours_between, instant_lit, parse_instant,
                                            seconds_between, utc_day)
from eventmetrics.functions.sqltext import with_views
from eventmetrics.functions.stats import format_fixed
from eventmetrics.operators.kpis import CONVERSION_VIEWS
from eventmetrics.schemas import ARMS

PASS = "PASS"
FAIL = "FAIL"
FRESHNESS = "freshness"
ANOMALY = "conversion_anomaly"

_JSON_OPTIONS = {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
                 "dateFormat": "yyyy-MM-dd"}


def freshness_check(raw: DataFrame, as_of: str | dt.datetime, threshold_hours: float = 24.0) -> DataFrame:
    """Newest event time and its age in hours at ``as_of``; one row, also for an empty table."""
    newest = raw.agg(F.max("event_ts").alias("max_event_ts"))
    lag = hours_between(instant_lit(as_of), F.col("max_event_ts"))
    return newest.select(
        "max_event_ts", lag.alias("lag_hours"), F.lit(float(threshold_hours)).alias("threshold_hours"),
        F.when(lag <= threshold_hours, F.lit(PASS)).otherwise(F.lit(FAIL)).alias("status"))


def conversion_zscore(conv: DataFrame, as_of: str | dt.datetime, lookback_days: int = 45,
                      min_starters: int = 200) -> DataFrame:
    """Per arm: the latest day's rate as a z-score against earlier days with enough starters.

    The latest day is shared by both arms. The input is the daily mart cut to
    the look-back, at most two rows per day, so the shared maximum is taken
    with an unpartitioned window over that bounded set.
    """
    cutoff = parse_instant(as_of) - dt.timedelta(days=lookback_days)
    rows = conv.where(F.col("variant").isin(*ARMS)
                      & (F.col("event_day") >= F.lit(first_day_on_or_after(cutoff))))
    rows = rows.withColumn("_latest", F.max("event_day").over(Window.partitionBy()))
    rate = F.col("checkout_to_purchase_rate_24h")
    latest = F.col("event_day") == F.col("_latest")
    base = (F.col("event_day") < F.col("_latest")) & (F.col("users_started_checkout") >= min_starters)
    per_arm = rows.groupBy("variant").agg(
        F.max(F.when(latest, F.lit(1))).alias("_has_latest"),
        F.max("_latest").alias("day"),
        F.max(F.when(latest, F.col("users_started_checkout"))).alias("users_started_checkout"),
        F.max(F.when(latest, rate)).alias("rate"),
        F.avg(F.when(base, rate)).alias("mean_rate"),
        F.stddev_pop(F.when(base, rate)).alias("std_rate"))
    z = F.when(F.col("std_rate") != 0, (F.col("rate") - F.col("mean_rate")) / F.col("std_rate"))
    return (per_arm.where(F.col("_has_latest") == 1)
            .select("variant", "day", "users_started_checkout", "rate", "mean_rate", "std_rate",
                    z.alias("z_score")))


def alerts_with_details(fresh: DataFrame, zscores: DataFrame, z_threshold: float = 3.0,
                        min_starters: int = 200, high_at: float = 4.0) -> DataFrame:
    """Alerts (type, severity, variant, message) with a JSON ``details`` of the monitor's figures."""
    fresh_alerts = fresh.where(F.col("status") == FAIL).select(
        F.lit(FRESHNESS).alias("alert_type"), F.lit("high").alias("severity"),
        F.lit(None).cast("string").alias("variant"),
        F.when(F.col("max_event_ts").isNull(),
               F.concat(F.lit("Freshness FAIL: no events found in raw.events (threshold "),
                        format_threshold(F.col("threshold_hours")), F.lit("h)")))
        .otherwise(F.concat(F.lit("Freshness FAIL: latest event is "),
                            format_fixed(F.col("lag_hours"), F.lit(1)), F.lit("h old (threshold "),
                            format_threshold(F.col("threshold_hours")), F.lit("h)"))).alias("message"),
        F.to_json(F.struct("max_event_ts", "lag_hours", "threshold_hours", "status"), _JSON_OPTIONS)
        .alias("details"))
    z = F.col("z_score")
    fire = z.isNotNull() & (F.abs(z) >= z_threshold) & (F.col("users_started_checkout") >= min_starters)
    severity = F.when(F.abs(z) < high_at, F.lit("medium")).otherwise(F.lit("high"))
    anomaly = zscores.where(fire).select(
        F.lit(ANOMALY).alias("alert_type"), severity.alias("severity"), "variant",
        F.concat(F.lit("Anomaly "), F.upper(severity), F.lit(": "), F.col("variant"),
                 F.lit(" conversion z="), format_fixed(z, F.lit(2)), F.lit(" on "),
                 F.date_format("day", "yyyy-MM-dd")).alias("message"),
        F.to_json(F.struct("variant", "day", "users_started_checkout", "rate", "mean_rate", "std_rate",
                           "z_score", F.lit(float(z_threshold)).alias("z_threshold")), _JSON_OPTIONS)
        .alias("details"))
    return fresh_alerts.unionByName(anomaly)


def format_threshold(c):
    """Threshold hours as Python prints a float (24.0, 1.5)."""
    return F.when(c == F.floor(c), F.format_string("%.1f", c)).otherwise(c.cast("string"))


def monitor_alerts(fresh: DataFrame, zscores: DataFrame, z_threshold: float = 3.0,
                   min_starters: int = 200) -> DataFrame:
    """Freshness FAIL gives a high alert; |z| >= threshold with enough starters an anomaly alert."""
    return alerts_with_details(fresh, zscores, z_threshold, min_starters).drop("details")


def load_run_health(load_runs: DataFrame) -> DataFrame:
    """Per UTC day from the first to the last run: attempts, outcomes, rows, longest run."""
    runs = load_runs.withColumn("run_day", utc_day("started_at"))
    status = F.col("status")
    per_day = runs.groupBy("run_day").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count(F.when(status == "SUCCESS", F.lit(1))).alias("succeeded"),
        F.count(F.when(status == "FAILED", F.lit(1))).alias("failed"),
        F.count(F.when(status == "RUNNING", F.lit(1))).alias("running"),
        F.sum(F.when(status == "SUCCESS", F.col("rows_loaded"))).alias("rows_loaded"),
        F.max(seconds_between("ended_at", "started_at")).alias("max_duration_seconds"))
    days = runs.agg(F.min("run_day").alias("a"), F.max("run_day").alias("b")) \
        .select(F.explode(F.sequence("a", "b")).alias("run_day"))
    j = days.join(per_day, "run_day", "left")
    return j.select(
        "run_day",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
          for c in ("runs", "succeeded", "failed", "running", "rows_loaded")],
        "max_duration_seconds",
        (F.coalesce(F.col("succeeded"), F.lit(0)) == 0).alias("no_success"))


def alert_summary(alerts: DataFrame, repeat_within_minutes: int = 10) -> DataFrame:
    """Alerts per day, type and severity; repeats of a retried monitor step counted apart.

    A repeat has an earlier alert (by created_at, then alert_id) of the same
    run, type, severity and message at most ``repeat_within_minutes`` before it;
    the nearest earlier alert decides, so a lag over the group suffices.
    """
    w = Window.partitionBy("run_id", "alert_type", "severity", "message").orderBy("created_at", "alert_id")
    prev = F.lag("created_at").over(w)
    marked = alerts.withColumn(
        "_repeat", F.coalesce(
            F.unix_micros("created_at") - F.unix_micros(prev) <= repeat_within_minutes * 60_000_000,
            F.lit(False)))
    return marked.groupBy(utc_day("created_at").alias("alert_day"), "alert_type", "severity").agg(
        F.count(F.lit(1)).alias("alerts"),
        F.count(F.when(F.col("_repeat"), F.lit(1))).alias("repeats"),
        F.count_distinct("run_id").alias("distinct_runs"))


def freshness_history(load_runs: DataFrame, alerts: DataFrame) -> DataFrame:
    """Per load run: staleness of the newest loaded event at start, and its alerts by kind."""
    per_run = alerts.where(F.col("run_id").isNotNull()).groupBy("run_id").agg(
        F.count(F.when(F.col("alert_type") == FRESHNESS, F.lit(1))).alias("freshness_alerts"),
        F.count(F.when(F.col("alert_type") != FRESHNESS, F.lit(1))).alias("other_alerts"))
    j = load_runs.join(per_run, "run_id", "left")
    return j.select("run_id", "status", hours_between("started_at", "max_event_ts").alias("lag_hours"),
                    F.coalesce("freshness_alerts", F.lit(0)).cast("long").alias("freshness_alerts"),
                    F.coalesce("other_alerts", F.lit(0)).cast("long").alias("other_alerts"))


LOAD_RUN_HEALTH_SQL = """
WITH r AS (SELECT *, CAST(timezone('UTC', started_at) AS DATE) AS run_day FROM load_runs),
d AS (SELECT unnest(generate_series(min(run_day), max(run_day), INTERVAL 1 DAY))::DATE AS run_day FROM r),
a AS (SELECT run_day, count(*) AS runs, count(*) FILTER (WHERE status = 'SUCCESS') AS succeeded,
             count(*) FILTER (WHERE status = 'FAILED') AS failed,
             count(*) FILTER (WHERE status = 'RUNNING') AS running,
             sum(rows_loaded) FILTER (WHERE status = 'SUCCESS') AS rows_loaded,
             max(epoch(ended_at) - epoch(started_at)) AS max_duration_seconds
      FROM r GROUP BY run_day)
SELECT d.run_day, coalesce(runs, 0) AS runs, coalesce(succeeded, 0) AS succeeded, coalesce(failed, 0) AS failed,
       coalesce(running, 0) AS running, coalesce(rows_loaded, 0)::BIGINT AS rows_loaded, max_duration_seconds,
       coalesce(succeeded, 0) = 0 AS no_success
FROM d LEFT JOIN a USING (run_day)
"""

ALERT_SUMMARY_SQL = """
WITH m AS (SELECT *, EXISTS (SELECT 1 FROM alert_history b
                             WHERE b.run_id = a.run_id AND b.alert_type = a.alert_type
                               AND b.severity = a.severity AND b.message = a.message
                               AND (b.created_at < a.created_at OR (b.created_at = a.created_at AND b.alert_id < a.alert_id))
                               AND b.created_at >= a.created_at - INTERVAL 10 MINUTE) AS rep
           FROM alert_history a)
SELECT CAST(timezone('UTC', created_at) AS DATE) AS alert_day, alert_type, severity, count(*) AS alerts,
       count(*) FILTER (WHERE rep) AS repeats, count(DISTINCT run_id) AS distinct_runs
FROM m GROUP BY 1, 2, 3
"""

FRESHNESS_HISTORY_SQL = """
SELECT r.run_id, r.status, (epoch_us(r.started_at) - epoch_us(r.max_event_ts)) / 3600000000.0 AS lag_hours,
       (SELECT count(*) FROM alert_history a WHERE a.run_id = r.run_id AND a.alert_type = 'freshness') AS freshness_alerts,
       (SELECT count(*) FROM alert_history a WHERE a.run_id = r.run_id AND a.alert_type <> 'freshness') AS other_alerts
FROM load_runs r
"""

FRESHNESS_CHECK_SQL = """
SELECT max(event_ts) AS max_event_ts,
       (epoch_us(TIMESTAMPTZ '2025-04-28 00:00:00+00') - epoch_us(max(event_ts))) / 3600000000.0 AS lag_hours,
       24.0::DOUBLE AS threshold_hours,
       CASE WHEN (epoch_us(TIMESTAMPTZ '2025-04-28 00:00:00+00') - epoch_us(max(event_ts))) / 3600000000.0 <= 24.0
            THEN 'PASS' ELSE 'FAIL' END AS status
FROM event_store
"""

CONVERSION_ZSCORE_VIEW = """
WITH r AS (SELECT * FROM conversion_daily WHERE variant IN ('control', 'treatment')
           AND event_day::TIMESTAMP >= TIMESTAMP '2025-04-28 00:00:00' - INTERVAL 45 DAY),
l AS (SELECT max(event_day) AS latest FROM r),
b AS (SELECT variant, avg(checkout_to_purchase_rate_24h) AS mean_rate,
             stddev_pop(checkout_to_purchase_rate_24h) AS std_rate
      FROM r, l WHERE event_day < latest AND users_started_checkout >= 200
        AND checkout_to_purchase_rate_24h IS NOT NULL GROUP BY variant)
SELECT r.variant, r.event_day AS day, r.users_started_checkout, r.checkout_to_purchase_rate_24h AS rate,
       b.mean_rate, b.std_rate,
       CASE WHEN b.std_rate IS NULL OR b.std_rate = 0 THEN NULL
            ELSE (r.checkout_to_purchase_rate_24h - b.mean_rate) / b.std_rate END AS z_score
FROM r JOIN l ON r.event_day = l.latest LEFT JOIN b USING (variant)
"""

CONVERSION_ZSCORE_SQL = with_views(CONVERSION_VIEWS, CONVERSION_ZSCORE_VIEW)

MONITOR_ALERTS_SQL = with_views(CONVERSION_VIEWS + [("fresh", FRESHNESS_CHECK_SQL), ("z", CONVERSION_ZSCORE_VIEW)], """
SELECT 'freshness' AS alert_type, 'high' AS severity, NULL::VARCHAR AS variant,
       CASE WHEN max_event_ts IS NULL THEN 'Freshness FAIL: no events found in raw.events (threshold 24.0h)'
            ELSE printf('Freshness FAIL: latest event is %.1fh old (threshold 24.0h)', lag_hours) END AS message
FROM fresh WHERE status = 'FAIL'
UNION ALL
SELECT 'conversion_anomaly', CASE WHEN abs(z_score) < 4 THEN 'medium' ELSE 'high' END, variant,
       printf('Anomaly %s: %s conversion z=%.2f on %s', CASE WHEN abs(z_score) < 4 THEN 'MEDIUM' ELSE 'HIGH' END,
              variant, z_score, strftime(day, '%Y-%m-%d'))
FROM z WHERE z_score IS NOT NULL AND abs(z_score) >= 3.0 AND users_started_checkout >= 200
""")
