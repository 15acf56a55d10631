"""Jobs for monitors, load and alert history."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmetrics.jobs.common import DAILY_AS_OF, PLAYBOOK_AS_OF, events, staged, table, window_start
from eventmetrics.operators import audience, kpis
from eventmetrics.operators import monitors as mon
from eventmetrics.runtime import cut_lineage, new_run_dir, state_dir
from eventmetrics.sources.alerts import append_alerts


def freshness_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mon.freshness_check(events(spark, tables_dir), DAILY_AS_OF, 24.0)


def _recent_conversion(spark: SparkSession, tables_dir: str, days: int):
    return kpis.conversion_daily(staged(spark, tables_dir), since=window_start(DAILY_AS_OF, days))


def conversion_zscore(spark: SparkSession, tables_dir: str) -> DataFrame:
    conv = _recent_conversion(spark, tables_dir, 45)
    return mon.conversion_zscore(conv, DAILY_AS_OF, lookback_days=45, min_starters=200)


def monitor_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    fresh = mon.freshness_check(events(spark, tables_dir), DAILY_AS_OF, 24.0)
    z = mon.conversion_zscore(_recent_conversion(spark, tables_dir, 45), DAILY_AS_OF, 45, 200)
    return mon.monitor_alerts(fresh, z, z_threshold=3.0, min_starters=200)


def load_run_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mon.load_run_health(table(spark, tables_dir, "load_runs"))


def alert_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mon.alert_summary(table(spark, tables_dir, "alert_history"))


def freshness_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mon.freshness_history(table(spark, tables_dir, "load_runs"), table(spark, tables_dir, "alert_history"))


def tracking_outages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Periods in which an event type nearly stopped arriving; each raises an alert."""
    outages = cut_lineage(audience.tracking_outages(events(spark, tables_dir), PLAYBOOK_AS_OF))
    lost = F.round(F.col("usual_users") - F.col("users")).cast("long")
    alerts = outages.select(F.lit("tracking_outage").alias("alert_type"), F.lit("high").alias("severity"),
                            F.format_string("%s nearly stopped arriving; about %d users are missing", "event_name", lost).alias("message"), F.to_json(F.struct(*outages.columns)).alias("details"))
    root = state_dir(spark, new_run_dir(spark, "outages"))
    append_alerts(alerts, f"{root}/monitoring", str(uuid.uuid4()), dt.datetime.now(dt.timezone.utc))
    return outages
