"""The alert table: an append-only sink of monitoring alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventmetrics.functions.columns import instant_lit
from eventmetrics.sources.tables import read_batches, write_batch

ALERT_COLUMNS = ("alert_id", "run_id", "created_at", "alert_type", "severity", "message", "details")


def append_alerts(alerts: DataFrame, table_root: str, run_id: str, created_at) -> DataFrame:
    """Stamp alerts (alert_type, severity, message, details) with a fresh id, run id and time; append.

    Ids come from ``uuid()``, which is not deterministic, so the batch is
    written once and the stored rows are returned: a retry of the read sees
    the same ids.
    """
    stamped = alerts.select(
        F.expr("uuid()").alias("alert_id"), F.lit(run_id).alias("run_id"),
        instant_lit(created_at).alias("created_at"), "alert_type", "severity", "message", "details")
    path = write_batch(stamped, f"{table_root.rstrip('/')}/alerts", prefix="run")
    return alerts.sparkSession.read.parquet(path)


def read_alerts(spark, table_root: str) -> DataFrame | None:
    df = read_batches(spark, f"{table_root.rstrip('/')}/alerts")
    return None if df is None else df.select(*ALERT_COLUMNS)
