"""The daily run and the monitoring run."""

from __future__ import annotations

import datetime as dt
import logging
import uuid
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventmetrics.functions.columns import instant_lit
from eventmetrics.operators import experiments, monitors, quality
from eventmetrics.plans.warehouse import new_version, warehouse_build
from eventmetrics.runtime import cut_lineage
from eventmetrics.sources.alerts import append_alerts, read_alerts
from eventmetrics.sources.landing import read_events_csv
from eventmetrics.sources.load import ABORTED, daily_event_load
from eventmetrics.sources.tables import EventStore, read_batches, write_batch

logger = logging.getLogger(__name__)

RUN_SUMMARY_SCHEMA = T.StructType([
    T.StructField("rows_staged", T.LongType()),
    T.StructField("rows_rejected", T.LongType()),
    T.StructField("rows_inserted", T.LongType()),
    T.StructField("max_event_ts", T.TimestampType()),
    T.StructField("build_ok", T.BooleanType()),
    T.StructField("quality_failures", T.LongType()),
    T.StructField("alerts", T.LongType()),
    T.StructField("verdict", T.StringType()),
    T.StructField("status", T.StringType()),
])


#: One row per batch of a chain of daily runs: the run's summary, and what was stored right after it.
BATCH_RUN_SCHEMA = T.StructType([
    T.StructField("batch_date", T.DateType()),
    *RUN_SUMMARY_SCHEMA.fields[:3],
    T.StructField("rows_stored", T.LongType()),
    *RUN_SUMMARY_SCHEMA.fields[3:7],
    T.StructField("alerts_stored", T.LongType()),
    *RUN_SUMMARY_SCHEMA.fields[7:],
])


class DailyBatch(NamedTuple):
    """One day's landing files, and the time at which its run judges freshness and trends."""
    batch_date: dt.date
    csv_path: str
    as_of: dt.datetime


def monitoring_run(raw: DataFrame, conv: DataFrame, alerts_root: str, run_id: str, created_at,
                   as_of, threshold_hours: float = 24.0, lookback_days: int = 45, min_starters: int = 200,
                   z_threshold: float = 3.0) -> DataFrame:
    """Compute freshness and anomaly alerts and append them to the alert table.

    Each alert gets a fresh id, the run id, the creation time and JSON details
    of its monitor's figures. The batch is written once and read back, so the
    returned ids are the stored ones. A one-row report (alerts raised,
    freshness status) is appended next to the alerts.
    """
    fresh = monitors.freshness_check(raw, as_of, threshold_hours)
    z = monitors.conversion_zscore(conv, as_of, lookback_days, min_starters)
    alerts = monitors.alerts_with_details(fresh, z, z_threshold, min_starters)
    written = append_alerts(alerts, alerts_root, run_id, created_at)
    report = written.agg(F.count(F.lit(1)).alias("alerts")).select(
        F.lit(run_id).alias("run_id"), instant_lit(created_at).alias("created_at"), "alerts")
    write_batch(report, f"{alerts_root.rstrip('/')}/reports", prefix="run")
    return written


def daily_run(landing: DataFrame | str, store: EventStore, run_dir: str, as_of,
              z: float = 1.96, tolerance: float = 0.02) -> DataFrame:
    """Load, rebuild, gate on the 21 quality checks, then monitor and decide.

    ``landing`` is the batch as a table, or the path of its CSV files.

    Monitors and the decision run only when the load did not abort, the build
    succeeded and every check passed. One summary row is returned and also
    appended to ``<run_dir>/run_summary``. Any error is logged and ends the run
    with status FAILED; the summary and what was written until then are kept.
    """
    summary = dict.fromkeys(RUN_SUMMARY_SCHEMA.names) | {"build_ok": False, "status": "FAILED"}
    try:
        lines = read_events_csv(store.spark, landing) if isinstance(landing, str) else landing
        audit = daily_event_load(lines, store, run_dir).first()
        summary.update({c: audit[c] for c in ("rows_staged", "rows_rejected", "rows_inserted", "max_event_ts")})
        if audit.status != ABORTED:
            _build_and_decide(store, run_dir, as_of, z, tolerance, summary)
    except Exception:
        logger.exception("the daily run ended early")
    spark = store.spark
    row = spark.createDataFrame([tuple(summary[c] for c in RUN_SUMMARY_SCHEMA.names)], RUN_SUMMARY_SCHEMA)
    return spark.read.parquet(write_batch(row, f"{run_dir}/run_summary", prefix="run"))


def _build_and_decide(store: EventStore, run_dir: str, as_of, z: float, tolerance: float, summary: dict) -> None:
    """The steps after the load; each enters its outcome in ``summary``."""
    spark = store.spark
    _, built = warehouse_build(store, f"{run_dir}/warehouse", new_version())
    summary["build_ok"] = True
    checked = {k: built[k] for k in ("stage_events", "order_facts", "conversion_daily")}
    checked["user_dimension"] = cut_lineage(built["user_dimension"])
    report = write_batch(quality.quality_report(checked, as_of), f"{run_dir}/quality_report", prefix="run")
    summary["quality_failures"] = spark.read.parquet(report).where(F.col("status") == "FAIL").count()
    if summary["quality_failures"]:
        return
    written = monitoring_run(store.read(), built["conversion_daily"], f"{run_dir}/monitoring", str(uuid.uuid4()),
                             dt.datetime.now(dt.timezone.utc), as_of)
    summary["alerts"] = written.count()
    decision = experiments.ship_decision(built["conversion_daily"], built["order_facts"], z, tolerance)
    path = write_batch(decision.withColumn("decided_at", F.current_timestamp()), f"{run_dir}/decisions", prefix="run")
    summary.update(verdict=spark.read.parquet(path).first().verdict, status="SUCCESS")


def consecutive_daily_runs(batches: Iterable[DailyBatch], store: EventStore, root: str) -> DataFrame:
    """Run the daily job for each batch in date order, each on the events, tables and alerts left by the earlier ones.

    Every run, failed or not, leaves a record below ``root``. A batch with a record is not run again, so
    a chain that was cut off goes on with the batch it stopped at; events which that one had stored by then
    don't count as inserted again. Returns the records of the given batches.
    """
    spark, ledger, days = store.spark, f"{root}/batch_runs", []
    known = read_batches(spark, ledger)
    done = set() if known is None else {r.batch_date for r in known.select("batch_date").collect()}
    for batch in sorted(batches):
        days.append(batch.batch_date)
        if batch.batch_date in done:
            continue
        summary = daily_run(batch.csv_path, store, root, batch.as_of)
        alerts = read_alerts(spark, f"{root}/monitoring")
        record = summary.withColumns({"batch_date": F.lit(batch.batch_date), "rows_stored": F.lit(store.read().count()).cast("long"),
                                      "alerts_stored": F.lit(0 if alerts is None else alerts.count()).cast("long")})
        write_batch(record.select(*BATCH_RUN_SCHEMA.names), ledger, prefix="run")
    records = read_batches(spark, ledger)
    return spark.createDataFrame([], BATCH_RUN_SCHEMA) if records is None else records.where(F.col("batch_date").isin(days))
