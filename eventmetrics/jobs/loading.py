"""Jobs for landing validation and loading.

Jobs that write take a fresh run folder below the shared folder named by
``spark.checkpoint.dir``; the stored event table itself is never rewritten:
loads add committed batch folders next to it (see ``EventStore``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventmetrics.jobs.common import events, table
from eventmetrics.runtime import new_run_dir, state_dir
from eventmetrics.sources import export, landing, load
from eventmetrics.sources.tables import EventStore


def fresh_store(spark: SparkSession, tables_dir: str, run_dir: str) -> EventStore:
    """The given events; loads add theirs in the lasting state folder, else in ``run_dir``."""
    return EventStore.from_tables_dir(spark, tables_dir, batches_dir=f"{state_dir(spark, run_dir)}/event_store")


def restore_events_from_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the stored events as CSV files and load those into an empty store, all or nothing."""
    run_dir = new_run_dir(spark, "restore")
    path = export.write_events_csv(events(spark, tables_dir), f"{run_dir}/events_csv", compression="gzip")
    return load_events_csv(spark, path, EventStore(spark, [], f"{run_dir}/event_store"), run_dir)


def load_events_csv(spark: SparkSession, csv_path: str, store: EventStore, run_dir: str) -> DataFrame:
    """Load CSV files into ``store`` unless a line is invalid; returns the stored events.

    The load's audit record goes to ``run_dir``.
    """
    load.daily_event_load(landing.read_events_csv(spark, csv_path), store, run_dir)
    return store.read()


def validate_landing_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landing.validate_landing_batch(table(spark, tables_dir, "landing_events"))


def append_new_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    run_dir = new_run_dir(spark, "append")
    store = fresh_store(spark, tables_dir, run_dir)
    return load.append_new_events(table(spark, tables_dir, "landing_events"), store, run_dir)


def daily_event_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    run_dir = new_run_dir(spark, "daily-load")
    store = fresh_store(spark, tables_dir, run_dir)
    return load.daily_event_load(table(spark, tables_dir, "landing_events"), store, run_dir)


def load_with_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    run_dir = new_run_dir(spark, "quarantine-load")
    store = fresh_store(spark, tables_dir, run_dir)
    return load.load_with_quarantine(table(spark, tables_dir, "landing_events"), store, run_dir)


def landing_resend_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landing.landing_resend_conflicts(table(spark, tables_dir, "landing_events"), events(spark, tables_dir))


def late_arrival_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landing.late_arrival_profile(table(spark, tables_dir, "landing_events"))


def export_events_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = export.write_events_csv(events(spark, tables_dir), f"{new_run_dir(spark, 'export')}/events_csv")
    return export.read_events_csv_text(spark, path)
