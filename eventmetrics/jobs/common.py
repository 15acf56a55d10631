"""Shared loading for the jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from eventmetrics.functions.columns import first_day_on_or_after, parse_instant
from eventmetrics.operators import staging
from eventmetrics.runtime import configure, state_dir
from eventmetrics.sources.tables import EventStore, read_table

# Report instants used by the operations runbooks for the shipped history.
DAILY_AS_OF = "2025-04-28T00:00:00Z"      # the morning after the last loaded day
PLAYBOOK_AS_OF = "2025-04-23T00:00:00Z"   # the KPI investigation date
INCIDENT_AS_OF = "2025-04-17T00:00:00Z"   # the tracking-outage triage date


def window_start(as_of: str, days: int) -> dt.datetime:
    """Midnight of the first day whose midnight is at or after ``as_of - days``.

    Conversion rows of a day depend only on that day's checkouts (and each
    user's first purchase over all time), so a trailing-window job passes this
    as ``since`` and the checkout scan skips older files and row groups.
    """
    d = first_day_on_or_after(parse_instant(as_of) - dt.timedelta(days=days))
    return dt.datetime(d.year, d.month, d.day, tzinfo=dt.timezone.utc)


def stored_events(spark: SparkSession, tables_dir: str) -> EventStore:
    """The event store with what earlier jobs loaded into the lasting state folder, if one is set."""
    configure(spark)
    lasting = state_dir(spark)
    return EventStore.from_tables_dir(spark, tables_dir, f"{lasting}/event_store" if lasting else None)


def events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stored_events(spark, tables_dir).read()


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    configure(spark)
    return read_table(spark, tables_dir, name)


def staged(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staging.stage_events(events(spark, tables_dir))


def orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staging.order_facts(staged(spark, tables_dir))
