"""Jobs for the warehouse build, incremental maintenance, daily and monitoring runs."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from eventmetrics.jobs.common import DAILY_AS_OF, events, staged, stored_events, table
from eventmetrics.jobs.loading import fresh_store
from eventmetrics.operators import kpis, staging
from eventmetrics.plans import daily, repairs, warehouse
from eventmetrics.runtime import cut_lineage, new_run_dir, state_dir
from eventmetrics.sources import load

PROBE_ACCOUNT = "u_00000000"  # the uptime probe, whose events are no user's


def warehouse_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    counts, _ = warehouse.warehouse_build(stored_events(spark, tables_dir), f"{state_dir(spark, new_run_dir(spark, 'warehouse'))}/warehouse",
                                          warehouse.new_version())
    return counts


def incremental_mart_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the marts, append the landing batch's new events, merge the changes into all three marts.

    Readers of the lasting state folder get the refreshed marts.
    """
    run_dir = new_run_dir(spark, "incremental")
    store, root = fresh_store(spark, tables_dir, run_dir), f"{state_dir(spark, run_dir)}/warehouse"
    before = store.read()
    _, built = warehouse.warehouse_build(store, root, warehouse.new_version(), tables=warehouse.MARTS)
    new = load.append_new_events(table(spark, tables_dir, "landing_events"), store, run_dir)
    marts = warehouse.refresh_marts({name: built[name] for name in warehouse.MARTS}, before, new)
    version = warehouse.new_version()
    refreshed = {name: warehouse.write_version(mart, root, name, version) for name, mart in marts.items()}
    return refreshed["conversion_daily"]


def user_dimension_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the user table, append the landing batch's new events, and merge their users into it."""
    run_dir = new_run_dir(spark, "user-merge")
    store, root = fresh_store(spark, tables_dir, run_dir), f"{state_dir(spark, run_dir)}/warehouse"
    before = staging.user_dimension(staging.stage_events(store.read()))
    users = warehouse.write_version(before, root, "user_dimension", warehouse.new_version())
    new = load.append_new_events(table(spark, tables_dir, "landing_events"), store, run_dir)
    return warehouse.write_version(warehouse.merge_user_dimension(users, new), root, "user_dimension", warehouse.new_version())


def restatement_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What loading the landing batch would change. Nothing is loaded, so the audit can be repeated."""
    stored = events(spark, tables_dir)
    new = load.new_events(load.StagedBatch.stage(table(spark, tables_dir, "landing_events"), new_run_dir(spark, "restatement")).valid(), stored.select("event_id"))
    return warehouse.restatement_audit(stored, cut_lineage(new))


def daily_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    run_dir = new_run_dir(spark, "daily-run")
    store = fresh_store(spark, tables_dir, run_dir)
    return daily.daily_run(table(spark, tables_dir, "landing_events"), store, state_dir(spark, run_dir), DAILY_AS_OF)


def monitoring_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    conv = kpis.conversion_daily(staged(spark, tables_dir))
    return daily.monitoring_run(events(spark, tables_dir), conv, f"{state_dir(spark, new_run_dir(spark, 'monitoring'))}/monitoring",
                                str(uuid.uuid4()), DAILY_AS_OF, DAILY_AS_OF)


def repair_event_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored events after repairs that let the quality checks pass."""
    run_dir = new_run_dir(spark, "repair")
    return repairs.repair_event_store(fresh_store(spark, tables_dir, run_dir), run_dir, DAILY_AS_OF)


def erase_account(spark: SparkSession, tables_dir: str, user_id: str = PROBE_ACCOUNT) -> DataFrame:
    """What erasing an account, by default the uptime probe's, leaves in every table."""
    run_dir = new_run_dir(spark, "erase")
    return repairs.erase_account(user_id, fresh_store(spark, tables_dir, run_dir), table(spark, tables_dir, "landing_events"), state_dir(spark, run_dir))


def load_corrected_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events appended from the landing batch after known faults of its producers are mended."""
    run_dir = new_run_dir(spark, "corrected-load")
    return repairs.load_corrected_batch(table(spark, tables_dir, "landing_events"), fresh_store(spark, tables_dir, run_dir), run_dir)
