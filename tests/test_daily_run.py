"""The daily run end to end on a clean made-up store and batch: load, build, gate, monitor, decide."""

import datetime as dt
import os

from eventmetrics.plans.daily import daily_run
from eventmetrics.runtime import new_run_dir
from eventmetrics.sources.tables import EventStore
from tests.test_semantics import raw_log

UTC = dt.timezone.utc
LANDING_COLS = "source_file string, line_no bigint, received_at timestamp, event_id string, event_ts string, " \
               "user_id string, session_id string, event_name string, properties string, " \
               "experiment_key string, variant string"


def test_clean_batch_runs_every_step(spark):
    run_dir = new_run_dir(spark, "test-daily")
    raw_log(spark).write.parquet(f"{run_dir}/base")
    store = EventStore(spark, [f"{run_dir}/base"], f"{run_dir}/batches")
    rec = dt.datetime(2024, 1, 9, 1, tzinfo=UTC)
    # Two clean landing lines made up for the test.
    batch = spark.createDataFrame([
        ("f1", 2, rec, "00000000-0000-4000-8000-0000000000aa", "2024-01-09T00:30:00Z", "u5", "s_u5",
         "app_open", '{"platform":"ios"}', "new_checkout", "control"),
        ("f1", 3, rec, "00000000-0000-4000-8000-0000000000ab", "2024-01-09T00:40:00Z", "u5", "s_u5",
         "checkout_started", '{"cart_value":10,"items":1}', "new_checkout", "control"),
    ], LANDING_COLS)
    r = daily_run(batch, store, run_dir, "2024-01-09T12:00:00Z").first()
    assert (r.rows_staged, r.rows_rejected, r.rows_inserted) == (2, 0, 2)
    assert r.build_ok is True and r.quality_failures == 0
    assert r.alerts == 0 and r.verdict == "HOLD" and r.status == "SUCCESS"
    assert r.max_event_ts == dt.datetime(2024, 1, 9, 0, 40)
    decisions = spark.read.parquet(f"{run_dir}/decisions")
    assert decisions.count() == 1 and "decided_at" in decisions.columns


def test_failed_gate_skips_monitors_and_decision(spark):
    run_dir = new_run_dir(spark, "test-daily-gate")
    raw_log(spark).write.parquet(f"{run_dir}/base")
    store = EventStore(spark, [f"{run_dir}/base"], f"{run_dir}/batches")
    rec = dt.datetime(2024, 1, 9, 1, tzinfo=UTC)
    # A made-up purchase with negative revenue breaks the revenue >= 0 check.
    batch = spark.createDataFrame([
        ("f1", 2, rec, "00000000-0000-4000-8000-0000000000ac", "2024-01-09T00:30:00Z", "u5", "s_u5",
         "purchase_completed", '{"order_id":"o9","revenue":-3,"items":1}', None, None),
    ], LANDING_COLS)
    r = daily_run(batch, store, run_dir, "2024-01-09T12:00:00Z").first()
    assert r.build_ok is True and r.quality_failures == 1
    assert (r.alerts, r.verdict, r.status) == (None, None, "FAILED")


def test_malformed_number_fails_the_build_not_the_load(spark):
    run_dir = new_run_dir(spark, "test-daily-malformed")
    raw_log(spark).write.parquet(f"{run_dir}/base")
    store = EventStore(spark, [f"{run_dir}/base"], f"{run_dir}/batches")
    rec = dt.datetime(2024, 1, 9, 1, tzinfo=UTC)
    # A made-up purchase whose revenue arrives as text with a decimal comma.
    batch = spark.createDataFrame([
        ("f1", 2, rec, "00000000-0000-4000-8000-0000000000ad", "2024-01-09T00:30:00Z", "u5", "s_u5",
         "purchase_completed", '{"order_id":"o9","revenue":"12,50","items":1}', None, None),
    ], LANDING_COLS)
    r = daily_run(batch, store, run_dir, "2024-01-09T12:00:00Z").first()
    assert (r.rows_inserted, r.build_ok, r.quality_failures, r.status) == (1, False, None, "FAILED")
    assert not os.path.exists(f"{run_dir}/warehouse/conversion_daily")
