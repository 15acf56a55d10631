"""Streaming ingest on a few made-up landing files, with a restart between arrivals."""

import datetime as dt
import os


from eventmetrics.operators import kpis, staging
from eventmetrics.runtime import new_run_dir
from eventmetrics.schemas import RAW_EVENT_SCHEMA
from eventmetrics.sources.tables import EventStore
from eventmetrics.streaming.ingest import LANDING_TABLE_SCHEMA, StreamingIngest, landing_stream

UTC = dt.timezone.utc


def _id(i):
    return f"00000000-0000-4000-8000-{i:012d}"


def _line(f, n, rec, i, ts, user, name, props="{}", variant="control"):
    return (f, n, rec, _id(i), ts, user, "s_1", name, props, "exp", variant)


def _drop_file(spark, rows, feed, name, arrival):
    folder = os.path.join(feed, name)
    spark.createDataFrame(rows, LANDING_TABLE_SCHEMA).coalesce(1).write.parquet(folder)
    for fn in os.listdir(folder):
        os.utime(os.path.join(folder, fn), (arrival.timestamp(), arrival.timestamp()))


def test_ingest_restart_dedup_and_live_marts(spark):
    run_dir = new_run_dir(spark, "test-stream")
    base = spark.createDataFrame(
        [(_id(1), dt.datetime(2025, 4, 20, 9, tzinfo=UTC), "u1", "s_1", "checkout_started", "{}", "exp", "control")],
        RAW_EVENT_SCHEMA)
    base.write.parquet(f"{run_dir}/base")
    store = EventStore(spark, [f"{run_dir}/base"], f"{run_dir}/batches")
    feed = f"{run_dir}/feed"
    os.makedirs(feed)
    r1 = dt.datetime(2025, 4, 21, 10, tzinfo=UTC)
    r2 = dt.datetime(2025, 4, 21, 11, tzinfo=UTC)
    # Landing lines made up for the test: a resend of a stored id, a late purchase, a bad line, repeats.
    _drop_file(spark, [
        _line("f1", 2, r1, 1, "2025-04-20T09:00:00Z", "u1", "checkout_started"),
        _line("f1", 3, r1, 2, "2025-04-20T10:00:00Z", "u1", "purchase_completed", '{"order_id":"o1","revenue":5}'),
        _line("f1", 4, r1, 3, "not a time", "u2", "app_open"),
        _line("f1", 5, r1, 4, "2025-04-21T09:30:00Z", "u2", "checkout_started"),
        _line("f1", 6, r1, 4, "2025-04-21T09:30:00Z", "u2", "checkout_started"),
    ], feed, "f1", r1)
    ingest = StreamingIngest(store, f"{run_dir}/state")
    ingest.run(landing_stream(spark, feed, files_per_trigger=1)).awaitTermination()
    _drop_file(spark, [
        _line("f2", 2, r2, 4, "2025-04-21T09:31:00Z", "u2", "checkout_started"),
        _line("f2", 3, r2, 5, "2025-04-21T20:00:00Z", "u2", "purchase_completed", '{"order_id":"o2","revenue":7}'),
    ], feed, "f2", r2)
    restarted = StreamingIngest(store, f"{run_dir}/state")
    restarted.run(landing_stream(spark, feed, files_per_trigger=1)).awaitTermination()

    appended = {r.event_id: r for r in restarted.appended().collect()}
    assert set(appended) == {_id(2), _id(4), _id(5)}
    assert appended[_id(4)].event_ts == dt.datetime(2025, 4, 21, 9, 30)
    quarantined = spark.read.parquet(f"{run_dir}/state/quarantine").collect()
    assert [r.event_id for r in quarantined] == [_id(3)]

    full = kpis.conversion_daily(staging.stage_events(store.read()))
    got = restarted.conversion_daily().select(*full.columns)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, full.collect()))
    rows = {(r.event_day, r.users_started_checkout, r.users_purchased_24h) for r in got.collect()}
    assert rows == {(dt.date(2025, 4, 20), 1, 1), (dt.date(2025, 4, 21), 1, 1)}

    hourly = {(r.hour, r.event_name): r.events for r in restarted.hourly_event_counts().collect()}
    assert sum(hourly.values()) == 3


def test_replayed_epoch_appends_nothing_twice(spark):
    run_dir = new_run_dir(spark, "test-replay")
    base = spark.createDataFrame(
        [(_id(1), dt.datetime(2025, 4, 20, 9, tzinfo=UTC), "u1", "s_1", "checkout_started", "{}", "exp", "control")],
        RAW_EVENT_SCHEMA)
    base.write.parquet(f"{run_dir}/base")
    store = EventStore(spark, [f"{run_dir}/base"], f"{run_dir}/batches")
    r1 = dt.datetime(2025, 4, 21, 10, tzinfo=UTC)
    # Made-up landing lines: one new checkout and one purchase.
    batch = spark.createDataFrame([
        _line("f1", 2, r1, 2, "2025-04-21T09:00:00Z", "u2", "checkout_started"),
        _line("f1", 3, r1, 3, "2025-04-21T10:00:00Z", "u2", "purchase_completed", '{"order_id":"o","revenue":1}'),
    ], LANDING_TABLE_SCHEMA)
    ingest = StreamingIngest(store, f"{run_dir}/state")
    ingest.initialise()
    ingest.process(batch, 0)
    first = sorted(map(tuple, ingest.conversion_daily().collect()))
    ingest.process(batch, 0)  # the same epoch again, as after a restart
    assert ingest.appended().count() == 2
    assert sorted(map(tuple, ingest.conversion_daily().collect())) == first


def test_partial_folder_is_skipped_and_kept(spark):
    from eventmetrics.sources.tables import committed_batches, write_once

    run_dir = new_run_dir(spark, "test-partial")
    os.makedirs(f"{run_dir}/root/epoch=000000000001")
    with open(f"{run_dir}/root/epoch=000000000001/part-0.parquet", "w") as fh:
        fh.write("interrupted write")
    df = spark.createDataFrame([(1,)], "x int")
    path = write_once(df, f"{run_dir}/root", "epoch=000000000001")
    assert ".retry-" in path
    assert os.path.exists(f"{run_dir}/root/epoch=000000000001/part-0.parquet")
    committed = [p.replace("file:", "") for p in committed_batches(spark, f"{run_dir}/root")]
    assert committed == [path.replace("file:", "")]
    again = write_once(df, f"{run_dir}/root", "epoch=000000000001")
    assert again.replace("file:", "") == path.replace("file:", "")
