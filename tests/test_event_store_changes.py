"""Changes to the stored events, staging of new parts only, and the chain of daily runs. All events are made up here."""

import datetime as dt

from pyspark.sql import functions as F

from eventmetrics.plans.daily import DailyBatch, consecutive_daily_runs, daily_run
from eventmetrics.plans.warehouse import staged_store
from eventmetrics.runtime import new_run_dir
from eventmetrics.sources.export import write_events_csv
from eventmetrics.sources.tables import EventStore, committed_batches
from tests.test_loading import UUID1
from tests.test_semantics import raw_log

EVENTS = "event_id string, event_ts timestamp, user_id string, session_id string, event_name string, properties string, experiment_key string, variant string"
DAY = dt.datetime(2024, 1, 9, tzinfo=dt.timezone.utc)


def events(spark, *rows):
    return spark.createDataFrame([(f"{i:08d}{UUID1[8:]}", DAY + dt.timedelta(minutes=i), user, f"s_{user}", name, p, None, None) for i, user, name, p in rows], EVENTS)


def test_only_files_with_affected_rows_are_replaced(spark):
    root = new_run_dir(spark, "test changes")  # a blank in the path, too
    base = [(i, f"u{i % 4}", "app_open", "{}") for i in range(40)]
    events(spark, *base).repartitionByRange(4, "user_id").write.parquet(f"{root}/base")
    store = EventStore(spark, [f"{root}/base"], f"{root}/batches")
    store.append(events(spark, (50, "u9", "app_open", "{}")).coalesce(1))
    store.append(events(spark, (51, "u2", "app_open", "{}")).coalesce(1))
    began = store.read()
    staged_store(store, root)
    parts = set(store.parts())
    assert store.change(lambda rows: rows.where("user_id = 'u2'"), lambda rows: rows.where("user_id != 'u2'")) == 2
    assert sorted(r.user_id for r in store.read().collect()) == sorted([u for _, u, *_ in base if u != "u2"] + ["u9"])
    assert began.count() == 42  # who began to read before goes on undisturbed
    assert store.change(lambda rows: rows.where("user_id = 'u2'"), lambda rows: rows) == 0
    store.append(events(spark, (52, "u2", "app_open", "{}")))
    assert store.change(lambda rows: rows.where("user_id in ('u9', 'u2')"), lambda rows: rows.withColumn("user_id", F.lit("x"))) == 2
    assert store.read().where("user_id = 'x'").count() == 2 and store.read().count() == 32
    assert len(parts & set(store.parts())) == 0 and staged_store(store, root).count() == 32


def test_only_new_batches_are_staged(spark):
    root = new_run_dir(spark, "test-parts")
    store = EventStore(spark, [], f"{root}/batches")
    assert staged_store(store, root).count() == 0
    store.append(events(spark, (1, "a", "app_open", "{}")))
    assert staged_store(store, root).count() == 1
    first = committed_batches(spark, f"{root}/_staged")
    store.append(events(spark, (2, "b", "app_open", "{}")))
    assert staged_store(store, root).count() == 2
    assert len(set(committed_batches(spark, f"{root}/_staged")) - set(first)) == 1 and set(first) <= set(committed_batches(spark, f"{root}/_staged"))


def test_daily_runs_build_on_each_other(spark):
    root = new_run_dir(spark, "test-chain")
    store = EventStore(spark, [], f"{root}/store")
    log = raw_log(spark)
    days = [DailyBatch(dt.date(2024, 1, 8 + i), f"{root}/csv{i}", DAY + dt.timedelta(days=i)) for i in range(4)]
    write_events_csv(log, days[0].csv_path)
    again = log.limit(1).union(events(spark, (900, "u5", "app_open", "{}"), (901, "u5", "checkout_started", '{"cart_value":10,"items":1}')))
    write_events_csv(again, days[2].csv_path)  # the second day's files never came
    write_events_csv(events(spark, (902, "u6", "purchase_completed", '{"order_id":"o9","revenue":-3}')), days[3].csv_path)
    n = log.count()
    first = consecutive_daily_runs(days[:1], store, root).first()
    assert (first.rows_inserted, first.rows_stored, first.status, first.alerts_stored) == (n, n, "SUCCESS", first.alerts)
    runs = {r.batch_date.day: r for r in consecutive_daily_runs(reversed(days), store, root).collect()}
    assert len(runs) == 4 and tuple(runs[8]) == tuple(first)
    assert (runs[9].status, runs[9].rows_staged, runs[9].build_ok, runs[9].rows_stored) == ("FAILED", None, False, n)
    assert (runs[10].status, runs[10].rows_staged, runs[10].rows_inserted, runs[10].rows_stored) == ("SUCCESS", 3, 2, n + 2)
    assert (runs[11].status, runs[11].quality_failures, runs[11].alerts, runs[11].rows_stored) == ("FAILED", 1, None, n + 3)
    assert runs[11].alerts_stored == sum(r.alerts or 0 for r in runs.values())
    assert daily_run(days[2].csv_path, store, root, days[2].as_of).first().rows_inserted == 0
