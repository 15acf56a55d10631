"""Merging files, taking back a batch, loads from CSV paths and audience reports. All events are made up here."""

import datetime as dt
import os

import pytest

from eventmetrics.jobs import investigate, monitoring
from eventmetrics.operators import audience, staging
from eventmetrics.plans.upkeep import merge_small_files, undo_loaded_batch
from eventmetrics.plans.warehouse import build_tables, read_current
from eventmetrics.runtime import new_run_dir
from eventmetrics.sources.export import CSV_OPTIONS
from eventmetrics.sources.load import load_csv_path
from eventmetrics.sources.tables import EventStore, read_batches
from tests.compare import assert_same, duck
from tests.test_event_store_changes import EVENTS, events
from tests.test_loading import UUID1

SMALL = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def rows(df):
    return sorted(map(str, df.collect()))


@pytest.mark.parametrize("job, sql", [(investigate.cohort_revenue, audience.COHORT_REVENUE_SQL), (monitoring.tracking_outages, audience.TRACKING_OUTAGES_SQL),
                                      (investigate.products_viewed_together, audience.PRODUCTS_VIEWED_TOGETHER_SQL)])
def test_jobs_equal_their_sql(spark, job, sql):
    assert_same(job(spark, SMALL), duck(SMALL), sql)


def test_small_files_are_merged_once(spark):
    root = new_run_dir(spark, "test-merge")
    store = EventStore(spark, [], f"{root}/store")
    assert merge_small_files(store).count() == 0
    minutes = [range(0, 5000, 700), range(1, 5000, 900), range(7000, 9000, 500)]  # the first two batches share days
    for batch in minutes:
        store.append(events(spark, *[(m, "u", "app_open", "{}") for m in batch]).repartition(2))
    before, began = rows(store.read()), store.read()
    merged = merge_small_files(store).collect()
    assert rows(store.read()) == before == rows(began) and sum(r.events for r in merged) == len(before)
    assert all(r.files_after == 1 <= r.files_before for r in merged) and max(r.files_before for r in merged) > 2
    parts = store.parts()
    assert all(r.files_before == r.files_after for r in merge_small_files(store).collect()) and store.parts() == parts
    late = dt.datetime.now(dt.timezone.utc) + dt.timedelta(hours=1)
    gone = store.replaced_files(late)
    assert gone and not set(gone) & {f for p in parts.values() for f in p} and store.replaced_files(dt.datetime(2020, 1, 1)) == []


@pytest.mark.parametrize("merged", [False, True])
def test_a_batch_is_taken_back(spark, merged):
    root = new_run_dir(spark, "test-undo")
    store = EventStore(spark, [], f"{root}/store")
    first, faulty = [(1, "a", "app_open", "{}")], [(2, "a", "checkout_started", "{}"), (3, "b", "app_open", '{"country":"XX"}'), (4, "c", "app_open", "{}")]
    later = [[(5, "d", "app_open", "{}")], [(3, "b", "app_open", '{"country":"SE"}'), (6, "a", "app_open", "{}")], [(3, "b", "app_open", '{"country":"NO"}')]]
    for name, batch in (("one", first), ("two", faulty), ("three", later[0]), ("four", later[1][1:])):
        store.append(events(spark, *batch).coalesce(1), name)
    if merged:
        merge_small_files(store)
    sent = [events(spark, *batch) for batch in later]
    got = {r.table_name: tuple(r)[1:] for r in undo_loaded_batch("two", store, sent, root).collect()}
    expected = events(spark, *first, *later[0], *later[1])
    assert rows(store.read()) == rows(expected)
    assert got["event_store"] == (6, 4, 1) and got["user_dimension"] == (4, 3, 1) and got["conversion_daily"] == (1, 0, 0)
    for name, df in build_tables(staging.stage_events(expected)).items():
        built = read_current(spark, f"{root}/warehouse", name)
        assert built is None or rows(built) == rows(df.select(*built.columns)), name
    for name in ("two", "no such batch"):
        assert all(r.rows_before == r.rows_after and r.rows_changed == 0 for r in undo_loaded_batch(name, store, sent, root).collect())


def test_events_that_came_again_after_a_batch_was_taken_back_stay(spark):
    root = new_run_dir(spark, "test-undo")
    store, (one, two, three, four) = EventStore(spark, [], f"{root}/store"), [events(spark, *[(m, "u", "app_open", "{}") for m in batch]) for batch in ((1,), (2, 3), (3,), (2,))]
    store.append(one, "one")
    store.append(two, "two")
    undo_loaded_batch("two", store, [three], root)
    store.append(four, "four")
    for _ in range(2):
        undo_loaded_batch("two", store, [three, four], root)
        assert [int(r.event_id[:8]) for r in store.read().orderBy("event_id").collect()] == [1, 2, 3]


def test_each_file_of_a_path_is_one_load(spark):
    root = new_run_dir(spark, "test-path")
    store = EventStore(spark, [], f"{root}/store")
    store.append(events(spark, (1, "stored", "app_open", "{}")))
    line = lambda i, user, ts="2024-01-09T10:00:00Z", p="{}": (f"{i:08d}{UUID1[8:]}".upper(), ts, user, "s\n\r\n", "app_open", p, "", None)
    files = {"a": [line(1, "again"), line(2, "first"), line(3, "\0")], "b": [line(2, "second"), line(4, "null")],
             "c": [line(5, "x"), line(6, "x", ts="soon")], "d": [line(7, "x"), line(7, "x")]}
    text = EVENTS.replace("timestamp", "string")
    for name, lines in files.items():
        spark.createDataFrame(lines, text).coalesce(1).write.options(**CSV_OPTIONS).csv(f"{root}/in/{name}")
    got = load_csv_path(f"{root}/in/*", store, root)
    assert sorted((int(r.event_id[:8]), r.user_id, r.session_id, r.experiment_key, r.variant) for r in got.collect()) == [
        (2, "first", "s\n\r\n", "", None), (3, "\0", "s\n\r\n", "", None), (4, "null", "s\n\r\n", "", None)]
    audit = read_batches(spark, f"{root}/load_audit_by_file").orderBy("source_file").collect()
    assert [(r.rows_staged, r.rows_rejected, r.rows_inserted) for r in audit] == [(3, 0, 2), (2, 0, 1), (2, 1, 0), (2, 2, 0)]
    assert load_csv_path(f"{root}/in/a", store, root).count() == 0 and store.read().count() == 4
