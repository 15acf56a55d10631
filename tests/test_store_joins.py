"""Jobs over the event store don't deal out all events for the sake of a few ids, files or days. All events are made up here."""

import contextlib

import pytest

from eventmetrics.plans import upkeep
from eventmetrics.plans.repairs import repair_event_store
from eventmetrics.plans.upkeep import merge_small_files
from eventmetrics.runtime import new_run_dir
from eventmetrics.sources.landing import line_reasons
from eventmetrics.sources.load import new_events, stored_matches
from eventmetrics.sources.tables import EventStore
from tests.test_event_store_changes import events


@contextlib.contextmanager
def tables_of_any_size(spark):
    """Spark joins small tables as it joins large ones."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        yield
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


class WatchedStore(EventStore):
    def change(self, affected, rewrite):
        found = affected(self.read_located())
        self.plans, self.searched = (plan(found), plan(rewrite(self.read()))), found.inputFiles()
        return super().change(affected, rewrite)


def test_merging_files_finds_days_without_a_shuffle(spark):
    store = WatchedStore(spark, [], f"{new_run_dir(spark, 'test-joins')}/store")
    for minute in (1, 2):
        store.append(events(spark, (minute, "u", "app_open", "{}")))
    with tables_of_any_size(spark):
        assert [r.files_after for r in merge_small_files(store).collect()] == [1]
    assert "SortMergeJoin" not in "".join(store.plans)


def test_a_batch_is_not_dealt_out_for_a_few_ids(spark):
    batch, stored = events(spark, *[(i, "u", "app_open", "{}") for i in (1, 2, 2, 3)]), events(spark, (3, "u", "app_open", "{}"))
    with tables_of_any_size(spark):
        checked, fresh = line_reasons(batch.withColumn("event_ts", batch.event_ts.cast("string"))), new_events(batch, stored.select("event_id"))
        assert "SortMergeJoin" not in plan(checked) + plan(fresh)
    assert sorted(len(r.reasons) for r in checked.collect()) == [0, 0, 1, 1] and fresh.count() == 3


def test_a_repair_rewrites_files_without_a_shuffle(spark):
    root = new_run_dir(spark, "test-joins")
    store = WatchedStore(spark, [], f"{root}/store")
    order = '{"order_id":"o","revenue":1}'
    store.append(events(spark, (1, " U", "app_open", "{}"), (2, "u", "purchase_completed", order), (3, "u", "purchase_completed", order), (4, "u", "?", "{}")))
    with tables_of_any_size(spark):
        left = repair_event_store(store, root, "2030-01-01T00:00:00Z")
    assert "SortMergeJoin" not in store.plans[1]
    assert sorted((int(r.event_id[:8]), r.user_id) for r in left.collect()) == [(1, "u"), (2, "u")]


def test_of_a_large_batch_only_stored_ids_are_looked_for(spark):
    batch, stored = (events(spark, *[(i, "u", "app_open", "{}") for i in ids]).select("event_id") for ids in ((1, 2, 3), (3, 4, 5)))
    with tables_of_any_size(spark):
        found = stored_matches(batch, stored, max_broadcast=1)
        assert "SortMergeJoin" not in plan(found)
    assert [int(r.event_id[:8]) for r in found.collect()] == [3]


@pytest.mark.parametrize("most_ids", [0, 100])
def test_a_batch_is_taken_back_without_a_shuffle_of_the_store(spark, monkeypatch, most_ids):
    monkeypatch.setattr(upkeep, "MAX_BROADCAST_IDS", most_ids, raising=False)
    root = new_run_dir(spark, "test-joins")
    store = WatchedStore(spark, [], f"{root}/store")
    for name, minutes in (("good", (1, 2)), ("faulty", (3, 4)), ("later", (5,))):
        store.append(events(spark, *[(m, "u", "app_open", "{}") for m in minutes]), name)
    with tables_of_any_size(spark):
        upkeep.undo_loaded_batch("faulty", store, [events(spark, (m, "u", "app_open", "{}")) for m in (4, 5)], root)
    assert store.searched and all("/faulty/" in f for f in store.searched)
    assert most_ids == 0 or "SortMergeJoin" not in "".join(store.plans)
    assert sorted(int(r.event_id[:8]) for r in store.read().collect()) == [1, 2, 4, 5]
