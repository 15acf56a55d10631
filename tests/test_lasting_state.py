"""Jobs that build on what earlier jobs stored, streaming jobs, CSV loads and abandoned checkouts."""

import datetime as dt
import json
import os

import pytest

from eventmetrics.jobs import common, investigate, loading, plans, streaming
from eventmetrics.operators import commerce
from eventmetrics.plans.daily import daily_run, monitoring_run
from eventmetrics.plans.warehouse import USER_DIMENSION_MERGE_SQL, read_current
from eventmetrics.runtime import new_run_dir
from eventmetrics.schemas import EVENT_COLUMNS
from eventmetrics.sources import export
from eventmetrics.sources.tables import EventStore
from tests.compare import assert_same, duck

SMALL = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
EVENT = "event_id string, event_ts timestamp, user_id string, session_id string, event_name string, properties string, experiment_key string, variant string"


@pytest.fixture
def lasting(spark):
    folder = new_run_dir(spark, "test-state")
    spark.conf.set("eventmetrics.state.dir", folder)
    yield folder
    spark.conf.unset("eventmetrics.state.dir")


def test_later_jobs_see_loaded_events_and_the_newest_build(spark, lasting):
    before = common.events(spark, SMALL).count()
    added = loading.append_new_events(spark, SMALL).count()
    assert added > 0 and common.events(spark, SMALL).count() == before + added
    assert loading.append_new_events(spark, SMALL).count() == 0
    plans.warehouse_build(spark, SMALL)
    first = read_current(spark, f"{lasting}/warehouse", "order_facts").inputFiles()
    plans.warehouse_build(spark, SMALL)
    assert not set(first) & set(read_current(spark, f"{lasting}/warehouse", "order_facts").inputFiles())


def test_audits_load_nothing_and_readers_get_refreshed_marts(spark, lasting):
    stored = common.events(spark, SMALL).count()
    first, second = ({tuple(r) for r in plans.restatement_audit(spark, SMALL).collect()} for _ in range(2))
    assert first == second and first and common.events(spark, SMALL).count() == stored
    refreshed = {tuple(r) for r in plans.incremental_mart_refresh(spark, SMALL).collect()}
    assert {tuple(r) for r in read_current(spark, f"{lasting}/warehouse", "conversion_daily").collect()} == refreshed
    assert_same(plans.user_dimension_merge(spark, SMALL), duck(SMALL), USER_DIMENSION_MERGE_SQL)
    assert read_current(spark, f"{lasting}/warehouse", "user_dimension").count() > 0


def test_streaming_jobs_equal_their_sql(spark):
    assert_same(streaming.streaming_event_ingest(spark, SMALL), duck(SMALL), streaming.STREAMING_EVENT_INGEST_SQL)
    assert_same(streaming.streaming_conversion_daily(spark, SMALL), duck(SMALL), streaming.STREAMING_CONVERSION_DAILY_SQL)
    assert_same(streaming.streaming_hourly_event_counts(spark, SMALL), duck(SMALL), streaming.STREAMING_HOURLY_EVENT_COUNTS_SQL)


def test_csv_files_restore_every_event(spark):
    # Made-up texts that CSV files could change.
    odd = ["", None, " outer blanks ", "a\nb", "a\r\nb", 'say "x", then \\', "漢 é"]
    rows = [(f"00000000-0000-4000-8000-{i:012d}", dt.datetime(2024, 1, 1, 0, 0, i, 123456), text or "u", "s", "app_open", json.dumps({"x": text}, indent=1), text, text)
            for i, text in enumerate(odd)]
    events, run_dir = spark.createDataFrame(rows, EVENT), new_run_dir(spark, "test-csv")
    store = EventStore(spark, [], f"{run_dir}/store")
    path = export.write_events_csv(events, f"{run_dir}/csv")
    for _ in range(2):
        back = loading.load_events_csv(spark, path, store, run_dir)
        assert sorted(map(str, back.select(*EVENT_COLUMNS).collect())) == sorted(map(str, events.select(*EVENT_COLUMNS).collect()))


def test_abandoned_checkouts_equal_their_sql(spark, sf001):
    assert_same(investigate.abandoned_checkouts(spark, sf001), duck(sf001), commerce.ABANDONED_CHECKOUTS_SQL)


def test_alerts_of_two_runs_are_stored(spark):
    # One made-up old event raises the freshness alert; a made-up drop of conversion the other.
    raw = spark.createDataFrame([("e", dt.datetime(2024, 1, 1), "u", "s", "app_open", "{}", None, None)], EVENT)
    days = [(dt.date(2024, 1, 1) + dt.timedelta(days=i), "control", 1000, 500 + i % 3 if i < 20 else 10) for i in range(21)]
    conv = spark.createDataFrame([(*d, d[3] / d[2]) for d in days], "event_day date, variant string, users_started_checkout long, users_purchased_24h long, checkout_to_purchase_rate_24h double")
    root = new_run_dir(spark, "test-alerts")
    runs = [monitoring_run(raw, conv, root, run, "2024-01-22T00:00:00Z", "2024-01-22T00:00:00Z").collect() for run in ("r1", "r2")]
    assert [len(r) for r in runs] == [2, 2] and len({a.alert_id for r in runs for a in r}) == 4
    assert {a.run_id for a in runs[0]} == {"r1"} and all(a.message and json.loads(a.details) for a in runs[0])


def test_any_error_leaves_a_failed_summary(spark):
    run_dir = new_run_dir(spark, "test-failed-run")
    r = daily_run(spark.range(1), EventStore(spark, [], f"{run_dir}/store"), run_dir, "2024-01-22T00:00:00Z").first()  # no landing columns at all
    assert (r.status, r.build_ok, r.rows_staged) == ("FAILED", False, None) and spark.read.parquet(f"{run_dir}/run_summary").count() == 1
