"""Landing validation, idempotent loads and the CSV round trip."""

import datetime as dt

import pytest

from eventmetrics.jobs import loading as jobs
from eventmetrics.runtime import new_run_dir
from eventmetrics.schemas import EVENT_COLUMNS
from eventmetrics.sources import export, landing, load
from eventmetrics.sources.tables import EventStore, read_table

UUID1 = "00000000-0000-4000-8000-000000000001"
UUID2 = "00000000-0000-4000-8000-000000000002"
UUID3 = "00000000-0000-4000-8000-000000000003"

LANDING_COLS = "source_file string, line_no bigint, received_at timestamp, event_id string, event_ts string, " \
               "user_id string, session_id string, event_name string, properties string, " \
               "experiment_key string, variant string"
RECEIVED = dt.datetime(2025, 4, 23, 12, 0, tzinfo=dt.timezone.utc)


def lines(spark, rows):
    # Landing lines made up for the test, including malformed ones.
    full = [("f1.csv", i + 2, RECEIVED, *r) for i, r in enumerate(rows)]
    return spark.createDataFrame(full, LANDING_COLS)


def test_validation_reasons(spark):
    df = lines(spark, [
        (UUID1, "2025-04-23T10:00:00Z", "u_1", "s_1", "app_open", "{}", None, None),
        ("not-a-uuid", "2025-04-23 10:00:00.123+00", "u_1", "s_1", "app_open", "{}", None, None),
        (UUID2, "2025-04-23T25:00:00Z", None, "s_1", "app_open", '{"a":', None, None),
        (UUID3.upper(), "1745400000", "u_2", "s_2", "app_open", "{}", None, None),
        (UUID3, "2025-02-30T10:00:00+02:00", "u_2", "s_2", "app_open", "{}", "", ""),
        (None, None, "u_3", "s_3", "app_open", "[1]", None, None),
    ])
    got = {(r.line_no, r.reason) for r in landing.validate_landing_batch(df).collect()}
    assert got == {
        (3, "bad_event_id"),
        (4, "bad_event_ts"), (4, "missing_required"), (4, "bad_properties"),
        (5, "bad_event_ts"), (5, "duplicate_in_batch"),
        (6, "bad_event_ts"), (6, "duplicate_in_batch"),
        (7, "bad_event_id"), (7, "bad_event_ts"),
    }


def test_event_ts_parsing_offsets(spark):
    df = spark.createDataFrame([("2025-04-23T10:00:00+02:00",), ("2025-04-23 08:00:00",),
                                ("2025-04-23T08:00:00.5Z",)], "t string")
    got = [r.ts for r in df.select(landing.parse_event_ts("t").alias("ts")).collect()]
    assert got[0] == got[1]
    assert got[2] - got[1] == dt.timedelta(milliseconds=500)


def _store(spark, base_rows, run_dir):
    base = spark.createDataFrame(base_rows, "event_id string, event_ts timestamp, user_id string, "
                                 "session_id string, event_name string, properties string, "
                                 "experiment_key string, variant string")
    base_path = f"{run_dir}/base"
    base.write.parquet(base_path)
    return EventStore(spark, [base_path], f"{run_dir}/batches")


def test_load_is_idempotent_and_stored_row_wins(spark):
    run_dir = new_run_dir(spark, "test-load")
    t0 = dt.datetime(2025, 4, 20, 9, 0, tzinfo=dt.timezone.utc)
    store = _store(spark, [(UUID1, t0, "u_1", "s_1", "app_open", '{"platform":"web"}', None, None)], run_dir)
    batch = lines(spark, [
        (UUID1.upper(), "2025-04-23T10:00:00Z", "u_1", "s_1", "app_open", '{"platform":"ios"}', None, None),
        (UUID2, "2025-04-23T10:00:00Z", "u_2", "s_2", "app_open", "{}", "new_checkout", "control"),
    ])
    audit = load.daily_event_load(batch, store, f"{run_dir}/r1").first()
    assert (audit.rows_staged, audit.rows_rejected, audit.rows_inserted, audit.status) == (2, 0, 1, "LOADED")
    again = load.daily_event_load(batch, store, f"{run_dir}/r2").first()
    assert again.rows_inserted == 0
    stored = {r.event_id: r.properties for r in store.read().collect()}
    assert stored == {UUID1: '{"platform":"web"}', UUID2: "{}"}


def test_invalid_line_aborts_whole_load(spark):
    run_dir = new_run_dir(spark, "test-abort")
    t0 = dt.datetime(2025, 4, 20, 9, 0, tzinfo=dt.timezone.utc)
    store = _store(spark, [(UUID1, t0, "u_1", "s_1", "app_open", "{}", None, None)], run_dir)
    batch = lines(spark, [
        (UUID2, "2025-04-23T10:00:00Z", "u_2", "s_2", "app_open", "{}", None, None),
        (UUID2, "2025-04-23T10:00:01Z", "u_2", "s_2", "app_open", "{}", None, None),
    ])
    audit = load.daily_event_load(batch, store, f"{run_dir}/r1").first()
    assert (audit.rows_rejected, audit.rows_inserted, audit.status) == (2, 0, "ABORTED")
    assert store.read().count() == 1
    q = load.load_with_quarantine(batch, store, f"{run_dir}/r2").first()
    assert (q.rows_staged, q.rows_quarantined, q.rows_already_stored, q.rows_inserted) == (2, 2, 0, 0)
    held = spark.read.parquet(f"{run_dir}/r2/quarantine").collect()
    assert sorted((r.line_no, r.event_id, tuple(r.reasons)) for r in held) == [
        (2, UUID2, ("duplicate_in_batch",)), (3, UUID2, ("duplicate_in_batch",))]


def test_quarantine_counts_add_up_on_tables(spark, sf001):
    row = jobs.load_with_quarantine(spark, sf001).first()
    assert row.rows_staged == row.rows_quarantined + row.rows_already_stored + row.rows_inserted
    assert row.rows_inserted > 0


def test_append_new_events_then_nothing(spark, sf001):
    run_dir = new_run_dir(spark, "test-append")
    store = jobs.fresh_store(spark, sf001, run_dir)
    land = read_table(spark, sf001, "landing_events")
    first = load.append_new_events(land, store)
    assert first.count() > 0
    assert first.select("event_id").distinct().count() == first.count()
    assert load.append_new_events(land, store).count() == 0


def test_csv_export_round_trip(spark):
    run_dir = new_run_dir(spark, "test-export")
    t0 = dt.datetime(2025, 4, 20, 9, 0, 0, 123456, tzinfo=dt.timezone.utc)
    rows = [(UUID1, t0, " U_1", "s_1", "checkout_started ", '{"utm_campaign":"a, \\"b\\" é"}', None, None),
            (UUID2, t0 + dt.timedelta(seconds=1), "u_2", "", "purchase_completed", '{"revenue":12.5}', "", "")]
    ev = spark.createDataFrame(rows, "event_id string, event_ts timestamp, user_id string, session_id string, "
                               "event_name string, properties string, experiment_key string, variant string")
    path = export.write_events_csv(ev, f"{run_dir}/csv")
    text = export.read_events_csv_text(spark, path).orderBy("event_id").collect()
    assert text[0].event_ts == "2025-04-20T09:00:00.123456+00:00"
    assert text[0].experiment_key is None and text[1].experiment_key == ""
    back = landing.typed_events(landing.read_events_csv(spark, path)).select(*EVENT_COLUMNS)
    assert sorted(back.collect()) == sorted(ev.collect())


def test_resend_conflicts_compare_json_values(spark):
    t0 = dt.datetime(2025, 4, 20, 9, 0, tzinfo=dt.timezone.utc)
    stored = spark.createDataFrame([(UUID1, t0, "u_1", "s_1", "app_open", '{"a":1.50,"b":"x"}', None, None)],
                                   "event_id string, event_ts timestamp, user_id string, session_id string, "
                                   "event_name string, properties string, experiment_key string, variant string")
    batch = lines(spark, [
        (UUID1.upper(), "2025-04-20 11:00:00+02:00", "u_1", "s_1", "app_open", '{ "b": "x", "a": 1.5 }', None, None),
        (UUID1, "2025-04-20T09:00:00Z", "u_1", "s_1", "app_open", '{"a":2,"b":"x"}', None, None),
    ])
    got = {r.line_no: r.same_payload for r in landing.landing_resend_conflicts(batch, stored).collect()}
    assert got == {2: True, 3: False}


def test_late_arrival_profile(spark):
    df = lines(spark, [
        (UUID1, "2025-04-21T11:00:00Z", "u", "s", "app_open", "{}", None, None),
        (UUID2, "2025-04-23T11:00:00Z", "u", "s", "app_open", "{}", None, None),
        (UUID3, "garbage", "u", "s", "app_open", "{}", None, None),
    ])
    r = landing.late_arrival_profile(df).first()
    assert (r.lines, r.parsed_lines, r.late_lines) == (3, 2, 1)
    assert r.max_lateness_hours == pytest.approx(49.0)


def test_export_round_trips_every_stored_row(spark, sf001):
    stored = read_table(spark, sf001, "event_store")
    text = jobs.export_events_csv(spark, sf001)
    assert text.count() == stored.count()
    back = landing.typed_events(text).select(*EVENT_COLUMNS)
    assert back.exceptAll(stored).count() == 0 and stored.exceptAll(back).count() == 0
