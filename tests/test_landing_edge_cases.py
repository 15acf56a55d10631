"""Landing lines and stored rows, made up here, whose text only looks valid or only looks different."""

import datetime as dt

from eventmetrics.operators.commerce import abandoned_checkouts
from eventmetrics.operators.investigate import promo_vs_baseline
from eventmetrics.operators.quality import property_key_profile
from eventmetrics.operators.staging import stage_events
from eventmetrics.runtime import new_run_dir
from eventmetrics.schemas import EVENT_COLUMNS
from eventmetrics.sources import export, landing, load
from eventmetrics.streaming.ingest import landing_stream
from tests.test_loading import UUID1, UUID2, UUID3, lines

NOW = dt.datetime(2025, 4, 20, 12, 0, tzinfo=dt.timezone.utc)
EVENTS = "event_id string, event_ts timestamp, user_id string, session_id string, event_name string, properties string, experiment_key string, variant string"


def line(event_id=UUID1, ts="2025-04-23T10:00:00Z", properties="{}"):
    return (event_id, ts, "u_1", "s_1", "app_open", properties, None, None)


def test_text_after_a_valid_value_is_rejected(spark):
    bad = ['{"a":1} x', '{"a":1}{"b":2}', '{"a":1},{"b":2}', "", '1,"end"', "{", '{"a":1},"end"] junk', '1,"end":1} junk', '1}']
    good = ['{"a":1}', "[1,2]", '"x"', "null", ' {"a":[{}]}\n']
    got = lines(spark, [line(f"{i:08d}{UUID1[8:]}", properties=p) for i, p in enumerate(bad + good)])
    assert sorted((r.line_no - 2, r.reason) for r in landing.validate_landing_batch(got).collect()) == [(i, "bad_properties") for i in range(len(bad))]


def test_trailing_line_breaks_are_rejected(spark):
    got = lines(spark, [line(UUID1 + "\n"), line(UUID2, "2025-04-23T10:00:00Z\n"), line(UUID3, "2025-04-23T10:00:00\n")])
    assert sorted((r.line_no, r.reason) for r in landing.validate_landing_batch(got).collect()) == [(2, "bad_event_id"), (3, "bad_event_ts"), (4, "bad_event_ts")]


def test_upper_case_stored_ids_are_known(spark):
    letters = "abcdef00" + UUID1[8:]
    batch = spark.createDataFrame([(letters,), (UUID2,)], "event_id string")
    stored = spark.createDataFrame([(letters.upper(),)], "event_id string")
    assert [r.event_id for r in load.new_events(batch, stored).collect()] == [UUID2]


def test_equal_numbers_make_equal_payloads(spark):
    rows = [('{"b":2e1,"a":"7.0"}', '{"a":"7.0","b":20}'), ('{"a":"7.0"}', '{"a":"7"}'), ("2.50", "2.5"), ('{"a":"\\",1.0}"}', '{"a":"\\",1}"}'),
            ("[1e23, -0.0]", "[100000000000000000000000,0]"), ("1e-30", "0"), ("12345678901234567890.5", "12345678901234567890.25"), ("1.5", '"1.5"')]
    got = spark.createDataFrame(rows, "x string, y string").select((landing.comparable_json("x") == landing.comparable_json("y")).alias("same"))
    assert [r.same for r in got.collect()] == [True, False, True, False, True, False, False, False]


def test_a_field_of_one_null_character_survives(spark):
    rows = [(UUID1, NOW, "\0", "s", "app_open", "{}", "", None)]
    path = export.write_events_csv(spark.createDataFrame(rows, EVENTS), new_run_dir(spark, "csv-test"))
    assert [(r.user_id, r.experiment_key, r.variant) for r in landing.read_events_csv(spark, path).collect()] == [("\0", "", None)]


def test_stored_text_of_numbers_is_profiled(spark):
    rows = [(UUID1, NOW, "u", "s", "app_open", p, None, None) for p in ('{"a": 20.0}', '{"a": 20}', '{"a": [1.50, "2"]}', '{"a": ""}')]
    r = property_key_profile(spark.createDataFrame(rows, EVENTS)).first()
    assert (r.events, r.null_or_empty, r.distinct_values, r.max_length) == (4, 1, 4, len('[1.50,"2"]'))


def test_a_purchase_a_whole_day_later_comes_too_late(spark):
    day = dt.timedelta(days=1)
    at = lambda i, ts, name: (f"{i}{UUID1[1:]}", ts, f"u{i % 5}", "s", name, "{}", None, None)
    rows = [at(0, NOW, "checkout_started"), at(5, NOW + day, "purchase_completed"),
            at(1, NOW, "checkout_started"), at(6, NOW + day - dt.timedelta(microseconds=1), "purchase_completed"),
            at(2, NOW, "checkout_started"), at(7, NOW + day, "checkout_started")]
    stg = stage_events(spark.createDataFrame(rows, EVENTS))
    assert sorted((r.user_id, r.checkout_ts.day) for r in abandoned_checkouts(stg, (NOW + 5 * day).isoformat()).collect()) == [("u0", 20), ("u2", 20), ("u2", 21)]


def test_line_breaks_survive_the_csv_round_trip(spark):
    rows = [(UUID1, NOW, "u", "s", "app_open", '{"a":\n"x,\\n"}', "", None), (UUID2, NOW, "u", "s", "app_open", "{}", None, "v")]
    path = export.write_events_csv(spark.createDataFrame(rows, EVENTS), new_run_dir(spark, "csv-test"))
    for read in (export.read_events_csv_text, landing.read_events_csv):
        assert sorted((r.event_id, r.properties, r.experiment_key, r.variant) for r in read(spark, path).collect()) == [(x[0], *x[5:]) for x in rows]


def test_malformed_revenue_outside_the_promotion_is_not_read(spark):
    rows = [(UUID1, NOW, "u", "s", "purchase_completed", '{"revenue":"12,50"}', None, None),
            (UUID2, NOW, "v", "s", "purchase_completed", '{"revenue":5,"promo_id":"p"}', None, None)]
    got = promo_vs_baseline(spark.createDataFrame(rows, EVENTS).select(*EVENT_COLUMNS), "p", NOW.isoformat()).first()
    assert (got.purchasers, float(got.revenue)) == (1, 5.0)


def test_stream_reads_files_of_any_age(spark, tmp_path):
    import os
    folder = str(tmp_path)
    for year, event_id in ((2025, UUID1), (1990, UUID2)):
        lines(spark, [line(event_id)]).coalesce(1).write.parquet(f"{folder}/{year}")
        stamp = dt.datetime(year, 1, 1).timestamp()
        for name in os.listdir(f"{folder}/{year}"):
            os.utime(f"{folder}/{year}/{name}", (stamp, stamp))
        query = landing_stream(spark, folder).writeStream.format("parquet").option("checkpointLocation", f"{folder}-state").trigger(availableNow=True).start(f"{folder}-out")
        query.awaitTermination()
    assert spark.read.parquet(f"{folder}-out").count() == 2
