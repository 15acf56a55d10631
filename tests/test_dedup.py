"""Retry-copy detection and removal on made-up rows with NULLs, triples and near-copies."""

import datetime as dt

from eventmetrics.operators import events
from eventmetrics.schemas import RAW_EVENT_SCHEMA

T = dt.datetime(2025, 4, 1, 12, tzinfo=dt.timezone.utc)


def rows():
    # Made-up events: a triple copy with NULL arm, a pair, and a near-copy differing in properties.
    return [
        ("e3", T, "u1", "s1", "app_open", "{}", None, None),
        ("e1", T, "u1", "s1", "app_open", "{}", None, None),
        ("e2", T, "u1", "s1", "app_open", "{}", None, None),
        ("e5", T, "u2", "s2", "product_view", '{"price":1}', "x", "control"),
        ("e4", T, "u2", "s2", "product_view", '{"price":1}', "x", "control"),
        ("e6", T, "u2", "s2", "product_view", '{"price":2}', "x", "control"),
        ("e7", T, "u3", "", "app_open", "{}", "", ""),
    ]


def test_groups_and_dedup(spark):
    raw = spark.createDataFrame(rows(), RAW_EVENT_SCHEMA)
    groups = {(r.keep_event_id, r.copies) for r in events.duplicate_event_groups(raw).collect()}
    assert groups == {("e1", 3), ("e4", 2)}
    once = events.deduplicated_events(raw)
    assert sorted(r.event_id for r in once.collect()) == ["e1", "e4", "e6", "e7"]
    twice = events.deduplicated_events(once)
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, once.collect()))
