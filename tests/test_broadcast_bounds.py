"""Size-checked broadcasts: both sides of each bound give the same rows, and the plan follows the bound."""

from eventmetrics.operators import events
from eventmetrics.runtime import broadcast_if_small, keep_keys
from eventmetrics.sources import load
from eventmetrics.sources.tables import read_table


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_keep_keys_paths_agree(spark):
    big = spark.range(2000).selectExpr("cast(id % 97 as string) as k", "id")
    keys = spark.range(10).selectExpr("cast(id * 3 as string) as k")
    small = keep_keys(big, keys, "k")
    large = keep_keys(big, keys, "k", max_broadcast=0)
    assert sorted(map(tuple, small.collect())) == sorted(map(tuple, large.collect()))
    assert "BroadcastHashJoin" in _plan(small)


def test_broadcast_if_small_respects_bound(spark):
    dim = spark.range(5).selectExpr("id", "cast(id as string) as name")
    facts = spark.range(100).selectExpr("id % 5 as id")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert "BroadcastHashJoin" in _plan(facts.join(broadcast_if_small(dim, max_rows=10), "id"))
        assert "BroadcastHashJoin" not in _plan(facts.join(broadcast_if_small(dim, max_rows=2), "id"))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_new_events_and_dedup_paths_agree(spark, sf001):
    stored = read_table(spark, sf001, "event_store")
    landing = read_table(spark, sf001, "landing_events")
    from eventmetrics.sources.landing import valid_lines

    cands = valid_lines(landing)
    a = load.new_events(cands, stored)
    b = load.new_events(cands, stored, max_broadcast=0)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    x = events.deduplicated_events(stored)
    y = events.deduplicated_events(stored, max_broadcast=0)
    assert x.count() == y.count() and x.exceptAll(y).count() == 0
