"""Sketch-based queries stay within their error bounds of the exact answers."""

import math

from eventmetrics.jobs import investigate, warehouse
from tests.compare import duck


def test_approx_daily_active_users_within_bounds(spark, sf001):
    exact = {(d, v): (u, e) for d, v, u, e in duck(sf001).execute("""
        SELECT CAST(timezone('UTC', event_ts) AS DATE), coalesce(NULLIF(variant, ''), 'unknown'),
               count(DISTINCT user_id), count(*) FROM event_store GROUP BY 1, 2""").fetchall()}
    got = {(r.event_day, r.variant): (r.approx_users, r.events)
           for r in warehouse.approx_daily_active_users(spark, sf001).collect()}
    assert set(got) == set(exact)
    for k, (users, events) in exact.items():
        est, n = got[k]
        assert n == events
        assert abs(est - users) <= (2 if users < 40 else 0.05 * users), (k, est, users)


def test_approx_order_value_quantiles_rank_bounds(spark, sf001):
    con = duck(sf001)
    from eventmetrics.functions.sqltext import with_views
    from eventmetrics.operators.staging import ORDER_FACTS_SQL, STAGE_EVENTS_SQL

    sql = with_views([("stage_events", STAGE_EVENTS_SQL), ("order_facts", ORDER_FACTS_SQL)],
                     "SELECT coalesce(variant, 'unknown'), revenue::DOUBLE FROM order_facts WHERE revenue IS NOT NULL")
    values = {}
    for v, r in con.execute(sql).fetchall():
        values.setdefault(v, []).append(r)
    for row in investigate.approx_order_value_quantiles(spark, sf001).collect():
        xs = sorted(values[row.variant])
        n = len(xs)
        assert row.orders == n
        for q, got in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            ranks = [i + 1 for i, x in enumerate(xs) if math.isclose(x, got)]
            assert ranks, (row.variant, q, got)
            lo, hi = (q - 0.01) * n, (q + 0.01) * n + 1
            assert any(lo <= r <= hi for r in ranks), (row.variant, q, got, ranks[:3], lo, hi)
