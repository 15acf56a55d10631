"""Ordered funnels, primary metrics and campaign credit against their SQL, and against plain Python on made-up events."""

import datetime as dt
import os
import random
import statistics
from collections import defaultdict

import pytest

from eventmetrics.jobs import experiments, investigate
from eventmetrics.operators import campaigns, primary_metrics, sessions, staging
from tests.compare import assert_same, duck

SMALL = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
EVENTS = "event_id string, event_ts timestamp, user_id string, session_id string, event_name string, properties string, experiment_key string, variant string"
START = dt.datetime(2025, 3, 3, tzinfo=dt.timezone.utc)


@pytest.mark.parametrize("job, sql", [(investigate.ordered_session_funnel, sessions.ORDERED_SESSION_FUNNEL_SQL),
                                      (experiments.primary_metric_readout, primary_metrics.PRIMARY_METRIC_READOUT_SQL),
                                      (investigate.first_touch_by_campaign, campaigns.FIRST_TOUCH_BY_CAMPAIGN_SQL)])
def test_jobs_equal_their_sql(spark, job, sql):
    assert_same(job(spark, SMALL), duck(SMALL), sql)


def test_steps_count_in_order_only(spark):
    rng, by_session, rows = random.Random(5), defaultdict(list), []
    for i in range(3000):
        session = (rng.choice(["", "a", "b", "long"]), f"u{rng.randrange(60)}") if rng.random() < 0.9 else ("long", "u0")
        at, name, arm = rng.randrange(200), rng.choice([*sessions.STEPS, "signup_started", "App_Open"]), rng.choice([None, "", "control", "treatment"])
        by_session[session].append((at, name, arm))
        rows.append((str(i), START + dt.timedelta(seconds=at), session[1], session[0], name, "{}", None, arm))
    reached = defaultdict(lambda: [[] for _ in sessions.STEPS])
    for events in by_session.values():
        arm, before = max((a for *_, a in events if a), default="unknown"), None
        for n, step in enumerate(sessions.STEPS):
            at = min((t for t, name, _ in events if name == step and (before is None or t >= before)), default=None)
            if at is None:
                break
            reached[arm][n].append(at - (before or 0))
            before = at
    got = {(r.variant, r.step): (r.sessions, r.share_of_previous, r.median_seconds) for r in sessions.ordered_session_funnel(spark.createDataFrame(rows, EVENTS)).collect()}
    for arm, steps in reached.items():
        for n, waits in enumerate(steps, 1):
            previous = len(steps[n - 2]) if n > 1 else 0
            assert got.pop((arm, n)) == (len(waits), len(waits) / previous if previous else None, statistics.median_low(waits) if n > 1 and waits else None)
    assert not got


def test_spellings_of_a_campaign_are_one(spark):
    order = ("o", START + dt.timedelta(days=2), "u1", "s", "purchase_completed", '{"order_id":"1","revenue":10}', None, "control")
    spelled = ['{"utm_campaign":" Caf\\u00e9  Sale"}', '{"utm_campaign":"cafe\\u0301\\u00a0SALE ","utm_source":" "}', '{"utm_campaign":"","utm_source":null}', "{}", "no json"]
    rows = [order] + [(f"t{i}", START + dt.timedelta(days=1 if i < 2 else 0), f"u{i}", "s", "app_open", p, None, None) for i, p in enumerate(spelled)]
    rows += [(f"o{i}", START + dt.timedelta(days=i % 2 * 2), f"u{i}", "s", "purchase_completed", f'{{"order_id":"{i}","revenue":10}}', None, "control") for i in (0, 1, 3)]
    rows.append((*order[:2], "u0", *order[3:]))
    events = spark.createDataFrame(rows, EVENTS)
    got = campaigns.first_touch_by_campaign(events, events.limit(0), staging.order_facts(staging.stage_events(events))).collect()
    assert sorted((r.utm_source, str(r.utm_campaign), r.buyers, r.orders, int(r.revenue)) for r in got) == [(None, "None", 2, 2, 20), (None, "café sale", 2, 3, 30)]
