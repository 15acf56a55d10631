"""Core marts against a brute-force Python model on generated event logs.

The logs are made up by hypothesis: few users, clashing timestamps, blank and
unknown arms, and names outside the catalogue.
"""

import datetime as dt
import uuid
from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from eventmetrics.operators import kpis, staging
from eventmetrics.schemas import RAW_EVENT_SCHEMA

UTC = dt.timezone.utc
START = dt.datetime(2024, 3, 1, tzinfo=UTC)
NAMES = ["app_open", "signup_completed", "checkout_started", "purchase_completed", "Purchase_Completed",
         "product_view"]
VARIANTS = ["control", "treatment", "", None, "holdout"]

event = st.tuples(
    st.integers(0, 5),                      # user
    st.sampled_from(VARIANTS),
    st.integers(0, 6 * 24 * 4),             # quarter hours from START
    st.sampled_from(NAMES),
)


def label(v):
    return "unknown" if v in (None, "") else v


def brute(rows):
    """(conversion, activation, retention) computed directly from the rows."""
    ev = [(f"u{u}", v, START + dt.timedelta(minutes=15 * q), n) for u, v, q, n in rows]
    first_purchase = {}
    for u, v, t, n in ev:
        if n == "purchase_completed":
            first_purchase[u] = min(t, first_purchase.get(u, t))
    first_checkout = {}
    for u, v, t, n in ev:
        if n == "checkout_started":
            k = (t.date(), label(v), u)
            first_checkout[k] = min(t, first_checkout.get(k, t))
    conv = defaultdict(lambda: [0, 0])
    for (d, lab, u), t in first_checkout.items():
        p = first_purchase.get(u)
        conv[(d, lab)][0] += 1
        conv[(d, lab)][1] += int(p is not None and t <= p < t + dt.timedelta(hours=24))
    opened, signed = defaultdict(set), defaultdict(set)
    for u, v, t, n in ev:
        if n == "app_open":
            opened[(t.date(), label(v))].add(u)
        if n == "signup_completed":
            signed[(t.date(), label(v))].add(u)
    act = {k: (len(opened[k]), len(signed[k])) for k in set(opened) | set(signed)}
    cohort, days = {}, defaultdict(set)
    for u, v, t, n in ev:
        if n == "app_open":
            k = (u, label(v))
            cohort[k] = min(t.date(), cohort.get(k, t.date()))
            days[u].add(t.date())
    ret = {k: (c, int(c + dt.timedelta(days=1) in days[k[0]]), int(c + dt.timedelta(days=7) in days[k[0]]))
           for k, c in cohort.items()}
    return ({k: tuple(v) for k, v in conv.items()}, act, ret)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(event, min_size=1, max_size=60))
def test_marts_equal_brute_force(spark, rows):
    data = [(str(uuid.UUID(int=i + 1)), START + dt.timedelta(minutes=15 * q), f"u{u}", "s", n, "{}",
             None if v is None else "exp", v) for i, (u, v, q, n) in enumerate(rows)]
    stg = staging.stage_events(spark.createDataFrame(data, RAW_EVENT_SCHEMA))
    conv, act, ret = brute(rows)
    got_conv = {(r.event_day, r.variant): (r.users_started_checkout, r.users_purchased_24h)
                for r in kpis.conversion_daily(stg).collect()}
    assert got_conv == conv
    got_act = {(r.event_day, r.variant): (r.users_opened, r.users_signed_up)
               for r in kpis.activation_daily(stg).collect()}
    assert got_act == act
    got_ret = {(r.user_id, r.variant): (r.cohort_day, r.retained_d1, r.retained_d7)
               for r in kpis.retention_flags(stg).collect()}
    assert got_ret == ret
