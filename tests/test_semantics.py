"""Small hand-built event logs pinning down the metric semantics.

All events below are made up for the tests.
"""

import datetime as dt
from decimal import Decimal
import math
import uuid

import pytest

from eventmetrics.functions.quantiles import exact_quantiles, position
from eventmetrics.operators import experiments as ex
from eventmetrics.operators import kpis, monitors, quality, staging
from eventmetrics.schemas import RAW_EVENT_SCHEMA

UTC = dt.timezone.utc


def ts(day, hh, mm=0, ss=0):
    return dt.datetime(2024, 1, day, hh, mm, ss, tzinfo=UTC)


LOG = [
    ("u1", "control", ts(1, 9), "app_open", '{"platform":"web","referrer":""}'),
    ("u1", "control", ts(1, 9, 5), "signup_completed", '{"country":"DE"}'),
    ("u1", "control", ts(1, 10), "checkout_started", '{"cart_value":100,"items":2}'),
    ("u1", "control", ts(1, 10), "purchase_completed", '{"order_id":"o1","revenue":100}'),
    ("u1", "control", ts(2, 9), "app_open", "{}"),
    ("u1", "control", ts(3, 10), "checkout_started", "{}"),
    ("u1", "control", ts(3, 10, 5), "purchase_completed", '{"order_id":"o2","revenue":50}'),
    ("u2", "treatment", ts(1, 8), "app_open", "{}"),
    ("u2", "treatment", ts(1, 23, 30), "checkout_started", "{}"),
    ("u2", "treatment", ts(2, 23, 30), "purchase_completed", '{"order_id":"o3","revenue":80}'),
    ("u2", "treatment", ts(8, 12), "app_open", "{}"),
    ("u3", "treatment", ts(1, 23, 50), "app_open", "{}"),
    ("u3", "treatment", ts(1, 23, 55), "checkout_started", "{}"),
    ("u3", "treatment", ts(2, 0, 5), "signup_completed", '{"country":"SE"}'),
    ("u3", "treatment", ts(2, 0, 10), "purchase_completed", '{"order_id":"","revenue":20}'),
    ("u4", "", ts(1, 12), "app_open", "{}"),
    ("u4", None, ts(1, 12, 10), "checkout_started", "{}"),
]


def raw_log(spark, rows=LOG):
    out = []
    for i, (user, variant, t, name, props) in enumerate(rows):
        eid = str(uuid.UUID(int=i + 1))
        key = "new_checkout" if variant is not None else None
        out.append((eid, t, user, f"s_{user}", name, props, key, variant))
    return spark.createDataFrame(out, RAW_EVENT_SCHEMA)


def d(day):
    return dt.date(2024, 1, day)


def as_set(df):
    return {tuple(r) for r in df.collect()}


def test_orders_and_buyers(spark):
    stg = staging.stage_events(raw_log(spark))
    orders = staging.order_facts(stg)
    assert sorted(r.order_id for r in orders.collect()) == ["o1", "o2", "o3"]
    buyers = {r.user_id: (r.orders_count, float(r.total_revenue))
              for r in staging.user_purchases(orders).collect()}
    assert buyers == {"u1": (2, 150.0), "u2": (1, 80.0)}


def test_activation_daily(spark):
    got = as_set(kpis.activation_daily(staging.stage_events(raw_log(spark))))
    assert got == {(d(1), "control", 1, 1, 1.0), (d(1), "treatment", 2, 0, 0.0), (d(1), "unknown", 1, 0, 0.0),
                   (d(2), "control", 1, 0, 0.0), (d(2), "treatment", 0, 1, None), (d(8), "treatment", 1, 0, 0.0)}


def test_conversion_uses_first_purchase_and_half_open_window(spark):
    got = as_set(kpis.conversion_daily(staging.stage_events(raw_log(spark))))
    assert got == {(d(1), "control", 1, 1, 1.0), (d(1), "treatment", 2, 1, 0.5),
                   (d(1), "unknown", 1, 0, 0.0), (d(3), "control", 1, 0, 0.0)}


def test_retention_is_exact_day(spark):
    got = as_set(kpis.retention_cohort(staging.stage_events(raw_log(spark))))
    assert got == {(d(1), "control", 1, 1, 0, 1.0, 0.0), (d(1), "treatment", 2, 0, 1, 0.0, 0.5),
                   (d(1), "unknown", 1, 0, 0, 0.0, 0.0)}
    curve = {(r.variant, r.day_offset): r.users_retained
             for r in kpis.retention_curve(staging.stage_events(raw_log(spark))).collect()}
    assert curve[("control", 1)] == 1 and curve[("treatment", 7)] == 1 and curve[("treatment", 28)] == 0
    assert len(curve) == 3 * 28


def test_fixture_decision(spark):
    stg = staging.stage_events(raw_log(spark))
    conv, orders = kpis.conversion_daily(stg), staging.order_facts(stg)
    assert as_set(ex.variant_totals(conv)) == {("control", 2, 1, 0.5), ("treatment", 2, 1, 0.5)}
    r = ex.ship_decision(conv, orders).first()
    assert r.diff == 0.0 and r.ci_low == pytest.approx(-0.98) and r.ci_high == pytest.approx(0.98)
    assert (r.control_aov, r.treatment_aov) == (75.0, 80.0)
    assert r.aov_change == pytest.approx(0.066667, abs=1e-6) and r.verdict == "HOLD"


def _decide(spark, c, t, aov=None):
    conv = spark.createDataFrame([(d(1), "control", c[1], c[0]), (d(1), "treatment", t[1], t[0])],
                                 "event_day date, variant string, users_started_checkout long, "
                                 "users_purchased_24h long")
    rows = [] if aov is None else [("control", Decimal(str(aov[0]))), ("treatment", Decimal(str(aov[1])))]
    orders = spark.createDataFrame(rows, "variant string, revenue decimal(18,4)")
    return ex.ship_decision(conv, orders).first()


@pytest.mark.parametrize("c,t,aov,diff,low,high,verdict", [
    ((10, 100), (12, 100), None, 0.02, -0.066684, 0.106684, "HOLD"),
    ((0, 0), (20, 100), None, 0.2, None, None, "INSUFFICIENT"),
    ((200, 1000), (260, 1000), (100, 98), 0.06, 0.023206, 0.096794, "SHIP"),
    ((200, 1000), (260, 1000), (100, 97.99), 0.06, 0.023206, 0.096794, "HOLD"),
    ((200, 1000), (260, 1000), None, 0.06, 0.023206, 0.096794, "SHIP"),
    ((1091, 5842), (1178, 5911), (58.41, 58.03), 0.012538, -0.001730, 0.026806, "HOLD"),
])
def test_decision_table(spark, c, t, aov, diff, low, high, verdict):
    r = _decide(spark, c, t, aov)
    assert r.diff == pytest.approx(diff, abs=1e-6)
    if low is None:
        assert r.ci_low is None and r.ci_high is None
    else:
        assert r.ci_low == pytest.approx(low, abs=1e-6) and r.ci_high == pytest.approx(high, abs=1e-6)
    assert r.verdict == verdict


def test_swapping_arms_negates_uplift(spark):
    a, b = _decide(spark, (10, 100), (12, 100)), _decide(spark, (12, 100), (10, 100))
    assert a.diff == pytest.approx(-b.diff) and a.ci_low == pytest.approx(-b.ci_high)


@pytest.mark.parametrize("as_of,lag,status", [
    ("2024-01-09T12:00:00Z", 24.0, "PASS"), ("2024-01-09T12:00:01Z", 24.0 + 1 / 3600, "FAIL"),
    ("2024-01-08T11:00:00Z", -1.0, "PASS")])
def test_freshness(spark, as_of, lag, status):
    r = monitors.freshness_check(raw_log(spark), as_of).first()
    assert r.lag_hours == pytest.approx(lag) and r.status == status


def test_freshness_alert_on_empty_table(spark):
    empty = spark.createDataFrame([], RAW_EVENT_SCHEMA)
    fresh = monitors.freshness_check(empty, "2024-01-09T12:00:00Z")
    r = fresh.first()
    assert r.max_event_ts is None and r.lag_hours is None and r.status == "FAIL"
    z = spark.createDataFrame([], "variant string, day date, users_started_checkout long, rate double, "
                                  "mean_rate double, std_rate double, z_score double")
    alert = monitors.monitor_alerts(fresh, z).first()
    assert "no events found" in alert.message and "24.0" in alert.message and alert.severity == "high"


def _mart(spark, earlier, latest):
    rows = []
    for i, (x, n) in enumerate(earlier):
        rows.append((dt.date(2025, 4, 25 + i), "control", n, x, x / n))
    rows.append((dt.date(2025, 4, 27), "control", latest[1], latest[0], latest[0] / latest[1]))
    return spark.createDataFrame(rows, "event_day date, variant string, users_started_checkout long, "
                                       "users_purchased_24h long, checkout_to_purchase_rate_24h double")


@pytest.mark.parametrize("earlier,latest,mean,std,z,severity", [
    ([(25, 200), (75, 200)], (100, 200), 0.25, 0.125, 2.0, None),
    ([(25, 200), (75, 200)], (125, 200), 0.25, 0.125, 3.0, "medium"),
    ([(25, 200), (75, 200)], (150, 200), 0.25, 0.125, 4.0, "high"),
    ([(125, 200), (175, 200)], (75, 200), 0.75, 0.125, -3.0, "medium"),
    ([(25, 200), (75, 200)], (75, 100), 0.25, 0.125, 4.0, None),
    ([(50, 200), (50, 200)], (150, 200), 0.25, 0.0, None, None),
    ([(25, 199), (75, 199)], (150, 200), None, None, None, None),
])
def test_zscore_and_alerts(spark, earlier, latest, mean, std, z, severity):
    zs = monitors.conversion_zscore(_mart(spark, earlier, latest), "2025-04-28T00:00:00Z")
    r = zs.first()
    assert (r.mean_rate, r.std_rate, r.z_score) == (mean, std, z)
    fresh = spark.createDataFrame([(None, 1.0, 24.0, "PASS")],
                                  "max_event_ts timestamp, lag_hours double, threshold_hours double, status string")
    alerts = monitors.monitor_alerts(fresh, zs).collect()
    assert [a.severity for a in alerts] == ([severity] if severity else [])
    if severity:
        assert alerts[0].message == f"Anomaly {severity.upper()}: control conversion z={z:.2f} on 2025-04-27"


def test_quality_cases(spark):
    rows = list(LOG)
    rows[6] = ("u1", "control", ts(3, 10, 5), "purchase_completed", '{"order_id":"o1","revenue":50}')
    rows[3] = ("u1", "control", ts(1, 10), "purchase_completed", '{"order_id":"o1"}')
    stg = staging.stage_events(raw_log(spark, rows))
    tables = {"stage_events": stg, "user_dimension": staging.user_dimension(stg),
              "order_facts": staging.order_facts(stg), "conversion_daily": kpis.conversion_daily(stg)}
    assert ("order_facts", "order_id", "o1", 2) in as_set(quality.check_unique(tables))
    nn = as_set(quality.check_not_null(tables))
    assert ("order_facts", "revenue", str(uuid.UUID(int=4))) in nn
    assert not any(r[1] == "revenue" for r in as_set(quality.check_expressions(tables, "2024-01-10T00:00:00Z")))
    report = {(r.table_name, r.column_name, r.check_name): r.status
              for r in quality.quality_report(tables, "2024-01-10T00:00:00Z").collect()}
    assert len(report) == 21
    assert report[("order_facts", "revenue", "not_null")] == "FAIL"
    assert report[("order_facts", "order_id", "unique")] == "FAIL"
    assert report[("stage_events", "variant", "accepted_values")] == "PASS"


def test_malformed_number_fails_staging_and_is_a_wrong_type(spark):
    rows = list(LOG)
    rows[3] = ("u1", "control", ts(1, 10), "purchase_completed", '{"order_id":"o1","revenue":"abc"}')
    raw = raw_log(spark, rows)
    with pytest.raises(Exception, match="malformed"):
        staging.stage_events(raw).select("revenue").collect()
    plan = spark.createDataFrame([("purchase_completed", "revenue", "numeric", True, None, "x")],
                                 "event_name string, property string, value_type string, required boolean, "
                                 "allowed_values array<string>, owner string")
    v = as_set(quality.tracking_violations(raw, plan))
    assert ("purchase_completed", "wrong_type", "revenue", 1) in v
    assert not any(r[1] == "missing_required" for r in v)
    assert ("app_open", "unknown_name", None, 6) in v


def test_assignment_is_independent_of_partitioning(spark):
    users = spark.createDataFrame([(f"u_{i:08d}",) for i in range(2000)], "user_id string")
    a = as_set(ex.assign_variants(users, "new_checkout"))
    b = as_set(ex.assign_variants(users.repartition(7), "new_checkout"))
    assert a == b
    share = sum(1 for r in a if r[2] == "treatment") / len(a)
    assert 0.45 < share < 0.55


def test_sample_ratio_p_value(spark):
    rows = [(f"e{i}", ts(1, 1), f"u{i}", "s", "app_open", "{}", "exp", "treatment" if i < 600 else "control")
            for i in range(1000)]
    raw = spark.createDataFrame(rows, RAW_EVENT_SCHEMA)
    cat = spark.createDataFrame([("exp", 0.5)], "experiment_key string, treatment_share double")
    r = ex.sample_ratio_check(raw, cat).first()
    chi = (600 - 500) ** 2 / 500 * 2
    assert r.chi_square == pytest.approx(chi)
    assert r.p_value == pytest.approx(math.erfc(math.sqrt(chi / 2)))
    assert r.mismatch is True


def test_exact_quantiles_match_brute_force(spark):
    import random
    rnd = random.Random(7)
    vals = [("a", float(rnd.randint(0, 50))) for _ in range(3000)] + [("b", rnd.random()) for _ in range(17)] \
        + [("c", 5.0)] + [("a", None)]
    df = spark.createDataFrame(vals, "g string, v double")
    got = {r.g: (r.n, r.med, r.p90) for r in exact_quantiles(df, ["g"], "v", {"med": 0.5, "p90": 0.9}).collect()}
    for g in "abc":
        xs = sorted(v for k, v in vals if k == g and v is not None)
        n = len(xs)
        assert got[g] == (n, xs[position(0.5, n) - 1], xs[position(0.9, n) - 1])


def test_kpi_change_explanation_flags_a_purchase_gap(spark):
    from eventmetrics.operators.investigate import kpi_change_explanation

    rows = []
    # Two made-up days of traffic; purchases stop between 10:00 and 13:00 on the second day.
    for day in (1, 2):
        for hour in range(24):
            for i in range(4):
                user = f"d{day}h{hour}u{i}"
                rows.append((user, "control", ts(day, hour, i), "checkout_started", "{}"))
                if not (day == 2 and 10 <= hour < 13):
                    rows.append((user, "control", ts(day, hour, i + 5), "purchase_completed",
                                 '{"order_id":"%s","revenue":10}' % user))
    raw = raw_log(spark, rows)
    out = kpi_change_explanation(staging.stage_events(raw), raw, "2024-01-03T00:00:00Z").collect()
    assert len(out) == 1
    r = out[0]
    assert r.data_issue is True and r.tracking_gap_hours == 3
    assert r.delta_conversion_pp < 0 and r.moving_stage == "checkout_to_purchase"


def test_cumulative_readout_keeps_days_without_arm_rows(spark):
    rows = list(LOG) + [("u9", None, ts(5, 10), "checkout_started", "{}")]
    stg = staging.stage_events(raw_log(spark, rows))
    out = {r.event_day: r for r in ex.cumulative_readout_by_day(kpis.conversion_daily(stg),
                                                                staging.order_facts(stg)).collect()}
    assert sorted(out) == [d(1), d(3), d(5)]
    assert (out[d(5)].n_control, out[d(5)].n_treatment) == (2, 2)
    assert out[d(1)].n_control == 1 and out[d(1)].verdict == "HOLD"


def test_incident_triage_reply_names_the_gap(spark):
    from eventmetrics.operators.investigate import incident_triage

    rows = []
    # Made-up traffic: purchases every hour except 05:00-06:59 on the second day.
    for day in (1, 2):
        for hour in range(24):
            rows.append((f"v{day}{hour}", "control", ts(day, hour, 1), "app_open", "{}"))
            if not (day == 2 and hour in (5, 6)):
                rows.append((f"v{day}{hour}", "control", ts(day, hour, 2), "purchase_completed",
                             '{"order_id":"o%d%d","revenue":1}' % (day, hour)))
    out = {(r.section, r.item): r.value for r in incident_triage(raw_log(spark, rows), "2024-01-03T00:00:00Z").collect()}
    assert out[("gap", "first_missing_hour")] == "2024-01-02 05:00 UTC"
    # The series runs 01-01 00:00 .. 01-03 00:00 inclusive; 01-03 00:00 has no data yet either.
    assert out[("gap", "missing_hours")] == "3"
    assert "stopped at 2024-01-02 05:00 UTC" in out[("reply", "message")]
    assert out[("event_mix", "purchase_completed")] == "46"
