"""Quality checks and monitors equal their reference SQL on the sf0.01 tables."""

import pytest

from eventmetrics.jobs import monitoring as mjobs
from eventmetrics.jobs import quality as qjobs
from eventmetrics.operators import monitors as mon
from eventmetrics.operators import quality as q
from tests.compare import assert_same, duck

CASES = [
    (qjobs.check_not_null, q.CHECK_NOT_NULL_SQL),
    (qjobs.check_unique, q.CHECK_UNIQUE_SQL),
    (qjobs.check_accepted_values, q.CHECK_ACCEPTED_VALUES_SQL),
    (qjobs.check_orders_have_users, q.CHECK_ORDERS_HAVE_USERS_SQL),
    (qjobs.check_expressions, q.CHECK_EXPRESSIONS_SQL),
    (mjobs.freshness_check, mon.FRESHNESS_CHECK_SQL),
    (mjobs.load_run_health, mon.LOAD_RUN_HEALTH_SQL),
    (mjobs.alert_summary, mon.ALERT_SUMMARY_SQL),
    (mjobs.freshness_history, mon.FRESHNESS_HISTORY_SQL),
]


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, sf001, con, job, sql):
    assert_same(job(spark, sf001), con, sql)


def test_quality_report_counts_agree_with_row_checks(spark, sf001):
    rep = {(r.table_name, r.column_name, r.check_name): r.failures
           for r in qjobs.quality_report(spark, sf001).collect()}
    assert len(rep) == 21
    nn = qjobs.check_not_null(spark, sf001).groupBy("table_name", "column_name").count().collect()
    for r in nn:
        assert rep[(r.table_name, r.column_name, "not_null")] == r["count"]
    ex = qjobs.check_expressions(spark, sf001).groupBy("table_name", "column_name").count().collect()
    for r in ex:
        assert rep[(r.table_name, r.column_name, "expression_is_true")] == r["count"]
    un = qjobs.check_unique(spark, sf001).groupBy("table_name", "column_name").count().collect()
    for r in un:
        assert rep[(r.table_name, r.column_name, "unique")] == r["count"]


def test_monitor_jobs_run(spark, sf001):
    z = mjobs.conversion_zscore(spark, sf001).collect()
    assert {r.variant for r in z} <= {"control", "treatment"}
    mjobs.monitor_alerts(spark, sf001).collect()


def test_dirty_store_trips_the_planted_checks(spark, sf001):
    status = {(r.table_name, r.column_name, r.check_name): r.status
              for r in qjobs.quality_report(spark, sf001).collect()}
    # Off-catalogue event names, stray arm labels, reused order ids and future-dated events.
    for key in [("stage_events", "event_name", "accepted_values"), ("stage_events", "variant", "accepted_values"),
                ("order_facts", "order_id", "unique"), ("stage_events", "event_ts", "expression_is_true"),
                ("order_facts", "revenue", "expression_is_true")]:
        assert status[key] == "FAIL", key
    assert status[("order_facts", "user_id", "relationships")] == "PASS"
