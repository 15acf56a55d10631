"""The staged tables and KPI marts equal their reference SQL on the sf0.01 tables."""

import pytest

from eventmetrics.functions.sqltext import with_views
from eventmetrics.jobs import warehouse as jobs
from eventmetrics.operators import kpis, staging
from tests.compare import assert_same, duck

STG = [("stage_events", staging.STAGE_EVENTS_SQL)]
ORD = STG + [("order_facts", staging.ORDER_FACTS_SQL)]

CASES = [
    (jobs.stage_events, with_views(STG, "SELECT * FROM stage_events")),
    (jobs.user_dimension, with_views(STG, staging.USER_DIMENSION_SQL)),
    (jobs.order_facts, with_views(STG, staging.ORDER_FACTS_SQL)),
    (jobs.user_purchases, with_views(ORD, staging.USER_PURCHASES_SQL)),
    (jobs.activation_daily, kpis.ACTIVATION_DAILY_SQL),
    (jobs.checkout_attribution, kpis.CHECKOUT_ATTRIBUTION_SQL),
    (jobs.conversion_daily, kpis.CONVERSION_DAILY_SQL),
    (jobs.retention_flags, kpis.RETENTION_FLAGS_SQL),
    (jobs.retention_cohort, kpis.RETENTION_COHORT_SQL),
    (jobs.retention_curve, kpis.RETENTION_CURVE_SQL),
    (jobs.rolling_7d_conversion, kpis.ROLLING_7D_CONVERSION_SQL),
    (jobs.daily_active_users, kpis.DAILY_ACTIVE_USERS_SQL),
    (jobs.funnel_daily, kpis.FUNNEL_DAILY_SQL),
    (jobs.per_experiment_conversion_daily, kpis.PER_EXPERIMENT_CONVERSION_DAILY_SQL),
    (jobs.conversion_by_platform_daily, kpis.CONVERSION_BY_PLATFORM_DAILY_SQL),
]


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, sf001, con, job, sql):
    assert_same(job(spark, sf001), con, sql)


def test_marts_do_not_depend_on_input_partitioning(spark, sf001):
    from eventmetrics.jobs.common import events

    raw = events(spark, sf001)
    for op in (kpis.conversion_daily, kpis.activation_daily, kpis.retention_cohort):
        a = sorted(map(tuple, op(staging.stage_events(raw)).collect()))
        b = sorted(map(tuple, op(staging.stage_events(raw.repartition(13, "event_id"))).collect()))
        assert a == b


def test_platform_split_adds_up_to_conversion_daily(spark, sf001):
    from pyspark.sql import functions as F

    by_platform = jobs.conversion_by_platform_daily(spark, sf001).groupBy("event_day", "variant").agg(
        F.sum("users_started_checkout").alias("s"), F.sum("users_purchased_24h").alias("c"))
    whole = jobs.conversion_daily(spark, sf001).select(
        "event_day", "variant", F.col("users_started_checkout").alias("s"), F.col("users_purchased_24h").alias("c"))
    assert sorted(map(tuple, by_platform.collect())) == sorted(map(tuple, whole.collect()))
