"""Playbook, order, product and hygiene reports equal their reference SQL on sf0.01."""

import pytest

from eventmetrics.jobs import investigate as jobs
from eventmetrics.operators import commerce, events, investigate as inv
from tests.compare import assert_same, duck

CASES = [
    (jobs.kpi_snapshot, inv.KPI_SNAPSHOT_SQL),
    (jobs.funnel_stage_rates, inv.FUNNEL_STAGE_RATES_SQL),
    (jobs.variant_coverage, inv.VARIANT_COVERAGE_SQL),
    (jobs.raw_vs_mart, inv.RAW_VS_MART_SQL),
    (jobs.promo_performance, inv.PROMO_PERFORMANCE_SQL),
    (jobs.promo_vs_baseline, inv.PROMO_VS_BASELINE_SQL),
    (jobs.hourly_event_mix, inv.HOURLY_EVENT_MIX_SQL),
    (jobs.hourly_gap_fill, inv.HOURLY_GAP_FILL_SQL),
    (jobs.first_missing_hour, inv.FIRST_MISSING_HOUR_SQL),
    (jobs.currency_mix, commerce.CURRENCY_MIX_SQL),
    (jobs.order_id_collisions, commerce.ORDER_ID_COLLISIONS_SQL),
    (jobs.order_revenue_daily, commerce.ORDER_REVENUE_DAILY_SQL),
    (jobs.repeat_purchase_rate, commerce.REPEAT_PURCHASE_RATE_SQL),
    (jobs.time_to_first_purchase, commerce.TIME_TO_FIRST_PURCHASE_SQL),
    (jobs.product_funnel, commerce.PRODUCT_FUNNEL_SQL),
    (jobs.top_products_daily, commerce.TOP_PRODUCTS_DAILY_SQL),
    (jobs.duplicate_event_groups, events.DUPLICATE_EVENT_GROUPS_SQL),
    (jobs.deduplicated_events, events.DEDUPLICATED_EVENTS_SQL),
    (jobs.session_summary, events.SESSION_SUMMARY_SQL),
    (jobs.guardrail_by_currency, commerce.GUARDRAIL_BY_CURRENCY_SQL),
    (jobs.first_touch_attribution, commerce.FIRST_TOUCH_ATTRIBUTION_SQL),
]


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, sf001, con, job, sql):
    assert_same(job(spark, sf001), con, sql)


def test_open_ended_reports_run(spark, sf001):
    for job in (jobs.day_over_day, jobs.segment_deltas, jobs.first_missing_hour_by_event,
                jobs.incident_triage, jobs.kpi_change_explanation, jobs.approx_order_value_quantiles):
        job(spark, sf001).collect()
