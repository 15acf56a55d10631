"""Jobs for the investigation playbooks, order and product reports, and event hygiene."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from eventmetrics.functions.columns import utc_date_of
from eventmetrics.jobs.common import INCIDENT_AS_OF, PLAYBOOK_AS_OF, events, orders, staged, table
from eventmetrics.operators import audience, campaigns, commerce, investigate as inv, kpis, sessions, staging
from eventmetrics.operators import events as ev

PROMO_ID = "SPRINGDROP"          # the promotion the support playbook reviews
SEGMENT_DAY = dt.date(2025, 4, 22)  # the day whose KPI change is explained


def kpi_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inv.kpi_snapshot(staged(spark, tables_dir), PLAYBOOK_AS_OF, days=2)


def variant_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    # Coverage counts whole days from the UTC date of as_of minus 7 days.
    first = utc_date_of(PLAYBOOK_AS_OF) - dt.timedelta(days=7)
    since = dt.datetime(first.year, first.month, first.day, tzinfo=dt.timezone.utc)
    conv = kpis.conversion_daily(staged(spark, tables_dir), since=since)
    return inv.variant_coverage(conv, PLAYBOOK_AS_OF, days=7)


def raw_vs_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    snap = inv.kpi_snapshot(staged(spark, tables_dir), PLAYBOOK_AS_OF, days=2)
    return inv.raw_vs_mart(events(spark, tables_dir), snap, PLAYBOOK_AS_OF, hours=48)


def funnel_stage_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inv.funnel_stage_rates(inv.kpi_snapshot(staged(spark, tables_dir), PLAYBOOK_AS_OF, days=7))


def day_over_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inv.day_over_day(inv.kpi_snapshot(staged(spark, tables_dir), PLAYBOOK_AS_OF, days=7))


def promo_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inv.promo_performance(events(spark, tables_dir), PROMO_ID, PLAYBOOK_AS_OF, days=30)


def promo_vs_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inv.promo_vs_baseline(events(spark, tables_dir), PROMO_ID, PLAYBOOK_AS_OF, days=30)


def hourly_event_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inv.hourly_event_mix(events(spark, tables_dir), INCIDENT_AS_OF, hours=48)


def hourly_gap_fill(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inv.hourly_gap_fill(events(spark, tables_dir), "purchase_completed", INCIDENT_AS_OF, hours=48)


def first_missing_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inv.first_missing_hour(
        inv.hourly_gap_fill(events(spark, tables_dir), "purchase_completed", INCIDENT_AS_OF, hours=48))


def first_missing_hour_by_event(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inv.first_missing_hour_by_event(events(spark, tables_dir), INCIDENT_AS_OF, hours=48)


def segment_deltas(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inv.segment_deltas(staged(spark, tables_dir), SEGMENT_DAY, k=2)


def incident_triage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inv.incident_triage(events(spark, tables_dir), INCIDENT_AS_OF, hours=48)


def kpi_change_explanation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inv.kpi_change_explanation(staged(spark, tables_dir), events(spark, tables_dir), PLAYBOOK_AS_OF, k=2)


def currency_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return commerce.currency_mix(orders(spark, tables_dir))


def order_id_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return commerce.order_id_collisions(orders(spark, tables_dir))


def order_revenue_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return commerce.order_revenue_daily(orders(spark, tables_dir))


def repeat_purchase_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    stg = staged(spark, tables_dir)
    return commerce.repeat_purchase_rate(staging.user_purchases(staging.order_facts(stg)),
                                         staging.user_dimension(stg))


def time_to_first_purchase(spark: SparkSession, tables_dir: str) -> DataFrame:
    stg = staged(spark, tables_dir)
    return commerce.time_to_first_purchase(staging.user_dimension(stg), kpis.first_purchases(stg))


def product_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return commerce.product_funnel(staged(spark, tables_dir))


def top_products_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return commerce.top_products_daily(staged(spark, tables_dir), k=10)


def approx_order_value_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return commerce.approx_order_value_quantiles(orders(spark, tables_dir))


def duplicate_event_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.duplicate_event_groups(events(spark, tables_dir))


def deduplicated_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.deduplicated_events(events(spark, tables_dir))


def session_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.session_summary(events(spark, tables_dir))


def guardrail_by_currency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return commerce.guardrail_by_currency(orders(spark, tables_dir))


def first_touch_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    stg = staged(spark, tables_dir)
    return commerce.first_touch_attribution(stg, staging.order_facts(stg))


def abandoned_checkouts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Checkouts without a purchase within a day, as of the KPI investigation date."""
    return commerce.abandoned_checkouts(staged(spark, tables_dir), PLAYBOOK_AS_OF)


def ordered_session_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sessions.ordered_session_funnel(events(spark, tables_dir))


def first_touch_by_campaign(spark: SparkSession, tables_dir: str) -> DataFrame:
    return campaigns.first_touch_by_campaign(events(spark, tables_dir), table(spark, tables_dir, "campaign_opens"), orders(spark, tables_dir))


def cohort_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    stg = staged(spark, tables_dir)
    return audience.cohort_revenue(staging.user_dimension(stg), staging.order_facts(stg), PLAYBOOK_AS_OF)


def products_viewed_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audience.products_viewed_together(staged(spark, tables_dir))
