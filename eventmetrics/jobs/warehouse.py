"""Jobs for the staged events, facts and KPI marts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventmetrics.jobs.common import events, orders, staged
from eventmetrics.operators import kpis, staging


def stage_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staged(spark, tables_dir)


def user_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staging.user_dimension(staged(spark, tables_dir))


def order_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return orders(spark, tables_dir)


def user_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staging.user_purchases(orders(spark, tables_dir))


def activation_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.activation_daily(staged(spark, tables_dir))


def checkout_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.checkout_attribution(staged(spark, tables_dir))


def conversion_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.conversion_daily(staged(spark, tables_dir))


def per_experiment_conversion_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.per_experiment_conversion_daily(staged(spark, tables_dir))


def retention_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.retention_flags(staged(spark, tables_dir))


def retention_cohort(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.retention_cohort(staged(spark, tables_dir))


def retention_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.retention_curve(staged(spark, tables_dir))


def rolling_7d_conversion(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.rolling_conversion(kpis.conversion_daily(staged(spark, tables_dir)), days=7)


def daily_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.daily_active_users(staged(spark, tables_dir))


def funnel_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.funnel_daily(staged(spark, tables_dir))


def approx_daily_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.approx_daily_active_users(events(spark, tables_dir))


def conversion_by_platform_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.conversion_by_platform_daily(staged(spark, tables_dir))
