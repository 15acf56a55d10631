"""Jobs for the experiment read-outs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventmetrics.jobs.common import DAILY_AS_OF, events, staged, table, window_start
from eventmetrics.operators import experiments as ex
from eventmetrics.operators import kpis, primary_metrics, staging
from eventmetrics.runtime import broadcast_if_small, new_run_dir
from eventmetrics.sources.tables import write_batch
from pyspark.sql import functions as F


def _conv(spark, tables_dir):
    return kpis.conversion_daily(staged(spark, tables_dir))


def _orders(spark, tables_dir):
    return staging.order_facts(staged(spark, tables_dir))


def variant_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ex.variant_totals(_conv(spark, tables_dir))


def uplift_ci(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ex.uplift_ci(_conv(spark, tables_dir))


def aov_by_variant(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ex.aov_by_variant(_orders(spark, tables_dir))


def aov_guardrail(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ex.aov_guardrail(_orders(spark, tables_dir))


def ship_decision(spark: SparkSession, tables_dir: str, decisions_dir: str | None = None) -> DataFrame:
    """The verdict, also written as a decision record stamped with the time it was made."""
    stg = staged(spark, tables_dir)
    result = ex.ship_decision(kpis.conversion_daily(stg), staging.order_facts(stg))
    target = decisions_dir or f"{new_run_dir(spark, 'decisions')}/ship_decision"
    path = write_batch(result.withColumn("decided_at", F.current_timestamp()), target, prefix="decision")
    return spark.read.parquet(path).drop("decided_at")


def windowed_readout(spark: SparkSession, tables_dir: str) -> DataFrame:
    conv = kpis.conversion_daily(staged(spark, tables_dir), since=window_start(DAILY_AS_OF, 30))
    return ex.windowed_readout(conv, DAILY_AS_OF, days=30)


def daily_rate_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    conv = kpis.conversion_daily(staged(spark, tables_dir), since=window_start(DAILY_AS_OF, 30))
    return ex.daily_rate_pivot(conv, DAILY_AS_OF, days=30)


def assign_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ex.assign_variants(events(spark, tables_dir), "new_checkout", 0.5)


def cumulative_readout_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    stg = staged(spark, tables_dir)
    return ex.cumulative_readout_by_day(kpis.conversion_daily(stg), staging.order_facts(stg))


def experiment_decisions_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    stg = staged(spark, tables_dir)
    catalog = broadcast_if_small(table(spark, tables_dir, "experiment_catalog"))
    return ex.experiment_decisions_all(kpis.per_experiment_conversion_daily(stg),
                                       staging.order_facts(stg), catalog)


def exposure_outside_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    catalog = broadcast_if_small(table(spark, tables_dir, "experiment_catalog"))
    return ex.exposure_outside_window(events(spark, tables_dir), catalog)


def users_in_both_arms(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ex.users_in_both_arms(events(spark, tables_dir))


def sample_ratio_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    catalog = broadcast_if_small(table(spark, tables_dir, "experiment_catalog"))
    return ex.sample_ratio_check(events(spark, tables_dir), catalog)


def experiment_exposure_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    catalog = broadcast_if_small(table(spark, tables_dir, "experiment_catalog"))
    return ex.experiment_exposure_daily(events(spark, tables_dir), catalog)


def arpu_by_variant(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ex.arpu_by_variant(events(spark, tables_dir), _orders(spark, tables_dir))


def primary_metric_readout(spark: SparkSession, tables_dir: str) -> DataFrame:
    return primary_metrics.primary_metric_readout(events(spark, tables_dir), table(spark, tables_dir, "experiment_catalog"))
