"""Jobs for the data-quality checks and tracking-plan conformance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventmetrics.jobs.common import DAILY_AS_OF, events, staged, stored_events, table
from eventmetrics.operators import kpis, staging
from eventmetrics.operators import quality as q
from eventmetrics.plans.warehouse import staged_store
from eventmetrics.runtime import broadcast_if_small, cut_lineage, new_run_dir, state_dir
from eventmetrics.sources.landing import valid_lines


def checked_tables(stg: DataFrame, materialize_users: bool = False) -> dict[str, DataFrame]:
    """The four relations the 21 checks read; optionally with the user dimension checkpointed.

    Four checks read the user dimension; checkpointing it once (one row per
    user) saves three user-keyed shuffles of the staged events.
    """
    users = staging.user_dimension(stg)
    return {
        "stage_events": stg,
        "user_dimension": cut_lineage(users) if materialize_users else users,
        "order_facts": staging.order_facts(stg),
        "conversion_daily": kpis.conversion_daily(stg),
    }


def check_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    return q.check_not_null(checked_tables(staged(spark, tables_dir)))


def check_unique(spark: SparkSession, tables_dir: str) -> DataFrame:
    return q.check_unique(checked_tables(staged(spark, tables_dir)))


def check_accepted_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return q.check_accepted_values(checked_tables(staged(spark, tables_dir)))


def check_orders_have_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = checked_tables(staged(spark, tables_dir))
    return q.check_orders_have_users(t["order_facts"], t["user_dimension"])


def check_expressions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return q.check_expressions(checked_tables(staged(spark, tables_dir)), DAILY_AS_OF)


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All 21 checks over staged events written once to the shared folder.

    The checks read the staged table several times (one aggregate per checked
    table, one grouping per unique/accepted column); writing it first means
    the JSON property bags are parsed once, not once per check. With a lasting
    state folder, only events that no earlier job staged are parsed.
    """
    stg = staged_store(stored_events(spark, tables_dir), f"{state_dir(spark, new_run_dir(spark, 'quality'))}/warehouse")
    return q.quality_report(checked_tables(stg, materialize_users=True), DAILY_AS_OF)


def tracking_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    plan = broadcast_if_small(table(spark, tables_dir, "tracking_plan"))
    return q.tracking_violations(events(spark, tables_dir), plan)


def landing_tracking_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    plan = broadcast_if_small(table(spark, tables_dir, "tracking_plan"))
    return q.tracking_violations(valid_lines(table(spark, tables_dir, "landing_events")), plan)


def property_key_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return q.property_key_profile(events(spark, tables_dir))
