"""Warehouse build and incremental maintenance of the marts.

The marts are sums of per-user contributions (a distinct-user count is a sum
of 0/1 flags per user). New events therefore only change the contributions of
the users they belong to: an incremental refresh recomputes those users'
contributions before and after the append and adds the difference to the
stored mart. Late events that restate earlier days (a purchase that becomes a
user's first, an open that moves a cohort) are covered because the affected
users' whole history is re-derived.
"""

from __future__ import annotations

import time
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmetrics.functions.columns import nullif_empty, ratio
from eventmetrics.operators import kpis, staging
from eventmetrics.functions.sqltext import with_views
from eventmetrics.runtime import cut_lineage, keep_keys
from eventmetrics.schemas import RAW_EVENT_SCHEMA
from eventmetrics.sources.tables import EventStore, committed_batches, folder_name, same_step, write_once

FACTS = ("order_facts", "user_purchases")
MARTS = ("activation_daily", "conversion_daily", "retention_cohort")
VIEWS = ("stage_events", "user_dimension")


def build_tables(stg: DataFrame) -> dict[str, DataFrame]:
    """The two staged views, two facts and three marts as lazy DataFrames."""
    orders = staging.order_facts(stg)
    return {
        "stage_events": stg,
        "user_dimension": staging.user_dimension(stg),
        "order_facts": orders,
        "user_purchases": staging.user_purchases(orders),
        "activation_daily": kpis.activation_daily(stg),
        "conversion_daily": kpis.conversion_daily(stg),
        "retention_cohort": kpis.retention_cohort(stg),
    }


def table_version_root(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


def read_current(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    """Newest committed version of a written table (versions are ordered by name)."""
    versions = committed_batches(spark, table_version_root(root, name))
    return spark.read.parquet(versions[-1]) if versions else None


def new_version() -> str:
    """A version name that sorts after all earlier ones."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def write_version(df: DataFrame, root: str, name: str, version: str) -> DataFrame:
    """Write a new version folder of a table; readers switch only once it is committed.

    A version is written once: asking again for a committed version returns it.
    """
    path = write_once(df, table_version_root(root, name), f"v={version}")
    return df.sparkSession.read.parquet(path)


def staged_store(store: EventStore, root: str) -> DataFrame:
    """The staged events of a store, each part of it staged once.

    Staging works row by row, so parts that an earlier build staged below ``root`` are read as they
    are, and only new batches and changed files are parsed. A malformed number fails the job before
    its part counts as staged.
    """
    spark, parts = store.spark, store.parts()
    done = {folder_name(p): p for p in committed_batches(spark, f"{root}/_staged")}
    paths = []
    for name, files in parts.items():
        known = next((p for folder, p in done.items() if same_step(folder, name)), None)
        paths.append(known or write_once(staging.stage_events(spark.read.schema(RAW_EVENT_SCHEMA).parquet(*files)), f"{root}/_staged", name))
    return spark.read.parquet(*paths) if paths else staging.stage_events(store.read())


def warehouse_build(store: EventStore, root: str, version: str,
                    tables: tuple[str, ...] = FACTS + MARTS) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Rebuild staged views, facts and marts from the stored events.

    Events that no earlier build staged below ``root`` are staged first: that
    pass parses their JSON property bags and fails on a malformed number before
    any fact or mart is replaced; all later tables read the written, typed
    columns instead of re-parsing JSON. Facts and marts get new committed
    versions; the staged events and user dimension are registered as temporary views.
    ``tables`` limits which facts and marts are written (all by default).
    Returns (table_name, row_count) rows and the built tables.
    """
    stg = staged_store(store, root.rstrip("/"))
    lazy = build_tables(stg)
    built: dict[str, DataFrame] = {"stage_events": stg, "user_dimension": lazy["user_dimension"]}
    for name in tables:
        built[name] = write_version(lazy[name], root, name, version)
    stg.createOrReplaceTempView("stage_events")
    built["user_dimension"].createOrReplaceTempView("user_dimension")
    counts = reduce(lambda a, b: a.unionByName(b), [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        for name, df in built.items()])
    return counts, built


# --- incremental maintenance ------------------------------------------------------

# Most affected users whose ids are broadcast to filter the store map-side.
MAX_BROADCAST_USERS = 5_000_000
# What the marts read of an event.
HISTORY_COLUMNS = ("user_id", "event_ts", "event_name", "variant")


def affected_history(before: DataFrame, new: DataFrame, max_broadcast: int = MAX_BROADCAST_USERS) -> DataFrame:
    """Stored events of the users that appear in ``new``, checkpointed once.

    Up to ``max_broadcast`` distinct users (counted first) are broadcast, so
    the store is only scanned and filtered, never shuffled; more users fall
    back to a shuffle semi-join. Only the columns that the marts read are
    materialised in the shared checkpoint folder, for every mart's before and
    after computation; properties aren't among them.
    """
    return cut_lineage(keep_keys(before.select(*HISTORY_COLUMNS), new, "user_id", max_broadcast))


def _affected_staged(before: DataFrame, new: DataFrame,
                     history: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Staged events of the affected users before and after the append."""
    old = affected_history(before, new) if history is None else history
    arm = {"variant": nullif_empty("variant")}
    return old.withColumns(arm), old.unionByName(new.select(*HISTORY_COLUMNS)).withColumns(arm)


def _signed(df: DataFrame, keys: list[str], counts: list[str], sign: int) -> DataFrame:
    return df.select(*keys, *[(F.col(c) * sign).cast("long").alias(c) for c in counts])


def mart_delta(before: DataFrame, new: DataFrame, mart: str, history: DataFrame | None = None) -> DataFrame:
    """Per mart key: count changes caused by appending ``new`` to ``before``.

    ``history`` is ``affected_history(before, new)`` when already computed.
    """
    return history_delta(*_affected_staged(before, new, history), mart)


def history_delta(old: DataFrame, after: DataFrame, mart: str) -> DataFrame:
    """Per mart key: count changes when some users' history turns from ``old`` into ``after``."""
    spec = MART_SPECS[mart]
    b = spec["counts"](old)
    a = spec["counts"](after)
    keys, cols = spec["keys"], spec["cols"]
    u = _signed(a, keys, cols, 1).unionByName(_signed(b, keys, cols, -1))
    return u.groupBy(*keys).agg(*[F.sum(c).cast("long").alias(c) for c in cols])


def apply_delta(mart: DataFrame, delta: DataFrame, name: str) -> DataFrame:
    """Add count changes to a stored mart; recompute rates only for changed rows."""
    spec = MART_SPECS[name]
    keys, cols = spec["keys"], spec["cols"]
    d = delta.select(*keys, *[F.col(c).alias(f"_d_{c}") for c in cols], F.lit(True).alias("_changed"))
    j = mart.join(d, keys, "full")
    summed = j.select(*keys, *[(F.coalesce(F.col(c), F.lit(0)) + F.coalesce(F.col(f"_d_{c}"), F.lit(0)))
                               .cast("long").alias(c) for c in cols],
                      *[F.col(c).alias(f"_old_{c}") for c in spec["rates"]],
                      F.coalesce("_changed", F.lit(False)).alias("_changed"))
    out = summed.where(F.col(spec["size"]) > 0)
    for rate, (num, den) in spec["rates"].items():
        out = out.withColumn(rate, F.when(F.col("_changed"), ratio(num, den)).otherwise(F.col(f"_old_{rate}")))
    return out.select(*spec["columns"])


def _activation_counts(stg):
    return kpis.activation_daily(stg).drop("activation_rate")


def _conversion_counts(stg):
    return kpis.conversion_daily(stg).drop("checkout_to_purchase_rate_24h")


def _retention_counts(stg):
    return kpis.retention_cohort(stg).drop("retention_d1", "retention_d7")


MART_SPECS = {
    "activation_daily": {
        "counts": _activation_counts, "keys": ["event_day", "variant"],
        "cols": ["users_opened", "users_signed_up"],
        "rates": {"activation_rate": ("users_signed_up", "users_opened")},
        "columns": ["event_day", "variant", "users_opened", "users_signed_up", "activation_rate"]},
    "conversion_daily": {
        "counts": _conversion_counts, "keys": ["event_day", "variant"],
        "cols": ["users_started_checkout", "users_purchased_24h"], "size": "users_started_checkout",
        "rates": {"checkout_to_purchase_rate_24h": ("users_purchased_24h", "users_started_checkout")},
        "columns": ["event_day", "variant", "users_started_checkout", "users_purchased_24h",
                    "checkout_to_purchase_rate_24h"]},
    "retention_cohort": {
        "counts": _retention_counts, "keys": ["cohort_day", "variant"],
        "cols": ["users_in_cohort", "users_retained_d1", "users_retained_d7"], "size": "users_in_cohort",
        "rates": {"retention_d1": ("users_retained_d1", "users_in_cohort"),
                  "retention_d7": ("users_retained_d7", "users_in_cohort")},
        "columns": ["cohort_day", "variant", "users_in_cohort", "users_retained_d1", "users_retained_d7",
                    "retention_d1", "retention_d7"]},
}


def _activation_apply(mart, delta):
    # A (day, arm) row exists while it has an opener or a signup.
    spec = MART_SPECS["activation_daily"]
    keys, cols = spec["keys"], spec["cols"]
    d = delta.select(*keys, *[F.col(c).alias(f"_d_{c}") for c in cols], F.lit(True).alias("_changed"))
    j = mart.join(d, keys, "full")
    out = j.select(*keys, *[(F.coalesce(F.col(c), F.lit(0)) + F.coalesce(F.col(f"_d_{c}"), F.lit(0)))
                            .cast("long").alias(c) for c in cols],
                   F.col("activation_rate").alias("_old"), F.coalesce("_changed", F.lit(False)).alias("_changed"))
    out = out.where((F.col("users_opened") > 0) | (F.col("users_signed_up") > 0))
    rate = F.when(F.col("_changed"), ratio("users_signed_up", "users_opened")).otherwise(F.col("_old"))
    return out.select(*keys, *cols, rate.alias("activation_rate"))


def refresh_mart(mart: DataFrame, before: DataFrame, new: DataFrame, name: str,
                 history: DataFrame | None = None) -> DataFrame:
    """The mart after appending ``new``, equal to a full rebuild over before + new."""
    return change_mart(mart, mart_delta(before, new, name, history), name)


def change_mart(mart: DataFrame, delta: DataFrame, name: str) -> DataFrame:
    """A stored mart after the count changes in ``delta``."""
    if name == "activation_daily":
        return _activation_apply(mart, delta)
    return apply_delta(mart, delta, name)


def refresh_marts(marts: dict[str, DataFrame], before: DataFrame, new: DataFrame) -> dict[str, DataFrame]:
    """Refresh several marts from one pass over the affected users' history."""
    history = affected_history(before, new)
    return {name: refresh_mart(mart, before, new, name, history) for name, mart in marts.items()}


def restatement_audit(before: DataFrame, new: DataFrame) -> DataFrame:
    """Daily conversion rows whose starters or converters change when ``new`` is loaded."""
    base = kpis.conversion_daily(staging.stage_events(before)).drop("checkout_to_purchase_rate_24h")
    delta = mart_delta(before, new, "conversion_daily", affected_history(before, new))
    changed = delta.where((F.col("users_started_checkout") != 0) | (F.col("users_purchased_24h") != 0))
    j = changed.join(base, ["event_day", "variant"], "left")
    bs, bc = base["users_started_checkout"], base["users_purchased_24h"]
    return j.select(
        "event_day", "variant",
        bs.alias("before_starters"), (F.coalesce(bs, F.lit(0)) + changed["users_started_checkout"])
        .cast("long").alias("after_starters"),
        bc.alias("before_converters"), (F.coalesce(bc, F.lit(0)) + changed["users_purchased_24h"])
        .cast("long").alias("after_converters"))


def merge_user_dimension(users: DataFrame, new: DataFrame) -> DataFrame:
    """Upsert the user table with appended events: earliest times and greatest attributes.

    Users without new events are carried over untouched; touched users combine
    their stored row with the new events' aggregate (min / max are mergeable).
    """
    fresh = staging.user_dimension(staging.stage_events(new))
    untouched = users.join(fresh.select("user_id"), "user_id", "left_anti")
    old = users.alias("o")
    n = fresh.alias("n")
    j = n.join(old, "user_id", "left")
    merged = j.select(
        "user_id",
        *[F.least(F.col(f"o.{c}"), F.col(f"n.{c}")).alias(c)
          for c in ("first_event_ts", "first_app_open_ts", "signup_completed_ts")],
        *[F.greatest(F.col(f"o.{c}"), F.col(f"n.{c}")).alias(c) for c in ("country", "experiment_key", "variant")])
    return untouched.select(*merged.columns).unionByName(merged)


def _after_views():
    """Reference SQL views (DuckDB) for the marts after the landing batch's new events are appended."""
    from eventmetrics.operators.kpis import CHECKOUT_ATTRIBUTION_VIEW, CONVERSION_DAILY_VIEW
    from eventmetrics.operators.staging import STAGE_EVENTS_SQL
    from eventmetrics.sources.load import LANDING_CHECKED_VIEW, NEW_EVENTS_VIEW
    after = [("landing_checked", LANDING_CHECKED_VIEW), ("new_events", NEW_EVENTS_VIEW),
             ("events_after", "SELECT * FROM event_store UNION ALL SELECT * FROM new_events")]
    before_stage = ("stage_before", STAGE_EVENTS_SQL)
    after_stage = ("stage_events", STAGE_EVENTS_SQL.replace("FROM event_store", "FROM events_after"))
    conv_before = [("attr_before", CHECKOUT_ATTRIBUTION_VIEW.replace("FROM stage_events", "FROM stage_before")),
                   ("conv_before", CONVERSION_DAILY_VIEW.replace("FROM checkout_attribution", "FROM attr_before"))]
    conv_after = [("checkout_attribution", CHECKOUT_ATTRIBUTION_VIEW), ("conversion_daily", CONVERSION_DAILY_VIEW)]
    return after + [before_stage, after_stage] + conv_before + conv_after


INCREMENTAL_MART_REFRESH_SQL = with_views(_after_views(), "SELECT * FROM conversion_daily")

RESTATEMENT_AUDIT_SQL = with_views(_after_views(), """
SELECT coalesce(a.event_day, b.event_day) AS event_day, coalesce(a.variant, b.variant) AS variant,
       b.users_started_checkout AS before_starters, a.users_started_checkout AS after_starters,
       b.users_purchased_24h AS before_converters, a.users_purchased_24h AS after_converters
FROM conversion_daily a FULL JOIN conv_before b ON a.event_day = b.event_day AND a.variant = b.variant
WHERE a.users_started_checkout IS DISTINCT FROM b.users_started_checkout
   OR a.users_purchased_24h IS DISTINCT FROM b.users_purchased_24h
""")


def _user_merge_sql():
    from eventmetrics.operators.staging import USER_DIMENSION_SQL
    return with_views(_after_views(), USER_DIMENSION_SQL)


USER_DIMENSION_MERGE_SQL = _user_merge_sql()


def _build_sql():
    from eventmetrics.operators import kpis, staging
    views = kpis.CONVERSION_VIEWS + [
        ("user_dimension", staging.USER_DIMENSION_SQL), ("order_facts", staging.ORDER_FACTS_SQL),
        ("user_purchases", staging.USER_PURCHASES_SQL),
        ("activation_daily", kpis.ACTIVATION_DAILY_VIEW),
        ("retention_flags", kpis.RETENTION_FLAGS_VIEW),
        ("retention_cohort", kpis.RETENTION_COHORT_VIEW),
    ]
    body = "\nUNION ALL\n".join(f"SELECT '{n}' AS table_name, count(*) AS row_count FROM {n}"
                                for n in VIEWS + FACTS + MARTS)
    return with_views(views, body)


WAREHOUSE_BUILD_SQL = _build_sql()
