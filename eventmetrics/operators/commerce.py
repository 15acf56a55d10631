"""Order and product reports: revenue by day and currency, collisions, repeat buying,
time to first purchase, product funnel and daily top products."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventmetrics.functions.columns import arm_label, hours_between, instant_lit, parse_instant, ratio, utc_day
from eventmetrics.functions.quantiles import exact_quantiles
from eventmetrics.functions.sqltext import with_views
from eventmetrics.operators.staging import ORDER_FACTS_SQL, STAGE_EVENTS_SQL, USER_DIMENSION_SQL, \
    USER_PURCHASES_SQL
from eventmetrics.runtime import cut_lineage
from eventmetrics.schemas import MONEY_SUM


def currency_mix(orders: DataFrame) -> DataFrame:
    """Orders, revenue and negative-revenue rows per day and currency (NULL is its own group)."""
    return orders.groupBy(utc_day("order_ts").alias("order_day"), "currency").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("revenue").cast(MONEY_SUM).alias("revenue"),
        F.count_if(F.col("revenue") < 0).alias("negative_revenue"))


def order_id_collisions(orders: DataFrame) -> DataFrame:
    """Order ids on two or more purchase rows, with users, time span and distinct revenues."""
    per = orders.groupBy("order_id", "user_id", "revenue").agg(
        F.count(F.lit(1)).alias("n"), F.min("order_ts").alias("a"), F.max("order_ts").alias("b"))
    out = per.groupBy("order_id").agg(
        F.sum("n").cast("long").alias("events"),
        F.count_distinct("user_id").alias("users"),
        F.min("a").alias("first_ts"), F.max("b").alias("last_ts"),
        F.count_distinct("revenue").alias("revenue_values"))
    return out.where(F.col("events") >= 2)


def order_revenue_daily(orders: DataFrame) -> DataFrame:
    """Per day and arm: orders, buyers, revenue and mean non-NULL order value."""
    per_user = orders.groupBy(utc_day("order_ts").alias("order_day"), arm_label("variant").alias("variant"),
                              "user_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("revenue").alias("s"), F.count("revenue").alias("k"))
    out = per_user.groupBy("order_day", "variant").agg(
        F.sum("n").cast("long").alias("orders"), F.count(F.lit(1)).alias("buyers"),
        F.sum("s").cast(MONEY_SUM).alias("revenue"), F.sum("k").alias("_k"))
    return out.select("order_day", "variant", "orders", "buyers", "revenue",
                      F.when(F.col("_k") > 0, F.col("revenue").cast("double") / F.col("_k")).alias("aov"))


def repeat_purchase_rate(purchases: DataFrame, users: DataFrame) -> DataFrame:
    """Share of buyers with two or more orders, per user-level arm."""
    j = purchases.join(users.select("user_id", "variant"), "user_id", "left")
    out = j.groupBy(arm_label("variant").alias("variant")).agg(
        F.count(F.lit(1)).alias("buyers"),
        F.count_if(F.col("orders_count") >= 2).alias("repeat_buyers"),
        F.sum("orders_count").cast("long").alias("orders"))
    return out.select("variant", "buyers", "repeat_buyers", ratio("repeat_buyers", "buyers").alias("repeat_rate"),
                      "orders")


def time_to_first_purchase(users: DataFrame, first_purchase: DataFrame) -> DataFrame:
    """Hours from first app open to first purchase per user-level arm: count, exact median and p90, mean."""
    j = cut_lineage(users.where(F.col("first_app_open_ts").isNotNull())
         .join(first_purchase, "user_id", "inner")
         .where(F.col("first_purchase_ts") >= F.col("first_app_open_ts"))
         .select(arm_label("variant").alias("variant"),
                 hours_between("first_purchase_ts", "first_app_open_ts").alias("hours")))
    q = exact_quantiles(j, ["variant"], "hours", {"median_hours": 0.5, "p90_hours": 0.9}, materialize=False)
    means = j.groupBy("variant").agg(F.avg("hours").alias("mean_hours"))
    return q.join(means, "variant").select("variant", F.col("n").alias("buyers"), "median_hours", "p90_hours",
                                           "mean_hours")


def product_funnel(stg: DataFrame) -> DataFrame:
    """Per product: views, viewers, cart adds, adders, units added and viewer-to-adder ratio."""
    ev = stg.where(F.col("product_id").isNotNull() & F.col("event_name").isin("product_view", "add_to_cart"))
    is_view = F.col("event_name") == "product_view"
    is_add = F.col("event_name") == "add_to_cart"
    per_user = ev.groupBy("product_id", "user_id").agg(
        F.count_if(is_view).alias("v"), F.count_if(is_add).alias("a"),
        F.sum(F.when(is_add, F.col("quantity"))).alias("u"))
    out = per_user.groupBy("product_id").agg(
        F.sum("v").cast("long").alias("views"), F.count_if(F.col("v") > 0).alias("viewers"),
        F.sum("a").cast("long").alias("adds"), F.count_if(F.col("a") > 0).alias("adders"),
        F.coalesce(F.sum("u"), F.lit(0)).cast("long").alias("units"))
    return out.withColumn("view_to_cart", ratio("adders", "viewers"))


def top_products_daily(stg: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most viewed products of each UTC day (ties by product id).

    Views are counted per (day, product) first; the rank filter lets Spark
    insert a partial per-day limit before the shuffle, so each task forwards at
    most ``k`` rows per day.
    """
    views = (stg.where((F.col("event_name") == "product_view") & F.col("product_id").isNotNull())
             .groupBy(utc_day("event_ts").alias("event_day"), "product_id")
             .agg(F.count(F.lit(1)).alias("views")))
    w = Window.partitionBy("event_day").orderBy(F.col("views").desc(), F.col("product_id").asc())
    return (views.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("event_day", F.col("rank").cast("int").alias("rank"), "product_id", "views"))


def approx_order_value_quantiles(orders: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per arm: exact order count and sketch-based median, p90 and p99 order value."""
    o = orders.where(F.col("revenue").isNotNull())
    q = F.percentile_approx(F.col("revenue").cast("double"), [0.5, 0.9, 0.99], accuracy)
    out = o.groupBy(arm_label("variant").alias("variant")).agg(F.count(F.lit(1)).alias("orders"), q.alias("q"))
    return out.select("variant", "orders", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                      F.col("q")[2].alias("p99"))


_ORDERS = [("stage_events", STAGE_EVENTS_SQL), ("order_facts", ORDER_FACTS_SQL)]
_DAY = "CAST(timezone('UTC', order_ts) AS DATE)"

CURRENCY_MIX_SQL = with_views(_ORDERS, f"""
SELECT {_DAY} AS order_day, currency, count(*) AS orders, CAST(sum(revenue) AS DECIMAL(28,4)) AS revenue,
       count(*) FILTER (WHERE revenue < 0) AS negative_revenue
FROM order_facts GROUP BY 1, 2
""")

ORDER_ID_COLLISIONS_SQL = with_views(_ORDERS, """
SELECT order_id, count(*) AS events, count(DISTINCT user_id) AS users, min(order_ts) AS first_ts,
       max(order_ts) AS last_ts, count(DISTINCT revenue) AS revenue_values
FROM order_facts GROUP BY order_id HAVING count(*) >= 2
""")

ORDER_REVENUE_DAILY_SQL = with_views(_ORDERS, f"""
SELECT {_DAY} AS order_day, coalesce(variant, 'unknown') AS variant, count(*) AS orders,
       count(DISTINCT user_id) AS buyers, CAST(sum(revenue) AS DECIMAL(28,4)) AS revenue,
       sum(revenue)::DOUBLE / count(revenue) AS aov
FROM order_facts GROUP BY 1, 2
""")

REPEAT_PURCHASE_RATE_SQL = with_views(_ORDERS + [("user_purchases", USER_PURCHASES_SQL),
                                                 ("user_dimension", USER_DIMENSION_SQL)], """
SELECT coalesce(u.variant, 'unknown') AS variant, count(*) AS buyers,
       count(*) FILTER (WHERE p.orders_count >= 2) AS repeat_buyers,
       (count(*) FILTER (WHERE p.orders_count >= 2))::DOUBLE / count(*) AS repeat_rate,
       sum(p.orders_count)::BIGINT AS orders
FROM user_purchases p LEFT JOIN user_dimension u USING (user_id) GROUP BY 1
""")

TIME_TO_FIRST_PURCHASE_SQL = with_views([("stage_events", STAGE_EVENTS_SQL),
                                         ("user_dimension", USER_DIMENSION_SQL)], """
WITH fp AS (SELECT user_id, min(event_ts) AS t FROM stage_events WHERE event_name = 'purchase_completed' GROUP BY 1),
h AS (SELECT coalesce(u.variant, 'unknown') AS variant,
             (epoch_us(fp.t) - epoch_us(u.first_app_open_ts)) / 3600000000.0 AS hours
      FROM user_dimension u JOIN fp USING (user_id)
      WHERE u.first_app_open_ts IS NOT NULL AND fp.t >= u.first_app_open_ts),
r AS (SELECT variant, hours, row_number() OVER (PARTITION BY variant ORDER BY hours) AS rn,
             count(*) OVER (PARTITION BY variant) AS n FROM h)
SELECT variant, max(n) AS buyers,
       max(hours) FILTER (WHERE rn = ceil(0.5 * n)) AS median_hours,
       max(hours) FILTER (WHERE rn = ceil(0.9 * n)) AS p90_hours,
       avg(hours) AS mean_hours
FROM r GROUP BY variant
""")

PRODUCT_FUNNEL_SQL = with_views([("stage_events", STAGE_EVENTS_SQL)], """
SELECT product_id, count(*) FILTER (WHERE event_name = 'product_view') AS views,
       count(DISTINCT user_id) FILTER (WHERE event_name = 'product_view') AS viewers,
       count(*) FILTER (WHERE event_name = 'add_to_cart') AS adds,
       count(DISTINCT user_id) FILTER (WHERE event_name = 'add_to_cart') AS adders,
       coalesce(sum(quantity) FILTER (WHERE event_name = 'add_to_cart'), 0)::BIGINT AS units,
       CASE WHEN count(DISTINCT user_id) FILTER (WHERE event_name = 'product_view') = 0 THEN NULL
            ELSE (count(DISTINCT user_id) FILTER (WHERE event_name = 'add_to_cart'))::DOUBLE
                 / count(DISTINCT user_id) FILTER (WHERE event_name = 'product_view') END AS view_to_cart
FROM stage_events WHERE product_id IS NOT NULL AND event_name IN ('product_view', 'add_to_cart')
GROUP BY product_id
""")

TOP_PRODUCTS_DAILY_SQL = with_views([("stage_events", STAGE_EVENTS_SQL)], """
WITH v AS (SELECT CAST(timezone('UTC', event_ts) AS DATE) AS event_day, product_id, count(*) AS views
           FROM stage_events WHERE event_name = 'product_view' AND product_id IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY event_day ORDER BY views DESC, product_id) AS rank FROM v)
SELECT event_day, rank::INTEGER AS rank, product_id, views FROM r WHERE rank <= 10
""")


def guardrail_by_currency(orders: DataFrame, tolerance: float = 0.02) -> DataFrame:
    """The order-value guardrail computed within each currency (NULL is its own group).

    Pooled means add amounts in different currencies; per currency the
    control and treatment means compare like with like.
    """
    arms = orders.where(F.col("variant").isin("control", "treatment"))
    per = arms.groupBy("currency").agg(
        F.sum(F.when(F.col("variant") == "control", F.col("revenue"))).alias("_sc"),
        F.count(F.when(F.col("variant") == "control", F.col("revenue"))).alias("control_orders"),
        F.sum(F.when(F.col("variant") == "treatment", F.col("revenue"))).alias("_st"),
        F.count(F.when(F.col("variant") == "treatment", F.col("revenue"))).alias("treatment_orders"))
    c = F.when(F.col("control_orders") > 0, F.col("_sc").cast("double") / F.col("control_orders"))
    t = F.when(F.col("treatment_orders") > 0, F.col("_st").cast("double") / F.col("treatment_orders"))
    change = F.when(c != 0, (t - c) / c)
    return per.select("currency", "control_orders", "treatment_orders", c.alias("control_aov"),
                      t.alias("treatment_aov"), change.alias("aov_change"),
                      F.coalesce(change < -tolerance, F.lit(False)).alias("breached"))


def first_touch_attribution(stg: DataFrame, orders: DataFrame) -> DataFrame:
    """Buyers and revenue per arm credited to each user's first-touch referrer.

    A user's first touch is the referrer of their earliest event that carries
    one ('unknown' when none does); ``min_by`` keeps this a mergeable
    per-user aggregate. The arm is the order's own label.
    """
    touch = (stg.where(F.col("referrer").isNotNull()).groupBy("user_id")
             .agg(F.min_by("referrer", F.struct("event_ts", "event_id")).alias("first_referrer")))
    per_user = orders.groupBy(arm_label("variant").alias("variant"), "user_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("revenue").alias("rev"))
    j = per_user.join(touch, "user_id", "left").withColumn(
        "first_referrer", F.coalesce("first_referrer", F.lit("unknown")))
    return j.groupBy("first_referrer", "variant").agg(
        F.count(F.lit(1)).alias("buyers"), F.sum("n").cast("long").alias("orders"),
        F.sum("rev").cast(MONEY_SUM).alias("revenue"))


def abandoned_checkouts(stg: DataFrame, as_of, hours: int = 24) -> DataFrame:
    """Checkouts that neither a purchase nor another checkout of the user followed in less than ``hours``.

    Only checkouts at least ``hours`` before ``as_of`` are judged. Each moment of a user goes to its
    own time slot and to the one before, so the next moment is found without gathering a user's
    whole history in one task.
    """
    end = parse_instant(as_of)
    wait, name = hours * 3_600_000_000, F.col("event_name")
    moments = stg.where(name.isin("checkout_started", "purchase_completed") & (F.col("event_ts") <= instant_lit(end))).groupBy("user_id", "event_ts").agg(
        F.max(name == "purchase_completed").alias("bought"),
        F.min(F.when(name == "checkout_started", F.struct("event_id", "variant", "cart_value", "items"))).alias("c"))
    slots = moments.withColumn("own", F.expr(f"unix_micros(event_ts) div {wait}")).withColumn("slot", F.explode(F.array("own", F.col("own") - 1)))
    following = F.lead(F.unix_micros("event_ts")).over(Window.partitionBy("user_id", "slot").orderBy("event_ts"))
    gap = F.coalesce(following - F.unix_micros("event_ts") >= wait, F.lit(True))
    left = slots.withColumn("gap", gap).where((F.col("slot") == F.col("own")) & F.col("c").isNotNull() & ~F.col("bought") & F.col("gap")
                                              & (F.col("event_ts") <= instant_lit(end - dt.timedelta(hours=hours))))
    return left.select("c.event_id", "user_id", F.col("event_ts").alias("checkout_ts"), arm_label("c.variant").alias("variant"), "c.cart_value", "c.items")


ABANDONED_CHECKOUTS_SQL = with_views([("stage_events", STAGE_EVENTS_SQL)], """
SELECT event_id, user_id, event_ts AS checkout_ts, coalesce(variant, 'unknown') AS variant, cart_value, items
FROM stage_events c
WHERE event_name = 'checkout_started' AND event_ts <= TIMESTAMPTZ '2025-04-22 00:00:00+00' AND NOT EXISTS (
  SELECT 1 FROM stage_events e
  WHERE e.user_id = c.user_id AND e.event_ts >= c.event_ts AND e.event_ts < c.event_ts + INTERVAL 24 HOUR
    AND (e.event_name = 'purchase_completed'
         OR (e.event_name = 'checkout_started' AND (e.event_ts > c.event_ts OR e.event_id < c.event_id))))
""")


GUARDRAIL_BY_CURRENCY_SQL = with_views(_ORDERS, """
WITH p AS (SELECT currency,
             sum(revenue) FILTER (WHERE variant = 'control') AS sc, count(revenue) FILTER (WHERE variant = 'control') AS kc,
             sum(revenue) FILTER (WHERE variant = 'treatment') AS st, count(revenue) FILTER (WHERE variant = 'treatment') AS kt
           FROM order_facts WHERE variant IN ('control', 'treatment') GROUP BY currency),
a AS (SELECT currency, kc, kt, CASE WHEN kc > 0 THEN sc::DOUBLE / kc END AS c, CASE WHEN kt > 0 THEN st::DOUBLE / kt END AS t
      FROM p)
SELECT currency, kc AS control_orders, kt AS treatment_orders, c AS control_aov, t AS treatment_aov,
       CASE WHEN c <> 0 THEN (t - c) / c END AS aov_change, coalesce(CASE WHEN c <> 0 THEN (t - c) / c END < -0.02, false) AS breached
FROM a
""")

FIRST_TOUCH_ATTRIBUTION_SQL = with_views(_ORDERS, """
WITH t AS (SELECT user_id, arg_min(referrer, (event_ts, event_id)) AS first_referrer FROM stage_events
           WHERE referrer IS NOT NULL GROUP BY user_id),
u AS (SELECT coalesce(variant, 'unknown') AS variant, user_id, count(*) AS n, sum(revenue) AS rev FROM order_facts GROUP BY 1, 2)
SELECT coalesce(t.first_referrer, 'unknown') AS first_referrer, u.variant, count(*) AS buyers, sum(n)::BIGINT AS orders,
       CAST(sum(rev) AS DECIMAL(28,4)) AS revenue
FROM u LEFT JOIN t USING (user_id) GROUP BY 1, 2
""")
