"""What new users are worth, which products they look at together, and when their events stop arriving."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventmetrics.functions.columns import day_start, instant_lit, parse_instant, utc_day, utc_hour
from eventmetrics.functions.sqltext import with_views
from eventmetrics.operators.staging import ORDER_FACTS_SQL, STAGE_EVENTS_SQL, USER_DIMENSION_SQL
from eventmetrics.schemas import EVENT_NAMES, MONEY_SUM

_WEEK = 7 * 86_400_000_000


def cohort_revenue(users: DataFrame, orders: DataFrame, as_of) -> DataFrame:
    """Buyers and revenue per user up to each week of a cohort, the users who first opened the app in the same calendar week.

    A user's weeks are counted from that first open; earlier orders belong to the first one. Only weeks
    that every member had completed by ``as_of`` are shown, those without orders included.
    """
    users = users.where("first_app_open_ts is not null").select("user_id", "first_app_open_ts", F.date_trunc("week", utc_day("first_app_open_ts").cast("timestamp_ntz")).cast("date").alias("cohort_week"))
    week = F.greatest(F.lit(0), F.floor((F.unix_micros("order_ts") - F.unix_micros("first_app_open_ts")) / _WEEK)).cast("int")
    bought = orders.join(users, "user_id").groupBy("cohort_week", "user_id", week.alias("week_no")).agg(F.sum("revenue").alias("revenue"))
    is_first = F.col("week_no") == F.min("week_no").over(Window.partitionBy("cohort_week", "user_id"))
    weekly = bought.withColumn("is_first", is_first).groupBy("cohort_week", "week_no").agg(F.count_if("is_first").alias("buyers"), F.sum("revenue").alias("revenue"))
    complete = F.floor((F.unix_micros(instant_lit(as_of)) - F.unix_micros(day_start("cohort_week"))) / _WEEK) - 2
    weeks = users.groupBy("cohort_week").agg(F.count("*").alias("users")).withColumn("last", complete.cast("int")).where("last >= 0")
    weeks = weeks.select("cohort_week", "users", F.explode(F.sequence(F.lit(0), "last")).alias("week_no"))
    so_far = Window.partitionBy("cohort_week").orderBy("week_no").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = lambda c: F.coalesce(F.sum(c).over(so_far), F.lit(0))
    out = weeks.join(weekly, ["cohort_week", "week_no"], "left").select("cohort_week", "week_no", "users", total("buyers").alias("buyers"), total("revenue").cast(MONEY_SUM).alias("revenue"))
    return out.withColumn("revenue_per_user", F.col("revenue").cast("double") / F.col("users"))


COHORT_REVENUE_SQL = with_views([("stage_events", STAGE_EVENTS_SQL), ("order_facts", ORDER_FACTS_SQL), ("user_dimension", USER_DIMENSION_SQL)], """
WITH u AS (SELECT user_id, first_app_open_ts AS t, CAST(date_trunc('week', timezone('UTC', first_app_open_ts)) AS DATE) AS cohort_week FROM user_dimension WHERE first_app_open_ts IS NOT NULL),
n AS (SELECT cohort_week, count(*) AS users FROM u GROUP BY 1),
w AS (SELECT cohort_week, users, CAST(unnest(range(0, 60)) AS INTEGER) AS week_no FROM n)
SELECT w.cohort_week, week_no, users, count(DISTINCT o.user_id) AS buyers, CAST(coalesce(sum(o.revenue), 0) AS DECIMAL(28,4)) AS revenue,
       CAST(coalesce(sum(o.revenue), 0) AS DOUBLE) / users AS revenue_per_user
FROM w JOIN u USING (cohort_week) LEFT JOIN order_facts o ON o.user_id = u.user_id AND o.order_ts < u.t + (week_no + 1) * INTERVAL 168 HOUR
WHERE w.cohort_week + 7 * (week_no + 2) <= DATE '2025-04-23' GROUP BY 1, 2, 3
""")


def products_viewed_together(stg: DataFrame, k: int = 10, min_users: int = 3) -> DataFrame:
    """For each product the ``k`` others that most of the same users view in the same session, by Jaccard similarity.

    Each user counts once per pair. Sessions shrink to their set of products, and a user's equal sets
    to one, before pairs are formed.
    """
    seen = stg.where("event_name = 'product_view' and product_id is not null").select("session_id", "user_id", "product_id")
    viewers = seen.select("user_id", "product_id").distinct().groupBy("product_id").agg(F.count("*").alias("viewers"))
    sets = seen.groupBy("session_id", "user_id").agg(F.sort_array(F.collect_set("product_id")).alias("products")).where("size(products) > 1").select("user_id", "products").distinct()
    pairs = sets.select("user_id", "products", F.posexplode("products").alias("at", "a")).select("user_id", "a", F.explode(F.expr("slice(products, at + 2, size(products))")).alias("b"))
    together = pairs.distinct().groupBy("a", "b").agg(F.count("*").alias("users_together")).where(F.col("users_together") >= min_users)
    both = together.join(viewers.select(F.col("product_id").alias("a"), F.col("viewers").alias("of_a")), "a").join(viewers.select(F.col("product_id").alias("b"), F.col("viewers").alias("of_b")), "b")
    both = both.withColumn("similarity", F.col("users_together") / (F.col("of_a") + F.col("of_b") - F.col("users_together")))
    sides = F.array(*[F.struct(F.col(x).alias("product_id"), F.col(y).alias("other_product_id")) for x, y in (("a", "b"), ("b", "a"))])
    ranked = both.select(F.inline(sides), "users_together", "similarity").withColumn("rank", F.row_number().over(Window.partitionBy("product_id").orderBy(F.desc("similarity"), "other_product_id")))
    return ranked.where(F.col("rank") <= k).select("product_id", "rank", "other_product_id", "users_together", "similarity")


PRODUCTS_VIEWED_TOGETHER_SQL = with_views([("stage_events", STAGE_EVENTS_SQL)], """
WITH v AS (SELECT DISTINCT session_id, user_id, product_id FROM stage_events WHERE event_name = 'product_view' AND product_id IS NOT NULL),
n AS (SELECT product_id, count(DISTINCT user_id) AS n FROM v GROUP BY 1),
p AS (SELECT a.product_id, b.product_id AS other_product_id, count(DISTINCT a.user_id) AS users_together
      FROM v a JOIN v b ON a.session_id = b.session_id AND a.user_id = b.user_id AND a.product_id <> b.product_id GROUP BY 1, 2 HAVING count(DISTINCT a.user_id) >= 3),
s AS (SELECT p.*, users_together / (x.n + y.n - users_together) AS similarity FROM p JOIN n x ON x.product_id = p.product_id JOIN n y ON y.product_id = other_product_id)
SELECT product_id, row_number() OVER w AS rank, other_product_id, users_together, similarity FROM s
WINDOW w AS (PARTITION BY product_id ORDER BY similarity DESC, other_product_id) QUALIFY row_number() OVER w <= 10
""")


def tracking_outages(events: DataFrame, as_of, days: int = 14, min_lost: int = 5) -> DataFrame:
    """Runs of hours in which under a tenth of the usual users sent an event, which cost ``min_lost`` users or more.

    Usual is the mean of the same hour on the ``days`` days before; a day without events counts 0. Only
    counts per hour are compared, as whole numbers, so no rounding decides.
    """
    end = parse_instant(as_of)
    seen = events.where(F.col("event_name").isin(*EVENT_NAMES) & (F.col("event_ts") < instant_lit(end))).select("event_name", utc_hour("event_ts").alias("hour"), "user_id").distinct()
    counts = seen.groupBy("event_name", "hour").agg(F.count("*").alias("users"))
    last = F.timestamp_micros(F.unix_micros(utc_hour(instant_lit(end - dt.timedelta(microseconds=1)))))
    hours = counts.groupBy("event_name").agg(F.min("hour").alias("first")).select("event_name", F.explode(F.sequence("first", last, F.expr("interval 1 hour"))).alias("hour"))
    number = F.floor(F.unix_micros("hour") / 3_600_000_000)
    before = Window.partitionBy("event_name", number % 24).orderBy("hour").rowsBetween(-days, -1)
    hours = hours.join(counts, ["event_name", "hour"], "left").fillna(0, ["users"]).withColumn("sum_before", F.coalesce(F.sum("users").over(before), F.lit(0)))
    low = hours.where(F.col("users") * 10 * days < F.col("sum_before"))
    run = number - F.row_number().over(Window.partitionBy("event_name").orderBy("hour"))
    return low.withColumn("run", run).groupBy("event_name", "run").agg(
        F.min("hour").alias("start_ts"), (F.max("hour") + F.expr("interval 1 hour")).alias("end_ts"), F.sum("sum_before").alias("usual"), F.sum("users").alias("users")).where(
        F.col("usual") - days * F.col("users") >= min_lost * days).select("event_name", "start_ts", "end_ts", (F.col("usual") / days).alias("usual_users"), "users")


TRACKING_OUTAGES_SQL = f"""
WITH c AS (SELECT event_name, epoch_us(event_ts) // 3600000000 AS h, count(DISTINCT user_id) AS users FROM event_store
           WHERE event_name IN ({", ".join(map(repr, EVENT_NAMES))}) AND event_ts < TIMESTAMPTZ '2025-04-23 00:00:00+00' GROUP BY 1, 2),
g AS (SELECT event_name, unnest(range(lo, epoch_us(TIMESTAMPTZ '2025-04-23 00:00:00+00') // 3600000000)) AS h FROM (SELECT event_name, min(h) AS lo FROM c GROUP BY 1)),
u AS (SELECT g.event_name, g.h, coalesce(c.users, 0) AS users, (SELECT coalesce(sum(b.users), 0) FROM c b WHERE b.event_name = g.event_name AND b.h < g.h AND b.h >= g.h - 336 AND (g.h - b.h) % 24 = 0) AS s
      FROM g LEFT JOIN c ON c.event_name = g.event_name AND c.h = g.h),
l AS (SELECT *, h - row_number() OVER (PARTITION BY event_name ORDER BY h) AS run FROM u WHERE users * 140 < s)
SELECT event_name, to_timestamp(min(h) * 3600) AS start_ts, to_timestamp((max(h) + 1) * 3600) AS end_ts, sum(s) / 14 AS usual_users, CAST(sum(users) AS BIGINT) AS users
FROM l GROUP BY event_name, run HAVING sum(s) - 14 * sum(users) >= 70
"""
