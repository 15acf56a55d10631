"""KPI marts: activation, 24-hour checkout conversion, retention and activity.

Distinct-user counts are computed as per-user flags first, then summed: the
first aggregate is keyed by (day, label, user) and absorbs a hot user with
partial aggregation; the second is keyed by (day, label) and is small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventmetrics.functions.columns import arm_label, instant_lit, nullif_empty, ratio, utc_day
from eventmetrics.functions.sqltext import with_views
from eventmetrics.operators.staging import STAGE_EVENTS_SQL
from eventmetrics.schemas import EVENT_NAMES, UNKNOWN

_MICROS_PER_HOUR = 3_600_000_000


def _labelled(stg: DataFrame) -> DataFrame:
    return stg.withColumn("event_day", utc_day("event_ts")).withColumn("label", arm_label("variant"))


def activation_daily(stg: DataFrame) -> DataFrame:
    """Per day and arm: distinct openers, distinct completed signups, and their ratio (may exceed 1)."""
    per_user = (_labelled(stg.where(F.col("event_name").isin("app_open", "signup_completed")))
                .groupBy("event_day", "label", "user_id").agg(
                    F.max((F.col("event_name") == "app_open").cast("int")).alias("opened"),
                    F.max((F.col("event_name") == "signup_completed").cast("int")).alias("signed")))
    return (per_user.groupBy("event_day", F.col("label").alias("variant")).agg(
        F.sum("opened").cast("long").alias("users_opened"),
        F.sum("signed").cast("long").alias("users_signed_up"))
        .withColumn("activation_rate", ratio("users_signed_up", "users_opened")))


def first_purchases(stg: DataFrame) -> DataFrame:
    """Each user's first purchase event over all time, any arm, order id or not."""
    return (stg.where(F.col("event_name") == "purchase_completed")
            .groupBy("user_id").agg(F.min("event_ts").alias("first_purchase_ts")))


def converted_within(first_checkout: str, first_purchase: str, window_hours: int) -> F.Column:
    start = F.col(first_checkout)
    end = F.timestamp_micros(F.unix_micros(start) + window_hours * _MICROS_PER_HOUR)
    p = F.col(first_purchase)
    return F.when((start <= p) & (p < end), F.lit(1)).otherwise(F.lit(0))


def checkout_attribution(stg: DataFrame, window_hours: int = 24,
                         by_experiment: bool = False, since=None) -> DataFrame:
    """Per (day, label, user): the day's first checkout, and conversion of the first-ever purchase.

    ``converted_24h`` is 1 when the user's first purchase ever lies in
    [first checkout, first checkout + window). One scan reads checkouts and
    purchases together; a partial aggregate per (user, day, label) collapses a
    hot user before the shuffle, and the user's first purchase is then a
    minimum over that user's few pre-aggregated rows (one per active day and
    label), so no group ever holds raw events. With ``by_experiment`` the
    checkout groups also carry ``experiment_key``. ``since`` (an instant)
    keeps checkouts from then on; the filter is on ``event_ts`` itself so it
    reaches the file scan, while purchases are still read over all history.
    """
    name = F.col("event_name")
    is_checkout = name == "checkout_started"
    is_purchase = name == "purchase_completed"
    keep_checkout = is_checkout if since is None else is_checkout & (F.col("event_ts") >= instant_lit(since))
    ev = stg.where(keep_checkout | is_purchase)
    keys = ["user_id", "event_day", "label"] + (["experiment_key"] if by_experiment else [])
    per_group = _labelled(ev).groupBy(*keys).agg(
        F.min(F.when(keep_checkout, F.col("event_ts"))).alias("first_checkout_ts"),
        F.min(F.when(is_purchase, F.col("event_ts"))).alias("_first_purchase_here"))
    user = Window.partitionBy("user_id")
    out = (per_group.withColumn("first_purchase_ts", F.min("_first_purchase_here").over(user))
           .where(F.col("first_checkout_ts").isNotNull()))
    return out.select(
        *(["experiment_key"] if by_experiment else []),
        "event_day", F.col("label").alias("variant"), "user_id", "first_checkout_ts",
        "first_purchase_ts",
        converted_within("first_checkout_ts", "first_purchase_ts", window_hours).alias("converted_24h"))


def conversion_from_attribution(attr: DataFrame, extra_keys: tuple[str, ...] = ()) -> DataFrame:
    """Daily starters (one attribution row per user) and converters, with their rate."""
    return (attr.groupBy(*extra_keys, "event_day", "variant").agg(
        F.count(F.lit(1)).alias("users_started_checkout"),
        F.sum("converted_24h").cast("long").alias("users_purchased_24h"))
        .withColumn("checkout_to_purchase_rate_24h",
                    ratio("users_purchased_24h", "users_started_checkout")))


def conversion_daily(stg: DataFrame, window_hours: int = 24, since=None) -> DataFrame:
    """Per checkout day and arm: starters, 24-hour converters, and the rate.

    With ``since``, only checkout days from that instant on are computed.
    """
    return conversion_from_attribution(checkout_attribution(stg, window_hours, since=since))


def per_experiment_conversion_daily(stg: DataFrame, window_hours: int = 24) -> DataFrame:
    """conversion_daily split by the checkout event's experiment key ('' and NULL apart)."""
    attr = checkout_attribution(stg, window_hours, by_experiment=True)
    return conversion_from_attribution(attr, ("experiment_key",))


def _opens(stg: DataFrame) -> DataFrame:
    return (stg.where(F.col("event_name") == "app_open")
            .select("user_id", arm_label("variant").alias("variant"),
                    utc_day("event_ts").alias("active_day")))


def _cohorts_with_activity(stg: DataFrame) -> DataFrame:
    """Cohort rows (user, label, first open day) joined to the user's distinct open days."""
    opens = _opens(stg)
    cohorts = opens.groupBy("user_id", "variant").agg(F.min("active_day").alias("cohort_day"))
    active = opens.select("user_id", "active_day").distinct()
    return (cohorts.join(active, "user_id", "left")
            .withColumn("day_offset", F.datediff("active_day", "cohort_day")))


def retention_flags(stg: DataFrame, offsets: tuple[int, ...] = (1, 7)) -> DataFrame:
    """Per (user, label): cohort day of first open and exact-day return flags.

    A flag is 1 when the user opened (with any label) exactly n days after the
    cohort day; days past the data give 0.
    """
    j = _cohorts_with_activity(stg)
    flags = [F.max(F.when(F.col("day_offset") == n, F.lit(1)).otherwise(F.lit(0))).alias(f"retained_d{n}")
             for n in offsets]
    return j.groupBy("user_id", "variant", "cohort_day").agg(*flags)


def retention_cohort(stg: DataFrame, offsets: tuple[int, ...] = (1, 7)) -> DataFrame:
    """Per cohort day and arm: cohort size, retained counts and rates."""
    flags = retention_flags(stg, offsets)
    aggs = [F.count(F.lit(1)).alias("users_in_cohort")]
    aggs += [F.sum(f"retained_d{n}").cast("long").alias(f"users_retained_d{n}") for n in offsets]
    out = flags.groupBy("cohort_day", "variant").agg(*aggs)
    for n in offsets:
        out = out.withColumn(f"retention_d{n}", ratio(f"users_retained_d{n}", "users_in_cohort"))
    return out


def retention_curve(stg: DataFrame, max_offset: int = 28) -> DataFrame:
    """Exact-day retention for offsets 1..max_offset per cohort day and arm (0 past the data)."""
    j = _cohorts_with_activity(stg)
    sizes = (j.select("user_id", "variant", "cohort_day").distinct()
             .groupBy("cohort_day", "variant").agg(F.count(F.lit(1)).alias("users_in_cohort")))
    retained = (j.where(F.col("day_offset").between(1, max_offset))
                .groupBy("cohort_day", "variant", "day_offset")
                .agg(F.count(F.lit(1)).alias("users_retained")))
    grid = sizes.withColumn("day_offset", F.explode(F.sequence(F.lit(1), F.lit(max_offset))))
    return (grid.join(retained, ["cohort_day", "variant", "day_offset"], "left")
            .select("cohort_day", "variant", F.col("day_offset").cast("int").alias("day_offset"),
                    "users_in_cohort",
                    F.coalesce("users_retained", F.lit(0)).cast("long").alias("users_retained"))
            .withColumn("retention", ratio("users_retained", "users_in_cohort")))


def rolling_conversion(conv: DataFrame, days: int = 7) -> DataFrame:
    """Rolling pooled conversion per arm over [day - (days-1), day], from daily counts.

    Each daily row is spread to the ``days`` days it contributes to, then summed
    and kept for the (day, arm) rows that exist: no ordered window over a
    whole arm, so the work splits by day.
    """
    spread = conv.select(
        "variant",
        F.explode(F.sequence(F.col("event_day"), F.date_add("event_day", days - 1))).alias("event_day"),
        "users_started_checkout", "users_purchased_24h")
    sums = spread.groupBy("event_day", "variant").agg(
        F.sum("users_started_checkout").cast("long").alias(f"starters_{days}d"),
        F.sum("users_purchased_24h").cast("long").alias(f"purchasers_{days}d"))
    present = conv.select("event_day", "variant")
    return (present.join(sums, ["event_day", "variant"], "inner")
            .withColumn(f"rate_{days}d", ratio(f"purchasers_{days}d", f"starters_{days}d")))


def daily_active_users(stg: DataFrame) -> DataFrame:
    """Distinct active users and events per day, arm and the user's platform of the day.

    A user's platform for a day is the greatest non-NULL platform over all
    their events that day, else 'unknown'; so each user-day-label falls in
    exactly one platform row.
    """
    s = _labelled(stg)
    per_user_label = s.groupBy("event_day", "user_id", "label").agg(F.count(F.lit(1)).alias("n"))
    platform = s.groupBy("event_day", "user_id").agg(
        F.coalesce(F.max("platform"), F.lit(UNKNOWN)).alias("platform"))
    j = per_user_label.join(platform, ["event_day", "user_id"], "inner")
    return j.groupBy("event_day", F.col("label").alias("variant"), "platform").agg(
        F.count(F.lit(1)).alias("active_users"), F.sum("n").cast("long").alias("events"))


def funnel_daily(stg: DataFrame) -> DataFrame:
    """Per day and arm: distinct users reaching each of the seven tracked events."""
    s = _labelled(stg.where(F.col("event_name").isin(*EVENT_NAMES)))
    per_user = s.groupBy("event_day", "label", "user_id").agg(
        *[F.max((F.col("event_name") == n).cast("int")).alias(n) for n in EVENT_NAMES])
    return per_user.groupBy("event_day", F.col("label").alias("variant")).agg(
        *[F.sum(n).cast("long").alias(f"{n}_users") for n in EVENT_NAMES])


def approx_daily_active_users(raw: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct users per day and arm, with exact event counts.

    One pass with fixed-size sketches per group: cost does not grow with the
    number of distinct users, unlike the exact count.
    """
    label = arm_label(nullif_empty("variant"))
    return (raw.groupBy(utc_day("event_ts").alias("event_day"), label.alias("variant")).agg(
        F.approx_count_distinct("user_id", rsd).cast("double").alias("approx_users"),
        F.count(F.lit(1)).alias("events")))


# Reference SQL (DuckDB) for the marts, over the base table ``event_store``.
_DAY = "CAST(timezone('UTC', event_ts) AS DATE)"

ACTIVATION_DAILY_VIEW = f"""
SELECT {_DAY} AS event_day, coalesce(variant, 'unknown') AS variant,
       count(DISTINCT user_id) FILTER (WHERE event_name = 'app_open') AS users_opened,
       count(DISTINCT user_id) FILTER (WHERE event_name = 'signup_completed') AS users_signed_up,
       CASE WHEN count(DISTINCT user_id) FILTER (WHERE event_name = 'app_open') = 0 THEN NULL
            ELSE (count(DISTINCT user_id) FILTER (WHERE event_name = 'signup_completed'))::DOUBLE
                 / count(DISTINCT user_id) FILTER (WHERE event_name = 'app_open') END AS activation_rate
FROM stage_events WHERE event_name IN ('app_open', 'signup_completed')
GROUP BY 1, 2
"""

ACTIVATION_DAILY_SQL = with_views([("stage_events", STAGE_EVENTS_SQL)], ACTIVATION_DAILY_VIEW)

CHECKOUT_ATTRIBUTION_VIEW = f"""
WITH c AS (
  SELECT {_DAY} AS event_day, coalesce(variant, 'unknown') AS variant, user_id,
         min(event_ts) AS first_checkout_ts
  FROM stage_events WHERE event_name = 'checkout_started' GROUP BY 1, 2, 3),
p AS (SELECT user_id, min(event_ts) AS first_purchase_ts FROM stage_events
      WHERE event_name = 'purchase_completed' GROUP BY 1)
SELECT c.event_day, c.variant, c.user_id, c.first_checkout_ts, p.first_purchase_ts,
       CASE WHEN p.first_purchase_ts >= c.first_checkout_ts
             AND p.first_purchase_ts < c.first_checkout_ts + INTERVAL 24 HOUR THEN 1 ELSE 0 END AS converted_24h
FROM c LEFT JOIN p USING (user_id)
"""

CONVERSION_DAILY_VIEW = """
SELECT event_day, variant, count(DISTINCT user_id) AS users_started_checkout,
       count(DISTINCT user_id) FILTER (WHERE converted_24h = 1) AS users_purchased_24h,
       CASE WHEN count(DISTINCT user_id) = 0 THEN NULL
            ELSE (count(DISTINCT user_id) FILTER (WHERE converted_24h = 1))::DOUBLE / count(DISTINCT user_id)
       END AS checkout_to_purchase_rate_24h
FROM checkout_attribution GROUP BY 1, 2
"""

CHECKOUT_ATTRIBUTION_SQL = with_views([("stage_events", STAGE_EVENTS_SQL)], CHECKOUT_ATTRIBUTION_VIEW)

CONVERSION_VIEWS = [("stage_events", STAGE_EVENTS_SQL),
                    ("checkout_attribution", CHECKOUT_ATTRIBUTION_VIEW),
                    ("conversion_daily", CONVERSION_DAILY_VIEW)]

CONVERSION_DAILY_SQL = with_views(CONVERSION_VIEWS, "SELECT * FROM conversion_daily")

RETENTION_FLAGS_VIEW = f"""
WITH o AS (SELECT user_id, coalesce(variant, 'unknown') AS variant, {_DAY} AS d
           FROM stage_events WHERE event_name = 'app_open'),
c AS (SELECT user_id, variant, min(d) AS cohort_day FROM o GROUP BY 1, 2),
a AS (SELECT DISTINCT user_id, d FROM o)
SELECT c.user_id, c.variant, c.cohort_day,
       CASE WHEN EXISTS (SELECT 1 FROM a WHERE a.user_id = c.user_id AND a.d = c.cohort_day + 1)
            THEN 1 ELSE 0 END AS retained_d1,
       CASE WHEN EXISTS (SELECT 1 FROM a WHERE a.user_id = c.user_id AND a.d = c.cohort_day + 7)
            THEN 1 ELSE 0 END AS retained_d7
FROM c
"""

RETENTION_FLAGS_SQL = with_views([("stage_events", STAGE_EVENTS_SQL)], RETENTION_FLAGS_VIEW)

RETENTION_COHORT_VIEW = """
SELECT cohort_day, variant, count(*) AS users_in_cohort,
       sum(retained_d1)::BIGINT AS users_retained_d1, sum(retained_d7)::BIGINT AS users_retained_d7,
       sum(retained_d1)::DOUBLE / count(*) AS retention_d1, sum(retained_d7)::DOUBLE / count(*) AS retention_d7
FROM retention_flags GROUP BY 1, 2
"""

RETENTION_COHORT_SQL = with_views(
    [("stage_events", STAGE_EVENTS_SQL), ("retention_flags", RETENTION_FLAGS_VIEW)], RETENTION_COHORT_VIEW)

RETENTION_CURVE_SQL = with_views([("stage_events", STAGE_EVENTS_SQL)], f"""
WITH o AS (SELECT user_id, coalesce(variant, 'unknown') AS variant, {_DAY} AS d
           FROM stage_events WHERE event_name = 'app_open'),
c AS (SELECT user_id, variant, min(d) AS cohort_day FROM o GROUP BY 1, 2),
a AS (SELECT DISTINCT user_id, d FROM o),
sz AS (SELECT cohort_day, variant, count(*) AS n FROM c GROUP BY 1, 2),
g AS (SELECT cohort_day, variant, n, k AS day_offset FROM sz, range(1, 29) t(k))
SELECT g.cohort_day, g.variant, g.day_offset::INTEGER AS day_offset, g.n AS users_in_cohort,
       (SELECT count(*) FROM c JOIN a ON a.user_id = c.user_id AND a.d = c.cohort_day + g.day_offset::INTEGER
        WHERE c.cohort_day = g.cohort_day AND c.variant = g.variant) AS users_retained,
       (SELECT count(*) FROM c JOIN a ON a.user_id = c.user_id AND a.d = c.cohort_day + g.day_offset::INTEGER
        WHERE c.cohort_day = g.cohort_day AND c.variant = g.variant)::DOUBLE / g.n AS retention
FROM g
""")

ROLLING_7D_CONVERSION_SQL = with_views(CONVERSION_VIEWS, """
SELECT a.event_day, a.variant, sum(b.users_started_checkout)::BIGINT AS starters_7d,
       sum(b.users_purchased_24h)::BIGINT AS purchasers_7d,
       CASE WHEN sum(b.users_started_checkout) = 0 THEN NULL
            ELSE sum(b.users_purchased_24h)::DOUBLE / sum(b.users_started_checkout) END AS rate_7d
FROM conversion_daily a JOIN conversion_daily b
  ON a.variant = b.variant AND b.event_day BETWEEN a.event_day - 6 AND a.event_day
GROUP BY 1, 2
""")

DAILY_ACTIVE_USERS_SQL = with_views([("stage_events", STAGE_EVENTS_SQL)], f"""
WITH s AS (SELECT {_DAY} AS event_day, coalesce(variant, 'unknown') AS variant, user_id, platform
           FROM stage_events),
p AS (SELECT event_day, user_id, coalesce(max(platform), 'unknown') AS platform FROM s GROUP BY 1, 2)
SELECT s.event_day, s.variant, p.platform, count(DISTINCT s.user_id) AS active_users, count(*) AS events
FROM s JOIN p USING (event_day, user_id) GROUP BY 1, 2, 3
""")

FUNNEL_DAILY_SQL = with_views([("stage_events", STAGE_EVENTS_SQL)], f"""
SELECT {_DAY} AS event_day, coalesce(variant, 'unknown') AS variant,
""" + ",\n".join(f"       count(DISTINCT user_id) FILTER (WHERE event_name = '{n}') AS {n}_users"
                 for n in EVENT_NAMES) + """
FROM stage_events WHERE event_name IN (""" + ", ".join(f"'{n}'" for n in EVENT_NAMES) + """)
GROUP BY 1, 2
""")

PER_EXPERIMENT_CONVERSION_DAILY_SQL = with_views([("stage_events", STAGE_EVENTS_SQL)], f"""
WITH c AS (
  SELECT experiment_key, {_DAY} AS event_day, coalesce(variant, 'unknown') AS variant, user_id,
         min(event_ts) AS first_checkout_ts
  FROM stage_events WHERE event_name = 'checkout_started' GROUP BY 1, 2, 3, 4),
p AS (SELECT user_id, min(event_ts) AS first_purchase_ts FROM stage_events
      WHERE event_name = 'purchase_completed' GROUP BY 1),
a AS (SELECT c.*, CASE WHEN p.first_purchase_ts >= c.first_checkout_ts
                        AND p.first_purchase_ts < c.first_checkout_ts + INTERVAL 24 HOUR THEN 1 ELSE 0 END AS conv
      FROM c LEFT JOIN p USING (user_id))
SELECT experiment_key, event_day, variant, count(*) AS users_started_checkout,
       sum(conv)::BIGINT AS users_purchased_24h, sum(conv)::DOUBLE / count(*) AS checkout_to_purchase_rate_24h
FROM a GROUP BY 1, 2, 3
""")


def conversion_by_platform_daily(stg: DataFrame, window_hours: int = 24) -> DataFrame:
    """24-hour checkout conversion per day, arm and the user's platform of that day.

    The platform is the greatest non-NULL platform among the user's events of
    the day, else 'unknown' (as in daily_active_users), so each checkout row
    of conversion_daily falls in exactly one platform row.
    """
    attr = checkout_attribution(stg, window_hours)
    platform = (_labelled(stg).groupBy("event_day", "user_id")
                .agg(F.coalesce(F.max("platform"), F.lit(UNKNOWN)).alias("platform")))
    j = attr.join(platform, ["event_day", "user_id"], "left")
    return conversion_from_attribution(j.withColumn("platform", F.coalesce("platform", F.lit(UNKNOWN))),
                                       ("platform",)) \
        .select("event_day", "variant", "platform", "users_started_checkout", "users_purchased_24h",
                "checkout_to_purchase_rate_24h")


CONVERSION_BY_PLATFORM_DAILY_SQL = with_views(CONVERSION_VIEWS, f"""
WITH p AS (SELECT {_DAY} AS event_day, user_id, coalesce(max(platform), 'unknown') AS platform
           FROM stage_events GROUP BY 1, 2)
SELECT a.event_day, a.variant, coalesce(p.platform, 'unknown') AS platform, count(*) AS users_started_checkout,
       sum(a.converted_24h)::BIGINT AS users_purchased_24h,
       sum(a.converted_24h)::DOUBLE / count(*) AS checkout_to_purchase_rate_24h
FROM checkout_attribution a LEFT JOIN p USING (event_day, user_id) GROUP BY 1, 2, 3
""")
