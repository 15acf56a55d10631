"""Investigation queries from the support and incident playbooks.

Every recent-window query filters on ``event_ts`` against a literal instant, so
the cut reaches the Parquet scan (row-group statistics, partition pruning).
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventmetrics.functions.columns import (arm_label, instant_lit, parse_instant, ratio, utc_date_of, utc_day,
                                            utc_hour)
from eventmetrics.functions.properties import properties_struct, strict_decimal
from eventmetrics.functions.sqltext import with_views
from eventmetrics.functions.stats import format_fixed
from eventmetrics.operators.kpis import CONVERSION_VIEWS, conversion_daily
from eventmetrics.operators.monitors import freshness_check
from eventmetrics.operators.staging import STAGE_EVENTS_SQL
from eventmetrics.runtime import cut_lineage, keep_keys
from eventmetrics.schemas import EVENT_NAMES, MONEY, MONEY_SUM, UNKNOWN

_UTC = dt.timezone.utc


def _midnight(d: dt.date) -> dt.datetime:
    return dt.datetime(d.year, d.month, d.day, tzinfo=_UTC)


def _hour_floor(t: dt.datetime) -> dt.datetime:
    return t.replace(minute=0, second=0, microsecond=0)


def kpi_snapshot(stg: DataFrame, as_of, days: int = 2, window_hours: int = 24) -> DataFrame:
    """Recent days per arm: users exposed, starters, purchasers, 24-hour rate and revenue.

    Days run from the UTC date of ``as_of`` minus ``days`` on, without upper
    bound. Exposed = distinct users with any event; purchasers = distinct
    users with a purchase event; revenue = their purchase revenue (0 if none).
    """
    start = _midnight(utc_date_of(as_of) - dt.timedelta(days=days))
    conv = conversion_daily(stg, window_hours, since=start)
    recent = stg.where(F.col("event_ts") >= instant_lit(start))
    is_p = F.col("event_name") == "purchase_completed"
    per_user = recent.groupBy(utc_day("event_ts").alias("event_day"), arm_label("variant").alias("variant"),
                              "user_id").agg(
        F.max(is_p).alias("p"), F.sum(F.when(is_p, F.col("revenue"))).alias("rev"))
    stats = per_user.groupBy("event_day", "variant").agg(
        F.count(F.lit(1)).alias("users_exposed"), F.count_if("p").alias("users_purchased"),
        F.coalesce(F.sum("rev"), F.lit(0)).cast(MONEY_SUM).alias("revenue"))
    j = conv.join(stats, ["event_day", "variant"], "left")
    return j.select("event_day", "variant", F.coalesce("users_exposed", F.lit(0)).alias("users_exposed"),
                    "users_started_checkout", F.coalesce("users_purchased", F.lit(0)).alias("users_purchased"),
                    "checkout_to_purchase_rate_24h",
                    F.coalesce("revenue", F.lit(0).cast(MONEY_SUM)).alias("revenue"))


def variant_coverage(conv: DataFrame, as_of, days: int = 7) -> DataFrame:
    """Distinct arm labels per recent day of the conversion mart ('unknown' counts)."""
    start = utc_date_of(as_of) - dt.timedelta(days=days)
    return (conv.where(F.col("event_day") >= F.lit(start)).groupBy("event_day")
            .agg(F.count_distinct("variant").alias("variants")))


def raw_vs_mart(raw: DataFrame, snapshot: DataFrame, as_of, hours: int = 48) -> DataFrame:
    """Raw events per UTC day since as_of - hours beside summed exposure per snapshot day."""
    cut = parse_instant(as_of) - dt.timedelta(hours=hours)
    rawc = (raw.where(F.col("event_ts") >= instant_lit(cut))
            .groupBy(utc_day("event_ts").alias("day")).agg(F.count(F.lit(1)).alias("raw_events")))
    exp = snapshot.groupBy(F.col("event_day").alias("day")).agg(F.sum("users_exposed").cast("long").alias("exposed"))
    return rawc.join(exp, "day", "full").select("day", "raw_events", "exposed")


def funnel_stage_rates(snapshot: DataFrame) -> DataFrame:
    """Exposure-to-checkout and checkout-to-purchase ratios per snapshot row."""
    return snapshot.select(
        "event_day", "variant", "users_exposed", "users_started_checkout", "users_purchased",
        ratio("users_started_checkout", "users_exposed").alias("exposure_to_checkout"),
        ratio("users_purchased", "users_started_checkout").alias("checkout_to_purchase"))


def day_over_day(snapshot: DataFrame) -> DataFrame:
    """Change from the previous calendar day per arm, in percentage points and revenue.

    The previous row is found with an equi-join on (variant, day - 1), so a
    missing day gives NULL rather than the last present day.
    """
    snapshot = cut_lineage(snapshot)  # a few rows per day, read four times below
    rates = funnel_stage_rates(snapshot).join(
        snapshot.select("event_day", "variant", "checkout_to_purchase_rate_24h", "revenue"),
        ["event_day", "variant"])
    prev = rates.select(F.date_add("event_day", 1).alias("event_day"), "variant",
                        *[F.col(c).alias(f"prev_{c}") for c in
                          ("checkout_to_purchase_rate_24h", "exposure_to_checkout", "checkout_to_purchase",
                           "revenue")])
    j = rates.join(prev, ["event_day", "variant"], "left")
    return j.select(
        "event_day", "variant",
        (100.0 * (F.col("checkout_to_purchase_rate_24h") - F.col("prev_checkout_to_purchase_rate_24h")))
        .alias("delta_conversion_pp"),
        (100.0 * (F.col("exposure_to_checkout") - F.col("prev_exposure_to_checkout")))
        .alias("delta_exposure_to_checkout_pp"),
        (100.0 * (F.col("checkout_to_purchase") - F.col("prev_checkout_to_purchase")))
        .alias("delta_checkout_to_purchase_pp"),
        (F.col("revenue") - F.col("prev_revenue")).cast("decimal(29,4)").alias("delta_revenue"))


def _promo_fields(raw: DataFrame) -> DataFrame:
    p = F.from_json("properties", properties_struct(("promo_id", "revenue")))
    return raw.withColumn("_pp", p)


def promo_performance(raw: DataFrame, promo_id: str, as_of, days: int = 30) -> DataFrame:
    """Per UTC day: viewers, checkout starters, purchasers and revenue among events tagged with the promo."""
    cut = parse_instant(as_of) - dt.timedelta(days=days)
    tagged = _promo_fields(raw.where(F.col("event_ts") >= instant_lit(cut))) \
        .where(F.col("_pp.promo_id") == promo_id)
    name = F.col("event_name")
    rev = strict_decimal(F.col("_pp.revenue"), MONEY, "revenue")
    per_user = tagged.groupBy(utc_day("event_ts").alias("day"), "user_id").agg(
        F.max(name == "product_view").alias("v"), F.max(name == "checkout_started").alias("c"),
        F.max(name == "purchase_completed").alias("p"),
        F.sum(F.when(name == "purchase_completed", rev)).alias("rev"))
    return per_user.groupBy("day").agg(
        F.count_if("v").alias("viewers"), F.count_if("c").alias("checkout_starters"),
        F.count_if("p").alias("purchasers"),
        F.coalesce(F.sum("rev"), F.lit(0)).cast(MONEY_SUM).alias("revenue")) \
        .select("day", F.lit(promo_id).alias("promo_id"), "viewers", "checkout_starters", "purchasers", "revenue")


def promo_vs_baseline(raw: DataFrame, promo_id: str, as_of, days: int = 30) -> DataFrame:
    """Promo period totals and its conversion against events without any promo, in points."""
    cut = parse_instant(as_of) - dt.timedelta(days=days)
    ev = _promo_fields(raw.where(F.col("event_ts") >= instant_lit(cut)))
    pid = F.col("_pp.promo_id")
    group = F.when(pid == promo_id, F.lit("promo")).when(pid.isNull() | (pid == ""), F.lit("base"))
    name = F.col("event_name")
    # Only revenue that is reported is read, so a malformed one elsewhere does no harm.
    rev = strict_decimal(F.when((pid == promo_id) & (name == "purchase_completed"), F.col("_pp.revenue")), MONEY, "revenue")
    per_user = ev.withColumn("_g", group).where(F.col("_g").isNotNull()).groupBy("_g", "user_id").agg(
        F.max(name == "checkout_started").alias("c"), F.max(name == "purchase_completed").alias("p"),
        F.sum(rev).alias("rev"))
    g = F.col("_g")
    row = per_user.agg(
        F.count_if((g == "promo") & F.col("c")).alias("starters"),
        F.count_if((g == "promo") & F.col("p")).alias("purchasers"),
        F.coalesce(F.sum(F.when(g == "promo", F.col("rev"))), F.lit(0)).cast(MONEY_SUM).alias("revenue"),
        F.count_if((g == "base") & F.col("c")).alias("_bs"),
        F.count_if((g == "base") & F.col("p")).alias("_bp"))
    return row.select(
        F.lit(promo_id).alias("promo_id"), "starters", "purchasers", "revenue",
        ratio("purchasers", "starters").alias("promo_conversion"),
        ratio("_bp", "_bs").alias("baseline_conversion")) \
        .withColumn("delta_pp", 100.0 * (F.col("promo_conversion") - F.col("baseline_conversion")))


def hourly_event_mix(raw: DataFrame, as_of, hours: int = 48) -> DataFrame:
    """Events per UTC hour and event name since as_of - hours (no upper bound)."""
    cut = parse_instant(as_of) - dt.timedelta(hours=hours)
    return (raw.where(F.col("event_ts") >= instant_lit(cut))
            .groupBy(utc_hour("event_ts").alias("hour"), "event_name").agg(F.count(F.lit(1)).alias("events")))


def _hour_spine(spark, as_of, hours: int) -> tuple[DataFrame, dt.datetime]:
    """The hours from (as_of - hours) to as_of, both truncated and both included."""
    t = parse_instant(as_of)
    cut = t - dt.timedelta(hours=hours)
    first, last = _hour_floor(cut), _hour_floor(t)
    n = int((last - first) / dt.timedelta(hours=1))
    spine = spark.range(n + 1).select(
        F.timestamp_micros(F.unix_micros(instant_lit(first)) + F.col("id") * 3_600_000_000).alias("hour"))
    return spine, cut


def hourly_gap_fill(raw: DataFrame, event_name: str, as_of, hours: int = 48) -> DataFrame:
    """A dense hourly series of one event's counts, zeros filled in (hours + 1 rows)."""
    spine, cut = _hour_spine(raw.sparkSession, as_of, hours)
    counts = (raw.where((F.col("event_name") == event_name) & (F.col("event_ts") >= instant_lit(cut)))
              .groupBy(utc_hour("event_ts").alias("hour")).agg(F.count(F.lit(1)).alias("events")))
    return spine.join(counts, "hour", "left").select("hour", F.coalesce("events", F.lit(0)).alias("events"))


def first_missing_hour(series: DataFrame) -> DataFrame:
    """The earliest hour of a gap-filled series with no events, and how many such hours."""
    return series.agg(F.min(F.when(F.col("events") == 0, F.col("hour"))).alias("first_missing_hour"),
                      F.count_if(F.col("events") == 0).alias("missing_hours"))


def first_missing_hour_by_event(raw: DataFrame, as_of, hours: int = 48,
                                names: tuple[str, ...] = EVENT_NAMES) -> DataFrame:
    """Per tracked event name: earliest empty recent hour, empty hours and total events."""
    spine, cut = _hour_spine(raw.sparkSession, as_of, hours)
    grid = spine.select(F.explode(F.array(*[F.lit(n) for n in names])).alias("event_name"), "hour")
    counts = (raw.where(F.col("event_name").isin(*names) & (F.col("event_ts") >= instant_lit(cut)))
              .groupBy("event_name", utc_hour("event_ts").alias("hour")).agg(F.count(F.lit(1)).alias("n")))
    j = grid.join(counts, ["event_name", "hour"], "left").withColumn("n", F.coalesce("n", F.lit(0)))
    return j.groupBy("event_name").agg(
        F.min(F.when(F.col("n") == 0, F.col("hour"))).alias("first_missing_hour"),
        F.count_if(F.col("n") == 0).alias("missing_hours"),
        F.sum("n").cast("long").alias("total_events"))


def user_segments(stg: DataFrame, dims=("referrer", "platform", "country")) -> DataFrame:
    """Each user's segment per dimension: greatest non-NULL staged value, else 'unknown'."""
    return stg.groupBy("user_id").agg(*[F.coalesce(F.max(d), F.lit(UNKNOWN)).alias(d) for d in dims])


def segment_rates(stg: DataFrame, day: dt.date, dims=("referrer", "platform", "country")) -> DataFrame:
    """Per dimension and segment: same-day purchasers / checkout starters on ``day`` and the day before.

    A user's segment is taken over their whole history, but only for the
    users active on the two days: their ids filter the events map-side
    (see ``runtime.keep_keys``) before the per-user aggregate.
    """
    before = day - dt.timedelta(days=1)
    lo, hi = _midnight(before), _midnight(day + dt.timedelta(days=1))
    ev = stg.where((F.col("event_ts") >= instant_lit(lo)) & (F.col("event_ts") < instant_lit(hi))
                   & F.col("event_name").isin("checkout_started", "purchase_completed"))
    per_user = ev.groupBy(utc_day("event_ts").alias("d"), "user_id").agg(
        F.max(F.col("event_name") == "checkout_started").alias("c"),
        F.max(F.col("event_name") == "purchase_completed").alias("p"))
    # Segments only for the users active on the two days, picked map-side.
    seg = per_user.join(user_segments(keep_keys(stg, per_user, "user_id"), dims), "user_id", "left")
    long = seg.select("d", "c", "p", F.explode(F.array(*[
        F.struct(F.lit(d).alias("dimension"), F.coalesce(F.col(d), F.lit(UNKNOWN)).alias("segment"))
        for d in dims])).alias("s")).select("d", "c", "p", "s.dimension", "s.segment")
    g = long.groupBy("dimension", "segment").agg(
        F.count_if((F.col("d") == F.lit(before)) & F.col("c")).alias("_cb"),
        F.count_if((F.col("d") == F.lit(before)) & F.col("p")).alias("_pb"),
        F.count_if((F.col("d") == F.lit(day)) & F.col("c")).alias("_cd"),
        F.count_if((F.col("d") == F.lit(day)) & F.col("p")).alias("_pd"))
    return g.select("dimension", "segment", ratio("_pb", "_cb").alias("rate_before"),
                    ratio("_pd", "_cd").alias("rate_day")) \
        .withColumn("delta_pp", 100.0 * (F.col("rate_day") - F.col("rate_before")))


def segment_deltas(stg: DataFrame, day, k: int = 2) -> DataFrame:
    """The ``k`` segments whose purchase-to-checkout ratio moved most from the day before."""
    d = day if isinstance(day, dt.date) else dt.date.fromisoformat(str(day))
    r = segment_rates(stg, d).where(F.col("delta_pp").isNotNull())
    return r.orderBy(F.abs("delta_pp").desc(), F.col("dimension").asc(), F.col("segment").asc()).limit(k)


def incident_triage(raw: DataFrame, as_of, hours: int = 48, event_name: str = "purchase_completed",
                    threshold_hours: float = 24.0) -> DataFrame:
    """A tracking-incident summary: freshness, recent event mix, first missing hour, and a reply.

    Returns (section, item, value) rows; the last row, section 'reply', is a
    stakeholder message composed from the figures above it.
    """
    fresh = freshness_check(raw, as_of, threshold_hours)
    mix = hourly_event_mix(raw, as_of, hours).groupBy("event_name").agg(F.sum("events").alias("events"))
    gap = first_missing_hour(hourly_gap_fill(raw, event_name, as_of, hours))
    ts_fmt = "yyyy-MM-dd HH:mm 'UTC'"
    rows = reduce(lambda a, b: a.unionByName(b), [
        fresh.select(F.lit("freshness").alias("section"), F.lit("status").alias("item"),
                     F.col("status").alias("value")),
        fresh.select(F.lit("freshness").alias("section"), F.lit("lag_hours").alias("item"),
                     format_fixed(F.col("lag_hours"), F.lit(1)).alias("value")),
        mix.select(F.lit("event_mix").alias("section"), F.col("event_name").alias("item"),
                   F.col("events").cast("string").alias("value")),
        gap.select(F.lit("gap").alias("section"), F.lit("first_missing_hour").alias("item"),
                   F.date_format("first_missing_hour", ts_fmt).alias("value")),
        gap.select(F.lit("gap").alias("section"), F.lit("missing_hours").alias("item"),
                   F.col("missing_hours").cast("string").alias("value")),
    ])

    def pick(section: str, item: str):
        return F.max(F.when((F.col("section") == section) & (F.col("item") == item), F.col("value")))

    reply = rows.agg(F.concat(
        F.lit(f"Tracking check at {parse_instant(as_of).strftime('%Y-%m-%d %H:%M')} UTC: freshness "),
        F.coalesce(pick("freshness", "status"), F.lit("unknown")),
        F.lit(" (lag "), F.coalesce(pick("freshness", "lag_hours"), F.lit("n/a")), F.lit("h). "),
        F.when(pick("gap", "first_missing_hour").isNotNull(),
               F.concat(F.lit(f"{event_name} events stopped at "), pick("gap", "first_missing_hour"),
                        F.lit("; "), pick("gap", "missing_hours"),
                        F.lit(f" of the last {hours + 1} hours have none. We are investigating the "
                              f"tracking gap; KPIs for those hours are understated until it is resolved.")))
        .otherwise(F.lit(f"No hour of the last {hours + 1} is missing {event_name} events.")))
        .alias("value")).select(F.lit("reply").alias("section"), F.lit("message").alias("item"), "value")
    return rows.unionByName(reply)


def kpi_change_explanation(stg: DataFrame, raw: DataFrame, as_of, k: int = 2,
                           drop_ratio: float = 0.5, min_hour_purchases: int = 3) -> DataFrame:
    """Why the 24-hour conversion of the day before ``as_of`` changed, per arm.

    data_issue is true when that day's raw events fall below ``drop_ratio`` of
    the day before, or when some hour of that day has no purchase event while
    the same hour of the day before had at least ``min_hour_purchases`` (a
    tracking gap rather than a real drop). moving_stage is the funnel stage
    whose ratio moved more (exposure_to_checkout or checkout_to_purchase), and
    top_segments lists the ``k`` segments whose ratio moved most.
    """
    day = utc_date_of(as_of) - dt.timedelta(days=1)
    snap = kpi_snapshot(stg, _midnight(day), days=1)
    dod = day_over_day(snap).where(F.col("event_day") == F.lit(day))
    lo, hi = _midnight(day - dt.timedelta(days=1)), _midnight(day + dt.timedelta(days=1))
    ev = raw.where((F.col("event_ts") >= instant_lit(lo)) & (F.col("event_ts") < instant_lit(hi)))
    on_day = utc_day("event_ts") == F.lit(day)
    hour_of_day = F.hour(utc_hour("event_ts"))
    purchase = F.col("event_name") == "purchase_completed"
    hourly = ev.groupBy(hour_of_day.alias("h")).agg(
        F.count_if(on_day).alias("n_day"), F.count_if(~on_day).alias("n_before"),
        F.count_if(on_day & purchase).alias("p_day"), F.count_if(~on_day & purchase).alias("p_before"))
    # Hours of the day with no row at all also count when the day before had purchases.
    checks = hourly.agg(
        F.sum("n_day").alias("raw_day"), F.sum("n_before").alias("raw_before"),
        F.count_if((F.col("p_day") == 0) & (F.col("p_before") >= min_hour_purchases)).alias("gap_hours")) \
        .withColumn("event_day", F.lit(day))
    segs = segment_deltas(stg, day, k).agg(F.concat_ws("; ", F.collect_list(F.concat(
        F.col("dimension"), F.lit("="), F.col("segment"), F.lit(" ("),
        format_fixed(F.col("delta_pp"), F.lit(1)), F.lit(" pp)")))).alias("top_segments")) \
        .withColumn("event_day", F.lit(day))
    j = dod.join(checks, "event_day", "left").join(segs, "event_day", "left")
    data_issue = (F.coalesce(F.col("gap_hours"), F.lit(0)) > 0) | \
        (F.col("raw_day") < F.lit(drop_ratio) * F.col("raw_before"))
    a, b = F.abs("delta_exposure_to_checkout_pp"), F.abs("delta_checkout_to_purchase_pp")
    stage = F.when(a.isNull() & b.isNull(), F.lit(None)).when(b.isNull() | (a > b), F.lit("exposure_to_checkout")) \
        .otherwise(F.lit("checkout_to_purchase"))
    return j.select("event_day", "variant", "delta_conversion_pp", stage.alias("moving_stage"),
                    F.coalesce(data_issue, F.lit(False)).alias("data_issue"),
                    F.col("gap_hours").cast("long").alias("tracking_gap_hours"),
                    F.col("raw_day").cast("long").alias("raw_day"),
                    F.col("raw_before").cast("long").alias("raw_before"), "top_segments")


_STG = [("stage_events", STAGE_EVENTS_SQL)]

KPI_SNAPSHOT_VIEW = """
WITH s AS (SELECT CAST(timezone('UTC', event_ts) AS DATE) AS event_day, coalesce(variant, 'unknown') AS variant,
                  user_id, event_name, revenue FROM stage_events),
k AS (SELECT event_day, variant, count(DISTINCT user_id) AS users_exposed,
             count(DISTINCT user_id) FILTER (WHERE event_name = 'purchase_completed') AS users_purchased,
             CAST(coalesce(sum(revenue) FILTER (WHERE event_name = 'purchase_completed'), 0) AS DECIMAL(28,4)) AS revenue
      FROM s GROUP BY 1, 2)
SELECT c.event_day, c.variant, k.users_exposed, c.users_started_checkout, k.users_purchased,
       c.checkout_to_purchase_rate_24h, k.revenue
FROM conversion_daily c LEFT JOIN k USING (event_day, variant)
WHERE c.event_day >= DATE '{start}'
"""

KPI_SNAPSHOT_SQL = with_views(CONVERSION_VIEWS, KPI_SNAPSHOT_VIEW.format(start="2025-04-21"))

FUNNEL_STAGE_RATES_SQL = with_views(CONVERSION_VIEWS + [("kpi_snapshot", KPI_SNAPSHOT_VIEW.format(start="2025-04-16"))], """
SELECT event_day, variant, users_exposed, users_started_checkout, users_purchased,
       CASE WHEN users_exposed = 0 THEN NULL ELSE users_started_checkout::DOUBLE / users_exposed END AS exposure_to_checkout,
       CASE WHEN users_started_checkout = 0 THEN NULL ELSE users_purchased::DOUBLE / users_started_checkout END AS checkout_to_purchase
FROM kpi_snapshot
""")

VARIANT_COVERAGE_SQL = with_views(CONVERSION_VIEWS, """
SELECT event_day, count(DISTINCT variant) AS variants FROM conversion_daily
WHERE event_day >= DATE '2025-04-16' GROUP BY 1
""")

RAW_VS_MART_SQL = with_views(CONVERSION_VIEWS + [("kpi_snapshot", KPI_SNAPSHOT_VIEW.format(start="2025-04-21"))], """
WITH r AS (SELECT CAST(timezone('UTC', event_ts) AS DATE) AS day, count(*) AS raw_events FROM event_store
           WHERE event_ts >= TIMESTAMPTZ '2025-04-21 00:00:00+00' GROUP BY 1),
e AS (SELECT event_day AS day, sum(users_exposed)::BIGINT AS exposed FROM kpi_snapshot GROUP BY 1)
SELECT coalesce(r.day, e.day) AS day, r.raw_events, e.exposed FROM r FULL JOIN e ON r.day = e.day
""")

PROMO_PERFORMANCE_SQL = """
WITH t AS (SELECT CAST(timezone('UTC', event_ts) AS DATE) AS day, user_id, event_name,
                  CAST(NULLIF(json_extract_string(properties, '$.revenue'), '') AS DECIMAL(18,4)) AS revenue
           FROM event_store WHERE event_ts >= TIMESTAMPTZ '2025-03-24 00:00:00+00'
             AND json_extract_string(properties, '$.promo_id') = 'SPRINGDROP')
SELECT day, 'SPRINGDROP' AS promo_id,
       count(DISTINCT user_id) FILTER (WHERE event_name = 'product_view') AS viewers,
       count(DISTINCT user_id) FILTER (WHERE event_name = 'checkout_started') AS checkout_starters,
       count(DISTINCT user_id) FILTER (WHERE event_name = 'purchase_completed') AS purchasers,
       CAST(coalesce(sum(revenue) FILTER (WHERE event_name = 'purchase_completed'), 0) AS DECIMAL(28,4)) AS revenue
FROM t GROUP BY day
"""

PROMO_VS_BASELINE_SQL = """
WITH t AS (SELECT user_id, event_name, json_extract_string(properties, '$.promo_id') AS pid,
                  CAST(NULLIF(json_extract_string(properties, '$.revenue'), '') AS DECIMAL(18,4)) AS revenue
           FROM event_store WHERE event_ts >= TIMESTAMPTZ '2025-03-24 00:00:00+00'),
g AS (SELECT *, CASE WHEN pid = 'SPRINGDROP' THEN 'promo' WHEN pid IS NULL OR pid = '' THEN 'base' END AS grp FROM t),
a AS (SELECT count(DISTINCT user_id) FILTER (WHERE grp = 'promo' AND event_name = 'checkout_started') AS ps,
             count(DISTINCT user_id) FILTER (WHERE grp = 'promo' AND event_name = 'purchase_completed') AS pp,
             CAST(coalesce(sum(revenue) FILTER (WHERE grp = 'promo' AND event_name = 'purchase_completed'), 0) AS DECIMAL(28,4)) AS rev,
             count(DISTINCT user_id) FILTER (WHERE grp = 'base' AND event_name = 'checkout_started') AS bs,
             count(DISTINCT user_id) FILTER (WHERE grp = 'base' AND event_name = 'purchase_completed') AS bp
      FROM g)
SELECT 'SPRINGDROP' AS promo_id, ps AS starters, pp AS purchasers, rev AS revenue,
       CASE WHEN ps = 0 THEN NULL ELSE pp::DOUBLE / ps END AS promo_conversion,
       CASE WHEN bs = 0 THEN NULL ELSE bp::DOUBLE / bs END AS baseline_conversion,
       100 * ((CASE WHEN ps = 0 THEN NULL ELSE pp::DOUBLE / ps END) - (CASE WHEN bs = 0 THEN NULL ELSE bp::DOUBLE / bs END)) AS delta_pp
FROM a
"""

HOURLY_EVENT_MIX_SQL = """
SELECT date_trunc('hour', timezone('UTC', event_ts)) AS hour, event_name, count(*) AS events
FROM event_store WHERE event_ts >= TIMESTAMPTZ '2025-04-15 00:00:00+00' GROUP BY 1, 2
"""

HOURLY_GAP_FILL_SQL = """
WITH h AS (SELECT unnest(generate_series(TIMESTAMP '2025-04-15 00:00:00', TIMESTAMP '2025-04-17 00:00:00',
                                         INTERVAL 1 HOUR)) AS hour),
c AS (SELECT date_trunc('hour', timezone('UTC', event_ts)) AS hour, count(*) AS events FROM event_store
      WHERE event_name = 'purchase_completed' AND event_ts >= TIMESTAMPTZ '2025-04-15 00:00:00+00' GROUP BY 1)
SELECT h.hour, coalesce(c.events, 0) AS events FROM h LEFT JOIN c USING (hour)
"""

FIRST_MISSING_HOUR_SQL = "SELECT min(hour) FILTER (WHERE events = 0) AS first_missing_hour, " \
    "count(*) FILTER (WHERE events = 0) AS missing_hours FROM (" + HOURLY_GAP_FILL_SQL + ")"

DAY_OVER_DAY_SQL = with_views(CONVERSION_VIEWS + [("kpi_snapshot", KPI_SNAPSHOT_VIEW.format(start="2025-04-16"))], """
WITH f AS (SELECT *, CASE WHEN users_exposed = 0 THEN NULL ELSE users_started_checkout::DOUBLE / users_exposed END AS e2c,
                  CASE WHEN users_started_checkout = 0 THEN NULL ELSE users_purchased::DOUBLE / users_started_checkout END AS c2p
           FROM kpi_snapshot)
SELECT a.event_day, a.variant,
       100 * (a.checkout_to_purchase_rate_24h - b.checkout_to_purchase_rate_24h) AS delta_conversion_pp,
       100 * (a.e2c - b.e2c) AS delta_exposure_to_checkout_pp,
       100 * (a.c2p - b.c2p) AS delta_checkout_to_purchase_pp,
       CAST(a.revenue - b.revenue AS DECIMAL(29,4)) AS delta_revenue
FROM f a LEFT JOIN f b ON b.variant = a.variant AND b.event_day = a.event_day - 1
""")

FIRST_MISSING_HOUR_BY_EVENT_SQL = """
WITH h AS (SELECT unnest(generate_series(TIMESTAMP '2025-04-15 00:00:00', TIMESTAMP '2025-04-17 00:00:00',
                                         INTERVAL 1 HOUR)) AS hour),
n AS (SELECT unnest(['app_open', 'signup_started', 'signup_completed', 'product_view', 'add_to_cart',
                     'checkout_started', 'purchase_completed']) AS event_name),
c AS (SELECT event_name, date_trunc('hour', timezone('UTC', event_ts)) AS hour, count(*) AS k FROM event_store
      WHERE event_ts >= TIMESTAMPTZ '2025-04-15 00:00:00+00' GROUP BY 1, 2),
g AS (SELECT n.event_name, h.hour, coalesce(c.k, 0) AS k FROM n CROSS JOIN h LEFT JOIN c USING (event_name, hour))
SELECT event_name, min(hour) FILTER (WHERE k = 0) AS first_missing_hour, count(*) FILTER (WHERE k = 0) AS missing_hours,
       sum(k)::BIGINT AS total_events
FROM g GROUP BY event_name
"""

SEGMENT_DELTAS_SQL = with_views([("stage_events", STAGE_EVENTS_SQL)], """
WITH seg AS (SELECT user_id, coalesce(max(referrer), 'unknown') AS referrer, coalesce(max(platform), 'unknown') AS platform,
                    coalesce(max(country), 'unknown') AS country FROM stage_events GROUP BY user_id),
ev AS (SELECT CAST(timezone('UTC', event_ts) AS DATE) AS d, user_id, event_name FROM stage_events
       WHERE event_name IN ('checkout_started', 'purchase_completed')
         AND CAST(timezone('UTC', event_ts) AS DATE) IN (DATE '2025-04-21', DATE '2025-04-22')),
l AS (SELECT ev.d, ev.user_id, ev.event_name, s.dim, s.segment FROM ev JOIN (
        SELECT user_id, 'referrer' AS dim, referrer AS segment FROM seg UNION ALL
        SELECT user_id, 'platform', platform FROM seg UNION ALL
        SELECT user_id, 'country', country FROM seg) s USING (user_id)),
r AS (SELECT dim AS dimension, segment,
        CASE WHEN count(DISTINCT user_id) FILTER (WHERE d = DATE '2025-04-21' AND event_name = 'checkout_started') = 0 THEN NULL
             ELSE (count(DISTINCT user_id) FILTER (WHERE d = DATE '2025-04-21' AND event_name = 'purchase_completed'))::DOUBLE
                  / count(DISTINCT user_id) FILTER (WHERE d = DATE '2025-04-21' AND event_name = 'checkout_started') END AS rate_before,
        CASE WHEN count(DISTINCT user_id) FILTER (WHERE d = DATE '2025-04-22' AND event_name = 'checkout_started') = 0 THEN NULL
             ELSE (count(DISTINCT user_id) FILTER (WHERE d = DATE '2025-04-22' AND event_name = 'purchase_completed'))::DOUBLE
                  / count(DISTINCT user_id) FILTER (WHERE d = DATE '2025-04-22' AND event_name = 'checkout_started') END AS rate_day
      FROM l GROUP BY 1, 2)
SELECT dimension, segment, rate_before, rate_day, 100 * (rate_day - rate_before) AS delta_pp FROM r
WHERE rate_day - rate_before IS NOT NULL
ORDER BY abs(rate_day - rate_before) DESC, dimension, segment LIMIT 2
""")
