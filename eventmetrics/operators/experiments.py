"""Experiment read-outs: pooled conversion, Wald interval, order-value guardrail, verdict.

Every read-out reduces its inputs to per-arm sums with one aggregate (grouped
by the read-out's keys, if any) and derives the statistics as column
arithmetic on that row: no driver-side math and no cross joins.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventmetrics.functions.columns import first_day_on_or_after, nullif_empty, parse_instant, utc_day
from eventmetrics.functions.sqltext import with_views
from eventmetrics.functions.stats import (chi2_1dof_upper_tail, pooled_rate, relative_change, verdict,
                                          wald_interval)
from eventmetrics.operators.kpis import CONVERSION_VIEWS
from eventmetrics.operators.staging import ORDER_FACTS_SQL, STAGE_EVENTS_SQL
from eventmetrics.runtime import cut_lineage
from eventmetrics.schemas import ARMS, CONTROL, MONEY_SUM, TREATMENT

UPLIFT_COLUMNS = ["n_control", "x_control", "p_control", "n_treatment", "x_treatment", "p_treatment",
                  "diff", "ci_low", "ci_high", "relative_uplift"]
GUARDRAIL_COLUMNS = ["control_aov", "treatment_aov", "aov_change", "breached"]


def variant_totals(conv: DataFrame) -> DataFrame:
    """Per arm: summed starters (user-days) and converters over all days, and the pooled rate."""
    return (conv.where(F.col("variant").isin(*ARMS)).groupBy("variant").agg(
        F.sum("users_started_checkout").cast("long").alias("n"),
        F.sum("users_purchased_24h").cast("long").alias("x"))
        .withColumn("p", pooled_rate("x", "n")))


def arm_sums(conv: DataFrame | None, orders: DataFrame | None, keys: tuple[str, ...] = ()) -> DataFrame:
    """One row per key (one row overall without keys) of per-arm conversion and revenue sums.

    Conversion rows contribute starters/converters; order rows contribute the
    non-NULL revenue sum and count. Both go through a single union + aggregate.
    """
    parts = []
    if conv is not None:
        parts.append(conv.where(F.col("variant").isin(*ARMS)).select(
            *keys, "variant",
            F.col("users_started_checkout").cast("long").alias("_n"),
            F.col("users_purchased_24h").cast("long").alias("_x"),
            F.lit(None).cast(MONEY_SUM).alias("_rev"),
            F.lit(0).cast("long").alias("_rev_n")))
    if orders is not None:
        parts.append(orders.where(F.col("variant").isin(*ARMS)).select(
            *keys, "variant",
            F.lit(0).cast("long").alias("_n"), F.lit(0).cast("long").alias("_x"),
            F.col("revenue").cast(MONEY_SUM).alias("_rev"),
            F.col("revenue").isNotNull().cast("long").alias("_rev_n")))
    u = parts[0]
    for p in parts[1:]:
        u = u.unionByName(p)
    v = F.col("variant")
    aggs = []
    for arm, tag in ((CONTROL, "c"), (TREATMENT, "t")):
        aggs += [
            F.coalesce(F.sum(F.when(v == arm, F.col("_n"))), F.lit(0)).cast("long").alias(f"n_{tag}"),
            F.coalesce(F.sum(F.when(v == arm, F.col("_x"))), F.lit(0)).cast("long").alias(f"x_{tag}"),
            F.sum(F.when(v == arm, F.col("_rev"))).alias(f"rev_{tag}"),
            F.coalesce(F.sum(F.when(v == arm, F.col("_rev_n"))), F.lit(0)).cast("long").alias(f"rev_n_{tag}"),
        ]
    return (u.groupBy(*keys).agg(*aggs)) if keys else u.agg(*aggs)


def uplift_columns(z: float = 1.96) -> list:
    n1, x1, n2, x2 = F.col("n_c"), F.col("x_c"), F.col("n_t"), F.col("x_t")
    p1, p2 = pooled_rate(x1, n1), pooled_rate(x2, n2)
    diff, low, high = wald_interval(p1, n1, p2, n2, z)
    return [n1.alias("n_control"), x1.alias("x_control"), p1.alias("p_control"),
            n2.alias("n_treatment"), x2.alias("x_treatment"), p2.alias("p_treatment"),
            diff.alias("diff"), low.alias("ci_low"), high.alias("ci_high"),
            F.when(p1 > 0, diff / p1).alias("relative_uplift")]


def _aov(tag: str):
    return F.when(F.col(f"rev_n_{tag}") > 0,
                  F.col(f"rev_{tag}").cast("double") / F.col(f"rev_n_{tag}").cast("double"))


def guardrail_columns(tolerance: float = 0.02) -> list:
    c, t = _aov("c"), _aov("t")
    change = relative_change(t, c)
    return [c.alias("control_aov"), t.alias("treatment_aov"), change.alias("aov_change"),
            F.coalesce(change < -tolerance, F.lit(False)).alias("breached")]


def decision(sums: DataFrame, keys: tuple[str, ...] = (), z: float = 1.96,
             tolerance: float = 0.02) -> DataFrame:
    """Uplift, interval, guardrail and verdict from per-arm sums (see ``arm_sums``)."""
    step = sums.select(*keys, *uplift_columns(z), *guardrail_columns(tolerance))
    return step.withColumn("verdict", verdict(F.col("ci_low"), F.col("breached")))


def uplift_ci(conv: DataFrame, z: float = 1.96) -> DataFrame:
    """Treatment minus control 24-hour conversion with its Wald interval; one row."""
    return arm_sums(conv, None).select(*uplift_columns(z))


def aov_by_variant(orders: DataFrame) -> DataFrame:
    """Mean non-NULL order value and order rows per arm over all time."""
    return (orders.where(F.col("variant").isin(*ARMS)).groupBy("variant").agg(
        F.sum("revenue").alias("_s"), F.count("revenue").alias("_k"), F.count(F.lit(1)).alias("orders"))
        .select("variant", F.when(F.col("_k") > 0, F.col("_s").cast("double") / F.col("_k")).alias("aov"),
                "orders"))


def aov_guardrail(orders: DataFrame, tolerance: float = 0.02) -> DataFrame:
    """Relative order-value change, treatment vs control; breached strictly below -tolerance."""
    return arm_sums(None, orders).select(*guardrail_columns(tolerance))


def ship_decision(conv: DataFrame, orders: DataFrame, z: float = 1.96, tolerance: float = 0.02) -> DataFrame:
    """SHIP, HOLD or INSUFFICIENT from the conversion interval and the order-value guardrail."""
    return decision(arm_sums(conv, orders), (), z, tolerance)


def trailing_window(conv: DataFrame, as_of: str | dt.datetime, days: int = 30) -> DataFrame:
    """Conversion rows whose day (as midnight UTC) is at or after as_of - days; no upper bound."""
    cutoff = parse_instant(as_of) - dt.timedelta(days=days)
    return conv.where(F.col("event_day") >= F.lit(first_day_on_or_after(cutoff)))


def windowed_readout(conv: DataFrame, as_of: str | dt.datetime, days: int = 30, z: float = 1.96) -> DataFrame:
    return uplift_ci(trailing_window(conv, as_of, days), z)


def daily_rate_pivot(conv: DataFrame, as_of: str | dt.datetime, days: int = 30) -> DataFrame:
    """One row per day of the window with the control, treatment and unknown rates side by side."""
    w = trailing_window(conv, as_of, days)
    rate = F.col("checkout_to_purchase_rate_24h")
    return w.groupBy("event_day").agg(
        *[F.max(F.when(F.col("variant") == label, rate)).alias(label)
          for label in ("control", "treatment", "unknown")])


def cumulative_readout_by_day(conv: DataFrame, orders: DataFrame, z: float = 1.96,
                              tolerance: float = 0.02) -> DataFrame:
    """The decision as it stood at the end of each conversion day, from data up to that day.

    Daily per-arm sums (one row per calendar day) are accumulated with a
    running window over the day axis; that table is bounded by the calendar,
    not by event volume.
    """
    conv = cut_lineage(conv)  # both daily tables are read several times below
    daily_conv = arm_sums(conv, None, ("event_day",))
    daily_orders = cut_lineage(arm_sums(None, orders.withColumn("event_day", utc_day("order_ts")), ("event_day",)))
    conv_cols = ["n_c", "x_c", "n_t", "x_t"]
    rev_cols = ["rev_c", "rev_n_c", "rev_t", "rev_n_t"]
    # The day axis is every conversion day (any label) and every order day, so a
    # day whose rows carry only non-arm labels still gets its read-out.
    axis = conv.select("event_day").unionByName(daily_orders.select("event_day")).distinct()
    days = (axis.join(daily_conv.select("event_day", *conv_cols), "event_day", "left")
            .join(daily_orders.select("event_day", *rev_cols), "event_day", "left"))
    running = Window.orderBy("event_day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = days.select("event_day", *[F.sum(F.coalesce(F.col(c), F.lit(0))).over(running).alias(c)
                                     for c in conv_cols + ["rev_n_c", "rev_n_t"]],
                      *[F.sum(F.col(c)).over(running).alias(c) for c in ("rev_c", "rev_t")])
    conv_days = conv.select("event_day").distinct()
    out = decision(cum.join(conv_days, "event_day", "inner"), ("event_day",), z, tolerance)
    return out.select("event_day", "n_control", "x_control", "n_treatment", "x_treatment",
                      "diff", "ci_low", "ci_high", "aov_change", "verdict")


def experiment_decisions_all(per_experiment_conv: DataFrame, orders: DataFrame, catalog: DataFrame,
                             z: float = 1.96, tolerance: float = 0.02) -> DataFrame:
    """The ship decision of every catalogued experiment from events tagged with its key only."""
    sums = arm_sums(per_experiment_conv, orders, ("experiment_key",))
    keyed = catalog.select("experiment_key").join(sums, "experiment_key", "left")
    filled = keyed.select("experiment_key", *[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in
                                              ("n_c", "x_c", "n_t", "x_t", "rev_n_c", "rev_n_t")],
                          "rev_c", "rev_t")
    out = decision(filled, ("experiment_key",), z, tolerance)
    return out.select("experiment_key", "n_control", "x_control", "n_treatment", "x_treatment",
                      "diff", "ci_low", "ci_high", "aov_change", "verdict")


def assign_variants(users: DataFrame, experiment_key: str, share: float = 0.5) -> DataFrame:
    """Deterministic arm per user from the MD5 of 'key:user_id', independent of partitioning.

    The first 8 hex digits of the digest, read as an unsigned 32-bit number,
    are compared with share * 2^32.
    """
    h = F.conv(F.substring(F.md5(F.concat(F.lit(experiment_key + ":"), F.col("user_id"))), 1, 8), 16, 10)
    bucket = h.cast("long")
    return (users.select("user_id").distinct()
            .select("user_id", F.lit(experiment_key).alias("experiment_key"),
                    F.when(bucket < F.lit(share * 2 ** 32), F.lit(TREATMENT)).otherwise(F.lit(CONTROL))
                    .alias("variant")))


def exposure_outside_window(raw: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per experiment key seen in events: catalogued or not, events before its start / after its end."""
    cat = catalog.select("experiment_key", "start_ts", "end_ts", F.lit(True).alias("_cat"))
    tagged = raw.where(F.col("experiment_key").isNotNull()).select("experiment_key", "user_id", "event_ts")
    j = tagged.join(cat, "experiment_key", "left")
    per_user = j.groupBy("experiment_key", "user_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(F.col("event_ts") < F.col("start_ts"), F.lit(1))).alias("before"),
        F.count(F.when(F.col("event_ts") >= F.col("end_ts"), F.lit(1))).alias("after"),
        F.max(F.coalesce("_cat", F.lit(False))).alias("_cat"))
    out = per_user.groupBy("experiment_key").agg(
        F.max("_cat").alias("in_catalog"),
        F.sum("n").cast("long").alias("events"),
        F.count(F.lit(1)).alias("users"),
        F.sum("before").cast("long").alias("_before"),
        F.sum("after").cast("long").alias("_after"))
    return out.select("experiment_key", "in_catalog", "events", "users",
                      F.when(F.col("in_catalog"), F.col("_before")).alias("events_before_start"),
                      F.when(F.col("in_catalog"), F.col("_after")).alias("events_after_end"))


def users_in_both_arms(raw: DataFrame) -> DataFrame:
    """Users whose events carry two or more distinct arm labels within one experiment."""
    label = nullif_empty("variant")
    tagged = raw.where(F.col("experiment_key").isNotNull() & label.isNotNull()) \
        .select("user_id", "experiment_key", label.alias("label"))
    per_label = tagged.groupBy("user_id", "experiment_key", "label").agg(F.count(F.lit(1)).alias("n"))
    out = per_label.groupBy("user_id", "experiment_key").agg(
        F.array_sort(F.collect_list("label")).alias("variants"),
        F.sum("n").cast("long").alias("events"))
    return out.where(F.size("variants") >= 2)


def sample_ratio_check(raw: DataFrame, catalog: DataFrame, alpha: float = 0.001) -> DataFrame:
    """Chi-square test of each catalogued experiment's user split against its treatment share."""
    per_user = (raw.where(F.col("experiment_key").isNotNull())
                .groupBy("experiment_key", "user_id").agg(F.max(nullif_empty("variant")).alias("label")))
    counts = per_user.groupBy("experiment_key").agg(
        F.count(F.when(F.col("label") == CONTROL, F.lit(1))).alias("users_control"),
        F.count(F.when(F.col("label") == TREATMENT, F.lit(1))).alias("users_treatment"))
    j = catalog.select("experiment_key", "treatment_share").join(counts, "experiment_key", "left")
    c = F.coalesce("users_control", F.lit(0)).cast("long")
    t = F.coalesce("users_treatment", F.lit(0)).cast("long")
    n = (c + t).cast("double")
    s = F.col("treatment_share")
    exp_t, exp_c = s * n, (F.lit(1.0) - s) * n
    chi = F.when((n > 0) & (exp_t > 0) & (exp_c > 0),
                 (t - exp_t) * (t - exp_t) / exp_t + (c - exp_c) * (c - exp_c) / exp_c)
    step = j.select("experiment_key", c.alias("users_control"), t.alias("users_treatment"),
                    chi.alias("chi_square"))
    p = chi2_1dof_upper_tail(F.col("chi_square"))
    return (step.withColumn("p_value", F.when(F.col("chi_square").isNotNull(), p))
            .withColumn("mismatch", F.when(F.col("p_value").isNotNull(), F.col("p_value") < alpha)))


# Reference SQL (DuckDB).
VARIANT_TOTALS_SQL = with_views(CONVERSION_VIEWS, """
SELECT variant, sum(users_started_checkout)::BIGINT AS n, sum(users_purchased_24h)::BIGINT AS x,
       CASE WHEN sum(users_started_checkout) = 0 THEN 0.0
            ELSE sum(users_purchased_24h)::DOUBLE / sum(users_started_checkout) END AS p
FROM conversion_daily WHERE variant IN ('control', 'treatment') GROUP BY variant
""")

_UPLIFT_BODY = """
WITH t AS (SELECT
  coalesce(sum(users_started_checkout) FILTER (WHERE variant = 'control'), 0)::BIGINT AS n1,
  coalesce(sum(users_purchased_24h) FILTER (WHERE variant = 'control'), 0)::BIGINT AS x1,
  coalesce(sum(users_started_checkout) FILTER (WHERE variant = 'treatment'), 0)::BIGINT AS n2,
  coalesce(sum(users_purchased_24h) FILTER (WHERE variant = 'treatment'), 0)::BIGINT AS x2
  FROM conversion_daily {where}),
r AS (SELECT *, CASE WHEN n1 > 0 THEN x1::DOUBLE / n1 ELSE 0.0 END AS p1,
                CASE WHEN n2 > 0 THEN x2::DOUBLE / n2 ELSE 0.0 END AS p2 FROM t)
SELECT n1 AS n_control, x1 AS x_control, p1 AS p_control, n2 AS n_treatment, x2 AS x_treatment,
       p2 AS p_treatment, p2 - p1 AS diff,
       CASE WHEN n1 > 0 AND n2 > 0 THEN p2 - p1 - 1.96 * sqrt(p1 * (1 - p1) / n1 + p2 * (1 - p2) / n2) END AS ci_low,
       CASE WHEN n1 > 0 AND n2 > 0 THEN p2 - p1 + 1.96 * sqrt(p1 * (1 - p1) / n1 + p2 * (1 - p2) / n2) END AS ci_high,
       CASE WHEN p1 > 0 THEN (p2 - p1) / p1 END AS relative_uplift
FROM r
"""

UPLIFT_CI_SQL = with_views(CONVERSION_VIEWS, _UPLIFT_BODY.format(where=""))

WINDOWED_READOUT_SQL = with_views(CONVERSION_VIEWS, _UPLIFT_BODY.format(
    where="WHERE event_day::TIMESTAMP >= TIMESTAMP '2025-04-28 00:00:00' - INTERVAL 30 DAY"))

_ORDER_VIEWS = [("stage_events", STAGE_EVENTS_SQL), ("order_facts", ORDER_FACTS_SQL)]

AOV_BY_VARIANT_SQL = with_views(_ORDER_VIEWS, """
SELECT variant, avg(revenue::DOUBLE) AS aov, count(*) AS orders
FROM order_facts WHERE variant IN ('control', 'treatment') GROUP BY variant
""")

AOV_GUARDRAIL_SQL = with_views(_ORDER_VIEWS, """
WITH a AS (SELECT avg(revenue::DOUBLE) FILTER (WHERE variant = 'control') AS c,
                  avg(revenue::DOUBLE) FILTER (WHERE variant = 'treatment') AS t FROM order_facts)
SELECT c AS control_aov, t AS treatment_aov,
       CASE WHEN c <> 0 THEN (t - c) / c END AS aov_change,
       coalesce(CASE WHEN c <> 0 THEN (t - c) / c END < -0.02, false) AS breached
FROM a
""")

DAILY_RATE_PIVOT_SQL = with_views(CONVERSION_VIEWS, """
SELECT event_day,
       max(checkout_to_purchase_rate_24h) FILTER (WHERE variant = 'control') AS control,
       max(checkout_to_purchase_rate_24h) FILTER (WHERE variant = 'treatment') AS treatment,
       max(checkout_to_purchase_rate_24h) FILTER (WHERE variant = 'unknown') AS unknown
FROM conversion_daily
WHERE event_day::TIMESTAMP >= TIMESTAMP '2025-04-28 00:00:00' - INTERVAL 30 DAY
GROUP BY event_day
""")

ASSIGN_VARIANTS_SQL = """
SELECT user_id, 'new_checkout' AS experiment_key,
       CASE WHEN ('0x' || substr(md5('new_checkout:' || user_id), 1, 8))::UBIGINT < 0.5 * 4294967296
            THEN 'treatment' ELSE 'control' END AS variant
FROM (SELECT DISTINCT user_id FROM event_store)
"""

EXPOSURE_OUTSIDE_WINDOW_SQL = """
SELECT e.experiment_key, bool_or(c.experiment_key IS NOT NULL) AS in_catalog, count(*) AS events,
       count(DISTINCT e.user_id) AS users,
       CASE WHEN bool_or(c.experiment_key IS NOT NULL) THEN count(*) FILTER (WHERE e.event_ts < c.start_ts) END
         AS events_before_start,
       CASE WHEN bool_or(c.experiment_key IS NOT NULL) THEN count(*) FILTER (WHERE e.event_ts >= c.end_ts) END
         AS events_after_end
FROM event_store e LEFT JOIN experiment_catalog c ON c.experiment_key = e.experiment_key
WHERE e.experiment_key IS NOT NULL GROUP BY e.experiment_key
"""

USERS_IN_BOTH_ARMS_SQL = """
SELECT user_id, experiment_key, list_sort(list(DISTINCT v)) AS variants, count(*) AS events
FROM (SELECT user_id, experiment_key, NULLIF(variant, '') AS v FROM event_store)
WHERE experiment_key IS NOT NULL AND v IS NOT NULL
GROUP BY 1, 2 HAVING count(DISTINCT v) >= 2
"""


def experiment_exposure_daily(raw: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per catalogued experiment, day and arm: users first exposed that day and exposed so far.

    A user's exposure is their first event tagged with the key (exact) in an
    arm (variant, '' as NULL, NULL as 'unknown'). The running total is a sum
    over the days of one (experiment, arm): bounded by the calendar.
    """
    label = F.coalesce(nullif_empty("variant"), F.lit("unknown"))
    firsts = (raw.where(F.col("experiment_key").isNotNull())
              .groupBy("experiment_key", label.alias("variant"), "user_id")
              .agg(F.min("event_ts").alias("first_ts")))
    keyed = firsts.join(catalog.select("experiment_key"), "experiment_key", "left_semi")
    daily = keyed.groupBy("experiment_key", utc_day("first_ts").alias("exposure_day"), "variant") \
        .agg(F.count(F.lit(1)).alias("new_users"))
    w = Window.partitionBy("experiment_key", "variant").orderBy("exposure_day") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.withColumn("cumulative_users", F.sum("new_users").over(w).cast("long"))


def arpu_by_variant(raw: DataFrame, orders: DataFrame) -> DataFrame:
    """Revenue per exposed user per arm: exposed users (any event), buyers, revenue, ARPU.

    A revenue-per-user guardrail complements the order-value guardrail: it
    moves when either conversion or basket size moves.
    """
    exposed = (raw.where(nullif_empty("variant").isin(*ARMS))
               .groupBy(F.col("variant"), "user_id").agg(F.count(F.lit(1)).alias("_n"))
               .groupBy("variant").agg(F.count(F.lit(1)).alias("exposed_users")))
    rev = (orders.where(F.col("variant").isin(*ARMS)).groupBy("variant", "user_id")
           .agg(F.sum("revenue").alias("_r"))
           .groupBy("variant").agg(F.count(F.lit(1)).alias("buyers"), F.sum("_r").cast(MONEY_SUM).alias("revenue")))
    j = exposed.join(rev, "variant", "left")
    return j.select("variant", "exposed_users", F.coalesce("buyers", F.lit(0)).alias("buyers"),
                    F.coalesce("revenue", F.lit(0).cast(MONEY_SUM)).alias("revenue"),
                    F.when(F.col("exposed_users") > 0,
                           F.coalesce("revenue", F.lit(0)).cast("double") / F.col("exposed_users")).alias("arpu"))


EXPERIMENT_EXPOSURE_DAILY_SQL = """
WITH f AS (SELECT experiment_key, coalesce(NULLIF(variant, ''), 'unknown') AS variant, user_id,
                  min(event_ts) AS first_ts
           FROM event_store WHERE experiment_key IS NOT NULL GROUP BY 1, 2, 3),
d AS (SELECT experiment_key, CAST(timezone('UTC', first_ts) AS DATE) AS exposure_day, variant, count(*) AS new_users
      FROM f WHERE experiment_key IN (SELECT experiment_key FROM experiment_catalog) GROUP BY 1, 2, 3)
SELECT *, sum(new_users) OVER (PARTITION BY experiment_key, variant ORDER BY exposure_day)::BIGINT AS cumulative_users
FROM d
"""

ARPU_BY_VARIANT_SQL = with_views(_ORDER_VIEWS, """
WITH e AS (SELECT variant, count(DISTINCT user_id) AS exposed_users FROM event_store
           WHERE variant IN ('control', 'treatment') GROUP BY 1),
r AS (SELECT variant, count(DISTINCT user_id) AS buyers, CAST(sum(revenue) AS DECIMAL(28,4)) AS revenue
      FROM order_facts WHERE variant IN ('control', 'treatment') GROUP BY 1)
SELECT e.variant, e.exposed_users, coalesce(r.buyers, 0) AS buyers,
       coalesce(r.revenue, CAST(0 AS DECIMAL(28,4))) AS revenue,
       coalesce(r.revenue, 0)::DOUBLE / e.exposed_users AS arpu
FROM e LEFT JOIN r USING (variant)
""")

_DECISION_COLUMNS = """
       CASE WHEN n1 > 0 THEN x1::DOUBLE / n1 ELSE 0.0 END AS p1,
       CASE WHEN n2 > 0 THEN x2::DOUBLE / n2 ELSE 0.0 END AS p2,
       CASE WHEN k1 > 0 THEN s1::DOUBLE / k1 END AS a1,
       CASE WHEN k2 > 0 THEN s2::DOUBLE / k2 END AS a2"""

_VERDICT = """
       CASE WHEN n1 > 0 AND n2 > 0 THEN p2 - p1 - 1.96 * sqrt(p1 * (1 - p1) / n1 + p2 * (1 - p2) / n2) END AS ci_low,
       CASE WHEN n1 > 0 AND n2 > 0 THEN p2 - p1 + 1.96 * sqrt(p1 * (1 - p1) / n1 + p2 * (1 - p2) / n2) END AS ci_high,
       CASE WHEN a1 <> 0 THEN (a2 - a1) / a1 END AS aov_change"""

CUMULATIVE_READOUT_BY_DAY_SQL = with_views(CONVERSION_VIEWS + [("order_facts", ORDER_FACTS_SQL)], f"""
WITH days AS (SELECT DISTINCT event_day FROM conversion_daily),
t AS (SELECT d.event_day,
        coalesce(sum(c.users_started_checkout) FILTER (WHERE c.variant = 'control'), 0)::BIGINT AS n1,
        coalesce(sum(c.users_purchased_24h) FILTER (WHERE c.variant = 'control'), 0)::BIGINT AS x1,
        coalesce(sum(c.users_started_checkout) FILTER (WHERE c.variant = 'treatment'), 0)::BIGINT AS n2,
        coalesce(sum(c.users_purchased_24h) FILTER (WHERE c.variant = 'treatment'), 0)::BIGINT AS x2
      FROM days d LEFT JOIN conversion_daily c ON c.event_day <= d.event_day GROUP BY d.event_day),
o AS (SELECT d.event_day,
        sum(f.revenue) FILTER (WHERE f.variant = 'control') AS s1, count(f.revenue) FILTER (WHERE f.variant = 'control') AS k1,
        sum(f.revenue) FILTER (WHERE f.variant = 'treatment') AS s2, count(f.revenue) FILTER (WHERE f.variant = 'treatment') AS k2
      FROM days d LEFT JOIN order_facts f ON f.order_ts < (d.event_day + 1)::TIMESTAMPTZ GROUP BY d.event_day),
p AS (SELECT t.*, o.s1, o.k1, o.s2, o.k2, {_DECISION_COLUMNS} FROM t JOIN o USING (event_day)),
q AS (SELECT *, p2 - p1 AS diff, {_VERDICT} FROM p)
SELECT event_day, n1 AS n_control, x1 AS x_control, n2 AS n_treatment, x2 AS x_treatment, diff, ci_low, ci_high,
       aov_change,
       CASE WHEN ci_low IS NULL THEN 'INSUFFICIENT'
            WHEN ci_low > 0 AND NOT coalesce(aov_change < -0.02, false) THEN 'SHIP' ELSE 'HOLD' END AS verdict
FROM q
""")

EXPERIMENT_DECISIONS_ALL_SQL = with_views([("stage_events", STAGE_EVENTS_SQL), ("order_facts", ORDER_FACTS_SQL)], f"""
WITH ck AS (SELECT experiment_key, CAST(timezone('UTC', event_ts) AS DATE) AS d, coalesce(variant, 'unknown') AS v,
                   user_id, min(event_ts) AS t FROM stage_events WHERE event_name = 'checkout_started' GROUP BY 1, 2, 3, 4),
fp AS (SELECT user_id, min(event_ts) AS p FROM stage_events WHERE event_name = 'purchase_completed' GROUP BY 1),
a AS (SELECT ck.experiment_key, ck.v, CASE WHEN fp.p >= ck.t AND fp.p < ck.t + INTERVAL 24 HOUR THEN 1 ELSE 0 END AS c
      FROM ck LEFT JOIN fp USING (user_id)),
t AS (SELECT e.experiment_key,
        count(a.c) FILTER (WHERE a.v = 'control') AS n1, coalesce(sum(a.c) FILTER (WHERE a.v = 'control'), 0) AS x1,
        count(a.c) FILTER (WHERE a.v = 'treatment') AS n2, coalesce(sum(a.c) FILTER (WHERE a.v = 'treatment'), 0) AS x2
      FROM experiment_catalog e LEFT JOIN a ON a.experiment_key = e.experiment_key GROUP BY 1),
o AS (SELECT e.experiment_key,
        sum(f.revenue) FILTER (WHERE f.variant = 'control') AS s1, count(f.revenue) FILTER (WHERE f.variant = 'control') AS k1,
        sum(f.revenue) FILTER (WHERE f.variant = 'treatment') AS s2, count(f.revenue) FILTER (WHERE f.variant = 'treatment') AS k2
      FROM experiment_catalog e LEFT JOIN order_facts f ON f.experiment_key = e.experiment_key GROUP BY 1),
p AS (SELECT t.*, o.s1, o.k1, o.s2, o.k2, {_DECISION_COLUMNS} FROM t JOIN o USING (experiment_key)),
q AS (SELECT *, p2 - p1 AS diff, {_VERDICT} FROM p)
SELECT experiment_key, n1::BIGINT AS n_control, x1::BIGINT AS x_control, n2::BIGINT AS n_treatment,
       x2::BIGINT AS x_treatment, diff, ci_low, ci_high, aov_change,
       CASE WHEN ci_low IS NULL THEN 'INSUFFICIENT'
            WHEN ci_low > 0 AND NOT coalesce(aov_change < -0.02, false) THEN 'SHIP' ELSE 'HOLD' END AS verdict
FROM q
""")

SHIP_DECISION_SQL = with_views(CONVERSION_VIEWS + [("order_facts", ORDER_FACTS_SQL)], f"""
WITH t AS (SELECT
        coalesce(sum(users_started_checkout) FILTER (WHERE variant = 'control'), 0)::BIGINT AS n1,
        coalesce(sum(users_purchased_24h) FILTER (WHERE variant = 'control'), 0)::BIGINT AS x1,
        coalesce(sum(users_started_checkout) FILTER (WHERE variant = 'treatment'), 0)::BIGINT AS n2,
        coalesce(sum(users_purchased_24h) FILTER (WHERE variant = 'treatment'), 0)::BIGINT AS x2
      FROM conversion_daily),
o AS (SELECT sum(revenue) FILTER (WHERE variant = 'control') AS s1, count(revenue) FILTER (WHERE variant = 'control') AS k1,
             sum(revenue) FILTER (WHERE variant = 'treatment') AS s2, count(revenue) FILTER (WHERE variant = 'treatment') AS k2
      FROM order_facts),
p AS (SELECT t.*, o.*, {_DECISION_COLUMNS} FROM t, o),
q AS (SELECT *, p2 - p1 AS diff, {_VERDICT} FROM p)
SELECT n1 AS n_control, x1 AS x_control, p1 AS p_control, n2 AS n_treatment, x2 AS x_treatment, p2 AS p_treatment,
       diff, ci_low, ci_high, CASE WHEN p1 > 0 THEN diff / p1 END AS relative_uplift,
       a1 AS control_aov, a2 AS treatment_aov, aov_change, coalesce(aov_change < -0.02, false) AS breached,
       CASE WHEN ci_low IS NULL THEN 'INSUFFICIENT'
            WHEN ci_low > 0 AND NOT coalesce(aov_change < -0.02, false) THEN 'SHIP' ELSE 'HOLD' END AS verdict
FROM q
""")
