"""Experiments read out on the metric that the catalogue declares for each."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventmetrics.functions.columns import utc_day
from eventmetrics.functions.sqltext import with_views
from eventmetrics.operators.kpis import converted_within
from eventmetrics.operators.staging import STAGE_EVENTS_SQL
from eventmetrics.schemas import ARMS


def primary_metric_readout(events: DataFrame, catalog: DataFrame, z: float = 1.96) -> DataFrame:
    """One row per catalogued experiment: units and mean per arm, their difference and its interval.

    Known metrics are ``checkout_to_purchase_rate_24h`` (of each user's first checkout of a day),
    ``product_views_per_user`` and ``retention_d7``. Others have no units.

    All experiments share one pass: events shrink to a row per user, day, experiment and arm, and
    each unit adds its count, value and square to sums, from which means and variances follow.
    """
    name, user = F.col("event_name"), Window.partitionBy("user_id")
    days = events.groupBy("user_id", utc_day("event_ts").alias("day"), "experiment_key", "variant").agg(
        F.min(F.when(name == "checkout_started", F.col("event_ts"))).alias("checkout"), F.min(F.when(name == "purchase_completed", F.col("event_ts"))).alias("purchase"),
        F.count_if(name == "product_view").alias("views"), F.max(name == "app_open").alias("opened"))
    # A user's first purchase and return visits count wherever they were tagged.
    days = days.withColumns({"purchase": F.min("purchase").over(user), "open_days": F.collect_set(F.when(F.col("opened"), F.col("day"))).over(user)})
    converted = F.when(F.col("checkout").isNotNull(), converted_within("checkout", "purchase", 24))
    users = days.where(F.col("experiment_key").isNotNull() & F.col("variant").isin(*ARMS)).groupBy("experiment_key", "variant", "user_id").agg(
        F.count("checkout").alias("checkouts"), F.coalesce(F.sum(converted), F.lit(0)).alias("converted"), F.sum("views").alias("views"),
        F.min(F.when(F.col("opened"), F.col("day"))).alias("cohort"), F.first("open_days").alias("open_days"))
    returned = F.array_contains("open_days", F.date_add("cohort", 7)).cast("long")

    def units(metric: str, n: Column | str, total: Column | str, squares: Column) -> Column:
        return F.struct(F.lit(metric).alias("primary_metric"), *[F.coalesce(F.sum(c), F.lit(0)).cast("decimal(19,0)").alias(a) for c, a in ((n, "n"), (total, "s"), (squares, "q"))])
    sums = users.groupBy("experiment_key", "variant").agg(F.array(
        units("checkout_to_purchase_rate_24h", "checkouts", "converted", F.col("converted")),
        units("product_views_per_user", F.lit(1), "views", F.col("views") * F.col("views")),
        units("retention_d7", F.col("cohort").isNotNull().cast("long"), returned, returned)).alias("metrics")).select("experiment_key", "variant", F.inline("metrics"))
    arms = sums.where("n > 0").groupBy("experiment_key", "primary_metric").agg(*[
        F.max(F.when(F.col("variant") == arm, F.struct("n", (F.col("s").cast("double") / F.col("n")).alias("mean"),
                                                       ((F.col("n") * F.col("q") - F.col("s") * F.col("s")).cast("double") / F.col("n") / F.col("n")).alias("variance")))).alias(arm) for arm in ARMS])
    control, treatment = map(F.col, ARMS)
    diff = treatment.mean - control.mean
    error = z * F.sqrt(control.variance / control.n + treatment.variance / treatment.n)
    return catalog.select("experiment_key", "primary_metric").join(arms, ["experiment_key", "primary_metric"], "left").select(
        "experiment_key", "primary_metric", F.coalesce(control.n, F.lit(0)).cast("long").alias("n_control"), control.mean.alias("value_control"),
        F.coalesce(treatment.n, F.lit(0)).cast("long").alias("n_treatment"), treatment.mean.alias("value_treatment"),
        diff.alias("diff"), (diff - error).alias("ci_low"), (diff + error).alias("ci_high"))


# Reference SQL (DuckDB): every metric from its own units.
PRIMARY_METRIC_READOUT_SQL = with_views([("stage_events", STAGE_EVENTS_SQL)], """
WITH p AS (SELECT user_id, min(event_ts) AS bought FROM event_store WHERE event_name = 'purchase_completed' GROUP BY 1),
c AS (SELECT experiment_key, variant, user_id, CAST(timezone('UTC', event_ts) AS DATE) AS d, min(event_ts) AS t FROM event_store WHERE event_name = 'checkout_started' GROUP BY 1, 2, 3, 4),
o AS (SELECT experiment_key, variant, user_id, min(CAST(timezone('UTC', event_ts) AS DATE)) AS d FROM event_store WHERE event_name = 'app_open' GROUP BY 1, 2, 3),
u AS (SELECT experiment_key, variant, 'checkout_to_purchase_rate_24h' AS primary_metric,
             CASE WHEN bought >= t AND bought < t + INTERVAL 24 HOUR THEN 1.0::DOUBLE ELSE 0.0 END AS y FROM c LEFT JOIN p USING (user_id)
      UNION ALL SELECT experiment_key, variant, 'product_views_per_user', count(*) FILTER (WHERE event_name = 'product_view')
      FROM event_store GROUP BY experiment_key, variant, user_id
      UNION ALL SELECT experiment_key, variant, 'retention_d7',
             CASE WHEN (user_id, d + 7) IN (SELECT (user_id, CAST(timezone('UTC', event_ts) AS DATE)) FROM event_store WHERE event_name = 'app_open') THEN 1.0 ELSE 0.0 END FROM o),
a AS (SELECT experiment_key, primary_metric, variant, count(*) AS n, avg(y) AS m, var_pop(y) AS v FROM u GROUP BY 1, 2, 3)
SELECT e.experiment_key, e.primary_metric, coalesce(c.n, 0) AS n_control, c.m AS value_control, coalesce(t.n, 0) AS n_treatment, t.m AS value_treatment,
       t.m - c.m AS diff, t.m - c.m - 1.96 * sqrt(c.v / c.n + t.v / t.n) AS ci_low, t.m - c.m + 1.96 * sqrt(c.v / c.n + t.v / t.n) AS ci_high
FROM experiment_catalog e
LEFT JOIN a c ON c.experiment_key = e.experiment_key AND c.primary_metric = e.primary_metric AND c.variant = 'control'
LEFT JOIN a t ON t.experiment_key = e.experiment_key AND t.primary_metric = e.primary_metric AND t.variant = 'treatment'
""")
