"""How far sessions get on the way from opening the app to buying."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventmetrics.functions.columns import arm_label, nullif_empty, ratio
from eventmetrics.functions.quantiles import exact_quantiles

#: The steps to a purchase, in the order in which a session must take them.
STEPS = ("app_open", "product_view", "add_to_cart", "checkout_started", "purchase_completed")


def ordered_session_funnel(events: DataFrame, steps: tuple[str, ...] = STEPS) -> DataFrame:
    """Per arm and step: the sessions that reach it in order, their share of the step before, and the median wait.

    A session (of one user) reaches each step at the first such event at or after the time of the step
    before. Running minima over its sorted events find all steps in one pass: an event only counts
    once the minimum of the step before is set. They are streamed and spill, so a session of any length
    fits a task. The arm is the greatest label among the session's events.
    """
    step = F.array_position(F.array(*map(F.lit, steps)), F.col("event_name"))
    rows = events.select("session_id", "user_id", F.unix_micros("event_ts").alias("at"), step.alias("step"), nullif_empty("variant").alias("variant"))
    so_far = Window.partitionBy("session_id", "user_id").orderBy("at", "step").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    reached = [f"at_{n}" for n in range(1, len(steps) + 1)]
    for n, name in enumerate(reached, 1):
        due = F.col("step") == n if n == 1 else (F.col("step") == n) & F.col(reached[n - 2]).isNotNull()
        rows = rows.withColumn(name, F.min(F.when(due, F.col("at"))).over(so_far))
    sessions = rows.groupBy("session_id", "user_id").agg(F.max("variant").alias("variant"), *[F.max(c).alias(c) for c in reached])

    one = lambda n, name: F.struct(F.lit(n).alias("step"), F.lit(name).alias("event_name"), F.col(reached[n - 1]).alias("at"),
                                   (F.col(reached[n - 2]) if n > 1 else F.lit(None).cast("long")).alias("before"))
    taken = sessions.select(arm_label("variant").alias("variant"), F.explode(F.array(*[one(n, name) for n, name in enumerate(steps, 1)])).alias("s")).select("variant", "s.*")
    counts = taken.groupBy("variant", "step", "event_name").agg(F.count("at").alias("sessions"), F.count("before").alias("previous"))
    waits = exact_quantiles(taken.withColumn("wait", F.col("at") - F.col("before")), ["variant", "step"], "wait", {"median": 0.5})
    return counts.join(waits, ["variant", "step"], "left").select(
        "variant", "step", "event_name", "sessions", ratio("sessions", "previous").alias("share_of_previous"), (F.col("median") / 1e6).alias("median_seconds"))


# Reference SQL (DuckDB): each step looked up anew for every session.
ORDERED_SESSION_FUNNEL_SQL = """
WITH s1 AS (SELECT session_id, user_id, coalesce(max(nullif(variant, '')), 'unknown') AS variant, min(event_ts) FILTER (WHERE event_name = 'app_open') AS t1
            FROM event_store GROUP BY 1, 2),
s2 AS (SELECT s.*, (SELECT min(event_ts) FROM event_store e WHERE e.session_id = s.session_id AND e.user_id = s.user_id AND e.event_name = 'product_view' AND e.event_ts >= t1) AS t2 FROM s1 s),
s3 AS (SELECT s.*, (SELECT min(event_ts) FROM event_store e WHERE e.session_id = s.session_id AND e.user_id = s.user_id AND e.event_name = 'add_to_cart' AND e.event_ts >= t2) AS t3 FROM s2 s),
s4 AS (SELECT s.*, (SELECT min(event_ts) FROM event_store e WHERE e.session_id = s.session_id AND e.user_id = s.user_id AND e.event_name = 'checkout_started' AND e.event_ts >= t3) AS t4 FROM s3 s),
s5 AS (SELECT s.*, (SELECT min(event_ts) FROM event_store e WHERE e.session_id = s.session_id AND e.user_id = s.user_id AND e.event_name = 'purchase_completed' AND e.event_ts >= t4) AS t5 FROM s4 s),
steps AS (SELECT variant, 1 AS step, 'app_open' AS event_name, t1 AS t, CAST(NULL AS TIMESTAMPTZ) AS p FROM s5
          UNION ALL SELECT variant, 2, 'product_view', t2, t1 FROM s5 UNION ALL SELECT variant, 3, 'add_to_cart', t3, t2 FROM s5
          UNION ALL SELECT variant, 4, 'checkout_started', t4, t3 FROM s5 UNION ALL SELECT variant, 5, 'purchase_completed', t5, t4 FROM s5)
SELECT variant, step, event_name, count(t) AS sessions, CASE WHEN count(p) > 0 THEN count(t) / count(p) END AS share_of_previous,
       quantile_disc(epoch_us(t) - epoch_us(p), 0.5) / 1e6 AS median_seconds
FROM steps GROUP BY 1, 2, 3
"""
