"""Staged events, the user dimension and the order facts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventmetrics.functions.columns import nullif_empty
from eventmetrics.functions.properties import properties_struct, strict_decimal, strict_int
from eventmetrics.schemas import (DECIMAL_PROPERTIES, INT_PROPERTIES, MONEY, MONEY_SUM,
                                  STAGED_COLUMNS, TEXT_PROPERTIES)

_PROPERTY_KEYS = TEXT_PROPERTIES + DECIMAL_PROPERTIES + INT_PROPERTIES


def stage_events(raw: DataFrame) -> DataFrame:
    """Flatten the JSON property bag into typed columns; drops no row.

    ``variant`` '' becomes NULL (``experiment_key`` keeps ''). Text keys are
    kept exactly; '' and JSON null become NULL. Money keys are decimal(18,4)
    and counts int, converted by value from JSON numbers or numeric strings; a
    present value that is not a number fails the job instead of turning NULL.
    The property struct is parsed once per row, and Catalyst prunes the keys a
    downstream query does not use.
    """
    props = F.from_json("properties", properties_struct(_PROPERTY_KEYS))
    parsed = raw.withColumn("_p", props)
    cols = {
        "variant": nullif_empty("variant").alias("variant"),
    }
    for k in TEXT_PROPERTIES:
        cols[k] = nullif_empty(F.col("_p")[k]).alias(k)
    for k in DECIMAL_PROPERTIES:
        cols[k] = strict_decimal(F.col("_p")[k], MONEY, k).alias(k)
    for k in INT_PROPERTIES:
        cols[k] = strict_int(F.col("_p")[k], k).alias(k)
    return parsed.select(*[cols.get(c, F.col(c)) for c in STAGED_COLUMNS])


def user_dimension(stg: DataFrame) -> DataFrame:
    """One row per user: first event, first open, first completed signup, attributes.

    Country, experiment key and variant are each the greatest non-NULL value
    over all the user's events, chosen independently. A single aggregate keyed
    by user: partial aggregation collapses a hot user before the shuffle.
    """
    name = F.col("event_name")
    return stg.groupBy("user_id").agg(
        F.min("event_ts").alias("first_event_ts"),
        F.min(F.when(name == "app_open", F.col("event_ts"))).alias("first_app_open_ts"),
        F.min(F.when(name == "signup_completed", F.col("event_ts"))).alias("signup_completed_ts"),
        F.max("country").alias("country"),
        F.max("experiment_key").alias("experiment_key"),
        F.max("variant").alias("variant"),
    )


def order_facts(stg: DataFrame) -> DataFrame:
    """Purchase events that carry an order id; no de-duplication."""
    return (stg.where((F.col("event_name") == "purchase_completed") & F.col("order_id").isNotNull())
            .select("event_id", "order_id", "user_id", F.col("event_ts").alias("order_ts"),
                    "revenue", "items", "currency", "experiment_key", "variant"))


def user_purchases(orders: DataFrame) -> DataFrame:
    """Per buyer: first order time, order rows and total revenue (currencies added as they are)."""
    return orders.groupBy("user_id").agg(
        F.min("order_ts").alias("first_purchase_ts"),
        F.count(F.lit(1)).alias("orders_count"),
        F.sum("revenue").cast(MONEY_SUM).alias("total_revenue"),
    )


# Reference SQL (DuckDB) for the staged events, used by the tests as a CTE.
STAGE_EVENTS_SQL = """
SELECT event_id, event_ts, user_id, session_id, event_name, experiment_key,
       NULLIF(variant, '') AS variant,
       NULLIF(json_extract_string(properties, '$.platform'), '') AS platform,
       NULLIF(json_extract_string(properties, '$.referrer'), '') AS referrer,
       NULLIF(json_extract_string(properties, '$.signup_method'), '') AS signup_method,
       NULLIF(json_extract_string(properties, '$.country'), '') AS country,
       NULLIF(json_extract_string(properties, '$.product_id'), '') AS product_id,
       NULLIF(json_extract_string(properties, '$.category'), '') AS category,
       CAST(NULLIF(json_extract_string(properties, '$.price'), '') AS DECIMAL(18,4)) AS price,
       CAST(NULLIF(json_extract_string(properties, '$.quantity'), '') AS INTEGER) AS quantity,
       CAST(NULLIF(json_extract_string(properties, '$.cart_value'), '') AS DECIMAL(18,4)) AS cart_value,
       CAST(NULLIF(json_extract_string(properties, '$.items'), '') AS INTEGER) AS items,
       NULLIF(json_extract_string(properties, '$.order_id'), '') AS order_id,
       CAST(NULLIF(json_extract_string(properties, '$.revenue'), '') AS DECIMAL(18,4)) AS revenue,
       NULLIF(json_extract_string(properties, '$.currency'), '') AS currency
FROM event_store
"""

USER_DIMENSION_SQL = """
SELECT user_id, min(event_ts) AS first_event_ts,
       min(event_ts) FILTER (WHERE event_name = 'app_open') AS first_app_open_ts,
       min(event_ts) FILTER (WHERE event_name = 'signup_completed') AS signup_completed_ts,
       max(country) AS country, max(experiment_key) AS experiment_key, max(variant) AS variant
FROM stage_events GROUP BY user_id
"""

ORDER_FACTS_SQL = """
SELECT event_id, order_id, user_id, event_ts AS order_ts, revenue, items, currency,
       experiment_key, variant
FROM stage_events WHERE event_name = 'purchase_completed' AND order_id IS NOT NULL
"""

USER_PURCHASES_SQL = """
SELECT user_id, min(order_ts) AS first_purchase_ts, count(*) AS orders_count,
       CAST(sum(revenue) AS DECIMAL(28,4)) AS total_revenue
FROM order_facts GROUP BY user_id
"""
