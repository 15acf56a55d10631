"""Declared schemas and fixed vocabularies of the event model."""

from __future__ import annotations

from pyspark.sql import types as T

# The seven tracked event names of the event catalogue, in funnel order.
EVENT_NAMES = (
    "app_open",
    "signup_started",
    "signup_completed",
    "product_view",
    "add_to_cart",
    "checkout_started",
    "purchase_completed",
)

# The two experiment arms the statistics compare; index 1 is control.
CONTROL = "control"
TREATMENT = "treatment"
ARMS = (CONTROL, TREATMENT)

# Label given to events without an arm.
UNKNOWN = "unknown"

# Stored event envelope (the event store and the typed landing lines).
EVENT_COLUMNS = (
    "event_id", "event_ts", "user_id", "session_id", "event_name",
    "properties", "experiment_key", "variant",
)

RAW_EVENT_SCHEMA = T.StructType([
    T.StructField("event_id", T.StringType()),
    T.StructField("event_ts", T.TimestampType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("session_id", T.StringType()),
    T.StructField("event_name", T.StringType()),
    T.StructField("properties", T.StringType()),
    T.StructField("experiment_key", T.StringType()),
    T.StructField("variant", T.StringType()),
])

# The landing CSV as received: eight positional text columns.
LANDING_CSV_SCHEMA = T.StructType(
    [T.StructField(name, T.StringType()) for name in EVENT_COLUMNS]
)

# Property keys lifted into staged columns, by target type.
TEXT_PROPERTIES = ("platform", "referrer", "signup_method", "country",
                   "product_id", "category", "order_id", "currency")
DECIMAL_PROPERTIES = ("price", "cart_value", "revenue")
INT_PROPERTIES = ("quantity", "items")

MONEY = T.DecimalType(18, 4)
MONEY_SUM = T.DecimalType(28, 4)

STAGED_COLUMNS = (
    "event_id", "event_ts", "user_id", "session_id", "event_name",
    "experiment_key", "variant", "platform", "referrer", "signup_method",
    "country", "product_id", "category", "price", "quantity", "cart_value",
    "items", "order_id", "revenue", "currency",
)
