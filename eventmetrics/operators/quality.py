"""Data-quality checks on the staged events, users, orders and the conversion mart,
and tracking-plan conformance of the raw property bags."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventmetrics.functions.columns import instant_lit
from eventmetrics.functions.properties import (DECIMAL_TEXT, INTEGER_TEXT, exact_numbers, plain_numbers, property_map, variant_text,
                                               variant_type)
from eventmetrics.functions.sqltext import with_views
from eventmetrics.operators.kpis import CONVERSION_VIEWS
from eventmetrics.operators.staging import ORDER_FACTS_SQL, USER_DIMENSION_SQL
from eventmetrics.runtime import cut_lineage
from eventmetrics.schemas import ARMS, EVENT_NAMES

# The ten not-null checks: (table, column, key column of the offending row).
NOT_NULL_CHECKS = (
    ("stage_events", "event_id", "event_id"),
    ("stage_events", "event_ts", "event_id"),
    ("stage_events", "user_id", "event_id"),
    ("stage_events", "session_id", "event_id"),
    ("stage_events", "event_name", "event_id"),
    ("user_dimension", "user_id", "user_id"),
    ("user_dimension", "first_event_ts", "user_id"),
    ("order_facts", "order_id", "event_id"),
    ("order_facts", "user_id", "event_id"),
    ("order_facts", "revenue", "event_id"),
)
UNIQUE_CHECKS = (("stage_events", "event_id"), ("user_dimension", "user_id"), ("order_facts", "order_id"))
ACCEPTED_CHECKS = (("stage_events", "event_name", EVENT_NAMES),
                   ("stage_events", "variant", ARMS),
                   ("user_dimension", "variant", ARMS))
EXPRESSION_CHECKS = (("stage_events", "event_ts"), ("order_facts", "revenue"), ("order_facts", "items"),
                     ("conversion_daily", "checkout_to_purchase_rate_24h"))

NOT_NULL = "not_null"
UNIQUE = "unique"
ACCEPTED_VALUES = "accepted_values"
RELATIONSHIPS = "relationships"
EXPRESSION_IS_TRUE = "expression_is_true"


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


# --- single-check primitives (usable on any DataFrame) ---------------------------

def not_null_violations(df: DataFrame, column: str) -> DataFrame:
    """Rows where ``column`` is NULL."""
    return df.where(F.col(column).isNull())


def unique_violations(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values of ``column`` on more than one row, with their row counts."""
    return (df.where(F.col(column).isNotNull()).groupBy(column)
            .agg(F.count(F.lit(1)).alias("occurrences")).where(F.col("occurrences") > 1))


def accepted_values_violations(df: DataFrame, column: str, values, where: str | Column | None = None) -> DataFrame:
    """Distinct non-NULL values outside ``values`` (exact match), with counts; optional row filter."""
    rows = df if where is None else df.where(where)
    return (rows.where(F.col(column).isNotNull() & ~F.col(column).isin(*values))
            .groupBy(column).agg(F.count(F.lit(1)).alias("occurrences")))


def relationship_violations(child: DataFrame, column: str, parent: DataFrame, field: str) -> DataFrame:
    """Child rows whose non-NULL key has no parent row."""
    keys = parent.select(F.col(field).alias("__parent_key")).where(F.col("__parent_key").isNotNull())
    return (child.where(F.col(column).isNotNull())
            .join(keys, F.col(column) == F.col("__parent_key"), "left_anti"))


def expression_violations(df: DataFrame, expression: str | Column) -> DataFrame:
    """Rows where the expression is false; a NULL (unknown) result passes."""
    cond = F.expr(expression) if isinstance(expression, str) else expression
    return df.where(~cond)


def check_not_null(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows breaking the ten not-null checks, keyed by event id (user id for users)."""
    return _union([
        not_null_violations(tables[t], c)
        .select(F.lit(t).alias("table_name"), F.lit(c).alias("column_name"),
                F.col(k).cast("string").alias("row_key"))
        for t, c, k in NOT_NULL_CHECKS])


def check_unique(tables: dict[str, DataFrame]) -> DataFrame:
    """Non-NULL values occurring on more than one row of a must-be-unique column."""
    return _union([
        unique_violations(tables[t], c)
        .select(F.lit(t).alias("table_name"), F.lit(c).alias("column_name"),
                F.col(c).cast("string").alias("value"), "occurrences")
        for t, c in UNIQUE_CHECKS])


def check_accepted_values(tables: dict[str, DataFrame]) -> DataFrame:
    """Distinct non-NULL values outside the accepted lists, with their row counts."""
    return _union([
        accepted_values_violations(tables[t], c, values)
        .select(F.lit(t).alias("table_name"), F.lit(c).alias("column_name"),
                F.col(c).alias("value"), "occurrences")
        for t, c, values in ACCEPTED_CHECKS])


def check_orders_have_users(orders: DataFrame, users: DataFrame) -> DataFrame:
    """Orders whose non-NULL user id matches no user row."""
    return relationship_violations(orders, "user_id", users, "user_id").select("event_id", "order_id", "user_id")


def _expression_failures(tables: dict[str, DataFrame], as_of: str | dt.datetime,
                         ahead_minutes: int = 5) -> list[tuple[str, str, DataFrame, Column]]:
    limit = F.timestamp_micros(F.unix_micros(instant_lit(as_of)) + ahead_minutes * 60_000_000)
    rate = F.col("checkout_to_purchase_rate_24h")
    mart_key = F.concat(F.date_format("event_day", "yyyy-MM-dd"), F.lit("|"), F.col("variant"))
    # Each rule fails only where it is false: a NULL (unknown) result passes.
    return [
        ("stage_events", "event_ts", expression_violations(tables["stage_events"], F.col("event_ts") <= limit),
         F.col("event_id")),
        ("order_facts", "revenue", expression_violations(tables["order_facts"], "revenue >= 0"), F.col("event_id")),
        ("order_facts", "items", expression_violations(tables["order_facts"], "items IS NULL OR items > 0"),
         F.col("event_id")),
        ("conversion_daily", "checkout_to_purchase_rate_24h",
         expression_violations(tables["conversion_daily"], rate.isNull() | rate.between(0, 1)), mart_key),
    ]


def check_expressions(tables: dict[str, DataFrame], as_of: str | dt.datetime) -> DataFrame:
    """Rows where one of the four row-level rules is false."""
    return _union([df.select(F.lit(t).alias("table_name"), F.lit(c).alias("column_name"),
                             key.cast("string").alias("row_key"))
                   for t, c, df, key in _expression_failures(tables, as_of)])


def quality_report(tables: dict[str, DataFrame], as_of: str | dt.datetime) -> DataFrame:
    """All 21 checks with their failure counts and PASS/FAIL.

    Per checked table, one aggregate counts the not-null and expression
    failures (``count_if``) and the distinct offending values of its
    accepted-values columns (``count_distinct``); each unique column adds one
    grouping, and the relationship one anti-join. So a table is read once for
    all of its row rules instead of once per check.
    """
    limit = F.timestamp_micros(F.unix_micros(instant_lit(as_of)) + 5 * 60_000_000)
    rate = F.col("checkout_to_purchase_rate_24h")
    expressions = {
        ("stage_events", "event_ts"): F.col("event_ts") <= limit,
        ("order_facts", "revenue"): F.col("revenue") >= 0,
        ("order_facts", "items"): F.col("items").isNull() | (F.col("items") > 0),
        ("conversion_daily", "checkout_to_purchase_rate_24h"): rate.isNull() | rate.between(0, 1),
    }
    counts: list[DataFrame] = []
    for t in ("stage_events", "user_dimension", "order_facts", "conversion_daily"):
        rules = [(c, NOT_NULL, F.count_if(F.col(c).isNull())) for tt, c, _ in NOT_NULL_CHECKS if tt == t]
        rules += [(c, EXPRESSION_IS_TRUE, F.count_if(~F.coalesce(cond, F.lit(True))))
                  for (tt, c), cond in expressions.items() if tt == t]
        rules += [(c, ACCEPTED_VALUES,
                   F.count_distinct(F.when(F.col(c).isNotNull() & ~F.col(c).isin(*values), F.col(c))))
                  for tt, c, values in ACCEPTED_CHECKS if tt == t]
        wide = tables[t].agg(*[agg.alias(f"r{i}") for i, (_, _, agg) in enumerate(rules)])
        counts.append(wide.select(F.explode(F.array(*[
            F.struct(F.lit(t).alias("table_name"), F.lit(c).alias("column_name"),
                     F.lit(k).alias("check_name"), F.col(f"r{i}").cast("long").alias("failures"))
            for i, (c, k, _) in enumerate(rules)])).alias("s")).select("s.*"))
    for t, c in UNIQUE_CHECKS:
        counts.append(unique_violations(tables[t], c).agg(F.count(F.lit(1)).cast("long").alias("failures"))
                      .select(F.lit(t).alias("table_name"), F.lit(c).alias("column_name"),
                              F.lit(UNIQUE).alias("check_name"), "failures"))
    rel = check_orders_have_users(tables["order_facts"], tables["user_dimension"])
    counts.append(rel.agg(F.count(F.lit(1)).cast("long").alias("failures"))
                  .select(F.lit("order_facts").alias("table_name"), F.lit("user_id").alias("column_name"),
                          F.lit(RELATIONSHIPS).alias("check_name"), "failures"))
    out = _union(counts)
    return out.withColumn("status", F.when(F.col("failures") == 0, F.lit("PASS")).otherwise(F.lit("FAIL")))


# --- tracking plan -----------------------------------------------------------------

# Event names must be lower snake_case.
SNAKE_CASE = r"^[a-z]+(_[a-z]+)*$"


def tracking_violations(events: DataFrame, plan: DataFrame) -> DataFrame:
    """Breaches of the tracking plan per (event_name, rule, property).

    Rules: bad_name (not lower snake_case), unknown_name (not in the plan),
    missing_required (absent, JSON null or ''), wrong_type (present value not
    of the planned type) and bad_enum (text outside the allowed values).

    The events are scanned once: each event's top-level keys are exploded
    (an event without keys still yields one row), joined to the small plan,
    and reduced to one row per (event_name, key) carrying the event count,
    the present count and the rule counts. Everything after that aggregate -
    name rules, required keys absent from an event - works on that small
    result, which is checkpointed (this call runs that one pass eagerly).
    """
    exploded = events.select("event_name", F.posexplode_outer(property_map("properties")).alias("pos", "key", "val"))
    kind = variant_type("val")
    text = variant_text("val")
    as_dec = F.try_variant_get(F.col("val"), "$", "decimal(38,10)")
    present = F.col("key").isNotNull() & (kind != "null") & ~((kind == "string") & F.coalesce(text == "", F.lit(False)))
    rules = plan.select("event_name", F.col("property").alias("key"), "value_type", "allowed_values") \
        .dropDuplicates(["event_name", "key"])
    vals = exploded.select("event_name", "pos", "key", kind.alias("kind"), text.alias("text"),
                           present.alias("present"),
                           ((kind == "number") & F.coalesce(as_dec == F.floor(as_dec), F.lit(False))).alias("integral")) \
        .join(rules, ["event_name", "key"], "left")
    vt, k, t = F.col("value_type"), F.col("kind"), F.col("text")
    right_type = (F.when(vt == "numeric", (k == "number") | ((k == "string") & t.rlike(DECIMAL_TEXT)))
                  .when(vt == "int", F.col("integral") | ((k == "string") & t.rlike(INTEGER_TEXT)))
                  .otherwise(k == "string"))
    planned = vt.isNotNull()
    wrong = planned & F.col("present") & ~F.coalesce(right_type, F.lit(False))
    bad_enum = (planned & F.col("present") & (vt == "enum") & (k == "string")
                & ~F.coalesce(F.array_contains("allowed_values", t), F.lit(False)))
    # The aggregate is tiny (names x keys) and feeds several branches below:
    # checkpointing it makes the single pass over the events really single.
    per_key = cut_lineage(vals.groupBy("event_name", "key").agg(
        F.count_if(F.col("pos").isNull() | (F.col("pos") == 0)).alias("events_here"),
        F.count_if(planned & F.col("present")).alias("present_n"),
        F.count_if(wrong).alias("wrong_type"),
        F.count_if(bad_enum).alias("bad_enum")))
    per_name = per_key.groupBy("event_name").agg(F.sum("events_here").alias("n"))
    plan_names = plan.select(F.col("event_name").alias("_pn")).distinct()
    named = per_name.join(plan_names, per_name["event_name"] == plan_names["_pn"], "left")
    null_property = F.lit(None).cast("string").alias("property")
    name_rules = _union([
        named.where(~F.coalesce(F.col("event_name").rlike(SNAKE_CASE), F.lit(False)))
        .select("event_name", F.lit("bad_name").alias("rule"), null_property, F.col("n").alias("violations")),
        named.where(F.col("_pn").isNull())
        .select("event_name", F.lit("unknown_name").alias("rule"), null_property, F.col("n").alias("violations")),
    ])
    required = (plan.where(F.col("required")).select("event_name", F.col("property").alias("key")).distinct()
                .join(per_name, "event_name", "inner")
                .join(per_key.select("event_name", "key", "present_n"), ["event_name", "key"], "left")
                .select("event_name", F.lit("missing_required").alias("rule"), F.col("key").alias("property"),
                        (F.col("n") - F.coalesce("present_n", F.lit(0))).alias("violations")))
    typed = per_key.where(F.col("key").isNotNull()).select("event_name", F.explode(F.array(
        F.struct(F.lit("wrong_type").alias("rule"), F.col("key").alias("property"),
                 F.col("wrong_type").alias("violations")),
        F.struct(F.lit("bad_enum").alias("rule"), F.col("key").alias("property"),
                 F.col("bad_enum").alias("violations")))).alias("s")).select("event_name", "s.*")
    out = _union([name_rules, required, typed])
    return out.where(F.col("violations") > 0).select(
        "event_name", "rule", "property", F.col("violations").cast("long").alias("violations"))


def property_key_profile(events: DataFrame) -> DataFrame:
    """Per (event_name, top-level key): events carrying it, null-or-empty, distinct values, longest value."""
    m = events.select("event_name", F.explode(property_map(exact_numbers("properties"))).alias("property_key", "val"))
    kind = variant_type("val")
    js = F.when(kind != "null", plain_numbers(F.to_json("val")))
    empty = (kind == "null") | ((kind == "string") & F.coalesce(variant_text("val") == "", F.lit(False)))
    return m.groupBy("event_name", "property_key").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(empty).alias("null_or_empty"),
        F.count_distinct(js).alias("distinct_values"),
        F.max(F.length(js)).alias("max_length"))


_QUALITY_VIEWS = CONVERSION_VIEWS + [("user_dimension", USER_DIMENSION_SQL), ("order_facts", ORDER_FACTS_SQL)]

CHECK_NOT_NULL_SQL = with_views(_QUALITY_VIEWS, "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST({k} AS VARCHAR) AS row_key FROM {t} WHERE {c} IS NULL"
    for t, c, k in NOT_NULL_CHECKS))

CHECK_UNIQUE_SQL = with_views(_QUALITY_VIEWS, "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST({c} AS VARCHAR) AS value, count(*) AS occurrences "
    f"FROM {t} WHERE {c} IS NOT NULL GROUP BY {c} HAVING count(*) > 1"
    for t, c in UNIQUE_CHECKS))

CHECK_ACCEPTED_VALUES_SQL = with_views(_QUALITY_VIEWS, "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, {c} AS value, count(*) AS occurrences "
    f"FROM {t} WHERE {c} IS NOT NULL AND {c} NOT IN ({', '.join(repr(v) for v in vals)}) GROUP BY {c}"
    for t, c, vals in ACCEPTED_CHECKS))

CHECK_ORDERS_HAVE_USERS_SQL = with_views(_QUALITY_VIEWS, """
SELECT event_id, order_id, user_id FROM order_facts o
WHERE user_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM user_dimension u WHERE u.user_id = o.user_id)
""")

CHECK_EXPRESSIONS_SQL = with_views(_QUALITY_VIEWS, """
SELECT 'stage_events' AS table_name, 'event_ts' AS column_name, event_id AS row_key FROM stage_events
WHERE NOT (event_ts <= TIMESTAMPTZ '2025-04-28 00:05:00+00')
UNION ALL SELECT 'order_facts', 'revenue', event_id FROM order_facts WHERE NOT (revenue >= 0)
UNION ALL SELECT 'order_facts', 'items', event_id FROM order_facts WHERE NOT (items IS NULL OR items > 0)
UNION ALL SELECT 'conversion_daily', 'checkout_to_purchase_rate_24h', strftime(event_day, '%Y-%m-%d') || '|' || variant
FROM conversion_daily WHERE NOT (checkout_to_purchase_rate_24h IS NULL OR checkout_to_purchase_rate_24h BETWEEN 0 AND 1)
""")

_QUALITY_COUNTS = "\nUNION ALL\n".join(
    [f"SELECT '{t}' AS table_name, '{c}' AS column_name, 'not_null' AS check_name, "
     f"count(*) FILTER (WHERE {c} IS NULL) AS failures FROM {t}" for t, c, _ in NOT_NULL_CHECKS]
    + [f"SELECT '{t}', '{c}', 'unique', (SELECT count(*) FROM (SELECT {c} FROM {t} WHERE {c} IS NOT NULL "
       f"GROUP BY {c} HAVING count(*) > 1))" for t, c in UNIQUE_CHECKS]
    + [f"SELECT '{t}', '{c}', 'accepted_values', count(DISTINCT {c}) FILTER (WHERE {c} NOT IN "
       f"({', '.join(repr(v) for v in vals)})) FROM {t}" for t, c, vals in ACCEPTED_CHECKS]
    + ["SELECT 'order_facts', 'user_id', 'relationships', count(*) FROM order_facts o WHERE user_id IS NOT NULL "
       "AND NOT EXISTS (SELECT 1 FROM user_dimension u WHERE u.user_id = o.user_id)",
       "SELECT 'stage_events', 'event_ts', 'expression_is_true', count(*) FILTER (WHERE NOT (event_ts <= "
       "TIMESTAMPTZ '2025-04-28 00:05:00+00')) FROM stage_events",
       "SELECT 'order_facts', 'revenue', 'expression_is_true', count(*) FILTER (WHERE NOT (revenue >= 0)) "
       "FROM order_facts",
       "SELECT 'order_facts', 'items', 'expression_is_true', count(*) FILTER (WHERE NOT (items IS NULL OR items > 0)) "
       "FROM order_facts",
       "SELECT 'conversion_daily', 'checkout_to_purchase_rate_24h', 'expression_is_true', count(*) FILTER (WHERE NOT "
       "(checkout_to_purchase_rate_24h IS NULL OR checkout_to_purchase_rate_24h BETWEEN 0 AND 1)) "
       "FROM conversion_daily"])

QUALITY_REPORT_SQL = with_views(_QUALITY_VIEWS, f"""
SELECT table_name, column_name, check_name, failures::BIGINT AS failures,
       CASE WHEN failures = 0 THEN 'PASS' ELSE 'FAIL' END AS status
FROM ({_QUALITY_COUNTS})
""")

PROPERTY_KEY_PROFILE_SQL = """
WITH e AS (SELECT event_name, properties FROM event_store WHERE json_valid(properties)
           AND json_type(properties) = 'OBJECT'),
k AS (SELECT event_name, unnest(json_keys(properties)) AS property_key, properties FROM e),
v AS (SELECT event_name, property_key, json_extract(properties, '$."' || property_key || '"') AS val FROM k)
SELECT event_name, property_key, count(*) AS events,
       count(*) FILTER (WHERE json_type(val) = 'NULL' OR (json_type(val) = 'VARCHAR' AND val->>'$' = '')) AS null_or_empty,
       count(DISTINCT CAST(val AS VARCHAR)) FILTER (WHERE json_type(val) <> 'NULL') AS distinct_values,
       max(length(CAST(val AS VARCHAR))) FILTER (WHERE json_type(val) <> 'NULL') AS max_length
FROM v GROUP BY 1, 2
"""

_TRACKING_BODY = """
WITH n AS (SELECT event_name, count(*) AS n FROM src GROUP BY 1),
names AS (SELECT DISTINCT event_name FROM tracking_plan),
plan AS (SELECT DISTINCT event_name, property, value_type, required, allowed_values FROM tracking_plan),
kv AS (SELECT s.event_name, p.property, p.value_type, p.required, p.allowed_values,
              CASE WHEN json_type(s.properties) = 'OBJECT' THEN json_extract(s.properties, '$."' || p.property || '"') END AS val
       FROM src s JOIN plan p ON p.event_name = s.event_name),
t AS (SELECT *, json_type(val) AS jt, val->>'$' AS txt FROM kv),
r AS (SELECT *, val IS NOT NULL AND jt <> 'NULL' AND NOT (jt = 'VARCHAR' AND txt = '') AS present,
             CASE WHEN value_type = 'numeric' THEN jt IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                       OR (jt = 'VARCHAR' AND regexp_full_match(txt, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)'))
                  WHEN value_type = 'int' THEN jt IN ('BIGINT', 'UBIGINT')
                       OR (jt = 'DOUBLE' AND TRY_CAST(txt AS DOUBLE) = floor(TRY_CAST(txt AS DOUBLE)))
                       OR (jt = 'VARCHAR' AND regexp_full_match(txt, '[+-]?[0-9]+'))
                  ELSE jt = 'VARCHAR' END AS right_type
      FROM t)
SELECT event_name, 'bad_name' AS rule, NULL::VARCHAR AS property, n AS violations FROM n
WHERE NOT regexp_full_match(event_name, '[a-z]+(_[a-z]+)*')
UNION ALL SELECT event_name, 'unknown_name', NULL, n FROM n WHERE event_name NOT IN (SELECT event_name FROM names)
UNION ALL SELECT event_name, 'missing_required', property, count(*) FROM r WHERE required AND NOT present GROUP BY 1, 3
UNION ALL SELECT event_name, 'wrong_type', property, count(*) FROM r WHERE present AND NOT right_type GROUP BY 1, 3
UNION ALL SELECT event_name, 'bad_enum', property, count(*) FROM r
  WHERE present AND value_type = 'enum' AND jt = 'VARCHAR' AND NOT list_contains(allowed_values, txt) GROUP BY 1, 3
"""

TRACKING_VIOLATIONS_SQL = with_views([("src", "SELECT event_name, properties FROM event_store")], _TRACKING_BODY)


def _landing_tracking_sql():
    from eventmetrics.sources.load import LANDING_CHECKED_VIEW
    return with_views([("landing_checked", LANDING_CHECKED_VIEW),
                       ("src", "SELECT event_name, properties FROM landing_checked WHERE NOT invalid")], _TRACKING_BODY)


LANDING_TRACKING_VIOLATIONS_SQL = _landing_tracking_sql()
