"""Stored-event hygiene: client-retry copies and session summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventmetrics.functions.columns import seconds_between
from eventmetrics.runtime import cut_lineage, keep_keys
from eventmetrics.schemas import EVENT_COLUMNS

# Columns that must all be equal (NULL equal to NULL) for two rows to be one event.
PAYLOAD_COLUMNS = ("user_id", "session_id", "event_name", "event_ts", "properties", "experiment_key", "variant")


def _payload_key() -> F.Column:
    """A 96-bit fingerprint of the payload columns (64-bit xxHash and 32-bit Murmur3)."""
    return F.struct(F.xxhash64(*PAYLOAD_COLUMNS).alias("x"), F.hash(*PAYLOAD_COLUMNS).alias("m"))


def copy_candidates(raw: DataFrame, max_broadcast: int = 5_000_000) -> DataFrame:
    """Rows whose payload fingerprint occurs more than once: every true copy, plus rare collisions.

    Only the fingerprint is shuffled to find repeated payloads (partial
    aggregation first); the candidate fingerprints then pick their rows
    map-side when at most ``max_broadcast`` of them (see ``keep_keys``).
    """
    keyed = raw.withColumn("_k", _payload_key())
    repeated = keyed.groupBy("_k").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= 2).select("_k")
    repeated = cut_lineage(repeated)
    return keep_keys(keyed, repeated, "_k", max_broadcast).drop("_k")


def duplicate_event_groups(raw: DataFrame) -> DataFrame:
    """Groups of two or more rows equal in every column but the id; the smallest id is kept.

    Exact: candidates share a fingerprint, and the grouping by the payload
    columns themselves (NULLs equal) runs on those few rows only.
    """
    g = copy_candidates(raw).groupBy(*PAYLOAD_COLUMNS).agg(
        F.min("event_id").alias("keep_event_id"), F.count(F.lit(1)).alias("copies"))
    return g.where(F.col("copies") >= 2).select("keep_event_id", "copies", "user_id", "event_name", "event_ts")


def deduplicated_events(raw: DataFrame, max_broadcast: int = 5_000_000) -> DataFrame:
    """The stored events with retry copies removed: one row per payload, smallest id kept.

    The ids to drop (every copy but the smallest id of its group) come from
    the candidate rows; the store is then filtered by them with a
    size-checked broadcast anti-join, so rows without copies are never
    shuffled. Idempotent: a second pass finds no copies.
    """
    cands = cut_lineage(copy_candidates(raw, max_broadcast))
    keep = cands.groupBy(*PAYLOAD_COLUMNS).agg(F.min("event_id").alias("_keep"))
    on = [cands[c].eqNullSafe(keep[c]) for c in PAYLOAD_COLUMNS]
    dropped = cands.join(keep, on, "inner").where(cands["event_id"] != keep["_keep"]).select(cands["event_id"])
    n = dropped.count()
    probe = F.broadcast(dropped) if n <= max_broadcast else dropped
    return raw.join(probe, "event_id", "left_anti").select(*EVENT_COLUMNS)


def session_summary(raw: DataFrame) -> DataFrame:
    """Per (session, user): span, events, whether checkout was reached, purchases."""
    name = F.col("event_name")
    g = raw.groupBy("session_id", "user_id").agg(
        F.min("event_ts").alias("start_ts"), F.max("event_ts").alias("end_ts"),
        F.count(F.lit(1)).alias("events"),
        F.max(name == "checkout_started").alias("reached_checkout"),
        F.count_if(name == "purchase_completed").alias("purchases"))
    return g.select("session_id", "user_id", "start_ts", "end_ts",
                    seconds_between("end_ts", "start_ts").alias("duration_seconds"),
                    "events", "reached_checkout", "purchases")


DUPLICATE_EVENT_GROUPS_SQL = """
SELECT min(event_id) AS keep_event_id, count(*) AS copies, user_id, event_name, event_ts
FROM event_store GROUP BY user_id, session_id, event_name, event_ts, properties, experiment_key, variant
HAVING count(*) >= 2
"""

DEDUPLICATED_EVENTS_SQL = """
SELECT min(event_id) AS event_id, event_ts, user_id, session_id, event_name, properties, experiment_key, variant
FROM event_store GROUP BY user_id, session_id, event_name, event_ts, properties, experiment_key, variant
"""

SESSION_SUMMARY_SQL = """
SELECT session_id, user_id, min(event_ts) AS start_ts, max(event_ts) AS end_ts,
       (epoch_us(max(event_ts)) - epoch_us(min(event_ts))) / 1000000.0 AS duration_seconds,
       count(*) AS events, bool_or(event_name = 'checkout_started') AS reached_checkout,
       count(*) FILTER (WHERE event_name = 'purchase_completed') AS purchases
FROM event_store GROUP BY session_id, user_id
"""
