"""Jobs that ingest the landing table as a stream.

The landing lines are handed to the stream in a few parts, in order of arrival. Every part is
ingested before the next one is written, so each but the first resumes from the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmetrics.functions.sqltext import with_views
from eventmetrics.jobs.common import table
from eventmetrics.jobs.loading import fresh_store
from eventmetrics.operators.kpis import CHECKOUT_ATTRIBUTION_VIEW, CONVERSION_DAILY_VIEW
from eventmetrics.operators.staging import STAGE_EVENTS_SQL
from eventmetrics.runtime import new_run_dir, state_dir
from eventmetrics.sources.load import LANDING_CHECKED_VIEW
from eventmetrics.streaming.ingest import LANDING_TABLE_SCHEMA, StreamingIngest, landing_stream

ARRIVALS = 3


def _ingest(spark: SparkSession, tables_dir: str, purpose: str, conversion: bool = False, hourly: bool = False) -> StreamingIngest:
    landing = table(spark, tables_dir, "landing_events").select(*[F.col(f.name).cast(f.dataType) for f in LANDING_TABLE_SCHEMA])
    root = state_dir(spark, new_run_dir(spark, purpose))
    ingest = StreamingIngest(fresh_store(spark, tables_dir, root), f"{root}/{purpose}", keep_conversion=conversion, keep_hourly=hourly)
    arrived = F.unix_micros("received_at")
    first, last = landing.agg(F.min(arrived), F.max(arrived)).first()
    part = F.coalesce(F.width_bucket(arrived, F.lit(first).cast("double"), F.lit(last).cast("double") + 1, F.lit(ARRIVALS)), F.lit(1))
    for i in range(1, ARRIVALS + 1):
        landing.where(part == i).write.mode("append").parquet(f"{root}/{purpose}/landing_feed")
        ingest.run(landing_stream(spark, f"{root}/{purpose}/landing_feed")).awaitTermination()
    return ingest


def streaming_event_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events that the stream added to the store."""
    return _ingest(spark, tables_dir, "stream-ingest").appended()


def streaming_conversion_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily conversion mart, kept current by the stream."""
    return _ingest(spark, tables_dir, "stream-conversion", conversion=True).conversion_daily()


def streaming_hourly_event_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streamed events per hour and name."""
    return _ingest(spark, tables_dir, "stream-hourly", hourly=True).hourly_event_counts()


def _streamed_sql():
    # Lines whose only reason is a repeated id stay in the stream; the first of each id wins.
    return LANDING_CHECKED_VIEW.replace(
        "OR (id_ok AND lower(event_id) IN (SELECT k FROM d)) AS invalid", "AS invalid")


# Reference SQL (DuckDB) for the stream's final results.
STREAMED_EVENTS_VIEW = """
SELECT event_id, event_ts, user_id, session_id, event_name, properties, experiment_key, variant FROM (
  SELECT lower(event_id) AS event_id, ts AS event_ts, user_id, session_id, event_name, properties, experiment_key,
         variant, row_number() OVER (PARTITION BY lower(event_id) ORDER BY received_at, source_file, line_no) AS rn
  FROM stream_checked WHERE NOT invalid)
WHERE rn = 1 AND event_id NOT IN (SELECT event_id FROM event_store)
"""

STREAMING_EVENT_INGEST_SQL = f"""
WITH stream_checked AS ({_streamed_sql()})
{STREAMED_EVENTS_VIEW}
"""

STREAMING_HOURLY_EVENT_COUNTS_SQL = f"""
WITH stream_checked AS ({_streamed_sql()}),
s AS ({STREAMED_EVENTS_VIEW})
SELECT date_trunc('hour', timezone('UTC', event_ts)) AS hour, event_name, count(*) AS events FROM s GROUP BY 1, 2
"""

STREAMING_CONVERSION_DAILY_SQL = with_views(
    [("stream_checked", _streamed_sql()), ("streamed", STREAMED_EVENTS_VIEW),
     ("events_after", "SELECT * FROM event_store UNION ALL SELECT * FROM streamed"),
     ("stage_events", STAGE_EVENTS_SQL.replace("FROM event_store", "FROM events_after")),
     ("checkout_attribution", CHECKOUT_ATTRIBUTION_VIEW),
     ("conversion_daily", CONVERSION_DAILY_VIEW)], "SELECT * FROM conversion_daily")
