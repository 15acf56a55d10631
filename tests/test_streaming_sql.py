"""The streaming ingest over the smallest landing table equals its SQL definition."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from eventmetrics.jobs.streaming import STREAMING_EVENT_INGEST_SQL
from eventmetrics.runtime import build_session, new_run_dir
from eventmetrics.sources.tables import EventStore, read_table
from eventmetrics.streaming.ingest import LANDING_TABLE_SCHEMA, StreamingIngest, landing_stream
from tests.compare import assert_same, duck

UTC = dt.timezone.utc
ROOT = os.environ["TEST_DATA_DIR"]


def _drop_file(spark, rows, feed, name, arrival):
    folder = os.path.join(feed, name)
    spark.createDataFrame(rows, LANDING_TABLE_SCHEMA).coalesce(1).write.parquet(folder)
    for fn in os.listdir(folder):
        os.utime(os.path.join(folder, fn), (arrival.timestamp(), arrival.timestamp()))


def test_stream_semantics_match_reference_sql():
    spark = build_session("local[8]", "stream-sql-checks", shuffle_partitions=8)
    if spark.sparkContext.getCheckpointDir() is None:
        d = tempfile.mkdtemp(prefix="stream-sql-checks-")
        spark.sparkContext.setCheckpointDir(d)
    sf0001 = os.path.join(ROOT, "sf0.001")
    run_dir = new_run_dir(spark, "test-stream-sql")
    feed = f"{run_dir}/feed"
    landing = read_table(spark, sf0001, "landing_events")
    # One file per landing file and arrival time, stamped with the arrival time.
    keys = landing.select("source_file", "received_at").distinct().orderBy("received_at", "source_file").collect()
    for i, k in enumerate(keys):
        part = landing.where((F.col("source_file") == k.source_file) & (F.col("received_at") == k.received_at))
        arrival = k.received_at.replace(tzinfo=UTC) if k.received_at.tzinfo is None else k.received_at
        _drop_file(spark, [tuple(r) for r in part.collect()], feed, f"file{i:04d}",
                   arrival + dt.timedelta(milliseconds=i))
    store = EventStore(spark, [f"{sf0001}/event_store.parquet"], f"{run_dir}/batches")
    ingest = StreamingIngest(store, f"{run_dir}/state", keep_conversion=False, keep_hourly=False)
    ingest.run(landing_stream(spark, feed, files_per_trigger=5)).awaitTermination()
    assert_same(ingest.appended(), duck(sf0001), STREAMING_EVENT_INGEST_SQL)
