"""Continuous ingest of landing files into the event store.

Landing files are read with ``readStream`` in arrival order; each micro-batch
is handled by ``foreachBatch``:

1. lines with a validation reason other than a repeated id are quarantined;
2. among the rest, the first line per lower-cased id (by received_at,
   source_file, line_no) is kept, and only if the id is not stored yet (the
   store already holds every earlier micro-batch's events);
3. the new events are appended as one batch folder named after the epoch;
4. the conversion mart and the hourly counts get a new version folder for the
   epoch, by adding the batch's changes (see ``plans.warehouse``).

Every write of an epoch has a deterministic name, and a committed folder is
never rewritten, so a micro-batch replayed after a crash or restart appends
nothing twice: progress lives in the query checkpoint plus these folders.
No watermark is used: late events must still restate earlier days, and the
marts need each affected user's whole history anyway.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventmetrics.functions.columns import utc_hour
from eventmetrics.operators import kpis, staging
from eventmetrics.plans.warehouse import apply_delta, mart_delta
from eventmetrics.schemas import EVENT_COLUMNS
from eventmetrics.sources.landing import DUPLICATE_IN_BATCH, line_reasons, typed_events
from eventmetrics.sources.load import new_events
from eventmetrics.sources.tables import (EventStore, committed_batches, committed_step, folder_name,
                                         step_committed, write_once)

LANDING_TABLE_SCHEMA = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    *[T.StructField(c, T.StringType()) for c in EVENT_COLUMNS],
])

HOURLY_COLUMNS = ["hour", "event_name", "events"]


def landing_stream(spark: SparkSession, landing_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    """Landing files (parquet, landing table schema) below ``landing_dir`` as a stream.

    Files are taken oldest first by modification (arrival) time: all new ones
    at once, or ``files_per_trigger`` per micro-batch; sub-folders are searched
    too. The age limit lies before 1970, so no file is too old to be read.
    """
    reader = (spark.readStream.schema(LANDING_TABLE_SCHEMA).option("latestFirst", "false")
              .option("recursiveFileLookup", "true").option("maxFileAge", "36500d"))
    if files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(landing_dir)


def _epoch_name(epoch_id: int) -> str:
    return f"epoch={epoch_id + 1:012d}"


def _latest(spark: SparkSession, root: str) -> DataFrame | None:
    versions = committed_batches(spark, root)
    return spark.read.parquet(versions[-1]) if versions else None


class StreamingIngest:
    """State and the per-micro-batch step of one ingest stream.

    ``state_root`` holds the quarantine, the mart versions and the query
    checkpoint; ``store`` receives the appended events.
    """

    def __init__(self, store: EventStore, state_root: str, keep_conversion: bool = True,
                 keep_hourly: bool = True, window_hours: int = 24):
        self.store = store
        self.root = state_root.rstrip("/")
        self.keep_conversion = keep_conversion
        self.keep_hourly = keep_hourly
        self.window_hours = window_hours

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"

    @property
    def conversion_root(self) -> str:
        return f"{self.root}/conversion_daily"

    @property
    def hourly_root(self) -> str:
        return f"{self.root}/hourly_event_counts"

    def initialise(self) -> None:
        """Build the starting marts from the stored events once (version 0)."""
        spark = self.store.spark
        start = f"epoch={0:012d}"
        if self.keep_conversion and not committed_batches(spark, self.conversion_root):
            write_once(kpis.conversion_daily(staging.stage_events(self.store.read()), self.window_hours),
                       self.conversion_root, start)
        if self.keep_hourly and not committed_batches(spark, self.hourly_root):
            write_once(spark.createDataFrame([], "hour timestamp, event_name string, events long"),
                       self.hourly_root, start)

    def process(self, batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        name = _epoch_name(epoch_id)
        batch = batch.persist()
        try:
            if not step_committed(spark, self.store.batches_dir, name):
                checked = line_reasons(batch).withColumn("reasons", F.array_remove("reasons", DUPLICATE_IN_BATCH))
                write_once(checked.where(F.size("reasons") > 0)
                           .select("source_file", "line_no", "event_id", "reasons"),
                           f"{self.root}/quarantine", name)
                valid = checked.where(F.size("reasons") == 0)
                order = Window.partitionBy(F.lower("event_id")).orderBy("received_at", "source_file", "line_no")
                first = valid.withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") == 1)
                fresh = new_events(typed_events(first), self.store.read(exclude=(name,)))
                write_once(fresh.select(*EVENT_COLUMNS).sortWithinPartitions("event_ts"),
                           self.store.batches_dir, name)
            event_path = committed_step(spark, self.store.batches_dir, name)
            new = spark.read.parquet(event_path).select(*EVENT_COLUMNS)
            before = self.store.read(exclude=(name,))
            if self.keep_conversion and not step_committed(spark, self.conversion_root, name):
                mart = _latest_before(spark, self.conversion_root, name)
                write_once(apply_delta(mart, mart_delta(before, new, "conversion_daily"), "conversion_daily"),
                           self.conversion_root, name)
            if self.keep_hourly and not step_committed(spark, self.hourly_root, name):
                counts = _latest_before(spark, self.hourly_root, name)
                add = new.groupBy(utc_hour("event_ts").alias("hour"), "event_name") \
                    .agg(F.count(F.lit(1)).alias("_n"))
                merged = counts.join(add, ["hour", "event_name"], "full").select(
                    "hour", "event_name",
                    (F.coalesce("events", F.lit(0)) + F.coalesce("_n", F.lit(0))).cast("long").alias("events"))
                write_once(merged, self.hourly_root, name)
        finally:
            batch.unpersist()

    def run(self, stream: DataFrame, available_now: bool = True):
        """Start the query; with ``available_now`` it stops after the files present at start."""
        self.initialise()
        writer = stream.writeStream.foreachBatch(self.process).option("checkpointLocation", self.checkpoint)
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
        return writer.start()

    def appended(self) -> DataFrame:
        spark = self.store.spark
        paths = [p for p in committed_batches(spark, self.store.batches_dir)
                 if folder_name(p).startswith("epoch=")]
        if not paths:
            return spark.createDataFrame([], self.store.read().schema)
        return spark.read.parquet(*paths).select(*EVENT_COLUMNS)

    def conversion_daily(self) -> DataFrame:
        return _latest(self.store.spark, self.conversion_root)

    def hourly_event_counts(self) -> DataFrame:
        return _latest(self.store.spark, self.hourly_root).where(F.col("events") > 0).select(*HOURLY_COLUMNS)


def _latest_before(spark: SparkSession, root: str, name: str) -> DataFrame:
    versions = [v for v in committed_batches(spark, root) if folder_name(v) < name]
    return spark.read.parquet(versions[-1])
