"""Idempotent loading of a landing batch into the event store."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventmetrics.runtime import broadcast_if_small, cut_lineage
from eventmetrics.schemas import EVENT_COLUMNS
from eventmetrics.sources.landing import line_reasons, read_events_csv, typed_events
from eventmetrics.sources.tables import EventStore, write_batch

LOADED = "LOADED"
ABORTED = "ABORTED"

LOAD_AUDIT_SCHEMA = T.StructType([
    T.StructField("rows_staged", T.LongType()),
    T.StructField("rows_rejected", T.LongType()),
    T.StructField("rows_inserted", T.LongType()),
    T.StructField("max_event_ts", T.TimestampType()),
    T.StructField("status", T.StringType()),
])


# Largest batch whose ids are broadcast to probe the store (about 40 bytes per id).
MAX_BROADCAST_IDS = 5_000_000
# Most ids found among others that are broadcast to pick their whole lines.
MAX_BROADCAST_HITS = 1_000_000


def stored_matches(batch_ids: DataFrame, stored_ids: DataFrame, max_broadcast: int = MAX_BROADCAST_IDS) -> DataFrame:
    """Distinct batch ids that are already stored.

    When the batch has at most ``max_broadcast`` distinct ids (counted first),
    they are broadcast and the store's id column is only scanned and probed:
    no shuffle of the store, whatever its size. Of larger batches, ids whose
    64-bit hash isn't stored are left out first, so that only hashes of the
    store are shuffled unless most of the batch is stored already.
    """
    stored, wanted = stored_ids.select(F.lower("event_id").alias("event_id")), batch_ids.select("event_id").distinct()
    few = wanted.count() <= max_broadcast
    if not few:
        hashes = stored.select(F.xxhash64("event_id").alias("hash"))
        wanted = cut_lineage(wanted.withColumn("hash", F.xxhash64("event_id")).join(hashes, "hash", "left_semi").select("event_id"))
        few = wanted.count() <= max_broadcast
    return stored.join(F.broadcast(wanted) if few else wanted, "event_id", "left_semi").distinct()


def new_events(candidates: DataFrame, stored_ids: DataFrame, max_broadcast: int = MAX_BROADCAST_IDS) -> DataFrame:
    """Candidates whose id is not stored yet; the stored row always wins.

    The store contributes only its id column, probed against the batch's ids
    (see ``stored_matches``). The ids found are broadcast while they are few, so
    that the batch isn't shuffled either; an empty store isn't probed.
    """
    if stored_ids.isEmpty():
        return candidates
    hits = broadcast_if_small(cut_lineage(stored_matches(candidates, stored_ids, max_broadcast)), min(max_broadcast, MAX_BROADCAST_HITS))
    return candidates.join(hits, "event_id", "left_anti")


def append_new_events(landing: DataFrame, store: EventStore, run_dir: str | None = None) -> DataFrame:
    """Append valid, typed landing events whose id is new; return the appended rows.

    With ``run_dir`` the validated batch is written there once first, so the
    id probe and the append read typed rows instead of re-validating.
    Running it again on the grown store appends and returns nothing.
    """
    if run_dir is not None:
        candidates = StagedBatch.stage(landing, run_dir).valid()
    else:
        candidates = typed_events(line_reasons(landing).where(F.size("reasons") == 0))
    fresh = new_events(candidates, store.read_ids())
    return store.append(fresh)


@dataclass
class StagedBatch:
    """A landing batch with its reasons and typed values, written once per load."""

    lines: DataFrame

    @classmethod
    def stage(cls, landing: DataFrame, run_dir: str) -> "StagedBatch":
        checked = line_reasons(landing)
        staged = checked.select(
            "source_file", "line_no", "reasons",
            "event_id",
            F.col("parsed_ts").alias("event_ts"),
            *[F.col(c) for c in EVENT_COLUMNS[2:]],
        )
        path = write_batch(staged, f"{run_dir}/staged", prefix="load")
        return cls(landing.sparkSession.read.parquet(path))

    def invalid(self) -> DataFrame:
        return self.lines.where(F.size("reasons") > 0)

    def valid(self) -> DataFrame:
        return self.lines.where(F.size("reasons") == 0).select(F.lower("event_id").alias("event_id"), *EVENT_COLUMNS[1:])


def load_audit(store: EventStore, values: dict) -> DataFrame:
    """One audit row: the given counts and status, and the newest stored event time now.

    The newest time is a one-column aggregate over the store (only the
    event_ts column chunks are read).
    """
    newest = store.read().agg(F.max("event_ts").alias("max_event_ts"))
    cols = []
    for field in LOAD_AUDIT_SCHEMA.fields:
        if field.name == "max_event_ts":
            cols.append(F.col("max_event_ts"))
        else:
            cols.append(F.lit(values[field.name]).cast(field.dataType).alias(field.name))
    return newest.select(*cols)


def daily_event_load(landing: DataFrame, store: EventStore, run_dir: str) -> DataFrame:
    """All-or-nothing load: any invalid line aborts; otherwise new ids are appended.

    The batch is validated and typed once into ``run_dir``; the abort decision
    is a count over that written table. The one-row audit (rows staged,
    rejected, inserted, newest stored event, status) is also appended to
    ``<run_dir>/load_audit``.
    """
    spark = landing.sparkSession
    staged = StagedBatch.stage(landing, run_dir)
    rows_staged = staged.lines.count()
    rows_rejected = staged.invalid().select("source_file", "line_no").distinct().count()
    inserted = 0
    status = ABORTED
    if rows_rejected == 0:
        written = store.append(new_events(staged.valid(), store.read_ids()))
        inserted = written.count()
        status = LOADED
    audit = load_audit(store, {
        "rows_staged": rows_staged, "rows_rejected": rows_rejected,
        "rows_inserted": inserted, "status": status,
    })
    path = write_batch(audit, f"{run_dir}/load_audit", prefix="load")
    return spark.read.parquet(path)


def load_with_quarantine(landing: DataFrame, store: EventStore, run_dir: str) -> DataFrame:
    """Load without aborting: valid new events are appended, invalid lines quarantined.

    Every copy of an id repeated within the batch is invalid. Quarantined
    lines keep all their reasons in ``<run_dir>/quarantine``. Returns one row:
    rows_staged = rows_quarantined + rows_already_stored + rows_inserted.
    """
    spark = landing.sparkSession
    staged = StagedBatch.stage(landing, run_dir)
    quarantine = staged.invalid().select("source_file", "line_no", "event_id", "reasons")
    write_batch(quarantine, f"{run_dir}/quarantine", prefix="load")
    valid = staged.valid()
    fresh = new_events(valid, store.read_ids())
    written = store.append(fresh)
    counts = staged.lines.agg(
        F.count(F.lit(1)).alias("rows_staged"),
        F.count(F.when(F.size("reasons") > 0, F.lit(1))).alias("rows_quarantined"),
        F.count(F.when(F.size("reasons") == 0, F.lit(1))).alias("valid_lines"),
    ).first()
    inserted = written.count()
    newest = store.read().agg(F.max("event_ts").alias("max_event_ts"))
    return newest.select(
        F.lit(counts["rows_staged"]).cast("long").alias("rows_staged"),
        F.lit(counts["rows_quarantined"]).cast("long").alias("rows_quarantined"),
        F.lit(counts["valid_lines"] - inserted).cast("long").alias("rows_already_stored"),
        F.lit(inserted).cast("long").alias("rows_inserted"),
        "max_event_ts",
    )


def load_csv_path(path: str, store: EventStore, run_dir: str) -> DataFrame:
    """Load a CSV file, or a folder of them, into ``store``; returns the appended events.

    Each file counts as one load: a file with an invalid line adds nothing. Stored events win, then the
    first file by path. All files are judged together, so many small ones take no more jobs than one.
    A row per file (lines staged, rejected and inserted) goes to ``<run_dir>/load_audit_by_file``.
    """
    spark, file = store.spark, "source_file"
    checked = line_reasons(read_events_csv(spark, path), (file,))
    lines = spark.read.parquet(write_batch(checked, f"{run_dir}/staged", prefix="load"))
    files = lines.groupBy(file).agg(F.count("*").alias("rows_staged"), F.count_if(F.size("reasons") > 0).alias("rows_rejected"))
    valid = lines.join(files.where("rows_rejected = 0"), file, "left_semi")
    events = valid.select(F.lower("event_id").alias("event_id"), F.struct(file, F.col("parsed_ts").alias("event_ts"), *EVENT_COLUMNS[2:]).alias("e"))
    fresh = new_events(events.groupBy("event_id").agg(F.min_by("e", "e.source_file").alias("e")), store.read_ids())
    fresh = spark.read.parquet(write_batch(fresh.select("event_id", "e.*"), f"{run_dir}/inserted", prefix="load"))
    audit = files.join(fresh.groupBy(file).agg(F.count("*").alias("rows_inserted")), file, "left").fillna(0, ["rows_inserted"])
    written = store.append(fresh)
    write_batch(audit.withColumn("loaded_at", F.current_timestamp()), f"{run_dir}/load_audit_by_file", prefix="load")
    return written


# Reference SQL (DuckDB): landing lines checked and typed, and the loads over them.
LANDING_CHECKED_VIEW = """
WITH l AS (SELECT *,
             CASE WHEN regexp_full_match(event_ts, '\\d{4}-\\d{2}-\\d{2}[T ]\\d{2}:\\d{2}:\\d{2}(\\.\\d{1,6})?(Z|[+-]\\d{2}(:\\d{2})?)?')
                  THEN TRY_CAST(CASE WHEN regexp_matches(event_ts, '(Z|[+-]\\d{2}(:\\d{2})?)$') THEN event_ts
                                     ELSE event_ts || 'Z' END AS TIMESTAMPTZ) END AS ts,
             coalesce(regexp_full_match(event_id,
               '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}'), false) AS id_ok
           FROM landing_events),
d AS (SELECT lower(event_id) AS k FROM l WHERE id_ok GROUP BY 1 HAVING count(*) > 1)
SELECT *, NOT id_ok OR ts IS NULL OR user_id IS NULL OR session_id IS NULL OR event_name IS NULL
          OR properties IS NULL OR NOT coalesce(json_valid(properties), false)
          OR (id_ok AND lower(event_id) IN (SELECT k FROM d)) AS invalid
FROM l
"""

NEW_EVENTS_VIEW = """
SELECT lower(event_id) AS event_id, ts AS event_ts, user_id, session_id, event_name, properties, experiment_key, variant
FROM landing_checked WHERE NOT invalid AND lower(event_id) NOT IN (SELECT event_id FROM event_store)
"""

APPEND_NEW_EVENTS_SQL = f"""
WITH landing_checked AS ({LANDING_CHECKED_VIEW})
{NEW_EVENTS_VIEW}
"""

DAILY_EVENT_LOAD_SQL = f"""
WITH landing_checked AS ({LANDING_CHECKED_VIEW}),
n AS ({NEW_EVENTS_VIEW}),
c AS (SELECT count(*) AS staged, count(*) FILTER (WHERE invalid) AS rejected FROM landing_checked)
SELECT staged AS rows_staged, rejected AS rows_rejected,
       CASE WHEN rejected = 0 THEN (SELECT count(*) FROM n) ELSE 0 END AS rows_inserted,
       CASE WHEN rejected = 0 THEN greatest((SELECT max(event_ts) FROM event_store), (SELECT max(event_ts) FROM n))
            ELSE (SELECT max(event_ts) FROM event_store) END AS max_event_ts,
       CASE WHEN rejected = 0 THEN 'LOADED' ELSE 'ABORTED' END AS status
FROM c
"""

LOAD_WITH_QUARANTINE_SQL = f"""
WITH landing_checked AS ({LANDING_CHECKED_VIEW}),
n AS ({NEW_EVENTS_VIEW})
SELECT count(*) AS rows_staged, count(*) FILTER (WHERE invalid) AS rows_quarantined,
       count(*) FILTER (WHERE NOT invalid AND lower(event_id) IN (SELECT event_id FROM event_store)) AS rows_already_stored,
       (SELECT count(*) FROM n) AS rows_inserted,
       greatest((SELECT max(event_ts) FROM event_store), (SELECT max(event_ts) FROM n)) AS max_event_ts
FROM landing_checked
"""
