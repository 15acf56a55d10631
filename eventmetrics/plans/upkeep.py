"""Upkeep of a lasting event store: merging small files, and taking back a faulty batch."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventmetrics.functions.columns import utc_day
from eventmetrics.plans.warehouse import FACTS, MARTS, new_version, warehouse_build
from eventmetrics.runtime import broadcast_if_small, cut_lineage
from eventmetrics.schemas import EVENT_COLUMNS
from eventmetrics.sources.load import MAX_BROADCAST_HITS, MAX_BROADCAST_IDS
from eventmetrics.sources.tables import EventStore

FILE_BYTES = 128 * 1024 * 1024


def _layout(store: EventStore) -> DataFrame:
    """(event_day, file_path, events, bytes): what each file holds of each day."""
    rows = store.read_located().select(utc_day("event_ts").alias("event_day"), "file_path", "file_size")
    held = rows.groupBy("event_day", "file_path", "file_size").agg(F.count("*").alias("events"))
    total = held.groupBy("file_path").agg(F.sum("events").alias("total"))
    return cut_lineage(held.join(total, "file_path").select("event_day", "file_path", "events", (F.col("file_size") * F.col("events") / F.col("total")).alias("bytes")))


def merge_small_files(store: EventStore, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Rewrite the days that lie in more files than their size needs; returns files per day before and after.

    No row changes, and readers go on undisturbed. A day of less than ``file_bytes`` ends in one file,
    and no day in more than before. The old files stay: ``EventStore.replaced_files`` lists those
    that no reader needs any more, for the storage's own clean-up.
    """
    before = _layout(store)
    days = before.groupBy("event_day").agg(F.count("*").alias("files"), F.sum("bytes").alias("bytes")).withColumn("wanted", F.ceil(F.col("bytes") / file_bytes))
    crowded = days.where("files > 1 and (wanted <= 1 or files > 2 * wanted)")
    affected = cut_lineage(before.join(crowded, "event_day", "left_semi").select("file_path").distinct())
    moved = before.join(affected, "file_path", "left_semi").groupBy("event_day").agg(F.count("*").alias("moved"), F.sum("bytes").alias("moved_bytes"))
    shares = cut_lineage(moved.join(days, "event_day").select("event_day", F.greatest(F.lit(1), F.least("moved", "wanted")).alias("shares"), "moved_bytes"))
    per_day, per_file = broadcast_if_small(shares), broadcast_if_small(affected)  # so that events are dealt out once
    files = 1 + int((shares.agg(F.sum("moved_bytes")).first()[0] or 0) / file_bytes)

    def together(rows: DataFrame) -> DataFrame:
        """Each share of a day in one task, and so in one file."""
        rows = rows.join(per_day, utc_day("event_ts") == F.col("event_day"))
        return rows.repartitionByRange(files, "event_day", F.pmod(F.xxhash64("event_id"), F.col("shares")))
    store.change(lambda rows: rows.join(per_file, "file_path", "left_semi"), together)
    after = _layout(store).groupBy("event_day").agg(F.sum("events").alias("events"), F.count("*").alias("files_after"))
    return after.join(days, "event_day").select("event_day", "events", F.col("files").alias("files_before"), "files_after")


def _different(old: str, new: str, columns: Sequence[str]) -> Column:
    return ~F.struct(*[F.col(f"{old}.{c}") for c in columns]).eqNullSafe(F.struct(*[F.col(f"{new}.{c}") for c in columns]))


def undo_loaded_batch(batch: str, store: EventStore, later: list[DataFrame], root: str) -> DataFrame:
    """Take back the batch that was loaded under the name ``batch``, as if it had never come.

    ``later`` has the valid events of the batches loaded after it, in order. Events that they sent
    again are stored with the values of the first of them. All tables below ``root`` are rebuilt.
    Returns rows before, after and changed per table; a batch that isn't stored changes nothing.
    """
    def build() -> dict[str, DataFrame]:
        return {"event_store": store.read(), **warehouse_build(store, f"{root}/warehouse", new_version())[1]}

    before, brought, changed = build(), store.loaded(batch), 0
    if brought is not None:
        # Only files that can hold the batch's events are searched; its ids would otherwise be looked for in the whole store.
        ids, held = broadcast_if_small(brought.select("event_id"), MAX_BROADCAST_IDS), store.read_located(batch)
        gone = held.join(ids, "event_id", "left_semi")
        again = held.select(*EVENT_COLUMNS).limit(0)
        if later:
            # Few events are sent again, so whole lines are only gathered for those.
            resent = cut_lineage(reduce(DataFrame.unionByName, [df.select("event_id") for df in later]).join(ids, "event_id", "left_semi").distinct())
            lines = [df.select(F.lit(n).alias("n"), "event_id", F.struct(*EVENT_COLUMNS).alias("event")) for n, df in enumerate(later)]
            found = reduce(DataFrame.unionByName, lines).join(broadcast_if_small(resent, MAX_BROADCAST_HITS), "event_id", "left_semi")
            again = found.groupBy("event_id").agg(F.min_by("event", "n").alias("event")).select("event.*")
        again = cut_lineage(again)
        changed = held.alias("a").join(broadcast_if_small(again, MAX_BROADCAST_HITS).alias("b"), "event_id").where(_different("a", "b", EVENT_COLUMNS[1:])).count()
        if changed or gone.count() != again.count():
            store.change(lambda _: gone, lambda rows: rows.join(ids, "event_id", "left_anti").unionByName(again))
    after, rows = build(), [("event_store", before["event_store"].count(), store.read().count(), changed)]
    for name in ("user_dimension", *FACTS, *MARTS):
        old, new = before[name], after[name]
        key = old.columns[: 2 if name in MARTS else 1]
        differ = old.alias("a").join(new.alias("b"), key).where(_different("a", "b", old.columns[len(key):])).count()
        rows.append((name, old.count(), new.count(), differ))
    return store.spark.createDataFrame(rows, "table_name string, rows_before long, rows_after long, rows_changed long")
