"""Table locations and the append-only event store."""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmetrics.functions.columns import instant_lit
from eventmetrics.schemas import EVENT_COLUMNS, RAW_EVENT_SCHEMA


def table_path(tables_dir: str, name: str) -> str:
    """A table ``name`` lives at ``<tables_dir>/<name>.parquet`` (file or folder)."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def committed_batches(spark: SparkSession, root: str) -> list[str]:
    """Sub-folders of ``root`` whose write committed (they hold a _SUCCESS marker)."""
    if not path_exists(spark, root):
        return []
    fs, jpath = _fs(spark, root)
    out = []
    for status in fs.listStatus(jpath):
        if status.isDirectory():
            p = status.getPath()
            if fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(p, "_SUCCESS")):
                out.append(p.toString())
    return sorted(out)


def write_batch(df: DataFrame, root: str, prefix: str = "batch") -> str:
    """Write ``df`` as one new immutable batch folder below ``root``; return its path.

    Each batch is committed by Spark's output committer, so a failed or retried
    write never leaves half a batch visible to readers of ``committed_batches``.
    """
    path = f"{root.rstrip('/')}/{prefix}={uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(path)
    return path


def folder_name(path: str) -> str:
    return path.rstrip("/").rsplit("/", 1)[-1]


def same_step(folder: str, name: str) -> bool:
    """True for the folder written for ``name`` or a retry of it."""
    return folder == name or folder.startswith(name + ".retry-")


def write_once(df: DataFrame, root: str, name: str) -> str:
    """Write ``df`` as folder ``name`` below ``root`` unless that step already committed.

    Returns the committed folder. A partial folder left by an interrupted
    attempt is left in place (readers skip folders without _SUCCESS) and a
    fresh retry folder is written beside it, so nothing is ever deleted.
    """
    spark = df.sparkSession
    done = committed_step(spark, root, name)
    if done is not None:
        return done
    path = f"{root.rstrip('/')}/{name}"
    if path_exists(spark, path):
        path = f"{path}.retry-{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(path)
    return path


def committed_step(spark: SparkSession, root: str, name: str) -> str | None:
    """The committed folder of step ``name`` below ``root`` (or of its retry), if any."""
    for p in committed_batches(spark, root):
        if same_step(folder_name(p), name):
            return p
    return None


def step_committed(spark: SparkSession, root: str, name: str) -> bool:
    return committed_step(spark, root, name) is not None


def read_batches(spark: SparkSession, root: str, schema=None) -> DataFrame | None:
    batches = committed_batches(spark, root)
    if not batches:
        return None
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(*batches)


class EventStore:
    """The stored events: read-only base snapshots, batches appended by loads, and changes.

    Nothing is rewritten in place. A load writes one committed batch folder below ``batches_dir``. A
    change writes new files for those that it affects, then one small record that puts them in the
    others' place at once. Readers that began before keep the files they began on, and a job that dies
    mid-way changes nothing and can be repeated. Changes must not run at the same time as each other.
    """

    def __init__(self, spark: SparkSession, base_paths: list[str], batches_dir: str | None = None):
        self.spark = spark
        self.base_paths = list(base_paths)
        self.batches_dir = batches_dir

    @classmethod
    def from_tables_dir(cls, spark: SparkSession, tables_dir: str, batches_dir: str | None = None) -> "EventStore":
        return cls(spark, [table_path(tables_dir, "event_store")], batches_dir)

    def read(self, exclude: tuple[str, ...] = ()) -> DataFrame:
        """All stored events, leaving out batch folders whose name is in ``exclude``."""
        batches = [b for b in self.batch_paths()
                   if not any(same_step(folder_name(b), name) for name in exclude)]
        paths = self._live([*self.base_paths, *batches])
        if not paths:
            return self.spark.createDataFrame([], RAW_EVENT_SCHEMA)
        return self.spark.read.schema(RAW_EVENT_SCHEMA).parquet(*paths)

    def read_located(self, batch: str | None = None) -> DataFrame:
        """All stored events with the ``file_path`` and ``file_size`` of the file that holds them.

        With ``batch``, only those in files that can hold events of the batch appended under that
        name: its own ones while no change replaced any, else all, as later batches may have brought
        events again that a change took out.
        """
        place = ("file_path", "file_size")
        paths = self._live([*self.base_paths, *self.batch_paths()])
        own = committed_step(self.spark, self.batches_dir, batch) if batch is not None else None
        if own in paths:
            paths = [own]
        if not paths:
            return self.read().select("*", *[F.lit(None).alias(c) for c in place])
        return self.spark.read.schema(RAW_EVENT_SCHEMA).parquet(*paths).select("*", *[f"_metadata.{c}" for c in place])

    def _live(self, paths: list[str]) -> list[str]:
        """``paths`` after all changes; folders that lost files give way to their other files."""
        log = read_batches(self.spark, f"{self.batches_dir}/changes/log") if self.batches_dir else None
        if log is None:
            return paths
        removed, added = (set(x or ()) for x in log.agg(F.collect_set("removed"), F.collect_set("added")).first())
        changed = {p.rsplit("/", 1)[0] for p in removed}
        out = []
        for path in map(self._qualified, [*paths, *sorted(added)]):
            out += [f for f in self._files(path) if f not in removed] if path in changed | removed else [path]
        return out

    def _qualified(self, path: str) -> str:
        fs, jpath = _fs(self.spark, path)
        return fs.makeQualified(jpath).toString()

    def _files(self, path: str) -> list[str]:
        fs, jpath = _fs(self.spark, path)
        return sorted(f.getPath().toString() for f in fs.listStatus(jpath) if f.isFile() and f.getPath().getName()[0] not in "_.")

    def parts(self) -> dict[str, list[str]]:
        """The files and folders that hold the events, under names that change with their content."""
        out = {}
        for path in self._live([*self.base_paths, *self.batch_paths()]):
            fs, jpath = _fs(self.spark, path)
            state = f"{self._qualified(path)} {fs.getFileStatus(jpath).getModificationTime()} {fs.getContentSummary(jpath).getLength()}"
            out[hashlib.sha256(state.encode()).hexdigest()[:32]] = [path]
        return out

    def change(self, affected: Callable[[DataFrame], DataFrame], rewrite: Callable[[DataFrame], DataFrame]) -> int:
        """Replace the files that hold a row which ``affected`` picks by what ``rewrite`` makes of all their rows.

        ``affected`` keeps the column ``file_path`` of the stored events that it is given. Returns the
        number of replaced files; 0 writes nothing.
        """
        if self.batches_dir is None:
            raise ValueError("this event store is read-only: no batches_dir")
        jvm = self.spark.sparkContext._jvm
        found = affected(self.read_located()).select("file_path").distinct().collect()
        files = [self._qualified(jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(r.file_path)).toString()) for r in found]
        if files:
            events = rewrite(self.spark.read.schema(RAW_EVENT_SCHEMA).parquet(*files)).select(*EVENT_COLUMNS)
            path = write_batch(events.sortWithinPartitions("event_ts"), f"{self.batches_dir}/changes/files")
            log = self.spark.createDataFrame([(f, None) for f in files] + [(None, self._qualified(path))], "removed string, added string")
            write_batch(log.coalesce(1), f"{self.batches_dir}/changes/log")
        return len(files)

    def replaced_files(self, before: dt.datetime) -> list[str]:
        """Files that changes before ``before`` put out of use; readers that began later don't need them."""
        log = read_batches(self.spark, f"{self.batches_dir}/changes/log") if self.batches_dir else None
        if log is None:
            return []
        old = log.where((F.col("_metadata.file_modification_time") < instant_lit(before)) & F.col("removed").isNotNull())
        return sorted(r.removed for r in old.select("removed").distinct().collect())

    def loaded(self, name: str) -> DataFrame | None:
        """What the batch of that name brought when it was appended."""
        path = committed_step(self.spark, self.batches_dir, name)
        return None if path is None else self.spark.read.schema(RAW_EVENT_SCHEMA).parquet(path)

    def batch_paths(self) -> list[str]:
        return committed_batches(self.spark, self.batches_dir) if self.batches_dir else []

    def read_added(self) -> DataFrame | None:
        """Only the appended batches."""
        batches = self.batch_paths()
        return self.spark.read.parquet(*batches).select(*EVENT_COLUMNS) if batches else None

    def read_ids(self) -> DataFrame:
        return self.read().select("event_id")

    def append(self, events: DataFrame, name: str | None = None) -> DataFrame:
        """Append typed events as one batch; return the rows as written. A named batch is stored once."""
        if self.batches_dir is None:
            raise ValueError("this event store is read-only: no batches_dir")
        # Sorted by time within each file: row-group statistics then let
        # event_ts filters skip most of an appended batch.
        events = events.select(*EVENT_COLUMNS).sortWithinPartitions("event_ts")
        path = write_once(events, self.batches_dir, name) if name else write_batch(events, self.batches_dir)
        return self.spark.read.parquet(path)


def newest_event_ts(events: DataFrame) -> DataFrame:
    return events.agg(F.max("event_ts").alias("max_event_ts"))
