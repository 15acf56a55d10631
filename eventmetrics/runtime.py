"""Session settings and shared storage locations used by the jobs."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Settings every job relies on: UTC calendar days, runtime re-planning, and
# parsing of JSON objects whose keys repeat (the last value wins, as in jsonb).
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.variant.allowDuplicateKeys": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the session settings the operators assume."""
    for key, value in SESSION_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def build_session(master: str | None = "local[*]", app_name: str = "eventmetrics",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings above and the UI switched off.

    ``master=None`` leaves the master to ``spark-submit`` / the cluster config.
    """
    builder = SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
    if master is not None:
        builder = builder.master(master)
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in SESSION_SETTINGS.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    return configure(spark)


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting must name storage every executor can reach; it is
    read from the session. Only a local-mode session without the setting gets a
    fresh temporary folder of its own.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if not conf_dir:
        conf_dir = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not conf_dir:
        conf_dir = spark.sparkContext.getCheckpointDir()
    if conf_dir:
        return conf_dir.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs that write")
    local_dir = tempfile.mkdtemp(prefix="eventmetrics-")
    spark.sparkContext.setCheckpointDir(local_dir)
    return local_dir


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder below the shared folder for one run's written tables."""
    return f"{shared_dir(spark)}/eventmetrics/{purpose}-{uuid.uuid4().hex}"


def state_dir(spark: SparkSession, otherwise: str | None = None) -> str | None:
    """The folder where jobs keep loaded events, built tables and alerts for later jobs.

    The session setting ``eventmetrics.state.dir`` names it. Without the setting it is
    ``otherwise``, usually a fresh folder, so that a job starts from the given tables alone.
    """
    lasting = spark.conf.get("eventmetrics.state.dir", None)
    return lasting.rstrip("/") if lasting else otherwise


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    shared_dir(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_dir(spark))


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder (survives executor loss)."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def write_table(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as Parquet in a fresh shared folder and read it back.

    Cuts the lineage like ``cut_lineage``, but keeps columns prunable and sizes known to the
    planner, and survives lost executors.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame, max_rows: int = 100_000) -> DataFrame:
    """Broadcast a dimension table only after checking its size.

    Used for configuration tables (experiment catalogue, tracking plan) whose
    size is not tied to event volume. Above the bound the plain DataFrame is
    returned and Spark picks a shuffle join (AQE may still broadcast at runtime
    when the measured size is small).
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def keep_keys(df: DataFrame, keys: DataFrame, column: str, max_broadcast: int = 5_000_000) -> DataFrame:
    """Rows of ``df`` whose ``column`` value is among the distinct values of ``keys[column]``.

    The distinct keys are counted first; up to ``max_broadcast`` of them are
    broadcast, so ``df`` is only scanned and filtered map-side, never
    shuffled. More keys fall back to a shuffle semi-join.
    """
    wanted = keys.select(column).where(F.col(column).isNotNull()).distinct()
    probe = F.broadcast(wanted) if wanted.count() <= max_broadcast else wanted
    return df.join(probe, column, "left_semi")
