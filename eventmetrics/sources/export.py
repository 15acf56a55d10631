"""CSV export of stored events in the landing format."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmetrics.schemas import EVENT_COLUMNS, LANDING_CSV_SCHEMA
from eventmetrics.sources.landing import csv_text_options


#: Fields may hold line breaks, so readers take each file whole; this keeps files small.
RECORDS_PER_FILE = 500_000
#: How to write event columns as CSV text that the landing reader takes back unchanged.
CSV_OPTIONS = {"maxRecordsPerFile": RECORDS_PER_FILE, "header": "true", "quote": '"', "escape": '"', "quoteAll": "false", "nullValue": "",
               "emptyValue": '""', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def iso_utc_text(ts: str, spark: SparkSession):
    """'YYYY-MM-DDTHH:MM:SS.ffffff+00:00' for an instant, whatever the session zone."""
    zone = spark.conf.get("spark.sql.session.timeZone")
    wall = F.convert_timezone(F.lit(zone), F.lit("UTC"), F.col(ts).cast("timestamp_ntz"))
    return F.concat(F.date_format(wall, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"), F.lit("+00:00"))


def write_events_csv(events: DataFrame, path: str, compression: str = "none") -> str:
    """Write events as headed CSV files in event_ts order; JSON is quoted with doubled quotes.

    NULL fields are written empty and '' as a quoted empty field, so the
    landing reader tells them apart. The sort is a range-partitioned global
    sort: file i holds earlier events than file i + 1. With ``compression`` (such
    as gzip) the files take less room; readers unpack them by their names.
    """
    spark = events.sparkSession
    out = events.select(
        "event_id", iso_utc_text("event_ts", spark).alias("event_ts"),
        *[F.col(c) for c in EVENT_COLUMNS[2:]], F.col("event_ts").alias("_order"))
    out.orderBy("_order").drop("_order").write.mode("errorifexists").options(**CSV_OPTIONS, compression=compression).csv(path)
    return path


def read_events_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """The written files read back as text columns (NULL for empty, '' for quoted empty)."""
    return spark.read.schema(LANDING_CSV_SCHEMA).options(**csv_text_options()).csv(path)


# Reference SQL (DuckDB) for the exported text.
EXPORT_EVENTS_CSV_SQL = """
SELECT event_id, strftime(timezone('UTC', event_ts), '%Y-%m-%dT%H:%M:%S.%f') || '+00:00' AS event_ts,
       user_id, session_id, event_name, properties, experiment_key, variant
FROM event_store
"""
