"""The landing batch: CSV lines as received, their validation and typing."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmetrics.functions.columns import hours_between
from eventmetrics.functions.properties import exact_numbers
from eventmetrics.runtime import broadcast_if_small, cut_lineage
from eventmetrics.schemas import EVENT_COLUMNS, LANDING_CSV_SCHEMA

# A UUID as 8-4-4-4-12 hexadecimal digits; either letter case.
UUID_PATTERN = r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}\z"
# ISO date-time: date, 'T' or space, clock time, 1-6 fraction digits, optional Z/+HH/+HH:MM.
ISO_INSTANT_PATTERN = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}(:\d{2})?)?\z"
OFFSET_SUFFIX = r"(Z|[+-]\d{2}(:\d{2})?)\z"

# Reasons a landing line would abort a load.
BAD_EVENT_ID = "bad_event_id"
BAD_EVENT_TS = "bad_event_ts"
MISSING_REQUIRED = "missing_required"
BAD_PROPERTIES = "bad_properties"
DUPLICATE_IN_BATCH = "duplicate_in_batch"


def csv_text_options() -> dict[str, str]:
    """How to read event CSV files: every field as text, NULL where it is empty and not quoted.

    The reader needs a text that stands for NULL. It is drawn anew each time, so no field can hold it.
    """
    return {"header": "true", "quote": '"', "escape": '"', "nullValue": f"null {uuid.uuid4()}", "emptyValue": "", "mode": "FAILFAST",
            "multiLine": "true", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def read_events_csv(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read landing CSV files: header line, eight text columns, embedded JSON.

    Unquoted empty fields are NULL and quoted empty fields are ''. Adds the
    file each line came from as ``source_file``, a ``line_no`` that rises
    within the file, and the file's modification time as ``received_at``.
    """
    return (spark.read
            .schema(LANDING_CSV_SCHEMA)
            .options(**csv_text_options())
            .csv(path)
            .select("*", F.col("_metadata.file_path").alias("source_file"), F.monotonically_increasing_id().alias("line_no"),
                    F.col("_metadata.file_modification_time").alias("received_at")))


def parse_event_ts(text: str | Column) -> Column:
    """Instant named by ISO text; no offset means UTC; NULL if not a real time."""
    text = F.col(text) if isinstance(text, str) else text
    with_zone = F.when(text.rlike(OFFSET_SUFFIX), text).otherwise(F.concat(text, F.lit("Z")))
    return F.when(text.rlike(ISO_INSTANT_PATTERN), with_zone.try_cast("timestamp"))


def valid_event_id(c: str | Column) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(c.rlike(UUID_PATTERN), F.lit(False))


def is_one_json_value(c: str) -> Column:
    """Whether the whole text is exactly one JSON value, with nothing after it.

    The parser stops at the end of the first value. Text that closes a list around it too early can't
    close an object as well, so the value must parse in both.
    """
    listed = F.try_parse_json(F.concat(F.lit("["), F.col(c), F.lit(',"end"]')))
    second = F.try_variant_get(listed, "$[1]", "string")
    named = F.try_parse_json(F.concat(F.lit('{"v":'), F.col(c), F.lit(',"end":1}')))
    return F.coalesce(second == "end", F.lit(False)) & F.try_variant_get(listed, "$[2]", "variant").isNull() & named.isNotNull()


def comparable_json(c: str) -> Column:
    """Compact JSON text with sorted keys, alike for numbers of equal value; NULL if not JSON."""
    return F.when(F.try_parse_json(F.col(c)).isNotNull(), F.to_json(F.try_parse_json(exact_numbers(c, by_value=True))))


def line_reasons(landing: DataFrame, batch: tuple[str, ...] = ()) -> DataFrame:
    """Adds ``reasons`` (array of reason codes, empty when the line is valid) and ``parsed_ts``.

    Lines that are equal in the ``batch`` columns make a batch; without any, all lines do.

    The batch-level duplicate test counts lines per lower-cased valid id first.
    Only repeated ids are joined back; while they are few, the lines themselves
    are never shuffled, and a repeated id never gathers its lines in one task.
    """
    ids_ok = valid_event_id("event_id")
    with_parts = landing.withColumn("parsed_ts", parse_event_ts("event_ts")) \
        .withColumn("_id_key", F.when(ids_ok, F.lower("event_id")))
    keyed = with_parts.where(F.col("_id_key").isNotNull())
    counts = keyed.groupBy("_id_key", *batch).agg(F.count(F.lit(1)).alias("_id_lines"))
    repeated = broadcast_if_small(cut_lineage(counts.where("_id_lines > 1")))
    # Lines without a valid id skip the join: NULL keys would all hash to one partition.
    unkeyed = with_parts.where(F.col("_id_key").isNull()).withColumn("_id_lines", F.lit(None).cast("long"))
    joined = keyed.join(repeated, ["_id_key", *batch], "left").unionByName(unkeyed)
    reasons = F.array_compact(F.array(
        F.when(~ids_ok, F.lit(BAD_EVENT_ID)),
        F.when(F.col("parsed_ts").isNull(), F.lit(BAD_EVENT_TS)),
        F.when(F.col("user_id").isNull() | F.col("session_id").isNull()
               | F.col("event_name").isNull() | F.col("properties").isNull(), F.lit(MISSING_REQUIRED)),
        F.when(F.col("properties").isNotNull() & ~is_one_json_value("properties"),
               F.lit(BAD_PROPERTIES)),
        F.when(F.col("_id_lines") > 1, F.lit(DUPLICATE_IN_BATCH)),
    ))
    return joined.withColumn("reasons", reasons).drop("_id_key", "_id_lines")


def validate_landing_batch(landing: DataFrame) -> DataFrame:
    """One row per landing line and each reason it would abort a load."""
    return (line_reasons(landing)
            .select("source_file", "line_no", "event_id", F.explode("reasons").alias("reason")))


def typed_events(lines: DataFrame) -> DataFrame:
    """Landing lines typed as stored events: lower-cased id, event_ts as an instant."""
    ts = F.col("parsed_ts") if "parsed_ts" in lines.columns else parse_event_ts("event_ts")
    return lines.select(
        F.lower("event_id").alias("event_id"),
        ts.alias("event_ts"),
        *[F.col(c) for c in EVENT_COLUMNS[2:]],
    )


def valid_lines(landing: DataFrame) -> DataFrame:
    """Landing lines without any reason, typed as stored events."""
    return typed_events(line_reasons(landing).where(F.size("reasons") == 0))


def landing_resend_conflicts(landing: DataFrame, stored: DataFrame, max_broadcast: int = 5_000_000) -> DataFrame:
    """Landing lines that resend a stored id, and whether the payload is the same.

    Properties compare as JSON values: both sides are parsed and rendered back
    to canonical compact text (object keys sorted, numbers normalised). The
    store is first cut to the batch's ids with a broadcast probe (when the
    batch has at most ``max_broadcast`` ids), so only matching stored rows are
    parsed and shuffled.
    """
    lines = landing.select(
        "source_file", "line_no", "event_id",
        F.lower("event_id").alias("_key"),
        parse_event_ts("event_ts").alias("_ts"),
        "user_id", "session_id", "event_name", "experiment_key", "variant",
        comparable_json("properties").alias("_props"),
    ).where(F.col("_key").isNotNull())
    store = stored.select(
        F.lower("event_id").alias("_key"),
        F.col("event_ts").alias("stored_ts"),
        F.col("user_id").alias("s_user_id"),
        F.col("session_id").alias("s_session_id"),
        F.col("event_name").alias("s_event_name"),
        F.col("experiment_key").alias("s_experiment_key"),
        F.col("variant").alias("s_variant"),
        comparable_json("properties").alias("s_props"),
    )
    keys = lines.select(F.col("_key").alias("event_id")).distinct()
    ids = F.broadcast(keys) if keys.count() <= max_broadcast else keys
    matched = store.join(ids.withColumnRenamed("event_id", "_key"), "_key", "left_semi")
    j = lines.join(matched, "_key", "inner")
    same = (F.coalesce(F.col("_ts") == F.col("stored_ts"), F.lit(False))
            & F.col("user_id").eqNullSafe(F.col("s_user_id"))
            & F.col("session_id").eqNullSafe(F.col("s_session_id"))
            & F.col("event_name").eqNullSafe(F.col("s_event_name"))
            & F.col("experiment_key").eqNullSafe(F.col("s_experiment_key"))
            & F.col("variant").eqNullSafe(F.col("s_variant"))
            & F.coalesce(F.col("_props") == F.col("s_props"), F.lit(False)))
    return j.select("source_file", "line_no", "event_id", "stored_ts", same.alias("same_payload"))


def late_arrival_profile(landing: DataFrame, late_after_hours: float = 24.0) -> DataFrame:
    """Per landing file: lines, parsed lines, lines older than the lateness bound on arrival."""
    ts = parse_event_ts("event_ts")
    lateness = hours_between("received_at", ts)
    return (landing.groupBy("source_file").agg(
        F.max("received_at").alias("received_at"),
        F.count(F.lit(1)).alias("lines"),
        F.count(ts).alias("parsed_lines"),
        F.count(F.when(lateness > late_after_hours, F.lit(1))).alias("late_lines"),
        F.max(lateness).alias("max_lateness_hours"),
    ))


# Reference SQL (DuckDB) for the landing checks.
_DUCK_TS = """CASE WHEN regexp_full_match(event_ts, '\\d{4}-\\d{2}-\\d{2}[T ]\\d{2}:\\d{2}:\\d{2}(\\.\\d{1,6})?(Z|[+-]\\d{2}(:\\d{2})?)?')
     THEN TRY_CAST(CASE WHEN regexp_matches(event_ts, '(Z|[+-]\\d{2}(:\\d{2})?)$') THEN event_ts ELSE event_ts || 'Z' END
                   AS TIMESTAMPTZ) END"""

VALIDATE_LANDING_BATCH_SQL = f"""
WITH l AS (SELECT *, {_DUCK_TS} AS ts,
                  coalesce(regexp_full_match(event_id, '[0-9a-fA-F]{{8}}-[0-9a-fA-F]{{4}}-[0-9a-fA-F]{{4}}-[0-9a-fA-F]{{4}}-[0-9a-fA-F]{{12}}'), false) AS id_ok
           FROM landing_events),
d AS (SELECT lower(event_id) AS k FROM l WHERE id_ok GROUP BY 1 HAVING count(*) > 1)
SELECT source_file, line_no, event_id, 'bad_event_id' AS reason FROM l WHERE NOT id_ok
UNION ALL SELECT source_file, line_no, event_id, 'bad_event_ts' FROM l WHERE ts IS NULL
UNION ALL SELECT source_file, line_no, event_id, 'missing_required' FROM l
  WHERE user_id IS NULL OR session_id IS NULL OR event_name IS NULL OR properties IS NULL
UNION ALL SELECT source_file, line_no, event_id, 'bad_properties' FROM l
  WHERE properties IS NOT NULL AND NOT coalesce(json_valid(properties), false)
UNION ALL SELECT source_file, line_no, event_id, 'duplicate_in_batch' FROM l WHERE id_ok AND lower(event_id) IN (SELECT k FROM d)
"""

LATE_ARRIVAL_PROFILE_SQL = f"""
WITH l AS (SELECT *, {_DUCK_TS} AS ts FROM landing_events)
SELECT source_file, max(received_at) AS received_at, count(*) AS lines, count(ts) AS parsed_lines,
       count(*) FILTER (WHERE received_at - ts > INTERVAL 24 HOUR) AS late_lines,
       max((epoch_us(received_at) - epoch_us(ts)) / 3600000000.0) AS max_lateness_hours
FROM l GROUP BY source_file
"""

LANDING_RESEND_CONFLICTS_SQL = f"""
WITH l AS (SELECT *, {_DUCK_TS} AS ts, lower(event_id) AS k FROM landing_events)
SELECT l.source_file, l.line_no, l.event_id, s.event_ts AS stored_ts,
       coalesce(l.ts = s.event_ts, false)
       AND l.user_id IS NOT DISTINCT FROM s.user_id AND l.session_id IS NOT DISTINCT FROM s.session_id
       AND l.event_name IS NOT DISTINCT FROM s.event_name AND l.experiment_key IS NOT DISTINCT FROM s.experiment_key
       AND l.variant IS NOT DISTINCT FROM s.variant
       AND coalesce(json_valid(l.properties) AND
           list_sort(list_transform(json_keys(l.properties), lambda x: x || '=' || CAST(json_extract(l.properties, '$."' || x || '"') AS VARCHAR)))
           = list_sort(list_transform(json_keys(s.properties), lambda x: x || '=' || CAST(json_extract(s.properties, '$."' || x || '"') AS VARCHAR))),
           false) AS same_payload
FROM l JOIN event_store s ON s.event_id = l.k
"""
