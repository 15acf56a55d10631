"""Repairs of stored events and landing batches, and the erasure of accounts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventmetrics.functions.columns import instant_lit, nullif_empty, parse_instant
from eventmetrics.functions.properties import malformed_number, properties_struct
from eventmetrics.functions.sqltext import with_views
from eventmetrics.plans.warehouse import FACTS, MARTS, change_mart, history_delta, new_version, warehouse_build, write_version
from eventmetrics.runtime import broadcast_if_small, cut_lineage, write_table
from eventmetrics.schemas import ARMS, DECIMAL_PROPERTIES, EVENT_COLUMNS, EVENT_NAMES, INT_PROPERTIES
from eventmetrics.sources.export import iso_utc_text
from eventmetrics.sources.landing import DUPLICATE_IN_BATCH, line_reasons
from eventmetrics.sources.load import LANDING_CHECKED_VIEW, new_events
from eventmetrics.sources.tables import EventStore, write_batch


def _known_spelling(text: str, known: tuple[str, ...]) -> Column:
    """The known value that ``text`` is but for case and outer blanks, else the text as it is."""
    plain = F.lower(F.trim(text))
    return F.when(plain.isin(*known), plain).otherwise(F.col(text))


# --- stored events ----------------------------------------------------------------

def _respelled(events: DataFrame) -> DataFrame:
    return events.withColumns({"user_id": F.lower(F.trim("user_id")), "event_name": _known_spelling("event_name", EVENT_NAMES),
                               "variant": nullif_empty(_known_spelling("variant", ARMS))})


def _faults(events: DataFrame, as_of) -> DataFrame:
    """``events`` with ``reasons``, why a row fails the quality checks by itself, and its ``order_id`` if it is an order."""
    tags = F.from_json("properties", properties_struct(("order_id", *DECIMAL_PROPERTIES, *INT_PROPERTIES)))
    rows = events.withColumn("tags", tags).withColumn("order_id", F.when(F.col("event_name") == "purchase_completed", nullif_empty("tags.order_id")))
    malformed = F.lit(False)
    for keys, whole in ((DECIMAL_PROPERTIES, False), (INT_PROPERTIES, True)):
        for key in keys:
            malformed = malformed | malformed_number(f"tags.{key}", whole)
    is_order, revenue, items = F.col("order_id").isNotNull(), nullif_empty("tags.revenue").try_cast("decimal(18,4)"), nullif_empty("tags.items").try_cast("decimal(38,10)")
    reasons = {"unknown_event_name": ~F.col("event_name").isin(*EVENT_NAMES), "unknown_variant": ~F.col("variant").isin(*ARMS),
               "future_event": F.col("event_ts") > instant_lit(parse_instant(as_of) + dt.timedelta(minutes=5)), "malformed_number": malformed,
               "bad_revenue": is_order & (revenue.isNull() | (revenue < 0)), "bad_items": is_order & (items <= 0)}
    return rows.withColumn("reasons", F.array_compact(F.array(*[F.when(failed, F.lit(name)) for name, failed in reasons.items()]))).drop("tags")


def repair_event_store(store: EventStore, run_dir: str, as_of) -> DataFrame:
    """Repair the stored events so that the quality checks pass; returns all that are kept.

    User ids, event names and arms lose outer blanks and capitals. Rows that still fail a check are
    taken out, as are all but the first purchase of an order id; they go to ``<run_dir>/quarantine``
    with their reasons. Only files that hold an affected row are rewritten. Orders and rows to change
    are noted in one pass over the store, and all else is found among them.
    """
    judge = lambda rows: _faults(_respelled(rows), as_of)
    kept = ("user_id", "event_name", "variant")
    changed = ~F.struct(*kept).eqNullSafe(F.struct(*[F.col(f"stored {c}").alias(c) for c in kept]))
    judged = judge(store.read_located().withColumns({f"stored {c}": F.col(c) for c in kept})).withColumn("changed", changed)
    noted = write_table(judged.where((F.size("reasons") > 0) | F.col("changed") | F.col("order_id").isNotNull())
                        .select(*EVENT_COLUMNS, "order_id", "reasons", "changed", F.col("file_path").cast("string")), "repair-notes")
    orders = noted.where((F.size("reasons") == 0) & F.col("order_id").isNotNull()).select("order_id", "event_ts", "event_id")
    first = orders.groupBy("order_id").agg(F.min(F.struct("event_ts", "event_id")).alias("first"), F.count("*").alias("n")).where("n > 1")
    repeated = cut_lineage(orders.join(first, "order_id").where(F.struct("event_ts", "event_id") != F.col("first")).select("event_id").withColumn("repeated", F.lit(True)))
    repeated = broadcast_if_small(repeated, 1_000_000)

    def marked(rows: DataFrame) -> DataFrame:
        again = F.when(F.col("repeated"), F.array(F.lit("repeated_order_id"))).otherwise(F.array().cast("array<string>"))
        return rows.join(repeated, "event_id", "left").withColumn("reasons", F.concat("reasons", again))

    out = marked(noted).where(F.size("reasons") > 0)
    write_batch(out.select(*EVENT_COLUMNS, "reasons"), f"{run_dir}/quarantine", prefix="repair")
    store.change(lambda _: marked(noted).where((F.size("reasons") > 0) | F.col("changed")), lambda rows: marked(judge(rows)).where(F.size("reasons") == 0))
    return store.read()


# --- accounts ---------------------------------------------------------------------

def erase_account(user_id: str, store: EventStore, landing: DataFrame, root: str) -> DataFrame:
    """Erase an account from the stored events, the landing batch and all tables built from them.

    Ids count as the same but for case and outer blanks. Only files that hold the account's events are
    rewritten. The user and fact tables lose its rows, and the marts what it added to their counts, so
    the other accounts' history is not read again. New versions of all tables go below ``root``; load
    the landing batch from there afterwards. Returns rows before, after and changed per table.
    """
    its = F.coalesce(F.lower(F.trim("user_id")) == user_id.strip(" ").lower(), F.lit(False))
    version = new_version()
    _, before = warehouse_build(store, f"{root}/warehouse", version)
    before["user_dimension"] = write_version(before["user_dimension"], f"{root}/warehouse", "user_dimension", version)
    history = cut_lineage(store.read().where(its).select("user_id", "event_ts", "event_name", nullif_empty("variant").alias("variant")))
    sizes = {"event_store": store.read().count(), "landing_events": landing.count()}
    store.change(lambda rows: rows.where(its), lambda rows: rows.where(~its))
    version = new_version()
    after = {"landing_events": write_version(landing.where(~its), root, "landing_events", version)}
    for name in ("user_dimension", *FACTS):
        after[name] = write_version(before[name].where(~its), f"{root}/warehouse", name, version)
    for name in MARTS:
        after[name] = write_version(change_mart(before[name], history_delta(history, history.limit(0), name), name), f"{root}/warehouse", name, version)

    spark, rows = store.spark, [("event_store", sizes["event_store"], store.read().count(), 0), ("landing_events", sizes["landing_events"], after["landing_events"].count(), 0)]
    for name in ("user_dimension", *FACTS):  # rows of other accounts are carried over
        rows.append((name, before[name].count(), after[name].count(), 0))
    for name in MARTS:
        key, same = before[name].columns[:2], [F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")) for c in before[name].columns[2:]]
        both = before[name].alias("b").join(after[name].alias("a"), key)
        changed = both.where(~F.array_min(F.array(*same))).count()
        rows.append((name, before[name].count(), after[name].count(), changed))
    return spark.createDataFrame(rows, "table_name string, rows_before long, rows_after long, rows_changed long")


# --- landing batches --------------------------------------------------------------

#: Quoted text, a structural character, or what stands between them in JSON.
_JSON_PART = r'(?s)"(?:[^"\\]++|\\.)*+"|[{}\[\]:,]|[^"{}\[\]:,]++|"'


def number_from_text(json: str, key: str) -> Column:
    """JSON object text whose top-level ``key`` gets a number where it has text with a decimal comma.

    "12,50" becomes 12.50; every other character stays as it is.
    """
    part, state = F.regexp_extract_all(json, F.lit(_JSON_PART), F.lit(0)), {"out": F.lit(""), "depth": F.lit(0), "last": F.lit(""), "due": F.lit(False)}

    def step(s: Column, x: Column) -> Column:
        new = F.when(s.due & x.rlike(r'^"-?[0-9]+,[0-9]+"$'), F.translate(x, ',"', ".")).otherwise(x)
        depth = s.depth + F.when(x.isin("{", "["), 1).when(x.isin("}", "]"), -1).otherwise(0)
        blank = F.trim(F.translate(x, "\t\r\n", "   ")) == ""
        return F.struct(F.concat(s.out, new).alias("out"), depth.alias("depth"), F.when(blank, s.last).otherwise(x).alias("last"),
                        F.when(blank, s.due).otherwise((x == ":") & (s.last == f'"{key}"') & (s.depth == 1)).alias("due"))
    changed = F.aggregate(part, F.struct(*[v.alias(k) for k, v in state.items()]), step, lambda s: s.out)
    sent = F.from_json(json, properties_struct((key,)))[key]
    return F.when(sent.rlike("^-?[0-9]+,[0-9]+$"), changed).otherwise(F.col(json))


def corrected_lines(landing: DataFrame) -> DataFrame:
    """Landing lines with known faults of their producers mended: epoch seconds, spelling of event names, decimal commas."""
    seconds = F.when(F.col("event_ts").rlike(r"^[0-9]{10}\z"), F.timestamp_seconds(F.col("event_ts").try_cast("long")))
    lines = landing.withColumn("sent at", seconds)
    return lines.withColumns({"event_ts": F.coalesce(iso_utc_text("sent at", landing.sparkSession), "event_ts"),
                              "event_name": _known_spelling("event_name", EVENT_NAMES), "properties": number_from_text("properties", "revenue")}).drop("sent at")


def load_corrected_batch(landing: DataFrame, store: EventStore, run_dir: str) -> DataFrame:
    """Load a landing batch after ``corrected_lines``; returns the appended events.

    Lines that stay invalid go to ``<run_dir>/quarantine`` with their reasons. Of lines with the same id
    the first to arrive counts, and stored events win over all.
    """
    checked = line_reasons(corrected_lines(landing)).withColumn("reasons", F.array_remove("reasons", DUPLICATE_IN_BATCH))
    checked = landing.sparkSession.read.parquet(write_batch(checked, f"{run_dir}/corrected", prefix="load"))
    write_batch(checked.where(F.size("reasons") > 0), f"{run_dir}/quarantine", prefix="load")
    event = F.struct(F.col("parsed_ts").alias("event_ts"), *EVENT_COLUMNS[2:])
    valid = checked.where(F.size("reasons") == 0).groupBy(F.lower("event_id").alias("event_id")).agg(
        F.min_by(event, F.struct("received_at", "source_file", "line_no")).alias("e")).select("event_id", "e.*")
    return store.append(new_events(valid, store.read_ids()))


# Reference SQL (DuckDB) for the repaired store and the corrected load.
_NAMES, _ARMS = (", ".join(map(repr, known)) for known in (EVENT_NAMES, ARMS))
REPAIR_EVENT_STORE_SQL = f"""
WITH r AS (SELECT event_id, event_ts, lower(trim(user_id, ' ')) AS user_id, session_id,
             CASE WHEN lower(trim(event_name, ' ')) IN ({_NAMES}) THEN lower(trim(event_name, ' ')) ELSE event_name END AS event_name, properties, experiment_key,
             nullif(CASE WHEN lower(trim(variant, ' ')) IN ({_ARMS}) THEN lower(trim(variant, ' ')) ELSE variant END, '') AS variant FROM event_store),
p AS (SELECT *, CASE WHEN event_name = 'purchase_completed' THEN nullif(json_extract_string(properties, '$.order_id'), '') END AS o,
             {", ".join(f"nullif(json_extract_string(properties, '$.{k}'), '') AS {k}" for k in (*DECIMAL_PROPERTIES, *INT_PROPERTIES))} FROM r),
k AS (SELECT * FROM p WHERE event_name IN ({_NAMES}) AND coalesce(variant, 'control') IN ({_ARMS}) AND event_ts <= TIMESTAMPTZ '2025-04-28 00:05:00+00'
        AND {" AND ".join(f"({k} IS NULL OR TRY_CAST({k} AS DECIMAL(18,4)) IS NOT NULL)" for k in DECIMAL_PROPERTIES)}
        AND {" AND ".join(f"({k} IS NULL OR TRY_CAST({k} AS DOUBLE) = TRY_CAST({k} AS INTEGER))" for k in INT_PROPERTIES)}
        AND (o IS NULL OR (coalesce(TRY_CAST(revenue AS DOUBLE), -1) >= 0 AND coalesce(TRY_CAST(items AS DOUBLE), 1) > 0)))
SELECT event_id, event_ts, user_id, session_id, event_name, properties, experiment_key, variant FROM k
QUALIFY o IS NULL OR row_number() OVER (PARTITION BY o ORDER BY event_ts, event_id) = 1
"""

LOAD_CORRECTED_BATCH_SQL = with_views([
    ("mended", f"""SELECT * REPLACE (
        CASE WHEN regexp_full_match(event_ts, '[0-9]{{10}}') THEN strftime(timezone('UTC', to_timestamp(CAST(event_ts AS BIGINT))), '%Y-%m-%dT%H:%M:%SZ') ELSE event_ts END AS event_ts,
        CASE WHEN lower(trim(event_name, ' ')) IN ({_NAMES}) THEN lower(trim(event_name, ' ')) ELSE event_name END AS event_name,
        regexp_replace(properties, '("revenue"\\s*:\\s*)"(-?[0-9]+),([0-9]+)"', '\\1\\2.\\3') AS properties) FROM landing_events"""),
    ("landing_checked", LANDING_CHECKED_VIEW.replace("FROM landing_events", "FROM mended").replace("OR (id_ok AND lower(event_id) IN (SELECT k FROM d)) AS invalid", "AS invalid")),
], """
SELECT lower(event_id) AS event_id, ts AS event_ts, user_id, session_id, event_name, properties, experiment_key, variant
FROM landing_checked WHERE NOT invalid AND lower(event_id) NOT IN (SELECT lower(event_id) FROM event_store)
QUALIFY row_number() OVER (PARTITION BY lower(event_id) ORDER BY received_at, source_file, line_no) = 1
""")
