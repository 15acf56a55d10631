"""Secret scans over versioned texts with a ledger of what was scanned before.

Texts are addressed by their SHA-256. A text is scanned only by rules (in their current version)
that haven't seen it, once however many documents or past versions hold it, and the findings are
joined back to all of them. Everything runs as Spark SQL expressions.
"""

from __future__ import annotations

import hashlib
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventmetrics.runtime import write_table


class Rule(NamedTuple):
    """A kind of secret: a Java pattern, and the least length of one of its groups (0: the match)."""
    kind: str
    pattern: str
    group: int = 0
    least: int = 1

    @property
    def version(self) -> str:
        return f"{self.kind}@{hashlib.sha256(repr(tuple(self)).encode()).hexdigest()[:12]}"


_BASE64 = "[A-Za-z0-9+/=]"
_GAP = r"""(?:[\s>"'+,]|\\[nrt])*+"""  # between the lines of a key, also where it is quoted or its line breaks are escaped
#: A private key from its first line to its END line. Where that is missing, it ends with the last of the
#: base64 lines after the first line, or, if they were joined by blanks, one run after the last long one.
_PRIVATE_KEY = (
    r"-----BEGIN (?:[A-Z]+ )*PRIVATE KEY-----(?:(?:[^-]|-(?!----(?:BEGIN|END) ))*+-----END (?:[A-Z]+ )*PRIVATE KEY-----"
    rf"|(?:{_GAP}(?:Proc-Type|DEK-Info):\x20*+[^\s\\]++)*+"
    rf"""(?:{_GAP}{_BASE64}++(?:(?<={_BASE64}{{32}})|(?=[\x20\t]*+(?:[\r\n\\"']|\z))))*+(?:(?<={_BASE64}{{32}})\x20++{_BASE64}++)?+)"""
)

#: Runs that are too short can't hide a later match in the second and third pattern, so these ask for
#: the length at once. The first keeps short values, as their text isn't searched again.
RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    Rule("access", r"AKIA[A-Z0-9]{12,}"),
    Rule("hex", r"(?<![0-9a-f])[0-9a-f]{32,}+"),
    Rule("private_key", _PRIVATE_KEY),
    Rule("github", r"gh[opsur]_[A-Za-z0-9]{36,}"),
)
LEDGER_SCHEMA = "blob binary, rules array<string>, spans array<struct<start:bigint,place:int,kind:string,end:bigint>>"


def _lengths(rule: Rule) -> Column:
    """(gap, match, value) lengths in code points of each match, in order."""
    matches, gaps = F.regexp_extract_all("text", F.lit(rule.pattern), F.lit(0)), F.split("text", rule.pattern, -1)
    value = (lambda m: F.length(F.regexp_extract(m, rule.pattern, rule.group))) if rule.group else F.length
    return F.zip_with(matches, F.slice(gaps, 1, F.size(matches)), lambda m, g: F.struct(
        F.length(g).alias("gap"), F.length(m).alias("match"), value(m).alias("value")))


def scan_unseen(versions: DataFrame, rules: tuple[Rule, ...] = RULES, ledger: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Scan what ``ledger`` doesn't cover; returns (versions with their blob, new ledger rows).

    ``versions`` has ``id`` and ``text``; ids may repeat or be null, a null text counts as empty.
    Append the new rows (``LEDGER_SCHEMA``) to the ledger to have later scans skip them.
    """
    spark = versions.sparkSession
    ledger = spark.createDataFrame([], LEDGER_SCHEMA) if ledger is None else ledger
    texts = versions.select("id", F.coalesce("text", F.lit("")).alias("text")).withColumn("blob", F.unhex(F.sha2("text", 256)))
    held = write_table(texts.select("id", "blob"), "blobs")
    current = F.array(*[F.lit(r.version) for r in rules])
    seen = ledger.select("blob", F.explode("rules").alias("rule")).groupBy("blob").agg(F.collect_set("rule").alias("seen"))
    due = held.groupBy("blob").agg(F.min("id").alias("first")).join(seen, "blob", "left").select(
        "blob", "first", F.array_except(current, F.coalesce("seen", F.array().cast("array<string>"))).alias("rules")).where("size(rules) > 0")
    due = write_table(due, "due")
    # One document per unseen text is read again; the others' texts stay where they are.
    again = texts.join(due.withColumnRenamed("blob", "b"), F.expr("blob = b and id <=> first")).drop("b", "first", "id")
    wanted = [F.when(F.array_contains("rules", r.version) & F.col("text").rlike(r.pattern), F.struct(
        F.lit(i).alias("place"), F.lit(r.kind).alias("kind"), F.lit(r.least).alias("least"), _lengths(r).alias("lengths"))) for i, r in enumerate(rules)]
    hits = again.select("blob", F.explode(F.array(*wanted)).alias("hit")).where("hit is not null").select("blob", "hit.*").dropDuplicates(["blob", "place"])
    hits = hits.select("blob", "place", "kind", "least", F.posexplode("lengths").alias("n", "l"))
    so_far = F.sum(F.col("l.gap") + F.col("l.match")).over(Window.partitionBy("blob", "place").orderBy("n"))
    spans = hits.withColumn("end", so_far).where("l.value >= least").groupBy("blob").agg(F.sort_array(F.collect_list(F.struct(
        (F.col("end") - F.col("l.match")).alias("start"), "place", "kind", "end"))).alias("spans"))
    empty = F.array().cast(spans.schema["spans"].dataType)
    return held, write_table(due.join(spans, "blob", "left").select("blob", "rules", F.coalesce("spans", empty).alias("spans")), "ledger")


def _spans_by_text(known: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """(blob, spans) of the texts in which ``known``, a ledger, has findings of ``rules``."""
    versions = F.create_map(*[F.lit(x) for r in rules for x in (r.kind, r.version)])
    # What an earlier version of a rule found doesn't count.
    known = known.where("size(spans) > 0").select("blob", "rules", F.explode("spans").alias("s")).where(F.array_contains("rules", versions[F.col("s.kind")]))
    places = F.create_map(*[F.lit(x) for i, r in enumerate(rules) for x in (r.kind, i)])
    found = known.withColumn("s", F.struct("s.start", places[F.col("s.kind")].alias("place"), "s.kind", "s.end")).where("s.place is not null")
    return found.groupBy("blob").agg(F.sort_array(F.collect_set("s")).alias("spans"))


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", rules: tuple[Rule, ...] = RULES,
                 ledger: DataFrame | None = None) -> DataFrame:
    """(id, spans) for every row of ``docs``: array of (start, place, kind, end), sorted.

    Start and end count code points, end exclusive; ``place`` is the rule's place in ``rules``. A
    text without secrets, empty or null, has no spans. Findings of ``ledger`` are used, not repeated.
    """
    held, new = scan_unseen(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), rules, ledger)
    found = _spans_by_text(new if ledger is None else new.unionByName(ledger), rules)
    return held.join(found, "blob", "left").select(F.col("id").alias(id_col), F.coalesce("spans", F.array().cast(found.schema["spans"].dataType)).alias("spans"))


def span_list(spans: Column) -> Column:
    """Spans as comma-joined kind:start:end."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def mask_secrets(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id", mask: str = "<secret>") -> DataFrame:
    """``docs`` with every secret in the text replaced by ``mask``; other texts stay as they are.

    Findings belong to texts, so ids may repeat or be null.
    """
    _, new = scan_unseen(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")))
    text = F.col(text_col)
    piece = lambda a, b: F.substring(text, (a + 1).cast("int"), (b - a).cast("int"))
    start = F.struct(F.lit(0).cast("long").alias("at"), F.lit("").alias("out"))
    step = lambda s, x: F.struct(F.greatest(s.at, x.end).alias("at"), F.when(x.start >= s.at, F.concat(s.out, piece(s.at, x.start), F.lit(mask))).otherwise(s.out).alias("out"))
    masked = F.aggregate("_spans", start, step, lambda s: F.concat(s.out, piece(s.at, F.length(text))))
    found = _spans_by_text(new, RULES).select(F.col("blob").alias("_blob"), F.col("spans").alias("_spans"))
    joined = docs.join(found, F.unhex(F.sha2(text, 256)) == F.col("_blob"), "left")
    return joined.withColumn(text_col, F.when(F.col("_spans").isNull(), text).otherwise(masked)).select(*docs.columns)
