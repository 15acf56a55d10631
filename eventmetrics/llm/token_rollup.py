"""Token totals by source, language and tokenizer version, kept up to date from signed changes.

A store is a table of committed batches. Each batch holds what it adds to the totals: new documents
count up, deleted ones down, and revised ones by the difference. Totals are plain sums, so nothing
is counted again when documents change.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from pathlib import PurePath

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventmetrics.llm.tokens import token_ids

KEYS = ("source", "lang", "tokenizer")
STORE_SCHEMA = "batch string, attempt string, source string, lang string, tokenizer string, documents long, tokens long"


def count_tokens(docs: DataFrame, tokenizers: list[str]) -> DataFrame:
    """(doc_id, source, lang, tokenizer, tokens) for every document and byte-level BPE file.

    The file's name without its ending stands for the tokenizer's version. Null texts have 0 tokens.
    """
    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for path in tokenizers:
                counts = [len(ids) // 4 for ids in token_ids(frame["text"], path)]
                yield frame.drop(columns="text").assign(tokenizer=PurePath(path).stem, tokens=counts)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "source", "lang", "text").mapInPandas(count, f"doc_id {kind}, source string, lang string, tokenizer string, tokens long")


def changes(added: DataFrame | None = None, removed: DataFrame | None = None) -> DataFrame:
    """What new and old counts (of ``count_tokens``) change in the totals.

    A revised document is in both: its old count is removed and its new one added, also when it moved
    to another source or language.
    """
    signed = [t.select(*KEYS, F.lit(sign).cast("long").alias("documents"), (sign * F.col("tokens")).alias("tokens")) for t, sign in ((added, 1), (removed, -1)) if t is not None]
    rows = signed[0] if len(signed) == 1 else signed[0].union(signed[1])
    return rows.groupBy(*KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))


def open_store(spark, path: str) -> DataFrame:
    """All committed rows of a store; it must have been written to at least once."""
    return spark.read.schema(STORE_SCHEMA).parquet(path)


def commit(batch: str, delta: DataFrame, path: str) -> None:
    """Add a batch of changes to the store at ``path``.

    Committing a batch again, after a failure or by mistake, changes no total: each attempt is named,
    and ``totals`` counts one attempt of each batch. The rows of an attempt are as many as there are
    keys and go to one file, which appears whole or not at all.
    """
    rows = delta.select(F.lit(batch).alias("batch"), F.lit(uuid.uuid4().hex).alias("attempt"), *KEYS, "documents", "tokens")
    rows.coalesce(1).write.mode("append").parquet(path)


def totals(store: DataFrame) -> DataFrame:
    """(source, lang, tokenizer, documents, tokens) over all batches; keys without documents are left out."""
    first = store.groupBy("batch").agg(F.min("attempt").alias("attempt"))
    return store.join(first, ["batch", "attempt"]).groupBy(*KEYS).agg(
        F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")).where("documents != 0 or tokens != 0")
