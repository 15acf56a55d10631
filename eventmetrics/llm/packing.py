"""Packing of documents into training sequences by shortest-pack-first on the length histogram.

Documents are cut into pieces no longer than a sequence. Only the histogram of piece lengths
decides the packing: lengths are placed longest first, each into the emptiest sequences, and
equally filled sequences are counted rather than listed. Pieces then find their place by their
rank among the pieces of equal length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventmetrics.llm.tokens import token_ids
from eventmetrics.runtime import write_table


def token_pieces(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text",
                 sequence_tokens: int = 2048, end_id: int = 1) -> DataFrame:
    """(id, start, length, ids, doc_tokens): each document's tokens and ``end_id``, cut into pieces.

    ``ids`` holds little-endian 32-bit numbers, ``start`` counts the document's tokens before the
    piece, ``doc_tokens`` all of them. A null text is just ``end_id``.
    """
    end, step = np.array([end_id], "<u4").tobytes(), 4 * sequence_tokens

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for lower in range(0, len(frame), 1000):
                part, rows = frame.iloc[lower : lower + 1000], []
                for at, ids in enumerate(token_ids(part["text"], tokenizer)):
                    ids += end
                    rows += [(at, i // 4, min(step, len(ids) - i) // 4, ids[i : i + step], len(ids) // 4) for i in range(0, len(ids), step)]
                out = pd.DataFrame(rows, columns=["doc", "start", "length", "ids", "doc_tokens"])
                out.insert(0, "id", part["id"].take(out.pop("doc")).to_numpy())
                yield out

    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInPandas(cut, f"id {kind}, start long, length long, ids binary, doc_tokens long").withColumnRenamed("id", id_col)


def pack_histogram(counts: dict[int, int], sequence_tokens: int) -> pd.DataFrame:
    """Where the pieces of each length go: one row per run of ranks.

    Rank r of a length with r >= first_rank (and below the next row's) lies in sequence
    first_sequence + r - first_rank, at ``offset``.
    """
    patterns: dict[int, list[tuple[int, int]]] = {}  # room left -> (first sequence, sequences)
    rows, sequences = [], 0
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            room = max(patterns, default=0)
            if room >= length:
                first, n = patterns[room].pop()
                if not patterns[room]:
                    del patterns[room]
            else:
                room, first, n = sequence_tokens, sequences, left
                sequences += left
            used = min(n, left)
            if used < n:
                patterns.setdefault(room, []).append((first + used, n - used))
            if room > length:
                patterns.setdefault(room - length, []).append((first, used))
            rows.append((length, rank, first, sequence_tokens - room))
            rank, left = rank + used, left - used
    return pd.DataFrame(rows, columns=["length", "first_rank", "first_sequence", "offset"], dtype="int64")


def ranking_shares(counts: dict[int, int], rows_per_task: int, tokens_per_task: int) -> dict[int, int]:
    """Into how many shares the pieces of each length are dealt, so that the ids of one share fit in a task's memory."""
    return {length: 1 + max(n // rows_per_task, n * length // tokens_per_task) for length, n in counts.items()}


def pack(pieces: DataFrame, sequence_tokens: int = 2048, order_by: tuple[str, ...] = ("doc_id", "start"),
         rows_per_task: int = 200_000, tokens_per_task: int = 4_000_000) -> DataFrame:
    """``pieces`` (any table with a ``length`` from 1 to ``sequence_tokens``) with ``sequence_id`` and ``offset``.

    Each sequence is filled without gaps from offset 0; padding is only at its end. An empty table
    stays empty. Frequent lengths are ranked in shares of about ``rows_per_task`` rows, or of
    ``tokens_per_task`` tokens if that is less. The driver handles the histogram, which has
    ``sequence_tokens`` rows at most.
    """
    pieces = write_table(pieces.drop("sequence_id", "offset"), "pieces")
    spark = pieces.sparkSession
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    places = pack_histogram(counts, sequence_tokens)
    key = (places["length"].to_numpy() << 44) + places["first_rank"].to_numpy()  # as sorted in place()
    order = np.argsort(key)
    key, first_rank, first_sequence, offset = (x[order] for x in (key, *(places[c].to_numpy() for c in ("first_rank", "first_sequence", "offset"))))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        at = np.searchsorted(key, (length.to_numpy() << 44) + rank.to_numpy(), side="right") - 1
        return pd.DataFrame({"sequence_id": first_sequence[at] + rank.to_numpy() - first_rank[at], "offset": offset[at]})

    shares = spark.createDataFrame([*ranking_shares(counts, rows_per_task, tokens_per_task).items()], "length long, shares long")
    own = F.pmod(F.xxhash64(*order_by), F.col("shares"))
    shared = pieces.join(F.broadcast(shares), "length").withColumn("share", own).drop("shares")
    before = Window.partitionBy("length").orderBy("share").rowsBetween(Window.unboundedPreceding, -1)
    starts = shared.groupBy("length", "share").count().select("length", "share", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    rank = F.row_number().over(Window.partitionBy("length", "share").orderBy(*order_by)) - 1
    ranked = shared.withColumn("rank", rank).join(starts, ["length", "share"])
    return ranked.withColumn("placed", place("length", F.col("before") + F.col("rank"))).select(*pieces.columns, "placed.sequence_id", "placed.offset")
