"""Packing of whole documents into as few training sequences as possible, by minimum bin slack.

Sequences are filled one after another, each as full as the lengths that are left allow. Which sums
they reach is a subset-sum problem, solved on the bits of one integer. The longest length left is
always taken, so that awkward ones don't remain to the end. Only the histogram of lengths decides:
a combination is taken as often as its lengths last, and documents find their place by their rank
among those of equal length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventmetrics.llm.tokens import token_ids
from eventmetrics.runtime import write_table


def tokenise(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text", sequence_tokens: int = 2048, end_id: int = 0) -> DataFrame:
    """(id, piece, start, length, ids) of each document, with ``end_id`` at its end; a null text is just that.

    Documents longer than a sequence are cut so that all pieces but the first fill one. ``ids`` holds
    little-endian 32-bit numbers, ``start`` counts the document's tokens before the piece.
    """
    end = np.array([end_id], "<u4").tobytes()

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for lower in range(0, len(frame), 500):
                part, rows = frame.iloc[lower : lower + 500], []
                for at, ids in enumerate(token_ids(part["text"], tokenizer)):
                    ids += end
                    n = len(ids) // 4
                    starts = [0, *range((n - 1) % sequence_tokens + 1, n, sequence_tokens)]
                    rows += [(at, i, a, b - a, ids[4 * a : 4 * b]) for i, (a, b) in enumerate(zip(starts, [*starts[1:], n]))]
                out = pd.DataFrame(rows, columns=["doc", "piece", "start", "length", "ids"])
                out.insert(0, "id", part["id"].take(out.pop("doc")).to_numpy())
                yield out

    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInPandas(cut, f"id {kind}, piece int, start long, length long, ids binary").withColumnRenamed("id", id_col)


def fullest_combination(counts: dict[int, int], size: int) -> dict[int, int]:
    """How many of each length fill a sequence of ``size`` best, with the longest one among them.

    Longer lengths are tried first, and the search ends as soon as nothing stays free.
    """
    longest = max(counts)
    room = size - longest
    reached, steps, within = 1, [], (1 << room + 1) - 1  # bit s: some lengths add up to s
    for length in sorted((n for n in counts if n <= room), reverse=True):
        left, share = min(counts[length] - (length == longest), room // length), 1
        while left > 0:  # 1, 2, 4... at a time reach every number of them
            n = min(share, left)
            steps.append((length, n, reached))
            reached |= reached << n * length & within
            left, share = left - n, 2 * share
        if reached >> room & 1:
            break
    taken, total = {longest: 1}, reached.bit_length() - 1
    for length, n, before in reversed(steps):
        if not before >> total & 1:
            taken[length], total = taken.get(length, 0) + n, total - n * length
    return taken


def plan_sequences(counts: dict[int, int], size: int) -> pd.DataFrame:
    """Where the pieces of each length go, one row per run of ranks.

    The pieces of a run lie ``each`` to a sequence, side by side: rank r of the length is in sequence
    first_sequence + (r - first_rank) // each, from ``offset`` on.
    """
    left, ranks, rows, sequences = dict(counts), dict.fromkeys(counts, 0), [], 0
    while left:
        taken = fullest_combination(left, size)
        times, offset = min(left[n] // each for n, each in taken.items()), 0
        for length, each in taken.items():
            rows.append((length, ranks[length], sequences, each, offset))
            offset += length * each
            ranks[length] += times * each
            left[length] -= times * each
            if not left[length]:
                del left[length]
        sequences += times
    return pd.DataFrame(rows, columns=["length", "first_rank", "first_sequence", "each", "offset"], dtype="int64").sort_values(["length", "first_rank"])


def pack_tightly(pieces: DataFrame, sequence_tokens: int = 2048) -> DataFrame:
    """``pieces`` (any table with a ``length`` from 1 to ``sequence_tokens``) with ``sequence_id`` and ``offset``.

    Sequences are gapless from offset 0. Columns with the new names are replaced; an empty table stays
    empty. The driver handles the histogram only, which has ``sequence_tokens`` rows at most. Ranks are
    counted within each part of the table that was written by one task, and the parts' counts are added
    up, so no length gathers its rows in one place.
    """
    kept = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    rows = write_table(pieces.select(F.struct(*kept).alias("piece"), F.monotonically_increasing_id().alias("row")), "documents-to-pack")
    rows = rows.withColumns({"length": F.col("piece.length"), "part": F.shiftright("row", 33)})
    parts = rows.groupBy("length", "part").count()
    plan = plan_sequences({r["length"]: r["n"] for r in parts.groupBy("length").agg(F.sum("count").alias("n")).collect()}, sequence_tokens)
    first_rank, first_sequence, each, offset = (plan[c].to_numpy() for c in ("first_rank", "first_sequence", "each", "offset"))
    key = (plan["length"].to_numpy() << 44) + first_rank

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        length, rank = length.to_numpy(), rank.to_numpy()
        run = np.searchsorted(key, (length << 44) + rank, side="right") - 1
        sequence, beside = np.divmod(rank - first_rank[run], each[run])
        return pd.DataFrame({"sequence_id": first_sequence[run] + sequence, "offset": offset[run] + beside * length})

    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select("length", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    within = F.row_number().over(Window.partitionBy("length", "part").orderBy("row")) - 1
    ranked = rows.withColumn("within", within).join(starts, ["length", "part"])
    return ranked.withColumn("placed", place("length", F.col("before") + F.col("within"))).select("piece.*", "placed.*")
