"""What text filters remove in every order that they could run in, and what they remove alone.

The filters that a text fails form a mask. Each mask stands for one big integer with a field for every
step of every order: 1 where that step removes the text, else 0. Adding up the integers of all texts
counts all steps of all orders at once. Fields have 64 bits, so counts of rows can't run over.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventmetrics.runtime import write_table

#: The filters of ``judge_texts`` in the order of their bits.
FILTERS = "ABCDE"
_COPY = 1 << FILTERS.index("E")
_FIELD = 64
_CAPITALS, _SYMBOLS = bytes(range(ord("A"), ord("Z") + 1)), b"#$%&*|"


def _mask(text: bytes, characters: int) -> int:
    """Filters A to D that a text fails, as bits."""
    words = text.split()  # of bytes, so only at ASCII white space
    capitals = len(text) - len(text.translate(None, _CAPITALS))
    failed = (len(words) < 200, 2 * len(set(words)) < len(words), 100 * capitals > 2 * characters, len(text.translate(None, _SYMBOLS)) < len(text))
    return sum(f << i for i, f in enumerate(failed))


def judge_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", part_col: str = "source") -> DataFrame:
    """(id, part, digest, mask) for each row: the filters A to D that its text fails.

    A: fewer than 200 words; B: under half of the words are distinct; C: over 2 % of the characters are
    A-Z; D: it holds one of ``#$%&*|``. A null text or part counts as empty.
    """
    def judge(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            masks = [_mask(t, n) for t, n in zip(frame.pop("data"), frame.pop("characters"))]
            yield frame.assign(mask=masks)

    text = F.coalesce(text_col, F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"), F.unhex(F.sha2(text, 256)).alias("digest"),
                       F.length(text).alias("characters"), text.cast("binary").alias("data"))
    return rows.mapInPandas(judge, f"id {docs.schema[id_col].dataType.simpleString()}, part string, digest binary, mask int")


def count_masks(judged: DataFrame, weights: list[str]) -> DataFrame:
    """(part, mask, documents, *weights): rows and sums of the 0/1 columns ``weights``, with filter E.

    E fails texts that a smaller id has as well, in any part. Rows without an id come last, and of
    rows that share the smallest id and the text one passes. All rows are counted as copies first; then
    the one original of each text moves over, so texts with very many copies are never joined or sorted.
    """
    sums = [F.sum(c).alias(c) for c in ("documents", *weights)]
    rows = judged.withColumn("documents", F.lit(1).cast("long"))
    copies = rows.groupBy("part", (F.col("mask").bitwiseOR(_COPY)).alias("mask")).agg(*sums)
    kept = ("part", "mask", "documents", *weights)
    first = rows.groupBy("digest").agg(F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", *kept)).alias("r")).select(*[f"r.{c}" for c in kept])
    originals = write_table(first.groupBy("part", "mask").agg(*sums), "originals")
    gone = originals.select("part", F.col("mask").bitwiseOR(_COPY).alias("mask"), *[(-F.col(c)).alias(c) for c in ("documents", *weights)])
    return copies.unionByName(originals).unionByName(gone).groupBy("part", "mask").agg(*sums).where("documents > 0")


def _outcomes(filters: int) -> tuple[list[tuple[int, ...]], list[int]]:
    """All orders of the filters, and each mask's integer; its last field counts the text itself."""
    orders = list(permutations(range(filters)))
    wide = []
    for mask in range(1 << filters):
        total = 1 << _FIELD * filters * len(orders)
        for i, order in enumerate(orders):
            removed = [s for s, f in enumerate(order) if mask >> f & 1]
            if removed:
                total += 1 << _FIELD * (i * filters + removed[0])
        wide.append(total)
    return orders, wide


def audit_orders(counts: DataFrame, names: str, weights: dict[str, str]) -> DataFrame:
    """One row per part, order of the filters and step, from ``(part, mask, documents, *weights)``.

    ``names`` has one letter per filter, by bit. Per step: ``kept`` after it, ``removed`` by it,
    ``redundant`` (fails its filter but went before), ``unique_fails`` (fails no other filter),
    ``shapley`` (removed by its filter, over all orders), and for each column of ``weights`` what is
    removed of it, under the name given there. A part has 2^filters rows at most in ``counts``, so each
    task adds up few integers, however many documents there are.
    """
    n = len(names)
    orders, wide = _outcomes(n)
    filter_of = np.array(orders)

    def removed(column: pd.Series, masks: pd.Series) -> tuple[np.ndarray, int]:
        total = sum(int(c) * wide[m] for c, m in zip(column, masks))
        fields = np.frombuffer(total.to_bytes(_FIELD // 8 * (filter_of.size + 1), "little"), "<i8")
        return fields[:-1].reshape(filter_of.shape), int(fields[-1])

    def audit(frame: pd.DataFrame) -> pd.DataFrame:
        gone, documents = removed(frame["documents"], frame["mask"])
        # A filter that runs first removes all that fail it; one that runs last, what fails it alone.
        fails, alone, over_all = np.zeros((3, n), np.int64)
        fails[filter_of[:, 0]], alone[filter_of[:, -1]] = gone[:, 0], gone[:, -1]
        np.add.at(over_all, filter_of, gone)
        columns = {"kept": documents - gone.cumsum(axis=1), "removed": gone, "redundant": fails[filter_of] - gone, "unique_fails": alone[filter_of],
                   **{out: removed(frame[c], frame["mask"])[0] for c, out in weights.items()}, "shapley": over_all[filter_of]}
        keys = {"part": frame["part"].iloc[0], "filter_order": np.repeat(["".join(names[f] for f in order) for order in orders], n), "step": np.tile(np.arange(1, n + 1), len(orders))}
        return pd.DataFrame(keys | {c: v.ravel() for c, v in columns.items()})

    longs = ["kept", "removed", "redundant", "unique_fails", *weights.values(), "shapley"]
    return counts.groupBy("part").applyInPandas(audit, "part string, filter_order string, step int, " + ", ".join(f"{c} long" for c in longs))


def audit_filters(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The audit of filters A to E on ``docs``, with the good and toxic documents that each step loses.

    ``labels`` has ``quality`` and ``toxic`` by id; documents without a label, or with a null one, are
    neither good nor toxic, and of several labels any 1 counts. No documents give no rows. Other
    columns play no part.
    """
    flags = {"good": F.col("quality") == 1, "toxic": F.col("toxic") == 1}
    known = labels.where(F.col(id_col).isNotNull()).groupBy(F.col(id_col).alias("id")).agg(*[F.max(F.coalesce(f, F.lit(False)).cast("long")).alias(c) for c, f in flags.items()])
    judged = judge_texts(docs, id_col).join(known, "id", "left").fillna(0, list(flags))
    counts = count_masks(write_table(judged, "judged"), list(flags))
    return audit_orders(counts, FILTERS, {"good": "good_lost", "toxic": "toxic_lost"})
