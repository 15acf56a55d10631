"""Bottom-k fingerprints of texts: the k smallest hashes of their word shingles.

Fingerprints of parts merge into that of the whole set of shingles, and two of them estimate how
much their texts share. All functions build Spark SQL expressions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_fingerprint(docs: DataFrame, text_col: str = "text", out: str = "fingerprint", k: int = 128, width: int = 5) -> DataFrame:
    """``docs`` with ``out``, an ascending array of at most ``k`` 64-bit hashes.

    Words are split at ASCII white space, in lower case. Fewer than ``width`` words are one shingle;
    a text without words, or null, has an empty fingerprint.
    """
    words = F.array_remove(F.split(F.lower(F.coalesce(text_col, F.lit(""))), r"[\x20\x09-\x0D]+"), "")
    hashed = docs.withColumn("_words", F.transform(words, lambda w: F.xxhash64(w)))
    last = F.greatest(F.size("_words") - width, F.lit(0))
    shingle = lambda i: F.xxhash64(*[F.get("_words", i + j) for j in range(width)])
    hashes = F.when(F.size("_words") == 0, F.array().cast("array<bigint>")).otherwise(F.transform(F.sequence(F.lit(0), last), shingle))
    return hashed.withColumn(out, F.slice(F.sort_array(F.array_distinct(hashes)), 1, k)).drop("_words")


def merge(a: Column, b: Column, k: int = 128) -> Column:
    """The fingerprint of the shingles of both."""
    return F.slice(F.sort_array(F.array_union(a, b)), 1, k)


def resemblance(a: Column, b: Column, k: int = 128) -> Column:
    """Estimated Jaccard similarity, exact for up to ``k`` shingles in all; 1 if both are empty."""
    both = merge(a, b, k)
    return F.when(a == b, 1.0).otherwise(F.size(F.array_intersect(F.array_intersect(a, b), both)) / F.size(both))


def distinct_shingles(a: Column, k: int = 128) -> Column:
    """Estimated number of different shingles, exact below ``k``."""
    return F.when(F.size(a) < k, F.size(a).cast("double")).otherwise((k - 1) / ((F.element_at(a, k).cast("double") + 2.0**63) / 2.0**64))


def containment(a: Column, b: Column, k: int = 128) -> Column:
    """Estimated share of the shingles of ``a`` that ``b`` has too; 1 for an empty ``a``."""
    shared = resemblance(a, b, k) * distinct_shingles(merge(a, b, k), k)
    return F.when(F.size(a) == 0, 1.0).otherwise(F.least(F.lit(1.0), shared / distinct_shingles(a, k)))


def with_next(docs: DataFrame, columns: dict[str, str], order_by: str = "doc_id", parts: int | None = None) -> DataFrame:
    """``docs`` with columns of the row that follows by ``order_by`` (the first row follows the last).

    ``columns`` maps column names to the names of their successors' values. Rows are dealt into
    ``parts`` ranges of about equal size, and the first row of a range is also sent to the range
    before it. Rows with a null order value come first, but nothing leads to them; equal ones
    follow each other in any order.
    """
    parts = parts or 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cuts = docs.agg(F.min(order_by).alias("least"), F.percentile_approx(order_by, [i / parts for i in range(1, parts)] or [0.5], 20 * parts).alias("cuts")).first()
    bounds = sorted({cuts["least"], *(cuts["cuts"] or [])} - {None})
    if not bounds:
        return docs.select("*", *[F.lit(None).cast(docs.schema[a].dataType).alias(b) for a, b in columns.items()])
    held = F.lit(bounds)
    halve = lambda s, _: F.when(F.get(held, s.lo + s.step) <= F.col(order_by), F.struct((s.lo + s.step).alias("lo"), F.floor(s.step / 2).cast("int").alias("step"))).otherwise(
        F.struct(s.lo.alias("lo"), F.floor(s.step / 2).cast("int").alias("step")))
    steps = max(1, math.ceil(math.log2(len(bounds) + 1)))
    start = F.struct(F.lit(0).alias("lo"), F.lit(1 << (steps - 1)).alias("step"))
    ranged = docs.withColumn("_range", F.aggregate(F.sequence(F.lit(1), F.lit(steps)), start, halve, lambda s: s.lo))
    place = lambda r, guest: F.struct(r.alias("range"), F.lit(guest).alias("guest"))
    own, before = place(F.col("_range"), False), place(F.pmod(F.col("_range") - 1, F.lit(len(bounds))), True)
    sent = F.when(F.col(order_by) == F.get(held, F.col("_range")), F.array(own, before)).otherwise(F.array(own))
    dealt = ranged.withColumn("_place", F.explode(sent)).drop("_range")
    after = Window.partitionBy("_place.range").orderBy("_place.guest", order_by)
    return dealt.select("*", *[F.lead(a).over(after).alias(b) for a, b in columns.items()]).where("not _place.guest").drop("_place")
