"""Exact order statistics per group without gathering a group into one task.

An approximate quantile sketch (Greenwald-Khanna, deterministic rank error
1/accuracy) brackets each target rank; only the distinct values inside the
bracket are then ranked exactly. Rows of a large group are never sorted
together, and heavy duplicates collapse to one (value, count) row each.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventmetrics.runtime import broadcast_if_small, cut_lineage


def exact_quantiles(df: DataFrame, keys: list[str], value: str, probs: dict[str, float],
                    accuracy: int = 100_000, materialize: bool = True) -> DataFrame:
    """Per group: n and, for each name -> p, the value at 1-based position ceil(p * n) ascending.

    ``df`` rows with NULL ``value`` are ignored. Returns ``keys + ['n'] + list(probs)``.
    The (keys, value) rows are read several times (sketch, counts, bracket);
    with ``materialize`` they are checkpointed once to the shared checkpoint
    folder, so the input's own plan runs once and lineage stays short.
    """
    eps = 2.0 / accuracy
    vals = df.where(F.col(value).isNotNull()).select(*keys, F.col(value).alias("_v"))
    if materialize:
        vals = cut_lineage(vals)
    names = list(probs)
    lo_ps = [max(0.0, probs[n] - eps) for n in names]
    hi_ps = [min(1.0, probs[n] + eps) for n in names]
    stats = vals.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("_v", lo_ps, accuracy).alias("_lo"),
        F.percentile_approx("_v", hi_ps, accuracy).alias("_hi"))
    if materialize:
        stats = cut_lineage(stats)
    targets = stats.select(*keys, "n", F.posexplode(F.arrays_zip(
        F.array(*[F.lit(n) for n in names]).alias("name"),
        F.array(*[F.lit(probs[n]) for n in names]).alias("p"),
        F.col("_lo").alias("lo"), F.col("_hi").alias("hi"))).alias("_i", "t"))
    targets = targets.select(*keys, "n", "t.name", "t.lo", "t.hi",
                             F.ceil(F.col("t.p") * F.col("n")).cast("long").alias("r"))
    # A few groups would gather all values in as many tasks; their targets go to the values instead.
    j = vals.join(broadcast_if_small(targets) if materialize else targets, keys, "inner")
    below = j.groupBy(*keys, "name").agg(F.count_if(F.col("_v") < F.col("lo")).alias("c_below"))
    inside = (j.where((F.col("_v") >= F.col("lo")) & (F.col("_v") <= F.col("hi")))
              .groupBy(*keys, "name", "_v").agg(F.count(F.lit(1)).alias("c")))
    w = Window.partitionBy(*keys, "name").orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    ranked = (inside.join(below, keys + ["name"], "inner").join(targets.select(*keys, "name", "r"),
                                                                 keys + ["name"], "inner")
              .withColumn("_cum", F.col("c_below") + F.sum("c").over(w))
              .where(F.col("_cum") >= F.col("r"))
              .groupBy(*keys, "name").agg(F.min("_v").alias("q")))
    wide = ranked.groupBy(*keys).pivot("name", names).agg(F.first("q"))
    return stats.select(*keys, "n").join(wide, keys, "left").select(*keys, "n", *names)


def position(p: float, n: int) -> int:
    """1-based position ceil(p * n) used by ``exact_quantiles``."""
    return max(1, math.ceil(p * n))
