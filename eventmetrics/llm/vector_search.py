"""Approximate nearest neighbours with an inverted multi-index.

Vectors are cut in half and each half is quantised on its own, so k centroids per half make k * k
cells. A query visits cells in the order of summed distance to both centroids, kept in a heap, until
they hold enough vectors; those are ranked again by their true distance.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventmetrics.runtime import write_table


class Codebook(NamedTuple):
    """Centroids of the first and of the second half."""
    first: np.ndarray
    second: np.ndarray

    def distances(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        cut = self.first.shape[1]
        return _squares(vectors[:, :cut], self.first), _squares(vectors[:, cut:], self.second)


def _squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances between the rows of both."""
    return np.maximum((a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * a @ b.T, 0)


def _k_means(rows: np.ndarray, k: int, steps: int = 12) -> np.ndarray:
    centres = rows[np.random.default_rng(0).choice(len(rows), min(k, len(rows)), replace=False)]
    for _ in range(steps):
        nearest = _squares(rows, centres).argmin(1)
        centres = np.stack([rows[nearest == i].mean(0) if (nearest == i).any() else c for i, c in enumerate(centres)])
    return centres


def usable(vector: str) -> Column:
    """Whether a vector is neither null nor zero and has finite components only."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.col(vector).isNotNull() & F.coalesce(F.forall(vector, finite) & F.exists(vector, lambda x: x != 0), F.lit(False))


def fit_codebook(vectors: DataFrame, centroids: int, sample: int = 20_000) -> Codebook | None:
    """Centroids from at most ``sample`` vectors, picked by a hash; None without vectors."""
    rows = vectors.orderBy(F.xxhash64("vector"), "id").select("vector").limit(sample).collect()
    if not rows:
        return None
    data = np.array([r[0] for r in rows], float)
    cut = data.shape[1] // 2
    return Codebook(_k_means(data[:, :cut], centroids), _k_means(data[:, cut:], centroids))


def _cells_by_distance(first: np.ndarray, second: np.ndarray) -> Iterator[tuple[int, int]]:
    """Pairs of centroids in ascending order of summed distance."""
    a, b = np.argsort(first), np.argsort(second)
    heap, seen = [(first[a[0]] + second[b[0]], 0, 0)], {(0, 0)}
    while heap:
        _, i, j = heapq.heappop(heap)
        yield int(a[i]), int(b[j])
        for x, y in ((i + 1, j), (i, j + 1)):
            if x < len(a) and y < len(b) and (x, y) not in seen:
                seen.add((x, y))
                heapq.heappush(heap, (first[a[x]] + second[b[y]], x, y))


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10, centroids: int = 16, share: float = 0.65, block: int = 4096) -> DataFrame:
    """(query_id, rank, id, score): the ``k`` nearest vectors found for each query but itself, by distance.

    Both tables have ``id`` and ``vector``. Null, zero and non-finite vectors take no part, nor do those
    whose length isn't the most common one. Equal distances go to the smaller id. Cells are visited until
    they hold ``share`` of the different vectors: clustered data need a small share, data that fill all
    dimensions evenly more than half for a recall above 0.9; 1 gives exact results. Of equal
    vectors the ``k`` + 1 smallest ids are kept, as no others can appear. Large cells are searched in
    parts of about ``block`` vectors.
    """
    spark = vectors.sparkSession
    clean = lambda t: t.select("id", F.col("vector").cast("array<double>").alias("vector")).where(usable("vector"))
    length = clean(vectors).groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    length = length.n if length else 0
    ids = vectors.schema["id"].dataType.simpleString()
    per_vector = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    kept = clean(vectors).where(F.size("vector") == length).withColumn("n", per_vector).where(F.col("n") <= k + 1)
    unique = write_table(kept.groupBy("vector").agg(F.min("id").alias("id"), F.sort_array(F.collect_list("id")).alias("ids")), "vectors")
    asked = write_table(clean(queries).where(F.size("vector") == length), "queries")
    book = fit_codebook(unique, centroids)
    if book is None:
        return spark.createDataFrame([], f"query_id {ids}, rank int, id {ids}, score double")
    width = len(book.second)

    @F.pandas_udf("int")
    def cell_of(vector: pd.Series) -> pd.Series:
        if vector.empty:
            return pd.Series([], dtype="int32")
        a, b = book.distances(np.stack(vector))
        return pd.Series(a.argmin(1) * width + b.argmin(1))

    index = write_table(unique.withColumn("cell", cell_of("vector")), "cells")
    sizes = dict(map(tuple, index.groupBy("cell").count().collect()))  # at most centroids squared
    candidates = share * sum(sizes.values())

    def probe(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for at in range(0, len(frame), 1000):
                part = frame.iloc[at : at + 1000]
                for asked_id, vector, a, b in zip(part["id"], part["vector"], *book.distances(np.stack(part["vector"]))):
                    reached = 0
                    for i, j in _cells_by_distance(a, b):
                        n = sizes.get(i * width + j, 0)
                        rows += [(asked_id, vector, i * width + j, p) for p in range(-(-n // block))]
                        reached += n
                        if reached >= candidates:
                            break
            yield pd.DataFrame(rows, columns=["query", "vector", "cell", "part"])

    def rank_part(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        rows = []
        if len(asked) and len(held):
            data, own = np.stack(held["vector"]), held["ids"].to_numpy()
            for at in range(0, len(asked), 256):
                part = asked.iloc[at : at + 256]
                wanted = np.stack(part["vector"])
                rough = _squares(wanted, data)
                few = min(len(data), k + 1)
                # All that may be as near as the last one wanted, given how far rounding can move both.
                error = 4 * (data.shape[1] + 4) * np.finfo(float).eps * ((wanted**2).sum(1) + (data**2).sum(1).max())
                limit = np.partition(rough, few - 1, axis=1)[:, few - 1] + error
                for query, vector, near in zip(part["query"], wanted, rough <= limit[:, None]):
                    near = np.flatnonzero(near)
                    true = np.sqrt(((data[near] - vector) ** 2).sum(1))
                    order = heapq.nsmallest(k + 1, ((s, own[i][0], i) for s, i in zip(true.tolist(), near.tolist())))
                    rows += [(query, own[i], s) for s, _, i in order]
        return pd.DataFrame(rows, columns=["query", "ids", "score"])

    # Queries with equal vectors are answered once.
    once = asked.groupBy("vector").agg(F.min("id").alias("id"))
    probes = once.mapInPandas(probe, f"query {ids}, vector array<double>, cell int, part int")
    parts = F.create_map(*[F.lit(x) for c, n in sizes.items() for x in (c, -(-n // block))])
    held = index.withColumn("part", F.pmod(F.xxhash64("id"), parts[F.col("cell")]).cast("int"))
    near = probes.groupBy("cell", "part").cogroup(held.groupBy("cell", "part")).applyInPandas(rank_part, f"query {ids}, ids array<{ids}>, score double")
    near = near.select("query", F.explode("ids").alias("id"), "score")
    by_score = lambda key: F.row_number().over(Window.partitionBy(key).orderBy("score", "id"))
    near = near.withColumn("rank", by_score("query")).where(F.col("rank") <= k + 1).drop("rank")
    answered = asked.join(once.select(F.col("vector").alias("v"), F.col("id").alias("query")), F.expr("vector = v")).select(F.col("id").alias("query_id"), "query")
    return answered.join(near, "query").where("id != query_id").withColumn("rank", by_score("query_id")).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
