"""Fingerprints against exact shingle sets of texts made up here."""

import random

from pyspark.sql import functions as F

from eventmetrics.llm import fingerprints as fp


def test_estimates_and_merging(spark):
    rng = random.Random(1)
    a, b = [f"w{rng.random()}" for _ in range(3000)], [f"v{rng.random()}" for _ in range(1000)]
    rows = [(" ".join(a), " ".join(a[:2000] + b)), ("A b\n c", " a B c"), (None, ""), ("one two three four five six", "one two three four five"), ("", "x")]
    t = fp.with_fingerprint(fp.with_fingerprint(spark.createDataFrame(rows, "a string, b string"), "a", "x"), "b", "y")
    got = [tuple(r) for r in t.select(fp.resemblance(F.col("x"), F.col("y")), fp.containment(F.col("x"), F.col("y")), fp.distinct_shingles(F.col("x")), F.size("x")).collect()]
    assert abs(got[0][0] - 0.5) < 0.15 and abs(got[0][1] - 2 / 3) < 0.2 and abs(got[0][2] / 2996 - 1) < 0.3 and got[0][3] == 128
    assert got[1][:3] == (1, 1, 1) and got[2] == (1, 1, 0, 0) and got[3][0] == 0.5 and got[4][:2] == (0, 1)
    parts = fp.with_fingerprint(spark.createDataFrame([(" ".join(a[:1504]), " ".join(a[1500:]), " ".join(a))], "a string, b string, c string"), "a", "x")
    parts = fp.with_fingerprint(fp.with_fingerprint(parts, "b", "y"), "c", "z")
    assert parts.where(fp.merge(F.col("x"), F.col("y")) == F.col("z")).count() == 1


def test_next_row_in_ranges(spark):
    ids = random.Random(2).sample(range(-50, 10**9), 500)
    docs = spark.createDataFrame([(i, f"t{i}") for i in ids], "doc_id long, text string").repartition(7)
    follows = {a: f"t{b}" for a, b in zip(sorted(ids), sorted(ids)[1:] + [min(ids)])}
    for parts in (1, 2, 13, 600):
        assert dict(map(tuple, fp.with_next(docs, {"text": "n"}, parts=parts).select("doc_id", "n").collect())) == follows
    assert fp.with_next(docs.limit(0), {"text": "n"}).count() == 0
    assert fp.with_next(docs.limit(1), {"doc_id": "n"}).where("n = doc_id").count() == 1
