"""The single-check primitives on small made-up tables, including NULLs and repeats."""

from pyspark.sql import functions as F

from eventmetrics.operators import quality as q


def test_primitives(spark):
    df = spark.createDataFrame(
        [("a", 1, "x"), ("a", 2, None), (None, 3, "y"), ("b", None, "Y"), ("c", -1, "x")],
        "k string, n int, v string")
    assert q.not_null_violations(df, "k").count() == 1
    assert [tuple(r) for r in q.unique_violations(df, "k").collect()] == [("a", 2)]
    got = {tuple(r) for r in q.accepted_values_violations(df, "v", ["x", "y"]).collect()}
    assert got == {("Y", 1)}
    assert q.accepted_values_violations(df, "v", ["x", "y"], where=F.col("n") > 0).count() == 0
    # NULL n passes; only the negative row fails.
    assert [r.k for r in q.expression_violations(df, "n >= 0").collect()] == ["c"]
    parent = spark.createDataFrame([("a",), (None,)], "id string")
    orphans = {r.k for r in q.relationship_violations(df, "k", parent, "id").collect()}
    assert orphans == {"b", "c"}
