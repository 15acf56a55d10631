"""Near-duplicate groups against all pairs compared one by one, on texts made up here."""

import random

from eventmetrics.llm.jaccard_join import near_duplicate_groups


def brute_force(rows, percent=80):
    sets = []
    for _, text in rows:
        w = (text or "").translate({c: c + 32 for c in range(65, 91)})
        for c in "\t\n\v\f\r":
            w = w.replace(c, " ")
        w = [x for x in w.split(" ") if x]
        sets.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    root = list(range(len(rows)))

    def top(i):
        while root[i] != i:
            i = root[i]
        return i
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                root[top(i)] = top(j)
    least = {}
    for i, (doc, _) in enumerate(rows):
        least[top(i)] = min(least.get(top(i), doc), doc)
    return sorted((doc, len(sets[i]), least[top(i)]) for i, (doc, _) in enumerate(rows))


def edited(rng, words, n):
    words = list(words)
    for _ in range(n):
        words[rng.randrange(len(words))] = f"w{rng.randrange(10**6)}"
    return words


def made_up_texts():
    rng = random.Random(3)
    word = lambda: f"w{rng.randrange(3000)}"
    passage = [word() for _ in range(60)]
    rows = []
    for _ in range(6):
        base = [word() for _ in range(rng.choice([8, 40, 150]))]
        rows += [" ".join(base)] * rng.choice([1, 4])
        rows += [" ".join(edited(rng, base, rng.randrange(1, 6))) for _ in range(25)]
    rows += [" ".join([word() for _ in range(30)] + passage) for _ in range(30)]
    rows += [None, "", " \n\t", "One two", "one  TWO", "one", "É é", "x" * 5000, None]
    rng.shuffle(rows)
    return list(enumerate(rows))


def test_groups_equal_brute_force(spark):
    rows = made_up_texts()
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, node string").repartition(5)
    for options in ({}, {"bucket_shingles": 500, "held_shingles": 700, "block": 7}):
        got = sorted(tuple(r) for r in near_duplicate_groups(docs, **options).collect())
        assert got == brute_force(rows)


def test_common_shingles_and_large_groups(spark, monkeypatch):
    from eventmetrics.llm import jaccard_join
    rng = random.Random(5)
    base = [f"b{i}" for i in range(60)]
    rows = [(i, " ".join(edited(rng, base, rng.randrange(4)))) for i in range(700)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(2)
    assert jaccard_join.COMMON < 300
    assert sorted(map(tuple, near_duplicate_groups(docs, block=64).collect())) == brute_force(rows)


def test_empty_table_and_repeated_ids(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicate_groups(none).collect() == []
    rows = [(1, "a b c d e f"), (1, "a b c d e f"), (1, "q r s"), (0, "q r s"), (None, "q r s")]
    got = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(((r[0] is None, r[0] or 0, r[1], r[2]) for r in got.collect())) == [
        (False, 0, 1, 0), (False, 1, 1, 0), (False, 1, 2, 1), (False, 1, 2, 1), (True, 0, 1, 0)]
