"""The filter audit against running every order of the filters, on texts made up here."""

import random
import re
from itertools import permutations

from eventmetrics.llm.filter_audit import audit_filters

SCHEMA = "doc_id long, text string, source string, part string, mask string"


def run_all_orders(docs, labels):
    """Each order of the filters applied step by step."""
    quality = {i for i, q, _ in labels if q == 1}
    toxic = {i for i, _, t in labels if t == 1}
    texts = [(i, t or "", s or "") for i, t, s, *_ in docs]

    def fails(i, text):
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        tests = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
                 "D": bool(re.search(r"[#$%&*|]", text)), "E": any(text == t and j < i for j, t, _ in texts)}
        return {name for name, failed in tests.items() if failed}

    failed = {i: fails(i, t) for i, t, _ in texts}
    out = {}
    for part in {s for *_, s in texts}:
        ids = {i for i, _, s in texts if s == part}
        shapley = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = set(ids)
            for step, name in enumerate(order, 1):
                gone = {i for i in left if name in failed[i]}
                all_failing = {i for i in ids if name in failed[i]}
                redundant = len(all_failing - left)
                left -= gone
                shapley[name] += len(gone)
                out[part, "".join(order), step] = [len(left), len(gone), redundant, sum(failed[i] == {name} for i in ids), len(gone & quality), len(gone & toxic)]
        for (p, order, step), row in out.items():
            if p == part:
                row.append(shapley[order[step - 1]])
    return out


def test_equals_running_every_order(spark):
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(400)] + ["Big", "a\xa0b", "é", "x y", "CAPS"]
    pool = [None, "", " \n", "100 %", "one two"]
    for _ in range(25):
        text = " ".join(rng.choices(vocabulary[: rng.choice([20, 400, 405])], k=rng.choice([5, 199, 200, 300])))
        pool.append(text + rng.choice(["", "", "|", "\tEND"]))
    pool.append("long " * 100_000)
    docs = [(i, rng.choice(pool), rng.choice(["web", "web", "web", "", None, "books"]), "clash", "clash") for i in rng.sample(range(10_000), 150)]
    labels = [(i, rng.choice([0, 1, None]), rng.choice([0, 1, None])) for i, *_ in docs if rng.random() < 0.5] + [(None, 1, 1)]
    found = audit_filters(spark.createDataFrame(docs, SCHEMA).repartition(5), spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    assert found.columns == ["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
    rows = found.collect()
    assert len(rows) == 3 * 600
    assert {tuple(r[:3]): list(r[3:]) for r in rows} == run_all_orders(docs, labels)


def test_rows_without_ids_and_repeated_rows(spark):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    docs = spark.createDataFrame([(None, "same"), (7, "same"), (None, "other"), (None, "other"), (8, "twice"), (8, "twice")], "doc_id long, text string").selectExpr("*", "'s' source")
    first = audit_filters(docs, labels).where("filter_order = 'EABCD' and step = 1").collect()
    assert [(r.removed, r.kept) for r in first] == [(3, 3)]  # one row of each text stays
    assert audit_filters(docs.limit(0), labels).collect() == []
