"""Small tests of language identification, license search, vector search and token rollups, on rows made up here."""

import os
import random

from eventmetrics.llm import jobs, language_id, token_rollup
from eventmetrics.llm.licenses import NOTICES, Template, find_licenses
from eventmetrics.llm.vector_search import nearest
from eventmetrics.runtime import new_run_dir

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_languages_are_learnt(spark):
    rows = [(1, "the cat and the dog sat there", "en"), (2, "der Hund und die Katze saßen dort", "de"), (3, None, "en"), (4, "x", None)]
    profiles = language_id.fit_profiles(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    asked = [(1, "The dog and the cat", "a"), (2, "die Katze und der Hund", "b"), (3, None, "c"), (4, "12 !", "d"), (5, "", None)]
    docs = spark.createDataFrame(asked, "doc_id long, text string, score string")
    got = {r.doc_id: (r.lang_pred, r.score > 0) for r in language_id.identify_language(docs, profiles).collect()}
    assert got == {1: ("en", True), 2: ("de", True), 3: ("und", False), 4: ("und", False), 5: ("und", False)}
    assert {r.lang_pred for r in language_id.identify_language(docs, {}).collect()} == {"und"}


def test_languages_of_held_out_documents(spark):
    """Most documents of the given tables that took no part in learning get the language of their label."""
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    labels = spark.read.parquet(f"{folder}/documents.parquet").where("length(text) > 20").select("doc_id", "lang")
    found = jobs.language_predictions(spark, folder).where("held_out").join(labels.where("lang is not null"), "doc_id")
    right = found.selectExpr("avg(cast(lang_pred = lang as int))", "count(*)").first()
    assert right[1] > 200 and right[0] > 0.97


def test_vectors_of_long_texts_and_many_letters(monkeypatch):
    rng = random.Random(4)
    words = lambda letters, n: "".join(rng.choices([*letters, " ", "! 1 ", " " * 90], k=n))
    texts = [words("abcdeé", 5000), words([chr(c) for c in range(0x4E00, 0x9FFF)], 5000), "ab" + " " * 3000 + "c", "", None, "x"]
    whole = language_id.text_vectors(texts, 64)
    monkeypatch.setattr(language_id, "_PORTION", (700, 1))
    monkeypatch.setattr(language_id, "_GRAMS", 50)
    assert (language_id.text_vectors(texts, 64)[[0, 1, 3, 4, 5]] == whole[[0, 1, 3, 4, 5]]).all()


def test_license_places(spark):
    rows = [(1, "x " * 14 + "Under the\nMIT-license, under the MIT License"), (2, None), (3, "the mit under license"),
            (4, "licensed under GNU general public license, version 3")]
    got = {r.doc_id: (r.n_words, [(m.label, m.word, m.phrase) for m in r.matches]) for r in find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[1] == (22, [("mit", 14, True), ("mit", 18, True)]) and got[2] == (0, []) and got[3] == (4, [])
    assert [m[0] for m in got[4][1]] == ["gpl-3"]


def test_license_notices_are_found_at_every_place(spark):
    notice = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU General
        Public License as published by the Free Software Foundation, either version 3 of the License"""
    long = Template("long", " ".join(f"w{i}" for i in range(40)), 0.9)
    texts = [("gpl-3", notice, 13), ("long", long.words.replace("w7 ", "and then "), 0)]
    rows = [(n * 100 + before, "x " * before + text + " y" * 50) for n, (_, text, _) in enumerate(texts) for before in range(33)]
    rows.append((999, "licensed under the gnu general public" + " x" * 40 + " license version 3"))
    rows.append((1000, f"{notice}. {notice}"))
    found = find_licenses(spark.createDataFrame(rows, "doc_id long, text string"), NOTICES + (long,))
    got = {r.doc_id: [(m.label, m.word) for m in r.matches] for r in found.collect()}
    assert got.pop(999) == [] and got.pop(1000) == [("gpl-3", 13), ("gpl-3", 48)]
    assert got == {n * 100 + before: [(label, before + at)] for n, (label, _, at) in enumerate(texts) for before in range(33)}


def test_licenses_equal_a_search_of_all_windows(spark):
    rng, template = random.Random(8), Template("t", "a b c d e f", 0.7)
    texts = [[rng.choice("abcdefxyz" if rng.random() < 0.3 else "xyzwv") for _ in range(rng.randrange(80))] for _ in range(300)]
    found = find_licenses(spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string"), (template,)).collect()
    for r in found:
        windows = [len(set(texts[r.doc_id][i : i + 24]) & set("abcdef")) for i in range(len(texts[r.doc_id]))]
        assert max(windows, default=0) < 5 if not r.matches else max(m.share for m in r.matches) == max(windows) / 6
    assert 30 < sum(bool(r.matches) for r in found) < 270


def test_notices_of_common_licenses(spark):
    texts = {"mit": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal",
             "apache-2": "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
             "isc": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that",
             "lgpl": "under the terms of the GNU Lesser General Public License as published", "agpl": "the GNU Affero General Public License as published",
             "cc-by": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
             "unlicense": "This is free and unencumbered software released into the public domain."}
    found = find_licenses(spark.createDataFrame(list(texts.items()), "doc_id string, text string")).collect()
    assert {r.doc_id: {m.label for m in r.matches} for r in found} == {label: {label} for label in texts}


def test_nearest_vectors_are_exact_over_all_cells(spark):
    rng = random.Random(1)
    data = [(i, [rng.gauss(0, 1) for _ in range(6)]) for i in range(300)]
    data += [(i, data[0][1]) for i in range(300, 330)] + [(400, None), (401, [0.0] * 6), (402, [float("nan")] * 6), (403, [1.0]), (404, [None] * 6)]
    table = spark.createDataFrame(data, "id long, vector array<double>")
    good = [(i, v) for i, v in data if i < 400]
    got = {}
    for r in nearest(table, table.where("id % 50 = 0"), k=4, centroids=5, share=1.0, block=16).collect():
        got.setdefault(r.query_id, {})[r["rank"]] = r.id
    for q, v in good:
        if q % 50 == 0:
            order = sorted((sum((a - b) ** 2 for a, b in zip(v, w)) ** 0.5, i) for i, w in good if i != q)
            assert [got[q][n] for n in (1, 2, 3, 4)] == [i for _, i in order[:4]]
    assert set(got) == {i for i, _ in good if i % 50 == 0}
    assert nearest(table.limit(0), table.limit(0)).count() == 0


def test_equally_near_vectors_go_to_the_smallest_ids(spark):
    data = [(1000 - i, [1.0 if i == j else 0.0 for j in range(60)]) for i in range(60)] + [(2000, [1.0] * 60)]
    table = spark.createDataFrame(data, "id long, vector array<double>")
    got = nearest(table, table.where("id = 2000"), k=3, centroids=1, share=1.0).collect()
    assert sorted((r["rank"], r.id) for r in got) == [(1, 941), (2, 942), (3, 943)]


def test_totals_follow_changes_and_repeated_commits(spark):
    schema = "doc_id long, source string, lang string, text string"
    counts = lambda rows: token_rollup.count_tokens(spark.createDataFrame(rows, schema), [MODEL])
    store, first = new_run_dir(spark, "token-test"), counts([(1, "a", "en", "one two"), (2, "a", None, None), (3, "b", "en", "one")])
    for _ in range(2):
        token_rollup.commit("first", token_rollup.changes(added=first), store)
    token_rollup.commit("second", token_rollup.changes(counts([(1, "a", "en", "one two three")]), first.where("doc_id in (1, 3)")), store)
    got = token_rollup.totals(token_rollup.open_store(spark, store)).collect()
    assert sorted((r.source, r.lang or "", r.documents, r.tokens) for r in got) == [("a", "", 1, 0), ("a", "en", 1, 3)]


def test_token_totals_come_from_signed_batches(spark, tmp_path, monkeypatch):
    rows = [(i, f"text number {i}", "en" if i % 3 else "de", "web") for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    committed, commit = [], token_rollup.commit
    monkeypatch.setattr(token_rollup, "commit", lambda batch, delta, path: (committed.append((batch, delta.agg({"documents": "sum"}).first()[0])), commit(batch, delta, path)))
    got = {(r.source, r.lang): (r.documents, r.tokens) for r in jobs.token_totals(spark, str(tmp_path)).collect()}
    counts = token_rollup.count_tokens(docs, [MODEL]).groupBy("source", "lang").agg({"doc_id": "count", "tokens": "sum"}).collect()
    assert got == {(r.source, r.lang): (r["count(doc_id)"], r["sum(tokens)"]) for r in counts}
    assert len(committed) > len(dict(committed)) > 1 and min(n for _, n in committed) < 0
