"""The prefix trie of conversations against a plain one built from tuples; all turns are made up for these tests."""

import hashlib
import random
from collections import defaultdict

import pytest

from eventmetrics.llm import conversation_trie
from eventmetrics.llm.conversation_trie import ZFastTrie, shared_prefixes, two_fattest

SCHEMA = "conv_id long, turn long, role string, text string, depth string, node int"


def plain_tree(conversations):
    """Every node's figures from lists of (role, text) turns by conversation."""
    members = defaultdict(list)
    for c, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(c)
    out = set()
    for path, ids in members.items():
        below = [p for p in members if p[: len(path)] == path]
        leaves = [p for p in below if not any(len(q) == len(p) + 1 and q[: len(p)] == p for q in members)]
        saved = sum((len(members[p]) - 1) * len(p[-1][1].encode()) for p in below if p)
        ends = ",".join(str(c) for c in ids if len(conversations[c]) == len(path))
        out.add((ids[0], len(path), members[path[:-1]][0] if path else None, len(ids), sum(len(p) == len(path) + 1 for p in below), len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return out


def made_up(rng, n):
    say = [("user", "hi"), ("user", "hé"), ("assistant", "hi"), ("user", ""), ("", "x"), ("assistant", "long " * 50)]
    out = {}
    for c in rng.sample(range(20_000), n):
        start = rng.choice(list(out.values()))[: rng.randrange(12)] if out and rng.random() < 0.7 else []
        out[c] = start + rng.choices(say, k=rng.choice([0, 0, 1, 2, 9]))
    return out


@pytest.mark.parametrize("section, batch", [(512, 200_000), (3, 20)])
def test_equals_a_plain_tree(spark, monkeypatch, section, batch):
    monkeypatch.setattr(conversation_trie, "SECTION", section)
    rng = random.Random(section)
    conversations = made_up(rng, 120)
    rows = [(c, None if i == 0 else 3 * i, r or None, t or None, "clash", 1) for c, turns in conversations.items() for i, (r, t) in enumerate(turns)]
    rng.shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    found = shared_prefixes(spark.createDataFrame([*rows, (None, 1, "user", "lost", "", 1)], SCHEMA).repartition(3), ids)
    assert found.columns == ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    found = [tuple(r) for r in found.collect()]
    assert len(found) == len(set(found)) and set(found) == plain_tree(conversations)


def test_no_conversations_and_only_empty_ones(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert shared_prefixes(none).collect() == []
    ids = spark.createDataFrame([(5,), (3,), (5,)], "conv_id long")
    assert [tuple(r) for r in shared_prefixes(none, ids).collect()] == [(3, 0, None, 2, 0, 1, 0, hashlib.sha256(b"3,5").hexdigest())]


def test_a_long_conversation_and_many_copies(spark):
    """A third of the conversations are equal; their ids are joined in several groups of neighbours."""
    conversations = {c * 700: [("user", "same")] * 2 for c in range(40)} | {1: [("user", f"turn {i % 7}") for i in range(1300)]}
    rows = [(c, i, r, t, "", 0) for c, turns in conversations.items() for i, (r, t) in enumerate(turns)]
    found = {(r.conv_id, r.depth): r for r in shared_prefixes(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert len(found) == 1 + 2 + 1300
    assert (found[0, 0].n_convs, found[0, 0].n_leaves, found[0, 0].saved_tokens) == (41, 2, 39 * 2 * 4)
    assert found[0, 2].ends_sha256 == hashlib.sha256(",".join(str(700 * c) for c in range(40)).encode()).hexdigest()
    assert found[1, 1300].parent_conv_id == 1 and found[1, 1300].n_children == 0


def test_few_lookups_find_the_exit():
    assert [two_fattest(a, b) for a, b in ((0, 1), (0, 7), (4, 7), (5, 7), (8, 15), (7, 8))] == [1, 4, 6, 6, 12, 8]
    trie, path = ZFastTrie(), [bytes([i]) for i in range(200)]
    trie.insert(path[:150], 1)
    trie.insert(path[:70], 2)
    at, below = trie.locate([*path[:100], b"other"])
    assert (at.extent, below.extent) == (70, 150)
    assert len(trie.handles) == len(trie.edges) == 2
