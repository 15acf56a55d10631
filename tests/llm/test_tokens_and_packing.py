"""Token ids against the tokenizers library, and packing of lengths made up here."""

import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from eventmetrics.llm.packing import pack, ranking_shares, token_pieces
from eventmetrics.llm.tokens import token_ids

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_ids_equal_the_library():
    rng = random.Random(1)
    parts = ["a", "b", "the", " ", "  ", "\n", "\t", "'s", "é", "\xa0", "\x85", "\x1c", " ", "12", "!", "<|endoftext|>", "漢", "'", "\r", ".", ",\n", "|", "abc", "²", "n't"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randrange(30))) for _ in range(20_000)]
    model = Tokenizer.from_file(MODEL)
    for text, ids in zip(texts, token_ids(texts, MODEL), strict=True):
        assert ids == np.array(model.encode(text, add_special_tokens=False).ids, "<u4").tobytes(), repr(text)
    assert list(token_ids([None, ""], MODEL)) == [b"", b""]


@pytest.mark.parametrize("part", [" ", "a", "xyzzy", "\n ", "!?"])
def test_ids_of_very_long_runs(part):
    text = part * (1_000_000 // len(part)) + "end"
    assert list(token_ids([text], MODEL)) == [np.array(Tokenizer.from_file(MODEL).encode(text, add_special_tokens=False).ids, "<u4").tobytes()]


def test_tokenizers_of_other_kinds_use_their_own_library():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    text = "It's  A Test, of Words"
    assert list(token_ids([text], path)) == [np.array(Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids, "<u4").tobytes()]


def test_pieces_fill_sequences_without_gaps(spark):
    rng = random.Random(2)
    rows = [(i, rng.choice([1, 64, 64, 64, rng.randrange(1, 65)]), "x") for i in range(3000)]
    packed = pack(spark.createDataFrame(rows, "doc_id long, length long, offset string").withColumn("start", F.lit(0)), 64, rows_per_task=100).collect()
    assert Counter((r.doc_id, r.length) for r in packed) == Counter((i, n) for i, n, _ in rows)
    sequences = defaultdict(list)
    for r in packed:
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        places.sort()
        assert [o for o, _ in places] == [sum(n for _, n in places[:i]) for i in range(len(places))] and sum(n for _, n in places) <= 64
    assert len(sequences) * 64 < 1.02 * sum(n for _, n, _ in rows) + 64


def test_long_pieces_are_ranked_in_more_shares():
    assert ranking_shares({2048: 100_000, 2: 100_000, 1: 400_000}, 200_000, 4_000_000) == {2048: 52, 2: 1, 1: 3}


def test_documents_are_cut_and_end_marked(spark):
    docs = spark.createDataFrame([(1, "word " * 30), (2, None), (None, "")], "doc_id long, text string")
    rows = sorted(token_pieces(docs, MODEL, sequence_tokens=16).collect(), key=lambda r: (r.doc_id is None, r.doc_id, r.start))
    assert [(r.doc_id, r.start, r.length, r.doc_tokens) for r in rows] == [(1, 0, 16, 32), (1, 16, 16, 32), (2, 0, 1, 1), (None, 0, 1, 1)]
    assert bytes(rows[1].ids)[-4:] == b"\1\0\0\0"
    assert pack(token_pieces(docs.limit(0), MODEL)).collect() == []
