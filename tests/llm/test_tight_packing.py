"""Minimum bin slack against trying every combination, and round trips of packed documents made up here."""

import os
import random
from collections import Counter, defaultdict
from itertools import product

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from eventmetrics.llm.tight_packing import fullest_combination, pack_tightly, plan_sequences, tokenise

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_no_combination_is_fuller():
    rng = random.Random(4)
    for _ in range(300):
        size = rng.randrange(5, 40)
        counts = {rng.randrange(1, size + 1): rng.randrange(1, 4) for _ in range(rng.randrange(1, 6))}
        taken = fullest_combination(counts, size)
        total = sum(n * c for n, c in taken.items())
        assert max(counts) in taken and all(c <= counts[n] for n, c in taken.items())
        sums = [sum(n * c for n, c in zip(counts, chosen)) for chosen in product(*[range(c + 1) for c in counts.values()]) if chosen[list(counts).index(max(counts))]]
        assert total == max(s for s in sums if s <= size)


def test_few_sequences_for_many_documents():
    rng = np.random.default_rng(5)
    lengths = np.clip(rng.lognormal(6, 1, 200_000), 1, 2048).astype(int)
    plan = plan_sequences(dict(Counter(lengths.tolist())), 2048)
    runs = plan.groupby("length")["first_rank"].apply(list)
    assert set(runs.index) == set(lengths)
    sequences = (plan["first_sequence"].max() + 1)  # the last run has one sequence at least
    assert sequences <= 1.001 * lengths.sum() / 2048 + 1


def test_packed_pieces_are_whole_and_gapless(spark):
    rng = random.Random(6)
    rows = [(i, rng.choice([1, 1, 64, 33, 33, 33, rng.randrange(1, 65)]), "x", 5, "y") for i in range(3000)]
    pieces = spark.createDataFrame(rows, "doc_id long, length long, offset string, row int, part string").repartition(7)
    packed = pack_tightly(pieces, 64)
    assert packed.columns == ["doc_id", "length", "row", "part", "sequence_id", "offset"]
    packed = packed.collect()
    assert Counter((r.doc_id, r.length) for r in packed) == Counter((i, n) for i, n, *_ in rows)
    sequences = defaultdict(list)
    for r in packed:
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        places.sort()
        assert [o for o, _ in places] == [sum(n for _, n in places[:i]) for i in range(len(places))] and sum(n for _, n in places) <= 64


def test_documents_come_back_from_their_sequences(spark):
    texts = {1: "word " * 30, 2: None, 3: "", 4: "a b", 5: "Ünïcode <|endoftext|> \n" * 3, 6: " w" * 31, 7: " w" * 32}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    packed = pack_tightly(tokenise(docs, MODEL, sequence_tokens=16), 16).orderBy("doc_id", "piece").collect()
    model, ids = Tokenizer.from_file(MODEL), defaultdict(bytes)
    for r in packed:
        assert r.start == len(ids[r.doc_id]) // 4 and r.length == len(r.ids) // 4 and (r.length == 16 or r.piece == 0)
        ids[r.doc_id] += bytes(r.ids)
    for i, text in texts.items():
        assert ids[i] == np.array([*model.encode(text or "", add_special_tokens=False).ids, 0], "<u4").tobytes()
    assert pack_tightly(tokenise(docs.limit(0), MODEL)).collect() == []


def test_a_frequent_length_is_ranked_in_parts(spark):
    rows = spark.range(0, 20_000, 1, 8).withColumn("length", F.when(F.col("id") % 3 == 0, 7).otherwise(F.col("id") % 16 + 1))
    places = pack_tightly(rows, 16).groupBy("sequence_id").agg(F.sum("length").alias("n"), F.max(F.col("offset") + F.col("length")).alias("end"))
    assert places.where("n != end or n > 16").count() == 0
