"""Piece ids against the sentencepiece library, and a Viterbi search against all segmentations."""

import hashlib
import itertools
import os
import random

import sentencepiece

from eventmetrics.llm import sentence_pieces
from eventmetrics.llm.sentence_pieces import Pieces, check_pieces, decode_pieces, encode_pieces, load_pieces

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_ids_equal_the_library():
    rng = random.Random(1)
    parts = ["a", "b", "the", " ", "  ", "\n", "\t", "é", "\xa0", "12", "!", "漢", "\U0001F600", "ing"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randrange(30))) for _ in range(3000)]
    texts += ["".join(rng.choices(["in", "the", "ing", "a", "漢"], k=900)), " " * 700 + "x" * 500 + " " * 129, ""]  # single long words
    library = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    assert [x.tolist() for x in load_pieces(MODEL).encode(texts)] == library.encode(texts)


def test_viterbi_finds_the_best_segmentation():
    rng = random.Random(2)
    vocabulary = {"".join(p): -rng.random() * 9 for n in (1, 2, 3) for p in itertools.product("ab▁", repeat=n) if n == 1 or rng.random() < 0.5}
    pieces = Pieces(list(vocabulary), list(vocabulary.values()), merges=False)

    def best(word):
        return max((vocabulary[word[:i]] + (best(word[i:]) if word[i:] else 0) for i in range(1, min(3, len(word)) + 1) if word[:i] in vocabulary), default=-1e9)
    for text in {"".join(rng.choice("ab") for _ in range(rng.randrange(1, 12))) for _ in range(200)}:
        found = pieces.encode([text])[0]
        assert pieces.decode(found) == text and abs(sum(list(vocabulary.values())[i] for i in found) - best("▁" + text)) < 1e-9


def test_known_words_are_forgotten_in_time(monkeypatch):
    monkeypatch.setattr(sentence_pieces, "_KNOWN", 5)
    pieces, library = load_pieces(MODEL), sentencepiece.SentencePieceProcessor(model_file=MODEL)
    for text in ("a few words that come once", "a few words again", "and others that follow", "a few words again"):
        assert pieces.encode([text, None])[0].tolist() == library.encode(text)
        assert len(pieces.known) <= 5 + 6


def test_texts_are_checked_in_one_pass(spark):
    rows = [(1, "Two  words\n", 0), (2, "", 0), (3, None, 0), (None, " x" * 9000, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_pieces int")
    library, found = sentencepiece.SentencePieceProcessor(model_file=MODEL), {r.doc_id: r for r in check_pieces(docs, MODEL).collect()}
    for i, text, _ in rows:
        ids = None if text is None else library.encode(text)
        digest = None if text is None else hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert tuple(found[i]) == (i, None if text is None else len(ids), digest, True)
    assert check_pieces(docs.limit(0), MODEL).collect() == []


def test_columns_round_trip(spark):
    rows = [(1, "Two  words\n"), (2, ""), (3, None), (4, " x" * 9000)]
    docs = encode_pieces(spark.createDataFrame(rows, "doc_id long, text string"), MODEL)
    assert sorted((r.doc_id, r.decoded) for r in decode_pieces(docs, MODEL).collect()) == rows
