"""SentencePiece encoding and decoding of text columns, many words at a time.

Words of equal length form a matrix of code points. All their substrings are hashed together and
looked up among the model's sorted piece hashes. Words of a unigram model then advance together
through a Viterbi search whose vectorised maxima store backpointers. A BPE model has merge ranks
for scores, and the best sum of ranks isn't what such a model encodes; its words instead merge their
best pair together, step by step, from the same table of scores.
"""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from eventmetrics.llm.words import mix, portions, powers

BLANK = "▁"
_BASE = np.uint64(0x9E3779B97F4A7C15)
_CELLS = 1 << 18  # substrings looked up at a time
_LONG = 128  # characters from which a word's pairs are kept in a heap
_KNOWN = 400_000  # words whose ids are kept
_NONE = -np.inf


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


def _ranges(begins: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """begin, begin + 1... of each range in turn."""
    return np.arange(int(counts.sum())) + np.repeat(begins - (np.cumsum(counts) - counts), counts)


class Pieces:
    """A model's pieces, sorted by the hash of their text."""

    def __init__(self, pieces: list[str], scores: list[float], merges: bool, byte_ids: list[int] | None = None, unknown: int = 0) -> None:
        self.merges, self.byte_ids, self.unknown = merges, byte_ids, unknown
        usable = [i for i, p in enumerate(pieces) if p]
        hashes = np.array([self._hash(_code_points(pieces[i])) for i in usable], np.uint64)
        order = np.argsort(hashes)
        self.hashes, self.ids = hashes[order], np.array(usable)[order]
        self.scores, self.longest = np.array(scores, float)[self.ids], max(map(len, pieces))
        # The first piece for each beginning (20 bits) of a hash, to pass over most substrings.
        beginnings, first, sizes = np.unique(self.hashes >> np.uint64(44), return_index=True, return_counts=True)
        self.buckets, self.fullest = np.full(1 << 20, -1, np.int32), int(sizes.max())
        self.buckets[beginnings] = first
        bytes_of = {i: bytes([b]) for b, i in enumerate(byte_ids or [])}
        text_of = [bytes_of.get(i) or p.encode() for i, p in enumerate(pieces)]
        self.text, self.text_lengths = np.frombuffer(b"".join(text_of), np.uint8), np.array([*map(len, text_of)])
        self.text_begins = np.cumsum(self.text_lengths) - self.text_lengths
        self._forget()

    @staticmethod
    def _hash(points: np.ndarray) -> np.uint64:
        h = np.zeros(1, np.uint64)
        for p in points:
            h = h * _BASE + np.uint64(p) + np.uint64(1)
        return mix(h)[0]

    def _table(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Score and id of each substring [word, start, length - 1]; minus infinity where it is no piece."""
        m, n = words.shape
        most = min(n, self.longest)
        score, ids = np.full((m, n, most), _NONE, np.float32), np.full((m, n, most), -1, np.int32)
        h = np.zeros((m, n), np.uint64)
        for length in range(1, most + 1):
            h = h[:, : n - length + 1] * _BASE + words[:, length - 1 :] + np.uint64(1)
            key = mix(h)
            bucket = self.buckets[key >> np.uint64(44)]
            word, start = np.nonzero(bucket >= 0)
            at, key = bucket[word, start], key[word, start]
            for _ in range(self.fullest - 1):
                at = np.minimum(at + (self.hashes[at] < key), len(self.hashes) - 1)
            hit = self.hashes[at] == key
            score[word[hit], start[hit], length - 1] = self.scores[at[hit]]
            ids[word[hit], start[hit], length - 1] = self.ids[at[hit]]
        return score, ids

    def _viterbi(self, score: np.ndarray) -> np.ndarray:
        """Length of the piece that starts at each place of the best path, else 0."""
        m, n, most = score.shape
        unknown = self.scores.min() - 10
        best, back = np.full((m, n + 1), _NONE), np.ones((m, n + 1), np.int64)
        best[:, 0] = 0
        for end in range(1, n + 1):
            lengths = np.arange(1, min(end, most) + 1)
            paths = best[:, end - lengths] + score[:, end - lengths, lengths - 1]
            paths[:, 0] = np.maximum(paths[:, 0], best[:, end - 1] + np.where(np.isfinite(score[:, end - 1, 0]), _NONE, unknown))
            back[:, end] = lengths[paths.argmax(1)]
            best[:, end] = paths.max(1)
        out, at, rows = np.zeros((m, n), np.int64), np.full(m, n), np.arange(m)
        while (live := at > 0).any():
            length = back[rows[live], at[live]]
            at[live] -= length
            out[rows[live], at[live]] = length
        return out

    def _merge(self, score: np.ndarray) -> np.ndarray:
        """The same for merging the best neighbouring pair until none is a piece."""
        m, n, most = score.shape
        length = np.ones((m, n + 1), np.int32)
        length[:, n] = most  # nothing joins the end of the word
        before = np.tile(np.arange(-1, n, dtype=np.int32), (m, 1))
        pair = np.full((m, n), _NONE, np.float32)
        pair[:, : n - 1] = score[:, : n - 1, min(1, most - 1)]
        rows = np.arange(m)
        while len(rows):
            best = pair[rows].argmax(1) if len(rows) < m else pair.argmax(1)
            live = pair[rows, best] > _NONE
            rows, best = rows[live], best[live]
            gone = best + length[rows, best]
            joint = length[rows, best] + length[rows, gone]
            length[rows, best], length[rows, gone], pair[rows, gone] = joint, 0, _NONE
            before[rows, best + joint] = best
            ahead = before[rows, best]
            for at, both in ((best, joint + length[rows, best + joint]), (ahead, joint + length[rows, ahead])):
                new = score[rows, at, np.minimum(both, most) - 1]
                new[both > most] = _NONE
                pair[rows[at >= 0], at[at >= 0]] = new[at >= 0]
        return length[:, :n]

    def _merge_long(self, score: np.ndarray) -> np.ndarray:
        """The same for one long word, with a heap of the pairs."""
        n, most = score.shape
        length, before, pairs = [1] * n + [0], list(range(-1, n)), []

        def offer(a: int) -> None:
            joint = length[a] + length[a + length[a]] if a >= 0 else most + 1
            if joint <= most and a + length[a] < n and (s := score[a, joint - 1]) > _NONE:
                heapq.heappush(pairs, (-s, a, length[a], joint))
        for a in range(n):
            offer(a)
        while pairs:
            _, a, own, joint = heapq.heappop(pairs)
            if length[a] == own and length[a + own] == joint - own:
                length[a], length[a + own] = joint, 0
                before[a + joint] = a
                offer(before[a])
                offer(a)
        return np.array(length[:n])

    def _encode_words(self, points: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(number of pieces of each word, all their ids in order) of words that lie in ``points``."""
        order = np.argsort(lengths, kind="stable")
        sizes, counts, found = lengths[order], np.zeros(len(order), np.int64), [np.zeros(0, np.int32)]
        at = 0
        while at < len(order):
            n = int(sizes[at])
            end = min(at + max(1, _CELLS // (n * min(n, self.longest))), int(np.searchsorted(sizes, n, side="right")))
            words = points[starts[order[at:end], None] + np.arange(n)]
            score, ids = self._table(words.astype(np.uint64))
            if self.merges and n > _LONG:
                cuts = np.stack([self._merge_long(s) for s in score])
            else:
                cuts = self._merge(score) if self.merges else self._viterbi(score)
            word, start = np.nonzero(cuts)
            pieces, number = ids[word, start, cuts[word, start] - 1], np.count_nonzero(cuts, axis=1)
            lost = np.flatnonzero(pieces < 0)  # characters that are no piece
            if len(lost):
                spelled = [self._spelled(chr(c)) for c in words[word[lost], start[lost]]]
                pieces[lost] = [x[0] for x in spelled]
                more = np.array([len(x) - 1 for x in spelled])
                pieces = np.insert(pieces, np.repeat(lost + 1, more), [y for x in spelled for y in x[1:]])
                np.add.at(number, word[lost], more)
            counts[at:end] = number
            found.append(pieces)
            at = end
        flat, begins = np.concatenate(found), np.cumsum(counts) - counts
        back = np.empty(len(order), np.int64)
        back[order] = np.arange(len(order))
        return counts[back], flat[_ranges(begins[back], counts[back])]

    def _spelled(self, character: str) -> list[int]:
        return [self.byte_ids[b] for b in character.encode("utf-8", "replace")] if self.byte_ids else [self.unknown]

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """Piece ids of each text; none for null or empty.

        Only words that weren't seen lately are searched. What is known of a word takes some 40 bytes.
        """
        parts = [BLANK + t.replace(" ", BLANK) if t else "" for t in texts]
        points, limits = _code_points("".join(parts)), np.cumsum([0, *map(len, parts)])
        blank = points == ord(BLANK)
        first = blank.copy()  # a word is a run of blanks and what follows up to the next one
        first[1:] &= ~blank[:-1]
        first[limits[:-1][np.diff(limits) > 0]] = True
        starts = np.flatnonzero(first)
        lengths = np.diff(starts, append=len(points))
        up, down = powers(len(points) + 1)
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((points + np.uint64(1)) * up[: len(points)])])
        hashes = mix((sums[starts + lengths] - sums[starts]) * down[starts] + lengths.astype(np.uint64))
        words, where, inverse = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self.known) > _KNOWN:
            self._forget()
        at = np.searchsorted(self.known, words)
        new = np.flatnonzero(self.known[np.minimum(at, len(self.known) - 1)] != words) if len(self.known) else np.arange(len(words))
        counts, found = self._encode_words(points, starts[where[new]], lengths[where[new]])
        begins = np.cumsum(counts) - counts + len(self.pieces)
        self.known, self.begins, self.counts = (np.insert(x, at[new], y) for x, y in ((self.known, words[new]), (self.begins, begins), (self.counts, counts)))
        self.pieces = np.concatenate([self.pieces, found])
        at = np.searchsorted(self.known, words)[inverse]
        ids = self.pieces[_ranges(self.begins[at], self.counts[at])]
        ends = np.concatenate([[0], np.cumsum(self.counts[at])])[np.searchsorted(starts, limits)]
        return [ids[a:b] for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]

    def _forget(self) -> None:
        """Start without known words: their sorted hashes, and the places of their ids in ``pieces``."""
        self.known, self.begins, self.counts, self.pieces = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """The text of piece ids; the blank before the first word goes."""
        return self.text[_ranges(self.text_begins[ids], self.text_lengths[ids])].tobytes().decode("utf-8", "replace").replace(BLANK, " ")[1:]


@lru_cache(maxsize=2)
def load_pieces(path: str) -> Pieces:
    """The pieces of a unigram or BPE model file. Models that change texts before they encode them are refused."""
    model, spec = sentencepiece.SentencePieceProcessor(model_file=path), sentencepiece_model_pb2.ModelProto()
    spec.ParseFromString(model.serialized_model_proto())
    kind, text = spec.trainer_spec, spec.normalizer_spec
    if kind.model_type not in (kind.UNIGRAM, kind.BPE) or text.precompiled_charsmap or text.remove_extra_whitespaces or not (text.add_dummy_prefix and text.escape_whitespaces):
        raise ValueError(f"{path}: not a unigram or BPE model that keeps texts as they are")
    size = model.vocab_size()
    scores = [model.get_score(i) for i in range(size)]
    special = lambda i: model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i)
    byte_ids = {model.id_to_piece(i): i for i in range(size) if model.is_byte(i)}
    return Pieces(["" if special(i) else model.id_to_piece(i) for i in range(size)], scores, kind.model_type == kind.BPE,
                  [byte_ids[f"<0x{b:02X}>"] for b in range(256)] if byte_ids else None, model.unk_id())


def encode_pieces(docs: DataFrame, model: str, text_col: str = "text", out: str = "pieces") -> DataFrame:
    """``docs`` with ``out``, the piece ids of the whole text: null for null, empty for an empty text."""
    @F.pandas_udf("array<int>")
    def encode(columns: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in columns:
            pieces = load_pieces(model)
            ids = [x for portion in portions(texts) for x in pieces.encode(portion)]
            yield pd.Series([None if t is None else x for t, x in zip(texts, ids)], dtype=object)
    return docs.withColumn(out, encode(text_col))


def decode_pieces(docs: DataFrame, model: str, pieces_col: str = "pieces", out: str = "decoded") -> DataFrame:
    """``docs`` with ``out``, the text of piece ids: null for null."""
    @F.pandas_udf("string")
    def decode(columns: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for column in columns:
            yield pd.Series([None if ids is None else load_pieces(model).decode(ids) for ids in column], dtype=object)
    return docs.withColumn(out, decode(pieces_col))


def check_pieces(docs: DataFrame, model: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_pieces, pieces_sha256, round_trip): how each text is encoded, and whether decoding gives it again.

    The hash is that of the ids, joined by blanks. For a null text the first two are null and the last is true.
    """
    def check(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pieces = load_pieces(model)
        for frame in frames:
            rows = []
            for portion in portions(frame.pop("text")):
                for text, ids in zip(portion, pieces.encode(portion)):
                    rows.append((None, None, True) if text is None else (len(ids), hashlib.sha256(" ".join(map(str, ids.tolist())).encode()).hexdigest(), pieces.decode(ids) == text))
            counts, hashes, same = zip(*rows) if rows else ((), (), ())
            yield frame.assign(n_pieces=pd.array(counts, "Int64"), pieces_sha256=list(hashes), round_trip=pd.array(same, "boolean"))
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInPandas(check, f"id {kind}, n_pieces long, pieces_sha256 string, round_trip boolean").withColumnRenamed("id", id_col)
