"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1. An n-gram is bound by multiplying its letters'
vectors, each permuted by its place; a text is the sum (bundle) of its n-grams, and a language
the sum of its labelled texts. A text gets the language whose vector has the largest cosine
with its own. Only letters count: A run of other characters is one blank.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventmetrics.llm.words import mix, portions

UNDETERMINED = "und"
_PORTION = 1 << 18, 1 << 10  # characters handled at a time, and the fewest that a text counts as
_COUNTERS = 1 << 20  # possible n-grams, or pairs of text and n-gram, up to which each has a counter; more are sorted
_GRAMS = 1 << 11  # different n-grams whose vectors are held at a time
_LETTER: np.ndarray | None = None


def _letters() -> np.ndarray:
    """For each code point its lower-case letter, or 0 where it is no letter."""
    global _LETTER
    if _LETTER is None:
        _LETTER = np.array([ord(c.lower()[0]) if (c := chr(i)).isalpha() else 0 for i in range(0x110000)], np.uint32)
    return _LETTER


def _letter_vectors(letters: np.ndarray, dimensions: int) -> np.ndarray:
    """A fixed random vector of +1 and -1 for each letter, the same on every machine."""
    seeds = mix(letters.astype(np.uint64) + np.uint64(1))[:, None]
    bits = mix(seeds + np.arange(1, dimensions // 64 + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    return np.unpackbits(bits.view(np.uint8), axis=1).astype(np.int8) * 2 - 1


def _gram_counts(texts: list[str | None], width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text number, n-gram number and count of each n-gram of each text; and the n-grams' letters."""
    points = np.frombuffer(" ".join(["", *[t or "" for t in texts], ""]).encode("utf-32-le", "surrogatepass"), np.uint32)
    text = np.repeat(np.arange(len(texts)), [len(t or "") + 1 for t in texts])
    letters = _letters()[points]
    keep = (letters[1:] != 0) | (letters[:-1] != 0)  # one blank of each run, after a letter
    letters, text = letters[1:][keep], text[keep]
    letters = np.concatenate([[0], letters]).astype(np.uint32)  # the first text's leading blank
    text = np.concatenate([text[:1], text])
    used = np.flatnonzero(np.bincount(letters))
    dense = np.zeros(int(used[-1]) + 1 if len(used) else 1, np.int64)
    dense[used] = np.arange(len(used))
    codes, code = dense[letters], np.zeros(max(0, len(letters) - width + 1), np.int64)
    for i in range(width):
        code = code * len(used) + codes[i : len(codes) - width + 1 + i]
    # A gram lies within one text, but for a leading blank, which may be the previous text's last.
    last = text[width - 1 :]
    within = (text[1 : len(text) - width + 2] == last) & ((codes[: len(code)] == 0) | (text[: len(code)] == last))
    code, last = code[within], last[within]
    if len(used) ** width <= _COUNTERS:
        grams = np.flatnonzero(np.bincount(code))
        number = np.zeros(len(used) ** width, np.int64)
        number[grams] = np.arange(len(grams))
        gram = number[code]
    else:
        grams, gram = np.unique(code, return_inverse=True)
    pair = last * len(grams) + gram
    if len(texts) * len(grams) <= _COUNTERS:
        counts = np.bincount(pair)
        at = np.flatnonzero(counts)
        counts = counts[at]
    else:
        at, counts = np.unique(pair, return_counts=True)
    spelled = np.stack([used[(grams // len(used) ** (width - 1 - i)) % max(1, len(used))] for i in range(width)], axis=1)
    return at // max(1, len(grams)), at % max(1, len(grams)), counts, spelled


def _parts(text: str, width: int) -> Iterator[tuple[int, str]]:
    """(sign, part): parts of a long text whose n-grams add up to its own.

    Neighbours share their last and first ``width`` letters, whose n-grams are taken off again.
    """
    start = 0
    while len(text) - start > _PORTION[0]:
        end = shared = start + _PORTION[0]
        letters = 0
        while letters < width and shared > start:
            shared -= 1
            letters += text[shared].isalpha()
        yield 1, text[start:end]
        start = shared if shared > start else end
        yield -1, text[start:end]
    yield 1, text[start:]


def text_vectors(texts: list[str | None], dimensions: int, width: int = 3) -> np.ndarray:
    """One bundled n-gram vector per text; all zero for a text without letters.

    Long texts are read in parts and n-grams in blocks, so texts of any length and script need little memory.
    """
    if any(len(t or "") > _PORTION[0] for t in texts):
        return np.stack([sum(sign * text_vectors([part], dimensions, width)[0] for sign, part in _parts(t or "", width)) for t in texts])
    text, gram, count, spelled = _gram_counts(texts, width)
    order = np.argsort(gram, kind="stable")
    text, gram, count = text[order], gram[order], count[order]
    out = np.zeros((len(texts), dimensions), np.float32)
    for lower in range(0, len(spelled), _GRAMS):
        letters, place = np.unique(spelled[lower : lower + _GRAMS], return_inverse=True)
        vectors, place = _letter_vectors(letters, dimensions), place.reshape(-1, width)
        bound = np.roll(vectors, width - 1, axis=1)[place[:, 0]]
        for i in range(1, width):
            bound *= np.roll(vectors, width - 1 - i, axis=1)[place[:, i]]
        a, b = np.searchsorted(gram, [lower, lower + _GRAMS])
        counts = np.zeros((len(texts), len(bound)), np.float32)
        counts[text[a:b], gram[a:b] - lower] = count[a:b]
        out += counts @ bound.astype(np.float32)
    return out


def fit_profiles(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", dimensions: int = 512) -> dict[str, np.ndarray]:
    """A unit vector per language from all labelled texts; rows with a null text or label don't count.

    Tasks send one vector per language, so what reaches the driver depends on the number of
    languages and dimensions only.
    """
    def bundle(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[str, np.ndarray] = {}
        for frame in frames:
            for lang, texts in frame.groupby("lang")["text"]:
                for portion in portions(texts, *_PORTION):
                    vectors = text_vectors(["\n".join(portion)], dimensions)[0]
                    sums[lang] = sums.get(lang, 0) + vectors.astype(np.float64)
        for lang, total in sums.items():
            yield pd.DataFrame({"lang": lang, "dimension": np.arange(dimensions), "value": total})

    rows = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where("text is not null and lang is not null")
    sums = rows.mapInPandas(bundle, "lang string, dimension int, value double").groupBy("lang", "dimension").agg(F.sum("value").alias("value"))
    profiles: dict[str, np.ndarray] = {}
    for lang, dimension, value in sums.collect():
        profiles.setdefault(lang, np.zeros(dimensions))[dimension] = value
    return {lang: (v / np.linalg.norm(v)).astype(np.float32) for lang, v in sorted(profiles.items()) if v.any()}


def identify_language(docs: DataFrame, profiles: dict[str, np.ndarray], text_col: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the cosine with that language's profile (0 to 1).

    Whole texts are read. A null text, or one without a letter, is ``und`` with score 0; so is every
    text if there are no profiles. Equal cosines go to the alphabetically first language. Columns
    named like the new ones are replaced.
    """
    names = np.array(sorted(profiles), object)
    matrix = np.stack([profiles[n] for n in names]) if len(names) else np.zeros((0, 64), np.float32)

    def predict(columns: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in columns:
            found, scores = [], []
            for portion in portions(texts, *_PORTION):
                vectors = text_vectors(portion, matrix.shape[1])
                norms = np.linalg.norm(vectors, axis=1)
                if not len(names):
                    norms[:] = 0
                cosines = vectors @ matrix.T / np.maximum(norms, 1e-9)[:, None] if len(names) else np.zeros((len(portion), 1))
                best = cosines.argmax(axis=1)
                found += [names[b] if n > 0 else UNDETERMINED for b, n in zip(best, norms)]
                scores.append(np.where(norms > 0, np.clip(cosines[np.arange(len(best)), best], 0, 1), 0.0))
            yield pd.DataFrame({"lang_pred": found, "score": np.concatenate([*scores, np.zeros(0)]).astype(float)})

    guess = F.pandas_udf(predict, "lang_pred string, score double")
    rest = [c for c in docs.columns if c not in ("lang_pred", "score", "_guess")]
    text = F.col(text_col)
    return docs.withColumn("_guess", guess(text)).select(*rest, "_guess.lang_pred", "_guess.score")


def noise_bound(profiles: dict[str, np.ndarray], length: Column, deviations: float = 3) -> Column:
    """The score that random Latin letters in words reach in texts of ``length`` characters.

    It grows with the length, as a long text holds every n-gram, those of the languages too. The
    random vectors of n-grams are only about orthogonal; ``deviations`` of that error are added.
    """
    if not profiles:
        return F.lit(0.0)
    matrix = np.stack(list(profiles.values())).astype(float)
    dimensions, rng, size, parts = matrix.shape[1], np.random.default_rng(0), 1 << 12, 32
    alphabet = np.array([*"abcdefghijklmnopqrstuvwxyz", *" " * 5])
    total = sum(text_vectors(["".join(rng.choice(alphabet, size))], dimensions)[0].astype(float) for _ in range(parts))
    grams = size * parts
    # A text of n random n-grams is their mean times n plus a rest whose square grows with n.
    towards = max(0.0, float((matrix @ total).max()) / grams / dimensions**0.5)
    common = max(0.0, float(total @ total) / grams / dimensions - 1) / grams
    return towards * F.sqrt(length) / F.sqrt(1 + common * length) + deviations / dimensions**0.5
