"""License notices by an exact set-similarity join of text windows with templates.

A window of a text matches a template when it holds at least the template's share of its different
words. Template words are ordered by their frequency in the whole corpus, rare ones first: a matching
window must hold one of a template's first few words (its prefix), so only windows near such a word
are looked at. They start at every template word there, so that no match depends on its place in the
text. Those with too few template words are dropped before different words are counted, and while
they are counted, those that the template's remaining words couldn't fill any more.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventmetrics.llm.words import NOT_ALPHANUMERIC, portions, word_hashes

REACH = 4  # a window has so many words for each word of its template


class Template(NamedTuple):
    """Words (lower case), and the share of them a window must hold. A phrase also needs them in a row."""
    label: str
    words: str
    share: float = 1.0
    phrase: bool = False


PHRASES = (
    Template("mit", "under the mit license", phrase=True),
    Template("apache-2", "apache license version 2", phrase=True),
    Template("cc-by-nc", "cc by nc", phrase=True),
)
#: Openings of the notices that licenses ask for. A share of 1 keeps apart licenses that differ in one word.
NOTICES = (
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files", 0.8),
    Template("apache-2", "licensed under the apache license version 2 0 you may not use this file except in compliance with the license", 0.8),
    Template("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted", 0.9),
    Template("lgpl", "gnu lesser general public license"),
    Template("agpl", "gnu affero general public license"),
    Template("epl", "made available under the terms of the eclipse public license"),
    Template("cc-by", "licensed under a creative commons attribution international license"),
    Template("unlicense", "free and unencumbered software released into the public domain", 0.9),
    Template("gpl-3", "licensed under the gnu general public license version 3", 0.8),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted", 0.8),
    Template("mpl-2", "subject to the terms of the mozilla public license v 2 0", 0.8),
)
MATCH = "struct<label:string,word:bigint,share:double,phrase:boolean>"


class _Vocabulary:
    """Numbers for the templates' words."""

    def __init__(self, templates: tuple[Template, ...]) -> None:
        words = sorted({w for t in templates for w in t.words.split()})
        hashes = word_hashes([" ".join(words)], NOT_ALPHANUMERIC)[0]
        order = np.argsort(hashes)
        self.number = {words[i]: n for n, i in enumerate(order)}
        self.hashes = hashes[order]

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """The number of each word, -1 for words of no template."""
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[at] == hashes, at, -1)


def word_frequencies(docs: DataFrame, templates: tuple[Template, ...], text_col: str = "text") -> dict[int, int]:
    """How often each template word occurs in all texts."""
    vocabulary = _Vocabulary(templates)

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(len(vocabulary.hashes), np.int64)
        for frame in frames:
            for portion in portions(frame["text"]):
                found = vocabulary.find(word_hashes(portion, NOT_ALPHANUMERIC)[0])
                total += np.bincount(found[found >= 0], minlength=len(total))
        yield pd.DataFrame({"word": np.arange(len(total)), "n": total})

    counts = docs.select(F.col(text_col).alias("text")).mapInPandas(count, "word int, n long").groupBy("word").agg(F.sum("n")).collect()
    return dict(map(tuple, counts))


class _Matcher:
    """One template, with its words in the order of their frequency."""

    def __init__(self, template: Template, vocabulary: _Vocabulary, frequency: dict[int, int]) -> None:
        self.template = template
        self.series = np.array([vocabulary.number[w] for w in template.words.split()])
        self.ordered = sorted(set(self.series.tolist()), key=lambda w: (frequency.get(w, 0), w))
        self.needed = int(np.ceil(template.share * len(self.ordered) - 1e-9))
        self.prefix = self.ordered[: len(self.ordered) - self.needed + 1]

    def matches(self, word: np.ndarray, first: np.ndarray) -> Iterator[tuple[int, float]]:
        """Where matches start in the words of many texts, and the share of the template's words held.

        ``first`` has the place of each text's first word, and the total.
        """
        return self._phrases(word, first) if self.template.phrase else self._windows(word, first)

    def _phrases(self, word: np.ndarray, first: np.ndarray) -> Iterator[tuple[int, float]]:
        at = np.flatnonzero(word == self.ordered[0]) - int(np.flatnonzero(self.series == self.ordered[0])[0])
        at = at[(at >= 0) & (at + len(self.series) <= len(word))]
        at = at[(word[at[:, None] + np.arange(len(self.series))] == self.series).all(axis=1)]
        within = at + len(self.series) <= first[np.searchsorted(first, at, side="right")]
        yield from ((place, 1.0) for place in at[within].tolist())

    def _windows(self, word: np.ndarray, first: np.ndarray) -> Iterator[tuple[int, float]]:
        """Of matches that overlap, the one with most of the words, and of equal ones the shortest."""
        rare = np.flatnonzero(np.isin(word, self.prefix))
        if not len(rare):
            return
        starts = places = np.flatnonzero(np.isin(word, self.ordered))
        ends = np.minimum(starts + REACH * len(self.series), first[np.searchsorted(first, starts, side="right")])
        some = lambda at: np.searchsorted(at, ends) - np.searchsorted(at, starts)
        near = (some(rare) > 0) & (some(places) >= self.needed)
        starts, ends = starts[near], ends[near]
        held, last = np.zeros((2, len(starts)), np.int64)
        for position, w in enumerate(self.ordered, 1):
            following = np.append(places[word[places] == w], len(word))
            following = following[np.searchsorted(following, starts)]
            held += following < ends
            last = np.where(following < ends, np.maximum(last, following), last)
            able = held + len(self.ordered) - position >= self.needed  # with all words after this position
            if not able.all():
                starts, ends, held, last = starts[able], ends[able], held[able], last[able]
        full, best = held >= self.needed, None
        for start, end, n in zip(starts[full].tolist(), last[full].tolist(), held[full].tolist()):
            if best and start > best[1]:
                yield best[0], best[2] / len(self.ordered)
                best = None
            if best is None or n > best[2] or (end, n) == best[1:]:
                best = start, end, n
        if best:
            yield best[0], best[2] / len(self.ordered)


def find_licenses(docs: DataFrame, templates: tuple[Template, ...] = PHRASES + NOTICES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_words, matches) for every row of ``docs``.

    Words are runs of digits, ASCII letters (lower-cased) and non-ASCII characters of the whole text;
    null is empty. ``matches`` has a label, the number of the first word (from 0), the share of the
    template's words and whether it is a phrase. Each place of a phrase is listed once. Other templates
    match within REACH times as many words as they have.
    """
    vocabulary, frequency = _Vocabulary(templates), word_frequencies(docs, templates, text_col)
    matchers = [_Matcher(t, vocabulary, frequency) for t in templates]

    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            counts, found = [], []
            for portion in portions(frame["text"]):
                hashes, first = word_hashes(portion, NOT_ALPHANUMERIC)
                word = vocabulary.find(hashes)
                matches: list[list] = [[] for _ in portion]
                for m in matchers:
                    for at, share in m.matches(word, first):
                        doc = int(np.searchsorted(first, at, side="right")) - 1
                        matches[doc].append((m.template.label, at - int(first[doc]), share, m.template.phrase))
                counts += np.diff(first).tolist()
                found += [[dict(zip(("label", "word", "share", "phrase"), m)) for m in sorted(x, key=lambda m: m[1])] for x in matches]
            yield pd.DataFrame({"id": frame["id"], "n_words": counts, "matches": found})

    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInPandas(search, f"id {kind}, n_words long, matches array<{MATCH}>").withColumnRenamed("id", id_col)
