"""Words and word shingles of many texts at once, as numpy arrays of 64-bit hashes.

Texts are joined into one byte buffer and cut into words by a table of separator bytes, so
no Python code runs per word. Equal words have equal hashes; different words of a corpus
collide with probability about (number of distinct words)^2 / 2^65.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

WINDOW = 1 << 16  # bytes hashed at a time; bounds the working memory for texts of any length
_BASE = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1


def separators(spec: Iterable[int]) -> np.ndarray:
    """A 256-entry table that is true for the byte values between words."""
    table = np.zeros(256, bool)
    table[list(spec)] = True
    return table


#: Space, tab, line feed, vertical tab, form feed and carriage return.
WHITE_SPACE = separators([0x20, *range(0x09, 0x0E)])
#: All ASCII characters except digits and lower-case letters.
NOT_ALPHANUMERIC = separators([*range(0x00, 0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)])


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_POWERS: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """base^i and base^-i modulo 2^64 for i < n."""
    size = max(WINDOW, 1 << max(0, n - 1).bit_length())
    if size not in _POWERS:
        _POWERS.clear()
        up, down = np.full(size, _BASE, np.uint64), np.full(size, pow(_BASE, -1, 1 << 64), np.uint64)
        up[0] = down[0] = 1
        _POWERS[size] = np.multiply.accumulate(up), np.multiply.accumulate(down)
    return _POWERS[size]


def _hash_window(data: np.ndarray, sep: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start offsets and hashes of the words of one window, which begins and ends between words."""
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = ~sep[data]
    edges = np.diff(inside)
    starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    up, down = powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTES[data] * up[: len(data)], out=sums[1:])
    return starts, mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def word_hashes(texts: Iterable[str | None], sep: np.ndarray = WHITE_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and for each text the index of its first word (plus the total).

    A-Z are lower-cased first. Null texts have no words.
    """
    parts = [(t or "").encode("utf-8", "surrogatepass").lower() for t in texts]
    limits = np.cumsum([0] + [len(p) + 1 for p in parts])
    buffer = b" ".join([*parts, b""])
    data = np.frombuffer(buffer, np.uint8)
    starts, hashes, at = [], [], 0
    while at < len(data):
        end = min(at + WINDOW, len(data))
        if end < len(data):
            last = np.flatnonzero(sep[data[at:end]])
            if len(last):
                end = at + int(last[-1]) + 1
            else:  # one word longer than the window: go on to its end
                while end < len(data) and not sep[data[end]]:
                    end += 1
        s, h = _hash_window(data[at:end], sep)
        starts.append(s + at)
        hashes.append(h)
        at = end
    starts = np.concatenate([*starts, np.zeros(0, np.int64)])
    return np.concatenate([*hashes, np.zeros(0, np.uint64)]), np.searchsorted(starts, limits)


def portions(texts: Iterable[str | None], characters: int = 1 << 20, least: int = 0) -> Iterator[list[str | None]]:
    """Consecutive texts in lists of about ``characters`` in all, so that working memory stays bounded.

    A shorter text counts as ``least`` characters.
    """
    held, size = [], 0
    for text in texts:
        held.append(text)
        size += max(least, len(text or ""))
        if size >= characters:
            yield held
            held, size = [], 0
    if held:
        yield held


def shingle_sets(texts: Iterable[str | None], width: int = 5) -> Iterator[np.ndarray]:
    """The shingle set of each text, in order; see ``_shingle_sets``."""
    for portion in portions(texts):
        yield from _shingle_sets(portion, width)


def _shingle_sets(texts: list[str | None], width: int) -> Iterator[np.ndarray]:
    """For each text the sorted distinct hashes of its word shingles.

    A text with fewer than ``width`` words has one shingle, the whole sequence; a text
    without words has none.
    """
    words, first = word_hashes(texts)
    factors = mix(np.arange(1, width + 1, dtype=np.uint64)) | np.uint64(1)
    padded = np.concatenate([words, np.zeros(width, np.uint64)])
    whole = np.zeros(len(words), np.uint64)
    for i in range(width):
        whole += padded[i : i + len(words)] * factors[i]
    whole = mix(whole)
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        if b - a >= width:
            yield np.unique(whole[a : b - width + 1])
        elif b > a:
            yield mix((words[a:b] * factors[: b - a]).sum(dtype=np.uint64, keepdims=True) + np.uint64(b - a))
        else:
            yield np.zeros(0, np.uint64)
