"""Hashes of words and word shingles for whole batches of text, computed with numpy.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return; the letters A to Z count as a to z unless case is kept. Text is hashed
in windows that end between words, so memory does not grow with its length
(only a single word longer than a window is hashed in one go).
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

_WINDOW = 1 << 17
_BASE = 0x9E3779B97F4A7C15
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def mixed(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """A bijective scramble of 64-bit values; each seed gives another one."""
    x = values + np.uint64((seed + 1) * _BASE % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=2)
def _byte_values(keep_case: bool) -> np.ndarray:
    values = mixed(np.arange(256, dtype=np.uint64), seed=7)
    if not keep_case:
        values[65:91] = values[97:123]
    return values


@lru_cache(maxsize=4)
def _powers(size: int, base: int) -> np.ndarray:
    steps = np.full(size, base, dtype=np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


def _window_words(data: np.ndarray, keep_case: bool) -> tuple[np.ndarray, np.ndarray]:
    """Start positions and hashes of the words in one window."""
    inside = np.zeros(len(data) + 2, dtype=np.int8)
    inside[1:-1] = ~_SPACE[data]
    edge = np.diff(inside)
    starts, ends = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
    size = max(_WINDOW, 1 << int(len(data)).bit_length())
    # A prefix sum of byte values times powers of an odd base gives every word's
    # polynomial at once; the inverse power moves it back to position 0.
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_byte_values(keep_case)[data] * _powers(size, _BASE)[:len(data)], out=sums[1:])
    hashes = (sums[ends] - sums[starts]) * _powers(size, pow(_BASE, -1, 2**64))[starts]
    return starts, mixed(hashes)


def word_hashes(texts: list[str | None], keep_case: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """All words' hashes in order, and for each text the index of its first word
    (with the total at the end)."""
    encoded = [(text or "").encode("utf-8", "replace") for text in texts]
    bounds = np.zeros(len(encoded) + 1, dtype=np.int64)
    np.cumsum([len(e) + 1 for e in encoded], out=bounds[1:])
    data = np.frombuffer(b" ".join(encoded) + b" ", dtype=np.uint8)
    starts, hashes, at = [], [], 0
    while at < len(data):
        end = min(at + _WINDOW, len(data))
        while end < len(data) and not _SPACE[data[end - 1]]:
            ahead = np.flatnonzero(_SPACE[data[end:end + _WINDOW]])
            end = end + int(ahead[0]) + 1 if len(ahead) else min(end + _WINDOW, len(data))
        found, values = _window_words(data[at:end], keep_case)
        starts.append(found + at)
        hashes.append(values)
        at = end
    if not starts:
        return np.zeros(0, dtype=np.uint64), np.zeros(len(texts) + 1, dtype=np.int64)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), bounds)


def shingle_sets(texts: list[str | None], width: int) -> list[np.ndarray]:
    """For each text its sorted distinct hashes of ``width`` consecutive words.

    A text with fewer words gives one hash of its whole word sequence, a text
    without words an empty set."""
    words, first = word_hashes(texts)
    factors = [np.uint64(pow(_BASE, k + 2, 2**64)) for k in range(width)]
    count = max(0, len(words) - width + 1)
    rows = np.zeros(count, dtype=np.uint64)
    for k, factor in enumerate(factors):
        rows += words[k:k + count] * factor
    rows = mixed(rows, seed=1)
    sets = []
    for start, end in zip(first[:-1], first[1:]):
        if end - start >= width:
            sets.append(np.unique(rows[start:end - width + 1]))
        elif end > start:
            short = sum(int(w) * int(f) for w, f in zip(words[start:end], factors)) + int(end - start)
            sets.append(mixed(np.array([short % 2**64], dtype=np.uint64), seed=2))
        else:
            sets.append(np.zeros(0, dtype=np.uint64))
    return sets


def text_batches(texts: list[str | None], limit: int = 4 * _WINDOW):
    """Consecutive slices of a column holding about ``limit`` characters each."""
    start = size = 0
    for at, text in enumerate(texts):
        size += len(text or "")
        if size >= limit:
            yield start, at + 1
            start, size = at + 1, 0
    if start < len(texts):
        yield start, len(texts)
