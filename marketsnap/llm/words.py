"""Words of many texts at once, as 64-bit hashes.

A word is a run of ASCII letters and digits and of any characters beyond ASCII; A-Z count as
a-z.  All texts of an Arrow array are cut and hashed together with array arithmetic, so no
Python code runs for each word.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from marketsnap.llm.frames import value_buffers

IN_WORD = np.zeros(256, bool)
for _first, _last in ((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF)):
    IN_WORD[_first:_last + 1] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20

_BASE = 0x9E3779B97F4A7C15
_STEP = np.uint64(_BASE)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_LETTER = mix((LOWER.astype(np.uint64) + np.uint64(1)) * _STEP)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2^64, up to n."""
    if len(_powers[0]) < n:
        for k, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            steps = np.full(n, base, np.uint64)
            steps[0] = 1
            _powers[k] = np.cumprod(steps)
    return _powers[0], _powers[1]


def split_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and for each text where its words begin (one more at the end)."""
    offsets, data = value_buffers(texts)
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    inside = IN_WORD[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    heads = offsets[:-1][np.diff(offsets) > 0]
    begins[heads] = inside[heads]
    ends[heads[1:] - 1] = inside[heads[1:] - 1]
    starts, stops = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    power, inverse = _power_tables(len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_LETTER[data] * power[:len(data)], out=total[1:])
    return mix((total[stops] - total[starts]) * inverse[starts]), np.searchsorted(starts, offsets)


def shingles(words: np.ndarray, first: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of `width` words inside a text, and the text each belongs to.

    A text of fewer words, but not none, has one run of all its words.
    """
    counts = np.diff(first)
    runs = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    text = np.repeat(np.arange(len(counts)), runs)
    at = np.arange(len(text)) - np.repeat(np.cumsum(runs) - runs, runs) + np.repeat(first[:-1], runs)
    long = np.minimum(counts, width)[text]
    value = np.zeros(len(text), np.uint64)
    for k in range(width):
        full = long > k
        if full.all():
            value = value * _STEP + words[at + k]
        else:
            value[full] = value[full] * _STEP + words[at[full] + k]
    return mix(value + long.astype(np.uint64)), text
