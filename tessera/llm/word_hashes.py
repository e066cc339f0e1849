"""Hashes of words and word n-grams for many texts at once.

Words are runs of anything but ASCII white space; A-Z count as a-z.  A word's
hash is a polynomial of its bytes modulo 2 ** 64, taken from running sums over
a whole chunk of texts, so there is no Python work per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_CHUNK = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_STEP = np.uint64(0xBF58476D1CE4E5B9)
_SPACE = np.isin(np.arange(256), list(b" \t\n\x0b\x0c\r"))
_VALUES = np.random.default_rng(5).integers(1, 1 << 64, 256, np.uint64)
_VALUES[65:91] = _VALUES[97:123]


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse."""
    return tuple(np.cumprod(np.full(size, b, np.uint64)) for b in (_BASE, pow(_BASE, -1, 1 << 64)))


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(29))) * _STEP
    return x ^ (x >> np.uint64(32))


def word_hashes(data: np.ndarray, offsets: np.ndarray, between: np.ndarray = _SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in ``data``, and where each text's words begin; texts lie between ``offsets``.

    ``between`` says for each byte whether it lies between words.
    """
    if not len(data):
        return np.empty(0, np.uint64), np.zeros(len(offsets), np.int64)
    space = between[data]
    before, after = np.ones(len(data), bool), np.ones(len(data), bool)
    before[1:], after[:-1] = space[:-1], space[1:]
    inner = offsets[(offsets > 0) & (offsets < len(data))]
    before[inner] = True
    after[inner - 1] = True
    starts, ends = np.flatnonzero(~space & before), np.flatnonzero(~space & after) + 1
    up, down = _powers(1 << (len(data) - 1).bit_length())
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_VALUES[data] * up[: len(data)], out=sums[1:])
    return _mix((sums[ends] - sums[starts]) * down[starts]), np.searchsorted(starts, offsets)


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])]


def run_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hashes of all runs of ``n`` words."""
    count = len(words) - n + 1
    runs = words[:count].copy()
    for i in range(1, n):
        runs = runs * _STEP + words[i : i + count]
    return _mix(runs)


def ngram_sets(texts: pa.Array, n: int) -> Iterator[np.ndarray]:
    """For each text, the sorted distinct hashes of its n-grams.

    A text with fewer words has one n-gram of all its words; NULL and texts without words have none.
    """
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    start = 0
    while start < len(texts):
        end = max(start + 1, int(np.searchsorted(bounds, bounds[start] + _CHUNK, "right")) - 1)
        end = min(end, len(texts))
        words, first = word_hashes(data[bounds[start] : bounds[end]], bounds[start : end + 1] - bounds[start])
        runs = run_hashes(words, n) if len(words) >= n else words
        for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
            if b - a >= n:
                yield _distinct(runs[a : b - n + 1])
            elif b > a:
                yield run_hashes(words[a:b], b - a)
            else:
                yield np.empty(0, np.uint64)
        start = end


def node_of(grams: np.ndarray) -> int:
    """A signed 64-bit name for a set of hashes, the same for equal sets."""
    return int(np.sum(grams, dtype=np.uint64)) - (1 << 63)
