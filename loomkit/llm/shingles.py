"""Hashed word shingles of texts, computed over whole buffers with numpy."""

from __future__ import annotations

import sys

import numpy as np
from pyspark import cloudpickle

from loomkit.llm.workers import kept

WIDTH = 5
SLICE = 1 << 21
BASE = 0x9E3779B97F4A7C15
BLANK = np.zeros(256, dtype=bool)
BLANK[[0x20, *range(0x09, 0x0E)]] = True
BYTE_CODES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xA0761D6478BD642F)
    return x ^ (x >> np.uint64(32))


def powers(base: int, count: int) -> np.ndarray:
    """The first ``count`` powers; those of a usual slice are kept."""
    def made(n: int) -> np.ndarray:
        out = np.full(n, base, dtype=np.uint64)
        out[0] = 1
        return np.cumprod(out)

    usual = SLICE >> 3
    return kept(("powers", base), lambda: made(usual))[:count] if count <= usual else made(count)


def word_hashes(data: bytes) -> np.ndarray:
    """A 64-bit hash of each word of a text, in order.  Long texts are hashed
    slice by slice, cut between words."""
    out, start = [], 0
    while start < len(data):
        end = start + SLICE
        while end < len(data) and not BLANK[data[end]]:
            end += 1
        out.append(_slice_hashes(np.frombuffer(data[start:end], dtype=np.uint8)))
        start = end
    return np.concatenate(out) if out else np.zeros(0, dtype=np.uint64)


def _slice_hashes(text: np.ndarray) -> np.ndarray:
    edges = np.flatnonzero(np.diff(np.concatenate([[True], BLANK[text], [True]])))
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.zeros(0, dtype=np.uint64)
    sums = np.zeros(len(text) + 1, dtype=np.uint64)
    np.cumsum(BYTE_CODES[text] * powers(BASE, len(text)), out=sums[1:])
    # Dividing by the power of the start makes the sum independent of the place.
    back = powers(pow(BASE, -1, 1 << 64), len(text))[starts]
    return mixed((sums[ends] - sums[starts]) * back + (ends - starts).astype(np.uint64))


def shingle_set(words: np.ndarray, width: int = WIDTH) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``width`` words.  Fewer words are
    one shingle as a whole; no words have none."""
    if not len(words):
        return words
    short = len(words) < width
    count = 1 if short else len(words) - width + 1
    total = np.full(count, len(words) if short else 0, dtype=np.uint64)
    for k in range(min(width, len(words))):
        total = total * np.uint64(BASE) + words[k:k + count]
    return np.unique(mixed(total))


cloudpickle.register_pickle_by_value(sys.modules[__name__])
