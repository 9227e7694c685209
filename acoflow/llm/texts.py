"""Hashes of words and of runs of words, as NumPy arrays."""

from __future__ import annotations

import numpy as np
import xxhash

_STEP = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xBF58476D1CE4E5B9)


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def run_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of `size` consecutive words; none if there are fewer words."""
    n = len(hashes) - size + 1
    if n < 1:
        return np.empty(0, np.uint64)
    runs = hashes[:n].copy()
    for i in range(1, size):
        runs *= _STEP
        runs += hashes[i:i + n]
    runs ^= runs >> np.uint64(32)
    runs *= _MIX
    return runs ^ runs >> np.uint64(29)
