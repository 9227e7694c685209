"""A full-text index over words: the Burrows-Wheeler transform in a wavelet tree."""

from __future__ import annotations

import numpy as np


class BitVector:
    """Bits in 64-bit words, with the ones before each word counted."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(np.append(bits, np.zeros(-len(bits) % 64 + 64, bool)), bitorder="little")
        self.words = packed.view("<u8")
        self.before = np.concatenate(([0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)))

    def ones(self, ends: np.ndarray) -> np.ndarray:
        """The number of ones before each position."""
        word, bit = ends >> 6, (ends & 63).astype(np.uint64)
        return self.before[word] + np.bitwise_count(self.words[word] & ((np.uint64(1) << bit) - np.uint64(1)))


class WaveletTree:
    """A sequence of small numbers, one bit vector per bit; all nodes of a level share one."""

    def __init__(self, sequence: np.ndarray, size: int):
        self.levels, self.first = [], np.zeros(size, np.int64)
        for shift in reversed(range(max(1, int(size - 1).bit_length()))):
            bits = (sequence >> shift & 1).astype(bool)
            self.levels.append((shift, BitVector(bits), len(bits) - int(bits.sum())))
            sequence = np.concatenate((sequence[~bits], sequence[bits]))
        self.first = self._place(np.arange(size), self.first)

    def _place(self, symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
        for shift, bits, zeros in self.levels:
            ones = bits.ones(ends)
            ends = np.where(symbols >> shift & 1, zeros + ones, ends - ones)
        return ends

    def rank(self, symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before each position."""
        return self._place(symbols, ends) - self.first[symbols]


class FMIndex:
    """Finds runs of up to `longest` symbols in a text of numbers from 0 to size - 1. The text must end
    with a symbol that no run contains."""

    def __init__(self, text: np.ndarray, size: int, longest: int):
        order, step = text.astype(np.int64), 1
        while step < longest:  # each turn doubles the number of symbols that the order looks at
            after = np.append(order[step:] + 1, np.zeros(min(step, len(order)), np.int64))
            order = np.unique(order * (len(text) + size + 1) + after, return_inverse=True)[1]
            step *= 2
        self.positions = np.argsort(order, kind="stable")
        self.tree = WaveletTree(text[self.positions - 1], size)
        self.starts = np.concatenate(([0], np.cumsum(np.bincount(text, minlength=size))))

    def search(self, text: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """For the run of `length` symbols at each start in `text`, the range of `positions` where it occurs,
        found by adding symbols from the run's end to its start. A search ends early when one place is left:
        the run occurs there only, and its range has size one but need not hold the run's start."""
        last = text[starts + length - 1]
        low, high, live = self.starts[last], self.starts[last + 1], np.arange(len(starts))
        for i in reversed(range(length - 1)):
            live = live[high[live] - low[live] > 1]
            symbols = text[starts[live] + i]
            low[live] = self.starts[symbols] + self.tree.rank(symbols, low[live])
            high[live] = self.starts[symbols] + self.tree.rank(symbols, high[live])
        return low, high
