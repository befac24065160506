"""A compressed full-text index over a sequence of words.

The index holds the Burrows-Wheeler transform of the sequence in a wavelet tree
of packed bits, and answers by backward search how often, and where, a run of
words occurs. All queries of a shard take each step together.
"""

from __future__ import annotations

import numpy as np


class BitRanks:
    """Packed bits with the number of ones before each 64-bit word."""

    def __init__(self, bits: np.ndarray):
        padded = np.zeros((len(bits) // 64 + 1) * 64, np.uint8)
        padded[: len(bits)] = bits
        self.words = np.packbits(padded, bitorder="little").view(np.uint64)
        self.before = np.zeros(len(self.words) + 1, np.int32)
        np.cumsum(np.bitwise_count(self.words), out=self.before[1:])
        self.zeros = np.int32(len(bits) - int(self.before[-1]))

    def ones(self, at: np.ndarray) -> np.ndarray:
        """Number of ones before each position."""
        word = at >> 6
        below = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[word] + np.bitwise_count(self.words[word] & below)


class FmIndex:
    """Index over ``symbols`` (0 separates passages) for runs of up to ``length`` symbols."""

    def __init__(self, symbols: np.ndarray, length: int):
        self.symbols = symbols = symbols.astype(np.int32)
        self.suffixes = _sort_suffixes(symbols, length)
        self.starts = np.concatenate([[0], np.cumsum(np.bincount(symbols))]).astype(np.int32)
        level = symbols[self.suffixes - 1]  # what precedes each suffix
        self.levels = []
        for bit in range(max(int(symbols.max(initial=0)).bit_length(), 1) - 1, -1, -1):
            bits = (level >> bit & 1).astype(np.uint8)
            self.levels.append((bit, BitRanks(bits)))
            level = np.concatenate([level[bits == 0], level[bits == 1]])
        self.first = self._descend(np.arange(len(self.starts) - 1, dtype=np.int32), np.zeros(len(self.starts) - 1, np.int32))

    def _descend(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        for bit, ranks in self.levels:
            ones = ranks.ones(at)
            at = np.where(symbol >> bit & 1, ranks.zeros + ones, at - ones)
        return at

    def search(self, starts: np.ndarray, length: int, least: int = 1) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Find the runs of ``length`` symbols at ``starts`` that occur ``least`` times or more.

        Returns which they are, and the ranges of ``suffixes`` that start with
        them. A run is given up as soon as its last symbols occur less often.
        """
        rows, at = np.arange(len(starts)), starts + length - 1
        symbol = self.symbols[at]
        low, high = self.starts[symbol], self.starts[symbol + 1]
        for _ in range(length - 1):
            often = high - low >= least
            rows, at, low, high = rows[often], at[often] - 1, low[often], high[often]
            symbol = self.symbols[at]
            start = self.starts[symbol] - self.first[symbol]
            low, high = start + self._descend(symbol, low), start + self._descend(symbol, high)
        often = high - low >= least
        return rows[often], low[often], high[often]


def rank_values(values: np.ndarray) -> np.ndarray:
    """The place of each value among the distinct ones."""
    order = np.argsort(values)
    ordered = values[order]
    new = np.zeros(len(values), np.int32)
    new[1:] = ordered[1:] != ordered[:-1]
    ranks = np.empty(len(values), np.int32)
    ranks[order] = np.cumsum(new, dtype=np.int32)
    return ranks


def _sort_suffixes(symbols: np.ndarray, length: int) -> np.ndarray:
    """Positions ordered by the ``length`` symbols from each on."""
    ranks, known = symbols, 1
    while known < length:
        step = min(known, length - known)
        pairs = ranks.astype(np.int64) << 32
        pairs[:-step] |= ranks[step:]
        known += step
        ranks = rank_values(pairs) if known < length else pairs
    return np.argsort(ranks).astype(np.int32)
