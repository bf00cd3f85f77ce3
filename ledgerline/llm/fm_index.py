"""An FM-index over a sequence of integer symbols, queried for many phrases at once.

The index keeps the last column of the sorted rotations as a wavelet matrix
of prefix counts, and every ``SAMPLE``-th suffix position. A phrase is found
by backward search, and its places by stepping to the nearest sampled suffix.
All steps work on numpy arrays of phrases or places.
"""

from __future__ import annotations

import numpy as np

SAMPLE = 16


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in sorted order, by prefix doubling."""
    n, step = len(symbols), 1
    rank = np.unique(symbols, return_inverse=True)[1].astype(np.int64)
    while True:
        key = rank * (n + 1)
        key[:-step] += rank[step:] + 1
        order = np.argsort(key, kind="stable")
        ordered = key[order]
        rank = np.empty(n, np.int64)
        rank[order] = np.cumsum(np.concatenate([[0], ordered[1:] != ordered[:-1]]))
        step *= 2
        if rank[order[-1]] == n - 1 or step >= n:
            return order


class FMIndex:
    """Index of ``symbols``, all below ``alphabet``; the last one is the only 0."""

    def __init__(self, symbols: np.ndarray, alphabet: int) -> None:
        order = suffix_order(symbols)
        self.last = symbols[order - 1]
        self.smaller = np.concatenate([[0], np.cumsum(np.bincount(symbols, minlength=alphabet))])
        self.ones: list[np.ndarray] = []
        column = self.last
        for bit in reversed(range((alphabet - 1).bit_length())):
            bits = (column >> bit) & 1
            self.ones.append(np.concatenate([[0], np.cumsum(bits)]))
            column = np.concatenate([column[bits == 0], column[bits == 1]])
        sampled = order % SAMPLE == 0
        self.sampled = sampled
        self.sample_rank = np.cumsum(sampled) - 1
        self.positions = order[sampled]

    def rank(self, symbol: np.ndarray, end: np.ndarray) -> np.ndarray:
        """How often each ``symbol`` occurs in the first ``end`` entries of the last column."""
        begin = np.zeros_like(end)
        for level, ones in enumerate(self.ones):
            high = (symbol >> (len(self.ones) - 1 - level)) & 1 == 1
            zeros = len(self.last) - ones[-1]
            end = np.where(high, zeros + ones[end], end - ones[end])
            begin = np.where(high, zeros + ones[begin], begin - ones[begin])
        return end - begin

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The range of sorted suffixes that begin with each row of ``phrases``."""
        low = np.zeros(len(phrases), np.int64)
        high = np.full(len(phrases), len(self.last), np.int64)
        for symbol in phrases.T[::-1]:
            low = self.smaller[symbol] + self.rank(symbol, low)
            high = self.smaller[symbol] + self.rank(symbol, high)
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """The positions of the given sorted suffixes in the indexed sequence."""
        rows, steps = rows.copy(), np.zeros(len(rows), np.int64)
        moving = np.flatnonzero(~self.sampled[rows])
        while len(moving):
            symbol = self.last[rows[moving]]
            rows[moving] = self.smaller[symbol] + self.rank(symbol, rows[moving])
            steps[moving] += 1
            moving = moving[~self.sampled[rows[moving]]]
        return self.positions[self.sample_rank[rows]] + steps
