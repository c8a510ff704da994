"""A full-text index over a sequence of integer symbols: count and locate patterns.

The Burrows-Wheeler transform of the sequence is kept in a wavelet tree (laid out
level by level), which answers how often a symbol occurs before a row.  Patterns are
searched backwards, all at once, and occurrences are located by walking to the next
sampled suffix position.
"""

from __future__ import annotations

import numpy as np

SAMPLE_EVERY = 8


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Start positions of the suffixes in sorted order, by prefix doubling."""
    n = len(symbols)
    rank = np.unique(symbols, return_inverse=True)[1].astype(np.int64)
    step = 1
    while True:
        following = np.zeros(n, np.int64)
        following[: max(n - step, 0)] = rank[step:] + 1
        key = rank * (n + 1) + following
        order = np.argsort(key, kind="stable")
        rank[order] = np.append(0, np.cumsum(key[order][1:] != key[order][:-1]))
        if rank[order[-1]] == n - 1:
            return order
        step *= 2


class FmIndex:
    """Index over ``symbols`` (integers from 0 to ``alphabet`` - 1)."""

    def __init__(self, symbols: np.ndarray, alphabet: int):
        text = np.append(np.asarray(symbols, np.int64) + 1, 0)  # 0 ends the text and sorts first
        suffixes = suffix_array(text)
        self.bwt = text[suffixes - 1]
        self.before = np.append(0, np.cumsum(np.bincount(text, minlength=alphabet + 1)))
        self.levels = []
        row = self.bwt
        for bit in reversed(range(int(alphabet).bit_length())):
            ones = (row >> bit) & 1
            self.levels.append((bit, np.append(0, np.cumsum(ones)), len(row) - int(ones.sum())))
            row = np.concatenate([row[ones == 0], row[ones == 1]])
        self.sampled = suffixes % SAMPLE_EVERY == 0
        self.sample_rank = np.cumsum(self.sampled) - 1
        self.samples = suffixes[self.sampled]

    def rank(self, symbol: np.ndarray, row: np.ndarray) -> np.ndarray:
        """How often each ``symbol`` occurs in the transform before ``row``."""
        start, end = np.zeros_like(row), row
        for bit, ones, zeros in self.levels:
            right = (symbol >> bit) & 1 == 1
            start = np.where(right, zeros + ones[start], start - ones[start])
            end = np.where(right, zeros + ones[end], end - ones[end])
        return end - start

    def search(self, patterns: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The range of suffixes that start with each pattern (one per row, ``lengths`` symbols)."""
        first = np.zeros(len(patterns), np.int64)
        end = np.full(len(patterns), len(self.bwt), np.int64)
        for back in range(1, patterns.shape[1] + 1):
            live = np.flatnonzero((lengths >= back) & (first < end))
            symbol = patterns[live, lengths[live] - back] + 1
            first[live] = self.before[symbol] + self.rank(symbol, first[live])
            end[live] = self.before[symbol] + self.rank(symbol, end[live])
        return first, np.maximum(first, end)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """The text position of each suffix row."""
        rows, steps = rows.copy(), np.zeros(len(rows), np.int64)
        walking = np.flatnonzero(~self.sampled[rows])
        while len(walking):
            symbol = self.bwt[rows[walking]]
            rows[walking] = self.before[symbol] + self.rank(symbol, rows[walking])
            steps[walking] += 1
            walking = walking[~self.sampled[rows[walking]]]
        return self.samples[self.sample_rank[rows]] + steps
