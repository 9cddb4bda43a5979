"""An FM-index over integer symbols: wavelet-matrix ranks, backward search and sampled positions.

All steps work on many patterns at once.
"""

from __future__ import annotations

import numpy as np


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Suffix array by prefix doubling. Zeros end pieces of text and order by position, so no suffix reads past one."""
    n = len(text)
    ends = text == 0
    rank = np.where(ends, np.cumsum(ends) - 1, text.astype(np.int64) + ends.sum())
    step = 1
    while True:
        after = np.full(n, 0, np.int64)
        after[: n - step] = rank[step:] + 1
        key = rank * (max(n, int(rank.max())) + 2) + np.where(rank < ends.sum(), 0, after)
        order = np.argsort(key, kind="stable")
        new = np.ones(n, bool)
        new[1:] = key[order][1:] != key[order][:-1]
        rank = np.empty(n, np.int64)
        rank[order] = np.cumsum(new) - 1
        if new.all():
            return order
        step *= 2


class FMIndex:
    """Index of ``text``, whose pieces consist of symbols above 0 and each end with a 0."""

    def __init__(self, text: np.ndarray, sample: int = 8) -> None:
        order = suffix_order(text)
        self.size = len(text)
        self.last = text[order - 1]
        self.before = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=int(text.max()) + 1))])
        # Starts of pieces are sampled too: a walk to the left never has to cross a zero.
        kept = (order % sample == 0) | (self.last == 0)
        self.position = np.where(kept, order, -1)
        self.levels = []
        row = self.last
        for bit in range(int(text.max()).bit_length() - 1, -1, -1):
            ones = (row >> bit & 1).astype(bool)
            self.levels.append((bit, len(row) - int(ones.sum()), np.concatenate([[0], np.cumsum(ones)])))
            row = np.concatenate([row[~ones], row[ones]])

    def rank(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How often each symbol stands in the last column before row ``at``."""
        low, high = np.zeros_like(at), at
        for bit, zeros, ones in self.levels:
            one = (symbol >> bit & 1).astype(bool)
            low = np.where(one, zeros + ones[low], low - ones[low])
            high = np.where(one, zeros + ones[high], high - ones[high])
        return high - low

    def search(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Rows of the patterns that occur: pattern numbers, first and end rows.

        Patterns are rows of symbols, shorter ones filled with zeros on the left.
        """
        which = np.flatnonzero(patterns.max(axis=1, initial=0) < len(self.before) - 1)
        low, high = np.zeros(len(which), np.int64), np.full(len(which), self.size)
        for column in range(patterns.shape[1] - 1, -1, -1):
            symbol = patterns[which, column]
            low = np.where(symbol, self.before[symbol] + self.rank(symbol, low), low)
            high = np.where(symbol, self.before[symbol] + self.rank(symbol, high), high)
            some = high > low
            which, low, high = which[some], low[some], high[some]
        return which, low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of rows: step to the left until a sampled position."""
        found, steps, open_ = self.position[rows], 0, np.arange(len(rows))
        while True:
            open_ = open_[found[open_] < 0]
            if not len(open_):
                return found
            steps += 1
            rows = rows.copy() if steps == 1 else rows
            symbol = self.last[rows[open_]]
            rows[open_] = self.before[symbol] + self.rank(symbol, rows[open_])
            at = self.position[rows[open_]]
            found[open_] = np.where(at < 0, -1, at + steps)
