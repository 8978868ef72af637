"""An FM-index over a sequence of small integers, searched for many patterns at once."""

from __future__ import annotations

import numpy as np


def suffix_order(values: np.ndarray) -> np.ndarray:
    """Positions sorted by the suffix that starts there. Zeros end a text: each sorts by its place."""
    n = len(values)
    rank = values.astype(np.int64) + n
    zeros = np.flatnonzero(values == 0)
    rank[zeros] = np.arange(len(zeros))
    _, rank = np.unique(rank, return_inverse=True)
    step = 1
    while True:
        follow = np.full(n, -1, np.int64)
        follow[:n - step] = rank[step:]
        key = rank * (n + 1) + follow + 1
        order = np.argsort(key, kind="stable")
        rank = np.empty(n, np.int64)
        rank[order] = np.cumsum(np.concatenate(([0], key[order][1:] != key[order][:-1])))
        if n == 0 or rank[order[-1]] == n - 1:
            return order
        step *= 2


class FMIndex:
    """Backward search by wavelet ranks; positions come from sampled suffixes."""

    def __init__(self, values: np.ndarray, sample: int = 8):
        """``values`` are integers from 1; zeros separate texts, and the last value is zero."""
        order = suffix_order(values)
        last = values[order - 1].astype(np.int64)
        self.size = len(values)
        self.levels = max(1, int(values.max(initial=0)).bit_length())
        # For each symbol, how many smaller ones there are.
        self.smaller = np.concatenate(([0], np.cumsum(np.bincount(values, minlength=1 << self.levels))))
        # The wavelet matrix: for each bit from the highest, the ones before each place; rows then go stably by that bit.
        self.ones, self.zeros = [], []
        row = last
        for level in reversed(range(self.levels)):
            bit = row >> level & 1
            self.ones.append(np.concatenate(([0], np.cumsum(bit))))
            self.zeros.append(int(len(row) - bit.sum()))
            row = np.concatenate((row[bit == 0], row[bit == 1]))
        self.last = last
        # The start of each text is sampled too, so no step leads across a zero.
        self.sampled = np.where((order % sample == 0) | (last == 0), order, -1)

    def rank(self, symbol: np.ndarray, place: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before each place of the transformed sequence."""
        low = np.zeros_like(place)
        for level, ones, zeros in zip(reversed(range(self.levels)), self.ones, self.zeros, strict=True):
            one = (symbol >> level & 1).astype(bool)
            low, place = (np.where(one, zeros + ones[x], x - ones[x]) for x in (low, place))
        return place - low

    def search(self, patterns: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each pattern (a row, padded at its end), the range of suffixes that start with it."""
        first, last = np.zeros(len(patterns), np.int64), np.full(len(patterns), self.size, np.int64)
        for column in reversed(range(patterns.shape[1])):
            live = np.flatnonzero((column < lengths) & (first < last))
            symbol = patterns[live, column]
            known = symbol < 1 << self.levels
            last[live[~known]] = first[live[~known]]
            live, symbol = live[known], symbol[known]
            first[live], last[live] = (self.smaller[symbol] + self.rank(symbol, x[live]) for x in (first, last))
        return first, np.maximum(first, last)

    def locate(self, place: np.ndarray) -> np.ndarray:
        """Where the suffixes at these places of the order start: step back in the text to a sampled one."""
        found, steps = self.sampled[place], np.zeros(len(place), np.int64)
        while len(open_ := np.flatnonzero(found < 0)):
            symbol = self.last[place[open_]]
            place = place.copy()
            place[open_] = self.smaller[symbol] + self.rank(symbol, place[open_])
            steps[open_] += 1
            found[open_] = self.sampled[place[open_]]
        return found + steps
