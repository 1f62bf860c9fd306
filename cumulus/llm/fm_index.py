"""An FM-index over a shard of numbers: finds patterns by backward search.

The index keeps the Burrows-Wheeler transform of the shard as a wavelet
matrix, one bit per level and symbol, whose ranks narrow the range of
matching suffixes by one pattern symbol per step. Every STEP-th text position
is kept; other matches walk back through the transform to the next one.
All patterns move together, as numpy arrays.
"""

from __future__ import annotations

import numpy as np

#: Distance of sampled text positions.
STEP = 8


def sorted_suffixes(symbols: np.ndarray, top: int) -> np.ndarray:
    """Suffix order of a sequence of numbers below `top`; its last number must be its only 0."""
    n = len(symbols)
    width = max(int(top - 1).bit_length(), 1)
    span = max(1, min(62 // width, 8))
    key = np.zeros(n, np.int64)
    padded = np.concatenate([symbols, np.zeros(span, np.int64)])
    for k in range(span):
        key = (key << width) | padded[k : k + n]
    order = np.argsort(key, kind="stable")
    rank = np.empty(n, np.int64)
    new = np.concatenate([[True], np.diff(key[order]) != 0])
    rank[order] = np.maximum.accumulate(np.where(new, np.arange(n), 0))
    while not new.all():
        # Only suffixes that tie with a neighbour are compared further.
        tied = ~new
        tied[:-1] |= ~new[1:]
        at = np.flatnonzero(tied)
        members, group = order[at], rank[order[at]]
        ahead = rank[np.minimum(members + span, n - 1)]
        again = np.lexsort((ahead, group))
        members, group, ahead = members[again], group[again], ahead[again]
        order[at] = members
        fresh = np.concatenate([[True], (np.diff(group) != 0) | (np.diff(ahead) != 0)])
        rank[members] = np.maximum.accumulate(np.where(fresh, at, 0))
        new[at] = fresh
        span *= 2
    return order


class FMIndex:
    """Index of `symbols` (numbers from 1 to `top` - 1); a final 0 is added."""

    def __init__(self, symbols: np.ndarray, top: int):
        text = np.append(symbols, 0).astype(np.int64)
        order = sorted_suffixes(text, top)
        self.size = len(text)
        self.last = text[order - 1]
        self.before = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=top))])
        self.sampled = order % STEP == 0
        self.sample_rank = np.cumsum(self.sampled) - 1
        self.samples = order[self.sampled]
        # Wavelet matrix: at each level, zeros move ahead of ones.
        self.levels = []
        left = self.last
        for bit in range(max(int(top - 1).bit_length(), 1))[::-1]:
            ones = (left >> bit & 1).astype(bool)
            ranks = np.concatenate([[0], np.cumsum(ones)]).astype(np.int32)
            self.levels.append((bit, ranks, len(left) - int(ranks[-1])))
            left = np.concatenate([left[~ones], left[ones]])

    def rank(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How often each symbol occurs in the first `at` entries of the transform."""
        low, high = np.zeros(len(symbol), np.int64), at
        for bit, ranks, zeros in self.levels:
            one = symbol >> bit & 1 == 1
            low = np.where(one, zeros + ranks[low], low - ranks[low])
            high = np.where(one, zeros + ranks[high], high - ranks[high])
        return high - low

    def search(self, patterns: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ranges of suffixes that begin with a pattern: pattern number, first and past-the-last row.

        Row i of `patterns` holds `lengths[i]` symbols, at its right end.
        """
        live = np.flatnonzero(lengths > 0)
        low, high = np.zeros(len(live), np.int64), np.full(len(live), self.size, np.int64)
        done: list[tuple[np.ndarray, ...]] = []
        for k in range(patterns.shape[1]):
            symbol = patterns[live, patterns.shape[1] - 1 - k]
            low = self.before[symbol] + self.rank(symbol, low)
            high = self.before[symbol] + self.rank(symbol, high)
            full = lengths[live] == k + 1
            found = full & (low < high)
            done.append((live[found], low[found], high[found]))
            on = ~full & (low < high)
            live, low, high = live[on], low[on], high[on]
            if not len(live):
                break
        return tuple(np.concatenate(x) for x in zip(*done)) if done else (live, low, high)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text position of the suffix in each row."""
        out = np.zeros(len(rows), np.int64)
        waiting, steps = np.arange(len(rows)), 0
        while len(waiting):
            hit = self.sampled[rows]
            out[waiting[hit]] = self.samples[self.sample_rank[rows[hit]]] + steps
            waiting, rows = waiting[~hit], rows[~hit]
            symbol = self.last[rows]
            rows = self.before[symbol] + self.rank(symbol, rows)
            steps += 1
        return out
