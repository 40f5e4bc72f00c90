"""FM-index over a sequence of word numbers: finds and locates phrases by backward search."""

from __future__ import annotations

import numpy as np

SEPARATOR = 0


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in order, by prefix doubling.

    Every separator counts as a symbol of its own, in order of position, so comparisons
    end at the next separator and repeated passages don't prolong the sort.
    """
    n = len(symbols)
    breaks = symbols == SEPARATOR
    n_breaks = int(breaks.sum())
    rank = np.where(breaks, np.cumsum(breaks) - 1, symbols.astype(np.int64) + n_breaks)
    step = 0
    while True:
        key = rank.copy()
        if step:
            key *= n + 2
            key[: n - step] += rank[step:] + 1
        order = np.argsort(key, kind="stable")
        fresh = np.r_[True, np.diff(key[order]) != 0] if n else np.zeros(0, bool)
        rank = np.empty(n, np.int64)
        rank[order] = np.cumsum(fresh) - 1
        if fresh.all():
            return order
        step = 2 * step or 1


class WaveletRanks:
    """How often a symbol occurs ahead of a position, from one bit vector per binary digit."""

    def __init__(self, symbols: np.ndarray):
        self.levels = []
        for bit in reversed(range(max(1, int(symbols.max(initial=0)).bit_length()))):
            ones = (symbols >> bit & 1).astype(bool)
            ahead = np.r_[0, np.cumsum(ones)].astype(np.int64)
            self.levels.append((bit, ahead, len(symbols) - int(ahead[-1])))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])

    def rank(self, symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Occurrences of ``symbols[i]`` among the first ``ends[i]`` places."""
        starts = np.zeros_like(ends)
        for bit, ahead, zeros in self.levels:
            one = (symbols >> bit & 1).astype(bool)
            starts = np.where(one, zeros + ahead[starts], starts - ahead[starts])
            ends = np.where(one, zeros + ahead[ends], ends - ahead[ends])
        return ends - starts


class FmIndex:
    """Index of a sequence whose phrases never cross a separator."""

    def __init__(self, symbols: np.ndarray, sample_every: int = 8):
        symbols = np.r_[symbols, SEPARATOR].astype(np.int64)  # what precedes position 0
        order = suffix_array(symbols)
        self.before = symbols[order - 1]  # the symbol ahead of each suffix: the transformed text
        self.ranks = WaveletRanks(self.before)
        counts = np.bincount(symbols)
        self.first = np.r_[0, np.cumsum(counts)]  # where suffixes that start with a symbol begin
        # A walk towards the start of the text ends at a sampled suffix or behind a separator.
        sampled = (order % sample_every == 0) | (self.before == SEPARATOR)
        self.position = np.where(sampled, order, -1)

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Range of suffixes that start with each phrase (a row of equally many symbols)."""
        low = np.zeros(len(phrases), np.int64)
        high = np.full(len(phrases), len(self.before), np.int64)
        for symbols in phrases.T[::-1]:
            known = symbols < len(self.first) - 1
            symbols = np.where(known, symbols, 0)
            low = self.first[symbols] + self.ranks.rank(symbols, low)
            high = np.where(known, self.first[symbols] + self.ranks.rank(symbols, high), low)
        return low, np.maximum(low, high)

    def locate(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``(phrase number, position)`` of every occurrence in the ranges of ``search``."""
        counts = high - low
        phrase = np.repeat(np.arange(len(low)), counts)
        row = np.arange(len(phrase)) + np.repeat(low - np.r_[0, np.cumsum(counts)[:-1]], counts) if len(low) else phrase
        at = np.zeros(len(row), np.int64)
        todo, steps = np.arange(len(row)), 0
        while len(todo):
            found = self.position[row[todo]]
            done = found >= 0
            at[todo[done]] = found[done] + steps
            todo = todo[~done]
            symbols = self.before[row[todo]]
            row[todo] = self.first[symbols] + self.ranks.rank(symbols, row[todo])
            steps += 1
        return phrase, at
