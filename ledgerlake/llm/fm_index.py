"""A full-text index over word numbers: suffix order, wavelet ranks, sampled places.

The indexed sequence holds positive symbols, and 0 where no phrase may pass (between
texts and at words that no phrase contains). Every 0 sorts apart from all others, so
suffixes that start alike are told apart at the next 0 at the latest.
"""

from __future__ import annotations

import numpy as np

SAMPLE_EVERY = 8


def suffix_order(sequence: np.ndarray) -> np.ndarray:
    """Start places of all suffixes in sorted order; the sequence must end with 0."""
    n = len(sequence)
    walls = sequence == 0
    rank = np.where(walls, np.cumsum(walls) - 1, sequence + int(walls.sum())).astype(np.int64)
    _, rank = np.unique(rank, return_inverse=True)
    step = 1
    while True:
        after = np.zeros(n, np.int64)
        after[: n - step] = rank[step:] + 1
        key = rank * (n + 1) + after
        order = np.argsort(key)
        fresh = np.concatenate(([0], np.cumsum(np.diff(key[order]) != 0)))
        rank = np.empty(n, np.int64)
        rank[order] = fresh
        if fresh[-1] == n - 1:
            return order
        step *= 2


class Bits:
    """A bit per place, 64 to a word, with the number of set bits before each word."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits.astype(bool), bitorder="little")
        self.words = np.zeros(len(bits) // 64 + 1, np.uint64)
        self.words.view(np.uint8)[: len(packed)] = packed
        self.before = np.zeros(len(self.words), np.uint32)
        self.before[1:] = np.cumsum(np.bitwise_count(self.words[:-1]), dtype=np.uint32)

    def rank(self, place: np.ndarray) -> np.ndarray:
        """Set bits before each place."""
        word, below = place >> 6, (np.uint64(1) << (place & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[word].astype(np.int64) + np.bitwise_count(self.words[word] & below)

    def __getitem__(self, place: np.ndarray) -> np.ndarray:
        return (self.words[place >> 6] >> (place & 63).astype(np.uint64) & np.uint64(1)).astype(bool)


class WaveletRanks:
    """How often a symbol occurs before a place, for many symbols and places at once."""

    def __init__(self, sequence: np.ndarray, symbols: int):
        self.levels = []
        for bit in reversed(range(max(1, int(symbols - 1).bit_length()))):
            ones = (sequence >> bit) & 1 > 0
            self.levels.append((bit, Bits(ones), len(sequence) - int(ones.sum())))
            sequence = np.concatenate((sequence[~ones], sequence[ones]))

    def rank(self, symbol: np.ndarray, place: np.ndarray) -> np.ndarray:
        start = np.zeros_like(place)
        for bit, ones, zeros in self.levels:
            one = ((symbol >> bit) & 1).astype(bool)
            before_start, before_place = ones.rank(start), ones.rank(place)
            start = np.where(one, zeros + before_start, start - before_start)
            place = np.where(one, zeros + before_place, place - before_place)
        return place - start


class FmIndex:
    """Backward search over one sequence of symbols below ``symbols``, ending with 0."""

    def __init__(self, sequence: np.ndarray, symbols: int):
        order = suffix_order(sequence)
        self.before = sequence[order - 1].astype(np.int32)
        self.ranks = WaveletRanks(self.before, symbols)
        self.smaller = np.concatenate(([0], np.cumsum(np.bincount(sequence, minlength=symbols))))
        # A step back over a 0 is never needed: places right after one are sampled too.
        sampled = (order % SAMPLE_EVERY == 0) | (self.before == 0)
        self.sampled = Bits(sampled)
        self.samples = order[sampled].astype(np.int32)

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For phrases of one length (a row each): the rows of suffixes that start with them."""
        low = np.zeros(len(phrases), np.int64)
        high = np.full(len(phrases), len(self.before), np.int64)
        alive = np.arange(len(phrases))
        for column in reversed(range(phrases.shape[1])):
            symbol = phrases[alive, column]
            low[alive] = self.smaller[symbol] + self.ranks.rank(symbol, low[alive])
            high[alive] = self.smaller[symbol] + self.ranks.rank(symbol, high[alive])
            alive = alive[low[alive] < high[alive]]
        return low, np.maximum(low, high)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Places in the sequence where the suffixes of these rows start."""
        rows, steps = rows.copy(), np.zeros(len(rows), np.int64)
        walking = np.flatnonzero(~self.sampled[rows])
        while len(walking):
            symbol = self.before[rows[walking]]
            rows[walking] = self.smaller[symbol] + self.ranks.rank(symbol, rows[walking])
            steps[walking] += 1
            walking = walking[~self.sampled[rows[walking]]]
        return self.samples[self.sampled.rank(rows)] + steps
