"""An FM-index over words: count and locate phrases in a text without scanning it.

The text is a sequence of word numbers in stretches, each closed by a 0. The index keeps the
Burrows-Wheeler transform of the sequence in a wavelet matrix, whose ranks answer backward
searches for many phrases at once, and the text positions of every sixteenth word, from
which all others follow.
"""

from __future__ import annotations

import numpy as np

SAMPLE_EVERY = 16


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in sorted order, by prefix doubling.

    Every 0 counts as smaller than those after it, so no comparison passes a stretch's end.
    """
    n = len(symbols)
    ends = symbols == 0
    rank = np.where(ends, np.cumsum(ends) - 1, symbols.astype(np.int64) + int(ends.sum()))
    width = 1
    while True:
        after = np.zeros(n, np.int64)
        after[:-width] = rank[width:] + 1 if width < n else 0
        key = rank * (int(after.max()) + 1) + after
        order = np.argsort(key, kind="stable")
        sorted_key = key[order]
        new = np.concatenate(([0], np.cumsum(sorted_key[1:] != sorted_key[:-1])))
        rank[order] = new
        if new[-1] == n - 1:
            return order
        width *= 2


class WordIndex:
    def __init__(self, symbols: np.ndarray) -> None:
        order = suffix_order(symbols)
        last = symbols[order - 1]
        self.levels: list[tuple[int, int, np.ndarray]] = []
        row = last
        for level in range(max(int(symbols.max()).bit_length(), 1) - 1, -1, -1):
            bits = (row >> level) & 1
            ones = np.concatenate(([0], np.cumsum(bits))).astype(np.int32)
            self.levels.append((level, len(row) - int(ones[-1]), ones))
            row = np.concatenate((row[bits == 0], row[bits == 1]))
        counts = np.bincount(symbols)
        self.smaller = np.concatenate(([0], np.cumsum(counts)))
        self.first = self._descend(np.arange(len(counts)), np.zeros(len(counts), np.int64))
        # Stretch starts are sampled too, so that walking back never leaves a stretch.
        sampled = np.arange(len(symbols)) % SAMPLE_EVERY == 0
        sampled[1:] |= symbols[:-1] == 0
        self.sampled = sampled[order]
        self.samples = order[self.sampled]
        self.sample_of = np.cumsum(self.sampled) - 1

    def _descend(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        for level, zeros, ones in self.levels:
            before = ones[at]
            at = np.where((symbol >> level) & 1, zeros + before, at - before)
        return at

    def rank(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before its position of the transform."""
        return self._descend(symbol, at) - self.first[symbol]

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The range of sorted suffixes that begin with each phrase. ``phrases`` has one per
        row, filled up with -1 on the left; unknown words are larger than any symbol."""
        known = (phrases < len(self.smaller) - 1).all(axis=1)
        low = np.zeros(len(phrases), np.int64)
        high = np.where(known, self.smaller[-1], 0)
        for column in range(phrases.shape[1] - 1, -1, -1):
            symbol = phrases[:, column]
            live = np.flatnonzero((symbol >= 0) & (low < high))
            word = symbol[live]
            low[live] = self.smaller[word] + self.rank(word, low[live])
            high[live] = self.smaller[word] + self.rank(word, high[live])
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of sorted suffixes: walk back to a sampled one, counting steps."""
        found = np.zeros(len(rows), np.int64)
        left, at, steps = np.arange(len(rows)), rows.copy(), 0
        while len(left):
            done = self.sampled[at]
            found[left[done]] = self.samples[self.sample_of[at[done]]] + steps
            left, at = left[~done], at[~done]
            symbol, below = np.zeros(len(at), np.int64), at
            for level, zeros, ones in self.levels:
                before = ones[below]
                bit = ones[below + 1] - before
                symbol |= bit.astype(np.int64) << level
                below = np.where(bit, zeros + before, below - before)
            at = self.smaller[symbol] + below - self.first[symbol]
            steps += 1
        return found
