"""A compressed full-text index over sequences of numbers: the Burrows-Wheeler transform in a wavelet tree."""

from __future__ import annotations

import numpy as np


class _Bits:
    """A row of bits that counts the ones before any place."""

    def __init__(self, bits: np.ndarray):
        padded = np.zeros((len(bits) // 64 + 1) * 64, np.uint8)
        padded[: len(bits)] = bits
        self.words = np.packbits(padded, bitorder="little").view("<u8")
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.words))[:-1]]).astype(np.int32)
        self.zeros = len(bits) - int(np.count_nonzero(bits))

    def ones(self, at: np.ndarray) -> np.ndarray:
        word = at >> 6
        mask = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[word] + np.bitwise_count(self.words[word] & mask)


class FMIndex:
    """Index of sequences laid end to end; `text` holds 0 after each sequence and symbols from 1.

    `suffixes` gives the place in `text` for each row of an interval found by `search`.
    """

    def __init__(self, text: np.ndarray):
        ends = text == 0
        # Each end ranks apart, so suffixes differ within their sequence and few doublings sort them.
        rank = np.where(ends, np.cumsum(ends) - 1, text + np.count_nonzero(ends))
        step, size = 1, len(text)
        while True:
            distinct, rank = np.unique(rank, return_inverse=True)
            if len(distinct) == size:
                break
            rank = rank * (size + 1) + np.concatenate([rank[step:], np.full(min(step, size), -1)]) + 1
            step *= 2
        self.suffixes = np.argsort(rank)
        self.first_row = np.concatenate([[0], np.cumsum(np.bincount(text))])
        row = text[self.suffixes - 1]
        self.levels: list[tuple[int, _Bits]] = []
        for level in range(int(text.max(initial=1)).bit_length() - 1, -1, -1):
            bits = row >> level & 1
            self.levels.append((level, _Bits(bits)))
            row = np.concatenate([row[bits == 0], row[bits == 1]])
        symbols = np.arange(len(self.first_row) - 1)
        self.first_leaf = self._leaf(symbols, np.zeros(len(symbols), np.int64))

    def _leaf(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Follow places down the wavelet tree along their symbols."""
        for level, bits in self.levels:
            ones = bits.ones(at)
            at = np.where(symbol >> level & 1, bits.zeros + ones, at - ones)
        return at

    def extend(self, symbol: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """One step of backward search: the rows of each interval's pattern with a symbol put before it."""
        start = self.first_row[symbol] - self.first_leaf[symbol]
        return start + self._leaf(symbol, low), start + self._leaf(symbol, high)

    def repeated(self, patterns: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Of the patterns that begin at these places of `text` and have this length, those found more than once.

        Returns which they are and their intervals (low, high) of rows.
        """
        left = np.arange(len(patterns))
        low, high = np.zeros(len(patterns), np.int64), np.full(len(patterns), len(self.suffixes))
        for back in range(length - 1, -1, -1):
            low, high = self.extend(self.text_at(patterns[left] + back), low, high)
            several = high - low > 1
            left, low, high = left[several], low[several], high[several]
        return left, low, high

    def text_at(self, places: np.ndarray) -> np.ndarray:
        if not hasattr(self, "_text"):
            self._text = np.empty(len(self.suffixes), np.int64)
            self._text[self.suffixes] = np.searchsorted(self.first_row, np.arange(len(self.suffixes)), side="right") - 1
        return self._text[places]
