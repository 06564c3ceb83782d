"""Bit vectors in NumPy with counts up to a position and search for the n-th bit, for whole arrays of queries."""

from __future__ import annotations

import numpy as np

_ONE = np.uint64(1)


class BitVector:
    """Bits packed into 64-bit words, with the number of ones before each word."""

    def __init__(self, words: np.ndarray, ones_before: np.ndarray) -> None:
        self.words, self.ones_before = words, ones_before

    @classmethod
    def of(cls, bits: np.ndarray) -> BitVector:
        """From an array of booleans; one spare word allows counts up to the very end."""
        packed = np.packbits(bits, bitorder="little")
        words = np.zeros(len(bits) // 64 + 1, np.uint64)
        words.view(np.uint8)[: len(packed)] = packed
        return cls(words, np.cumsum(np.r_[0, np.bitwise_count(words)], dtype=np.int64)[:-1])

    def ones(self, end: np.ndarray) -> np.ndarray:
        """The number of ones among the first ``end`` bits."""
        word = end >> 6
        below = (_ONE << (end & 63).astype(np.uint64)) - _ONE
        return self.ones_before[word] + np.bitwise_count(self.words[word] & below)

    def zero(self, n: np.ndarray) -> np.ndarray:
        """The position of the ``n``-th zero, counted from 0."""
        zeros_before = 64 * np.arange(len(self.words)) - self.ones_before
        word = np.searchsorted(zeros_before, n, side="right") - 1
        bits, left, at = ~self.words[word], n - zeros_before[word], np.zeros(len(n), np.int64)
        for width in (32, 16, 8, 4, 2, 1):
            low = np.bitwise_count(bits & np.uint64((1 << width) - 1)).astype(np.int64)
            beyond = left >= low
            left -= np.where(beyond, low, 0)
            at += np.where(beyond, width, 0)
            bits = np.where(beyond, bits >> np.uint64(width), bits)
        return 64 * word + at

    def run(self, start: np.ndarray) -> np.ndarray:
        """The number of ones from each position up to the next zero. There must be one."""
        word, shift = start >> 6, (start & 63).astype(np.uint64)
        bits = self.words[word] >> shift
        length = np.bitwise_count(bits & ~(bits + _ONE)).astype(np.int64)
        beyond = np.flatnonzero(length >= 64 - (start & 63))
        if len(beyond):
            at = 64 * (word[beyond] + 1)
            zeros = at - self.ones_before[word[beyond] + 1]
            length[beyond] = self.zero(zeros) - start[beyond]
        return length
