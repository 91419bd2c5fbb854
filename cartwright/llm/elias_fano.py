"""Sorted numbers in few bits, searched in place (Elias-Fano coding).

A number's low bits are stored as they are. Its high bits h become unary: the
i-th number sets bit h + i of a bit vector, so the zeros separate the groups of
numbers with equal high bits. The h-th zero finds a group without reading
anything before it, which suits files that are mapped and not loaded.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass

import numpy as np
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass
class EliasFano:
    low: np.ndarray  # low bits, one unsigned integer each
    high: np.ndarray  # the bit vector, in 64-bit words
    zeros: np.ndarray  # zeros before each word

    @classmethod
    def encode(cls, values: np.ndarray, universe: int) -> EliasFano:
        """``values``: ascending unsigned 64-bit numbers below ``universe``."""
        spare = (universe // max(1, len(values))).bit_length() - 1
        kind = next(t for t, bits in ((np.uint8, 8), (np.uint16, 16), (np.uint32, 32), (np.uint64, 64)) if spare <= bits)
        shift = min(63, np.iinfo(kind).bits)
        high = (values >> np.uint64(shift)).astype(np.int64)
        flags = np.zeros(-(-((universe >> shift) + len(values) + 2) // 64) * 64, bool)
        flags[high + np.arange(len(values))] = True
        words = np.packbits(flags, bitorder="little").view(np.uint64)
        zeros = np.cumsum(64 - np.bitwise_count(words).astype(np.int64))
        return cls(values.astype(kind), words, np.append(0, zeros[:-1]))

    def _zero(self, k: np.ndarray) -> np.ndarray:
        """Position of the k-th zero, counted from 0."""
        word = np.searchsorted(self.zeros, k, side="right") - 1
        left, free, at = k - self.zeros[word], ~self.high[word], np.zeros(len(k), np.int64)
        for width in (32, 16, 8, 4, 2, 1):
            part = (free >> at.astype(np.uint64)) & np.uint64((1 << width) - 1)
            count = np.bitwise_count(part).astype(np.int64)
            later = count <= left
            left, at = left - count * later, at + width * later
        return word * 64 + at

    def find(self, values: np.ndarray) -> np.ndarray:
        """Position of each value, or -1 where it is missing.

        Searches for the first number not below the value, inside its group.
        """
        if not len(self.low) or not len(values):
            return np.full(len(values), -1)
        shift = np.uint64(min(63, self.low.dtype.itemsize * 8))
        group, low = (values >> shift).astype(np.int64), values.astype(self.low.dtype)
        end = self._zero(group) - group
        start = np.where(group > 0, self._zero(np.maximum(group - 1, 0)) + 1 - group, 0)
        first, last = start, end
        while (open_ := first < last).any():
            middle = (first + last) // 2
            below = open_ & (self.low[np.minimum(middle, len(self.low) - 1)] < low)
            first, last = np.where(below, middle + 1, first), np.where(open_ & ~below, middle, last)
        hit = (first < end) & (self.low[np.minimum(first, len(self.low) - 1)] == low)
        return np.where(hit, first, -1)
