"""Monotone integer sequences in Elias-Fano form, searched with numpy for many values at once."""

from __future__ import annotations

import numpy as np

_ONE = np.uint64(1)
_BLOCK = 1 << 16


class EliasFano:
    """A sorted sequence of integers below 2**62.

    The lower bits of the values are packed side by side.  The upper bits are a bit vector: a
    one for each value, and a zero for each step of the upper part.  ``arrays`` are flat and
    can be views of a memory-mapped file.
    """

    def __init__(self, size: int, low_bits: int, arrays: list[np.ndarray]) -> None:
        self.size, self.low_bits = size, low_bits
        self.low, self.high, self.zeros = arrays

    @classmethod
    def build(cls, values: np.ndarray) -> EliasFano:
        values = values.astype(np.uint64)
        size = len(values)
        top = int(values[-1]) + 1 if size else 1
        low_bits = max(0, (top // max(size, 1)).bit_length() - 1)
        bits = np.arange(low_bits, dtype=np.uint64)
        # A block has a multiple of 8 values, so its bits fill whole bytes.
        blocks = [
            np.packbits(
                (values[at : at + _BLOCK, None] >> bits & _ONE).astype(np.uint8).ravel(),
                bitorder="little",
            )
            for at in range(0, size, _BLOCK)
        ]
        packed = np.concatenate([np.zeros(0, np.uint8), *blocks])
        upper = (values >> np.uint64(low_bits)).astype(np.int64)
        length = size + (int(upper[-1]) if size else 0) + 2
        vector = np.zeros(-(-length // 64) * 64, np.uint8)
        vector[upper + np.arange(size)] = 1
        high = np.packbits(vector, bitorder="little").view(np.uint64)
        zeros = np.cumsum(64 - np.bitwise_count(high).astype(np.int64)).astype(np.uint32)
        return cls(size, low_bits, [np.append(packed, np.zeros(8, np.uint8)), high, zeros])

    def _lower(self, at: np.ndarray) -> np.ndarray:
        if not self.low_bits:
            return np.zeros(len(at), np.uint64)
        bit = at * self.low_bits
        first = bit >> 3
        word = np.zeros(len(at), np.uint64)
        for byte in range((self.low_bits + 14) // 8):
            word |= self.low[first + byte].astype(np.uint64) << np.uint64(8 * byte)
        return (word >> (bit & 7).astype(np.uint64)) & np.uint64((1 << self.low_bits) - 1)

    def _zero(self, nth: np.ndarray) -> np.ndarray:
        """Position in the upper bits of the ``nth`` zero, counted from 0."""
        word = np.searchsorted(self.zeros, nth, side="right")
        before = np.where(word > 0, self.zeros[np.maximum(word, 1) - 1], 0).astype(np.int64)
        left, bits, place = nth - before, ~self.high[word], word * 64
        for width in (32, 16, 8, 4, 2, 1):
            count = np.bitwise_count(bits & np.uint64((1 << width) - 1)).astype(np.int64)
            past = left >= count
            left = left - count * past
            bits = np.where(past, bits >> np.uint64(width), bits)
            place = place + width * past
        return place

    def successor(self, values: np.ndarray) -> np.ndarray:
        """Index of the first element that is at least each value; ``size`` if there is none."""
        values = values.astype(np.uint64)
        upper = (values >> np.uint64(self.low_bits)).astype(np.int64)
        found = np.full(len(values), self.size, np.int64)
        inside = np.flatnonzero(upper < int(self.zeros[-1]) - 1)
        upper = upper[inside]
        begin = np.where(upper > 0, self._zero(np.maximum(upper, 1) - 1) - upper + 1, 0)
        end = self._zero(upper) - upper
        wanted = values[inside] & np.uint64((1 << self.low_bits) - 1)
        # The elements with the same upper part are few; halve the range until it is empty.
        while len(open_ := np.flatnonzero(begin < end)):
            middle = (begin[open_] + end[open_]) >> 1
            less = self._lower(middle) < wanted[open_]
            begin[open_] = np.where(less, middle + 1, begin[open_])
            end[open_] = np.where(less, end[open_], middle)
        found[inside] = begin
        return found

    def find(self, values: np.ndarray) -> np.ndarray:
        """Index of each value, or -1 where the sequence does not hold it."""
        at = self.successor(values)
        same = at < self.size
        where = np.flatnonzero(same)
        low = values[where].astype(np.uint64) & np.uint64((1 << self.low_bits) - 1)
        upper = (values[where].astype(np.uint64) >> np.uint64(self.low_bits)).astype(np.int64)
        same[where] = (self._lower(at[where]) == low) & (self._one(at[where], upper))
        return np.where(same, at, -1)

    def _one(self, at: np.ndarray, upper: np.ndarray) -> np.ndarray:
        """Whether element ``at`` has the given upper part."""
        bit = at + upper
        word = np.minimum(bit >> 6, len(self.high) - 1)
        return (self.high[word] >> (bit & 63).astype(np.uint64) & _ONE).astype(bool)
