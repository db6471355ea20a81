"""Sorted integers in few bytes, with search."""

from __future__ import annotations

import tempfile

import numpy as np


def mapped(values: np.ndarray) -> np.ndarray:
    """A memory-mapped copy in a temporary file, which goes when the copy does."""
    if not len(values):
        return values
    file = tempfile.TemporaryFile()
    values.tofile(file)
    file.flush()
    return np.memmap(file, values.dtype, "r")


class EliasFano:
    """A non-decreasing sequence: low bytes as they are, high parts as a bit for each number.

    In the bit vector, number ``i`` with high part ``h`` is the one bit at
    ``h + i``, so the zeros part the numbers by their high part.
    """

    def __init__(self, values: np.ndarray):
        values = values.astype(np.uint64)
        self.size = len(values)
        top = int(values[-1]) if self.size else 0
        # Whole bytes, and about as many high parts as numbers.
        self.low_bytes = max(0, ((top // max(self.size, 1)).bit_length() + 4) // 8)
        shift = np.uint64(8 * self.low_bytes)
        self.shift, self.low_mask = shift, np.uint64((1 << 8 * self.low_bytes) - 1)
        high = (values >> shift).astype(np.int64)
        bits = np.zeros((int(high[-1]) if self.size else 0) + self.size + 2, np.uint8)
        bits[high + np.arange(self.size)] = 1
        packed = np.packbits(bits, bitorder="little")
        words = np.concatenate([packed, np.zeros(-len(packed) % 8, np.uint8)]).view(np.uint64)
        self.words = mapped(words)
        self.zeros = mapped(np.cumsum(64 - np.bitwise_count(words).astype(np.int64)))
        self.ones = mapped(np.cumsum(np.bitwise_count(words).astype(np.int64)))
        self.low = mapped(np.ascontiguousarray(values.view(np.uint8).reshape(-1, 8)[:, :self.low_bytes]).ravel())
        self.last_high = int(high[-1]) if self.size else -1

    def _nth(self, rank: np.ndarray, ones: bool) -> np.ndarray:
        """Where in the bit vector the one or zero bits of the given ranks, from 0, are."""
        before = self.ones if ones else self.zeros
        word = np.searchsorted(before, rank, side="right")
        left = rank - np.where(word, before[word - 1], 0)
        rest = self.words[word] if ones else ~self.words[word]
        at = 64 * word
        for width in (32, 16, 8, 4, 2, 1):
            inside = np.bitwise_count(rest & np.uint64((1 << width) - 1)).astype(np.int64)
            skip = left >= inside
            left = left - np.where(skip, inside, 0)
            rest = np.where(skip, rest >> np.uint64(width), rest)
            at += np.where(skip, width, 0)
        return at

    def _below(self, high: np.ndarray) -> np.ndarray:
        """How many numbers have a high part below ``high``."""
        rank = np.maximum(high - 1, 0)
        return np.where(high > 0, self._nth(rank, ones=False) - rank, 0)

    def _lows(self, at: np.ndarray) -> np.ndarray:
        value = np.zeros(len(at), np.uint64)
        for i in range(self.low_bytes):
            value |= self.low[at * self.low_bytes + i].astype(np.uint64) << np.uint64(8 * i)
        return value

    def successor(self, wanted: np.ndarray) -> np.ndarray:
        """Position of the first number not below each wanted one, as far as high parts agree."""
        wanted = wanted.astype(np.uint64)
        high = np.minimum((wanted >> self.shift).astype(np.int64), self.last_high + 1)
        start, end = self._below(high), self._below(np.minimum(high + 1, self.last_high + 1))
        low = wanted & self.low_mask
        while (open_ := start < end).any():
            middle = (start + end) // 2
            less = np.zeros(len(start), bool)
            less[open_] = self._lows(middle[open_]) < low[open_]
            start = np.where(open_ & less, middle + 1, start)
            end = np.where(open_ & ~less, middle, end)
        return start

    def values(self, at: np.ndarray) -> np.ndarray:
        """The numbers at the given positions."""
        high = (self._nth(at, ones=True) - at).astype(np.uint64)
        return (high << self.shift) | self._lows(at)

    def unpacked(self) -> np.ndarray:
        """All numbers."""
        ones = np.flatnonzero(np.unpackbits(self.words.view(np.uint8), bitorder="little"))
        low = np.zeros((self.size, 8), np.uint8)
        low[:, :self.low_bytes] = self.low.reshape(self.size, self.low_bytes)
        return ((ones - np.arange(self.size)).astype(np.uint64) << self.shift) | low.view(np.uint64).ravel()

    def find(self, wanted: np.ndarray) -> np.ndarray:
        """Position of each wanted number, or -1."""
        if not self.size or not len(wanted):
            return np.full(len(wanted), -1)
        if len(wanted) * 8 > self.size:
            # So many are found sooner among the plain numbers.
            values = self.unpacked()
            at = np.minimum(np.searchsorted(values, wanted.astype(np.uint64)), self.size - 1)
            return np.where(values[at] == wanted.astype(np.uint64), at, -1)
        at = self.successor(wanted)
        inside = np.minimum(at, self.size - 1)
        high = (wanted.astype(np.uint64) >> self.shift).astype(np.int64)
        same = (at < self._below(np.minimum(high, self.last_high) + 1)) & (high <= self.last_high)
        same &= self._lows(inside) == (wanted.astype(np.uint64) & self.low_mask)
        return np.where(same, at, -1)
