"""Elias-Fano encoding of a non-decreasing sequence, with batched lookups on the encoded data."""

from __future__ import annotations

import numpy as np

from hourmill.llm.arrays import lengths_to_offsets

_BLOCK_BITS = 512
# A single unaligned 64-bit read covers this many bits, starting at any bit offset within a byte.
_MAX_LOW_BITS = 56


class EliasFano:
    """A sequence stored in three byte arrays at about ``2 + log2(max / length)`` bits per value.

    The low bits are packed contiguously. The high bits are unary coded: a zero starts the bucket
    for each possible high part, followed by a one per value in that bucket. A rank directory stores
    the number of ones before each block, so a query reads only the blocks it needs.
    """

    def __init__(
        self, directory: np.ndarray, high: np.ndarray, low: np.ndarray
    ) -> None:
        self.parts = (directory, high, low)
        entries = directory.view("<i8")
        self._low_bits, self._largest = entries[:2].tolist()
        self._ones_before = entries[2:]
        self._high = high.reshape(-1, _BLOCK_BITS // 8)
        self._low = np.ndarray(len(low) - 7, "<i8", low, strides=1)

    @classmethod
    def of(cls, values: np.ndarray) -> EliasFano:
        """Encode a non-empty array of non-negative integers sorted in ascending order."""
        values, max_value = np.ascontiguousarray(values, "<i8"), int(values[-1])
        low_bits = min(
            max((max_value // len(values)).bit_length() - 1, 0), _MAX_LOW_BITS
        )
        n_bits = len(values) + ((max_value + 1) >> low_bits) + 2
        high = np.zeros((n_bits // _BLOCK_BITS + 1, _BLOCK_BITS), bool)
        high.reshape(-1)[(values >> low_bits) + np.arange(1, len(values) + 1)] = True
        low = np.unpackbits(values.view(np.uint8).reshape(-1, 8), 1, low_bits, "little")
        directory = np.concatenate(
            [[low_bits, max_value], lengths_to_offsets(high.sum(axis=1))]
        )
        return cls(
            directory.astype("<i8").view(np.uint8),
            np.packbits(high, bitorder="little"),
            np.concatenate(
                [np.packbits(low, bitorder="little"), np.zeros(8, np.uint8)]
            ),
        )

    def __getitem__(self, indices: np.ndarray) -> np.ndarray:
        high = self._select(indices, 1) - indices - 1
        return high << self._low_bits | self._low_part(indices)

    def successor(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the first value >= each target, and whether it is an exact match."""
        targets = np.minimum(targets, self._largest + 1)
        high = targets >> self._low_bits
        low = targets & ((1 << self._low_bits) - 1)
        left = self._select(high, 0) - high
        right = self._select(high + 1, 0) - high - 1
        is_match = np.zeros(len(targets), bool)
        active = np.flatnonzero(left < right)
        while len(active):
            middle = (left[active] + right[active]) >> 1
            diff = self._low_part(middle) - low[active]
            is_below = diff < 0
            left[active[is_below]] = middle[is_below] + 1
            right[active[~is_below]] = middle[~is_below]
            is_match[active[diff == 0]] = True
            active = active[left[active] < right[active]]
        return left, is_match

    def _low_part(self, indices: np.ndarray) -> np.ndarray:
        bit_offsets = indices * self._low_bits
        return self._low[bit_offsets >> 3] >> (bit_offsets & 7) & (
            (1 << self._low_bits) - 1
        )

    def _select(self, ranks: np.ndarray, bit: int) -> np.ndarray:
        """Return the position of the n-th ``bit`` in the high bit vector, for each rank n."""
        block_ranks = self._ones_before
        if not bit:
            block_ranks = np.arange(len(block_ranks)) * _BLOCK_BITS - block_ranks
        blocks = np.searchsorted(block_ranks, ranks, "right") - 1
        block_mask = np.zeros(len(self._high), bool)
        block_mask[blocks] = True
        positions = np.flatnonzero(
            np.unpackbits(self._high[block_mask], bitorder="little") == bit
        )
        n_skipped = np.cumsum(np.diff(block_ranks) * ~block_mask)
        return blocks * _BLOCK_BITS + (
            positions[ranks - n_skipped[blocks]] & (_BLOCK_BITS - 1)
        )
