"""Small vectorised building blocks for the work inside a task."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

# The multipliers of the SplitMix64 finaliser.
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of unsigned 64-bit values in which every bit affects every other."""
    values = values ^ (values >> np.uint64(30))
    values *= _MIX_MULTIPLIER_1
    values ^= values >> np.uint64(27)
    values *= _MIX_MULTIPLIER_2
    values ^= values >> np.uint64(31)
    return values


def lengths_to_offsets(lengths: np.ndarray | Sequence[int]) -> np.ndarray:
    """Where each of some consecutive runs begins, and last where the final one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_run_ids(lengths: np.ndarray) -> np.ndarray:
    """For each element of some consecutive runs, the number of its run."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The integers of several ranges, one range after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """The sum of each of the consecutive runs that make up ``values``; 0 for an empty run."""
    sums = np.zeros(len(offsets) - 1, dtype)
    filled = offsets[1:] > offsets[:-1]
    sums[filled] = np.add.reduceat(values, offsets[:-1][filled], dtype=dtype)
    return sums


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Whether each row differs from the one before it."""
    heads = np.zeros(len(columns[0]), bool)
    heads[:1] = True
    for column in columns:
        heads[1:] |= column[1:] != column[:-1]
    return heads


def rank_rows(columns: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Sort rows of non-negative integers, given by column.

    Returns the index of one row for each distinct value, in ascending order of value, and the
    dense rank of every row. Columns are folded into one key, so that narrow ones cost one sort.
    """
    key = np.zeros(len(columns[0]), np.int64)
    if not len(key):
        return key, key
    for column in columns:
        column = column - column.min()
        if _would_overflow(key, column):
            key = _dense_rank(key)[1]
        if _would_overflow(key, column):
            column = _dense_rank(column)[1]
        key *= int(column.max()) + 1
        key += column
    return _dense_rank(key)


def _would_overflow(key: np.ndarray, column: np.ndarray) -> bool:
    return (int(key.max()) + 1) * (int(column.max()) + 1) >= 1 << 63


def _dense_rank(key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    index_bits = len(key).bit_length()
    if int(key.max()).bit_length() + index_bits <= 63:
        # Sorting values that carry their index is several times faster than an indirect sort.
        order = np.sort(key << index_bits | np.arange(len(key))) & (
            (1 << index_bits) - 1
        )
    else:
        order = np.argsort(key)
    heads = run_start_mask(key[order])
    ranks = np.empty(len(key), np.int64)
    ranks[order] = np.cumsum(heads) - 1
    return order[heads], ranks


def merge_spans(starts: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The maximal runs that half-open spans cover, in order. Spans that touch are joined."""
    starts, stops = np.sort(starts), np.sort(stops)
    opens = np.ones(len(starts), bool)
    opens[1:] = starts[1:] > stops[:-1]
    return starts[opens], stops[np.roll(opens, -1)]
