"""SimHash fingerprints over feature windows, and an index for exact Hamming radius search."""

from __future__ import annotations

from itertools import combinations

import numpy as np

from hourmill.llm.arrays import lengths_to_run_ids, concat_ranges

BITS = 64


def cumulative_bit_votes(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return prefix sums of weighted bit votes; row ``i`` covers the first ``i`` feature hashes."""
    bits = np.unpackbits(features.view(np.uint8)).reshape(-1, BITS).view(np.int8)
    votes = np.zeros((len(features) + 1, BITS), np.int32)
    # Prefix sums may overflow, but the difference between a window's endpoints is still correct.
    np.cumsum((2 * bits - 1) * weights[:, None].astype(np.int32), axis=0, out=votes[1:])
    return votes


def compute_fingerprints(
    votes: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Compute the SimHash of each feature window in constant time per window."""
    return np.packbits(votes[stops] - votes[starts] > 0).view(np.uint64)


class HammingIndex:
    """A multi-index hash table that compares fingerprints only within the same group.

    Fingerprints within Hamming distance ``radius`` differ by at most ``radius // n_blocks`` bits
    in at least one block. Each block is indexed with all its variants within that distance, so one
    exact lookup per block finds every match.
    """

    def __init__(
        self,
        fingerprints: np.ndarray,
        group_ids: np.ndarray,
        radius: int,
        n_blocks: int,
    ) -> None:
        if n_blocks < 2 or BITS % n_blocks:
            raise ValueError(f"blocks must divide {BITS} and be 2 or more")
        self._prints = fingerprints
        self._radius = radius
        self._blocks = n_blocks
        flip_masks = [
            sum(1 << bit for bit in bit_positions)
            for n_flips in range(radius // n_blocks + 1)
            for bit_positions in combinations(range(BITS // n_blocks), n_flips)
        ]
        keys = (
            self._block_keys(fingerprints, group_ids)[:, :, None]
            ^ np.array(flip_masks, np.uint64)
        ).ravel()
        order = np.argsort(keys)
        self._keys = keys[order]
        self._entries = (order // (n_blocks * len(flip_masks))).astype(np.int32)

    def search(
        self, fingerprints: np.ndarray, group_id: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the query and entry indices of all matches within the radius in the given group."""
        probe_keys = self._block_keys(
            fingerprints, np.full(len(fingerprints), group_id)
        ).ravel()
        starts = np.searchsorted(self._keys, probe_keys)
        counts = np.searchsorted(self._keys, probe_keys, "right") - starts
        query_indices = lengths_to_run_ids(counts) // self._blocks
        entry_indices = self._entries[concat_ranges(starts, counts)]
        within_radius = (
            np.bitwise_count(fingerprints[query_indices] ^ self._prints[entry_indices])
            <= self._radius
        )
        encoded_pairs = np.unique(
            query_indices[within_radius] * len(self._prints)
            + entry_indices[within_radius]
        )
        return np.divmod(encoded_pairs, len(self._prints))

    def _block_keys(
        self, fingerprints: np.ndarray, group_ids: np.ndarray
    ) -> np.ndarray:
        block_width = np.uint64(BITS // self._blocks)
        block_indices = np.arange(self._blocks, dtype=np.uint64)
        block_values = fingerprints[:, None] >> (block_indices * block_width) & (
            (np.uint64(1) << block_width) - np.uint64(1)
        )
        table_ids = (
            group_ids.astype(np.uint64)[:, None] * np.uint64(self._blocks)
            + block_indices
        )
        return table_ids << block_width | block_values
