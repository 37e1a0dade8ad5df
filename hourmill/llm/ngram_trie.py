"""An n-gram model shard, stored as an Elias-Fano trie in a memory-mapped file.

Level k has one node per distinct k-token prefix. ``pointers`` maps each node in the parent level
to its range of children. ``tokens`` stores the child token ids, with each range offset past the
last value of the previous range so that the whole level is an increasing sequence. A child is
found by a successor search for its token id plus that base offset.

Probabilities are smoothed by interpolated absolute discounting::

    P(w | context) = share(context, w) + backoff(context) * P(w | shorter context)

The discounted probability (``share``) and the backoff weight are each quantised to one byte.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import batched, pairwise
from urllib.parse import quote

import numpy as np
from pyarrow import fs

from hourmill.llm.arrays import lengths_to_offsets, run_start_mask
from hourmill.llm.blocks import Columns
from hourmill.llm.elias_fano import EliasFano

# Maps byte codes to probabilities from 1 down to 1e-16, most precise near 1. The last code is 0.
PROBABILITIES = np.append(10 ** (-16 * (np.arange(255) / 254) ** 2), 0.0)
_CERTAIN, _IMPOSSIBLE = 0, 255
_QUERY_BATCH_SIZE = 1 << 18

# Maps each context to (occurrence count, number of distinct successor tokens).
type ContextTotals = Mapping[tuple[int, ...], tuple[int, int]]


def quantise(probabilities: np.ndarray) -> np.ndarray:
    """Quantise positive probabilities to one-byte codes."""
    codes = 254 * np.sqrt(np.abs(np.log10(probabilities)) / 16)
    return np.minimum(np.rint(codes), 254).astype(np.uint8)


def count_boundary_contexts(ngrams: Columns, counts: np.ndarray) -> ContextTotals:
    """Return this shard's partial totals for contexts that may span adjacent shards."""
    totals = {}
    for boundary in (0, -1):
        rows = slice(0, len(counts))
        for depth, (column, next_column) in enumerate(pairwise(ngrams), 1):
            bounds = rows.start + np.searchsorted(
                column[rows], [column[boundary], column[boundary] + 1]
            )
            rows = slice(*bounds)
            context = tuple(int(column[boundary]) for column in ngrams[:depth])
            totals[context] = int(counts[rows].sum()), int(
                run_start_mask(next_column[rows]).sum()
            )
    return totals


@dataclass(frozen=True)
class _TrieLevel:
    pointers: EliasFano
    tokens: EliasFano
    shares: np.ndarray
    parent_backoffs: np.ndarray

    def children(
        self, parents: np.ndarray, parent_indices: np.ndarray, tokens: np.ndarray
    ) -> np.ndarray:
        """Return each token's child node under ``parents[parent_indices]``, or -1 if not found."""
        base = self.tokens[self.pointers[parents]] + 1
        positions, is_match = self.tokens.successor(base[parent_indices] + tokens)
        return np.where(
            is_match & (positions <= self.pointers[parents + 1][parent_indices]),
            positions - 1,
            -1,
        )


@dataclass(frozen=True)
class NgramTrie:
    """A trie with one level per n-gram order, starting with unigrams."""

    levels: list[_TrieLevel]

    @classmethod
    def build(
        cls,
        ngrams: Columns,
        counts: np.ndarray,
        discount: float,
        boundary_totals: ContextTotals,
    ) -> NgramTrie:
        """Build a trie from sorted distinct n-grams. The last may be the next shard's first.

        ``boundary_totals`` holds the global totals for contexts at any shard boundary.
        """
        return cls(list(_build_levels(ngrams, counts, discount, boundary_totals)))

    @classmethod
    def open(cls, path: str) -> NgramTrie:
        """Memory-map a saved trie, or read it into memory if the file system lacks mmap support."""
        filesystem, file_path = _locate(path)
        with filesystem.open_input_file(file_path) as file:
            content = np.frombuffer(file.read_buffer(), np.uint8)
        n_parts = int(content[:8].view("<i8")[0])
        sizes = content[8 : 8 + 8 * n_parts].view("<i8")
        starts = 8 + 8 * n_parts + lengths_to_offsets(sizes + -sizes % 8)
        parts = [content[start : start + size] for start, size in zip(starts, sizes)]
        return cls(
            [
                _TrieLevel(EliasFano(*level[:3]), EliasFano(*level[3:6]), *level[6:])
                for level in batched(parts, 8)
            ]
        )

    def save(self, path: str) -> None:
        """Write the array count, the array sizes, and then the arrays with 8-byte alignment."""
        parts = [
            part
            for level in self.levels
            for part in (
                *level.pointers.parts,
                *level.tokens.parts,
                level.shares,
                level.parent_backoffs,
            )
        ]
        filesystem, file_path = _locate(path)
        filesystem.create_dir(file_path.rpartition("/")[0])
        with filesystem.open_output_stream(file_path) as file:
            file.write(np.array([len(parts), *map(len, parts)], "<i8").tobytes())
            for part in parts:
                file.write(part.tobytes() + bytes(-len(part) % 8))

    def look_up(self, ngrams: Columns) -> np.ndarray:
        """Return discounted probability and backoff codes for each n-gram token after the first.

        An unseen n-gram has a discounted probability of 0, and an unseen context has a backoff of 1.
        Adjacent n-grams with a common prefix share their searches, so sorted input is fastest.
        """
        starts = range(0, len(ngrams[0]), _QUERY_BATCH_SIZE)
        batches = (
            [column[start : start + _QUERY_BATCH_SIZE] for column in ngrams]
            for start in starts
        )
        return np.hstack([list(self._walk(batch))[2:] for batch in batches])

    def _walk(self, ngrams: Columns) -> Iterator[np.ndarray]:
        parents = np.zeros(1, np.int64)
        prefix_ids = np.zeros(len(ngrams[0]), np.int64)
        for level, column in zip(self.levels, ngrams):
            is_found = parents >= 0
            backoffs = np.where(is_found, level.parent_backoffs[parents], _CERTAIN)[
                prefix_ids
            ]
            is_run_start = run_start_mask(prefix_ids, column)
            parent_indices = prefix_ids[is_run_start]
            tokens = column[is_run_start]
            nodes = np.full(len(tokens), -1)
            has_parent = is_found[parent_indices]
            found_indices = np.cumsum(is_found) - 1
            nodes[has_parent] = level.children(
                parents[is_found],
                found_indices[parent_indices[has_parent]],
                tokens[has_parent],
            )
            parents = nodes
            prefix_ids = np.cumsum(is_run_start) - 1
            yield np.where(nodes >= 0, level.shares[nodes], _IMPOSSIBLE)[prefix_ids]
            yield backoffs


def _build_levels(
    ngrams: Columns, counts: np.ndarray, discount: float, boundary_totals: ContextTotals
) -> Iterator[_TrieLevel]:
    is_parent_start = np.arange(len(counts)) == 0
    for depth, column in enumerate(ngrams):
        is_node_start = is_parent_start | run_start_mask(column)
        start_rows = np.flatnonzero(is_node_start)
        tokens = column[start_rows]
        node_counts = np.add.reduceat(counts, start_rows)
        pointers = np.append(
            np.flatnonzero(is_parent_start[start_rows]), len(start_rows)
        )
        n_children = np.diff(pointers)

        totals = np.add.reduceat(node_counts, pointers[:-1])
        successor_counts = n_children.copy()
        for parent, context in _iter_boundary_nodes(
            ngrams[:depth], start_rows[pointers[:-1]], boundary_totals
        ):
            totals[parent], successor_counts[parent] = boundary_totals[context]
        for node, context in _iter_boundary_nodes(
            ngrams[: depth + 1], start_rows, boundary_totals
        ):
            node_counts[node] = boundary_totals[context][0]

        bases = lengths_to_offsets(tokens[pointers[1:] - 1] + 1)[:-1] + 1
        yield _TrieLevel(
            EliasFano.of(pointers),
            EliasFano.of(np.append(0, tokens + np.repeat(bases, n_children))),
            quantise((node_counts - discount) / np.repeat(totals, n_children)),
            quantise(discount * successor_counts / totals),
        )
        is_parent_start = is_node_start


def _iter_boundary_nodes(
    prefixes: Columns, start_rows: np.ndarray, boundary_totals: ContextTotals
) -> Iterator[tuple]:
    """Yield nodes shared with other shards. Only the first node and the last two can be shared."""
    for node in {0, max(len(start_rows) - 2, 0), len(start_rows) - 1}:
        context = tuple(int(column[start_rows[node]]) for column in prefixes)
        if context in boundary_totals:
            yield node, context


def _locate(path: str) -> tuple[fs.FileSystem, str]:
    if path.startswith(("file:", "/")):
        return fs.LocalFileSystem(use_mmap=True), path.removeprefix("file:")
    return fs.FileSystem.from_uri(quote(path, safe=":/@"))
