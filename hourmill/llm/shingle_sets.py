"""Convert documents to word shingle sets and find the shingles shared between sets.

Each shingle is a 56-bit hash. A set is keyed by its ``size`` and a ``digest`` of its shingles, so
identical sets are deduplicated from the first task onward.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourmill.llm import blocks
from hourmill.llm.arrays import (
    mix64,
    lengths_to_offsets,
    lengths_to_run_ids,
    concat_ranges,
    rank_rows,
    run_start_mask,
    run_sums,
)
from hourmill.llm.tasks import batch_by_weight, ship_library, split_text_batches
from hourmill.llm.texts import Texts, Words, non_whitespace_mask

SET = ["digest", "size"]
_BLOCKS_SCHEMA = "shard long, block binary"
_TOKENS_SCHEMA = "digest long, size long, tokens array<long>"
# Counting shingles uses less memory than partitioning them, so a shard can be larger than a chunk.
_CHUNKS_PER_SHARD = 3
_SHINGLE_BITS = 56
_MAX_FREQUENCY = 127
# Expected number of samples per task, and the sample count at which a shingle is a hot key.
_SAMPLES_PER_TASK, _HOT_SAMPLES = 128, 4
# Caps the size of the hot shingle broadcast. Shingles beyond the cap are counted normally.
_MAX_HOT_SHINGLES = 1 << 20


@dataclass(frozen=True)
class _ShingleSets:
    """A columnar batch of complete or partial shingle sets.

    Set ``i`` occupies the next ``counts[i]`` entries of ``shingles``; its full size is ``sizes[i]``.
    """

    digests: np.ndarray
    sizes: np.ndarray
    counts: np.ndarray
    shingles: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> _ShingleSets:
        batch = Texts.of(pc.ascii_lower(texts))
        hashes, offsets = Words.of(batch, non_whitespace_mask(batch.data)).shingles(
            width
        )
        hashes >>= 64 - _SHINGLE_BITS
        _sort_segments(hashes, offsets)
        distinct_mask = run_start_mask(lengths_to_run_ids(np.diff(offsets)), hashes)
        sizes = run_sums(distinct_mask, offsets)
        hashes = hashes[distinct_mask]
        digests = run_sums(mix64(hashes), lengths_to_offsets(sizes), np.uint64) >> 1
        return cls(digests.view(np.int64), sizes, sizes, hashes.view(np.int64))

    @classmethod
    def joined(cls, batches: Iterable[_ShingleSets]) -> _ShingleSets:
        return cls(*map(np.concatenate, zip(*(batch.columns() for batch in batches))))

    @classmethod
    def received(cls, shard_table: pa.Table) -> _ShingleSets:
        return cls.joined(
            cls(*blocks.unpack(block.as_py())) for block in shard_table["block"]
        )

    def columns(self) -> list[np.ndarray]:
        return [self.digests, self.sizes, self.counts, self.shingles]

    def where(self, mask: np.ndarray) -> _ShingleSets:
        shingles = self.shingles[np.repeat(mask, self.counts)]
        return _ShingleSets(
            self.digests[mask], self.sizes[mask], self.counts[mask], shingles
        )

    def distinct(self) -> _ShingleSets:
        unique_indices = rank_rows([self.digests, self.sizes])[0]
        return self.where(np.bincount(unique_indices, minlength=len(self.sizes)) > 0)

    def part(self, set_indices: np.ndarray, shingles: np.ndarray) -> _ShingleSets:
        """Build partial sets from ``shingles``, which must be ordered by ``set_indices``."""
        run_starts = np.flatnonzero(run_start_mask(set_indices))
        counts = np.diff(run_starts, append=len(set_indices))
        return _ShingleSets(
            self.digests[set_indices[run_starts]],
            self.sizes[set_indices[run_starts]],
            counts,
            shingles,
        )

    def dealt(self, shard_ids: np.ndarray) -> pa.RecordBatch:
        """Partition the shingles and their set keys into one packed block per non-empty shard."""
        set_indices = lengths_to_run_ids(self.counts)
        counts = np.bincount(shard_ids)
        order = np.argsort(shard_ids.astype(np.uint16), kind="stable")
        packed_blocks = [
            blocks.pack(
                self.part(set_indices[indices], self.shingles[indices]).columns()
            )
            for indices in np.split(order, np.cumsum(counts[counts > 0]))[:-1]
        ]
        return pa.record_batch(
            {
                "shard": np.flatnonzero(counts),
                "block": pa.array(packed_blocks, "binary"),
            }
        )


def summarize_shingle_sets(docs: DataFrame, width: int, task_rows: int) -> DataFrame:
    """Return each row's ``doc_id``, set ``digest`` and ``size``, and a sparse shingle ``sample``."""
    ship_library(docs.sparkSession)
    sample_interval = max(task_rows // _SAMPLES_PER_TASK, 1)

    def summarize_batches(batches) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            sets = _ShingleSets.of(batch["text"], width)
            sampling_hashes = mix64(
                (sets.shingles ^ np.repeat(sets.digests, sets.sizes)).view(np.uint64)
            )
            sample_indices = np.flatnonzero(
                sampling_hashes <= np.iinfo(np.uint64).max // sample_interval
            )
            sample_offsets = np.searchsorted(
                sample_indices, lengths_to_offsets(sets.sizes)
            )
            sample = pa.ListArray.from_arrays(
                sample_offsets, sets.shingles[sample_indices]
            )
            yield pa.record_batch(
                [batch["doc_id"], sets.digests, sets.sizes, sample],
                ["doc_id", *SET, "sample"],
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        summarize_batches, "doc_id long, digest long, size long, sample array<long>"
    )


def find_shared_shingles(
    docs: DataFrame,
    sets_df: DataFrame,
    width: int,
    min_shared_ratio: Fraction,
    task_rows: int,
) -> DataFrame:
    """Return, for each distinct set, the shingles it shares with other sets, encoded as ``tokens``.

    ``sets_df`` has one row of :func:`summarize_shingle_sets` per distinct set. Most shingles occur
    only once and are dropped, which does not affect any intersection. A token is a shingle with
    its log-scaled frequency in the high bits, so tokens sort rarest first.

    Sets that share less than ``min_shared_ratio`` of their shingles cannot reach that similarity
    and are omitted. Shingles are counted in shards of a small multiple of ``task_rows``. Hot
    shingles, detected by sampling, need no count and are spread across all shards to avoid skew.
    """
    total_shingles = sets_df.agg(F.sum("size")).first()[0] or 0
    n_shards = min(
        max(math.ceil(total_shingles / task_rows / _CHUNKS_PER_SHARD), 1),
        blocks.MAX_SHARDS,
    )
    sample_counts_df = (
        sets_df.select(F.explode("sample").alias("shingle")).groupBy("shingle").count()
    )
    frequent_df = sample_counts_df.where(F.col("count") >= _HOT_SAMPLES).orderBy(
        F.desc("count"), "shingle"
    )
    hot_shingles = np.array(
        [row.shingle for row in frequent_df.take(_MAX_HOT_SHINGLES)], np.int64
    )
    hot_shingles = docs.sparkSession.sparkContext.broadcast(np.sort(hot_shingles))

    return (
        docs.select("text")
        .mapInArrow(
            partial(_shard_shingles, width, task_rows, n_shards, hot_shingles),
            _BLOCKS_SCHEMA,
        )
        .groupBy("shard")
        .applyInArrow(
            lambda shard_table: _find_shared_tokens(
                shard_table, n_shards, hot_shingles.value
            ),
            _BLOCKS_SCHEMA,
        )
        .groupBy("shard")
        .applyInArrow(
            lambda shard_table: _assemble_token_sets(shard_table, min_shared_ratio),
            _TOKENS_SCHEMA,
        )
    )


def _isin_sorted(values: np.ndarray, sorted_values: np.ndarray) -> np.ndarray:
    return (
        np.append(sorted_values, -1)[np.searchsorted(sorted_values, values)] == values
    )


def _shard_shingles(
    width: int, task_rows: int, n_shards: int, hot: Broadcast, batches
) -> Iterator[pa.RecordBatch]:
    set_batches = (
        _ShingleSets.of(batch["text"], width) for batch in split_text_batches(batches)
    )
    for chunk in batch_by_weight(
        set_batches,
        lambda set_batch: len(set_batch.shingles) + len(set_batch.sizes),
        task_rows,
    ):
        sets = _ShingleSets.joined(chunk).distinct()
        set_digests = np.repeat(sets.digests, sets.counts)
        yield sets.dealt(
            np.where(_isin_sorted(sets.shingles, hot.value), set_digests, sets.shingles)
            % n_shards
        )


def _find_shared_tokens(
    shard_table: pa.Table, n_shards: int, hot: np.ndarray
) -> pa.Table:
    """Encode a shard's shared shingles as tokens and repartition them by set digest."""
    sets = _ShingleSets.received(shard_table).distinct()
    sorted_shingles = np.sort(sets.shingles)
    duplicates, duplicate_counts = np.unique(
        sorted_shingles[~run_start_mask(sorted_shingles)], return_counts=True
    )
    del sorted_shingles
    shared_indices = np.flatnonzero(
        _isin_sorted(sets.shingles, np.union1d(duplicates, hot))
    )
    shingles = sets.shingles[shared_indices]
    frequency = (
        np.append(duplicate_counts, 0)[np.searchsorted(duplicates, shingles)] + 1
    )
    log_frequency = np.where(
        _isin_sorted(shingles, hot), _MAX_FREQUENCY, 2 * np.log2(frequency)
    )
    set_indices = np.searchsorted(np.cumsum(sets.counts), shared_indices, "right")
    token_sets = sets.part(
        set_indices, log_frequency.astype(np.int64) << _SHINGLE_BITS | shingles
    )
    return pa.table(
        token_sets.dealt(np.repeat(token_sets.digests % n_shards, token_sets.counts))
    )


def _assemble_token_sets(shard_table: pa.Table, min_shared_ratio: Fraction) -> pa.Table:
    partial_sets = _ShingleSets.received(shard_table)
    unique_indices, set_indices = rank_rows([partial_sets.digests, partial_sets.sizes])
    shared_counts = np.bincount(set_indices, partial_sets.counts).astype(np.int64)
    meets_threshold = (
        shared_counts * min_shared_ratio.denominator
        >= partial_sets.sizes[unique_indices] * min_shared_ratio.numerator
    )
    order = np.argsort(set_indices)
    order = order[meets_threshold[set_indices[order]]]
    tokens = partial_sets.shingles[
        concat_ranges(
            lengths_to_offsets(partial_sets.counts)[order], partial_sets.counts[order]
        )
    ]
    offsets = lengths_to_offsets(shared_counts[meets_threshold])
    selected_indices = unique_indices[meets_threshold]
    _sort_segments(tokens, offsets)
    token_lists = pa.ListArray.from_arrays(offsets, tokens)
    return pa.table(
        [
            partial_sets.digests[selected_indices],
            partial_sets.sizes[selected_indices],
            token_lists,
        ],
        [*SET, "tokens"],
    )


def _sort_segments(values: np.ndarray, offsets: np.ndarray) -> None:
    for segment in np.split(values, offsets[1:-1]):
        segment.sort()
