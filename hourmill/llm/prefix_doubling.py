"""Distributed suffix sorting by prefix doubling, to the depth needed to find repeated substrings.

Each position's initial rank is the value of its first few bytes. Each pass pairs that rank with the
rank at a fixed offset ahead, sorts the pairs across the cluster and uses their order as the new
rank, which covers up to twice as many bytes. Positions with a unique rank cannot start a repeat and
are pruned. Iteration stops when no positions remain or the ranks cover the target length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from hourmill.llm import blocks
from hourmill.llm.arrays import (
    merge_spans,
    lengths_to_offsets,
    lengths_to_run_ids,
    concat_ranges,
    rank_rows,
)
from hourmill.llm.scratch import MaterializedDataFrame, cleanup_shuffle_files
from hourmill.llm.tasks import batch_by_weight, ship_library, split_text_batches
from hourmill.llm.texts import Texts, sliding_int64_view

SPAN_SCHEMA = "ordinal long, variant long, start long, stop long"
_CHUNK_SPARK_SCHEMA = (
    "chunk long, passages binary, ranking binary, sample array<array<long>>"
)
_CHUNK_ARROW_SCHEMA = pa.schema(
    {
        "chunk": pa.int64(),
        "passages": pa.binary(),
        "ranking": pa.binary(),
        "sample": pa.list_(pa.list_(pa.int64())),
    }
)
# Maximum number of bytes that always fit in a non-negative int64.
_INITIAL_PREFIX_WIDTH = 7


def find_repeat_starts(
    passages_df: DataFrame, length: int, task_rows: int
) -> DataFrame:
    """Find the start positions of ``length``-byte substrings that also occur earlier.

    A passage holds the bytes ``text`` at offset ``start`` of document (``ordinal``, ``variant``).
    Positions are ordered by document, then offset. Each passage must have at least ``length``
    bytes, and no substring occurrence may lie in two passages. Returns half-open position ranges
    matching ``SPAN_SCHEMA``. Each task holds about ``task_rows`` positions at a time.
    """
    spark = passages_df.sparkSession
    ship_library(spark)
    width = min(_INITIAL_PREFIX_WIDTH, length - 1)
    steps = list(_iter_doubling_offsets(width, length))
    sorted_df = passages_df.orderBy("ordinal", "variant", "start")
    result_df = sorted_df.mapInArrow(
        partial(_compute_initial_ranks, width, steps[0], task_rows), _CHUNK_SPARK_SCHEMA
    )
    current = MaterializedDataFrame(result_df, rows_per_file=1)
    for step, next_step in zip(steps, [*steps[1:], None]):
        if current.rows.isEmpty():
            return spark.createDataFrame([], SPAN_SCHEMA)
        splitters = blocks.choose_splitters(current.rows)
        chunks_df = current.rows.drop("sample")
        pairs_df = chunks_df.mapInArrow(
            partial(_partition_rank_pairs, step, splitters), blocks.BLOCK_SCHEMA
        )
        process_shard, process_responses, schema = (
            (
                _rank_shard,
                partial(_rerank, step, next_step, task_rows),
                _CHUNK_SPARK_SCHEMA,
            )
            if next_step
            else (_mark_later_chunks, partial(_get_repeat_positions, step), SPAN_SCHEMA)
        )
        responses_df = pairs_df.groupBy("shard").applyInArrow(
            process_shard, blocks.BLOCK_SCHEMA
        )
        result_df = blocks.cogroup_responses(
            chunks_df, responses_df, process_responses, schema
        )
        previous = current
        current = MaterializedDataFrame(result_df, rows_per_file=1 if next_step else 0)
        previous.release()
        cleanup_shuffle_files(spark)
    return current.rows


@dataclass(frozen=True)
class _Ranking:
    """A chunk's sorted positions whose ranks are still tied. Their ranks are ``ranks[slots]``."""

    positions: np.ndarray
    slots: np.ndarray
    ranks: np.ndarray

    @classmethod
    def of(cls, row: dict) -> _Ranking:
        position_deltas, slots, rank_deltas = blocks.unpack(row["ranking"])
        return cls(np.cumsum(position_deltas), slots, np.cumsum(rank_deltas))

    def to_row(
        self, chunk: int, passages: bytes, step: int, task_rows: int
    ) -> pa.Table:
        """Serialise the chunk as one row for ``step``, or as an empty table if no pairs remain."""
        positions, halves = self._halves(step)
        if not len(positions):
            return _CHUNK_ARROW_SCHEMA.empty_table()
        deltas = np.diff(self.positions, prepend=0), np.diff(self.ranks, prepend=0)
        row = {
            "chunk": chunk,
            "passages": passages,
            "ranking": blocks.pack([deltas[0], self.slots, deltas[1]]),
            "sample": blocks.sample_rows(
                [self.ranks[half] for half in halves], task_rows, chunk
            ),
        }
        return pa.Table.from_pylist([row], _CHUNK_ARROW_SCHEMA)

    def pairs(self, step: int) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
        """Return positions with a rank pair, their pair indices, and the sorted distinct pairs."""
        positions, halves = self._halves(step)
        unique_indices, slots = rank_rows(halves)
        return positions, slots, [self.ranks[half[unique_indices]] for half in halves]

    def _halves(self, step: int) -> tuple[np.ndarray, list[np.ndarray]]:
        slot_by_position = np.full(self.positions.max(initial=0) + step + 1, -1)
        slot_by_position[self.positions] = self.slots
        next_slots = slot_by_position[self.positions + step]
        has_pair = next_slots >= 0
        return self.positions[has_pair], [self.slots[has_pair], next_slots[has_pair]]


def _iter_doubling_offsets(width: int, length: int) -> Iterator[int]:
    """Yield the offset for each pass. The last may be shorter, making its two halves overlap."""
    while width < length:
        step = min(width, length - width)
        yield step
        width += step


def _compute_initial_ranks(
    width: int, step: int, task_rows: int, batches
) -> Iterator[pa.RecordBatch]:
    sub_batches = split_text_batches(batches, task_rows // 8)
    groups = batch_by_weight(
        sub_batches, lambda sub_batch: len(Texts.of(sub_batch["text"]).data), task_rows
    )
    for chunk, group in zip(blocks.generate_chunk_ids(), groups):
        batch = pa.concat_batches(group)
        texts = Texts.of(batch["text"])
        counts = texts.lengths - width + 1
        starts = concat_ranges(texts.offsets[:-1], counts)
        prefixes = (
            sliding_int64_view(texts.data, ">u8")[starts] >> 8 * (8 - width)
        ).astype(np.int64)
        unique_indices, slots = rank_rows([prefixes])
        # Leave an unused position after each passage so that pairs cannot cross passage boundaries.
        ranking = _Ranking(
            starts + lengths_to_run_ids(counts), slots, prefixes[unique_indices]
        )
        keys = [batch[name].to_numpy() for name in ("ordinal", "variant", "start")]
        passages = blocks.pack([*keys, texts.lengths])
        yield from ranking.to_row(chunk, passages, step, task_rows).to_batches()


def _partition_rank_pairs(
    step: int, splitters: list[list[int]], batches
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            yield blocks.partition_rows(
                row["chunk"], _Ranking.of(row).pairs(step)[2], splitters
            )


def _rank_shard(dealt: pa.Table) -> pa.Table:
    """Return each pair's global rank and whether it also occurs in another chunk."""
    shard = blocks.Shard(dealt, key_columns=2)
    ranks = rank_rows(shard.rows)[1]
    return shard.answer([(shard.number << 32) + ranks, np.bincount(ranks)[ranks] > 1])


def _rerank(
    step: int, next_step: int, task_rows: int, chunk: pa.Table, answers: list
) -> pa.Table:
    (row,), (ranks, in_other_chunk) = chunk.to_pylist(), answers
    positions, slots, _ = _Ranking.of(row).pairs(step)
    is_tied = np.bincount(slots) + in_other_chunk > 1
    keep_mask = is_tied[slots]
    ranking = _Ranking(
        positions[keep_mask], (np.cumsum(is_tied) - 1)[slots[keep_mask]], ranks[is_tied]
    )
    return ranking.to_row(row["chunk"], row["passages"], next_step, task_rows)


def _mark_later_chunks(dealt: pa.Table) -> pa.Table:
    """Flag each pair in the final pass that also occurs in an earlier chunk."""
    shard = blocks.Shard(dealt, key_columns=2)
    return shard.answer([_is_repeat(rank_rows(shard.rows)[1])])


def _get_repeat_positions(step: int, chunk: pa.Table, answers: list) -> pa.Table:
    (row,), (in_earlier_chunk,) = chunk.to_pylist(), answers
    positions, slots, _ = _Ranking.of(row).pairs(step)
    repeat_positions = positions[(in_earlier_chunk[slots] > 0) | _is_repeat(slots)]
    starts, stops = merge_spans(repeat_positions, repeat_positions + 1)
    ordinals, variants, passage_starts, lengths = blocks.unpack(row["passages"])
    offsets = lengths_to_offsets(lengths + 1)
    passage_indices = np.searchsorted(offsets, starts, "right") - 1
    shift = passage_starts[passage_indices] - offsets[passage_indices]
    return pa.table(
        [
            ordinals[passage_indices],
            variants[passage_indices],
            starts + shift,
            stops + shift,
        ],
        ["ordinal", "variant", "start", "stop"],
    )


def _is_repeat(ranks: np.ndarray) -> np.ndarray:
    indices = np.arange(len(ranks))
    first_indices = np.full(ranks.max() + 1, len(ranks))
    np.minimum.at(first_indices, ranks, indices)
    return indices > first_indices[ranks]
