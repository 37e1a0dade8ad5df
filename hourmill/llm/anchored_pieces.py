"""Minimizer-based text segmentation: equal substrings fall in segments with the same anchor.

A string's anchor (its minimizer) is the half-length substring with the smallest hash, so equal
strings have equal anchors. A segment is a run of positions whose substrings share one occurrence
of an anchor. Two kinds of segment can skip suffix sorting: one that equals an earlier segment,
because all its substrings are duplicates, and one whose anchor occurs in no segment with different
content, because none of its substrings is a duplicate.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hourmill.llm.arrays import mix64, run_start_mask
from hourmill.llm.tasks import ship_library, split_text_batches
from hourmill.llm.texts import Texts, sliding_int64_view

_SEGMENT_SCHEMA = "anchor long, content long, ordinal long, variant long, start int, stop int, is_copy boolean"
_POSITIONS_PER_CACHE_BLOCK = 1 << 16
_SLICE_BYTES = 8 << 20


def classify_segments(docs: DataFrame, length: int) -> DataFrame:
    """Return the segments that may contain duplicate substrings of ``length`` bytes.

    ``docs`` has a binary ``text`` column and the ordering keys ``ordinal`` and ``variant``. The
    result has those keys, the position range ``[start, stop)``, and ``is_copy``, which is true for
    duplicate segments and false for those that need suffix sorting. Segments are treated as equal
    if their 64-bit anchor and content hashes both match.
    """
    ship_library(docs.sparkSession)
    # Sort so that segmentation and classification are deterministic across task retries.
    sorted_docs = docs.select("ordinal", "variant", "text").sortWithinPartitions(
        "ordinal", "variant"
    )
    segments = sorted_docs.mapInArrow(
        partial(_segment_batches, length), _SEGMENT_SCHEMA
    )
    content_window = Window.partitionBy("anchor", "content").orderBy(
        "ordinal", "variant", "start"
    )
    anchor_window = Window.partitionBy("anchor")
    has_multiple_contents = F.min("content").over(anchor_window) != F.max(
        "content"
    ).over(anchor_window)
    return (
        segments.repartition("anchor")
        .withColumn(
            "is_copy",
            F.coalesce("is_copy", F.when(F.rank().over(content_window) > 1, True)),
        )
        .withColumn(
            "is_copy", F.coalesce("is_copy", F.when(has_multiple_contents, False))
        )
        .where(F.col("is_copy").isNotNull())
        .drop("anchor", "content")
    )


def _segment_batches(length: int, batches) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches, _SLICE_BYTES):
        batch = batch.filter(
            run_start_mask(batch["ordinal"].to_numpy(), batch["variant"].to_numpy())
        )
        texts = Texts.of(batch["text"])
        for start in range(0, len(texts.data) - length + 1, _SLICE_BYTES):
            stop = min(start + _SLICE_BYTES, len(texts.data) - length + 1)
            parts = [
                _find_segments(texts, offset, length)
                for offset in range(start, stop, _POSITIONS_PER_CACHE_BLOCK)
            ]
            yield _classify_locally(batch, texts, *map(np.concatenate, zip(*parts)))


def _find_segments(
    texts: Texts, block_start: int, length: int
) -> tuple[np.ndarray, ...]:
    """Return the anchors, content hashes, starts and stops of the segments in one cache block."""
    data = texts.data[
        block_start : block_start + _POSITIONS_PER_CACHE_BLOCK + length - 1
    ]
    hashes = mix64(sliding_int64_view(data)[:-7])
    width = 8
    while step := min(width, length // 2 - width):
        hashes = mix64(hashes[:-step] * np.uint64(3) + hashes[step:])
        width = width + step

    # Pack the position into each hash's low bits so the sliding minimum also gives the argmin.
    index_bits = len(hashes).bit_length()
    minimizers = hashes >> index_bits << index_bits | np.arange(
        len(hashes), dtype=np.uint64
    )
    window_size = 1
    while step := min(window_size, length - width + 1 - window_size):
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        window_size = window_size + step

    is_start = run_start_mask(minimizers)
    boundaries = (
        np.concatenate([texts.offsets, texts.offsets - length + 1]) - block_start
    )
    is_start[boundaries[(boundaries >= 0) & (boundaries < len(is_start))]] = True
    starts = np.flatnonzero(is_start)
    stops = np.append(starts[1:], len(is_start))
    text_ends = texts.offsets[
        np.searchsorted(texts.offsets, block_start + starts, "right")
    ]
    in_bounds = block_start + starts + length <= text_ends
    starts = starts[in_bounds]
    stops = stops[in_bounds]

    content_hashes = (stops - starts).astype(np.uint64)
    for offset in range(0, 2 * length - width, width):
        content_hashes = mix64(
            content_hashes
            + hashes[np.minimum(starts + offset, stops - 1 + length - width)]
        )
    anchors = hashes[minimizers[starts] & np.uint64((1 << index_bits) - 1)]
    return anchors, content_hashes, block_start + starts, block_start + stops


def _classify_locally(
    batch: pa.RecordBatch,
    texts: Texts,
    anchors: np.ndarray,
    content_hashes: np.ndarray,
    starts: np.ndarray,
    stops: np.ndarray,
) -> pa.RecordBatch:
    """Classify segments map-side where possible, so a slice shuffles at most two per anchor.

    Two distinct segments are enough to show that an anchor has multiple contents. Segments that
    are already classified get a synthetic anchor, which spreads them across shuffle partitions.
    """
    order = np.lexsort((content_hashes, anchors))
    is_first = run_start_mask(anchors[order], content_hashes[order])
    dense_rank = np.cumsum(is_first)
    rank_in_anchor = dense_rank - np.maximum.accumulate(
        dense_rank * run_start_mask(anchors[order])
    )
    is_copy, unclassified = np.empty((2, len(order)), bool)
    is_copy[order], unclassified[order] = ~is_first, is_first & (rank_in_anchor < 2)

    # Periodic text produces one segment per period, so merge adjacent duplicates into one row.
    is_start = np.ones(len(order), bool)
    is_start[1:] = ~(is_copy[1:] & is_copy[:-1] & (starts[1:] == stops[:-1]))
    starts = starts[is_start]
    stops = stops[np.roll(is_start, -1)]
    unclassified = unclassified[is_start]
    row_indices = np.searchsorted(texts.offsets, starts, "right") - 1
    ordinals, variants = (
        batch[name].to_numpy()[row_indices] for name in ("ordinal", "variant")
    )
    synthetic_anchors = mix64(
        mix64(ordinals.view(np.uint64)) + (variants + starts).view(np.uint64)
    )
    return pa.record_batch(
        {
            "anchor": np.where(unclassified, anchors[is_start], synthetic_anchors).view(
                np.int64
            ),
            "content": content_hashes[is_start].view(np.int64),
            "ordinal": ordinals,
            "variant": variants,
            "start": (starts - texts.offsets[row_indices]).astype(np.int32),
            "stop": (stops - texts.offsets[row_indices]).astype(np.int32),
            "is_copy": pa.array(is_copy[is_start], mask=unclassified),
        }
    )
