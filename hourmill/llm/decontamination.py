"""Detect verbatim or lightly edited benchmark items in documents.

An item-length window slides over each text one word at a time, and matches if the weighted Jaccard
similarity of the two shingle multisets reaches a threshold. Shingles shared by many items, such as
those from a question template, are down-weighted. A text shorter than the item is a single window.

A window's similarity is bounded above by the fraction of the item's weight that it contains. Only
candidate spans whose upper bound reaches the threshold are scored. This pruning causes no false
negatives and makes uncontaminated text cheap to scan.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourmill.llm.arrays import (
    lengths_to_offsets,
    lengths_to_run_ids,
    concat_ranges,
    run_start_mask,
    run_sums,
)
from hourmill.llm.expressions import unique_column_name
from hourmill.llm.scratch import MaterializedDataFrame
from hourmill.llm.tasks import add_text_metrics
from hourmill.llm.texts import Texts, Words

_MATCHES = (
    "array<struct<item_id: long, similarity: double, first_word: long, n_words: long>>"
)
_IN_WORD = np.array([byte >= 0x80 or chr(byte).isalnum() for byte in range(256)])
_FULL_WEIGHT = 16
_SIEVE_BITS = 22
_HITS_AT_ONCE = 1 << 18
# Per-item index overhead, expressed as the equivalent number of text bytes.
_ITEM_OVERHEAD = 100


@dataclass(frozen=True)
class MatchConfig:
    """Matching settings. A window matches if its similarity is at least ``min_similarity``.

    ``index_bytes`` limits the benchmark text per broadcast index. A larger benchmark is split into
    several indexes, each requiring its own pass over the documents. This does not affect results,
    because every index also stores the weights of all shingles shared by multiple benchmark items.
    """

    shingle_words: int = 3
    min_similarity: float = 0.6
    index_bytes: int = 16 << 20


def plain_words(texts: pa.Array) -> Words:
    """Lowercase the texts and split them into words on whitespace and punctuation."""
    batch = Texts.of(pc.utf8_lower(texts))
    data, word_mask = batch.data, _IN_WORD[batch.data]
    lead_offsets = np.flatnonzero(data >= 0xC2)
    # U+0080 to U+00BF, U+2000 to U+203F and U+3000 to U+303F: Unicode spaces and punctuation.
    two_byte = lead_offsets[data[lead_offsets] == 0xC2]
    three_byte = lead_offsets[
        np.isin(data[lead_offsets], (0xE2, 0xE3)) & (data[lead_offsets + 1] == 0x80)
    ]
    word_mask[
        np.concatenate(
            [two_byte, two_byte + 1, three_byte, three_byte + 1, three_byte + 2]
        )
    ] = False
    return Words.of(batch, word_mask)


def _get_full_width_shingles(
    texts: pa.Array, width: int
) -> tuple[np.ndarray, np.ndarray]:
    words = plain_words(texts)
    shingles, offsets = words.shingles(width)
    counts = np.diff(offsets)
    is_full_width = np.diff(words.offsets) >= width
    return shingles[np.repeat(is_full_width, counts)], lengths_to_offsets(
        counts * is_full_width
    )


def _count_shingles(
    shingles: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's sorted distinct shingles, their counts, and the per-text offsets."""
    text_indices = lengths_to_run_ids(np.diff(offsets))
    ordered = shingles[np.lexsort((shingles, text_indices))]
    run_starts = np.flatnonzero(run_start_mask(text_indices, ordered))
    return (
        ordered[run_starts],
        np.diff(run_starts, append=len(ordered)),
        np.searchsorted(run_starts, offsets),
    )


class BenchmarkIndex:
    """An index of benchmark items as weighted shingle multisets.

    Each indexed shingle is identified by its slot in a sorted array. Unknown shingles get slot -1
    and full weight. If the index covers only part of a benchmark, ``shared_counts`` provides the
    shingles shared by multiple items of the full benchmark, and the item count for each.
    """

    def __init__(
        self,
        item_ids: list[int | None],
        texts: pa.Array,
        config: MatchConfig,
        shared_counts: tuple[np.ndarray, np.ndarray] | None = None,
    ) -> None:
        self._item_ids, self._matching = item_ids, config
        shingles, offsets = _get_full_width_shingles(texts, config.shingle_words)
        self._lengths = np.diff(offsets)
        item_shingles, self._repeats, self._offsets = _count_shingles(shingles, offsets)
        counted_shingles, counts = shared_counts or np.unique(
            item_shingles, return_counts=True
        )
        self._known = np.union1d(item_shingles, counted_shingles)
        n_items = np.ones(len(self._known), np.int64)
        n_items[np.searchsorted(self._known, counted_shingles)] = counts
        self._slots = np.searchsorted(self._known, item_shingles)
        self._weights = np.ceil(
            _FULL_WEIGHT / (1 + np.log(np.append(n_items, 1)))
        ).astype(np.int8)
        self._sieve = np.zeros(1 << _SIEVE_BITS, bool)
        self._sieve[self._known >> np.uint64(64 - _SIEVE_BITS)] = True
        weighted_counts = self._weights[self._slots] * self._repeats
        self._totals = run_sums(weighted_counts, self._offsets)
        self._sought = self._worth_seeking(weighted_counts, n_items[self._slots])
        self._assumed = run_sums(weighted_counts * ~self._sought, self._offsets)

    def matches(self, texts: pa.Array) -> list[list[tuple]]:
        """Return the best window per matching item for each text, breaking ties by position."""
        width = self._matching.shingle_words
        shingles, offsets = _get_full_width_shingles(texts, width)
        slots = self._look_up(shingles)
        best_matches: list[dict] = [{} for _ in range(len(texts))]
        for text_idx, item_idx, start, stop in self._stretches(slots, offsets):
            size, item_id = (
                int(min(self._lengths[item_idx], stop - start)),
                self._item_ids[item_idx],
            )
            scores = self._similarities(slots[start:stop], item_idx, size)
            similarity, first_word = float(scores.max()), int(
                start + scores.argmax() - offsets[text_idx]
            )
            if similarity >= self._matching.min_similarity:
                candidate = (-similarity, first_word, size + width - 1)
                best_matches[text_idx][item_id] = min(
                    candidate, best_matches[text_idx].get(item_id, candidate)
                )
        return [
            [
                (item_id, -neg_score, first_word, n_words)
                for item_id, (neg_score, first_word, n_words) in by_item.items()
            ]
            for by_item in best_matches
        ]

    def _worth_seeking(
        self, weighted_counts: np.ndarray, n_items: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the shingles to probe for each item (prefix filtering).

        An item's most widely shared shingles are skipped as long as they cannot reach the threshold
        alone. The upper bound assumes they are present. This keeps a template from making every
        item that uses it a candidate.
        """
        item_indices = lengths_to_run_ids(np.diff(self._offsets))
        order = np.lexsort((-n_items, item_indices))
        cum_weights = np.empty_like(weighted_counts)
        cum_weights[order] = (
            np.cumsum(weighted_counts[order])
            - lengths_to_offsets(self._totals)[item_indices]
        )
        return (n_items == 1) | (
            cum_weights / self._totals[item_indices] >= self._matching.min_similarity
        )

    def _look_up(self, shingles: np.ndarray) -> np.ndarray:
        """Return the slot of each shingle, or -1 if it is not indexed."""
        candidates = np.flatnonzero(
            self._sieve[shingles >> np.uint64(64 - _SIEVE_BITS)]
        )
        indices = np.minimum(
            np.searchsorted(self._known, shingles[candidates]), len(self._known) - 1
        )
        slots = np.full(len(shingles), -1)
        slots[candidates] = np.where(
            self._known[indices] == shingles[candidates], indices, -1
        )
        return slots

    def _hits(self, slots: np.ndarray) -> Iterator[np.ndarray]:
        """Yield sorted hits of probed shingles, encoded as ``item_idx * len(slots) + position``.

        Hits are batched a few items at a time to limit memory use.
        """
        known_positions = np.flatnonzero(slots >= 0)
        known_positions = known_positions[np.argsort(slots[known_positions])]
        slot_offsets = lengths_to_offsets(
            np.bincount(slots[known_positions], minlength=len(self._known))
        )
        counts = np.diff(slot_offsets)[self._slots] * self._sought
        hits_per_item = run_sums(counts, self._offsets)
        batch_starts = np.flatnonzero(
            run_start_mask(np.cumsum(hits_per_item) // _HITS_AT_ONCE)
        )
        for start, stop in pairwise([*batch_starts, len(hits_per_item)]):
            batch = slice(self._offsets[start], self._offsets[stop])
            positions = known_positions[
                concat_ranges(slot_offsets[self._slots[batch]], counts[batch])
            ]
            yield np.sort(
                (start + lengths_to_run_ids(hits_per_item[start:stop])) * len(slots)
                + positions
            )

    def _stretches(self, slots: np.ndarray, offsets: np.ndarray) -> Iterator[tuple]:
        """Yield candidate spans (text index, item index, start, stop) that cover every match."""
        for hits in self._hits(slots):
            items, positions = np.divmod(hits, len(slots))
            texts = np.searchsorted(offsets, positions, "right") - 1
            starts = np.maximum(positions - self._lengths[items] + 1, offsets[texts])
            stops = np.minimum(positions + self._lengths[items], offsets[texts + 1])
            # All hits in a window are within one item length of its first hit.
            cum_weights = lengths_to_offsets(self._weights[slots[positions]])
            window_weights = (
                cum_weights[np.searchsorted(hits, hits + stops - positions)]
                - cum_weights[:-1]
            )
            upper_bound = (window_weights + self._assumed[items]) / self._totals[items]
            is_candidate = upper_bound >= self._matching.min_similarity
            texts, items, starts, stops = (
                array[is_candidate] for array in (texts, items, starts, stops)
            )
            is_start = run_start_mask(items, texts)
            is_start[1:] |= starts[1:] > stops[:-1]
            yield from zip(
                texts[is_start],
                items[is_start],
                starts[is_start],
                stops[np.roll(is_start, -1)],
            )

    def _similarities(self, slots: np.ndarray, item_idx: int, size: int) -> np.ndarray:
        """Compute an item's weighted Jaccard similarity to each window of ``size`` shingles."""
        item_slice = slice(self._offsets[item_idx], self._offsets[item_idx + 1])
        item_slots = self._slots[item_slice]
        weights = self._weights[slots]
        indices = np.minimum(np.searchsorted(item_slots, slots), len(item_slots) - 1)
        hits = np.flatnonzero(item_slots[indices] == slots)
        hits = hits[np.argsort(slots[hits], kind="stable")]
        # If a shingle occurs n times in the item, a hit only counts once the n-th previous
        # occurrence has left the window.
        lag_indices = np.arange(len(hits)) - self._repeats[item_slice][indices[hits]]
        lag_hits = hits[np.maximum(lag_indices, 0)]
        min_starts = np.where(
            (lag_indices >= 0) & (slots[lag_hits] == slots[hits]), lag_hits + 1, 0
        )
        increments = np.bincount(
            np.maximum(hits - size + 1, min_starts), weights[hits], len(slots) + 1
        )
        intersection = np.cumsum(
            increments - np.bincount(hits + 1, weights[hits], len(slots) + 1)
        )[:-size]
        cum_weights = lengths_to_offsets(weights)
        return intersection / (
            cum_weights[size:]
            - cum_weights[:-size]
            + self._totals[item_idx]
            - intersection
        )


def find_benchmark_items(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Add a ``matches`` column of the benchmark items (``item_id``, ``text``) in each document.

    Each match has the item id, the similarity, and the window's zero-based first word and word
    count. Case, punctuation and spacing are ignored. The search is exact: an item is found whenever
    a window reaches ``min_similarity``. A window is as long as the item, or covers the whole text
    if that is shorter. The documents are not shuffled.

    Null or empty texts and items shorter than one shingle never match. Texts are never truncated.
    Duplicate items count once, and an item without an id is reported with a null id. Rows are
    processed independently, so duplicate rows and null ids are preserved, and empty input gives
    empty output. Other columns are preserved, but an existing ``matches`` column is replaced.
    """
    previous_col = unique_column_name(docs, "earlier")
    materialized = None
    result = docs.withColumn("matches", F.array().cast(_MATCHES))
    for pass_number, index in enumerate(_build_indexes(benchmark, config)):
        if pass_number:
            # Materialize between passes so that no task holds two indexes at once.
            previous = materialized
            materialized = MaterializedDataFrame(result)
            result = materialized.rows
            if previous:
                previous.release()
        result = _search_index(result.withColumnRenamed("matches", previous_col), index)
        result = result.withColumn(
            "matches", _best_match_per_item(F.concat(previous_col, "matches"))
        )
        result = result.drop(previous_col)
    return result


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop documents matched by :func:`find_benchmark_items` and return the rest unchanged."""
    wrapped = docs.select(F.struct("*").alias("row"), "text")
    with_matches = find_benchmark_items(wrapped, benchmark, config)
    return with_matches.where(F.size("matches") == 0).select("row.*")


def _search_index(docs: DataFrame, index: BenchmarkIndex) -> DataFrame:
    broadcast_index = docs.sparkSession.sparkContext.broadcast(index)
    return add_text_metrics(
        docs,
        lambda texts: [broadcast_index.value.matches(texts)],
        f"matches {_MATCHES}",
    )


def _best_match_per_item(matches: Column) -> Column:
    """Keep the best match per item id across all indexes, sorted by id."""

    def with_sort_key(match: Column) -> Column:
        sort_key = match.item_id, -match.similarity, match.first_word, match.n_words
        return F.struct(*sort_key, match.alias("match"))

    def append_if_new(acc: Column, match: Column) -> Column:
        last = F.try_element_at(acc, F.lit(-1))
        is_duplicate = last.isNotNull() & last.item_id.eqNullSafe(match.item_id)
        return F.when(is_duplicate, acc).otherwise(F.array_append(acc, match))

    ranked = F.sort_array(F.transform(matches, with_sort_key))["match"]
    return F.aggregate(ranked, F.array().cast(_MATCHES), append_if_new)


def _count_shared_shingles(
    items: DataFrame, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the shingles that occur in multiple items, and the item count for each."""

    def get_distinct_shingles(texts: pa.Array) -> list[pa.Array]:
        shingles, _, offsets = _count_shingles(*_get_full_width_shingles(texts, width))
        return [pa.ListArray.from_arrays(offsets, shingles.view(np.int64))]

    item_shingles = add_text_metrics(
        items, get_distinct_shingles, "shingles array<long>"
    )
    counts = (
        item_shingles.select(F.explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .count()
    )
    shared = counts.where(F.col("count") > 1).toArrow()
    return shared["shingle"].to_numpy().view(np.uint64), shared["count"].to_numpy()


def _build_indexes(
    benchmark: DataFrame, config: MatchConfig
) -> Iterator[BenchmarkIndex]:
    items = benchmark.where(F.col("text").isNotNull()).select(
        F.col("item_id").cast("long"), F.make_valid_utf8("text").alias("text")
    )
    items = items.distinct()
    total_bytes = (
        items.agg(F.sum(F.octet_length("text") + _ITEM_OVERHEAD)).first()[0] or 0
    )
    n_shards = math.ceil(total_bytes / config.index_bytes)
    shared_counts = (
        _count_shared_shingles(items, config.shingle_words) if n_shards > 1 else None
    )
    for shard in range(n_shards):
        rows = items.where(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(n_shards)) == shard
        ).collect()
        if rows:
            ids, texts = zip(*rows)
            yield BenchmarkIndex(
                list(ids), pa.array(texts, pa.large_string()), config, shared_counts
            )
