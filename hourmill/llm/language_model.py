"""Distributed training and scoring for an unpruned, sharded n-gram language model.

Sorted n-grams are range-partitioned into equal-sized shards, each stored as an Elias-Fano trie in
its own file. A very frequent context can span several shards, whose partial totals are summed. The
model is never collected or broadcast: during scoring, each document chunk sends its distinct
n-grams to the shards and receives their quantised probability terms.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourmill.llm import blocks
from hourmill.llm.arrays import concat_ranges, rank_rows, run_sums
from hourmill.llm.encoded_corpus import (
    MAX_NGRAM_ORDER,
    OUTSIDE,
    UNKNOWN,
    Chunk,
    EncodedCorpus,
    windows,
)
from hourmill.llm.ngram_trie import (
    PROBABILITIES,
    ContextTotals,
    NgramTrie,
    count_boundary_contexts,
)
from hourmill.llm.scratch import MaterializedDataFrame, cleanup_shuffle_files
from hourmill.llm.tasks import batch_by_weight
from hourmill.sources.folders import Folder, create_scratch_folder, generate_unique_name

_MAX_BATCH_BYTES = 4 << 20
# Score chunks in waves to limit how many lookup requests and responses are on disk at once.
_MOST_WAVES, _LEAST_CHUNKS_PER_WAVE = 3, 32
_COUNTS_SCHEMA = "shard long, grams binary, edges array<struct<context: array<long>, kinds: long, total: long>>"
_SCORES_SCHEMA = "doc_id long, training boolean, n_tokens long, n_known long, unigram_score double, score double"


@dataclass(frozen=True)
class NgramModel:
    """Model metadata: shard range boundaries, shard file paths and training token counts."""

    order: int
    splitters: list[list[int]]
    files: dict[int, str]
    n_tokens: int
    n_distinct: int


def train_model(
    corpus: EncodedCorpus,
    order: int = 3,
    discount: float = 0.75,
    folder: str | None = None,
) -> NgramModel:
    """Count all n-grams in the corpus's training documents and write one trie per shard.

    Tries are written to ``folder``, which must be shared by all executors. By default they are
    kept in the checkpoint folder until the program exits. Each task attempt writes to a unique
    file name, so failed attempts are harmless. Duplicate rows are counted every time they occur.
    """
    if not (2 <= order <= MAX_NGRAM_ORDER and 0 < discount < 1):
        raise ValueError(
            f"order must be from 2 to {MAX_NGRAM_ORDER}, and discount between 0 and 1"
        )
    spark = corpus.chunks.sparkSession
    output_dir = (
        Folder(spark, folder) if folder else create_scratch_folder(spark, "ngrams")
    ).path
    sampled_ngrams = (row[:order] for row in blocks.choose_splitters(corpus.chunks))
    splitters = [ngram for ngram, _ in groupby(sampled_ngrams)]
    partitioned_df = corpus.chunks.mapInArrow(
        partial(_partition_counts, order, splitters), blocks.BLOCK_SCHEMA
    )
    merged_df = partitioned_df.groupBy("shard").applyInArrow(
        lambda table: _merge_shard_counts(table, order), _COUNTS_SCHEMA
    )
    shard_counts = MaterializedDataFrame(merged_df, rows_per_file=1)
    cleanup_shuffle_files(spark)

    write_tries = partial(
        _write_tries,
        discount,
        splitters,
        _collect_shared_contexts(shard_counts.rows),
        output_dir,
    )
    files = dict(
        shard_counts.rows.drop("edges")
        .mapInArrow(write_tries, "shard long, file string")
        .collect()
    )
    shard_counts.release()
    n_tokens, n_distinct = corpus.vocabulary.agg(F.sum("count"), F.count("*")).first()
    return NgramModel(order, splitters, files, n_tokens or 0, n_distinct)


def score_corpus(model: NgramModel, corpus: EncodedCorpus) -> DataFrame:
    """Compute each document's log10 probability. ``corpus`` must use the training vocabulary.

    Returns ``doc_id``, ``training``, ``n_tokens``, ``n_known``, the model's ``score``, and the
    ``unigram_score`` from the add-one smoothed distribution at the base of the interpolation.

    A null or empty text consists of the end token only. Texts are never truncated. Rows are scored
    independently, including duplicates and rows with a null id. Empty input gives empty output,
    and a model trained on no rows scores every text as 0.
    """
    n_chunks = corpus.chunks.count()
    n_waves = min(max(n_chunks // _LEAST_CHUNKS_PER_WAVE, 1), _MOST_WAVES)
    # If the corpus is much larger than the model, spread each shard's lookups over several tasks.
    tasks_per_shard = max(n_chunks // n_waves // (len(model.splitters) + 1), 1)
    chunk_wave = F.pmod(F.xxhash64("chunk", F.lit("wave")), F.lit(n_waves))
    score_dfs = []
    for wave in range(n_waves):
        chunks_df = corpus.chunks.where(chunk_wave == wave).drop("sample")
        responses_df = (
            chunks_df.mapInArrow(
                partial(_partition_lookups, model), blocks.BLOCK_SCHEMA
            )
            .repartition("shard", F.pmod(F.xxhash64("chunk"), F.lit(tasks_per_shard)))
            .sortWithinPartitions("shard")
            .mapInArrow(partial(_look_up, model), blocks.BLOCK_SCHEMA)
        )
        scored_df = blocks.cogroup_responses(
            chunks_df, responses_df, partial(_score_chunk, model), _SCORES_SCHEMA
        )
        score_dfs.append(MaterializedDataFrame(scored_df).rows)
        cleanup_shuffle_files(chunks_df.sparkSession)
    return reduce(DataFrame.union, score_dfs)


def _get_distinct_ngrams(
    chunk: Chunk, order: int
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return sorted distinct n-grams and, per token, the index of the n-gram it is second in."""
    ids, local_ids = np.unique(
        np.append(chunk.ids, [OUTSIDE, UNKNOWN]), return_inverse=True
    )
    columns = windows(
        local_ids.astype(np.int32)[chunk.slots], chunk.offsets, order, OUTSIDE
    )
    for column, next_column in pairwise(columns):
        # Trie lookups stop at an unknown token, so n-grams that differ only after it share one.
        next_column[column == UNKNOWN] = UNKNOWN
    unique_indices, inverse = rank_rows(columns)
    return [ids[column[unique_indices]] for column in columns], inverse


def _chunks(batches) -> Iterator[Chunk]:
    return (
        Chunk(batch[row : row + 1]) for batch in batches for row in range(len(batch))
    )


def _partition_counts(
    order: int, splitters: list[list[int]], batches
) -> Iterator[pa.RecordBatch]:
    for chunk in _chunks(batches):
        ngrams, inverse = _get_distinct_ngrams(chunk, order)
        counts = np.bincount(inverse[np.repeat(chunk.training, chunk.lengths)])
        nonzero = np.flatnonzero(counts)
        yield blocks.partition_rows(
            chunk.number,
            [column[nonzero] for column in ngrams],
            splitters,
            [counts[nonzero]],
        )


def _partition_lookups(model: NgramModel, batches) -> Iterator[pa.RecordBatch]:
    for chunk in _chunks(batches):
        yield blocks.partition_rows(
            chunk.number, _get_distinct_ngrams(chunk, model.order)[0], model.splitters
        )


def _merge_shard_counts(shard_blocks: pa.Table, order: int) -> pa.Table:
    shard = blocks.Shard(shard_blocks, order)
    unique_indices, inverse = rank_rows(shard.rows)
    ngrams = [column[unique_indices] for column in shard.rows]
    counts = np.bincount(inverse, shard.extra[0]).astype(np.int64)
    boundary_contexts = [
        {"context": context, "kinds": n_successors, "total": total}
        for context, (total, n_successors) in count_boundary_contexts(
            ngrams, counts
        ).items()
    ]
    packed = blocks.pack([*blocks.delta_encode(ngrams), counts])
    return pa.table(
        {"shard": [shard.number], "grams": [packed], "edges": [boundary_contexts]}
    )


def _collect_shared_contexts(counts_df: DataFrame) -> ContextTotals:
    """Sum the totals of contexts at shard boundaries, collecting only a few values per shard."""
    totals = Counter()
    successor_counts = Counter()
    shard_counts = Counter()
    for boundary in counts_df.select(F.inline("edges")).collect():
        context = tuple(boundary.context)
        totals[context] += boundary.total
        successor_counts[context] += boundary.kinds
        shard_counts[context] += 1
    for context, n_shards in shard_counts.items():
        # Avoid double counting: every shard with this context counted it as its parent's successor.
        successor_counts[context[:-1]] -= n_shards - 1
    return {
        context: (total, successor_counts[context]) for context, total in totals.items()
    }


def _write_tries(
    discount: float,
    splitters: list[list[int]],
    shared: ContextTotals,
    home: str,
    batches,
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for shard, packed in zip(batch["shard"].to_pylist(), batch["grams"]):
            *deltas, counts = blocks.unpack(packed.as_py())
            ngrams = blocks.delta_decode(deltas)
            if shard < len(splitters):
                # The context of an unseen n-gram in this range may exist only in the next shard.
                ngrams = list(map(np.append, ngrams, splitters[shard]))
                counts = np.append(counts, 1)
            path = f"{home}/shard-{shard}-{generate_unique_name()}.trie"
            NgramTrie.build(ngrams, counts, discount, shared).save(path)
            yield pa.record_batch({"shard": [shard], "file": [path]})


def _look_up(model: NgramModel, batches) -> Iterator[pa.RecordBatch]:
    rows = (
        row
        for batch in batches
        for row in batch.to_pylist()
        if row["shard"] in model.files
    )
    for shard_id, requests in groupby(rows, itemgetter("shard")):
        trie = NgramTrie.open(model.files[shard_id])
        for request_batch in batch_by_weight(
            requests, lambda row: len(row["block"]), _MAX_BATCH_BYTES
        ):
            shard = blocks.Shard(pa.Table.from_pylist(request_batch), model.order)
            yield from shard.answer(trie.look_up(shard.rows)).to_batches()


def _score_chunk(model: NgramModel, row: pa.Table, terms: list[np.ndarray]) -> pa.Table:
    chunk = Chunk(row)
    inverse = _get_distinct_ngrams(chunk, model.order)[1]
    unigram_probs = ((chunk.counts + 1) / (model.n_tokens + model.n_distinct + 1))[
        chunk.slots
    ]
    positions = concat_ranges(np.zeros_like(chunk.lengths), chunk.lengths)
    probs = unigram_probs
    for lag, (prob_codes, backoff_codes) in enumerate(zip(terms[::2], terms[1::2])):
        indices = np.roll(inverse, lag)
        interpolated = (
            PROBABILITIES[prob_codes][indices]
            + PROBABILITIES[backoff_codes][indices] * probs
        )
        probs = np.where(positions >= lag, interpolated, probs)
    return pa.table(
        {
            "doc_id": chunk.doc_ids,
            "training": chunk.training,
            "n_tokens": chunk.lengths,
            "n_known": run_sums((chunk.counts > 0)[chunk.slots], chunk.offsets),
            "unigram_score": run_sums(
                np.log10(unigram_probs), chunk.offsets, np.float64
            ),
            "score": run_sums(
                np.log10(np.minimum(probs, 1)), chunk.offsets, np.float64
            ),
        }
    )
