"""Encode a corpus as chunks of token ids, keeping the vocabulary in a distributed table."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hourmill.llm import blocks
from hourmill.llm.arrays import lengths_to_offsets, run_sums
from hourmill.llm.expressions import null_to_empty
from hourmill.llm.scratch import MaterializedDataFrame, cleanup_shuffle_files
from hourmill.llm.tasks import batch_by_weight, ship_library, split_text_batches

# Reserved ids for padding beyond a text and for out-of-vocabulary words. Vocabulary ids follow.
OUTSIDE, UNKNOWN = 0, 1
# End-of-text token. Words are never empty, so it cannot collide with one.
_END_TOKEN = ""
# Length of the n-grams sampled from each chunk, which a model uses to choose shard boundaries.
MAX_NGRAM_ORDER = 6

_DOCUMENTS_SCHEMA = (
    "chunk long, doc_ids array<long>, training array<boolean>, tokens binary, "
    "sample array<array<long>>"
)
_LOCAL_CHUNK_SCHEMA = f"{_DOCUMENTS_SCHEMA}, words array<string>, counts array<long>"
_CHUNK_SCHEMA = f"{_DOCUMENTS_SCHEMA}, words binary"


@dataclass(frozen=True)
class EncodedCorpus:
    """Document chunks and a vocabulary of ``word``, ``id`` and training ``count`` per token.

    Each chunk is dictionary-encoded locally, so only its distinct words are joined with the
    vocabulary. Even the most frequent word contributes just one row per chunk to the join.
    """

    chunks: DataFrame
    vocabulary: DataFrame


class Chunk:
    """The documents unpacked from one row of :attr:`EncodedCorpus.chunks`."""

    def __init__(self, row: pa.Table | pa.RecordBatch) -> None:
        self.number: int = row["chunk"][0].as_py()
        self.doc_ids: pa.Array = row["doc_ids"][0].values
        self.training = row["training"][0].values.to_numpy(False)
        self.lengths, self.slots = blocks.unpack(row["tokens"][0].as_py())
        self.offsets = lengths_to_offsets(self.lengths)
        self.ids, self.counts = blocks.unpack(row["words"][0].as_py())


def encode_corpus(
    docs: DataFrame,
    training: Column,
    vocabulary: DataFrame | None = None,
    task_rows: int = 1_500_000,
) -> EncodedCorpus:
    """Tokenise documents: lowercase A to Z, split on ASCII whitespace and append an end token.

    If no ``vocabulary`` is given, one is built from the rows where ``training`` is true. Each task
    holds about ``task_rows`` tokens at a time, or a single document if that is larger.
    """
    spark = docs.sparkSession
    ship_library(spark)
    texts = docs.select(
        F.col("doc_id").cast("long"),
        training.eqNullSafe(True).alias("training"),
        null_to_empty("text").alias("text"),
    )
    local_chunks = MaterializedDataFrame(
        texts.mapInArrow(partial(_tokenise, task_rows), _LOCAL_CHUNK_SCHEMA),
        rows_per_file=1,
    )
    if vocabulary is None:
        vocabulary = MaterializedDataFrame(_build_vocabulary(local_chunks.rows)).rows
        cleanup_shuffle_files(spark)

    slots = local_chunks.rows.select(
        "chunk", F.posexplode("words").alias("slot", "word")
    )
    matches = slots.join(vocabulary, "word").select("chunk", "slot", "id", "count")
    known_words = MaterializedDataFrame(
        matches.groupBy("chunk").applyInArrow(_pack_known_words, blocks.BLOCK_SCHEMA)
    )
    cleanup_shuffle_files(spark)

    chunks = local_chunks.rows.select("*", F.size("counts").alias("n_words")).drop(
        "words", "counts"
    )
    encoded = MaterializedDataFrame(
        blocks.cogroup_responses(
            chunks, known_words.rows, _attach_vocabulary_ids, _CHUNK_SCHEMA
        ),
        rows_per_file=1,
    )
    local_chunks.release()
    known_words.release()
    cleanup_shuffle_files(spark)
    return EncodedCorpus(encoded.rows, vocabulary)


def windows(
    tokens: np.ndarray, offsets: np.ndarray, order: int, pad_id: int
) -> list[np.ndarray]:
    """Return the n-gram starting one position before each token, as one array per position.

    Texts start at ``offsets``. Positions beyond a text's boundaries are filled with ``pad_id``.
    """
    columns = [np.roll(tokens, 1), tokens]
    columns[0][offsets[:-1]] = pad_id
    while len(columns) < order:
        columns.append(np.roll(columns[-1], -1))
        columns[-1][offsets[1:] - 1] = pad_id
    return columns


def _split_words(batch: pa.RecordBatch) -> tuple[pa.RecordBatch, pa.Array, np.ndarray]:
    """Return the batch's non-text columns, its flattened words, and the word count per text."""
    parts = pc.ascii_split_whitespace(pc.ascii_lower(batch["text"]))
    is_word = pc.not_equal(parts.values, "")
    counts = run_sums(is_word.to_numpy(False), parts.offsets.to_numpy())
    metadata = batch.drop_columns("text").take(np.arange(len(batch)))
    return metadata, parts.values.filter(is_word), counts


def _tokenise(task_rows: int, batches) -> Iterator[pa.RecordBatch]:
    parts = map(_split_words, split_text_batches(batches, task_rows // 2))
    groups = batch_by_weight(
        parts,
        lambda part: len(part[0]) + len(part[1]) + part[1].nbytes // 64,
        task_rows,
    )
    for chunk_id, group in zip(blocks.generate_chunk_ids(), groups):
        rows, words, counts = zip(*group)
        rows = pa.concat_batches(rows)
        n_words = np.concatenate(counts)
        encoded = pa.concat_arrays(
            [pa.array([_END_TOKEN], words[0].type), *words]
        ).dictionary_encode()
        slots = np.insert(encoded.indices.to_numpy()[1:], np.cumsum(n_words), 0)
        # Assign the smallest slots to the most frequent words for better compression.
        by_frequency = np.argsort(-np.bincount(slots), kind="stable")
        slots = np.argsort(by_frequency).astype(np.int32)[slots]
        is_training = np.repeat(rows["training"].to_numpy(False), n_words + 1)
        ngrams = windows(slots, lengths_to_offsets(n_words + 1), MAX_NGRAM_ORDER, -1)
        sample = blocks.sample_rows(
            [column[is_training] for column in ngrams], task_rows, chunk_id
        )
        yield pa.record_batch(
            {
                "chunk": [chunk_id],
                "doc_ids": _to_single_list_array(rows["doc_id"]),
                "training": _to_single_list_array(rows["training"]),
                "tokens": [blocks.pack([n_words + 1, slots])],
                "sample": pa.array([sample], pa.list_(pa.list_(pa.int64()))),
                "words": _to_single_list_array(encoded.dictionary.take(by_frequency)),
                "counts": _to_single_list_array(
                    np.bincount(slots[is_training], minlength=len(by_frequency))
                ),
            }
        )


def _build_vocabulary(local_chunks: DataFrame) -> DataFrame:
    """Build the vocabulary. Ids interleave per-bucket frequency ranks to avoid a global sort."""
    n_buckets = (
        int(local_chunks.sparkSession.conf.get("spark.sql.shuffle.partitions")) * 4
    )
    bucket = F.pmod(F.xxhash64("word"), F.lit(n_buckets))
    rank = F.row_number().over(
        Window.partitionBy("bucket").orderBy(F.desc("count"), "word")
    )
    return (
        local_chunks.select(
            F.inline(F.arrays_zip("words", "counts")).alias("word", "count")
        )
        .where(F.col("count") > 0)
        .withColumn("bucket", bucket)
        .repartition("bucket")
        .groupBy("bucket", "word")
        .agg(F.sum("count").alias("count"))
        .withColumn(
            "id", (rank.cast("long") - 1) * n_buckets + F.col("bucket") + UNKNOWN + 1
        )
        .drop("bucket")
    )


def _pack_known_words(matches: pa.Table) -> pa.Table:
    ordered = matches.sort_by("slot")
    slots, ids, counts = (ordered[name].to_numpy() for name in ("slot", "id", "count"))
    block = blocks.pack([np.diff(slots, prepend=0), ids, counts])
    return pa.table(
        blocks.build_block_batch([0], [matches["chunk"][0].as_py()], [block])
    )


def _attach_vocabulary_ids(chunk: pa.Table, known: list[np.ndarray]) -> pa.Table:
    n_words = chunk["n_words"][0].as_py()
    ids = np.full(n_words, UNKNOWN)
    counts = np.zeros(n_words, np.int64)
    if known:
        slots = np.cumsum(known[0])
        ids[slots], counts[slots] = known[1:]
    sample = np.append(ids, OUTSIDE)[np.array(chunk["sample"][0].as_py(), np.int64)]
    return (
        chunk.select(["chunk", "doc_ids", "training", "tokens"])
        .append_column("sample", pa.array([sample.tolist()], chunk["sample"].type))
        .append_column("words", pa.array([blocks.pack([ids, counts])]))
    )


def _to_single_list_array(values: pa.Array | np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays([0, len(values)], values)
