"""Exact, byte-level deduplication of long substrings across a corpus."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hourmill.llm.anchored_pieces import classify_segments
from hourmill.llm.expressions import let, null_to_empty
from hourmill.llm.prefix_doubling import find_repeat_starts
from hourmill.llm.scratch import MaterializedDataFrame, cleanup_shuffle_files

_DOCUMENT_KEY = ["ordinal", "variant"]
_MAX_ORDINAL = (1 << 63) - 1


def remove_duplicate_substrings(
    docs: DataFrame, length: int = 100, task_rows: int = 1_500_000
) -> DataFrame:
    """Remove every byte covered by a ``length``-byte substring that has an earlier occurrence.

    An occurrence is earlier if it is in a document with a smaller id, or at a lower offset in the
    same document. Substrings never span documents, may overlap, and are matched against the
    original input. They are compared by ranking suffixes with :mod:`prefix_doubling`, after
    :mod:`anchored_pieces` has pruned the segments whose ranks cannot affect the result.

    Returns one row per input row with ``doc_id``, ``n_bytes``, the merged ``removed`` ranges
    (zero-based ``start``, exclusive ``stop``) and the ``kept`` bytes, which may begin or end in
    the middle of a multibyte character.

    Null text is treated as empty, and texts shorter than ``length`` are unchanged. Long texts are
    split across tasks. Null ids sort last. Different texts with the same id are ordered by hash;
    rows with the same id and text count as one document and get the same result. Empty input
    returns an empty DataFrame. Other columns are ignored.
    """
    if length < 16:
        raise ValueError("length must be 16 or more")
    spark = docs.sparkSession
    keyed_docs = docs.select(
        "doc_id",
        F.coalesce(F.col("doc_id").cast("long"), F.lit(_MAX_ORDINAL)).alias("ordinal"),
        F.xxhash64(null_to_empty("text")).alias("variant"),
        null_to_empty("text").cast("binary").alias("text"),
    )
    segments = MaterializedDataFrame(classify_segments(keyed_docs, length))
    cleanup_shuffle_files(spark)
    candidate_spans_df = _get_covered_byte_ranges(
        segments.rows.where(~F.col("is_copy")), length
    )
    passages = MaterializedDataFrame(
        _extract_passages(keyed_docs, candidate_spans_df, length, task_rows // 8)
    )
    cleanup_shuffle_files(spark)

    duplicate_starts_df = find_repeat_starts(
        passages.rows, length, task_rows
    ).unionByName(segments.rows.where("is_copy").drop("is_copy"))
    removed_spans = MaterializedDataFrame(
        _group_spans_by_document(_get_covered_byte_ranges(duplicate_starts_df, length))
    )
    segments.release()
    passages.release()
    cleanup_shuffle_files(spark)

    byte_ranges = F.coalesce("spans", F.array())
    return keyed_docs.join(removed_spans.rows, _DOCUMENT_KEY, "left").select(
        "doc_id",
        F.length("text").cast("long").alias("n_bytes"),
        byte_ranges.alias("removed"),
        let(F.col("text"), lambda text: _remove_byte_ranges(text, byte_ranges)).alias(
            "kept"
        ),
    )


def _get_covered_byte_ranges(spans_df: DataFrame, length: int) -> DataFrame:
    """Return the merged byte ranges covered by substrings starting in each document's spans."""
    doc_window = Window.partitionBy(*_DOCUMENT_KEY).orderBy("start", "stop")
    previous_max_stop = F.max("stop").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    new_range_start = F.when(
        F.col("start") > F.coalesce(previous_max_stop, F.lit(-1)), F.col("start")
    )
    running_window = doc_window.rowsBetween(Window.unboundedPreceding, 0)
    return (
        spans_df.withColumn("stop", F.col("stop") + length - 1)
        .withColumn("opening", new_range_start)
        .withColumn("start", F.max("opening").over(running_window))
        .groupBy(*_DOCUMENT_KEY, "start")
        .agg(F.max("stop").alias("stop"))
    )


def _group_spans_by_document(spans_df: DataFrame) -> DataFrame:
    sorted_spans = F.sort_array(F.collect_list(F.struct("start", "stop")))
    return spans_df.groupBy(*_DOCUMENT_KEY).agg(sorted_spans.alias("spans"))


def _extract_passages(
    keyed_docs: DataFrame, spans_df: DataFrame, length: int, max_starts: int
) -> DataFrame:
    """Extract the spans' bytes as passages with at most ``max_starts`` substring starts each."""
    chunk_starts = F.sequence("start", F.col("stop") - length, F.lit(max_starts))
    chunks_df = spans_df.withColumn("start", F.explode(chunk_starts))
    chunks_df = chunks_df.withColumn(
        "stop", F.least("stop", F.col("start") + max_starts + length - 1)
    )

    def slice_passage(span: Column) -> Column:
        text = F.substring("text", span.start + 1, span.stop - span.start)
        return F.struct(span.start.cast("long").alias("start"), text.alias("text"))

    docs_with_spans = keyed_docs.join(
        _group_spans_by_document(chunks_df), _DOCUMENT_KEY
    )
    return docs_with_spans.select(
        *_DOCUMENT_KEY, F.inline(F.transform("spans", slice_passage))
    ).distinct()


def _remove_byte_ranges(text: Column, byte_ranges: Column) -> Column:
    starts = F.array_prepend(byte_ranges["stop"], 0)
    stops = F.array_append(byte_ranges["start"], F.length(text))
    # array_join only supports strings; casting to string and back preserves the bytes.
    retained_parts = F.zip_with(
        starts,
        stops,
        lambda start, stop: F.substring(text, start + 1, stop - start).cast("string"),
    )
    return F.array_join(retained_parts, "").cast("binary")
