"""Test substring deduplication against a brute-force reference that tracks every substring seen."""

from __future__ import annotations

import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from hourmill.llm import queries
from hourmill.llm.prefix_doubling import find_repeat_starts
from hourmill.llm.repeats import remove_duplicate_substrings
from tests.comparing import assert_same_rows
from tests.llm.brute_force import remove_repeated_spans
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    edited,
    generate_text,
    table,
    with_conflicting_columns,
)


def test_prefix_doubling_finds_all_repeat_starts_across_chunks(spark):
    rng = random.Random(9)
    texts = [
        bytes(rng.choices(b"\0\0\0\xff", k=rng.randint(19, 200))) for _ in range(40)
    ]
    seen, expected = set(), []
    for ordinal, text in enumerate(texts):
        for start in range(len(text) - 18):
            expected += [(ordinal, start)] * (text[start : start + 19] in seen)
            seen.add(text[start : start + 19])
    rows = [(ordinal, 0, 0, text) for ordinal, text in enumerate(texts)][::-1]
    passages_df = table(
        spark, rows, "ordinal long, variant long, start long, text binary"
    )
    spans_df = find_repeat_starts(passages_df, length=19, task_rows=300)
    assert len(expected) > 100
    assert_same_rows(
        spans_df.selectExpr("ordinal", "explode(sequence(start, stop - 1))"), expected
    )


@pytest.mark.parametrize("length", [17, 100])
def test_deduplication_matches_brute_force_on_copies_edits_periodic_text_and_boundary_lengths(
    spark, length
):
    rng = random.Random(length)
    originals = [generate_text(rng, 120, "ké lo mi 語") for _ in range(8)]
    unique_text = rng.randbytes(200).hex()
    texts = [
        *EDGE_CASE_TEXTS,
        *originals,
        originals[0],
        originals[1] + "|" + originals[1],
    ]
    texts += [edited(rng, rng.choice(originals), rng.randint(1, 9)) for _ in range(40)]
    texts += [
        unique_text,
        f"<{unique_text[: length - 1]}>",
        f"<{unique_text[200 : 200 + length]}>",
    ]
    texts += [
        unique_text[300:310],
        unique_text[310:400],
        generate_text(rng, 25_000),
        "abc" * 30_000,
    ]
    rows = [(3 * i - 9, text) for i, text in enumerate(texts)] + [(None, originals[2])]
    reference_results = remove_repeated_spans([text for _, text in rows], length)
    expected = [
        (doc_id, *result) for (doc_id, _), result in zip(rows, reference_results)
    ]
    docs_df = with_conflicting_columns(documents(spark, rows[::-1] + rows[10:12]))
    actual_df = remove_duplicate_substrings(docs_df, length, task_rows=4000).select(
        "doc_id", "kept", F.size("removed")
    )
    assert_same_rows(actual_df, expected + expected[10:12])


def test_deduplicates_shared_substring_between_rows_with_same_id(spark):
    shared_substring = random.Random(1).randbytes(20).hex()
    docs_df = documents(
        spark, [(1, f"a{shared_substring}"), (1, f"b{shared_substring}")]
    )
    assert sorted(
        len(row.kept) for row in remove_duplicate_substrings(docs_df, 16).collect()
    ) == [1, 41]


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_substrings(documents(spark, [])).collect() == []


def test_query_matches_brute_force_on_sample(spark, sample, sample_texts):
    reference_results = remove_repeated_spans(list(sample_texts.values()), 100)
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(retained_bytes),
            n_removed_spans,
            sha256(retained_bytes).hexdigest(),
        )
        for (doc_id, text), (retained_bytes, n_removed_spans) in zip(
            sample_texts.items(), reference_results
        )
    ]
    assert_same_rows(queries.repeated_passages(spark, sample), expected)
