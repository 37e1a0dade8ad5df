"""Test prefix token counts against the SentencePiece library."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from hourmill.llm import queries
from hourmill.llm.defaults import TOKENIZER_FILE
from hourmill.llm.token_counts import (
    count_prefix_tokens,
    truncate_to_budget,
    with_prefix_tokens,
)
from tests.comparing import assert_same_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, with_conflicting_columns


@pytest.fixture(scope="module")
def model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


@pytest.fixture(scope="module")
def count(model):
    tokenizer = SentencePieceProcessor(model_file=model)
    return lambda text: len(tokenizer.encode(text or ""))


def test_prefix_token_counts_match_sentencepiece(spark, model, count):
    rng = random.Random(1)
    fragments = [
        *"  \n=-é語😀▁0e",
        "the",
        "ing",
        " inter",
        "national",
        "....",
        " " * 17,
        "</s>",
    ]
    texts = [text and text[:200] for text in EDGE_CASE_TEXTS]
    texts += ["".join(rng.choices(fragments, k=30)) for _ in range(150)]
    for row in count_prefix_tokens(documents(spark, enumerate(texts)), model).collect():
        expected = [count(row.text[: end + 1]) for end in range(len(row.text or ""))]
        assert np.cumsum(np.frombuffer(row.token_steps, np.int8)).tolist() == expected


def test_total_token_counts_match_sentencepiece_on_edge_cases(spark, model, count):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (3, "one"),
        (99, "unbroken" * 40_000),
    ]
    counts_df = count_prefix_tokens(
        with_conflicting_columns(documents(spark, rows)), model
    )
    expected = [(doc_id, count(text), "extra") for doc_id, text in rows]
    assert_same_rows(counts_df.select("doc_id", "n_tokens", "_fields"), expected)
    assert count_prefix_tokens(documents(spark, []), model).collect() == []


def test_truncation_and_prefix_lookup_handle_non_monotonic_counts(spark, model, count):
    text = "The internationalisation of understanding"
    prefix_counts = [count(text[:end]) for end in range(len(text) + 1)]
    assert prefix_counts != sorted(prefix_counts)
    docs_df = documents(spark, [(doc_id, text) for doc_id in (*range(-1, 60), None)])
    counts_df = count_prefix_tokens(docs_df, model, budget=2)
    actual_df = with_prefix_tokens(
        truncate_to_budget(counts_df, F.col("doc_id")), F.col("doc_id")
    )

    def truncate_text(budget: int) -> str:
        return text[
            : max(
                end
                for end, n_tokens in enumerate(prefix_counts)
                if n_tokens <= max(budget, 0)
            )
        ]

    expected = [
        (n, truncate_text(n), count(text[: max(n, 0)])) for n in range(-1, 60)
    ] + [(None,) * 3]
    assert_same_rows(actual_df.select("doc_id", "truncated", "prefix_tokens"), expected)
    assert counts_df.first().fitting_chars == len(truncate_text(2))


def test_query_matches_sentencepiece_on_sample(spark, sample, sample_texts, count):
    expected = [
        (doc_id, len(text.encode()), count(text), count(text) > 4096)
        for doc_id, text in sample_texts.items()
    ]
    assert_same_rows(
        queries.token_counts(spark, sample).drop("fitting_chars"), expected
    )
