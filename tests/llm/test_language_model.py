"""Test the sharded n-gram model against a dictionary-based reference implementation."""

from __future__ import annotations

import random
import zlib
from functools import cache

import numpy as np
import pytest
from pyspark.sql import functions as F

from hourmill.llm import queries
from hourmill.llm.encoded_corpus import encode_corpus
from hourmill.llm.language_model import score_corpus, train_model
from hourmill.llm.ngram_trie import PROBABILITIES, quantise
from tests.llm.brute_force import NgramModel
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)


@cache
def rounded(probability: float) -> float:
    return PROBABILITIES[quantise(np.array(probability))]


def test_quantisation_error_is_within_tolerance():
    probabilities = np.logspace(-8, 0, 1000)
    assert (
        np.abs(np.log10(PROBABILITIES[quantise(probabilities)] / probabilities)).max()
        < 0.05
    )


@pytest.mark.parametrize("order", [2, 4])
def test_scores_match_reference_when_context_spans_shards(spark, tmp_path, order):
    rng = random.Random(order)
    texts = [
        generate_text(rng, rng.randrange(60), "a b").replace(" ", " so it ", 20)
        for _ in range(150)
    ]
    rows = [*enumerate(EDGE_CASE_TEXTS + texts), (None, "a so it b"), (3, "one")]
    is_training = F.col("doc_id") % 4 != 1
    corpus = encode_corpus(
        with_conflicting_columns(documents(spark, rows)), is_training, task_rows=64
    )
    model = train_model(corpus, order, folder=str(tmp_path / "a model"))
    assert len(model.files) > 30

    train_texts = [
        text for doc_id, text in rows if doc_id is not None and doc_id % 4 != 1
    ]
    reference_model = NgramModel(train_texts, order, 0.75, rounded)
    scores = score_corpus(model, corpus).collect()
    assert len(scores) == len(rows)
    for row in scores:
        assert row[2:] == pytest.approx(reference_model.scores(dict(rows)[row.doc_id]))


def test_scores_new_documents_with_training_vocabulary(spark):
    train_corpus = encode_corpus(documents(spark, [(1, "a b c a b d")]), F.lit(True))
    eval_corpus = encode_corpus(
        documents(spark, [(2, "A b z c")]), F.lit(False), train_corpus.vocabulary
    )
    (row,) = score_corpus(train_model(train_corpus), eval_corpus).collect()
    assert row[2:] == pytest.approx(
        NgramModel(["a b c a b d"], 3, 0.75, rounded).scores("A b z c")
    )


@pytest.mark.parametrize(
    ("rows", "expected"), [([], []), ([(1, "a b")], [(1, False, 3, 0, 0, 0)])]
)
def test_scores_are_zero_without_training_rows(spark, rows, expected):
    corpus = encode_corpus(documents(spark, rows), F.lit(False))
    assert (
        list(map(tuple, score_corpus(train_model(corpus), corpus).collect()))
        == expected
    )


def test_query_trains_on_six_sevenths_of_sample(spark, sample, sample_texts):
    held_out = {
        doc_id: zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id in sample_texts
    }
    train_texts = [
        text for doc_id, text in sample_texts.items() if not held_out[doc_id]
    ]
    reference_model = NgramModel(train_texts, 3, 0.75, rounded)
    rows = queries.ngram_scores(spark, sample).collect()
    assert {row.doc_id: row.held_out for row in rows} == held_out
    for row in rows:
        actual = row.n_tokens, row.n_known, row.base_score, row.score, row.train_tokens
        assert actual == pytest.approx(
            (
                *reference_model.scores(sample_texts[row.doc_id]),
                reference_model.totals[()],
            )
        )
