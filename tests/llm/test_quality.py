"""Test text statistics against a pure Python reference and the label model against ground truth."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from hourmill.llm import queries
from hourmill.llm.label_model import ABSTAIN, BAD, GOOD, fit_label_model
from hourmill.llm.quality import score_quality
from tests.comparing import assert_same_rows
from tests.llm.brute_force import words
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, with_conflicting_columns

COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def counts(text: str | None) -> tuple:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[start : start + 5]) for start in range(len(tokens) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + n
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(5)
    }
    n_symbols = sum(map((text or "").count, "#*$%&|<>"))
    return (
        len(tokens),
        len("".join(tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_statistics_match_reference_on_edge_cases(spark):
    rng = random.Random(7)
    fragments = ["a ", "a ", "b ", "A ", "\n", "\r\n", "#", "é😀 ", "<|>"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(120))) for _ in range(200)]
    rows = [
        *enumerate(EDGE_CASE_TEXTS + texts),
        (None, "a a a a a a"),
        (3, "one"),
        (1, "b c\n" * 30_000),
    ]
    scored_df, _ = score_quality(with_conflicting_columns(documents(spark, rows)))
    assert_same_rows(
        scored_df.select("doc_id", *COUNT_COLUMNS),
        [(doc_id, *counts(text)) for doc_id, text in rows],
    )
    assert score_quality(documents(spark, []))[0].collect() == []


def test_label_model_recovers_accuracies_from_votes_alone():
    rng = np.random.default_rng(8)
    accuracies = np.array([0.95, 0.85, 0.75, 0.65, 0.55])
    true_labels = np.where(rng.random((40_000, 1)) < 0.7, GOOD, BAD)
    votes = np.where(rng.random((40_000, 5)) < accuracies, true_labels, -true_labels)
    votes[rng.random(votes.shape) < 0.3] = ABSTAIN
    model = fit_label_model(Counter(map(tuple, votes.tolist())), 5)
    assert model.accuracies == pytest.approx(accuracies, abs=0.02)
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert (
        model.log_odds([GOOD, ABSTAIN, BAD, BAD, BAD]) > 0
    ), "one sure rule outweighs three"


def test_quality_predictions_agree_with_held_out_labels(spark, test_data):
    sample_dir = str(test_data / "sf0.01")
    labels_df = spark.read.parquet(f"{sample_dir}/labels.parquet").selectExpr(
        "doc_id", "quality AS good"
    )
    rows = (
        queries.quality_verdicts(spark, sample_dir).join(labels_df, "doc_id").collect()
    )
    assert not any(row.kept for row in rows if row.base_failed)
    for label in (0, 1):
        class_rows = [row for row in rows if row.good == label and not row.base_failed]
        assert np.mean([row.kept == label for row in class_rows]) >= 0.9
