"""Test language identification accuracy on held-out documents."""

from __future__ import annotations

import random

import numpy as np
import pytest

from hourmill.llm import queries
from hourmill.llm.inputs import read_table
from hourmill.llm.language_id import (
    TrainingConfig,
    identify_languages,
    filter_by_language_score,
    train_identifier,
)
from tests.comparing import assert_same_rows
from tests.llm.corpora import documents, generate_text, with_conflicting_columns

# Two synthetic languages that share an alphabet and differ only in letter order.
SYLLABLES = {"ka": "kal mir nus", "ak": "lak rim sun"}
FAST_TRAINING = TrainingConfig(steps=60)


@pytest.fixture(scope="module")
def labelled() -> list[tuple]:
    rng = random.Random(5)
    rows = [
        (1, generate_text(rng, 30, SYLLABLES[lang]), lang)
        for lang in ["ka"] * 50 + ["ak"] * 10
    ]
    return [
        *rows,
        *rows[:5],
        (2, None, "xx"),
        (3, "123", "yy"),
        (4, "unlabelled", None),
    ]


def test_query_is_accurate_on_held_out_sample_documents(spark, sample):
    labels_df = read_table(spark, sample, "documents").select("doc_id", "lang")
    rows = (
        queries.predicted_languages(spark, sample).join(labels_df, "doc_id").collect()
    )
    assert np.mean([row.lang == row.lang_pred for row in rows if row.held_out]) >= 0.95
    assert all(0 <= row.score <= 1 for row in rows)


def test_prediction_uses_full_text_and_is_undetermined_without_letters(spark, labelled):
    rng = random.Random(6)
    mixed_text = (
        generate_text(rng, 2000, SYLLABLES["ka"])
        + " "
        + generate_text(rng, 30_000, SYLLABLES["ak"])
    )
    rows = [
        (1, mixed_text, "ka"),
        (None, "KALMIR NUS"),
        (None, "KALMIR NUS"),
        (2, None),
        (3, ""),
        (4, "1 !"),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    identifier = train_identifier(
        with_conflicting_columns(documents(spark, labelled)), FAST_TRAINING
    )
    assert identifier.languages == ("ak", "ka")
    predictions_df = identify_languages(docs_df, identifier).selectExpr(
        "doc_id", "lang_pred", "score > 0"
    )
    expected = [
        (1, "ak", True),
        *[(None, "ka", True)] * 2,
        *((n, "und", False) for n in (2, 3, 4)),
    ]
    assert_same_rows(predictions_df, expected)
    assert_same_rows(
        filter_by_language_score(docs_df, identifier),
        with_conflicting_columns(documents(spark, rows[:3])),
    )


@pytest.mark.parametrize("taught", [["ka"], ["ka", "ak"]])
def test_filter_drops_unseen_languages_and_keeps_training_languages(
    spark, labelled, taught
):
    rng = random.Random(7)
    train_df = documents(spark, [row for row in labelled if row[2] in taught])
    retained_texts = [
        generate_text(rng, size, SYLLABLES[lang])
        for lang in taught
        for size in (1, 40, 900)
    ]
    retained_texts += [
        " ".join(generate_text(rng, 50, SYLLABLES[lang]) for lang in taught)
    ]
    # The name, the key and the unseen languages are synthetic test data.
    retained_texts += ["Zybworth!", f"kalmir nus = {'3fa9c1be' * 30}"]
    dropped_texts = [
        generate_text(rng, 40, syllables)
        for syllables in ("zo pe fy", "ki mu na", "да ве жи")
    ]
    docs_df = documents(spark, enumerate(retained_texts + dropped_texts))
    filtered_df = filter_by_language_score(
        docs_df, train_identifier(train_df, FAST_TRAINING)
    )
    assert_same_rows(filtered_df, documents(spark, enumerate(retained_texts)))


def test_training_is_independent_of_row_order(spark, labelled):
    config = TrainingConfig(sample_rows=30, steps=5)
    forward_model, reversed_model = (
        train_identifier(documents(spark, labelled[::step]), config) for step in (1, -1)
    )
    assert np.array_equal(forward_model.network.filters, reversed_model.network.filters)


def test_empty_training_set_predicts_undetermined_and_keeps_texts_with_letters(spark):
    identifier = train_identifier(documents(spark, []))
    docs_df = documents(spark, [(1, "word"), (2, "42")])
    assert_same_rows(
        identify_languages(docs_df, identifier)["lang_pred", "score"], [("und", 0)] * 2
    )
    assert_same_rows(
        filter_by_language_score(docs_df, identifier).select("doc_id"), [[1]]
    )
    assert identify_languages(documents(spark, []), identifier).collect() == []
