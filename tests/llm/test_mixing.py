"""Test source mixing: target sizes, per-shard quotas and passage sampling."""

from __future__ import annotations

import random
from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from hourmill.llm import queries
from hourmill.llm.defaults import RECIPE
from hourmill.llm.mixing import choose_blocks, mix_texts
from tests.llm.brute_force import words
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    table,
    with_conflicting_columns,
)


def test_each_shard_gets_its_source_quotas_in_whole_blocks(spark, configure):
    source_sizes = {"B": 100_000, "a": 1_000_000, "é": 500_000, None: 400_000}
    rows = [
        (n, source, size // 200)
        for source, size in source_sizes.items()
        for n in range(198)
    ]
    rows += [
        (None, source, size // 200) for source, size in source_sizes.items()
    ] * 2 + [(1, "a", None)]
    # The 3,000,000-token budget is split 5:2:1:5; the first and last sources are capped at 2x their size.
    targets = {"B": 200_000, "a": 4_000_000 / 3, "é": 2_000_000 / 3, None: 800_000}

    def run_mix(rows: list[tuple], recipe=RECIPE) -> list:
        docs_df = with_conflicting_columns(
            table(spark, rows, "doc_id long, source string, tokens long")
        )
        return choose_blocks(docs_df, F.col("tokens"), recipe).collect()

    sampled_rows, block_size = run_mix(rows), 375
    tokens_per_block = Counter()
    tokens_per_shard = Counter()
    for row in sampled_rows:
        assert (row.source_size, row.target) == pytest.approx(
            (source_sizes[row.source], targets[row.source])
        )
        assert row.taken == sum(piece.length for piece in row.pieces) <= 2 * row.size
        for piece in row.pieces:
            tokens_per_block[row.source, piece.block] += piece.length
            tokens_per_shard[row.source, piece.shard] += piece.length
    assert (
        sum(size != block_size for size in tokens_per_block.values()) <= 2
    ), "the ends of the capped two"
    for source, target in targets.items():
        shard_totals = [
            tokens_per_shard[source, shard] for shard in range(RECIPE.shards)
        ]
        assert sum(shard_totals) == pytest.approx(target, abs=block_size)
        assert shard_totals == pytest.approx(
            [target / RECIPE.shards] * RECIPE.shards, abs=2 * block_size
        )

    def count_allocations(result: list) -> Counter:
        return Counter((row.doc_id, row.source, row.taken) for row in result)

    configure("spark.sql.shuffle.partitions", "3")
    assert (
        count_allocations(run_mix(rows[::-1]))
        == count_allocations(sampled_rows)
        != count_allocations(run_mix(rows, replace(RECIPE, seed=1)))
    )


def test_passages_match_sampled_word_ranges(spark):
    texts = [*EDGE_CASE_TEXTS, generate_text(random.Random(11), 20_000)]
    rows = [(doc_id, text, "en", "ab"[doc_id % 2]) for doc_id, text in enumerate(texts)]
    passages = mix_texts(
        with_conflicting_columns(documents(spark, rows)), RECIPE
    ).collect()
    for row in passages:
        assert (
            words(row.text) == words(texts[row.doc_id])[row.first_word :][: row.n_words]
        )
        assert row.size == "extra"
    total_words = sum(len(words(text)) for text in texts)
    assert sum(row.n_words for row in passages) == pytest.approx(
        1.5 * total_words, abs=10
    )
    assert len(passages) < 100, "neighbouring blocks stay one passage"


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_corpus_without_words_returns_empty_mix(spark, rows):
    assert mix_texts(documents(spark, rows), RECIPE).collect() == []


def test_query_approximates_source_targets_on_sample(spark, sample, sample_texts):
    rows = queries.source_mix(spark, sample).collect()
    words_per_source = Counter()
    for row in rows:
        assert row.taken <= 2 * row.size == 2 * len(words(sample_texts[row.doc_id]))
        words_per_source[row.source] += row.taken
    assert words_per_source == pytest.approx(
        {row.source: row.target for row in rows}, rel=0.01
    )
