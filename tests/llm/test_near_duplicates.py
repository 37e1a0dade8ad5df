"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

from __future__ import annotations

import random
from itertools import combinations, pairwise

import pytest

from hourmill.llm import queries, size_aware_join
from hourmill.llm.components import connected_components
from hourmill.llm.near_duplicates import (
    drop_near_duplicates,
    jaccard_groups,
    jaccard_pairs,
)
from tests.comparing import assert_same_rows
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    edited,
    generate_text,
    table,
    with_conflicting_columns,
)


@pytest.mark.parametrize(
    ("width", "threshold", "boundary"), [(1, "0.5", 3), (4, "0.85", 9)]
)
def test_clusters_match_brute_force_across_light_and_heavy_sets(
    spark, monkeypatch, width, threshold, boundary
):
    monkeypatch.setattr(size_aware_join, "choose_boundary", lambda sets: boundary)
    rng = random.Random(width)
    texts = [
        generate_text(rng, size)
        for size in (1, 2, 3, 4, 5, 7, 12, 30, 55, 65, 80, 200, 3000)
    ]
    for _ in range(300):
        texts.append(edited(rng, rng.choice(texts), rng.randrange(4)))
    texts += [f"{texts[8]} {generate_text(rng, rng.randrange(30))}" for _ in range(60)]
    unique_words = [f"w{i}" for i in range(24)]
    texts += [
        " ".join(unique_words[:20]),
        " ".join(unique_words[:23]),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE two Three",
    ]
    texts_by_id = dict(zip(rng.sample(range(-500, 500), len(texts)), texts))
    docs_df = with_conflicting_columns(documents(spark, texts_by_id.items()))
    clusters_df = jaccard_groups(docs_df, width, float(threshold), task_rows=1000)
    assert_same_rows(
        clusters_df, brute_force.cluster_by_jaccard(texts_by_id, width, threshold)
    )


def test_jaccard_pairs_returns_each_similar_pair_of_distinct_sets_once(spark):
    rng = random.Random(3)
    originals = [generate_text(rng, size) for size in (20, 150)]
    texts = [edited(rng, rng.choice(originals), rng.randrange(4)) for _ in range(80)]
    shingle_sets = [brute_force.shingle_set(text, 5) for text in texts]
    pairs_df, members_df = jaccard_pairs(documents(spark, enumerate(texts)))
    expected = [
        (
            shingle_sets.index(right),
            shingle_sets.index(left),
            len(right & left) / len(right | left),
        )
        for left, right in combinations(dict.fromkeys(shingle_sets), 2)
        if 5 * len(right & left) >= 4 * len(right | left)
    ]
    assert_same_rows(pairs_df, expected)
    assert_same_rows(
        members_df,
        [
            (doc_id, shingle_sets.index(shingles))
            for doc_id, shingles in enumerate(shingle_sets)
        ],
    )


def test_sets_are_light_only_when_posting_lists_cost_more_than_subset_enumeration(
    spark,
):
    frequent_token_rows = [(3, [1, 2, 3])] * 50
    rare_token_rows = [
        (12, list(range(100 * (n // 2 + 1), 100 * (n // 2 + 1) + 12)))
        for n in range(50)
    ]
    sets_df = table(
        spark, frequent_token_rows + rare_token_rows, "prefix int, tokens array<long>"
    )
    assert size_aware_join.choose_boundary(sets_df) == 3


def test_connected_components_handles_long_chain_and_large_star(spark):
    chain = random.Random(4).sample(range(60), 60)
    edges = [
        *pairwise(chain),
        *((999, leaf) for leaf in range(100, 400)),
        (7, 7),
        (500, None),
    ]
    expected = [(n, 0) for n in range(1, 60)] + [
        (n, 100) for n in (*range(101, 400), 999)
    ]
    assert_same_rows(
        connected_components(table(spark, edges, "a long, b long")), expected
    )


def test_deduplication_keeps_one_row_per_cluster_and_ignores_null_ids_and_empty_texts(
    spark,
):
    text = generate_text(random.Random(5), 100)
    expected = [
        (2, text, "de"),
        (None, text),
        (7, None),
        (8, ""),
        (9, "this"),
        (9, "that"),
    ]
    rows = [(5, text + " more"), (2, text, "en"), (3, text), (None, text), *expected]
    deduplicated_df = drop_near_duplicates(
        with_conflicting_columns(documents(spark, rows))
    )
    assert_same_rows(
        deduplicated_df, with_conflicting_columns(documents(spark, expected))
    )


def test_query_matches_brute_force_on_sample(spark, sample, sample_texts):
    expected = brute_force.cluster_by_jaccard(sample_texts, 4, "0.85")
    assert_same_rows(queries.near_duplicate_groups(spark, sample), expected)
