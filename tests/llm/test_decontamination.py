"""Test detection of benchmark items injected into documents, using synthetic items and documents."""

from __future__ import annotations

import math
import random
from collections import Counter

import pyarrow as pa
import pytest

from hourmill.llm import decontamination, queries
from hourmill.llm.decontamination import (
    BenchmarkIndex,
    MatchConfig,
    drop_contaminated,
    find_benchmark_items,
)
from hourmill.llm.inputs import SCHEMAS, read_table
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    edited,
    generate_text,
    table,
    with_conflicting_columns,
)

BENCHMARK_ITEMS = [
    generate_text(random.Random(size), size) for size in (8, 15, 16, 30, 45, 60)
]


def match_by_brute_force(
    texts: list[str], items: list[str], threshold: float = 0.6
) -> list[list]:
    """Return the best window per text and item whose weighted Jaccard similarity meets the threshold."""

    def count_shingles(words: list[str]) -> Counter:
        return Counter(zip(words, words[1:], words[2:]))

    item_freq = Counter(
        shingle for item in items for shingle in count_shingles(item.split())
    )

    def sum_weights(shingles: Counter) -> int:
        return sum(
            math.ceil(16 / (1 + math.log(item_freq[shingle] or 1)))
            for shingle in shingles.elements()
        )

    def find_best_match(text_words: list[str], item_id: int) -> list[tuple]:
        item, matches = items[item_id].split(), []
        for start in range(max(len(text_words) - len(item), 0) + 1):
            window = text_words[start : start + len(item)]
            similarity = sum_weights(
                count_shingles(window) & count_shingles(item)
            ) / sum_weights(count_shingles(window) | count_shingles(item))
            if similarity >= threshold:
                matches.append((item_id, similarity, start, len(window)))
        return sorted(matches, key=lambda match: -match[1])[:1]

    return [
        sum((find_best_match(text.split(), n) for n in range(len(items))), [])
        for text in texts
    ]


def match_with_index(
    texts: list[str], items: list[str], threshold: float = 0.6
) -> list[list]:
    index = BenchmarkIndex(
        list(range(len(items))), pa.array(items), MatchConfig(min_similarity=threshold)
    )
    return list(map(sorted, index.matches(pa.array(texts))))


def test_index_search_matches_brute_force():
    rng, config = random.Random(10), MatchConfig()
    index = BenchmarkIndex(
        list(range(len(BENCHMARK_ITEMS))), pa.array(BENCHMARK_ITEMS), config
    )
    edited_items = [
        edited(rng, rng.choice(BENCHMARK_ITEMS), rng.randrange(6)) for _ in range(60)
    ]
    texts = [
        f"{generate_text(rng, 5)} {item} {generate_text(rng, 9)}"
        for item in edited_items
    ]

    expected = match_by_brute_force(texts, BENCHMARK_ITEMS)
    assert list(map(sorted, index.matches(pa.array(texts)))) == expected
    assert 30 < sum(map(len, expected)) < 60


def test_finds_all_edited_copies_that_meet_threshold():
    rng = random.Random(11)
    texts = [f"a b c {edited(rng, BENCHMARK_ITEMS[2], 1)} x y z" for _ in range(300)]
    expected = match_by_brute_force(texts, BENCHMARK_ITEMS)
    assert sum(map(len, expected)) > 250
    assert match_with_index(texts, BENCHMARK_ITEMS) == expected


@pytest.mark.parametrize("least", [0.3, 0.6, 1.0])
def test_repeated_and_shared_shingle_weights_match_brute_force(monkeypatch, least):
    monkeypatch.setattr(decontamination, "_HITS_AT_ONCE", 500)
    rng = random.Random(12)

    def generate_repetitive_text(max_words: int) -> str:
        return " ".join(rng.choices("abcd", [6, 3, 1, 1], k=rng.randint(3, max_words)))

    items = [generate_repetitive_text(20) for _ in range(20)]
    texts = [generate_repetitive_text(60) for _ in range(40)]
    expected = match_by_brute_force(texts + items, items, least)
    assert match_with_index(texts + items, items, least) == expected


def test_text_shorter_than_item_is_compared_as_single_window():
    words = generate_text(random.Random(38), 38).split()
    texts = [
        " ".join(part)
        for part in (words[1:], words[:-1], words[:24], words[24:], words[:23])
    ]
    expected = [[(0, 35 / 36, 0, 37)]] * 2 + [[(0, 22 / 36, 0, 24)], [], []]
    assert match_with_index(texts, [" ".join(words)]) == expected


def test_shared_prompt_template_alone_does_not_match():
    template = "choose the one best answer to the following question and explain why it is right"
    items = [
        f"{template} {generate_text(random.Random(seed), 4)}" for seed in range(200)
    ]
    index = BenchmarkIndex(list(range(200)), pa.array(items), MatchConfig())
    assert index.matches(pa.array([f"{template} with four new words"])) == [[]]


@pytest.mark.parametrize("index_bytes", [700, 1 << 20])
def test_finds_items_regardless_of_case_or_offset_but_not_across_documents(
    spark, index_bytes
):
    items = [
        *enumerate(BENCHMARK_ITEMS),
        (0, BENCHMARK_ITEMS[0]),
        (7, None),
        (8, "one"),
        (None, "été sans nom ici"),
    ]
    benchmark_df = with_conflicting_columns(table(spark, items, SCHEMAS["benchmark"]))
    clean_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, BENCHMARK_ITEMS[5][:170]),
        (21, BENCHMARK_ITEMS[5][170:]),
    ]
    contaminated_rows = [
        (30, "other " * 200_000 + BENCHMARK_ITEMS[3]),
        (
            31,
            "“"
            + BENCHMARK_ITEMS[0].upper().replace(" ", ",\n| ")
            + "” "
            + BENCHMARK_ITEMS[4],
        ),
        *[(None, "ÉTÉ sans nom ici")] * 2,
    ]
    docs_df = with_conflicting_columns(documents(spark, clean_rows + contaminated_rows))
    config = MatchConfig(index_bytes=index_bytes)
    matches_df = find_benchmark_items(docs_df, benchmark_df, config).selectExpr(
        "doc_id", "inline(matches)"
    )
    expected = [(30, 3, 1, 200_000, 30), (31, 0, 1, 0, 8), (31, 4, 1, 8, 45)]
    assert_same_rows(matches_df, expected + [(None, None, 1, 0, 4)] * 2)
    assert_same_rows(
        drop_contaminated(docs_df, benchmark_df),
        with_conflicting_columns(documents(spark, clean_rows)),
    )


@pytest.mark.parametrize("index_bytes", [200, 350, 1 << 20])
def test_sharding_benchmark_does_not_change_matches(spark, index_bytes):
    rng = random.Random(13)
    passage = generate_text(rng, 30)
    items = [f"{passage} {generate_text(rng, 8)}" for _ in range(2)] + [
        BENCHMARK_ITEMS[3]
    ]
    # The second text's matching window ends with words that occur only in the other two items.
    texts = [
        f"{passage} {generate_text(rng, 8)}",
        f"{BENCHMARK_ITEMS[3].rsplit(' ', 4)[0]} {passage}",
        items[0],
    ]
    expected = match_by_brute_force(texts, items)
    assert list(map(len, expected)) == [0, 1, 1]
    null_id_items = [
        (None, BENCHMARK_ITEMS[1]),
        (None, BENCHMARK_ITEMS[2]),
        (None, BENCHMARK_ITEMS[4]),
    ]
    texts.append(
        f"{BENCHMARK_ITEMS[1].rsplit(' ', 1)[0]} {BENCHMARK_ITEMS[4]} {BENCHMARK_ITEMS[2]}"
    )
    expected.append([(None, 1.0, 14, 45)])
    benchmark_df = table(
        spark, [*enumerate(items), *null_id_items], SCHEMAS["benchmark"]
    )
    docs_df = documents(spark, enumerate(texts))
    config = MatchConfig(index_bytes=index_bytes)
    actual = (
        find_benchmark_items(docs_df, benchmark_df, config).orderBy("doc_id").collect()
    )
    assert [list(map(tuple, row.matches)) for row in actual] == expected


def test_empty_tables_return_no_matches(spark):
    docs_df = documents(spark, [(1, BENCHMARK_ITEMS[0])])
    benchmark_df = table(spark, [(1, BENCHMARK_ITEMS[0])], SCHEMAS["benchmark"])
    assert_same_rows(drop_contaminated(docs_df, benchmark_df.limit(0)), docs_df)
    assert find_benchmark_items(docs_df.limit(0), benchmark_df).collect() == []


def test_query_flags_sample_documents_containing_benchmark_items(
    spark, sample, sample_texts
):
    items = [
        row.text.casefold() for row in read_table(spark, sample, "benchmark").collect()
    ]
    expected = [
        (doc_id, any(item in text.casefold() for item in items))
        for doc_id, text in sample_texts.items()
    ]
    assert any(is_contaminated for _, is_contaminated in expected)
    assert_same_rows(
        queries.benchmark_contamination(spark, sample)["doc_id", "contaminated"],
        expected,
    )
