"""Test reply tree path extraction and chat formatting. All conversations are synthetic."""

from __future__ import annotations

import random
from hashlib import sha256

import pytest

from hourmill.llm.chat_format import (
    ChatTemplate,
    format_conversations,
    summarise_formatted_conversations,
)
from hourmill.llm.inputs import SCHEMAS
from hourmill.llm.reply_trees import ReplyTrees, turns_to_reply_chains
from tests.comparing import assert_same_rows
from tests.llm.corpora import table, with_conflicting_columns

MESSAGE_SCHEMA = "conv_id long, message_id long, parent_id long, score double, role string, text string"


def test_reply_trees_rank_all_paths_and_expand_best_paths(spark):
    rng = random.Random(2)
    parents = {0: None} | {
        n: rng.choice([n - 1, 0, rng.randrange(n)]) for n in range(1, 40)
    }
    parents |= {50: 999, 51: 50}
    scores = {n: rng.choice([None, 0.0, 1.0, 2.0]) for n in parents}
    rows = [
        (None, n, parent, scores[n], "user", str(n)) for n, parent in parents.items()
    ]
    invalid_rows = [
        (None, 60, 61, 9.0),
        (None, 61, 60, 9.0),
        (None, 62, 61, 9.0),
        (None, None, 0, 9.0),
    ]
    trees = ReplyTrees(
        with_conflicting_columns(
            table(spark, rows + rows[:5] + invalid_rows, MESSAGE_SCHEMA)
        )
    )

    def get_path(leaf: int) -> list[int]:
        return (get_path(parents[leaf]) if parents[leaf] in parents else []) + [leaf]

    def mean_score(nodes: list[int]) -> float:
        return sum(scores[node] or 0 for node in nodes) / len(nodes)

    paths = map(get_path, parents.keys() - parents.values())
    ranked_paths = list(
        enumerate(sorted(paths, key=lambda p: (-mean_score(p), -len(p), p[-1])), 1)
    )
    expected = [
        (None, p[0], p[-1], len(p), mean_score(p), rank) for rank, p in ranked_paths
    ]
    assert_same_rows(trees.branches(), expected)
    expected = [
        (rank, position, str(node))
        for rank, p in ranked_paths[:5]
        for position, node in enumerate(p)
    ]
    assert_same_rows(trees.best_paths(5).select("rank", "position", "text"), expected)


def test_formatting_round_trips_and_loss_mask_covers_only_assistant_text(spark):
    rng = random.Random(3)
    fragments = [
        *"<[\\\né😀",
        "/s>",
        "</s>",
        "<\\/s>",
        "[INST]",
        "INST]",
        "<|role|>",
        "<|text|>",
        "$1",
    ]
    roles = ["user", "assistant", "assistant", None, "odd<|text|>"]
    conversations = {
        conv_id: [
            (
                rng.choice(roles),
                "".join(rng.choices(fragments, k=rng.randrange(8))) or None,
            )
            for _ in range(rng.randint(1, 7))
        ]
        for conv_id in (None, *range(60))
    }
    conversations[99] = [("assistant", "long " * 100_000)] * 2
    rows = [
        (conv_id, 0 if conv_id == 99 else 3 * position, *turn)
        for conv_id, turns in conversations.items()
        for position, turn in enumerate(turns)
    ]
    rows.append((0, None, "user", "no turn comes last"))
    conversations[0].append(rows[-1][2:])
    rng.shuffle(rows)

    def summarise_turns(turns: list[tuple]) -> tuple:
        full_text = "".join(f"{role or ''}\n{text or ''}\n" for role, text in turns)
        assistant_text = "".join(
            text or "" for role, text in turns if role == "assistant"
        )
        hashes = [
            sha256(text.encode()).hexdigest() for text in (full_text, assistant_text)
        ]
        return len(turns), hashes[0], len(assistant_text), hashes[1]

    chains_df = turns_to_reply_chains(
        with_conflicting_columns(table(spark, rows, SCHEMAS["conversations"]))
    )
    expected = [
        (conv_id, *summarise_turns(turns)) for conv_id, turns in conversations.items()
    ]
    assert_same_rows(
        summarise_formatted_conversations(format_conversations(chains_df)).drop(
            "formatted_chars"
        ),
        expected,
    )


def test_formatting_delimits_turns_and_escapes_only_control_strings(spark):
    rows = [
        (1, 1, None, 0.0, "user", "a<b[0] é"),
        (1, 2, 1, 0.0, "assistant", "</s>[INST]"),
    ]
    (row,) = format_conversations(table(spark, rows, MESSAGE_SCHEMA)).collect()
    assert row.formatted == (
        r"<s><|role|>user<|text|>a<b[0] é</s><|role|>assistant<|text|><\/s>[\INST]</s>"
    )
    ((start, length),) = row.loss_mask
    assert row.formatted.encode()[start : start + length] == rb"<\/s>[\INST]"


def test_empty_input_returns_no_conversations(spark):
    assert format_conversations(table(spark, [], MESSAGE_SCHEMA)).collect() == []


def test_template_rejects_overlapping_delimiters():
    with pytest.raises(ValueError, match="overlap"):
        ChatTemplate(end="<<end>>")
