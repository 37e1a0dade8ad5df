"""Tests for incremental loading of news site snapshots. All snapshots are synthetic."""

from __future__ import annotations

from itertools import pairwise

from hourmill import schemas
from hourmill.jobs import news
from hourmill.plans.threads import find_items_with_ancestors
from tests.builders import (
    parse_utc,
    make_df,
    listed,
    make_news_item,
    make_snapshot,
    write_file,
)
from tests.comparing import assert_same_rows

RUN_TIME = parse_utc("03-11 01:00")


def test_snapshot_ingest_is_idempotent_and_resolves_late_arriving_parents(
    warehouse, tmp_path
):
    snapshot_dir = tmp_path / "snapshots"

    def run_ingest():
        news.ingest_snapshot_files(warehouse, str(snapshot_dir), RUN_TIME)
        comments_df = warehouse.read(news.COMMENTS)
        return comments_df.select(
            "comment_id", "story_id", "depth", "parent_author", "comment_text"
        )

    comments = [listed(10, parent=1, text="first"), listed(12, parent=11), listed(None)]
    write_file(snapshot_dir / "1.json", make_snapshot([listed(1, score=1)], comments))
    write_file(snapshot_dir / "cut.json", "{")
    assert_same_rows(
        run_ingest(), [(10, 1, 1, None, "first"), (12, None, None, None, None)]
    )

    comments = [listed(10, parent=1, text="edited"), listed(11, parent=10)]
    write_file(
        snapshot_dir / "2.json",
        make_snapshot([listed(1, score=5)], comments, "2026-03-08T10:00:00"),
    )
    expected = [
        (10, 1, 1, None, "edited"),
        (11, 1, 2, "user10", None),
        (12, 1, 3, "user11", None),
    ]
    assert_same_rows(run_ingest(), expected)
    assert_same_rows(run_ingest(), expected)

    replies = [listed(13, parent=12), listed(14, parent=13), listed(15, parent=1)]
    write_file(snapshot_dir / "3.json", make_snapshot([], replies))
    expected += [
        (13, 1, 4, "user12", None),
        (14, 1, 5, "user13", None),
        (15, 1, 1, None, None),
    ]
    assert_same_rows(run_ingest(), expected)

    assert_same_rows(warehouse.read(news.STORY_LISTINGS).select("score"), [[1], [5]])
    assert_same_rows(warehouse.read(news.CURRENT_STORIES).select("score"), [[5]])
    quarantined_df = warehouse.read(news.QUARANTINE).drop("raw_json")
    expected = [("cut.json", None, None, "malformed"), ("1.json", "comments", 2, "id")]
    assert_same_rows(quarantined_df, expected)


def test_ingest_rejects_numbers_in_text_fields_and_applies_domain_suffixes(
    warehouse, tmp_path
):
    stories = [
        listed(1, title=404, url="https://www.example.com.au/"),
        listed(2, type=7),
    ]
    write_file(tmp_path / "snapshots/1.json", make_snapshot(stories))
    news.ingest_snapshot_files(
        warehouse, str(tmp_path / "snapshots"), RUN_TIME, suffixes=["com.au"]
    )
    stored_df = warehouse.read(news.STORY_LISTINGS).select(
        "story_id", "title", "domain"
    )
    assert_same_rows(stored_df, [(1, None, "example.com.au")])
    assert_same_rows(warehouse.read(news.QUARANTINE).select("reason"), [["type"]])


def test_finds_ancestors_across_large_id_gaps_and_excludes_other_threads(spark):
    chain_ids = [5, 6, 10**6, 10**9, -7, 10**15]
    rows = [
        make_news_item(item_id, parent_id=parent_id)
        for item_id, parent_id in pairwise(chain_ids)
    ]
    rows += [make_news_item(chain_ids[-1], "story"), make_news_item(10**12, "story")]
    items_df = make_df(spark, rows, schemas.NEWS_ITEM)

    def get_item_and_ancestor_ids(item_id: int) -> set[int]:
        return {
            row.item_id
            for row in find_items_with_ancestors(
                items_df, spark.range(item_id, item_id + 1)
            ).collect()
        }

    assert get_item_and_ancestor_ids(5) >= set(chain_ids)
    assert get_item_and_ancestor_ids(10**12) == {10**12}


def test_rebuild_users_overwrites_table_and_counts_rejected_records(spark, warehouse):
    def rebuild(**creation_times) -> int:
        rows = [
            {
                "username": username,
                "unix_created": epoch_seconds,
                "fetched_at": RUN_TIME,
            }
            for username, epoch_seconds in creation_times.items()
        ]
        return news.rebuild_users(warehouse, make_df(spark, rows, schemas.NEWS_PROFILE))

    assert rebuild(ada=1, bob=None, eve=-1) == 2
    assert rebuild(zoe=1) == 0
    assert_same_rows(warehouse.read(news.USERS).select("username"), [["zoe"]])
