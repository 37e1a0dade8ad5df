"""Tests for upserting stories and threaded comments from snapshots. All items are synthetic."""

from __future__ import annotations

import pytest
from pyspark.errors import StreamingQueryException

from hourmill.jobs import discussions
from hourmill.schemas import NEWS_ITEM
from hourmill.sources.files import iter_file_batches, list_files
from hourmill.sources.folders import Folder
from hourmill.sources.warehouse import FOLDER_COLUMN
from hourmill.streaming.arrivals import merge_arriving_snapshots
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
SITE = discussions.SiteConfig(suffixes=["com.au"])


@pytest.fixture
def arrive(warehouse, tmp_path):
    """Provide a function that writes named snapshot files and runs the stream to completion."""

    def ingest_snapshots(**snapshots: str) -> None:
        for name, text in snapshots.items():
            write_file(tmp_path / f"snapshots/{name}.json", text)
        folder = str(tmp_path / "snapshots")
        merge_arriving_snapshots(warehouse, folder, SITE, RUN_TIME).awaitTermination()

    return ingest_snapshots


def test_late_and_changed_parents_update_only_affected_comments(
    spark, warehouse, arrive
):
    parents = {10: 1, 11: 10, 12: 11, 21: 20, 31: 3, 40: 41, 41: 40, 51: 5}
    items = [
        make_news_item(item_id, parent_id=parent_id)
        for item_id, parent_id in parents.items()
    ]
    items += [make_news_item(story_id, "story") for story_id in (1, 2, 5, 6)]
    items += [make_news_item(61, parent_id=6, unix_time=0)]
    discussions.import_items(
        warehouse, make_df(spark, items, NEWS_ITEM), SITE, RUN_TIME
    )

    def get_unaffected_folder() -> str:
        return (
            warehouse.read_located(SITE.comments)
            .where("comment_id = 61")
            .first()[FOLDER_COLUMN]
        )

    original_folder = get_unaffected_folder()
    changes = [
        listed(10, parent=2, by="renamed"),
        listed(20, parent=12),
        listed(40, parent=1),
    ]
    arrive(late=make_snapshot([listed(3)], [*changes, listed(5, parent=1)]))
    expected = [
        (10, 2, 1, None),
        (11, 2, 2, "renamed"),
        (12, 2, 3, "user11"),
        (20, 2, 4, "user12"),
        (21, 2, 5, "user20"),
        (31, 3, 1, None),
        (40, 1, 1, None),
        (41, 1, 2, "user40"),
        (5, 1, 1, None),
        (51, 1, 2, "user5"),
        (61, 6, 1, None),
    ]
    comments_df = warehouse.read(SITE.comments)
    assert_same_rows(
        comments_df.select("comment_id", "story_id", "depth", "parent_author"), expected
    )
    assert get_unaffected_folder() == original_folder


def test_version_precedence_is_unaffected_by_arrival_order_failures_and_replays(
    spark, warehouse, arrive, stop_at, tmp_path
):
    existing_items = [make_news_item(1, "story", fetched="03-07 10:00", score=1)]
    discussions.import_items(
        warehouse, make_df(spark, existing_items, NEWS_ITEM), SITE, RUN_TIME
    )
    url = "https://www.example.com.au/"
    preferred_snapshot = make_snapshot(
        [listed(1, score=9), listed(2, score=9, url=url)], [listed(10, parent=1)]
    )

    stop_at(SITE.comments)
    with pytest.raises(StreamingQueryException):
        arrive(b=preferred_snapshot, cut="{")
    assert warehouse.read(SITE.stories).count() == 1
    arrive(a=make_snapshot([listed(2, score=3)], [listed(10, parent=2), listed(None)]))

    rows = discussions.read_current_items(warehouse, SITE)
    expected = [(1, 1, None, None), (2, 9, "example.com.au", None), (10, None, None, 1)]
    assert_same_rows(rows.select("item_id", "score", "domain", "story_id"), expected)
    tables = SITE.stories, SITE.comments, discussions.QUARANTINE
    before_replay = [warehouse.read(table).toArrow() for table in tables]
    assert sorted(before_replay[-1]["reason"].to_pylist()) == ["id", "malformed"]

    folder = Folder(spark, str(tmp_path / "snapshots"))
    (full_batch,) = iter_file_batches(folder, list_files(folder))
    discussions.merge_snapshots(warehouse, full_batch, SITE, parse_utc("03-12 01:00"))
    for table, rows in zip(tables, before_replay, strict=True):
        assert_same_rows(warehouse.read(table), rows)
