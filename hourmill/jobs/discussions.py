"""Maintain the news site's current stories and comments, linking each comment to its story.

The contents of both tables depend only on the set of merged snapshots, regardless of ordering,
batching or duplicate deliveries.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourmill import schemas
from hourmill.functions.times import timestamp_literal
from hourmill.functions.urls import TWO_LABEL_SUFFIXES
from hourmill.jobs import news
from hourmill.jobs.upsert import replace_rows_by_key, upsert
from hourmill.operators.caching import cached
from hourmill.operators.joins import filter_by_keys, disable_broadcast
from hourmill.operators.ranking import latest_per_key
from hourmill.plans import snapshots
from hourmill.plans.news import to_comments, to_stories, current_items
from hourmill.plans.threads import POSITION_COLUMNS, resolve_thread_positions
from hourmill.schemas import BOOLEAN, LONG
from hourmill.sources.files import FileBatch
from hourmill.sources.folders import materialize, scratch_scope
from hourmill.sources.warehouse import Table, Warehouse

STORIES = replace(
    news.STORY_LISTINGS,
    name="stories",
    columns=schemas.extend_schema(schemas.STORY_LISTING, is_imported=BOOLEAN),
    cluster_by=("story_id",),
)
COMMENTS = replace(
    news.COMMENTS,
    name="comments",
    columns=schemas.extend_schema(schemas.COMMENT, is_imported=BOOLEAN, thread_id=LONG),
    cluster_by=("thread_id", "comment_id"),
)
QUARANTINE = replace(news.QUARANTINE, name="snapshot_quarantine")

# A listing supersedes an imported item only if it was fetched strictly later.
_VERSION_COLUMNS = ("fetched_at", "is_imported", "file_name", "list_position")


@dataclass(frozen=True)
class SiteConfig:
    """A site's story and comment tables, and the two-label suffixes used to extract domains."""

    stories: Table = STORIES
    comments: Table = COMMENTS
    suffixes: Sequence[str] = TWO_LABEL_SUFFIXES


def import_items(
    warehouse: Warehouse, fetches: DataFrame, site: SiteConfig, run_time: datetime
) -> None:
    """Merge each item's latest fetch, e.g. to backfill history from before the first snapshot."""
    with cached(current_items(fetches)) as items:
        import_flag = {"is_imported": F.lit(True)}
        stories = to_stories(items, site.suffixes).withColumns(import_flag)
        _merge_items(
            warehouse,
            stories,
            to_comments(items).withColumns(import_flag),
            site,
            run_time,
        )


def merge_snapshots(
    warehouse: Warehouse, batch: FileBatch, site: SiteConfig, run_time: datetime
) -> None:
    """Merge a batch of snapshot files, quarantining unreadable files and invalid items."""

    def quarantine(files: FileBatch, rows: DataFrame) -> None:
        replace_rows_by_key(warehouse, QUARANTINE, files.names(), "file_name", rows)

    def merge(readable: FileBatch) -> None:
        with cached(
            snapshots.parse_snapshot_items(readable.documents())
        ) as items, warehouse.atomically():
            quarantine(readable, snapshots.invalid_items(items).hint("rebalance"))
            stories = snapshots.stories(items, site.suffixes)
            _merge_items(warehouse, stories, snapshots.comments(items), site, run_time)

    if (unreadable := batch.process(merge)).files:
        quarantine(
            unreadable, unreadable.names().withColumn("reason", F.lit("unreadable"))
        )


def read_current_items(warehouse: Warehouse, site: SiteConfig) -> DataFrame:
    """Return the union of the story and comment tables, limited to their main columns."""
    common_columns = "author", "posted_at", "fetched_at"
    with warehouse.atomically():
        stories = warehouse.read(site.stories).selectExpr(
            "'stories' AS table_name",
            "story_id AS item_id",
            *common_columns,
            "score",
            "domain",
        )
        comments = warehouse.read(site.comments).selectExpr(
            "'comments' AS table_name",
            "comment_id AS item_id",
            *common_columns,
            "parent_id",
            "story_id",
            "depth",
            "parent_author",
        )
    return stories.unionByName(comments, allowMissingColumns=True)


@scratch_scope()
def _merge_items(
    warehouse: Warehouse,
    stories: DataFrame,
    comments: DataFrame,
    site: SiteConfig,
    run_time: datetime,
) -> None:
    def prepare_updates(rows: DataFrame, table: Table, key: str) -> DataFrame:
        conformed = news.stamped(rows, run_time).to(table.columns)
        return materialize(latest_per_key(conformed, key, _VERSION_COLUMNS))

    stories = prepare_updates(stories, site.stories, "story_id")
    comments = prepare_updates(comments, site.comments, "comment_id")
    with warehouse.atomically():
        upsert(warehouse, site.stories, stories, "story_id", _VERSION_COLUMNS)
        story_ids = warehouse.read(site.stories).select("story_id")
        if not warehouse.has_rows(site.comments):
            warehouse.append(
                site.comments,
                _with_thread_positions(
                    comments, resolve_thread_positions(comments, story_ids)
                ),
            )
            return
        existing = warehouse.read(site.comments)
        affected = _get_affected_threads(existing, stories, comments)
        position_updates = materialize(
            _compute_thread_positions(affected, comments, story_ids)
        )
        rows = _with_thread_positions(
            _get_latest_comments(
                filter_by_keys(existing, position_updates, "comment_id"), comments
            ),
            position_updates,
        )
        rows = rows.withColumn("processed_at", timestamp_literal(run_time))
        replace_rows_by_key(
            warehouse,
            site.comments,
            position_updates.select("comment_id"),
            "comment_id",
            rows,
        )


def _get_affected_threads(
    existing: DataFrame, stories: DataFrame, comments: DataFrame
) -> DataFrame:
    """Return the existing comments, without text, in threads affected by the incoming items.

    A thread is affected if an incoming item belongs to it, replies to it or is its ancestor.
    No other comment can change position, so the rest of the history is not shuffled.
    """
    ids = comments.select(
        F.explode(F.array("comment_id", "parent_id")).alias("comment_id")
    )
    matched_threads = filter_by_keys(
        existing.select("comment_id", "thread_id"), ids, "comment_id"
    ).select("thread_id")
    thread_ids = materialize(
        matched_threads.union(ids).union(stories.select("story_id")).distinct()
    )
    links = existing.select(
        "comment_id", "parent_id", "author", *_VERSION_COLUMNS, *POSITION_COLUMNS
    )
    return filter_by_keys(links, thread_ids, "thread_id")


def _compute_thread_positions(
    affected: DataFrame, incoming: DataFrame, story_ids: DataFrame
) -> DataFrame:
    """Return thread positions for comments that are new, updated or have changed position."""
    latest = materialize(
        _get_latest_comments(affected, incoming.select(affected.columns))
    )
    parents = latest.select(F.col("parent_id").alias("story_id"))
    positions = resolve_thread_positions(
        latest, filter_by_keys(story_ids, parents, "story_id")
    )
    position = F.struct(*POSITION_COLUMNS)
    previous_positions = latest.select("comment_id", position.alias("before"))
    joined = positions.join(disable_broadcast(previous_positions), "comment_id")
    return joined.where(~position.eqNullSafe(F.col("before"))).drop("before")


def _get_latest_comments(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    # Only existing comments have a thread_id, so they take precedence when versions tie.
    combined = existing.unionByName(incoming, allowMissingColumns=True)
    return latest_per_key(combined, "comment_id", [*_VERSION_COLUMNS, "thread_id"])


def _with_thread_positions(comments: DataFrame, positions: DataFrame) -> DataFrame:
    return comments.drop(*POSITION_COLUMNS).join(
        disable_broadcast(positions), "comment_id"
    )
