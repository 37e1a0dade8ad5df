"""Ingestion jobs for the news site's story listings, current stories, comments and users."""

from __future__ import annotations

import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourmill import schemas
from hourmill.functions.times import timestamp_literal
from hourmill.functions.urls import TWO_LABEL_SUFFIXES
from hourmill.jobs.upsert import upsert
from hourmill.operators.caching import cached
from hourmill.operators.ranking import latest_per_key
from hourmill.plans import news, snapshots
from hourmill.schemas import INT, STRING, build_struct
from hourmill.sources.files import iter_file_batches, list_files
from hourmill.sources.folders import Folder
from hourmill.sources.literals import create_empty_df
from hourmill.sources.warehouse import Table, Warehouse

logger = logging.getLogger(__name__)

STORY_LISTINGS = Table(
    "news_story_listings",
    schemas.STORY_LISTING,
    day="posting_date",
    day_of="posted_at",
    cluster_by=("author", "score"),
)
COMMENTS = Table(
    "news_comments",
    schemas.COMMENT,
    day="posting_date",
    day_of="posted_at",
    cluster_by=("story_id", "author"),
)
# Refetched stories were last fetched recently, so an upsert rewrites few partitions.
CURRENT_STORIES = Table(
    "news_stories",
    schemas.CURRENT_STORY,
    day="fetch_date",
    day_of="fetched_at",
    cluster_by=("story_id",),
)
USERS = Table("news_users", cluster_by=("username",))
QUARANTINE = Table(
    "news_quarantine",
    build_struct(
        file_name=STRING,
        list_name=STRING,
        list_position=INT,
        reason=STRING,
        raw_json=STRING,
    ),
)
LOADED_LISTS = Table(
    "news_loaded_lists", build_struct(file_name=STRING, list_name=STRING)
)

# Depth breaks ties within a listing in favour of the row whose story has been resolved.
_COMMENT_VERSION_COLUMNS = (*snapshots.LISTING_VERSION, "depth")


def ingest_snapshot_files(
    warehouse: Warehouse,
    folder_path: str,
    run_time: datetime,
    known_items: DataFrame | None = None,
    suffixes: Sequence[str] = TWO_LABEL_SUFFIXES,
) -> None:
    """Load stories and comments from all new snapshot files, and update the current stories."""
    folder = Folder(warehouse.spark, folder_path)
    list_counts = warehouse.read(LOADED_LISTS).groupBy("file_name").count()
    completed_files = list_counts.where(F.col("count") == len(snapshots.LIST_NAMES))
    for batch in iter_file_batches(folder, list_files(folder), completed_files):
        with cached(batch.documents()) as documents, warehouse.atomically():
            ingest_stories(warehouse, documents, run_time, suffixes)
            ingest_comments(warehouse, documents, run_time, known_items)
            merge_listed_stories(warehouse, documents)


def ingest_stories(
    warehouse: Warehouse,
    documents: DataFrame,
    run_time: datetime,
    suffixes: Sequence[str] = TWO_LABEL_SUFFIXES,
) -> None:
    """Append the story listings from the snapshots, skipping files that are already loaded.

    Args:
        suffixes: Two-label public suffixes, such as com.au, used to extract registered domains.
    """
    with _list_load_transaction(warehouse, documents, "stories") as items:
        warehouse.append(
            STORY_LISTINGS, stamped(snapshots.stories(items, suffixes), run_time)
        )


def ingest_comments(
    warehouse: Warehouse,
    documents: DataFrame,
    run_time: datetime,
    known_items: DataFrame | None = None,
) -> None:
    """Upsert the latest listing of each comment, linked to its story.

    Existing orphaned comments are linked to their story as soon as the missing parents arrive.

    Args:
        known_items: Additional fetched items used to resolve parent chains.
    """
    if known_items is None:
        known_items = create_empty_df(warehouse.spark, schemas.NEWS_ITEM)
    with _list_load_transaction(warehouse, documents, "comments") as items:
        incoming = stamped(snapshots.comments(items), run_time)
        existing = warehouse.read(COMMENTS)
        orphans = existing.where(F.isnull("story_id")).select(*incoming.columns)
        story_ids = snapshots.stories(items).select("story_id")
        positions = snapshots.resolve_comment_positions(
            unplaced=incoming.union(orphans),
            placed=existing.where(F.isnotnull("story_id")),
            story_ids=story_ids.union(
                warehouse.read(STORY_LISTINGS).select("story_id")
            ),
            known_items=known_items,
        )
        latest = latest_per_key(incoming, "comment_id", snapshots.LISTING_VERSION)
        resolved_orphans = orphans.join(
            positions.where(F.isnotnull("story_id")), "comment_id"
        )
        with cached(
            latest.join(positions, "comment_id").union(resolved_orphans)
        ) as changes:
            upsert(warehouse, COMMENTS, changes, "comment_id", _COMMENT_VERSION_COLUMNS)


def merge_listed_stories(warehouse: Warehouse, documents: DataFrame) -> DataFrame:
    """Upsert the current stories from snapshots and return the table with ``change_kind``."""
    listings = snapshots.stories(snapshots.parse_snapshot_items(documents))
    latest = latest_per_key(listings, "story_id", snapshots.LISTING_VERSION)
    before = warehouse.read(CURRENT_STORIES)
    merge_stories(warehouse, latest)
    return news.with_story_change_type(warehouse.read(CURRENT_STORIES), before)


def merge_stories(warehouse: Warehouse, stories: DataFrame) -> None:
    """Upsert stories, replacing an existing row only if ``fetched_at`` is strictly later."""
    with cached(stories.select(*schemas.CURRENT_STORY.names)) as changes:
        upsert(warehouse, CURRENT_STORIES, changes, "story_id", ["fetched_at"])


def rebuild_users(warehouse: Warehouse, profiles: DataFrame) -> int:
    """Rebuild the users table and return how many fetches were rejected for no creation time."""
    warehouse.replace(USERS, news.current_profiles(profiles))
    rejected_count = profiles.where(~news.has_creation_time()).count()
    logger.info("Rebuilt %s: %d fetches rejected", USERS.name, rejected_count)
    return rejected_count


def stamped(df: DataFrame, run_time: datetime) -> DataFrame:
    """Add the ``ingestion_timestamp`` and ``processed_at`` audit columns."""
    run_timestamp = timestamp_literal(run_time)
    return df.withColumns(
        {"ingestion_timestamp": run_timestamp, "processed_at": run_timestamp}
    )


@contextmanager
def _list_load_transaction(
    warehouse: Warehouse, documents: DataFrame, list_name: str
) -> Iterator[DataFrame]:
    """Yield items from files whose list is not yet loaded, and mark it as loaded on success."""
    list_name_col = F.lit(list_name).alias("list_name")
    with warehouse.atomically():
        loaded = warehouse.read(LOADED_LISTS)
        new_docs = documents.join(
            loaded.where(loaded.list_name == list_name), "file_name", "left_anti"
        )
        with cached(snapshots.parse_snapshot_items(new_docs)) as items:
            yield items
            invalid = snapshots.invalid_items(items)
            # Quarantine an entirely invalid file only once, with the first of its two lists.
            invalid_files = invalid.where(F.isnull("list_name")).join(
                loaded, "file_name", "left_anti"
            )
            invalid_items = invalid.where(F.col("list_name") == list_name)
            warehouse.append(
                QUARANTINE, invalid_files.union(invalid_items).hint("rebalance")
            )
        warehouse.append(
            LOADED_LISTS, new_docs.select("file_name", list_name_col).hint("rebalance")
        )
