"""News site queries: snapshot ingestion, comment threads and rankings."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from hourmill.functions.urls import TWO_LABEL_SUFFIXES
from hourmill.jobs import discussions
from hourmill.jobs import news as stored
from hourmill.plans import news, snapshots, threads
from hourmill.queries.defaults import (
    REPORT_TIME,
    RUN_TIME,
    create_temp_warehouse,
    create_snapshot_folder,
)
from hourmill.sources.inputs import read_input
from hourmill.streaming.arrivals import merge_arriving_snapshots

_BOOKKEEPING = ("ingestion_timestamp", "processed_at", "posting_date")


def _read_current_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return news.current_items(read_input(spark, data_dir, "news_items"))


def _read_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "news_snapshots")


def news_story_ingest(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = RUN_TIME,
    suffixes: Sequence[str] = TWO_LABEL_SUFFIXES,
) -> DataFrame:
    """Ingest stories from the snapshot files and return the stored rows."""
    warehouse = create_temp_warehouse(spark)
    stored.ingest_stories(
        warehouse, _read_snapshots(spark, data_dir), run_time, suffixes
    )
    return warehouse.read(stored.STORY_LISTINGS).drop(*_BOOKKEEPING)


def news_comment_ingest(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Ingest comments from the snapshot files and return them with their story IDs."""
    warehouse = create_temp_warehouse(spark)
    known_items = read_input(spark, data_dir, "news_items")
    stored.ingest_comments(
        warehouse, _read_snapshots(spark, data_dir), run_time, known_items
    )
    return warehouse.read(stored.COMMENTS).drop(
        "file_name", "list_position", *_BOOKKEEPING
    )


def news_snapshot_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return invalid snapshot files and items with their rejection reasons."""
    return snapshots.invalid_items(
        snapshots.parse_snapshot_items(_read_snapshots(spark, data_dir))
    ).drop("raw_json")


def news_user_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the users table from the fetched profiles and return it."""
    warehouse = create_temp_warehouse(spark)
    stored.rebuild_users(warehouse, read_input(spark, data_dir, "news_profiles"))
    return warehouse.read(stored.USERS)


def merge_news_stories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert stories from the snapshot files and return each current story with its change kind."""
    warehouse = create_temp_warehouse(spark)
    warehouse.append(
        stored.CURRENT_STORIES,
        news.select_stories(_read_current_items(spark, data_dir)),
    )
    return stored.merge_listed_stories(warehouse, _read_snapshots(spark, data_dir))


def news_to_warehouse(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = RUN_TIME,
    suffixes: Sequence[str] = ("co.uk", "com.au", "co.test"),
) -> DataFrame:
    """Merge streamed snapshot files into the existing items and return the stories and comments."""
    warehouse = create_temp_warehouse(spark)
    site_config = discussions.SiteConfig(suffixes=suffixes)
    discussions.import_items(
        warehouse, read_input(spark, data_dir, "news_items"), site_config, run_time
    )
    snapshot_folder = create_snapshot_folder(spark, data_dir)
    merge_arriving_snapshots(
        warehouse, snapshot_folder.path, site_config, run_time
    ).awaitTermination()
    return discussions.read_current_items(warehouse, site_config)


def comment_thread_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the story ID, thread depth and parent author of each comment."""
    return threads.with_comment_positions(_read_current_items(spark, data_dir))


def comment_tree_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the reply tree under each root comment, numbering rows by depth and then time."""
    return threads.flatten_reply_trees(_read_current_items(spark, data_dir))


def story_thread_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return thread statistics per story, along with the comment count reported by the site."""
    return threads.discussion_sizes(_read_current_items(spark, data_dir))


def top_stories(
    spark: SparkSession, data_dir: str, report_time: datetime = REPORT_TIME
) -> DataFrame:
    """Return the 100 highest-scoring stories posted in the 24 hours up to ``report_time``."""
    return news.top_scoring_stories(
        read_input(spark, data_dir, "news_items"), report_time
    )


def top_commenters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most active commenters per day."""
    return news.most_active_commenters(_read_current_items(spark, data_dir))


def domain_distribution(
    spark: SparkSession, data_dir: str, suffixes: Sequence[str] = TWO_LABEL_SUFFIXES
) -> DataFrame:
    """Return the 50 most linked domains per day."""
    return news.most_linked_domains(_read_current_items(spark, data_dir), suffixes)
