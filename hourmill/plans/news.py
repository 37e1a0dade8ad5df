"""Transformations for repeatedly fetched snapshots of a news site's stories, comments and users."""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourmill.functions.times import (
    SECONDS_PER_HOUR,
    as_utc,
    from_unix_seconds,
    tumbling_window_start,
    utc_date,
)
from hourmill.functions.urls import TWO_LABEL_SUFFIXES, registered_domain
from hourmill.operators.joins import filter_by_keys
from hourmill.operators.ranking import (
    desc_with_tie_breakers,
    latest_per_key,
    top_n,
    top_per_group,
)
from hourmill.schemas import CURRENT_STORY

# Item types that start a discussion thread.
STORY_TYPES = ("story", "job", "poll")


def is_story() -> Column:
    """Return whether an item's type is in ``STORY_TYPES``."""
    return F.col("item_type").isin(*STORY_TYPES)


def is_comment() -> Column:
    """Return whether an item is a comment."""
    return F.col("item_type") == "comment"


def _posted_at() -> Column:
    return from_unix_seconds(F.col("unix_time"))


def current_items(snapshots: DataFrame) -> DataFrame:
    """Return the latest snapshot of each item."""
    return latest_per_key(snapshots, "item_id", ["fetched_at"])


def select_stories(items: DataFrame) -> DataFrame:
    """Filter items to stories and select the ``CURRENT_STORY`` columns."""
    renames = {"item_id": "story_id", "item_type": "story_type"}
    return (
        items.where(is_story()).withColumnsRenamed(renames).select(*CURRENT_STORY.names)
    )


def to_stories(
    items: DataFrame, suffixes: Sequence[str] = TWO_LABEL_SUFFIXES
) -> DataFrame:
    """Filter to stories, add posting time and domain, and use the story listing column names."""
    renames = {
        "item_id": "story_id",
        "item_type": "story_type",
        "item_text": "story_text",
    }
    derived_cols = {
        "posted_at": _posted_at(),
        "domain": registered_domain("url", suffixes),
    }
    return items.where(is_story()).withColumns(derived_cols).withColumnsRenamed(renames)


def to_comments(items: DataFrame) -> DataFrame:
    """Filter to comments, add posting time, and use the comment listing column names."""
    renames = {"item_id": "comment_id", "item_text": "comment_text"}
    comments = items.where(is_comment()).withColumn("posted_at", _posted_at())
    return comments.withColumnsRenamed(renames)


def with_story_change_type(after: DataFrame, before: DataFrame) -> DataFrame:
    """Label each current story as inserted, updated or unchanged by a merge."""
    previous = before.select("story_id", F.col("fetched_at").alias("fetched_before"))
    change_type = (
        F.when(F.isnull("fetched_before"), "inserted")
        .when(F.col("fetched_at") > F.col("fetched_before"), "updated")
        .otherwise("unchanged")
    )
    joined = after.join(previous, "story_id", "left")
    return joined.select(*CURRENT_STORY.names, change_type.alias("change_kind"))


def top_scoring_stories(
    snapshots: DataFrame,
    end_time: datetime,
    lookback: timedelta = timedelta(hours=24),
    limit: int = 100,
) -> DataFrame:
    """Return the top-scoring stories posted in the lookback window, using the latest snapshots."""
    start_epoch, end_epoch = (
        as_utc(bound).timestamp() for bound in (end_time - lookback, end_time)
    )
    is_recent = is_story() & F.col("unix_time").between(
        math.ceil(start_epoch), math.floor(end_epoch)
    )
    recent_items = current_items(
        filter_by_keys(snapshots, snapshots.where(is_recent), "item_id")
    ).where(is_recent)
    stories = recent_items.select(
        F.col("item_id").alias("story_id"),
        "title",
        "url",
        "score",
        F.col("descendants").alias("comment_count"),
        tumbling_window_start(_posted_at(), SECONDS_PER_HOUR).alias("hour"),
    )
    return top_n(stories, desc_with_tie_breakers("score", "story_id"), limit)


def most_active_commenters(items: DataFrame, limit: int = 100) -> DataFrame:
    """Return each day's top authors by comment count, with their average comment length."""
    author_stats = (
        items.where(is_comment() & _posted_at().isNotNull())
        .groupBy(utc_date(_posted_at()).alias("day"), F.col("author").alias("username"))
        .agg(
            F.count("*").alias("comment_count"),
            F.avg(F.length("item_text")).alias("avg_comment_length"),
        )
    )
    return top_per_group(
        author_stats, "day", desc_with_tie_breakers("comment_count", "username"), limit
    )


def most_linked_domains(
    items: DataFrame, suffixes: Sequence[str] = TWO_LABEL_SUFFIXES, limit: int = 50
) -> DataFrame:
    """Return each day's top registered domains by story count, with their average score."""
    domain_stats = (
        items.where(is_story() & F.isnotnull("url") & _posted_at().isNotNull())
        .groupBy(
            utc_date(_posted_at()).alias("day"),
            registered_domain("url", suffixes).alias("domain"),
        )
        .agg(F.count("*").alias("story_count"), F.avg("score").alias("avg_score"))
    )
    return top_per_group(
        domain_stats, "day", desc_with_tie_breakers("story_count", "domain"), limit
    )


def has_creation_time() -> Column:
    """Return whether a profile has an account creation time, as every valid profile does."""
    return from_unix_seconds(F.col("unix_created")).isNotNull()


def current_profiles(snapshots: DataFrame) -> DataFrame:
    """Return each user's latest profile, ignoring snapshots without a creation time."""
    submitted = F.coalesce("submitted", F.array())
    return latest_per_key(
        snapshots.where(has_creation_time()), "username", ["fetched_at"]
    ).select(
        "username",
        F.timestamp_seconds("unix_created").alias("created"),
        "karma",
        "about",
        submitted.alias("submitted"),
        F.size(submitted).cast("bigint").alias("submitted_count"),
        F.col("fetched_at").alias("last_updated"),
    )
