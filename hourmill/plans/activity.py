"""Analytical reports and lookups on flat events."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hourmill.functions.measures import estimate_distinct, event_type_list
from hourmill.functions.times import (
    SECONDS_PER_DAY,
    as_utc,
    timestamp_literal,
    utc_hour_of_day,
)
from hourmill.operators.ranking import desc_with_tie_breakers, top_n, top_per_group
from hourmill.operators.sequences import with_lag
from hourmill.plans.marts import event_day, event_hour

# Gives a standard error of 0.8%, which is affordable with only one sketch per event type.
_HIGH_PRECISION_SKETCH_BITS = 14


def between(
    events: DataFrame, start: datetime | None, end: datetime | None = None
) -> DataFrame:
    """Filter events to the range from ``start`` (inclusive) to ``end`` (exclusive).

    Spark cannot infer that a stored table's ``event_date`` is derived from ``created_at``, so
    both columns are filtered to enable partition pruning.
    """
    is_partitioned = "event_date" in events.columns
    if start:
        events = events.where(F.col("created_at") >= timestamp_literal(start))
        if is_partitioned:
            events = events.where(F.col("event_date") >= F.lit(as_utc(start).date()))
    if end:
        events = events.where(F.col("created_at") < timestamp_literal(end))
        if is_partitioned:
            last_day = (as_utc(end) - timedelta.resolution).date()
            events = events.where(F.col("event_date") <= F.lit(last_day))
    return events


def filter_by_days(events: DataFrame, unix_days: Iterable[int]) -> DataFrame:
    """Filter events to the given UTC epoch days, pruning partitions as in :func:`between`."""
    days = [F.lit(day) for day in sorted(unix_days)]
    created_at = F.col("created_at")

    def to_day_start(day: Column) -> Column:
        return F.timestamp_seconds(day.cast("long") * SECONDS_PER_DAY)

    if "event_date" in events.columns:
        partition_filter = F.col("event_date").isin(
            [F.date_from_unix_date(day) for day in days]
        )
        events = events.where(partition_filter | F.isnull("event_date"))
    day_filters = (
        (created_at >= to_day_start(day)) & (created_at < to_day_start(day + 1))
        for day in days
    )
    return events.where(reduce(or_, day_filters, F.lit(False)))


def find_events(
    events: DataFrame,
    event_type: str,
    start: datetime,
    end: datetime,
    repo_id: int | None = None,
    limit: int | None = None,
    excluded: Sequence[str] = (),
) -> DataFrame:
    """Find events by type and time range. Values are bound as literals, never as query text.

    Args:
        repo_id: Keep only this repository's events.
        limit: Maximum number of events to return, newest first.
        excluded: Columns to drop.
    """
    matching = between(events, start, end).where(
        F.col("event_type") == F.lit(event_type)
    )
    if repo_id is not None:
        matching = matching.where(F.col("repo_id") == F.lit(repo_id))
    if limit is not None:
        matching = matching.orderBy(
            *desc_with_tie_breakers("created_at", "event_id")
        ).limit(limit)
    return matching.drop("event_date", *excluded)


def latest_events(
    events: DataFrame, event_types: Sequence[str], since: datetime, limit: int = 1000
) -> DataFrame:
    """Return the latest events of the given types."""
    matching = between(events, since).where(F.col("event_type").isin(*event_types))
    projected = matching.select("event_id", "event_type", "actor_login", "created_at")
    return top_n(
        projected,
        desc_with_tie_breakers("created_at", "event_id", "event_type", "actor_login"),
        limit,
    )


def _drop_null_timestamps(events: DataFrame) -> DataFrame:
    return events.where(F.isnotnull("created_at"))


def totals_per_hour(events: DataFrame) -> DataFrame:
    """Count events, distinct actors and distinct repositories per hour, across all event types."""
    return (
        _drop_null_timestamps(events)
        .groupBy(event_hour())
        .agg(
            F.count("*").alias("total_events"),
            F.count_distinct("actor_id").alias("distinct_actors"),
            F.count_distinct("repo_id").alias("distinct_repos"),
        )
    )


def activity_heatmap(events: DataFrame) -> DataFrame:
    """Count events by UTC hour of day and event type."""
    return (
        _drop_null_timestamps(events)
        .groupBy(utc_hour_of_day("created_at").alias("hour_of_day"), "event_type")
        .agg(F.count("*").alias("event_count"))
    )


def users_per_type(events: DataFrame) -> DataFrame:
    """Return the event count and approximate distinct login count per event type."""
    return events.groupBy("event_type").agg(
        F.count("*").alias("event_count"),
        estimate_distinct("actor_login", _HIGH_PRECISION_SKETCH_BITS).alias(
            "unique_users"
        ),
    )


def type_summary(events: DataFrame) -> DataFrame:
    """Return exact counts of events, distinct repositories and distinct actors per event type."""
    return events.groupBy("event_type").agg(
        F.count("*").alias("event_count"),
        F.count_distinct("repo_id").alias("unique_repos"),
        F.count_distinct("actor_id").alias("unique_actors"),
    )


def daily_type_shares(events: DataFrame) -> DataFrame:
    """Return each type's percentage of daily events, with distinct repository and actor counts."""
    counts = events.groupBy(event_day(), "event_type").agg(
        F.count("*").alias("event_count"),
        F.count_distinct("repo_id").alias("unique_repos"),
        F.count_distinct("actor_id").alias("unique_actors"),
    )
    day_total = F.sum("event_count").over(Window.partitionBy("day"))
    return counts.select(
        "day",
        "event_type",
        "event_count",
        (100 * F.col("event_count") / day_total).alias("percentage"),
        "unique_repos",
        "unique_actors",
    )


def most_active_repos(
    events: DataFrame, since: datetime, limit: int = 100
) -> DataFrame:
    """Return the top repositories by number of events at or after ``since``."""
    repo_stats = (
        between(events, since)
        .groupBy("repo_name")
        .agg(
            F.count("*").alias("event_count"),
            F.count_distinct("actor_id").alias("unique_contributors"),
            event_type_list().alias("event_types"),
        )
    )
    return top_n(repo_stats, desc_with_tie_breakers("event_count", "repo_name"), limit)


def most_active_users(events: DataFrame, limit: int = 100) -> DataFrame:
    """Return each day's top logins by event count."""
    user_stats = (
        _drop_null_timestamps(events)
        .groupBy(event_day(), "actor_login")
        .agg(
            F.count("*").alias("total_events"),
            F.count_distinct("repo_id").alias("unique_repos"),
            event_type_list().alias("event_types"),
        )
    )
    return top_per_group(
        user_stats, "day", desc_with_tie_breakers("total_events", "actor_login"), limit
    )


def most_pushed_repos(events: DataFrame, limit: int = 50) -> DataFrame:
    """Return each day's top repositories by push count, with average and maximum push size."""
    push_stats = (
        _drop_null_timestamps(events)
        .where(F.col("event_type") == "PushEvent")
        .groupBy(event_day(), "repo_name")
        .agg(
            F.avg("payload_size").alias("avg_commits_per_push"),
            F.max("payload_size").alias("max_commits_in_single_push"),
            F.count("*").alias("total_pushes"),
        )
    )
    return top_per_group(
        push_stats, "day", desc_with_tie_breakers("total_pushes", "repo_name"), limit
    )


def types_per_repo(events: DataFrame) -> DataFrame:
    """List the distinct event types for each repository."""
    return events.groupBy("repo_id").agg(event_type_list().alias("event_types"))


def label_usage(unique_events: DataFrame) -> DataFrame:
    """Return event and repository counts per issue label, with first and last seen times."""
    label_names = F.array_distinct("payload_issue_labels.name")
    return (
        unique_events.select(
            "repo_id", "created_at", F.explode(label_names).alias("label_name")
        )
        .where(F.isnotnull("label_name"))
        .groupBy("label_name")
        .agg(
            F.count("*").alias("event_count"),
            F.count_distinct("repo_id").alias("repo_count"),
            F.min("created_at").alias("first_seen"),
            F.max("created_at").alias("last_seen"),
        )
    )


def with_previous_event(events: DataFrame) -> DataFrame:
    """Return each event with ``prev_event``, the timestamp of the same login's previous event."""
    return with_lag(
        events.select("event_id", "event_type", "actor_login", "created_at"),
        name="prev_event",
        value="created_at",
        group=["actor_login"],
        tie_breakers=["event_id", "event_type"],
    )
