"""Analytics reports on flattened and raw events."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from hourmill.plans import activity, event_shapes, marts
from hourmill.queries.defaults import REPORT_TIME, RUN_TIME
from hourmill.sources.inputs import read_input


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "activity_events")


def hourly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events, distinct actors and distinct repositories per hour."""
    return activity.totals_per_hour(_events(spark, data_dir))


def hourly_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events by hour of day and event type."""
    return activity.activity_heatmap(_events(spark, data_dir))


def approx_users_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate distinct user count per event type."""
    return activity.users_per_type(_events(spark, data_dir))


def event_type_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events, distinct repositories and distinct actors per event type over all time."""
    return activity.type_summary(_events(spark, data_dir))


def event_type_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event type's share of daily events."""
    return activity.daily_type_shares(_events(spark, data_dir))


def top_repos_last_day(
    spark: SparkSession, data_dir: str, report_time: datetime = REPORT_TIME
) -> DataFrame:
    """Return the 100 most active repositories in the last 24 hours."""
    return activity.most_active_repos(
        _events(spark, data_dir), report_time - timedelta(hours=24)
    )


def most_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most active users per day."""
    return activity.most_active_users(_events(spark, data_dir))


def push_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 repositories by push count per day."""
    return activity.most_pushed_repos(_events(spark, data_dir))


def repo_event_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct event types per repository."""
    return activity.types_per_repo(_events(spark, data_dir))


def issue_label_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return usage statistics per issue label from deduplicated events."""
    return activity.label_usage(marts.deduplicate(_events(spark, data_dir)))


def previous_event_per_actor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event with the timestamp of the same actor's previous event."""
    return activity.with_previous_event(_events(spark, data_dir))


def recent_events(
    spark: SparkSession,
    data_dir: str,
    event_types: Sequence[str] = ("PushEvent", "PullRequestEvent"),
    since: datetime = datetime(2025, 1, 1, tzinfo=UTC),
) -> DataFrame:
    """Return the 1,000 most recent events of the given types."""
    return activity.latest_events(_events(spark, data_dir), event_types, since)


def pr_merge_rate(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return the top 50 repositories by share of merged pull request events in the last 30 days."""
    since = run_time.date() - timedelta(days=30)
    return event_shapes.merge_rates(read_input(spark, data_dir, "archive_lines"), since)


def largest_pushes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 pushes per day by number of commits in the payload."""
    return event_shapes.largest_pushes(read_input(spark, data_dir, "archive_lines"))


def push_commit_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode raw push events into one row per commit in the payload."""
    return event_shapes.explode_push_commits(
        read_input(spark, data_dir, "archive_lines")
    )
