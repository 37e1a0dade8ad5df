"""Warehouse table queries: lookups, retention, and the repository and user dimensions."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourmill.functions.times import timestamp_literal
from hourmill.jobs import maintenance, upsert
from hourmill.jobs.events import EVENTS
from hourmill.plans import activity, dimensions
from hourmill.queries.defaults import (
    FIRST_HOUR,
    REPORT_TIME,
    create_temp_warehouse,
    create_warehouse_with_events,
)
from hourmill.sources.inputs import read_input
from hourmill.sources.warehouse import Warehouse

MONTH_START = datetime(2026, 3, 1, tzinfo=UTC)
REPORT_DATE = REPORT_TIME.date()


def partitioned_event_lookup(
    spark: SparkSession,
    data_dir: str,
    event_type: str = "PushEvent",
    start: datetime = FIRST_HOUR,
    end: datetime = MONTH_START,
    repo_id: int | None = None,
    limit: int | None = None,
    excluded: Sequence[str] = (
        "payload_issue_labels",
        "etl_create_ts",
        "etl_create_id",
    ),
) -> DataFrame:
    """Write events partitioned by day and type, then look up one type within a time range."""
    events = create_warehouse_with_events(spark, data_dir).read(EVENTS)
    return activity.find_events(
        events, event_type, start, end, repo_id, limit, excluded
    )


def expire_event_partitions(
    spark: SparkSession,
    data_dir: str,
    today: date = REPORT_DATE,
    retention_days: int = 366,
) -> DataFrame:
    """Drop expired partitions from a copy of the event table and report the result per day."""
    return maintenance.drop_expired_partitions(
        create_warehouse_with_events(spark, data_dir), today, retention_days
    )


def upsert_repositories(
    spark: SparkSession, data_dir: str, changes_since: datetime = MONTH_START
) -> DataFrame:
    """Upsert repositories and return each with its change kind since ``changes_since``."""
    versions = read_input(spark, data_dir, "repo_versions")
    return _apply_initial_and_incremental(
        upsert.upsert_repositories, versions, changes_since
    )


def upsert_users(
    spark: SparkSession, data_dir: str, changes_since: datetime = MONTH_START
) -> DataFrame:
    """Upsert users and return each with its change kind since ``changes_since``."""
    versions = read_input(spark, data_dir, "user_versions")
    return _apply_initial_and_incremental(upsert.upsert_users, versions, changes_since)


def _apply_initial_and_incremental(
    upsert_fn: Callable[[Warehouse, DataFrame], DataFrame],
    versions: DataFrame,
    changes_since: datetime,
) -> DataFrame:
    warehouse = create_temp_warehouse(versions.sparkSession)
    is_incremental = F.col("last_updated") >= timestamp_literal(changes_since)
    upsert_fn(warehouse, versions.where(~is_incremental))
    return upsert_fn(warehouse, versions.where(is_incremental))


def events_with_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each event with the current attributes of its repository and actor."""
    return dimensions.enrich_events(
        read_input(spark, data_dir, "activity_events"),
        dimensions.current_repositories(read_input(spark, data_dir, "repo_versions")),
        dimensions.current_users(read_input(spark, data_dir, "user_versions")),
    )


def language_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate activity by day and programming language."""
    return dimensions.daily_language_activity(
        read_input(spark, data_dir, "activity_events"),
        dimensions.current_repositories(read_input(spark, data_dir, "repo_versions")),
    )
