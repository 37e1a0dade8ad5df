"""Tables maintained incrementally from streaming DataFrames.

None of these streams uses a watermark, because events arrive days late and must still be counted.
State is therefore stored in the day-partitioned table itself rather than in memory. Each batch
reads and rewrites only the affected partitions, and retention applies as for any other table.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from hourmill.functions.measures import distinct_sketch
from hourmill.jobs.marts import DEDUPLICATED_EVENTS, absorb_events
from hourmill.jobs.news import CURRENT_STORIES, merge_stories
from hourmill.operators.caching import cached
from hourmill.operators.summaries import merge_summaries, with_sketch_estimates
from hourmill.plans import logs, marts, news
from hourmill.schemas import (
    BINARY,
    DATE,
    BOOLEAN,
    LONG,
    STRING,
    TIMESTAMP,
    build_struct,
)
from hourmill.sources.warehouse import Table, Warehouse
from hourmill.streaming.runner import make_exactly_once_handler, start_stream

LIVE_HOURLY_ACTIVITY = Table(
    "live_hourly_activity",
    build_struct(
        hour=TIMESTAMP,
        event_type=STRING,
        event_count=LONG,
        unique_actors=BINARY,
        unique_repos=BINARY,
        total_commits=LONG,
        distinct_commits=LONG,
    ),
    day="day",
    day_of="hour",
)
LIVE_REPO_DAILY_STATS = Table(
    "live_repo_daily_stats",
    build_struct(
        day=DATE,
        repo_name=STRING,
        total_events=LONG,
        pushes=LONG,
        issues=LONG,
        pull_requests=LONG,
        stars=LONG,
        forks=LONG,
        unique_contributors=BINARY,
    ),
    day="day",
    cluster_by=("repo_name",),
)
JOB_FAILURES = Table(
    "job_failures",
    build_struct(insert_id=STRING, logged_at=TIMESTAMP, job_name=STRING),
    day="day",
    day_of="logged_at",
)
FAILURE_ALERTS = Table(
    "job_failure_alerts",
    build_struct(
        window_start=TIMESTAMP, job_name=STRING, failure_count=LONG, is_alert=BOOLEAN
    ),
    day="day",
    day_of="window_start",
)

_SUMMARISED_COLUMNS = ("created_at", "event_type", "actor_login", "repo_name")


def _start_table_stream(
    warehouse: Warehouse,
    table: Table,
    df: DataFrame,
    process_batch: Callable[[DataFrame], object],
    every: timedelta | None,
) -> StreamingQuery:
    name = f"stream_{table.name}"
    return start_stream(
        warehouse,
        name,
        df,
        make_exactly_once_handler(warehouse, name, process_batch),
        every,
    )


def keep_unique_events(
    warehouse: Warehouse, events: DataFrame, every: timedelta | None = None
) -> StreamingQuery:
    """Deduplicate events, keeping the most recently loaded record however late it arrives."""
    process_batch = partial(absorb_events, warehouse)
    return _start_table_stream(
        warehouse, DEDUPLICATED_EVENTS, marts.identified(events), process_batch, every
    )


def keep_current_stories(
    warehouse: Warehouse, fetches: DataFrame, every: timedelta | None = None
) -> StreamingQuery:
    """Upsert the most recently fetched version of each story."""
    process_batch = partial(merge_stories, warehouse)
    return _start_table_stream(
        warehouse, CURRENT_STORIES, news.select_stories(fetches), process_batch, every
    )


def keep_hourly_activity(
    warehouse: Warehouse, events: DataFrame, every: timedelta | None = None
) -> StreamingQuery:
    """Incrementally aggregate activity by hour and event type."""

    def process_batch(batch_df: DataFrame) -> None:
        summary_df = marts.hourly_activity(batch_df, distinct_sketch)
        _merge_into_summary(
            warehouse, LIVE_HOURLY_ACTIVITY, summary_df, ["hour", "event_type"]
        )

    projected_df = events.select(
        *_SUMMARISED_COLUMNS, "payload_size", "payload_distinct_size"
    )
    return _start_table_stream(
        warehouse, LIVE_HOURLY_ACTIVITY, projected_df, process_batch, every
    )


def read_hourly_activity(warehouse: Warehouse) -> DataFrame:
    """Read the :func:`keep_hourly_activity` output, estimating distinct actors and repositories."""
    return with_sketch_estimates(
        warehouse.read(LIVE_HOURLY_ACTIVITY).drop(LIVE_HOURLY_ACTIVITY.day)
    )


def keep_repo_days(
    warehouse: Warehouse, events: DataFrame, every: timedelta | None = None
) -> StreamingQuery:
    """Incrementally aggregate daily repository statistics."""

    def process_batch(batch_df: DataFrame) -> None:
        summary_df = marts.repo_days(batch_df, distinct_sketch)
        _merge_into_summary(
            warehouse, LIVE_REPO_DAILY_STATS, summary_df, ["day", "repo_name"]
        )

    projected_df = events.select(*_SUMMARISED_COLUMNS)
    return _start_table_stream(
        warehouse, LIVE_REPO_DAILY_STATS, projected_df, process_batch, every
    )


def read_repo_days(warehouse: Warehouse) -> DataFrame:
    """Read the :func:`keep_repo_days` output, estimating distinct contributors."""
    return with_sketch_estimates(warehouse.read(LIVE_REPO_DAILY_STATS))


def _merge_into_summary(
    warehouse: Warehouse, table: Table, summary_df: DataFrame, keys: list[str]
) -> None:
    """Merge a batch's counts and sketches into the table without rescanning earlier events."""
    with cached(summary_df) as cached_df:
        days = table.days_in(cached_df)
        combined_df = (
            warehouse.read(table, days).select(*cached_df.columns).union(cached_df)
        )
        warehouse.replace_days(table, days, merge_summaries(combined_df, keys))


def watch_job_failures(
    warehouse: Warehouse, entries: DataFrame, every: timedelta | None = None
) -> StreamingQuery:
    """Maintain failure counts per job and window, deduplicating redelivered log entries."""

    def process_batch(batch_df: DataFrame) -> None:
        with cached(batch_df.distinct()) as failures_df:
            existing_df = warehouse.read(
                JOB_FAILURES, JOB_FAILURES.days_in(failures_df)
            )
            new_df = failures_df.join(
                existing_df, ["insert_id", "logged_at"], "left_anti"
            )
            days = warehouse.append(JOB_FAILURES, new_df)
        alerts_df = logs.failure_alerts(warehouse.read(JOB_FAILURES, days))
        warehouse.replace_days(FAILURE_ALERTS, days, alerts_df)

    failures_df = logs.job_failures(logs.flatten_entries(entries))
    return _start_table_stream(
        warehouse, FAILURE_ALERTS, failures_df, process_batch, every
    )
