"""Warehouse layer queries: deduplicated events, marts, summaries and dashboard rankings."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourmill.jobs import marts as stored
from hourmill.plans import marts, raw_events
from hourmill.queries.defaults import REPORT_TIME, RUN_TIME, create_temp_warehouse
from hourmill.sources.inputs import read_input


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "activity_events")


def _build_and_read_mart(
    spark: SparkSession, data_dir: str, mart: stored.Mart
) -> DataFrame:
    warehouse = create_temp_warehouse(spark)
    stored.build_marts(warehouse, _events(spark, data_dir), [mart])
    return warehouse.read(mart.table)


def dedup_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate events, keeping the most recently loaded row for each."""
    return marts.deduplicate(_events(spark, data_dir))


def developer_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate deduplicated events by account and day."""
    deduplicated_df = marts.deduplicate(
        _events(spark, data_dir), through="payload_distinct_size"
    )
    return marts.developer_days(deduplicated_df)


def bot_vs_human_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily bot and human activity, newest day first."""
    deduplicated_df = marts.deduplicate(_events(spark, data_dir), through="repo_name")
    return marts.bot_and_human_days(deduplicated_df).orderBy(
        F.desc("day"), F.desc("event_count")
    )


def repo_daily_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialise daily event counts and approximate contributor counts per repository."""
    return _build_and_read_mart(spark, data_dir, stored.REPO_DAILY_STATS)


def repo_daily_contributors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialise daily event counts and exact contributor counts per repository."""
    return _build_and_read_mart(spark, data_dir, stored.REPO_CONTRIBUTORS)


def daily_event_stats(
    spark: SparkSession, data_dir: str, since: date = date(2025, 1, 1)
) -> DataFrame:
    """Return daily event counts and approximate user counts per type from ``since`` onwards."""
    return _build_and_read_mart(spark, data_dir, stored.DAILY_EVENT_STATS).where(
        F.col("event_date") >= since
    )


def hourly_activity_summary(
    spark: SparkSession, data_dir: str, run_time: datetime = REPORT_TIME
) -> DataFrame:
    """Return the hourly summary after an initial backfill and one incremental run."""
    warehouse = create_temp_warehouse(spark)
    for batch_time in (run_time - timedelta(hours=1), run_time):
        stored.summarise_hours(warehouse, _events(spark, data_dir), batch_time)
    return warehouse.read(stored.HOURLY_SUMMARY).drop(stored.HOURLY_SUMMARY.day)


def build_and_verify_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the marts, register them as SQL views and verify that each is populated."""
    warehouse = create_temp_warehouse(spark)
    stored.build_marts(warehouse, _events(spark, data_dir))
    warehouse.register_views()
    return stored.verify_marts(warehouse)


def refresh_developer_mart(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Refresh the developer mart with events from the raw files and return the updated table."""
    warehouse = create_temp_warehouse(spark)
    stored.build_marts(
        warehouse, _events(spark, data_dir), [stored.DEVELOPER_DAILY_ACTIVITY]
    )
    incoming_df = raw_events.accepted_events(
        read_input(spark, data_dir, "archive_lines"), run_time
    )
    stored.refresh_marts(warehouse, incoming_df, [stored.DEVELOPER_DAILY_ACTIVITY])
    return warehouse.read(stored.DEVELOPER_DAILY_ACTIVITY.table)


def top_repositories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 (repository, day) pairs by event count."""
    return marts.busiest_repo_days(marts.repo_days(_events(spark, data_dir)))


def top_developers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 (developer, day) pairs by event count."""
    return marts.busiest_developer_days(developer_daily_activity(spark, data_dir))
