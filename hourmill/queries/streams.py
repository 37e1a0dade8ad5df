"""Streaming queries, each run until all available input has been processed."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from hourmill.jobs.events import EVENTS, with_source_column
from hourmill.jobs.marts import DEDUPLICATED_EVENTS
from hourmill.jobs.news import CURRENT_STORIES
from hourmill.queries.defaults import (
    RUN_TIME,
    create_landing_folder,
    create_temp_warehouse,
    create_staging_folder,
)
from hourmill.schemas import EVENT
from hourmill.sources.inputs import stream_input
from hourmill.streaming import arrivals, tables


def stream_archive_ingest(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Stream raw files into the event table and return its rows."""
    warehouse = create_temp_warehouse(spark)
    table = with_source_column(EVENTS, "file_name")
    landing_folder = create_landing_folder(spark, data_dir)
    arrivals.ingest_arriving_files(
        warehouse, landing_folder.path, table, run_time
    ).awaitTermination()
    return warehouse.read(table).select("file_name", table.day, *EVENT.names)


def stream_staged_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream staged files into the event table and return its rows."""
    warehouse = create_temp_warehouse(spark)
    table = with_source_column(EVENTS, "object_name")
    staging_folder = create_staging_folder(spark, data_dir)
    arrivals.load_arriving_files(
        warehouse, staging_folder.path, table
    ).awaitTermination()
    return warehouse.read(table).select("object_name", *EVENT.names)


def stream_dedup_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate an event stream that includes reloaded events."""
    warehouse = create_temp_warehouse(spark)
    events = stream_input(spark, data_dir, "activity_events")
    tables.keep_unique_events(warehouse, events).awaitTermination()
    return warehouse.read(DEDUPLICATED_EVENTS).drop(DEDUPLICATED_EVENTS.day)


def stream_hourly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate an event stream by hour and event type."""
    warehouse = create_temp_warehouse(spark)
    events = stream_input(spark, data_dir, "activity_events")
    tables.keep_hourly_activity(warehouse, events).awaitTermination()
    return tables.read_hourly_activity(warehouse)


def stream_repo_daily_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily repository statistics from an event stream."""
    warehouse = create_temp_warehouse(spark)
    events = stream_input(spark, data_dir, "activity_events")
    tables.keep_repo_days(warehouse, events).awaitTermination()
    return tables.read_repo_days(warehouse)


def stream_job_failure_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failures per job and five-minute window from a stream of log entries."""
    warehouse = create_temp_warehouse(spark)
    log_entries = stream_input(spark, data_dir, "service_logs")
    tables.watch_job_failures(warehouse, log_entries).awaitTermination()
    return warehouse.read(tables.FAILURE_ALERTS).drop(tables.FAILURE_ALERTS.day)


def stream_news_stories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each story from a stream of news items."""
    warehouse = create_temp_warehouse(spark)
    news_items = stream_input(spark, data_dir, "news_items")
    tables.keep_current_stories(warehouse, news_items).awaitTermination()
    return warehouse.read(CURRENT_STORIES).drop(CURRENT_STORIES.day)
