"""Hourly ingestion queries: landing, validation, staging, loading and the dead-letter queue."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from hourmill.functions.times import timestamp_literal
from hourmill.jobs import dashboard, dead_letters, events, ingest, landing, loading
from hourmill.plans import deliveries, integrity, raw_events, staged_rows
from hourmill.plans.dead_letters import to_dead_letters
from hourmill.queries.defaults import (
    RUN_TIME,
    create_landing_folder,
    create_temp_warehouse,
    create_staging_folder,
    create_warehouse_with_events,
)
from hourmill.sources.files import read_lines
from hourmill.sources.folders import create_scratch_folder
from hourmill.sources.inputs import read_input


def land_hourly_files(
    spark: SparkSession,
    data_dir: str,
    first_run: datetime = datetime(2026, 3, 6, 0, 30, tzinfo=UTC),
    last_run: datetime = datetime(2026, 3, 11, 0, 30, tzinfo=UTC),
) -> DataFrame:
    """Backfill the hourly downloads and return the file status for each run."""
    source_df = read_input(spark, data_dir, "archive_lines")
    landed_df = deliveries.landed_files(read_input(spark, data_dir, "storage_notices"))
    landing_folder = create_scratch_folder(spark, "landing")
    return landing.land_hours(
        source_df, landing_folder.path, first_run, last_run, landed_df
    )


def route_landing_notices(
    spark: SparkSession, data_dir: str, size_limit: int = 50 * 2**20
) -> DataFrame:
    """Return whether each landed object is processed, ignored or rejected."""
    return deliveries.route_landed(
        read_input(spark, data_dir, "storage_notices"), size_limit
    )


def route_staging_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether the loader accepts or skips each staged object."""
    return deliveries.route_staged(read_input(spark, data_dir, "storage_notices"))


def validate_file_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate landed and notified file names against the hourly format and list any errors."""
    landed_df = read_input(spark, data_dir, "archive_lines").select("file_name")
    notified_df = deliveries.notified_file_names(
        read_input(spark, data_dir, "storage_notices")
    )
    return deliveries.check_file_names(landed_df.union(notified_df))


def quarantine_archive_lines(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return each rejected raw line with all the validation rules it violates."""
    warehouse = create_temp_warehouse(spark)
    ingest.validate_lines(
        warehouse, read_input(spark, data_dir, "archive_lines"), run_time
    )
    return warehouse.read(ingest.QUARANTINE).select("file_name", "raw_line", "reasons")


def archive_file_results(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return the record counts, success flag and completion log message for each hourly file."""
    warehouse = create_temp_warehouse(spark)
    ingest.validate_lines(
        warehouse, read_input(spark, data_dir, "archive_lines"), run_time
    )
    return warehouse.read(ingest.FILE_RESULTS).drop("run_time")


def stage_archive_files(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Stage the raw hourly files and return the flattened events from the staged output."""
    landing_folder = create_landing_folder(spark, data_dir)
    staging_folder = create_scratch_folder(spark, "staging")
    ingest.stage_files(
        create_temp_warehouse(spark), landing_folder.path, staging_folder.path, run_time
    )
    return ingest.read_staged(spark, staging_folder.path)


def archive_to_warehouse(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Run the pipeline end to end and summarise the resulting event table by day and type."""
    warehouse = create_warehouse_with_events(spark, data_dir)
    initial_folders = warehouse.folders(events.EVENTS)
    landing_folder = create_landing_folder(spark, data_dir)
    staging_folder = create_scratch_folder(spark, "staging")
    ingest.ingest_files(warehouse, landing_folder.path, staging_folder.path, run_time)
    removed_df, added_df, unchanged_df = warehouse.read_changes(
        events.EVENTS, since=initial_folders
    )
    return integrity.partition_summary(removed_df, added_df, unchanged=unchanged_df)


def ingest_to_dashboard(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Ingest the hourly files, and trace each through that run's logs, objects and load jobs."""
    warehouse = create_temp_warehouse(spark)
    landing_folder = create_landing_folder(spark, data_dir)
    staging_folder = create_scratch_folder(spark, "staging")
    ingest.ingest_files(warehouse, landing_folder.path, staging_folder.path, run_time)
    return dashboard.build_file_trace(warehouse)


def load_staged_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the staged files into the event table and return the latest load attempt for each."""
    warehouse = create_warehouse_with_events(spark, data_dir)
    staging_folder = create_staging_folder(spark, data_dir)
    loading.load_files(warehouse, staging_folder.path, discard=staging_folder.remove)
    attempts_df = loading.get_latest_attempts(warehouse)
    return attempts_df.select("object_name", "status", "reason", "rows_loaded")


def reload_with_new_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the event table from the staged files and return per-column completeness."""
    warehouse = create_warehouse_with_events(spark, data_dir)
    loading.reload_table(warehouse, create_staging_folder(spark, data_dir).path)
    return staged_rows.column_completeness(
        warehouse.read(events.EVENTS).drop(events.EVENTS.day)
    )


def merge_new_events(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Run an insert-only merge of the valid raw events and return the updated event table."""
    warehouse = create_warehouse_with_events(spark, data_dir)
    incoming_df = raw_events.accepted_events(
        read_input(spark, data_dir, "archive_lines"), run_time
    )
    events.merge_events(warehouse, incoming_df.drop("file_name"), order="line_id")
    return warehouse.read(events.EVENTS).drop(events.EVENTS.day)


def wide_event_table(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return the raw events with columns for every event type and the full payload."""
    warehouse = create_temp_warehouse(spark)
    lines_df = read_lines(spark, create_landing_folder(spark, data_dir).path)
    events.build_wide_table(warehouse, lines_df, run_time)
    return warehouse.read(events.WIDE_EVENTS).drop(events.WIDE_EVENTS.day)


def nested_event_table(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return the valid events with actor, repository and issue as nested structs."""
    warehouse = create_temp_warehouse(spark)
    events.build_nested_table(
        warehouse, read_input(spark, data_dir, "archive_lines"), run_time
    )
    return warehouse.read(events.NESTED_EVENTS).drop(events.NESTED_EVENTS.day)


def capture_dead_letters(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Build a dead-letter message for each rejected raw line."""
    validated_df = raw_events.validate_lines(
        read_input(spark, data_dir, "archive_lines"), run_time
    )
    rejected_df = validated_df.where(raw_events.is_rejected()).withColumn(
        "run_time", timestamp_literal(run_time)
    )
    return to_dead_letters(rejected_df, message_id=rejected_df.line_id)


def dead_letter_retry(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Replay the dead-letter queue and return the retry outcome for each message."""
    warehouse = create_warehouse_with_events(spark, data_dir)
    dead_letters.replay_queue(
        warehouse, read_input(spark, data_dir, "dead_letters"), run_time
    )
    return warehouse.read(dead_letters.RETRY_OUTCOMES).drop(
        "retry_count", "body_digest"
    )
