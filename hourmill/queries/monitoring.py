"""Pipeline monitoring queries: logs, load jobs, data gaps and alerts."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourmill.jobs.logs import export_logs, read_logs
from hourmill.plans import dead_letters, deliveries, logs
from hourmill.queries.defaults import FIRST_HOUR, LAST_HOUR, create_temp_warehouse
from hourmill.sources.inputs import read_input, read_log_tables

LOG_TABLES = ("service_logs",)


def _read_logs(
    spark: SparkSession, data_dir: str, tables: Sequence[str] = LOG_TABLES
) -> DataFrame:
    return logs.flatten_entries(read_log_tables(spark, data_dir, tables))


def _read_storage_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "storage_notices")


def _read_load_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "load_jobs")


def export_service_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the pipeline's log entries to the log sink and return the stored rows."""
    warehouse = create_temp_warehouse(spark)
    export_logs(warehouse, read_input(spark, data_dir, "service_logs"))
    return read_logs(warehouse)


def download_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 most recent completed downloads."""
    return logs.latest_downloads(_read_logs(spark, data_dir))


def processing_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the record counts and duration for each processed file, newest first."""
    return logs.processed_files(_read_logs(spark, data_dir)).orderBy(
        F.desc("timestamp_ist")
    )


def daily_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute file counts, record counts, error rate and mean duration per local day."""
    return logs.throughput_per_day(logs.processed_files(_read_logs(spark, data_dir)))


def recent_errors(
    spark: SparkSession, data_dir: str, tables: Sequence[str] = LOG_TABLES
) -> DataFrame:
    """Return the 100 most recent errors and warnings across the given log tables."""
    return logs.latest_errors(_read_logs(spark, data_dir, tables))


def log_message_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count downloads, completions, skips, rejections, loads, failures and deletions per day."""
    return logs.message_counts(_read_logs(spark, data_dir))


def load_job_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 most recent load jobs for the event table."""
    table_name = "activity_events"
    events_df = read_input(spark, data_dir, table_name)
    return deliveries.latest_loads(
        _read_load_jobs(spark, data_dir), events_df, table_name, logs.DASHBOARD_ZONE
    )


def load_error_rate_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the load job failure rate per five-minute window, alerting above 10%."""
    return deliveries.load_error_rates(_read_load_jobs(spark, data_dir))


def job_failure_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failures per job and five-minute window, alerting above 10 failures."""
    return logs.failure_alerts(
        logs.job_failures(_read_logs(spark, data_dir)).distinct()
    )


def dead_letter_backlog_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the dead-letter backlog per five-minute window, alerting above 100 messages."""
    return dead_letters.backlog_windows(read_input(spark, data_dir, "dead_letters"))


def dead_letter_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count dead-letter messages by hour, source service and error type."""
    return dead_letters.failure_counts(read_input(spark, data_dir, "dead_letters"))


def missing_landing_hours(
    spark: SparkSession,
    data_dir: str,
    first_hour: datetime = FIRST_HOUR,
    last_hour: datetime = LAST_HOUR,
) -> DataFrame:
    """Return the hours that have no landed file and need a backfill, per deployment."""
    return deliveries.find_missing_hours(
        _read_storage_notifications(spark, data_dir), first_hour, last_hour
    )


def staged_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged files that were not loaded exactly once."""
    return deliveries.audit_loads(
        _read_storage_notifications(spark, data_dir), _read_load_jobs(spark, data_dir)
    )


def hourly_file_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the staging and load latency of each landed file."""
    return deliveries.file_latency(
        _read_storage_notifications(spark, data_dir), _read_load_jobs(spark, data_dir)
    )
