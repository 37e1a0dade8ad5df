"""Join log entries, chunks and load jobs into one trace row per hourly file."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourmill.functions.file_names import RAW_SUFFIX
from hourmill.plans import deliveries, logs

_LOG_COLUMNS = (
    "processing_date",
    "records_in",
    "records_out",
    "errors",
    "duration_seconds",
)
_LOAD_COLUMNS = ["chunk_count", "chunks_loaded", "rows_loaded"]


def file_trace(
    log_entries: DataFrame,
    notifications: DataFrame,
    load_jobs: DataFrame,
    time_zone: str,
) -> DataFrame:
    """Return each file's ``status``, record counts, daily metrics and load progress.

    Files that failed or were rejected for an invalid name have only a status.

    Args:
        log_entries: One entry per file, from :func:`hourmill.plans.logs.to_log_entries`.
        notifications: Notifications for the landed and staged objects of one deployment.
        load_jobs: The load jobs of the same deployment.
    """
    processed = logs.processed_files(log_entries, time_zone)
    daily_metrics = logs.throughput_per_day(processed).selectExpr(
        "day AS processing_date",
        "files_processed AS day_files",
        "error_rate_pct AS day_error_rate_pct",
        "is_flagged AS day_flagged",
    )
    chunk_metrics = deliveries.file_latency(notifications, load_jobs).withColumn(
        "file_name", F.concat("hour_name", F.lit(RAW_SUFFIX))
    )
    completed = (
        processed.join(daily_metrics, "processing_date")
        .join(chunk_metrics, "file_name", "left")
        .join(deliveries.rows_loaded_per_file(load_jobs), "file_name", "left")
        .select("file_name", *_LOG_COLUMNS, *daily_metrics.columns[1:], *_LOAD_COLUMNS)
        .fillna(0, _LOAD_COLUMNS)
    )
    return logs.file_outcomes(log_entries).join(completed, "file_name", "left")
