"""Monitoring reports parsed from the unstructured downloader, processor and loader logs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourmill.functions.file_names import file_name_errors, is_hourly_name
from hourmill.functions.text import first_matching_label, extract_first_match
from hourmill.functions.times import (
    SECONDS_PER_MINUTE,
    to_local_date,
    tumbling_window_start,
    utc_date,
    to_local_timestamp,
)
from hourmill.operators.ranking import desc_with_tie_breakers, top_n

# The dashboards show the operators' local time.
DASHBOARD_ZONE = "Asia/Kolkata"

# Log resource type for each pipeline phase.
PHASE_RESOURCES = {
    "phase1_ingestion": "cloud_run_job",
    "phase2_processing": "cloud_run_revision",
    "phase3_bq_load": "cloud_function",
}

_REFUSALS_LOG = "refusals"
_DOWNLOAD_PHRASE = "Download completed"
_LOADED_ROWS_PATTERN = r"Loaded (\d+) rows"


def flatten_entries(entries: DataFrame) -> DataFrame:
    """Flatten the nested resource fields of log entries. The log reports expect this schema."""
    return entries.select(
        "insert_id",
        "log_name",
        utc_date("logged_at").alias("log_date"),
        "logged_at",
        "severity",
        "text_payload",
        F.col("log_resource.type").alias("resource_type"),
        "log_resource.labels.service_name",
        "log_resource.labels.job_name",
    )


def filter_by_service(logs: DataFrame, substring: str) -> DataFrame:
    """Return pipeline log entries whose service or job name contains ``substring``."""
    name_matches = F.col("service_name").contains(substring) | F.col(
        "job_name"
    ).contains(substring)
    return logs.where(
        F.col("resource_type").isin(*PHASE_RESOURCES.values()) & name_matches
    )


def to_log_entries(file_results: DataFrame) -> DataFrame:
    """Build one log entry per processed file, using the file name as ``insert_id``.

    A file with an invalid name logs an error instead of a completion message. The error goes to a
    separate log so that reports cannot mistake part of the file name for a log message.
    """
    file_name = F.col("file_name")
    has_valid_name = is_hourly_name(file_name)
    rejection_message = F.format_string(
        "Refused %s: %s", file_name, F.array_join(file_name_errors(file_name), ", ")
    )
    return file_results.select(
        file_name.alias("insert_id"),
        F.when(has_valid_name, "stderr").otherwise(_REFUSALS_LOG).alias("log_name"),
        utc_date("run_time").alias("log_date"),
        F.col("run_time").alias("logged_at"),
        F.when(F.col("success"), "INFO").otherwise("ERROR").alias("severity"),
        F.when(has_valid_name, F.col("log_line"))
        .otherwise(rejection_message)
        .alias("text_payload"),
        F.lit(PHASE_RESOURCES["phase2_processing"]).alias("resource_type"),
    )


def file_outcomes(entries: DataFrame) -> DataFrame:
    """Classify each file as refused, completed or failed from :func:`to_log_entries` output."""
    conditions = {
        "refused": F.col("log_name") == _REFUSALS_LOG,
        "completed": _is_completion(),
    }
    status = first_matching_label(conditions, otherwise="failed")
    return entries.select(F.col("insert_id").alias("file_name"), status.alias("status"))


def _extract_number(pattern: str, sql_type: str = "bigint") -> Column:
    return extract_first_match("text_payload", pattern).try_cast(sql_type)


def _is_completion() -> Column:
    text = F.col("text_payload")
    return text.contains("Completed") & text.rlike(
        r"(?s)\A(?>.*?in,)(?>.*?out,).*?errors"
    )


def _latest_entries(logs: DataFrame, limit: int) -> DataFrame:
    return top_n(logs, desc_with_tie_breakers("logged_at", "insert_id"), limit)


def latest_downloads(
    logs: DataFrame, time_zone: str = DASHBOARD_ZONE, limit: int = 50
) -> DataFrame:
    """Return the latest completed downloads. Truncated messages yield null fields."""
    is_download = (F.col("log_name") == "stdout") & F.col("text_payload").contains(
        _DOWNLOAD_PHRASE
    )
    size_bytes = _extract_number(r"\((\d+) bytes\)")
    return _latest_entries(logs.where(is_download), limit).select(
        "row_rank",
        to_local_date("logged_at", time_zone).alias("download_date"),
        F.trim(extract_first_match("text_payload", r"\A[^(]*/([^(/]*)\(")).alias(
            "file_name"
        ),
        size_bytes.alias("file_size_bytes"),
        F.round(size_bytes / 2**20, 1).alias("file_size_mb"),
        to_local_timestamp("logged_at", time_zone).alias("timestamp_ist"),
    )


def processed_files(logs: DataFrame, time_zone: str = DASHBOARD_ZONE) -> DataFrame:
    """Parse record counts and duration from the processor's completion messages."""
    return logs.where((F.col("log_name") == "stderr") & _is_completion()).select(
        to_local_date("logged_at", time_zone).alias("processing_date"),
        extract_first_match("text_payload", r"Completed ([^:]+):").alias("file_name"),
        _extract_number(r"(?<!\d)(\d+) in,").alias("records_in"),
        _extract_number(r"(?<!\d)(\d+) out,").alias("records_out"),
        _extract_number(r"(?<!\d)(\d+) errors,").alias("errors"),
        _extract_number(r"(?<![\d.])([\d.]+)s\z", "double").alias("duration_seconds"),
        to_local_timestamp("logged_at", time_zone).alias("timestamp_ist"),
    )


def throughput_per_day(files: DataFrame, max_error_percent: float = 5) -> DataFrame:
    """Aggregate :func:`processed_files` by day and flag days above the error rate threshold."""
    # Use decimals so that a mean of exactly 0.25 rounds up regardless of summation order.
    seconds = F.col("duration_seconds").try_cast("decimal(28, 12)")
    # If a duration overflows the decimal type, fall back to doubles: the mean is then too large
    # to have fractional digits for summation order to affect.
    no_overflow = F.count(seconds) == F.count("duration_seconds")
    exact_mean = F.when(no_overflow, F.round(F.avg(seconds), 1).cast("double"))
    errors = F.try_sum("errors").cast("decimal(19, 0)")
    records = F.try_sum("records_in")
    error_percent = F.round(F.try_divide(100 * errors, records), 2).cast("double")
    return files.groupBy(F.col("processing_date").alias("day")).agg(
        F.count("*").alias("files_processed"),
        F.try_sum("records_in").alias("total_records_in"),
        F.try_sum("records_out").alias("total_records_out"),
        F.try_sum("errors").alias("total_errors"),
        F.coalesce(exact_mean, F.round(F.avg("duration_seconds"), 1)).alias(
            "avg_duration_s"
        ),
        error_percent.alias("error_rate_pct"),
        F.coalesce(error_percent > max_error_percent, F.lit(False)).alias("is_flagged"),
    )


def latest_errors(
    logs: DataFrame, time_zone: str = DASHBOARD_ZONE, limit: int = 100
) -> DataFrame:
    """Return the latest errors and warnings with the pipeline phase that logged them."""
    resource = F.col("resource_type")
    phase = first_matching_label(
        {
            name: resource == resource_type
            for name, resource_type in PHASE_RESOURCES.items()
        }
    )
    return _latest_entries(
        logs.where(F.col("severity").isin("ERROR", "WARNING")), limit
    ).select(
        "row_rank",
        to_local_timestamp("logged_at", time_zone).alias("timestamp_ist"),
        resource.alias("service_type"),
        phase.alias("phase"),
        "severity",
        F.col("text_payload").alias("error_message"),
    )


def message_counts(logs: DataFrame, time_zone: str = DASHBOARD_ZONE) -> DataFrame:
    """Count messages and sum the rows reported as loaded, per day and message class."""
    text = F.col("text_payload")
    message_class = first_matching_label(
        {
            "downloaded": text.contains(_DOWNLOAD_PHRASE),
            "processed": _is_completion(),
            "skipped": text.contains("Ignoring file") | text.contains("Skipping"),
            "rejected": text.contains("File too large"),
            "loaded": text.rlike(_LOADED_ROWS_PATTERN),
            "load_failed": text.contains("Failed to load"),
            "deleted": text.contains("Deleted source file"),
        },
        otherwise="other",
    )
    rows_loaded = F.when(
        F.col("message_class") == "loaded",
        F.coalesce(_extract_number(_LOADED_ROWS_PATTERN), F.lit(0)),
    )
    return (
        logs.withColumn("message_class", message_class)
        .groupBy(to_local_date("logged_at", time_zone).alias("day"), "message_class")
        .agg(
            F.count("*").alias("message_count"),
            F.try_sum(rows_loaded).alias("rows_loaded"),
        )
    )


def job_failures(logs: DataFrame) -> DataFrame:
    """Return the errors logged by scheduled jobs."""
    is_failure = (F.col("resource_type") == "cloud_run_job") & (
        F.col("severity") == "ERROR"
    )
    return logs.where(is_failure).select("insert_id", "logged_at", "job_name")


def failure_alerts(
    failures: DataFrame, max_failures: int = 10, window_minutes: int = 5
) -> DataFrame:
    """Count failures per job and tumbling window, flagging counts above ``max_failures``."""
    return (
        failures.groupBy(
            tumbling_window_start(
                "logged_at", window_minutes * SECONDS_PER_MINUTE
            ).alias("window_start"),
            "job_name",
        )
        .agg(F.count("*").alias("failure_count"))
        .withColumn("is_alert", F.col("failure_count") > max_failures)
    )
