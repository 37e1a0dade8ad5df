"""Track file deliveries from storage notifications through to load jobs."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourmill.functions import file_names as names
from hourmill.functions.text import first_matching_label, extract_first_match
from hourmill.functions.times import (
    SECONDS_PER_HOUR,
    MICROS_PER_SECOND,
    SECONDS_PER_MINUTE,
    timestamp_literal,
    to_local_date,
    micros_between,
    tumbling_window_start,
    utc_date,
    to_local_timestamp,
)
from hourmill.operators.calendar import hourly_range
from hourmill.operators.ranking import desc_with_tie_breakers, top_n
from hourmill.plans.activity import filter_by_days

# Maps each reason for not processing a landed object to the resulting status.
_STATUS_FOR_REASON = {
    "path_not_matching": "ignored",
    "extension_not_matching": "ignored",
    "subdirectory_not_matching": "ignored",
    "size_unknown": "error",
    "too_large": "rejected",
    "bad_file_name": "failed",
}

_CHUNK_HOUR_PATTERN = r"(?s)\Aprocessed/(.+)-chunk-\d+\.ndjson\.gz\z"
_OBJECT_KEY = ["bucket_name", "object_name"]


def _landing(notifications: DataFrame) -> DataFrame:
    return notifications.where(
        F.col("bucket_name").endswith(names.LANDING_BUCKET_SUFFIX)
    )


def _staging(notifications: DataFrame) -> DataFrame:
    return notifications.where(
        F.col("bucket_name").endswith(names.STAGING_BUCKET_SUFFIX)
    )


def notified_file_names(notifications: DataFrame) -> DataFrame:
    """Return the ``file_name`` from each landing bucket notification, regardless of folder."""
    return (
        _landing(notifications)
        .select(names.base_name("object_name").alias("file_name"))
        .dropna()
    )


def landed_files(notifications: DataFrame) -> DataFrame:
    """Return ``bucket_name`` and ``file_name`` for each object in a landing bucket's raw folder."""
    file_name = names.strip_prefix_and_suffix(
        F.col("object_name"), names.RAW_PREFIX, ""
    )
    return (
        _landing(notifications)
        .select("bucket_name", file_name.alias("file_name"))
        .dropna()
        .distinct()
    )


def check_file_names(files: DataFrame) -> DataFrame:
    """Validate each distinct ``file_name`` against the hourly naming format and list any errors."""
    errors = names.file_name_errors(F.col("file_name"))
    validated = files.select("file_name").distinct().withColumn("errors", errors)
    return validated.select(
        "file_name", (F.size("errors") == 0).alias("is_valid"), "errors"
    )


def route_landed(
    notifications: DataFrame, max_size_bytes: int | None = None
) -> DataFrame:
    """Decide whether to process the object in each landing bucket notification.

    Args:
        max_size_bytes: Larger objects are rejected. None disables the limit.
    """
    name = F.col("object_name")
    size = F.col("size_bytes")
    reason = first_matching_label(
        {
            "path_not_matching": name.isNull() | ~name.startswith(names.ARCHIVE_PREFIX),
            "extension_not_matching": ~name.endswith(names.RAW_SUFFIX),
            "subdirectory_not_matching": ~name.contains("/raw/"),
            "size_unknown": size.isNull(),
            "too_large": size > F.lit(max_size_bytes),
            "bad_file_name": ~names.is_hourly_name(names.base_name(name)),
        }
    )
    status_map = F.create_map(
        *(F.lit(item) for pair in _STATUS_FOR_REASON.items() for item in pair)
    )
    status = F.coalesce(F.try_element_at(status_map, "reason"), F.lit("accepted"))
    routed = (
        _landing(notifications)
        .select("notice_id", *_OBJECT_KEY, reason.alias("reason"))
        .distinct()
    )
    return routed.select("notice_id", *_OBJECT_KEY, status.alias("status"), "reason")


def route_staged(notifications: DataFrame) -> DataFrame:
    """Decide whether to load the object in each staging bucket notification."""
    reason = names.staged_name_error(F.col("object_name"))
    status = F.when(reason.isNull(), "accepted").otherwise("skipped")
    deduplicated = _staging(notifications).select("notice_id", *_OBJECT_KEY).distinct()
    return deduplicated.withColumns({"status": status, "reason": reason})


def find_missing_hours(
    notifications: DataFrame, first_hour: datetime, last_hour: datetime
) -> DataFrame:
    """Find hours with no file per landing bucket, from its first delivered hour in the range."""
    calendar = hourly_range(notifications.sparkSession, first_hour, last_hour, "hour")
    file_name = names.hourly_file_name("hour").alias("file_name")
    landed = landed_files(notifications).join(
        calendar.select("hour", file_name), "file_name"
    )
    expected_epoch_seconds = F.sequence(
        F.unix_seconds(F.min("hour")),
        F.unix_seconds(timestamp_literal(last_hour)),
        F.lit(SECONDS_PER_HOUR),
    )
    return (
        landed.groupBy("bucket_name")
        .agg(F.explode(expected_epoch_seconds).alias("seconds"))
        .select("bucket_name", F.timestamp_seconds("seconds").alias("hour"))
        .join(landed, ["bucket_name", "hour"], "left_anti")
        .select("*", file_name)
    )


def _staged_objects(notifications: DataFrame) -> DataFrame:
    return (
        _staging(notifications)
        .where(names.staged_name_error(F.col("object_name")).isNull())
        .groupBy(*_OBJECT_KEY)
        .agg(F.min("finalized_at").alias("staged_at"))
    )


def _filter_load_jobs(jobs: DataFrame) -> DataFrame:
    column_mapping = {"source_bucket": "bucket_name", "source_file": "object_name"}
    return jobs.where(F.col("job_type") == "LOAD").withColumnsRenamed(column_mapping)


def _is_successful() -> Column:
    return (F.col("job_state") == "DONE") & F.isnull("error_result")


def _is_failed() -> Column:
    return (F.col("job_state") == "DONE") & F.isnotnull("error_result")


def audit_loads(notifications: DataFrame, jobs: DataFrame) -> DataFrame:
    """Return staged files that were not loaded exactly once, with a status explaining why."""
    attempts = (
        _filter_load_jobs(jobs)
        .groupBy(*_OBJECT_KEY)
        .agg(
            F.count("*").alias("attempts"),
            F.count_if(_is_successful()).alias("successes"),
            F.count_if(_is_failed()).alias("failures"),
        )
    )
    status_conditions = {
        "loaded_again": F.expr("successes > 1"),
        "never_tried": F.expr("attempts = 0"),
        "unfinished": F.expr("attempts > successes + failures"),
    }
    return (
        _staged_objects(notifications)
        .join(attempts, _OBJECT_KEY, "left")
        .fillna(0)
        .where(F.col("successes") != 1)
        .withColumn(
            "status", first_matching_label(status_conditions, otherwise="failed")
        )
    )


def file_latency(
    notifications: DataFrame,
    jobs: DataFrame,
    staging_sla_seconds: int = 600,
    load_sla_seconds: int = 300,
) -> DataFrame:
    """Return landing, staging and load times per hourly file, and whether both SLAs were met."""
    bucket = F.col("bucket_name")
    hour_name = names.strip_prefix_and_suffix(
        F.col("object_name"), names.RAW_PREFIX, names.RAW_SUFFIX
    )
    landed = (
        _landing(notifications)
        .where(hour_name != "")
        .groupBy(
            names.strip_prefix_and_suffix(
                bucket, "", names.LANDING_BUCKET_SUFFIX
            ).alias("deployment"),
            hour_name.alias("hour_name"),
        )
        .agg(F.min("finalized_at").alias("landed_at"))
    )
    successful_loads = _filter_load_jobs(jobs).where(_is_successful())
    load_times = successful_loads.groupBy(*_OBJECT_KEY).agg(
        F.min("end_time").alias("loaded_at")
    )
    chunk_stats = (
        _staged_objects(notifications)
        .join(load_times, _OBJECT_KEY, "left")
        .groupBy(
            names.strip_prefix_and_suffix(
                bucket, "", names.STAGING_BUCKET_SUFFIX
            ).alias("deployment"),
            extract_first_match("object_name", _CHUNK_HOUR_PATTERN).alias("hour_name"),
        )
        .agg(
            F.count("*").alias("chunk_count"),
            F.count("loaded_at").alias("chunks_loaded"),
            F.max("staged_at").alias("staged_at"),
            F.when(F.count("loaded_at") == F.count("*"), F.max("loaded_at")).alias(
                "loaded_at"
            ),
        )
    )
    on_time = (
        micros_between("landed_at", "staged_at")
        <= staging_sla_seconds * MICROS_PER_SECOND
    ) & (
        micros_between("staged_at", "loaded_at") <= load_sla_seconds * MICROS_PER_SECOND
    )
    return (
        landed.join(chunk_stats, ["deployment", "hour_name"], "left")
        .withColumn("on_time", on_time)
        .fillna({"chunk_count": 0, "chunks_loaded": 0, "on_time": False})
    )


def rows_loaded_per_file(jobs: DataFrame) -> DataFrame:
    """Sum the output rows of successful chunk loads per hourly ``file_name``."""
    return (
        _filter_load_jobs(jobs)
        .where(_is_successful())
        .groupBy(names.source_name(F.col("object_name")).alias("file_name"))
        .agg(F.sum("output_rows").alias("rows_loaded"))
    )


def latest_loads(
    jobs: DataFrame, events: DataFrame, table_id: str, time_zone: str, limit: int = 50
) -> DataFrame:
    """Return a table's latest load jobs, each with the event count for the job's UTC day."""
    load_jobs = _filter_load_jobs(jobs).where(F.col("table_id") == table_id)
    latest_jobs = top_n(
        load_jobs, desc_with_tie_breakers("creation_time", "job_id"), limit
    )
    unix_days = {
        row[0]
        for row in latest_jobs.select(F.unix_date(utc_date("creation_time"))).collect()
    }
    daily_counts = (
        filter_by_days(events, unix_days - {None})
        .groupBy(utc_date("created_at").alias("day"))
        .count()
    )
    status = F.coalesce(
        first_matching_label({"success": _is_successful(), "failed": _is_failed()}),
        "job_state",
    )
    return (
        latest_jobs.join(
            daily_counts, utc_date("creation_time") == F.col("day"), "left"
        )
        .select(
            "row_rank",
            to_local_date("creation_time", time_zone).alias("load_date"),
            "job_type",
            "job_id",
            status.alias("status"),
            F.col("count").alias("rows_loaded"),
            to_local_timestamp("creation_time", time_zone).alias("timestamp_ist"),
        )
        .orderBy("row_rank")
    )


def load_error_rates(
    jobs: DataFrame, alert_threshold: float = 0.1, window_minutes: int = 5
) -> DataFrame:
    """Compute the error rate of loads ending in each window, flagging rates above the threshold."""
    error_rate = F.col("failed_count") / F.col("job_count")
    return (
        _filter_load_jobs(jobs)
        .where((F.col("job_state") == "DONE") & F.isnotnull("end_time"))
        .groupBy(
            tumbling_window_start(
                "end_time", window_minutes * SECONDS_PER_MINUTE
            ).alias("window_start")
        )
        .agg(
            F.count("*").alias("job_count"),
            F.count("error_result").alias("failed_count"),
        )
        .withColumns(
            {"error_rate": error_rate, "is_alert": error_rate > alert_threshold}
        )
    )
