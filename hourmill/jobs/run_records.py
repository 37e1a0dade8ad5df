"""Ingestion run metadata, in the schemas that the monitoring reports expect."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourmill.functions.file_names import (
    LANDING_BUCKET_SUFFIX,
    RAW_PREFIX,
    STAGING_BUCKET_SUFFIX,
)
from hourmill.jobs.events import EVENTS
from hourmill.jobs.loading import get_load_attempts
from hourmill.jobs.upsert import replace_rows_by_key
from hourmill.plans import logs
from hourmill.schemas import FLAT_LOG_ENTRY, STORAGE_NOTICE
from hourmill.sources.warehouse import Table, Warehouse

# Monitoring models folders as a deployment's buckets. This is the library's deployment name.
DEPLOYMENT = "hourmill"

RUN_LOG = Table("run_log", FLAT_LOG_ENTRY)
STORED_OBJECTS = Table("stored_objects", STORAGE_NOTICE)

_LANDING_BUCKET = DEPLOYMENT + LANDING_BUCKET_SUFFIX
_STAGING_BUCKET = DEPLOYMENT + STAGING_BUCKET_SUFFIX


def log_results(warehouse: Warehouse, file_results: DataFrame) -> None:
    """Write one log entry per file, replacing any entry for that file from an earlier run."""
    entries = logs.to_log_entries(file_results)
    replace_rows_by_key(
        warehouse, RUN_LOG, entries.select("insert_id"), "insert_id", entries
    )


def record_objects(
    warehouse: Warehouse, landed: DataFrame, staged: DataFrame | None
) -> None:
    """Append a storage notification per landed or staged file, given file or part listings."""

    def to_object_listing(listing: DataFrame, bucket: str, prefix: str) -> DataFrame:
        object_name = F.concat(F.lit(prefix), "file_name").alias("object_name")
        return listing.select(
            F.lit(bucket).alias("bucket_name"), object_name, "size", "modified"
        )

    parts = to_object_listing(landed, _LANDING_BUCKET, RAW_PREFIX)
    if staged is not None:
        parts = parts.union(to_object_listing(staged, _STAGING_BUCKET, ""))
    objects = parts.groupBy("bucket_name", "object_name").agg(
        F.sum("size").alias("size_bytes"),
        F.timestamp_micros(F.max("modified")).alias("finalized_at"),
    )
    warehouse.append(
        STORED_OBJECTS, objects.withColumn("notice_id", F.xxhash64(*objects.columns))
    )


def load_jobs(warehouse: Warehouse, table: Table = EVENTS) -> DataFrame:
    """Return a table's load attempts as a load job history, excluding skipped files."""
    attempts = get_load_attempts(warehouse, table).where(F.col("status") != "skipped")
    return attempts.selectExpr(
        "job_id",
        "'LOAD' AS job_type",
        "'DONE' AS job_state",
        "reason AS error_result",
        "attempted_at AS creation_time",
        "attempted_at AS end_time",
        "table_name AS table_id",
        f"'{_STAGING_BUCKET}' AS source_bucket",
        "object_name AS source_file",
        "rows_loaded AS output_rows",
    )
