"""Shared defaults for the named queries: fixed timestamps and temporary warehouses and folders."""

from __future__ import annotations

from collections.abc import Callable
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourmill.jobs.events import EVENTS
from hourmill.sources.files import write_documents, write_lines
from hourmill.sources.folders import UniqueFolder, create_scratch_folder
from hourmill.sources.inputs import read_input
from hourmill.sources.warehouse import Warehouse

# Queries never read the system clock, so their results depend only on their arguments.
FIRST_HOUR = datetime(2026, 2, 1, 0, tzinfo=UTC)
LAST_HOUR = datetime(2026, 3, 6, 19, tzinfo=UTC)
REPORT_TIME = datetime(2026, 3, 6, 20, 35, tzinfo=UTC)
RUN_TIME = datetime(2026, 3, 11, 1, tzinfo=UTC)


def create_temp_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse that lasts until the process exits."""
    return Warehouse(spark, create_scratch_folder(spark, "warehouse").path)


def create_warehouse_with_events(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a temporary warehouse and seed its event table from ``activity_events``."""
    warehouse = create_temp_warehouse(spark)
    warehouse.append(EVENTS, read_input(spark, data_dir, "activity_events"))
    return warehouse


def create_landing_folder(spark: SparkSession, data_dir: str) -> UniqueFolder:
    """Write ``archive_lines`` to a new temporary folder as hourly gzip files."""
    return _write_to_temp_folder(
        read_input(spark, data_dir, "archive_lines"), "file_name", "landing"
    )


def create_staging_folder(spark: SparkSession, data_dir: str) -> UniqueFolder:
    """Write ``staged_lines`` to a new temporary folder as staged gzip files."""
    return _write_to_temp_folder(
        read_input(spark, data_dir, "staged_lines"), "object_name", "staging"
    )


def create_snapshot_folder(spark: SparkSession, data_dir: str) -> UniqueFolder:
    """Write ``news_snapshots`` to a new temporary folder as snapshot files."""
    snapshots_df = read_input(spark, data_dir, "news_snapshots")
    lines_df = snapshots_df.selectExpr(
        "file_name", "0L AS line_id", "raw_json AS raw_line"
    )
    return _write_to_temp_folder(lines_df, "file_name", "snapshots", write_documents)


def _write_to_temp_folder(
    lines_df: DataFrame,
    file_name_column: str,
    purpose: str,
    write_fn: Callable[[DataFrame, str, str], None] = write_lines,
) -> UniqueFolder:
    # Readers strip a BOM at the start of a part file. Prepend a blank line to preserve it.
    raw_line = F.col("raw_line")
    bom_safe_line = F.when(
        raw_line.startswith("\ufeff"), F.concat(F.lit("\n"), raw_line)
    ).otherwise(raw_line)
    folder = create_scratch_folder(lines_df.sparkSession, purpose)
    write_fn(
        lines_df.withColumn("raw_line", bom_safe_line), file_name_column, folder.path
    )
    return folder
