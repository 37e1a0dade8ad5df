"""Table maintenance: retention, compaction, and schema and partitioning migrations."""

from __future__ import annotations

from dataclasses import replace
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourmill import schemas
from hourmill.functions.measures import sum_or_zero
from hourmill.jobs.events import EVENTS
from hourmill.plans.raw_events import PROCESSOR_ID
from hourmill.sources.folders import materialize
from hourmill.sources.warehouse import Table, Warehouse

# Event table variants: the legacy schema without audit columns, and one partitioned by load date.
UNSTAMPED_EVENTS = replace(EVENTS, columns=schemas.BASE_EVENT)
EVENTS_BY_LOAD_DAY = replace(
    EVENTS, name="events_by_load_day", day="load_date", day_of="etl_create_ts"
)


class RowCountMismatch(RuntimeError):
    """Raised when a copy's row count differs from its source. No changes are committed."""


def drop_expired_partitions(
    warehouse: Warehouse, today: date, retention_days: int = 366, table: Table = EVENTS
) -> DataFrame:
    """Drop date partitions older than ``retention_days``; 0 keeps everything.

    Rows with a null partition date never expire. Retained files are not rewritten.

    Returns:
        One row per original partition, with whether it expired and its row counts before and after.
    """
    cutoff_date = (
        today - timedelta(days=retention_days) if retention_days > 0 else date.min
    )
    expired = [day for day in warehouse.days(table) if day and day < cutoff_date]

    def count_rows_per_day(alias: str) -> DataFrame:
        return warehouse.read(table).groupBy(table.day).agg(F.count("*").alias(alias))

    counts_before = materialize(count_rows_per_day("rows_before"))
    warehouse.drop_days(table, expired)
    warehouse.remove_own_unused_folders()
    return (
        counts_before.unionByName(
            count_rows_per_day("rows_after"), allowMissingColumns=True
        )
        .groupBy(table.day)
        .agg(
            (F.count("rows_after") == 0).alias("expired"),
            sum_or_zero("rows_before").alias("rows_before"),
            sum_or_zero("rows_after").alias("rows_after"),
        )
    )


def compact(
    warehouse: Warehouse, table: Table, least_writes: int = 12
) -> set[date | None]:
    """Compact partitions fragmented by many small appends and return their dates."""
    with warehouse.atomically():
        if days := warehouse.days(table, least_writes):
            rows = warehouse.read(table, days)
            warehouse.replace_days(
                table, days, rows if table.day else rows.hint("rebalance")
            )
    return days


def add_audit_columns(warehouse: Warehouse, table: Table = EVENTS) -> None:
    """Add audit columns to a live table without rewriting files. Existing rows get null values."""
    warehouse.add_columns(table, schemas.ETL_METADATA)


def migrate_to_audited_table(
    warehouse: Warehouse,
    source: Table = UNSTAMPED_EVENTS,
    target: Table = EVENTS_BY_LOAD_DAY,
) -> int:
    """Migrate a legacy table to one with audit columns and return the number of rows migrated.

    Migrated rows have a null load timestamp, which marks them as historical. The target is
    created and the source dropped in one transaction, and only if their row counts match.
    """
    with warehouse.atomically():
        history = warehouse.read(source)
        if "etl_create_ts" in history.columns:
            raise ValueError(
                f"{source.name} has stamps already, which migrating it would erase"
            )
        if target.name == source.name or warehouse.has_rows(target):
            raise ValueError(f"the name {target.name} is taken")
        audit_columns = {
            "etl_create_ts": F.lit(None),
            "etl_create_id": F.lit(PROCESSOR_ID),
        }
        warehouse.append(target, history.withColumns(audit_columns), regroup=False)
        source_count = history.count()
        target_count = warehouse.read(target).count()
        if target_count != source_count:
            raise RowCountMismatch(
                f"{source.name} has {source_count} rows but its copy has {target_count}"
            )
        warehouse.drop(source)
    warehouse.remove_own_unused_folders()
    return target_count
