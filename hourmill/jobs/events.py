"""Event table definitions and the jobs that populate them from already available raw lines."""

from __future__ import annotations

import logging
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourmill import schemas
from hourmill.functions.file_names import hourly_file_sort_key
from hourmill.operators.caching import cached
from hourmill.operators.joins import filter_new_rows
from hourmill.operators.ranking import first_per_key
from hourmill.plans import event_shapes, raw_events
from hourmill.sources.files import FileBatch, iter_file_batches, list_files
from hourmill.sources.folders import Folder
from hourmill.sources.warehouse import Table, Warehouse

logger = logging.getLogger(__name__)

EVENTS = Table(
    "events",
    schemas.EVENT,
    day="event_date",
    day_of="created_at",
    cluster_by=("event_type", "repo_id"),
)
WIDE_EVENTS = replace(EVENTS, name="wide_events", columns=None)
NESTED_EVENTS = replace(
    EVENTS,
    name="nested_events",
    columns=schemas.NESTED_EVENT,
    cluster_by=("event_type", "repo.id"),
)


def with_source_column(table: Table, column: str) -> Table:
    """Return the table definition with a ``file_name`` or ``object_name`` lineage column added."""
    return replace(
        table, columns=schemas.extend_schema(table.columns, **{column: schemas.STRING})
    )


@dataclass(frozen=True)
class MergeReport:
    """Counts of rows inserted and skipped by :func:`merge_events`."""

    inserted: int
    skipped: int


def merge_events(
    warehouse: Warehouse, events: DataFrame, order: str, table: Table = EVENTS
) -> MergeReport:
    """Insert events whose id is not already in the table, so replaying a file is idempotent.

    Args:
        order: Sort column for deduplication. The incoming row with the lowest value per id is kept.
    """
    with cached(events) as incoming, warehouse.atomically():
        total = incoming.count()
        deduplicated = first_per_key(incoming, "event_id", order)
        new_events = filter_new_rows(
            deduplicated, warehouse.read(table), "event_id", keys=incoming
        )
        inserted = warehouse.append_and_count(table, new_events)
    report = MergeReport(inserted, skipped=total - inserted)
    logger.info("Merged into %s: %s", table.name, report)
    return report


def merge_files(
    warehouse: Warehouse, landing: str, run_time: datetime, table: Table = EVENTS
) -> MergeReport:
    """Run :func:`merge_events` on landed files. Unreadable files are logged and skipped.

    For duplicate ids, the first line from the earliest hour is kept.
    """
    folder = Folder(warehouse.spark, landing)
    hour_key = hourly_file_sort_key("file_name")
    reports = []

    def merge(readable: FileBatch) -> None:
        lines = readable.lines_by_part().withColumn(
            "place", F.struct(hour_key, "part", "line_id")
        )
        incoming = raw_events.accepted_events(lines.drop("part", "line_id"), run_time)
        reports.append(merge_events(warehouse, incoming, "place", table))

    for batch in iter_file_batches(folder, list_files(folder), order=hour_key):
        batch.process(merge)
    return MergeReport(
        sum(report.inserted for report in reports),
        sum(report.skipped for report in reports),
    )


def build_wide_table(warehouse: Warehouse, lines: DataFrame, run_time: datetime) -> int:
    """Rebuild the wide event table and return the count of lines missing an id, type or timestamp."""
    with warehouse.atomically():
        # Invalid lines go to the null date partition, where they are cheap to count.
        warehouse.replace(WIDE_EVENTS, event_shapes.parse_wide_records(lines, run_time))
        null_partition = warehouse.read(WIDE_EVENTS, [None])
        dropped_count = null_partition.where(F.isnull("created_at")).count()
        warehouse.replace_days(
            WIDE_EVENTS, [None], null_partition.where(F.isnotnull("created_at"))
        )
    logger.info("Built %s: %d lines dropped", WIDE_EVENTS.name, dropped_count)
    return dropped_count


def build_nested_table(
    warehouse: Warehouse, lines: DataFrame, run_time: datetime
) -> None:
    """Rebuild the nested event table, which stores actor, repository and issue as structs."""
    warehouse.replace(NESTED_EVENTS, event_shapes.nested_events(lines, run_time))
