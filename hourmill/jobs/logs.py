"""Log sink that stores the pipeline's own log entries in one table per log."""

from __future__ import annotations

import re
from datetime import date

from pyspark.sql import DataFrame

from hourmill.functions.times import utc_date
from hourmill.operators.caching import cached
from hourmill.plans import logs
from hourmill.schemas import FLAT_LOG_ENTRY, INT, STRING, build_struct
from hourmill.sources.literals import create_literal_df, create_empty_df
from hourmill.sources.warehouse import Table, Warehouse

SERVICE_NAME_FILTER = "event-archive"

_TABLE_PREFIX = "log_"
_LOG_ENTRY_KEY = ["log_name", "insert_id", "logged_at"]


def get_log_table(log_name: str) -> Table:
    """Return the table for a log, hex-escaping characters that are invalid in a table name."""
    escaped_name = re.sub(r"[^a-z0-9]", lambda match: f"_{ord(match[0]):x}_", log_name)
    return Table(
        _TABLE_PREFIX + escaped_name,
        FLAT_LOG_ENTRY,
        day="log_date",
        cluster_by=("logged_at",),
    )


def export_logs(
    warehouse: Warehouse, entries: DataFrame, service_filter: str = SERVICE_NAME_FILTER
) -> None:
    """Append new log entries from the pipeline's services, partitioned by log date."""
    with cached(
        logs.filter_by_service(logs.flatten_entries(entries), service_filter)
    ) as service_entries:
        # Safe to collect: each name maps to a table, which the warehouse's listing holds anyway.
        if not (
            names := [
                row.log_name
                for row in service_entries.select("log_name").distinct().collect()
            ]
        ):
            return
        tables = [get_log_table(name) for name in names]
        table_indices = create_literal_df(
            warehouse.spark, enumerate(names), build_struct(log=INT, log_name=STRING)
        )
        with warehouse.atomically():
            existing_keys = (
                read_logs(warehouse, tables[0].days_in(service_entries))
                .select(*_LOG_ENTRY_KEY)
                .distinct()
            )
            new_entries = service_entries.join(
                existing_keys, _LOG_ENTRY_KEY, "left_anti"
            ).join(table_indices, "log_name")
            warehouse.append_each(tables, new_entries, "log")


def read_logs(warehouse: Warehouse, days: set[date | None] | None = None) -> DataFrame:
    """Return the union of all exported logs, optionally limited to ``days``. Empty if none exist."""
    tables = [
        table for table in warehouse.tables() if table.name.startswith(_TABLE_PREFIX)
    ]
    if not tables:
        return create_empty_df(warehouse.spark, FLAT_LOG_ENTRY)
    entries = warehouse.read_together(tables, days).withColumn(
        "log_date", utc_date("logged_at")
    )
    return entries.select(*FLAT_LOG_ENTRY.names)
