"""Jobs for hourly event archives. Timestamps are ISO-8601, in UTC unless an offset is given."""

from __future__ import annotations

import json
from collections.abc import Mapping
from datetime import datetime, timedelta
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourmill import schemas
from hourmill.functions.times import timestamp_literal
from hourmill.functions.urls import TWO_LABEL_SUFFIXES
from hourmill.jobs import (
    dead_letters,
    events,
    loading,
    logs,
    maintenance,
    marts,
    news,
    upsert,
)
from hourmill.jobs.audit import audit_landing
from hourmill.jobs.dashboard import reports
from hourmill.jobs.discussions import SiteConfig, import_items
from hourmill.jobs.events import EVENTS
from hourmill.jobs.ingest import ingest_files, stage_files
from hourmill.jobs.landing import land_hours
from hourmill.plans import activity, integrity, profiles
from hourmill.plans.logs import DASHBOARD_ZONE
from hourmill.queries import named_queries
from hourmill.sources.files import read_lines_skip_corrupt_files
from hourmill.sources.inputs import read_rows, stream_rows
from hourmill.sources.warehouse import Warehouse
from hourmill.streaming import arrivals, tables

_STREAMS = {
    "unique-events": (tables.keep_unique_events, schemas.EVENT),
    "hourly-activity": (tables.keep_hourly_activity, schemas.EVENT),
    "repo-days": (tables.keep_repo_days, schemas.EVENT),
    "job-failures": (tables.watch_job_failures, schemas.LOG_ENTRY),
    "stories": (tables.keep_current_stories, schemas.NEWS_ITEM),
}
_PROFILES = {
    "verdict": profiles.schema_verdicts,
    "issues": profiles.issue_samples,
    "presence": profiles.field_presence,
    "json-types": profiles.json_types,
    "event-types": profiles.type_mix,
    "payloads": profiles.payload_coverage,
    "conversions": profiles.coercion_nulls,
}


def land(
    spark: SparkSession,
    *,
    source: str,
    landing: str,
    first_run: datetime,
    last_run: datetime,
) -> DataFrame:
    """Copy the hourly files for a range of runs from a table of raw lines to the landing folder."""
    return land_hours(
        read_rows(spark, source, schemas.ARCHIVE_LINE), landing, first_run, last_run
    )


def ingest(
    warehouse: Warehouse, *, landing: str, run_time: datetime, staging: str = ""
) -> None:
    """Validate, flatten, stage and load all new landed files."""
    ingest_files(warehouse, landing, staging or None, run_time)


def stage(
    warehouse: Warehouse,
    *,
    landing: str,
    staging: str,
    run_time: datetime,
    only_new: bool,
) -> None:
    """Validate and flatten landed files, and write them to staging."""
    stage_files(warehouse, landing, staging, run_time, only_new)


def load(warehouse: Warehouse, *, staging: str) -> DataFrame:
    """Load new staged files and retry previously failed ones."""
    loading.load_files(warehouse, staging)
    return loading.get_latest_attempts(warehouse)


def reload(warehouse: Warehouse, *, staging: str) -> None:
    """Overwrite the event table with all staged files, adding a column for each new field."""
    loading.reload_table(warehouse, staging)


def merge(
    warehouse: Warehouse, *, landing: str, run_time: datetime
) -> events.MergeReport:
    """Insert events from landed files, skipping ids already in the event table."""
    return events.merge_files(warehouse, landing, run_time)


def profile(spark: SparkSession, *, landing: str, report: str = "verdict") -> DataFrame:
    """Profile the raw files in a folder.

    Available reports: verdict, issues, presence, json-types, event-types, payloads and conversions.
    """
    return _get_choice(report, _PROFILES)(read_lines_skip_corrupt_files(spark, landing))


def reconcile(warehouse: Warehouse, *, landing: str) -> DataFrame:
    """Compare each field's distinct values between the event table and a folder's raw files."""
    return integrity.reconcile(
        warehouse.read(EVENTS), read_lines_skip_corrupt_files(warehouse.spark, landing)
    )


def audit(
    warehouse: Warehouse, *, landing: str, report_folder: str, run_time: datetime
) -> DataFrame:
    """Profile a landing folder and report, per file, the events missing from the event table.

    All reports are written to the report folder, which the sql command can query as a warehouse.
    """
    file_audit_df = audit_landing(warehouse, landing, report_folder, run_time)
    return file_audit_df.orderBy("reconciled", "file_name")


def build_event_shapes(
    warehouse: Warehouse, *, landing: str, run_time: datetime
) -> None:
    """Rebuild the wide and nested event tables from landed files."""
    lines_df = read_lines_skip_corrupt_files(warehouse.spark, landing)
    with warehouse.atomically():
        events.build_wide_table(warehouse, lines_df, run_time)
        events.build_nested_table(warehouse, lines_df, run_time)


def replay_dead_letters(
    warehouse: Warehouse, *, run_time: datetime, queue: str = ""
) -> DataFrame:
    """Retry quarantined lines, requeued messages and messages from an optional external queue."""
    messages_df = dead_letters.read_internal_queue(warehouse)
    if queue:
        messages_df = messages_df.union(
            read_rows(warehouse.spark, queue, schemas.DEAD_LETTER)
        )
    dead_letters.replay_queue(warehouse, messages_df, run_time)
    return warehouse.read(dead_letters.RETRY_OUTCOMES).groupBy("outcome").count()


def build_marts(warehouse: Warehouse) -> DataFrame:
    """Build all marts from the event table and verify that each is populated."""
    marts.build_marts(warehouse, warehouse.read(EVENTS), marts.ALL_MARTS)
    return marts.verify_marts(warehouse, marts.ALL_MARTS)


def refresh_marts(warehouse: Warehouse, *, loaded_since: datetime) -> None:
    """Recompute the marts for the days affected by events loaded since the given timestamp."""
    new_events_df = warehouse.read(EVENTS).where(
        F.col("etl_create_ts") >= timestamp_literal(loaded_since)
    )
    marts.refresh_marts(warehouse, new_events_df, marts.ALL_MARTS)


def summarise_hours(warehouse: Warehouse, *, run_time: datetime) -> None:
    """Update the hourly summary, backfilling missed runs."""
    marts.summarise_hours(warehouse, warehouse.read(EVENTS), run_time)


def verify_hours(
    warehouse: Warehouse,
    *,
    first_hour: datetime,
    last_hour: datetime,
    least_rows: int = integrity.MIN_ROWS_PER_HOUR,
    most_rows: int = integrity.MAX_ROWS_PER_HOUR,
) -> DataFrame:
    """List the hours in a range that have no data, an out-of-range row count or duplicate ids."""
    events_df = activity.between(
        warehouse.read(EVENTS), first_hour, last_hour + timedelta(hours=1)
    )
    checks_df = integrity.check_hourly_integrity(
        events_df, first_hour, last_hour, least_rows, most_rows
    )
    return checks_df.where("NOT passed").orderBy("hour")


def upsert_repositories(warehouse: Warehouse, *, fetches: str) -> DataFrame:
    """Upsert fetched repositories into the repository dimension table."""
    updates_df = read_rows(warehouse.spark, fetches, schemas.REPOSITORY)
    return (
        upsert.upsert_repositories(warehouse, updates_df).groupBy("change_kind").count()
    )


def upsert_users(warehouse: Warehouse, *, fetches: str) -> DataFrame:
    """Upsert fetched accounts into the user dimension table."""
    updates_df = read_rows(warehouse.spark, fetches, schemas.USER)
    return upsert.upsert_users(warehouse, updates_df).groupBy("change_kind").count()


def export_logs(
    warehouse: Warehouse, *, entries: str, file_format: str = "json"
) -> None:
    """Export log entries from the pipeline's services to one table per log."""
    logs.export_logs(
        warehouse, read_rows(warehouse.spark, entries, schemas.LOG_ENTRY, file_format)
    )


def ingest_news(
    warehouse: Warehouse,
    *,
    snapshots: str,
    run_time: datetime,
    items: str = "",
    suffixes: str = ",".join(TWO_LABEL_SUFFIXES),
) -> None:
    """Load stories and comments from new snapshot files, optionally linking them via known items.

    Suffixes is a comma-separated list of two-label public suffixes, such as co.uk.
    """
    known_items_df = (
        read_rows(warehouse.spark, items, schemas.NEWS_ITEM) if items else None
    )
    news.ingest_snapshot_files(
        warehouse, snapshots, run_time, known_items_df, suffixes.split(",")
    )


def rebuild_news_users(warehouse: Warehouse, *, profiles: str) -> None:
    """Rebuild the news users table."""
    news.rebuild_users(
        warehouse, read_rows(warehouse.spark, profiles, schemas.NEWS_PROFILE)
    )


def watch_landing(
    warehouse: Warehouse, *, landing: str, every_seconds: int = 0
) -> None:
    """Ingest raw files as they land. Without a trigger interval, stop once caught up."""
    trigger_interval = timedelta(seconds=every_seconds)
    arrivals.ingest_arriving_files(
        warehouse, landing, every=trigger_interval
    ).awaitTermination()


def watch_staging(
    warehouse: Warehouse, *, staging: str, every_seconds: int = 0
) -> None:
    """Load staged files as they arrive. Without a trigger interval, stop once caught up."""
    trigger_interval = timedelta(seconds=every_seconds)
    arrivals.load_arriving_files(
        warehouse, staging, every=trigger_interval
    ).awaitTermination()


def watch_news(
    warehouse: Warehouse,
    *,
    snapshots: str,
    run_time: datetime,
    items: str = "",
    suffixes: str = ",".join(TWO_LABEL_SUFFIXES),
    every_seconds: int = 0,
) -> None:
    """Merge snapshot files into the story and comment tables as they arrive.

    Fetched items, if given, are merged first. Without a trigger interval, stop once caught up;
    with one, each micro-batch gets its own timestamp.
    """
    site_config = SiteConfig(suffixes=suffixes.split(","))
    trigger_interval = timedelta(seconds=every_seconds)
    if items:
        items_df = read_rows(warehouse.spark, items, schemas.NEWS_ITEM)
        import_items(warehouse, items_df, site_config, run_time)
    batch_time = None if trigger_interval else run_time
    arrivals.merge_arriving_snapshots(
        warehouse, snapshots, site_config, batch_time, trigger_interval
    ).awaitTermination()


def keep_current(
    warehouse: Warehouse, *, table: str, source: str, every_seconds: int = 0
) -> None:
    """Update a table incrementally by streaming Parquet files from a folder.

    Available tables: unique-events, hourly-activity, repo-days, job-failures and stories.
    """
    start_stream, schema = _get_choice(table, _STREAMS)
    stream_df = stream_rows(warehouse.spark, source, schema)
    start_stream(
        warehouse, stream_df, timedelta(seconds=every_seconds)
    ).awaitTermination()


def expire(
    warehouse: Warehouse,
    *,
    run_time: datetime,
    retention_days: int = 366,
    table: str = EVENTS.name,
) -> DataFrame:
    """Drop a table's daily partitions that are older than the retention period."""
    target_table = _get_choice(table, {t.name: t for t in warehouse.tables() if t.day})
    return maintenance.drop_expired_partitions(
        warehouse, run_time.date(), retention_days, target_table
    )


def compact(warehouse: Warehouse, *, least_writes: int = 12) -> None:
    """Compact daily partitions fragmented by many small appends, across all tables."""
    for table in warehouse.tables():
        maintenance.compact(warehouse, table, least_writes)


def add_stamps(warehouse: Warehouse) -> None:
    """Add audit columns to a legacy event table without rewriting it."""
    maintenance.add_audit_columns(warehouse)


def migrate(warehouse: Warehouse) -> str:
    """Migrate a legacy event table to a layout partitioned by load date."""
    return f"{maintenance.migrate_to_audited_table(warehouse)} rows moved"


def unused_paths(warehouse: Warehouse) -> str:
    """List unused warehouse paths. They are safe to delete while no job is running."""
    return "\n".join(warehouse.unused_folders() + warehouse.old_listings())


def dashboard(
    warehouse: Warehouse, *, report: str, zone: str = DASHBOARD_ZONE
) -> DataFrame:
    """Show a dashboard report.

    Available reports: throughput, downloads, processing, loads, errors, latency, unloaded, files,
    repositories, developers and bots.
    """
    return _get_choice(report, reports(warehouse, zone))


def sql(warehouse: Warehouse, *, statement: str, parameters: str = "{}") -> DataFrame:
    """Run Spark SQL on the warehouse tables. Pass named parameters such as :type as a JSON object."""
    warehouse.register_views()
    return warehouse.spark.sql(statement, args=json.loads(parameters))


def query(spark: SparkSession, *, name: str, data_dir: str) -> DataFrame:
    """Run a named query on a folder of input tables."""
    return _get_choice(name, named_queries())(spark, data_dir)


def _get_choice(name: str, choices: Mapping[str, Any]) -> Any:
    if name not in choices:
        raise SystemExit(f"{name!r} is not one of: {', '.join(sorted(choices))}")
    return choices[name]
