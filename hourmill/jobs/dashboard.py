"""Dashboard reports built from tables maintained by the other jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourmill.jobs.loading import get_load_attempts
from hourmill.jobs.logs import read_logs
from hourmill.jobs.marts import (
    BOT_VS_HUMAN_ACTIVITY,
    DEVELOPER_DAILY_ACTIVITY,
    REPO_DAILY_STATS,
    read_mart,
)
from hourmill.jobs.run_records import RUN_LOG, STORED_OBJECTS, load_jobs
from hourmill.operators.ranking import desc_with_tie_breakers, top_n
from hourmill.plans import deliveries, logs, marts, traces
from hourmill.sources.warehouse import Warehouse


def reports(
    warehouse: Warehouse, time_zone: str = logs.DASHBOARD_ZONE
) -> dict[str, DataFrame]:
    """Return all reports by name from a consistent snapshot. Missing tables yield empty reports."""
    with warehouse.atomically():
        logs_df = read_logs(warehouse).unionByName(warehouse.read(RUN_LOG))
        objects_df = warehouse.read(STORED_OBJECTS)
        jobs_df = load_jobs(warehouse)
        processed_df = logs.processed_files(logs_df, time_zone)
        bot_activity_df = read_mart(warehouse, BOT_VS_HUMAN_ACTIVITY)
        return {
            "throughput": logs.throughput_per_day(processed_df).orderBy(F.desc("day")),
            "downloads": logs.latest_downloads(logs_df, time_zone),
            "processing": processed_df.orderBy(F.desc("timestamp_ist")),
            "loads": top_n(
                get_load_attempts(warehouse),
                desc_with_tie_breakers("attempted_at", "job_id"),
                50,
            ),
            "errors": logs.latest_errors(logs_df, time_zone),
            "latency": deliveries.file_latency(objects_df, jobs_df).orderBy(
                F.desc("landed_at")
            ),
            "unloaded": deliveries.audit_loads(objects_df, jobs_df),
            "files": build_file_trace(warehouse, time_zone),
            "repositories": marts.busiest_repo_days(
                read_mart(warehouse, REPO_DAILY_STATS)
            ),
            "developers": marts.busiest_developer_days(
                read_mart(warehouse, DEVELOPER_DAILY_ACTIVITY)
            ),
            "bots": bot_activity_df.orderBy(F.desc("day"), F.desc("event_count")),
        }


def build_file_trace(
    warehouse: Warehouse, time_zone: str = logs.DASHBOARD_ZONE
) -> DataFrame:
    """Return the processing status of each ingested or staged file, based on the run records."""
    with warehouse.atomically():
        logs_df = warehouse.read(RUN_LOG)
        objects_df = warehouse.read(STORED_OBJECTS)
        return traces.file_trace(logs_df, objects_df, load_jobs(warehouse), time_zone)
