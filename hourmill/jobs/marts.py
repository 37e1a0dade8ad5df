"""Full builds and incremental refreshes of the data marts."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from datetime import date, datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hourmill.functions.times import as_utc, timestamp_literal
from hourmill.jobs.events import EVENTS
from hourmill.jobs.upsert import upsert
from hourmill.operators.caching import cached
from hourmill.plans import activity, marts
from hourmill.schemas import EVENT
from hourmill.sources.literals import create_empty_df
from hourmill.sources.warehouse import Table, Warehouse

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Mart:
    """A table of event aggregates whose daily partitions are computed independently.

    Attributes:
        summarise: Aggregates events into the table's rows.
        event_count: Name of the column holding the number of events aggregated into each row.
        deduplicated: Whether the source is the deduplicated events rather than the raw events.
        least_rows: Minimum row count required to pass validation.
    """

    table: Table
    summarise: Callable[[DataFrame], DataFrame]
    event_count: str
    deduplicated: bool = False
    least_rows: int = 1


DEDUPLICATED_EVENTS = Table(
    "dedup_events",
    StructType([EVENT[column] for column in marts.DEDUP_COLUMNS]),
    day="event_date",
    day_of="created_at",
    cluster_by=("event_id",),
)
REPO_DAILY_STATS = Mart(
    Table("repo_daily_stats", day="day", cluster_by=("repo_name",)),
    marts.repo_days,
    "total_events",
)
DEVELOPER_DAILY_ACTIVITY = Mart(
    Table("developer_daily_activity", day="day", cluster_by=("actor_login",)),
    marts.developer_days,
    "total_events",
    deduplicated=True,
)
BOT_VS_HUMAN_ACTIVITY = Mart(
    Table("bot_vs_human_activity", day="day"),
    marts.bot_and_human_days,
    "event_count",
    deduplicated=True,
    least_rows=2,
)
DAILY_EVENT_STATS = Mart(
    Table("daily_event_stats", day="event_date"), marts.event_type_days, "event_count"
)
REPO_CONTRIBUTORS = Mart(
    Table("repo_daily_contributors", day="event_date", cluster_by=("repo_name",)),
    marts.repo_day_contributors,
    "total_events",
)
CORE_MARTS = (REPO_DAILY_STATS, DEVELOPER_DAILY_ACTIVITY, BOT_VS_HUMAN_ACTIVITY)
ALL_MARTS = (*CORE_MARTS, DAILY_EVENT_STATS, REPO_CONTRIBUTORS)

HOURLY_SUMMARY = Table(
    "hourly_activity_summary", day="day", day_of="hour", cluster_by=("hour",)
)


def build_marts(
    warehouse: Warehouse, events: DataFrame, selected_marts: Sequence[Mart] = CORE_MARTS
) -> None:
    """Rebuild the marts atomically, first rebuilding the deduplicated events if required."""
    with warehouse.atomically():
        if any(mart.deduplicated for mart in selected_marts):
            warehouse.replace(DEDUPLICATED_EVENTS, marts.deduplicate(events))
        deduped = warehouse.read(DEDUPLICATED_EVENTS)
        for mart in selected_marts:
            warehouse.replace(
                mart.table, mart.summarise(deduped if mart.deduplicated else events)
            )


def read_mart(warehouse: Warehouse, mart: Mart) -> DataFrame:
    """Read a mart, or return an empty DataFrame with its schema if it has not been built."""
    if warehouse.has_rows(mart.table):
        return warehouse.read(mart.table)
    return mart.summarise(create_empty_df(warehouse.spark, EVENT))


def verify_marts(
    warehouse: Warehouse, selected_marts: Sequence[Mart] = CORE_MARTS
) -> DataFrame:
    """Return each published table's row count, event total and minimum row count check."""

    def check_table(table: Table, count_expr: str, min_rows: int) -> DataFrame:
        return warehouse.read(table).agg(
            F.lit(table.name).alias("mart"),
            F.count("*").alias("row_count"),
            F.coalesce(F.sum(F.expr(count_expr)), F.lit(0)).alias("event_total"),
            (F.count("*") >= min_rows).alias("passed"),
        )

    checks = [
        check_table(mart.table, mart.event_count, mart.least_rows)
        for mart in selected_marts
    ]
    if any(mart.deduplicated for mart in selected_marts):
        checks.insert(0, check_table(DEDUPLICATED_EVENTS, count_expr="1", min_rows=1))
    return reduce(DataFrame.union, checks)


def absorb_events(warehouse: Warehouse, new_events: DataFrame) -> set[date | None]:
    """Upsert events into the deduplicated table and return the days that gained or lost one."""
    with cached(marts.identified(new_events)) as changes:
        return upsert(
            warehouse, DEDUPLICATED_EVENTS, changes, "event_id", marts.EVENT_VERSION
        )


def refresh_marts(
    warehouse: Warehouse,
    new_events: DataFrame,
    selected_marts: Sequence[Mart] = CORE_MARTS,
    event_table: Table = EVENTS,
) -> None:
    """Recompute only the daily partitions affected by newly loaded events.

    These are the partitions of the new events, plus any that a reloaded event moves out of.

    Args:
        event_table: The raw events table, which must already include the new events. Only read
            for marts that are not deduplicated.
    """
    with warehouse.atomically():
        if dedup_marts := [mart for mart in selected_marts if mart.deduplicated]:
            _refresh_mart_partitions(
                warehouse,
                dedup_marts,
                DEDUPLICATED_EVENTS,
                absorb_events(warehouse, new_events),
            )
        if raw_marts := [mart for mart in selected_marts if not mart.deduplicated]:
            _refresh_mart_partitions(
                warehouse, raw_marts, event_table, event_table.days_in(new_events)
            )


def _refresh_mart_partitions(
    warehouse: Warehouse,
    selected_marts: Iterable[Mart],
    source: Table,
    days: set[date | None],
) -> None:
    events = warehouse.read(source, days)
    for mart in selected_marts:
        warehouse.replace_days(mart.table, days, mart.summarise(events))
        logger.info("Refreshed %d days of %s", len(days), mart.table.name)


def summarise_hours(
    warehouse: Warehouse, events: DataFrame, run_time: datetime, lookback_hours: int = 2
) -> None:
    """Recompute the hourly summary for the last complete hours before ``run_time``.

    Meant to run hourly. A lookback of more than one hour picks up late-arriving events. Missed
    runs are backfilled from where the earliest would have started; the first run covers all
    history.
    """
    table = HOURLY_SUMMARY
    end = as_utc(run_time).replace(minute=0, second=0, microsecond=0)
    with warehouse.atomically():
        start, watermark = None, end
        if progress := warehouse.progress(table.name):
            last_end = datetime.fromisoformat(progress)
            start = min(end, last_end + timedelta(hours=1)) - timedelta(
                hours=lookback_hours
            )
            watermark = max(end, last_end)
        summary = marts.hourly_activity(activity.between(events, start, end))
        summary = summary.withColumn("etl_processed_at", timestamp_literal(run_time))
        days = {
            day
            for day in warehouse.days(table)
            if day and start.date() <= day <= end.date()
        }
        if days:
            outside_window = (F.col("hour") < timestamp_literal(start)) | (
                F.col("hour") >= timestamp_literal(end)
            )
            summary = summary.unionByName(
                warehouse.read(table, days).where(outside_window).drop("day")
            )
        warehouse.replace_days(table, days, summary)
        warehouse.record_progress(table.name, watermark.isoformat())
