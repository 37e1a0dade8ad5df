"""DuckDB SQL equivalents of the final results of :mod:`hourmill.queries.streams`.

Queries with an ``_EXACT`` suffix use exact counts where the streaming job uses approximate ones.
"""

from __future__ import annotations

from hourmill.queries import ingest_sql, marts_sql, monitoring_sql, news_sql

STREAM_ARCHIVE_INGEST = f"""
SELECT file_name, created_at::DATE AS event_date, * EXCLUDE (file_name)
FROM ({ingest_sql.STAGE_ARCHIVE_FILES})
"""

STREAM_STAGED_LOAD = ingest_sql.LOADED_STAGED_ROWS

STREAM_DEDUP_EVENTS = marts_sql.DEDUP_EVENTS

STREAM_HOURLY_ACTIVITY_EXACT = marts_sql.HOURLY_ACTIVITY

STREAM_REPO_DAILY_REFRESH_EXACT = marts_sql.REPO_DAILY_STATS_EXACT

STREAM_JOB_FAILURE_ALERTS = monitoring_sql.JOB_FAILURE_ALERTS

STREAM_NEWS_STORIES = f"""
SELECT item_id AS story_id, item_type AS story_type, {news_sql.STORY_VALUES}
FROM news_items WHERE item_type IN ('story', 'job', 'poll')
QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY fetched_at DESC) = 1
"""
