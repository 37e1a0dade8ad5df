"""DuckDB SQL equivalents of the queries in :mod:`hourmill.queries.tables`."""

from __future__ import annotations

from hourmill.queries.common_sql import count_where, deduplicate_events, total


def _build_upsert_sql(versions_table: str, key_column: str) -> str:
    is_incremental = "last_updated >= TIMESTAMPTZ '2026-03-01 00:00:00+00'"
    return f"""
    SELECT *, CASE WHEN bool_and({is_incremental}) OVER same_key THEN 'inserted'
                   WHEN bool_or({is_incremental}) OVER same_key THEN 'updated'
                   ELSE 'unchanged' END AS change_kind
    FROM {versions_table}
    WINDOW same_key AS (PARTITION BY {key_column})
    QUALIFY row_number() OVER (PARTITION BY {key_column} ORDER BY last_updated DESC) = 1
    """


PARTITIONED_EVENT_LOOKUP = """
SELECT * EXCLUDE (payload_issue_labels, etl_create_ts, etl_create_id)
FROM activity_events
WHERE event_type = 'PushEvent' AND created_at >= TIMESTAMPTZ '2026-02-01 00:00:00+00'
  AND created_at < TIMESTAMPTZ '2026-03-01 00:00:00+00'
"""

EXPIRE_EVENT_PARTITIONS = """
SELECT event_date, coalesce(event_date < DATE '2025-03-05', false) AS expired, rows_before,
       if(expired, 0, rows_before) AS rows_after
FROM (SELECT created_at::DATE AS event_date, count(*) AS rows_before
      FROM activity_events GROUP BY ALL)
"""

UPSERT_REPOSITORIES = _build_upsert_sql("repo_versions", "repo_id")

UPSERT_USERS = _build_upsert_sql("user_versions", "user_id")

EVENTS_WITH_DIMENSIONS = f"""
SELECT e.event_id, e.event_type, e.created_at, e.repo_id, e.actor_id,
       r.repo_id IS NOT NULL AS repo_known, r.repo_name AS current_repo_name, r.main_language,
       r.stargazers_count, r.topics,
       u.user_id IS NOT NULL AS user_known, u.login AS current_login, u.account_type, u.company
FROM activity_events AS e
LEFT JOIN ({UPSERT_REPOSITORIES}) AS r ON e.repo_id = r.repo_id
LEFT JOIN ({UPSERT_USERS}) AS u ON e.actor_id = u.user_id
"""

LANGUAGE_DAILY_ACTIVITY = f"""
SELECT e.created_at::DATE AS day, r.main_language, count(*) AS event_count,
       {count_where("event_type = 'WatchEvent'")} AS stars,
       {total("payload_distinct_size")} AS distinct_commits,
       count(DISTINCT e.repo_id) AS active_repos, count(DISTINCT actor_id) AS active_actors
FROM ({deduplicate_events("activity_events")}) AS e
LEFT JOIN ({UPSERT_REPOSITORIES}) AS r ON e.repo_id = r.repo_id
GROUP BY ALL
"""
