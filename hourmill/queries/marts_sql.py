"""The results of :mod:`hourmill.queries.marts`, stated in DuckDB's SQL.

Statements whose name ends in ``_EXACT`` count exactly what the query only estimates.
"""

from __future__ import annotations

from hourmill.queries.common_sql import (
    ACCEPTED_EVENTS,
    REPORT_TIME,
    count_where,
    deduplicate_events,
    rank,
    total,
)


def _count_event_type(name: str) -> str:
    return count_where(f"event_type = '{name}Event'")


def _developer_daily_sql(events: str) -> str:
    return f"""
    SELECT created_at::DATE AS day, actor_login, actor_id, count(*) AS total_events,
           {_count_event_type("Push")} AS pushes, {_count_event_type("Issues")} AS issues_opened,
           {_count_event_type("PullRequest")} AS prs_opened, {_count_event_type("IssueComment")} AS comments,
           {total("payload_distinct_size")} AS distinct_commits,
           count(DISTINCT repo_name) AS repos_touched,
           min(created_at) AS first_event, max(created_at) AS last_event,
           date_sub('minute', min(created_at), max(created_at)) AS active_minutes
    FROM ({deduplicate_events(events)}) GROUP BY ALL
    """


DEDUP_EVENTS = deduplicate_events("activity_events")

DEVELOPER_DAILY_ACTIVITY = _developer_daily_sql("activity_events")

REFRESH_DEVELOPER_MART = _developer_daily_sql(
    f"(FROM activity_events UNION ALL BY NAME ({ACCEPTED_EVENTS}))"
)

BOT_VS_HUMAN_ACTIVITY = rf"""
SELECT created_at::DATE AS day,
       if(regexp_matches(actor_login, '(\[bot\]|-bot|Bot)$|^(dependabot|renovate|github-actions)$'),
          'bot', 'human') AS actor_type,
       count(*) AS event_count, count(DISTINCT actor_login) AS unique_actors,
       count(DISTINCT repo_name) AS unique_repos,
       {_count_event_type("Push")} AS pushes, {_count_event_type("PullRequest")} AS prs
FROM ({DEDUP_EVENTS}) GROUP BY ALL
"""

REPO_DAILY_STATS_EXACT = f"""
SELECT created_at::DATE AS day, repo_name, count(*) AS total_events, {_count_event_type("Push")} AS pushes,
       {_count_event_type("Issues")} AS issues, {_count_event_type("PullRequest")} AS pull_requests,
       {_count_event_type("Watch")} AS stars, {_count_event_type("Fork")} AS forks,
       count(DISTINCT actor_login) AS unique_contributors
FROM activity_events GROUP BY ALL
"""

REPO_DAILY_CONTRIBUTORS = f"""
SELECT repo_name, created_at::DATE AS event_date, count(*) AS total_events,
       count(DISTINCT actor_id) AS unique_contributors, {_count_event_type("Push")} AS push_events
FROM activity_events GROUP BY ALL
"""

DAILY_EVENT_STATS_EXACT = """
SELECT created_at::DATE AS event_date, event_type, count(*) AS event_count,
       count(DISTINCT actor_login) AS unique_users
FROM activity_events WHERE event_date >= DATE '2025-01-01' GROUP BY ALL
"""

HOURLY_ACTIVITY = f"""
SELECT date_trunc('hour', created_at) AS hour, event_type, count(*) AS event_count,
       count(DISTINCT actor_login) AS unique_actors, count(DISTINCT repo_name) AS unique_repos,
       {total("payload_size")} AS total_commits,
       {total("payload_distinct_size")} AS distinct_commits
FROM activity_events WHERE created_at IS NOT NULL GROUP BY ALL
"""

HOURLY_ACTIVITY_SUMMARY = f"""
SELECT *, if(hour >= date_trunc('hour', {REPORT_TIME}) - INTERVAL 2 HOUR,
             {REPORT_TIME}, {REPORT_TIME} - INTERVAL 1 HOUR) AS etl_processed_at
FROM ({HOURLY_ACTIVITY}) WHERE hour < date_trunc('hour', {REPORT_TIME})
"""

BUILD_AND_VERIFY_MARTS = f"""
SELECT 'dedup_events' AS mart, count(*) AS row_count, count(*) AS event_total,
       count(*) >= 1 AS passed
FROM ({DEDUP_EVENTS})
UNION ALL
SELECT 'repo_daily_stats', count(*), {total("total_events")}, count(*) >= 1
FROM ({REPO_DAILY_STATS_EXACT})
UNION ALL
SELECT 'developer_daily_activity', count(*), {total("total_events")}, count(*) >= 1
FROM ({DEVELOPER_DAILY_ACTIVITY})
UNION ALL
SELECT 'bot_vs_human_activity', count(*), {total("event_count")}, count(*) >= 2
FROM ({BOT_VS_HUMAN_ACTIVITY})
"""

TOP_REPOSITORIES_EXACT = f"""
SELECT {rank("total_events DESC, day, repo_name")}, *
FROM ({REPO_DAILY_STATS_EXACT}) QUALIFY row_rank <= 50
"""

TOP_DEVELOPERS = f"""
SELECT {rank("total_events DESC, day, actor_login, actor_id")}, * EXCLUDE (first_event, last_event)
FROM ({DEVELOPER_DAILY_ACTIVITY}) QUALIFY row_rank <= 50
"""
