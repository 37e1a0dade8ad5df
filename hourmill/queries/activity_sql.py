"""DuckDB reference SQL for the queries in :mod:`hourmill.queries.activity`."""

from __future__ import annotations

from hourmill.queries.common_sql import (
    EVENTS_WITH_REQUIRED_FIELDS,
    REPORT_TIME,
    elements,
    flag,
    kind,
    deduplicate_events,
    rank,
    text,
)

_EVENT_TYPES_AGG = (
    "string_agg(DISTINCT event_type, ', ' ORDER BY event_type) AS event_types"
)

HOURLY_TOTALS = """
SELECT date_trunc('hour', created_at) AS hour, count(*) AS total_events,
       count(DISTINCT actor_id) AS distinct_actors, count(DISTINCT repo_id) AS distinct_repos
FROM activity_events WHERE created_at IS NOT NULL GROUP BY ALL
"""

HOURLY_HEATMAP = """
SELECT hour(created_at)::INT AS hour_of_day, event_type, count(*) AS event_count
FROM activity_events WHERE created_at IS NOT NULL GROUP BY ALL
"""

USERS_BY_TYPE_EXACT = """
SELECT event_type, count(*) AS event_count, count(DISTINCT actor_login) AS unique_users
FROM activity_events GROUP BY ALL
"""

EVENT_TYPE_SUMMARY = """
SELECT event_type, count(*) AS event_count, count(DISTINCT repo_id) AS unique_repos,
       count(DISTINCT actor_id) AS unique_actors
FROM activity_events GROUP BY ALL
"""

EVENT_TYPE_SHARE = """
SELECT day, event_type, count(*) AS event_count,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY day) AS percentage,
       count(DISTINCT repo_id) AS unique_repos, count(DISTINCT actor_id) AS unique_actors
FROM (SELECT *, created_at::DATE AS day FROM activity_events) GROUP BY day, event_type
"""

TOP_REPOS_LAST_DAY = f"""
SELECT {rank("count(*) DESC, repo_name")}, repo_name, count(*) AS event_count,
       count(DISTINCT actor_id) AS unique_contributors, {_EVENT_TYPES_AGG}
FROM activity_events WHERE created_at >= {REPORT_TIME} - INTERVAL 24 HOUR
GROUP BY repo_name QUALIFY row_rank <= 100
"""

MOST_ACTIVE_USERS = f"""
SELECT day, {rank("count(*) DESC, actor_login", within="day")}, actor_login,
       count(*) AS total_events, count(DISTINCT repo_id) AS unique_repos, {_EVENT_TYPES_AGG}
FROM (SELECT *, created_at::DATE AS day FROM activity_events) WHERE day IS NOT NULL
GROUP BY day, actor_login QUALIFY row_rank <= 100
"""

PUSH_STATISTICS = f"""
SELECT day, {rank("count(*) DESC, repo_name", within="day")}, repo_name,
       avg(payload_size) AS avg_commits_per_push, max(payload_size) AS max_commits_in_single_push,
       count(*) AS total_pushes
FROM (SELECT *, created_at::DATE AS day FROM activity_events)
WHERE day IS NOT NULL AND event_type = 'PushEvent'
GROUP BY day, repo_name QUALIFY row_rank <= 50
"""

REPO_EVENT_TYPES = (
    f"SELECT repo_id, {_EVENT_TYPES_AGG} FROM activity_events GROUP BY repo_id"
)

ISSUE_LABEL_USAGE = f"""
SELECT label.name AS label_name, count(DISTINCT event_id) AS event_count,
       count(DISTINCT repo_id) AS repo_count,
       min(created_at) AS first_seen, max(created_at) AS last_seen
FROM (SELECT *, unnest(payload_issue_labels) AS label FROM ({deduplicate_events("activity_events")}))
WHERE label.name IS NOT NULL GROUP BY ALL
"""

PREVIOUS_EVENT_PER_ACTOR = """
SELECT event_id, event_type, actor_login, created_at,
       lag(created_at) OVER (
           PARTITION BY actor_login
           ORDER BY created_at NULLS FIRST, event_id NULLS FIRST, event_type NULLS FIRST
       ) AS prev_event
FROM activity_events
"""

RECENT_EVENTS = f"""
SELECT {rank("created_at DESC, event_id, event_type, actor_login")},
       event_id, event_type, actor_login, created_at
FROM activity_events
WHERE event_type IN ('PushEvent', 'PullRequestEvent')
  AND created_at >= TIMESTAMPTZ '2025-01-01 00:00:00+00'
QUALIFY row_rank <= 1000
"""

PR_MERGE_RATE = f"""
SELECT {rank("merge_rate DESC, repo_name")}, *
FROM (
    SELECT {text("repo.name")} AS repo_name, count(*) AS total_prs,
           sum({flag("payload.pull_request.merged")}::INT)::BIGINT AS merged_prs,
           100 * merged_prs / total_prs AS merge_rate
    FROM ({EVENTS_WITH_REQUIRED_FIELDS})
    WHERE event_type = 'PullRequestEvent' AND created_at::DATE >= DATE '2026-02-09'
    GROUP BY repo_name HAVING total_prs >= 10
)
QUALIFY row_rank <= 50
"""

_PUSHES = f"""
SELECT *, created_at::DATE AS day, {text("repo.name")} AS repo_name,
       {text("payload.ref")} AS branch_ref, {elements("payload.commits")} AS commits,
       if({kind("payload.commits")} = 'ARRAY', len(commits), NULL) AS commit_count
FROM ({EVENTS_WITH_REQUIRED_FIELDS}) WHERE event_type = 'PushEvent'
"""

LARGEST_PUSHES = f"""
SELECT day, {rank("commit_count DESC, event_id, repo_name, branch_ref", within="day")},
       event_id, repo_name, commit_count, branch_ref
FROM ({_PUSHES}) QUALIFY row_rank <= 100
"""

PUSH_COMMIT_ROWS = f"""
SELECT line_id, (place - 1)::INT AS commit_position, event_id, repo_name, branch_ref,
       {text("sha", "c")} AS sha, {text("author.name", "c")} AS author_name,
       {text("author.email", "c")} AS author_email, {text("message", "c")} AS message,
       {flag("distinct", "c")} AS is_distinct
FROM (SELECT *, unnest(commits) AS c, generate_subscripts(commits, 1) AS place FROM ({_PUSHES}))
"""
