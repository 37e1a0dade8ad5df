"""DuckDB SQL equivalents of the queries in :mod:`hourmill.queries.ingest`."""

from __future__ import annotations

from hourmill.queries.common_sql import (
    ACCEPTED_EVENTS,
    VIOLATED_RULES,
    VALIDATED_LINES,
    EVENTS_WITH_REQUIRED_FIELDS,
    RUN_TIME,
    content,
    count_where,
    elements,
    flag,
    integer,
    is_blank,
    json_object,
    kind,
    labels,
    file_name_errors,
    text,
    time,
)
from hourmill.schemas import EVENT, BOOLEAN, LABEL, LONG, STRING, TIMESTAMP

LAND_HOURLY_FILES = """
WITH runs AS (
    SELECT run_time, strftime(run_time - INTERVAL 1 HOUR, '%Y-%m-%d-%-H.json.gz') AS file_name
    FROM generate_series(TIMESTAMPTZ '2026-03-06 00:30:00+00', TIMESTAMPTZ '2026-03-11 00:30:00+00',
                         INTERVAL 1 HOUR) AS series(run_time)
), sizes AS (
    SELECT file_name, count(*) AS lines, sum(strlen(raw_line) + 1)::BIGINT AS bytes
    FROM archive_lines GROUP BY ALL
), decided AS (
    SELECT *, CASE WHEN 'event-archive/raw/' || file_name IN (
                       SELECT object_name FROM storage_notices WHERE bucket_name LIKE '%-landing')
                   THEN 'skipped' WHEN lines IS NULL THEN 'failed' ELSE 'landed' END AS status
    FROM runs LEFT JOIN sizes USING (file_name)
)
SELECT run_time, file_name, status, if(status = 'landed', lines, NULL) AS line_count,
       if(status = 'landed', bytes, NULL) AS raw_bytes
FROM decided
"""

ROUTE_LANDING_NOTICES = f"""
SELECT DISTINCT notice_id, bucket_name, object_name, route[1] AS status, route[2] AS reason
FROM (
    SELECT *, CASE
        WHEN coalesce(object_name, '') NOT LIKE 'event-archive/%'
            THEN ['ignored', 'path_not_matching']
        WHEN object_name NOT LIKE '%.json.gz' THEN ['ignored', 'extension_not_matching']
        WHEN object_name NOT LIKE '%/raw/%' THEN ['ignored', 'subdirectory_not_matching']
        WHEN size_bytes IS NULL THEN ['error', 'size_unknown']
        WHEN size_bytes > 52428800 THEN ['rejected', 'too_large']
        WHEN len({file_name_errors("string_split(object_name, '/')[-1]")}) > 0
            THEN ['failed', 'bad_file_name']
        ELSE ['accepted'] END AS route
    FROM storage_notices WHERE bucket_name LIKE '%-landing'
)
"""

ROUTE_STAGING_NOTICES = """
SELECT DISTINCT notice_id, bucket_name, object_name,
       if(reason IS NULL, 'accepted', 'skipped') AS status, reason
FROM (
    SELECT *, CASE WHEN coalesce(object_name, '') NOT LIKE '%.ndjson.gz' THEN 'invalid_extension'
                   WHEN object_name NOT LIKE 'processed/%' THEN 'invalid_prefix' END AS reason
    FROM storage_notices WHERE bucket_name LIKE '%-staging'
)
"""

VALIDATE_FILE_NAMES = f"""
WITH names AS (
    SELECT file_name FROM archive_lines
    UNION
    SELECT string_split(object_name, '/')[-1] FROM storage_notices
    WHERE bucket_name LIKE '%-landing' AND object_name IS NOT NULL
)
SELECT file_name, len(errors) = 0 AS is_valid, errors
FROM (SELECT file_name, {file_name_errors("file_name")} AS errors FROM names)
"""

QUARANTINE_ARCHIVE_LINES = f"""
SELECT file_name, raw_line, reasons FROM ({VALIDATED_LINES}) WHERE len(reasons) > 0
"""

# Excludes the completion log message because it contains a measured duration.
ARCHIVE_FILE_COUNTS = f"""
SELECT file_name, {count_where("NOT is_blank")} AS records_in,
       {count_where("len(reasons) = 0")} AS records_out,
       {count_where("len(reasons) > 0")} AS errors,
       {count_where("list_contains(reasons, 'created_at_future')")} AS warnings,
       records_out > 0 AND errors < records_in / 10 AS success
FROM ({VALIDATED_LINES}) GROUP BY file_name
"""

FILE_TRACE_COUNTS = f"""
WITH files AS (
    SELECT *, len({file_name_errors("file_name")}) = 0 AS is_taken FROM ({ARCHIVE_FILE_COUNTS})
)
SELECT file_name, 'completed' AS status, DATE '2026-03-11' AS processing_date, records_in,
       records_out, errors, count(*) OVER () AS day_files,
       (20000 * sum(errors) OVER () + sum(records_in) OVER ())
           // nullif(2 * sum(records_in) OVER (), 0) / 100 AS day_error_rate_pct,
       coalesce(day_error_rate_pct > 5, false) AS day_flagged,
       (records_out + 49999) // 50000 AS chunk_count, chunk_count AS chunks_loaded,
       records_out AS rows_loaded
FROM files WHERE is_taken
UNION ALL BY NAME
SELECT file_name, 'refused' AS status FROM files WHERE NOT is_taken
"""

STAGE_ARCHIVE_FILES = f"SELECT * EXCLUDE (line_id) FROM ({ACCEPTED_EVENTS})"

ARCHIVE_TO_WAREHOUSE = f"""
SELECT created_at::DATE AS event_date, event_type, count(*) AS row_count,
       count(line_id) AS new_rows, count(DISTINCT event_id) AS distinct_events,
       coalesce(sum(payload_size), 0)::BIGINT AS total_commits
FROM (FROM activity_events UNION ALL BY NAME ({ACCEPTED_EVENTS})) GROUP BY ALL
"""

_CONVERSIONS = {STRING: text, LONG: integer, BOOLEAN: flag, TIMESTAMP: time}
_STAGED_VALUES = ", ".join(
    f"{_CONVERSIONS.get(field.dataType, labels)(field.name)} AS {field.name}"
    for field in EVENT
)
_CAST_FAILED = " OR ".join(
    f"({name} IS NULL AND {content(name)} IS NOT NULL)" for name in EVENT.names
)
_LABEL_CAST_FAILED = " OR ".join(
    f"({_CONVERSIONS[f.dataType](f.name, 'l')} IS NULL AND {content(f.name, 'l')} IS NOT NULL)"
    for f in LABEL
)
_STAGED_FILES = f"""
WITH typed AS (
    SELECT object_name, j, is_blank, {_STAGED_VALUES}
    FROM (SELECT *, {json_object("raw_line")} AS j, {is_blank("raw_line")} AS is_blank
          FROM staged_lines)
), files AS (
    SELECT object_name, {count_where("NOT is_blank")} AS lines, CASE
        WHEN object_name NOT LIKE '%.ndjson.gz' THEN 'invalid_extension'
        WHEN object_name NOT LIKE 'processed/%' THEN 'invalid_prefix'
        WHEN bool_or(NOT is_blank AND (
            j IS NULL OR {_CAST_FAILED} OR {kind("payload_issue_labels")} NOT IN ('ARRAY', 'NULL')
            OR len(list_filter({elements("payload_issue_labels")}, lambda l:
                   json_type(l) NOT IN ('OBJECT', 'NULL') OR {_LABEL_CAST_FAILED})) > 0))
        THEN 'bad_row' END AS reason
    FROM typed GROUP BY object_name
), loaded AS (
    SELECT typed.* FROM typed JOIN files USING (object_name) WHERE reason IS NULL AND NOT is_blank
)
"""

LOAD_STAGED_FILES = f"""
{_STAGED_FILES}
SELECT object_name,
       CASE WHEN reason IS NULL THEN 'success' WHEN reason = 'bad_row' THEN 'failed'
            ELSE 'skipped' END AS status,
       reason, if(reason IS NULL, lines, 0) AS rows_loaded
FROM files
"""

LOADED_STAGED_ROWS = f"{_STAGED_FILES} SELECT * EXCLUDE (j, is_blank) FROM loaded"

_DECLARED_NON_NULL_COUNTS = " UNION ALL ".join(
    f"SELECT '{name}', false, count({name}) FROM loaded" for name in EVENT.names
)

RELOAD_WITH_NEW_FIELDS = f"""
{_STAGED_FILES}
SELECT column_name, is_added, (SELECT count(*) FROM loaded) AS row_count, filled_rows
FROM (
    SELECT entry.key AS column_name, true AS is_added,
           {count_where("entry.type != 'NULL'")} AS filled_rows
    FROM loaded, json_each(j) AS entry WHERE entry.key NOT IN {tuple(EVENT.names)} GROUP BY ALL
    UNION ALL {_DECLARED_NON_NULL_COUNTS}
)
"""

MERGE_NEW_EVENTS = f"""
FROM activity_events
UNION ALL
SELECT * EXCLUDE (line_id, file_name)
FROM ({ACCEPTED_EVENTS}) AS offered ANTI JOIN activity_events USING (event_id)
WHERE event_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY line_id) = 1
"""

WIDE_EVENT_TABLE = f"""
SELECT event_id, event_type, created_at,
       {integer("actor.id")} AS actor_id, {text("actor.login")} AS actor_login,
       {text("actor.display_login")} AS actor_display_login,
       {text("actor.gravatar_id")} AS actor_gravatar_id, {text("actor.url")} AS actor_url,
       {text("actor.avatar_url")} AS actor_avatar_url,
       {integer("repo.id")} AS repo_id, {text("repo.name")} AS repo_name,
       {text("repo.url")} AS repo_url,
       {integer("org.id")} AS org_id, {text("org.login")} AS org_login,
       {text("org.url")} AS org_url, nullif(p::VARCHAR, 'null') AS payload,
       {text("action", "p")} AS action, {text("ref", "p")} AS ref,
       {text("ref_type", "p")} AS ref_type, {text("master_branch", "p")} AS master_branch,
       {text("description", "p")} AS description, {text("pusher_type", "p")} AS pusher_type,
       {integer("size", "push")} AS push_size,
       {integer("distinct_size", "push")} AS push_distinct_size,
       {text("head", "push")} AS push_head, {text("before", "push")} AS push_before,
       {integer("number", "pr")} AS pr_number, {text("state", "pr")} AS pr_state,
       {text("title", "pr")} AS pr_title, {text("body", "pr")} AS pr_body,
       {flag("merged", "pr")} AS pr_merged, {text("merge_commit_sha", "pr")} AS pr_merge_commit_sha,
       {text("head.ref", "pr")} AS pr_head_branch, {text("base.ref", "pr")} AS pr_base_branch,
       {integer("issue.number", "p")} AS issue_number, {text("issue.state", "p")} AS issue_state,
       {text("issue.title", "p")} AS issue_title, {text("issue.body", "p")} AS issue_body,
       {text("release.tag_name", "p")} AS release_tag_name,
       {text("release.name", "p")} AS release_name, {flag("release.draft", "p")} AS release_draft,
       {flag("release.prerelease", "p")} AS release_prerelease,
       {integer("forkee.id", "p")} AS forkee_id, {text("forkee.full_name", "p")} AS forkee_name,
       {text("forkee.language", "p")} AS forkee_language,
       {text("review.state", "p")} AS review_state, {integer("comment.id", "p")} AS comment_id,
       if(event_type = 'WatchEvent', {text("action", "p")}, NULL) AS watch_action,
       {flag("public")} AS public, {RUN_TIME} AS ingestion_timestamp, {RUN_TIME} AS processed_at
FROM (
    SELECT *, json_extract(j, '$.payload') AS p, if(event_type = 'PushEvent', p, NULL) AS push,
           json_extract(p, '$.pull_request') AS pr
    FROM ({EVENTS_WITH_REQUIRED_FIELDS})
)
"""

NESTED_EVENT_TABLE = f"""
SELECT {text("id")} AS event_id, {text("type")} AS event_type, {time("created_at")} AS created_at,
       if({kind("actor")} = 'OBJECT', {{
           'id': {integer("actor.id")}, 'login': {text("actor.login")},
           'display_login': {text("actor.display_login")},
           'avatar_url': {text("actor.avatar_url")}}}, NULL) AS actor,
       if({kind("repo")} = 'OBJECT', {{
           'id': {integer("repo.id")}, 'name': {text("repo.name")},
           'url': {text("repo.url")}}}, NULL) AS repo,
       if({kind("payload")} = 'OBJECT', {{
           'action': {text("payload.action")},
           'issue': if({kind("payload.issue")} = 'OBJECT', {{
               'id': {integer("payload.issue.id")}, 'title': {text("payload.issue.title")},
               'labels': list_transform({elements("payload.issue.labels")}, lambda l:
                   if(json_type(l) = 'OBJECT',
                      {{'name': {text("name", "l")}, 'color': {text("color", "l")}}}, NULL))
           }}, NULL)}}, NULL) AS payload
FROM ({VALIDATED_LINES}) WHERE len(reasons) = 0
"""

CAPTURE_DEAD_LETTERS = f"""
SELECT line_id AS message_id, raw_line AS original_event,
       array_to_string(reasons, ', ') AS error_message,
       CASE reasons[1] WHEN 'malformed' THEN 'JSONDecodeError'
                       WHEN 'actor_id' THEN 'ValueError' WHEN 'repo_id' THEN 'ValueError'
                       WHEN 'bad_file_name' THEN 'FileNameError'
                       WHEN 'created_at_future' THEN 'FutureTimeError'
                       ELSE 'KeyError' END AS error_type,
       'processor' AS source_name, {RUN_TIME} AS failed_at, 0 AS retry_count, 3 AS max_retries,
       {{'chunk_number': NULL::INT, 'file_name': file_name}} AS error_context,
       NULL::TIMESTAMPTZ AS acked_at
FROM ({VALIDATED_LINES}) WHERE len(reasons) > 0
"""

DEAD_LETTER_RETRY = f"""
WITH messages AS (
    SELECT message_id, error_type, coalesce(retry_count, 0) AS tries,
           coalesce(max_retries, 3) AS most_tries, {json_object("original_event")} AS j
    FROM (SELECT DISTINCT ON (message_id) * FROM dead_letters)
), decided AS (
    SELECT *, CASE
        WHEN error_type IN ('ValueError', 'TypeError', 'KeyError', 'JSONDecodeError')
            THEN 'not_retryable'
        WHEN tries >= most_tries THEN 'exhausted'
        WHEN j IS NULL OR len({VIOLATED_RULES}) > 0 THEN 'requeued'
        ELSE 'recovered' END AS outcome,
        if(outcome = 'recovered', {text("id")}, NULL) AS event_id
    FROM messages
)
SELECT message_id, outcome, tries + (outcome = 'requeued')::INT AS next_retry_count, event_id,
       event_id IS NOT NULL AND message_id = min(message_id) OVER (PARTITION BY event_id)
       AND NOT EXISTS (FROM activity_events AS e WHERE e.event_id = decided.event_id) AS inserted
FROM decided
"""
