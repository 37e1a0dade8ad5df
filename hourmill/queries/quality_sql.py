"""DuckDB SQL equivalents of the queries in :mod:`hourmill.queries.quality`."""

from __future__ import annotations

import re

from hourmill.plans.profiles import (
    EXPECTED_KEYS,
    EXPECTED_NESTED_KEYS,
    EXPECTED_PAYLOAD_KEYS,
    KNOWN_TYPES,
)
from hourmill.plans.raw_events import REQUIRED_KEYS
from hourmill.queries.common_sql import (
    VALIDATED_LINES,
    EXPECTED_HOURS,
    PARSED_LINES,
    REPORT_TIME,
    content,
    count_where,
    flag,
    integer,
    is_blank,
    kind,
    labels_where,
    rank,
    text,
    time,
)
from hourmill.schemas import EVENT

_PARSED_LINES_CTE = f"""
WITH lines AS (
    SELECT *, nullif(if({kind("type")} = 'VARCHAR', {content("type")}, NULL), '') AS event_type,
           if(event_type NOT IN {KNOWN_TYPES}, event_type, NULL) AS unknown_type,
           list_filter({list(REQUIRED_KEYS)}, lambda k: NOT list_contains(json_keys(j), k))
               AS missing
    FROM ({PARSED_LINES})
), records AS (FROM lines WHERE NOT is_blank), objects AS (FROM lines WHERE j IS NOT NULL)
"""

_LOW_PRESENCE = labels_where(
    **{
        key: f"count({kind(key)}) < 0.9 * total_records"
        for key in sorted(REQUIRED_KEYS)
    }
)

ARCHIVE_SCHEMA_VERDICT = f"""
{_PARSED_LINES_CTE}
SELECT *, invalid_json = 0 AND missing_core_fields = 0 AND unknown_types = [] AND low_presence = []
          AS passed
FROM (
    SELECT file_name, {count_where("NOT is_blank")} AS total_records, count(j) AS valid_records,
           total_records - valid_records AS invalid_json,
           {count_where("len(missing) > 0")} AS missing_core_fields,
           list_sort(list_distinct(list(unknown_type))) AS unknown_types,
           {_LOW_PRESENCE} AS low_presence
    FROM lines GROUP BY file_name
)
"""

AUDIT_LANDING_FOLDER = f"""
WITH ids AS (
    SELECT file_name, {text("id")} AS landed_id, bool_or(len(reasons) = 0) AS is_accepted
    FROM ({VALIDATED_LINES}) WHERE NOT {is_blank("landed_id")} GROUP BY ALL
), fates AS (
    SELECT file_name, CASE WHEN landed_id IN (SELECT event_id FROM activity_events) THEN 'stored'
                           WHEN is_accepted THEN 'missing' ELSE 'rejected' END AS fate
    FROM ids
)
SELECT file_name, total_records, invalid_json, passed AS schema_passed, count(fate) AS landing_ids,
       {count_where("fate = 'stored'")} AS ids_in_table,
       {count_where("fate = 'missing'")} AS ids_missing,
       {count_where("fate = 'rejected'")} AS ids_rejected, ids_missing = 0 AS reconciled
FROM ({ARCHIVE_SCHEMA_VERDICT}) LEFT JOIN fates USING (file_name)
GROUP BY file_name, total_records, invalid_json, passed
"""

ARCHIVE_ISSUE_SAMPLES = f"""
{_PARSED_LINES_CTE}
SELECT file_name, {rank("line_id, place", within="file_name")}, line_id, issue, detail
FROM (
    SELECT file_name, line_id, 1 AS place, 'invalid_json' AS issue, NULL AS detail
    FROM records WHERE j IS NULL
    UNION ALL
    SELECT file_name, line_id, 2, 'unknown_event_type', unknown_type
    FROM objects WHERE unknown_type IS NOT NULL
    UNION ALL
    SELECT file_name, line_id, 3, 'other_field_present', NULL
    FROM objects WHERE {kind("other")} IS NOT NULL
    UNION ALL
    SELECT file_name, line_id, 4, 'missing_core_fields', array_to_string(missing, ',')
    FROM objects WHERE len(missing) > 0
)
QUALIFY row_rank <= 20
"""

_FIELD_PRESENCE_COUNTS = " UNION ALL ".join(
    f"SELECT '{path}', count(*), count({kind(path)}) FROM records"
    for path in EXPECTED_KEYS + EXPECTED_NESTED_KEYS
)

FIELD_PRESENCE_PROFILE = f"""
{_PARSED_LINES_CTE}
SELECT *, if(total_records = 0, 0, 100 * present_records / total_records) AS present_pct,
       CASE WHEN present_pct >= 99 THEN 'OK' WHEN present_pct > 0 THEN 'LOW'
            ELSE 'MISSING' END AS status
FROM ({_FIELD_PRESENCE_COUNTS}) AS counts(field_path, total_records, present_records)
"""

JSON_TYPE_PROFILE = f"""
{_PARSED_LINES_CTE}, parents AS (
    SELECT 'root' AS parent_key, j AS doc FROM objects
    UNION ALL SELECT 'actor', json_extract(j, '$.actor') FROM objects
    UNION ALL SELECT 'repo', json_extract(j, '$.repo') FROM objects
), entries AS (
    SELECT parent_key, entry.key AS key_name,
           CASE WHEN entry.type = 'VARCHAR' THEN 'string'
                WHEN entry.type IN ('ARRAY', 'BOOLEAN', 'NULL', 'OBJECT') THEN lower(entry.type)
                ELSE 'number' END AS kind
    FROM parents, json_each(doc) AS entry WHERE json_type(doc) = 'OBJECT'
    UNION ALL SELECT 'root', unnest({list(EXPECTED_KEYS)}), NULL
)
SELECT parent_key, key_name, count(kind) AS record_count,
       list_sort(list_distinct(list(kind))) AS json_types, count(DISTINCT kind) > 1 AS is_mixed,
       CASE WHEN parent_key != 'root' THEN 'nested'
            WHEN key_name NOT IN {EXPECTED_KEYS} THEN 'unexpected'
            WHEN count(kind) = 0 THEN 'missing' ELSE 'expected' END AS status
FROM entries GROUP BY parent_key, key_name
"""

RAW_EVENT_TYPE_PROFILE = f"""
{_PARSED_LINES_CTE}
SELECT event_type, count(*) AS record_count,
       100 * count(*) / (SELECT count(*) FROM records) AS record_pct,
       event_type IN {KNOWN_TYPES} AS is_known
FROM objects WHERE event_type IS NOT NULL GROUP BY event_type
"""

_EXPECTED_PAIRS = ", ".join(
    str((event_type, key))
    for event_type, keys in EXPECTED_PAYLOAD_KEYS.items()
    for key in keys
)

PAYLOAD_FIELD_COVERAGE = f"""
{_PARSED_LINES_CTE}
SELECT event_type, payload_key, count(j) AS event_count,
       count(json_type(j, '$.payload.' || payload_key)) AS present_count,
       count(json_extract_string(j, '$.payload.' || payload_key)) AS filled_count
FROM (VALUES {_EXPECTED_PAIRS}) AS expected(event_type, payload_key)
LEFT JOIN objects USING (event_type) GROUP BY ALL
"""

_CONVERSION_COUNTS = " UNION ALL ".join(
    f"SELECT '{path}', count(*), count({content(path)}), count({convert(path)}) FROM objects"
    for convert, paths in (
        (text, ["id", "type"]),
        (time, ["created_at"]),
        (flag, ["public", "actor.site_admin"]),
        (integer, ["actor.id", "repo.id"]),
        (integer, ["payload.push_id", "payload.size", "payload.distinct_size"]),
    )
    for path in paths
)

COERCION_NULL_REPORT = f"""
{_PARSED_LINES_CTE}
SELECT field_path, seen - filled AS source_nulls, converted, filled - converted AS coercion_nulls
FROM ({_CONVERSION_COUNTS}) AS counts(field_path, seen, filled, converted)
"""

VALIDATION_RULE_COUNTS = f"""
SELECT file_name, rule_name, count(*) AS failed_lines,
       {count_where("len(reasons) = 1")} AS only_reason_lines
FROM (SELECT *, unnest(reasons) AS rule_name FROM ({VALIDATED_LINES})) GROUP BY ALL
"""


def _build_distinct_counts_sql(column: str) -> str:
    json_path = re.sub(r"^(actor|repo|payload)_", r"\1.", column.removeprefix("event_"))
    landing_count_sql = f"(SELECT count(DISTINCT {content(json_path)}) FROM objects)"
    return f"""SELECT '{column}', count(DISTINCT {column}),
               {"NULL" if column.startswith("etl_") else landing_count_sql} FROM activity_events"""


_DISTINCT_COUNTS = " UNION ALL ".join(
    _build_distinct_counts_sql(column)
    for column in EVENT.names
    if column != "payload_issue_labels"
)

RECONCILE_LANDING_WITH_TABLE = f"""
{_PARSED_LINES_CTE}
SELECT *, CASE sign(table_distinct - landing_distinct)
              WHEN 0 THEN 'MATCH' WHEN 1 THEN 'TABLE_HIGHER' WHEN -1 THEN 'LANDING_HIGHER'
              ELSE 'MISSING_DATA' END AS status,
       abs(table_distinct - landing_distinct) AS diff,
       if(table_distinct * landing_distinct = 0, 0,
          100 * diff / least(table_distinct, landing_distinct)) AS diff_percent
FROM ({_DISTINCT_COUNTS}) AS counts(field_name, table_distinct, landing_distinct)
"""

VERIFY_LOADED_HOURS = f"""
WITH timed AS (
    SELECT *, date_trunc('hour', created_at) AS hour,
           count(*) OVER (PARTITION BY date_trunc('hour', created_at), event_id) AS copies
    FROM activity_events
), hours AS ({EXPECTED_HOURS} UNION SELECT hour FROM timed), counts AS (
    SELECT hours.hour, count(copies) AS row_count,
           count(DISTINCT event_id) FILTER (copies > 1) AS duplicate_ids,
           count(copies)
               - count(event_id || event_type || actor_login || repo_name || etl_create_id)
               AS incomplete_rows
    FROM hours LEFT JOIN timed ON hours.hour IS NOT DISTINCT FROM timed.hour GROUP BY ALL
)
SELECT *, CASE WHEN row_count = 0 THEN 'missing' WHEN row_count < 50000 THEN 'low'
               WHEN row_count > 300000 THEN 'high' ELSE 'ok' END AS volume_status,
       hour IS NOT NULL AND volume_status = 'ok' AND duplicate_ids = 0 AS passed
FROM counts
"""

DUPLICATE_EVENT_IDS = """
SELECT event_id, count(*) AS copies, count(DISTINCT [etl_create_ts]) AS loads,
       count(DISTINCT [date_trunc('hour', created_at)]) AS event_hours,
       min(etl_create_ts) AS first_loaded, max(etl_create_ts) AS last_loaded
FROM activity_events WHERE event_id IS NOT NULL GROUP BY event_id HAVING copies > 1
"""

OUTPUT_RULE_VIOLATIONS = """
SELECT event_id, event_type, created_at, actor_id, actor_login, repo_id, repo_name,
       string_split(broken, ',') AS violations
FROM (
    SELECT *, concat_ws(',',
        if(event_id IS NULL, 'event_id:null', NULL),
        if(event_type IS NULL, 'event_type:null', NULL),
        if(created_at IS NULL, 'created_at:null', NULL),
        if(actor_id IS NULL, 'actor_id:null', NULL), if(actor_id < 1, 'actor_id:below_min', NULL),
        if(actor_login IS NULL, 'actor_login:null', NULL),
        if(repo_id IS NULL, 'repo_id:null', NULL), if(repo_id < 1, 'repo_id:below_min', NULL),
        if(repo_name IS NULL, 'repo_name:null', NULL)) AS broken
    FROM activity_events
)
WHERE broken != ''
"""

TABLE_FRESHNESS = f"""
SELECT count(*) AS row_count, min(created_at) AS earliest_event, max(created_at) AS latest_event,
       max(etl_create_ts) AS latest_load, count(*) - count(created_at) AS null_time_rows,
       count(*) - count(etl_create_ts) AS unstamped_rows,
       {count_where(f"etl_create_ts > {REPORT_TIME} - INTERVAL 5 MINUTE")} AS recent_rows
FROM activity_events
"""
