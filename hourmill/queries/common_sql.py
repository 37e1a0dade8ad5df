"""Shared DuckDB SQL fragments. All assume the session time zone is UTC."""

from __future__ import annotations

RUN_TIME = "TIMESTAMPTZ '2026-03-11 01:00:00+00'"
REPORT_TIME = "TIMESTAMPTZ '2026-03-06 20:35:00+00'"
EXPECTED_HOURS = """
SELECT unnest(generate_series(TIMESTAMPTZ '2026-02-01 00:00:00+00',
                              TIMESTAMPTZ '2026-03-06 19:00:00+00', INTERVAL 1 HOUR)) AS hour
"""

_ISO_TIMESTAMP_PATTERN = (
    r"\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d:[0-5]\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)?"
)


def content(path: str, doc: str = "j") -> str:
    """Return SQL that extracts any JSON value as text."""
    return f"json_extract_string({doc}, '$.{path}')"


def kind(path: str, doc: str = "j") -> str:
    """Return SQL for the type of a JSON value, which is null if the path is missing."""
    return f"json_type({doc}, '$.{path}')"


def text(path: str, doc: str = "j") -> str:
    """Return SQL that extracts a JSON string or integer as text."""
    return f"if({kind(path, doc)} IN ('VARCHAR', 'BIGINT', 'UBIGINT'), {content(path, doc)}, NULL)"


def string(path: str, doc: str = "j") -> str:
    """Return SQL that extracts a JSON string, yielding null for other types."""
    return f"if({kind(path, doc)} = 'VARCHAR', {content(path, doc)}, NULL)"


def integer(path: str, doc: str = "j") -> str:
    """Return SQL that extracts a quoted or unquoted JSON integer."""
    return f"try_cast(regexp_extract({content(path, doc)}, '^-?[0-9]+$') AS BIGINT)"


def flag(path: str, doc: str = "j") -> str:
    """Return SQL that extracts a quoted or unquoted JSON boolean."""
    return (
        f"(CASE {content(path, doc)} WHEN 'true' THEN true WHEN 'false' THEN false END)"
    )


def time(path: str, doc: str = "j") -> str:
    """Return SQL that parses an ISO-8601 timestamp from a JSON string."""
    return f"try_cast(regexp_extract({content(path, doc)}, '^{_ISO_TIMESTAMP_PATTERN}$') AS TIMESTAMPTZ)"


def elements(path: str, doc: str = "j") -> str:
    """Return SQL that extracts JSON array elements, yielding an empty list for non-arrays."""
    return f"coalesce(json_extract({doc}, '$.{path}[*]'), [])"


def labels(path: str) -> str:
    """Return SQL that parses a JSON array of issue labels into structs."""
    return f"""list_transform({elements(path)}, lambda l: if(json_type(l) = 'OBJECT', {{
        'id': {integer("id", "l")}, 'node_id': {text("node_id", "l")}, 'url': {text("url", "l")},
        'name': {text("name", "l")}, 'color': {text("color", "l")},
        'default': {flag("default", "l")}, 'description': {text("description", "l")}}}, NULL))"""


def is_blank(expr: str) -> str:
    """Return SQL that checks whether text is null, empty or only whitespace."""
    return rf"coalesce(regexp_full_match({expr}, '[ \t\n\v\f\r]*'), true)"


def json_object(expr: str) -> str:
    """Return SQL that casts text to JSON, yielding null unless it is a single valid object."""
    return f"""CASE WHEN json_valid({expr})
                    THEN CASE WHEN json_type({expr}) = 'OBJECT' THEN {expr}::JSON END END"""


def labels_where(**conditions: str) -> str:
    """Return SQL that lists the names of the true conditions, in argument order."""
    label_exprs = ", ".join(
        f"if({condition}, '{name}', NULL)" for name, condition in conditions.items()
    )
    return f"list_filter([{label_exprs}], lambda label: label IS NOT NULL)"


def count_where(condition: str) -> str:
    """Return SQL that counts the rows in a group that match a condition."""
    return f"count(*) FILTER ({condition})"


def total(expr: str) -> str:
    """Return SQL that sums an expression, coalescing a null result to 0."""
    return f"coalesce(sum({expr}), 0)::BIGINT"


def rank(order_by: str, within: str = "") -> str:
    """Return SQL for the ``row_rank`` column. DuckDB sorts nulls last in both directions."""
    partition_clause = f"PARTITION BY {within}" if within else ""
    return (
        f"(row_number() OVER ({partition_clause} ORDER BY {order_by}))::INT AS row_rank"
    )


def file_name_errors(name: str) -> str:
    """Return SQL that lists the validation errors for an hourly file name."""
    date_parts = f"regexp_extract_all({name}, '[0-9]+')"
    year, month, day, hour = (f"{date_parts}[{index}]::INT" for index in range(1, 5))
    range_errors = labels_where(
        bad_year=f"{year} NOT BETWEEN 2011 AND 2100",
        bad_month=f"{month} NOT BETWEEN 1 AND 12",
        bad_day=f"{day} NOT BETWEEN 1 AND 31",
        bad_hour=f"{hour} > 23",
    )
    return rf"""CASE
        WHEN {name} NOT LIKE '%.gz' THEN ['not_gz']
        WHEN {name} NOT LIKE '%.json.gz' THEN ['not_json_gz']
        WHEN NOT regexp_full_match({name}, '\d\d\d\d-\d\d-\d\d-\d\d?\.json\.gz') THEN ['bad_format']
        ELSE {range_errors} END"""


VIOLATED_RULES = labels_where(
    **{
        key: is_blank(content(key))
        for key in ("id", "type", "created_at", "actor", "repo")
    },
    actor_id=f"coalesce({integer('actor.id')}, -1) < 0",
    repo_id=f"coalesce({integer('repo.id')}, -1) < 0",
    created_at_future=f"{time('created_at')} > {RUN_TIME}",
)

PARSED_LINES = f"""
SELECT *, {json_object("raw_line")} AS j, {is_blank("raw_line")} AS is_blank FROM archive_lines
"""

VALIDATED_LINES = f"""
SELECT *, CASE WHEN is_blank THEN NULL
               WHEN len({file_name_errors("file_name")}) > 0 THEN ['bad_file_name']
               WHEN j IS NULL THEN ['malformed']
               ELSE {VIOLATED_RULES} END AS reasons
FROM ({PARSED_LINES})
"""

ACCEPTED_EVENTS = f"""
SELECT line_id, file_name,
       {text("id")} AS event_id, {text("type")} AS event_type, {time("created_at")} AS created_at,
       {integer("actor.id")} AS actor_id, {text("actor.login")} AS actor_login,
       {text("actor.display_login")} AS actor_display_login,
       {text("actor.gravatar_id")} AS actor_gravatar_id, {text("actor.url")} AS actor_url,
       {text("actor.avatar_url")} AS actor_avatar_url, {text("actor.type")} AS actor_type,
       {flag("actor.site_admin")} AS actor_site_admin,
       {integer("repo.id")} AS repo_id, {text("repo.name")} AS repo_name,
       {text("repo.url")} AS repo_url, {flag("public")} AS public,
       {text("payload.ref")} AS payload_ref, {text("payload.ref_type")} AS payload_ref_type,
       {integer("payload.push_id")} AS payload_push_id, {integer("payload.size")} AS payload_size,
       {integer("payload.distinct_size")} AS payload_distinct_size,
       {text("payload.head")} AS payload_head, {text("payload.before")} AS payload_before,
       {labels("payload.issue.labels")} AS payload_issue_labels,
       {RUN_TIME} AS etl_create_ts, 'EVENT_PROCESSOR' AS etl_create_id
FROM ({VALIDATED_LINES})
WHERE len(reasons) = 0
"""

EVENTS_WITH_REQUIRED_FIELDS = f"""
SELECT line_id, j, {text("id")} AS event_id, {text("type")} AS event_type,
       {time("created_at")} AS created_at
FROM ({PARSED_LINES})
WHERE NOT {is_blank("event_id")} AND NOT {is_blank("event_type")} AND created_at IS NOT NULL
"""


def deduplicate_events(relation: str) -> str:
    """Return SQL that deduplicates a relation by event id, keeping the most recently loaded row."""
    return f"""
    SELECT event_id, event_type, created_at, actor_login, actor_id, repo_name, repo_id, payload_ref,
           payload_size, payload_distinct_size, payload_issue_labels, etl_create_ts
    FROM {relation}
    WHERE event_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY event_id
        ORDER BY etl_create_ts DESC, created_at DESC, event_type DESC, actor_login DESC,
                 actor_id DESC, repo_name DESC, repo_id DESC, payload_ref DESC, payload_size DESC,
                 payload_distinct_size DESC,
                 list_transform(payload_issue_labels, lambda l: (
                     l IS NOT NULL, l.id IS NOT NULL, l.id, l.node_id IS NOT NULL, l.node_id,
                     l.url IS NOT NULL, l.url, l.name IS NOT NULL, l.name,
                     l.color IS NOT NULL, l.color, l."default" IS NOT NULL, l."default",
                     l.description IS NOT NULL, l.description)) DESC) = 1
    """
