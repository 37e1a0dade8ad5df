"""DuckDB SQL equivalents of the queries in :mod:`hourmill.queries.news`."""

from __future__ import annotations

from hourmill.queries.common_sql import (
    REPORT_TIME,
    count_where,
    elements,
    flag,
    integer,
    json_object,
    rank,
    string,
    time,
)

_IS_STORY = "item_type IN ('story', 'job', 'poll')"
_IN_UNIX_TIME_RANGE = "BETWEEN 0 AND 253402300799"

_CURRENT_ITEMS = """(
    FROM news_items QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY fetched_at DESC) = 1
)"""

_SNAPSHOTS = f"""(
    SELECT *, {time("fetched_at")} AS fetched_at
    FROM (SELECT file_name, {json_object("raw_json")} AS j FROM news_snapshots)
)"""


def _unnest_snapshot_list(list_name: str) -> str:
    return f"""(
        SELECT file_name, fetched_at, '{list_name}' AS list_name, unnest(listed) AS e,
               (generate_subscripts(listed, 1) - 1)::INT AS list_position
        FROM (SELECT *, {elements(list_name)} AS listed FROM {_SNAPSHOTS})
        WHERE fetched_at IS NOT NULL
    )"""


def _extract_id_array(key: str) -> str:
    id_expr = "regexp_extract(json_extract_string(i, '$'), '^-?[0-9]+$')"
    return (
        f"list_transform({elements(key, 'e')}, lambda i: try_cast({id_expr} AS BIGINT))"
    )


def _with_domain(relation: str, suffixes: str = "'co.uk', 'co.test', 'ac.test'") -> str:
    return rf"""(
        SELECT *, regexp_replace(url, '^[A-Za-z][A-Za-z0-9+.-]*://', '') AS address,
               string_split(regexp_split_to_array(address, '[/?#]')[1], '@')[-1] AS server,
               regexp_replace(regexp_replace(server, ':[0-9]*$', ''), '\.$', '') AS host,
               string_split(lower(host), '.') AS parts,
               if(parts[-2] || '.' || parts[-1] IN ({suffixes}), 3, 2) AS wanted,
               if(len(parts) >= wanted AND NOT list_contains(parts, '')
                  AND NOT regexp_full_match(parts[-1], '[0-9]+'),
                  array_to_string(parts[-wanted:], '.'), NULL) AS domain
        FROM {relation}
    )"""


def _build_threads_sql(relation: str) -> str:
    """Build SQL that traverses threads from each story; orphans get a null story ID and depth."""
    return f"""
    WITH RECURSIVE items AS MATERIALIZED (FROM {relation}), reached AS (
        SELECT item_id, item_id AS story_id, 0 AS depth FROM items WHERE {_IS_STORY}
        UNION ALL
        SELECT reply.item_id, story_id, depth + 1
        FROM reached JOIN items AS reply ON reply.parent_id = reached.item_id
        WHERE reply.item_type = 'comment'
    )
    SELECT reply.item_id AS comment_id, reply.parent_id, reply.author, story_id, depth,
           parent.author AS parent_author
    FROM items AS reply
    LEFT JOIN reached USING (item_id)
    LEFT JOIN items AS parent ON parent.item_id = reply.parent_id AND parent.item_type = 'comment'
    WHERE reply.item_type = 'comment'
    """


_STORY_LISTINGS = f"""(
    SELECT *, {integer("id", "e")} AS story_id, {string("type", "e")} AS story_type,
           {string("url", "e")} AS url
    FROM {_unnest_snapshot_list("stories")}
    WHERE story_id IS NOT NULL AND story_type IS NOT NULL AND {integer("time", "e")} {_IN_UNIX_TIME_RANGE}
)"""

NEWS_STORY_INGEST = f"""
SELECT file_name, list_position, story_id, {string("by", "e")} AS author,
       to_timestamp({integer("time", "e")}) AS posted_at, story_type,
       {string("title", "e")} AS title, url, domain, {integer("score", "e")} AS score,
       {integer("descendants", "e")} AS descendants, {string("text", "e")} AS story_text,
       {_extract_id_array("kids")} AS kids, {_extract_id_array("parts")} AS poll_options, {integer("poll", "e")} AS poll_id,
       {flag("dead", "e")} AS is_dead, {flag("deleted", "e")} AS is_deleted, fetched_at
FROM {_with_domain(_STORY_LISTINGS)}
"""

_LATEST_LISTING_ORDER = "ORDER BY fetched_at DESC, file_name DESC, list_position DESC"

NEWS_COMMENT_INGEST = f"""
WITH new_comments AS (
    SELECT *, {integer("id", "e")} AS item_id, {integer("parent", "e")} AS parent_id,
           {string("by", "e")} AS author
    FROM {_unnest_snapshot_list("comments")}
    WHERE item_id IS NOT NULL AND {integer("time", "e")} {_IN_UNIX_TIME_RANGE}
    QUALIFY row_number() OVER (PARTITION BY item_id {_LATEST_LISTING_ORDER}) = 1
), all_items AS (
    FROM (
        SELECT item_id, 'comment' AS item_type, parent_id, author, 1 AS turn FROM new_comments
        UNION ALL SELECT story_id, 'story', NULL, NULL, 2 FROM {_STORY_LISTINGS}
        UNION ALL SELECT item_id, item_type, parent_id, author, 3 FROM {_CURRENT_ITEMS}
    )
    QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY turn) = 1
)
SELECT comment_id, placed.parent_id, story_id, depth, placed.author, parent_author,
       to_timestamp({integer("time", "e")}) AS posted_at, {string("text", "e")} AS comment_text,
       {_extract_id_array("kids")} AS kids, {flag("dead", "e")} AS is_dead,
       {flag("deleted", "e")} AS is_deleted, fetched_at
FROM new_comments JOIN ({_build_threads_sql("all_items")}) AS placed ON comment_id = item_id
"""

NEWS_SNAPSHOT_REJECTS = f"""
SELECT file_name, NULL AS list_name, NULL::INT AS list_position,
       if(j IS NULL, 'malformed', 'fetched_at') AS reason
FROM {_SNAPSHOTS} WHERE fetched_at IS NULL
UNION ALL
SELECT file_name, list_name, list_position,
       CASE WHEN {integer("id", "e")} IS NULL THEN 'id'
            WHEN NOT coalesce({integer("time", "e")} {_IN_UNIX_TIME_RANGE}, false) THEN 'time'
            WHEN list_name = 'stories' AND {string("type", "e")} IS NULL THEN 'type' END AS reason
FROM (FROM {_unnest_snapshot_list("stories")} UNION ALL FROM {_unnest_snapshot_list("comments")}) WHERE reason IS NOT NULL
"""

NEWS_USER_DUMP = f"""
SELECT username, to_timestamp(unix_created) AS created, karma, about,
       coalesce(submitted, []) AS submitted, coalesce(len(submitted), 0) AS submitted_count,
       fetched_at AS last_updated
FROM news_profiles WHERE unix_created {_IN_UNIX_TIME_RANGE}
QUALIFY row_number() OVER (PARTITION BY username ORDER BY fetched_at DESC) = 1
"""

STORY_VALUES = "author, title, url, score, descendants, is_dead, is_deleted, fetched_at"

MERGE_NEWS_STORIES = f"""
WITH target AS (
    SELECT item_id AS story_id, item_type AS story_type, {STORY_VALUES}
    FROM {_CURRENT_ITEMS} WHERE {_IS_STORY}
), source AS (
    SELECT story_id, story_type, {STORY_VALUES} FROM ({NEWS_STORY_INGEST})
    QUALIFY row_number() OVER (PARTITION BY story_id {_LATEST_LISTING_ORDER}) = 1
), changed AS (
    SELECT source.*, if(target.story_id IS NULL, 'inserted', 'updated') AS change_kind
    FROM source LEFT JOIN target ON source.story_id = target.story_id
    WHERE target.story_id IS NULL OR source.fetched_at > target.fetched_at
)
FROM changed UNION ALL SELECT *, 'unchanged' FROM target ANTI JOIN changed USING (story_id)
"""

_IMPORTED_ITEMS = f"""(
    SELECT *, to_timestamp(if(unix_time {_IN_UNIX_TIME_RANGE}, unix_time, NULL)) AS posted_at FROM {_CURRENT_ITEMS}
)"""
_IS_LATEST_VERSION = (
    "row_number() OVER (PARTITION BY item_id ORDER BY fetched_at DESC, turn) = 1"
)

NEWS_TO_WAREHOUSE = f"""
WITH stories AS (
    FROM (
        SELECT item_id, author, posted_at, fetched_at, score, url, 1 AS turn
        FROM {_IMPORTED_ITEMS} WHERE {_IS_STORY}
        UNION ALL
        SELECT story_id, author, posted_at, fetched_at, score, url, 2 FROM ({NEWS_STORY_INGEST})
        QUALIFY row_number() OVER (PARTITION BY story_id {_LATEST_LISTING_ORDER}) = 1
    ) QUALIFY {_IS_LATEST_VERSION}
), comments AS (
    FROM (
        SELECT item_id, author, posted_at, fetched_at, parent_id, 1 AS turn
        FROM {_IMPORTED_ITEMS} WHERE item_type = 'comment'
        UNION ALL
        SELECT comment_id, author, posted_at, fetched_at, parent_id, 2 FROM ({NEWS_COMMENT_INGEST})
    ) QUALIFY {_IS_LATEST_VERSION}
), final_items AS (
    SELECT item_id, 'comment' AS item_type, parent_id, author FROM comments
    UNION ALL SELECT item_id, 'story', NULL, NULL FROM stories ANTI JOIN comments USING (item_id)
)
SELECT 'stories' AS table_name, item_id, author, posted_at, fetched_at, score, domain
FROM {_with_domain("stories", "'co.uk', 'com.au', 'co.test'")}
UNION ALL BY NAME
SELECT 'comments' AS table_name, item_id, placed.author, posted_at, fetched_at, placed.parent_id,
       story_id, depth, parent_author
FROM comments JOIN ({_build_threads_sql("final_items")}) AS placed ON comment_id = item_id
"""

COMMENT_THREAD_DEPTH = _build_threads_sql(_CURRENT_ITEMS)

COMMENT_TREE_LISTING = f"""
WITH RECURSIVE comments AS MATERIALIZED (FROM {_CURRENT_ITEMS} WHERE item_type = 'comment'), tree AS (
    SELECT item_id AS root_comment_id, item_id, 0 AS depth
    FROM comments ANTI JOIN comments AS parent ON comments.parent_id = parent.item_id
    UNION ALL
    SELECT root_comment_id, reply.item_id, depth + 1
    FROM tree JOIN comments AS reply ON reply.parent_id = tree.item_id
)
SELECT root_comment_id, item_id AS comment_id, parent_id, depth,
       row_number() OVER (PARTITION BY root_comment_id ORDER BY depth, unix_time, item_id)
           AS tree_position,
       author, unix_time, item_text
FROM tree JOIN comments USING (item_id)
"""

STORY_THREAD_STATS = f"""
SELECT item_id AS story_id, count(comment_id) AS comment_count,
       {count_where("depth = 1")} AS top_level_comments,
       count(DISTINCT placed.author) AS commenters, coalesce(max(depth), 0) AS max_depth,
       descendants AS declared_comments, descendants - comment_count AS missing_comments
FROM {_CURRENT_ITEMS} LEFT JOIN ({COMMENT_THREAD_DEPTH}) AS placed ON placed.story_id = item_id
WHERE {_IS_STORY} GROUP BY item_id, descendants
"""

TOP_STORIES = f"""
SELECT {rank("score DESC, item_id")}, item_id AS story_id, title, url, score,
       descendants AS comment_count, date_trunc('hour', to_timestamp(unix_time)) AS hour
FROM {_CURRENT_ITEMS} WHERE {_IS_STORY} AND epoch({REPORT_TIME}) - unix_time BETWEEN 0 AND 86400
QUALIFY row_rank <= 100
"""

_DATED_ITEMS = f"""(
    SELECT *, to_timestamp(unix_time)::DATE AS day FROM {_CURRENT_ITEMS} WHERE unix_time {_IN_UNIX_TIME_RANGE}
)"""

TOP_COMMENTERS = f"""
SELECT day, {rank("count(*) DESC, author", within="day")}, author AS username,
       count(*) AS comment_count, avg(length(item_text)) AS avg_comment_length
FROM {_DATED_ITEMS} WHERE item_type = 'comment' GROUP BY day, author QUALIFY row_rank <= 100
"""

DOMAIN_DISTRIBUTION = f"""
SELECT day, {rank("count(*) DESC, domain", within="day")}, domain, count(*) AS story_count,
       avg(score) AS avg_score
FROM {_with_domain(_DATED_ITEMS)} WHERE {_IS_STORY} AND url IS NOT NULL
GROUP BY day, domain QUALIFY row_rank <= 50
"""
