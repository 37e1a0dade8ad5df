"""Wide and nested projections of raw events, and reports that need the full payload."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from hourmill.functions.json_values import JsonValue
from hourmill.functions.text import is_blank
from hourmill.functions.times import timestamp_literal, utc_date
from hourmill.operators.json_parsing import ProjectedJsonParser
from hourmill.operators.ranking import desc_with_tie_breakers, top_n, top_per_group
from hourmill.plans.raw_events import (
    RAW_PATHS,
    is_accepted,
    is_record,
    validate_lines,
    build_validating_parser,
)
from hourmill.schemas import BOOLEAN, LONG, NESTED_EVENT, STRING, TIMESTAMP

# Maps each wide table column to its JSON path in the raw event and its data type. The payload
# has no type because it is stored in full as a JSON string.
_WIDE_COLUMNS = {
    "event_id": ("id", STRING),
    "event_type": ("type", STRING),
    "created_at": ("created_at", TIMESTAMP),
    "actor_id": ("actor.id", LONG),
    "actor_login": ("actor.login", STRING),
    "actor_display_login": ("actor.display_login", STRING),
    "actor_gravatar_id": ("actor.gravatar_id", STRING),
    "actor_url": ("actor.url", STRING),
    "actor_avatar_url": ("actor.avatar_url", STRING),
    "repo_id": ("repo.id", LONG),
    "repo_name": ("repo.name", STRING),
    "repo_url": ("repo.url", STRING),
    "org_id": ("org.id", LONG),
    "org_login": ("org.login", STRING),
    "org_url": ("org.url", STRING),
    "payload": ("payload", None),
    "action": ("payload.action", STRING),
    "ref": ("payload.ref", STRING),
    "ref_type": ("payload.ref_type", STRING),
    "master_branch": ("payload.master_branch", STRING),
    "description": ("payload.description", STRING),
    "pusher_type": ("payload.pusher_type", STRING),
    "push_size": ("payload.size", LONG),
    "push_distinct_size": ("payload.distinct_size", LONG),
    "push_head": ("payload.head", STRING),
    "push_before": ("payload.before", STRING),
    "pr_number": ("payload.pull_request.number", LONG),
    "pr_state": ("payload.pull_request.state", STRING),
    "pr_title": ("payload.pull_request.title", STRING),
    "pr_body": ("payload.pull_request.body", STRING),
    "pr_merged": ("payload.pull_request.merged", BOOLEAN),
    "pr_merge_commit_sha": ("payload.pull_request.merge_commit_sha", STRING),
    "pr_head_branch": ("payload.pull_request.head.ref", STRING),
    "pr_base_branch": ("payload.pull_request.base.ref", STRING),
    "issue_number": ("payload.issue.number", LONG),
    "issue_state": ("payload.issue.state", STRING),
    "issue_title": ("payload.issue.title", STRING),
    "issue_body": ("payload.issue.body", STRING),
    "release_tag_name": ("payload.release.tag_name", STRING),
    "release_name": ("payload.release.name", STRING),
    "release_draft": ("payload.release.draft", BOOLEAN),
    "release_prerelease": ("payload.release.prerelease", BOOLEAN),
    "forkee_id": ("payload.forkee.id", LONG),
    "forkee_name": ("payload.forkee.full_name", STRING),
    "forkee_language": ("payload.forkee.language", STRING),
    "review_state": ("payload.review.state", STRING),
    "comment_id": ("payload.comment.id", LONG),
    "watch_action": ("payload.action", STRING),
    "public": ("public", BOOLEAN),
}

# Columns with these prefixes are populated only for the corresponding event type.
_EVENT_TYPE_BY_PREFIX = {"push": "PushEvent", "watch": "WatchEvent"}

_WIDE_EVENT_PARSER = build_validating_parser(
    {path: data_type for path, data_type in _WIDE_COLUMNS.values() if data_type}
)
_PULL_REQUEST_PARSER = build_validating_parser(
    {"repo.name": STRING, "payload.pull_request.merged": BOOLEAN}
)
_PUSH_PARSER = build_validating_parser(
    {"repo.name": STRING, "payload.ref": STRING, "payload.commits": ArrayType(STRING)}
)


def _wide_column(parser: ProjectedJsonParser, name: str) -> Column:
    path, data_type = _WIDE_COLUMNS[name]
    value = parser[path].to(data_type) if data_type else parser[path].json()
    if event_type := _EVENT_TYPE_BY_PREFIX.get(name.partition("_")[0]):
        value = F.when(parser["type"].content() == event_type, value)
    return value.alias(name)


def _has_required_fields(parser: ProjectedJsonParser) -> Column:
    """Check for an id, type and timestamp. The wide table is less strict than the flat table."""
    return (
        ~is_blank(parser["id"].to(STRING))
        & ~is_blank(parser["type"].to(STRING))
        & parser["created_at"].to(TIMESTAMP).isNotNull()
    )


def _parse_events_of_type(
    lines: DataFrame, event_type: str, parser: ProjectedJsonParser
) -> DataFrame:
    # A matching line must contain either the literal type name or a Unicode escape. Prefiltering
    # on those substrings is much cheaper than parsing.
    raw_line = F.col("raw_line")
    candidates = lines.where(raw_line.contains(event_type) | raw_line.contains("\\u00"))
    matches_type = parser["type"].content() == event_type
    return parser.parse(candidates).where(matches_type & _has_required_fields(parser))


def parse_wide_records(lines: DataFrame, run_time: datetime) -> DataFrame:
    """Parse non-blank lines into wide rows. ``created_at`` is null if the id or type is missing."""
    columns = {name: _wide_column(_WIDE_EVENT_PARSER, name) for name in _WIDE_COLUMNS}
    columns["created_at"] = F.when(
        _has_required_fields(_WIDE_EVENT_PARSER), columns["created_at"]
    )
    columns["ingestion_timestamp"] = columns["processed_at"] = timestamp_literal(
        run_time
    )
    records = _WIDE_EVENT_PARSER.parse(lines).where(is_record())
    return records.select(*(value.alias(name) for name, value in columns.items()))


def nested_events(lines: DataFrame, run_time: datetime) -> DataFrame:
    """Return accepted events with actor, repository and issue as nested structs."""
    fields_by_path = {
        RAW_PATHS.get(field.name, field.name): field for field in NESTED_EVENT
    }
    parser = build_validating_parser(
        {path: field.dataType for path, field in fields_by_path.items()}
    )
    return (
        validate_lines(lines, run_time, parser)
        .where(is_accepted())
        .select(
            *(
                parser[path].to(field.dataType).alias(field.name)
                for path, field in fields_by_path.items()
            )
        )
    )


def merge_rates(
    lines: DataFrame, since: date, min_events: int = 10, limit: int = 50
) -> DataFrame:
    """Return the top repositories by percentage of merged pull request events since a date."""
    required_columns = ("repo_name", "created_at", "pr_merged")
    rates = (
        _parse_events_of_type(lines, "PullRequestEvent", _PULL_REQUEST_PARSER)
        .select(
            *(_wide_column(_PULL_REQUEST_PARSER, name) for name in required_columns)
        )
        .where(utc_date("created_at") >= F.lit(since))
        .groupBy("repo_name")
        .agg(
            F.count("*").alias("total_prs"),
            F.sum(F.col("pr_merged").cast("int")).alias("merged_prs"),
        )
        .where(F.col("total_prs") >= min_events)
        .withColumn("merge_rate", 100 * F.col("merged_prs") / F.col("total_prs"))
    )
    return top_n(rates, desc_with_tie_breakers("merge_rate", "repo_name"), limit)


def _parse_pushes(lines: DataFrame, *extra_columns: Column | str) -> DataFrame:
    return _parse_events_of_type(lines, "PushEvent", _PUSH_PARSER).select(
        _wide_column(_PUSH_PARSER, "event_id"),
        _wide_column(_PUSH_PARSER, "repo_name"),
        *extra_columns,
        _wide_column(_PUSH_PARSER, "ref").alias("branch_ref"),
    )


def largest_pushes(lines: DataFrame, limit: int = 100) -> DataFrame:
    """Return each day's top pushes by length of ``payload.commits``, ignoring ``payload.size``."""
    pushes = _parse_pushes(
        lines,
        utc_date(_wide_column(_PUSH_PARSER, "created_at")).alias("day"),
        _PUSH_PARSER["payload.commits"]
        .element_count()
        .cast("bigint")
        .alias("commit_count"),
    )
    order = desc_with_tie_breakers(
        "commit_count", "event_id", "repo_name", "branch_ref"
    )
    return top_per_group(pushes, "day", order, limit)


def explode_push_commits(lines: DataFrame) -> DataFrame:
    """Explode push events into one row per entry in ``payload.commits``."""
    commit = JsonValue("commit")
    pushes = _parse_pushes(
        lines, "line_id", _PUSH_PARSER["payload.commits"].elements().alias("commits")
    )
    return pushes.select(
        "*", F.posexplode("commits").alias("commit_position", "commit")
    ).select(
        "line_id",
        "commit_position",
        "event_id",
        "repo_name",
        "branch_ref",
        commit["sha"].to(STRING).alias("sha"),
        commit["author.name"].to(STRING).alias("author_name"),
        commit["author.email"].to(STRING).alias("author_email"),
        commit["message"].to(STRING).alias("message"),
        commit["distinct"].to(BOOLEAN).alias("is_distinct"),
    )
