"""The warehouse layer: deduplicated events and daily and hourly aggregates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourmill.functions.measures import (
    DistinctCounter,
    estimate_distinct,
    sum_or_zero,
    count_by_event_type,
)
from hourmill.functions.times import (
    SECONDS_PER_HOUR,
    tumbling_window_start,
    utc_date,
    whole_minutes_between,
)
from hourmill.operators.ranking import desc_with_tie_breakers, latest_per_key, top_n

DEDUP_COLUMNS = (
    "event_id",
    "event_type",
    "created_at",
    "actor_login",
    "actor_id",
    "repo_name",
    "repo_id",
    "payload_ref",
    "payload_size",
    "payload_distinct_size",
    "payload_issue_labels",
    "etl_create_ts",
)

# Deduplication order: keep the most recently loaded row. The remaining columns are tie-breakers
# that make the result deterministic.
EVENT_VERSION = (
    "etl_create_ts",
    "created_at",
    "event_type",
    "actor_login",
    "actor_id",
    "repo_name",
    "repo_id",
    "payload_ref",
    "payload_size",
    "payload_distinct_size",
    "payload_issue_labels",
)

# Bots are identified by login suffix, or by exact login for well-known bots without a suffix.
BOT_SUFFIXES = ("[bot]", "-bot", "Bot")
BOT_LOGINS = ("dependabot", "renovate", "github-actions")

# Maps each count column in the repository statistics to the event type it counts.
_REPO_TYPE_COUNTS = {
    "pushes": "PushEvent",
    "issues": "IssuesEvent",
    "pull_requests": "PullRequestEvent",
    "stars": "WatchEvent",
    "forks": "ForkEvent",
}


def event_day(alias: str = "day") -> Column:
    """Return the event's UTC date."""
    return utc_date("created_at").alias(alias)


def event_hour() -> Column:
    """Return the event timestamp truncated to the UTC hour."""
    return tumbling_window_start("created_at", SECONDS_PER_HOUR).alias("hour")


def identified(events: DataFrame) -> DataFrame:
    """Drop events with a null id and select the columns used by the marts."""
    return events.where(F.isnotnull("event_id")).select(*DEDUP_COLUMNS)


def deduplicate(events: DataFrame, through: str = EVENT_VERSION[-1]) -> DataFrame:
    """Keep the most recently loaded row for each event id. Rows with a null id are dropped.

    Args:
        through: The last column of ``EVENT_VERSION`` that the caller needs. Later columns
            cannot affect earlier ones, so they are pruned to avoid reading and shuffling them.
    """
    num_order_cols = EVENT_VERSION.index(through) + 1
    candidates = identified(events).drop(*EVENT_VERSION[num_order_cols:])
    return latest_per_key(candidates, "event_id", EVENT_VERSION[:num_order_cols])


def developer_days(unique_events: DataFrame) -> DataFrame:
    """Aggregate daily activity per account. Issue and pull request counts include all actions."""
    return (
        unique_events.groupBy(event_day(), "actor_login", "actor_id")
        .agg(
            F.count("*").alias("total_events"),
            *count_by_event_type(
                pushes="PushEvent",
                issues_opened="IssuesEvent",
                prs_opened="PullRequestEvent",
                comments="IssueCommentEvent",
            ),
            sum_or_zero("payload_distinct_size").alias("distinct_commits"),
            F.count_distinct("repo_name").alias("repos_touched"),
            F.min("created_at").alias("first_event"),
            F.max("created_at").alias("last_event"),
        )
        .withColumn(
            "active_minutes", whole_minutes_between("first_event", "last_event")
        )
    )


def is_bot(login: Column) -> Column:
    """Return whether a login belongs to a bot, or null if the login is null."""
    condition = login.isin(*BOT_LOGINS)
    for suffix in BOT_SUFFIXES:
        condition |= login.endswith(suffix)
    return condition


def bot_and_human_days(unique_events: DataFrame) -> DataFrame:
    """Aggregate daily activity by actor type (bot or human). Null logins count as human."""
    actor_type = F.when(is_bot(F.col("actor_login")), "bot").otherwise("human")
    return unique_events.groupBy(event_day(), actor_type.alias("actor_type")).agg(
        F.count("*").alias("event_count"),
        F.count_distinct("actor_login").alias("unique_actors"),
        F.count_distinct("repo_name").alias("unique_repos"),
        *count_by_event_type(pushes="PushEvent", prs="PullRequestEvent"),
    )


def repo_days(
    events: DataFrame, distinct: DistinctCounter = estimate_distinct
) -> DataFrame:
    """Return daily event and contributor counts per repository.

    Duplicate rows are counted. Pass deduplicated events to count each event once.
    """
    return events.groupBy(event_day(), "repo_name").agg(
        F.count("*").alias("total_events"),
        *count_by_event_type(**_REPO_TYPE_COUNTS),
        distinct("actor_login").alias("unique_contributors"),
    )


def repo_day_contributors(events: DataFrame) -> DataFrame:
    """Return daily event counts and exact distinct contributor counts per repository."""
    return events.groupBy("repo_name", event_day("event_date")).agg(
        F.count("*").alias("total_events"),
        F.count_distinct("actor_id").alias("unique_contributors"),
        *count_by_event_type(push_events="PushEvent"),
    )


def event_type_days(events: DataFrame) -> DataFrame:
    """Return daily event counts and approximate distinct user counts per event type."""
    return events.groupBy(event_day("event_date"), "event_type").agg(
        F.count("*").alias("event_count"),
        estimate_distinct("actor_login").alias("unique_users"),
    )


def hourly_metrics(distinct: DistinctCounter) -> list[Column]:
    """Return aggregate expressions for event, actor, repository and commit counts."""
    return [
        F.count("*").alias("event_count"),
        distinct("actor_login").alias("unique_actors"),
        distinct("repo_name").alias("unique_repos"),
        sum_or_zero("payload_size").alias("total_commits"),
        sum_or_zero("payload_distinct_size").alias("distinct_commits"),
    ]


def hourly_activity(
    events: DataFrame, distinct: DistinctCounter = F.count_distinct
) -> DataFrame:
    """Compute :func:`hourly_metrics` per hour and event type."""
    timestamped_events = events.where(F.isnotnull("created_at"))
    return timestamped_events.groupBy(event_hour(), "event_type").agg(
        *hourly_metrics(distinct)
    )


def busiest_repo_days(repo_stats: DataFrame, limit: int = 50) -> DataFrame:
    """Return the top (repository, day) rows by event count for the dashboard."""
    return top_n(
        repo_stats, desc_with_tie_breakers("total_events", "day", "repo_name"), limit
    )


def busiest_developer_days(developer_mart: DataFrame, limit: int = 50) -> DataFrame:
    """Return the top (developer, day) rows by event count for the dashboard."""
    order_by = desc_with_tie_breakers("total_events", "day", "actor_login", "actor_id")
    return top_n(developer_mart.drop("first_event", "last_event"), order_by, limit)
