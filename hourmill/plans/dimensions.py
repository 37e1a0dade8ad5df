"""Repository and user dimensions: current snapshots and event enrichment."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourmill.functions.measures import sum_or_zero, count_by_event_type
from hourmill.operators.joins import find_hot_keys, salted_left_join
from hourmill.operators.ranking import latest_per_key
from hourmill.plans.marts import deduplicate, event_day

FETCH_VERSION = ("last_updated",)


def current_repositories(versions: DataFrame) -> DataFrame:
    """Return the latest fetched record for each repository."""
    return latest_per_key(versions, "repo_id", FETCH_VERSION)


def current_users(versions: DataFrame) -> DataFrame:
    """Return the latest fetched record for each user."""
    return latest_per_key(versions, "user_id", FETCH_VERSION)


def with_change_type(
    after_upsert: DataFrame, before_upsert: DataFrame, changes: DataFrame, key: str
) -> DataFrame:
    """Label each row of an upserted table as inserted, updated or unchanged."""
    existing_keys = before_upsert.select(key, F.lit("updated").alias("change_kind"))
    changed_keys = changes.select(key).distinct().join(existing_keys, key, "left")
    labeled = after_upsert.join(
        changed_keys.fillna({"change_kind": "inserted"}), key, "left"
    )
    return labeled.fillna({"change_kind": "unchanged"})


def enrich_events(
    events: DataFrame, repositories: DataFrame, users: DataFrame
) -> DataFrame:
    """Enrich each event with the current attributes of its repository and actor."""
    facts = events.select("event_id", "event_type", "created_at", "repo_id", "actor_id")
    repo_dim = repositories.select(
        "repo_id",
        F.lit(True).alias("repo_known"),
        F.col("repo_name").alias("current_repo_name"),
        "main_language",
        "stargazers_count",
        "topics",
    )
    user_dim = users.select(
        F.col("user_id").alias("actor_id"),
        F.lit(True).alias("user_known"),
        F.col("login").alias("current_login"),
        "account_type",
        "company",
    )
    hot_keys = find_hot_keys(facts, "repo_id", "actor_id")
    with_repo = salted_left_join(facts, repo_dim, "repo_id", hot_keys["repo_id"])
    with_user = salted_left_join(with_repo, user_dim, "actor_id", hot_keys["actor_id"])
    return with_user.fillna({"repo_known": False, "user_known": False})


def daily_language_activity(events: DataFrame, repositories: DataFrame) -> DataFrame:
    """Aggregate deduplicated events by day and the repository's current main language."""
    languages = repositories.select("repo_id", "main_language")
    # Detecting hot keys before deduplication takes one narrow scan instead of a second shuffle.
    hot_keys = find_hot_keys(events, "repo_id")["repo_id"]
    facts = deduplicate(events, through="payload_distinct_size").select(
        "created_at", "event_type", "repo_id", "actor_id", "payload_distinct_size"
    )
    return (
        salted_left_join(facts, languages, "repo_id", hot_keys)
        .groupBy(event_day(), "main_language")
        .agg(
            F.count("*").alias("event_count"),
            *count_by_event_type(stars="WatchEvent"),
            sum_or_zero("payload_distinct_size").alias("distinct_commits"),
            F.count_distinct("repo_id").alias("active_repos"),
            F.count_distinct("actor_id").alias("active_actors"),
        )
    )
