"""Reconstruct discussion threads from each comment's parent link.

All functions take one row per item, with at least ``item_id``, ``item_type``, ``parent_id`` and
``author``. Threads may have any depth and size, and parent links may dangle or form cycles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourmill.operators.joins import filter_by_keys, salted_left_join, disable_broadcast
from hourmill.operators.ranking import first_per_key
from hourmill.operators.sequences import with_running_total
from hourmill.operators.trees import propagate_root_label
from hourmill.plans.news import current_items, is_comment, is_story
from hourmill.sources.folders import materialize

POSITION_COLUMNS = ("thread_id", "story_id", "depth", "parent_author")

# Cyclic parent chains have no root, so they are all grouped under this thread id.
_CYCLE_SENTINEL = -(2**63)
_LINK_COLUMNS = ("item_id", "item_type", "parent_id", "author")
# Number of low-order bits dropped to bucket ids in each pass. Ids in a bucket are read together.
_ID_BUCKET_BITS = (16, 24, 32, 63, 63)


def _build_reply_trees(
    links: DataFrame, root_label: Column, *extra_columns: str
) -> DataFrame:
    """Return items with their ``depth`` and their root node's label as ``root``.

    Only comments have a parent, and only if that parent is present in ``links``.
    """
    parents = links.select(
        F.col("item_id").alias("parent_id"),
        F.col("item_id").alias("known_parent"),
        F.when(is_comment(), F.col("author")).alias("parent_author"),
    )
    children = links.withColumn("parent_id", F.when(is_comment(), F.col("parent_id")))
    nodes = salted_left_join(children, disable_broadcast(parents), "parent_id").select(
        "item_id", "known_parent", root_label.alias("root"), *extra_columns
    )
    return propagate_root_label(nodes, "item_id", "known_parent", "root")


def _resolve_root_stories(items: DataFrame, *extra_columns: str) -> DataFrame:
    """Return stories and comments with their root story's id as ``root``."""
    required_columns = [
        column for column in items.columns if column in _LINK_COLUMNS + extra_columns
    ]
    links = materialize(items.where(is_comment() | is_story()).select(required_columns))
    return _build_reply_trees(
        links, F.when(is_story(), F.col("item_id")), "item_type", *extra_columns
    )


def find_items_with_ancestors(fetches: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the latest fetch of the given items and all their ancestors, plus some nearby items.

    Level-by-level traversal would need one scan per level of the deepest chain. Items in a thread
    have nearby ids, so each pass instead reads the whole id bucket of each missing item and follows
    parent links within it. Buckets widen until they cover all ids, so no chain is truncated.
    """
    fetches = fetches.select(*_LINK_COLUMNS, "fetched_at")
    missing_ids = requested_ids = ids.toDF("item_id")
    found_items = fetches.limit(0)
    for bits in _ID_BUCKET_BITS:
        bucket = F.shiftright("item_id", bits).alias("block")
        bucket_items = filter_by_keys(
            fetches.select("*", bucket), missing_ids.select(bucket), "block"
        ).drop("block")
        found_items = materialize(current_items(bucket_items.unionByName(found_items)))
        parent_ids = (
            found_items.where(is_comment())
            .select(F.col("parent_id").alias("item_id"))
            .dropna()
        )
        out_of_bucket_ids = parent_ids.select("*", bucket).join(
            missing_ids.select(bucket).distinct(), "block", "anti"
        )
        if out_of_bucket_ids.isEmpty():
            break
        roots = _build_reply_trees(found_items, F.col("parent_id")).join(
            requested_ids, "item_id", "left_semi"
        )
        frontier_ids = roots.select(F.col("root").alias("item_id")).distinct()
        missing_ids = materialize(
            frontier_ids.join(out_of_bucket_ids, "item_id", "left_semi")
        )
        if missing_ids.isEmpty():
            break
    return found_items


def with_comment_positions(items: DataFrame) -> DataFrame:
    """Return each comment with its root story, depth below that story and parent author.

    ``story_id`` and ``depth`` are null if the parent chain does not end at a story.
    """
    trees = _resolve_root_stories(items, "parent_id", "author", "parent_author")
    return trees.where(is_comment()).select(
        F.col("item_id").alias("comment_id"),
        "parent_id",
        "author",
        F.col("root").alias("story_id"),
        F.when(F.isnotnull("root"), F.col("depth")).alias("depth"),
        "parent_author",
    )


def resolve_thread_positions(comments: DataFrame, story_ids: DataFrame) -> DataFrame:
    """Resolve ``POSITION_COLUMNS`` per ``comment_id``, treating ids in both inputs as comments.

    ``thread_id`` is the last id in the parent chain: a story, an unknown item or a comment without
    a parent. Unlike ``story_id``, it is never null, and all connected comments share it.
    """
    replies = comments.selectExpr(
        "comment_id AS item_id", "'comment' AS item_type", "parent_id", "author"
    )
    stories = story_ids.selectExpr("story_id AS item_id", "'story' AS item_type")
    items = replies.unionByName(stories, allowMissingColumns=True)
    links = materialize(first_per_key(items, "item_id", "item_type"))
    root_label = F.struct(
        F.coalesce("parent_id", "item_id").alias("id"), is_story().alias("is_story")
    )
    trees = _build_reply_trees(links, root_label, "item_type", "parent_author")
    return trees.where(is_comment()).select(
        F.col("item_id").alias("comment_id"),
        F.coalesce("root.id", F.lit(_CYCLE_SENTINEL)).alias("thread_id"),
        F.when(F.col("root.is_story"), F.col("root.id")).alias("story_id"),
        F.when(F.col("root.is_story"), F.col("depth")).alias("depth"),
        "parent_author",
    )


def flatten_reply_trees(items: DataFrame) -> DataFrame:
    """Flatten each root comment's reply tree, numbering comments by depth, then posting time."""
    comments = items.where(is_comment()).select(
        *_LINK_COLUMNS, "unix_time", "item_text"
    )
    comments = materialize(comments)
    trees = _build_reply_trees(comments, F.col("item_id"), "unix_time").where(
        F.isnotnull("root")
    )
    # Join the comment text back at the end to keep it out of the intermediate shuffles.
    numbered = with_running_total(
        trees.select("item_id", "root", "depth", "unix_time"),
        name="tree_position",
        amount=F.lit(1),
        group=["root"],
        order=[F.asc("depth"), F.asc_nulls_last("unix_time"), F.asc("item_id")],
    )
    return comments.join(numbered.drop("unix_time"), "item_id").select(
        F.col("root").alias("root_comment_id"),
        F.col("item_id").alias("comment_id"),
        "parent_id",
        "depth",
        "tree_position",
        "author",
        "unix_time",
        "item_text",
    )


def discussion_sizes(items: DataFrame) -> DataFrame:
    """Compare each story's stored comment count with the count reported by the site."""
    return (
        _resolve_root_stories(items, "author", "descendants")
        .where(F.isnotnull("root"))
        .groupBy(F.col("root").alias("story_id"))
        .agg(
            F.count_if(is_comment()).alias("comment_count"),
            F.count_if(F.col("depth") == 1).alias("top_level_comments"),
            F.count_distinct(F.when(is_comment(), F.col("author"))).alias("commenters"),
            F.max("depth").alias("max_depth"),
            F.max(F.when(is_story(), F.col("descendants"))).alias("declared_comments"),
        )
        .withColumn(
            "missing_comments", F.col("declared_comments") - F.col("comment_count")
        )
    )
