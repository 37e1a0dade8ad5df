"""Parse news site snapshots. Each file is one JSON document with lists of stories and comments."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from hourmill.functions.json_values import JsonValue
from hourmill.functions.text import first_matching_label
from hourmill.functions.times import from_unix_seconds
from hourmill.functions.urls import TWO_LABEL_SUFFIXES, registered_domain
from hourmill.operators.caching import with_columns_no_pushdown
from hourmill.operators.joins import salted_left_join
from hourmill.operators.json_parsing import VariantJsonParser, is_parsed
from hourmill.operators.ranking import latest_per_key
from hourmill.plans.threads import find_items_with_ancestors, with_comment_positions
from hourmill.schemas import BOOLEAN, ID_ARRAY, LONG, STRING, TIMESTAMP

LIST_NAMES = ("stories", "comments")

# Ordering columns for deduplicating an item's listings; the latest listing is kept.
LISTING_VERSION = ("fetched_at", "file_name", "list_position")

# Map each story and comment column to its source JSON key and data type.
_STORY_COLUMNS = {
    "story_id": ("id", LONG),
    "author": ("by", STRING),
    "story_type": ("type", STRING),
    "title": ("title", STRING),
    "url": ("url", STRING),
    "score": ("score", LONG),
    "descendants": ("descendants", LONG),
    "story_text": ("text", STRING),
    "kids": ("kids", ID_ARRAY),
    "poll_options": ("parts", ID_ARRAY),
    "poll_id": ("poll", LONG),
    "is_dead": ("dead", BOOLEAN),
    "is_deleted": ("deleted", BOOLEAN),
}
_COMMENT_COLUMNS = {
    "comment_id": ("id", LONG),
    "parent_id": ("parent", LONG),
    "author": ("by", STRING),
    "comment_text": ("text", STRING),
    "kids": ("kids", ID_ARRAY),
    "is_dead": ("dead", BOOLEAN),
    "is_deleted": ("deleted", BOOLEAN),
}

_SNAPSHOT_PARSER = VariantJsonParser("raw_json")
_ITEM = JsonValue("listed")


def parse_snapshot_items(documents: DataFrame) -> DataFrame:
    """Explode snapshots into one row per story or comment, plus one row per invalid file.

    ``problem`` holds the rejection reason and is null for valid items.

    Args:
        documents: Rows with ``file_name`` and the full file contents as ``raw_json``.
    """
    snapshots = with_columns_no_pushdown(
        _SNAPSHOT_PARSER.parse(documents),
        fetched_at=_SNAPSHOT_PARSER["fetched_at"].to(TIMESTAMP),
    )
    is_valid_file = F.isnotnull("fetched_at")
    items_by_list = F.map_from_arrays(
        F.lit(list(LIST_NAMES)),
        F.array(*(_SNAPSHOT_PARSER[name].elements() for name in LIST_NAMES)),
    )
    items = (
        snapshots.withColumn("is_object", is_parsed())
        .withColumn("raw_json", F.when(~is_valid_file, F.col("raw_json")))
        .select(
            "*",
            F.explode_outer(F.when(is_valid_file, items_by_list)).alias(
                "list_name", "items"
            ),
        )
        .select("*", F.posexplode_outer("items").alias("list_position", "listed"))
        .where(~is_valid_file | F.isnotnull("list_position"))
        .withColumn("posted_at", from_unix_seconds(_ITEM["time"].to(LONG)))
    )
    rejection_reason = first_matching_label(
        {
            "malformed": ~F.col("is_object"),
            "fetched_at": ~is_valid_file,
            "id": _ITEM["id"].to(LONG).isNull(),
            "time": F.isnull("posted_at"),
            "type": (F.col("list_name") == "stories") & _ITEM["type"].string().isNull(),
        }
    )
    return items.select(
        *LISTING_VERSION,
        "list_name",
        "listed",
        "posted_at",
        "raw_json",
        rejection_reason.alias("problem"),
    )


def invalid_items(items: DataFrame) -> DataFrame:
    """Return invalid files and items as JSON text, with their rejection reasons."""
    return items.where(F.isnotnull("problem")).select(
        "file_name",
        "list_name",
        "list_position",
        F.col("problem").alias("reason"),
        F.coalesce("raw_json", F.to_json("listed")).alias("raw_json"),
    )


def _to_typed_items(
    items: DataFrame, list_name: str, columns: Mapping[str, tuple[str, DataType]]
) -> DataFrame:
    # Unlike in event parsing, numbers are not coerced to strings here.
    typed_columns = (
        (
            _ITEM[key].string() if data_type == STRING else _ITEM[key].to(data_type)
        ).alias(name)
        for name, (key, data_type) in columns.items()
    )
    valid_items = items.where((F.col("list_name") == list_name) & F.isnull("problem"))
    return valid_items.select(*typed_columns, "posted_at", *LISTING_VERSION)


def stories(
    items: DataFrame, suffixes: Sequence[str] = TWO_LABEL_SUFFIXES
) -> DataFrame:
    """Return all valid story listings, with the registered domain of each URL."""
    listings = _to_typed_items(items, "stories", _STORY_COLUMNS)
    return listings.withColumn("domain", registered_domain("url", suffixes))


def comments(items: DataFrame) -> DataFrame:
    """Return all valid comment listings."""
    return _to_typed_items(items, "comments", _COMMENT_COLUMNS)


def resolve_comment_positions(
    unplaced: DataFrame, placed: DataFrame, story_ids: DataFrame, known_items: DataFrame
) -> DataFrame:
    """Resolve ``story_id``, ``depth`` and ``parent_author`` per ``comment_id`` in ``unplaced``.

    If an id appears in several inputs, the earliest argument takes precedence. Parent traversal
    stops at an already resolved comment, so the cost scales with new comments rather than history.

    Args:
        unplaced: Comment listings whose thread positions are unresolved.
        placed: Stored comments whose story and depth are already resolved.
        story_ids: The ``story_id`` of each listed story.
        known_items: Additional fetched items, used to look up ancestors.
    """
    known_items = find_items_with_ancestors(known_items, unplaced.select("parent_id"))
    parent_ids = (
        unplaced.select("parent_id")
        .union(known_items.select("parent_id"))
        .toDF("item_id")
    )

    def to_root_items(ids: DataFrame) -> DataFrame:
        referenced_ids = (
            ids.toDF("item_id")
            .distinct()
            .join(parent_ids.distinct(), "item_id", "left_semi")
        )
        return referenced_ids.withColumn("item_type", F.lit("story"))

    sources = [
        unplaced.selectExpr("comment_id AS item_id", "'comment' AS item_type", "*"),
        to_root_items(placed.select("comment_id").union(story_ids)),
        known_items,
    ]
    candidates = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True),
        (items.withColumn("trust", F.lit(-rank)) for rank, items in enumerate(sources)),
    )
    positions = with_comment_positions(
        latest_per_key(candidates, "item_id", ["trust", *LISTING_VERSION])
    )
    resolved_ancestors = placed.select(
        F.col("comment_id").alias("story_id"),
        F.struct("story_id", "depth", "author").alias("end"),
    )
    return salted_left_join(positions, resolved_ancestors, "story_id").selectExpr(
        "comment_id",
        "coalesce(end.story_id, story_id) AS story_id",
        "depth + coalesce(end.depth, 0) AS depth",
        "IF(depth = 1, end.author, parent_author) AS parent_author",
    )
