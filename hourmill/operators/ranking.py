"""Deduplication and top-N selection, per group or over a whole table.

Spark turns a rank filter of up to 1,000 into a limit that runs before the shuffle, so each task
shuffles only its local top rows per group, regardless of group size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: str, version_cols: Sequence[str]) -> DataFrame:
    """Return the latest row per key by ``version_cols``, treating nulls as oldest."""
    newest_first = [F.desc_nulls_last(column) for column in version_cols]
    return _rank_and_limit(df, key, newest_first, 1).drop("row_rank")


def first_per_key(df: DataFrame, key: str, order_col: str) -> DataFrame:
    """Return the row with the lowest ``order_col`` value for each non-null key."""
    return _rank_and_limit(df.where(F.isnotnull(key)), key, [F.asc(order_col)], 1).drop(
        "row_rank"
    )


def top_per_group(
    df: DataFrame, group_col: str, order: Sequence[Column], limit: int
) -> DataFrame:
    """Return the top ``limit`` rows per group, with a 1-based ``row_rank``."""
    other_cols = [column for column in df.columns if column != group_col]
    return _rank_and_limit(df, group_col, order, limit).select(
        group_col, "row_rank", *other_cols
    )


def _rank_and_limit(
    df: DataFrame, group_col: str, order: Sequence[Column], limit: int
) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy(group_col).orderBy(*order))
    return df.withColumn("row_rank", rank).where(f"row_rank <= {limit:d}")


def top_n(df: DataFrame, order: Sequence[Column], limit: int) -> DataFrame:
    """Return the top ``limit`` rows, with a 1-based ``row_rank``.

    The limit is applied first, so only those rows reach the single-partition window.
    """
    rank = F.row_number().over(Window.orderBy(*order))
    return df.orderBy(*order).limit(limit).select(rank.alias("row_rank"), "*")


def desc_with_tie_breakers(metric_col: str, *tie_breakers: str) -> list[Column]:
    """Build a sort order: ``metric_col`` descending, tie-breakers ascending, nulls always last."""
    return [F.desc_nulls_last(metric_col), *map(F.asc_nulls_last, tie_breakers)]
