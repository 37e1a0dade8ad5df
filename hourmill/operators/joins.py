"""Joins for skewed keys and for tables of very different sizes."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_
from typing import Any

from pyspark.sql import Column, DataFrame, GroupedData, Row
from pyspark.sql import functions as F

HOT_SHARE = 0.02

_KEY_RANGES = 32
# Splitting a range only prunes the gap between two adjacent keys, which is small with many keys.
_MOST_KEYS_WORTH_SLICING = 32 * _KEY_RANGES
# Maximum Bloom filter size in 64-bit words, and the number of bits each key sets in its word.
_BLOOM_WORDS, _BLOOM_BITS_PER_KEY = 1 << 21, 4
_KEYS_PER_BLOOM_WORD = 4
_MOST_KEYS_TO_BROADCAST = 10_000


def disable_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join so a side that grows with the data is not collected to the driver.

    Spark estimates size from the Parquet files, but rows of IDs are many times larger in memory.
    """
    return df.hint("merge")


def find_hot_keys(fact_df: DataFrame, *keys: str) -> dict[str, list[Any]]:
    """Return up to ``1 / HOT_SHARE`` frequent non-null values per key column.

    Every value whose share of rows exceeds ``HOT_SHARE`` is included. False positives are possible.
    """
    frequent_items = fact_df.stat.freqItems(list(keys), HOT_SHARE).first()
    return {
        key: [value for value in values if value is not None]
        for key, values in zip(keys, frequent_items, strict=True)
    }


def salted_left_join(
    fact_df: DataFrame,
    dim_df: DataFrame,
    key: str,
    hot_keys: Sequence[Any] | None = None,
) -> DataFrame:
    """Left-join facts to a dimension with one row per key, salting hot keys to avoid skew.

    Fact rows with a hot or null key are spread over all shuffle partitions, and the dimension row
    for a hot key is replicated for each salt. Either side can be any size. No broadcast is forced,
    but Spark still broadcasts the dimension if it is small enough.

    Args:
        hot_keys: The skewed values of ``key``. If omitted, they are detected with an extra scan
            of that column in ``fact_df``.
    """
    if hot_keys is None:
        hot_keys = find_hot_keys(fact_df, key)[key]
    n_salts = int(fact_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    is_hot = F.col(key).isin(*hot_keys)
    # A row hash is deterministic across task retries and does not block predicate pushdown.
    row_salt = F.pmod(F.hash(*fact_df.columns), F.lit(n_salts))
    fact_salt = F.when(is_hot | F.isnull(key), row_salt).otherwise(0)
    dim_salts = F.sequence(F.lit(0), F.when(is_hot, n_salts - 1).otherwise(0))
    dim_columns = [column for column in dim_df.columns if column != key]
    return (
        fact_df.withColumn("_salt", fact_salt)
        .join(dim_df.withColumn("_salt", F.explode(dim_salts)), [key, "_salt"], "left")
        .select(*fact_df.columns, *dim_columns)
    )


def filter_by_keys(
    df: DataFrame, lookup_df: DataFrame, key: str, exact: bool = True
) -> DataFrame:
    """Filter a large table to the keys in a much smaller ``lookup_df``, which is read repeatedly.

    A plain semi join would shuffle the whole table once there are too many keys to broadcast.
    Instead, key ranges are pushed down to the scan and a size-bounded Bloom filter prunes the rest.

    Args:
        exact: If false, keep Bloom filter false positives, for callers that compare the keys
            anyway. Large key sets then only need aggregation, regardless of key skew.
    """
    keys = lookup_df.select(F.col(key).cast(df.schema[key].dataType)).where(
        F.isnotnull(key)
    )
    bounds = (
        _range_partition_bounds(keys, key) if exact else _approx_key_bounds(keys, key)
    )
    range_predicates = (F.col(key).between(low, high) for *_, low, high, _ in bounds)
    in_range = reduce(or_, range_predicates, F.lit(False))
    key_count = sum(count for *_, count in bounds)

    word_index, mask = _bloom_index_and_mask(
        key, min(key_count // _KEYS_PER_BLOOM_WORD + 1, _BLOOM_WORDS)
    )
    bloom_df = keys.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    might_contain = (word_index == F.col("_word")) & (
        mask.bitwiseAND(F.bitwise_not("_bits")) == 0
    )
    candidates_df = df.where(in_range).join(
        F.broadcast(bloom_df), might_contain, "left_semi"
    )
    if not exact:
        return candidates_df
    if key_count > _MOST_KEYS_TO_BROADCAST:
        keys = disable_broadcast(keys)
    return candidates_df.join(keys, key, "left_semi")


def _range_partition_bounds(keys: DataFrame, key: str) -> list[Row]:
    return _collect_key_bounds(
        keys.repartitionByRange(_KEY_RANGES, key).groupBy(F.spark_partition_id()), key
    )


def _approx_key_bounds(keys: DataFrame, key: str) -> list[Row]:
    global_bounds = _collect_key_bounds(keys.groupBy(), key)
    is_high_cardinality = global_bounds[0].key_count > _MOST_KEYS_WORTH_SLICING
    return (
        global_bounds
        if is_high_cardinality
        else _range_partition_bounds(keys.distinct(), key)
    )


def _collect_key_bounds(grouped_keys: GroupedData, key: str) -> list[Row]:
    key_count = F.approx_count_distinct(key).alias("key_count")
    return grouped_keys.agg(F.min(key), F.max(key), key_count).collect()


def _bloom_index_and_mask(key: str, words: int) -> tuple[Column, Column]:
    # shiftleft uses only the lowest six bits of the shift amount.
    bits = (
        f"shiftleft(1L, hash({key}) >> {6 * i})" for i in range(_BLOOM_BITS_PER_KEY)
    )
    return F.pmod(F.xxhash64(key), F.lit(words)), F.expr(" | ".join(bits))


def filter_new_rows(
    df: DataFrame, existing_df: DataFrame, key: str, keys: DataFrame | None = None
) -> DataFrame:
    """Return the rows of ``df`` whose key is not in the much larger ``existing_df``.

    ``df`` must have unique keys and is read multiple times unless ``keys`` is provided.

    Args:
        keys: A cheaper DataFrame containing every key in ``df``, possibly with duplicates.
    """
    candidates_df = filter_by_keys(
        existing_df.select(key), df if keys is None else keys, key, exact=False
    )
    return df.join(candidates_df.distinct(), key, "left_anti")
