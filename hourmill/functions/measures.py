"""Aggregate expressions shared by event reports."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from hourmill.functions.text import to_comma_separated

# A HyperLogLog sketch with 2**12 buckets has a 1.6% standard error; every two extra bits halve it.
SKETCH_BITS = 12

# Builds a distinct-count aggregate for a column: an exact count, an approximate count or a sketch.
DistinctCounter = Callable[[str], Column]


def count_by_event_type(**event_types: str) -> list[Column]:
    """Return one event count column per ``alias=event_type`` keyword argument."""
    event_type = F.col("event_type")
    return [
        F.count_if(event_type == type_name).alias(alias)
        for alias, type_name in event_types.items()
    ]


def sum_or_zero(column: str) -> Column:
    """Sum a column, returning 0 if it has no non-null values."""
    return F.coalesce(F.sum(column), F.lit(0))


def event_type_list() -> Column:
    """Return a group's distinct event types as a sorted, comma-separated string."""
    return to_comma_separated(F.collect_set("event_type"))


def distinct_sketch(column: str, bits: int = SKETCH_BITS) -> Column:
    """Build a mergeable HyperLogLog sketch of non-null values; only a few bytes at low cardinality.

    Values are hashed first because the sketch would otherwise ignore empty strings.
    """
    return F.hll_sketch_agg(F.when(F.isnotnull(column), F.xxhash64(column)), bits)


def estimate_distinct(column: str, bits: int = SKETCH_BITS) -> Column:
    """Return the approximate count of distinct non-null values in a group."""
    return F.hll_sketch_estimate(distinct_sketch(column, bits))
