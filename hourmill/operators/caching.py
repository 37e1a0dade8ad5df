"""Helpers to avoid recomputing expensive results shared by several outputs or filters."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourmill.session import enable_adaptive_caching


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for a ``with`` block, keeping lineage to recompute lost partitions."""
    with enable_adaptive_caching(rows.sparkSession):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def with_columns_no_pushdown(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns, blocking predicate pushdown so filters do not re-evaluate them.

    Catalyst pushes a filter below a projection by inlining the projected expression at every
    reference. It does not do so for generator output, so a single-row generator is used here.
    """
    values = F.struct(*(column.alias(name) for name, column in columns.items()))
    return rows.select("*", F.inline(F.array(values)))
