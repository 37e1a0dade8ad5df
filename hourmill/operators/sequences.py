"""Skew-tolerant running totals and lags over ordered groups of any size.

A plain window processes each group in a single task. Here the rows are range-partitioned by group
and sort order into equal-sized slices, so a large group spans many slices. Each slice is windowed
independently, and one summary row per boundary carries the state to the next slice.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from hourmill.sources.folders import materialize


def with_running_total(
    df: DataFrame,
    name: str,
    amount: Column,
    group: Sequence[str],
    order: Sequence[Column],
) -> DataFrame:
    """Add the cumulative sum of ``amount`` within each group, including the current row."""

    def sum_previous_slices(slice_total: Column, window: WindowSpec) -> Column:
        return F.sum(slice_total).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )

    sliced_df = _with_carry(
        _slice(df, group, order), group, F.sum(amount), sum_previous_slices
    )
    running_window = _slice_window(group, order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    total = F.sum(amount).over(running_window) + F.coalesce("_carry", F.lit(0))
    return sliced_df.select(*df.columns, total.alias(name))


def with_lag(
    df: DataFrame,
    name: str,
    value: str,
    group: Sequence[str],
    tie_breakers: Sequence[str] = (),
) -> DataFrame:
    """Add the previous row's ``value`` in each group, ordered by value ascending, nulls first."""

    def get_previous_slice_max(slice_max: Column, window: WindowSpec) -> Column:
        return F.lag(slice_max).over(window)

    order = [F.asc_nulls_first(column) for column in (value, *tie_breakers)]
    sliced_df = _with_carry(
        _slice(df, group, order), group, F.max(value), get_previous_slice_max
    )
    # Nulls sort first, so if the previous value in a slice is null, the carry is null as well.
    previous = F.coalesce(F.lag(value).over(_slice_window(group, order)), "_carry")
    return sliced_df.select(*df.columns, previous.alias(name))


def _slice(df: DataFrame, group: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Range-partition the rows and add the partition ID as ``_slice``.

    Range boundaries come from sampling, so the result is materialised to keep them stable.
    """
    # The input partition ID breaks ties between exact duplicates, which no data column can do.
    partitioned_df = df.withColumn(
        "_origin", F.spark_partition_id()
    ).repartitionByRange(*group, *order, "_origin")
    return materialize(
        partitioned_df.select(*df.columns, F.spark_partition_id().alias("_slice"))
    )


def _slice_window(group: Sequence[str], order: Sequence[Column]) -> WindowSpec:
    return Window.partitionBy("_slice", *group).orderBy(*order)


def _with_carry(
    sliced_df: DataFrame,
    group: Sequence[str],
    summary_agg: Column,
    carry_fn: Callable[[Column, WindowSpec], Column],
) -> DataFrame:
    """Add ``_carry`` to the rows of groups that began in an earlier slice."""
    join_key = F.struct("_slice", *group).alias("_part")
    group_window = Window.partitionBy(*group).orderBy("_slice")
    carry_df = (
        sliced_df.groupBy("_slice", *group)
        .agg(summary_agg.alias("_summary"))
        .select(join_key, carry_fn(F.col("_summary"), group_window).alias("_carry"))
        .where(F.isnotnull("_carry"))
    )
    # Use one task per slice. Hash partitioning could co-locate two slices of a large group.
    repartitioned_df = sliced_df.repartitionById(
        max(1, len(sliced_df.inputFiles())), "_slice"
    )
    # Safe to broadcast: at most one group spans each slice boundary, so there are fewer carry
    # rows than shuffle partitions.
    return repartitioned_df.select("*", join_key).join(
        F.broadcast(carry_df), "_part", "left"
    )
