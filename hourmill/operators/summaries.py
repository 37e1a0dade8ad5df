"""Mergeable summaries, whose measures are all additive counts or HLL sketches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def merge_summaries(partial_summaries: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge partial summaries by key, summing counts and unioning HLL sketches."""
    return partial_summaries.groupBy(*keys).agg(
        *(
            (F.hll_union_agg if data_type == "binary" else F.sum)(name).alias(name)
            for name, data_type in partial_summaries.dtypes
            if name not in keys
        )
    )


def with_sketch_estimates(summary: DataFrame) -> DataFrame:
    """Replace each HLL sketch column with its estimated distinct count."""
    sketch_columns = (
        name for name, data_type in summary.dtypes if data_type == "binary"
    )
    return summary.withColumns(
        {name: F.hll_sketch_estimate(name) for name in sketch_columns}
    )
