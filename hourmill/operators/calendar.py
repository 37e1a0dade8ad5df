"""Hourly time spines for completeness checks."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourmill.functions.times import SECONDS_PER_HOUR, as_utc


def hourly_range(
    spark: SparkSession, start: datetime, end: datetime, column_name: str
) -> DataFrame:
    """Return hourly timestamps from ``start`` to ``end``, inclusive."""
    start_epoch, end_epoch = (int(as_utc(bound).timestamp()) for bound in (start, end))
    epochs_df = spark.range(
        start_epoch, end_epoch + 1, SECONDS_PER_HOUR, numPartitions=1
    )
    return epochs_df.select(F.timestamp_seconds("id").alias(column_name))
