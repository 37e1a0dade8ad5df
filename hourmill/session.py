"""SparkSession setup for the CLI and scoped configuration for individual steps."""

from __future__ import annotations

import threading
from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Adaptive execution splits skewed date partitions on write and skewed keys in joins.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Unlike the default encoding, this one has statistics, so time filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # The JVM does not JIT-compile longer methods, so very wide projections run faster when split.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Recording a Python call site for every expression slows down building wide projections.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Number of active contexts, across all threads, using each (session, config key) default.
_conf_ref_counts: Counter[tuple[SparkSession, str]] = Counter()
_conf_ref_counts_lock = threading.Lock()


def build_session(
    name: str = "hourmill", extra_conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session, leaving the master and resource settings to ``spark-submit``."""
    return (
        SparkSession.builder.appName(name)
        .config(map=DEFAULT_SPARK_CONF | dict(extra_conf or {}))
        .getOrCreate()
    )


def allow_duplicate_keys(spark: SparkSession) -> None:
    """Allow duplicate JSON object keys for the rest of the session, keeping the last value.

    Spark reads this setting from the session at execution time and has no per-parse option.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", True)


def limit_listing_parallelism(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily limit file listing to one task per core instead of one task per path."""
    num_cores = spark.sparkContext.defaultParallelism
    return _use_default_conf(
        spark, "spark.sql.sources.parallelPartitionDiscovery.parallelism", num_cores
    )


def pin_file_partitioning(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily make repeated scans of the same files use the same partitioning.

    Otherwise, partitioning depends on the current core count and on activity in other threads.
    """
    num_cores = spark.sparkContext.defaultParallelism
    return _use_default_conf(spark, "spark.sql.files.minPartitionNum", 3 * num_cores)


@contextmanager
def parallel_writing(spark: SparkSession) -> Iterator[None]:
    """Temporarily configure partitioned writes to use all cores.

    Even small outputs are spread across tasks because creating each file has overhead. Large
    partitions are split to a target size that scales with the cluster, capped at a suitable
    Parquet file size.
    """
    num_cores = spark.sparkContext.defaultParallelism
    target_size = f"{min(128, max(8, num_cores))}m"
    with (
        pin_file_partitioning(spark),
        _use_default_conf(
            spark, "spark.sql.adaptive.coalescePartitions.minPartitionSize", "4k"
        ),
        _use_default_conf(
            spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", target_size
        ),
    ):
        yield


def enable_adaptive_caching(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily let Spark coalesce small cached results so they produce fewer output files."""
    return _use_default_conf(
        spark, "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning", True
    )


@contextmanager
def _use_default_conf(
    spark: SparkSession, key: str, value: str | int | bool
) -> Iterator[None]:
    """Apply a config default until the last context using it exits, unless the session sets it."""
    with _conf_ref_counts_lock:
        is_managed = (spark, key) in _conf_ref_counts or spark.conf.get(
            key, None
        ) is None
        if is_managed:
            spark.conf.set(key, value)
            _conf_ref_counts[spark, key] += 1
    try:
        yield
    finally:
        with _conf_ref_counts_lock:
            if is_managed:
                _conf_ref_counts[spark, key] -= 1
                if not _conf_ref_counts[spark, key]:
                    del _conf_ref_counts[spark, key]
                    spark.conf.unset(key)
