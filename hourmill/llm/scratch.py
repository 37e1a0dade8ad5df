"""Intermediate tables materialized in the cluster's shared checkpoint directory.

They truncate the lineage of iterative operators and survive executor loss.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hourmill.sources.folders import escape_glob, create_scratch_folder


class MaterializedDataFrame:
    """A DataFrame computed once and stored as Parquet until it is released or the program exits."""

    def __init__(self, df: DataFrame, rows_per_file: int = 0) -> None:
        spark = df.sparkSession
        self._folder = create_scratch_folder(spark, "corpus")
        df.write.option("maxRecordsPerFile", rows_per_file).parquet(self._folder.path)
        self.rows = spark.read.schema(df.schema).parquet(escape_glob(self._folder.path))

    def release(self) -> None:
        """Delete the backing files. Any derived DataFrames must be materialized first."""
        self._folder.remove()


def cleanup_shuffle_files(spark: SparkSession) -> None:
    """Trigger cleanup of unused shuffle files instead of waiting for Spark's 30-minute GC cycle.

    The ContextCleaner only detects an unused shuffle after JVM garbage collection. The scheduler
    retains a reference to its latest job, so a trivial job runs first to replace that reference.
    """
    spark.range(1, numPartitions=1).collect()
    spark._jvm.System.gc()
