"""Read corpus tables, each stored as a Parquet file or directory named ``<table>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hourmill.sources.folders import Folder

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "conversations": "conv_id long, turn long, role string, text string",
    "benchmark": "item_id long, text string",
}
_LEAST_BYTES_PER_TASK = 1 << 20
_ROW_GROUP_BYTES = 128 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, ignoring any extra columns in the files."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents, repartitioning small inputs because a row group is read by one task."""
    docs = read_table(spark, data_dir, "documents")
    parallelism = spark.sparkContext.defaultParallelism
    n_files, total_bytes = Folder(spark, data_dir).file_sizes("documents.parquet")
    n_partitions = min(parallelism, total_bytes // _LEAST_BYTES_PER_TASK)
    needs_repartition = n_files < n_partitions and total_bytes < _ROW_GROUP_BYTES
    return docs.repartition(n_partitions, "doc_id") if needs_repartition else docs
