"""Readers for the input tables, each a Parquet file or folder named ``<table>.parquet``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from hourmill import schemas
from hourmill.sources.files import UNLIMITED_FILE_AGE
from hourmill.sources.folders import Folder
from hourmill.sources.literals import create_empty_df

INPUT_SCHEMAS = {
    "activity_events": schemas.EVENT,
    "archive_lines": schemas.ARCHIVE_LINE,
    "staged_lines": schemas.STAGED_LINE,
    "dead_letters": schemas.DEAD_LETTER,
    "repo_versions": schemas.REPOSITORY,
    "user_versions": schemas.USER,
    "storage_notices": schemas.STORAGE_NOTICE,
    "load_jobs": schemas.LOAD_JOB,
    "service_logs": schemas.LOG_ENTRY,
    "news_items": schemas.NEWS_ITEM,
    "news_snapshots": schemas.NEWS_SNAPSHOT,
    "news_profiles": schemas.NEWS_PROFILE,
}


def read_rows(
    spark: SparkSession, path: str, schema: StructType, file_format: str = "parquet"
) -> DataFrame:
    """Read a file or folder with an explicit schema, avoiding schema inference."""
    return spark.read.load(path, file_format, schema)


def stream_rows(
    spark: SparkSession, path: str, schema: StructType, files_per_batch: int = 1000
) -> DataFrame:
    """Stream rows from existing and newly arriving Parquet files in a folder."""
    return spark.readStream.load(
        path,
        "parquet",
        schema,
        maxFilesPerTrigger=files_per_batch,
        maxFileAge=UNLIMITED_FILE_AGE,
    )


def read_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table by name."""
    return read_rows(
        spark, f"{data_dir}/{table_name}.parquet", INPUT_SCHEMAS[table_name]
    )


def read_log_tables(
    spark: SparkSession, data_dir: str, table_names: Sequence[str]
) -> DataFrame:
    """Union the log tables, skipping missing ones since a log has no table until its first entry."""
    logs_df = create_empty_df(spark, schemas.LOG_ENTRY)
    folder = Folder(spark, data_dir)
    for table in filter(folder.exists, (f"{name}.parquet" for name in table_names)):
        logs_df = logs_df.union(
            read_rows(spark, folder.path_of(table), schemas.LOG_ENTRY)
        )
    return logs_df


def stream_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table as a streaming DataFrame."""
    if not Folder(spark, data_dir).exists(f"{table_name}.parquet"):
        raise FileNotFoundError(f"{data_dir} has no table {table_name}")
    # Use a glob so the source can also be a single file; a plain path must be a folder.
    return stream_rows(
        spark, f"{data_dir}/{{{table_name}}}.parquet", INPUT_SCHEMAS[table_name]
    )
