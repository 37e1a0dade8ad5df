"""First pipeline stage: copy hourly files from the source to the landing folder."""

from __future__ import annotations

import logging
from datetime import datetime

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourmill.functions.file_names import hourly_file_name
from hourmill.functions.times import SECONDS_PER_HOUR
from hourmill.operators.calendar import hourly_range
from hourmill.schemas import LONG, STRING, build_struct
from hourmill.sources.files import (
    merge_part_files,
    list_files,
    get_partition_folder,
    write_lines,
)
from hourmill.sources.folders import Folder, UniqueFolder
from hourmill.sources.literals import create_literal_df

logger = logging.getLogger(__name__)

_OUTCOME_SCHEMA = build_struct(
    file_name=STRING, status=STRING, line_count=LONG, raw_bytes=LONG
)


def land_hours(
    source: DataFrame,
    landing: str,
    first_run: datetime,
    last_run: datetime,
    previously_landed: DataFrame | None = None,
) -> DataFrame:
    """Execute a range of hourly runs in one pass. Each run copies the previous hour's file.

    Files are published atomically and never overwritten. Regardless of file size, lines are
    sorted and compressed in parallel; only the final byte concatenation runs in a single task.

    Args:
        source: Source file contents, with columns ``file_name``, ``line_id`` and ``raw_line``.
        previously_landed: The ``file_name`` of files already landed, which may since be deleted.

    Returns:
        One row per run with its status (landed, skipped or failed) and, if landed, the file size.
    """
    spark = source.sparkSession
    folder = Folder(spark, landing)
    runs = hourly_range(spark, first_run, last_run, "run_time").withColumn(
        "file_name",
        hourly_file_name(
            F.timestamp_seconds(F.unix_seconds("run_time") - SECONDS_PER_HOUR)
        ),
    )
    pending = runs.select("file_name").join(
        list_files(folder), "file_name", "left_anti"
    )
    if previously_landed is not None:
        pending = pending.join(
            previously_landed.select("file_name").distinct(), "file_name", "left_anti"
        )

    # Both collect() results are bounded by the number of runs, regardless of file size.
    names = [row.file_name for row in pending.collect()]
    file_stats = (
        _filter_by_file_names(source, names)
        .groupBy("file_name")
        .agg(F.count("*"), F.sum(F.octet_length("raw_line") + 1))
    )
    sizes = {
        name: (line_count, raw_bytes)
        for name, line_count, raw_bytes in file_stats.collect()
    }
    if missing := sorted(set(names) - sizes.keys()):
        logger.warning(
            "The source lacks %d hours, the first being %s", len(missing), missing[0]
        )

    statuses = dict.fromkeys(missing, "failed") | _copy_files(
        source, list(sizes), folder
    )
    outcomes = [
        (name, status, *(sizes[name] if status == "landed" else (None, None)))
        for name, status in statuses.items()
    ]
    report = runs.join(
        create_literal_df(spark, outcomes, _OUTCOME_SCHEMA), "file_name", "left"
    )
    return report.fillna({"status": "skipped"}).select(
        "run_time", *_OUTCOME_SCHEMA.names
    )


def _filter_by_file_names(source: DataFrame, names: list[str]) -> DataFrame:
    return source.where(F.col("file_name").isin(names))


def _copy_files(source: DataFrame, names: list[str], landing: Folder) -> dict[str, str]:
    """Write the named files to a hidden temporary folder, then move each into place."""
    temp_folder = UniqueFolder(landing.spark, landing.path, "_incoming-")
    parts, merged = (
        Folder(landing.spark, temp_folder.path_of(subdir))
        for subdir in ("parts", "whole")
    )
    try:
        write_lines(_filter_by_file_names(source, names), "file_name", parts.path)
        merge_part_files(parts, merged.path)
        return {name: _commit_file(merged, landing, name) for name in names}
    finally:
        temp_folder.remove()


def _commit_file(temp_folder: Folder, landing: Folder, name: str) -> str:
    partition_dir = get_partition_folder(name)
    try:
        (part_file,) = temp_folder.names(partition_dir)
        is_new = landing.take(temp_folder.path_of(f"{partition_dir}/{part_file}"), name)
    except (OSError, Py4JError) as error:
        logger.warning("Could not land %s: %s", name, error)
        return "failed"
    return "landed" if is_new else "skipped"
