"""Validate and stage landed hourly files, then load them into the event table."""

from __future__ import annotations

import time
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from hourmill.functions.file_names import source_name, build_staged_name
from hourmill.functions.times import timestamp_literal
from hourmill.jobs import loading, run_records
from hourmill.jobs.events import EVENTS
from hourmill.jobs.upsert import replace_rows_by_key
from hourmill.operators.caching import cached
from hourmill.plans import raw_events
from hourmill.schemas import EVENT, BOOLEAN, LONG, STRING, TIMESTAMP, build_struct
from hourmill.session import pin_file_partitioning
from hourmill.sources import files
from hourmill.sources.folders import Folder, UniqueFolder, scratch_scope
from hourmill.sources.warehouse import Table, Warehouse

ROWS_PER_STAGED_FILE = 50_000

QUARANTINE = Table(
    "quarantined_lines",
    build_struct(
        file_name=STRING, raw_line=STRING, reasons=ArrayType(STRING), run_time=TIMESTAMP
    ),
    day="run_date",
    day_of="run_time",
    cluster_by=("file_name",),
)
FILE_RESULTS = Table(
    "file_results",
    build_struct(
        file_name=STRING,
        records_in=LONG,
        records_out=LONG,
        errors=LONG,
        warnings=LONG,
        success=BOOLEAN,
        log_line=STRING,
        run_time=TIMESTAMP,
    ),
)

_STAGED_TIMES = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


def ingest_files(
    warehouse: Warehouse,
    landing: str,
    staging: str | None,
    run_time: datetime,
    table: Table = EVENTS,
    files_per_batch: int = files.FILES_PER_BATCH,
) -> None:
    """Validate, flatten, stage and load every landed file that has not been ingested yet.

    Each batch's events, rejected lines and ledger entries are committed atomically. An
    interrupted run leaves only completed batches in the tables, so the next run neither
    misses nor duplicates a file.

    Args:
        staging: Directory for staged files. If None, events are loaded without staging.
        run_time: Audit timestamp for the events. Events later than this are rejected.
    """
    folder = Folder(warehouse.spark, landing)
    ingested = get_ingested_files(warehouse, table)
    for batch in files.iter_file_batches(
        folder, files.list_files(folder), ingested, files_per_batch
    ):
        ingest_batch(warehouse, batch, staging, run_time, table)


def ingest_batch(
    warehouse: Warehouse,
    batch: files.FileBatch,
    staging: str | None,
    run_time: datetime,
    table: Table,
) -> None:
    """Ingest a single batch of files. See :func:`ingest_files`."""

    def ingest(readable: files.FileBatch) -> None:
        staged = None
        with _batch_transaction(
            warehouse, readable, run_time, loaded_into=table
        ) as events:
            if staging:
                staged = write_staged(events, staging, ROWS_PER_STAGED_FILE)
                run_records.record_objects(
                    warehouse, readable.listing(), files.list_files(staged)
                )
                events = _to_staged_events(
                    files.read_lines(warehouse.spark, staged.path)
                )
            warehouse.append(table, events)
        if staged:
            loading.discard_all([staged.path], staged.remove)

    if (unreadable := _filter_new_failures(warehouse, batch.process(ingest))).files:
        first_chunk = F.coalesce(build_staged_name(F.col("file_name")), "file_name")
        with warehouse.atomically():
            loading.record_unreadable(warehouse, table, unreadable, first_chunk)
            _record_unreadable(warehouse, unreadable, run_time)


def get_ingested_files(warehouse: Warehouse, table: Table) -> DataFrame:
    """Return the ``file_name`` of each landed file that is loaded or has no events to load."""
    loaded = loading.get_completed_files(warehouse, table).select(
        source_name(F.col("file_name"))
    )
    without_events = warehouse.read(FILE_RESULTS).where(F.col("records_out") == 0)
    return without_events.select("file_name").union(loaded)


def stage_files(
    warehouse: Warehouse,
    landing: str,
    staging: str,
    run_time: datetime,
    only_new: bool = False,
) -> None:
    """Validate and flatten landed files, and stage them for the loader.

    Restaging a file supersedes its staged events, rejected lines and result, even if it no
    longer has any events. An unreadable file gets a failed result with null counts.

    Args:
        only_new: Skip files that have already been read.
    """

    def stage(readable: files.FileBatch) -> None:
        with _batch_transaction(warehouse, readable, run_time) as events:
            write_staged(events, staging, sources=readable.names())

    folder = Folder(warehouse.spark, landing)
    processed = (
        warehouse.read(FILE_RESULTS).where(F.isnotnull("records_in"))
        if only_new
        else None
    )
    for batch in files.iter_file_batches(folder, files.list_files(folder), processed):
        _record_unreadable(
            warehouse, _filter_new_failures(warehouse, batch.process(stage)), run_time
        )


def validate_lines(warehouse: Warehouse, lines: DataFrame, run_time: datetime) -> None:
    """Quarantine invalid lines and record a result per file, without loading any events."""
    start_time = time.monotonic()
    with cached(
        raw_events.validate_and_project_lines(lines, run_time, flatten=False)
    ) as validated:
        _record_results(warehouse, validated, run_time, start_time)


def write_staged(
    events: DataFrame,
    staging: str,
    rows_per_file: int = ROWS_PER_STAGED_FILE,
    sources: DataFrame | None = None,
) -> UniqueFolder:
    """Write events as numbered gzip NDJSON chunks per ``file_name`` and publish them atomically.

    Args:
        events: Events to stage. Evaluated twice, so cache them if they are expensive to compute.
        sources: The ``file_name`` of each file in the batch. Their previously staged chunks that
            no longer receive rows are superseded by empty chunks.
    """
    folder = UniqueFolder(events.sparkSession, staging, "_run-")
    with pin_file_partitioning(events.sparkSession), scratch_scope():
        (
            _assign_chunks(events, rows_per_file)
            .select(files.build_partition_column("object_name"), *EVENT.names)
            .write.partitionBy(files.PARTITION_COLUMN)
            .options(ignoreNullFields=False, **_STAGED_TIMES)
            .json(folder.path, compression="gzip")
        )
    staging_root = Folder(events.sparkSession, staging)
    if sources is not None and staging_root.names():
        chunks = files.list_files(staging_root).select(
            F.col("file_name").alias("chunk")
        )
        superseded = chunks.join(
            sources, source_name(F.col("chunk")) == F.col("file_name"), "semi"
        )
        required_dirs = {
            files.get_partition_folder(name)
            for (name,) in superseded.distinct().toLocalIterator()
        }
        for partition_dir in required_dirs - set(folder.names()):
            folder.create_file(f"{partition_dir}/part-empty.json.gz", files.EMPTY_GZIP)
    folder.reveal()
    return folder


def read_staged(spark: SparkSession, staging: str) -> DataFrame:
    """Read the events written by :func:`write_staged`, with their source ``file_name``."""
    return _to_staged_events(files.read_lines(spark, staging))


def _to_staged_events(lines: DataFrame) -> DataFrame:
    event = F.from_json("raw_line", EVENT, {"mode": "FAILFAST", "timeZone": "UTC"})
    file_name = source_name(F.col("file_name")).alias("file_name")
    return lines.select(file_name, F.inline(F.array(event)))


def _assign_chunks(events: DataFrame, rows_per_chunk: int) -> DataFrame:
    """Add the ``object_name`` of each event's chunk without shuffling the events.

    Chunks follow the source file's line order, so chunking is deterministic.
    """
    if "part" not in events.columns:
        events = events.withColumn("part", F.spark_partition_id())
    sorted_events = events.sortWithinPartitions("file_name", "part", "line_id")
    numbered = files.with_line_numbers(
        sorted_events.withColumn("line_id", F.monotonically_increasing_id())
    )
    chunk_number = F.expr(f"(line_id - 1) div {rows_per_chunk:d} + 1")
    return numbered.withColumn(
        "object_name", build_staged_name(F.col("file_name"), chunk_number)
    )


def _compute_chunk_sizes(results: DataFrame, rows_per_chunk: int) -> DataFrame:
    """Derive the name and row count of each staged chunk from the per-file results."""
    row_count = F.col("records_out")
    chunk_size = F.lit(rows_per_chunk)
    offsets = F.posexplode(F.sequence(F.lit(0), row_count - 1, chunk_size)).alias(
        "earlier", "start"
    )
    chunks = results.where(row_count > 0).select("*", offsets)
    chunk_name = build_staged_name(F.col("file_name"), F.col("earlier") + 1)
    return chunks.select(chunk_name, F.least(chunk_size, row_count - F.col("start")))


@contextmanager
def _batch_transaction(
    warehouse: Warehouse,
    batch: files.FileBatch,
    run_time: datetime,
    loaded_into: Table | None = None,
) -> Iterator[DataFrame]:
    """Yield a batch's valid events, then commit the caller's writes and file results atomically.

    Args:
        loaded_into: Table the caller appends all events to. The chunks are recorded in its ledger.
    """
    start_time = time.monotonic()
    # Add a blank line per file so that empty files also get a result.
    blank_lines = batch.names().withColumn("raw_line", F.lit(""))
    lines = batch.lines_by_part().unionByName(blank_lines, allowMissingColumns=True)
    with cached(
        raw_events.validate_and_project_lines(lines, run_time)
    ) as validated, warehouse.atomically():
        accepted = validated.where(raw_events.is_accepted())
        yield accepted.select("file_name", "part", "line_id", "event.*")
        _record_results(warehouse, validated, run_time, start_time, loaded_into)


def _record_results(
    warehouse: Warehouse,
    lines: DataFrame,
    run_time: datetime,
    start_time: float,
    loaded_into: Table | None = None,
) -> None:
    run_time_col = timestamp_literal(run_time).alias("run_time")
    file_names = lines.select("file_name").distinct()
    with warehouse.atomically():
        rejected = raw_events.rejected_lines(lines).select("*", run_time_col)
        replace_rows_by_key(warehouse, QUARANTINE, file_names, "file_name", rejected)
        results = raw_events.file_results(lines, seconds=time.monotonic() - start_time)
        with cached(results.select("*", run_time_col)) as run_results:
            _replace_results(warehouse, run_results)
            if loaded_into:
                _record_chunk_loads(warehouse, loaded_into, run_results)


def _record_chunk_loads(warehouse: Warehouse, table: Table, results: DataFrame) -> None:
    chunks = _compute_chunk_sizes(results, ROWS_PER_STAGED_FILE)
    loads = chunks.toDF("object_name", "rows_loaded").withColumn(
        "status", F.lit("success")
    )
    loading.record_loads(warehouse, table, loads, loading.new_job_id())


def _filter_new_failures(
    warehouse: Warehouse, unreadable: files.FileBatch
) -> files.FileBatch:
    """Exclude known failures: unreadable files are retried on every run but recorded only once."""
    if not unreadable.files:
        return unreadable
    failures = warehouse.read(FILE_RESULTS).where(F.isnull("records_in"))
    known_failures = {
        row.file_name
        for row in failures.join(unreadable.names(), "file_name").collect()
    }
    new_failures = tuple(
        file for file in unreadable.files if file.file_name not in known_failures
    )
    return files.FileBatch(unreadable.folder, new_failures)


def _record_unreadable(
    warehouse: Warehouse, batch: files.FileBatch, run_time: datetime
) -> None:
    if batch.files:
        failure_columns = {
            "success": F.lit(False),
            "log_line": F.format_string(
                "Failed to process %s: unreadable", "file_name"
            ),
            "run_time": timestamp_literal(run_time),
        }
        with cached(
            batch.names().withColumns(failure_columns)
        ) as results, warehouse.atomically():
            _replace_results(warehouse, results)
            run_records.record_objects(warehouse, batch.listing(), staged=None)


def _replace_results(warehouse: Warehouse, results: DataFrame) -> None:
    replace_rows_by_key(
        warehouse, FILE_RESULTS, results.select("file_name"), "file_name", results
    )
    run_records.log_results(warehouse, results)
