"""Final pipeline stage: load each staged file into the event table atomically and at most once."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable
from contextlib import ExitStack
from dataclasses import replace

from py4j.protocol import Py4JError
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from hourmill.functions.file_names import staged_name_error
from hourmill.jobs.events import EVENTS
from hourmill.operators.caching import cached
from hourmill.operators.ranking import latest_per_key
from hourmill.plans import staged_rows
from hourmill.schemas import LONG, STRING, TIMESTAMP, build_struct
from hourmill.sources.files import (
    FILES_PER_BATCH,
    FileBatch,
    iter_file_batches,
    list_files,
)
from hourmill.sources.folders import Folder, materialize, generate_unique_name
from hourmill.sources.literals import create_empty_df
from hourmill.sources.warehouse import Table, Warehouse

logger = logging.getLogger(__name__)

LOAD_LEDGER = Table(
    "load_ledger",
    build_struct(
        job_id=STRING,
        table_name=STRING,
        object_name=STRING,
        status=STRING,
        reason=STRING,
        rows_loaded=LONG,
        attempted_at=TIMESTAMP,
    ),
)
BAD_STAGED_ROWS = Table(
    "bad_staged_rows",
    build_struct(
        job_id=STRING, object_name=STRING, raw_line=STRING, misfits=ArrayType(STRING)
    ),
)


def load_files(
    warehouse: Warehouse,
    staging: str,
    table: Table = EVENTS,
    discard: Callable[[str], None] | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> None:
    """Load new and previously failed staged files.

    A file's rows and ledger entry are committed atomically, so interruptions cause no duplicates.

    Args:
        discard: Called with the path of each loaded file to delete it. A failed deletion does not
            roll back the load. Files that fail to load are always kept for the next run to retry.
    """
    folder = Folder(warehouse.spark, staging)
    completed = get_completed_files(warehouse, table)
    for batch in iter_file_batches(
        folder, list_files(folder), completed, files_per_batch
    ):
        load_batch(warehouse, batch, table)
        if discard:
            discard_all(_get_loaded_paths(warehouse, batch, table), discard)


def load_batch(warehouse: Warehouse, batch: FileBatch, table: Table) -> None:
    """Load a batch's valid files and quarantine the invalid rows of the files that fail."""
    discovered_fields = staged_rows.get_discovered_fields(warehouse.schema(table))

    def load(readable: FileBatch) -> None:
        job_id = new_job_id()
        parsed = staged_rows.parse_staged_rows(
            readable.lines(_is_staged()), keep_unknown_keys=bool(discovered_fields)
        )
        with cached(parsed) as rows, warehouse.atomically():
            invalid_rows = staged_rows.invalid_rows(rows)
            warehouse.append(
                BAD_STAGED_ROWS, invalid_rows.select(job_id, "*").hint("rebalance")
            )
            # A batch has a bounded number of files, so their names can be broadcast.
            failed_files = F.broadcast(staged_rows.failed_files(rows))
            loadable_rows = rows.join(failed_files, "object_name", "left_anti")
            warehouse.append(
                table,
                staged_rows.with_discovered_columns(loadable_rows, discovered_fields),
            )
            outcomes = staged_rows.load_outcomes(rows, readable.names())
            # Empty files are checked on every run but recorded only once.
            empty_loads = get_load_attempts(warehouse, table).where(_is_empty_load())
            outcomes = outcomes.join(
                empty_loads, ["object_name", "status", "rows_loaded"], "left_anti"
            )
            record_loads(warehouse, table, outcomes, job_id)

    record_unreadable(warehouse, table, batch.process(load), F.col("file_name"))


def reload_table(warehouse: Warehouse, staging: str, table: Table = EVENTS) -> None:
    """Overwrite a table from all valid staged files, adding a column for each unknown key.

    Unreadable files are recorded as failed, as are files with an invalid row.
    """
    folder = Folder(warehouse.spark, staging)
    empty_df = create_empty_df(
        warehouse.spark, build_struct(file_name=STRING, raw_line=STRING)
    )
    rows = staged_rows.parse_staged_rows(empty_df, keep_unknown_keys=True)
    outcomes = staged_rows.load_outcomes(rows)

    def read(readable: FileBatch) -> None:
        nonlocal rows, outcomes
        parsed = staged_rows.parse_staged_rows(
            readable.lines(_is_staged()), keep_unknown_keys=True
        )
        parsed = cache_stack.enter_context(cached(parsed))
        outcomes = outcomes.union(materialize(staged_rows.load_outcomes(parsed)))
        rows = rows.union(parsed)

    with ExitStack() as cache_stack, warehouse.atomically():
        for batch in iter_file_batches(folder, list_files(folder)):
            record_unreadable(warehouse, table, batch.process(read), F.col("file_name"))
        loadable_rows = rows.join(
            outcomes.where(F.col("status") == "failed"), "object_name", "left_anti"
        )
        discovered_fields = staged_rows.discover_columns(loadable_rows)
        evolved_table = replace(
            table, columns=StructType(table.columns.fields + discovered_fields)
        )
        warehouse.replace(
            evolved_table,
            staged_rows.with_discovered_columns(loadable_rows, discovered_fields),
        )
        record_loads(warehouse, table, outcomes, new_job_id())


def new_job_id() -> Column:
    """Return a job id column that is unique per load attempt and ``object_name``."""
    return F.concat_ws(
        "-", F.lit(generate_unique_name()), F.hex(F.xxhash64("object_name"))
    ).alias("job_id")


def record_loads(
    warehouse: Warehouse, table: Table, outcomes: DataFrame, job_id: Column
) -> None:
    """Record file load attempts in the ledger."""
    audit_columns = F.lit(table.name).alias("table_name"), F.current_timestamp().alias(
        "attempted_at"
    )
    warehouse.append(LOAD_LEDGER, outcomes.select(job_id, *audit_columns, "*"))


def record_unreadable(
    warehouse: Warehouse, table: Table, batch: FileBatch, object_name: Column
) -> None:
    """Record unreadable files as failed so they are retried once replaced; skip misnamed ones."""
    if batch.files:
        name_error = staged_name_error(F.col("object_name"))
        columns = {
            "status": F.when(name_error.isNull(), "failed").otherwise("skipped"),
            "reason": F.coalesce(name_error, F.lit("unreadable")),
            "rows_loaded": F.lit(0),
        }
        outcomes = (
            batch.names().select(object_name.alias("object_name")).withColumns(columns)
        )
        record_loads(warehouse, table, outcomes, new_job_id())


def get_load_attempts(warehouse: Warehouse, table: Table = EVENTS) -> DataFrame:
    """Return all file load attempts for a table."""
    return warehouse.read(LOAD_LEDGER).where(F.col("table_name") == table.name)


def get_latest_attempts(warehouse: Warehouse, table: Table = EVENTS) -> DataFrame:
    """Return the latest load attempt for each file."""
    return latest_per_key(
        get_load_attempts(warehouse, table), "object_name", ["attempted_at"]
    )


def get_completed_files(warehouse: Warehouse, table: Table) -> DataFrame:
    """Return the ``file_name`` of each staged file that needs no further load attempt.

    Empty files are excluded because they may be restaged with events.
    """
    is_completed = (F.col("status") != "failed") & ~_is_empty_load()
    completed = get_load_attempts(warehouse, table).where(is_completed)
    return completed.select(F.col("object_name").alias("file_name"))


def discard_all(paths: Iterable[str], discard: Callable[[str], None]) -> None:
    """Delete loaded files. Leftover files are harmless, so failures only log a warning."""
    for path in paths:
        try:
            discard(path)
        except (OSError, Py4JError) as error:
            logger.warning("Could not remove %s: %s", path, error)


def _is_empty_load() -> Column:
    return (F.col("status") == "success") & (F.col("rows_loaded") == 0)


def _is_staged() -> Column:
    return staged_name_error(F.col("file_name")).isNull()


def _get_loaded_paths(
    warehouse: Warehouse, batch: FileBatch, table: Table
) -> list[str]:
    successes = get_load_attempts(warehouse, table).where(F.col("status") == "success")
    batch_successes = successes.join(
        batch.names(), F.col("object_name") == F.col("file_name")
    )
    loaded_names = {
        row.file_name for row in batch_successes.select("file_name").collect()
    }
    return [file.path for file in batch.files if file.file_name in loaded_names]
