"""Streaming ingestion of newly arrived files.

The stream carries only the names of new files. Each micro-batch goes through the same code as the
batch jobs and uses the same ledger of processed files. A file is therefore loaded exactly once,
even if it is discovered twice, retried after a failure or already processed by a batch job.
"""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from hourmill.jobs import discussions, ingest, loading
from hourmill.jobs.events import EVENTS
from hourmill.sources.files import FILES_PER_BATCH, iter_file_batches, watch_files
from hourmill.sources.folders import Folder
from hourmill.sources.warehouse import Table, Warehouse
from hourmill.streaming.runner import start_stream


def ingest_arriving_files(
    warehouse: Warehouse,
    landing_dir: str,
    table: Table = EVENTS,
    run_time: datetime | None = None,
    every: timedelta | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> StreamingQuery:
    """Validate, flatten and load each raw hourly file when it lands.

    Args:
        run_time: A fixed timestamp for all batches. Defaults to each batch's start time.
    """
    folder = Folder(warehouse.spark, landing_dir)

    def process_batch(files_df: DataFrame, _: int) -> None:
        for batch in iter_file_batches(
            folder, files_df, ingest.get_ingested_files(warehouse, table)
        ):
            ingest.ingest_batch(
                warehouse, batch, None, run_time or datetime.now(UTC), table
            )

    file_stream = watch_files(folder, files_per_batch)
    return start_stream(
        warehouse, f"ingest_{table.name}", file_stream, process_batch, every
    )


def load_arriving_files(
    warehouse: Warehouse,
    staging_dir: str,
    table: Table = EVENTS,
    every: timedelta | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> StreamingQuery:
    """Load each staged file on arrival. Failures are recorded and left for a batch job to retry."""
    folder = Folder(warehouse.spark, staging_dir)

    def process_batch(files_df: DataFrame, _: int) -> None:
        for batch in iter_file_batches(
            folder, files_df, loading.get_completed_files(warehouse, table)
        ):
            loading.load_batch(warehouse, batch, table)

    file_stream = watch_files(folder, files_per_batch)
    return start_stream(
        warehouse, f"load_{table.name}", file_stream, process_batch, every
    )


def merge_arriving_snapshots(
    warehouse: Warehouse,
    snapshot_dir: str,
    site: discussions.SiteConfig,
    run_time: datetime | None = None,
    every: timedelta | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> StreamingQuery:
    """Upsert a news site's stories and comments as its snapshot files arrive.

    This stream needs no ledger because merging a snapshot is idempotent.

    Args:
        run_time: A fixed timestamp for all batches. Defaults to each batch's start time.
    """
    folder = Folder(warehouse.spark, snapshot_dir)

    def process_batch(files_df: DataFrame, _: int) -> None:
        for batch in iter_file_batches(folder, files_df):
            discussions.merge_snapshots(
                warehouse, batch, site, run_time or datetime.now(UTC)
            )

    name = f"merge_{site.stories.name}_{site.comments.name}"
    return start_stream(
        warehouse, name, watch_files(folder, files_per_batch), process_batch, every
    )
