"""Helpers for streaming queries that write micro-batches to a warehouse."""

from __future__ import annotations

from collections.abc import Callable
from contextlib import ExitStack, suppress
from datetime import timedelta
from threading import Thread

from py4j.protocol import Py4JError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from hourmill.session import limit_listing_parallelism
from hourmill.sources.folders import scratch_scope
from hourmill.sources.literals import create_empty_df
from hourmill.sources.warehouse import Warehouse

_AVAILABLE_NOW_TRIGGER = {"availableNow": True}


def start_stream(
    warehouse: Warehouse,
    name: str,
    stream_df: DataFrame,
    batch_handler: Callable[[DataFrame, int], None],
    every: timedelta | None = None,
) -> StreamingQuery:
    """Start a query that calls ``batch_handler`` with each micro-batch and its ID.

    The last batch may be replayed after a restart. Intermediate results are removed after each
    batch, so a stream can run for months.

    Args:
        name: Identifies the stream's checkpoint, which is stored under the warehouse root.
        every: The trigger interval. If None, process all available data and then stop.
    """

    def run_in_main_session(batch_df: DataFrame, batch_id: int) -> None:
        # A batch is bound to the stream's own session, where adaptive execution may be disabled.
        rebound_df = create_empty_df(
            warehouse.spark, batch_df.schema.toNullable()
        ).union(batch_df)
        with scratch_scope():
            batch_handler(rebound_df, batch_id)

    trigger = (
        {"processingTime": f"{every.total_seconds()} seconds"}
        if every
        else _AVAILABLE_NOW_TRIGGER
    )
    with ExitStack() as settings:
        # File sources read this config from the main session on every listing, not just at startup.
        settings.enter_context(limit_listing_parallelism(warehouse.spark))
        stream = (
            stream_df.writeStream.foreachBatch(run_in_main_session)
            .option(
                "checkpointLocation", warehouse.folder.path_of(f"_checkpoints/{name}")
            )
            .trigger(**trigger)
            .start()
        )
        Thread(
            target=_hold_conf_until_termination,
            args=(settings.pop_all(), stream),
            daemon=True,
        ).start()
    return stream


def _hold_conf_until_termination(settings: ExitStack, stream: StreamingQuery) -> None:
    # Safe to suppress: the caller sees any failure through its own awaitTermination() call.
    with suppress(PySparkException, Py4JError, ConnectionError), settings:
        stream.awaitTermination()


def make_exactly_once_handler(
    warehouse: Warehouse, name: str, process_batch: Callable[[DataFrame], object]
) -> Callable[[DataFrame, int], None]:
    """Build a handler that commits each batch ID atomically with its writes and skips replays."""

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        with warehouse.atomically():
            if warehouse.progress(name) != batch_id:
                process_batch(batch_df)
                warehouse.record_progress(name, batch_id)

    return handle_batch
