"""Streams give the batch result, in any order and batching, and when a batch is run twice.

The damaged lines are made up for the tests.
"""

from __future__ import annotations

import random
from datetime import date, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from hourmill.jobs import ingest, loading
from hourmill.jobs.events import EVENTS
from hourmill.jobs.marts import DEDUPLICATED_EVENTS
from hourmill.jobs.news import CURRENT_STORIES
from hourmill.queries import streams_sql
from hourmill.schemas import EVENT
from hourmill.sources.folders import Folder, materialize
from hourmill.sources.inputs import INPUT_SCHEMAS, stream_rows
from hourmill.sources.warehouse import Warehouse
from hourmill.streaming import arrivals, tables
from hourmill.streaming.runner import start_stream
from tests.builders import (
    parse_utc,
    event,
    raw_event,
    make_staged_event,
    write_file,
    write_parquet,
)
from tests.comparing import assert_matches_sql, assert_same_rows, ids
from tests.odd_tables import write_edge_case_tables


def stored(table):
    return lambda warehouse: warehouse.read(table).drop(table.day)


# Per stream: its input, how to read what it keeps, and the SQL for that.
STREAM_CASES = {
    tables.keep_unique_events: (
        "activity_events",
        stored(DEDUPLICATED_EVENTS),
        streams_sql.STREAM_DEDUP_EVENTS,
    ),
    tables.keep_hourly_activity: (
        "activity_events",
        tables.read_hourly_activity,
        streams_sql.STREAM_HOURLY_ACTIVITY_EXACT,
    ),
    tables.keep_repo_days: (
        "activity_events",
        tables.read_repo_days,
        streams_sql.STREAM_REPO_DAILY_REFRESH_EXACT,
    ),
    tables.watch_job_failures: (
        "service_logs",
        stored(tables.FAILURE_ALERTS),
        streams_sql.STREAM_JOB_FAILURE_ALERTS,
    ),
    tables.keep_current_stories: (
        "news_items",
        stored(CURRENT_STORIES),
        streams_sql.STREAM_NEWS_STORIES,
    ),
}


@pytest.fixture
def stop_after_publishing(monkeypatch):
    """Make a stream die once between publishing a batch and telling Spark that it is done."""

    def arrange() -> None:
        publish = Warehouse._publish

        def failing(self, before, after):
            publish(self, before, after)
            monkeypatch.setattr(Warehouse, "_publish", publish)
            raise InterruptedError("stopped after publishing")

        monkeypatch.setattr(Warehouse, "_publish", failing)

    return arrange


@pytest.mark.parametrize("keep", STREAM_CASES, ids=lambda keep: keep.__name__)
def test_shuffled_and_repeated_batches_end_in_the_batch_result(
    spark, warehouse, tmp_path, stop_after_publishing, keep
):
    name, read, sql = STREAM_CASES[keep]
    schema = INPUT_SCHEMAS[name]
    whole = tmp_path / "whole"
    arriving = tmp_path / "arriving"
    write_edge_case_tables(whole)
    rows = pq.read_table(whole / f"{name}.parquet").to_pylist()
    random.Random(4).shuffle(rows)

    def catch_up(part: int) -> None:
        write_parquet(arriving / f"{part}.parquet", rows[part::3], schema)
        keep(warehouse, stream_rows(spark, str(arriving), schema)).awaitTermination()

    catch_up(0)
    stop_after_publishing()
    with pytest.raises(StreamingQueryException, match="stopped after publishing"):
        catch_up(1)
    catch_up(2)
    assert_matches_sql(read(warehouse), sql, whole)


def test_a_batch_leaves_the_days_that_it_does_not_touch(spark, warehouse, tmp_path):
    def files_after(number: int, row: dict) -> list[str]:
        write_parquet(tmp_path / "arriving" / f"{number}.parquet", [row])
        events = stream_rows(spark, str(tmp_path / "arriving"), EVENT)
        tables.keep_repo_days(warehouse, events).awaitTermination()
        return warehouse.read(
            tables.LIVE_REPO_DAILY_STATS, [date(2026, 3, 1)]
        ).inputFiles()

    assert files_after(1, event("a")) == files_after(
        2, event("late", "2025-01-01 10:00")
    )
    assert tables.read_repo_days(warehouse).count() == 2


def test_raw_files_are_ingested_once_across_restarts(
    warehouse, tmp_path, stop_after_publishing
):
    landing = tmp_path / "landing"

    def catch_up() -> None:
        stream = arrivals.ingest_arriving_files(
            warehouse, str(landing), run_time=parse_utc("03-11 01:00")
        )
        stream.awaitTermination()

    write_file(landing / "2026-03-08-5.json.gz", raw_event("a"), raw_event("a"), "{")
    stop_after_publishing()
    with pytest.raises(StreamingQueryException, match="stopped after publishing"):
        catch_up()
    write_file(landing / "2026-03-08-4.json.gz", raw_event("b"))
    catch_up()
    assert ids(warehouse.read(EVENTS)) == ["a", "a", "b"]
    assert warehouse.read(ingest.QUARANTINE).count() == 1
    assert warehouse.read(ingest.FILE_RESULTS).count() == 2


def test_a_file_whose_parts_are_announced_in_different_batches_loads_wholly_and_once(
    warehouse, tmp_path
):
    parts = tmp_path / "staging" / "object=processed%2Flarge.ndjson.gz.parts"
    for event_id in "abc":
        write_file(parts / f"part-{event_id}.gz", make_staged_event(event_id))
    stream = arrivals.load_arriving_files(
        warehouse, str(parts.parent), files_per_batch=1
    )
    stream.awaitTermination()
    assert stream.lastProgress.batchId == 2
    assert ids(warehouse.read(EVENTS)) == ["a", "b", "c"]
    assert_same_rows(loading.get_load_attempts(warehouse).select("rows_loaded"), [[3]])


def test_a_stop_before_the_ledger_doubles_no_rows_and_a_bad_file_stops_nothing(
    warehouse, tmp_path, stop_at
):
    staging = tmp_path / "staging"
    write_file(staging / "processed/good.ndjson.gz", make_staged_event("a"))
    write_file(staging / "processed/bad.ndjson.gz", make_staged_event("b"), "{")
    stop_at(loading.LOAD_LEDGER)
    with pytest.raises(StreamingQueryException, match="stopped before writing"):
        arrivals.load_arriving_files(warehouse, str(staging)).awaitTermination()

    stream = arrivals.load_arriving_files(
        warehouse, str(staging), every=timedelta(seconds=0.2)
    )
    try:
        stream.processAllAvailable()
    finally:
        stream.stop()
    assert ids(warehouse.read(EVENTS)) == ["a"]
    assert_same_rows(
        loading.get_load_attempts(warehouse).select("status"), [["success"], ["failed"]]
    )


def test_a_stream_removes_the_scratch_of_each_batch_and_no_other(
    spark, warehouse, tmp_path
):
    write_parquet(tmp_path / "loads/1.parquet", [event()])
    earlier, made = materialize(spark.range(3)), []

    def handle(batch, _) -> None:
        made.extend(materialize(batch).inputFiles())

    loads = stream_rows(spark, str(tmp_path / "loads"), EVENT)
    start_stream(warehouse, "scratch", loads, handle).awaitTermination()
    assert made and not any(Folder(spark, path).exists() for path in made)
    assert earlier.count() == 3
