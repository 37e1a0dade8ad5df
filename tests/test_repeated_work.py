"""Tests that jobs avoid redundant reads and recomputation. All data and corruption are synthetic."""

from __future__ import annotations

import uuid
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from hourmill.jobs import ingest, loading
from hourmill.jobs.events import EVENTS, MergeReport, merge_events
from hourmill.operators import joins
from hourmill.plans.integrity import partition_summary
from hourmill.queries.ingest import archive_to_warehouse
from hourmill.schemas import ARCHIVE_LINE, EVENT
from hourmill.sources.files import read_lines
from hourmill.sources.warehouse import Table
from tests.builders import (
    parse_utc,
    event,
    make_df,
    raw_event,
    write_file,
    write_parquet,
)
from tests.comparing import assert_same_rows

RUN_TIME = parse_utc("03-11 01:00")
HOURLY_FILES = [f"2026-03-08-{hour}.json.gz" for hour in range(4)]
ROW_COUNT = 1000


@contextmanager
def counting_rows(spark) -> Iterator[Counter]:
    """Count the rows ``read`` and ``shuffled`` by Spark jobs in the block. Populated on exit."""
    sc = spark.sparkContext
    job_tag = uuid.uuid4().hex
    row_counts = Counter()
    sc.addJobTag(job_tag)
    try:
        yield row_counts
    finally:
        sc.removeJobTag(job_tag)
    jvm_sc, tracker = sc._jsc.sc(), sc.statusTracker()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(tracker.getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(job_tag))
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        # In a long session, Spark evicts skipped stages from the status store.
        if tracker.getStageInfo(stage_id):
            stage = jvm_sc.statusStore().lastStageAttempt(stage_id)
            row_counts.update(
                read=stage.inputRecords(), shuffled=stage.shuffleWriteRecords()
            )


def test_ingest_reads_each_landed_and_staged_line_once(spark, warehouse, tmp_path):
    write_file(
        tmp_path / "landing" / HOURLY_FILES[0], *map(raw_event, range(ROW_COUNT))
    )
    with counting_rows(spark) as row_counts:
        ingest.ingest_files(
            warehouse, str(tmp_path / "landing"), str(tmp_path / "staging"), RUN_TIME
        )
    assert row_counts["read"] // ROW_COUNT == 2
    assert warehouse.read(EVENTS).count() == ROW_COUNT


def test_load_attempts_record_row_count_of_each_staged_chunk(
    spark, warehouse, tmp_path, monkeypatch
):
    monkeypatch.setattr(ingest, "ROWS_PER_STAGED_FILE", 2)
    monkeypatch.setattr(loading, "discard_all", lambda *_: None)
    landing_dir = tmp_path / "landing"
    staging_dir = str(tmp_path / "staging")
    edge_case_line = raw_event("two\nlines", created_at="soon")
    write_file(
        landing_dir / HOURLY_FILES[0],
        raw_event("a"),
        "",
        raw_event("a"),
        raw_event(None),
        edge_case_line,
    )
    write_file(landing_dir / HOURLY_FILES[1], raw_event("b"), raw_event("c"))
    write_file(landing_dir / HOURLY_FILES[2], "{")
    write_file(landing_dir / HOURLY_FILES[3])
    ingest.ingest_files(warehouse, str(landing_dir), staging_dir, RUN_TIME)
    expected = [
        ("processed/2026-03-08-0-chunk-001.ndjson.gz", 2),
        ("processed/2026-03-08-0-chunk-002.ndjson.gz", 1),
        ("processed/2026-03-08-1-chunk-001.ndjson.gz", 2),
    ]
    load_attempts_df = loading.get_load_attempts(warehouse)
    assert_same_rows(load_attempts_df.select("object_name", "rows_loaded"), expected)
    assert_same_rows(
        read_lines(spark, staging_dir).groupBy("file_name").count(), expected
    )


def test_load_summary_reads_each_stored_row_once(spark, tmp_path):
    stored_events = (event(str(i)) for i in range(ROW_COUNT))
    write_parquet(tmp_path / "activity_events.parquet", stored_events)
    late_event = raw_event("0", created_at="2026-03-01T10:00:00Z")
    lines = [{"line_id": 1, "file_name": HOURLY_FILES[0], "raw_line": late_event}]
    write_parquet(tmp_path / "archive_lines.parquet", lines, ARCHIVE_LINE)
    summary_df = archive_to_warehouse(spark, str(tmp_path))
    with counting_rows(spark) as row_counts:
        assert summary_df.collect() == [
            (
                parse_utc("03-01 10:00").date(),
                "PushEvent",
                ROW_COUNT + 1,
                1,
                ROW_COUNT,
                2,
            )
        ]
    assert row_counts["read"] == ROW_COUNT + 1


def test_incremental_summary_matches_full_snapshot_comparison(spark, warehouse):
    edge_case_rows = [
        event("a"),
        event("a"),
        event(None),
        event("b", None, event_type=None, payload_size=3),
    ]
    warehouse.append(
        EVENTS, make_df(spark, [*edge_case_rows, event("c", "03-02 10:00")])
    )
    initial_df = warehouse.read(EVENTS)
    initial_folders = warehouse.folders(EVENTS)

    def verify_and_get_row_deltas() -> list[int]:
        summary_df = partition_summary(
            *warehouse.read_changes(EVENTS, since=initial_folders)
        )
        assert_same_rows(
            summary_df, partition_summary(initial_df, warehouse.read(EVENTS))
        )
        return sorted(row.new_rows for row in summary_df.collect())

    assert verify_and_get_row_deltas() == [0, 0, 0]
    warehouse.append(EVENTS, make_df(spark, edge_case_rows))
    assert verify_and_get_row_deltas() == [0, 1, 3]
    warehouse.replace(
        EVENTS, warehouse.read(EVENTS).where("event_id IS DISTINCT FROM 'c'")
    )
    assert verify_and_get_row_deltas() == [-1, 1, 3]


def make_sequential_events(spark, start: int, end: int):
    ids_df = spark.range(start, end, numPartitions=2)
    return ids_df.selectExpr(
        "id", "string(id) AS event_id", "timestamp_seconds(id) AS created_at"
    )


def test_merge_shuffles_events_only_by_id_and_by_day(spark, warehouse):
    event_count = 5 * ROW_COUNT
    warehouse.append(EVENTS, make_sequential_events(spark, -event_count, 10))
    with counting_rows(spark) as row_counts:
        report = merge_events(
            warehouse, make_sequential_events(spark, 0, event_count), "id"
        )
    assert report == MergeReport(event_count - 10, 10)
    assert row_counts["shuffled"] // event_count == 2


@pytest.mark.parametrize(
    "table", [EVENTS, Table("undated_events", EVENT)], ids=lambda t: t.name
)
def test_merge_counts_inserted_rows_without_caching_twice(
    spark, warehouse, monkeypatch, table
):
    original_append = warehouse.append
    cached_rdd_counts = []

    def get_cached_rdd_ids() -> set[int]:
        return set(spark.sparkContext._jsc.getPersistentRDDs())

    def spy_append(*args, **kwargs):
        original_append(*args, **kwargs)
        cached_rdd_counts.append(len(get_cached_rdd_ids() - initial_rdd_ids))

    initial_rdd_ids = get_cached_rdd_ids()
    monkeypatch.setattr(warehouse, "append", spy_append)
    source_df = make_sequential_events(spark, 0, 2 * ROW_COUNT)
    assert merge_events(warehouse, source_df, "id", table) == MergeReport(
        2 * ROW_COUNT, 0
    )
    assert merge_events(warehouse, source_df, "id", table) == MergeReport(
        0, 2 * ROW_COUNT
    )
    assert cached_rdd_counts == [1, 1]


def test_merge_inserts_bloom_filter_false_positives(spark, warehouse, monkeypatch):
    monkeypatch.setattr(joins, "_BLOOM_WORDS", 1)
    source_df = make_sequential_events(spark, 0, 4 * ROW_COUNT)
    warehouse.append(EVENTS, source_df.where("id % 2 = 0"))
    assert merge_events(warehouse, source_df.where("id % 4 < 2"), "id") == MergeReport(
        ROW_COUNT, ROW_COUNT
    )
    expected = source_df.where("id % 4 < 3").select("event_id")
    assert_same_rows(warehouse.read(EVENTS).select("event_id"), expected)


@pytest.mark.parametrize(
    ("offered", "inserted"),
    [
        ([], []),
        ([None, None], []),
        (["a", None, "", "b", "b", "", "a"], [("", 2), ("b", 3)]),
    ],
)
def test_merge_handles_null_ids_duplicates_and_empty_input(
    spark, warehouse, offered, inserted
):
    warehouse.append(EVENTS, make_df(spark, [event("a"), event("a"), event(None)]))
    rows = [event(event_id, None, actor_id=i) for i, event_id in enumerate(offered)]
    report = merge_events(warehouse, make_df(spark, rows), "actor_id")
    assert report == MergeReport(len(inserted), len(offered) - len(inserted))
    stored_df = warehouse.read(EVENTS).select("event_id", "actor_id")
    assert_same_rows(stored_df, [("a", 7), ("a", 7), (None, 7), *inserted])


def test_small_batch_pushes_down_individual_keys(spark, tmp_path, configure, capsys):
    configure("spark.sql.maxMetadataStringLength", "10000")
    spark.range(ROW_COUNT).write.parquet(str(tmp_path / "stored"))
    stored_df = spark.read.parquet(str(tmp_path / "stored"))
    new_df = joins.filter_new_rows(spark.range(0, 1500, 600), stored_df, "id")
    new_df.explain()
    assert (
        "And(GreaterThanOrEqual(id,600),LessThanOrEqual(id,600))"
        in capsys.readouterr().out
    )
    assert_same_rows(new_df, [[1200]])
