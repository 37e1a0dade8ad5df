"""Tests for the ingest job's chunking and run metadata. All data and corruption are synthetic."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from hourmill.jobs import ingest, loading
from hourmill.jobs.dashboard import reports
from hourmill.jobs.events import EVENTS
from hourmill.plans.raw_events import accepted_events
from hourmill.sources.files import iter_file_batches, list_files, read_lines
from hourmill.sources.folders import Folder
from tests.builders import parse_utc, raw_event, write_file
from tests.comparing import assert_same_rows, to_multiset, ids

RUN_TIME = parse_utc("03-11 01:00")
HOURLY_FILES = [f"2026-03-08-{hour}.json.gz" for hour in range(3)]


def test_ingest_populates_dashboard_and_rerun_is_idempotent(warehouse, tmp_path):
    landing_dir = tmp_path / "landing"
    log_like_name = "Completed 1 in, 1 out, 0 errors"
    write_file(landing_dir / HOURLY_FILES[0], raw_event("a"), raw_event("b"))
    write_file(landing_dir / HOURLY_FILES[1], "{")
    (landing_dir / HOURLY_FILES[2]).write_bytes(
        (landing_dir / HOURLY_FILES[0]).read_bytes()[:-20]
    )
    write_file(landing_dir / log_like_name, raw_event("c"))

    def ingest_and_get_reports(run_time) -> dict:
        ingest.ingest_files(
            warehouse, str(landing_dir), str(tmp_path / "staging"), run_time
        )
        dashboard_reports = reports(warehouse)
        report_names = (
            "processing",
            "throughput",
            "errors",
            "loads",
            "latency",
            "unloaded",
            "files",
        )
        return {name: dashboard_reports[name].toArrow() for name in report_names}

    initial_reports = ingest_and_get_reports(RUN_TIME)
    columns = [
        "file_name",
        "status",
        "records_in",
        "day_files",
        "chunks_loaded",
        "rows_loaded",
    ]
    expected = [
        (HOURLY_FILES[0], "completed", 2, 2, 1, 2),
        (HOURLY_FILES[1], "completed", 1, 2, 0, 0),
        (HOURLY_FILES[2], "failed", None, None, None, None),
        (log_like_name, "refused", None, None, None, None),
    ]
    assert_same_rows(initial_reports["files"].select(columns), expected)
    daily_throughput = initial_reports["throughput"].select(
        ["total_records_in", "error_rate_pct"]
    )
    assert_same_rows(daily_throughput, [(3, 33.33)])
    assert {
        f"Failed to process {HOURLY_FILES[2]}: unreadable",
        f"Refused {log_like_name}: not_gz",
    } < {*initial_reports["errors"]["error_message"].to_pylist()}
    assert_same_rows(
        initial_reports["loads"].select(["status"]), [["success"], ["failed"]]
    )
    expected_on_time = [
        ("2026-03-08-0", True),
        ("2026-03-08-1", False),
        ("2026-03-08-2", False),
    ]
    assert_same_rows(
        initial_reports["latency"].select(["hour_name", "on_time"]), expected_on_time
    )
    assert initial_reports["unloaded"].num_rows == 0

    for name, table in ingest_and_get_reports(parse_utc("03-12 01:00")).items():
        assert to_multiset(table) == to_multiset(initial_reports[name]), name
    assert ids(warehouse.read(EVENTS)) == ["a", "b"]


def test_chunks_preserve_line_order_across_tasks_and_restaging_supersedes_old_chunks(
    spark, tmp_path
):
    landing_dir = Folder(spark, str(tmp_path / "landing"))
    staging_dir = str(tmp_path / "staging")
    rng = random.Random(1)

    def stage_events(event_count: int):
        lines = (
            raw_event(i, noise=rng.randbytes(120).hex()) for i in range(event_count)
        )
        write_file(tmp_path / "landing" / HOURLY_FILES[0], "{", *lines)
        (batch,) = iter_file_batches(landing_dir, list_files(landing_dir))
        events_df = accepted_events(batch.lines_by_part(), RUN_TIME)
        ingest.write_staged(
            events_df, staging_dir, rows_per_file=5000, sources=batch.names()
        )
        return events_df.select("part").distinct().count()

    assert stage_events(12_000) == 3, "the file was dealt out in runs"
    event_id = F.get_json_object("raw_line", "$.event_id").cast("int")
    lines_by_chunk = read_lines(spark, staging_dir).groupBy("file_name")
    expected = [
        ("processed/2026-03-08-0-chunk-001.ndjson.gz", 0, 4999, 5000),
        ("processed/2026-03-08-0-chunk-002.ndjson.gz", 5000, 9999, 5000),
        ("processed/2026-03-08-0-chunk-003.ndjson.gz", 10_000, 11_999, 2000),
    ]
    assert_same_rows(
        lines_by_chunk.agg(F.min(event_id), F.max(event_id), F.count("*")), expected
    )

    stage_events(2)
    assert ids(ingest.read_staged(spark, staging_dir)) == ["0", "1"]


def test_direct_load_records_same_chunks_as_staged_load(
    warehouse, tmp_path, monkeypatch
):
    monkeypatch.setattr(ingest, "ROWS_PER_STAGED_FILE", 2)
    write_file(tmp_path / "landing" / HOURLY_FILES[0], *map(raw_event, "abc"))
    ingest.ingest_files(warehouse, str(tmp_path / "landing"), None, RUN_TIME)
    expected = [
        ("processed/2026-03-08-0-chunk-001.ndjson.gz", 2),
        ("processed/2026-03-08-0-chunk-002.ndjson.gz", 1),
    ]
    load_attempts_df = loading.get_load_attempts(warehouse)
    assert_same_rows(load_attempts_df.select("object_name", "rows_loaded"), expected)
