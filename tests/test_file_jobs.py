"""Tests for landing, staging and loading, with interruptions, reruns and simulated corruption."""

from __future__ import annotations

import gzip
import json
from pathlib import Path

import pytest

from hourmill.jobs import ingest, loading
from hourmill.jobs.events import EVENTS, MergeReport, merge_files
from hourmill.jobs.landing import land_hours
from hourmill.plans import logs, raw_events
from hourmill.schemas import ARCHIVE_LINE, EVENT
from hourmill.sources.files import EMPTY_GZIP, iter_file_batches, list_files, read_lines
from hourmill.sources.folders import Folder
from tests.builders import (
    parse_utc,
    event,
    make_df,
    raw_event,
    make_staged_event,
    write_file,
)
from tests.comparing import assert_same_rows, ids

RUN_TIME = parse_utc("03-11 01:00")


@pytest.fixture
def landing(tmp_path) -> Path:
    folder = tmp_path / "landing"
    late_event = raw_event("late", created_at="2026-02-01T00:00:00.000001Z")
    write_file(folder / "2026-03-08-4.json.gz", raw_event("a"), "{", "", late_event)
    write_file(
        folder / "2026-03-08-5.json.gz", raw_event("b", actor={"id": 1, "login": "Åsa"})
    )
    return folder


@pytest.fixture
def staging(tmp_path) -> Path:
    return tmp_path / "staging"


def read_staged_parts(staging: Path) -> list[list[str]]:
    parts = staging.rglob("part-*.gz")
    return [gzip.decompress(part.read_bytes()).decode().splitlines() for part in parts]


def truncate_file(path: Path) -> None:
    path.write_bytes(path.read_bytes()[:-20])


def attempts(warehouse):
    return loading.get_latest_attempts(warehouse).select(
        "object_name", "status", "reason"
    )


def test_landing_copies_hourly_files_unchanged_without_overwriting(spark, landing):
    original_bytes = (landing / "2026-03-08-5.json.gz").read_bytes()
    lines = [(9, 7, "é"), (2, 7, "{"), (5, 7, ""), (1, 5, "newer"), (3, 9, "not due")]
    rows = [
        {
            "line_id": line_id,
            "file_name": f"2026-03-08-{hour}.json.gz",
            "raw_line": text,
        }
        for line_id, hour, text in lines
    ]
    source_df = make_df(spark, rows, ARCHIVE_LINE)
    report_df = land_hours(
        source_df, str(landing), parse_utc("03-08 06:30"), parse_utc("03-08 08:30")
    )
    expected = [
        (parse_utc("03-08 06:30"), "2026-03-08-5.json.gz", "skipped", None, None),
        (parse_utc("03-08 07:30"), "2026-03-08-6.json.gz", "failed", None, None),
        (parse_utc("03-08 08:30"), "2026-03-08-7.json.gz", "landed", 3, 6),
    ]
    assert_same_rows(report_df, expected)
    assert (
        gzip.decompress((landing / "2026-03-08-7.json.gz").read_bytes()).decode()
        == "{\n\né\n"
    )
    assert (landing / "2026-03-08-5.json.gz").read_bytes() == original_bytes
    assert not any(path.is_dir() for path in landing.iterdir())


def test_landing_writes_one_file_per_hour_regardless_of_part_count(spark, tmp_path):
    source_df = spark.range(90_002).selectExpr(
        "id AS line_id",
        "format_string('2026-03-08-%d.json.gz', IF(id < 90000, 1, 2)) AS file_name",
        "concat(id, ' é ', md5(string(id))) AS raw_line",
    )

    def run_landing():
        return land_hours(
            source_df, str(tmp_path), parse_utc("03-08 02:30"), parse_utc("03-08 03:30")
        )

    assert_same_rows(
        run_landing().select("status", "line_count"),
        [("landed", 90_000), ("landed", 2)],
    )
    assert not any(path.is_dir() for path in tmp_path.iterdir())
    content = (tmp_path / "2026-03-08-1.json.gz").read_bytes()
    assert content.count(EMPTY_GZIP) > 4, "many tasks compressed it"
    assert [int(line.split()[0]) for line in gzip.decompress(content).splitlines()] == [
        *range(90_000)
    ]
    assert_same_rows(
        read_lines(spark, str(tmp_path)).drop("line_id"), source_df.drop("line_id")
    )
    assert_same_rows(run_landing().select("status"), [["skipped"]] * 2)


def test_ingest_resumes_after_interruption_and_loads_each_file_exactly_once(
    warehouse, landing, staging, stop_at
):
    def run_ingest():
        ingest.ingest_files(
            warehouse, str(landing), str(staging), RUN_TIME, files_per_batch=1
        )

    stop_at(loading.LOAD_LEDGER, occurrence=2)
    with pytest.raises(InterruptedError):
        run_ingest()
    assert warehouse.read(ingest.FILE_RESULTS).count() == 1
    assert (
        len(read_staged_parts(staging)) == 1
    ), "only the file whose load failed is still staged"

    for _ in range(2):
        run_ingest()
        assert ids(warehouse.read(EVENTS)) == ["a", "b", "late"]
        assert warehouse.read(ingest.QUARANTINE).count() == 1
    loading.load_files(warehouse, str(staging))
    assert ids(warehouse.read(EVENTS)) == ["a", "b", "late"]
    assert ids(warehouse.read(EVENTS, [parse_utc("02-01 00:00").date()])) == ["late"]


def test_ingest_isolates_corrupt_file_and_loads_it_after_repair(warehouse, landing):
    write_file(landing / "2026-03-08-6.json.gz", raw_event("c"))
    truncate_file(landing / "2026-03-08-6.json.gz")
    write_file(landing / "2026-03-08-7.json.gz")
    write_file(landing / "notes.txt", raw_event("misnamed"))
    ingest.ingest_files(warehouse, str(landing), None, RUN_TIME)
    assert ids(warehouse.read(EVENTS)) == ["a", "b", "late"]
    failed_df = attempts(warehouse).where("status = 'failed'")
    assert_same_rows(
        failed_df,
        [("processed/2026-03-08-6-chunk-001.ndjson.gz", "failed", "unreadable")],
    )

    write_file(landing / "2026-03-08-6.json.gz", raw_event("c"))
    ingest.ingest_files(warehouse, str(landing), None, RUN_TIME)
    assert ids(warehouse.read(EVENTS)) == ["a", "b", "c", "late"]
    logs_df = warehouse.read(ingest.FILE_RESULTS).selectExpr(
        "'stderr' AS log_name", "run_time AS logged_at", "log_line AS text_payload"
    )
    expected = [
        ("2026-03-08-4.json.gz", 3, 2, 1),
        ("2026-03-08-5.json.gz", 1, 1, 0),
        ("2026-03-08-6.json.gz", 1, 1, 0),
        ("2026-03-08-7.json.gz", 0, 0, 0),
        ("notes.txt", 1, 0, 1),
    ]
    metrics_df = logs.processed_files(logs_df)
    assert_same_rows(
        metrics_df.select("file_name", "records_in", "records_out", "errors"), expected
    )


def test_staged_files_respect_row_limit_and_preserve_nulls_and_unicode(
    spark, landing, staging
):
    events_df = raw_events.accepted_events(read_lines(spark, str(landing)), RUN_TIME)
    ingest.write_staged(events_df, str(staging), rows_per_file=1)
    parts = read_staged_parts(staging)
    assert [len(lines) for lines in parts] == [1, 1, 1]
    assert all(list(json.loads(lines[0])) == EVENT.names for lines in parts)
    assert any('"Åsa"' in lines[0] for lines in parts)
    assert_same_rows(ingest.read_staged(spark, str(staging)), events_df.drop("line_id"))


def test_restaging_supersedes_previous_output_and_loader_reads_latest(
    spark, warehouse, landing, staging
):
    ingest.stage_files(warehouse, str(landing), str(staging), RUN_TIME)
    write_file(landing / "2026-03-08-5.json.gz", raw_event("corrected"))
    ingest.stage_files(warehouse, str(landing), str(staging), RUN_TIME, only_new=True)
    assert ids(ingest.read_staged(spark, str(staging))) == ["a", "b", "late"]
    ingest.stage_files(warehouse, str(landing), str(staging), RUN_TIME)
    loading.load_files(warehouse, str(staging))
    expected_df = raw_events.accepted_events(read_lines(spark, str(landing)), RUN_TIME)
    assert_same_rows(
        warehouse.read(EVENTS).select(EVENT.names), expected_df.select(EVENT.names)
    )
    assert warehouse.read(ingest.QUARANTINE).count() == 1


def test_restaging_replaces_events_rejects_and_result_even_without_valid_events(
    spark, warehouse, landing, staging
):
    file_name = "2026-03-08-5.json.gz"

    def run_staging(*lines: str) -> list:
        write_file(landing / file_name, *lines)
        ingest.stage_files(warehouse, str(landing), str(staging), RUN_TIME)
        file_filter = f"file_name = '{file_name}'"
        results = warehouse.read(ingest.FILE_RESULTS).where(file_filter).collect()
        return [
            ids(ingest.read_staged(spark, str(staging)).where(file_filter)),
            [
                row.raw_line
                for row in warehouse.read(ingest.QUARANTINE)
                .where(file_filter)
                .collect()
            ],
            [(row.records_out, row.errors, row.success) for row in results],
        ]

    assert run_staging(raw_event("withdrawn")) == [["withdrawn"], [], [(1, 0, True)]]
    for _ in range(2):
        assert run_staging("bad") == [[], ["bad"], [(0, 1, False)]]
        loading.load_files(warehouse, str(staging))
    assert (
        ids(warehouse.read(EVENTS)),
        loading.get_load_attempts(warehouse).count(),
    ) == (["a", "late"], 2)
    assert run_staging(raw_event("mended")) == [["mended"], [], [(1, 0, True)]]
    loading.load_files(warehouse, str(staging))
    assert ids(warehouse.read(EVENTS)) == ["a", "late", "mended"]
    assert (
        warehouse.read(ingest.QUARANTINE).count() == 1
    ), "the other hour keeps its reject"


def test_staging_records_and_retries_unreadable_file(warehouse, landing, staging):
    def run_staging():
        ingest.stage_files(
            warehouse, str(landing), str(staging), RUN_TIME, only_new=True
        )
        results_df = warehouse.read(ingest.FILE_RESULTS).where(
            "file_name = '2026-03-08-5.json.gz'"
        )
        return results_df.select("records_in", "success")

    truncate_file(landing / "2026-03-08-5.json.gz")
    assert_same_rows(run_staging(), [(None, False)])
    write_file(landing / "2026-03-08-5.json.gz", raw_event("b"))
    assert_same_rows(run_staging(), [(1, True)])


def test_batch_with_ten_corrupt_files_is_retried_only_once(spark, tmp_path):
    for index in range(14):
        write_file(tmp_path / f"file {index}%.gz", raw_event(str(index)))
        if index < 10:
            truncate_file(tmp_path / f"file {index}%.gz")
    folder = Folder(spark, str(tmp_path))
    batch_sizes = []

    def process_batch(current_batch) -> None:
        batch_sizes.append(len(current_batch.files))
        current_batch.lines().collect()

    (batch,) = iter_file_batches(folder, list_files(folder))
    assert (len(batch.process(process_batch).files), batch_sizes) == (10, [14, 4])


def test_merge_keeps_first_duplicate_from_earliest_hour_and_skips_corrupt_files(
    warehouse, tmp_path
):
    def make_duplicate(actor_id: int) -> str:
        return raw_event("same", actor={"id": actor_id})

    write_file(
        tmp_path / "landing/2026-03-08-9.json.gz", make_duplicate(1), make_duplicate(2)
    )
    write_file(
        tmp_path / "landing/2026-03-08-10.json.gz", *map(make_duplicate, range(3, 100))
    )
    write_file(tmp_path / "landing/2026-03-08-8.json.gz", make_duplicate(0))
    truncate_file(tmp_path / "landing/2026-03-08-8.json.gz")
    assert merge_files(warehouse, str(tmp_path / "landing"), RUN_TIME) == MergeReport(
        1, 98
    )
    assert_same_rows(warehouse.read(EVENTS).select("actor_id"), [[1]])


def test_reload_isolates_corrupt_file(warehouse, staging):
    for name in ("good", "cut"):
        write_file(staging / f"processed/{name}.ndjson.gz", make_staged_event(name))
    truncate_file(staging / "processed/cut.ndjson.gz")
    loading.reload_table(warehouse, str(staging))
    assert ids(warehouse.read(EVENTS)) == ["good"]
    assert_same_rows(
        attempts(warehouse).drop("object_name"),
        [("success", None), ("failed", "unreadable")],
    )


def test_file_load_is_atomic_idempotent_and_retried_after_failure(
    warehouse, staging, stop_at
):
    valid_path = staging / "processed/good.ndjson.gz"
    invalid_path = staging / "processed/bad.ndjson.gz"
    write_file(valid_path, make_staged_event("a"), make_staged_event("a"))
    write_file(
        invalid_path,
        make_staged_event("b"),
        make_staged_event("c", payload_size="several"),
    )
    write_file(staging / "scratch/cut.ndjson.gz", make_staged_event("never opened"))
    truncate_file(staging / "scratch/cut.ndjson.gz")
    discarded = []

    stop_at(loading.LOAD_LEDGER)
    with pytest.raises(InterruptedError):
        loading.load_files(warehouse, str(staging), discard=discarded.append)
    assert (ids(warehouse.read(EVENTS)), discarded) == ([], [])

    loading.load_files(warehouse, str(staging), discard=discarded.append)
    assert (ids(warehouse.read(EVENTS)), discarded) == (
        ["a", "a"],
        [f"file:{valid_path}"],
    )
    expected = [
        ("processed/good.ndjson.gz", "success", None),
        ("processed/bad.ndjson.gz", "failed", "bad_row"),
        ("scratch/cut.ndjson.gz", "skipped", "invalid_prefix"),
    ]
    assert_same_rows(attempts(warehouse), expected)
    assert warehouse.read(loading.BAD_STAGED_ROWS).first().misfits == ["payload_size"]

    write_file(invalid_path, make_staged_event("b"))
    loading.load_files(warehouse, str(staging))
    assert ids(warehouse.read(EVENTS)) == ["a", "a", "b"]
    assert loading.get_load_attempts(warehouse).select("job_id").distinct().count() == 4


def test_failed_file_deletion_only_logs_warning(warehouse, staging, caplog):
    def raise_permission_error(path: str) -> None:
        raise PermissionError(path)

    write_file(staging / "processed/good.ndjson.gz", make_staged_event("a"))
    loading.load_files(warehouse, str(staging), discard=raise_permission_error)
    assert ids(warehouse.read(EVENTS)) == ["a"]
    assert "Could not remove" in caplog.text


def test_reload_overwrites_atomically_and_infers_new_column_types(
    spark, warehouse, staging, stop_at
):
    warehouse.append(EVENTS, make_df(spark, [event("old")]))
    write_file(
        staging / "processed/a.ndjson.gz",
        make_staged_event("a", count=1, ratio=1, mixed=1),
    )
    write_file(
        staging / "processed/b.ndjson.gz",
        make_staged_event("b", ok=True, ratio=0.5, mixed=[2]),
    )
    stop_at(EVENTS)
    with pytest.raises(InterruptedError):
        loading.reload_table(warehouse, str(staging))
    assert ids(warehouse.read(EVENTS)) == ["old"]

    loading.reload_table(warehouse, str(staging))
    write_file(
        staging / "processed/later.ndjson.gz",
        make_staged_event("c", count=1.5, ratio=2, more=3),
    )
    loading.load_files(warehouse, str(staging))
    new_columns_df = warehouse.read(EVENTS).select("count", "ratio", "ok", "mixed")
    assert [data_type for _, data_type in new_columns_df.dtypes] == [
        "bigint",
        "double",
        "boolean",
        "string",
    ]
    expected = [(1, 1.0, None, "1"), (None, 0.5, True, "[2]"), (None, 2.0, None, None)]
    assert_same_rows(new_columns_df, expected)
