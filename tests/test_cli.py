"""End-to-end CLI tests, from landed files to query results."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from hourmill.cli import main
from hourmill.jobs.dashboard import reports
from hourmill.jobs.events import EVENTS
from tests.builders import event, make_df, raw_event, write_file


@pytest.fixture(autouse=True)
def utc_session(configure):
    """Restore the session time zone after each test, since the CLI overrides it."""
    configure("spark.sql.session.timeZone", "UTC")


@pytest.fixture
def run(tmp_path, capsys):
    """Provide a function that runs a command against the test warehouse and returns its stdout."""

    def run_command(command: str, *options: str) -> str:
        assert main([command, f"--warehouse={tmp_path}/warehouse", *options]) == 0
        return capsys.readouterr().out

    return run_command


def test_landed_files_can_be_queried_with_sql(tmp_path, run):
    write_file(
        tmp_path / "landing/2026-03-08-4.json.gz", raw_event("a"), raw_event("b")
    )
    run("ingest", f"--landing={tmp_path}/landing", "--run-time=2026-03-08T05:30")
    run("summarise-hours", "--run-time=2026-03-08T11:05+05:30")
    statement = (
        "SELECT total_commits FROM hourly_activity_summary WHERE event_type = :type"
    )
    parameters = '--parameters={"type": "PushEvent"}'
    run("sql", f"--statement={statement}", parameters, f"--output={tmp_path}/answer")
    assert pq.read_table(tmp_path / "answer").to_pylist() == [{"total_commits": 4}]

    hour_options = "--first-hour=2026-03-08T04:00", "--last-hour=2026-03-08T05:00"
    stdout = run("verify-hours", *hour_options, "--least-rows=1")
    assert "05:00:00" in stdout and "04:00:00" not in stdout


def test_ingested_files_appear_on_dashboard_and_can_be_profiled(tmp_path, run, capsys):
    landing_option = f"--landing={tmp_path}/landing"
    write_file(tmp_path / "landing/2026-03-08-4.json.gz", raw_event("a"), "{")
    write_file(
        tmp_path / "landing/2026-03-08-5.json.gz",
        raw_event("b"),
        raw_event("c", repo=None),
    )
    # Simulate a truncated file, which every command below must tolerate.
    gzip_bytes = (tmp_path / "landing/2026-03-08-5.json.gz").read_bytes()
    (tmp_path / "landing/2026-03-08-6.json.gz").write_bytes(gzip_bytes[:-20])
    run("ingest", landing_option, "--run-time=2026-03-08T06:30")

    def read_latest_output(*columns: str) -> list[tuple]:
        table = pq.read_table(max(tmp_path.glob("answer-*")), columns=list(columns))
        return sorted(zip(*table.to_pydict().values()))

    run("dashboard", "--report=throughput", f"--output={tmp_path}/answer-1")
    assert read_latest_output(
        "files_processed", "total_records_in", "total_errors"
    ) == [(2, 4, 2)]
    run("dashboard", "--report=processing", f"--output={tmp_path}/answer-2")
    assert read_latest_output("file_name") == [
        ("2026-03-08-4.json.gz",),
        ("2026-03-08-5.json.gz",),
    ]
    run("reconcile", landing_option, f"--output={tmp_path}/answer-3")
    assert ("event_id", 2, 3) in read_latest_output(
        "field_name", "table_distinct", "landing_distinct"
    )
    assert main(["profile", landing_option, "--report=event-types"]) == 0
    assert "PushEvent" in capsys.readouterr().out


def test_dashboard_is_empty_until_data_is_loaded(spark, warehouse, run):
    assert not any(report.count() for report in reports(warehouse).values())
    warehouse.append(EVENTS, make_df(spark, [event()]))
    run("refresh-marts", "--loaded-since=2026-03-01T00:00")
    assert "ada/mill" in run("dashboard", "--report=repositories")
    with pytest.raises(SystemExit, match="bots, developers"):
        run("dashboard", "--report=weather")


def test_named_query_prints_results(test_data, capsys):
    assert (
        main(["query", "--name=table_freshness", f"--data-dir={test_data}/sf0.001"])
        == 0
    )
    assert "unstamped_rows" in capsys.readouterr().out


def test_missing_required_option_is_reported(capsys):
    with pytest.raises(SystemExit):
        main(["ingest", "--warehouse=somewhere"])
    assert "--landing" in capsys.readouterr().err
