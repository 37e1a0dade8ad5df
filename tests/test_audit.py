"""Tests for auditing a landing folder against the event table, using synthetic data and errors."""

from __future__ import annotations

from hourmill.jobs import audit
from hourmill.jobs.events import EVENTS
from hourmill.sources.warehouse import Warehouse
from tests.builders import ABSENT, parse_utc, event, make_df, raw_event, write_file
from tests.comparing import assert_same_rows, ids

RUN_TIME = parse_utc("03-11 01:00")


def test_audit_counts_distinct_ids_per_file_and_isolates_corrupt_files(
    spark, warehouse, tmp_path
):
    landing = tmp_path / "landing"
    report_dir = str(tmp_path / "reports")
    file_names = [f"2026-03-08-{hour}.json.gz" for hour in range(4)]
    warehouse.append(
        EVENTS, make_df(spark, [event("7"), event("7"), event("old", "2025-01-01")])
    )
    write_file(
        landing / file_names[0],
        raw_event(7),
        "",
        "{",
        raw_event("07"),
        raw_event("07", actor=None),
        raw_event("bad", repo=ABSENT),
        raw_event(" "),
    )
    write_file(
        landing / file_names[1],
        raw_event("7"),
        raw_event("old", actor=None, type="NewEvent"),
    )
    write_file(landing / file_names[2])
    (landing / file_names[3]).write_bytes((landing / file_names[0]).read_bytes()[:-20])
    write_file(landing / "notes.txt", raw_event("misnamed"))
    original_contents = {path: path.read_bytes() for path in landing.iterdir()}

    expected = [
        (file_names[0], 6, 1, False, 3, 1, 1, 1, False),
        (file_names[1], 2, 0, False, 2, 2, 0, 0, True),
        (file_names[2], 0, 0, True, 0, 0, 0, 0, True),
        (file_names[3], None, None, False, None, None, None, None, False),
        ("notes.txt", 1, 0, True, 1, 0, 0, 1, True),
    ]
    assert_same_rows(
        audit.audit_landing(warehouse, str(landing), report_dir, RUN_TIME), expected
    )

    reports = Warehouse(spark, report_dir)
    issues_df = reports.read(audit.ISSUE_SAMPLES).select(
        "file_name", "line_number", "detail"
    )
    expected = [
        (file_names[0], 3, None),
        (file_names[0], 6, "repo"),
        (file_names[1], 2, "NewEvent"),
    ]
    assert_same_rows(issues_df, expected)
    assert_same_rows(reports.read(audit.UNREADABLE_FILES), [[file_names[3]]])
    event_types_df = reports.read(audit.EVENT_TYPES).select(
        "event_type", "record_count"
    )
    assert_same_rows(event_types_df, [("PushEvent", 7), ("NewEvent", 1)])
    assert reports.read(audit.RECONCILIATION).count() == 24
    assert all(
        reports.read(table).count()
        for table in (audit.FIELD_PRESENCE, audit.JSON_TYPES)
    )
    assert {path: path.read_bytes() for path in landing.iterdir()} == original_contents
    assert ids(warehouse.read(EVENTS)) == ["7", "7", "old"]
