"""Tests for jobs that modify tables: merges, marts, retention, migration, dead letters and logs.

The malformed lines are synthetic test data.
"""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F

from hourmill import schemas
from hourmill.jobs import dead_letters, events, ingest, logs, maintenance, marts, upsert
from hourmill.jobs.events import EVENTS
from hourmill.sources.warehouse import Warehouse
from tests.builders import (
    parse_utc,
    make_dead_letter,
    event,
    make_df,
    make_log_entry,
    raw_event,
)
from tests.comparing import assert_same_rows, ids

RUN_TIME = parse_utc("03-11 01:00")


def make_march_date(day: int) -> date:
    return date(2026, 3, day)


def list_table_files(warehouse, table, *days) -> set[str]:
    return set(warehouse.read(table, days or None).inputFiles())


def test_merge_inserts_first_row_per_new_id_and_is_idempotent(spark, warehouse):
    warehouse.append(EVENTS, make_df(spark, [event("7"), event("7")]))
    rows = [event("7", "03-05 10:00"), event("07", actor_id=2), event("07", actor_id=1)]
    source_df = make_df(spark, [*rows, event(None)])
    assert events.merge_events(warehouse, source_df, "actor_id") == events.MergeReport(
        1, 3
    )
    assert events.merge_events(warehouse, source_df, "actor_id") == events.MergeReport(
        0, 4
    )
    target_df = warehouse.read(EVENTS).select("event_id", "actor_id")
    assert_same_rows(target_df, [("7", 7), ("7", 7), ("07", 1)])


def test_build_wide_table_returns_dropped_line_count(spark, warehouse):
    raw_lines = [
        raw_event(actor=None),
        raw_event(" "),
        raw_event(created_at="soon"),
        "{",
        "",
    ]
    lines_df = make_df(
        spark, [{"raw_line": line} for line in raw_lines], schemas.ARCHIVE_LINE
    )
    assert events.build_wide_table(warehouse, lines_df, RUN_TIME) == 3
    assert ids(warehouse.read(events.WIDE_EVENTS)) == ["1"]


def test_build_wide_table_keeps_parseable_timestamps_and_numeric_precision(
    spark, warehouse
):
    payloads = [
        '{"a":[1e400,-0.10000000000000000000001,7],"b":"1.50\\" ,2.50,"}',
        "1.50",
        '"1.5"',
    ]
    timestamps = [
        "9999-12-31T23:59:59-05:00",
        "0001-01-01T00:00:00+01:00",
        "2026-03-08 04:00:00.5",
    ]
    rows = [
        {
            "raw_line": raw_event(created_at=timestamp, payload="?").replace(
                '"?"', payload
            )
        }
        for timestamp, payload in zip(timestamps, payloads, strict=True)
    ]
    assert (
        events.build_wide_table(
            warehouse, make_df(spark, rows, schemas.ARCHIVE_LINE), RUN_TIME
        )
        == 0
    )
    assert_same_rows(
        warehouse.read(events.WIDE_EVENTS).select("payload"), list(zip(payloads))
    )


def test_upsert_rewrites_only_folder_containing_replaced_row(spark, warehouse):
    def upsert_and_list_files(user_id: int, last_updated: str) -> set[str]:
        rows = [{"user_id": user_id, "last_updated": parse_utc(last_updated)}]
        upsert.upsert_users(warehouse, make_df(spark, rows, schemas.USER))
        return list_table_files(warehouse, upsert.USERS)

    stale_files = upsert_and_list_files(1, "03-01 10:00")
    upsert_and_list_files(2, "03-01 11:00")
    files_before = upsert_and_list_files(3, "03-02 10:00")
    assert files_before - upsert_and_list_files(1, "03-02 11:00") == stale_files
    assert_same_rows(warehouse.read(upsert.USERS).select("user_id"), [[1], [2], [3]])


def test_upsert_keeps_latest_record_despite_late_updates_and_interruption(
    spark, warehouse, stop_at
):
    def run_upsert(*records):
        rows = [
            {
                "user_id": user_id,
                "login": login,
                "last_updated": parse_utc(f"03-0{day} 00:00"),
            }
            for user_id, login, day in records
        ]
        result_df = upsert.upsert_users(warehouse, make_df(spark, rows, schemas.USER))
        return result_df.select("login", "change_kind")

    run_upsert((1, "newest", 3), (2, "old", 1), (3, "idle", 1))
    changes = (1, "late", 2), (2, "renamed", 2), (4, "new", 1)
    stop_at(upsert.USERS)
    with pytest.raises(InterruptedError):
        run_upsert(*changes)
    assert_same_rows(
        warehouse.read(upsert.USERS).select("login"), [["newest"], ["old"], ["idle"]]
    )
    expected = {
        "newest": "updated",
        "renamed": "updated",
        "idle": "unchanged",
        "new": "inserted",
    }
    assert_same_rows(run_upsert(*changes), list(expected.items()))
    assert_same_rows(
        run_upsert(*changes).select("login"), [[login] for login in expected]
    )


def test_mart_refresh_matches_full_rebuild_and_skips_unaffected_partitions(
    spark, warehouse
):
    initial_rows = [
        event("stays"),
        event("moves", "03-02 10:00"),
        event("timeless", None),
    ]
    new_rows = [
        event("moves", "03-03 10:00", loaded="03-09 00:00", actor_login="renamed"),
        event("timeless", "03-03 11:00", loaded=None),
        event("late", "02-01 10:00", loaded="03-09 00:00"),
    ]
    warehouse.append(EVENTS, make_df(spark, initial_rows))
    marts.build_marts(warehouse, warehouse.read(EVENTS))
    unaffected_files = [
        list_table_files(warehouse, mart.table, make_march_date(1))
        for mart in marts.CORE_MARTS
    ]

    warehouse.append(EVENTS, make_df(spark, new_rows))
    marts.refresh_marts(warehouse, make_df(spark, new_rows))
    first_refresh_files = list_table_files(
        warehouse, marts.DEVELOPER_DAILY_ACTIVITY.table
    )
    marts.refresh_marts(warehouse, make_df(spark, new_rows))
    assert (
        list_table_files(warehouse, marts.DEVELOPER_DAILY_ACTIVITY.table)
        == first_refresh_files
    )
    assert [
        list_table_files(warehouse, mart.table, make_march_date(1))
        for mart in marts.CORE_MARTS
    ] == unaffected_files
    assert make_march_date(2) not in warehouse.days(
        marts.DEVELOPER_DAILY_ACTIVITY.table
    )
    refreshed_dfs = [warehouse.read(mart.table) for mart in marts.CORE_MARTS]
    marts.build_marts(warehouse, warehouse.read(EVENTS))
    for refreshed_df, mart in zip(refreshed_dfs, marts.CORE_MARTS, strict=True):
        assert_same_rows(refreshed_df, warehouse.read(mart.table))
    failed_checks_df = marts.verify_marts(warehouse).where("NOT passed")
    assert failed_checks_df.count() == 0


def test_hourly_summary_overwrites_its_window_and_backfills_missed_hours(
    spark, warehouse
):
    def run_summary(run_time: str, copies: int) -> dict[int, int]:
        timestamps = [
            "03-01 21:00",
            "03-01 22:59",
            "03-01 23:00",
            "03-02 00:00",
            "03-02 04:00",
        ]
        events_df = make_df(
            spark, [event(created_at=timestamp) for timestamp in timestamps] * copies
        )
        marts.summarise_hours(warehouse, events_df, parse_utc(run_time))
        summary = warehouse.read(marts.HOURLY_SUMMARY).toArrow().to_pylist()
        counts = {
            row["hour"].astimezone(RUN_TIME.tzinfo).hour: row["event_count"]
            for row in summary
        }
        assert len(counts) == len(summary)
        return counts

    assert run_summary("03-01 23:35", copies=1) == {21: 1, 22: 1}
    assert run_summary("03-02 00:35", copies=2) == {21: 1, 22: 2, 23: 2}
    assert run_summary("03-02 04:35", copies=3) == {21: 1, 22: 2, 23: 3, 0: 3}
    assert run_summary("03-01 23:00", copies=4) == {21: 4, 22: 4, 23: 3, 0: 3}
    assert run_summary("03-02 05:35", copies=5) == {21: 4, 22: 4, 23: 3, 0: 3, 4: 5}


def test_out_of_range_timestamp_does_not_break_later_hourly_runs(spark, warehouse):
    events_df = make_df(spark, [event()])
    out_of_range_df = events_df.withColumn(
        "created_at", F.expr("timestamp '0001-01-01 00:00:00+01:00'")
    )
    for run_time in ("03-01 11:05", "03-01 12:05"):
        marts.summarise_hours(
            warehouse, events_df.union(out_of_range_df), parse_utc(run_time)
        )
    assert warehouse.read(marts.HOURLY_SUMMARY).count() == 2


def test_retention_drops_only_expired_partitions(spark, warehouse):
    rows = [event("old"), event("edge", "03-02 00:00"), event("timeless", None)]
    warehouse.append(EVENTS, make_df(spark, rows))
    retained_files = list_table_files(warehouse, EVENTS, make_march_date(2), None)
    assert (
        maintenance.drop_expired_partitions(warehouse, make_march_date(9), 0)
        .where("expired")
        .count()
        == 0
    )
    expected = [
        (make_march_date(1), True, 1, 0),
        (make_march_date(2), False, 1, 1),
        (None, False, 1, 1),
    ]
    assert_same_rows(
        maintenance.drop_expired_partitions(warehouse, make_march_date(9), 7), expected
    )
    assert_same_rows(
        maintenance.drop_expired_partitions(warehouse, make_march_date(9), 7),
        expected[1:],
    )
    assert list_table_files(warehouse, EVENTS) == retained_files
    assert warehouse.unused_folders() == []


def test_compaction_merges_files_in_fragmented_partitions(spark, warehouse):
    warehouse.append(EVENTS, make_df(spark, [event("a"), event("b", "03-02 10:00")]))
    warehouse.append(EVENTS, make_df(spark, [event("c")]))
    assert maintenance.compact(warehouse, *warehouse.tables(), least_writes=2) == {
        make_march_date(1)
    }
    assert (ids(warehouse.read(EVENTS)), len(list_table_files(warehouse, EVENTS))) == (
        ["a", "b", "c"],
        2,
    )


def test_audit_columns_are_added_without_rewriting_data(spark, warehouse):
    warehouse.append(maintenance.UNSTAMPED_EVENTS, make_df(spark, [event("old")]))
    old_files = list_table_files(warehouse, EVENTS)
    assert "etl_create_id" not in warehouse.read(EVENTS).columns
    for _ in range(2):
        maintenance.add_audit_columns(warehouse)
    warehouse.append(EVENTS, make_df(spark, [event("new")]))
    audited_df = warehouse.read(EVENTS).select("event_id", "etl_create_id")
    assert_same_rows(audited_df, [("old", None), ("new", "EVENT_PROCESSOR")])
    assert old_files < list_table_files(warehouse, EVENTS)
    with pytest.raises(ValueError, match="has stamps already"):
        maintenance.migrate_to_audited_table(warehouse)


def test_migration_drops_old_table_only_if_row_counts_match(
    spark, warehouse, monkeypatch
):
    rows = [event("a", payload_issue_labels=[]), event("a"), event(None, None)]
    warehouse.append(maintenance.UNSTAMPED_EVENTS, make_df(spark, rows))
    original_append = Warehouse.append

    def append_with_row_loss(self, table, df, **options):
        return original_append(self, table, df.limit(2), **options)

    with monkeypatch.context() as patch, pytest.raises(maintenance.RowCountMismatch):
        patch.setattr(Warehouse, "append", append_with_row_loss)
        maintenance.migrate_to_audited_table(warehouse)
    assert [table.name for table in warehouse.tables()] == ["events"]

    assert maintenance.migrate_to_audited_table(warehouse) == 3
    assert [table.name for table in warehouse.tables()] == ["events_by_load_day"]
    expected = [
        row | {"etl_create_ts": None, "etl_create_id": "EVENT_PROCESSOR"}
        for row in rows
    ]
    migrated_df = warehouse.read(maintenance.EVENTS_BY_LOAD_DAY, [None]).drop(
        "load_date"
    )
    assert_same_rows(migrated_df, make_df(spark, expected))


def test_dead_letter_is_replayed_once_per_retry_count_until_exhausted(spark, warehouse):
    context = {"chunk_number": 5, "file_name": "2026-03-01-9.json.gz"}
    messages = [
        make_dead_letter(1, raw_event("lost")),
        make_dead_letter(2, raw_event("lost")),
        make_dead_letter(3, "{", retry_count=2),
        make_dead_letter(
            4, raw_event("invalid"), error_type="ValueError", error_context=context
        ),
    ]
    for _ in range(2):
        dead_letters.replay_queue(
            warehouse, make_df(spark, messages, schemas.DEAD_LETTER), RUN_TIME
        )
    requeued_df = warehouse.read(dead_letters.REQUEUED)
    assert ids(warehouse.read(EVENTS)) == ["lost"]
    assert_same_rows(requeued_df.select("message_id", "retry_count"), [(3, 3)])

    dead_letters.replay_queue(warehouse, requeued_df, RUN_TIME)
    failures_df = warehouse.read(dead_letters.PERMANENT_FAILURES)
    expected = [(3, "exhausted", None), (4, "not_retryable", context)]
    assert_same_rows(
        failures_df.select("message_id", "outcome", "error_context"), expected
    )


def test_messages_with_colliding_ids_are_both_replayed(spark, warehouse):
    for event_id in ("first", "second"):
        queue_df = make_df(
            spark, [make_dead_letter(1, raw_event(event_id))], schemas.DEAD_LETTER
        )
        dead_letters.replay_queue(warehouse, queue_df, RUN_TIME)
    assert ids(warehouse.read(EVENTS)) == ["first", "second"]


def test_quarantined_event_is_recovered_when_no_longer_future_dated(spark, warehouse):
    raw_lines = [
        raw_event("early", created_at="2026-03-11T01:30:00Z"),
        raw_event("broken", repo=None),
    ]
    rows = [
        {"file_name": "2026-03-11-0.json.gz", "raw_line": line} for line in raw_lines
    ]
    ingest.validate_lines(
        warehouse, make_df(spark, rows, schemas.ARCHIVE_LINE), RUN_TIME
    )
    for run_time, expected in (("03-11 01:10", []), ("03-11 01:40", ["early"])):
        dead_letters.replay_queue(
            warehouse, dead_letters.read_internal_queue(warehouse), parse_utc(run_time)
        )
        assert ids(warehouse.read(EVENTS)) == expected
    assert warehouse.read(dead_letters.PERMANENT_FAILURES).count() == 1


def test_log_sink_writes_one_table_per_log_and_skips_exported_entries(spark, warehouse):
    assert logs.read_logs(warehouse).count() == 0
    entries = [
        make_log_entry(1),
        make_log_entry(1),
        make_log_entry(2, log_name="a/B"),
        make_log_entry(3, job_name="x"),
    ]
    logs.export_logs(warehouse, make_df(spark, entries, schemas.LOG_ENTRY))
    logs.export_logs(
        warehouse, make_df(spark, [*entries, make_log_entry(4)], schemas.LOG_ENTRY)
    )
    assert [table.name for table in warehouse.tables()] == [
        "log_a_2f__42_",
        "log_stderr",
    ]
    assert_same_rows(
        logs.read_logs(warehouse).select("insert_id"), [["1"], ["1"], ["2"], ["4"]]
    )


def test_log_sink_handles_many_distinct_logs(spark, warehouse):
    entries = [make_log_entry(i, log_name=f"log{i}") for i in range(1001)]
    logs.export_logs(warehouse, make_df(spark, entries, schemas.LOG_ENTRY))
    assert len(warehouse.tables()) == 1001
    assert_same_rows(
        warehouse.read(logs.get_log_table("log7"))["insert_id", "log_date"],
        [("7", make_march_date(1))],
    )
