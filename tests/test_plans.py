"""Tests for plan parameters and the physical plan properties that matter at scale."""

from __future__ import annotations

import re

import pytest

from hourmill.jobs.events import EVENTS
from hourmill.operators.joins import filter_new_rows
from hourmill.plans import activity, integrity, raw_events
from hourmill.queries import marts, monitoring, named_queries
from hourmill.schemas import LOG_ENTRY, LONG, STRING, build_struct
from hourmill.sources.inputs import read_input
from tests.builders import parse_utc, event, make_df, make_log_entry, write_parquet
from tests.comparing import assert_same_rows, ids


@pytest.fixture
def plan_of(capsys, configure):
    configure("spark.sql.maxMetadataStringLength", "10000")

    def get_physical_plan(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return get_physical_plan


@pytest.fixture
def sample(test_data) -> str:
    return str(test_data / "sf0.001")


def test_find_events_prunes_partitions_and_prevents_sql_injection(
    spark, warehouse, plan_of
):
    # The SQL injection payload is synthetic.
    rows = [
        event("first", "03-01 00:00"),
        event("last", "03-01 23:59", repo_id=1),
        event("next day", "03-02 00:00"),
        event("quoted", event_type="' OR ''='"),
    ]
    warehouse.append(EVENTS, make_df(spark, rows))

    def query_events(event_type="PushEvent", **options):
        time_range = parse_utc("03-01 00:00"), parse_utc("03-02 00:00")
        return activity.find_events(
            warehouse.read(EVENTS), event_type, *time_range, **options
        )

    assert ids(query_events()) == ["first", "last"]
    assert ids(query_events(repo_id=9)) == ["first"]
    assert ids(query_events(limit=1)) == ["last"]
    assert ids(query_events("' OR ''='")) == ["quoted"]
    plan = plan_of(query_events(excluded=["repo_url"]))
    assert re.search(r"PartitionFilters: \[.*>= 2026-03-01.*<= 2026-03-01", plan)
    assert "EqualTo(event_type,PushEvent)" in plan
    assert "repo_url" not in plan


def test_deduplication_prunes_columns_and_drops_duplicates_before_shuffle(
    spark, sample, plan_of
):
    plan = plan_of(marts.bot_vs_human_activity(spark, sample))
    assert re.search(r"hashpartitioning\(event_id.*\n.*WindowGroupLimit.*Partial", plan)
    assert "payload" not in plan


def test_filtering_accepted_events_does_not_reparse_json(spark, sample, plan_of):
    lines_df = read_input(spark, sample, "archive_lines")
    events_df = raw_events.accepted_events(lines_df, parse_utc("03-11 01:00"))
    assert plan_of(events_df.where("actor_id > 5 AND public")).count("from_json(") == 1


def test_filter_new_rows_does_not_shuffle_stored_keys(
    spark, tmp_path, configure, plan_of
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.range(100_000).write.parquet(str(tmp_path / "stored"))
    stored_df = spark.read.parquet(str(tmp_path / "stored"))
    new_df = filter_new_rows(spark.range(90_000, 100_021, 7), stored_df, "id")
    plan = plan_of(new_df)
    assert re.search(r"PushedFilters: \[.*GreaterThanOrEqual\(id,90000\)", plan)
    assert re.search(r"BroadcastHashJoin .* LeftSemi.*\n.*Filter.*\n.*FileScan", plan)
    assert_same_rows(new_df, [[100_003], [100_010], [100_017]])


def test_filter_on_enriched_events_is_pushed_down(spark, sample, plan_of):
    enriched_df = named_queries()["events_with_dimensions"](spark, sample)
    assert "EqualTo(event_type,ForkEvent)" in plan_of(
        enriched_df.where("event_type = 'ForkEvent'")
    )


@pytest.mark.parametrize(
    ("name", "column"), [("load_job_summary", "created_at"), ("top_stories", "item_id")]
)
def test_time_bounded_report_avoids_full_scan(spark, sample, plan_of, name, column):
    assert f"GreaterThanOrEqual({column}," in plan_of(
        named_queries()[name](spark, sample)
    )


def test_duplicate_event_ids_uses_one_shuffle_and_no_expand(spark, sample, plan_of):
    plan = plan_of(named_queries()["duplicate_event_ids"](spark, sample))
    assert (plan.count("Exchange"), plan.count("Expand")) == (1, 0)


@pytest.mark.parametrize(
    "name",
    ["most_active_users", "push_statistics", "largest_pushes", "archive_issue_samples"],
)
def test_top_n_per_group_applies_limit_before_shuffle(spark, sample, plan_of, name):
    assert re.search(
        "WindowGroupLimit.*Partial", plan_of(named_queries()[name](spark, sample))
    )


@pytest.mark.parametrize(
    "report",
    [
        monitoring.download_summary,
        monitoring.processing_summary,
        monitoring.daily_throughput,
        monitoring.recent_errors,
    ],
)
def test_missing_log_table_returns_empty_report(spark, sample, tmp_path, report):
    empty_df = report(spark, str(tmp_path))
    assert (empty_df.count(), empty_df.dtypes) == (0, report(spark, sample).dtypes)


def test_recent_errors_reads_all_existing_log_tables(spark, tmp_path):
    for name in ("stdout", "stderr"):
        write_parquet(
            tmp_path / f"{name}.parquet", [make_log_entry(name, text=name)], LOG_ENTRY
        )
    errors_df = monitoring.recent_errors(
        spark, str(tmp_path), ["stdout", "requests", "stderr"]
    )
    assert_same_rows(
        errors_df.select("row_rank", "error_message"), [(1, "stderr"), (2, "stdout")]
    )


def test_reports_violations_of_custom_column_rules(spark):
    rules = [
        integrity.ColumnRule("size", LONG, nullable=True, minimum=1, maximum=5),
        integrity.ColumnRule("state", STRING, allowed=["open"]),
    ]
    values = [("1", "open"), (None, "open"), ("x", None), ("0", "shut"), ("6", "open")]
    rows = [{"size": size, "state": state} for size, state in values]
    expected = [
        ("x", None, ["size:wrong_type", "state:null"]),
        ("0", "shut", ["size:below_min", "state:not_allowed"]),
        ("6", "open", ["size:above_max"]),
    ]
    violations_df = integrity.find_rule_violations(
        make_df(spark, rows, build_struct(size=STRING, state=STRING)), rules
    )
    assert_same_rows(violations_df, expected)


def test_hourly_integrity_requires_expected_volume_and_no_duplicates(spark):
    ids_by_hour = {1: "a", 2: "ab", 3: "aab", 4: "abcd"}
    rows = [
        event(event_id, f"03-01 0{hour}:30")
        for hour, event_ids in ids_by_hour.items()
        for event_id in event_ids
    ]
    checks_df = integrity.check_hourly_integrity(
        make_df(spark, rows), parse_utc("03-01 00:00"), parse_utc("03-01 02:00"), 2, 3
    )
    actual = [
        tuple(row)
        for row in checks_df.orderBy("hour")["volume_status", "passed"].collect()
    ]
    assert actual == [
        ("missing", False),
        ("low", False),
        ("ok", True),
        ("ok", False),
        ("high", False),
    ]
