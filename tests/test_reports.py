"""Tests for reports against hand-computed rows: ties, nulls and boundaries. All input is synthetic."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from hourmill.functions.file_names import build_staged_name
from hourmill.queries import named_queries
from hourmill.schemas import STRING, build_struct
from hourmill.sources.inputs import INPUT_SCHEMAS
from tests.builders import (
    ABSENT,
    parse_utc,
    event,
    make_df,
    make_log_entry,
    make_news_item,
    raw_event,
    write_parquet,
)
from tests.comparing import assert_same_rows

MARCH_1 = date(2026, 3, 1)
MARCH_2 = date(2026, 3, 2)


@pytest.fixture
def report(spark, tmp_path):
    """Return a function that writes the given input tables and runs a named query on them."""

    def run_query(name: str, **tables: list[dict]):
        for table, rows in tables.items():
            write_parquet(tmp_path / f"{table}.parquet", rows, INPUT_SCHEMAS[table])
        return named_queries()[name](spark, str(tmp_path))

    return run_query


def make_line_rows(file_name: str, *lines: str) -> list[dict]:
    return [{"file_name": file_name, "raw_line": line} for line in lines]


def test_dedup_keeps_latest_by_load_time_then_event_time_with_nulls_last(report):
    rows = [
        event("7", "03-02 10:00", loaded=None, actor_login="unstamped"),
        event("7", "03-01 10:00", actor_login="stamped"),
        event("07", None, actor_login="timeless"),
        event("07", actor_login="Zoe"),
        event("07", actor_login="ada"),
        event("", actor_login=None),
        event(None),
    ]
    deduplicated_df = report("dedup_events", activity_events=rows).select(
        "event_id", "actor_login"
    )
    assert_same_rows(deduplicated_df, [("7", "stamped"), ("07", "ada"), ("", None)])


def test_developer_daily_activity_splits_at_utc_midnight_and_rounds_minutes_down(
    report,
):
    rows = [
        event("a", "03-01 23:57:00.5", payload_distinct_size=2),
        event("b", "03-01 23:59:00", event_type="IssuesEvent", repo_name=None),
        event("c", "03-02 00:00"),
        event("d", None, actor_login=None),
    ]
    daily_df = report("developer_daily_activity", activity_events=rows)
    expected = [
        (MARCH_1, "ada", 7, 2, 1, 1, 0, 0, 2, 1, 1),
        (MARCH_2, "ada", 7, 1, 1, 0, 0, 0, 0, 1, 0),
        (None, None, 7, 1, 1, 0, 0, 0, 0, 1, None),
    ]
    assert_same_rows(daily_df.drop("first_event", "last_event"), expected)


def test_top_developers_breaks_ties_by_day_and_code_point_with_nulls_last(report):
    logins = [None, "ada", "Zoe", "busy", "busy"]
    rows = [event(str(i), actor_login=login) for i, login in enumerate(logins)]
    rows.append(event("timeless", None, actor_login="Abe"))
    ranked_df = report("top_developers", activity_events=rows).select(
        "row_rank", "actor_login"
    )
    assert_same_rows(ranked_df, list(enumerate(["busy", "Zoe", "ada", None, "Abe"], 1)))


def test_bot_detection_requires_exact_suffix_or_name_match(report):
    bots = ["ci[bot]", "a-bot", "RoBot", "renovate"]
    humans = ["robot", "a-bot ", "Renovate", "cib", "[bot]x", None]
    rows = [event(str(i), actor_login=login) for i, login in enumerate(bots + humans)]
    expected = [(MARCH_1, "bot", 4, 4, 1, 4, 0), (MARCH_1, "human", 6, 5, 1, 6, 0)]
    assert_same_rows(report("bot_vs_human_activity", activity_events=rows), expected)


def test_throughput_groups_by_local_day_and_flags_only_error_rates_above_5_percent(
    report,
):
    entries = [
        make_log_entry(1, "03-01 00:00", "Completed a: 60 in, 55 out, 5 errors, 0.2s"),
        make_log_entry(
            2, "03-01 18:29:59", "Completed b: 40 in, 40 out, 0 errors, 0.3s"
        ),
        make_log_entry(
            3, "03-01 18:30", "Completed c: 19 in, 18 out, 1 errors, 40000000000000000s"
        ),
        make_log_entry(4, "03-01 18:31", "Completed d: ? in, ? out, ? errors, 0s"),
        make_log_entry(
            5,
            "03-01 18:32",
            "Completed e: 9 in, 0 out, 9 errors, 1s",
            log_name="stdout",
        ),
    ]
    expected = [
        (MARCH_1, 2, 100, 95, 5, 0.3, 5.0, False),
        (MARCH_2, 2, 19, 18, 1, 2e16, 5.26, True),
    ]
    assert_same_rows(report("daily_throughput", service_logs=entries), expected)


def test_download_summary_keeps_row_for_truncated_message(report):
    messages = {
        "b": "Download completed: raw/a.gz (262144 bytes)",
        "a": "Download completed: raw/cu",
    }
    entries = [
        make_log_entry(key, text=message, log_name="stdout")
        for key, message in messages.items()
    ]
    local_time = datetime(2026, 3, 1, 15, 30)
    expected = [
        (1, MARCH_1, None, None, None, local_time),
        (2, MARCH_1, "a.gz", 262144, 0.3, local_time),
    ]
    assert_same_rows(report("download_summary", service_logs=entries), expected)


def test_file_latency_matches_generated_staged_name_and_uses_inclusive_thresholds(
    spark, report
):
    file_df = make_df(
        spark, [{"name": "2026-03-01-9.json.gz"}], build_struct(name=STRING)
    )
    (staged_name,) = file_df.select(build_staged_name(file_df.name)).first()
    objects = [
        ("one-landing", "event-archive/raw/2026-03-01-9.json.gz", "03-01 10:00"),
        ("one-staging", staged_name, "03-01 10:10"),
    ]
    notifications = [
        {"bucket_name": bucket, "object_name": name, "finalized_at": parse_utc(time)}
        for bucket, name, time in objects
    ]
    load_job = {
        "job_type": "LOAD",
        "job_state": "DONE",
        "end_time": parse_utc("03-01 10:15"),
    }
    jobs = [load_job | {"source_bucket": "one-staging", "source_file": staged_name}]
    latency_df = report(
        "hourly_file_latency", storage_notices=notifications, load_jobs=jobs
    )
    assert_same_rows(
        latency_df.select("chunk_count", "chunks_loaded", "on_time"), [(1, 1, True)]
    )


def test_field_presence_counts_nulls_as_present_and_passes_at_99_percent(report):
    lines = [raw_event()] * 97 + [
        raw_event(org=None),
        raw_event(public=ABSENT),
        "[]",
        " ",
    ]
    profile_df = report(
        "field_presence_profile", archive_lines=make_line_rows("any", *lines)
    )
    expected = [
        ("id", 100, 99, 99.0, "OK"),
        ("public", 100, 98, 98.0, "LOW"),
        ("org", 100, 1, 1.0, "LOW"),
        ("other", 100, 0, 0.0, "MISSING"),
    ]
    assert_same_rows(
        profile_df.where("field_path IN ('id', 'public', 'org', 'other')"), expected
    )


def test_key_in_90_percent_of_lines_is_counted_missing_but_not_flagged_rare(report):
    lines = [
        *make_line_rows("edge", *[raw_event()] * 9, raw_event(repo=ABSENT)),
        *make_line_rows("poor", raw_event(type="NewEvent"), "{"),
        *make_line_rows("blank", ""),
    ]
    expected = [
        ("edge", 10, 10, 0, 1, [], [], False),
        (
            "poor",
            2,
            1,
            1,
            0,
            ["NewEvent"],
            ["actor", "created_at", "id", "repo", "type"],
            False,
        ),
        ("blank", 0, 0, 0, 0, [], [], True),
    ]
    assert_same_rows(report("archive_schema_verdict", archive_lines=lines), expected)


def test_top_stories_uses_inclusive_24_hour_window_and_only_latest_fetch(report):
    def make_story(
        item_id: int, posted_at: str, score: int | None, **overrides
    ) -> dict:
        return make_news_item(
            item_id,
            "story",
            unix_time=int(parse_utc(posted_at).timestamp()),
            score=score,
            **overrides,
        )

    rows = [
        make_story(1, "03-05 20:34:59", 99),
        make_story(2, "03-05 20:35", None),
        make_story(3, "03-06 20:35", 5),
        make_story(4, "03-06 20:35:01", 99),
        make_story(5, "03-06 09:00", 99, fetched="03-06 09:30"),
        make_story(5, "03-06 09:00", 5),
        make_story(6, "03-06 09:00", 99, fetched="03-06 09:30"),
        make_story(6, "03-01 09:00", 99),
    ]
    ranked_df = report("top_stories", news_items=rows).select(
        "row_rank", "story_id", "score"
    )
    assert_same_rows(ranked_df, [(1, 3, 5), (2, 5, 5), (3, 2, None)])


def test_urls_without_domain_form_one_group_ranked_last_on_ties(report):
    scores_by_url = {
        "HTTPS://me@Blog.Example.co.uk.:8080/a": 1,
        "example.co.uk?b": 2,
        "http://192.0.2.1/": None,
        "http://co.uk": None,
    }
    rows = [
        make_news_item(n, "job", url=url, score=scores_by_url[url])
        for n, url in enumerate(scores_by_url)
    ]
    expected = [(1, "example.co.uk", 2, 1.5), (2, None, 2, None)]
    assert_same_rows(
        report("domain_distribution", news_items=rows).drop("day"), expected
    )


def test_rejects_line_with_byte_order_mark_even_at_start_of_part(report):
    lines = make_line_rows("2026-03-08-4.json.gz", "﻿" + raw_event())
    assert report("quarantine_archive_lines", archive_lines=lines).count() == 1
    assert report("stage_archive_files").count() == 0
