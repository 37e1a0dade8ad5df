"""A complete set of small input tables covering edge cases.

All data, including the malformed lines and the URLs, is synthetic.
"""

from __future__ import annotations

from pathlib import Path

from hourmill.sources.inputs import INPUT_SCHEMAS
from tests.builders import (
    ABSENT,
    parse_utc,
    make_dead_letter,
    event,
    listed,
    make_log_entry,
    make_news_item,
    raw_event,
    make_snapshot,
    make_staged_event,
    write_parquet,
)


def write_edge_case_tables(output_dir: Path) -> None:
    """Write each input table under `output_dir` as a directory of two Parquet files."""
    tables = {
        "activity_events": _events(),
        "archive_lines": _make_line_rows("file_name", _make_archive_files()),
        "staged_lines": _make_line_rows("object_name", _make_staged_files()),
        "dead_letters": _make_dead_letters(),
        "repo_versions": _make_versions("repo_id", "repo_name", "main_language"),
        "user_versions": _make_versions("user_id", "login", "company"),
        "storage_notices": _make_storage_notifications(),
        "load_jobs": _make_load_jobs(),
        "service_logs": _make_logs(),
        "news_items": _make_news_items(),
        "news_snapshots": _make_snapshots(),
        "news_profiles": _make_profiles(),
    }
    for name, schema in INPUT_SCHEMAS.items():
        for part in range(2):
            path = output_dir / f"{name}.parquet" / f"{part}.parquet"
            write_parquet(path, tables[name][part::2], schema)


def _make_line_rows(name_column: str, files: dict[str, list[str]]) -> list[dict]:
    lines = [(name, line) for name, content in files.items() for line in content]
    return [
        {"line_id": 3 * index, name_column: name, "raw_line": line}
        for index, (name, line) in enumerate(lines)
    ]


def _events() -> list[dict]:
    bug_label = {"id": 1, "name": "bug"}
    unnamed_label = {"id": 1}
    logins = ["x[bot]", "x-bot", "xBot", "xbot", "renovate", "Renovate", "x[bot] "]
    logins += ["", None, "😀", "\uffff"]
    return [
        {},
        *[event("1", payload_size=3, payload_distinct_size=2)] * 3,
        event("1", "03-02 10:00", loaded=None),
        event("01", "03-01 10:00:59.999999", repo_name=None, repo_id=None),
        event("", "03-01 10:01", actor_id=0, repo_id=-1),
        event(None, "03-01 23:59:59.999999", event_type=None),
        event("2", None, event_type="pushevent"),
        event("3", payload_issue_labels=[bug_label, bug_label, None, unnamed_label]),
        event("3", payload_issue_labels=[unnamed_label, bug_label]),
        event("3", payload_issue_labels=[]),
        event("4", actor_login=None),
        event("4", actor_login="zoe", event_type="WatchEvent"),
        event("5", "2025-03-04 23:59:59"),
        event("6", "2025-03-05 00:00"),
        event("7", "1969-12-31 23:30"),
        event("8", "2031-01-01 00:00", loaded="03-06 20:30"),
        event("9", "03-05 20:35", loaded="03-06 20:30:00.000001"),
        event("10", "03-06 19:59:59", event_type="PullRequestEvent"),
        event("11", "03-06 20:00"),
        event("12", "02-01 00:00"),
        event("13", "03-01 00:00"),
        *(
            event(f"login{n}", actor_login=login, repo_id=n)
            for n, login in enumerate(logins)
        ),
    ]


def _make_archive_files() -> dict[str, list[str]]:
    labels = [{"id": "5", "name": 12, "default": "true", "extra": 1}, "bug", None, {}]
    commits = [
        {"sha": 123, "author": "ada", "message": "a\nb", "distinct": "true"},
        5,
        {},
    ]
    pull_requests = [
        raw_event(
            f"{name}{n}",
            type="PullRequestEvent",
            repo={"id": 1, "name": name},
            payload=body,
        )
        for name, merged in (("a/merged", True), ("a/open", "false"), (None, None))
        for n, body in enumerate([{"pull_request": {"merged": merged}}] * 9 + [{}])
    ]
    return {
        "2026-03-08-4.json.gz": [
            raw_event("1", actor={"id": 8, "login": "moved"}),
            raw_event("007", actor={"id": "7", "login": "Åsa ✓", "site_admin": "true"}),
            raw_event("007", public="yes"),
            raw_event(20, type=5, public="false", other=None),
            raw_event(
                True, actor={"id": 0, "login": True, "url": 1.5, "type": {"a": 1}}
            ),
            raw_event(
                "21", actor={"id": 1, "login": "true", "url": "1.5", "type": '{"a":1}'}
            ),
            raw_event(
                "22",
                payload={"issue": {"labels": labels}, "size": 1.0, "push_id": " 1"},
            ),
            raw_event("23", payload={"issue": {"labels": "bug"}, "commits": commits}),
            raw_event("24", payload={"issue": [], "commits": []}, org={}),
            raw_event("25", payload="withheld", type="BrandNewEvent"),
            raw_event("26", payload=[{"size": 1}], ID="other"),
            raw_event(
                "27", type="WatchEvent", payload={"action": "started", "size": 3}
            ),
            raw_event("28").replace("PushEvent", "Push\\u0045vent"),
            f" {raw_event('29')}\r",
            *pull_requests,
        ],
        "2026-03-08-2.json.gz": [
            raw_event(f"t{n}", created_at=timestamp)
            for n, timestamp in enumerate(
                [
                    "2026-03-08T02:30:00",
                    "2026-03-08 02:30:00.123456+05:30",
                    "2026-03-11T01:00:00Z",
                    "2026-03-11T01:00:00.000001Z",
                    "2026-03-10T20:00:01-05:00",
                    "2026-02-30T10:00:00Z",
                    "2026-03-08T24:00:00Z",
                    "2026-03-08T04:10Z",
                    "2026-03-08",
                    "2026-03-08T04:10:00Z\n",
                    1772943000,
                    " ",
                    None,
                    ABSENT,
                ]
            )
        ],
        "2026-03-08-05.json.gz": [
            raw_event(None, type="\t", actor="ada", repo=None),
            raw_event(ABSENT, actor={}, repo=ABSENT, type="OddEvent", other=1),
            raw_event("30", actor={"id": -1}, repo={"id": 2**63}),
            raw_event("31", actor={"id": 1.0}, repo={"id": "+1"}),
            raw_event("32", actor="", repo=[{"id": 1}]),
            raw_event("33")[:-1],
            raw_event("34") + raw_event("35"),
            f"{raw_event('36')},{raw_event('37')}",
            f"[{raw_event('38')}]",
            raw_event("39") + " x",
            raw_event("40").replace('"', "'"),
            *["{}", "null", "7", "<html>", "\u00a0", "<html>"],
        ],
        "2026-03-09-0.json.gz": ["", " \t"],
        "2026-02-31-23.json.gz": [raw_event("41")],
        "2010-13-32-24.json.gz": [raw_event("42"), "{", ""],
        "2026-03-08-4.json": [raw_event("43")],
        "../a b+c%41:[d]*.gz": [raw_event("44")],
        "_hidden": [raw_event("45")],
        "": [raw_event("46")],
    }


def _make_staged_files() -> dict[str, list[str]]:
    invalid_lines = {
        "cut": make_staged_event()[:-1],
        "array": "[]",
        "time": make_staged_event(created_at="2026-02-30 10:00:00", only_in_failed=1),
        "fraction": make_staged_event(actor_id=1.5),
        "text": make_staged_event(repo_name=True),
        "labels": make_staged_event(payload_issue_labels="bug"),
        "label": make_staged_event(payload_issue_labels=[{"id": "none"}]),
    }
    return {
        "processed/good.ndjson.gz": [
            *[
                make_staged_event(
                    7, actor_id="7", public="true", payload_issue_labels=None
                )
            ]
            * 2,
            "",
            make_staged_event(
                None, created_at=None, stars=3, ratio=0.5, mixed=1, nothing=None
            ),
            make_staged_event(
                "8", payload_issue_labels=[{"id": 1, "more": 2}], mixed={"a": 1}
            ),
            make_staged_event(
                "9", **{"Event_ID": "x", "event_date": "y", "a.b c": True, "Stars": 1}
            ),
            "{}",
        ],
        "processed/blank.ndjson.gz": [" "],
        "processed/good.ndjson.tmp": [make_staged_event(only_in_skipped=1)],
        "Processed/good.ndjson.gz": ["{"],
        "elsewhere.txt": [make_staged_event()],
        **{
            f"processed/{name}.ndjson.gz": [make_staged_event(), line]
            for name, line in invalid_lines.items()
        },
    }


def _make_dead_letters() -> list[dict]:
    outage_messages = [
        make_dead_letter(
            100 + n,
            failed_at="03-02 10:01",
            acked_at=parse_utc("03-02 10:10"),
            retry_count=9,
        )
        for n in range(101)
    ]
    return [
        *[make_dead_letter(2, raw_event("new"), acked_at=parse_utc("03-01 10:05"))] * 2,
        make_dead_letter(3, raw_event("new"), "03-01 10:05", retry_count=2),
        make_dead_letter(
            1,
            raw_event("new"),
            error_type="KeyError",
            acked_at=parse_utc("03-01 10:00"),
        ),
        make_dead_letter(
            4, raw_event("1"), error_type=None, acked_at=parse_utc("03-01 09:00")
        ),
        make_dead_letter(
            5, raw_event("late"), retry_count=3, acked_at=parse_utc("03-01 10:17")
        ),
        make_dead_letter(6, raw_event("zero"), max_retries=0),
        make_dead_letter(7, raw_event(True)),
        make_dead_letter(8, raw_event("bad", actor=None), retry_count=3, max_retries=5),
        make_dead_letter(9, " "),
        make_dead_letter(10, None, source_name="loader"),
        *outage_messages,
    ]


def _make_versions(
    key_column: str, name_column: str, attribute_column: str
) -> list[dict]:
    versions = [
        (9, "old", "first", "02-01 00:00"),
        (9, "new", None, "03-01 00:00"),
        (7, "kept", "", "02-28 23:59:59"),
        (7, "kept", "", "02-28 23:59:59"),
        (1, "later", "second", "03-03 00:00"),
        (1, "sooner", "first", "03-02 00:00"),
    ]
    return [
        {
            key_column: key,
            name_column: name,
            attribute_column: value,
            "last_updated": parse_utc(time),
        }
        for key, name, value, time in versions
    ]


def _make_storage_notifications() -> list[dict]:
    raw_prefix = "event-archive/raw/"
    size_limit = 50 * 2**20
    objects = [
        ("a-landing", f"{raw_prefix}2026-03-06-16.json.gz", size_limit, "17:30"),
        ("a-landing", f"{raw_prefix}2026-03-06-16.json.gz", size_limit + 1, "17:45"),
        ("a-landing", f"{raw_prefix}2026-03-06-18.json.gz", None, "19:30"),
        ("a-landing", f"{raw_prefix}2026-03-08-2.json.gz", 1, "19:30"),
        ("a-landing", f"{raw_prefix}old/2026-03-06-17.json.gz", 1, "19:30"),
        ("-landing", f"{raw_prefix}2026-03-06-17.json.gz", 1, "19:30"),
        ("b-landing", f"{raw_prefix}2026-03-06-04.json.gz", 1, "05:30"),
        ("b-landing", f"{raw_prefix}.json.gz", 1, "05:30"),
        ("b-landing", f"{raw_prefix}2026-03-06-٤.json.gz", 1, "05:30"),
        ("b-landing", f"{raw_prefix}2026-03-06-4.json.gz\n", 1, "05:30"),
        ("b-landing", "event-archive/chunks/2101-00-00-99.json.gz", 1, "05:30"),
        ("b-landing", "other/raw/a.csv.gz", 1, "05:30"),
        ("b-landing", raw_prefix, 1, "05:30"),
        ("b-landing", None, 1, "05:30"),
        ("a-backup", f"{raw_prefix}2026-03-08-4.json.gz", 1, "05:30"),
        ("a-staging", None, 1, "17:35"),
        ("a-staging", "scratch/x.ndjson.gz", 1, "17:35"),
        ("a-staging", _make_chunk_name(16, 1), 1, "17:35"),
        ("a-staging", _make_chunk_name(16, 2), 1, "17:40"),
        ("a-staging", _make_chunk_name(16, 2), 1, "17:50"),
        *(
            ("a-staging", _make_chunk_name(18, chunk), 1, "19:35")
            for chunk in (1, 2, 3, 4, "x")
        ),
    ]
    notifications = [
        {
            "notice_id": index,
            "bucket_name": bucket,
            "object_name": name,
            "size_bytes": size,
            "finalized_at": parse_utc(f"03-06 {time}"),
        }
        for index, (bucket, name, size, time) in enumerate(objects)
    ]
    return notifications + notifications[::3]


def _make_chunk_name(hour: int, chunk_number: int | str) -> str:
    return f"processed/2026-03-06-{hour}-chunk-00{chunk_number}.ndjson.gz"


def _make_load_jobs() -> list[dict]:
    jobs = [
        ("LOAD", _make_chunk_name(16, 1), "DONE", None, "17:45"),
        ("LOAD", _make_chunk_name(16, 1), "DONE", None, "17:55"),
        ("LOAD", _make_chunk_name(16, 2), "DONE", None, "17:44:59"),
        ("LOAD", _make_chunk_name(18, 1), "DONE", "", "19:40"),
        ("LOAD", _make_chunk_name(18, 2), "RUNNING", None, None),
        ("COPY", _make_chunk_name(18, 3), "DONE", None, "19:40"),
        ("LOAD", _make_chunk_name(18, 4), "DONE", None, None),
        *[("LOAD", None, "DONE", None, "19:41")] * 9,
    ]
    return [
        {
            "job_id": f"job{index}",
            "job_type": job_type,
            "job_state": state,
            "error_result": error,
            "creation_time": parse_utc(f"03-0{4 + index % 3} 19:00"),
            "end_time": end_time and parse_utc(f"03-06 {end_time}"),
            "table_id": "activity_events",
            "source_bucket": "a-staging",
            "source_file": source_file,
        }
        for index, (job_type, source_file, state, error, end_time) in enumerate(jobs)
    ]


def _make_logs() -> list[dict]:
    download_logs = [
        "Download completed: bucket/raw/ a.json.gz  (262144 bytes) (1 bytes)",
        "Download completed: bucket/raw/(99999999999999999999 bytes)",
        "(1) Download completed: bucket/raw/a.json.gz (5 bytes)",
        "Download completed: bucket/raw/a.js",
    ]
    other_logs = [
        "INFO:main:Completed a.json.gz: 400 in, 399 out, 1 errors, 0.2s",
        "Completed b.json.gz: 400 in, 400 out, 0 errors, 0.3s",
        "Completed : x in,\nx out, x errors, 1.2.3s",
        "Completed c: 99999999999999999999 in, 0 out, 0 errors, 5.0s ",
        "Completed d: 1 out, 1 in, 0 errors, 1s",
        "Loaded 5 rows, Loaded 6 rows",
        "Loaded 99999999999999999999 rows",
        "Skipping a: Failed to load",
        "Failed to load a\nTraceback",
        "File too large",
        "Deleted source file",
        None,
    ]
    return [
        *(
            make_log_entry(f"d{n}", text=text, log_name="stdout")
            for n, text in enumerate(download_logs)
        ),
        *(make_log_entry(f"o{n}", text=text) for n, text in enumerate(other_logs)),
        *[
            make_log_entry(
                "bad", "03-01 18:30", "Completed e: 100 in, 0 out, 6 errors, 1s"
            )
        ]
        * 2,
        make_log_entry(
            "zero",
            "03-03 10:00",
            "Completed f: 0 in, 0 out, 0 errors, s",
            job_name=None,
        ),
        make_log_entry(
            "low", severity="error", kind="cloud_function", log_name="run/Requests"
        ),
        make_log_entry("odd", severity="WARNING", kind="database", log_name=""),
        make_log_entry("bare", log_resource=None),
    ]


def _make_news_items() -> list[dict]:
    urls = [
        "https://www.example.com/path",
        "http://blog.example.co.uk/article",
        "HTTPS://someone@Example.COM.:8080?next=a@b.c/",
        "example.com#top",
        "https://co.test/",
        "http://192.0.2.1/",
        "http://a..example.com",
        "localhost",
        "",
    ]
    return [
        *[make_news_item(1, "story", score=5, descendants=2)] * 2,
        make_news_item(1, "story", fetched="03-06 09:30", score=50),
        make_news_item(
            2, "job", parent_id=1, unix_time=int(parse_utc("03-05 20:35").timestamp())
        ),
        make_news_item(3, "poll", unix_time=2**62, url=urls[0]),
        make_news_item(4, "pollopt"),
        make_news_item(5, "story", fetched="03-06 09:00"),
        make_news_item(5, None),
        make_news_item(10, parent_id=1, item_text="é😀"),
        make_news_item(11, parent_id=10, author=None, unix_time=None),
        make_news_item(12, parent_id=10, author="user10", unix_time=-1),
        *(make_news_item(n, parent_id=n - 1) for n in range(13, 40)),
        *(
            make_news_item(50 + n, parent_id=parent)
            for n, parent in enumerate([None, 2, 4, 5, 99, 54])
        ),
        *(
            make_news_item(60 + n, parent_id=parent)
            for n, parent in enumerate([60, 62, 61, 62])
        ),
        *(
            make_news_item(70 + n, "story", url=url, score=n or None)
            for n, url in enumerate(urls)
        ),
    ]


def _make_snapshots() -> list[dict]:
    files = {
        "a.json": make_snapshot(
            [
                listed(1, score="7", kids=[10, "11"], dead="true"),
                listed(1, score="lots", kids=3),
            ],
            [listed(200, parent=39), listed(201, parent=100), listed(201, parent=200)],
        ),
        "b.json": make_snapshot(
            [listed("100", url="ftp://a.b.ac.test"), listed(None), 5, listed(4)],
            [
                listed(99, parent=4),
                listed(202, parent=55),
                listed(203, parent=203),
                listed(1.5),
            ],
        ),
        "old.json": make_snapshot(
            [listed(2), listed(9, type=None)], None, "2026-03-06T15:30:00+05:30"
        ),
        "early.json": make_snapshot([listed(8, time=-1)]),
        "empty.json": make_snapshot(),
        "undated.json": make_snapshot([listed(300)], fetched_at="soon"),
        "cut.json": make_snapshot([listed(301)])[:-3],
    }
    return [{"file_name": name, "raw_json": text} for name, text in files.items()]


def _make_profiles() -> list[dict]:
    versions = [
        ("ada", 0, [3, 1, 3], "03-01 00:00"),
        ("ada", 0, [3, 1, 3], "03-01 00:00"),
        ("ada", None, [], "03-02 00:00"),
        ("Ada", 253402300799, None, "03-01 00:00"),
        ("gone", 253402300800, [], "03-01 00:00"),
        ("gone", -1, [], "03-02 00:00"),
    ]
    return [
        {
            "username": name,
            "unix_created": created,
            "submitted": ids,
            "fetched_at": parse_utc(time),
        }
        for name, created, ids, time in versions
    ]
