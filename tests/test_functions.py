"""Tests for file name, URL and timestamp column expressions."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import functions as F

from hourmill.functions import file_names, times
from hourmill.functions.measures import estimate_distinct
from hourmill.functions.urls import registered_domain
from hourmill.schemas import STRING, TIMESTAMP, build_struct
from tests.builders import parse_utc, make_df
from tests.comparing import assert_same_rows


def assert_maps(spark, column_fn, expected: dict, data_type=STRING):
    input_df = make_df(
        spark, ({"given": value} for value in expected), build_struct(given=data_type)
    )
    actual_df = input_df.select("given", column_fn(F.col("given")).alias("result"))
    assert_same_rows(actual_df, list(expected.items()))


def test_malformed_file_name_reports_single_error(spark):
    expected = {
        "2026-03-05-12.json": ["not_gz"],
        "": ["not_gz"],
        "2026-03-05-12.csv.gz": ["not_json_gz"],
        "2026-3-5-12.json.gz": ["bad_format"],
        " 2026-03-05-12.json.gz": ["bad_format"],
        "2026-03-05-123.json.gz": ["bad_format"],
    }
    assert_maps(spark, file_names.file_name_errors, expected)


def test_file_name_date_and_hour_fields_are_range_checked(spark):
    expected = {
        "2024-02-31-4.json.gz": [],
        "2010-13-32-24.json.gz": ["bad_year", "bad_month", "bad_day", "bad_hour"],
    }
    for year in range(1990, 2220):
        expected[f"{year}-01-01-0.json.gz"] = (
            [] if 2011 <= year <= 2100 else ["bad_year"]
        )
    for n in range(100):
        expected[f"2026-{n:02}-01-0.json.gz"] = [] if 1 <= n <= 12 else ["bad_month"]
        expected[f"2026-01-{n:02}-0.json.gz"] = [] if 1 <= n <= 31 else ["bad_day"]
        for hour in (n, f"{n:02}"):
            expected[f"2026-01-01-{hour}.json.gz"] = [] if n <= 23 else ["bad_hour"]
    assert_maps(spark, file_names.file_name_errors, expected)
    expected_validity = {name: not errors for name, errors in expected.items()}
    assert_maps(spark, file_names.is_hourly_name, expected_validity)


def test_hourly_file_name_uses_utc_hour_without_leading_zero(spark):
    expected = {
        parse_utc("03-08 02:59"): "2026-03-08-2.json.gz",
        parse_utc("01-01 00:00"): "2026-01-01-0.json.gz",
    }
    assert_maps(spark, file_names.hourly_file_name, expected, TIMESTAMP)


def test_extracts_registered_domain(spark):
    # The URLs, including the username in one of them, are synthetic.
    expected = {
        "https://www.example.com/path": "example.com",
        "http://blog.example.co.uk/article": "example.co.uk",
        "HTTP://someone@A.Example.COM.:80?to=a@b.test": "example.com",
        "example.com/a://b.test": "example.com",
        **dict.fromkeys(
            ["http://co.uk", "http://192.0.2.1", "a..example.com", "host", "", None]
        ),
    }
    assert_maps(spark, registered_domain, expected)
    assert_maps(
        spark,
        lambda url: registered_domain(url, ["b.test"]),
        {"x.a.b.test": "a.b.test"},
    )


def test_utc_date_and_tumbling_window_start_round_down(spark):
    before_epoch = parse_utc("1969-12-31 23:59:59.5")
    dates = {
        before_epoch: date(1969, 12, 31),
        parse_utc("03-08 00:00"): date(2026, 3, 8),
        None: None,
    }
    assert_maps(spark, times.utc_date, dates, TIMESTAMP)
    window_starts = {
        before_epoch: parse_utc("1969-12-31 23:55"),
        parse_utc("03-08 00:05"): parse_utc("03-08 00:05"),
    }
    assert_maps(
        spark, lambda ts: times.tumbling_window_start(ts, 300), window_starts, TIMESTAMP
    )


def test_local_timestamp_is_correct_during_session_time_zone_dst_overlap(spark):
    expected = {
        parse_utc("11-01 04:00"): datetime(2026, 11, 1, 9, 30),
        parse_utc("11-01 05:00"): datetime(2026, 11, 1, 10, 30),
    }
    assert_maps(
        spark,
        lambda ts: times.to_local_timestamp(ts, "Asia/Kolkata"),
        expected,
        TIMESTAMP,
    )


def test_distinct_estimates_are_within_ten_percent_across_cardinalities(spark):
    df = spark.range(1, 2**18).selectExpr(
        "floor(log2(id + 0.5)) AS size", "string(id) AS login"
    )
    estimates = (
        df.groupBy("size").agg(F.count("*"), estimate_distinct("login")).collect()
    )
    assert all(abs(estimate - exact) <= exact / 10 for _, exact, estimate in estimates)
