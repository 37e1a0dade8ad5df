"""Tests for each named query against its DuckDB SQL, on sample, edge-case and empty tables."""

from __future__ import annotations

import importlib
import json
from concurrent.futures import ThreadPoolExecutor
from functools import cache

import pyarrow as pa
import pytest

from hourmill.queries import (
    activity_sql,
    ingest_sql,
    marts_sql,
    named_queries,
    streams_sql,
)
from hourmill.sources.inputs import INPUT_SCHEMAS
from tests.builders import write_parquet
from tests.comparing import assert_same_rows, run_duckdb_query, plain
from tests.odd_tables import write_edge_case_tables

QUERIES = named_queries()

# Per approximate query: (SQL for exact counts, approximate columns, relative tolerance).
APPROXIMATE_QUERIES = {
    "repo_daily_stats": (
        marts_sql.REPO_DAILY_STATS_EXACT,
        ["unique_contributors"],
        0.1,
    ),
    "top_repositories": (
        marts_sql.TOP_REPOSITORIES_EXACT,
        ["unique_contributors"],
        0.1,
    ),
    "daily_event_stats": (marts_sql.DAILY_EVENT_STATS_EXACT, ["unique_users"], 0.1),
    "approx_users_by_type": (activity_sql.USERS_BY_TYPE_EXACT, ["unique_users"], 0.05),
    "stream_repo_daily_refresh": (
        streams_sql.STREAM_REPO_DAILY_REFRESH_EXACT,
        ["unique_contributors"],
        0.1,
    ),
    "stream_hourly_activity": (
        streams_sql.STREAM_HOURLY_ACTIVITY_EXACT,
        ["unique_actors", "unique_repos"],
        0.1,
    ),
}
# Queries that return durations or JSON strings are tested separately.
PARTIALLY_SPECIFIED_QUERIES = {
    "archive_file_results",
    "ingest_to_dashboard",
    "wide_event_table",
}
EXACT_QUERIES = sorted(
    QUERIES.keys() - APPROXIMATE_QUERIES.keys() - PARTIALLY_SPECIFIED_QUERIES
)


@pytest.fixture(scope="module", params=["sample", "odd", "empty"])
def data_dir(request, test_data, tmp_path_factory):
    if request.param == "sample":
        return str(test_data / "sf0.01")
    input_dir = tmp_path_factory.mktemp(request.param)
    if request.param == "odd":
        write_edge_case_tables(input_dir)
    else:
        for name, schema in INPUT_SCHEMAS.items():
            write_parquet(input_dir / f"{name}.parquet", [], schema)
    return str(input_dir)


@pytest.fixture(scope="module")
def result_of(request, spark, data_dir):
    """Provide query results by name. Queries run concurrently, as one small query leaves cores idle."""
    pool = ThreadPoolExecutor(max_workers=5)

    @cache
    def submit_query(name: str):
        return pool.submit(lambda: QUERIES[name](spark, data_dir).toArrow())

    for test in request.session.items:
        if test.module is request.module:
            submit_query(test.callspec.params["name"])
    yield lambda name: submit_query(name).result()
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXACT_QUERIES)
def test_query_matches_reference_sql(name, result_of, data_dir):
    sql_module = importlib.import_module(f"{QUERIES[name].__module__}_sql")
    expected = run_duckdb_query(getattr(sql_module, name.upper()), data_dir)
    assert result_of(name).column_names == expected.column_names
    assert_same_rows(result_of(name), expected)


@pytest.mark.parametrize("name", APPROXIMATE_QUERIES)
def test_estimates_are_within_tolerance_and_other_columns_match_exactly(
    name, result_of, data_dir
):
    sql, approx_columns, tolerance = APPROXIMATE_QUERIES[name]
    actual = result_of(name)
    expected = run_duckdb_query(sql, data_dir)
    assert actual.column_names == expected.column_names
    assert_same_rows(actual.drop(approx_columns), expected.drop(approx_columns))

    def index_by_exact_columns(table: pa.Table, column: str) -> dict:
        keys = map(plain, table.drop(approx_columns).to_pylist())
        return dict(zip(keys, table[column].to_pylist(), strict=True))

    for column in approx_columns:
        estimates = index_by_exact_columns(actual, column)
        for key, exact_count in index_by_exact_columns(expected, column).items():
            assert estimates[key] == pytest.approx(exact_count, rel=tolerance, abs=3)
            assert (estimates[key] == 0) == (exact_count == 0)


@pytest.mark.parametrize("name", ["archive_file_results"])
def test_file_results_include_counts_in_log_line(name, result_of, data_dir):
    actual = result_of(name)
    expected = run_duckdb_query(ingest_sql.ARCHIVE_FILE_COUNTS, data_dir)
    assert_same_rows(actual.drop("log_line"), expected)
    for row in actual.to_pylist():
        counts, _, duration = row["log_line"].rpartition(", ")
        template = (
            "Completed {file_name}: {records_in} in, {records_out} out, {errors} errors"
        )
        assert counts == template.format(**row)
        assert duration == f"{float(duration[:-1]):.1f}s"


@pytest.mark.parametrize("name", ["ingest_to_dashboard"])
def test_file_trace_matches_reference_sql_except_durations(name, result_of, data_dir):
    counts = result_of(name).drop("duration_seconds")
    expected = run_duckdb_query(ingest_sql.FILE_TRACE_COUNTS, data_dir)
    assert counts.column_names == expected.column_names
    assert_same_rows(counts, expected)
    for row in result_of(name).to_pylist():
        seconds = row["duration_seconds"]
        assert seconds >= 0 if row["status"] == "completed" else seconds is None


@pytest.mark.parametrize("name", ["wide_event_table"])
def test_wide_table_matches_reference_sql_after_normalizing_json(
    name, result_of, data_dir
):
    def normalize_payloads(table: pa.Table) -> list[dict]:
        rows = table.to_pylist()
        for row in rows:
            if row["payload"] is not None:
                row["payload"] = json.dumps(json.loads(row["payload"]), sort_keys=True)
        return rows

    expected = run_duckdb_query(ingest_sql.WIDE_EVENT_TABLE, data_dir)
    assert result_of(name).column_names == expected.column_names
    assert_same_rows(normalize_payloads(result_of(name)), normalize_payloads(expected))
