"""Helpers for comparing Spark results with DuckDB results and plain Python values."""

from __future__ import annotations

from collections import Counter
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_duckdb_query(sql: str, data_dir: str | Path) -> pa.Table:
    """Run SQL in DuckDB with each Parquet table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def plain(value):
    """Normalise a value to a hashable form that is comparable across Spark and DuckDB."""
    if isinstance(value, dict):
        return tuple(plain(item) for item in value.values())
    if isinstance(value, list | tuple):
        return tuple(plain(item) for item in value)
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC)
    if isinstance(value, float):
        return float(f"{value:.12g}")
    return value


def to_multiset(rows: DataFrame | pa.Table | list) -> Counter:
    """Convert rows to a multiset of normalised tuples."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    return Counter(map(plain, rows.to_pylist() if isinstance(rows, pa.Table) else rows))


def assert_same_rows(
    actual: DataFrame | pa.Table | list, expected: DataFrame | pa.Table | list
):
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    actual_counts = to_multiset(actual)
    expected_counts = to_multiset(expected)
    extra = list((actual_counts - expected_counts).elements())
    missing = list((expected_counts - actual_counts).elements())
    assert not extra and not missing, (
        f"{len(extra)} surplus rows, such as {sorted(extra, key=repr)[:2]};\n"
        f"{len(missing)} missing rows, such as {sorted(missing, key=repr)[:2]}"
    )


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str | Path):
    """Assert that a DataFrame's columns and rows match the result of a DuckDB query."""
    expected = run_duckdb_query(sql, data_dir)
    assert actual.columns == expected.column_names
    assert_same_rows(actual, expected)


def ids(events_df: DataFrame) -> list[str]:
    """Return the sorted event IDs, including duplicates."""
    return sorted(row.event_id for row in events_df.select("event_id").collect())
