"""Shared pytest fixtures for the Spark session and data directories."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from hourmill.session import build_session
from hourmill.sources.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "hourmill tests",
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            # A large, fractional UTC offset with DST exposes any dependence on the time zone.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def test_data() -> Path:
    """Return the directory containing the sample tables at several scale factors."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def configure(spark):
    """Override Spark session config for the duration of one test."""
    original_conf = {}

    def set_conf(key: str, value: str) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def stop_at(monkeypatch):
    """Simulate a job crash by failing only the n-th append to a table."""

    def inject_failure(table, occurrence: int = 1) -> None:
        original_append, calls = Warehouse.append, []

        def failing_append(self, target, df, **options):
            calls.append(target.name)
            if target.name == table.name and calls.count(table.name) == occurrence:
                raise InterruptedError(f"stopped before writing {table.name}")
            return original_append(self, target, df, **options)

        monkeypatch.setattr(Warehouse, "append", failing_append)

    return inject_failure
