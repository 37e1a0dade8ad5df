"""Named queries: each takes a SparkSession and an input directory, and returns a DataFrame.

Reports are read-only. Queries that wrap a job run it against a new warehouse in the cluster's
checkpoint directory and return what it wrote, so they never modify existing data.

Each module has a ``<module>_sql`` counterpart with equivalent DuckDB SQL, used by the tests.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from hourmill.queries import (
    activity,
    ingest,
    marts,
    monitoring,
    news,
    quality,
    streams,
    tables,
)


def named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all public query functions, keyed by name."""
    return {
        name: query
        for module in (
            ingest,
            marts,
            activity,
            tables,
            quality,
            monitoring,
            news,
            streams,
        )
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }
