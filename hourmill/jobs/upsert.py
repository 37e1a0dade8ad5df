"""Upserts into warehouse tables, and the dimension tables maintained with them."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourmill import schemas
from hourmill.operators.caching import cached
from hourmill.operators.joins import filter_by_keys
from hourmill.operators.ranking import latest_per_key
from hourmill.plans.dimensions import FETCH_VERSION, with_change_type
from hourmill.sources.warehouse import FOLDER_COLUMN, Table, Warehouse

# Most refetched records were last fetched recently, so an upsert rewrites few partitions.
_FETCH_DATE_PARTITIONING = {"day": "fetch_date", "day_of": "last_updated"}
REPOSITORIES = Table(
    "repositories",
    schemas.REPOSITORY,
    cluster_by=("repo_id",),
    **_FETCH_DATE_PARTITIONING,
)
USERS = Table(
    "users", schemas.USER, cluster_by=("user_id",), **_FETCH_DATE_PARTITIONING
)


def upsert(
    warehouse: Warehouse,
    table: Table,
    changes: DataFrame,
    key: str,
    version_cols: Sequence[str],
) -> set[date | None]:
    """Insert new keys, and update existing rows when a change has a strictly greater version.

    The upsert is idempotent and independent of the order of changes. The scan skips data outside
    the changes' key ranges, only existing rows with matching keys are shuffled, and only folders
    containing a replaced row are rewritten. ``changes`` is read several times.

    Returns:
        The partition dates that lost or gained a row.
    """
    with warehouse.atomically():
        if not warehouse.has_rows(table):
            return warehouse.append(table, latest_per_key(changes, key, version_cols))
        existing = warehouse.read_located(table).select(
            *dict.fromkeys([key, *version_cols, FOLDER_COLUMN])
        )
        with cached(filter_by_keys(existing, changes, key)) as matched:
            candidates = matched.unionByName(changes, allowMissingColumns=True)
            latest = latest_per_key(candidates, key, [*version_cols, FOLDER_COLUMN])
            with cached(
                latest.where(F.isnull(FOLDER_COLUMN)).drop(FOLDER_COLUMN)
            ) as upserts:
                folder_rows, days = warehouse.take_out(
                    table, matched.join(upserts, key, "left_semi")
                )
                unchanged = folder_rows.join(upserts, key, "left_anti")
                return days | warehouse.append(
                    table, unchanged.unionByName(upserts, True)
                )


def replace_rows_by_key(
    warehouse: Warehouse, table: Table, keys: DataFrame, key: str, df: DataFrame
) -> None:
    """Atomically delete all existing rows that match ``keys`` and insert ``df``."""
    with warehouse.atomically():
        if warehouse.has_rows(table):
            folder_rows, _ = warehouse.take_out(
                table, filter_by_keys(warehouse.read_located(table), keys, key)
            )
            df = folder_rows.join(keys, key, "left_anti").unionByName(
                df, allowMissingColumns=True
            )
        warehouse.append(table, df)


def upsert_repositories(warehouse: Warehouse, fetches: DataFrame) -> DataFrame:
    """Upsert fetched repositories and return the table with each row's ``change_kind``."""
    return _upsert_dimension(warehouse, REPOSITORIES, fetches, "repo_id")


def upsert_users(warehouse: Warehouse, fetches: DataFrame) -> DataFrame:
    """Upsert fetched users and return the table with each row's ``change_kind``."""
    return _upsert_dimension(warehouse, USERS, fetches, "user_id")


def _upsert_dimension(
    warehouse: Warehouse, table: Table, fetches: DataFrame, key: str
) -> DataFrame:
    before = warehouse.read(table)
    if table.day not in before.columns:
        warehouse.replace(
            table, before
        )  # Migrate a table that predates date partitioning.
    upsert(warehouse, table, fetches, key, FETCH_VERSION)
    return with_change_type(warehouse.read(table).drop(table.day), before, fetches, key)
