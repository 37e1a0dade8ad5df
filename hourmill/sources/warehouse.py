"""Day-partitioned Parquet tables with atomic multi-table commits.

Spark's overwrite modes delete before they rename, so an interrupted job can lose rows, and a job
that appends to a table and then to its ledger can complete only one of the two writes. Here every
write goes to a new folder, and a small manifest lists the folders that make up each table::

    <warehouse>/events/write=<id>/event_date=2026-03-08/part-*.parquet
    <warehouse>/_listings/0000000007.json

Changes become visible when the next manifest is committed. A job that fails earlier has no effect.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import MAXYEAR, MINYEAR, date
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hourmill.functions.times import utc_date
from hourmill.schemas import DATE, STRING, extend_schema
from hourmill.session import limit_listing_parallelism, parallel_writing
from hourmill.sources.folders import (
    Folder,
    UniqueFolder,
    escape_glob,
    generate_unique_name,
)
from hourmill.sources.literals import create_empty_df

FOLDER_COLUMN = "_folder"

_WRITE_PREFIX = "write="
_NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class Table:
    """A table's name, schema and storage layout.

    Attributes:
        name: A plain SQL identifier.
        columns: The declared schema. If None, it is taken from the first write.
        day: The date column that partitions the table.
        day_of: The timestamp column whose UTC date populates ``day``. If None, the input
            provides ``day`` directly.
        cluster_by: The sort order within files, which lets Parquet skip row groups.
    """

    name: str
    columns: StructType | None = None
    day: str | None = None
    day_of: str | None = None
    cluster_by: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        if not (
            self.name.isidentifier() and self.name.isascii() and self.name[0] != "_"
        ):
            raise ValueError(f"{self.name!r} is no table name")

    def with_day(self, df: DataFrame) -> DataFrame:
        """Populate the partition column, using null for dates outside the years 1 to 9999."""
        if not self.day:
            return df
        day = utc_date(self.day_of) if self.day_of else F.col(self.day)
        return df.withColumn(
            self.day, F.when(F.year(day).between(MINYEAR, MAXYEAR), day)
        )

    def days_in(self, df: DataFrame) -> set[date | None]:
        """Collect the distinct partition dates. The valid date range bounds the result size."""
        has_partition_col = self.day_of and self.day in df.columns
        dated_df = df if has_partition_col else self.with_day(df)
        return {row[0] for row in dated_df.select(self.day).distinct().collect()}


class ConcurrentModificationError(RuntimeError):
    """Another job modified the same table concurrently. Nothing was committed."""


class Warehouse:
    """The tables under one root folder. Use one instance per job and one writer per table."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.folder = Folder(spark, path)
        self._listings = Folder(spark, self.folder.path_of("_listings"))
        self._last_seen = 0
        self._draft: dict[str, dict] | None = None
        self._written: dict[str, UniqueFolder] = {}

    def tables(self) -> list[Table]:
        """List the existing tables with their stored layouts."""
        entries = sorted(self._listing()["tables"].items())
        return [
            Table(name, None, entry["day"], entry["day_of"], tuple(entry["cluster_by"]))
            for name, entry in entries
        ]

    def has_rows(self, table: Table) -> bool:
        """Return whether the table has any data folders."""
        return bool(self._folders(table))

    def folders(self, table: Table) -> set[str]:
        """Return the table's current data folders. Each folder is immutable."""
        return set(self._folders(table))

    def days(self, table: Table, min_writes: int = 1) -> set[date | None]:
        """Return the dates of partitions that hold data from at least ``min_writes`` writes."""
        write_counts = Counter(map(_parse_partition_date, self._folders(table)))
        return {day for day, count in write_counts.items() if count >= min_writes}

    def schema(self, table: Table) -> StructType | None:
        """Return the stored schema, or the declared schema if the table does not exist yet."""
        if entry := self._listing()["tables"].get(table.name):
            return StructType.fromJson(entry["schema"])
        if table.columns and table.day_of:
            return extend_schema(table.columns, **{table.day: DATE})
        return table.columns

    def read(
        self, table: Table, days: Iterable[date | None] | None = None
    ) -> DataFrame:
        """Read a snapshot of a table or of selected partitions, isolated from later changes.

        A declared table that does not exist yet reads as empty.
        """
        return self.read_located(table, days).drop(FOLDER_COLUMN)

    def read_located(
        self, table: Table, days: Iterable[date | None] | None = None
    ) -> DataFrame:
        """Like :meth:`read`, but include each row's source folder in ``FOLDER_COLUMN``."""
        with self.atomically():
            return self._scan(table, self._folders(table, days))

    def read_changes(
        self, table: Table, since: set[str]
    ) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Return the rows removed, added and unchanged since a :meth:`folders` snapshot.

        A row that was rewritten to another folder appears as both removed and added.
        """
        with self.atomically():
            current = self.folders(table)
            return tuple(
                self._scan(table, sorted(folders)).drop(FOLDER_COLUMN)
                for folders in (since - current, current - since, current & since)
            )

    def read_together(
        self, tables: Sequence[Table], days: set | None = None
    ) -> DataFrame:
        """Read one or more tables with the same schema in one scan, minus the partition column."""
        with self.atomically():
            folders = [
                folder for table in tables for folder in self._folders(table, days)
            ]
            df = self._scan(tables[0], folders, recursiveFileLookup=True)
        return df.drop(FOLDER_COLUMN, tables[0].day)

    def register_views(self) -> None:
        """Register each table's current snapshot as a temporary view of the same name."""
        for table in self.tables():
            self.read(table).createOrReplaceTempView(table.name)

    def append(
        self, table: Table, df: DataFrame, regroup: bool = True
    ) -> set[date | None]:
        """Append rows, creating the table if needed, and return the partition dates written.

        Columns outside the table's schema are dropped, and missing columns are filled with nulls.

        Args:
            regroup: Rebalance by day, which avoids small files while still splitting a large
                partition across tasks. Unnecessary if each task already holds only a day or two.
        """
        with self.atomically():
            df = table.with_day(df)
            schema = self.schema(table) or df.schema.toNullable()
            new_folders = self._write(table, _conform_to_schema(df, schema), regroup)
            self._set(table, schema, self._folders(table) + new_folders)
        return {_parse_partition_date(folder) for folder in new_folders}

    def append_and_count(self, table: Table, df: DataFrame) -> int:
        """Like :meth:`append`, but return the row count without recomputing the DataFrame."""
        # Count after the shuffle so that task retries do not double-count rows.
        rebalanced_df = (
            table.with_day(df).hint("rebalance", table.day) if table.day else df
        )
        metrics = Observation()
        self.append(
            table,
            rebalanced_df.observe(metrics, F.count("*").alias("rows")),
            regroup=False,
        )
        return metrics.get["rows"]

    def append_each(
        self, tables: Sequence[Table], df: DataFrame, index_col: str
    ) -> None:
        """Append each row to ``tables[row[index_col]]`` in a single write.

        All tables must share the same day-partitioned layout.
        """
        layout = tables[0]
        staging = UniqueFolder(self.spark, self.folder.path, "_incoming-")
        keys = index_col, layout.day
        rebalanced_df = layout.with_day(df).hint("rebalance", *keys)
        writer = rebalanced_df.sortWithinPartitions(
            *keys, *layout.cluster_by
        ).write.partitionBy(*keys)
        with self.atomically(), parallel_writing(self.spark):
            writer.parquet(staging.path)
            for staged_dir in staging.names():
                table = tables[int(staged_dir.partition("=")[2])]
                write_dir = f"{table.name}/{_WRITE_PREFIX}{generate_unique_name()}"
                self.folder.take(staging.path_of(staged_dir), write_dir)
                self._set(
                    table,
                    self.schema(table),
                    self._folders(table) + self._day_folders(write_dir),
                )
        staging.remove()

    def take_out(
        self, table: Table, matched_df: DataFrame
    ) -> tuple[DataFrame, set[date | None]]:
        """Remove the folders containing the given :meth:`read_located` rows from the manifest.

        Returns all rows in those folders and their partition dates. The caller must re-append the
        rows it wants to retain within the same :meth:`atomically` block.
        """
        affected = {
            row[0] for row in matched_df.select(FOLDER_COLUMN).distinct().collect()
        }
        if affected:
            retained = [
                folder for folder in self._folders(table) if folder not in affected
            ]
            self._set(table, self.schema(table), retained)
        removed_df = self._scan(table, sorted(affected)).drop(FOLDER_COLUMN)
        return removed_df, set(map(_parse_partition_date, affected))

    def replace(self, table: Table, df: DataFrame) -> None:
        """Overwrite a table's data and schema."""
        with self.atomically():
            self.drop(table)
            self.append(table, df)

    def replace_days(
        self, table: Table, days: Iterable[date | None], df: DataFrame
    ) -> set[date | None]:
        """Atomically drop partitions and append rows. Return all affected partition dates."""
        days = set(days)
        with self.atomically():
            self.drop_days(table, days)
            return days | self.append(table, df)

    def drop_days(self, table: Table, days: Iterable[date | None]) -> None:
        """Drop the given partitions without rewriting the others."""
        dropped = set(days)
        with self.atomically():
            if folders := self._folders(table):
                retained = [
                    folder
                    for folder in folders
                    if _parse_partition_date(folder) not in dropped
                ]
                self._set(table, self.schema(table), retained)

    def drop(self, table: Table) -> None:
        """Drop a table from the warehouse."""
        with self.atomically():
            self._draft["tables"].pop(table.name, None)

    def add_columns(self, table: Table, columns: StructType) -> None:
        """Add missing columns without rewriting data. They read as null for existing rows."""
        with self.atomically():
            schema = self.schema(table)
            new_fields = [
                field
                for field in columns.toNullable()
                if field.name not in schema.names
            ]
            self._set(
                table, StructType(schema.fields + new_fields), self._folders(table)
            )

    def progress(self, job: str) -> Any:
        """Return a job's progress marker, or None if it has never run."""
        return self._listing()["progress"].get(job)

    def record_progress(self, job: str, value: int | str) -> None:
        """Record a job's progress marker, committed with the enclosing transaction's writes."""
        with self.atomically():
            self._draft["progress"][job] = value

    @contextmanager
    def atomically(self) -> Iterator[None]:
        """Open a transaction that commits on exit and rolls back on error. Blocks may be nested."""
        outer, base = self._draft, self._listing()
        self._draft = pending = {
            section: dict(entries) for section, entries in base.items()
        }
        try:
            yield
        finally:
            self._draft = outer
        if outer:
            outer.update(pending)
        elif pending != base:
            self._publish(base, pending)

    def unused_folders(self) -> list[str]:
        """List unreferenced folders: replaced, dropped, orphaned or still being written."""
        tables = self.folder.names()
        write_dirs = [
            f"{table}/{name}" for table in tables for name in self.folder.names(table)
        ]
        stored_folders = {
            folder
            for write_dir in write_dirs
            if f"/{_WRITE_PREFIX}" in write_dir
            for folder in self._day_folders(write_dir) or [write_dir]
        }
        return sorted(
            map(self.folder.path_of, stored_folders - self._published_folders())
        )

    def old_listings(self) -> list[str]:
        """Return the paths of superseded manifests. Only the latest manifest is ever read."""
        return [self._listings.path_of(name) for name in self._listings.names()[:-1]]

    def remove_own_unused_folders(self) -> None:
        """Delete folders written by this instance that no table references."""
        for folder in self._written.keys() - self._published_folders():
            self._written.pop(folder).remove(self.folder.path_of(folder))

    def _write(self, table: Table, df: DataFrame, regroup: bool) -> list[str]:
        target = UniqueFolder(
            self.spark, self.folder.path_of(table.name), _WRITE_PREFIX
        )
        write_dir = f"{table.name}/{target.name}"
        if table.day:
            rebalanced_df = df.hint("rebalance", table.day) if regroup else df
            clustered_df = rebalanced_df.sortWithinPartitions(
                table.day, *table.cluster_by
            )
            with parallel_writing(self.spark):
                clustered_df.write.partitionBy(table.day).parquet(target.path)
        else:
            clustered_df = (
                df.sortWithinPartitions(*table.cluster_by) if table.cluster_by else df
            )
            clustered_df.write.parquet(target.path)
        folders = self._day_folders(write_dir) if table.day else [write_dir]
        self._written.update(dict.fromkeys(folders, target))
        return folders

    def _day_folders(self, write_dir: str) -> list[str]:
        return [
            f"{write_dir}/{name}"
            for name in self.folder.names(write_dir)
            if "=" in name
        ]

    def _folders(
        self, table: Table, days: Iterable[date | None] | None = None
    ) -> list[str]:
        folders = self._listing()["tables"].get(table.name, {}).get("folders", [])
        if days is None:
            return folders
        requested_days = set(days)
        return [
            folder
            for folder in folders
            if _parse_partition_date(folder) in requested_days
        ]

    def _scan(self, table: Table, folders: list[str], **options: bool) -> DataFrame:
        if (schema := self.schema(table)) is None:
            raise LookupError(f"{self.folder.path} has no table {table.name}")
        output_schema = extend_schema(schema, **{FOLDER_COLUMN: STRING})
        if not folders:
            return create_empty_df(self.spark, output_schema)
        reader = self.spark.read.schema(schema).options(
            **options or {"basePath": self.folder.path_of(table.name)}
        )
        with limit_listing_parallelism(self.spark):
            df = reader.parquet(
                *(escape_glob(self.folder.path_of(folder)) for folder in folders)
            )
        depth = folders[0].count("/") + 1
        relative_path = F.substring_index("_metadata.file_path", "/", -depth - 1)
        folder = F.substring_index(relative_path, "/", depth)
        return _conform_to_schema(df.withColumn(FOLDER_COLUMN, folder), output_schema)

    def _set(self, table: Table, schema: StructType, folders: list[str]) -> None:
        self._draft["tables"][table.name] = {
            "schema": schema.jsonValue(),
            "day": table.day,
            "day_of": table.day_of,
            "cluster_by": list(table.cluster_by),
            "folders": folders,
        }

    def _listing(self) -> dict[str, dict]:
        return self._draft or self._published()[1]

    def _published_folders(self) -> set[str]:
        tables = self._published()[1]["tables"].values()
        return {folder for table in tables for folder in table["folders"]}

    def _published(self) -> tuple[int, dict[str, dict]]:
        """Return the latest version and manifest, probing forward from the last known version."""
        version = self._last_seen
        if not self._listings.exists(_format_manifest_name(version)):
            version = int(
                (self._listings.last_name("*.json") or "0").removesuffix(".json")
            )
        while self._listings.exists(_format_manifest_name(version + 1)):
            version += 1
        self._last_seen = version
        if not version:
            return 0, {"tables": {}, "progress": {}}
        return version, json.loads(
            self._listings.read_text(_format_manifest_name(version))
        )

    def _publish(self, base: dict[str, dict], pending: dict[str, dict]) -> None:
        while True:
            version, latest = self._published()
            merged = {
                key: _rebase_changes(base[key], pending[key], latest[key])
                for key in latest
            }
            if self._listings.create_file(
                _format_manifest_name(version + 1), json.dumps(merged).encode()
            ):
                return


def _format_manifest_name(version: int) -> str:
    return f"{version:010d}.json"


def _conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Like ``DataFrame.to``, but avoid rebuilding nested columns whose types already match."""
    dtypes = dict(df.dtypes)

    def cast_expr(name: str, dtype: str) -> str:
        source = f"`{name}`" if name in dtypes else "NULL"
        return (
            source
            if dtypes.get(name) == dtype
            else f"CAST({source} AS {dtype}) AS `{name}`"
        )

    return df.selectExpr(
        *(cast_expr(field.name, field.dataType.simpleString()) for field in schema)
    )


def _rebase_changes(base: dict, pending: dict, latest: dict) -> dict:
    """Rebase pending changes onto the latest committed state, raising on a write conflict."""
    changed = {name for name in base | pending if base.get(name) != pending.get(name)}
    if conflicts := sorted(
        name for name in changed if latest.get(name) != base.get(name)
    ):
        raise ConcurrentModificationError(f"another job changed {', '.join(conflicts)}")
    retained = {name: entry for name, entry in latest.items() if name not in changed}
    return retained | {name: pending[name] for name in changed & pending.keys()}


def _parse_partition_date(folder: str) -> date | None:
    name = folder.rpartition("/")[2]
    if name.startswith(_WRITE_PREFIX) or name.endswith(_NULL_PARTITION_VALUE):
        return None
    return date.fromisoformat(name.partition("=")[2])
