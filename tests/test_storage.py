"""Tests for folders, input files and warehouse storage."""

from __future__ import annotations

import gzip
import random
from contextlib import ExitStack
from datetime import date
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F

from hourmill.jobs.events import EVENTS
from hourmill.schemas import ARCHIVE_LINE, LONG, STRING, build_struct
from hourmill.session import limit_listing_parallelism
from hourmill.sources.files import (
    iter_file_batches,
    list_files,
    read_lines,
    write_lines,
)
from hourmill.sources.folders import Folder, UniqueFolder, materialize
from hourmill.sources.warehouse import ConcurrentModificationError, Table, Warehouse
from tests.builders import event, make_df, write_file
from tests.comparing import assert_same_rows, ids

NUMBERS_TABLE = Table("numbers", build_struct(id=LONG))


def test_missing_table_reads_as_empty(warehouse):
    assert warehouse.read(EVENTS).columns == [*EVENTS.columns.names, "event_date"]
    assert warehouse.read(EVENTS).count() == 0
    with pytest.raises(LookupError):
        warehouse.read(Table("undeclared"))


def test_warehouse_path_supports_special_characters(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "year=2026" / "a [b] {c}%41"))
    for event_id in "ab":
        warehouse.append(EVENTS, make_df(spark, [event(event_id)]))
    assert ids(warehouse.read(EVENTS)) == ["a", "b"]


def test_transaction_commits_or_rolls_back_atomically(spark, warehouse):
    reader = Warehouse(spark, warehouse.folder.path)
    with pytest.raises(InterruptedError), warehouse.atomically():
        warehouse.append(NUMBERS_TABLE, spark.range(3))
        raise InterruptedError
    with warehouse.atomically():
        warehouse.append(NUMBERS_TABLE, spark.range(2))
        warehouse.record_progress("counting", 2)
        with pytest.raises(InterruptedError), warehouse.atomically():
            warehouse.drop(NUMBERS_TABLE)
            raise InterruptedError
        assert (
            warehouse.read(NUMBERS_TABLE).count(),
            reader.read(NUMBERS_TABLE).count(),
        ) == (2, 0)
    assert (reader.read(NUMBERS_TABLE).count(), reader.progress("counting")) == (2, 2)
    assert len(reader.unused_folders()) == 1


def test_replace_days_does_not_affect_other_partitions_or_existing_readers(
    spark, warehouse
):
    rows = [event("kept"), event("old", "03-02 10:00"), event("timeless", None)]
    warehouse.append(EVENTS, make_df(spark, rows))
    snapshot_df = warehouse.read(EVENTS)
    retained_df = warehouse.read(EVENTS, [date(2026, 3, 1)])
    replacement_df = make_df(spark, [event("new", "03-02 11:00")])
    warehouse.replace_days(EVENTS, [date(2026, 3, 2), None], replacement_df)
    assert ids(warehouse.read(EVENTS)) == ["kept", "new"]
    assert ids(snapshot_df) == ["kept", "old", "timeless"]
    assert set(retained_df.inputFiles()) < set(warehouse.read(EVENTS).inputFiles())


def test_out_of_range_timestamp_is_stored_in_null_partition(spark, warehouse):
    out_of_range_expr = "TIMESTAMP '0001-01-01 00:00:00+01:00' AS created_at"
    assert warehouse.append(EVENTS, spark.range(1).selectExpr(out_of_range_expr)) == {
        None
    }
    assert warehouse.read(EVENTS).where("created_at IS NOT NULL").count() == 1


def test_write_splits_only_large_partitions_across_tasks(spark, warehouse):
    table = Table("skewed", day="day")
    skewed_df = spark.range(0, 400_000, numPartitions=16).selectExpr(
        "IF(id % 1000 = 0, DATE '2026-03-01', NULL) AS day",
        "sha2(string(id), 256) AS text",
    )
    warehouse.append(table, skewed_df)
    assert len(warehouse.read(table, [None]).inputFiles()) > 2
    assert len(warehouse.read(table, [date(2026, 3, 1)]).inputFiles()) == 1


def test_concurrent_writes_conflict_only_on_same_table(spark, warehouse):
    other_writer = Warehouse(spark, warehouse.folder.path)
    with warehouse.atomically():
        warehouse.append(NUMBERS_TABLE, spark.range(1))
        other_writer.append(EVENTS, make_df(spark, [event()]))
    assert [table.name for table in other_writer.tables()] == ["events", "numbers"]
    with pytest.raises(ConcurrentModificationError), warehouse.atomically():
        warehouse.append(NUMBERS_TABLE, spark.range(10))
        other_writer.append(NUMBERS_TABLE, spark.range(2))
    assert warehouse.read(NUMBERS_TABLE).count() == 3


def test_run_removes_only_its_own_unused_folders(spark, warehouse, tmp_path):
    warehouse.append(NUMBERS_TABLE, spark.range(1))
    snapshot_df = warehouse.read(NUMBERS_TABLE)
    later_run = Warehouse(spark, warehouse.folder.path)
    later_run.replace(NUMBERS_TABLE, spark.range(2))
    later_run.replace(NUMBERS_TABLE, spark.range(3))
    write_file(tmp_path / "warehouse" / "notes" / "not a table.txt")
    assert (len(later_run.unused_folders()), len(later_run.old_listings())) == (2, 2)
    later_run.remove_own_unused_folders()
    assert len(later_run.unused_folders()) == 1
    assert (snapshot_df.count(), later_run.read(NUMBERS_TABLE).count()) == (1, 3)


def test_unique_folder_refuses_to_remove_external_paths(spark, tmp_path):
    write_file(tmp_path / "foreign.txt", "kept")
    folder = UniqueFolder(spark, str(tmp_path), "run-")
    for path in (
        str(tmp_path),
        f"{folder.path}/../foreign.txt",
        f"{folder.path}-sibling",
    ):
        with pytest.raises(PermissionError):
            folder.remove(path)
    assert (tmp_path / "foreign.txt").exists()


def test_create_file_does_not_overwrite_existing_file(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    assert folder.create_file("note", "é".encode())
    assert not folder.create_file("note", b"other")
    assert folder.read_text("note") == "é"


def test_materialize_writes_to_shared_checkpoint_folder(spark):
    materialized_path = materialize(spark.range(3)).inputFiles()[0]
    assert (
        Path(spark.sparkContext.getCheckpointDir()).parent.name
        in Path(materialized_path).parts
    )


def test_read_lines_preserves_file_names_and_content(spark, tmp_path):
    root = tmp_path / "odd [folder]"
    files = {"a.gz": ["1", "", "2\r"], "deep/er/b c+d%41[e].txt": ["é\u2028"]}
    for name, lines in files.items():
        write_file(root / name, *lines)
    write_file(root / "_unfinished" / "c.gz", "hidden")
    expected = [(name, line) for name, lines in files.items() for line in lines]
    assert_same_rows(read_lines(spark, str(root)).drop("line_id"), expected)


def make_archive_lines_df(spark, *file_names: str):
    rows = [{"line_id": 1, "file_name": name, "raw_line": "x"} for name in file_names]
    return make_df(spark, rows, ARCHIVE_LINE)


def test_lines_round_trip_with_special_file_names(spark, tmp_path):
    names = [
        "é😀.gz",
        "a\nb\t",
        "",
        " ",
        "/..",
        "_a",
        "a._COPYING_",
        "__HIVE_DEFAULT_PARTITION__",
    ]
    write_lines(
        make_archive_lines_df(spark, *names), "file_name", str(tmp_path / "files")
    )
    lines_df = read_lines(spark, str(tmp_path / "files")).drop("line_id")
    assert_same_rows(lines_df, [(name, "x") for name in names])


def test_write_lines_fails_when_file_name_is_too_long(spark, tmp_path):
    with pytest.raises(Py4JJavaError, match="TASK_WRITE_FAILED"):
        write_lines(
            make_archive_lines_df(spark, "long" * 100),
            "file_name",
            str(tmp_path / "files"),
        )


def test_batches_cover_all_unprocessed_files(spark, tmp_path):
    for name in "abcdef":
        write_file(tmp_path / name, name)
    folder = Folder(spark, str(tmp_path))
    processed_df = make_df(spark, [{"file_name": "c"}], build_struct(file_name=STRING))
    batches = list(
        iter_file_batches(folder, list_files(folder), processed_df, files_per_batch=2)
    )
    assert [len(batch.files) for batch in batches] == [2, 2, 1]
    assert sorted(file.file_name for batch in batches for file in batch.files) == list(
        "abdef"
    )


def test_large_gzip_file_is_repartitioned_across_tasks(spark, tmp_path):
    write_file(tmp_path / "large.gz", *(str(n**9 % 10**40) for n in range(200_000)))
    lines_df = read_lines(spark, str(tmp_path))
    partition_counts = (
        lines_df.groupBy(F.spark_partition_id()).agg(F.count("raw_line")).collect()
    )
    assert len(partition_counts) > 2
    assert sum(count for _, count in partition_counts) == 200_000


def test_read_lines_skips_shuffle_when_evenly_sized_files_outnumber_cores(
    spark, tmp_path, capsys
):
    content = gzip.compress(random.Random(0).randbytes(1 << 20).hex().encode(), 1)
    for i in range(spark.sparkContext.defaultParallelism + 1):
        (tmp_path / f"{i}.gz").write_bytes(content)
    read_lines(spark, str(tmp_path)).explain()
    assert "Exchange" not in capsys.readouterr().out


def test_listing_parallelism_is_restored_after_last_overlapping_context_exits(spark):
    key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    with ExitStack() as stack:
        with limit_listing_parallelism(spark):
            stack.enter_context(limit_listing_parallelism(spark))
        assert spark.conf.get(key, None) is not None
    assert spark.conf.get(key, None) is None
