"""Test that growing tables are not broadcast and small files use few tasks. Data is synthetic."""

from __future__ import annotations

import time
from pathlib import Path

import pytest

from hourmill.jobs import discussions
from hourmill.operators import trees
from hourmill.operators.joins import filter_by_keys
from hourmill.queries.defaults import create_snapshot_folder
from hourmill.schemas import ARCHIVE_LINE, NEWS_ITEM, NEWS_SNAPSHOT
from hourmill.sources.files import (
    iter_file_batches,
    list_files,
    watch_files,
    write_documents,
)
from hourmill.sources.folders import Folder, materialize
from hourmill.streaming.runner import start_stream
from tests.builders import (
    parse_utc,
    make_df,
    make_news_item,
    make_snapshot,
    write_file,
    write_parquet,
)
from tests.comparing import assert_same_rows


def read_batch_documents(spark, path):
    folder = Folder(spark, str(path))
    (batch,) = iter_file_batches(folder, list_files(folder))
    return batch.documents()


def test_comment_hierarchy_is_resolved_without_broadcast(
    spark, warehouse, monkeypatch, capsys
):
    def wrap_with_explain(write_fn):
        def wrapper(*args):
            args[-1].explain()
            return write_fn(*args)

        return wrapper

    monkeypatch.setattr(trees, "materialize", wrap_with_explain(materialize))
    monkeypatch.setattr(warehouse, "append", wrap_with_explain(warehouse.append))
    items = [
        make_news_item(1, "story"),
        make_news_item(2, parent_id=1),
        make_news_item(3, parent_id=2),
    ]
    site = discussions.SiteConfig()
    discussions.import_items(
        warehouse, make_df(spark, items, NEWS_ITEM), site, parse_utc("03-11 01:00")
    )
    plans = capsys.readouterr().out
    assert "Join" in plans
    assert "Broadcast" not in plans
    hierarchy_df = warehouse.read(site.comments).select(
        "comment_id", "story_id", "depth"
    )
    assert_same_rows(hierarchy_df, [(2, 1, 1), (3, 1, 2)])


def test_filter_by_keys_broadcasts_only_bloom_filter_for_large_key_set(spark, capsys):
    matched_df = filter_by_keys(spark.range(60_000), spark.range(0, 90_000, 3), "id")
    matched_df.explain()
    assert capsys.readouterr().out.count("BroadcastExchange") == 1
    assert_same_rows(matched_df, [[key] for key in range(0, 60_000, 3)])


def test_stream_limits_file_listing_to_one_task_per_core_until_termination(
    spark, warehouse, tmp_path
):
    cores = spark.sparkContext.defaultParallelism
    tracker = spark.sparkContext.statusTracker()
    for i in range(cores + 40):
        write_file(tmp_path / f"landing/{i}/a.json", "{}")
    new_files_df = watch_files(Folder(spark, str(tmp_path / "landing")))
    query = start_stream(warehouse, "listing", new_files_df, lambda *_: None)
    query.awaitTermination()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(query.runId))
    task_counts = {
        tracker.getStageInfo(stage_id).numTasks
        for job in jobs
        for stage_id in job.stageIds
    }
    assert task_counts == {cores}

    deadline = time.monotonic() + 30
    while spark.conf.get(
        "spark.sql.sources.parallelPartitionDiscovery.parallelism", None
    ):
        assert time.monotonic() < deadline
        time.sleep(0.05)


def test_small_documents_are_packed_into_one_partition_per_core(
    spark, tmp_path, configure
):
    configure("spark.sql.files.maxPartitionBytes", "4m")
    cores = spark.sparkContext.defaultParallelism
    for i in range(3 * cores):
        write_file(tmp_path / f"{i}.json", "{}")
    documents_df = read_batch_documents(spark, tmp_path)
    assert (documents_df.rdd.getNumPartitions(), documents_df.count()) == (
        cores,
        3 * cores,
    )


def test_snapshots_are_written_in_flat_layout(spark, tmp_path):
    rows = [{"file_name": "a.json", "raw_json": make_snapshot()}]
    write_parquet(tmp_path / "news_snapshots.parquet", rows, NEWS_SNAPSHOT)
    path = create_snapshot_folder(spark, str(tmp_path)).path_of("a.json")
    assert Path(path.removeprefix("file:")).read_text() == f"{make_snapshot()}\n"


@pytest.mark.parametrize("is_mounted", [True, False])
def test_document_names_and_content_round_trip_on_any_file_system(
    spark, tmp_path, is_mounted
):
    mount_link_key = "fs.viewfs.mounttable.documents.link./in"
    spark._jsc.hadoopConfiguration().set(mount_link_key, tmp_path.as_uri())
    path = f"{tmp_path}/a b%41" if is_mounted else "viewfs://documents/in/files"
    names = [
        "a.json",
        "A.json",
        "_a.json",
        ".json",
        "../a.json",
        "b/a.json",
        "é.json",
        "a.json.gz",
    ]
    lines = [(name, 0, "{\n😀}") for name in names]
    lines += [
        ("b.json", 3, "]"),
        ("b.json", 1, "["),
        ("b.json", 2, None),
        ("empty.json", 0, ""),
    ]
    rows = (
        dict(zip(("file_name", "line_id", "raw_line"), line, strict=True))
        for line in lines
    )
    write_documents(make_df(spark, rows, ARCHIVE_LINE), "file_name", path)
    expected = dict.fromkeys(names, "{\n😀}\n") | {
        "b.json": "[\n\n]\n",
        "empty.json": "\n",
    }
    assert_same_rows(read_batch_documents(spark, path), list(expected.items()))
