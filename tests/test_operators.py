"""Tests for the generic operators against plain Python results, on data with one hot key."""

from __future__ import annotations

import random
from collections import Counter
from itertools import accumulate, groupby

import pytest
from pyspark.sql import functions as F

from hourmill.operators import trees
from hourmill.operators.joins import salted_left_join
from hourmill.operators.ranking import desc_with_tie_breakers, latest_per_key, top_n
from hourmill.operators.sequences import with_lag, with_running_total
from hourmill.operators.trees import propagate_root_label
from hourmill.schemas import LONG, build_struct
from hourmill.sources.folders import materialize
from tests.builders import make_df
from tests.comparing import assert_same_rows


@pytest.fixture(autouse=True)
def as_if_large(configure):
    """Disable automatic broadcast joins and partition coalescing to simulate large inputs."""
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")


def numbers(spark, column_names: str, rows):
    columns = column_names.split()
    records = (dict(zip(columns, row, strict=True)) for row in rows)
    return make_df(spark, records, build_struct(**dict.fromkeys(columns, LONG)))


def nulls_first(row):
    return [(value is not None, value) for value in row]


def get_max_task_share(df) -> float:
    """Return the largest fraction of rows produced by a single task in the final stage."""
    rows_per_task = Counter(
        row[0] for row in df.select(F.spark_partition_id(), "*").collect()
    )
    return max(rows_per_task.values()) / rows_per_task.total()


def test_latest_per_key_keeps_entire_row_and_treats_null_as_oldest(spark):
    versions = [(1, None, 9), (1, 2, None), (1, 1, 8), (2, None, 7)]
    df = numbers(spark, "key version value", versions)
    assert_same_rows(
        latest_per_key(df, "key", ["version"]), [(1, 2, None), (2, None, 7)]
    )


def test_top_n_breaks_ties_and_sorts_nulls_last(spark):
    df = numbers(spark, "score id", [(None, 1), (5, None), (5, 3), (9, 4)])
    assert_same_rows(
        top_n(df, desc_with_tie_breakers("score", "id"), 3),
        [(1, 9, 4), (2, 5, 3), (3, 5, None)],
    )


def test_lag_carries_across_partitions(spark):
    rng = random.Random(2)
    rows = [
        (rng.choice([1, 1, 1, None, n % 20]), rng.choice([None, 5, n % 97]), n % 3)
        for n in range(900)
    ]
    expected = []
    for _, group_rows in groupby(sorted(rows, key=nulls_first), key=lambda row: row[0]):
        previous = None
        for row in group_rows:
            expected.append((*row, previous))
            previous = row[1]
    df = numbers(spark, "actor time id", rows)
    assert_same_rows(with_lag(df, "previous", "time", ["actor"], ["id"]), expected)


@pytest.mark.parametrize("group", [[], ["key"]])
def test_running_total_carries_across_partitions(spark, group):
    rows = sorted((max(0, n % 9 - 5), n, n % 7 - 3) for n in range(500))
    expected = []
    for _, group_rows in groupby(rows, key=lambda row: row[: len(group)]):
        group_rows = list(group_rows)
        totals = accumulate(row[2] for row in group_rows)
        expected += [
            (*row, total) for row, total in zip(group_rows, totals, strict=True)
        ]
    df = numbers(spark, "key place amount", rows)
    order_by = [F.asc("key"), F.asc("place")]
    assert_same_rows(
        with_running_total(df, "total", F.col("amount"), group, order_by), expected
    )


def test_lag_distributes_identical_rows_across_tasks(spark):
    duplicates_df = spark.range(0, 8000, numPartitions=16).selectExpr(
        "1 AS actor", "5 AS time"
    )
    lagged_df = with_lag(duplicates_df, "previous", "time", ["actor"])
    assert_same_rows(lagged_df, [(1, 5, None)] + [(1, 5, 5)] * 7999)
    assert get_max_task_share(lagged_df) < 0.3


@pytest.mark.parametrize("hot_key", [1, None])
def test_salted_join_distributes_hot_key_and_keeps_each_fact_row_once(spark, hot_key):
    is_hot = F.col("id") % 10 > 0
    fact_df = spark.range(0, 4000, numPartitions=16).withColumn(
        "key", F.when(is_hot, F.lit(hot_key)).otherwise(F.col("id"))
    )
    dimension_df = numbers(spark, "key double", [(key, 2 * key) for key in range(1000)])
    keys = [hot_key if n % 10 else n for n in range(4000)]
    expected = [
        (n, key, 2 * key if key in range(1000) else None) for n, key in enumerate(keys)
    ]
    joined_df = salted_left_join(fact_df, dimension_df, "key")
    assert_same_rows(joined_df, expected)
    assert get_max_task_share(joined_df) < 0.5


def test_root_label_propagates_to_any_depth_and_is_null_for_cycles(spark):
    rng = random.Random(3)
    parents = {n: n - 1 if n else None for n in range(300)}
    parents |= {n: rng.choice([None, 7, 7, rng.randrange(n)]) for n in range(300, 600)}
    parents |= {600: 600, 601: 602, 602: 601, 603: 602}
    parents |= {n: 700 + (n - 699) % 50 for n in range(700, 750)}

    def find_root_label_and_depth(node: int) -> tuple:
        for depth in range(len(parents)):
            if parents[node] is None:
                return -node, depth
            node = parents[node]
        return None, None

    nodes_df = numbers(
        spark, "id parent label", [(n, parent, -n) for n, parent in parents.items()]
    )
    expected = [
        (n, parent, *find_root_label_and_depth(n)) for n, parent in parents.items()
    ]
    assert_same_rows(propagate_root_label(nodes_df, "id", "parent", "label"), expected)


def test_high_fanout_ancestor_triggers_skew_join(spark, configure, monkeypatch, capsys):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "8k")
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "8k")

    def explain_and_materialize(df):
        df.collect()
        df.explain()
        return materialize(df)

    monkeypatch.setattr(trees, "materialize", explain_and_materialize)
    star_graph_df = spark.range(20_000).selectExpr(
        "id", "IF(id > 0, 0L, NULL) AS parent", "id AS label"
    )
    assert (
        propagate_root_label(star_graph_df, "id", "parent", "label")
        .where("depth = 1")
        .count()
        == 19_999
    )
    assert "skew=true" in capsys.readouterr().out
