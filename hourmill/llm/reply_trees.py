"""Extract root-to-leaf paths from reply trees and rank them by score.

Each message has a ``conv_id``, a ``message_id`` scoped to that conversation, a ``parent_id``, a
``role``, a ``text`` and a ``score``. Traversal uses binary lifting: each self-join doubles the
ancestor distance, so a tree of depth d needs log2(d) joins. The resulting jump tables resolve each
leaf to its root, and only the selected paths are expanded into individual messages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hourmill.llm.scratch import MaterializedDataFrame

BRANCH_COLUMNS = ["conv_id", "leaf_id", "rank", "score"]


def turns_to_reply_chains(turns_df: DataFrame) -> DataFrame:
    """Convert turns into linear reply trees in which each message replies to the previous one.

    Expects ``conv_id``, ``turn``, ``role`` and ``text``. All rows are preserved, including
    duplicates. Ties on ``turn`` are broken by role and then text, with nulls last.
    """
    sort_keys = (F.asc_nulls_last(name) for name in ("turn", "role", "text"))
    row_number = (
        F.row_number()
        .over(Window.partitionBy("conv_id").orderBy(*sort_keys))
        .cast("long")
    )
    return turns_df.select(
        "conv_id", "role", "text", row_number.alias("message_id")
    ).withColumns(
        {"parent_id": F.nullif(F.col("message_id") - 1, F.lit(0)), "score": F.lit(0.0)}
    )


class ReplyTrees:
    """Messages with jump tables that map each one to its ancestors at power-of-two distances.

    A message whose parent is null or missing from the input is a root. Paths exclude messages with
    a null ``message_id`` and those whose ancestry contains a cycle. A null ``conv_id`` is treated
    as a regular id, and a null score as 0. Rows with the same ids are deduplicated, keeping the
    highest score. Empty input produces no paths. Other columns are ignored.
    """

    def __init__(self, messages_df: DataFrame) -> None:
        version = F.struct(
            F.col("score").cast("double").alias("score"), "parent_id", "role", "text"
        )
        self._messages = MaterializedDataFrame(
            messages_df.where(F.col("message_id").isNotNull())
            .groupBy("conv_id", "message_id")
            .agg(F.max(version).alias("version"))
            .select(
                # Wrapping the ids in a struct makes the join keys null-safe.
                F.struct("conv_id", F.col("message_id").alias("id")).alias("node"),
                F.struct("conv_id", F.col("version.parent_id").alias("id")).alias(
                    "above"
                ),
                F.coalesce("version.score", F.lit(0.0)).alias("gain"),
                "version.role",
                "version.text",
            )
        ).rows
        self._jumps: list[DataFrame] = []
        replies_df = self._messages.where(F.col("above.id").isNotNull()).select(
            "node", "above", "gain"
        )
        jump_df = replies_df.join(
            self._messages.select(F.col("node").alias("above")), "above", "semi"
        )
        # Each doubling shrinks the table until it is empty or holds only cycles and their descendants.
        previous_count = None
        while (
            count := (jump_df := MaterializedDataFrame(jump_df).rows).count()
        ) not in (0, previous_count):
            self._jumps.append(jump_df)
            jump_df = _double_jump(jump_df)
            previous_count = count

    def branches(self) -> DataFrame:
        """Return each path's root, leaf, ``n_turns``, mean ``score`` and per-conversation ``rank``.

        Ties on score are broken by the longer path, then the smaller leaf id.
        """
        parents_df = self._messages.select(F.col("above").alias("node")).distinct()
        paths_df = self._messages.join(parents_df, "node", "anti").select(
            "node",
            F.col("node").alias("leaf"),
            F.lit(1).alias("n_turns"),
            F.lit(0.0).alias("total"),
        )
        for distance, jump_df in self._longest_first():
            paths_df = paths_df.join(jump_df, "node", "left").select(
                F.coalesce("above", "node").alias("node"),
                "leaf",
                (F.col("n_turns") + F.nvl2("above", F.lit(distance), F.lit(0))).alias(
                    "n_turns"
                ),
                (F.col("total") + F.coalesce("gain", F.lit(0.0))).alias("total"),
            )
        if self._jumps:
            paths_df = paths_df.join(self._jumps[0], "node", "anti")
        rank_window = Window.partitionBy("conv_id").orderBy(
            F.desc("score"), F.desc("n_turns"), "leaf_id"
        )
        return (
            paths_df.join(self._messages, "node")
            .select(
                "leaf.conv_id",
                F.col("node.id").alias("root_id"),
                F.col("leaf.id").alias("leaf_id"),
                F.col("n_turns").cast("long"),
                ((F.col("total") + F.col("gain")) / F.col("n_turns")).alias("score"),
            )
            .withColumn("rank", F.row_number().over(rank_window))
        )

    def best_paths(self, per_conversation: int = 1) -> DataFrame:
        """Return one row per turn of each conversation's top-ranked branches.

        Each row has ``BRANCH_COLUMNS``, a zero-based ``position``, ``role`` and ``text``.
        """
        top_branches_df = self.branches().where(F.col("rank") <= per_conversation)
        turns_df = MaterializedDataFrame(top_branches_df).rows.select(
            *BRANCH_COLUMNS,
            F.struct("conv_id", F.col("leaf_id").alias("id")).alias("node"),
            (F.col("n_turns") - 1).alias("position"),
        )
        for distance, jump_df in self._longest_first():
            ancestor = F.struct(
                F.col("above").alias("node"),
                (F.col("position") - distance).alias("position"),
            )
            turns_df = (
                turns_df.join(jump_df, "node", "left")
                .select(
                    *BRANCH_COLUMNS,
                    F.inline(F.array(F.struct("node", "position"), ancestor)),
                )
                .where(F.col("position") >= 0)
            )
        return turns_df.join(self._messages, "node").select(
            *BRANCH_COLUMNS, "position", "role", "text"
        )

    def _longest_first(self) -> list[tuple[int, DataFrame]]:
        return [(1 << level, jump_df) for level, jump_df in enumerate(self._jumps)][
            ::-1
        ]


def _double_jump(jump_df: DataFrame) -> DataFrame:
    """Self-join a jump table to double its ancestor distance.

    ``gain`` sums the scores from the starting message up to, but excluding, the ancestor.
    """
    next_jump_df = jump_df.select("node", "above", "gain").toDF(
        "above", "higher", "more"
    )
    return jump_df.join(next_jump_df, "above").select(
        "node",
        F.col("higher").alias("above"),
        (F.col("gain") + F.col("more")).alias("gain"),
    )
