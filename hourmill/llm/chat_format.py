"""Format conversations as training texts with a loss mask, and parse them back into turns."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hourmill.llm.expressions import let, null_to_empty
from hourmill.llm.reply_trees import BRANCH_COLUMNS, ReplyTrees


@dataclass(frozen=True)
class ChatTemplate:
    """Chat format: ``begin``, then ``role_mark``, role, ``text_mark``, text, ``end`` per turn.

    These control tokens and the ``reserved`` tokens are escaped inside a role or text by inserting
    a backslash after their first character. Already escaped tokens get one more backslash. All
    other text is unchanged.
    """

    begin: str = "<s>"
    role_mark: str = "<|role|>"
    text_mark: str = "<|text|>"
    end: str = "</s>"
    reserved: tuple[str, ...] = ("[INST]", "[/INST]", "<unk>")
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        first_chars = {token[:1] for token in self._controls}
        suffixes = [token[1:] for token in self._controls]
        if (
            not all(suffixes)
            or "\\" in "".join(self._controls)
            or first_chars & set("".join(suffixes))
        ):
            raise ValueError(
                "control strings must not overlap, be one character or have backslashes"
            )

    @property
    def _controls(self) -> tuple[str, ...]:
        return (self.begin, self.role_mark, self.text_mark, self.end, *self.reserved)

    def escape(self, text: Column) -> Column:
        """Escape all control tokens in the text."""
        return F.regexp_replace(text, self._openers(r"\\*+"), r"$0\\")

    def unescape(self, text: Column) -> Column:
        """Reverse :meth:`escape` to restore the original text."""
        return F.regexp_replace(text, "(" + self._openers(r"\\++") + r")\\", "$1")

    def read_turns(self, formatted: Column) -> Column:
        """Parse a formatted conversation into an array of (``role``, ``text``) structs."""

        def parse_turn(turn: Column) -> Column:
            role = F.substring_index(turn, self.text_mark, 1)
            text = F.substring_index(
                F.substring_index(turn, self.text_mark, -1), self.end, 1
            )
            return F.struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        parts = F.split(formatted, re.escape(self.role_mark))
        return F.transform(F.filter(parts, lambda _, index: index > 0), parse_turn)

    def read_masked(self, formatted: Column, mask: Column) -> Column:
        """Extract and unescape the text of each span in a loss mask."""

        def extract_span(content: Column, span: Column) -> Column:
            return self.unescape(
                F.substring(content, span.start + 1, span.size).cast("string")
            )

        return let(
            formatted.cast("binary"),
            lambda content: F.transform(mask, lambda span: extract_span(content, span)),
        )

    def _openers(self, escape_pattern: str) -> str:
        """Build a regex for the first character of control tokens escaped by ``escape_pattern``."""
        return "|".join(
            f"{re.escape(token[0])}(?={escape_pattern}{re.escape(token[1:])})"
            for token in self._controls
        )


def format_conversations(
    messages: DataFrame,
    per_conversation: int = 1,
    template: ChatTemplate = ChatTemplate(),
) -> DataFrame:
    """Format the top-ranked branches of each tree in :class:`ReplyTrees`, one row per branch.

    The output has ``conv_id``, ``leaf_id``, ``rank``, ``score``, the ``formatted`` text and its
    ``loss_mask``: the zero-based ``start`` and ``size``, in UTF-8 bytes, of each text to train on.

    Null roles and texts are treated as empty, and texts are never truncated. A path's turns are
    only collected to build its output row. See :class:`ReplyTrees` for the handling of null ids and
    scores, ties, duplicate rows, empty input and extra columns.
    """
    role, text = (template.escape(null_to_empty(name)) for name in ("role", "text"))
    header = F.concat(F.lit(template.role_mark), role, F.lit(template.text_mark))
    turns = (
        ReplyTrees(messages)
        .best_paths(per_conversation)
        .select(
            *BRANCH_COLUMNS,
            "position",
            F.col("role").isin(*template.trained_roles).alias("trained"),
            header.alias("header"),
            text.alias("body"),
        )
    )
    body_size = F.octet_length("body")
    end_size = len(template.end.encode())
    window = Window.partitionBy(*BRANCH_COLUMNS).orderBy("position")
    turn_end = F.sum(F.octet_length("header") + body_size + end_size).over(
        window
    ) + len(template.begin.encode())
    span = F.struct(
        (turn_end - end_size - body_size).alias("start"),
        body_size.cast("long").alias("size"),
    )
    turn = F.struct(
        "position", F.concat("header", "body", F.lit(template.end)).alias("content")
    )
    joined_turns = F.array_join(F.sort_array(F.collect_list(turn))["content"], "")
    return (
        turns.withColumn("span", F.when(F.col("trained"), span))
        .groupBy(*BRANCH_COLUMNS)
        .agg(
            F.concat(F.lit(template.begin), joined_turns).alias("formatted"),
            F.sort_array(F.collect_list("span")).alias("loss_mask"),
        )
    )


def summarise_formatted_conversations(
    conversations: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Compute counts and checksums of formatted conversations to validate against the source."""
    formatted = F.col("formatted")
    parsed = conversations.select(
        "conv_id",
        template.read_turns(formatted).alias("turns"),
        F.array_join(template.read_masked(formatted, F.col("loss_mask")), "").alias(
            "trained"
        ),
        F.length(formatted).cast("long").alias("formatted_chars"),
    )
    lines = F.transform(
        "turns", lambda turn: F.concat_ws("\n", turn.role, turn.text, F.lit(""))
    )
    return parsed.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        "formatted_chars",
    )
