"""Mix data sources to target weights by sampling fixed-size token blocks.

Each source's documents are concatenated in a seeded order, repeated up to the epoch limit, and the
resulting token stream is split into blocks. Sainte-Lague apportionment decides how many blocks each
source contributes to each training shard. The method is house-monotone (no allocation shrinks as
the total grows), so every shard is balanced, as is every prefix of the shard sequence. A source
contributes its full epochs first, then consecutive blocks of the next epoch from a seeded offset,
which keeps nearly all documents intact.
"""

from __future__ import annotations

import math
import random
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hourmill.llm.apportionment import allocate_capped_shares, apportion_sainte_lague
from hourmill.llm.expressions import (
    WHITESPACE_PATTERN,
    WORD_PATTERN,
    array_sum,
    let,
    word_count,
)
from hourmill.llm.scratch import MaterializedDataFrame

_PLAN_SCHEMA = (
    "source string, source_size long, target double, block_size long, line long, "
    "complete long, partial long, shift long, quotas array<long>"
)
# The block size is chosen so that an average source contributes about this many blocks.
_BLOCKS_PER_SOURCE = 2000


@dataclass(frozen=True)
class MixtureConfig:
    """A mixture of ``budget`` times the corpus size, capped at ``most_epochs`` epochs per source.

    ``weigh`` takes the sources sorted by code point (null last) and returns their weights.
    """

    weigh: Callable[[list[str | None]], Sequence[float]]
    budget: float = 1.0
    most_epochs: float = 1.0
    largest_block: int = 1024
    shards: int = 16
    seed: int = 0


def cycle_weights(*weights: float) -> Callable[[list[str | None]], list[float]]:
    """Return a weighting function that assigns ``weights`` to sources in round-robin order."""
    return lambda sources: [weights[i % len(weights)] for i in range(len(sources))]


def choose_blocks(docs: DataFrame, size: Column, config: MixtureConfig) -> DataFrame:
    """Add ``size``, ``source_size``, the source's ``target``, ``taken`` and ``pieces``.

    A piece is the part of a document inside a selected block. It has a ``shard``, a ``block`` index
    within its source, a zero-based ``start`` and a ``length``. ``taken`` sums those lengths; its
    total per source matches the target to within about one block. Only one row per source is
    collected, and even large sources stay distributed. The result is independent of partitioning.

    A null source is treated as a separate source. A null size counts as 0, so the row is never
    sampled. Long documents span multiple blocks. Duplicate rows and null ids get no special
    handling. Empty input gives empty output. Other columns are kept unless they clash with the
    new names.
    """
    spark = docs.sparkSession
    slice_bits = (8 * int(spark.conf.get("spark.sql.shuffle.partitions"))).bit_length()
    bucketed_df = (
        docs.select(
            F.struct("*").alias("row"),
            F.coalesce(size.cast("long"), F.lit(0)).alias("size"),
        )
        .withColumn("draw", F.xxhash64(F.lit(config.seed), "row.doc_id", "size"))
        .withColumn(
            "slice",
            F.struct("row.source", F.shiftright("draw", 64 - slice_bits).alias("n")),
        )
    )
    slice_totals_df = MaterializedDataFrame(
        bucketed_df.groupBy("slice").agg(F.sum("size").alias("total"))
    ).rows
    source_sizes = dict(
        slice_totals_df.groupBy("slice.source").agg(F.sum("total")).collect()
    )
    plan_df = spark.createDataFrame(
        _build_sampling_plan(source_sizes, config), _PLAN_SCHEMA
    )

    source_window = Window.partitionBy("slice.source").orderBy("slice.n")
    slice_offsets_df = slice_totals_df.select(
        "slice", _exclusive_cumsum("total", source_window).alias("origin")
    )
    slice_offsets_df = MaterializedDataFrame(
        slice_offsets_df.join(
            plan_df, F.col("slice.source").eqNullSafe(F.col("source"))
        )
    ).rows
    slice_window = Window.partitionBy("slice").orderBy("draw")
    doc_offsets_df = bucketed_df.withColumn(
        "offset", _exclusive_cumsum("size", slice_window)
    ).join(slice_offsets_df, "slice")
    doc_offsets_df = doc_offsets_df.withColumn(
        "offset", F.col("origin") + F.col("offset")
    )

    sampled_size = array_sum(F.col("pieces.length"))
    new_cols = ["size", "source_size", "target", "taken", "pieces"]
    passthrough_cols = (
        F.col("row")[name].alias(name)
        for name in docs.columns
        if name.lower() not in new_cols
    )
    return (
        doc_offsets_df.withColumn("pieces", _get_selected_pieces())
        .withColumn("taken", sampled_size)
        .select(*passthrough_cols, *new_cols)
    )


def mix_texts(docs: DataFrame, config: MixtureConfig) -> DataFrame:
    """Build the mixture using words as tokens, with one row per contiguous passage in a shard.

    Each row has the document's columns, with ``text`` sliced to the passage, plus ``shard``, the
    first ``block``, ``first_word`` and ``n_words``. See :func:`choose_blocks` for edge cases.
    """
    nested_df = docs.select(F.struct("*").alias("row"), "doc_id", "source")
    sampled_df = choose_blocks(nested_df, word_count("row.text"), config).where(
        F.col("taken") > 0
    )

    def extract_passage(words: Column, piece: Column) -> Column:
        passage_words = F.slice(
            words, (piece.start + 1).cast("int"), piece.length.cast("int")
        )
        return F.struct(
            F.concat_ws("", passage_words).alias("text"),
            piece.shard.alias("shard"),
            piece.block.alias("block"),
            piece.start.alias("first_word"),
            piece.length.alias("n_words"),
        )

    words_with_whitespace = F.regexp_extract_all(
        "row.text",
        F.lit(f"{WHITESPACE_PATTERN}*+{WORD_PATTERN}{WHITESPACE_PATTERN}*+"),
        0,
    )
    passages = F.aggregate("pieces", F.slice("pieces", 1, 0), _append_piece)
    passage_texts = let(
        words_with_whitespace,
        lambda words: F.transform(
            passages, lambda piece: extract_passage(words, piece)
        ),
    )
    passages_df = sampled_df.select(
        F.col("row").dropFields("text").alias("row"),
        F.explode(passage_texts).alias("cut"),
    )
    new_cols = passages_df.schema["cut"].dataType.names
    passthrough_cols = (
        F.col("row")[name].alias(name)
        for name in docs.columns
        if name.lower() not in new_cols
    )
    return passages_df.select(*passthrough_cols, "cut.*")


def _append_piece(passages: Column, piece: Column) -> Column:
    """Append ``piece``, merging it into the last passage if they are contiguous in one shard."""
    last = F.try_element_at(passages, F.lit(-1))
    n_preceding = F.size(passages) - 1
    is_contiguous = (last.shard == piece.shard) & (
        last.start + last.length == piece.start
    )
    merged = last.withField("length", last.length + piece.length)
    return F.when(
        is_contiguous, F.array_append(F.slice(passages, 1, n_preceding), merged)
    ).otherwise(F.array_append(passages, piece))


def _exclusive_cumsum(col_name: str, window: Window) -> Column:
    return F.sum(col_name).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    ) - F.col(col_name)


def _build_sampling_plan(
    source_sizes: dict[str | None, int], config: MixtureConfig
) -> list[tuple]:
    """Return one ``_PLAN_SCHEMA`` row per source."""
    sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights = [Fraction(weight) for weight in config.weigh(sources)]
    if len(weights) != len(sources) or any(weight < 0 for weight in weights):
        raise ValueError("every source needs a weight that is not negative")
    caps = [Fraction(config.most_epochs) * source_sizes[source] for source in sources]
    targets = allocate_capped_shares(
        Fraction(config.budget) * sum(source_sizes.values()), weights, caps
    )

    ideal_block_size = sum(targets) // (_BLOCKS_PER_SOURCE * max(len(sources), 1))
    block_size = min(max(ideal_block_size, 1), config.largest_block)
    total_blocks = round(sum(targets) / block_size)
    cumulative_blocks = (
        total_blocks * shard // config.shards for shard in range(1, config.shards + 1)
    )
    cumulative_quotas = zip(
        *(apportion_sainte_lague(targets, n_blocks) for n_blocks in cumulative_blocks)
    )

    rows = []
    for source, target, cap, quotas in zip(sources, targets, caps, cumulative_quotas):
        size = source_sizes[source]
        rng = random.Random(f"{config.seed} {source!r}")
        full_epochs = quotas[-1] * block_size // max(size, 1)
        full_epoch_blocks = -(-full_epochs * size // block_size)
        # Sample only from the next epoch's full-size blocks, so that a short block comes last.
        partial_epoch_blocks = max(
            min((full_epochs + 1) * size, math.floor(cap)) // block_size
            - full_epoch_blocks,
            1,
        )
        selection = (
            full_epoch_blocks,
            partial_epoch_blocks,
            rng.randrange(partial_epoch_blocks),
            list(quotas),
        )
        rows.append(
            (source, size, float(target), block_size, math.floor(cap), *selection)
        )
    return rows


def _get_selected_pieces() -> Column:
    """Return the pieces of the document at ``offset`` that fall in selected blocks in any epoch."""
    size = F.col("size")
    block_size = F.col("block_size")
    full_epoch_blocks = F.col("complete")

    def get_epoch_pieces(doc_start: Column) -> Column:
        doc_end = F.least(doc_start + size, F.col("line"))

        def build_piece(block: Column) -> Column:
            relative_block = block - full_epoch_blocks
            rotated_block = full_epoch_blocks + F.pmod(
                relative_block + F.col("shift"), F.col("partial")
            )
            block_rank = F.when(
                (relative_block >= 0) & (relative_block < F.col("partial")),
                rotated_block,
            ).otherwise(block)
            start = F.greatest(block * block_size, doc_start)
            return let(
                block_rank,
                lambda block_rank: F.struct(
                    F.size(F.filter("quotas", lambda quota: quota <= block_rank)).alias(
                        "shard"
                    ),
                    block_rank.alias("block"),
                    (start - doc_start).alias("start"),
                    (F.least((block + 1) * block_size, doc_end) - start).alias(
                        "length"
                    ),
                ),
            )

        first_block, last_block = (
            F.call_function("div", position, block_size)
            for position in (doc_start, doc_end - 1)
        )
        return F.transform(F.sequence(first_block, last_block), build_piece)

    doc_starts = F.sequence("offset", F.col("line") - 1, "source_size")
    pieces = F.flatten(F.transform(doc_starts, get_epoch_pieces))
    selected = F.filter(pieces, lambda piece: piece.block < F.element_at("quotas", -1))
    return F.when((size > 0) & (F.col("offset") < F.col("line")), selected).otherwise(
        F.array()
    )
