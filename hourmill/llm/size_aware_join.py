"""An exact, size-aware Jaccard similarity self-join (Deng et al., 2018).

Candidates come from prefix filtering: two similar sets share one token in their prefixes, and two
tokens if each prefix is extended by one. A *light* set has a short prefix and enumerates its
two-token subsets, which unrelated sets rarely share. A *heavy* set would have too many subsets, so
it scans the inverted lists of its prefix tokens instead. The boundary between light and heavy
minimizes the total estimated cost.

Both strategies group sets into buckets, and thousands of near-duplicates can land in the same ones.
Each bucket therefore first compares its members with a single pivot. Only pairs that remain in
different components are then compared exhaustively, which preserves connectivity.
"""

from __future__ import annotations

from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourmill.llm.components import connected_components
from hourmill.llm.scratch import MaterializedDataFrame

# Maximum prefix length of a light set, which limits each one to 136 subsets.
_LONGEST_LIGHT_PREFIX = 16
_SETS_PER_TILE = 512


def find_similar_components(sets_df: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the connected components (``vertex``, ``root``) of sets with similarity >= threshold.

    ``sets_df`` has ``set_id``, ``size``, and the sorted ``tokens`` that other sets may share.
    It is scanned several times, so it should be materialized.
    """
    members = _build_bucket_members(sets_df, threshold)
    pivot_edges_df = _verify_pairs(
        _find_pivot_pairs(members.rows, threshold), sets_df, threshold
    )
    initial_components_df = connected_components(pivot_edges_df.drop("similarity"))
    cross_edges_df = _verify_pairs(
        _find_cross_component_pairs(members.rows, initial_components_df, threshold),
        sets_df,
        threshold,
    )
    components_df = connected_components(
        initial_components_df.union(cross_edges_df.drop("similarity"))
    )
    members.release()
    return components_df


def find_similar_pairs(sets_df: DataFrame, threshold: Fraction) -> DataFrame:
    """Return each similar pair once, as ``one`` (the larger id), ``other`` and ``similarity``."""
    members = _build_bucket_members(sets_df, threshold)
    pairs_df = _find_cross_component_pairs(
        members.rows, sets_df.select("set_id", "set_id").limit(0), threshold
    )
    members.release()
    return _verify_pairs(pairs_df, sets_df, threshold)


def _build_bucket_members(
    sets_df: DataFrame, threshold: Fraction
) -> MaterializedDataFrame:
    """Materialize the sets that could match another in their bucket, with the bucket's pivot."""
    min_overlap = F.expr(
        f"(size * {threshold.numerator} - 1) div {threshold.denominator} + 1"
    )
    with_prefix_df = sets_df.withColumn(
        "prefix", (F.size("tokens") - min_overlap + 1).cast("int")
    )
    candidates_df = with_prefix_df.where(F.col("prefix") > 0)
    entries = MaterializedDataFrame(
        _entries(candidates_df, choose_boundary(candidates_df))
    )
    buckets = MaterializedDataFrame(_find_candidate_buckets(entries.rows))
    members = MaterializedDataFrame(
        entries.rows.join(buckets.rows, "bucket")
        .where(
            _meets_threshold(
                F.col("reach"), F.col("size") + F.col("smallest"), threshold
            )
        )
        .drop("oddity", "smallest")
    )
    entries.release()
    buckets.release()
    return members


def choose_boundary(sets_df: DataFrame) -> int:
    """Choose the light ``prefix`` cutoff that minimizes subset enumeration and list scan cost."""
    postings_df = sets_df.select(
        "prefix", F.explode(F.slice("tokens", 1, F.col("prefix"))).alias("token")
    )
    capped_prefix = F.least("prefix", F.lit(_LONGEST_LIGHT_PREFIX + 1)).alias("prefix")
    posting_stats_df = (
        postings_df.groupBy("token", capped_prefix)
        .count()
        .groupBy("token")
        .agg(
            F.sum("count").alias("length"),
            F.collect_list(F.struct("prefix", "count")).alias("by"),
        )
    )
    # Each posting costs one inverted list scan (heavy) or its share of the set's subsets (light).
    saving = F.col("count") * (F.col("length") - 1 - (F.col("prefix") + 1) / 2)
    savings_df = (
        posting_stats_df.select("length", F.inline("by"))
        .groupBy("prefix")
        .agg(F.sum(saving))
    )
    savings_by_prefix = dict(savings_df.collect())
    cumulative_savings = list(
        accumulate(
            savings_by_prefix.get(length, 0)
            for length in range(_LONGEST_LIGHT_PREFIX + 1)
        )
    )
    return cumulative_savings.index(max(cumulative_savings))


def _entries(sets_df: DataFrame, boundary: int) -> DataFrame:
    """Generate the bucket entries for each set.

    ``reach`` is an upper bound on the overlap with any set first matched in that bucket. Light sets
    are indexed in the inverted lists so that other sets can find them, but normally do not probe.
    """
    tokens = F.col("tokens")
    is_light = F.col("prefix") <= boundary
    set_stats_df = sets_df.select(
        "*",
        F.size(tokens).alias("n_tokens"),
        # Pivot sort key: lowest for the most typical set, such as the original among edited copies.
        F.array(F.col("size") - F.size(tokens), -tokens[0]).alias("oddity"),
    )

    def select_entries(
        df: DataFrame, bucket: Column, max_overlap: Column, is_probe: Column
    ) -> DataFrame:
        entry_columns = (
            bucket.alias("bucket"),
            max_overlap.alias("reach"),
            is_probe.alias("probes"),
        )
        return df.select("set_id", "size", "oddity", *entry_columns)

    n_remaining_tokens = F.col("n_tokens") - F.col("place")
    postings_df = set_stats_df.select(
        "*", F.posexplode(F.slice(tokens, 1, F.col("prefix"))).alias("place", "token")
    )
    subsets_df = (
        set_stats_df.where(is_light)
        .select(
            "*",
            F.posexplode(F.slice(tokens, 1, F.col("prefix") + 1)).alias(
                "place", "token"
            ),
        )
        .withColumn("earlier", F.explode(F.slice(tokens, 1, F.col("place"))))
    )
    # Two-token subsets miss matches on a single shared token, so these sets must probe the lists.
    can_match_on_one_token = F.col("prefix") == F.col("n_tokens")
    return select_entries(
        postings_df,
        F.col("token"),
        n_remaining_tokens,
        ~is_light | can_match_on_one_token,
    ).union(
        select_entries(
            subsets_df,
            F.xxhash64("earlier", "token"),
            n_remaining_tokens + 1,
            F.lit(True),
        )
    )


def _find_candidate_buckets(entries_df: DataFrame) -> DataFrame:
    """Return the buckets where one set probes another, with their pivot and minimum set size."""
    pivot = F.when(F.col("probes"), F.struct("oddity", "set_id", "size", "reach"))
    return (
        entries_df.groupBy("bucket")
        .agg(
            F.count("*").alias("n_sets"),
            F.min("size").alias("smallest"),
            F.min(pivot).alias("pivot"),
        )
        .where((F.col("n_sets") > 1) & F.col("pivot").isNotNull())
        .withColumn("pivot", F.col("pivot").dropFields("oddity"))
        .drop("n_sets")
    )


def _meets_threshold(overlap: Column, size_sum: Column, threshold: Fraction) -> Column:
    """Check whether two sets with this overlap and combined size meet the Jaccard threshold."""
    weight = threshold.numerator + threshold.denominator
    return overlap.cast("long") * weight >= size_sum * threshold.numerator


def _find_pivot_pairs(members_df: DataFrame, threshold: Fraction) -> DataFrame:
    max_overlap = F.least("reach", "pivot.reach")
    size_sum = F.col("size") + F.col("pivot.size")
    return members_df.where(_meets_threshold(max_overlap, size_sum, threshold)).select(
        "set_id", "pivot.set_id"
    )


def _find_cross_component_pairs(
    members_df: DataFrame, components_df: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the candidate pairs whose sets are in different components.

    At least one set in each pair is outside the bucket's largest component, so only those sets are
    joined back to the bucket. To limit skew, large buckets are salted into tiles and those sets are
    replicated to every tile.
    """
    labeled_df = MaterializedDataFrame(
        members_df.join(components_df.toDF("set_id", "root"), "set_id", "left")
        .withColumn("root", F.coalesce("root", "set_id"))
        .drop("pivot")
    ).rows
    multi_component_buckets_df = MaterializedDataFrame(
        labeled_df.groupBy("bucket", "root")
        .count()
        .groupBy("bucket")
        .agg(
            F.count("*").alias("n_roots"),
            F.max(F.struct("count", "root")).root.alias("largest"),
            F.ceil(F.sum("count") / _SETS_PER_TILE).alias("tiles"),
        )
        .where(F.col("n_roots") > 1)
    ).rows
    candidates_df = labeled_df.join(multi_component_buckets_df, "bucket")
    member = F.struct("set_id", "root", "size", "reach", "probes")
    replicated_df = candidates_df.where(F.col("root") != F.col("largest")).select(
        "bucket",
        F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)).alias("tile"),
        member.alias("one"),
    )
    salt = F.pmod(F.xxhash64("set_id"), "tiles").alias("tile")
    max_overlap = F.least("one.reach", "other.reach")
    size_sum = F.col("one.size") + F.col("other.size")
    salted_df = candidates_df.select("bucket", salt, "largest", member.alias("other"))
    return (
        replicated_df.join(salted_df, ["bucket", "tile"])
        .where(
            "(other.root = largest OR other.root < one.root) AND (one.probes OR other.probes)"
        )
        .where(_meets_threshold(max_overlap, size_sum, threshold))
        .select(
            F.greatest("one.set_id", "other.set_id"),
            F.least("one.set_id", "other.set_id"),
        )
    )


def _verify_pairs(
    pairs_df: DataFrame, sets_df: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the pairs whose exact Jaccard similarity meets the threshold, excluding self-pairs."""
    pairs_df = (
        pairs_df.toDF("one", "other").where(F.col("one") != F.col("other")).distinct()
    )
    for side in ("other", "one"):
        side_df = sets_df.select("set_id", "size", "tokens").toDF(
            side, f"{side}_size", f"{side}_tokens"
        )
        pairs_df = pairs_df.join(side_df, side)
    overlap = F.size(F.array_intersect("one_tokens", "other_tokens"))
    size_sum = F.col("one_size") + F.col("other_size")
    similarity = (overlap / (size_sum - overlap)).alias("similarity")
    return pairs_df.where(_meets_threshold(overlap, size_sum, threshold)).select(
        "one", "other", similarity
    )
