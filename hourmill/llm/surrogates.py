"""Pseudonymisation of PII and secrets with consistent, readable surrogates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hourmill.llm.entities import (
    normalise_mention,
    build_mention_pattern,
    apply_mention_format,
)
from hourmill.llm.expressions import (
    let,
    null_to_empty,
    unique_column_name,
    expand_struct,
)
from hourmill.llm.scratch import MaterializedDataFrame
from hourmill.llm.surrogate_values import draw, build_given_name_mapping


def replace_entities(docs: DataFrame, secret: str) -> DataFrame:
    """Replace each entity mention in ``text`` with a surrogate and add the count as ``n_replaced``.

    Mentions are names, e-mail and IP addresses, phone, card, account and social security numbers,
    keys and passwords. Surrogates preserve entity type, script, gender, format and checksum
    validity. An entity maps to the same surrogate across the corpus, and each mention keeps its
    own case and grouping. Surrogates are unique per entity and never equal an original entity
    value, except that given names are permuted. Testing a guess at an original value requires
    access to ``secret`` or to the query plan.

    Texts without mentions, including null and empty ones, are unchanged. Texts are scanned in
    full regardless of length. IDs are not used, so they may be null or duplicated, and duplicate
    rows produce the same text. Empty input produces empty output. Other columns are preserved,
    except that an existing ``n_replaced`` is overwritten.
    """
    digest_col = unique_column_name(docs, "digest")
    attempts_col = unique_column_name(docs, "attempts")
    # Only texts with a collision have a row here. Spark broadcasts the table if it is small enough.
    collisions_df = _attempts_by_text(docs, secret).toDF(digest_col, attempts_col)
    joined_df = docs.withColumn(digest_col, F.xxhash64("text")).join(
        collisions_df, digest_col, "left"
    )

    def replace_mention(mention: Column) -> Column:
        def build_surrogate(entity: Column) -> Column:
            attempt = F.coalesce(F.try_element_at(attempts_col, entity), F.lit(0))
            return apply_mention_format(
                draw(entity, attempt, secret), mention, entity["kind"]
            )

        return let(normalise_mention(mention), build_surrogate)

    def rewrite_text(pattern: Column, mentions: Column) -> Column:
        segments = F.split("text", pattern)
        surrogates = F.transform(mentions, replace_mention)
        parts = F.zip_with(
            segments,
            surrogates,
            lambda segment, surrogate: F.concat_ws("", segment, surrogate),
        )
        text = F.when(F.size(mentions) > 0, F.array_join(parts, "")).otherwise(
            F.col("text")
        )
        return F.struct(
            text.alias("text"), F.size(mentions).cast("long").alias("n_replaced")
        )

    result = let(
        build_mention_pattern(null_to_empty("text")),
        lambda pattern: let(
            _extract_mentions(pattern), lambda mentions: rewrite_text(pattern, mentions)
        ),
    )
    return expand_struct(joined_df, result).drop(digest_col, attempts_col)


def _extract_mentions(pattern: Column) -> Column:
    return F.regexp_extract_all(null_to_empty("text"), pattern, 0)


def _attempts_by_text(docs: DataFrame, secret: str) -> DataFrame:
    """Return an entity-to-attempt map per text hash, for entities whose first attempt collided."""
    mentions = F.array_distinct(
        _extract_mentions(build_mention_pattern(null_to_empty("text")))
    )
    # explode_outer stops Spark from inferring a non-empty filter that would scan each text again.
    text_entities = MaterializedDataFrame(
        docs.select(
            F.xxhash64("text").alias("digest"),
            F.explode_outer(mentions).alias("mention"),
        )
        .where(F.col("mention").isNotNull())
        .select("digest", normalise_mention(F.col("mention")).alias("entity"))
        .distinct()
    )
    retried_df = _resolve_collisions(
        text_entities.rows.select("entity").distinct(), secret
    )
    attempts = F.map_from_entries(F.collect_list(F.struct("entity", "attempt")))
    text_attempts = MaterializedDataFrame(
        text_entities.rows.join(retried_df, "entity")
        .groupBy("digest")
        .agg(attempts.alias("map"))
    )
    text_entities.release()
    return text_attempts.rows


def _resolve_collisions(entities_df: DataFrame, secret: str) -> DataFrame:
    """Return the first collision-free ``attempt`` for each ``entity`` that needs a retry.

    A candidate collides if it equals an entity, a given name or an assigned surrogate. When
    several entities generate the same available candidate, it is assigned to the first in sort
    order.
    """
    given_names = list(build_given_name_mapping(secret))

    def is_given_name(entity_col: str) -> Column:
        return (F.col(f"{entity_col}.kind") == "name") & F.col(
            f"{entity_col}.value"
        ).isin(given_names)

    pending_df = MaterializedDataFrame(entities_df.where(~is_given_name("entity"))).rows
    reserved_df = pending_df.toDF("drawn")
    retried_df = pending_df.select("entity", F.lit(0).alias("attempt")).limit(0)
    attempt = 0
    while not pending_df.isEmpty():
        candidate = draw(F.col("entity"), F.lit(attempt), secret)
        is_first = (
            F.row_number().over(Window.partitionBy("drawn").orderBy("entity")) == 1
        )
        candidates_df = MaterializedDataFrame(
            pending_df.withColumn(
                "drawn", F.struct("entity.kind", candidate.alias("value"))
            )
            .join(reserved_df.withColumn("taken", F.lit(True)), "drawn", "left")
            .select(
                "entity", "drawn", (is_first & F.col("taken").isNull()).alias("won")
            )
        ).rows
        assigned_df = candidates_df.where("won")
        pending_df = candidates_df.where("NOT won").select("entity")
        reserved_df = reserved_df.union(assigned_df.select("drawn"))
        if attempt:
            retried_df = retried_df.union(assigned_df.select("entity", F.lit(attempt)))
        attempt += 1
    return retried_df
