"""Near-duplicate detection using exact Jaccard similarity over word shingles."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hourmill.llm.components import connected_components
from hourmill.llm.scratch import MaterializedDataFrame, cleanup_shuffle_files
from hourmill.llm.shingle_sets import SET, summarize_shingle_sets, find_shared_shingles
from hourmill.llm.size_aware_join import find_similar_components, find_similar_pairs


def jaccard_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    task_rows: int = 1_500_000,
) -> DataFrame:
    """Cluster near-duplicates, returning ``doc_id``, ``n_shingles`` and ``component_id`` per row.

    ``component_id`` is the smallest id in the connected component. A document's shingle set holds
    its distinct sequences of ``shingle_words`` words, ASCII-lowercased; a shorter document forms a
    single shingle. Two documents are connected if their Jaccard similarity is at least
    ``threshold``. The result is exact: no edges are lost to sampling or caps.

    Null and wordless texts have an empty set and match nothing. Texts are never truncated. Rows
    sharing an id form one vertex and get the same component. Rows with a null id match nothing and
    get a null component. Empty input gives empty output, and other columns are ignored.
    """
    exact_threshold = _as_fraction(threshold)
    members_df, set_ids_df, candidates = _build_distinct_shingle_sets(
        docs, shingle_words, exact_threshold, task_rows
    )
    set_edges_df = find_similar_components(candidates.rows, exact_threshold)
    candidates.release()

    member_edges_df = members_df.join(set_ids_df, SET).select("doc_id", "set_id")
    components_df = connected_components(set_edges_df.union(member_edges_df)).toDF(
        "doc_id", "root"
    )
    cleanup_shuffle_files(docs.sparkSession)
    return members_df.join(components_df, "doc_id", "left").select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        F.coalesce("root", "doc_id").alias("component_id"),
    )


def jaccard_pairs(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    task_rows: int = 1_500_000,
) -> tuple[DataFrame, DataFrame]:
    """Return all similar set pairs behind :func:`jaccard_groups` and a document-to-set mapping.

    Documents with identical shingle sets are represented by their smallest id. Each pair has two
    such ids, ``one`` and ``other``, and their ``similarity``. The mapping has ``doc_id`` and
    ``set_id``. The pair count is quadratic in cluster size, so prefer the groups where possible.
    """
    exact_threshold = _as_fraction(threshold)
    members_df, set_ids_df, candidates = _build_distinct_shingle_sets(
        docs, shingle_words, exact_threshold, task_rows
    )
    return find_similar_pairs(candidates.rows, exact_threshold), members_df.join(
        set_ids_df, SET
    ).select("doc_id", "set_id")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep, unchanged, the documents with the smallest id in each :func:`jaccard_groups` group.

    Rows are also deduplicated by id and text, which is the only step applied to null-id rows.
    """
    groups_df = jaccard_groups(docs, shingle_words, threshold)
    duplicate_ids_df = MaterializedDataFrame(
        groups_df.where(F.col("doc_id") != F.col("component_id")).select("doc_id")
    ).rows
    hashed_df = docs.select(
        "doc_id", F.sha2("text", 256).alias("digest"), F.struct("*").alias("row")
    )
    dedup_window = Window.partitionBy("doc_id", "digest").orderBy(
        F.to_json(F.col("row").dropFields("text"))
    )
    return (
        hashed_df.join(duplicate_ids_df, "doc_id", "left_anti")
        .withColumn("copy", F.row_number().over(dedup_window))
        .where(F.col("copy") == 1)
        .select("row.*")
    )


def _as_fraction(threshold: float) -> Fraction:
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    return Fraction(threshold).limit_denominator(1_000_000)


def _build_distinct_shingle_sets(
    docs: DataFrame, shingle_words: int, threshold: Fraction, task_rows: int
) -> tuple[DataFrame, DataFrame, MaterializedDataFrame]:
    """Return each row's shingle set, each distinct set's id, and the tokens of candidate sets."""
    members_df = MaterializedDataFrame(
        summarize_shingle_sets(docs, shingle_words, task_rows)
    ).rows
    distinct_sets_df = MaterializedDataFrame(
        members_df.where(F.col("size") > 0)
        .groupBy(*SET)
        .agg(F.min("doc_id").alias("set_id"), F.first("sample").alias("sample"))
    ).rows
    set_ids_df = distinct_sets_df.where(F.col("set_id").isNotNull()).drop("sample")
    shared_shingles_df = find_shared_shingles(
        docs, distinct_sets_df, shingle_words, threshold, task_rows
    )
    candidates = MaterializedDataFrame(
        shared_shingles_df.join(set_ids_df, SET).drop("digest")
    )
    cleanup_shuffle_files(docs.sparkSession)
    return members_df, set_ids_df, candidates
