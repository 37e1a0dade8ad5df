"""Five-stage pipeline that turns raw documents into a training data mix.

Each stage takes a SparkSession, the previous stage's output, and the input table directory. All
stages except the last return only the ``documents`` columns. Every stage handles nulls in any
column, text of any length and duplicate rows, and returns an empty DataFrame for empty input.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourmill.llm import (
    decontamination,
    language_id,
    mixing,
    near_duplicates,
    surrogates,
)
from hourmill.llm.defaults import RECIPE, get_surrogate_secret
from hourmill.llm.inputs import read_documents, read_table
from hourmill.llm.scratch import MaterializedDataFrame, cleanup_shuffle_files
from hourmill.session import build_session

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, has no letters or matches none of the labeled languages.

    If no document is labeled, only documents without letters are dropped.
    """
    return language_id.filter_by_language_score(
        docs.select(COLUMNS), language_id.train_identifier(docs)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster (5-word shingles, similarity threshold 0.8).

    Rows with no words or a null id are not clustered. Identical rows are deduplicated.
    """
    return near_duplicates.drop_near_duplicates(docs.select(COLUMNS))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows whose text contains a benchmark item. Rows with null or empty text are kept."""
    benchmark_df = read_table(spark, sf_dir, "benchmark")
    return decontamination.drop_contaminated(docs.select(COLUMNS), benchmark_df)


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with surrogate values. No rows are dropped, and rows without PII are unchanged."""
    pseudonymized_df = surrogates.replace_entities(
        docs.select(COLUMNS), get_surrogate_secret(spark)
    )
    n_chars = F.when(F.col("n_replaced") > 0, F.length("text")).otherwise(
        F.col("n_chars")
    )
    return pseudonymized_df.withColumn("n_chars", n_chars).select(COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the passages of the training mix with their shard and block assignments.

    A null source is treated as a separate source. Text with no words produces no passages.
    """
    passages_df = mixing.mix_texts(docs.select(COLUMNS), RECIPE)
    return passages_df.withColumn("n_chars", F.length("text").cast("long"))


STAGES = [
    ("language_id", identify_language),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", decontaminate),
    ("personal_data", replace_personal_data),
    ("source_mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = read_documents(spark, sf_dir)
    previous_output = None
    for _, stage in STAGES:
        stage_output = MaterializedDataFrame(stage(spark, docs, sf_dir))
        if previous_output:
            previous_output.release()
        cleanup_shuffle_files(spark)
        docs = stage_output.rows
        previous_output = stage_output
    return docs


def main() -> None:
    """Write a corpus's training mix as Parquet, partitioned by shard."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "tables", help="the folder of documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the mix")
    args = parser.parse_args()
    mix_df = run(build_session("hourmill corpus"), args.tables)
    mix_df.hint("rebalance", "shard").write.partitionBy("shard").parquet(args.output)


if __name__ == "__main__":
    main()
