"""Query entry points that run the corpus operators on a directory of input tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourmill.llm.decontamination import find_benchmark_items
from hourmill.llm.defaults import (
    CONTEXT_TOKENS,
    RECIPE,
    TOKENIZER_FILE,
    get_surrogate_secret,
)
from hourmill.llm.encoded_corpus import encode_corpus
from hourmill.llm.expressions import in_fold, null_to_empty, word_count
from hourmill.llm.inputs import read_documents, read_table
from hourmill.llm.language_id import identify_languages, train_identifier
from hourmill.llm.language_model import score_corpus, train_model
from hourmill.llm.mixing import choose_blocks
from hourmill.llm.near_duplicates import jaccard_groups
from hourmill.llm.quality import score_quality
from hourmill.llm.repeats import remove_duplicate_substrings
from hourmill.llm.scratch import MaterializedDataFrame
from hourmill.llm.surrogates import replace_entities
from hourmill.llm.token_counts import count_prefix_tokens


def token_counts(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count tokens per document, flag context overflow, and report how many characters fit."""
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    docs = read_documents(spark, sf_dir)
    return count_prefix_tokens(
        docs.select("doc_id", "text"), tokenizer_path, CONTEXT_TOKENS
    ).select(
        "doc_id",
        F.octet_length(null_to_empty("text")).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
        "fitting_chars",
    )


def surrogate_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replace PII in each document with surrogate values and count the replacements."""
    docs = read_documents(spark, sf_dir).select("doc_id", "text")
    return replace_entities(docs, get_surrogate_secret(spark))


def ngram_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each document's trigram log10 probability, holding out 1/7 from training."""
    corpus = encode_corpus(read_documents(spark, sf_dir), training=~in_fold(7, 2))
    model = train_model(corpus)
    return score_corpus(model, corpus).select(
        "doc_id",
        (~F.col("training")).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("long").alias("train_tokens"),
        F.col("unigram_score").alias("base_score"),
        "score",
    )


def predicted_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language with a neural network, holding out 1/5 from training."""
    docs = read_documents(spark, sf_dir).withColumn("held_out", in_fold(5, 0))
    identifier = train_identifier(docs.where(~F.col("held_out")))
    return identify_languages(
        docs.select("doc_id", "held_out", "text"), identifier
    ).drop("text")


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag documents that pass the length and repetition filters and have ``quality >= 0.5``."""
    scored_df, _ = score_quality(read_documents(spark, sf_dir))
    fails_base_filters = (F.col("n_words") < 10) | (
        100 * F.col("n_repeat_words") > 20 * F.col("n_words")
    )
    return scored_df.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        fails_base_filters.alias("base_failed"),
        (~fails_base_filters & (F.col("quality") >= 0.5)).alias("kept"),
        "quality",
        "n_insults",
    )


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report what deduplicating 100-byte substrings across the corpus removes per document."""
    return remove_duplicate_substrings(
        read_documents(spark, sf_dir), length=100
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster documents linked by a Jaccard similarity of at least 0.85 on 4-word shingles."""
    return jaccard_groups(
        read_documents(spark, sf_dir), shingle_words=4, threshold=0.85
    )


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag documents containing benchmark items, with the match count and highest similarity."""
    docs = read_documents(spark, sf_dir).select("doc_id", "text")
    return find_benchmark_items(docs, read_table(spark, sf_dir, "benchmark")).select(
        "doc_id",
        (F.size("matches") > 0).alias("contaminated"),
        F.size("matches").cast("long").alias("n_items"),
        F.coalesce(F.array_max("matches.similarity"), F.lit(0.0)).alias("similarity"),
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the word count the default mix selects per document, with its source's target."""
    docs = read_documents(spark, sf_dir)
    word_counts_df = MaterializedDataFrame(
        docs.select("doc_id", "source", word_count("text").alias("size"))
    ).rows
    return choose_blocks(word_counts_df, F.col("size"), RECIPE).select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )
