"""Language identification using a convolutional network trained on the corpus labels."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourmill.llm.arrays import lengths_to_run_ids, concat_ranges
from hourmill.llm.byte_network import PADDING, ByteNetwork
from hourmill.llm.spelling import SpellingModel
from hourmill.llm.tasks import add_text_metrics
from hourmill.llm.texts import Texts

UNDETERMINED = "und"
_LETTER_PATTERN = r"\p{L}"
_SAMPLE_HASH_RANGE = 1 << 40


@dataclass(frozen=True)
class TrainingConfig:
    """Network architecture and training hyperparameters.

    ``sample_rows`` caps the number of labelled training documents and is split evenly across
    languages. Each document contributes ``windows_per_row`` windows starting at a random offset.
    """

    sample_rows: int = 12_000
    windows_per_row: int = 4
    window_bytes: int = 128
    widths: tuple[int, ...] = (2, 3, 4)
    filters_per_width: int = 16
    dimensions: int = 8
    steps: int = 500
    seed: int = 0


@dataclass(frozen=True)
class LanguageIdentifier:
    """A trained network with its output language labels and a spelling model."""

    languages: tuple[str, ...]
    network: ByteNetwork
    window_bytes: int
    spelling: SpellingModel

    def windows(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return fixed-length windows covering each text, their text indices and unpadded lengths.

        Windows overlap just enough for the widest filter to see every byte n-gram.
        """
        batch = Texts.of(texts)
        stride = self.window_bytes - self.network.reach + 1
        counts = -(-batch.lengths // stride)
        text_indices = lengths_to_run_ids(counts)
        starts = batch.offsets[text_indices] + stride * concat_ranges(
            np.zeros_like(counts), counts
        )
        valid_lengths = np.minimum(
            batch.offsets[text_indices + 1] - starts, self.window_bytes
        )
        data = np.concatenate([batch.data, np.zeros(self.window_bytes, np.uint8)])
        data[(data >= ord("A")) & (data <= ord("Z"))] += ord("a") - ord("A")
        windows = sliding_window_view(data, self.window_bytes)[starts]
        windows[np.arange(self.window_bytes) >= valid_lengths[:, None]] = PADDING
        return windows, text_indices, valid_lengths

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's most likely language and its mean probability across windows."""
        if not self.languages:
            return np.full(len(texts), UNDETERMINED, object), np.zeros(len(texts))
        windows, text_indices, valid_lengths = self.windows(texts)
        weighted_probs = self.network.probabilities(windows) * valid_lengths[:, None]
        totals = np.stack(
            [
                np.bincount(text_indices, probs, len(texts))
                for probs in weighted_probs.T
            ],
            axis=1,
        )
        has_letter = pc.match_substring_regex(texts, _LETTER_PATTERN).to_numpy(False)
        predictions = np.array(self.languages, object)[totals.argmax(axis=1)]
        scores = totals.max(axis=1) / np.maximum(totals.sum(axis=1), 1e-9)
        return np.where(has_letter, predictions, UNDETERMINED), np.round(
            scores * has_letter, 4
        )


def train_identifier(
    labelled_df: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageIdentifier:
    """Train an identifier on ``text`` and ``lang``, skipping rows with no label or no letters.

    Sampling is independent of row order and partitioning, and duplicates count once. If there
    are no usable training rows, the identifier has no languages.
    """
    sample = _sample_training_data(labelled_df, config)
    languages, labels = np.unique(
        np.array([row.lang for row in sample], object), False, True
    )
    network = ByteNetwork(
        len(languages),
        config.widths,
        config.filters_per_width,
        config.dimensions,
        config.seed,
    )
    examples = {language: [] for language in languages}
    for row in sample:
        examples[row.lang].append(row.excerpt.decode(errors="ignore"))
    spelling = SpellingModel.learn(examples)
    identifier = LanguageIdentifier(
        tuple(languages), network, config.window_bytes, spelling
    )
    if len(languages) > 1:
        windows, text_indices, _ = identifier.windows(
            pa.array([row.excerpt for row in sample])
        )
        network.fit(windows, labels[text_indices], config.steps)
    return identifier


def _sample_training_data(labelled_df: DataFrame, config: TrainingConfig) -> list:
    valid_df = labelled_df.where(
        F.col("lang").isNotNull() & F.col("text").rlike(_LETTER_PATTERN)
    ).select(
        "lang",
        F.col("text").cast("binary").alias("bytes"),
        F.pmod(F.xxhash64(F.lit(config.seed), "text"), F.lit(_SAMPLE_HASH_RANGE)).alias(
            "draw"
        ),
    )
    lang_counts = (
        valid_df.groupBy("lang").agg(F.approx_count_distinct("draw")).collect()
    )
    if not lang_counts:
        return []
    rows_per_lang = config.sample_rows / len(lang_counts)
    cutoffs = F.create_map(
        *(
            F.lit(value)
            for lang, count in lang_counts
            for value in (lang, _SAMPLE_HASH_RANGE * rows_per_lang / max(count, 1))
        )
    )
    # Leave the last window partly padded to match the inputs seen at inference time.
    length = config.window_bytes * config.windows_per_row - config.window_bytes * 3 // 4
    n_offsets = F.greatest(F.length("bytes") - length + 1, F.lit(1))
    start = (F.pmod(F.xxhash64("draw"), n_offsets) + 1).cast("int")
    return (
        valid_df.where(F.col("draw") < cutoffs[F.col("lang")])
        .select("lang", "draw", F.substring("bytes", start, length).alias("excerpt"))
        .distinct()
        .orderBy(F.col("draw") / cutoffs[F.col("lang")], "lang", "excerpt")
        .limit(config.sample_rows)
        .collect()
    )


def identify_languages(docs: DataFrame, identifier: LanguageIdentifier) -> DataFrame:
    """Add ``lang_pred`` and its ``score`` (0 to 1), using the full text as the only input.

    Null, empty and letterless texts get ``und`` and 0, as do all texts if the identifier has no
    languages. Ties are broken by language name. Rows are scored independently, so duplicates and
    null ids are preserved, and empty input gives empty output. Other columns are kept unless they
    clash with the new names. The identifier is small enough to be serialised with each task.
    """
    return add_text_metrics(docs, identifier.predict, "lang_pred string, score double")


def filter_by_language_score(
    docs: DataFrame, identifier: LanguageIdentifier, min_score: float = 0.4
) -> DataFrame:
    """Return, unchanged, the documents that contain a letter and score at least ``min_score``.

    The score only compares languages seen in training. To reject other languages, a text's
    known-spelling ratio must also reach ``min_score`` times that of held-out texts in its predicted
    language. An unseen language can still pass if the text is only a few words long, its spelling
    resembles a training language, or the predicted language has fewer than five labelled texts.

    The default threshold accepts bilingual texts. If the identifier has no languages, every text
    that contains a letter is kept.
    """
    if not identifier.languages:
        return docs.where(F.col("text").rlike(_LETTER_PATTERN))

    def is_identified(texts: pa.Array) -> list[np.ndarray]:
        languages, scores = identifier.predict(texts)
        spelling_matches = identifier.spelling.fits(
            texts.to_pylist(), languages, min_score
        )
        return [spelling_matches & (scores > 0) & (scores >= min_score)]

    nested_df = docs.select(F.struct("*").alias("row"), "text")
    return (
        add_text_metrics(nested_df, is_identified, "identified boolean")
        .where("identified")
        .select("row.*")
    )
