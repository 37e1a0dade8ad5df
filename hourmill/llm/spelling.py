"""Measure how much of a text matches the spelling of the training languages.

A classifier distributes all probability over its known languages, so its score cannot detect
out-of-distribution text. Here a word counts as known if all its character trigrams are common in a
single language.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass
from functools import cache

import numpy as np

from hourmill.llm.arrays import lengths_to_offsets

_DIGIT = 1
_HASH_BITS = 18
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# A language's rarest trigrams mostly come from names, noise and foreign-language quotes.
_COMMON_TRIGRAM_COVERAGE = 0.99
_HOLDOUT_INTERVAL = 5
_BASELINE_QUANTILE = 0.05
# Pseudocount of known letters added to every text, since a few unknown words are weak evidence.
_SMOOTHING_LETTERS = 20


@cache
def _build_symbol_table() -> np.ndarray:
    """Build a code point table mapping letters to themselves, digits to ``_DIGIT``, others to 0."""
    code_points = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    symbols = code_points * np.strings.isalpha(code_points.view("U1"))
    symbols[np.strings.isdigit(code_points.view("U1"))] = _DIGIT
    return symbols


def _hash_trigrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the hash of the trigram centered on each letter, and each word's length and text index.

    Words containing digits, such as keys and codes, belong to no language and are excluded.
    """
    lowercase_texts = [f"{text.lower()} " for text in texts]
    symbols = _build_symbol_table()[
        np.frombuffer("".join([" ", *lowercase_texts]).encode("utf-32-le"), "<u4")
    ]
    starts, stops = np.flatnonzero(np.diff(symbols > 0)).reshape(-1, 2).T
    left = symbols[:-2]
    center = symbols[1:-1]
    right = symbols[2:]
    hashes = (
        (left * _HASH_MULTIPLIER + center) * _HASH_MULTIPLIER + right
    ) * _HASH_MULTIPLIER
    is_alphabetic = np.ones(len(starts), bool)
    is_alphabetic[np.searchsorted(stops, np.flatnonzero(center == _DIGIT))] = False
    hashes = hashes[center > 0][np.repeat(is_alphabetic, stops - starts)] >> (
        32 - _HASH_BITS
    )
    text_indices = (
        np.searchsorted(
            lengths_to_offsets(list(map(len, lowercase_texts))),
            starts[is_alphabetic],
            "right",
        )
        - 1
    )
    return hashes, (stops - starts)[is_alphabetic], text_indices


def _find_common_trigrams(texts: list[str]) -> np.ndarray:
    counts = np.bincount(_hash_trigrams(texts)[0], minlength=1 << _HASH_BITS)
    descending_counts = np.sort(counts)[::-1]
    min_count = descending_counts[
        np.searchsorted(
            np.cumsum(descending_counts), _COMMON_TRIGRAM_COVERAGE * counts.sum()
        )
    ]
    return counts >= max(min_count, 1)


def _known_word_ratios(
    common_trigrams: np.ndarray, texts: list[str], pseudocount: int
) -> np.ndarray:
    hashes, word_lengths, text_indices = _hash_trigrams(texts)
    is_known = np.zeros(len(word_lengths), bool)
    for language_bits in common_trigrams:
        is_known |= (
            np.bitwise_and.reduceat(
                language_bits[hashes], lengths_to_offsets(word_lengths)[:-1]
            )
            > 0
        )
    letter_counts = np.bincount(text_indices, word_lengths, len(texts)) + pseudocount
    return (
        np.bincount(text_indices, word_lengths * is_known, len(texts)) + pseudocount
    ) / np.maximum(letter_counts, 1)


@dataclass(frozen=True)
class SpellingModel:
    """Common character trigrams, stored as one bit per language and trigram hash.

    ``usual`` maps each language to its baseline: the known-word ratio that 95% of its held-out
    texts reach. The baseline is 0 for a language with too few texts to hold one out.
    """

    common: np.ndarray
    usual: dict[str, float]

    @classmethod
    def learn(cls, texts_by_language: dict[str, list[str]]) -> SpellingModel:
        """Fit the model, holding out every fifth text of each language to set its baseline."""
        common_trigrams = np.zeros((len(texts_by_language), 1 << _HASH_BITS), bool)
        held_out = {}
        for language_index, (language, texts) in enumerate(texts_by_language.items()):
            held_out[language] = texts[_HOLDOUT_INTERVAL - 1 :: _HOLDOUT_INTERVAL]
            training_texts = [
                text
                for position, text in enumerate(texts, 1)
                if position % _HOLDOUT_INTERVAL
            ]
            common_trigrams[language_index] = _find_common_trigrams(training_texts)
        common_trigrams = np.packbits(common_trigrams, axis=0)
        baselines = dict.fromkeys(texts_by_language, 0.0)
        for language, texts in held_out.items():
            if texts:
                baselines[language] = np.quantile(
                    _known_word_ratios(common_trigrams, texts, 0), _BASELINE_QUANTILE
                )
        return cls(common_trigrams, baselines)

    def fits(
        self, texts: list[str], languages: np.ndarray, min_baseline_ratio: float
    ) -> np.ndarray:
        """Check whether each text reaches ``min_baseline_ratio`` times its language's baseline.

        Texts are scored by the smoothed fraction of their letters that are in known words.
        """
        baselines = np.array([self.usual.get(language, 0.0) for language in languages])
        return (
            _known_word_ratios(self.common, texts, _SMOOTHING_LETTERS)
            >= min_baseline_ratio * baselines
        )
