"""Brute-force reference implementations of the corpus operators."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def words(text: str | None) -> list[str]:
    return WORD_PATTERN.findall(text or "")


def tokenize_lowercase(text: str | None) -> list[str]:
    return words((text or "").encode().lower().decode())


def remove_repeated_spans(
    texts: list[str | None], length: int
) -> list[tuple[bytes, int]]:
    """Deduplicate spans in input order. Return each text's retained bytes and removed run count."""
    seen, results = set(), []
    for text in texts:
        data = (text or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                removal_mask[start : start + length] = b"\1" * length
            seen.add(data[start : start + length])
        retained = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        results.append((retained, len(re.findall(b"\1+", removal_mask))))
    return results


def shingle_set(text: str | None, width: int) -> frozenset:
    tokens = tokenize_lowercase(text)
    starts = range(max(len(tokens) - width + 1, bool(tokens)))
    return frozenset(tuple(tokens[start : start + width]) for start in starts)


def cluster_by_jaccard(
    texts: dict[int, str | None], width: int, threshold: str
) -> list[tuple]:
    """Compare all pairs and return each document's ID, shingle count and connected component."""
    shingles = {doc_id: shingle_set(text, width) for doc_id, text in texts.items()}
    parent = {doc_id: doc_id for doc_id in shingles}
    cutoff = Fraction(threshold)

    def find_root(doc_id: int) -> int:
        while parent[doc_id] != doc_id:
            doc_id = parent[doc_id]
        return doc_id

    for left_id, right_id in combinations(shingles, 2):
        sizes = len(shingles[left_id]), len(shingles[right_id])
        if (
            min(sizes)
            and min(sizes) * cutoff.denominator >= max(sizes) * cutoff.numerator
        ):
            overlap = len(shingles[left_id] & shingles[right_id])
            if (
                overlap * cutoff.denominator
                >= (sum(sizes) - overlap) * cutoff.numerator
            ):
                min_root, max_root = sorted((find_root(left_id), find_root(right_id)))
                parent[max_root] = min_root
    return sorted(
        (doc_id, len(shingles[doc_id]), find_root(doc_id)) for doc_id in shingles
    )


class NgramModel:
    """A dict-based n-gram model with interpolated absolute discounting.

    The ``rounded`` callable simulates quantisation.
    """

    def __init__(
        self, texts: list[str | None], order: int, discount: float, rounded=float
    ) -> None:
        self.order = order
        self.discount = discount
        self.rounded = rounded
        self.after: dict[tuple, Counter] = defaultdict(Counter)
        for text in texts:
            for contexts, token in self._events(text):
                for context in contexts:
                    self.after[context][token] += 1
        self.unigrams = self.after[()]
        self.totals = {
            context: counts.total() for context, counts in self.after.items()
        }

    def scores(self, text: str | None) -> tuple[int, int, float, float]:
        """Return total and in-vocabulary token counts, then add-one and model log10 likelihoods."""
        token_scores = []
        for contexts, token in self._events(text):
            unigram_prob = (self.unigrams[token] + 1) / (
                self.totals[()] + len(self.unigrams) + 1
            )
            prob = unigram_prob
            for context in filter(self.totals.__contains__, contexts[1:]):
                counts = self.after[context]
                total = self.totals[context]
                prob *= self.rounded(self.discount * len(counts) / total)
                if token in counts:
                    prob += self.rounded((counts[token] - self.discount) / total)
            in_vocab = token in self.unigrams
            token_scores.append(
                (1, in_vocab, math.log10(unigram_prob), math.log10(min(prob, 1)))
            )
        return tuple(map(sum, zip(*token_scores)))

    def _events(self, text: str | None):
        tokens = [" begin", *tokenize_lowercase(text), " end"]
        for index in range(1, len(tokens)):
            lengths = range(min(self.order, index + 1))
            yield [tuple(tokens[index - length : index]) for length in lengths], tokens[
                index
            ]
