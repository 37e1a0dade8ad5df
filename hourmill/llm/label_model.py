"""Weak supervision: estimate the accuracy of rules that vote or abstain, without true labels."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

GOOD, ABSTAIN, BAD = 1, 0, -1

# Prior accuracy of each rule, and the strength of that prior as a pseudo-count.
_PRIOR_ACCURACY, _PRIOR_CASES = 0.85, 20
# Clamp estimates so no rule is worse than chance or perfect, and no class has zero probability.
_ACCURACY_RANGE = (0.5, 0.995)
_SHARE_RANGE = (0.05, 0.95)


@dataclass(frozen=True)
class LabelModel:
    """The class prior for good documents, and each rule's accuracy when it does not abstain.

    Assumes votes are conditionally independent given the true label, and abstentions uninformative.
    """

    good_share: float
    accuracies: tuple[float, ...]

    def log_odds[T](self, votes: Sequence[T]) -> T:
        """Return the posterior log odds that a document is good. Votes are numbers or columns."""
        weights = map(_logit, self.accuracies)
        return sum(
            (vote * weight for vote, weight in zip(votes, weights)),
            _logit(self.good_share),
        )


def fit_label_model(
    pattern_counts: Mapping[tuple[int, ...], int],
    n_rules: int,
    max_iterations: int = 500,
) -> LabelModel:
    """Fit a label model by expectation-maximisation on the document count per vote pattern."""
    model = LabelModel(0.5, (_PRIOR_ACCURACY,) * n_rules)
    sorted_patterns = sorted(pattern_counts.items())
    for _ in range(max_iterations):
        n_good, n_correct, n_votes = (
            1.0,
            [_PRIOR_ACCURACY * _PRIOR_CASES] * n_rules,
            [_PRIOR_CASES] * n_rules,
        )
        for votes, count in sorted_patterns:
            posterior = 1 / (1 + math.exp(-model.log_odds(votes)))
            n_good += count * posterior
            for rule, vote in enumerate(votes):
                if vote != ABSTAIN:
                    n_correct[rule] += count * (
                        posterior if vote == GOOD else 1 - posterior
                    )
                    n_votes[rule] += count
        accuracies = tuple(
            _clamp(correct / total, *_ACCURACY_RANGE)
            for correct, total in zip(n_correct, n_votes)
        )
        previous = model
        model = LabelModel(
            _clamp(n_good / (sum(pattern_counts.values()) + 2), *_SHARE_RANGE),
            accuracies,
        )
        if math.dist(previous.accuracies, model.accuracies) < 1e-9:
            break
    return model


def _logit(probability: float) -> float:
    return math.log(probability / (1 - probability))


def _clamp(value: float, low: float, high: float) -> float:
    return min(max(value, low), high)
