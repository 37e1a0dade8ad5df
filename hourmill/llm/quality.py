"""Weakly supervised document quality scoring, with rule accuracies learned from their votes."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourmill.llm.expressions import null_to_empty
from hourmill.llm.label_model import ABSTAIN, BAD, GOOD, LabelModel, fit_label_model
from hourmill.llm.scratch import MaterializedDataFrame
from hourmill.llm.text_statistics import text_statistics


@dataclass(frozen=True)
class Rule:
    """A labeling function defined by SQL predicates over :func:`text_statistics`.

    The rule abstains if neither predicate holds.
    """

    name: str
    bad: str = "false"
    good: str = "false"

    def vote(self) -> Column:
        """Return a column of ``BAD``, ``GOOD`` or ``ABSTAIN``, aliased to the rule name."""
        vote = (
            F.when(F.expr(self.bad), BAD)
            .when(F.expr(self.good), GOOD)
            .otherwise(ABSTAIN)
        )
        return vote.cast("byte").alias(self.name)


# The absence of one defect does not imply quality, so only rules that detect prose vote GOOD.
# Their ratios are unreliable for very short or highly repetitive texts.
_INFORMATIVE_TEXT_CONDITION = (
    "n_words >= 10 AND greatest(n_repeat_words, n_echoes) <= 0.2 * n_words"
)
RULES = (
    Rule("too_short", bad="n_words < 10"),
    Rule("symbols", bad="n_symbols > 0.1 * n_words"),
    Rule("capitals", bad="n_capitals > 0.3 * word_chars"),
    Rule("exclamations", bad="n_exclamations > 0.2 * n_words"),
    Rule("repeated_lines", bad="n_dup_lines > 2 AND n_dup_lines > 0.3 * n_sentences"),
    Rule("repeated_phrases", bad="n_repeat_words > 0.2 * n_words"),
    Rule("echoes", bad="n_echoes > 0.2 * n_words"),
    Rule(
        "few_distinct_words",
        bad="n_words >= 50 AND n_distinct_words < 3 * sqrt(n_words)",
    ),
    Rule("word_length", bad="word_chars NOT BETWEEN 2.5 * n_words AND 12 * n_words"),
    Rule("insults", bad="n_insults >= 2 AND n_insults > 0.005 * n_words"),
    Rule(
        "plain_words",
        bad="n_plain_words < 0.65 * n_words",
        good=f"{_INFORMATIVE_TEXT_CONDITION} AND n_plain_words >= 0.8 * n_words",
    ),
    Rule(
        "stop_words",
        bad="n_words >= 50 AND n_stop_words < 0.03 * n_words",
        good=f"{_INFORMATIVE_TEXT_CONDITION} AND n_stop_words BETWEEN 0.12 * n_words AND 0.7 * n_words",
    ),
    Rule(
        "sentences",
        bad="n_words > 80 * (n_sentences + 1)",
        good=f"{_INFORMATIVE_TEXT_CONDITION} AND n_words BETWEEN 4 * n_sentences AND 40 * n_sentences",
    ),
)


def score_quality(
    docs: DataFrame, rules: Sequence[Rule] = RULES
) -> tuple[DataFrame, LabelModel]:
    """Score each document and return the scored DataFrame with the fitted label model.

    Each output row has ``doc_id``, the text statistics, ``votes`` and ``quality``, the posterior
    probability that the document is good. Texts are scanned once and never shuffled. The model is
    fitted on vote pattern counts over all documents; there are at most ``3 ** len(rules)`` patterns.

    Null text is treated as empty, with all counts 0, and long texts are not truncated. Every row is
    scored individually and contributes to the fit, including duplicates and rows with a null id.
    Empty input returns an empty DataFrame and the prior model. Other columns are ignored.
    """
    stats_df = docs.select(
        "doc_id", F.inline(F.array(text_statistics(null_to_empty("text"))))
    )
    votes_df = MaterializedDataFrame(stats_df).rows.withColumn(
        "votes", F.struct(*(rule.vote() for rule in rules))
    )
    pattern_counts = {
        tuple(votes): count
        for votes, count in votes_df.groupBy("votes").count().collect()
    }
    model = fit_label_model(pattern_counts, len(rules))
    log_odds = model.log_odds([F.col("votes")[rule.name] for rule in rules])
    return votes_df.withColumn("quality", 1 / (1 + F.exp(-log_odds))), model
