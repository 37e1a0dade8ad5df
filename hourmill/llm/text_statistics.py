"""Per-row text statistics computed with built-in Spark functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hourmill.llm.expressions import WORD_PATTERN, array_sum, let

_REPEAT_NGRAM_SIZE = 5
# A word with no capitals after its first letter and at most one punctuation mark on each side.
_PLAIN_WORD_PATTERN = r"(?<!\S)[\"'(]?\p{L}[\p{Ll}\p{Lo}\p{M}'’-]*+[\"),.:;?!]?(?!\S)"
# Frequent function words of English, German, French and Spanish.
_STOP_WORDS = """the of and to a in is that it for with was as on be are this by
    der die das und ist zu den von mit nicht ein eine auf für des
    le la les de et un une du en est que qui dans pour sur par
    el los las y del se por con para una no es su""".split()
# Common English insults.
_INSULTS = "clown disgusting dumb idiot loser moron pathetic scum stupid trash worthless".split()


def text_statistics(text: Column) -> Column:
    """Return a struct of counts for a non-null text. Words are delimited by ASCII whitespace.

    ``n_dup_lines`` counts non-blank lines that duplicate an earlier line. ``n_repeat_words`` counts
    the words covered by any 5-gram that occurs more than once, including its first occurrence.
    """

    def count_matches(pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern))

    def compute_statistics(words: Column) -> Column:
        lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": count_matches("[#*$%&|<>]"),
            "n_dup_lines": let(
                lines, lambda values: F.size(values) - _n_distinct(values)
            ),
            "n_repeat_words": _count_repeated_words(words),
            "n_echoes": F.size(
                F.filter(words, lambda word, i: word == F.get(words, i - 1))
            ),
            "n_distinct_words": _n_distinct(words),
            "n_plain_words": count_matches(_PLAIN_WORD_PATTERN),
            "n_stop_words": F.size(
                F.filter(words, lambda word: word.isin(_STOP_WORDS))
            ),
            "n_insults": count_matches(rf"(?<!\S)(?i:{'|'.join(_INSULTS)})s?\b"),
            "n_capitals": count_matches(r"\p{Lu}"),
            "n_exclamations": count_matches("!"),
            "n_sentences": count_matches(r"[.?!。](?!\S)"),
        }
        return F.struct(
            *(value.cast("long").alias(name) for name, value in counts.items())
        )

    return let(F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0), compute_statistics)


def _n_distinct(values: Column) -> Column:
    return F.size(F.array_distinct(values))


def _count_repeated_words(words: Column) -> Column:
    def count_covered_words(starts: Column) -> Column:
        """Count the words covered by the n-grams at the sorted ``starts``, overlaps only once."""

        def count_non_overlapping(start: Column, index: Column) -> Column:
            return F.least(F.get(starts, index + 1) - start, F.lit(_REPEAT_NGRAM_SIZE))

        return array_sum(F.transform(starts, count_non_overlapping))

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            return ngram.words.isin(
                F.get(sorted_ngrams, index - 1).words,
                F.get(sorted_ngrams, index + 1).words,
            )

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_from_ngrams(ngrams: Column) -> Column:
        indexed_ngrams = F.transform(
            ngrams,
            lambda ngram, start: F.struct(ngram.alias("words"), start.alias("start")),
        )
        n_repeated = let(
            let(F.sort_array(indexed_ngrams), find_duplicate_starts),
            count_covered_words,
        )
        # Skip the sort when there are no duplicate n-grams, which is the common case.
        return F.when(_n_distinct(ngrams) < F.size(ngrams), n_repeated).otherwise(0)

    starts = F.sequence(F.lit(1), F.size(words) - _REPEAT_NGRAM_SIZE + 1)
    ngrams = F.transform(
        starts,
        lambda start: F.concat_ws(" ", F.slice(words, start, _REPEAT_NGRAM_SIZE)),
    )
    return F.when(
        F.size(words) > _REPEAT_NGRAM_SIZE, let(ngrams, count_from_ngrams)
    ).otherwise(0)
