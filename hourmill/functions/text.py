"""Column helpers for strings and conditional labels."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_blank(text: Column) -> Column:
    """Return whether a string is null, empty or only ASCII whitespace."""
    return F.coalesce(~text.rlike(r"\S"), F.lit(True))


def extract_first_match(text: Column | str, pattern: str) -> Column:
    """Return capture group 1 of the first match (possibly empty), or null if there is no match."""
    return F.get(F.regexp_extract_all(text, F.lit(pattern), 1), 0)


def first_matching_label(
    conditions: Mapping[str, Column], otherwise: str | None = None
) -> Column:
    """Return the label of the first true condition, falling back to ``otherwise``."""
    return F.coalesce(
        *(F.when(condition, label) for label, condition in conditions.items()),
        F.lit(otherwise),
    )


def all_matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return the labels of all true conditions, in order. The array is never null."""
    # Avoid array_compact, which would exclude the conditions from codegen.
    labels = F.array(
        *(
            F.when(condition, label).otherwise("")
            for label, condition in conditions.items()
        )
    )
    return F.array_remove(labels.cast("array<string>"), "")


def to_comma_separated(values: Column) -> Column:
    """Sort a string array and join it with commas, or return null if it is empty."""
    return F.when(F.size(values) > 0, F.array_join(F.sort_array(values), ", "))
