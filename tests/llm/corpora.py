"""Builders for small test corpora. All texts, names and numbers are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hourmill.llm.inputs import SCHEMAS

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "One  TWO\tthree",
    "12 34 !!",
    "no break space \x00 \x1f \x85",
    "É é 日本語のテキスト 😀 ▁ </s> <unk>",
    "x" * 3000,
    "ab " * 400,
]
# Column names that the operators use internally.
CONFLICTING_COLUMNS = """row size score digest draw slice matches earlier attempts n_tokens lang_pred chunk
    ordinal variant copy root votes pieces offset training _fields node position shard""".split()


def table(spark: SparkSession, rows: Iterable[tuple], schema_ddl: str) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema string."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame with at most three partitions.

    Each tuple holds an ID and text, optionally followed by language and source.
    """
    return table(spark, rows, SCHEMAS["documents"]).coalesce(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' internal columns."""
    return df.withColumns(
        {name: F.lit("extra") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def generate_text(
    rng: random.Random, n_words: int, syllables: str = "ka lo mi ne ru sa ti vo"
) -> str:
    """Generate ``n_words`` random words from the given syllables."""
    parts = syllables.split()
    return " ".join(
        "".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def edited(rng: random.Random, text: str, n_edits: int) -> str:
    """Apply random word substitutions, deletions and insertions to a text."""
    words = text.split(" ")
    for _ in range(n_edits):
        index = rng.randrange(len(words) + 1)
        words[index : index + rng.randint(0, 1)] = generate_text(
            rng, rng.randint(0, 1)
        ).split()
    return " ".join(words)
