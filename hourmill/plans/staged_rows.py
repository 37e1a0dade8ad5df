"""Parse staged files with strict validation: one invalid row rejects the whole file."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

from hourmill.functions.file_names import staged_name_error
from hourmill.functions.json_values import JsonValue
from hourmill.operators.json_parsing import ProjectedJsonParser, is_parsed
from hourmill.plans.raw_events import is_record
from hourmill.schemas import DOUBLE, EVENT, BOOLEAN, LONG, STRING

# Partition and lineage column names, which discovered columns must not reuse.
_RESERVED_NAMES = ("event_date", "write", "file_name", "object_name")

_ROW_PARSER = ProjectedJsonParser(
    "raw_line", {field.name: field.dataType for field in EVENT}
)


def parse_staged_rows(lines: DataFrame, keep_unknown_keys: bool = False) -> DataFrame:
    """Parse each non-blank line into an ``event`` and list columns that do not match the schema.

    ``misfits`` holds the mismatches and is empty for valid lines. Only invalid lines keep
    their ``raw_line``.

    Args:
        lines: Rows with ``file_name`` and ``raw_line``.
        keep_unknown_keys: Also return ``unknown``, a map of the entries outside the schema.
    """
    rows = (
        _ROW_PARSER.parse(lines)
        .where(is_record())
        .withColumn("event", _ROW_PARSER.root.to(EVENT))
    )
    mismatches = F.when(
        is_parsed(), _ROW_PARSER.root.misfits(EVENT, "event")
    ).otherwise(F.lit(["malformed"]))
    validated = rows.select(
        F.col("file_name").alias("object_name"),
        "raw_line",
        "event",
        mismatches.alias("misfits"),
        *([_unknown_entries()] if keep_unknown_keys else []),
    )
    return validated.withColumn("raw_line", F.when(_is_invalid(), F.col("raw_line")))


def _unknown_entries() -> Column:
    return F.map_filter(
        _ROW_PARSER.root.entries(), lambda key, _: ~key.isin(EVENT.names)
    ).alias("unknown")


def _is_invalid() -> Column:
    return F.size("misfits") > 0


def invalid_rows(rows: DataFrame) -> DataFrame:
    """Return the invalid rows that prevent their files from loading."""
    return rows.where(_is_invalid()).select("object_name", "raw_line", "misfits")


def failed_files(rows: DataFrame) -> DataFrame:
    """Return the ``object_name`` of each file with at least one invalid row."""
    return invalid_rows(rows).select("object_name").distinct()


def load_outcomes(rows: DataFrame, object_names: DataFrame | None = None) -> DataFrame:
    """Return each file's load status (skipped, failed or success), reason and loaded row count.

    Args:
        object_names: The names of all files, so that empty files also get an outcome.
    """
    lines = rows.select("object_name", "misfits")
    if object_names is not None:
        lines = lines.unionByName(
            object_names.toDF("object_name"), allowMissingColumns=True
        )
    counts = lines.groupBy("object_name").agg(
        F.count("misfits").alias("lines"), F.count_if(_is_invalid()).alias("bad_lines")
    )
    skip_reason = staged_name_error(F.col("object_name"))
    reason = F.coalesce(skip_reason, F.when(F.col("bad_lines") > 0, "bad_row"))
    status = F.when(reason.isNull(), "success").when(skip_reason.isNull(), "failed")
    return counts.select(
        "object_name",
        status.otherwise("skipped").alias("status"),
        reason.alias("reason"),
        F.when(reason.isNull(), F.col("lines")).otherwise(0).alias("rows_loaded"),
    )


def discover_columns(rows: DataFrame) -> list[StructField]:
    """Infer a field for each unknown key, using the narrowest type that fits all its values.

    The original key is stored in the field metadata because it may not be a valid column name.
    """
    value = JsonValue("value")
    key_stats = (
        rows.select(F.explode("unknown"))
        .groupBy("key")
        .agg(
            F.array_remove(F.collect_set(value.kind()), "null").alias("kinds"),
            (F.count(value.to(LONG)) < F.count(value.content())).alias(
                "needs_fractions"
            ),
        )
        .orderBy("key")
        .collect()
    )
    column_names = _map_keys_to_column_names(row.key for row in key_stats)
    return [
        StructField(
            column_names[key],
            _infer_type(json_types, needs_double),
            metadata={"key": key},
        )
        for key, json_types, needs_double in key_stats
    ]


def _infer_type(json_types: list[str], needs_double: bool) -> DataType:
    if json_types == ["number"]:
        return DOUBLE if needs_double else LONG
    return BOOLEAN if json_types == ["boolean"] else STRING


def _map_keys_to_column_names(keys: Iterable[str]) -> dict[str, str]:
    """Map JSON keys to column names, using a hash-based name for invalid or colliding keys.

    JSON keys are case-sensitive but column names are not, so distinct keys can collide.
    """
    used_names = {*EVENT.names, *_RESERVED_NAMES}
    names = {}
    for key in keys:
        is_usable = (
            re.fullmatch(r"[A-Za-z]\w*", key, re.ASCII)
            and key.lower() not in used_names
        )
        names[key] = (
            key
            if is_usable
            else f"field_{hashlib.sha256(key.encode()).hexdigest()[:12]}"
        )
        used_names.add(names[key].lower())
    return names


def with_discovered_columns(
    rows: DataFrame, fields: Sequence[StructField]
) -> DataFrame:
    """Flatten parsed events and add the discovered columns; uncastable values become null."""

    def extract_raw_value(field: StructField) -> Column:
        return F.try_element_at("unknown", F.lit(field.metadata["key"])).alias(
            field.name
        )

    def cast_value(field: StructField) -> Column:
        value = JsonValue(f"`{field.name}`")
        if field.dataType in (LONG, BOOLEAN):
            return value.to(field.dataType)
        return value.content().try_cast(field.dataType)

    events = rows.select("object_name", "event.*", *map(extract_raw_value, fields))
    return events.withColumns({field.name: cast_value(field) for field in fields})


def get_discovered_fields(schema: StructType) -> list[StructField]:
    """Return the schema fields created by :func:`discover_columns`."""
    return [field for field in schema if "key" in field.metadata]


def column_completeness(events: DataFrame) -> DataFrame:
    """Return each column's non-null count and whether it was added by schema evolution."""
    non_null_counts = F.create_map(
        *(
            expr
            for field in events.schema
            for expr in (
                F.lit(field.metadata.get("key", field.name)),
                F.count(field.name),
            )
        )
    )
    return (
        events.agg(F.count("*").alias("row_count"), non_null_counts.alias("filled"))
        .select("row_count", F.explode("filled").alias("column_name", "filled_rows"))
        .select(
            "column_name",
            (~F.col("column_name").isin(EVENT.names)).alias("is_added"),
            "row_count",
            "filled_rows",
        )
    )
