"""Strict, field-by-field conversion of untrusted JSON.

With Spark's typed JSON reader, one malformed field can corrupt others, and VARIANT casts are too
permissive: they coerce 1.9 to the integer 1 and "yes" to true. This module converts each value
independently and returns null if it is invalid. Accepted values by target type:

=========  =====================================================================
text       a string, or an integer as its digits
integer    digits with an optional minus sign, quoted or unquoted, within 64 bits
boolean    ``true`` or ``false``, quoted or unquoted
timestamp  an ISO-8601 date and time with seconds; UTC unless an offset is given
struct     an object, projected to the declared fields
array      an array; any other value becomes an empty array
=========  =====================================================================

Expressions are built as SQL strings, so they reach Spark in a single call regardless of schema
depth. Only declared field names are interpolated into the SQL, never data.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    LongType,
    StringType,
    StructType,
    TimestampType,
    VariantType,
)

_INTEGER_PATTERN = r"\A-?\d+\z"
_LARGE_INTEGER_PATTERN = r"\A-?\d{19,}\z"
_ISO_TIMESTAMP_PATTERN = (
    r"\A(?!0000)\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:\.\d+)?(?:Z|[+-]\d\d(?::?\d\d)?)?\z"
)
_NAIVE_TIMESTAMP_SUFFIX_PATTERN = r":\d\d:[\d.]+\z"
_NON_STRING_JSON_PATTERN = r"(?s)\A(?:true|false|-?\d++[.eE][\d.eE+-]++|[\[{].*[\]}])\z"
_FLOAT_CANDIDATE_PATTERN = r"[:,\[]\s*+-?\d++[.eE][\d.eE+-]++\s*+[,\]}]"
# Group 2 captures the next number with a fraction or exponent; group 1 captures the text before it.
_NEXT_FLOAT_PATTERN = (
    r'\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+"|-?\d++(?![.eE]))*+)(-?\d[\d.eE+-]*+)'
)

# Casts to these types succeed for any object and any array respectively, without copying the contents.
_ANY_OBJECT_SCHEMA = "struct<_: boolean>"
_ANY_ARRAY_SCHEMA = f"array<{_ANY_OBJECT_SCHEMA}>"


@dataclass(frozen=True)
class JsonValue:
    """The value at ``path`` in the VARIANT SQL expression ``source``. Index it for nested fields."""

    source: str
    path: str = "$"

    def __getitem__(self, dotted_path: str) -> JsonValue:
        key, _, subpath = dotted_path.partition(".")
        return self._child(key)[subpath] if subpath else self._child(key)

    def to(self, data_type: DataType) -> Column:
        """Convert the value to ``data_type`` using this module's strict rules."""
        return F.expr(self._converted(data_type))

    def misfits(self, schema: StructType, converted_col: str) -> Column:
        """Return the names of fields containing a non-null value that failed conversion, at any depth.

        Args:
            converted_col: Name of the column holding this value converted to ``schema``.
        """
        failure_conditions = self._lost_in_fields(schema, converted_col)
        name_exprs = (
            f"IF({condition}, '{name}', '')"
            for name, condition in failure_conditions.items()
        )
        return F.expr(f"array_remove(array({', '.join(name_exprs)}), '')")

    def keys(self) -> Column:
        """Return an object's keys, including those with null values, or null for non-objects."""
        return F.expr(f"map_keys({self._get(f'map<string, {_ANY_OBJECT_SCHEMA}>')})")

    def is_object(self) -> Column:
        """Return whether the value is a JSON object."""
        return F.expr(self._is_object())

    def is_blank(self) -> Column:
        """Return whether the value is missing, null, or an empty or whitespace-only string."""
        has_content = rf"coalesce({self._content()} RLIKE r'\S', false)"
        return F.expr(f"NOT IF({self._is_object()}, true, {has_content})")

    def string(self) -> Column:
        """Return the content of a JSON string, or null for any other JSON type."""
        return F.expr(f"IF({self._is_string()}, {self._content()}, NULL)")

    def content(self) -> Column:
        """Return the value as text: strings are unquoted, null stays null, other values are JSON."""
        return F.expr(self._content())

    def json(self) -> Column:
        """Serialize the value to JSON, or return null if it is missing or null."""
        return F.expr(f"nullif(to_json({self._get('variant')}), 'null')")

    def elements(self) -> Column:
        """Return a JSON array as an array of VARIANT values, or null for non-arrays."""
        return F.expr(self._get("array<variant>"))

    def element_count(self) -> Column:
        """Return an array's length without copying its elements, or null for non-arrays."""
        return F.expr(f"array_size({self._get(_ANY_ARRAY_SCHEMA)})")

    def entries(self) -> Column:
        """Return a JSON object as a map of keys to VARIANT values, or null for non-objects."""
        return F.expr(self._get("map<string, variant>"))

    def kind(self) -> Column:
        """Return the JSON type (object, array, string, boolean, null or number), or null if missing."""
        return F.expr(f"""CASE WHEN {self._is_object()} THEN 'object'
                     WHEN {self._get(_ANY_ARRAY_SCHEMA)} IS NOT NULL THEN 'array'
                     ELSE decode({self._spark_type()}, 'STRING', 'string', 'BOOLEAN', 'boolean',
                                 'VOID', 'null', NULL, NULL, 'number') END""")

    def _converted(self, data_type: DataType) -> str:
        match data_type:
            case StringType():
                return f"IF({self._is_text()}, {self._content()}, NULL)"
            case LongType():
                return f"IF({self._is_integer()}, try_cast({self._content()} AS BIGINT), NULL)"
            case BooleanType():
                return f"try_element_at(map('true', true, 'false', false), {self._content()})"
            case TimestampType():
                timestamp = (
                    f"regexp_extract({self._content()}, r'{_ISO_TIMESTAMP_PATTERN}', 0)"
                )
                timestamp_with_tz = f"regexp_replace({timestamp}, r'{_NAIVE_TIMESTAMP_SUFFIX_PATTERN}', '$0Z')"
                return f"try_cast({timestamp_with_tz} AS TIMESTAMP)"
            case StructType():
                fields = (
                    f"'{f.name}', {self[f.name]._converted(f.dataType)}"
                    for f in data_type
                )
                return (
                    f"IF({self._is_object()}, named_struct({', '.join(fields)}), NULL)"
                )
            case ArrayType():
                item_expr = JsonValue("item")._converted(data_type.elementType)
                array_expr = f"coalesce({self._get('array<variant>')}, array())"
                return f"transform({array_expr}, item -> {item_expr})"
        raise TypeError(f"JSON values do not convert to {data_type.simpleString()}")

    def _lost_in_fields(self, schema: StructType, converted_col: str) -> dict[str, str]:
        return {
            f.name: self[f.name]._lost(f.dataType, f"{converted_col}.`{f.name}`")
            for f in schema
        }

    def _lost(self, data_type: DataType, converted_col: str) -> str:
        is_not_null = f"{self._content()} IS NOT NULL"
        match data_type:
            case StructType():
                any_field_failed = " OR ".join(
                    self._lost_in_fields(data_type, converted_col).values()
                )
                return f"IF({converted_col} IS NULL, {is_not_null}, {any_field_failed})"
            case ArrayType():
                item_failed = JsonValue("item")._lost(
                    data_type.elementType, f"{converted_col}[place]"
                )
                failure_flags = f"transform({self._get('array<variant>')}, (item, place) -> {item_failed})"
                return f"coalesce(array_contains({failure_flags}, true), {is_not_null})"
        return f"({converted_col} IS NULL AND {is_not_null})"

    def _child(self, key: str) -> JsonValue:
        return JsonValue(self.source, f"{self.path}.{key}")

    def _get(self, sql_type: str) -> str:
        return f"try_variant_get({self.source}, '{self.path}', '{sql_type}')"

    def _spark_type(self) -> str:
        return f"schema_of_variant({self.source if self.path == '$' else self._get('variant')})"

    def _content(self) -> str:
        return self._get("string")

    def _is_object(self) -> str:
        return f"({self._get(_ANY_OBJECT_SCHEMA)} IS NOT NULL)"

    def _is_string(self) -> str:
        return f"{self._spark_type()} = 'STRING'"

    def _is_text(self) -> str:
        is_large_integer = f"{self._content()} RLIKE r'{_LARGE_INTEGER_PATTERN}'"
        return f"({self._spark_type()} IN ('STRING', 'BIGINT') OR {is_large_integer})"

    def _is_integer(self) -> str:
        # VARIANT renders 1.0 as 1, so the regex alone cannot identify an integer.
        return f"{self._content()} RLIKE r'{_INTEGER_PATTERN}' AND {self._is_text()}"


@dataclass(frozen=True, kw_only=True)
class ExtractedJsonValue(JsonValue):
    """A JSON value already extracted from ``document`` into ``field``, with data type ``shape``.

    Most operations need only the extracted text. ``source`` re-parses the whole document, so it is
    evaluated only in rare ambiguous cases, such as whether ``[1]`` was an array or a string.
    """

    document: str
    field: str
    shape: DataType

    def json(self) -> Column:
        # Extracting from the raw JSON preserves key order. Spark would convert decimals to doubles,
        # so temporarily quote them as strings, prefixed with the document's hash as a marker.
        document = F.col(self.document)
        marker = F.format_string("%x:", F.xxhash64(document))
        quoted_json = F.regexp_replace(
            document, _NEXT_FLOAT_PATTERN, F.format_string('$1"%s$2"', marker)
        )
        marked_float_pattern = F.format_string(r'"?%s([\d.eE+-]+)"?', marker)
        lossless_json = F.regexp_replace(
            F.get_json_object(quoted_json, self.path), marked_float_pattern, "$1"
        )
        return (
            F.when(~self.is_object() & (self.kind() == "string"), super().json())
            .when(document.rlike(_FLOAT_CANDIDATE_PATTERN), lossless_json)
            .otherwise(F.get_json_object(document, self.path))
        )

    def _child(self, key: str) -> JsonValue:
        if not isinstance(self.shape, StructType) or key not in self.shape.names:
            return super()._child(key)
        child_field = f"{self.field}.`{key}`"
        child_type = self.shape[key].dataType
        if isinstance(child_type, VariantType):
            return JsonValue(child_field)
        return replace(
            self, path=f"{self.path}.{key}", field=child_field, shape=child_type
        )

    def _content(self) -> str:
        return self.field if isinstance(self.shape, StringType) else super()._content()

    def _is_object(self) -> str:
        if isinstance(self.shape, StructType):
            return f"({self.field} IS NOT NULL)"
        return f"IF(startswith({self.field}, '{{'), {super()._is_object()}, false)"

    def _is_string(self) -> str:
        return f"IF({self._is_integer()}, {super()._is_string()}, {self._is_text()})"

    def _is_text(self) -> str:
        return f"IF({self._content()} RLIKE r'{_NON_STRING_JSON_PATTERN}', {super()._is_string()}, true)"

    def _is_integer(self) -> str:
        return f"{self._content()} RLIKE r'{_INTEGER_PATTERN}'"
