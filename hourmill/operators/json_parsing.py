"""Parse a JSON string column once for reuse by :class:`JsonValue` expressions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType, VariantType

from hourmill.functions.json_values import JsonValue, ExtractedJsonValue
from hourmill.operators.caching import with_columns_no_pushdown
from hourmill.schemas import LONG, STRING, build_struct
from hourmill.session import allow_duplicate_keys

PARSED_COLUMN = "parsed"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "trouble",
}


def is_parsed() -> Column:
    """Return whether the row's text was parsed as exactly one JSON object."""
    return F.isnotnull(PARSED_COLUMN)


class VariantJsonParser:
    """Parses each full document into a VARIANT, for when the keys are not known in advance."""

    root = JsonValue(PARSED_COLUMN, "$.items[0]")

    def __init__(self, text_column: str) -> None:
        self._text = text_column

    def __getitem__(self, dotted_path: str) -> JsonValue:
        return self.root[dotted_path]

    def parse(self, df: DataFrame) -> DataFrame:
        """Add the parsed column read by this parser's values and by :func:`is_parsed`."""
        allow_duplicate_keys(df.sparkSession)
        envelope_df = with_columns_no_pushdown(
            df, _envelope=F.try_parse_json(F.expr(self._envelope()))
        )
        validated = F.when(self._holds_one_object("_envelope"), F.col("_envelope"))
        return with_columns_no_pushdown(envelope_df, **{PARSED_COLUMN: validated}).drop(
            "_envelope"
        )

    def _envelope(self) -> str:
        """Return a SQL expression that wraps the text in a JSON envelope.

        Spark's parsers stop after the first value and ignore trailing content. A text is
        exactly one value if the envelope has one item and still ends with the text's hash.
        """
        return f"""concat('{{"items":[', {self._text}, '],"end":', xxhash64({self._text}), '}}')"""

    def _holds_one_object(self, variant_sql: str) -> Column:
        envelope = JsonValue(variant_sql)
        return (
            (envelope["end"].content() == F.xxhash64(self._text).cast("string"))
            & (envelope["items"].element_count() == 1)
            & envelope["items[0]"].is_object()
        )


class ProjectedJsonParser(VariantJsonParser):
    """Extracts selected paths from each document, at about a quarter of the cost of a full parse.

    Args:
        paths: The dotted paths to extract, mapped to the types they will be read as.
    """

    def __init__(self, text_column: str, paths: Mapping[str, DataType]) -> None:
        super().__init__(text_column)
        variant_sql = f"try_parse_json({text_column})"
        schema = _build_schema(paths)
        self.root = ExtractedJsonValue(
            variant_sql, document=text_column, field=PARSED_COLUMN, shape=schema
        )

    def parse(self, df: DataFrame) -> DataFrame:
        allow_duplicate_keys(df.sparkSession)
        item_schema = self.root.shape
        envelope_schema = build_struct(
            items=ArrayType(item_schema), end=LONG, trouble=STRING
        )
        projection = F.from_json(
            F.expr(self._envelope()), envelope_schema, _STRICT_JSON_OPTIONS
        )
        is_valid = F.expr("_skim.trouble IS NULL AND size(_skim.items) = 1") & (
            F.col("_skim.end") == F.xxhash64(self._text)
        )
        # A corrupt record means either malformed JSON or just a parent that is not an object.
        # Fall back to a full parse to distinguish the two.
        variant_sql = f"try_parse_json({self._envelope()})"
        fields = F.when(is_valid, F.expr("_skim.items[0]")).when(
            self._holds_one_object(variant_sql),
            F.try_variant_get(
                F.expr(variant_sql), "$.items[0]", item_schema.simpleString()
            ),
        )
        projected_df = with_columns_no_pushdown(df, _skim=projection)
        return with_columns_no_pushdown(projected_df, **{PARSED_COLUMN: fields}).drop(
            "_skim"
        )


def _build_schema(paths: Mapping[str, DataType]) -> StructType:
    """Build a schema whose leaves accept any JSON value: STRING for scalars, VARIANT for arrays."""
    leaves, parents = {}, {}
    for path, data_type in paths.items():
        key, _, subpath = path.partition(".")
        if subpath:
            parents.setdefault(key, {})[subpath] = data_type
        elif isinstance(data_type, StructType):
            parents.setdefault(key, {}).update({f.name: f.dataType for f in data_type})
        else:
            leaves[key] = VariantType() if isinstance(data_type, ArrayType) else STRING
    return build_struct(
        **leaves | {key: _build_schema(subpaths) for key, subpaths in parents.items()}
    )
