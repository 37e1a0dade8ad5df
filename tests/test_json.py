"""Tests for the JSON type conversion rules that both parsers must follow."""

from __future__ import annotations

import json
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from hourmill.operators.json_parsing import (
    ProjectedJsonParser,
    VariantJsonParser,
    is_parsed,
)
from hourmill.schemas import BOOLEAN, ID_ARRAY, LONG, STRING, TIMESTAMP, build_struct
from tests.builders import parse_utc, make_df, raw_event
from tests.comparing import assert_same_rows

ID_NAME_SCHEMA = build_struct(id=LONG, name=STRING)

# Per target type: (JSON value, expected result, whether the conversion is lossy).
CONVERSION_CASES = {
    STRING: [
        ('"007"', "007", False),
        ('" é\\n"', " é\n", False),
        ('""', "", False),
        ("-12", "-12", False),
        ("18446744073709551616", "18446744073709551616", False),
        ('"true"', "true", False),
        ('"1.5"', "1.5", False),
        ('"[1]"', "[1]", False),
        ("null", None, False),
        *((value, None, True) for value in ("true", "1.0", "1e3", "[1]", "{}")),
    ],
    LONG: [
        ("7", 7, False),
        ('"007"', 7, False),
        ('"-9223372036854775808"', -(2**63), False),
        ("9223372036854775807", 2**63 - 1, False),
        ("9223372036854775808", None, True),
        *(
            (value, None, True)
            for value in ("1.0", "1e3", "true", "[1]", '""', '"+1"', '"1\\n"')
        ),
    ],
    BOOLEAN: [
        ("true", True, False),
        ('"false"', False, False),
        *((value, None, True) for value in ("1", '"yes"', '"True"')),
    ],
    TIMESTAMP: [
        ('"2026-03-08T02:30:00"', parse_utc("03-08 02:30"), False),
        ('"2026-03-08 02:30:00.5Z"', parse_utc("03-08 02:30:00.5"), False),
        (
            '"2026-03-08T02:30:00.1234567+05:30"',
            parse_utc("03-07 21:00:00.123456"),
            False,
        ),
        ('"2026-03-08T02:30:00-0100"', parse_utc("03-08 03:30"), False),
        ('"2026-02-30T10:00:00Z"', None, True),
        ('"2026-03-08T02:30Z"', None, True),
        *((value, None, True) for value in ('"2026-03-08"', '"now"', "1772943000")),
    ],
    ID_ARRAY: [
        ('[3, "1", 3]', [3, 1, 3], False),
        ('[1, "x", null]', [1, None, None], True),
        ("null", [], False),
        ('"[1]"', [], True),
    ],
    ID_NAME_SCHEMA: [
        ('{"name": "a", "id": 1, "more": []}', (1, "a"), False),
        ('{"id": "x", "name": "a"}', (None, "a"), True),
        ('{"ID": 1}', (None, None), False),
        *((value, None, True) for value in ('"{}"', '""', '[{"id": 1}]')),
    ],
    ArrayType(ID_NAME_SCHEMA): [
        ('[{"id": 1}, 2, {"name": "a"}]', [(1, None), None, (None, "a")], True)
    ],
}


@pytest.fixture(params=["whole", "skimmed"])
def parser_for(request):
    if request.param == "whole":
        return lambda paths: VariantJsonParser("text")
    return lambda paths: ProjectedJsonParser("text", paths)


def make_text_df(spark, values):
    return make_df(
        spark, ({"text": text} for text in values), build_struct(text=STRING)
    )


@pytest.mark.parametrize(
    "data_type", CONVERSION_CASES, ids=lambda data_type: data_type.simpleString()
)
def test_value_converts_or_becomes_null_without_affecting_other_fields(
    spark, parser_for, data_type
):
    expected = [
        (
            f'{{"value": {value}, "next": 1}}',
            converted,
            ["value"] if is_lossy else [],
            1,
        )
        for value, converted, is_lossy in CONVERSION_CASES[data_type]
    ]
    parser = parser_for({"value": data_type, "next": LONG})
    schema = build_struct(value=data_type, next=LONG)
    parsed_df = parser.parse(make_text_df(spark, (row[0] for row in expected)))
    actual = parsed_df.withColumn("typed", parser.root.to(schema)).select(
        "text",
        "typed.value",
        parser.root.misfits(schema, "typed").alias("misfits"),
        "typed.next",
    )
    assert_same_rows(actual, expected)


def test_malformed_json_handling_matches_python_parser(spark, parser_for):
    # The corruption is synthetic: truncation at every offset, plus random edits.
    line, rng = raw_event(), random.Random(1)
    corrupted_lines = {line[:offset] for offset in range(len(line) + 1)}
    corrupted_lines |= {line[offset:] for offset in range(len(line))}
    corrupted_lines |= {
        line + suffix
        for suffix in (line, f",{line}", "]", "}", " x", ',"a":1', '],"end":1}')
    }
    for _ in range(2000):
        start = rng.randrange(len(line))
        replacement = "".join(rng.choices('{}[]",:\\ \t1x', k=rng.randrange(3)))
        corrupted_lines.add(
            line[:start] + replacement + line[start + rng.randrange(4) :]
        )

    def parse_with_stdlib(text: str) -> tuple:
        try:
            value = json.loads(text)
        except ValueError:
            return text, False, None
        if not isinstance(value, dict):
            return text, False, None
        return text, True, value.get("repo", {}).get("name")

    parser = parser_for({"actor.login": STRING, "repo.name": STRING})
    actual = parser.parse(make_text_df(spark, corrupted_lines)).select(
        "text",
        is_parsed().alias("is_parsed"),
        parser["repo.name"].to(STRING).alias("name"),
    )
    assert_same_rows(actual, list(map(parse_with_stdlib, corrupted_lines)))


def test_distinguishes_missing_key_from_null_value(spark, parser_for):
    json_types = {
        "null": "null",
        "1.5": "number",
        '"1"': "string",
        "false": "boolean",
        "[]": "array",
    }
    expected = [("{}", False, None), ('{"a":{}}', True, "object")]
    expected += [
        (f'{{"a":{value}}}', True, json_type) for value, json_type in json_types.items()
    ]
    parser = parser_for({"a": STRING})
    is_present = F.array_contains(parser.root.keys(), "a")
    actual = parser.parse(make_text_df(spark, (row[0] for row in expected))).select(
        "text", is_present.alias("is_present"), parser["a"].kind().alias("kind")
    )
    assert_same_rows(actual, expected)


@pytest.mark.parametrize(
    "parser", [VariantJsonParser("text"), ProjectedJsonParser("text", {"id": LONG})]
)
def test_duplicate_key_keeps_last_value_regardless_of_session_config(spark, parser):
    strict_session = spark.newSession()
    strict_session.conf.set("spark.sql.variant.allowDuplicateKeys", False)
    parsed_df = parser.parse(
        make_df(
            strict_session, [{"text": '{"id": 1, "id": 2}'}], build_struct(text=STRING)
        )
    )
    assert_same_rows(
        parsed_df.select(is_parsed(), parser["id"].to(LONG).alias("id")), [(True, 2)]
    )
