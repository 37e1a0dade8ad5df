"""Data profiling of raw files to detect schema drift in the source."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourmill.functions.json_values import JsonValue
from hourmill.functions.text import all_matching_labels, first_matching_label
from hourmill.operators.json_parsing import (
    ProjectedJsonParser,
    VariantJsonParser,
    is_parsed,
)
from hourmill.operators.ranking import top_per_group
from hourmill.plans.raw_events import REQUIRED_KEYS, is_record
from hourmill.schemas import BOOLEAN, LONG, STRING, TIMESTAMP, build_struct
from hourmill.sources.folders import materialize
from hourmill.sources.literals import create_literal_df

# Expected payload keys for each known event type.
EXPECTED_PAYLOAD_KEYS = {
    "PushEvent": (
        "ref",
        "ref_type",
        "push_id",
        "size",
        "distinct_size",
        "head",
        "before",
    ),
    "CreateEvent": ("ref", "ref_type", "master_branch", "description"),
    "DeleteEvent": ("ref", "ref_type", "pusher_type"),
    "WatchEvent": (),
    "IssuesEvent": ("action", "issue"),
    "IssueCommentEvent": ("action", "issue", "comment"),
    "PullRequestEvent": ("action", "pull_request"),
    "PullRequestReviewEvent": ("action", "review", "pull_request"),
    "PullRequestReviewCommentEvent": ("action", "comment", "pull_request"),
    "ForkEvent": ("forkee",),
    "ReleaseEvent": ("action", "release"),
    "MemberEvent": ("action", "member"),
    "GollumEvent": ("pages",),
    "CommitCommentEvent": ("comment",),
    "TeamAddEvent": ("team", "repo"),
    "ProtectBranchEvent": ("protected_branch",),
    "PublicEvent": (),
    "DiscussionEvent": (),
}
KNOWN_TYPES = tuple(EXPECTED_PAYLOAD_KEYS)

# Expected keys of a raw event, at the top level and nested under actor and repo.
EXPECTED_KEYS = (
    "id",
    "type",
    "public",
    "created_at",
    "actor",
    "repo",
    "payload",
    "org",
    "other",
)
EXPECTED_NESTED_KEYS = (
    "actor.id",
    "actor.login",
    "actor.display_login",
    "actor.gravatar_id",
    "actor.url",
    "actor.avatar_url",
    "actor.type",
    "actor.site_admin",
    "repo.id",
    "repo.name",
    "repo.url",
)

# JSON paths monitored for type coercion failures, mapped to their target types.
_CONVERTED_PATHS = {
    "id": STRING,
    "type": STRING,
    "created_at": TIMESTAMP,
    "public": BOOLEAN,
    "actor.site_admin": BOOLEAN,
    "actor.id": LONG,
    "repo.id": LONG,
    "payload.push_id": LONG,
    "payload.size": LONG,
    "payload.distinct_size": LONG,
}

_GOOD_PRESENCE_PERCENT = 99
_MIN_REQUIRED_PRESENCE_PERCENT = 90

_EVENT_PARSER = VariantJsonParser("raw_line")
_PARENT_OBJECTS = {
    "root": _EVENT_PARSER.root,
    "actor": _EVENT_PARSER["actor"],
    "repo": _EVENT_PARSER["repo"],
}


def _parse_objects(
    lines: DataFrame, parser: VariantJsonParser = _EVENT_PARSER
) -> DataFrame:
    return parser.parse(lines).where(is_parsed())


def _raw_event_type(parser: VariantJsonParser = _EVENT_PARSER) -> Column:
    return F.nullif(parser["type"].string(), F.lit(""))


def _unknown_type() -> Column:
    return F.when(~F.col("event_type").isin(*KNOWN_TYPES), F.col("event_type"))


def _missing_keys() -> Column:
    """Return a line's missing ``REQUIRED_KEYS`` in order, or null if it is not a JSON object."""
    return F.array_except(F.lit(list(REQUIRED_KEYS)), "root")


def outlines(lines: DataFrame) -> DataFrame:
    """Replace ``raw_line`` with ``is_record``, the event type and the root, actor and repo keys.

    :func:`schema_verdicts`, :func:`issue_samples`, :func:`field_presence` and :func:`type_mix`
    accept either this output or raw lines, so all four can share a single parse. Input that is
    already in this form is returned unchanged.
    """
    if "raw_line" not in lines.columns:
        return lines
    return _EVENT_PARSER.parse(lines).select(
        *lines.drop("raw_line").columns,
        is_record().alias("is_record"),
        _raw_event_type().alias("event_type"),
        *(parent.keys().alias(name) for name, parent in _PARENT_OBJECTS.items()),
    )


def schema_verdicts(lines: DataFrame) -> DataFrame:
    """Validate each file against the expected schema and summarize its violations."""
    line_results = outlines(lines).select(
        "file_name",
        "is_record",
        _missing_keys().alias("missing"),
        _unknown_type().alias("unknown_type"),
    )
    missing_keys = F.col("missing")

    def count_lines_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    total_records = count_lines_where(F.col("is_record"))
    low_presence_checks = {
        key: 100 * count_lines_where(~F.array_contains(missing_keys, key))
        < _MIN_REQUIRED_PRESENCE_PERCENT * total_records
        for key in sorted(REQUIRED_KEYS)
    }
    schema_results = (
        line_results.groupBy(*line_results.columns)
        .count()
        .groupBy("file_name")
        .agg(
            total_records.alias("total_records"),
            count_lines_where(missing_keys.isNotNull()).alias("valid_records"),
            count_lines_where(F.col("is_record") & missing_keys.isNull()).alias(
                "invalid_json"
            ),
            count_lines_where(F.size(missing_keys) > 0).alias("missing_core_fields"),
            F.sort_array(F.collect_set("unknown_type")).alias("unknown_types"),
            all_matching_labels(low_presence_checks).alias("low_presence"),
        )
    )
    issue_count_sql = (
        "invalid_json + missing_core_fields + size(unknown_types) + size(low_presence)"
    )
    return schema_results.withColumn("passed", F.expr(issue_count_sql) == 0)


def issue_samples(lines: DataFrame, limit: int = 20) -> DataFrame:
    """Return the first ``limit`` schema issues per file, each with its ``line_id``."""
    # A null detail means no issue; an empty string means an issue with no further detail.
    details = {
        "invalid_json": F.when(F.isnull("root"), ""),
        "unknown_event_type": _unknown_type(),
        "other_field_present": F.when(F.array_contains("root", "other"), ""),
        "missing_core_fields": F.nullif(F.array_join(_missing_keys(), ","), F.lit("")),
    }
    exploded_details = F.posexplode(F.array(*details.values())).alias(
        "position", "detail"
    )
    records = outlines(lines).where("is_record")
    issues = records.select("file_name", "line_id", exploded_details).where(
        F.isnotnull("detail")
    )
    return top_per_group(
        issues, "file_name", [F.asc("line_id"), F.asc("position")], limit
    ).select(
        "file_name",
        "row_rank",
        "line_id",
        F.get(F.lit(list(details)), "position").alias("issue"),
        F.nullif("detail", F.lit("")).alias("detail"),
    )


def field_presence(lines: DataFrame) -> DataFrame:
    """Compute the presence rate of each expected key. Keys with null values count as present."""

    def build_counts(path: str) -> Column:
        parent, _, key = path.rpartition(".")
        return F.struct(
            F.lit(path).alias("field_path"),
            F.count("*").alias("total_records"),
            F.count_if(F.array_contains(parent or "root", key)).alias(
                "present_records"
            ),
        )

    percent = F.coalesce(
        F.try_divide(100 * F.col("present_records"), "total_records"), F.lit(0.0)
    )
    conditions = {"OK": percent >= _GOOD_PRESENCE_PERCENT, "LOW": percent > 0}
    return (
        outlines(lines)
        .where("is_record")
        .agg(
            F.inline(F.array(*map(build_counts, EXPECTED_KEYS + EXPECTED_NESTED_KEYS)))
        )
        .withColumns(
            {
                "present_pct": percent,
                "status": first_matching_label(conditions, otherwise="MISSING"),
            }
        )
    )


def coercion_nulls(lines: DataFrame) -> DataFrame:
    """Count source nulls, which are valid, and nulls introduced by type coercion, per field."""
    parser = ProjectedJsonParser("raw_line", _CONVERTED_PATHS)

    def build_counts(path: str) -> Column:
        non_null_count = F.count(parser[path].content())
        converted_count = F.count(parser[path].to(_CONVERTED_PATHS[path]))
        return F.struct(
            F.lit(path).alias("field_path"),
            (F.count("*") - non_null_count).alias("source_nulls"),
            converted_count.alias("converted"),
            (non_null_count - converted_count).alias("coercion_nulls"),
        )

    return _parse_objects(lines, parser).agg(
        F.inline(F.array(*map(build_counts, _CONVERTED_PATHS)))
    )


def json_types(lines: DataFrame) -> DataFrame:
    """Report the keys and JSON value types observed at the top level and under actor and repo."""
    entries = (
        F.struct(F.lit(name).alias("parent_key"), parent.entries().alias("entries"))
        for name, parent in _PARENT_OBJECTS.items()
    )
    observed = (
        _parse_objects(lines)
        .select(F.inline(F.array(*entries)))
        .select("parent_key", F.explode("entries").alias("key_name", "value"))
        .groupBy("parent_key", "key_name", JsonValue("value").kind().alias("kind"))
        .count()
    )
    expected = create_literal_df(
        lines.sparkSession,
        [("root", key, 0) for key in EXPECTED_KEYS],
        build_struct(parent_key=STRING, key_name=STRING, count=LONG),
    )
    status = (
        F.when(F.col("parent_key") != "root", "nested")
        .when(F.col("record_count") == 0, "missing")
        .when(F.col("key_name").isin(*EXPECTED_KEYS), "expected")
        .otherwise("unexpected")
    )
    return (
        observed.unionByName(expected, allowMissingColumns=True)
        .groupBy("parent_key", "key_name")
        .agg(
            F.sum("count").alias("record_count"),
            F.sort_array(F.collect_set("kind")).alias("json_types"),
        )
        .withColumns({"is_mixed": F.size("json_types") > 1, "status": status})
    )


def type_mix(lines: DataFrame) -> DataFrame:
    """Return each event type's percentage of all non-blank lines and whether the type is known."""
    if "raw_line" in lines.columns:
        parser = ProjectedJsonParser("raw_line", {"type": STRING})
        derived_cols = {"is_record": is_record(), "event_type": _raw_event_type(parser)}
        lines = parser.parse(lines).withColumns(derived_cols)
    counts = materialize(
        lines.where("is_record")
        .groupBy("event_type")
        .agg(F.count("*").alias("record_count"))
    )
    total_records = counts.agg(F.sum("record_count")).scalar()
    return counts.withColumns(
        {
            "record_pct": 100 * F.col("record_count") / total_records,
            "is_known": F.col("event_type").isin(*KNOWN_TYPES),
        }
    ).where(F.isnotnull("event_type"))


def payload_coverage(lines: DataFrame) -> DataFrame:
    """Return presence and non-null counts per event type and expected payload key."""
    pairs = [
        (event_type, key)
        for event_type, keys in EXPECTED_PAYLOAD_KEYS.items()
        for key in keys
    ]
    expected = create_literal_df(
        lines.sparkSession, pairs, build_struct(event_type=STRING, payload_key=STRING)
    )
    payloads = _parse_objects(lines).select(
        _EVENT_PARSER["type"].content().alias("event_type"),
        _EVENT_PARSER["payload"].entries().alias("payload"),
    )
    value = F.try_element_at("payload", "payload_key")
    counts = (
        payloads.join(F.broadcast(expected), "event_type")
        .groupBy(*expected.columns)
        .agg(
            F.count("*").alias("event_count"),
            F.count(value).alias("present_count"),
            F.count_if(value.isNotNull() & ~F.is_variant_null(value)).alias(
                "filled_count"
            ),
        )
    )
    return expected.join(counts, expected.columns, "left").fillna(0)
