"""Parse, validate and flatten lines from raw hourly files into typed events."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from hourmill.functions.file_names import is_hourly_name
from hourmill.functions.text import all_matching_labels, is_blank
from hourmill.functions.times import timestamp_literal
from hourmill.operators.caching import with_columns_no_pushdown
from hourmill.operators.json_parsing import (
    PARSED_COLUMN,
    ProjectedJsonParser,
    is_parsed,
)
from hourmill.schemas import LONG, STRING, TIMESTAMP, BASE_EVENT

PROCESSOR_ID = "EVENT_PROCESSOR"

# A raw event is rejected if any of these keys is missing or blank.
REQUIRED_KEYS = ("id", "type", "created_at", "actor", "repo")

# Maps each flattened event column to its JSON path in the raw event.
RAW_PATHS = {
    "event_id": "id",
    "event_type": "type",
    "created_at": "created_at",
    "actor_id": "actor.id",
    "actor_login": "actor.login",
    "actor_display_login": "actor.display_login",
    "actor_gravatar_id": "actor.gravatar_id",
    "actor_url": "actor.url",
    "actor_avatar_url": "actor.avatar_url",
    "actor_type": "actor.type",
    "actor_site_admin": "actor.site_admin",
    "repo_id": "repo.id",
    "repo_name": "repo.name",
    "repo_url": "repo.url",
    "public": "public",
    "payload_ref": "payload.ref",
    "payload_ref_type": "payload.ref_type",
    "payload_push_id": "payload.push_id",
    "payload_size": "payload.size",
    "payload_distinct_size": "payload.distinct_size",
    "payload_head": "payload.head",
    "payload_before": "payload.before",
    "payload_issue_labels": "payload.issue.labels",
}

# A file succeeds only if fewer than one in this many lines is rejected.
_LINES_PER_TOLERATED_ERROR = 10


def build_validating_parser(paths: Mapping[str, DataType]) -> ProjectedJsonParser:
    """Build a ``raw_line`` parser for ``paths`` plus the paths the validation rules need."""
    validation_paths = {
        "id": STRING,
        "type": STRING,
        "created_at": TIMESTAMP,
        "actor.id": LONG,
        "repo.id": LONG,
    }
    return ProjectedJsonParser("raw_line", {**validation_paths, **paths})


VALIDATION_ONLY_PARSER = build_validating_parser({})
FLAT_EVENT_PARSER = build_validating_parser(
    {RAW_PATHS[f.name]: f.dataType for f in BASE_EVENT}
)


def flat_event_columns(run_time: datetime) -> list[Column]:
    """Return the event and ETL audit columns for lines parsed by ``FLAT_EVENT_PARSER``."""
    return [
        *(
            FLAT_EVENT_PARSER[RAW_PATHS[f.name]].to(f.dataType).alias(f.name)
            for f in BASE_EVENT
        ),
        timestamp_literal(run_time).alias("etl_create_ts"),
        F.lit(PROCESSOR_ID).alias("etl_create_id"),
    ]


def is_record() -> Column:
    """Return whether a parsed line is non-blank."""
    return is_parsed() | ~is_blank(F.col("raw_line"))


def violated_rules(parser: ProjectedJsonParser, run_time: datetime) -> Column:
    """Return the names of all validation rules that a parsed line violates.

    Unparseable timestamps and unknown event types are not violations: new types appear without
    notice, and an event is still valid without a usable timestamp.
    """
    rules = {key: parser[key].is_blank() for key in REQUIRED_KEYS}
    for entity in ("actor", "repo"):
        rules[f"{entity}_id"] = F.coalesce(
            parser[entity]["id"].to(LONG) < 0, F.lit(True)
        )
    rules["created_at_future"] = parser["created_at"].to(TIMESTAMP) > timestamp_literal(
        run_time
    )
    return F.when(is_parsed(), all_matching_labels(rules)).otherwise(
        F.lit(["malformed"])
    )


def validate_lines(
    lines: DataFrame,
    run_time: datetime,
    parser: ProjectedJsonParser = VALIDATION_ONLY_PARSER,
) -> DataFrame:
    """Parse lines and add rejection ``reasons``: null if a line is blank, empty if it is accepted.

    Args:
        lines: Rows with ``file_name`` and ``raw_line``; other columns are preserved.
        run_time: Events later than this are rejected.
        parser: A parser from :func:`build_validating_parser` covering the fields read downstream.
    """
    rule_violations = F.when(
        is_hourly_name(F.col("file_name")), violated_rules(parser, run_time)
    )
    reasons = rule_violations.otherwise(F.lit(["bad_file_name"]))
    return with_columns_no_pushdown(
        parser.parse(lines), reasons=F.when(is_record(), reasons)
    )


def is_accepted() -> Column:
    """Return whether a line passed validation."""
    return F.array_size("reasons") == 0


def is_rejected() -> Column:
    """Return whether a line failed validation and should be quarantined."""
    return F.array_size("reasons") > 0


def accepted_events(lines: DataFrame, run_time: datetime) -> DataFrame:
    """Return the lineage columns followed by the flattened event for each accepted line."""
    lineage_columns = [column for column in lines.columns if column != "raw_line"]
    accepted = validate_lines(lines, run_time, FLAT_EVENT_PARSER).where(is_accepted())
    return accepted.select(*lineage_columns, *flat_event_columns(run_time))


def validate_and_project_lines(
    lines: DataFrame, run_time: datetime, flatten: bool = True
) -> DataFrame:
    """Validate lines and keep only the data needed downstream.

    Rejected lines keep ``raw_line``; accepted lines get an ``event`` struct if ``flatten`` is set.
    The result is a fraction of the input size, so a job can cache it while writing its outputs.
    """
    projections = {"raw_line": F.when(is_rejected(), F.col("raw_line"))}
    if flatten:
        projections["event"] = F.when(
            is_accepted(), F.struct(*flat_event_columns(run_time))
        )
    validated = validate_lines(
        lines, run_time, FLAT_EVENT_PARSER if flatten else VALIDATION_ONLY_PARSER
    )
    return validated.withColumns(projections).drop(PARSED_COLUMN)


def rejected_lines(validated: DataFrame) -> DataFrame:
    """Return the rejected lines, unchanged, with their rejection reasons."""
    return validated.where(is_rejected()).select("file_name", "raw_line", "reasons")


def count_rule_violations(validated: DataFrame) -> DataFrame:
    """Count failing lines per file and rule, and how many of them fail only that rule."""
    return (
        validated.select(
            "file_name", "reasons", F.explode("reasons").alias("rule_name")
        )
        .groupBy("file_name", "rule_name")
        .agg(
            F.count("*").alias("failed_lines"),
            F.count_if(F.size("reasons") == 1).alias("only_reason_lines"),
        )
    )


def file_results(validated: DataFrame, seconds: float) -> DataFrame:
    """Return each file's record counts, success flag and completion log line for monitoring.

    Args:
        seconds: Batch duration. Files are processed together, so they all report this value.
    """
    counts = validated.groupBy("file_name").agg(
        F.count("reasons").alias("records_in"),
        F.count_if(is_accepted()).alias("records_out"),
        F.count_if(is_rejected()).alias("errors"),
        F.count_if(F.array_contains("reasons", "created_at_future")).alias("warnings"),
    )
    is_below_error_threshold = F.col("errors") * _LINES_PER_TOLERATED_ERROR < F.col(
        "records_in"
    )
    log_format = f"Completed %s: %d in, %d out, %d errors, {seconds:.1f}s"
    return counts.withColumns(
        {
            "success": (F.col("records_out") > 0) & is_below_error_threshold,
            "log_line": F.format_string(
                log_format, "file_name", "records_in", "records_out", "errors"
            ),
        }
    )
