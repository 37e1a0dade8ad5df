"""Data quality queries: raw file profiling and event table integrity checks."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from hourmill.jobs.audit import audit_landing
from hourmill.plans import integrity, profiles, raw_events
from hourmill.queries.defaults import (
    FIRST_HOUR,
    LAST_HOUR,
    REPORT_TIME,
    RUN_TIME,
    create_landing_folder,
    create_warehouse_with_events,
)
from hourmill.sources.folders import create_scratch_folder
from hourmill.sources.inputs import read_input


def _read_archive_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "archive_lines")


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "activity_events")


def archive_schema_verdict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the schema validation result for each raw file."""
    return profiles.schema_verdicts(_read_archive_lines(spark, data_dir))


def archive_issue_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 20 schema issues in each raw file."""
    return profiles.issue_samples(_read_archive_lines(spark, data_dir))


def field_presence_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each expected key is present in raw events."""
    return profiles.field_presence(_read_archive_lines(spark, data_dir))


def json_type_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the keys and JSON value types in raw events, flagging unexpected keys."""
    return profiles.json_types(_read_archive_lines(spark, data_dir))


def raw_event_type_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of event types in the raw files, flagging unknown types."""
    return profiles.type_mix(_read_archive_lines(spark, data_dir))


def payload_field_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the coverage of expected payload keys for each event type."""
    return profiles.payload_coverage(_read_archive_lines(spark, data_dir))


def coercion_null_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count source nulls and nulls caused by failed casts for each field."""
    return profiles.coercion_nulls(_read_archive_lines(spark, data_dir))


def validation_rule_counts(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Count the lines that fail each validation rule, per raw file."""
    return raw_events.count_rule_violations(
        raw_events.validate_lines(_read_archive_lines(spark, data_dir), run_time)
    )


def reconcile_landing_with_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each field's distinct count between the event table and the raw files."""
    return integrity.reconcile(
        _events(spark, data_dir), _read_archive_lines(spark, data_dir)
    )


def audit_landing_folder(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Validate each landing file's schema and count its events missing from the event table."""
    warehouse = create_warehouse_with_events(spark, data_dir)
    landing_folder = create_landing_folder(spark, data_dir)
    return audit_landing(
        warehouse,
        landing_folder.path,
        create_scratch_folder(spark, "audit").path,
        run_time,
    )


def verify_loaded_hours(
    spark: SparkSession,
    data_dir: str,
    first_hour: datetime = FIRST_HOUR,
    last_hour: datetime = LAST_HOUR,
    least_rows: int = integrity.MIN_ROWS_PER_HOUR,
    most_rows: int = integrity.MAX_ROWS_PER_HOUR,
) -> DataFrame:
    """Check each hour for missing data, out-of-range row counts and duplicate event IDs."""
    events = _events(spark, data_dir)
    return integrity.check_hourly_integrity(
        events, first_hour, last_hour, least_rows, most_rows
    )


def duplicate_event_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the event IDs that appear more than once in the event table."""
    return integrity.find_duplicate_events(_events(spark, data_dir))


def output_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flattened events that violate a validation rule."""
    required_columns = [
        rule.column for rule in integrity.EVENT_RULES if not rule.nullable
    ]
    return integrity.find_rule_violations(_events(spark, data_dir)).select(
        *required_columns, "violations"
    )


def table_freshness(
    spark: SparkSession, data_dir: str, report_time: datetime = REPORT_TIME
) -> DataFrame:
    """Return the row count and freshness metrics of the event table."""
    return integrity.freshness_summary(_events(spark, data_dir), report_time)
