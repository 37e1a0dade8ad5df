"""Data quality checks for the event table: completeness, freshness, uniqueness, reconciliation."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from hourmill.functions.measures import sum_or_zero
from hourmill.functions.text import all_matching_labels, first_matching_label, is_blank
from hourmill.functions.times import timestamp_literal
from hourmill.operators.calendar import hourly_range
from hourmill.operators.joins import filter_by_keys
from hourmill.plans.marts import event_hour
from hourmill.plans.raw_events import (
    FLAT_EVENT_PARSER,
    RAW_PATHS,
    VALIDATION_ONLY_PARSER,
    is_accepted,
    validate_lines,
)
from hourmill.schemas import EVENT, BOOLEAN, LONG, ETL_METADATA, STRING, TIMESTAMP

# Expected range for the hourly event count.
MIN_ROWS_PER_HOUR = 50_000
MAX_ROWS_PER_HOUR = 300_000

# A row with a null in one of these columns is incomplete.
_KEY_COLUMNS = ("event_id", "event_type", "actor_login", "repo_name", "etl_create_id")


@dataclass(frozen=True)
class ColumnRule:
    """Validation constraints for one column. A null can only violate ``nullable``."""

    column: str
    data_type: DataType
    nullable: bool = False
    allowed: Sequence[Any] | None = None
    minimum: Any = None
    maximum: Any = None

    def tests(self) -> dict[str, Column]:
        """Return the rule's violation conditions, keyed by violation label."""
        value = F.col(self.column)
        cast_value = value.try_cast(self.data_type)
        checks = {} if self.nullable else {"null": value.isNull()}
        checks["wrong_type"] = value.isNotNull() & cast_value.isNull()
        if self.allowed is not None:
            checks["not_allowed"] = cast_value.isNotNull() & ~cast_value.isin(
                *self.allowed
            )
        if self.minimum is not None:
            checks["below_min"] = cast_value < F.lit(self.minimum)
        if self.maximum is not None:
            checks["above_max"] = cast_value > F.lit(self.maximum)
        return {
            f"{self.column}:{label}": condition for label, condition in checks.items()
        }


# Validation rules for flattened events. Any event type is allowed, as new ones appear unannounced.
EVENT_RULES = (
    ColumnRule("event_id", STRING),
    ColumnRule("event_type", STRING),
    ColumnRule("created_at", TIMESTAMP),
    ColumnRule("actor_id", LONG, minimum=1),
    ColumnRule("actor_login", STRING),
    ColumnRule("repo_id", LONG, minimum=1),
    ColumnRule("repo_name", STRING),
    ColumnRule("public", BOOLEAN, nullable=True),
)


def find_rule_violations(
    df: DataFrame, rules: Sequence[ColumnRule] = EVENT_RULES
) -> DataFrame:
    """Return rows that violate any rule, with all failed checks listed in ``violations``."""
    checks = {
        label: condition for rule in rules for label, condition in rule.tests().items()
    }
    return df.withColumn("violations", all_matching_labels(checks)).where(
        F.size("violations") > 0
    )


def check_hourly_integrity(
    events: DataFrame,
    first_hour: datetime,
    last_hour: datetime,
    min_rows: int = MIN_ROWS_PER_HOUR,
    max_rows: int = MAX_ROWS_PER_HOUR,
) -> DataFrame:
    """Check each hour for missing data, abnormal volume and duplicate event ids.

    Returns one row for every hour in the range, even if empty, and for any other hour with
    events. Events with a null timestamp are grouped into a separate row that always fails.
    """
    is_incomplete = F.greatest(*map(F.isnull, _KEY_COLUMNS))
    id_counts = events.groupBy(event_hour(), "event_id").agg(
        F.count("*").alias("copies"), F.count_if(is_incomplete).alias("incomplete")
    )
    expected_hours = hourly_range(events.sparkSession, first_hour, last_hour, "hour")
    hourly_counts = (
        id_counts.unionByName(expected_hours, allowMissingColumns=True)
        .groupBy("hour")
        .agg(
            sum_or_zero("copies").alias("row_count"),
            F.count_if(F.isnotnull("event_id") & (F.col("copies") > 1)).alias(
                "duplicate_ids"
            ),
            sum_or_zero("incomplete").alias("incomplete_rows"),
        )
    )
    row_count = F.col("row_count")
    status = first_matching_label(
        {
            "missing": row_count == 0,
            "low": row_count < min_rows,
            "high": row_count > max_rows,
        },
        otherwise="ok",
    )
    passed = F.isnotnull("hour") & (status == "ok") & (F.col("duplicate_ids") == 0)
    return hourly_counts.withColumns({"volume_status": status, "passed": passed})


def find_duplicate_events(events: DataFrame) -> DataFrame:
    """Return duplicate event ids with the number of loads and hours each appears in."""
    return (
        events.where(F.isnotnull("event_id"))
        .groupBy("event_id")
        .agg(
            F.count("*").alias("copies"),
            # collect_set needs one shuffle where count_distinct needs two, and set size is bounded
            # by the table's loads and hours. Wrapping in a struct makes null count as a value.
            F.size(F.collect_set(F.struct("etl_create_ts")))
            .cast("long")
            .alias("loads"),
            F.size(F.collect_set(F.struct(event_hour())))
            .cast("long")
            .alias("event_hours"),
            F.min("etl_create_ts").alias("first_loaded"),
            F.max("etl_create_ts").alias("last_loaded"),
        )
        .where(F.col("copies") > 1)
    )


def freshness_summary(
    events: DataFrame, report_time: datetime, lookback: timedelta = timedelta(minutes=5)
) -> DataFrame:
    """Return a single-row summary of the event table's size and freshness."""
    return events.agg(
        F.count("*").alias("row_count"),
        F.min("created_at").alias("earliest_event"),
        F.max("created_at").alias("latest_event"),
        F.max("etl_create_ts").alias("latest_load"),
        F.count_if(F.isnull("created_at")).alias("null_time_rows"),
        F.count_if(F.isnull("etl_create_ts")).alias("unstamped_rows"),
        F.count_if(
            F.col("etl_create_ts") > timestamp_literal(report_time - lookback)
        ).alias("recent_rows"),
    )


def row_counts_per_load(events: DataFrame) -> DataFrame:
    """Count rows per load. Rows that predate the ETL metadata columns are grouped under nulls."""
    return events.groupBy(*ETL_METADATA.names).agg(F.count("*").alias("row_count"))


def partition_summary(
    before: DataFrame, after: DataFrame, unchanged: DataFrame | None = None
) -> DataFrame:
    """Return post-load totals and the net number of new rows per event date and type.

    Args:
        unchanged: Rows present both before and after the load. Pass them here instead of in
            ``before`` and ``after`` so that they are scanned only once.
    """
    partition_cols = ("event_date", "event_type")
    current_rows = after.withColumn("is_new", F.lit(True))
    if unchanged is not None:
        current_rows = current_rows.unionByName(
            unchanged.withColumn("is_new", F.lit(False))
        )
    current_stats = current_rows.groupBy(*partition_cols).agg(
        F.count("*").alias("row_count"),
        F.count_if("is_new").alias("new_rows"),
        F.count_distinct("event_id").alias("distinct_events"),
        sum_or_zero("payload_size").alias("total_commits"),
    )
    negated_prior_counts = before.groupBy(*partition_cols).agg(
        (-F.count("*")).alias("new_rows")
    )
    metric_cols = [
        column for column in current_stats.columns if column not in partition_cols
    ]
    return (
        current_stats.unionByName(negated_prior_counts, allowMissingColumns=True)
        .groupBy(*partition_cols)
        .agg(*(sum_or_zero(metric).alias(metric) for metric in metric_cols))
    )


def reconcile(events: DataFrame, lines: DataFrame) -> DataFrame:
    """Compare exact distinct counts per field between the event table and the raw lines."""
    fields = [field for field in EVENT if field.name != "payload_issue_labels"]
    table_exprs = {
        f.name: (
            F.unix_micros(f.name) if f.dataType == TIMESTAMP else F.col(f.name)
        ).cast("string")
        for f in fields
    }
    landing_exprs = {
        name: FLAT_EVENT_PARSER[path].content()
        for name, path in RAW_PATHS.items()
        if name in table_exprs
    }
    counts = _distinct_counts(events, table_exprs, "table_distinct").join(
        _distinct_counts(
            FLAT_EVENT_PARSER.parse(lines), landing_exprs, "landing_distinct"
        ),
        "field_name",
        "full",
    )
    table_count = F.col("table_distinct")
    landing_count = F.col("landing_distinct")
    status = (
        F.when(table_count == landing_count, "MATCH")
        .when(table_count > landing_count, "TABLE_HIGHER")
        .when(table_count < landing_count, "LANDING_HIGHER")
        .otherwise("MISSING_DATA")
    )
    diff = F.abs(table_count - landing_count)
    diff_percent = F.coalesce(
        F.try_divide(100 * diff, F.least(table_count, landing_count)), diff * 0.0
    )
    return counts.withColumns(
        {"status": status, "diff": diff, "diff_percent": diff_percent}
    )


def landed_event_ids(lines: DataFrame, run_time: datetime) -> DataFrame:
    """Return distinct non-blank event ids per file and whether any line with the id is accepted."""
    return (
        validate_lines(lines, run_time)
        .groupBy("file_name", VALIDATION_ONLY_PARSER["id"].to(STRING).alias("event_id"))
        .agg(F.bool_or(is_accepted()).alias("is_accepted"))
        .where(~is_blank(F.col("event_id")))
    )


def file_audit(
    schema_results: DataFrame, landing_ids: DataFrame, events: DataFrame
) -> DataFrame:
    """Report each file's schema validation result and reconcile its :func:`landed_event_ids`.

    An id counts as loaded if it appears in the event table on any date. Otherwise it is missing
    if any line with that id was accepted, and rejected if none was. A file is reconciled when no
    ids are missing. Unreadable files have null counts in ``schema_results``; they also get null
    counts here and are not reconciled.
    """
    loaded_ids = filter_by_keys(
        events.select("event_id"), landing_ids, "event_id"
    ).distinct()
    is_absent = F.isnull("is_stored")
    is_expected = F.col("is_accepted")
    metrics = {
        "landing_ids": F.count("*"),
        "ids_in_table": F.count("is_stored"),
        "ids_missing": F.count_if(is_absent & is_expected),
        "ids_rejected": F.count_if(is_absent & ~is_expected),
    }
    counts = (
        landing_ids.join(
            loaded_ids.withColumn("is_stored", F.lit(True)), "event_id", "left"
        )
        .groupBy("file_name")
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
    )
    zero_if_readable = F.when(F.isnotnull("total_records"), 0)
    return (
        schema_results.join(counts, "file_name", "left")
        .select(
            "file_name",
            "total_records",
            "invalid_json",
            F.col("passed").eqNullSafe(True).alias("schema_passed"),
            *(F.coalesce(name, zero_if_readable).alias(name) for name in metrics),
        )
        .withColumn("reconciled", F.col("ids_missing").eqNullSafe(0))
    )


def _distinct_counts(
    df: DataFrame, field_exprs: Mapping[str, Column], count_col: str
) -> DataFrame:
    """Count distinct values per field in one pass by unpivoting to (field index, value) rows."""
    unpivoted = df.select(
        F.posexplode(F.array(*field_exprs.values())).alias("field", "value")
    )
    field_indices = df.sparkSession.range(len(field_exprs), numPartitions=1)
    return (
        unpivoted.union(field_indices.selectExpr("int(id)", "NULL"))
        .groupBy("field")
        .agg(F.count_distinct("value").alias(count_col))
        .select(F.get(F.lit(list(field_exprs)), "field").alias("field_name"), count_col)
    )
