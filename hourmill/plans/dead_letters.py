"""Dead-letter queue processing: retry outcomes, failure counts and backlog monitoring."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourmill.functions.text import first_matching_label
from hourmill.functions.times import (
    SECONDS_PER_HOUR,
    SECONDS_PER_MINUTE,
    tumbling_window_start,
)
from hourmill.operators.caching import with_columns_no_pushdown
from hourmill.operators.joins import filter_new_rows
from hourmill.operators.json_parsing import PARSED_COLUMN
from hourmill.operators.ranking import first_per_key
from hourmill.operators.sequences import with_running_total
from hourmill.plans.raw_events import (
    FLAT_EVENT_PARSER,
    REQUIRED_KEYS,
    violated_rules,
    flat_event_columns,
)
from hourmill.schemas import DEAD_LETTER

# Errors caused by the data itself, which retrying cannot fix.
PERMANENT_ERRORS = ("ValueError", "TypeError", "KeyError", "JSONDecodeError")
DEFAULT_MAX_RETRIES = 3

# A rejected line gets the first error type that matches one of its reasons. The last two are
# retryable: replay does not validate file names, and future timestamps eventually become valid.
_REASONS_OF_ERROR = {
    "JSONDecodeError": ["malformed"],
    "KeyError": list(REQUIRED_KEYS),
    "ValueError": ["actor_id", "repo_id"],
    "FileNameError": ["bad_file_name"],
    "FutureTimeError": ["created_at_future"],
}


def to_dead_letters(
    quarantined: DataFrame, message_id: Column, source: str = "processor"
) -> DataFrame:
    """Convert quarantined lines to dead-letter messages so they can be replayed."""
    error_type = first_matching_label(
        {
            error: F.arrays_overlap("reasons", F.lit(reasons))
            for error, reasons in _REASONS_OF_ERROR.items()
        }
    )
    return quarantined.select(
        message_id.alias("message_id"),
        F.col("raw_line").alias("original_event"),
        F.array_join("reasons", ", ").alias("error_message"),
        error_type.alias("error_type"),
        F.lit(source).alias("source_name"),
        F.col("run_time").alias("failed_at"),
        F.lit(0).alias("retry_count"),
        F.lit(DEFAULT_MAX_RETRIES).alias("max_retries"),
        F.struct("file_name").alias("error_context"),
    ).to(DEAD_LETTER)


def distinct_messages(queue: DataFrame) -> DataFrame:
    """Fill null retry counters with defaults and deduplicate redelivered messages."""
    return queue.fillna(
        {"retry_count": 0, "max_retries": DEFAULT_MAX_RETRIES}
    ).distinct()


def retry_messages(messages: DataFrame, run_time: datetime) -> DataFrame:
    """Retry messages, adding ``outcome``, ``next_retry_count`` and the recovered ``event``."""
    outcome = first_matching_label(
        {
            "not_retryable": F.col("error_type").isin(*PERMANENT_ERRORS),
            "exhausted": F.col("retry_count") >= F.col("max_retries"),
            "requeued": F.size(violated_rules(FLAT_EVENT_PARSER, run_time)) > 0,
        },
        otherwise="recovered",
    )
    output_columns = {
        "next_retry_count": F.col("retry_count")
        + (F.col("outcome") == "requeued").cast("int"),
        "event": F.when(
            F.col("outcome") == "recovered", F.struct(*flat_event_columns(run_time))
        ),
    }
    parsed = FLAT_EVENT_PARSER.parse(
        messages.withColumn("raw_line", F.col("original_event"))
    )
    classified = with_columns_no_pushdown(parsed, outcome=outcome)
    return classified.withColumns(output_columns).drop("raw_line", PARSED_COLUMN)


def recovered_new_events(retried: DataFrame, events: DataFrame) -> DataFrame:
    """Return recovered events not already in ``events``, using the first message per event id."""
    deduplicated = first_per_key(
        retried.select("message_id", "event.*"), "event_id", "message_id"
    )
    return filter_new_rows(deduplicated, events, "event_id")


def failure_counts(queue: DataFrame) -> DataFrame:
    """Count deliveries and distinct messages by hour, source service and error type."""
    hour = tumbling_window_start("failed_at", SECONDS_PER_HOUR).alias("hour")
    return queue.groupBy(hour, "source_name", "error_type").agg(
        F.count("*").alias("failed_count"),
        F.count_distinct("message_id").alias("distinct_messages"),
    )


def backlog_windows(
    queue: DataFrame, alert_threshold: int = 100, window_minutes: int = 5
) -> DataFrame:
    """Compute the backlog per window with queue activity, flagging peaks above the threshold."""
    pending_intervals = (
        queue.where(F.isnull("acked_at") | (F.col("acked_at") > F.col("failed_at")))
        .select("message_id", "failed_at", "acked_at")
        .distinct()
    )
    queue_changes = (
        pending_intervals.selectExpr(
            "stack(2, failed_at, 1, 0, acked_at, 0, 1) AS (moment, entered, acked)"
        )
        .where(F.isnotnull("moment"))
        .groupBy("moment")
        .agg(F.sum("entered").alias("entered"), F.sum("acked").alias("acked"))
    )
    net_change = F.col("entered") - F.col("acked")
    running_backlog = with_running_total(
        queue_changes, "backlog", net_change, group=[], order=[F.asc("moment")]
    )
    window_start = tumbling_window_start("moment", window_minutes * SECONDS_PER_MINUTE)
    # The backlog before a change counts toward the peak, unless the change is at the window start.
    previous_backlog = F.when(
        F.col("moment") > window_start, F.col("backlog") - net_change
    )
    return (
        running_backlog.groupBy(window_start.alias("window_start"))
        .agg(
            F.sum("entered").alias("entered"),
            F.sum("acked").alias("acked"),
            F.max_by("backlog", "moment").alias("closing_backlog"),
            F.max(F.greatest("backlog", previous_backlog)).alias("peak_backlog"),
        )
        .withColumn("is_alert", F.col("peak_backlog") > alert_threshold)
    )
