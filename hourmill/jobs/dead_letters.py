"""Replay failed events from the dead-letter queue."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourmill.jobs.events import EVENTS
from hourmill.jobs.ingest import QUARANTINE
from hourmill.operators.caching import cached
from hourmill.plans import dead_letters
from hourmill.schemas import (
    DEAD_LETTER,
    BOOLEAN,
    INT,
    LONG,
    STRING,
    extend_schema,
    build_struct,
)
from hourmill.sources.warehouse import Table, Warehouse

RETRY_OUTCOMES = Table(
    "retry_outcomes",
    build_struct(
        message_id=LONG,
        retry_count=INT,
        outcome=STRING,
        next_retry_count=INT,
        event_id=STRING,
        inserted=BOOLEAN,
        body_digest=STRING,
    ),
)
REQUEUED = Table("requeued_messages", DEAD_LETTER)
PERMANENT_FAILURES = Table(
    "permanent_failures", extend_schema(DEAD_LETTER, outcome=STRING)
)


def read_internal_queue(warehouse: Warehouse) -> DataFrame:
    """Return the warehouse's quarantined lines and requeued messages as dead letters."""
    message_id = F.xxhash64("file_name", "raw_line")
    quarantined = dead_letters.to_dead_letters(warehouse.read(QUARANTINE), message_id)
    return quarantined.union(warehouse.read(REQUEUED))


def replay_queue(
    warehouse: Warehouse, queue: DataFrame, run_time: datetime, table: Table = EVENTS
) -> None:
    """Load recovered events, requeue retryable messages and record permanent failures.

    Each message is attempted once per retry count, so replaying the same queue is idempotent,
    while replaying the requeued messages table triggers their next attempt. Messages are keyed
    by id and body digest, so messages with colliding ids are each attempted.
    """
    attempt_key = ["message_id", "body_digest", "retry_count"]
    outcome = F.col("outcome")
    digest = F.sha2(F.coalesce("original_event", F.lit("")), 256)
    messages = dead_letters.distinct_messages(queue).withColumn("body_digest", digest)
    warehouse.add_columns(RETRY_OUTCOMES, RETRY_OUTCOMES.columns)
    attempted = (
        warehouse.read(RETRY_OUTCOMES)
        .select(*attempt_key)
        .toDF("id", "digest", "count")
    )
    # Outcomes stored with a null digest match any message body.
    join_condition = "id = message_id AND count = retry_count AND (digest = body_digest) IS NOT FALSE"
    pending = messages.join(attempted, F.expr(join_condition), "left_anti")
    with (
        cached(dead_letters.retry_messages(pending, run_time)) as retried,
        cached(
            dead_letters.recovered_new_events(retried, warehouse.read(table))
        ) as new_events,
        warehouse.atomically(),
    ):
        warehouse.append(table, new_events)
        requeue_columns = {
            "retry_count": F.col("next_retry_count"),
            "acked_at": F.lit(None),
        }
        warehouse.append(
            REQUEUED, retried.where(outcome == "requeued").withColumns(requeue_columns)
        )
        permanent_failures = retried.where(outcome.isin("not_retryable", "exhausted"))
        warehouse.append(PERMANENT_FAILURES, permanent_failures)
        inserted = new_events.select(
            "message_id", "event_id", F.lit(True).alias("inserted")
        )
        outcomes = retried.select(
            *attempt_key, "outcome", "next_retry_count", "event.event_id"
        )
        outcomes = outcomes.join(inserted, ["message_id", "event_id"], "left")
        warehouse.append(RETRY_OUTCOMES, outcomes.fillna({"inserted": False}))
