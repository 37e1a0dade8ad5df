"""Test data builders. All accounts, repositories and texts are synthetic."""

from __future__ import annotations

import gzip
import json
from collections.abc import Iterable
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hourmill.schemas import EVENT

ABSENT = object()


def parse_utc(text: str) -> datetime:
    """Parse a timestamp as UTC, defaulting the year to 2026 if it is omitted."""
    with_year = text if text[:4].isdigit() else f"2026-{text}"
    return datetime.fromisoformat(with_year).replace(tzinfo=UTC)


def to_json(record: dict) -> str:
    """Serialise a record to JSON, omitting keys whose value is ``ABSENT``."""
    present_fields = {
        key: value for key, value in record.items() if value is not ABSENT
    }
    return json.dumps(present_fields, ensure_ascii=False)


def raw_event(event_id="1", **changes) -> str:
    """Build a JSON line for a raw hourly file from valid defaults and top-level overrides."""
    defaults = {
        "id": event_id,
        "type": "PushEvent",
        "actor": {"id": 7, "login": "ada"},
        "repo": {"id": 9, "name": "ada/mill"},
        "payload": {"ref": "refs/heads/main", "size": 2, "distinct_size": 1},
        "public": True,
        "created_at": "2026-03-08T04:10:00Z",
    }
    return to_json(defaults | changes)


def make_staged_event(event_id="1", **changes) -> str:
    """Build a JSON line for a staged file from valid defaults and field overrides."""
    defaults = {
        "event_id": event_id,
        "event_type": "PushEvent",
        "created_at": "2026-03-07 04:10:00",
    }
    return to_json(defaults | changes)


def event(
    event_id="1", created_at="03-01 10:00", loaded="03-01 11:00", **changes
) -> dict:
    """Build a flattened event record."""
    return {
        "event_id": event_id,
        "event_type": "PushEvent",
        "created_at": created_at and parse_utc(created_at),
        "actor_id": 7,
        "actor_login": "ada",
        "repo_id": 9,
        "repo_name": "ada/mill",
        "etl_create_ts": loaded and parse_utc(loaded),
        "etl_create_id": loaded and "EVENT_PROCESSOR",
    } | changes


def make_log_entry(
    insert_id, logged_at="03-01 10:00", text=None, kind="cloud_run_job", **changes
) -> dict:
    """Build a log entry for one of the pipeline's own jobs."""
    labels = {"job_name": changes.pop("job_name", "event-archive-download")}
    return {
        "insert_id": str(insert_id),
        "log_name": "stderr",
        "logged_at": parse_utc(logged_at),
        "severity": "ERROR",
        "text_payload": text,
        "log_resource": {"type": kind, "labels": labels},
    } | changes


def make_news_item(
    item_id, item_type="comment", parent_id=None, fetched="03-06 10:00", **changes
) -> dict:
    """Build a record for a single fetch of a news item."""
    return {
        "item_id": item_id,
        "item_type": item_type,
        "parent_id": parent_id,
        "author": f"user{item_id}",
        "unix_time": int(parse_utc("03-06 09:00").timestamp()),
        "fetched_at": parse_utc(fetched),
    } | changes


def listed(item_id, **changes) -> dict:
    """Build a story or comment in the snapshot file format."""
    return {
        "id": item_id,
        "by": f"user{item_id}",
        "time": 1772800000,
        "type": "story",
    } | changes


def make_snapshot(stories=(), comments=(), fetched_at="2026-03-07T10:00:00") -> str:
    """Build the JSON content of a snapshot file."""
    document = {"stories": stories, "comments": comments, "fetched_at": fetched_at}
    return json.dumps(document, indent=1)


def make_dead_letter(
    message_id, original_event=None, failed_at="03-01 10:00", **changes
) -> dict:
    """Build a dead-letter message for an event that failed to load."""
    return {
        "message_id": message_id,
        "original_event": original_event,
        "error_type": "Timeout",
        "failed_at": parse_utc(failed_at),
    } | changes


def make_df(
    spark: SparkSession, rows: Iterable[dict], schema: StructType = EVENT
) -> DataFrame:
    """Create a DataFrame from dicts, filling missing fields with nulls."""
    return spark.createDataFrame(_to_arrow_table(rows, schema), schema)


def write_parquet(path: Path, rows: Iterable[dict], schema: StructType = EVENT) -> None:
    """Write rows to a single Parquet file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(rows, schema), path)


def write_file(path: Path, *lines: str) -> None:
    """Write lines to a file, using gzip compression if the path ends in ``.gz``."""
    path.parent.mkdir(parents=True, exist_ok=True)
    content = "".join(f"{line}\n" for line in lines).encode()
    path.write_bytes(gzip.compress(content) if path.suffix == ".gz" else content)


def _to_arrow_table(rows: Iterable[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))
