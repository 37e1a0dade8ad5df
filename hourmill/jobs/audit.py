"""Audit a landing folder: profile its files and find events missing from the target table."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourmill.jobs.events import EVENTS
from hourmill.plans import integrity, profiles
from hourmill.schemas import ID_ARRAY, LONG, STRING, build_struct
from hourmill.sources.files import (
    FileBatch,
    iter_file_batches,
    list_files,
    with_line_numbers,
)
from hourmill.sources.folders import Folder, materialize, scratch_scope
from hourmill.sources.literals import create_empty_df
from hourmill.sources.warehouse import Table, Warehouse

FILE_AUDIT = Table("file_audit")
SCHEMA_VALIDATION_RESULTS = Table("schema_verdicts")
ISSUE_SAMPLES = Table("issue_samples")
FIELD_PRESENCE = Table("field_presence")
JSON_TYPES = Table("json_types")
EVENT_TYPES = Table("event_types")
RECONCILIATION = Table("reconciliation")
UNREADABLE_FILES = Table("unreadable_files")


@dataclass
class _AuditInput:
    """Raw lines and per-line summaries from readable files, plus the names of unreadable files."""

    lines: DataFrame
    outlines: DataFrame
    unreadable: DataFrame


@scratch_scope()
def audit_landing(
    warehouse: Warehouse,
    landing: str,
    report_folder: str,
    run_time: datetime,
    table: Table = EVENTS,
) -> DataFrame:
    """Profile every file in a landing folder and reconcile it against a table, modifying neither.

    Reports are written as tables in a separate warehouse and atomically replace those of the previous
    audit. Files that cannot be decompressed are listed as unreadable and excluded from profiling.

    Args:
        run_time: Events after this timestamp count as rejected rather than missing.

    Returns:
        The ``file_audit`` table; see :func:`hourmill.plans.integrity.file_audit`.
    """
    audit_input = _read_audit_input(Folder(warehouse.spark, landing))
    events_df = warehouse.read(table)
    issues_df = profiles.issue_samples(audit_input.outlines).withColumnRenamed(
        "line_id", "line_number"
    )
    report_warehouse = Warehouse(warehouse.spark, report_folder)
    with report_warehouse.atomically():
        report_warehouse.replace(UNREADABLE_FILES, audit_input.unreadable)
        report_warehouse.replace(
            SCHEMA_VALIDATION_RESULTS, profiles.schema_verdicts(audit_input.outlines)
        )
        report_warehouse.replace(ISSUE_SAMPLES, issues_df)
        report_warehouse.replace(
            FIELD_PRESENCE, profiles.field_presence(audit_input.outlines)
        )
        report_warehouse.replace(EVENT_TYPES, profiles.type_mix(audit_input.outlines))
        report_warehouse.replace(JSON_TYPES, profiles.json_types(audit_input.lines))
        report_warehouse.replace(
            RECONCILIATION, integrity.reconcile(events_df, audit_input.lines)
        )

        files_df = report_warehouse.read(SCHEMA_VALIDATION_RESULTS).unionByName(
            audit_input.unreadable, True
        )
        landed_ids_df = materialize(
            integrity.landed_event_ids(audit_input.lines, run_time)
        )
        report_warehouse.replace(
            FILE_AUDIT, integrity.file_audit(files_df, landed_ids_df, events_df)
        )
    return report_warehouse.read(FILE_AUDIT)


def _read_audit_input(folder: Folder) -> _AuditInput:
    """Detect corrupt files and materialize the line summaries shared by four profiles, in one pass."""
    empty_df = create_empty_df(
        folder.spark,
        build_struct(file_name=STRING, raw_line=STRING, part=ID_ARRAY, line_id=LONG),
    )
    audit_input = _AuditInput(
        empty_df, profiles.outlines(empty_df), empty_df.select("file_name")
    )

    def read_batch(readable_batch: FileBatch) -> None:
        lines_df = readable_batch.lines_by_part()
        summaries_df = with_line_numbers(materialize(profiles.outlines(lines_df)))
        # Add a placeholder row per file so empty files also get a schema validation result.
        placeholder_df = readable_batch.names().withColumn("is_record", F.lit(False))
        audit_input.outlines = audit_input.outlines.unionByName(
            summaries_df
        ).unionByName(placeholder_df, True)
        audit_input.lines = audit_input.lines.unionByName(lines_df)

    for batch in iter_file_batches(folder, list_files(folder)):
        audit_input.unreadable = audit_input.unreadable.union(
            batch.process(read_batch).names()
        )
    return audit_input
