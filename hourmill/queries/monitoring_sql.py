"""DuckDB SQL equivalents of the queries in :mod:`hourmill.queries.monitoring`."""

from __future__ import annotations

from hourmill.queries.common_sql import EXPECTED_HOURS, count_where, rank

_LOGS = """(
    SELECT *, text_payload AS message, timezone('Asia/Kolkata', logged_at) AS timestamp_ist
    FROM service_logs
)"""
_IS_COMPLETION = "message LIKE '%Completed%' AND message LIKE '%in,%out,%errors%'"

EXPORT_SERVICE_LOGS = """
SELECT insert_id, log_name, logged_at::DATE AS log_date, logged_at, severity, text_payload,
       log_resource.type AS resource_type, log_resource.labels.service_name AS service_name,
       log_resource.labels.job_name AS job_name
FROM service_logs
WHERE resource_type IN ('cloud_run_job', 'cloud_run_revision', 'cloud_function')
  AND (service_name LIKE '%event-archive%' OR job_name LIKE '%event-archive%')
"""

DOWNLOAD_SUMMARY = rf"""
SELECT {rank("logged_at DESC, insert_id")}, timestamp_ist::DATE AS download_date,
       if(message LIKE '%(%' AND split_part(message, '(', 1) LIKE '%/%',
          trim(split_part(split_part(message, '(', 1), '/', -1), ' '), NULL) AS file_name,
       try_cast(regexp_extract(message, '\((\d+) bytes\)', 1) AS BIGINT) AS file_size_bytes,
       round(file_size_bytes / 1048576, 1) AS file_size_mb, timestamp_ist
FROM {_LOGS} WHERE log_name = 'stdout' AND message LIKE '%Download completed%'
QUALIFY row_rank <= 50
"""

PROCESSING_SUMMARY = rf"""
SELECT timestamp_ist::DATE AS processing_date,
       nullif(regexp_extract(message, 'Completed ([^:]+):', 1), '') AS file_name,
       try_cast(regexp_extract(message, '(\d+) in,', 1) AS BIGINT) AS records_in,
       try_cast(regexp_extract(message, '(\d+) out,', 1) AS BIGINT) AS records_out,
       try_cast(regexp_extract(message, '(\d+) errors,', 1) AS BIGINT) AS errors,
       try_cast(regexp_extract(message, '([\d.]+)s$', 1) AS DOUBLE) AS duration_seconds,
       timestamp_ist
FROM {_LOGS} WHERE log_name = 'stderr' AND {_IS_COMPLETION}
"""

# Round half up using integer arithmetic on microseconds and basis points.
DAILY_THROUGHPUT = f"""
SELECT processing_date AS day, count(*) AS files_processed,
       sum(records_in)::BIGINT AS total_records_in, sum(records_out)::BIGINT AS total_records_out,
       sum(errors)::BIGINT AS total_errors,
       (sum(micros) + 50000 * count(micros)) // nullif(100000 * count(micros), 0) / 10
           AS avg_duration_s,
       (20000 * sum(errors) + sum(records_in)) // nullif(2 * sum(records_in), 0) / 100
           AS error_rate_pct,
       coalesce(error_rate_pct > 5, false) AS is_flagged
FROM (SELECT *, (duration_seconds * 1000000)::HUGEINT AS micros FROM ({PROCESSING_SUMMARY}))
GROUP BY processing_date
"""

RECENT_ERRORS = f"""
SELECT {rank("logged_at DESC, insert_id")}, timestamp_ist, log_resource.type AS service_type,
       CASE service_type WHEN 'cloud_run_job' THEN 'phase1_ingestion'
                         WHEN 'cloud_run_revision' THEN 'phase2_processing'
                         WHEN 'cloud_function' THEN 'phase3_bq_load' END AS phase,
       severity, message AS error_message
FROM {_LOGS} WHERE severity IN ('ERROR', 'WARNING') QUALIFY row_rank <= 100
"""

LOG_MESSAGE_METRICS = rf"""
SELECT timestamp_ist::DATE AS day, message_class, count(*) AS message_count,
       (sum(coalesce(try_cast(regexp_extract(message, 'Loaded (\d+) rows', 1) AS BIGINT), 0))
           FILTER (message_class = 'loaded'))::BIGINT AS rows_loaded
FROM (
    SELECT *, CASE WHEN message LIKE '%Download completed%' THEN 'downloaded'
                   WHEN {_IS_COMPLETION} THEN 'processed'
                   WHEN regexp_matches(message, 'Ignoring file|Skipping') THEN 'skipped'
                   WHEN message LIKE '%File too large%' THEN 'rejected'
                   WHEN regexp_matches(message, 'Loaded \d+ rows') THEN 'loaded'
                   WHEN message LIKE '%Failed to load%' THEN 'load_failed'
                   WHEN message LIKE '%Deleted source file%' THEN 'deleted'
                   ELSE 'other' END AS message_class
    FROM {_LOGS}
)
GROUP BY ALL
"""

LOAD_JOB_SUMMARY = f"""
SELECT {rank("creation_time DESC, job_id")},
       timezone('Asia/Kolkata', creation_time)::DATE AS load_date, job_type, job_id,
       if(job_state = 'DONE', if(error_result IS NULL, 'success', 'failed'), job_state) AS status,
       rows_loaded, timezone('Asia/Kolkata', creation_time) AS timestamp_ist
FROM load_jobs
LEFT JOIN (SELECT created_at::DATE AS day, count(*) AS rows_loaded
           FROM activity_events GROUP BY ALL) ON day = creation_time::DATE
WHERE job_type = 'LOAD' AND table_id = 'activity_events' QUALIFY row_rank <= 50
"""

LOAD_ERROR_RATE_ALERTS = """
SELECT time_bucket(INTERVAL 5 MINUTE, end_time) AS window_start, count(*) AS job_count,
       count(error_result) AS failed_count, failed_count / job_count AS error_rate,
       10 * failed_count > job_count AS is_alert
FROM load_jobs WHERE job_type = 'LOAD' AND job_state = 'DONE' AND end_time IS NOT NULL
GROUP BY window_start
"""

JOB_FAILURE_ALERTS = """
SELECT time_bucket(INTERVAL 5 MINUTE, logged_at) AS window_start,
       log_resource.labels.job_name AS job_name,
       count(DISTINCT (insert_id, logged_at)) AS failure_count, failure_count > 10 AS is_alert
FROM service_logs WHERE log_resource.type = 'cloud_run_job' AND severity = 'ERROR'
GROUP BY window_start, job_name
"""

# Recompute the backlog at the start of each window and at every enqueue or ack within it.
DEAD_LETTER_BACKLOG_ALERTS = """
WITH stays AS (
    SELECT DISTINCT message_id, failed_at, acked_at FROM dead_letters
    WHERE acked_at IS NULL OR acked_at > failed_at
), changes AS (
    SELECT failed_at AS moment, 1 AS entered, 0 AS acked FROM stays
    UNION ALL SELECT acked_at, 0, 1 FROM stays WHERE acked_at IS NOT NULL
), backlogs AS (
    SELECT *, (SELECT count(*) FROM stays
               WHERE failed_at <= moment AND coalesce(acked_at > moment, true)) AS backlog
    FROM (FROM changes UNION ALL SELECT time_bucket(INTERVAL 5 MINUTE, moment), 0, 0 FROM changes)
)
SELECT time_bucket(INTERVAL 5 MINUTE, moment) AS window_start, sum(entered)::BIGINT AS entered,
       sum(acked)::BIGINT AS acked, arg_max(backlog, moment) AS closing_backlog,
       max(backlog) AS peak_backlog, max(backlog) > 100 AS is_alert
FROM backlogs GROUP BY window_start
"""

DEAD_LETTER_COUNTS = """
SELECT date_trunc('hour', failed_at) AS hour, source_name, error_type, count(*) AS failed_count,
       count(DISTINCT message_id) AS distinct_messages
FROM dead_letters GROUP BY ALL
"""

MISSING_LANDING_HOURS = f"""
WITH due AS (
    SELECT bucket_name, unnest((SELECT list(hour) FROM ({EXPECTED_HOURS}))) AS hour
    FROM (SELECT DISTINCT bucket_name FROM storage_notices WHERE bucket_name LIKE '%-landing')
), named AS (SELECT *, strftime(hour, '%Y-%m-%d-%-H.json.gz') AS file_name FROM due)
SELECT named.*
FROM named LEFT JOIN (SELECT DISTINCT bucket_name, object_name FROM storage_notices) AS landed
  ON landed.bucket_name = named.bucket_name AND object_name = 'event-archive/raw/' || file_name
QUALIFY object_name IS NULL
    AND count(object_name) OVER (PARTITION BY named.bucket_name ORDER BY hour) > 0
"""

STAGED_LOAD_AUDIT = f"""
WITH staged AS (
    SELECT bucket_name, object_name, min(finalized_at) AS staged_at FROM storage_notices
    WHERE bucket_name LIKE '%-staging' AND object_name LIKE 'processed/%.ndjson.gz' GROUP BY ALL
)
SELECT bucket_name, object_name, staged_at, count(job_id) AS attempts,
       {count_where("job_state = 'DONE' AND error_result IS NULL")} AS successes,
       {count_where("job_state = 'DONE' AND error_result IS NOT NULL")} AS failures,
       CASE WHEN successes > 1 THEN 'loaded_again' WHEN attempts = 0 THEN 'never_tried'
            WHEN bool_or(job_state != 'DONE') THEN 'unfinished' ELSE 'failed' END AS status
FROM staged LEFT JOIN load_jobs
  ON job_type = 'LOAD' AND source_bucket = bucket_name AND source_file = object_name
GROUP BY bucket_name, object_name, staged_at HAVING successes != 1
"""

HOURLY_FILE_LATENCY = r"""
WITH objects AS (
    SELECT bucket_name, object_name, min(finalized_at) AS written_at,
           (SELECT min(end_time) FROM load_jobs
            WHERE source_bucket = bucket_name AND source_file = object_name AND job_type = 'LOAD'
              AND job_state = 'DONE' AND error_result IS NULL) AS load_time
    FROM storage_notices GROUP BY bucket_name, object_name
), landed AS (
    SELECT bucket_name[:-9] AS deployment, object_name[19:-9] AS hour_name, written_at AS landed_at
    FROM objects
    WHERE bucket_name LIKE '%-landing' AND object_name LIKE 'event-archive/raw/_%.json.gz'
)
SELECT deployment, hour_name, landed_at, count(object_name) AS chunk_count,
       count(load_time) AS chunks_loaded, max(written_at) AS staged_at,
       if(chunks_loaded = chunk_count, max(load_time), NULL) AS loaded_at,
       coalesce(staged_at <= landed_at + INTERVAL 600 SECOND
                AND loaded_at <= staged_at + INTERVAL 300 SECOND, false) AS on_time
FROM landed LEFT JOIN objects
  ON bucket_name = deployment || '-staging'
 AND regexp_extract(object_name, '^(.*)-chunk-\d+\.ndjson\.gz$', 1) = 'processed/' || hour_name
GROUP BY deployment, hour_name, landed_at
"""
