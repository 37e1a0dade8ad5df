"""Explicit schemas for all inputs and for tables with downstream consumers."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
TIMESTAMP = TimestampType()
DATE = DateType()
BINARY = BinaryType()
ID_ARRAY = ArrayType(LONG)


def build_struct(**fields: DataType) -> StructType:
    """Build a struct of nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def extend_schema(schema: StructType, **fields: DataType) -> StructType:
    """Return a copy of ``schema`` with the given nullable fields appended."""
    return StructType(schema.fields + build_struct(**fields).fields)


LABEL = build_struct(
    id=LONG,
    node_id=STRING,
    url=STRING,
    name=STRING,
    color=STRING,
    default=BOOLEAN,
    description=STRING,
)

BASE_EVENT = build_struct(
    event_id=STRING,
    event_type=STRING,
    created_at=TIMESTAMP,
    actor_id=LONG,
    actor_login=STRING,
    actor_display_login=STRING,
    actor_gravatar_id=STRING,
    actor_url=STRING,
    actor_avatar_url=STRING,
    actor_type=STRING,
    actor_site_admin=BOOLEAN,
    repo_id=LONG,
    repo_name=STRING,
    repo_url=STRING,
    public=BOOLEAN,
    payload_ref=STRING,
    payload_ref_type=STRING,
    payload_push_id=LONG,
    payload_size=LONG,
    payload_distinct_size=LONG,
    payload_head=STRING,
    payload_before=STRING,
    payload_issue_labels=ArrayType(LABEL),
)

ETL_METADATA = build_struct(etl_create_ts=TIMESTAMP, etl_create_id=STRING)

EVENT = StructType(BASE_EVENT.fields + ETL_METADATA.fields)

NESTED_EVENT = build_struct(
    event_id=STRING,
    event_type=STRING,
    created_at=TIMESTAMP,
    actor=build_struct(id=LONG, login=STRING, display_login=STRING, avatar_url=STRING),
    repo=build_struct(id=LONG, name=STRING, url=STRING),
    payload=build_struct(
        action=STRING,
        issue=build_struct(
            id=LONG,
            title=STRING,
            labels=ArrayType(build_struct(name=STRING, color=STRING)),
        ),
    ),
)

ARCHIVE_LINE = build_struct(line_id=LONG, file_name=STRING, raw_line=STRING)

STAGED_LINE = build_struct(line_id=LONG, object_name=STRING, raw_line=STRING)

DEAD_LETTER = build_struct(
    message_id=LONG,
    original_event=STRING,
    error_message=STRING,
    error_type=STRING,
    source_name=STRING,
    failed_at=TIMESTAMP,
    retry_count=INT,
    max_retries=INT,
    error_context=build_struct(chunk_number=INT, file_name=STRING),
    acked_at=TIMESTAMP,
)

REPOSITORY = build_struct(
    repo_id=LONG,
    repo_name=STRING,
    owner_id=LONG,
    owner_name=STRING,
    description=STRING,
    main_language=STRING,
    created_at=TIMESTAMP,
    updated_at=TIMESTAMP,
    pushed_at=TIMESTAMP,
    size_kb=LONG,
    stargazers_count=LONG,
    watchers_count=LONG,
    forks_count=LONG,
    open_issues_count=LONG,
    has_issues=BOOLEAN,
    has_wiki=BOOLEAN,
    has_pages=BOOLEAN,
    has_projects=BOOLEAN,
    is_fork=BOOLEAN,
    default_branch=STRING,
    license=STRING,
    topics=ArrayType(STRING),
    last_updated=TIMESTAMP,
)

USER = build_struct(
    user_id=LONG,
    login=STRING,
    full_name=STRING,
    email=STRING,
    bio=STRING,
    user_location=STRING,
    blog=STRING,
    company=STRING,
    account_type=STRING,
    followers_count=LONG,
    following_count=LONG,
    public_repos_count=LONG,
    public_gists_count=LONG,
    created_at=TIMESTAMP,
    updated_at=TIMESTAMP,
    site_admin=BOOLEAN,
    hireable=BOOLEAN,
    social_username=STRING,
    last_updated=TIMESTAMP,
)

STORAGE_NOTICE = build_struct(
    notice_id=LONG,
    bucket_name=STRING,
    object_name=STRING,
    size_bytes=LONG,
    finalized_at=TIMESTAMP,
)

LOAD_JOB = build_struct(
    job_id=STRING,
    job_type=STRING,
    job_state=STRING,
    error_result=STRING,
    creation_time=TIMESTAMP,
    end_time=TIMESTAMP,
    table_id=STRING,
    source_bucket=STRING,
    source_file=STRING,
    output_rows=LONG,
)

LOG_ENTRY = build_struct(
    insert_id=STRING,
    log_name=STRING,
    logged_at=TIMESTAMP,
    severity=STRING,
    text_payload=STRING,
    log_resource=build_struct(
        type=STRING, labels=build_struct(service_name=STRING, job_name=STRING)
    ),
)

FLAT_LOG_ENTRY = build_struct(
    insert_id=STRING,
    log_name=STRING,
    log_date=DATE,
    logged_at=TIMESTAMP,
    severity=STRING,
    text_payload=STRING,
    resource_type=STRING,
    service_name=STRING,
    job_name=STRING,
)

NEWS_ITEM = build_struct(
    item_id=LONG,
    item_type=STRING,
    author=STRING,
    unix_time=LONG,
    title=STRING,
    url=STRING,
    item_text=STRING,
    score=LONG,
    descendants=LONG,
    parent_id=LONG,
    kids=ID_ARRAY,
    poll_options=ID_ARRAY,
    poll_id=LONG,
    is_dead=BOOLEAN,
    is_deleted=BOOLEAN,
    fetched_at=TIMESTAMP,
)

NEWS_SNAPSHOT = build_struct(file_name=STRING, raw_json=STRING)

NEWS_PROFILE = build_struct(
    username=STRING,
    unix_created=LONG,
    karma=LONG,
    about=STRING,
    submitted=ID_ARRAY,
    fetched_at=TIMESTAMP,
)

CURRENT_STORY = build_struct(
    story_id=LONG,
    story_type=STRING,
    author=STRING,
    title=STRING,
    url=STRING,
    score=LONG,
    descendants=LONG,
    is_dead=BOOLEAN,
    is_deleted=BOOLEAN,
    fetched_at=TIMESTAMP,
)

STORY_LISTING = build_struct(
    file_name=STRING,
    list_position=INT,
    story_id=LONG,
    author=STRING,
    posted_at=TIMESTAMP,
    story_type=STRING,
    title=STRING,
    url=STRING,
    domain=STRING,
    score=LONG,
    descendants=LONG,
    story_text=STRING,
    kids=ID_ARRAY,
    poll_options=ID_ARRAY,
    poll_id=LONG,
    is_dead=BOOLEAN,
    is_deleted=BOOLEAN,
    fetched_at=TIMESTAMP,
    ingestion_timestamp=TIMESTAMP,
    processed_at=TIMESTAMP,
)

COMMENT = build_struct(
    comment_id=LONG,
    parent_id=LONG,
    story_id=LONG,
    depth=INT,
    author=STRING,
    parent_author=STRING,
    posted_at=TIMESTAMP,
    comment_text=STRING,
    kids=ID_ARRAY,
    is_dead=BOOLEAN,
    is_deleted=BOOLEAN,
    fetched_at=TIMESTAMP,
    file_name=STRING,
    list_position=INT,
    ingestion_timestamp=TIMESTAMP,
    processed_at=TIMESTAMP,
)
