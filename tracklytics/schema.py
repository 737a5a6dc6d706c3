"""Schemas, keys and constants of the tracking data model."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql.types import (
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

# Tracking message fields, as named by the senders. All are strings.
EVENT_FIELDS = (
    "create_time",
    "bid",
    "bn",
    "campaign_id",
    "cd",
    "custom_track",
    "de",
    "dl",
    "dt",
    "ev",
    "group_id",
    "id",
    "job_id",
    "md",
    "publisher_id",
    "rl",
    "sr",
    "ts",
    "tz",
    "ua",
    "uid",
    "utm_campaign",
    "utm_content",
    "utm_medium",
    "utm_source",
    "utm_term",
    "v",
    "vp",
)
TEXT_FIELDS = tuple(name for name in EVENT_FIELDS if name != "ts")

# Maps each counted event type (a custom_track value) to its fact table column.
COUNT_COLUMN_BY_KIND = {
    "click": "clicks",
    "conversion": "conversion",
    "qualified": "qualified_application",
    "unqualified": "disqualified_application",
}

# Values that fact table consumers rely on: the sentinel for unknown IDs, the feed name of rows
# loaded from the event store, and the initial watermark of a table that has never been loaded.
UNKNOWN_ID = "0"
STORE_FEED = "Cassandra"
FALLBACK_WATERMARK = datetime(1998, 1, 1, 23, 59, 59, tzinfo=timezone.utc)

EVENT_KEY = ("event_date", "ts", "job_id")
RECORD_KEY = ("partition_no", "record_offset")
ARRIVAL_ORDER = ("appended_at", *RECORD_KEY)
VISITOR_EVENT_ORDER = ("ts", "job_id", "event_date")
PLACEMENT_COLUMNS = ("publisher_id", "campaign_id", "group_id")
HOURLY_KEY = ("job_id", "dates", "hours", *PLACEMENT_COLUMNS)
FACT_KEY = (*HOURLY_KEY, "company_id", "sources")
COUNT_COLUMNS = tuple(COUNT_COLUMN_BY_KIND.values())
MEASURE_COLUMNS = ("bid_set", "spend_hour", *COUNT_COLUMNS)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP = TimestampType()
BINARY = BinaryType()
BOOLEAN = BooleanType()


def build_schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas`` followed by the nullable ``columns``."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in columns.items()]
    )


RECORD_POSITION_SCHEMA = build_schema(
    appended_at=TIMESTAMP, partition_no=LONG, record_offset=LONG
)
TOPIC_RECORD_SCHEMA = build_schema(RECORD_POSITION_SCHEMA, payload=BINARY)
MESSAGE_SCHEMA = build_schema(**dict.fromkeys(EVENT_FIELDS, TEXT))
EVENT_SCHEMA = build_schema(
    event_date=DATE, ts=TIMESTAMP, **dict.fromkeys(TEXT_FIELDS, TEXT)
)
STORED_EVENT_SCHEMA = build_schema(EVENT_SCHEMA, written_at=TIMESTAMP)
JOB_DIMENSION_SCHEMA = build_schema(
    job_id=TEXT, group_id=TEXT, campaign_id=TEXT, company_id=TEXT
)
CSV_LINE_SCHEMA = build_schema(file_name=TEXT, line_no=LONG, line_text=TEXT)
HOURLY_METRICS_SCHEMA = build_schema(
    job_id=TEXT,
    dates=DATE,
    hours=INT,
    **dict.fromkeys(PLACEMENT_COLUMNS, TEXT),
    bid_set=DOUBLE,
    spend_hour=DOUBLE,
    **dict.fromkeys(COUNT_COLUMNS, LONG),
)
FACT_SCHEMA = build_schema(
    HOURLY_METRICS_SCHEMA, company_id=TEXT, updated_at=TIMESTAMP, sources=TEXT
)
FACT_WITH_ID_SCHEMA = build_schema(build_schema(id=LONG), FACT_SCHEMA)
STAGED_FACT_SCHEMA = build_schema(build_schema(stage_id=LONG), FACT_SCHEMA)
