"""Schemas of the input tables and the fact table. All timestamps are wall-clock times with no time zone."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from netclock.definitions import KPI_NAMES, MILESTONE_NAMES

# Maximum lengths, in characters, of the event log's string columns and the fact table's process ID.
LOG_TEXT_WIDTH = 50
FACT_ID_WIDTH = 10

TEXT = StringType()
TIME = TimestampNTZType()
DAY = DateType()
INT = IntegerType()
LONG = LongType()
FLAG = BooleanType()


def build_schema(required: tuple[str, ...] = (), **columns: DataType) -> StructType:
    """Build a schema in which only the ``required`` columns are non-nullable."""
    return StructType(
        [
            StructField(name, data_type, name not in required)
            for name, data_type in columns.items()
        ]
    )


def extend(schema: StructType, **columns: DataType) -> StructType:
    """Return a new schema with ``columns`` appended."""
    return StructType([*schema, *build_schema(**columns)])


EVENT_LOG_SCHEMA = build_schema(
    process_id=TEXT,
    event_datetime=TIME,
    content=TEXT,
    process_status=TEXT,
    update_date=TIME,
    insert_date=TIME,
)

# valid_range_start_id is the opening hour (inclusive) and valid_range_end the closing hour (exclusive).
CALENDAR_SCHEMA = build_schema(
    ("day_id", "valid_range_start_id", "valid_range_end"),
    day_id=DAY,
    valid_range_start_id=INT,
    valid_range_end=INT,
)

SITE_CALENDARS_SCHEMA = StructType([StructField("site", TEXT, False), *CALENDAR_SCHEMA])

CALENDAR_REVISIONS_SCHEMA = build_schema(
    ("day_id", "revision_no"),
    day_id=DAY,
    revision_no=INT,
    valid_range_start_id=INT,
    valid_range_end=INT,
)

KPI_RULES_SCHEMA = build_schema(
    ("kpi_name", "span_side", "content", "process_status"),
    kpi_name=TEXT,
    span_side=TEXT,
    content=TEXT,
    process_status=TEXT,
)

FEED_SCHEMA = build_schema(
    ("line_id", "line_format", "received_at"),
    line_id=LONG,
    line_format=TEXT,
    line_text=TEXT,
    received_at=TIME,
)

CHANGES_SCHEMA = build_schema(
    ("change_id",),
    change_id=LONG,
    change_type=TEXT,
    process_id=TEXT,
    event_datetime=TIME,
    content=TEXT,
    process_status=TEXT,
    changed_at=TIME,
)

SPANS_SCHEMA = build_schema(
    ("span_id",), span_id=LONG, process_id=TEXT, span_start=TIME, span_end=TIME
)

HOLDS_SCHEMA = build_schema(
    ("hold_id",),
    hold_id=LONG,
    process_id=TEXT,
    start_blocking=TIME,
    end_blocking=TIME,
    remark=TEXT,
)

OUTAGES_SCHEMA = build_schema(
    ("outage_id",), outage_id=LONG, outage_start=TIME, outage_end=TIME
)

REGISTRY_SCHEMA = build_schema(
    ("process_id",),
    process_id=TEXT,
    site=TEXT,
    product=TEXT,
    channel=TEXT,
    previous_process_id=TEXT,
)

KPI_FACT_SCHEMA = build_schema(
    ("process_id",),
    process_id=TEXT,
    **dict.fromkeys(MILESTONE_NAMES, TIME),
    **dict.fromkeys(KPI_NAMES, INT),
    insert_date=DAY,
)

# Columns that describe the event itself; the event log's other two columns are audit timestamps.
EVENT_COLUMNS = ("process_id", "event_datetime", "content", "process_status")
# Process attributes that are available in the registry when a process opens.
DIMENSION_COLUMNS = ("site", "product", "channel")
