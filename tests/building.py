"""Helpers for building small test tables. Times are given as ``day hh:mm[:ss]`` in January 2024 (the 1st is a Monday)."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from netclock.definitions import MILESTONES
from netclock.operators.calendars import weekly_calendar
from netclock.sources.schemas import EVENT_LOG_SCHEMA

RUN_DATE = date(2024, 2, 1)

_EVENT_CODES = {
    **{
        milestone.name: (milestone.content, milestone.status)
        for milestone in MILESTONES
    },
    "B": ("ACTION_1", "BLOCK"),
    "N": ("ACTION_1", "STATUS_2"),
    "A": ("ACTION_1", "AHEAD"),
    "?": ("ACTION_1", None),
}


def at(time: str | None) -> datetime | None:
    return time and datetime.fromisoformat(f"2024-01-{time}")


def event(
    process_id: str | None,
    time: str | None,
    event_type: str,
    inserted: str | None = None,
) -> tuple:
    """Build an event log row. ``event_type`` is a milestone name, B (blocked), N or A (not blocked), or ? (null status)."""
    return (process_id, at(time), *_EVENT_CODES[event_type], None, at(inserted))


def history(
    process_id: str, event_types: str, start: str = "01 10:00", minutes: int = 10
) -> list[tuple]:
    """Build events ``minutes`` apart from a space-separated string of event types."""
    times = (
        at(start) + timedelta(minutes=minutes * step)
        for step in range(len(event_types))
    )
    return [
        (process_id, time, *_EVENT_CODES[event_type], None, None)
        for event_type, time in zip(event_types.split(), times)
    ]


def create_arrow_table(schema: StructType, rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table from rows, filling omitted trailing columns with nulls."""
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows],
        to_arrow_schema(schema.toNullable()),
    )


def table(
    spark: SparkSession, schema: StructType, rows: Iterable[Sequence]
) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(schema, rows), schema.toNullable())


def write_table(path: Path, schema: StructType, rows: Iterable[Sequence]) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(create_arrow_table(schema, rows), path)
    return str(path)


def corrupt_files(folder: Path, pattern: str) -> None:
    """Overwrite the matching test files with invalid bytes, so that any job that reads one of them fails."""
    files = list(folder.glob(pattern))
    assert files
    for file in files:
        file.write_bytes(b"?" * file.stat().st_size)


def create_log_df(spark: SparkSession, events: Iterable[Sequence]) -> DataFrame:
    return table(spark, EVENT_LOG_SCHEMA, events)


def create_office_calendar(spark: SparkSession) -> DataFrame:
    """Create a January 2024 calendar open Monday to Friday, 9:00-13:00 and 14:00-18:00, with a holiday on the 15th."""
    hours = [(9, 13), (14, 18)]
    return weekly_calendar(
        spark, date(2024, 1, 1), date(2024, 1, 31), hours, holidays=[date(2024, 1, 15)]
    )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, nulls first."""
    rows = map(tuple, df.select(*columns or df.columns).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
