"""Exact arithmetic on wall-clock timestamps.

Durations are integer microseconds stored as ``bigint``, so sums are exact and are rounded only once.
Spark's ``timestampdiff``, ``date_trunc`` and ``unix_micros`` depend on the session time zone
and would shift results around daylight-saving transitions; timestamp subtraction does not.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from netclock.functions.sql import as_column

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def instant(value: date) -> Column:
    """Return a ``timestamp_ntz`` literal for a ``datetime``, or for midnight at the start of a ``date``."""
    return F.expr(f"timestamp_ntz '{value.isoformat()}'")


def date_literal(day: date | None) -> Column:
    """Return a date literal, or a null date for ``None``."""
    return F.lit(day and day.isoformat()).cast("date")


def date_sequence(start: date | None, end: date | None) -> Column:
    """Return an array of the dates from ``start`` to ``end`` inclusive, or null if either is ``None``."""
    return F.sequence(date_literal(start), date_literal(end))


def integer_divide(dividend: Column | str, divisor: Column | int) -> Column:
    """Perform exact integer division, truncating towards zero."""
    return F.call_function("div", as_column(dividend), F.lit(divisor))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds from ``start`` to ``end``, negative if ``end`` is earlier."""
    return integer_divide(
        as_column(end) - as_column(start), F.expr("interval 1 microsecond")
    )


def to_interval(micros: Column | str) -> Column:
    """Convert microseconds to a day-time interval."""
    return F.expr("interval 1 microsecond") * as_column(micros)


def add_micros(start: Column | str, micros: Column | int) -> Column:
    """Return the timestamp ``micros`` microseconds after ``start``."""
    return as_column(start) + to_interval(F.lit(micros))


def timestamp_at_hour(day: Column | str, hour: Column | int) -> Column:
    """Return the timestamp at the start of ``hour`` on ``day``; hour 24 is the next midnight."""
    return as_column(day).cast("timestamp_ntz") + F.make_dt_interval(hours=F.lit(hour))


def hour_start(timestamp: Column | str) -> Column:
    """Truncate ``timestamp`` to the hour."""
    return timestamp_at_hour(F.to_date(timestamp), F.hour(timestamp))


def next_midnight(timestamp: Column | str) -> Column:
    """Return midnight at the start of the day after ``timestamp``."""
    return timestamp_at_hour(F.to_date(timestamp), 24)


def month_start(timestamp: Column | str) -> Column:
    """Return the first day of the month containing ``timestamp``."""
    return F.trunc(F.to_date(timestamp), "month")


def overlap(start: str, end: str, other_start: str, other_end: str) -> Column:
    """Return the overlap length of two half-open numeric intervals, or null if either start is null."""
    overlap_sql = (
        f"greatest(least({end}, {other_end}) - greatest({start}, {other_start}), 0)"
    )
    return F.expr(f"if({start} is null or {other_start} is null, null, {overlap_sql})")


def to_seconds(interval: Column | str) -> Column:
    """Convert an interval to total seconds, including the fractional part."""
    return as_column(interval).cast("decimal(20,6)")


def to_minutes(micros: Column | str, sql_type: str = "int") -> Column:
    """Convert a non-negative duration in microseconds to whole minutes, rounding half up."""
    return integer_divide(
        as_column(micros) + MICROS_PER_MINUTE // 2, MICROS_PER_MINUTE
    ).cast(sql_type)


def coalesce_zero(value: Column | str) -> Column:
    """Replace null with zero."""
    return F.coalesce(as_column(value), F.lit(0))
