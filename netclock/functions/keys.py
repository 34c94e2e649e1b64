"""Sortable string keys for days and hours, as used in date dimensions and file names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from netclock.functions.sql import as_column


def day_key(timestamp: Column | str) -> Column:
    """Format a date or timestamp as ``yyyyMMdd``."""
    return F.date_format(F.to_date(timestamp), "yyyyMMdd")


def format_hour(hour: Column | str) -> Column:
    """Zero-pad an hour of the day to two digits."""
    return F.lpad(as_column(hour).cast("string"), 2, "0")


def hour_key(timestamp: Column | str) -> Column:
    """Format a timestamp as ``yyyyMMddHH``."""
    return F.concat(day_key(timestamp), format_hour(F.hour(timestamp)))


def parse_hour_key(key: Column | str) -> Column:
    """Parse an ``hour_key`` into the timestamp at the start of that hour."""
    return F.to_timestamp_ntz(as_column(key), F.lit("yyyyMMddHH"))
