"""Operators to build, validate, revise and select working calendars."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from netclock.functions.time import date_sequence
from netclock.operators.salting import Lookup
from netclock.sources.inputs import create_single_row_df
from netclock.sources.schemas import CALENDAR_SCHEMA

MONDAY_TO_FRIDAY = range(5)


def generate_date_range(
    spark: SparkSession, first_day: date | None, last_day: date | None
) -> DataFrame:
    """Return one row per ``day_id`` from ``first_day`` to ``last_day`` inclusive, or no rows if the bounds are None."""
    return create_single_row_df(
        spark, F.explode(date_sequence(first_day, last_day)).alias("day_id")
    )


def weekly_calendar(
    spark: SparkSession,
    first_day: date,
    last_day: date,
    hours: Sequence[tuple[int, int]],
    weekdays: Collection[int] = MONDAY_TO_FRIDAY,
    holidays: Collection[date] = (),
) -> DataFrame:
    """Build a calendar with the same opening and closing ``hours`` on the given weekdays (Monday is 0)."""
    hour_ranges = F.array(
        *[
            F.struct(F.lit(start_hour), F.lit(end_hour))
            for start_hour, end_hour in hours
        ]
    )
    is_holiday = (
        F.col("day_id").cast("string").isin([day.isoformat() for day in holidays])
    )
    return (
        generate_date_range(spark, first_day, last_day)
        .filter(F.weekday("day_id").isin(list(weekdays)) & ~is_holiday)
        .select("day_id", F.inline(hour_ranges))
        .toDF(*CALENDAR_SCHEMA.names)
    )


def validate_calendar_rows(calendars: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return each distinct row with its count (``copies``) and a ``verdict``: bad_hour, not_forward, overlap or ok.

    ``keys`` are the columns that identify a calendar. Only rows that pass the first two checks are tested for overlap.
    """
    start_hour = F.col("valid_range_start_id")
    end_hour = F.col("valid_range_end")
    in_bounds = start_hour.between(0, 24) & end_hour.between(0, 24)
    range_error = F.when(~in_bounds, "bad_hour").when(
        end_hour <= start_hour, "not_forward"
    )
    day_window = Window.partitionBy(*keys, "day_id", "verdict").orderBy(
        start_hour, end_hour
    )
    max_previous_end = F.max(end_hour).over(
        day_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    overlaps = (max_previous_end > start_hour) | (
        F.lead(start_hour).over(day_window) < end_hour
    )
    return (
        calendars.groupBy(*keys, *CALENDAR_SCHEMA.names)
        .agg(F.count("*").alias("copies"))
        .withColumn("verdict", range_error)
        .withColumn(
            "verdict",
            F.coalesce("verdict", F.when(overlaps, "overlap").otherwise("ok")),
        )
    )


def apply_calendar_revisions(calendar: DataFrame, revisions: DataFrame) -> DataFrame:
    """Replace each revised day with its latest revision. A revision with null hours marks the day as closed."""
    latest_revisions = (
        revisions.withColumn(
            "age",
            F.rank().over(Window.partitionBy("day_id").orderBy(F.desc("revision_no"))),
        )
        .filter("age = 1")
        .select(*CALENDAR_SCHEMA.names)
        .dropna()
    )
    return calendar.join(revisions, "day_id", "left_anti").unionByName(latest_revisions)


def build_full_day_calendar(days: DataFrame) -> DataFrame:
    """Build a calendar that is open 24 hours on every given ``day_id``."""
    return days.selectExpr(
        "day_id", "0 as valid_range_start_id", "24 as valid_range_end"
    )


def union_calendars(shared_calendar: DataFrame, site_calendars: DataFrame) -> DataFrame:
    """Union the shared and site calendars. Rows from the shared calendar have a null ``site``."""
    return site_calendars.unionByName(shared_calendar, allowMissingColumns=True)


def get_processes_with_site_calendar(
    registry: DataFrame, site_calendars: DataFrame
) -> DataFrame:
    """Return the ``process_id`` and ``site`` of processes whose site has at least one row in ``site_calendars``."""
    return Lookup(site_calendars.select("site").distinct(), ["site"]).matching(
        registry.select("process_id", "site")
    )
