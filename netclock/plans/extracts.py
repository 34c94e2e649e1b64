"""Simple extracts of the input tables, used for data validation and to populate other warehouse tables."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from netclock.definitions import MILESTONE_NAMES
from netclock.functions import keys, time
from netclock.operators import kpis
from netclock.operators.milestones import (
    extract_milestones,
    kpi_spans,
    filter_milestone_events,
    milestone_index,
)
from netclock.operators.periods import BLOCK_COLUMNS, filter_valid_blocks
from netclock.operators.salting import Lookup
from netclock.plans.inputs import RUN_DATE, Inputs
from netclock.sources.inputs import validate_not_null
from netclock.sources.schemas import CALENDAR_SCHEMA, EVENT_COLUMNS


def scan_event_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the event log with its declared schema."""
    return Inputs(spark, data_dir).log


def scan_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the working calendar with its declared schema and check it for nulls."""
    return validate_not_null(
        Inputs(spark, data_dir).calendar, CALENDAR_SCHEMA, "The working calendar"
    )


def distinct_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated events from the log."""
    return Inputs(spark, data_dir).log.select(*EVENT_COLUMNS).distinct()


def labelled_milestone_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events that match a milestone's action and status, labelled with the milestone number."""
    events = filter_milestone_events(Inputs(spark, data_dir).log)
    return events.select(*EVENT_COLUMNS, milestone_index().alias("milestone_no"))


def milestone_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each process's milestones with an hour-of-day column for each."""
    hour_columns = {f"{name}_hour": F.hour(name) for name in MILESTONE_NAMES}
    return extract_milestones(Inputs(spark, data_dir).log).withColumns(hour_columns)


def missing_milestones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the processes with missing milestones, listing the missing names as a comma-separated string."""
    missing_names = F.concat_ws(
        ",", *[F.when(F.isnull(name), name) for name in MILESTONE_NAMES]
    ).alias("missing")
    return (
        extract_milestones(Inputs(spark, data_dir).log)
        .select("process_id", missing_names)
        .filter("missing != ''")
    )


def dated_milestones(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return each process's milestones with the run date added as the load date."""
    return kpis.add_load_date(extract_milestones(Inputs(spark, data_dir).log), run_date)


def span_kinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each KPI span as reversed, same-day or multi-day; null if either bound is missing."""
    start = F.col("span_start")
    end = F.col("span_end")
    forward_kind = F.when(F.to_date(start) == F.to_date(end), "same_day").otherwise(
        "several_days"
    )
    span_kind = F.when(end < start, "reversed").when(end >= start, forward_kind)
    spans = kpi_spans(extract_milestones(Inputs(spark, data_dir).log))
    return spans.select("process_id", "kpi_name", span_kind.alias("span_kind"))


def span_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the elapsed microseconds of each input span; negative if the span is reversed."""
    elapsed_us = time.micros_between("span_start", "span_end")
    return Inputs(spark, data_dir).spans.select(
        "span_id", elapsed_us.alias("elapsed_us")
    )


def span_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the elapsed minutes of each non-reversed span, rounded half up."""
    valid_spans = span_lengths(spark, data_dir).filter("elapsed_us >= 0")
    return valid_spans.select(
        "span_id", time.to_minutes("elapsed_us", "bigint").alias("elapsed_minutes")
    )


def lasting_holds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the holds that have a process ID and a positive duration."""
    return filter_valid_blocks(Inputs(spark, data_dir).holds).select(
        "hold_id", *BLOCK_COLUMNS
    )


def hold_reviews(
    spark: SparkSession, data_dir: str, grace: timedelta = timedelta(days=2)
) -> DataFrame:
    """Return each hold's review deadline, whether the hold exceeded it, and by how many seconds."""
    duration = F.col("end_blocking") - F.col("start_blocking")
    return lasting_holds(spark, data_dir).select(
        "hold_id",
        (F.col("start_blocking") + grace).alias("review_at"),
        (duration > grace).alias("is_overdue"),
        time.to_seconds(F.greatest(duration - grace, F.lit(timedelta(0)))).alias(
            "overdue_seconds"
        ),
    )


def hold_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hold's duration as a fraction of its process's total hold duration."""
    holds = lasting_holds(spark, data_dir)
    share = _hold_seconds().cast("double") / F.col("held_seconds")
    return (
        Lookup(_hold_totals(holds))
        .join(holds)
        .select("hold_id", "process_id", share.alias("held_share"))
    )


def registered_hold_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hold count and total hold duration of each registered process; zero if it has no holds."""
    registered_ids = Inputs(spark, data_dir).registry.select("process_id")
    return registered_ids.join(
        _hold_totals(lasting_holds(spark, data_dir)), "process_id", "left"
    ).fillna(0)


def milestones_with_holds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join each logged process's milestones to its hold totals, which are null if it has no holds."""
    hold_totals = _hold_totals(lasting_holds(spark, data_dir))
    return extract_milestones(Inputs(spark, data_dir).log).join(
        hold_totals, "process_id", "left"
    )


def arrival_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ingestion delay of each log row in fractional seconds."""
    delay = time.to_seconds("insert_date - event_datetime")
    return Inputs(spark, data_dir).log.select(
        "process_id", "event_datetime", delay.alias("delay_seconds")
    )


def rows_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count log rows per date."""
    return _count_rows_by(spark, data_dir, F.to_date("event_datetime").alias("day_id"))


def rows_per_day_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count log rows per ``yyyyMMdd`` key."""
    return _count_rows_by(
        spark, data_dir, keys.day_key("event_datetime").alias("day_key")
    )


def rows_per_hour_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count log rows per hour of day."""
    return _count_rows_by(
        spark, data_dir, F.hour("event_datetime").alias("hour_of_day")
    )


def rows_per_hour_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count log rows per hour of day, formatted as a two-digit label."""
    return _count_rows_by(
        spark, data_dir, keys.format_hour(F.hour("event_datetime")).alias("hour_label")
    )


def rows_per_hour_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count log rows per ``yyyyMMddHH`` key."""
    return _count_rows_by(
        spark, data_dir, keys.hour_key("event_datetime").alias("hour_key")
    )


def hour_key_starts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``rows_per_hour_key`` with each key parsed into the start timestamp of its hour."""
    return rows_per_hour_key(spark, data_dir).withColumn(
        "hour_start", keys.parse_hour_key("hour_key")
    )


def _count_rows_by(spark: SparkSession, data_dir: str, period: Column) -> DataFrame:
    return (
        Inputs(spark, data_dir).log.groupBy(period).agg(F.count("*").alias("row_count"))
    )


def _hold_seconds() -> Column:
    return time.to_seconds("end_blocking - start_blocking")


def _hold_totals(holds: DataFrame) -> DataFrame:
    held_seconds = F.sum(_hold_seconds()).alias("held_seconds")
    return holds.groupBy("process_id").agg(
        F.count("*").alias("hold_count"), held_seconds
    )
