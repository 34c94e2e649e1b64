"""Filtering, ordering and deduplication of the event log."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netclock.functions.time import date_literal, instant
from netclock.sources.schemas import EVENT_COLUMNS


def filter_timed_events(log_df: DataFrame) -> DataFrame:
    """Return rows with a non-null ``process_id`` and ``event_datetime``."""
    return log_df.filter("process_id is not null and event_datetime is not null")


def distinct_process_ids(df: DataFrame) -> DataFrame:
    """Return the distinct non-null process IDs."""
    return df.filter("process_id is not null").select("process_id").distinct()


def filter_events_before(log_df: DataFrame, cutoff: date) -> DataFrame:
    """Return events with an event time before the cutoff, regardless of when they were inserted."""
    return log_df.filter(F.col("event_datetime") < instant(cutoff))


def filter_inserted_before(log_df: DataFrame, cutoff: date) -> DataFrame:
    """Return rows inserted before the cutoff. Rows with a null ``insert_date`` count as part of the initial load."""
    return log_df.filter(
        F.isnull("insert_date") | (F.col("insert_date") < instant(cutoff))
    )


def filter_inserted_since(log_df: DataFrame, cutoff: date) -> DataFrame:
    """Return rows inserted at or after the cutoff, the complement of ``filter_inserted_before``."""
    return log_df.filter(F.col("insert_date") >= instant(cutoff))


def arrival_date() -> Column:
    """Return the date a row was last inserted or updated; null for initial-load rows with neither date."""
    return F.to_date(F.greatest("insert_date", "update_date"))


def arrived(log_df: DataFrame, since: date | None, before: date) -> DataFrame:
    """Return rows with an ``arrival_date`` in ``[since, before)``.

    If ``since`` is None, there is no lower bound and null dates are included. If the log stores
    ``arrival_date``, ideally as its partition column, the filter is pushed down so only those dates are read.
    """
    arrival_col = (
        F.col("arrival_date") if "arrival_date" in log_df.columns else arrival_date()
    )
    is_before_end = arrival_col < date_literal(before)
    return log_df.filter(
        is_before_end & (arrival_col >= date_literal(since))
        if since
        else is_before_end | arrival_col.isNull()
    )


def event_sort_key() -> Column:
    """Return a struct that orders events by ``event_datetime``, then ``process_status`` with nulls last."""
    return F.expr(
        "struct(event_datetime, process_status is null as sorts_last, process_status)"
    )


def latest_event() -> Column:
    """Return an aggregate expression for the ``event_sort_key`` of the latest event in a group."""
    return F.max(event_sort_key())


def deduplicate_events(log_df: DataFrame) -> DataFrame:
    """Return one row per event, with its earliest ``insert_date``, latest ``update_date`` and number of ``copies``."""
    return log_df.groupBy(*EVENT_COLUMNS).agg(
        F.max("update_date").alias("update_date"),
        F.min("insert_date").alias("insert_date"),
        F.count("*").alias("copies"),
    )
