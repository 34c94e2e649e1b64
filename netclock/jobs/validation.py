"""Pre-load data quality checks for issues that would cause missing or incorrect KPIs."""

from __future__ import annotations

from collections.abc import Collection
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netclock.definitions import BLOCKED_STATUS, MILESTONES
from netclock.functions.time import date_literal
from netclock.operators.calendars import validate_calendar_rows, union_calendars
from netclock.operators.events import filter_timed_events
from netclock.operators.repairs import normalize_code
from netclock.operators.salting import Lookup
from netclock.session import pin
from netclock.sources.inputs import (
    create_single_row_df,
    validate_schema,
    validate_not_null,
)
from netclock.sources.schemas import (
    CALENDAR_SCHEMA,
    EVENT_LOG_SCHEMA,
    FACT_ID_WIDTH,
    SITE_CALENDARS_SCHEMA,
)
from netclock.sources.tables import write_parquet_atomically

_PROCESS_TIME_KEY = ("process_id", "event_datetime")


def validate_log(log: DataFrame, calendar: DataFrame, failures_path: str) -> DataFrame:
    """Return one row per check with its ``bad_rows`` and ``bad_processes`` counts. A row can fail several checks.

    The failing rows are written to ``failures_path`` with their ``check_name`` and number of ``copies``.
    Raises ``SchemaError`` if the log's columns or types do not match the expected schema.
    """
    log = validate_schema(log, EVENT_LOG_SCHEMA, "The event log")
    row_checks = _build_row_checks(calendar)
    failed_checks = F.concat_ws(
        ",", *[F.when(condition, name) for name, condition in row_checks.items()]
    )
    check_name = F.explode(F.split(failed_checks, ",")).alias("check_name")
    failure_dfs = [
        log.filter(failed_checks != "").select("*", F.expr("1L as copies"), check_name)
    ]
    # Only the few rows that share a process ID and timestamp with another row can be duplicates or ties.
    duplicate_keys = Lookup(
        log.groupBy(*_PROCESS_TIME_KEY).count().filter("count > 1").drop("count"),
        _PROCESS_TIME_KEY,
    )
    candidates = pin(duplicate_keys.matching(log))
    group_checks = {
        "repeated_row": _count_duplicate_rows(candidates),
        "tied_time": _find_tied_rows(candidates),
    }
    failure_dfs += [
        df.withColumn("check_name", F.lit(name)) for name, df in group_checks.items()
    ]
    failures = write_parquet_atomically(
        reduce(DataFrame.unionByName, failure_dfs), failures_path
    )

    # Add a zero-count placeholder row per check so that checks with no failures still appear in the report.
    all_check_names = F.explode(F.lit([*row_checks, *group_checks])).alias("check_name")
    placeholders = create_single_row_df(
        log.sparkSession, all_check_names, "0L as copies"
    )
    return (
        failures.unionByName(placeholders, allowMissingColumns=True)
        .groupBy("check_name")
        .agg(
            F.sum("copies").alias("bad_rows"),
            F.count_distinct("process_id").alias("bad_processes"),
        )
    )


def validate_calendars(
    shared_calendar: DataFrame, site_calendars: DataFrame
) -> DataFrame:
    """Return the validation result for each distinct calendar row. ``site`` is null for the shared calendar.

    Raises ``SchemaError`` if a required column contains nulls.
    """
    validate_not_null(shared_calendar, CALENDAR_SCHEMA, "The working calendar")
    validate_not_null(
        site_calendars, SITE_CALENDARS_SCHEMA, "The table of site calendars"
    )
    return validate_calendar_rows(
        union_calendars(shared_calendar, site_calendars), ["site"]
    )


def _build_row_checks(calendar: DataFrame) -> dict[str, Column]:
    """Return the failure condition of each row-level check, keyed by check name."""
    first_day, last_day = calendar.agg(F.min("day_id"), F.max("day_id")).first()
    process_id = F.col("process_id")
    return {
        "null_id": process_id.isNull(),
        "null_time": F.isnull("event_datetime"),
        "null_content": F.isnull("content"),
        "null_status": F.isnull("process_status"),
        "padded_id": (process_id == "")
        | process_id.startswith(" ")
        | process_id.endswith(" "),
        "long_id": F.length(process_id) > FACT_ID_WIDTH,
        "outside_calendar": ~F.to_date("event_datetime").between(
            date_literal(first_day), date_literal(last_day)
        ),
        "future_time": F.col("event_datetime") > F.col("insert_date"),
        "misspelt_status": _is_misformatted_code(
            "process_status", {BLOCKED_STATUS, *(m.status for m in MILESTONES)}
        ),
        "misspelt_content": _is_misformatted_code(
            "content", {milestone.content for milestone in MILESTONES}
        ),
    }


def _is_misformatted_code(column: str, codes: Collection[str]) -> Column:
    """Check whether a value differs from a known code only by leading or trailing spaces or ASCII letter case."""
    return normalize_code(column, codes) != F.col(column)


def _count_duplicate_rows(log: DataFrame) -> DataFrame:
    return (
        log.groupBy(*log.columns)
        .agg(F.expr("count(*) - 1 as copies"))
        .filter("copies > 0")
    )


def _find_tied_rows(log: DataFrame) -> DataFrame:
    """Return the rows that share a process ID and timestamp, leaving status as the only tiebreaker."""
    events = filter_timed_events(log).filter("process_status is not null")
    ties = (
        events.groupBy(*_PROCESS_TIME_KEY)
        .agg(F.count_distinct("process_status").alias("statuses"))
        .filter("statuses > 1")
    )
    return (
        Lookup(ties, _PROCESS_TIME_KEY).matching(events).selectExpr("*", "1L as copies")
    )
