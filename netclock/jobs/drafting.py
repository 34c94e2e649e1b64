"""Infer a working calendar from the log and find the days that differ from a manually maintained one."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from netclock.jobs.runs import fingerprint, run_once
from netclock.models.working_hours import (
    disagreements,
    hourly_activity,
    infer_calendar,
    add_working_hour_flags,
)
from netclock.session import pin


@dataclass(frozen=True)
class CalendarDraft:
    """The output tables of ``draft_calendar``."""

    calendar: DataFrame
    hours: DataFrame
    disagreements: DataFrame | None


def draft_calendar(
    log: DataFrame,
    first_day: date,
    last_day: date,
    target: str,
    calendar: DataFrame | None = None,
) -> CalendarDraft:
    """Infer working hours for the date range and write them to the ``calendar`` table, in the schema loads expect.

    The ``hours`` table holds each hour's ``process_count`` and ``inferred_working``. Passing an existing calendar does
    not affect the inference, but adds ``in_calendar`` to ``hours`` and writes the differing days to ``disagreements``.
    All tables are published atomically. Repeating a run is a no-op; a different run raises ``FileExistsError``.
    """
    spark = log.sparkSession
    activity = pin(hourly_activity(log, first_day, last_day))
    reference_calendars = {} if calendar is None else {"in_calendar": calendar}

    def write_outputs(output_dir: str) -> None:
        inferred_calendar = pin(infer_calendar(activity))
        hours = pin(
            add_working_hour_flags(
                activity, **reference_calendars, inferred_working=inferred_calendar
            )
        )
        inferred_calendar.write.parquet(f"{output_dir}/calendar")
        hours.write.parquet(f"{output_dir}/hours")
        if reference_calendars:
            disagreements(hours).write.parquet(f"{output_dir}/disagreements")

    run_once(spark, target, fingerprint(activity, calendar), write_outputs)
    outputs = [spark.read.parquet(f"{target}/{name}") for name in ("calendar", "hours")]
    return CalendarDraft(
        *outputs,
        spark.read.parquet(f"{target}/disagreements") if reference_calendars else None,
    )
