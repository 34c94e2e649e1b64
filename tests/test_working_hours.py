"""Tests for calendar inference, using synthetic activity with known hours and the sample log with its calendar."""

from __future__ import annotations

from collections import defaultdict
from datetime import date, datetime, timedelta

import numpy as np
import pytest

from netclock.jobs.drafting import draft_calendar
from netclock.jobs.load import load_kpi_fact
from netclock.models.working_hours import hourly_activity, infer_calendar
from netclock.plans import upkeep, upkeep_sql
from netclock.sources.schemas import LONG, TIME, build_schema
from tests.building import (
    at,
    event,
    history,
    create_log_df,
    create_office_calendar,
    collect_sorted_rows,
    table,
)
from tests.comparing import assert_matches_sql

DAYS = [date(2024, 1, 1) + timedelta(days=n) for n in range(210)]


def get_seasonal_hours(day: date) -> list[tuple[int, int]]:
    if day.weekday() == 6 or day in (date(2024, 2, 14), date(2024, 5, 1)):
        return []
    if day == date(2024, 3, 9):
        return [(0, 2), (20, 24)]
    return (
        [(9, 12)]
        if day.weekday() == 5
        else [(7, 14)] if day.month == 6 else [(9, 13), (14, 18)]
    )


def collect_inferred_calendar(spark, count_fn) -> list[tuple]:
    hourly_counts = [
        (datetime(day.year, day.month, day.day, hour), count_fn(day, hour))
        for day in DAYS
        for hour in range(24)
    ]
    return collect_sorted_rows(
        infer_calendar(
            table(
                spark, build_schema(hour_start=TIME, process_count=LONG), hourly_counts
            )
        )
    )


def open_hours(calendar: list[tuple]) -> set[tuple]:
    return {
        (day, hour)
        for day, start_hour, end_hour in calendar
        for hour in range(start_hour, end_hour)
    }


SEASONAL_CALENDAR_ROWS = [
    (day, *hours) for day in DAYS for hours in get_seasonal_hours(day)
]


def test_infers_seasons_holidays_and_one_off_night_shift_despite_growth_and_batch_spikes(
    spark,
):
    rng = np.random.default_rng(0)
    working_hours = open_hours(SEASONAL_CALENDAR_ROWS)
    batch_runs = [(day, 3, 4) for day in DAYS if day.day == 1]

    def simulate_count(day: date, hour: int) -> int:
        base_rate = (
            5000
            if (day, hour, hour + 1) in batch_runs
            else 100 if (day, hour) in working_hours else 10
        )
        return int(rng.poisson(base_rate * 1.007 ** DAYS.index(day)))

    assert collect_inferred_calendar(spark, simulate_count) == sorted(
        SEASONAL_CALENDAR_ROWS + batch_runs
    )


def test_inference_outperforms_fixed_thresholds_on_sparse_activity(spark):
    rng = np.random.default_rng(0)
    working_hours = open_hours(SEASONAL_CALENDAR_ROWS)
    counts = {
        (day, hour): int(rng.poisson(6 if (day, hour) in working_hours else 1))
        for day in DAYS
        for hour in range(24)
    }
    baseline_errors = min(
        len(
            {day_hour for day_hour, count in counts.items() if count > threshold}
            ^ working_hours
        )
        for threshold in range(8)
    )
    assert (
        len(
            open_hours(
                collect_inferred_calendar(spark, lambda *day_hour: counts[day_hour])
            )
            ^ working_hours
        )
        < baseline_errors / 4
    )


def test_infers_always_open_for_steady_activity_and_closed_for_no_activity(spark):
    rng = np.random.default_rng(0)
    assert collect_inferred_calendar(spark, lambda *_: int(rng.poisson(400))) == [
        (day, 0, 24) for day in DAYS
    ]
    assert collect_inferred_calendar(spark, lambda *_: 0) == []


def test_hourly_activity_counts_distinct_processes_and_fills_missing_hours(strained):
    timestamps = [
        "01 23:59:59.999999",
        "02 00:00",
        "02 00:59:59.999999",
        "02 01:00",
        "02 23:59",
        "03 00:00",
        None,
    ]
    log_df = create_log_df(
        strained,
        [
            event(process_id, ts, "N")
            for process_id in ("p", "p", "P", None)
            for ts in timestamps
        ],
    )
    activity = collect_sorted_rows(
        hourly_activity(log_df, date(2024, 1, 2), date(2024, 1, 2))
    )
    assert activity == [
        (at(f"02 {hour:02d}:00"), 2 * (hour in (0, 1, 23))) for hour in range(24)
    ]
    # Daylight saving time starts on this date, so the session time zone skips an hour.
    assert (
        hourly_activity(log_df, date(2024, 3, 31), date(2024, 3, 31)).distinct().count()
        == 24
    )
    with pytest.raises(ValueError, match="ends before"):
        hourly_activity(log_df, date(2024, 1, 2), date(2024, 1, 1))


def test_draft_calendar_supports_kpi_load_and_reports_mismatches_with_existing_calendar(
    spark, tmp_path
):
    active_hours = [
        (day, hour) for day in (1, 2, 4, 5) for hour in (9, 10, 11, 12, 14, 15, 16, 17)
    ] + [(6, 9), (6, 10)]
    log_df = create_log_df(
        spark,
        [
            event(f"{n}", f"{day:02d} {hour:02d}:30", "N")
            for day, hour in active_hours
            for n in range(30)
        ],
    )
    date_range = date(2024, 1, 1), date(2024, 1, 7)
    compared_draft = draft_calendar(
        log_df, *date_range, f"{tmp_path}/compared", create_office_calendar(spark)
    )
    assert collect_sorted_rows(compared_draft.disagreements) == [
        (date(2024, 1, 3), "9,10,11,12,14,15,16,17", "", 0),
        (date(2024, 1, 6), "", "9,10", 60),
    ]
    standalone_draft = draft_calendar(
        log_df.union(log_df), *date_range, f"{tmp_path}/alone"
    )
    assert standalone_draft.disagreements is None and collect_sorted_rows(
        standalone_draft.calendar
    ) == collect_sorted_rows(compared_draft.calendar)
    full_week_log_df = create_log_df(
        spark, history("p", "t0 t1", "01 00:00", minutes=7 * 24 * 60)
    )
    tables = load_kpi_fact(
        full_week_log_df, standalone_draft.calendar, f"{tmp_path}/kpis"
    )
    assert collect_sorted_rows(tables.fact.read(), "kpi_t1_t0") == [
        (60 * len(active_hours),)
    ]


def test_inferred_calendar_outperforms_best_fixed_weekly_schedule(spark, medium_dir):
    hourly_df = upkeep.infer_working_calendar(spark, medium_dir)
    assert_matches_sql(
        hourly_df.drop("inferred_working"), medium_dir, upkeep_sql.HOURLY_ACTIVITY
    )
    rows = hourly_df.collect()
    labels_by_hour_of_week = defaultdict(list)
    for row in rows:
        labels_by_hour_of_week[row.hour_start.weekday(), row.hour_start.hour].append(
            row.in_calendar
        )
    baseline_errors = sum(
        min(sum(labels), len(labels) - sum(labels))
        for labels in labels_by_hour_of_week.values()
    )
    inference_errors = sum(row.in_calendar != row.inferred_working for row in rows)
    assert inference_errors < min(baseline_errors / 2, 0.03 * len(rows))
