"""Tests for working-time ranges and clock readings (cumulative working time)."""

from __future__ import annotations

from datetime import date, datetime

from netclock.functions.time import MICROS_PER_HOUR, MICROS_PER_MINUTE
from netclock.operators.calendars import (
    validate_calendar_rows,
    apply_calendar_revisions,
)
from netclock.operators.clock import WorkingClock
from netclock.operators.outages import OutageAwareClock
from netclock.sources.schemas import (
    CALENDAR_SCHEMA,
    CALENDAR_REVISIONS_SCHEMA,
    LONG,
    OUTAGES_SCHEMA,
    SITE_CALENDARS_SCHEMA,
    TEXT,
    TIME,
    build_schema,
)
from tests.building import at, create_office_calendar, collect_sorted_rows, table

MONDAY = date(2024, 1, 1)
TUESDAY = date(2024, 1, 2)
WEDNESDAY = date(2024, 1, 3)


def create_clock(spark, *hour_ranges):
    return WorkingClock(
        table(
            spark,
            CALENDAR_SCHEMA,
            [(MONDAY, *hour_range) for hour_range in hour_ranges],
        )
    )


def create_timestamps_df(spark, *timestamps):
    return table(
        spark, build_schema(time=TIME), [(timestamp,) for timestamp in timestamps]
    )


def read_clock_minutes(clock, timestamps_df):
    return [
        None if micros is None else micros / MICROS_PER_MINUTE
        for _, micros in collect_sorted_rows(clock.read(timestamps_df, reading="time"))
    ]


def test_merges_overlapping_but_not_adjacent_ranges(spark):
    clock = create_clock(
        spark, (0, 2), (8, 10), (8, 10), (9, 12), (10, 11), (12, 13), (22, 24)
    )
    assert collect_sorted_rows(clock.ranges) == [
        (MONDAY, at("01 00:00"), at("01 02:00"), 120),
        (MONDAY, at("01 08:00"), at("01 12:00"), 240),
        (MONDAY, at("01 12:00"), at("01 13:00"), 60),
        (MONDAY, at("01 22:00"), at("02 00:00"), 120),
    ]


def test_calendar_without_valid_rows_has_zero_working_time(spark):
    clock = create_clock(spark, (22, 6), (9, 9), (-1, 5), (20, 25), (None, 3))
    assert collect_sorted_rows(clock.ranges) == []
    assert read_clock_minutes(
        clock, create_timestamps_df(spark, None, at("01 23:00"))
    ) == [None, 0]
    assert clock.reading_at(TUESDAY) == 0


def test_clock_does_not_advance_outside_working_hours_or_calendar_bounds(any_spark):
    timestamps = [*map(at, ["01 09:00", "01 09:30", "01 13:30", "06 12:00"])]
    timestamps += [datetime(1900, 1, 1, 10), datetime(9999, 12, 31)]
    clock = WorkingClock(create_office_calendar(any_spark))
    assert read_clock_minutes(clock, create_timestamps_df(any_spark, *timestamps)) == [
        0,
        0,
        30,
        240,
        5 * 480,
        22 * 480,
    ]
    assert clock.reading_at(at("02 09:01")) == 481 * MICROS_PER_MINUTE


def test_dst_transition_day_has_24_hours(strained):
    clock = WorkingClock(table(strained, CALENDAR_SCHEMA, [(date(2023, 3, 26), 0, 24)]))
    timestamps_df = create_timestamps_df(
        strained, datetime(2023, 3, 26, 2, 30), datetime(2023, 3, 27)
    )
    assert read_clock_minutes(clock, timestamps_df) == [150, 1440]


def test_range_start_is_inclusive_and_end_is_exclusive(spark):
    located_df = create_clock(spark, (9, 13)).locate(
        create_timestamps_df(spark, None, at("01 09:00"), at("01 13:00")), "time"
    )
    assert collect_sorted_rows(located_df) == [
        (None, None, None),
        (at("01 09:00"), at("01 09:00"), at("01 13:00")),
        (at("01 13:00"), None, None),
    ]


def test_first_reached_returns_range_end_instead_of_next_range_start(spark):
    readings_df = table(
        spark,
        build_schema(reading=LONG),
        [
            (4 * MICROS_PER_HOUR,),
            (4 * MICROS_PER_HOUR + 1,),
            (8 * MICROS_PER_HOUR + 1,),
        ],
    )
    reached_df = create_clock(spark, (9, 13), (14, 18)).first_reached(
        readings_df, "reading", "time"
    )
    assert [timestamp for _, timestamp in collect_sorted_rows(reached_df)] == [
        at("01 13:00"),
        at("01 14:00:00.000001"),
        None,
    ]


def test_rows_are_matched_to_calendars_by_key(any_spark):
    clock = WorkingClock(
        table(
            any_spark,
            SITE_CALENDARS_SCHEMA,
            [("a", MONDAY, 0, 24), (None, TUESDAY, 9, 10)],
        ),
        key="site",
    )
    input_df = table(
        any_spark,
        build_schema(site=TEXT, time=TIME),
        [(site, at("05 00:00")) for site in ("a", "b", None)],
    )
    readings = collect_sorted_rows(
        clock.read(input_df, reading="time"), "site", "reading"
    )
    assert readings == [(None, MICROS_PER_HOUR), ("a", 24 * MICROS_PER_HOUR), ("b", 0)]


def test_overlapping_outages_are_not_double_counted(any_spark):
    periods = [
        ("01 10:00", "01 11:00"),
        ("01 10:30", "01 14:30"),
        ("01 10:40", "01 10:50"),
        ("01 17:00", "01 16:00"),
    ]
    outages_df = table(
        any_spark,
        OUTAGES_SCHEMA,
        [
            (outage_id, at(start), at(end))
            for outage_id, (start, end) in enumerate(periods * 3)
        ],
    )
    clock = OutageAwareClock(
        WorkingClock(create_office_calendar(any_spark)), outages_df
    )
    timestamps_df = create_timestamps_df(
        any_spark,
        *map(at, [None, "01 09:30", "01 10:45", "01 12:00", "01 15:00", "31 23:00"]),
    )
    assert read_clock_minutes(clock, timestamps_df) == [
        None,
        30,
        60,
        60,
        90,
        22 * 480 - 210,
    ]


def test_calendar_validation_reports_first_matching_rule(spark):
    hour_ranges = [(25, 3), (9, 9), (8, 12), (8, 12), (12, 18), (13, 14), (15, 16)]
    validated_df = validate_calendar_rows(
        table(
            spark,
            CALENDAR_SCHEMA,
            [(MONDAY, *hour_range) for hour_range in hour_ranges],
        )
    )
    assert [row[1:] for row in collect_sorted_rows(validated_df)] == [
        (8, 12, 2, "ok"),
        (9, 9, 1, "not_forward"),
        (12, 18, 1, "overlap"),
        (13, 14, 1, "overlap"),
        (15, 16, 1, "overlap"),
        (25, 3, 1, "bad_hour"),
    ]


def test_latest_revision_replaces_adds_or_removes_working_day(spark):
    calendar_df = table(spark, CALENDAR_SCHEMA, [(MONDAY, 9, 17), (TUESDAY, 9, 17)])
    revisions_df = table(
        spark,
        CALENDAR_REVISIONS_SCHEMA,
        [(MONDAY, 1, 0, 24), (MONDAY, 2, None, None), (WEDNESDAY, 1, 8, 9)],
    )
    assert collect_sorted_rows(apply_calendar_revisions(calendar_df, revisions_df)) == [
        (TUESDAY, 9, 17),
        (WEDNESDAY, 8, 9),
    ]


def test_sentinel_dates_do_not_inflate_day_lookup_table(any_spark):
    days = [date(1900, 1, 1), MONDAY, WEDNESDAY, date(9999, 12, 31)]
    clock = WorkingClock(
        table(any_spark, CALENDAR_SCHEMA, [(day, 9, 11) for day in days])
    )
    assert clock._every_day.count() == 9
    expected_hours = {
        datetime(1899, 12, 31, 10): 0,
        datetime(1900, 1, 1, 10): 1,
        datetime(1900, 1, 2, 10): 2,
        datetime(2023, 12, 31, 10): 2,
        at("01 10:00"): 3,
        at("03 10:00"): 5,
        at("04 10:00"): 6,
        datetime(9999, 12, 30, 10): 6,
        datetime(9999, 12, 31, 10): 7,
    }
    readings_df = clock.read(
        table(any_spark, build_schema(time=TIME), zip(expected_hours)), reading="time"
    )
    assert collect_sorted_rows(readings_df) == [
        (timestamp, hours * MICROS_PER_HOUR)
        for timestamp, hours in expected_hours.items()
    ]
