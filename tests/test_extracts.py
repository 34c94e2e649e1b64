"""Tests for the extracts against hand-written expected results, each covering a null and a boundary value."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest

from netclock.plans import extracts
from netclock.sources.schemas import EVENT_LOG_SCHEMA, HOLDS_SCHEMA, REGISTRY_SCHEMA
from tests.building import at, event, history, collect_sorted_rows, write_table

LAST_INSTANT = "01 23:59:59.999999"
MIDNIGHT = "02 00:00"
NOON = "02 12:00"
LOG_ROWS = [
    *history("whole", "t0 t1 t2 t3 t4 t5", NOON, minutes=0),
    event("night", LAST_INSTANT, "t0", inserted="02 08:00"),
    event("night", LAST_INSTANT, "t0", inserted="09 08:00"),
    event("night", MIDNIGHT, "t1"),
    event("night", NOON, "t1"),
    event("night", "01 23:59:59.999998", "t2"),
    *[event("untimed", None, "t0")] * 2,
    *[event(None, NOON, "?")] * 2,
]
HOLD_ROWS = [
    (1, "night", at("01 10:00"), at("03 10:00")),
    (2, "night", at("02 10:00"), at("08 10:00")),
    (3, "unlogged", at("01 10:00"), at("03 10:00:00.000001")),
    (4, "whole", at("01 10:00"), at("01 10:00")),
    (5, "whole", at("02 10:00"), at("01 10:00")),
    (6, "whole", at("01 10:00"), None),
    (7, None, at("01 10:00"), at("02 10:00")),
]
EIGHT_DAYS = Decimal(691_200)
JUST_OVER_TWO_DAYS = Decimal("172800.000001")


@pytest.fixture(scope="module")
def extract(spark, tmp_path_factory):
    """Return a function that runs an extract on the rows above, in a session time zone hours behind the data."""
    data_dir = tmp_path_factory.mktemp("extracts")
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    write_table(data_dir / "process_tracking.parquet", EVENT_LOG_SCHEMA, LOG_ROWS)
    write_table(data_dir / "process_holds.parquet", HOLDS_SCHEMA, HOLD_ROWS)
    write_table(
        data_dir / "process_registry.parquet",
        REGISTRY_SCHEMA,
        zip(["night", "Night", "unlogged", "whole"]),
    )
    return lambda plan, *columns: collect_sorted_rows(
        plan(session, str(data_dir)), *columns
    )


def test_distinct_events_deduplicates_resent_events_and_treats_nulls_as_equal(extract):
    assert extract(extracts.distinct_events) == [
        (None, at(NOON), "ACTION_1", None),
        ("night", at("01 23:59:59.999998"), "ACTION_2", "STATUS_3"),
        ("night", at(LAST_INSTANT), "ACTION_2", "STATUS_1"),
        ("night", at(MIDNIGHT), "ACTION_2", "STATUS_2"),
        ("night", at(NOON), "ACTION_2", "STATUS_2"),
        ("untimed", None, "ACTION_2", "STATUS_1"),
        *[row[:4] for row in LOG_ROWS[:6]],
    ]


def test_milestone_hours_at_midnight_boundary(extract):
    night_timestamps = at(LAST_INSTANT), at(MIDNIGHT), at("01 23:59:59.999998")
    assert extract(extracts.milestone_hours) == [
        ("night", *night_timestamps, None, None, None, 23, 0, 23, None, None, None),
        ("untimed", *[None] * 12),
        ("whole", *[at(NOON)] * 6, *[12] * 6),
    ]


def test_milestone_with_null_timestamp_is_reported_missing(extract):
    assert extract(extracts.missing_milestones) == [
        ("night", "t3,t4,t5"),
        ("untimed", "t0,t1,t2,t3,t4,t5"),
    ]


def test_reversed_and_multi_day_spans_are_classified_at_microsecond_precision(extract):
    kpis = ["kpi_t1_t0", "kpi_t2_t0", "kpi_t3_t0", "kpi_t5_t4"]
    expected_kinds = {
        "night": ["several_days", "reversed", None, None],
        "untimed": [None] * 4,
        "whole": ["same_day"] * 4,
    }
    assert extract(extracts.span_kinds) == [
        (process_id, *span)
        for process_id in expected_kinds
        for span in zip(kpis, expected_kinds[process_id])
    ]


def test_hold_is_overdue_one_microsecond_after_review_deadline(extract):
    assert extract(extracts.hold_reviews) == [
        (1, at("03 10:00"), False, Decimal(0)),
        (2, at("04 10:00"), True, Decimal(345_600)),
        (3, at("03 10:00"), True, Decimal("0.000001")),
    ]


def test_hold_shares_count_overlaps_in_full_and_exclude_invalid_holds(extract):
    assert extract(extracts.hold_shares) == [
        (1, "night", 0.25),
        (2, "night", 0.75),
        (3, "unlogged", 1.0),
    ]


def test_registered_process_without_valid_holds_has_zero_totals(extract):
    assert extract(extracts.registered_hold_totals) == [
        ("Night", 0, Decimal(0)),
        ("night", 2, EIGHT_DAYS),
        ("unlogged", 1, JUST_OVER_TWO_DAYS),
        ("whole", 0, Decimal(0)),
    ]


def test_logged_process_without_valid_holds_has_null_totals(extract):
    assert extract(
        extracts.milestones_with_holds, "process_id", "t0", "hold_count", "held_seconds"
    ) == [
        ("night", at(LAST_INSTANT), 2, EIGHT_DAYS),
        ("untimed", None, None, None),
        ("whole", at(NOON), None, None),
    ]


def test_row_counts_split_at_midnight_and_group_null_timestamps_separately(extract):
    assert extract(extracts.rows_per_day) == [
        (None, 2),
        (date(2024, 1, 1), 3),
        (date(2024, 1, 2), 10),
    ]
    assert extract(extracts.rows_per_hour_of_day) == [
        (None, 2),
        (0, 1),
        (12, 9),
        (23, 3),
    ]
