"""Boundary tests for joins of spans with working ranges and holds, using hand-computed expected results."""

from __future__ import annotations

import pytest

from netclock.functions.time import MICROS_PER_HOUR
from netclock.operators import span_joins
from netclock.operators.clock import WorkingClock
from netclock.sources.schemas import HOLDS_SCHEMA, SPANS_SCHEMA
from tests.building import at, create_office_calendar, collect_sorted_rows, table


@pytest.fixture(scope="module")
def clock(spark):
    return WorkingClock(create_office_calendar(spark))


def periods(spark, schema, *bounds):
    """Create a DataFrame of intervals for a single process, with IDs starting at 1."""
    return table(
        spark,
        schema,
        [(n, "p", at(start), at(end)) for n, (start, end) in enumerate(bounds, 1)],
    )


def test_head_holds_end_after_span_start_and_start_by_range_end_on_same_day(
    spark, clock
):
    spans_df = periods(
        spark, SPANS_SCHEMA, ("02 10:00", "05 10:00"), ("02 13:00", "05 10:00")
    )
    holds_df = periods(
        spark,
        HOLDS_SCHEMA,
        ("02 08:00", "02 10:00"),
        ("02 00:00", "02 10:00:00.000001"),
        ("02 13:00", "02 15:00"),
        ("02 13:00:00.000001", "02 15:00"),
        ("01 23:59:59.999999", "02 12:00"),
    )
    actual = collect_sorted_rows(
        span_joins.head_holds(spans_df, holds_df, clock),
        "span_id",
        "range_end",
        "hold_id",
    )
    assert actual == [(1, at("02 13:00"), 2), (1, at("02 13:00"), 3), (2, None, None)]


def test_tail_holds_end_after_range_start_and_start_by_span_end_on_same_day(
    spark, clock
):
    spans_df = periods(
        spark,
        SPANS_SCHEMA,
        ("01 10:00", "02 16:00"),
        ("01 10:00", "02 18:00"),
        ("01 10:00", "03 09:00"),
    )
    holds_df = periods(
        spark,
        HOLDS_SCHEMA,
        ("02 12:00", "02 14:00"),
        ("02 12:00", "02 14:00:00.000001"),
        ("02 16:00", "02 17:00"),
        ("02 16:00:00.000001", "02 17:00"),
        ("01 12:00", "02 15:00"),
    )
    actual = collect_sorted_rows(
        span_joins.tail_holds(spans_df, holds_df, clock),
        "span_id",
        "range_start",
        "hold_id",
    )
    assert actual == [
        (1, at("02 14:00"), 2),
        (1, at("02 14:00"), 3),
        (2, None, None),
        (3, at("03 09:00"), None),
    ]


def test_range_sharing_boundary_with_span_is_not_contained(spark, clock):
    before_start = "02 08:59:59.999999"
    after_end = "02 13:00:00.000001"
    spans_df = periods(
        spark,
        SPANS_SCHEMA,
        (before_start, after_end),
        ("02 09:00", after_end),
        (before_start, "02 13:00"),
    )
    actual = collect_sorted_rows(
        span_joins.contained_ranges(spans_df, clock, keep_unmatched=True),
        "span_id",
        "range_start",
    )
    assert actual == [(1, at("02 09:00")), (2, None), (3, None)]


def test_hold_covers_range_only_when_extending_past_both_boundaries(spark, clock):
    spans_df = periods(spark, SPANS_SCHEMA, ("02 08:00", "03 20:00"))
    holds_df = periods(
        spark,
        HOLDS_SCHEMA,
        ("02 08:59:59.999999", "02 13:00:00.000001"),
        ("02 14:00", "02 19:00"),
        ("03 08:00", "03 13:00"),
        ("03 13:30", "03 16:00"),
        ("03 15:00", "03 19:00"),
    )
    actual = collect_sorted_rows(
        span_joins.uncovered_ranges(spans_df, holds_df, clock), "range_start"
    )
    assert actual == [(at("02 14:00"),), (at("03 09:00"),), (at("03 14:00"),)]


def test_hold_starts_and_ends_match_only_strictly_inside_range(spark, clock):
    spans_df = periods(spark, SPANS_SCHEMA, ("02 08:00", "02 20:00"))
    holds_df = periods(
        spark,
        HOLDS_SCHEMA,
        ("02 09:00", "02 13:00"),
        ("02 13:00", "02 14:00"),
        ("02 09:00:00.000001", "02 17:59:59.999999"),
        ("02 12:59:59.999999", "02 14:00:00.000001"),
    )
    morning = at("02 09:00")
    afternoon = at("02 14:00")
    starts = collect_sorted_rows(
        span_joins.holds_starting_in_ranges(spans_df, holds_df, clock),
        "range_start",
        "hold_id",
        "remaining_us",
    )
    assert starts == [
        (morning, 3, 4 * MICROS_PER_HOUR - 1),
        (morning, 4, 1),
        (afternoon, None, 0),
    ]
    ends = collect_sorted_rows(
        span_joins.holds_ending_in_ranges(spans_df, holds_df, clock),
        "range_start",
        "hold_id",
        "passed_us",
    )
    assert ends == [
        (morning, None, 0),
        (afternoon, 3, 4 * MICROS_PER_HOUR - 1),
        (afternoon, 4, 1),
    ]
