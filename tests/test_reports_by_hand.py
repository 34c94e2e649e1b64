"""Test reports on a small log against hand-computed results. Working hours are 09:00-13:00 and 14:00-18:00."""

from __future__ import annotations

from datetime import date

import pytest

from netclock.functions.time import MICROS_PER_DAY, MICROS_PER_HOUR
from netclock.mining import stays, variants
from netclock.operators import kpi_variants
from netclock.operators.blocks import total_blocked_time
from netclock.operators.clock import WorkingClock
from netclock.operators.kpis import measure_kpis
from netclock.operators.milestones import extract_milestones, locate_milestones
from netclock.reports import audit, traffic, workload
from netclock.sources.schemas import (
    HOLDS_SCHEMA,
    KPI_RULES_SCHEMA,
    OUTAGES_SCHEMA,
    REGISTRY_SCHEMA,
    SITE_CALENDARS_SCHEMA,
)
from tests.building import (
    at,
    event,
    history,
    create_log_df,
    create_office_calendar,
    collect_sorted_rows,
    table,
)

MONDAY = date(2024, 1, 1)
TUESDAY = date(2024, 1, 2)
WEDNESDAY = date(2024, 1, 3)
HISTORIES = {
    "a": [("01 10:00", "t0"), ("01 12:00", "B"), ("01 15:00", "B"), ("02 10:00", "t1")],
    "b": [("01 11:00", "t0"), ("01 12:30", "B"), ("01 13:00", "B"), ("01 16:30", "t1")],
    "instant": [("02 09:00", "t0"), ("02 09:00", "t1")],
    "open": [("02 13:00", "t0")],
    "reversed": [("01 09:00", "t1"), ("01 18:00", "t0")],
    "untimed": [(None, "B")],
}


@pytest.fixture(scope="module")
def log(spark):
    return create_log_df(
        spark,
        [
            event(process_id, *step)
            for process_id, steps in HISTORIES.items()
            for step in steps
        ],
    )


@pytest.fixture(scope="module")
def clock(spark):
    return WorkingClock(create_office_calendar(spark))


@pytest.fixture(scope="module")
def holds(spark):
    return table(
        spark,
        HOLDS_SCHEMA,
        [
            (1, "a", at("01 11:00"), at("01 12:30")),
            (2, "a", at("01 12:00"), at("01 13:00")),
        ],
    )


def hours(*durations: float) -> tuple:
    return tuple(duration * MICROS_PER_HOUR for duration in durations)


def collect_first_kpi_rows(report_df, *columns):
    return collect_sorted_rows(
        report_df.filter("kpi_name = 'kpi_t1_t0'").drop("kpi_name"), *columns
    )


def test_blocked_time_per_process(log, clock):
    unblocked_rows = [
        (process_id, 0, 0, 0, 0, 0)
        for process_id in ("instant", "open", "reversed", "untimed")
    ]
    expected = [
        ("a", 1, 10_800, 7_200, 3_600, 120),
        ("b", 1, 1_800, 1_800, 0, 30),
        *unblocked_rows,
    ]
    assert collect_sorted_rows(total_blocked_time(log, clock)) == expected


def test_milestone_range_lookup_includes_opening_time_and_excludes_closing_time(
    log, clock
):
    milestones_df = locate_milestones(log, clock).filter(
        "process_id in ('open', 'reversed')"
    )
    assert collect_sorted_rows(
        milestones_df,
        "milestone_time",
        "day_id",
        "hour_of_day",
        "range_start",
        "range_end",
    ) == [
        (at("01 09:00"), MONDAY, 9, at("01 09:00"), at("01 13:00")),
        (at("01 18:00"), MONDAY, 18, None, None),
        (at("02 13:00"), TUESDAY, 13, None, None),
    ]


def test_configured_kpi_starts_at_earliest_rule_match(spark, log, clock):
    rules = [
        ("start", "ACTION_1", "BLOCK"),
        ("start", "ACTION_2", "STATUS_2"),
        ("end", "ACTION_2", "STATUS_2"),
    ]
    kpis_df = kpi_variants.kpis_by_rules(
        log, clock, table(spark, KPI_RULES_SCHEMA, [("own", *rule) for rule in rules])
    )
    assert collect_sorted_rows(kpis_df, "process_id", "net_minutes") == [
        ("a", 240),
        ("b", 150),
        ("instant", 0),
        ("reversed", 0),
    ]


def test_site_calendar_overrides_default_only_for_that_site(spark, log):
    night_calendar_df = table(
        spark, SITE_CALENDARS_SCHEMA, [("nights", MONDAY, 22, 24)]
    )
    registry_df = table(spark, REGISTRY_SCHEMA, [("a", "nights"), ("b", "elsewhere")])
    kpis_df = kpi_variants.kpis_by_site(
        log, create_office_calendar(spark), night_calendar_df, registry_df
    ).filter("kpi_t1_t0 > 0")
    assert collect_sorted_rows(kpis_df, "process_id", "calendar_site", "kpi_t1_t0") == [
        ("a", "nights", 120),
        ("b", None, 240),
    ]


def test_overlapping_holds_and_outages_are_deducted_once(spark, log, clock, holds):
    outages_df = table(
        spark,
        OUTAGES_SCHEMA,
        [(1, at("01 16:00"), at("01 17:00")), (2, at("01 11:00"), at("01 11:10"))],
    )
    adjusted_df = kpi_variants.kpis_excluding_holds_and_outages(
        log, clock, holds, outages_df
    )
    assert collect_first_kpi_rows(adjusted_df) == [
        ("a", 360, 240),
        ("b", 240, 200),
        ("instant", 0, 0),
    ]


def test_time_breakdown(log, clock):
    assert collect_first_kpi_rows(
        audit.compute_time_breakdown(log, clock).drop("span_start", "span_end")
    ) == [
        ("a", *hours(24, 16, 2, 6), 1),
        ("b", *hours(5.5, 1, 0.5, 4), 1),
        ("instant", 0, 0, 0, 0, 0),
    ]


def test_blocks_are_counted_once_regardless_of_partitioning(any_spark):
    steps = "B B t0 " + "B N B B N B B B N B B B B B B B B B B B B N " * 9 + "t1 B B"
    duplicated_df = create_log_df(any_spark, history("p", steps) * 2)
    assert collect_sorted_rows(
        audit.compute_time_breakdown(
            duplicated_df, WorkingClock(create_office_calendar(any_spark))
        ),
        "block_count",
    ) == [(27,)]


def test_gap_audit(spark, log):
    monday_clock = WorkingClock(
        create_office_calendar(spark).filter("day_id = '2024-01-01'")
    )
    assert collect_first_kpi_rows(
        audit.audit_kpi_gaps(log, monday_clock), "process_id", "reason"
    ) == [
        ("a", "outside_calendar"),
        ("instant", "outside_calendar"),
        ("open", "no_end"),
        ("reversed", "reversed"),
        ("untimed", "no_milestones"),
    ]


def test_reconciles_holds_with_blocks(log, holds, clock):
    assert collect_sorted_rows(audit.reconcile_holds(log, holds, clock)) == [
        ("a", *hours(1, 1, 1)),
        ("b", *hours(0, 0.5, 0)),
    ]


def test_milestone_funnel(log):
    funnel_df = workload.compute_milestone_funnel(extract_milestones(log)).filter(
        "reached > 0"
    )
    assert collect_sorted_rows(funnel_df) == [
        (MONDAY, "t0", 5, 5, 1.0),
        (MONDAY, "t1", 4, 3, 0.8),
    ]


def test_daily_backlog(spark, log):
    backlog = collect_first_kpi_rows(
        workload.compute_daily_backlog(
            extract_milestones(log), create_office_calendar(spark)
        )
    )
    assert (
        backlog[:3] == [(MONDAY, 2, 1, 1), (TUESDAY, 2, 2, 1), (WEDNESDAY, 0, 0, 1)]
        and len(backlog) == 31
    )


def test_daily_net_time(log, clock):
    expected = [
        (MONDAY, 2, *hours(2.5, 9)),
        (TUESDAY, 1, *hours(0, 1)),
        (WEDNESDAY, 0, 0, 0),
    ]
    assert (
        collect_first_kpi_rows(workload.compute_daily_net_time(log, clock))[:3]
        == expected
    )


def test_outage_impact_excludes_blocked_and_just_ended_spans(spark, log, clock):
    bounds = [
        ("01 16:00", "01 17:00"),
        ("01 12:30", "01 13:00"),
        ("01 16:30", "01 17:00"),
    ]
    outages_df = table(
        spark,
        OUTAGES_SCHEMA,
        [(n, at(start), at(end)) for n, (start, end) in enumerate(bounds)],
    )
    expected = [(0, 2, *hours(1.5)), (1, 0, 0), (2, 1, *hours(0.5))]
    assert (
        collect_first_kpi_rows(workload.compute_outage_impact(log, outages_df, clock))
        == expected
    )


def test_adjacent_blocks_are_not_concurrent(spark, log, clock):
    with_adjacent_block_df = log.union(
        create_log_df(spark, history("next", "B B", start="01 15:00"))
    )
    assert collect_sorted_rows(
        workload.compute_blocked_concurrency(with_adjacent_block_df, clock).drop(
            "range_end"
        )
    )[:3] == [
        (at("01 09:00"), 2, 2, at("01 12:30")),
        (at("01 14:00"), 2, 1, at("01 14:00")),
        (at("02 09:00"), 0, 0, None),
    ]


def test_time_in_status_and_transitions(log, clock):
    intervals_df = stays.build_timed_status_intervals(log, clock)
    assert collect_sorted_rows(
        stays.time_in_status(intervals_df).filter("process_id = 'a'").drop("process_id")
    ) == [
        ("BLOCK", 1, *hours(22, 6)),
        ("STATUS_1", 1, *hours(2, 2)),
        ("STATUS_2", 1, 0, 0),
    ]
    assert collect_sorted_rows(stays.status_transitions(intervals_df)) == [
        ("BLOCK", "STATUS_2", 2, 2, 1.0, 270.0),
        ("STATUS_1", "BLOCK", 2, 2, 2 / 3, 105.0),
        ("STATUS_1", "STATUS_2", 1, 1, 1 / 3, 0.0),
        ("STATUS_2", "STATUS_1", 1, 1, 1.0, 480.0),
    ]


def test_kpi_time_by_status(log, clock):
    assert collect_first_kpi_rows(stays.kpi_time_by_status(log, clock)) == [
        ("BLOCK", 2, 9.0, 0.72),
        ("STATUS_1", 2, 3.5, 0.28),
    ]


def test_variant_comparison(log, clock):
    assert collect_sorted_rows(
        variants.compare_variants(log, measure_kpis(log, clock), "kpi_t1_t0")
    ) == [
        ("STATUS_1", 1, 0, None),
        ("STATUS_1 > BLOCK > STATUS_2", 2, 2, 300.0),
        ("STATUS_1 > STATUS_2", 1, 1, 0.0),
        ("STATUS_2 > STATUS_1", 1, 0, None),
    ]


def test_counts_events_over_one_day_late_and_out_of_order_events(spark):
    arrivals = [
        ("01 10:00", "02 10:00"),
        ("01 09:00", "02 10:00"),
        ("01 10:00", "03 08:00"),
        ("01 08:00", "03 08:00"),
    ]
    log_df = create_log_df(
        spark,
        [
            event("p", event_time, "N", insert_time)
            for event_time, insert_time in arrivals
        ],
    )
    expected = [
        (TUESDAY, 2, 1, MICROS_PER_DAY + MICROS_PER_HOUR, 0, 0),
        (WEDNESDAY, 2, 2, 2 * MICROS_PER_DAY, 1, 1),
    ]
    assert collect_sorted_rows(traffic.profile_late_arrivals(log_df)) == expected


def test_kpi_is_final_on_first_delivery_of_last_arriving_event(spark):
    on_time_events = [("01 10:00", "t0", "01 10:01"), ("01 11:00", "t1", "01 11:01")]
    late_events = {
        "resent": ("01 10:00", "t0", "31 10:00"),
        "at the end": ("01 11:00", "B", "04 00:00"),
        "just after": ("01 11:00:01", "B", "09 00:00"),
    }
    log_df = create_log_df(
        spark,
        [
            event(process_id, *row)
            for process_id, late_event in late_events.items()
            for row in (*on_time_events, late_event)
        ],
    )
    assert collect_first_kpi_rows(traffic.profile_kpi_settling(log_df)) == [
        (0, 2, 2 / 3),
        (3, 1, 1.0),
    ]
