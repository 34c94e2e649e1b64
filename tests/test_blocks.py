"""Tests for detecting blocked intervals in the event log."""

from __future__ import annotations

import pytest

from netclock.operators.blocks import find_blocks, number_boundaries, pair_boundaries
from tests.building import at, event, history, create_log_df, collect_sorted_rows

# Maps a status sequence (ten-minute steps from 10:00) to its expected blocked intervals.
CASES = {
    "N B B B N": ["10:10-10:30"],
    "N B N": [],
    "N B B N B B N": ["10:10-10:20", "10:40-10:50"],
    "B B N B B N": ["10:00-10:10", "10:30-10:40"],
    "N B B N B B": ["10:10-10:20", "10:40-10:50"],
    "N B B ? N B B N": ["10:10-10:20", "10:50-11:00"],
    "N " + "B " * 24 + "N": ["10:10-14:00"],
    "B " * 4 + "N " * 11 + "B " * 4: ["10:00-10:30", "12:30-13:00"],
}


@pytest.fixture(scope="module")
def blocks(any_spark):
    return collect_sorted_rows(
        find_blocks(
            create_log_df(
                any_spark, [row for case in CASES for row in history(case, case)]
            )
        )
    )


@pytest.mark.parametrize("case", CASES)
def test_block_spans_first_to_last_blocked_event(blocks, case):
    assert [
        f"{start:%H:%M}-{end:%H:%M}"
        for process_id, start, end, _ in blocks
        if process_id == case
    ] == CASES[case]


def test_timestamp_ties_are_ordered_by_status_nulls_last(any_spark):
    log_rows = [
        row
        for kind in "AN?"
        for row in [*history(kind, "B B B"), event(kind, "01 10:10", kind)]
    ]
    assert collect_sorted_rows(find_blocks(create_log_df(any_spark, log_rows))) == [
        ("?", at("01 10:00"), at("01 10:10"), at("01 10:10")),
        ("A", at("01 10:10"), at("01 10:20"), None),
        ("N", at("01 10:00"), at("01 10:10"), at("01 10:10")),
    ]


def test_ignores_duplicates_and_rows_with_null_id_or_timestamp(any_spark):
    log_rows = (
        history("p", "B B") * 20 + history(None, "B B") + [event("p", None, "N")] * 20
    )
    assert collect_sorted_rows(find_blocks(create_log_df(any_spark, log_rows))) == [
        ("p", at("01 10:00"), at("01 10:10"), None)
    ]


def test_missing_block_start_misaligns_boundaries_paired_by_number(any_spark):
    log_df = create_log_df(
        any_spark, history("p", "B B N B B N") + history("q", "N B B N B")
    )
    pairs_df = pair_boundaries(number_boundaries(log_df))
    assert collect_sorted_rows(pairs_df) == [
        ("p", 1, at("01 10:30"), at("01 10:10"), False, False),
        ("q", 1, at("01 10:10"), at("01 10:20"), True, True),
        ("q", 2, at("01 10:40"), None, False, False),
    ]
