"""Joins that match spans to the working ranges and holds that affect them.

Holds are not merged here: each matching hold produces its own row. Holds with a null process ID or without a
positive duration never match. All joins are equi-joins, either on the range number or through ``overlap_join``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netclock.functions.time import (
    add_micros,
    micros_between,
    next_midnight,
    coalesce_zero,
)
from netclock.operators.clock import WorkingClock
from netclock.operators.overlaps import overlap_join
from netclock.operators.periods import BLOCK_COLUMNS, filter_valid_blocks
from netclock.operators.salting import Lookup, skewed_left_join

_PROCESS_RANGE_KEYS = ("process_id", "range_no")
_HOLD_COLUMNS = ("hold_id", "start_blocking", "end_blocking")


def overlapping_holds(spans: DataFrame, holds: DataFrame) -> DataFrame:
    """Left join each span to the overlapping holds of its process and compute ``overlap_us``."""
    joined = overlap_join(
        spans,
        holds.select("hold_id", *BLOCK_COLUMNS),
        ("span_start", "span_end"),
        ("start_blocking", "end_blocking"),
        keep_unmatched=True,
    )
    raw_overlap_us = micros_between(
        "greatest(span_start, start_blocking)", "least(span_end, end_blocking)"
    )
    overlap_us = F.greatest(
        F.when(F.isnotnull("start_blocking"), raw_overlap_us), F.lit(0)
    )
    return joined.select(
        "span_id", "process_id", "hold_id", overlap_us.alias("overlap_us")
    )


def head_holds(spans: DataFrame, holds: DataFrame, clock: WorkingClock) -> DataFrame:
    """Left join each span to holds that start on its first day and overlap ``[span_start, range_end]`` of its head."""
    heads = clock.locate(spans, "span_start")
    period_end = F.least(add_micros("range_end", 1), next_midnight("span_start"))
    return _join_same_day_holds(
        heads, F.col("span_start"), period_end, "range_end", holds
    )


def tail_holds(spans: DataFrame, holds: DataFrame, clock: WorkingClock) -> DataFrame:
    """Left join each span to holds that start on its last day and overlap ``[range_start, span_end]`` of its tail."""
    tails = clock.locate(spans, "span_end")
    return _join_same_day_holds(
        tails, F.col("range_start"), add_micros("span_end", 1), "range_start", holds
    )


def contained_ranges(
    spans: DataFrame, clock: WorkingClock, keep_unmatched: bool = False
) -> DataFrame:
    """Join each span to every range strictly inside it. With ``keep_unmatched``, spans with none keep one row."""
    with_counts = clock.ranges_closed(
        clock.ranges_opened(spans, opened="span_start"),
        closed=add_micros("span_end", -1),
    )
    explode = F.explode_outer if keep_unmatched else F.explode
    ranges = clock.numbered_ranges.select(
        "range_no", "range_start", "range_end", "range_minutes"
    )
    range_numbers = F.expr("if(opened < closed, sequence(opened + 1, closed), null)")
    exploded = with_counts.select(
        *spans.columns, explode(range_numbers).alias("range_no")
    )
    return clock.join(exploded, ranges, "range_no", "left")


def uncovered_ranges(
    spans: DataFrame, holds: DataFrame, clock: WorkingClock
) -> DataFrame:
    """Return the ``contained_ranges`` that are not strictly inside any single hold of the span's process."""
    holds = clock.ranges_opened(filter_valid_blocks(holds), opened="start_blocking")
    covered_ranges = (
        clock.ranges_closed(holds, closed=add_micros("end_blocking", -1))
        .filter("opened < closed")
        .selectExpr("process_id", "explode(sequence(opened + 1, closed)) as range_no")
        .distinct()
    )
    return Lookup(covered_ranges, _PROCESS_RANGE_KEYS).not_matching(
        contained_ranges(spans, clock)
    )


def holds_starting_in_ranges(
    spans: DataFrame, holds: DataFrame, clock: WorkingClock
) -> DataFrame:
    """Left join ``contained_ranges`` to the holds that start strictly inside them, adding ``remaining_us``."""
    return _join_hold_bounds_in_ranges(
        spans, holds, "start_blocking", clock
    ).withColumn(
        "remaining_us", coalesce_zero(micros_between("start_blocking", "range_end"))
    )


def holds_ending_in_ranges(
    spans: DataFrame, holds: DataFrame, clock: WorkingClock
) -> DataFrame:
    """Left join ``contained_ranges`` to the holds that end strictly inside them, adding ``passed_us``."""
    return _join_hold_bounds_in_ranges(spans, holds, "end_blocking", clock).withColumn(
        "passed_us", coalesce_zero(micros_between("range_start", "end_blocking"))
    )


def _join_same_day_holds(
    spans: DataFrame, start: Column, end: Column, bound_col: str, holds: DataFrame
) -> DataFrame:
    """Join single-day periods to holds truncated at their first midnight, so only holds started that day match."""
    in_range = F.isnotnull(bound_col)
    periods = spans.select(
        "span_id",
        "process_id",
        bound_col,
        F.when(in_range, start).alias("since"),
        F.when(in_range, end).alias("until"),
    )
    truncated_holds = filter_valid_blocks(holds).select(
        "process_id",
        *_HOLD_COLUMNS,
        F.least("end_blocking", next_midnight("start_blocking")).alias("first_day_end"),
    )
    joined = overlap_join(
        periods,
        truncated_holds,
        ("since", "until"),
        ("start_blocking", "first_day_end"),
        keep_unmatched=True,
    )
    return joined.select("span_id", bound_col, *_HOLD_COLUMNS)


def _join_hold_bounds_in_ranges(
    spans: DataFrame, holds: DataFrame, bound_col: str, clock: WorkingClock
) -> DataFrame:
    # A timestamp is strictly inside a range if range_start < timestamp < range_end.
    holds = clock.ranges_opened(
        filter_valid_blocks(holds), range_no=add_micros(bound_col, -1)
    )
    holds_in_range = clock.ranges_closed(holds, closed=bound_col).filter(
        "closed < range_no"
    )
    hold_bounds = holds_in_range.select(*_PROCESS_RANGE_KEYS, "hold_id", bound_col)
    return skewed_left_join(
        contained_ranges(spans, clock), hold_bounds, _PROCESS_RANGE_KEYS
    )
