"""Breakdown of a span's net time across working ranges.

A span either stays within one range, or has a *head* up to the end of the range it starts in, an
*interior* of whole ranges, and a *tail* from the start of the range it ends in. The three parts sum
to the result of ``measure_spans``, so an auditor can reconcile a figure with the calendar. Spans that
are reversed or have a null bound are excluded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from netclock.operators.clock import WorkingClock
from netclock.operators.periods import measure_spans
from netclock.session import pin


def same_range_time(
    spans: DataFrame, blocks: DataFrame, clock: WorkingClock
) -> DataFrame:
    """Compute blocked and net time for single-range spans, which end before the range they start in closes."""
    same_range_spans = clock.locate(_filter_forward_spans(spans), "span_start").filter(
        "span_end < range_end"
    )
    return _measure_span_part(
        same_range_spans, "span_start", "span_end", "range_start", blocks, clock
    ).selectExpr(
        "span_id",
        "range_start",
        "blocked_us",
        "working_us - blocked_us as net_us",
        "net_minutes",
    )


def head_time(spans: DataFrame, blocks: DataFrame, clock: WorkingClock) -> DataFrame:
    """Compute head time, excluding single-range spans. An off-hours start gives zero and a null ``range_end``."""
    heads = clock.locate(_filter_forward_spans(spans), "span_start").filter(
        "(span_end < range_end) is not true"
    )
    return _measure_span_part(
        heads,
        "span_start",
        "coalesce(range_end, span_start)",
        "range_end",
        blocks,
        clock,
    ).selectExpr(
        "span_id", "range_end", "blocked_us", "working_us - blocked_us as head_us"
    )


def tail_time(spans: DataFrame, blocks: DataFrame, clock: WorkingClock) -> DataFrame:
    """Compute tail time, excluding single-range spans. An off-hours end gives zero and a null ``range_start``."""
    tails = clock.locate(_filter_forward_spans(spans), "span_end").filter(
        "(range_start <= span_start) is not true"
    )
    return _measure_span_part(
        tails,
        "coalesce(range_start, span_end)",
        "span_end",
        "range_start",
        blocks,
        clock,
    ).selectExpr(
        "span_id", "range_start", "blocked_us", "working_us - blocked_us as tail_us"
    )


def interior_time(
    spans: DataFrame, blocks: DataFrame, clock: WorkingClock
) -> DataFrame:
    """Compute interior time and ``range_count``, excluding single-range spans."""
    spans = clock.ranges_closed(
        clock.ranges_opened(_filter_forward_spans(spans), opened="span_start"),
        closed="span_end",
    )
    spans = spans.selectExpr("*", "closed - opened as range_count").filter(
        "range_count >= 0"
    )
    spans = clock.locate(spans, "span_start").selectExpr(
        *spans.columns, "coalesce(range_end, span_start) as head_end"
    )
    return _measure_span_part(
        clock.locate(spans, "span_end"),
        "head_end",
        "coalesce(range_start, span_end)",
        "range_count",
        blocks,
        clock,
    ).selectExpr(
        "span_id", "range_count", "blocked_us", "working_us - blocked_us as interior_us"
    )


def _filter_forward_spans(spans: DataFrame) -> DataFrame:
    return spans.filter("span_start <= span_end")


def _measure_span_part(
    spans: DataFrame,
    start: str,
    end: str,
    extra_col: str,
    blocks: DataFrame,
    clock: WorkingClock,
) -> DataFrame:
    parts = spans.selectExpr(
        "span_id",
        "process_id",
        extra_col,
        f"{start} as span_start",
        f"{end} as span_end",
    )
    return measure_spans(pin(parts), blocks, clock)
