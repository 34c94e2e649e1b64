"""Merge periods and measure spans against them using a sweep line in time order instead of a join.

Periods are half-open intervals, ``[start, end)``. Any number may overlap, and the cost stays
proportional to the row count even when one process has millions of spans and millions of blocks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netclock.functions.time import to_minutes
from netclock.operators.clock import WorkingClock
from netclock.operators.slices import Slices

BLOCK_COLUMNS = ("process_id", "start_blocking", "end_blocking")


def filter_valid_blocks(blocks: DataFrame) -> DataFrame:
    """Keep the blocks or holds that have a process ID and a positive duration."""
    return blocks.filter("process_id is not null and start_blocking < end_blocking")


def incremental_coverage_sql(start_col: str, end_col: str, max_end_col: str) -> str:
    """Return SQL for the length of a period not covered by earlier-starting periods, given their maximum end."""
    return f"greatest({end_col} - greatest({start_col}, {max_end_col}), 0)"


def merge_periods(
    periods: DataFrame,
    start_col: str,
    end_col: str,
    keys: Sequence[str] = ("process_id",),
    slices: Slices | None = None,
) -> DataFrame:
    """Merge overlapping or adjacent periods per key and add ``period_count``. Empty periods are ignored."""
    periods = periods.select(*keys, start_col, end_col).filter(
        f"{start_col} < {end_col}"
    )
    slices = slices or Slices.of(periods, start_col, end_col, keys=keys)
    sliced = slices.fold_and_assign(periods, start_col, end_col)
    with_max_end = slices.preceding(
        sliced, [start_col, end_col], maxima={"reach": end_col}
    )
    group_start = f"if({start_col} <= reach, null, {start_col})"
    return (
        slices.preceding(
            with_max_end, [start_col, end_col], maxima={"opened": group_start}
        )
        .groupBy(*keys, F.expr(f"coalesce({group_start}, opened) as {start_col}"))
        .agg(F.max(end_col).alias(end_col), F.sum("copies").alias("period_count"))
    )


def measure_spans(
    spans: DataFrame,
    blocks: DataFrame,
    clock: WorkingClock,
    slices: Slices | None = None,
    disjoint: bool = False,
) -> DataFrame:
    """Add ``working_us``, its blocked portion ``blocked_us``, and ``net_minutes`` to each span.

    ``spans`` must be distinct rows with ``process_id``, ``span_start`` and ``span_end``. ``blocks`` must have the
    ``BLOCK_COLUMNS``. Time covered by several blocks counts once; set ``disjoint`` to skip a pass if a process's
    blocks never overlap. All three results are null for a span that is reversed or has a null bound.
    Materialize expensive inputs with ``pin`` first.
    """
    span_points = spans.select(
        "*",
        F.xxhash64(*spans.columns).alias("_tie"),
        F.expr("stack(2, span_start, -1, span_end, 1) as (_at, _sign)"),
    )
    block_points = filter_valid_blocks(blocks).selectExpr(
        "process_id",
        "start_blocking as _at",
        "end_blocking as _until",
        "xxhash64(end_blocking) as _tie",
        "0 as _sign",
    )
    points = span_points.unionByName(block_points, allowMissingColumns=True)
    order_by = ["_at", "_tie", "_sign"]
    slices = slices or Slices.of(points, *order_by)
    points = slices.fold_and_assign(points, *order_by).repartition(*slices.partition)
    points = clock.read(points, _from="_at", _to="_until")
    if disjoint:
        points = slices.preceding(
            points, order_by, maxima={"_reach": "_to"}, sums={"_covered": "_to - _from"}
        )
    else:
        points = slices.preceding(points, order_by, maxima={"_reach": "_to"})
        points = slices.preceding(
            points,
            order_by,
            sums={"_covered": incremental_coverage_sql("_from", "_to", "_reach")},
        )

    # Blocked time before a span bound is the total coverage of earlier blocks minus the part past that bound.
    blocked_before = "_covered - greatest(_reach - _from, 0)"
    sign = "if(span_start <= span_end, _sign, null)"
    return (
        points.filter("_sign != 0")
        .groupBy(*spans.columns)
        .agg(
            F.expr(f"sum({sign} * _from) as working_us"),
            F.expr(f"sum({sign} * ({blocked_before})) as blocked_us"),
        )
        .withColumn("net_minutes", to_minutes("working_us - blocked_us"))
    )
