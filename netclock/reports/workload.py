"""Work-in-progress reports: funnels, backlogs, and time accrued per day or per outage.

Long intervals are not exploded into one row per day. Each emits a positive delta at its start and a negative
delta at its end, and a running sum over the calendar fills in the days between.
"""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from netclock.definitions import KPI_NAMES, MILESTONE_NAMES
from netclock.functions.time import (
    MICROS_PER_HOUR,
    add_micros,
    date_literal,
    month_start,
    overlap,
)
from netclock.operators.blocks import find_blocks
from netclock.operators.calendars import generate_date_range
from netclock.operators.clock import WorkingClock
from netclock.operators.ledger import build_span_ledger
from netclock.operators.milestones import kpi_spans
from netclock.operators.outages import outage_readings
from netclock.operators.salting import Lookup
from netclock.operators.slices import Slices
from netclock.session import pin

# Bin size, in working time, for the range join between spans and outages.
_TIME_BIN_US = 24 * MICROS_PER_HOUR


def compute_milestone_funnel(milestones: DataFrame) -> DataFrame:
    """Count the processes that reached each milestone, and those that reached it and all earlier ones in order.

    Processes are grouped into cohorts by the month of the first milestone.
    """
    order_checks = [
        "true",
        *(f"{earlier} <= {later}" for earlier, later in pairwise(MILESTONE_NAMES)),
    ]
    stages = ", ".join(
        f"'{name}', count({name}), count_if({' and '.join(order_checks[: position + 1])}), count({name}) / count(*)"
        for position, name in enumerate(MILESTONE_NAMES)
    )
    stack_expr = f"stack({len(order_checks)}, {stages}) as (milestone, reached, reached_in_order, reached_share)"
    return (
        milestones.filter(F.isnotnull(MILESTONE_NAMES[0]))
        .groupBy(month_start(MILESTONE_NAMES[0]).alias("cohort_month"))
        .agg(F.expr(stack_expr))
    )


def compute_daily_backlog(milestones: DataFrame, calendar: DataFrame) -> DataFrame:
    """Count the spans ``opened``, ``closed`` and ``still_open`` per KPI for every date in the calendar's range."""
    first_day, last_day = calendar.agg(F.min("day_id"), F.max("day_id")).first()
    deltas = (
        kpi_spans(milestones)
        .filter("span_start <= coalesce(span_end, span_start)")
        .selectExpr(
            "kpi_name",
            "stack(2, date(span_start), 1, 0, date(span_end), 0, 1) as (day_id, opened, closed)",
        )
        .filter(F.col("day_id") <= date_literal(last_day))
    )
    days = generate_date_range(calendar.sparkSession, first_day, last_day)
    return (
        deltas.unionByName(
            _explode_kpi_names(days).selectExpr("*", "0 as opened", "0 as closed")
        )
        .groupBy("kpi_name", "day_id")
        .agg(F.sum("opened").alias("opened"), F.sum("closed").alias("closed"))
        .withColumn(
            "still_open",
            F.expr("sum(opened - closed)").over(
                Window.partitionBy("kpi_name").orderBy("day_id")
            ),
        )
        .filter(F.col("day_id") >= date_literal(first_day))
    )


def compute_daily_net_time(log: DataFrame, clock: WorkingClock) -> DataFrame:
    """Compute, per KPI and working day, the number of measured spans active and their blocked and net time that day."""
    # Assign each endpoint to the day of its interval's first or last working microsecond.
    stack_expr = (
        "stack(2, 1, opened, opened, -1, closed, closed - 1) as (sign, reading, tick)"
    )
    endpoints = (
        build_span_ledger(log, clock)
        .filter("opened < closed")
        .selectExpr("kpi_name", "is_block", stack_expr)
    )
    endpoints = clock.describe(endpoints, "tick", day_id="day_id")
    days = clock.numbered_ranges.groupBy("day_id").agg(
        F.min("opening_reading").alias("opening"),
        F.max("closing_reading").alias("closing"),
    )
    deltas = (
        clock.join(endpoints, days, "day_id")
        .unionByName(_explode_kpi_names(days), allowMissingColumns=True)
        .groupBy("kpi_name", "day_id", F.expr("closing - opening as day_us"))
        .agg(
            F.expr("count_if(not is_block and sign = 1) as spans_begun"),
            F.expr("sum(if(not is_block, sign, 0)) as span_change"),
            F.expr("sum(if(is_block, sign, 0)) as block_change"),
            F.expr(
                "sum(if(not is_block, sign * (closing - reading), 0)) as span_rest_us"
            ),
            F.expr("sum(if(is_block, sign * (closing - reading), 0)) as block_rest_us"),
        )
    )
    running_window = Window.partitionBy("kpi_name").orderBy("day_id")
    carryover_columns = {
        f"{kind}s_carried": F.sum(f"{kind}_change").over(running_window)
        - F.col(f"{kind}_change")
        for kind in ("span", "block")
    }
    return deltas.withColumns(carryover_columns).selectExpr(
        "kpi_name",
        "day_id",
        "spans_carried + spans_begun as span_count",
        "blocks_carried * day_us + block_rest_us as blocked_us",
        "(spans_carried - blocks_carried) * day_us + span_rest_us - block_rest_us as net_us",
    )


def compute_outage_impact(
    log: DataFrame, outages: DataFrame, clock: WorkingClock
) -> DataFrame:
    """Count, per outage and KPI, the measured spans that accrued net time during the outage, and sum that time."""
    outages = pin(
        outage_readings(outages, clock).select("outage_id", "stopped", "resumed")
    )
    periods = build_span_ledger(log, clock).select(
        "process_id", "kpi_name", "is_block", "opened", "closed"
    )
    joined = Lookup(
        _split_into_time_bins(outages, "stopped", "resumed"), ["cell"]
    ).join(_split_into_time_bins(periods, "opened", "closed"))
    net_us = F.expr("if(is_block, -1, 1)") * overlap(
        "opened", "closed", "stopped", "resumed"
    )
    per_span = (
        joined.groupBy("outage_id", "kpi_name", "process_id")
        .agg(F.sum(net_us).alias("net_us"))
        .drop("process_id")
    )
    return (
        per_span.unionByName(
            _explode_kpi_names(outages.selectExpr("outage_id", "0L as net_us"))
        )
        .groupBy("outage_id", "kpi_name")
        .agg(
            F.expr("count_if(net_us > 0) as affected_spans"),
            F.sum("net_us").alias("affected_us"),
        )
    )


def compute_blocked_concurrency(log: DataFrame, clock: WorkingClock) -> DataFrame:
    """Compute, per working range, the number of blocked processes, their peak concurrency and when it first occurred."""
    blocks = clock.read(
        find_blocks(log), opened="start_blocking", closed="end_blocking"
    ).filter("opened < closed")
    blocks = clock.describe(blocks, "opened", first_range="range_no")
    blocks = clock.describe(blocks, "closed - 1", last_range="range_no")
    blocks = pin(
        blocks.select("process_id", "opened", "closed", "first_range", "last_range")
    )
    ranges = pin(clock.numbered_ranges)

    # A process's blocks are disjoint, so the explode emits each range once, except those where a block starts or ends.
    process_counts = (
        blocks.selectExpr(
            "process_id", "explode(sequence(first_range, last_range)) as range_no"
        )
        .groupBy("range_no")
        .agg(F.count_distinct("process_id").alias("blocked_processes"))
    )
    deltas = pin(
        blocks.selectExpr("stack(2, opened, 1, closed, -1) as (reading, change)")
        .union(ranges.selectExpr("opening_reading", "0"))
        .groupBy("reading")
        .agg(F.sum("change").alias("change"))
    )
    slices = Slices.of(deltas, "reading", keys=())
    concurrency = slices.preceding(
        slices.assign(deltas, "reading"), ["reading"], sums={"before": "change"}
    )
    peaks = (
        clock.describe(concurrency, "reading", range_no="range_no")
        .groupBy("range_no")
        .agg(
            F.expr(
                "max(struct(before + change as level, -reading as earliness)) as peak"
            )
        )
    )
    peak_at = add_micros("range_start", F.expr("-peak.earliness - opening_reading"))
    return (
        ranges.join(peaks, "range_no")
        .join(process_counts, "range_no", "left")
        .select(
            "range_start",
            "range_end",
            F.expr("coalesce(blocked_processes, 0) as blocked_processes"),
            F.col("peak.level").alias("peak_blocked"),
            F.when(F.col("peak.level") > 0, peak_at).alias("peak_at"),
        )
    )


def _explode_kpi_names(df: DataFrame) -> DataFrame:
    return df.withColumn("kpi_name", F.explode(F.lit(list(KPI_NAMES))))


def _split_into_time_bins(
    periods: DataFrame, start_col: str, end_col: str
) -> DataFrame:
    """Split working-time intervals at bin boundaries, returning one row per interval and bin (``cell``)."""
    return (
        periods.filter(f"{start_col} < {end_col}")
        .selectExpr(
            "*",
            f"explode(sequence({start_col} div {_TIME_BIN_US}, ({end_col} - 1) div {_TIME_BIN_US})) as cell",
        )
        .withColumn(start_col, F.expr(f"greatest({start_col}, cell * {_TIME_BIN_US})"))
        .withColumn(end_col, F.expr(f"least({end_col}, (cell + 1) * {_TIME_BIN_US})"))
    )
