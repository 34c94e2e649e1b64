"""Status intervals ("stays"): runs of consecutive events with the same status, and the transitions between them.

An interval lasts from its first event to the first event of the next interval, so a process's last interval has
zero duration. Events are ordered by timestamp, then by status, and are ignored if either is null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from netclock.definitions import T5
from netclock.functions.time import MICROS_PER_HOUR, MICROS_PER_MINUTE, micros_between
from netclock.operators.clock import WorkingClock
from netclock.operators.equations import solve
from netclock.operators.events import filter_timed_events
from netclock.operators.ledger import clip_to_spans
from netclock.operators.milestones import compute_milestone_readings
from netclock.operators.runs import collapse_runs
from netclock.operators.slices import Slices
from netclock.session import pin


def build_status_intervals(log: DataFrame, numbered: bool = False) -> DataFrame:
    """Return one row per status interval, with its start, end, and previous and next status.

    If ``numbered`` is set, add a one-based ``stay_no`` within each process.
    """
    slices = Slices.of(log, "event_datetime", "process_status")
    events = (
        filter_timed_events(log)
        .selectExpr("process_id", "event_datetime", "process_status as value")
        .dropna()
    )
    intervals = collapse_runs(events, slices, ["event_datetime", "value"]).selectExpr(
        "process_id",
        "value as process_status",
        "previous_value as previous_status",
        "next_value as next_status",
        "first_at as stay_start",
        "coalesce(next_at, first_at) as stay_end",
        "slice_no",
        "is_cut",
    )
    if numbered:
        intervals = slices.preceding(
            slices.pin_if_cut(intervals),
            ["stay_start", "process_status"],
            sums={"stay_no": "1"},
        )
        intervals = intervals.withColumn("stay_no", F.col("stay_no") + 1)
    return intervals.drop("slice_no", "is_cut")


def build_timed_status_intervals(log: DataFrame, clock: WorkingClock) -> DataFrame:
    """Build status intervals with the clock readings ``opened`` and ``closed``, and the ``working_us`` between them."""
    intervals = clock.read(
        build_status_intervals(log), opened="stay_start", closed="stay_end"
    )
    return intervals.selectExpr("*", "closed - opened as working_us")


def time_in_status(intervals: DataFrame) -> DataFrame:
    """Aggregate timed status intervals into a count, elapsed time and working time per process and status."""
    return intervals.groupBy("process_id", "process_status").agg(
        F.count("*").alias("stay_count"),
        F.sum(micros_between("stay_start", "stay_end")).alias("elapsed_us"),
        F.sum("working_us").alias("working_us"),
    )


def kpi_time_by_status(log: DataFrame, clock: WorkingClock) -> DataFrame:
    """Return the working hours each KPI's measured spans spent in each status, and their share of the KPI's total.

    No time is deducted: blocked time is reported as its own status.
    """
    milestone_readings = compute_milestone_readings(log, clock)
    slices = Slices.of(log, "event_datetime")
    totals = (
        clip_to_spans(
            build_timed_status_intervals(log, clock),
            "stay_start",
            "stay_end",
            milestone_readings,
            slices,
        )
        .filter("opened < closed")
        .groupBy("kpi_name", "process_status")
        .agg(
            F.count_distinct("process_id").alias("span_count"),
            F.expr(f"sum((closed - opened) / {MICROS_PER_HOUR}) as working_hours"),
        )
    )
    return totals.selectExpr(
        "*",
        "working_hours / sum(working_hours) over (partition by kpi_name) as time_share",
    )


def status_transitions(intervals: DataFrame) -> DataFrame:
    """Return the frequency of each transition in timed status intervals, and the mean working time before it."""
    transitions = (
        intervals.filter("next_status is not null")
        .groupBy(
            F.col("process_status").alias("from_status"),
            F.col("next_status").alias("to_status"),
        )
        .agg(
            F.count("*").alias("transition_count"),
            F.count_distinct("process_id").alias("process_count"),
            (F.avg("working_us") / MICROS_PER_MINUTE).alias("mean_working_minutes"),
        )
    )
    from_share = F.col("transition_count") / F.sum("transition_count").over(
        Window.partitionBy("from_status")
    )
    return transitions.select(
        *transitions.columns[:-1],
        from_share.alias("from_share"),
        "mean_working_minutes",
    )


def expected_remaining_time(
    intervals: DataFrame, done_status: str = T5.status
) -> DataFrame:
    """Return each status's probability of reaching ``done_status`` and its expected remaining working minutes.

    Models the timed status intervals as an absorbing Markov chain that ends at ``done_status`` or where a trace ends.
    """
    transitions = pin(
        intervals.groupBy("process_status", "next_status").agg(
            F.count("*").alias("stays"),
            F.sum(F.col("working_us") / MICROS_PER_MINUTE).alias("minutes"),
        )
    )
    interval_weight = 1 / F.sum("stays").over(Window.partitionBy("process_status"))
    equation_terms = transitions.withColumns(
        {"share": interval_weight, "is_done": F.col("process_status") == done_status}
    ).selectExpr(
        "process_status as unknown",
        """stack(3,
            if(is_done, null, next_status), false, stays * share,
            'minutes', true, if(is_done, 0, minutes * share),
            'finish', true, if(is_done, stays * share, 0)
        ) as (operand, is_constant, factor)""",
    )
    estimates = (
        solve(equation_terms.filter("operand is not null"))
        .groupBy(F.col("unknown").alias("process_status"))
        .agg(
            F.expr("sum(if(operand = 'finish', factor, 0)) as finish_probability"),
            F.expr("sum(if(operand = 'minutes', factor, 0)) as remaining_minutes"),
        )
    )
    return (
        transitions.groupBy("process_status")
        .agg(F.sum("stays").alias("stay_count"))
        .join(estimates, "process_status")
    )
