"""Detection of blocks, the intervals in which the log shows a process as blocked.

A block spans the first to the last event of a run of consecutive blocked events; it does not extend to
the event that follows the run. Events are ordered by timestamp, then by status with nulls last.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netclock.definitions import BLOCKED_STATUS
from netclock.functions.time import (
    micros_between,
    coalesce_zero,
    to_interval,
    to_minutes,
    to_seconds,
)
from netclock.operators.clock import WorkingClock
from netclock.operators.events import filter_timed_events
from netclock.operators.runs import collapse_runs
from netclock.operators.slices import Slices

# Block detection only needs each status's sort order relative to the blocked status.
_UNTIMED_RANK, _BELOW_RANK, BLOCKED_RANK, _ABOVE_RANK, _MISSING_RANK = range(5)
# SQL predicate that is true if a ``status_runs`` row is a block.
IS_BLOCK = f"(value = {BLOCKED_RANK} and last_at > first_at)"


def status_rank() -> Column:
    """Return an integer sort key that breaks timestamp ties by status and is cheaper to shuffle than the string."""
    return F.expr(
        f"case when process_status < '{BLOCKED_STATUS}' then {_BELOW_RANK}"
        f" when process_status = '{BLOCKED_STATUS}' then {BLOCKED_RANK}"
        f" when process_status is not null then {_ABOVE_RANK} else {_MISSING_RANK} end"
    )


def find_blocks(
    log: DataFrame, slices: Slices | None = None, tie_break: str | None = None
) -> DataFrame:
    """Return one row per block, with ``start_blocking``, ``end_blocking`` and ``released_at`` (the next event's time)."""
    order_by = ["event_datetime", tie_break] if tie_break else ["event_datetime"]
    return blocks_from_runs(
        status_runs(log, slices or Slices.of(log, *order_by), IS_BLOCK, order_by)
    )


def blocks_from_runs(runs: DataFrame) -> DataFrame:
    """Filter the output of ``status_runs`` to blocks, with the same schema as ``find_blocks``."""
    return runs.filter(IS_BLOCK).selectExpr(
        "process_id",
        "first_at as start_blocking",
        "last_at as end_blocking",
        "next_at as released_at",
    )


def add_block_details(blocks: DataFrame) -> DataFrame:
    """Return blocks with their start date and elapsed duration in microseconds."""
    return blocks.select(
        "process_id",
        "start_blocking",
        "end_blocking",
        F.to_date("start_blocking").alias("day_id"),
        micros_between("start_blocking", "end_blocking").alias("blocking_us"),
    )


def total_blocked_time(log: DataFrame, clock: WorkingClock) -> DataFrame:
    """Return each process's block count and total blocked time, split into working time and off hours."""
    # Keep each process's first run as well as its blocks, even if its timestamps are null, so every process gets a row.
    rank = (
        F.when(F.isnull("event_datetime"), _UNTIMED_RANK)
        .otherwise(status_rank())
        .alias("value")
    )
    events = log.filter("process_id is not null").select(
        "process_id", "event_datetime", rank
    )
    slices = Slices.of(log, "event_datetime")
    runs = collapse_runs(
        events,
        slices,
        ["event_datetime", "value"],
        f"{IS_BLOCK} or previous_value is null",
    )
    is_block = F.expr(IS_BLOCK)
    elapsed_us = coalesce_zero(
        F.sum(F.when(is_block, micros_between("first_at", "last_at")))
    )
    working_us = coalesce_zero(F.sum(F.when(is_block, F.expr("closed - opened"))))
    return (
        clock.read(runs, opened="first_at", closed="last_at")
        .groupBy("process_id")
        .agg(
            F.count_if(is_block).alias("block_count"),
            to_seconds(to_interval(elapsed_us)).alias("blocked_seconds"),
            to_seconds(to_interval(working_us)).alias("working_seconds"),
            to_seconds(to_interval(elapsed_us - working_us)).alias("off_hours_seconds"),
            to_minutes(working_us).alias("working_minutes"),
        )
    )


def find_blocked_runs(log: DataFrame, slices: Slices | None = None) -> DataFrame:
    """Return every run of blocked events from ``first_at`` to ``last_at``, including single-event runs.

    ``entered`` and ``exited`` flag whether another non-null status directly precedes and follows the run.
    """
    in_unblocked_ranks = f"in ({_BELOW_RANK}, {_ABOVE_RANK})"
    return status_runs(
        log, slices or Slices.of(log, "event_datetime"), f"value = {BLOCKED_RANK}"
    ).selectExpr(
        "* except (value, previous_value, next_value, next_at)",
        f"(previous_value {in_unblocked_ranks}) is true as entered",
        f"(next_value {in_unblocked_ranks}) is true as exited",
    )


def number_boundaries(log: DataFrame) -> DataFrame:
    """Number the blocked events that directly follow (``start``) or precede (``end``) another non-null status.

    ``boundary_no`` is a 1-based sequence number per process and boundary type, and ``run_end`` is the
    end time of the blocked run that contains the boundary.
    """
    slices = Slices.of(log, "event_datetime")
    runs = find_blocked_runs(log, slices)
    runs_with_counts = slices.preceding(
        slices.pin_if_cut(runs),
        ["first_at"],
        sums={"entries": "int(entered)", "exits": "int(exited)"},
    )
    unpivot_expr = (
        "stack(2, 'start', entries + 1, first_at, entered, 'end', exits + 1, last_at, exited)"
        " as (boundary, boundary_no, marker_time, is_seen)"
    )
    return (
        runs_with_counts.selectExpr("process_id", unpivot_expr, "last_at as run_end")
        .filter("is_seen")
        .drop("is_seen")
    )


def pair_boundaries(boundaries: DataFrame) -> DataFrame:
    """Pair the n-th start with the n-th end from ``number_boundaries``, and flag whether the pair is a real block.

    One missing boundary misaligns every later pair, which is why ``find_blocks`` does not pair this way.
    """
    pairs = boundaries.groupBy("process_id", "boundary_no").agg(
        F.expr("min(if(boundary = 'start', marker_time, null)) as start_blocking"),
        F.expr("min(if(boundary = 'end', marker_time, null)) as end_blocking"),
        F.expr("min(if(boundary = 'start', run_end, null)) as run_end"),
    )
    return pairs.filter("start_blocking is not null").selectExpr(
        "* except (run_end)",
        "(end_blocking > start_blocking) is true as is_positive",
        "(end_blocking > start_blocking and end_blocking = run_end) is true as is_true_block",
    )


def status_runs(
    log: DataFrame,
    slices: Slices,
    filter_expr: str,
    order_by: Sequence[str] = ("event_datetime",),
) -> DataFrame:
    """Collapse consecutive timestamped events with the same ``status_rank`` into runs, using ``collapse_runs``."""
    events = filter_timed_events(log).select(
        *slices.group, *order_by, status_rank().alias("value")
    )
    return collapse_runs(events, slices, [*order_by, "value"], filter_expr)
