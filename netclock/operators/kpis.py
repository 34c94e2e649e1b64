"""Compute KPIs (net working time between milestones) with a single shuffle of the event log.

Between two consecutive events a process is either blocked or not, so each gap in its history is either
fully included or fully excluded. The net time up to a milestone is the working time in the included
gaps before the milestone's first occurrence, and a KPI is the difference of two such sums. This avoids
joining spans, blocks and working ranges.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from netclock.definitions import KPIS, MILESTONES, Kpi, Milestone, get_kpi_milestones
from netclock.functions.time import date_literal, to_minutes
from netclock.operators.blocks import BLOCKED_RANK, status_rank
from netclock.operators.clock import WorkingClock
from netclock.operators.events import filter_events_before
from netclock.operators.milestones import (
    milestone_bitmask,
    explode_per_kpi,
    span_bounds,
)
from netclock.operators.slices import Slices
from netclock.sources.tables import MAX_BUCKETS

# SQL conditions for excluding the gap between two consecutive events, based on whether each event is blocked.
BETWEEN_BLOCKED_EVENTS = "follows_blocked and opens_blocked"
UNTIL_RELEASED = "follows_blocked"
NEVER = "false"

_BLOCK_CONTINUES = "closes_blocked and precedes_blocked"
_IS_FIRST_OR_LAST = "time_before is null or rank_after is null"
_REACHES_MILESTONE = "(marks & ~seen) != 0"


@dataclass(frozen=True)
class SegmentMerger:
    """Merges consecutive segments of a process history. The smallest segment is a single event.

    A segment holds its ``last_reading``, the timestamp of each milestone ``m`` and, for each measure in ``pauses``,
    the microseconds ``m_<measure>`` from its first event to that milestone. If the milestone is never reached, the
    duration runs to the segment's last event.

    :param pauses: maps each measure name to the SQL condition for the gaps it excludes.
    :param counts_blocks: whether to add ``m_blocks``, the number of blocks before each milestone. Requires non-null
        event timestamps and no tie-break column.
    :param maxima: log columns to aggregate with ``max``.
    """

    milestones: Sequence[Milestone] = MILESTONES
    pauses: Mapping[str, str] = field(
        default_factory=lambda: {"net": BETWEEN_BLOCKED_EVENTS}
    )
    counts_blocks: bool = False
    maxima: Sequence[str] = ()

    def condense(
        self,
        events: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        clock: WorkingClock,
    ) -> DataFrame:
        """Aggregate events into one segment per key, as an optimized ``of_events`` followed by ``join``.

        Requires ``counts_blocks`` to be off and a clock that does not shuffle rows. Intermediate readings cancel out
        within a run of included gaps, so the clock lookup and aggregation only need the events where a history
        starts, ends, first reaches a milestone, pauses or resumes.
        """
        window = Window.partitionBy(*keys).orderBy(*order_by)
        events = events.withColumns(
            {
                "time_before": F.lag("event_datetime").over(window),
                "rank_before": F.lag("status_rank").over(window),
                "rank_after": F.lead("status_rank").over(window),
                "seen": F.bit_or("marks").over(
                    window.rowsBetween(Window.unboundedPreceding, -1)
                ),
            }
        )
        events = self._judge_gap(
            events, "before", "time_before is not null", "rank_before", "status_rank"
        )
        events = self._judge_gap(
            events, "after", "rank_after is not null", "status_rank", "rank_after"
        )
        if not self.maxima:
            transitions = [
                f"{measure}_before != {measure}_after" for measure in self.pauses
            ]
            events = events.filter(
                " or ".join([_IS_FIRST_OR_LAST, _REACHES_MILESTONE, *transitions])
            )
        with_readings = clock.read(events, reading="event_datetime")
        return with_readings.groupBy(*keys).agg(*map(F.expr, self._condensed_totals()))

    def of_events(self, events: DataFrame, clock: WorkingClock) -> DataFrame:
        """Convert events with a ``status_rank`` and a ``marks`` milestone bitmask to single-event segments."""
        if self.counts_blocks:
            # Deduplicate so that any two consecutive blocked events form a block.
            events = events.distinct()
        return clock.read(events, first_reading="event_datetime").selectExpr(
            "*",
            "first_reading as last_reading",
            f"status_rank = {BLOCKED_RANK} as opens_blocked",
            f"status_rank = {BLOCKED_RANK} as closes_blocked",
        )

    def join(
        self, segments: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> DataFrame:
        """Merge the segments of each key into one, in ``order_by`` order."""
        window = Window.partitionBy(*keys).orderBy(*order_by)
        window_cols = {
            "gap": F.col("first_reading") - F.lag("last_reading").over(window),
            "follows_blocked": F.lag("closes_blocked").over(window),
            "seen": F.bit_or("marks").over(
                window.rowsBetween(Window.unboundedPreceding, -1)
            ),
        }
        if self.counts_blocks:
            ended_in_block = (
                [F.lag("closes_in_block").over(window)]
                if "closes_in_block" in segments.columns
                else []
            )
            window_cols["follows_block"] = F.coalesce(
                *ended_in_block, F.lag("closes_blocked", 2).over(window)
            )
            window_cols["precedes_blocked"] = F.lead("opens_blocked").over(window)
        # Add the single-event defaults after the window functions to keep these columns out of the sort.
        defaults = [
            f"{value} as {name}"
            for name, value in self._of_one_event()
            if name not in segments.columns
        ]
        return (
            segments.withColumns(window_cols)
            .selectExpr("*", *defaults)
            .groupBy(*keys)
            .agg(*map(F.expr, self._totals()))
        )

    def _judge_gap(
        self,
        events: DataFrame,
        side: str,
        gap_exists: str,
        earlier_rank: str,
        later_rank: str,
    ) -> DataFrame:
        """Add ``<measure>_<side>``, true if the event has a gap on that side and the measure includes it."""
        rank_cols = {"follows_blocked": earlier_rank, "opens_blocked": later_rank}
        blocked_flags = {
            name: F.col(rank) == BLOCKED_RANK for name, rank in rank_cols.items()
        }
        gap_flags = {
            f"{name}_{side}": F.expr(f"{gap_exists} and not ({is_paused})")
            for name, is_paused in self.pauses.items()
        }
        return events.withColumns(blocked_flags).withColumns(gap_flags).drop(*rank_cols)

    def _condensed_totals(self) -> Iterator[str]:
        yield "bit_or(marks) as marks"
        yield "min(reading) as first_reading"
        yield "max(reading) as last_reading"
        yield f"bool_or(status_rank = {BLOCKED_RANK} and rank_before is null) as opens_blocked"
        yield f"bool_or(status_rank = {BLOCKED_RANK} and rank_after is null) is true as closes_blocked"
        yield from (f"max({name}) as {name}" for name in self.maxima)
        for bit, milestone in enumerate(self.milestones):
            at_milestone = f"(marks & {1 << bit}L) != 0"
            past_milestone = f"(seen & {1 << bit}L) != 0"
            yield f"min(if({at_milestone}, event_datetime, null)) as {milestone.name}"
            for measure in self.pauses:
                # Each run of included gaps contributes its end reading minus its start reading.
                term = (
                    f"case when {past_milestone} then null"
                    f" when {at_milestone} or not {measure}_after then if({measure}_before, reading, null)"
                    f" when not {measure}_before then -reading end"
                )
                yield f"coalesce(sum({term}), 0) as {milestone.name}_{measure}"

    def _of_one_event(self) -> Iterator[tuple[str, str]]:
        for bit, milestone in enumerate(self.milestones):
            yield milestone.name, f"if(getbit(marks, {bit}) = 1, event_datetime, null)"
            yield from (
                (f"{milestone.name}_{measure}", "0L") for measure in self._gains()
            )
        # Whether a segment's first two (or last two) events are blocked; null for a single-event segment.
        yield from (
            ("opens_in_block", "boolean(null)"),
            ("closes_in_block", "boolean(null)"),
        )

    def _gains(self) -> dict[str, str]:
        """Return SQL for each measure's increment when a segment is merged with the previous one."""
        increments = {
            measure: f"if({is_paused}, 0, coalesce(gap, 0))"
            for measure, is_paused in self.pauses.items()
        }
        if self.counts_blocks:
            # A blocked gap counts as one new block, minus any adjacent blocks that it extends.
            adjacent_blocks = "if(follows_block, 1, 0) + if(opens_in_block, 1, 0)"
            increments["blocks"] = (
                f"if({BETWEEN_BLOCKED_EVENTS}, 1 - ({adjacent_blocks}), 0)"
            )
        return increments

    def _totals(self) -> Iterator[str]:
        yield "bit_or(marks) as marks"
        yield "min(first_reading) as first_reading"
        yield "max(last_reading) as last_reading"
        yield "bool_or(opens_blocked and follows_blocked is null) as opens_blocked"
        # Only the last segment has no successor, so the counts differ only if it ends blocked.
        yield "count_if(closes_blocked) > count_if(follows_blocked) as closes_blocked"
        yield from (f"max({name}) as {name}" for name in self.maxima)
        if self.counts_blocks:
            opens_args = f"opens_in_block, {_BLOCK_CONTINUES}"
            closes_args = f"closes_in_block, {BETWEEN_BLOCKED_EVENTS}"
            yield f"max(if(follows_blocked is null, coalesce({opens_args}), null)) as opens_in_block"
            yield f"max(if(precedes_blocked is null, coalesce({closes_args}), null)) as closes_in_block"
        for bit, milestone in enumerate(self.milestones):
            yield f"min({milestone.name}) as {milestone.name}"
            for measure, increment in self._gains().items():
                total_col = f"{milestone.name}_{measure}"
                yield f"sum(if(getbit(seen, {bit}) = 1, 0, {increment} + {total_col})) as {total_col}"


def measure_milestones(
    log: DataFrame,
    clock: WorkingClock,
    merger: SegmentMerger = SegmentMerger(),
    *,
    tie_break: str | None = None,
    calendar_choice: DataFrame | None = None,
    slices: Slices | None = None,
    in_buckets: DataFrame | None = None,
    id_ranges: Sequence[Column] = (),
) -> DataFrame:
    """Aggregate each process's full history into a single segment using ``merger``.

    :param tie_break: column that orders events with equal timestamps, taking precedence over status.
    :param calendar_choice: for a multi-calendar clock, the calendar key of each process that has a non-null one.
    :param slices: slice boundaries along the event order, if already computed for this log or a superset of it. If
        they define subgroups, the result has one segment per subgroup.
    :param in_buckets: the same log as a table bucketed by process, used to aggregate without a shuffle. Each bucket
        is read by one task, so processes split across slices are still read from ``log``; only those are shuffled.
    :param id_ranges: predicates such that each process matches exactly one. Each bucket gets one task per predicate.
    """
    order_by = ["event_datetime", tie_break] if tie_break else ["event_datetime"]
    slices = slices or Slices.of(log, *order_by)
    if calendar_choice is not None:
        slices = replace(
            slices, row_count=max(slices.row_count, calendar_choice.count())
        )
    encoded_cols = status_rank().alias("status_rank"), milestone_bitmask(
        merger.milestones
    ).alias("marks")

    def prepare_events(df: DataFrame) -> DataFrame:
        return df.filter("process_id is not null").select(
            *slices.group, *order_by, *merger.maxima, *encoded_cols
        )

    def aggregate(events: DataFrame, slices: Slices, needs_shuffle: bool) -> DataFrame:
        events = slices.fold_and_assign(events, *order_by).drop("copies")
        if needs_shuffle and clock.is_broadcast:
            # Shuffle before the clock lookup, while the rows are narrower.
            events = slices.shuffle(events)
        if calendar_choice is not None:
            calendar_keys = slices.shuffle(slices.spread(calendar_choice))
            # A shuffle hash join avoids a second sorted copy of each task's events.
            events = events.join(
                calendar_keys.hint("shuffle_hash"), slices.partition, "left"
            )
            slices = slices.per(*clock.keys)
        if clock.is_broadcast and not merger.counts_blocks:
            segments = merger.condense(
                events, slices.partition, [*order_by, "status_rank"], clock
            )
        else:
            segments = merger.of_events(events, clock)
            if not clock.is_broadcast:
                segments = slices.shuffle(segments)
            segments = merger.join(
                segments, slices.partition, [*order_by, "status_rank"]
            )
        return (
            merger.join(slices.uncut.shuffle(segments), slices.group, ["slice_no"])
            if slices.any_cut
            else segments
        )

    if in_buckets is None:
        return aggregate(prepare_events(log), slices, needs_shuffle=True)
    bucketed_events = slices.of_whole_keys(prepare_events(in_buckets))
    # This coalesce merges no partitions. It hides the bucketing from the union, which would revert to one task per bucket.
    range_results = [
        aggregate(
            bucketed_events.filter(id_range), slices.uncut, needs_shuffle=False
        ).coalesce(MAX_BUCKETS)
        for id_range in id_ranges
    ]
    bucketed_result = (
        reduce(DataFrame.union, range_results)
        if range_results
        else aggregate(bucketed_events, slices.uncut, needs_shuffle=False)
    )
    if not slices.any_cut:
        return bucketed_result
    return bucketed_result.union(
        aggregate(
            slices.of_cut_keys(prepare_events(log)), slices.only_cut, needs_shuffle=True
        )
    )


def net_micros(kpi: Kpi, measure: str = "net") -> str:
    """Return SQL for an unrounded KPI over ``measure_milestones`` output; null if a milestone is missing or out of order."""
    start_col, end_col = kpi.start.name, kpi.end.name
    return f"if({end_col} >= {start_col}, {end_col}_{measure} - {start_col}_{measure}, null)"


def measure_kpis(
    log: DataFrame, clock: WorkingClock, kpis: Sequence[Kpi] = KPIS, **options
) -> DataFrame:
    """Return one row per process with its milestones and KPIs. ``options`` are passed to ``measure_milestones``."""
    return to_kpi_minutes(
        measure_milestones(
            log, clock, SegmentMerger(get_kpi_milestones(kpis)), **options
        ),
        kpis,
        clock.keys,
    )


def to_kpi_minutes(
    measurements: DataFrame, kpis: Sequence[Kpi] = KPIS, keep: Sequence[str] = ()
) -> DataFrame:
    """Select the milestone timestamps and the KPIs, rounded to minutes, from ``measure_milestones`` output."""
    return measurements.select(
        "process_id",
        *keep,
        *[milestone.name for milestone in get_kpi_milestones(kpis)],
        *[to_minutes(net_micros(kpi)).alias(kpi.name) for kpi in kpis],
    )


def add_load_date(df: DataFrame, run_date: date | None = None) -> DataFrame:
    """Add ``insert_date``, set to ``run_date`` or the current date by default."""
    return df.withColumn(
        "insert_date", date_literal(run_date) if run_date else F.current_date()
    )


def kpi_fact(
    log: DataFrame, clock: WorkingClock, run_date: date | None = None, **options
) -> DataFrame:
    """Build the fact rows for one load: the standard KPIs of every process, stamped with the run date."""
    return add_load_date(measure_kpis(log, clock, **options), run_date)


def kpi_values(
    fact: DataFrame, kpis: Sequence[Kpi] = KPIS, keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to one row per process and non-null KPI, with its span, ``net_minutes`` and ``target_minutes``."""

    def build_fields(kpi: Kpi) -> dict:
        return {
            **span_bounds(kpi),
            "net_minutes": kpi.name,
            "target_minutes": kpi.target_minutes,
        }

    return fact.select("process_id", *keep, explode_per_kpi(build_fields, kpis)).filter(
        "net_minutes is not null"
    )


def kpi_values_as_of(
    log: DataFrame, clock: WorkingClock, as_of: date, kpis: Sequence[Kpi] = KPIS
) -> DataFrame:
    """Compute ``kpi_values`` from the events before ``as_of``, including spans still open at that time."""
    measurements = measure_milestones(
        filter_events_before(log, as_of), clock, SegmentMerger(get_kpi_milestones(kpis))
    )
    return measure_spans_as_of(measurements, clock, as_of, kpis)


def measure_spans_as_of(
    measurements: DataFrame,
    clock: WorkingClock,
    as_of: date,
    kpis: Sequence[Kpi] = KPIS,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return the started spans, given ``measure_milestones`` output for the events before ``as_of``.

    An open span has a null ``span_end``, and its ``net_minutes`` are measured up to ``as_of``.
    """
    as_of_reading = clock.reading_at(as_of)

    def build_fields(kpi: Kpi) -> dict:
        start_col, end_col = kpi.start.name, kpi.end.name
        net_us = f"{end_col}_net - {start_col}_net + if({end_col} is null, {as_of_reading} - last_reading, 0)"
        return {
            **span_bounds(kpi),
            "net_us": net_us,
            "target_minutes": kpi.target_minutes,
        }

    return (
        measurements.select("process_id", *keep, explode_per_kpi(build_fields, kpis))
        .filter("span_start <= coalesce(span_end, span_start)")
        .withColumn("net_minutes", to_minutes("net_us"))
        .drop("net_us")
    )
