"""KPI audit reports: time breakdowns, counted segments and reasons for missing values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netclock.definitions import Kpi
from netclock.functions.time import add_micros, date_literal, micros_between
from netclock.operators.clock import WorkingClock
from netclock.operators.events import distinct_process_ids, filter_timed_events
from netclock.operators.kpis import (
    BETWEEN_BLOCKED_EVENTS,
    NEVER,
    SegmentMerger,
    kpi_values,
    measure_kpis,
    measure_milestones,
    net_micros,
)
from netclock.operators.ledger import union_blocks_and_holds, build_span_ledger
from netclock.operators.milestones import (
    extract_milestones,
    kpi_spans,
    explode_per_kpi,
    span_bounds,
)
from netclock.operators.periods import incremental_coverage_sql
from netclock.operators.repairs import IS_REPAIRED, repair_rows
from netclock.operators.salting import Lookup
from netclock.operators.slices import Slices
from netclock.sources.schemas import EVENT_COLUMNS


def compute_time_breakdown(log: DataFrame, clock: WorkingClock) -> DataFrame:
    """Split each measured span's elapsed time into off-hours, blocked and net time, and add its ``block_count``."""

    def build_kpi_fields(kpi: Kpi) -> dict:
        measures = {"working_us": "working", "net_us": "net", "block_count": "blocks"}
        return span_bounds(kpi) | {
            name: net_micros(kpi, measure) for name, measure in measures.items()
        }

    merger = SegmentMerger(
        pauses={"net": BETWEEN_BLOCKED_EVENTS, "working": NEVER}, counts_blocks=True
    )
    spans = measure_milestones(
        filter_timed_events(log), clock, merger, slices=Slices.of(log, "event_datetime")
    )
    return (
        spans.select("process_id", explode_per_kpi(build_kpi_fields))
        .filter("span_start <= span_end")
        .withColumn("elapsed_us", micros_between("span_start", "span_end"))
        .selectExpr(
            "* except (working_us, net_us, block_count)",
            "elapsed_us - working_us as off_hours_us",
            "working_us - net_us as blocked_us",
            "net_us",
            "block_count",
        )
    )


def get_counted_segments(log: DataFrame, clock: WorkingClock) -> DataFrame:
    """Return the contiguous time segments counted toward each KPI, numbered chronologically by ``segment_no``."""
    slices = Slices.of(log, "event_datetime")
    kpi_slices = slices.per("kpi_name")
    # An unblocked interval ends at a block or at the span's end, and starts where the previous block ended.
    stops = build_span_ledger(log, clock, slices).selectExpr(
        "process_id",
        "kpi_name",
        "span_opened",
        "coalesce(start_blocking, span_end) as at",
        "if(is_block, opened, closed) as stopped",
        "closed",
    )
    stops = kpi_slices.preceding(
        kpi_slices.assign(slices.pin_if_cut(stops), "at"),
        ["at"],
        maxima={"resumed": "closed"},
    )
    unblocked = stops.withColumn(
        "resumed", F.coalesce("resumed", "span_opened")
    ).filter("resumed < stopped")

    # Only calendar gaps split an unblocked interval, giving one segment per contiguous working interval.
    unblocked = clock.describe(unblocked, "resumed", first_stretch="stretch_no")
    unblocked = clock.describe(unblocked, "stopped - 1", last_stretch="stretch_no")
    unblocked = kpi_slices.preceding(
        unblocked, ["at"], sums={"earlier": "last_stretch - first_stretch + 1"}
    )
    working_intervals = clock.numbered_ranges.groupBy("stretch_no").agg(
        F.min("range_start").alias("opens_at"),
        F.min("opening_reading").alias("opening"),
        F.max("closing_reading").alias("closing"),
    )
    segments = unblocked.withColumn(
        "stretch_no", F.explode(F.sequence("first_stretch", "last_stretch"))
    )
    return clock.join(segments, working_intervals, "stretch_no").select(
        "process_id",
        "kpi_name",
        F.expr("earlier + stretch_no - first_stretch + 1 as segment_no"),
        add_micros("opens_at", F.expr("greatest(resumed, opening) - opening")).alias(
            "segment_start"
        ),
        add_micros("opens_at", F.expr("least(stopped, closing) - opening")).alias(
            "segment_end"
        ),
    )


def audit_kpi_gaps(log: DataFrame, clock: WorkingClock) -> DataFrame:
    """Return the spans whose KPI is missing, or understated by extending beyond the calendar, with a ``reason``."""
    within_calendar = (F.to_date("span_start") >= date_literal(clock.first_day)) & (
        F.to_date("span_end") <= date_literal(clock.last_day)
    )
    reason = (
        F.when(F.isnull("span_start") & F.isnull("span_end"), "no_milestones")
        .when(F.isnull("span_start"), "no_start")
        .when(F.isnull("span_end"), "no_end")
        .when(F.col("span_end") < F.col("span_start"), "reversed")
        .when(~within_calendar.eqNullSafe(True), "outside_calendar")
    )
    return (
        kpi_spans(extract_milestones(log))
        .withColumn("reason", reason)
        .filter("reason is not null")
    )


def compute_repair_impact(
    log: DataFrame, registry: DataFrame, clock: WorkingClock
) -> DataFrame:
    """Return the KPIs that ``repair_rows`` would add, change or remove, with ``old_minutes`` and ``new_minutes``.

    Only processes with at least one repaired row are measured.
    """
    repaired = repair_rows(log, registry)
    # All rows of a misspelled ID move to the registered ID, so this also selects the complete pre-repair histories.
    affected_rows = Lookup(distinct_process_ids(repaired.filter(IS_REPAIRED))).extract(
        repaired
    )

    def compute_net_minutes(prefix: str, alias: str) -> DataFrame:
        events = affected_rows.select(
            *[F.col(prefix + column).alias(column) for column in EVENT_COLUMNS]
        )
        return kpi_values(measure_kpis(events, clock)).selectExpr(
            "process_id", "kpi_name", f"net_minutes as {alias}"
        )

    compared = compute_net_minutes("old_", "old_minutes").join(
        compute_net_minutes("", "new_minutes"), ["process_id", "kpi_name"], "full"
    )
    return compared.filter("old_minutes is distinct from new_minutes")


def reconcile_holds(log: DataFrame, holds: DataFrame, clock: WorkingClock) -> DataFrame:
    """Return each process's working time covered by logged blocks only, by recorded holds only, and by both."""
    periods, slices = union_blocks_and_holds(log, holds)
    periods = slices.preceding(
        clock.read(periods, opened="start_blocking", closed="end_blocking"),
        ["start_blocking", "end_blocking"],
        maxima={"reach": "closed", "hold_reach": "if(is_hold, closed, null)"},
    )
    union_us = f"sum({incremental_coverage_sql('opened', 'closed', 'reach')})"
    held_us = f"sum(if(is_hold, {incremental_coverage_sql('opened', 'closed', 'hold_reach')}, 0))"
    blocked_us = "sum(if(is_hold, 0, closed - opened))"
    return periods.groupBy("process_id").agg(
        F.expr(f"{blocked_us} + {held_us} - {union_us} as both_us"),
        F.expr(f"{union_us} - {held_us} as block_only_us"),
        F.expr(f"{union_us} - {blocked_us} as hold_only_us"),
    )
