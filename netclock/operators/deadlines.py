"""Due times and target breaches for started KPI spans."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netclock.definitions import KPIS, Kpi, get_kpi_milestones
from netclock.functions.time import MICROS_PER_MINUTE, to_minutes
from netclock.operators.blocks import find_blocks
from netclock.operators.clock import WorkingClock
from netclock.operators.events import filter_events_before, event_sort_key
from netclock.operators.kpis import (
    SegmentMerger,
    measure_milestones,
    measure_spans_as_of,
)
from netclock.operators.milestones import (
    explode_per_kpi,
    compute_milestone_readings,
    span_bounds,
)
from netclock.operators.slices import Slices


def compute_due_times(
    log_df: DataFrame, clock: WorkingClock, kpis: Sequence[Kpi] = KPIS
) -> DataFrame:
    """Return each started span with ``due_at``, when its net time reaches the target, and an ``ended_late`` flag.

    ``due_at`` is null if the calendar ends first. Start milestones must not have the blocked status.
    """
    slices = Slices.of(log_df, "event_datetime")

    def build_fields(kpi: Kpi) -> dict:
        target_micros = f"{kpi.target_minutes * MICROS_PER_MINUTE}L"
        return {
            **span_bounds(kpi),
            "reading": f"{kpi.start.name}_reading",
            "allowance": target_micros,
        }

    starts_df = (
        compute_milestone_readings(log_df, clock, get_kpi_milestones(kpis))
        .select("process_id", explode_per_kpi(build_fields, kpis))
        .filter("span_start is not null")
        .selectExpr("*", "span_start as at")
    )
    blocks_df = clock.read(
        find_blocks(log_df, slices), reading="start_blocking", closed="end_blocking"
    ).selectExpr(
        "process_id", "start_blocking as at", "reading", "closed - reading as length"
    )
    # Carry the net due time of earlier spans forward to each block, in time order. A block that
    # starts before that due time delays it by the block's length.
    sort_cols = ["at", "length"]
    timeline_df = slices.assign(
        slices.pin_if_cut(starts_df.unionByName(blocks_df, allowMissingColumns=True)),
        *sort_cols,
    )
    timeline_df = slices.preceding(timeline_df, sort_cols, sums={"lost": "length"})
    net_due = {
        f"{kpi.name}_due": f"if(kpi_name = '{kpi.name}', reading - lost + allowance, null)"
        for kpi in kpis
    }
    timeline_df = slices.preceding(timeline_df, sort_cols, maxima=net_due)

    def build_aggregates(kpi: Kpi) -> dict:
        kpi_filter = f"filter (where kpi_name = '{kpi.name}')"
        delay = (
            f"coalesce(sum(length) filter (where reading - lost < {kpi.name}_due), 0)"
        )
        return {
            "span_start": f"min(span_start) {kpi_filter}",
            "span_end": f"min(span_end) {kpi_filter}",
            "due_reading": f"min(reading + allowance) {kpi_filter} + {delay}",
        }

    spans_df = (
        timeline_df.groupBy("process_id")
        .agg(explode_per_kpi(build_aggregates, kpis))
        .filter("span_start is not null")
    )
    return clock.first_reached(spans_df, "due_reading", "due_at").selectExpr(
        "process_id",
        "kpi_name",
        "span_start",
        "due_at",
        "if(span_end >= span_start, span_end > due_at, null) as ended_late",
    )


def find_open_spans(
    log_df: DataFrame, clock: WorkingClock, as_of: date, kpis: Sequence[Kpi] = KPIS
) -> DataFrame:
    """Return spans started but not ended before ``as_of``, with ``age_minutes`` and the process's ``last_status``."""
    events_df = filter_events_before(log_df, as_of).withColumn(
        "latest", event_sort_key()
    )
    merger = SegmentMerger(get_kpi_milestones(kpis), maxima=["latest"])
    measured_df = measure_milestones(
        events_df, clock, merger, slices=Slices.of(log_df, "event_datetime")
    )
    return (
        measure_spans_as_of(measured_df, clock, as_of, kpis, keep=["latest"])
        .filter("span_end is null")
        .selectExpr(
            "process_id",
            "kpi_name",
            "span_start",
            "net_minutes as age_minutes",
            "latest.process_status as last_status",
        )
    )


def target_alerts(spans_df: DataFrame) -> DataFrame:
    """Return the spans from ``measure_spans_as_of`` that exceed their target, whether ended or still open."""
    breached_df = spans_df.filter("net_minutes > target_minutes")
    return breached_df.selectExpr(
        "process_id", "kpi_name", "net_minutes", "span_end is null as is_open"
    )


def spans_within_target(
    measured_df: DataFrame, reading: int, kpis: Sequence[Kpi] = KPIS
) -> DataFrame:
    """Return the open spans from ``measure_milestones`` that are within their target at the given clock reading.

    Until the process has another event, a span's net time is the working time since the ``origin`` reading,
    and it exceeds its target from ``due_reading`` onward.
    """

    def build_fields(kpi: Kpi) -> dict:
        origin = f"last_reading - ({kpi.end.name}_net - {kpi.start.name}_net)"
        # Minutes are rounded half up, so a breach starts half a minute past the target.
        threshold_micros = (
            kpi.target_minutes * MICROS_PER_MINUTE + MICROS_PER_MINUTE // 2
        )
        return {
            **span_bounds(kpi),
            "origin": origin,
            "due_reading": f"{origin} + {threshold_micros}L",
        }

    spans_df = measured_df.select(
        "process_id", explode_per_kpi(build_fields, kpis)
    ).filter("span_start is not null and span_end is null")
    return spans_df.filter(f"due_reading > {reading}L").drop("span_start", "span_end")


def find_idle_breaches(open_spans_df: DataFrame, reading: int) -> DataFrame:
    """Return the ``spans_within_target`` rows that exceed their target by a later reading, assuming no new events.

    The result has the same schema as ``target_alerts``.
    """
    net_minutes = to_minutes(f"{reading}L - origin").alias("net_minutes")
    is_open = F.lit(True).alias("is_open")
    return open_spans_df.filter(f"due_reading <= {reading}L").select(
        "process_id", "kpi_name", net_minutes, is_open
    )
