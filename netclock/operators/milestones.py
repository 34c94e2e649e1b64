"""Extract milestones from the event log and unpivot per-process rows into per-KPI rows."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netclock.definitions import KPIS, MILESTONES, Kpi, Milestone
from netclock.functions.sql import quoted
from netclock.operators.clock import WorkingClock
from netclock.operators.events import filter_timed_events


def min_at_milestone(milestone: Milestone, value_col: str = "event_datetime") -> Column:
    """Return an aggregate for ``value_col`` at a milestone's first occurrence. It must be non-decreasing over time."""
    return F.expr(f"min(if({milestone.condition}, {value_col}, null))")


def milestone_bitmask(milestones: Sequence[Milestone]) -> Column:
    """Return a bitmask with bit n set if a timestamped event matches the n-th milestone. Supports up to 63 milestones."""
    mask_sql = " | ".join(
        f"if({milestone.condition}, {1 << bit}L, 0)"
        for bit, milestone in enumerate(milestones)
    )
    return F.expr(f"if(event_datetime is null, 0, {mask_sql})")


def milestone_index(milestones: Sequence[Milestone] = MILESTONES) -> Column:
    """Return the zero-based index of the first milestone an event matches, or null if it matches none."""
    cases = " ".join(
        f"when {milestone.condition} then {index}"
        for index, milestone in enumerate(milestones)
    )
    return F.expr(f"case {cases} end")


def extract_milestones(
    log: DataFrame, milestones: Sequence[Milestone] = MILESTONES
) -> DataFrame:
    """Return one row per process with each milestone's timestamp, or null if it was never reached."""
    timestamp_cols = [
        min_at_milestone(milestone).alias(milestone.name) for milestone in milestones
    ]
    return (
        log.filter("process_id is not null").groupBy("process_id").agg(*timestamp_cols)
    )


def filter_milestone_events(
    log: DataFrame, milestones: Sequence[Milestone] = MILESTONES
) -> DataFrame:
    """Keep events with a process ID and timestamp that match any milestone, including repeat occurrences."""
    return filter_timed_events(log).filter(
        " or ".join(milestone.condition for milestone in milestones)
    )


def pivot_milestone_readings(
    events: DataFrame, *readings: str, milestones: Sequence[Milestone] = MILESTONES
) -> DataFrame:
    """Pivot to one row per process with each milestone's timestamp ``m`` and each clock reading ``r`` as ``m_r``."""
    timestamp_cols = [
        min_at_milestone(milestone).alias(milestone.name) for milestone in milestones
    ]
    reading_cols = [
        min_at_milestone(m, reading).alias(f"{m.name}_{reading}")
        for m in milestones
        for reading in readings
    ]
    return events.groupBy("process_id").agg(*timestamp_cols, *reading_cols)


def compute_milestone_readings(
    log: DataFrame, clock: WorkingClock, milestones: Sequence[Milestone] = MILESTONES
) -> DataFrame:
    """Return each milestone's timestamp ``m`` and clock reading ``m_reading`` per process that reached any milestone."""
    events = clock.read(
        filter_milestone_events(log, milestones), reading="event_datetime"
    )
    return pivot_milestone_readings(events, "reading", milestones=milestones)


def locate_milestones(
    log: DataFrame, clock: WorkingClock, milestones: Sequence[Milestone] = MILESTONES
) -> DataFrame:
    """Return one row per milestone reached, with the working range that contains it (null outside working hours)."""
    reached_milestones = (
        extract_milestones(log, milestones)
        .unpivot(
            "process_id",
            [milestone.name for milestone in milestones],
            "milestone",
            "milestone_time",
        )
        .filter("milestone_time is not null")
        .withColumns(
            {
                "day_id": F.to_date("milestone_time"),
                "hour_of_day": F.hour("milestone_time"),
            }
        )
    )
    return clock.locate(reached_milestones, "milestone_time")


def explode_per_kpi(
    build_fields: Callable[[Kpi], Mapping[str, str | int]], kpis: Sequence[Kpi] = KPIS
) -> Column:
    """Return a generator column that emits one row per KPI, with ``kpi_name`` and the SQL fields from ``build_fields``."""

    def build_struct_sql(kpi: Kpi) -> str:
        fields = {"kpi_name": quoted(kpi.name), **build_fields(kpi)}
        return f"struct({', '.join(f'{value} as {name}' for name, value in fields.items())})"

    return F.expr(f"inline(array({', '.join(map(build_struct_sql, kpis))}))")


def span_bounds(kpi: Kpi) -> dict[str, str]:
    """Return the ``explode_per_kpi`` fields that alias a KPI's milestones as ``span_start`` and ``span_end``."""
    return {"span_start": kpi.start.name, "span_end": kpi.end.name}


def kpi_spans(milestones: DataFrame, kpis: Sequence[Kpi] = KPIS) -> DataFrame:
    """Return one row per process and KPI with ``span_start`` and ``span_end``, either of which may be null."""
    return milestones.select("process_id", explode_per_kpi(span_bounds, kpis))
