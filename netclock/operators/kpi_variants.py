"""KPI variants: custom milestones, per-site calendars, additional excluded periods and repeated cycles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netclock.definitions import KPIS, Kpi, get_kpi_milestones
from netclock.functions.time import coalesce_zero, overlap, to_minutes
from netclock.operators.blocks import find_blocks
from netclock.operators.calendars import (
    get_processes_with_site_calendar,
    union_calendars,
)
from netclock.operators.clock import WorkingClock
from netclock.operators.events import filter_timed_events
from netclock.operators.kpis import (
    BETWEEN_BLOCKED_EVENTS,
    UNTIL_RELEASED,
    SegmentMerger,
    measure_kpis,
    measure_milestones,
    net_micros,
)
from netclock.operators.ledger import union_blocks_and_holds
from netclock.operators.milestones import (
    filter_milestone_events,
    pivot_milestone_readings,
    explode_per_kpi,
)
from netclock.operators.outages import OutageAwareClock
from netclock.operators.periods import BLOCK_COLUMNS, measure_spans
from netclock.operators.runs import collapse_runs
from netclock.operators.salting import Lookup
from netclock.operators.slices import Slices


def kpis_by_rules(
    log_df: DataFrame, clock: WorkingClock, rules_df: DataFrame
) -> DataFrame:
    """Compute the KPIs defined in a rules table, for each process that matches a start or end rule.

    A span runs from the earliest event matching any ``start`` rule to the earliest matching any
    ``end`` rule. Either event may fall inside a block.
    """
    rule_lookup = Lookup(
        rules_df.filter("span_side in ('start', 'end')").distinct(),
        ["content", "process_status"],
    )
    spans_df = (
        clock.read(
            rule_lookup.join(filter_timed_events(log_df)), reading="event_datetime"
        )
        .groupBy("process_id", "kpi_name")
        .agg(
            F.expr("min(if(span_side = 'start', event_datetime, null)) as span_start"),
            F.expr("min(if(span_side = 'end', event_datetime, null)) as span_end"),
            F.expr("min(if(span_side = 'start', reading, null)) as span_opened"),
            F.expr("min(if(span_side = 'end', reading, null)) as span_closed"),
        )
    )
    slices = Slices.of(log_df, "event_datetime")
    blocks_df = clock.read(
        find_blocks(log_df, slices), opened="start_blocking", closed="end_blocking"
    )
    net_us = "if(span_start <= span_end, span_closed - span_opened - coalesce(blocked_us, 0), null)"
    return (
        slices.spread(spans_df)
        .join(slices.assign(blocks_df, "start_blocking"), slices.partition, "left")
        .groupBy(*spans_df.columns)
        .agg(
            F.sum(overlap("span_opened", "span_closed", "opened", "closed")).alias(
                "blocked_us"
            )
        )
        .select(
            "process_id",
            "kpi_name",
            "span_start",
            "span_end",
            to_minutes(net_us).alias("net_minutes"),
        )
    )


def incomplete_rules(rules_df: DataFrame) -> DataFrame:
    """Return the KPIs that lack a start or end rule and so cannot be computed, with one row per ``missing_side``."""
    return (
        rules_df.selectExpr("kpi_name", "explode(array('start', 'end')) as span_side")
        .subtract(rules_df.select("kpi_name", "span_side"))
        .withColumnRenamed("span_side", "missing_side")
    )


def kpis_by_site(
    log_df: DataFrame,
    shared_calendar_df: DataFrame,
    site_calendars_df: DataFrame,
    registry_df: DataFrame,
) -> DataFrame:
    """Compute KPIs using each process's site calendar, or the shared calendar where ``calendar_site`` is null."""
    clock = WorkingClock(
        union_calendars(shared_calendar_df, site_calendars_df), key="site"
    )
    process_sites_df = get_processes_with_site_calendar(registry_df, site_calendars_df)
    return measure_kpis(
        log_df, clock, calendar_choice=process_sites_df
    ).withColumnRenamed("site", "calendar_site")


def kpis_until_release(
    log_df: DataFrame, clock: WorkingClock, kpis: Sequence[Kpi] = KPIS
) -> DataFrame:
    """Return each measured KPI alongside its value when blocks last until the next event with a different status."""
    pause_rules = {"net": BETWEEN_BLOCKED_EVENTS, "until_release": UNTIL_RELEASED}

    def build_fields(kpi: Kpi) -> dict:
        return {measure: net_micros(kpi, measure) for measure in pause_rules}

    measured_df = measure_milestones(
        log_df, clock, SegmentMerger(get_kpi_milestones(kpis), pause_rules)
    )
    return (
        measured_df.select("process_id", explode_per_kpi(build_fields, kpis))
        .filter("net is not null")
        .select(
            "process_id",
            "kpi_name",
            *[
                to_minutes(measure).alias(f"{measure}_minutes")
                for measure in pause_rules
            ],
        )
    )


def kpis_excluding_holds_and_outages(
    log_df: DataFrame,
    clock: WorkingClock,
    holds_df: DataFrame,
    outages_df: DataFrame,
    kpis: Sequence[Kpi] = KPIS,
) -> DataFrame:
    """Return each measured KPI alongside ``adjusted_minutes``, which also excludes holds and outages."""
    outage_clock = OutageAwareClock(clock, outages_df)
    milestones = get_kpi_milestones(kpis)
    events_df = outage_clock.read(
        clock.read(filter_milestone_events(log_df, milestones), net="event_datetime"),
        adjusted="event_datetime",
    )
    readings_df = pivot_milestone_readings(
        events_df, "net", "adjusted", milestones=milestones
    )

    periods_df, slices = union_blocks_and_holds(log_df, holds_df)
    # Trim each period's overlap with earlier ones so it can be subtracted without double counting.
    periods_df = slices.preceding(
        periods_df, ["start_blocking", "end_blocking"], maxima={"reach": "end_blocking"}
    )
    periods_df = clock.read(
        periods_df, net_from="if(is_hold, null, start_blocking)", net_to="end_blocking"
    )
    periods_df = outage_clock.read(
        periods_df,
        adjusted_from="greatest(start_blocking, reach)",
        adjusted_to="end_blocking",
    )

    def aggregate_minutes(kpi: Kpi, measure: str) -> Column:
        start_col = f"{kpi.start.name}_{measure}"
        end_col = f"{kpi.end.name}_{measure}"
        working_us = F.expr(
            f"max(if({kpi.start.name} <= {kpi.end.name}, {end_col} - {start_col}, null))"
        )
        excluded_us = coalesce_zero(
            F.sum(overlap(start_col, end_col, f"{measure}_from", f"{measure}_to"))
        )
        return to_minutes(working_us - excluded_us).alias(f"{kpi.name}_{measure}")

    def build_fields(kpi: Kpi) -> dict:
        return {
            "net_minutes": f"{kpi.name}_net",
            "adjusted_minutes": f"{kpi.name}_adjusted",
        }

    return (
        slices.spread(readings_df)
        .join(periods_df, slices.partition, "left")
        .groupBy("process_id")
        .agg(
            *[
                aggregate_minutes(kpi, measure)
                for kpi in kpis
                for measure in ("net", "adjusted")
            ]
        )
        .select("process_id", explode_per_kpi(build_fields, kpis))
        .filter("net_minutes is not null")
    )


def kpi_cycles(
    log_df: DataFrame, clock: WorkingClock, kpis: Sequence[Kpi] = KPIS
) -> DataFrame:
    """Return every start-to-end cycle of each KPI, numbered by ``cycle_no``.

    A start event opens a cycle unless one is already open, and an end event closes it, so consecutive
    starts belong to the same cycle. Starts sort before ends on timestamp ties. Unclosed cycles have a
    null ``span_end``.
    """

    def build_fields(kpi: Kpi) -> dict:
        return {"is_start": kpi.start.condition, "is_end": kpi.end.condition}

    boundaries_df = (
        filter_milestone_events(log_df, get_kpi_milestones(kpis))
        .select("process_id", "event_datetime", explode_per_kpi(build_fields, kpis))
        .selectExpr(
            "process_id",
            "kpi_name",
            "event_datetime",
            "stack(2, 0, is_start, 1, is_end) as (value, applies)",
        )
        .filter("applies")
    )
    slices = Slices.of(log_df, "event_datetime")
    kpi_slices = slices.per("kpi_name")
    cycles_df = slices.pin_if_cut(
        collapse_runs(
            boundaries_df, kpi_slices, ["event_datetime", "value"], keep="value = 0"
        )
    )
    spans_df = kpi_slices.preceding(
        cycles_df, ["first_at"], sums={"earlier": "1"}
    ).selectExpr(
        "process_id",
        "kpi_name",
        "earlier + 1 as cycle_no",
        "first_at as span_start",
        "next_at as span_end",
    )
    # Cycles start and end at log events, so the log's slice boundaries also partition them evenly.
    blocks_df = find_blocks(log_df, slices).select(*BLOCK_COLUMNS)
    measured_df = measure_spans(
        slices.pin_if_cut(spans_df),
        slices.pin_if_cut(blocks_df),
        clock,
        slices,
        disjoint=True,
    )
    return measured_df.drop("working_us", "blocked_us")
