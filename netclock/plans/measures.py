"""Plans for the individual steps of the KPI calculation and for KPI variants."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from netclock.definitions import (
    KPI_NAMES,
    KPI_T1_T0,
    KPI_T2_T0,
    KPI_T3_T0,
    KPI_T5_T4,
    Kpi,
)
from netclock.operators import blocks, deadlines, kpi_variants, milestones
from netclock.operators.kpis import measure_kpis
from netclock.plans.inputs import RUN_DATE, Inputs
from netclock.sources.schemas import EVENT_COLUMNS


def calendar_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """The calendar as disjoint working ranges with timestamp bounds and a length."""
    return Inputs(spark, data_dir).clock.ranges


def extract_milestones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the six milestones of each process."""
    return milestones.extract_milestones(Inputs(spark, data_dir).log)


def locate_milestones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the working range that contains each milestone, if any."""
    inputs = Inputs(spark, data_dir)
    return milestones.locate_milestones(inputs.log, inputs.clock)


def join_point_in_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join each log row to the working range that contains its event time."""
    inputs = Inputs(spark, data_dir)
    return inputs.clock.locate(inputs.log.select(*EVENT_COLUMNS), "event_datetime")


def blocked_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each process's blocked intervals from the log."""
    return blocks.add_block_details(blocks.find_blocks(Inputs(spark, data_dir).log))


def sum_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each process's blocked time, split into working time and off hours."""
    inputs = Inputs(spark, data_dir)
    return blocks.total_blocked_time(inputs.log, inputs.clock)


def lag_block_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the blocked events that immediately follow a different, non-null status."""
    blocked_runs = blocks.find_blocked_runs(Inputs(spark, data_dir).log)
    return blocked_runs.filter("entered").selectExpr(
        "process_id", "first_at as start_blocking"
    )


def lead_block_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the blocked events that immediately precede a different, non-null status."""
    blocked_runs = blocks.find_blocked_runs(Inputs(spark, data_dir).log)
    return blocked_runs.filter("exited").selectExpr(
        "process_id", "last_at as end_blocking"
    )


def rank_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each process's observed block start and end events by event time."""
    return blocks.number_boundaries(Inputs(spark, data_dir).log).drop("run_end")


def join_by_ordinal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each n-th block start to the n-th block end and flag whether the pair matches an actual block."""
    return blocks.pair_boundaries(blocks.number_boundaries(Inputs(spark, data_dir).log))


def kpi_t1_t0(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each process's net working minutes from t0 to t1."""
    return _measure_single_kpi(Inputs(spark, data_dir), KPI_T1_T0)


def kpi_t2_t0(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each process's net working minutes from t0 to t2."""
    return _measure_single_kpi(Inputs(spark, data_dir), KPI_T2_T0)


def kpi_t3_t0(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each process's net working minutes from t0 to t3."""
    return _measure_single_kpi(Inputs(spark, data_dir), KPI_T3_T0)


def kpi_t5_t4(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each process's net working minutes from t4 to t5."""
    return _measure_single_kpi(Inputs(spark, data_dir), KPI_T5_T4)


def kpi_with_holds_and_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each KPI with an adjusted value that also excludes recorded holds and system outages."""
    inputs = Inputs(spark, data_dir)
    return kpi_variants.kpis_excluding_holds_and_outages(
        inputs.log, inputs.clock, inputs.holds, inputs.outages
    )


def kpi_by_site_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the KPIs using the working calendar of each process's site."""
    inputs = Inputs(spark, data_dir)
    site_kpis = kpi_variants.kpis_by_site(
        inputs.log, inputs.calendar, inputs.site_calendars, inputs.registry
    )
    return site_kpis.select("process_id", "calendar_site", *KPI_NAMES)


def kpi_block_until_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each KPI with an adjusted value that extends every block to its release event."""
    inputs = Inputs(spark, data_dir)
    return kpi_variants.kpis_until_release(inputs.log, inputs.clock)


def kpi_repeat_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure every start-to-end cycle of each KPI, so that rework is included."""
    inputs = Inputs(spark, data_dir)
    cycles = kpi_variants.kpi_cycles(inputs.log, inputs.clock)
    return cycles.withColumnsRenamed(
        {"span_start": "cycle_start", "span_end": "cycle_end"}
    )


def target_due_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the timestamp at which each started span's net working time reaches its KPI target."""
    inputs = Inputs(spark, data_dir)
    return deadlines.compute_due_times(inputs.log, inputs.clock)


def open_span_aging(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the spans still open on the run date, with their age in net working time."""
    inputs = Inputs(spark, data_dir)
    return deadlines.find_open_spans(inputs.log, inputs.clock, run_date)


def _measure_single_kpi(inputs: Inputs, kpi: Kpi) -> DataFrame:
    return measure_kpis(inputs.log, inputs.clock, [kpi]).select("process_id", kpi.name)
