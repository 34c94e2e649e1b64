"""Plans for KPI reports and time breakdowns."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from netclock.operators.kpis import kpi_values, kpi_values_as_of, measure_kpis
from netclock.operators.milestones import extract_milestones, filter_milestone_events
from netclock.plans.inputs import RUN_DATE, Inputs
from netclock.reports import audit, distributions, queues, workload
from netclock.sources.schemas import DIMENSION_COLUMNS


def kpi_time_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each KPI's elapsed time into off hours, blocked time and net time."""
    inputs = Inputs(spark, data_dir)
    return audit.compute_time_breakdown(inputs.log, inputs.clock)


def net_working_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact time segments counted toward each KPI, as an audit trail."""
    inputs = Inputs(spark, data_dir)
    return audit.get_counted_segments(inputs.log, inputs.clock)


def kpi_gap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the reason for each missing KPI and flag KPIs that the calendar does not fully cover."""
    inputs = Inputs(spark, data_dir)
    return audit.audit_kpi_gaps(inputs.log, inputs.clock)


def kpi_repair_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the KPI values that log repairs would add, change or remove, for review before applying them."""
    inputs = Inputs(spark, data_dir)
    return audit.compute_repair_impact(inputs.log, inputs.registry, inputs.clock)


def reconcile_holds_with_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each process's manually recorded holds with the blocks in its event log."""
    inputs = Inputs(spark, data_dir)
    return audit.reconcile_holds(inputs.log, inputs.holds, inputs.clock)


def kpi_monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean and exact percentiles of each KPI per month."""
    return distributions.compute_monthly_summary(_values(Inputs(spark, data_dir)))


def approx_kpi_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of each KPI for dashboards, per month and overall."""
    return distributions.compute_approx_percentiles(_values(Inputs(spark, data_dir)))


def target_compliance_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each KPI's target compliance rate by site, product and channel, with all subtotals."""
    return distributions.build_compliance_cube(
        _kpi_values_with_traits(Inputs(spark, data_dir))
    )


def kpi_change_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each KPI's month-over-month change into mix and speed effects by site and product."""
    return distributions.compute_change_attribution(
        _kpi_values_with_traits(Inputs(spark, data_dir))
    )


def queue_overtaking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check FIFO order per site: for each span, count the spans ahead of it, overtaken by it and overtaking it."""
    return queues.count_overtakes(_kpi_values_with_traits(Inputs(spark, data_dir)))


def kpi_rolling_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each KPI's rolling 28-day mean and exact median per day."""
    return distributions.compute_rolling_trend(_values(Inputs(spark, data_dir)))


def slowest_processes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten slowest processes for each KPI and month."""
    return distributions.get_slowest_processes(_values(Inputs(spark, data_dir)))


def kpi_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the processes whose net time is a high outlier for their product."""
    return distributions.find_outliers(_kpi_values_with_traits(Inputs(spark, data_dir)))


def kpi_survival_curve(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Compute the share of spans still open after each net duration, censoring those open on the run date."""
    inputs = Inputs(spark, data_dir)
    return distributions.compute_survival_curve(
        kpi_values_as_of(inputs.log, inputs.clock, run_date)
    )


def milestone_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the processes per monthly cohort that reached each milestone, and those that did so in order."""
    return workload.compute_milestone_funnel(
        extract_milestones(filter_milestone_events(Inputs(spark, data_dir).log))
    )


def backlog_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the spans opened, closed and still open per day and KPI."""
    inputs = Inputs(spark, data_dir)
    return workload.compute_daily_backlog(
        extract_milestones(filter_milestone_events(inputs.log)), inputs.calendar
    )


def net_time_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the net and blocked time of all measured spans by the working day on which it accrued."""
    inputs = Inputs(spark, data_dir)
    return workload.compute_daily_net_time(inputs.log, inputs.clock)


def outage_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the measured spans affected by each system outage and sum the net time it overlapped."""
    inputs = Inputs(spark, data_dir)
    return workload.compute_outage_impact(inputs.log, inputs.outages, inputs.clock)


def blocked_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of blocked processes and their peak concurrency for each working range."""
    inputs = Inputs(spark, data_dir)
    return workload.compute_blocked_concurrency(inputs.log, inputs.clock)


def _values(inputs: Inputs) -> DataFrame:
    return kpi_values(measure_kpis(inputs.log, inputs.clock))


def _kpi_values_with_traits(inputs: Inputs) -> DataFrame:
    return kpi_values(
        distributions.join_process_dimensions(
            measure_kpis(inputs.log, inputs.clock), inputs.registry
        ),
        keep=DIMENSION_COLUMNS,
    )
