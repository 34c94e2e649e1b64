"""Plans that run process mining on the event log."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from netclock.definitions import KPI_T3_T0
from netclock.mining import (
    chains,
    conformance,
    discovery,
    patterns,
    replay,
    stays,
    unusual,
    variants,
)
from netclock.operators.kpis import measure_kpis
from netclock.plans.inputs import Inputs
from netclock.session import pin, new_scratch_path
from netclock.sources.tables import write_parquet_atomically

TRAINING_END = date(2023, 11, 1)
STRICTNESS_PERCENTS = (0, 1, 5, 20, 50)


def time_in_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the elapsed and working time that each process spent in each status."""
    return stays.time_in_status(_load_stays(Inputs(spark, data_dir)))


def kpi_time_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each KPI's working time by status to identify bottlenecks."""
    inputs = Inputs(spark, data_dir)
    return stays.kpi_time_by_status(inputs.log, inputs.clock)


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the frequency of each status transition and the working time before it occurs."""
    return stays.status_transitions(_load_stays(Inputs(spark, data_dir)))


def expected_remaining_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the completion probability and remaining working time for each status."""
    return stays.expected_remaining_time(_load_stays(Inputs(spark, data_dir)))


def process_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare process variants (statuses in order of first occurrence) by their time to t3."""
    inputs = Inputs(spark, data_dir)
    return variants.compare_variants(
        inputs.log, measure_kpis(inputs.log, inputs.clock, [KPI_T3_T0]), KPI_T3_T0.name
    )


def breach_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the frequent status sequences leading up to t3 and their lift in the target breach rate."""
    inputs = Inputs(spark, data_dir)
    return patterns.find_breach_patterns(inputs.log, inputs.clock)


def milestone_conformance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how far each process's milestone events deviate from the expected order, t0 to t5."""
    return conformance.milestone_conformance(Inputs(spark, data_dir).log)


def resubmission_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each registered process's first attempt and the working time from that attempt's t0 to the process's t3."""
    inputs = Inputs(spark, data_dir)
    return chains.time_since_first_attempt(inputs.registry, inputs.log, inputs.clock)


def discover_process_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discover a process model from the log, including sequences, choices and loops with their working times."""
    return discovery.discover_model(_load_stays(Inputs(spark, data_dir)))


def process_model_fitness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how many of each process's transitions conform to the discovered model."""
    status_intervals = pin(_load_stays(Inputs(spark, data_dir)))
    return discovery.model_fitness(
        status_intervals, discovery.discover_model(status_intervals)
    )


def compare_process_models(
    spark: SparkSession,
    data_dir: str,
    percents: Sequence[int] = STRICTNESS_PERCENTS,
    cutoff: date = TRAINING_END,
) -> DataFrame:
    """Compare model size, fitness and precision across frequency thresholds, on training and holdout traces."""
    traces = pin(
        replay.split_traces(
            stays.build_status_intervals(Inputs(spark, data_dir).log), cutoff
        )
    )
    models = replay.find_frequent_transitions(
        traces.filter("trace_set = 'training'"), percents
    )
    saved_models = write_parquet_atomically(models, new_scratch_path(spark, "models"))
    return replay.score_models(traces, saved_models, percents).withColumnRenamed(
        "model", "min_percent"
    )


def score_unusual_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute anomaly scores for each process's status sequence, working times and blocks."""
    return unusual.score_process_anomalies(_load_stays(Inputs(spark, data_dir)))


def _load_stays(inputs: Inputs) -> DataFrame:
    return stays.build_timed_status_intervals(inputs.log, inputs.clock)
