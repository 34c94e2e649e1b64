"""Plans that train, persist and apply models."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession

from netclock.definitions import KPI_T1_T0, KPI_T3_T0, Kpi
from netclock.mining.stays import build_status_intervals
from netclock.models import durations, effects, forecast, next_status, profiles
from netclock.operators.kpis import measure_kpis
from netclock.plans.inputs import Inputs
from netclock.reports.distributions import join_process_dimensions
from netclock.session import pin, new_scratch_path
from netclock.sources.tables import write_parquet_atomically

TRAINING_CUTOFF = date(2023, 11, 1)
FORECAST_MONTH = (date(2024, 1, 1), date(2024, 1, 31))


def predict_target_breach(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the probability of breaching the t3 target for each process started since the cutoff."""
    processes = pin(_kpis_with_traits(Inputs(spark, data_dir), [KPI_T3_T0]))
    model_path = new_scratch_path(spark, "breach-model")
    durations.train_breach_model(processes, cutoff).save(model_path)
    return durations.predict_breaches(
        processes, cutoff, LogisticRegressionModel.load(model_path)
    )


def predict_remaining_minutes(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the net minutes remaining until t3 for each process that reached t1 since the cutoff."""
    processes = pin(_kpis_with_traits(Inputs(spark, data_dir), [KPI_T1_T0, KPI_T3_T0]))
    model_path = new_scratch_path(spark, "remaining-model")
    durations.train_remaining_model(processes, cutoff).save(model_path)
    return durations.predict_remaining(
        processes, cutoff, LinearRegressionModel.load(model_path)
    )


def predict_next_status(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Return the predicted and actual next status for each status interval started since the cutoff."""
    intervals = pin(build_status_intervals(Inputs(spark, data_dir).log, numbered=True))
    rules = write_parquet_atomically(
        next_status.train_next_status(intervals, cutoff),
        new_scratch_path(spark, "next-status-model"),
    )
    predictions = next_status.predict_next_status(intervals, cutoff, rules)
    return predictions.select(
        "process_id", "stay_no", "process_status", "next_status", "predicted_status"
    )


def kpi_trait_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the multiplicative effect of each site, product and channel on the net time to t3."""
    return effects.estimate_attribute_effects(
        _kpis_with_traits(Inputs(spark, data_dir), [KPI_T3_T0]), KPI_T3_T0.name
    )


def cluster_process_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster fully measured processes into five profiles, and persist each profile's mean and size."""
    inputs = Inputs(spark, data_dir)
    assignments = profiles.assign_profiles(measure_kpis(inputs.log, inputs.clock))
    write_parquet_atomically(
        profiles.summarize_profiles(assignments), new_scratch_path(spark, "profiles")
    )
    return assignments


def forecast_daily_starts(
    spark: SparkSession, data_dir: str, days: tuple[date, date] = FORECAST_MONTH
) -> DataFrame:
    """Return forecast and actual daily process starts per site over the inclusive date range ``days``."""
    inputs = Inputs(spark, data_dir)
    return forecast.forecast_starts(
        forecast.count_daily_starts(inputs.log, inputs.registry), inputs.calendar, *days
    )


def _kpis_with_traits(inputs: Inputs, kpis: Sequence[Kpi]) -> DataFrame:
    return join_process_dimensions(
        measure_kpis(inputs.log, inputs.clock, kpis), inputs.registry
    )
