"""Process variants: sequences of statuses ordered by first occurrence."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netclock.operators.events import filter_timed_events


def build_variant_paths(log: DataFrame) -> DataFrame:
    """Concatenate each process's distinct statuses, ordered by first occurrence, into a ``variant_path``.

    Events are first aggregated to one row per process and status, so the collected list is only as long as the path.
    """
    return (
        filter_timed_events(log)
        .filter("process_status is not null")
        .groupBy("process_id", "process_status")
        .agg(F.min("event_datetime").alias("first_at"))
        .groupBy("process_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("first_at", "process_status"))).alias(
                "visits"
            )
        )
        .select(
            "process_id",
            F.array_join("visits.process_status", " > ").alias("variant_path"),
        )
    )


def compare_variants(log: DataFrame, fact: DataFrame, kpi_name: str) -> DataFrame:
    """Return each variant's process count, and the count and mean of its non-null KPI values in ``fact``."""
    return (
        build_variant_paths(log)
        .join(fact, "process_id", "left")
        .groupBy("variant_path")
        .agg(
            F.count("*").alias("process_count"),
            F.count(kpi_name).alias("measured_count"),
            F.avg(kpi_name).alias("mean_minutes"),
        )
    )
