"""Mine frequent status sequences within a KPI's span, such as rework and repeated blocks, and their breach rates.

Patterns grow by one status per iteration, as in PrefixSpan (Pei et al., 2001): each matching trace records the
step at which the pattern's earliest occurrence ends, and a join with the next occurrence of each status extends
the pattern. Traces are kept as one row per step and never collected, and identical traces are mined only once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netclock.definitions import KPI_T3_T0, Kpi
from netclock.mining.stays import build_status_intervals
from netclock.operators.clock import WorkingClock
from netclock.operators.kpis import measure_kpis
from netclock.operators.salting import Lookup, explode_range
from netclock.operators.slices import Slices
from netclock.session import pin

_WEIGHT_COLUMNS = ("process_count", "breach_count", "minutes")


def find_breach_patterns(
    log: DataFrame,
    clock: WorkingClock,
    kpi: Kpi = KPI_T3_T0,
    min_percent: float = 1,
    min_processes: int = 10,
) -> DataFrame:
    """Return each ``status_pattern`` found in at least ``min_percent`` of measured processes and ``min_processes``.

    A process matches a pattern if the status intervals that start in its span (end exclusive) contain those statuses
    in order, not necessarily adjacent. Each process counts once, and breaches if it exceeds the KPI's target.
    ``breach_lift`` is the pattern's breach rate divided by the overall breach rate, or null if no process breaches.
    """
    measured = measure_kpis(log, clock, [kpi]).filter(F.col(kpi.name).isNotNull())
    spans = pin(
        measured.select(
            "process_id",
            F.col(kpi.start.name).alias("span_start"),
            F.col(kpi.end.name).alias("span_end"),
            F.lit(1).alias("process_count"),
            (F.col(kpi.name) > kpi.target_minutes).cast("int").alias("breach_count"),
            F.col(kpi.name).alias("minutes"),
        )
    )
    total_processes, overall_breach_rate = spans.agg(
        F.count("*"), F.avg("breach_count")
    ).first()
    traces = _deduplicate_traces(pin(_build_trace_steps(log, spans)), spans)
    return _mine_frequent_patterns(
        traces, max(min_processes, total_processes * min_percent / 100)
    ).select(
        "status_pattern",
        "process_count",
        "breach_count",
        F.expr("minutes / process_count as mean_minutes"),
        F.try_divide(
            F.expr("breach_count / process_count"),
            F.lit(overall_breach_rate).cast("double"),
        ).alias("breach_lift"),
    )


def _build_trace_steps(log: DataFrame, spans: DataFrame) -> DataFrame:
    """Return the ``status`` and zero-based ``step`` of each status interval that starts in its process's span."""
    slices = Slices.of(log, "event_datetime", "process_status")
    order_cols = ["stay_start", "process_status"]
    intervals_in_span = (
        slices.assign(
            build_status_intervals(log).select("process_id", *order_cols), *order_cols
        )
        .join(slices.spread(spans.drop(*_WEIGHT_COLUMNS)), slices.partition)
        .filter("span_start <= stay_start and stay_start < span_end")
    )
    numbered = slices.preceding(
        slices.pin_if_cut(intervals_in_span), order_cols, sums={"step": "1"}
    )
    return numbered.selectExpr("process_id", "step", "process_status as status")


def _deduplicate_traces(steps: DataFrame, spans: DataFrame) -> DataFrame:
    """Deduplicate traces by a 128-bit hash, keeping one process's steps per variant and summing the weights."""
    digests = steps.groupBy("process_id").agg(
        F.expr(
            "array(bit_xor(xxhash64(step, status)), bit_xor(xxhash64(status, step))) as digest"
        )
    )
    by_digest = digests.join(spans, "process_id").groupBy("digest")
    weights = by_digest.agg(
        F.min("process_id").alias("process_id"),
        *[F.sum(name).alias(name) for name in _WEIGHT_COLUMNS],
    )
    return pin(Lookup(weights.drop("digest")).join(steps))


def _mine_frequent_patterns(traces: DataFrame, min_support: float) -> DataFrame:
    """Return every ``status_pattern`` of any length found in at least ``min_support`` processes, with its weights."""

    def find_frequent(matches: DataFrame) -> Lookup:
        totals = matches.groupBy("status_pattern").agg(
            *[F.sum(name).alias(name) for name in _WEIGHT_COLUMNS]
        )
        return Lookup(
            totals.filter(F.col("process_count") >= min_support), ["status_pattern"]
        )

    single_status_patterns = traces.withColumn("status_pattern", F.array("status"))
    matches = pin(
        single_status_patterns.groupBy(
            "process_id", *_WEIGHT_COLUMNS, "status_pattern"
        ).agg(F.min("step").alias("step"))
    )
    levels = [find_frequent(matches)]
    next_occurrences = _find_next_occurrences(
        pin(
            levels[0]
            .matching(single_status_patterns)
            .select("process_id", "step", "status")
        )
    )
    while levels[-1].row_count:
        extended_matches = next_occurrences.join(
            levels[-1].matching(matches)
        ).selectExpr(
            "process_id",
            *_WEIGHT_COLUMNS,
            "array_append(status_pattern, status) as status_pattern",
            "next_step as step",
        )
        matches = pin(extended_matches)
        levels.append(find_frequent(matches))
    return reduce(DataFrame.union, [level.table for level in levels])


def _find_next_occurrences(steps: DataFrame) -> Lookup:
    """Build a lookup from each ``step`` of a trace to the ``next_step`` at which each later ``status`` occurs."""
    slices = Slices.of(steps, "step", keys=("process_id", "status"))
    with_previous = slices.preceding(
        slices.assign(steps, "step"), ["step"], maxima={"earlier": "step"}
    )
    gaps = with_previous.filter("step > 0").selectExpr(
        "process_id", "status", "step as next_step", "earlier"
    )
    next_occurrences = explode_range(
        gaps, "coalesce(earlier, 0)", "next_step - 1", "step", slices.row_count
    )
    return Lookup(next_occurrences.drop("earlier"), ["process_id", "step"])
