"""Build process models as sets of allowed transitions, and score them by replaying traces.

A trace is a process's sequence of status intervals between a start marker and an end marker. A transition is a pair
of consecutive elements, ``from_status`` and ``to_status``, with the markers represented as null.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netclock.functions.time import instant
from netclock.operators.salting import Lookup
from netclock.session import pin

_TRANSITION_KEY = ("from_status", "to_status")


def split_traces(intervals: DataFrame, cutoff: date) -> DataFrame:
    """Add ``trace_set`` to status intervals: ``training`` if the process began before ``cutoff``, else ``later``."""
    intervals = pin(
        intervals.select(
            "process_id",
            "previous_status",
            "process_status",
            "next_status",
            "stay_start",
        )
    )
    trace_set = (
        F.when(F.col("stay_start") < instant(cutoff), "training")
        .otherwise("later")
        .alias("trace_set")
    )
    return Lookup(
        intervals.filter("previous_status is null").select("process_id", trace_set)
    ).join(intervals.drop("stay_start"))


def find_frequent_transitions(
    intervals: DataFrame, min_percents: Sequence[int]
) -> DataFrame:
    """Build one ``model`` per threshold in ``min_percents``, from transitions in at least that percentage of traces."""
    transitions = (
        _count_transitions(intervals)
        .groupBy(*_TRANSITION_KEY)
        .agg(F.count("*").alias("traces"))
    )
    total_traces = (
        intervals.filter("previous_status is null").agg(F.count("*")).scalar()
    )
    models = transitions.withColumn("model", F.explode(F.lit(list(min_percents))))
    return models.filter(100 * F.col("traces") >= F.col("model") * total_traces).select(
        "model", *_TRANSITION_KEY
    )


def score_models(
    intervals: DataFrame, allowed_transitions: DataFrame, models: Sequence
) -> DataFrame:
    """Replay the traces of each ``trace_set`` on each of ``models``, as defined by ``allowed_transitions``.

    ``fitness`` is the mean share of a trace's transitions that the model allows. ``model_precision`` is the share of
    the model's two-transition paths that occur in at least one trace. Both input DataFrames are read several times.
    """
    allowed_transitions = allowed_transitions.select(
        "model", *_TRANSITION_KEY
    ).distinct()
    models_by_transition = Lookup(
        allowed_transitions.groupBy(*_TRANSITION_KEY).agg(
            F.collect_set("model").alias("allowed_by")
        ),
        _TRANSITION_KEY,
    )
    trace_stats = (
        models_by_transition.join(
            pin(_count_transitions(intervals, "trace_set")), "left"
        )
        .withColumn("model", F.explode(F.lit(list(models))))
        .groupBy("model", "trace_set", "process_id")
        .agg(
            F.expr("sum(if(array_contains(allowed_by, model), count, 0)) as fitting"),
            F.sum("count").alias("steps"),
        )
    )
    fitness_stats = trace_stats.groupBy("model", "trace_set").agg(
        F.count("*").alias("trace_count"),
        F.expr("count_if(fitting = steps) as fitting_traces"),
        F.expr("avg(fitting / steps) as fitness"),
    )
    return (
        fitness_stats.join(_sizes(allowed_transitions), "model", "left")
        .join(
            _count_observed_triples(intervals, models_by_transition),
            ["model", "trace_set"],
            "left",
        )
        .selectExpr(
            "model",
            "trace_set",
            "coalesce(model_steps, 0) as model_steps",
            *fitness_stats.columns[2:],
            "try_divide(coalesce(taken, 0), triples) as model_precision",
        )
    )


def _count_transitions(intervals: DataFrame, *extra_cols: str) -> DataFrame:
    stack_expr = "stack(2, process_status, next_status, true, null, process_status, previous_status is null)"
    transitions = intervals.selectExpr(
        "process_id", *extra_cols, f"{stack_expr} as (from_status, to_status, is_taken)"
    ).filter("is_taken")
    return transitions.groupBy("process_id", *extra_cols, *_TRANSITION_KEY).count()


def _sizes(allowed_transitions: DataFrame) -> DataFrame:
    """Count each model's transitions and its ``triples``: in-degree times out-degree, summed over statuses."""
    endpoints = allowed_transitions.selectExpr(
        "model",
        "stack(2, to_status, 1, 0, from_status, 0, 1) as (status, way_in, way_out)",
    )
    return (
        endpoints.groupBy("model", "status")
        .agg(F.sum("way_in").alias("ins"), F.sum("way_out").alias("outs"))
        .groupBy("model")
        .agg(
            F.sum("ins").alias("model_steps"),
            F.expr("sum(if(status is null, 0, ins * outs)) as triples"),
        )
    )


def _count_observed_triples(
    intervals: DataFrame, models_by_transition: Lookup
) -> DataFrame:
    triples = intervals.selectExpr(
        "trace_set", "previous_status", "process_status", "next_status"
    ).distinct()
    with_incoming_models = models_by_transition.join(
        pin(triples.toDF("trace_set", *_TRANSITION_KEY, "next_status"))
    ).selectExpr(
        "trace_set",
        "to_status as from_status",
        "next_status as to_status",
        "allowed_by as entered_in",
    )
    model_allowing_both = F.explode(
        F.array_intersect("entered_in", "allowed_by")
    ).alias("model")
    allowed_triples = models_by_transition.join(with_incoming_models).select(
        model_allowing_both, "trace_set"
    )
    return allowed_triples.groupBy("model", "trace_set").agg(
        F.count("*").alias("taken")
    )
