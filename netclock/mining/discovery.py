"""Process discovery: build a directly-follows graph with arcs classified as sequences, choices and loops.

Each status is an activity. The blocked status is split into one activity per interrupted status, because a
single blocked activity would appear to connect every status to every other. Arcs are classified by the number
of distinct *processes* that take them, so that one outlier process cannot skew the model.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from netclock.definitions import BLOCKED_STATUS
from netclock.functions.time import MICROS_PER_MINUTE
from netclock.operators.salting import Lookup
from netclock.session import pin

_ARC_KEY = ("from_activity", "to_activity")


def discover_model(intervals: DataFrame, noise_threshold: float = 0.02) -> DataFrame:
    """Return each observed arc with its ``construct``, its frequency and the mean working time before it is taken.

    ``intervals`` is the output of ``build_timed_status_intervals``. A null activity marks the start or end of a
    trace. The constructs are:

    - ``start`` and ``end``: the first and last arcs of a trace.
    - ``pause`` and ``resume``: into and out of the blocked status.
    - ``loop``: back to an activity that most processes on the arc had already visited.
    - ``sequence``: the only forward arc from an activity; ``choice``: one of several.
    - ``noise``: taken by a share of processes below ``noise_threshold``, and therefore not part of the model.
    """
    process_arcs = (
        _build_transitions(intervals)
        .groupBy("process_id", *_ARC_KEY, "is_pause", "is_resume")
        .agg(
            F.count("*").alias("steps"),
            F.sum("working_us").alias("working_us"),
            F.min("arrival").alias("first_arrival"),
        )
    )
    first_visit = F.min("first_arrival").over(
        Window.partitionBy("process_id", "to_activity")
    )
    arcs = pin(
        process_arcs.withColumn("is_return", F.col("first_arrival") > first_visit)
        .groupBy(*_ARC_KEY, "is_pause", "is_resume")
        .agg(
            F.sum("steps").alias("transition_count"),
            F.count("*").alias("process_count"),
            F.expr("avg(int(is_return)) as return_share"),
            F.expr(
                f"sum(working_us / {MICROS_PER_MINUTE}) / sum(steps) as mean_working_minutes"
            ),
        )
    )
    total_processes = (
        arcs.filter("from_activity is null").agg(F.sum("process_count")).scalar()
    )
    construct = (
        F.when(F.col("process_count") < noise_threshold * total_processes, "noise")
        .when(F.isnull("from_activity"), "start")
        .when(F.isnull("to_activity"), "end")
        .when(F.col("is_pause"), "pause")
        .when(F.col("is_resume"), "resume")
        .when(F.col("return_share") > 0.5, "loop")
    )
    outgoing_window = Window.partitionBy("from_activity")
    forward_arc_count = F.count_if(F.isnull("construct")).over(outgoing_window)
    return arcs.withColumn("construct", construct).select(
        *_ARC_KEY,
        F.coalesce(
            "construct", F.when(forward_arc_count == 1, "sequence").otherwise("choice")
        ).alias("construct"),
        "transition_count",
        "process_count",
        (
            F.col("transition_count") / F.sum("transition_count").over(outgoing_window)
        ).alias("branch_share"),
        "mean_working_minutes",
    )


def model_fitness(intervals: DataFrame, model: DataFrame) -> DataFrame:
    """Replay each trace on a discovered model, and return its step count, deviation count and fitness."""
    allowed_arcs = Lookup(
        model.filter("construct != 'noise'")
        .selectExpr(*_ARC_KEY, "true as fits")
        .distinct(),
        _ARC_KEY,
    )
    return (
        allowed_arcs.join(_build_transitions(intervals), "left")
        .groupBy("process_id")
        .agg(
            F.count("*").alias("step_count"),
            F.expr("count_if(fits is null) as deviations"),
            F.expr("count(fits) / count(*) as fitness"),
        )
    )


def _activity_label(status_col: str, previous_status_col: str) -> Column:
    blocked_label = F.concat_ws(" in ", status_col, previous_status_col)
    return F.when(F.col(status_col) == BLOCKED_STATUS, blocked_label).otherwise(
        F.col(status_col)
    )


def _build_transitions(intervals: DataFrame) -> DataFrame:
    """Return one outgoing transition per status interval, plus a start transition for each trace."""
    activity = _activity_label("process_status", "previous_status")
    is_outgoing = F.col("leaves")
    directions = F.expr("if(previous_status is null, array(false, true), array(true))")
    return intervals.withColumn("leaves", F.explode(directions)).select(
        "process_id",
        F.when(is_outgoing, activity).alias("from_activity"),
        F.when(is_outgoing, _activity_label("next_status", "process_status"))
        .otherwise(activity)
        .alias("to_activity"),
        (is_outgoing & F.col("next_status").eqNullSafe(BLOCKED_STATUS)).alias(
            "is_pause"
        ),
        (is_outgoing & (F.col("process_status") == BLOCKED_STATUS)).alias("is_resume"),
        F.expr("if(leaves, stay_end, stay_start) as arrival"),
        F.expr("if(leaves, working_us, 0) as working_us"),
    )
