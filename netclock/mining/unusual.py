"""Anomaly scoring of each process's history relative to all other processes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from netclock.definitions import is_blocked
from netclock.functions.time import MICROS_PER_MINUTE
from netclock.operators.salting import Lookup
from netclock.session import pin

_SCORE_COMPONENTS = ("order", "duration", "blocking")
_TRANSITION_KEY = ("previous_status", "process_status")
# Floor on the standard deviation of log minutes, so that rare statuses do not inflate scores.
_MIN_SPREAD = 0.5


def score_process_anomalies(intervals: DataFrame) -> DataFrame:
    """Return each process's component anomaly scores, their sum, and the ``main_reason``.

    ``intervals`` is the output of ``build_timed_status_intervals``. The components are:

    - ``order``: how improbable the process's transitions are, given the previous status.
    - ``duration``: how far its intervals' log working times deviate from the mean for the same transition.
    - ``blocking``: how often and for how long it was blocked.

    Each score is a z-score across all processes, clipped below at 0. The baseline statistics weight
    every process equally, regardless of the length of its history.
    """
    log_minutes = F.when(
        F.isnotnull("next_status"), F.log1p(F.col("working_us") / MICROS_PER_MINUTE)
    )
    process_transitions = pin(
        intervals.groupBy("process_id", *_TRANSITION_KEY).agg(
            F.count("*").alias("stays"),
            F.avg(log_minutes).alias("mean"),
            F.avg(log_minutes**2).alias("mean_square"),
            F.sum(F.col("working_us") / MICROS_PER_MINUTE).alias("minutes"),
        )
    )
    baseline = process_transitions.groupBy(*_TRANSITION_KEY).agg(
        F.count("*").alias("processes"),
        F.avg("mean").alias("usual"),
        F.expr(
            f"greatest(avg(mean_square) - pow(avg(mean), 2), {_MIN_SPREAD**2}) as variance"
        ),
    )
    outgoing_count = F.sum("processes").over(Window.partitionBy("previous_status"))
    baseline = baseline.withColumn(
        "surprise", F.log2((outgoing_count + 1) / F.col("processes"))
    )

    blocked_flag = is_blocked().cast("int")
    blocked_count = F.sum(blocked_flag * F.col("stays"))
    blocked_minutes = F.sum(blocked_flag * F.col("minutes"))
    squared_distance = (
        "greatest(mean_square - 2 * mean * usual + usual * usual, 0) / variance"
    )
    metrics = pin(
        Lookup(baseline, _TRANSITION_KEY)
        .join(process_transitions)
        .groupBy("process_id")
        .agg(
            F.sum("stays").alias("stay_count"),
            blocked_count.alias("blocked_stays"),
            F.expr("sqrt(sum(stays * surprise * surprise) / sum(stays))").alias(
                "order"
            ),
            F.expr(f"sqrt(sum(stays * {squared_distance}) / sum(stays))").alias(
                "duration"
            ),
            (F.log1p(blocked_count) + F.log1p(blocked_minutes / 60)).alias("blocking"),
        )
    )
    stats = metrics.agg(
        *[F.struct(F.avg(name), F.stddev_pop(name)) for name in _SCORE_COMPONENTS]
    ).first()
    scores = {
        name: F.greatest(
            F.try_divide(F.col(name) - F.lit(mean), F.lit(stddev).cast("double")),
            F.lit(0.0),
        )
        for name, (mean, stddev) in zip(_SCORE_COMPONENTS, stats, strict=True)
    }
    total_score = sum(scores.values())
    named_scores = [
        F.struct(score.alias("score"), F.lit(name).alias("name"))
        for name, score in scores.items()
    ]
    top_component = F.greatest(*named_scores)
    return metrics.select(
        "process_id",
        "stay_count",
        "blocked_stays",
        *[score.alias(f"{name}_score") for name, score in scores.items()],
        total_score.alias("unusual_score"),
        F.when(total_score > 0, top_component["name"]).alias("main_reason"),
    )
