"""Prediction of a process's next status at the time it enters the current one.

The model is a table of rules. The baseline prediction for a status is its most frequent successor. A rule that
also uses the previous status overrides the baseline when its lead is significant, e.g. after a block, when a process
tends to return to the interrupted status. An unseen status falls back to the most frequent successor overall.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netclock.functions.time import instant
from netclock.operators.salting import Lookup
from netclock.session import pin

_STATUS = ["process_status"]
_STEP = ["process_status", "previous_status"]
_MOST_FREQUENT_STATUS_EXPR = (
    "min(struct(-stays, next_status)).next_status as predicted_status"
)
# Number of standard errors by which a successor must lead the baseline prediction to override it.
_MIN_LEAD_MARGIN = 2


def train_next_status(intervals: DataFrame, cutoff: date) -> DataFrame:
    """Learn rules from status intervals that ended before the cutoff. A rule's ``scope`` is step, status or any."""
    training_df = intervals.filter(
        F.isnotnull("next_status") & (F.col("stay_end") < instant(cutoff))
    )
    counts = pin(
        training_df.groupBy(*_STEP, "next_status").agg(F.count("*").alias("stays"))
    )
    baseline = Lookup(_most_frequent_next_status(counts, _STATUS), _STATUS)
    overrides = (
        baseline.join(counts)
        .groupBy(*_STEP)
        .agg(
            F.expr("sum(if(next_status = predicted_status, stays, 0)) as plain_hits"),
            F.expr("max(stays) as best_hits"),
            F.expr(_MOST_FREQUENT_STATUS_EXPR),
        )
        .filter(
            f"best_hits - plain_hits > {_MIN_LEAD_MARGIN} * sqrt(best_hits + plain_hits)"
        )
    )
    return (
        overrides.selectExpr("'step' as scope", *_STEP, "predicted_status")
        .unionByName(
            baseline.table.selectExpr("'status' as scope", "*"),
            allowMissingColumns=True,
        )
        .unionByName(
            _most_frequent_next_status(counts, []).selectExpr("'any' as scope", "*"),
            allowMissingColumns=True,
        )
    )


def predict_next_status(
    intervals: DataFrame, cutoff: date, rules: DataFrame
) -> DataFrame:
    """Add ``predicted_status`` to intervals starting on or after the cutoff, using the most specific stored rule."""
    predictions = intervals.filter(F.col("stay_start") >= instant(cutoff))
    for scope, keys in {"step": _STEP, "status": _STATUS}.items():
        scope_rules = rules.filter(F.col("scope") == scope).selectExpr(
            *keys, f"predicted_status as by_{scope}"
        )
        predictions = Lookup(scope_rules, keys, stored=True).join(predictions, "left")
    fallback_status = rules.filter("scope = 'any'").select("predicted_status").scalar()
    return predictions.select(
        *intervals.columns,
        F.coalesce("by_step", "by_status", fallback_status).alias("predicted_status"),
    )


def _most_frequent_next_status(counts: DataFrame, keys: list[str]) -> DataFrame:
    totals = counts.groupBy(*keys, "next_status").agg(F.sum("stays").alias("stays"))
    return totals.groupBy(*keys).agg(F.expr(_MOST_FREQUENT_STATUS_EXPR))
