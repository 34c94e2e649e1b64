"""Collapse consecutive events with the same value into runs (gaps and islands), for histories of any length."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from netclock.operators.slices import Slices

# Whether a run is the first or last of its slice or sequence.
AT_EDGE = "(previous_value is null or next_value is null)"


def collapse_runs(
    events: DataFrame, slices: Slices, order_by: Sequence[str], keep: str = "true"
) -> DataFrame:
    """Return one row per maximal run of equal, non-null ``value`` within each group of ``slices``.

    ``order_by`` must start with a non-null timestamp column. Each run has its ``value``, its first and last
    event times ``first_at`` and ``last_at``, and the ``slice_no`` and ``is_cut`` of its first event. The
    adjacent runs are described by ``previous_value``, ``next_value`` and the next run's start ``next_at``,
    which are null at the ends of a history. Only runs that satisfy the SQL condition ``keep`` are returned.
    """
    time_col = order_by[0]
    window = slices.window(*order_by)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    run_starts = (
        slices.fold_and_assign(events, *order_by)
        .withColumns(
            {
                "previous_value": F.lag("value").over(window),
                "previous_at": F.lag(time_col).over(window),
                "final_at": F.max(time_col).over(full_window),
            }
        )
        .filter("value is distinct from previous_value")
    )
    runs = run_starts.select(
        *slices.group,
        "slice_no",
        "is_cut",
        "value",
        F.col(time_col).alias("first_at"),
        F.coalesce(F.lead("previous_at").over(window), "final_at").alias("last_at"),
        "previous_value",
        F.lead("value").over(window).alias("next_value"),
        F.lead(time_col).over(window).alias("next_at"),
    )
    if slices.any_cut:
        runs = merge_runs_across_slices(
            runs.filter(f"({keep}) or is_cut and {AT_EDGE}"), slices.group
        )
    return runs.filter(keep)


def merge_runs_across_slices(runs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge runs split by slice boundaries. Only each slice's first and last runs go to a shared window partition."""
    window = Window.partitionBy(*keys, "lane").orderBy("slice_no", "place")
    with_neighbors = runs.selectExpr(
        "*",
        f"if({AT_EDGE}, -1, slice_no) as lane",
        "previous_value is not null as place",
    ).withColumns(
        {
            "previous_value": F.coalesce("previous_value", F.lag("value").over(window)),
            "next_value": F.coalesce("next_value", F.lead("value").over(window)),
            "next_at": F.coalesce("next_at", F.lead("first_at").over(window)),
        }
    )
    # Once its middle segments are filtered out, a split run's first segment is directly followed by its last.
    run_continues = F.expr("value = next_value")
    run_end_cols = {
        column: F.when(run_continues, F.lead(column).over(window)).otherwise(
            F.col(column)
        )
        for column in ("last_at", "next_value", "next_at")
    }
    return (
        with_neighbors.filter(
            "value is distinct from previous_value or value is distinct from next_value"
        )
        .withColumns(run_end_cols)
        .filter("value is distinct from previous_value")
        .drop("lane", "place")
    )
