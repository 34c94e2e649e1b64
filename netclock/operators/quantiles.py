"""Compute exact quantiles of whole-minute durations without sorting the raw values.

Values are first aggregated into a frequency table. Each group then has at most one row per working minute
in its calendar, regardless of how many processes it contains, and a cumulative count locates any rank.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def count_values(
    df: DataFrame, group_cols: Sequence[Column | str], value_col: str = "net_minutes"
) -> DataFrame:
    """Return the ``frequency`` of each distinct value per group."""
    return df.groupBy(*group_cols, value_col).agg(F.count("*").alias("frequency"))


def add_cumulative_counts(
    value_counts: DataFrame, group_cols: Sequence[str], value_col: str = "net_minutes"
) -> DataFrame:
    """Add each value's cumulative frequency within its group (``up_to``) and the group's ``total``."""
    window = Window.partitionBy(*group_cols).orderBy(value_col)
    frequency_sum = F.sum("frequency")
    return value_counts.withColumns(
        {
            "up_to": frequency_sum.over(
                window.rowsBetween(Window.unboundedPreceding, 0)
            ),
            "total": frequency_sum.over(
                window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
            ),
        }
    )


def percentile(percent: int, value_col: str = "net_minutes") -> Column:
    """Return an aggregate for the nearest-rank percentile over ``add_cumulative_counts`` output."""
    return F.expr(f"min(if(up_to * 100 >= total * {percent}, {value_col}, null))")
