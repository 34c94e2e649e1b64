"""Forecasting of daily process starts per site.

The day type (``kind``) is the weekday if the calendar is open, and *closed* otherwise. The forecast is the
site's recent level multiplied by a seasonal factor for the day type, which is shared across sites.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netclock.definitions import T0
from netclock.functions.time import date_literal, date_sequence, coalesce_zero
from netclock.operators.calendars import generate_date_range
from netclock.operators.clock import has_valid_hours
from netclock.operators.milestones import extract_milestones, filter_milestone_events
from netclock.operators.salting import join_bounded
from netclock.session import pin


def count_daily_starts(log: DataFrame, registry: DataFrame) -> DataFrame:
    """Count ``starts`` per ``site`` and ``day_id``, excluding processes without a site."""
    return (
        extract_milestones(filter_milestone_events(log, [T0]), [T0])
        .join(registry.filter("site is not null"), "process_id")
        .groupBy("site", F.to_date(T0.name).alias("day_id"))
        .agg(F.count("*").alias("starts"))
    )


def forecast_starts(
    starts: DataFrame,
    calendar: DataFrame,
    first_day: date,
    last_day: date,
    history_days: int = 365,
    half_life: int = 42,
) -> DataFrame:
    """Forecast daily starts from ``first_day`` to ``last_day`` for each site with a start in the lookback window.

    ``starts`` is the output of ``count_daily_starts``. A site's level is exponentially weighted, with a
    half-life of ``half_life`` days. ``actual_starts`` is included for comparison only.
    """
    history_start = first_day - timedelta(days=history_days)
    is_past = F.col("day_id") < date_literal(first_day)
    starts = pin(
        starts.filter(
            F.col("day_id").between(date_literal(history_start), date_literal(last_day))
        )
    )
    history = starts.filter(is_past)

    open_days = (
        calendar.filter(has_valid_hours())
        .selectExpr("day_id", "dayname(day_id) as kind")
        .distinct()
    )
    days = pin(
        generate_date_range(starts.sparkSession, history_start, last_day)
        .join(open_days, "day_id", "left")
        .join(
            history.groupBy("day_id").agg(F.sum("starts").alias("total")),
            "day_id",
            "left",
        )
        .fillna({"kind": "closed", "total": 0})
    )
    seasonal_factors = (
        days.filter(is_past).groupBy("kind").agg(F.avg("total").alias("factor"))
    )
    default_factor = days.filter(is_past).agg(F.avg("total")).scalar()
    weight = F.when(
        is_past, F.pow(0.5, F.datediff(date_literal(first_day), "day_id") / half_life)
    )
    days = days.join(seasonal_factors, "kind", "left").select(
        "day_id",
        F.coalesce("factor", default_factor).alias("factor"),
        weight.alias("weight"),
    )
    exposure = days.agg(F.expr("sum(weight * factor)")).scalar()

    def join_day_factors(df: DataFrame) -> DataFrame:
        return join_bounded(df, days, (last_day - history_start).days + 1, "day_id")

    site_levels = (
        join_day_factors(history)
        .groupBy("site")
        .agg(F.expr("sum(weight * starts) as recent_starts"))
    )
    return (
        join_day_factors(
            site_levels.withColumn(
                "day_id", F.explode(date_sequence(first_day, last_day))
            )
        )
        .join(starts, ["site", "day_id"], "left")
        .select(
            "site",
            "day_id",
            coalesce_zero("starts").alias("actual_starts"),
            (F.col("recent_starts") / exposure * F.col("factor")).alias(
                "forecast_starts"
            ),
        )
    )
