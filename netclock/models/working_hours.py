"""Inference of weekly working hours, seasonal changes and days off from the event log alone.

Hourly activity is normalized by the busy-hour level of the surrounding months to remove any growth trend. The
ratios are split into a quiet and a busy class (Otsu, 1979), which gives each hour its log-odds of being working time.
Classifying hours independently would be noisy at low event counts, so each day is assigned a whole timetable, its own
or a nearby day's, whichever is most likely given its hourly log-odds and the timetable's local frequency. A holiday is
assigned a Sunday's timetable, and new hours are adopted once they recur or the evidence for them is strong.

Only the hourly aggregation scans the log. Later steps work on one row per hour or day, regardless of the log's size.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from netclock.functions.time import timestamp_at_hour, instant, coalesce_zero
from netclock.operators.calendars import generate_date_range
from netclock.operators.clock import WorkingClock
from netclock.operators.events import filter_events_before

# Window radius in days for estimating the busy-hour level and for collecting candidate timetables.
_LEVEL_DAYS, _SEASON_DAYS = 45, 28
# Weight of a day's vote for its timetable when scoring the same weekday, another weekday, or the day itself.
_SAME_WEEKDAY = 1.0
_OTHER_WEEKDAY = 0.2
_ITSELF = 0.01
_NUM_ITERATIONS = 3
# Maximum ratio of off-hours to working-hours activity, so that steady 24/7 activity is not split into two classes.
_OFF_HOURS_ACTIVITY_RATIO = 1 / 3


def hourly_activity(log: DataFrame, first_day: date, last_day: date) -> DataFrame:
    """Return every ``hour_start`` in the date range, with the ``process_count`` of distinct processes active in it."""
    if last_day < first_day:
        raise ValueError("The period ends before it begins.")
    events = filter_events_before(log, last_day + timedelta(days=1)).filter(
        F.col("event_datetime") >= instant(first_day)
    )
    counts = events.groupBy(
        F.to_date("event_datetime").alias("day_id"),
        F.hour("event_datetime").alias("hour"),
    ).agg(F.count_distinct("process_id").alias("processes"))
    hours = generate_date_range(log.sparkSession, first_day, last_day).selectExpr(
        "day_id", "explode(sequence(0, 23)) as hour"
    )
    return hours.join(counts, ["day_id", "hour"], "left").select(
        timestamp_at_hour("day_id", F.col("hour")).alias("hour_start"),
        coalesce_zero("processes").alias("process_count"),
    )


def infer_calendar(activity: DataFrame) -> DataFrame:
    """Infer a calendar from ``hourly_activity``, with one row per contiguous range of working hours in a day."""
    days = _with_log_odds(activity).withColumn(
        "timetable", _to_bitmask(F.expr("transform(odds, value -> value > 0)"))
    )
    for _ in range(_NUM_ITERATIONS):
        days = _with_most_likely_timetable(days)
    # Bit h of the shifted mask is set if hour h - 1 is open.
    edges = (
        "timetable & ~shiftleft(timetable, 1)",
        "~timetable & shiftleft(timetable, 1)",
    )
    opening_hours, closing_hours = (_set_bit_positions(F.expr(edge)) for edge in edges)
    ranges = F.arrays_zip(
        opening_hours.alias("valid_range_start_id"),
        closing_hours.alias("valid_range_end"),
    )
    return days.select("day_id", F.inline(ranges))


def add_working_hour_flags(hours: DataFrame, **calendars: DataFrame) -> DataFrame:
    """Add a boolean column per calendar, named after its keyword, flagging whether ``hour_start`` is working time."""
    for name, calendar in calendars.items():
        hours_with_range = WorkingClock(calendar).locate(hours, "hour_start")
        hours = hours_with_range.select(
            *hours.columns, F.isnotnull("range_start").alias(name)
        )
    return hours


def disagreements(hours: DataFrame) -> DataFrame:
    """Return the days where ``in_calendar`` and ``inferred_working`` differ, with ``idle_hours`` (scheduled, not worked)
    and ``unlisted_hours`` (worked, not scheduled) as lists like ``9,10``, and the ``unlisted_activity`` in the latter.
    """

    def format_hours(condition: str) -> Column:
        return F.concat_ws(
            ",",
            F.sort_array(
                F.collect_list(F.when(F.expr(condition), F.hour("hour_start")))
            ),
        )

    mismatches_by_day = hours.filter("in_calendar != inferred_working").groupBy(
        F.to_date("hour_start").alias("day_id")
    )
    return mismatches_by_day.agg(
        format_hours("in_calendar").alias("idle_hours"),
        format_hours("inferred_working").alias("unlisted_hours"),
        F.expr("sum(if(inferred_working, process_count, 0)) as unlisted_activity"),
    )


def _with_log_odds(activity: DataFrame) -> DataFrame:
    """Return one row per ``day_id``, with an ``odds`` array holding each hour's log-odds of being working time."""
    hourly_counts = F.sort_array(
        F.collect_list(F.struct("hour_start", "process_count"))
    )["process_count"]
    # Using the second busiest hour is robust to a nightly batch job, and the percentile to a few outlier days.
    busy_level = F.percentile(F.sort_array("counts", asc=False)[1], 0.9).over(
        _centered_day_window(_LEVEL_DAYS)
    )
    days = (
        activity.groupBy(F.to_date("hour_start").alias("day_id"))
        .agg(hourly_counts.alias("counts"))
        .withColumn("level", _anscombe_transform(F.greatest(busy_level, F.lit(1))))
        .withColumn(
            "ratios",
            F.transform(
                "counts",
                lambda n: F.least(_anscombe_transform(n) / F.col("level"), F.lit(1)),
            ),
        )
    )
    quiet_mean, busy_mean, variance, busy_share = _otsu_split(
        days.select(F.explode("ratios").alias("ratio"))
    )
    quiet_mean = min(quiet_mean, busy_mean * _OFF_HOURS_ACTIVITY_RATIO**0.5)
    slope = (busy_mean - quiet_mean) / F.greatest(
        F.lit(variance), 1 / F.col("level") ** 2
    )
    prior = F.ln(F.lit(busy_share / (1 - busy_share)))
    log_odds = F.transform(
        "ratios", lambda ratio: prior + slope * (ratio - (quiet_mean + busy_mean) / 2)
    )
    return days.select("day_id", log_odds.alias("odds"))


def _anscombe_transform(count: Column) -> Column:
    """Stabilize the variance of a Poisson count at about 1 (Anscombe, 1948), shifted so that 0 maps to 0."""
    return 2 * (F.sqrt(count + 3 / 8) - (3 / 8) ** 0.5)


def _otsu_split(ratios: DataFrame) -> tuple[float, float, float, float]:
    """Return the means below and above the optimal threshold, the within-class variance, and the fraction above."""
    below_window = Window.orderBy("ratio").rowsBetween(Window.unboundedPreceding, -1)
    thresholds = ratios.groupBy("ratio").agg(
        F.count("*").alias("hours"), F.expr("ratio * count(*) as total")
    )
    for class_name, window in (
        ("quiet", below_window),
        ("busy", Window.orderBy(F.desc("ratio"))),
    ):
        hour_count = F.sum("hours").over(window)
        thresholds = thresholds.withColumns(
            {
                f"{class_name}_hours": hour_count,
                class_name: F.sum("total").over(window) / hour_count,
            }
        )
    sum_of_squares = F.sum(F.expr("total * ratio")).over(Window.partitionBy())
    variance = (
        sum_of_squares
        - F.expr("quiet_hours * quiet * quiet + busy_hours * busy * busy")
    ) / F.col("all_hours")
    thresholds = thresholds.withColumn(
        "all_hours", F.expr("quiet_hours + busy_hours")
    ).withColumn("variance", variance)
    ranked_splits = (
        thresholds.dropna()
        .orderBy("variance", "ratio")
        .selectExpr("quiet", "busy", "variance", "busy_hours / all_hours")
    )
    # If all ratios are equal there is no threshold, so hours are classified by their distance from zero activity.
    return ranked_splits.first() or (0.0, 1.0, 0.0, 0.5)


def _with_most_likely_timetable(days: DataFrame) -> DataFrame:
    """Assign each day the most likely ``timetable`` (a bitmask of open hours) among those in its window."""

    def vote_weight(neighbor: Column) -> Column:
        day_offset = F.datediff(neighbor["day_id"], "day_id")
        return (
            F.when(day_offset == 0, _ITSELF)
            .when(day_offset % 7 == 0, _SAME_WEEKDAY)
            .otherwise(_OTHER_WEEKDAY)
        )

    def score_timetable(timetable: Column) -> Column:
        support = _array_sum(
            F.transform(
                F.filter("around", lambda neighbor: neighbor["timetable"] == timetable),
                vote_weight,
            )
        )
        log_likelihood = _array_sum(
            F.transform(
                "odds", lambda log_odds, hour: log_odds * F.getbit(timetable, hour)
            )
        )
        return F.struct(log_likelihood + F.ln(support), timetable.alias("timetable"))

    neighbors = F.collect_list(F.struct("day_id", "timetable")).over(
        _centered_day_window(_SEASON_DAYS)
    )
    best_timetable = F.array_max(
        F.transform(F.array_distinct("around.timetable"), score_timetable)
    )["timetable"]
    return days.withColumn("around", neighbors).select(
        "day_id", "odds", best_timetable.alias("timetable")
    )


def _centered_day_window(radius: int) -> WindowSpec:
    return Window.orderBy("day_id").rowsBetween(-radius, radius)


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def _to_bitmask(flags: Column) -> Column:
    return F.aggregate(
        F.reverse(flags), F.lit(0), lambda acc, flag: 2 * acc + flag.cast("int")
    )


def _set_bit_positions(mask: Column) -> Column:
    return F.filter(F.expr("sequence(0, 24)"), lambda bit: F.getbit(mask, bit) == 1)
