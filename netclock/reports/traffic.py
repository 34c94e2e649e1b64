"""Event log traffic reports: late-arriving data, active process counts and heavy hitters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netclock.definitions import MILESTONE_NAMES, Kpi, is_blocked
from netclock.functions.time import MICROS_PER_DAY, micros_between
from netclock.operators.events import filter_timed_events
from netclock.operators.milestones import (
    extract_milestones,
    filter_milestone_events,
    explode_per_kpi,
)
from netclock.operators.quantiles import add_cumulative_counts, count_values
from netclock.operators.salting import Lookup
from netclock.operators.slices import Slices
from netclock.sources.schemas import EVENT_COLUMNS

# Each sketch has 2^14 registers: at most 16 KiB per day, with a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14


def profile_late_arrivals(log: DataFrame) -> DataFrame:
    """Count, per load day, the rows that arrived over a day late and those that arrived out of order.

    A row is out of order if it was inserted after a later event of the same process.
    """
    sort_keys = ["insert_date", "event_datetime"]
    slices = Slices.of(log, *sort_keys)
    arrivals = slices.fold_and_assign(
        log.select("process_id", *sort_keys).dropna(subset=sort_keys), *sort_keys
    )
    # Ties on insert time are sorted by event time, so only earlier inserts can make a row out of order.
    arrivals = slices.preceding(
        arrivals, sort_keys, maxima={"latest_event": "event_datetime"}
    )
    delay = micros_between("event_datetime", "insert_date")
    return (
        arrivals.select(
            F.to_date("insert_date").alias("load_day"),
            "copies",
            delay.alias("delay_us"),
            F.expr("if(latest_event > event_datetime, process_id, null) as disturbed"),
        )
        .groupBy("load_day")
        .agg(
            F.sum("copies").alias("row_count"),
            F.expr(f"sum(if(delay_us > {MICROS_PER_DAY}, copies, 0)) as late_rows"),
            F.max("delay_us").alias("max_delay_us"),
            F.expr("sum(if(disturbed is null, 0, copies)) as out_of_order_rows"),
            F.count_distinct("disturbed").alias("disturbed_processes"),
        )
    )


def profile_kpi_settling(log: DataFrame) -> DataFrame:
    """Compute, per KPI, the days from a span's end to its last event arrival, and the cumulative share settled.

    A KPI can change until its last event arrives, so this shows how long a published value stays provisional.
    Only the first arrival of each event counts, since later duplicates do not affect the KPI.
    """

    def build_settling_fields(kpi: Kpi) -> dict:
        start, end = kpi.start.name, kpi.end.name
        days_late = f"greatest(datediff(date(insert_date), date({end})), 0)"
        return {
            "days_to_settle": f"max(if(event_datetime between {start} and {end}, {days_late}, null))"
        }

    enriched = Lookup(extract_milestones(filter_milestone_events(log))).join(
        filter_timed_events(log).drop("update_date")
    )
    # A row with a null insert date is treated as present from the start; the struct makes it sort first.
    first_arrival = F.min(F.struct("insert_date"))["insert_date"].alias("insert_date")
    events = enriched.groupBy(*EVENT_COLUMNS, *MILESTONE_NAMES).agg(first_arrival)
    spans = (
        events.groupBy("process_id")
        .agg(explode_per_kpi(build_settling_fields))
        .filter("days_to_settle is not null")
    )
    return add_cumulative_counts(
        count_values(spans, ["kpi_name"], "days_to_settle"),
        ["kpi_name"],
        "days_to_settle",
    ).selectExpr(
        "kpi_name",
        "days_to_settle",
        "frequency as span_count",
        "up_to / total as settled_share",
    )


def build_daily_sketches(log: DataFrame) -> DataFrame:
    """Return each day's ``row_count`` and HyperLogLog sketches of its ``active`` and ``blocked`` processes."""
    # Hash the ID because sketches ignore empty strings, and the empty string is a valid process ID.
    process_hash = F.xxhash64("process_id")
    return (
        filter_timed_events(log)
        .groupBy(F.to_date("event_datetime").alias("day_id"))
        .agg(
            F.count("*").alias("row_count"),
            F.hll_sketch_agg(process_hash, _HLL_LG_CONFIG_K).alias("active"),
            F.hll_sketch_agg(
                F.when(is_blocked(), process_hash), _HLL_LG_CONFIG_K
            ).alias("blocked"),
        )
    )


def active_processes(sketches: DataFrame) -> DataFrame:
    """Estimate the distinct active and blocked processes per day, week and month from ``build_daily_sketches``."""
    periods = "stack(3, 'day', day_id, 'week', trunc(day_id, 'week'), 'month', trunc(day_id, 'month'))"
    return (
        sketches.selectExpr("*", f"{periods} as (grain, period_start)")
        .groupBy("grain", "period_start")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.hll_sketch_estimate(F.hll_union_agg("active")).alias("active_processes"),
            F.hll_sketch_estimate(F.hll_union_agg("blocked")).alias(
                "blocked_processes"
            ),
        )
    )


def find_heavy_hitters(log: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Return the processes with at least ``min_share`` of the rows that have an ID, without shuffling the other IDs.

    A frequent-items summary of about ``2 / min_share`` IDs is guaranteed to include them, so only those
    candidates are counted.
    """
    process_ids = log.filter("process_id is not null").select("process_id")
    candidates = process_ids.freqItems(["process_id"], min_share / 2).first()[0]
    candidate_id = F.when(
        F.col("process_id").isin(candidates), F.col("process_id")
    ).alias("process_id")
    return (
        process_ids.groupBy(candidate_id)
        .agg(F.count("*").alias("estimated_rows"))
        .withColumn("total_rows", F.expr("sum(estimated_rows) over ()"))
        .filter(
            F.isnotnull("process_id")
            & (F.col("estimated_rows") / F.col("total_rows") >= min_share)
        )
    )
