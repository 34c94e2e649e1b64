"""Plans for user-requested spans and manually recorded holds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from netclock.operators import span_joins, span_parts
from netclock.operators.periods import measure_spans, merge_periods, filter_valid_blocks
from netclock.plans.inputs import Inputs


def net_working_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each span's working time, working time on hold and net minutes."""
    inputs = Inputs(spark, data_dir)
    return measure_spans(inputs.spans, inputs.holds, inputs.clock).drop(
        "span_start", "span_end"
    )


def head_working_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the net time from each span's start to the end of the working range it starts in."""
    inputs = Inputs(spark, data_dir)
    return span_parts.head_time(inputs.spans, inputs.holds, inputs.clock)


def tail_working_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the net time from the start of each span's last working range to the span's end."""
    inputs = Inputs(spark, data_dir)
    return span_parts.tail_time(inputs.spans, inputs.holds, inputs.clock)


def interior_working_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the net time in the full working ranges between each span's head and tail."""
    inputs = Inputs(spark, data_dir)
    return span_parts.interior_time(inputs.spans, inputs.holds, inputs.clock)


def same_range_working_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the net time of spans that start and end in the same working range."""
    inputs = Inputs(spark, data_dir)
    return span_parts.same_range_time(inputs.spans, inputs.holds, inputs.clock)


def merge_holds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each process's overlapping or adjacent holds into disjoint periods."""
    merged = merge_periods(
        filter_valid_blocks(Inputs(spark, data_dir).holds),
        "start_blocking",
        "end_blocking",
    )
    return merged.withColumnRenamed("period_count", "hold_count")


def join_overlapping_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each span to every hold that overlaps it."""
    inputs = Inputs(spark, data_dir)
    return span_joins.overlapping_holds(inputs.spans, inputs.holds)


def join_head_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each span to the holds that start on its first day and intersect its first working range."""
    inputs = Inputs(spark, data_dir)
    return span_joins.head_holds(inputs.spans, inputs.holds, inputs.clock)


def join_tail_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each span to the holds that start on its last day and intersect its last working range."""
    inputs = Inputs(spark, data_dir)
    return span_joins.tail_holds(inputs.spans, inputs.holds, inputs.clock)


def join_contained_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each span to the working ranges it strictly contains."""
    inputs = Inputs(spark, data_dir)
    span_ranges = span_joins.contained_ranges(
        inputs.spans, inputs.clock, keep_unmatched=True
    )
    return span_ranges.select(
        "span_id", "process_id", "range_start", "range_end", "range_minutes"
    )


def anti_join_covered_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the working ranges inside each span that no single hold fully covers."""
    inputs = Inputs(spark, data_dir)
    span_ranges = span_joins.uncovered_ranges(inputs.spans, inputs.holds, inputs.clock)
    return span_ranges.select("span_id", "process_id", "range_start", "range_end")


def join_block_start_in_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the working ranges inside each span to the holds that start during them."""
    inputs = Inputs(spark, data_dir)
    range_holds = span_joins.holds_starting_in_ranges(
        inputs.spans, inputs.holds, inputs.clock
    )
    return range_holds.select(
        "span_id", "range_start", "hold_id", "start_blocking", "remaining_us"
    )


def join_block_end_in_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the working ranges inside each span to the holds that end during them."""
    inputs = Inputs(spark, data_dir)
    range_holds = span_joins.holds_ending_in_ranges(
        inputs.spans, inputs.holds, inputs.clock
    )
    return range_holds.select(
        "span_id", "range_start", "hold_id", "end_blocking", "passed_us"
    )
