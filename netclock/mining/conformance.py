"""Conformance checking: measure how far each process's milestone events deviate from the intended order.

The metric is the longest strictly increasing subsequence of milestone indices. Six milestones allow only
64 increasing sequences, one per subset, so any chunk of a trace can be summarized as a 64-bit mask of the
subsequences it contains. Masks of consecutive chunks can be merged, so a full trace is never collected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netclock.definitions import MILESTONES
from netclock.operators.milestones import filter_milestone_events, milestone_index
from netclock.operators.slices import Slices
from netclock.session import SLICE_ROWS_CONF, get_int_conf

_MILESTONE_COUNT = len(MILESTONES)
_SUBSET_COUNT = 1 << _MILESTONE_COUNT
_CHUNK_ROWS = 4_096


def milestone_conformance(log: DataFrame) -> DataFrame:
    """Return each process's count of distinct milestone events, and its matched, extra and missing step counts."""
    order_cols = ["event_datetime", "label"]
    slices = Slices.of(log, "event_datetime")
    chunk_rows = min(_CHUNK_ROWS, get_int_conf(log.sparkSession, SLICE_ROWS_CONF))
    events = filter_milestone_events(log).select(
        "process_id", "event_datetime", milestone_index().alias("label")
    )
    trace = slices.fold_and_assign(events, *order_cols).withColumn(
        "step_no", F.dense_rank().over(slices.window(*order_cols))
    )
    labels = F.sort_array(F.collect_list(F.struct("step_no", "label")))["label"]
    subsequence_mask = F.aggregate(
        labels,
        F.expr("1L"),
        lambda mask, label: mask.bitwiseOR(
            _extend_subsequences(mask, _bit_mask(label))
        ),
    )
    chunks = (
        trace.select(*slices.partition, "step_no", "label")
        .distinct()
        .groupBy(*slices.partition, F.expr(f"step_no div {chunk_rows} as chunk_no"))
        .agg(F.count("*").alias("trace_length"), subsequence_mask.alias("mask"))
    )
    chunks = _merge_trace_chunks(chunks, slices.partition, "chunk_no")
    if slices.any_cut:
        chunks = _merge_trace_chunks(chunks, ["process_id"], "slice_no")
    return chunks.withColumn(
        "matched_steps", _longest_subsequence_length(F.col("mask"))
    ).selectExpr(
        "process_id",
        "trace_length",
        "matched_steps",
        "trace_length - matched_steps as extra_steps",
        f"{_MILESTONE_COUNT} - matched_steps as missing_steps",
    )


def _bit_mask(position: Column) -> Column:
    return F.call_function("shiftleft", F.expr("1L"), position.cast("int"))


def _extend_subsequences(mask: Column, subset: Column) -> Column:
    """Append the non-empty ``subset`` to each subsequence in ``mask`` whose elements are all below its minimum."""
    lowest_set_bit = subset.bitwiseAND(-subset)
    return F.call_function(
        "shiftleft", mask.bitwiseAND(_bit_mask(lowest_set_bit) - 1), subset.cast("int")
    )


def _combine_masks(earlier: Column, later: Column) -> Column:
    def extend(acc: Column, subset: Column) -> Column:
        return F.when(
            F.getbit(later, subset) == 1,
            acc.bitwiseOR(_extend_subsequences(earlier, subset)),
        ).otherwise(acc)

    subsets = F.sequence(F.lit(1), F.lit(_SUBSET_COUNT - 1))
    return F.when(earlier == 1, later).otherwise(F.aggregate(subsets, earlier, extend))


def _merge_trace_chunks(
    chunks: DataFrame, group_cols: list[str], order_col: str
) -> DataFrame:
    masks = F.sort_array(F.collect_list(F.struct(order_col, "mask")))["mask"]
    return chunks.groupBy(*group_cols).agg(
        F.sum("trace_length").alias("trace_length"),
        F.aggregate(masks, F.expr("1L"), _combine_masks).alias("mask"),
    )


def _longest_subsequence_length(mask: Column) -> Column:
    def has_length(length: int) -> Column:
        subsets = [
            subset for subset in range(_SUBSET_COUNT) if subset.bit_count() == length
        ]
        return (
            mask.bitwiseAND(
                F.expr(" | ".join(f"shiftleft(1L, {subset})" for subset in subsets))
            )
            != 0
        )

    return F.greatest(
        *[F.when(has_length(length), length) for length in range(_MILESTONE_COUNT + 1)]
    )
