"""Measure FIFO order violations among spans by counting inversions, without pairwise comparisons."""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netclock.functions.time import instant, micros_between
from netclock.operators.salting import Lookup
from netclock.operators.slices import Slices
from netclock.session import pin

_DIGIT_BITS = 4
_DIGIT_VALUES = range(1 << _DIGIT_BITS)


def count_overtakes(
    values: DataFrame, queue_keys: Sequence[str] = ("kpi_name", "site")
) -> DataFrame:
    """Count, for each row of ``kpi_values``, the same-queue spans ``ahead_at_start``, ``overtook`` and ``overtaken_by``.

    One span overtakes another if it starts later and ends earlier. Ties are not counted.
    """
    spans = pin(
        values.select(
            "process_id", *queue_keys, "net_minutes", "span_start", "span_end"
        )
    )
    start_ranks = Lookup(
        _rank_span_starts(spans, queue_keys), [*queue_keys, "span_start"]
    )
    ranked = pin(
        start_ranks.join(spans).withColumn(
            "ends", micros_between(instant(date(1970, 1, 1)), "span_end")
        )
    )
    span_count, max_rank = ranked.selectExpr(
        "count(*)", "coalesce(max(start_rank), 0)"
    ).first()
    num_levels = math.ceil(max(1, max_rank.bit_length()) / _DIGIT_BITS)
    span_columns = ["process_id", *queue_keys, "net_minutes", "ahead_at_start"]

    # Radix-based inversion count: two distinct start ranks share a prefix and then differ at one digit. For each digit
    # position, group spans by prefix, sort them by end time and count the digits of the preceding rows. Larger digits
    # are spans that started later and ended earlier. Smaller digits are earlier starts this span did not overtake.
    digits = ranked.selectExpr(
        "*", f"explode(sequence(0, {num_levels - 1})) as level"
    ).selectExpr(
        *span_columns,
        "ends",
        "level",
        "if(level = 0, started_before, 0) as started_before",
        f"shiftright(start_rank, {_DIGIT_BITS} * (level + 1)) as above",
        f"int(shiftright(start_rank, {_DIGIT_BITS} * level) & {_DIGIT_VALUES[-1]}) as digit",
    )
    sort_keys = ["ends", "digit"]
    slices = Slices.of(
        digits,
        *sort_keys,
        "process_id",
        keys=[*queue_keys, "level", "above"],
        row_count=span_count * num_levels,
    )
    digit_sums = {f"up_to_{digit}": f"int(digit <= {digit})" for digit in _DIGIT_VALUES}
    counted = slices.preceding(
        slices.assign(digits, *sort_keys, "process_id"),
        sort_keys,
        sums=digit_sums,
        sizes_tasks=True,
    )
    counts_below = F.array(F.lit(0), *digit_sums)
    smaller = counts_below[F.col("digit")]
    larger = F.col(f"up_to_{_DIGIT_VALUES[-1]}") - counts_below[F.col("digit") + 1]
    return counted.groupBy(*span_columns).agg(
        F.sum(F.col("started_before") - smaller).alias("overtook"),
        F.sum(larger).alias("overtaken_by"),
    )


def _rank_span_starts(spans: DataFrame, queue_keys: Sequence[str]) -> DataFrame:
    """Return each distinct ``span_start`` per queue with its dense ``start_rank``, the number of spans that
    ``started_before`` it, and the number of those still open (``ahead_at_start``)."""
    has_duration = "int(span_start < span_end)"
    endpoints = f"stack(2, span_start, 1, {has_duration}, 0, span_end, 0, 0, {has_duration}) as (at, starts, begun, ended)"
    totals = [F.sum(name).alias(name) for name in ("starts", "begun", "ended")]
    deltas = pin(
        spans.selectExpr(*queue_keys, endpoints).groupBy(*queue_keys, "at").agg(*totals)
    )
    slices = Slices.of(deltas, "at", keys=queue_keys)
    running_sums = {
        "start_rank": "int(starts > 0)",
        "started_before": "starts",
        "open": "begun - ended",
    }
    starts = slices.preceding(
        slices.assign(deltas, "at"), ["at"], sums=running_sums
    ).filter("starts > 0")
    return starts.selectExpr(
        *queue_keys,
        "at as span_start",
        "start_rank",
        "started_before",
        "open - ended as ahead_at_start",
    )
