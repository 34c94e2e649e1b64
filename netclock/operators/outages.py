"""Exclude outages (periods in which no process could be worked on) from working time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netclock.functions.time import MICROS_PER_HOUR
from netclock.operators.clock import WorkingClock
from netclock.operators.periods import incremental_coverage_sql
from netclock.operators.salting import join_bounded
from netclock.operators.slices import Slices
from netclock.session import pin
from netclock.sources.inputs import create_single_row_df


def outage_readings(outages: DataFrame, clock: WorkingClock) -> DataFrame:
    """Keep outages with a positive duration and add the clock readings ``stopped`` and ``resumed``."""
    return clock.read(
        outages.filter("outage_start < outage_end"),
        stopped="outage_start",
        resumed="outage_end",
    )


class OutageAwareClock:
    """A working clock that also pauses during outages, which avoids replicating outages for every process."""

    def __init__(self, clock: WorkingClock, outages: DataFrame):
        self._clock = clock
        outage_count = outages.count()
        # A sentinel outage past the end of the calendar closes the range for readings after the last real outage.
        sentinel_us = (clock.hour_bound + 1) * MICROS_PER_HOUR
        sentinel = create_single_row_df(
            outages.sparkSession,
            f"{sentinel_us}L as stopped",
            f"{sentinel_us}L as resumed",
        )
        periods = (
            outage_readings(outages, clock).select("stopped", "resumed").union(sentinel)
        )

        order_by = ["stopped", "resumed"]
        slices = Slices.of(periods, *order_by, keys=(), row_count=outage_count)
        periods = slices.fold_and_assign(periods, *order_by)
        periods = slices.preceding(periods, order_by, maxima={"reach": "resumed"})
        periods = slices.preceding(
            periods,
            order_by,
            sums={"lost": incremental_coverage_sql("stopped", "resumed", "reach")},
        )
        # Each outage that ends after all earlier ones defines a lookup range from the previous maximum end to its own.
        lookup_ranges = periods.filter("resumed > coalesce(reach, 0)").selectExpr(
            f"explode(sequence(coalesce(reach, 0) div {MICROS_PER_HOUR}, (resumed - 1) div {MICROS_PER_HOUR})) as _hour_no",
            "coalesce(reach, 0) as _since",
            "stopped as _stopped",
            "resumed as _resumed",
            "lost as _lost",
        )
        self._pieces = pin(lookup_ranges)
        self._piece_bound = clock.hour_bound + outage_count + 2

    def read(self, df: DataFrame, **timestamps: Column | str) -> DataFrame:
        """Add one column per keyword with the cumulative working microseconds at that timestamp, excluding outages."""
        df = self._clock.read(df, **timestamps)
        for name in timestamps:
            join_condition = F.expr(
                f"{name} div {MICROS_PER_HOUR} = _hour_no and _since <= {name} and {name} < _resumed"
            )
            df = (
                join_bounded(
                    df, self._pieces, self._piece_bound, join_condition, "left"
                )
                .withColumn(
                    name, F.expr(f"least({name}, greatest(_stopped, _since)) - _lost")
                )
                .drop(*self._pieces.columns)
            )
        return df
