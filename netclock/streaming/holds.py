"""Join an event stream with a hold stream to find work logged while its process was on hold.

Spark's stream-stream join would keep all of a process's rows under one state key and compare every event
with every hold. Instead, both sides are partitioned by week, and each batch is joined only to the weeks it can match.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from netclock.definitions import is_blocked
from netclock.functions.time import add_micros
from netclock.operators.events import filter_timed_events
from netclock.operators.overlaps import overlap_join
from netclock.operators.periods import BLOCK_COLUMNS, filter_valid_blocks
from netclock.operators.salting import Lookup
from netclock.session import pin, run_concurrently
from netclock.sources.inputs import empty_table
from netclock.sources.schemas import EVENT_COLUMNS, LONG, TEXT, TIME, build_schema
from netclock.sources.tables import AppendOnlyTable, route_and_append
from netclock.streaming.job import StreamJob
from netclock.streaming.periods import PeriodPartitionedTable, get_period_id

_EVENT_FIELDS = {
    "process_id": TEXT,
    "event_datetime": TIME,
    "content": TEXT,
    "process_status": TEXT,
}
_HOLD_FIELDS = {
    "hold_id": LONG,
    "process_id": TEXT,
    "start_blocking": TIME,
    "end_blocking": TIME,
}


def union_events_and_holds(events: DataFrame, holds: DataFrame) -> DataFrame:
    """Union both streams into the input for ``EventHoldJoinJob``. Blocked events are not work and are excluded."""
    work_events = (
        filter_timed_events(events).filter(~is_blocked()).select(*EVENT_COLUMNS)
    )
    return work_events.unionByName(
        filter_valid_blocks(holds).select("hold_id", *BLOCK_COLUMNS),
        allowMissingColumns=True,
    )


class EventHoldJoinJob(StreamJob):
    """Join each hold to the events that occur during it, appending each pair to ``matches`` once both have arrived."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.events = PeriodPartitionedTable(
            spark, f"{folder}/events", build_schema(**_EVENT_FIELDS), "event_datetime"
        )
        self.holds = PeriodPartitionedTable(
            spark, f"{folder}/holds", build_schema(**_HOLD_FIELDS), "end_blocking"
        )
        self.matches = AppendOnlyTable(
            spark, f"{folder}/matches", build_schema(hold_id=LONG, **_EVENT_FIELDS)
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        if self.matches.has(batch_id):
            return
        is_event = F.isnotnull("event_datetime")
        route_and_append(
            batch, {self.events: is_event, self.holds: ~is_event}, batch_id
        )
        new_event_matches, new_hold_matches = run_concurrently(
            self.spark,
            lambda: self._match_new_events(batch_id),
            lambda: self._match_new_holds(batch_id),
        )
        self.matches.append(new_event_matches.union(new_hold_matches), batch_id)

    def result(self) -> DataFrame:
        return self.matches.read()

    def _match_new_events(self, batch_id: int) -> DataFrame:
        """Join new events to both existing and new holds, pruning holds that ended before the earliest event's period."""
        periods = self.events.periods(batch_id)
        if not periods:
            return empty_table(self.spark, self.matches.schema)
        return self._pairs(
            self.events.read(batch_id),
            self.holds.read_where(F.col("period") >= periods[0]),
        )

    def _match_new_holds(self, batch_id: int) -> DataFrame:
        """Join new holds to events from earlier batches, reading only the periods that the holds cover."""
        if not (self.holds.periods(batch_id) and self.matches.folder.names()):
            return empty_table(self.spark, self.matches.schema)
        holds = self.holds.read(batch_id)
        return self._pairs(
            self.events.read_where(
                (F.col("load_id") < batch_id) & _build_hold_period_filter(holds)
            ),
            holds,
        )

    def _pairs(self, events: DataFrame, holds: DataFrame) -> DataFrame:
        bounds = F.min("start_blocking").alias("since"), F.max("end_blocking").alias(
            "until"
        )
        hold_bounds = Lookup(holds.groupBy("process_id").agg(*bounds))
        candidates = hold_bounds.join(events).filter(
            "since <= event_datetime and event_datetime < until"
        )
        event_intervals = pin(
            candidates.select(
                *_EVENT_FIELDS, add_micros("event_datetime", 1).alias("event_end")
            )
        )
        pairs = overlap_join(
            event_intervals,
            holds.select(*_HOLD_FIELDS),
            ("event_datetime", "event_end"),
            ("start_blocking", "end_blocking"),
        )
        return pairs.select(*self.matches.schema.names)


def _build_hold_period_filter(holds: DataFrame) -> Column:
    """Build a predicate matching each ``period`` that a hold overlaps. Collects at most one row per period to the driver."""
    period_ranges = (
        holds.groupBy(get_period_id("start_blocking"))
        .agg(F.max(get_period_id("end_blocking")))
        .collect()
    )
    merged_ranges: list[list[int]] = []
    for first, last in sorted(period_ranges):
        if merged_ranges and first <= merged_ranges[-1][1] + 1:
            merged_ranges[-1][1] = max(merged_ranges[-1][1], last)
        else:
            merged_ranges.append([first, last])
    return F.expr(
        f"case {' '.join(f'when period between {a} and {b} then true' for a, b in merged_ranges)} else false end"
    )
