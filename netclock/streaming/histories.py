"""Streaming jobs whose results depend on the order of a process's full event history.

A late event can split a block detected months ago, so all events must be retained, and with keyed state a large process
would have to fit in one task. These jobs instead partition events by week and keep a summary per process and week.
Each batch recomputes only the (process, week) summaries it has events for, then merges the summaries of those processes.
"""

from __future__ import annotations

from abc import abstractmethod
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netclock.jobs.runs import fingerprint
from netclock.operators.blocks import IS_BLOCK, blocks_from_runs, status_runs
from netclock.operators.clock import WorkingClock
from netclock.operators.deadlines import target_alerts
from netclock.operators.events import filter_events_before, distinct_process_ids
from netclock.operators.kpis import (
    SegmentMerger,
    to_kpi_minutes,
    measure_milestones,
    measure_spans_as_of,
    add_load_date,
)
from netclock.operators.runs import AT_EDGE, merge_runs_across_slices
from netclock.operators.salting import Lookup
from netclock.operators.slices import Slices
from netclock.session import SLICE_ROWS_CONF, pin, get_int_conf
from netclock.sources.inputs import empty_table
from netclock.sources.schemas import EVENT_COLUMNS, EVENT_LOG_SCHEMA, INT, extend
from netclock.sources.tables import (
    AppendOnlyTable,
    GroupedUpsertTable,
    route_and_append,
)
from netclock.streaming.job import StreamJob
from netclock.streaming.periods import EventHistoryTable

_PROCESS_KEY = ("process_id",)
_PROCESS_PERIOD_KEY = ("process_id", "period")


class HistoryJob(StreamJob):
    """Incrementally maintain ``current`` as the result of applying ``derive`` to the summaries of all events.

    Rows with a null process ID go to ``quarantine``. Summaries are only valid for one set of ``dependencies``, such as
    a calendar. If the job restarts with different ones, its next batch runs a full rebuild.
    """

    # SQL predicate selecting the summary rows that ``derive`` needs. Every summary has at least one matching row.
    chained = "true"
    # Whether new events can remove all of a process's rows from ``current``.
    withdraws = False

    def __init__(self, spark: SparkSession, folder: str, *dependencies: object):
        super().__init__(spark, folder)
        self.history = EventHistoryTable(spark, f"{folder}/history")
        self.quarantine = AppendOnlyTable(
            spark, f"{folder}/quarantine", EVENT_LOG_SCHEMA
        )
        empty_summaries = self.summarize(
            empty_table(spark, extend(EVENT_LOG_SCHEMA, period=INT)),
            Slices(_PROCESS_PERIOD_KEY, 0),
        )
        summary_folder = f"{folder}/summaries-{fingerprint(*dependencies)}"
        self.summaries = GroupedUpsertTable(
            spark, summary_folder, empty_summaries.schema, _PROCESS_PERIOD_KEY
        )
        self.current = GroupedUpsertTable(
            spark,
            f"{folder}/current",
            self.derive(empty_summaries).schema,
            _PROCESS_KEY,
        )

    @abstractmethod
    def summarize(self, events: DataFrame, slices: Slices) -> DataFrame:
        """Summarize events by process and period. The input must contain all events of each such group."""

    @abstractmethod
    def derive(self, summaries: DataFrame) -> DataFrame:
        """Compute the job's output rows. The input must contain all summaries of each process it includes."""

    def store(self, batch: DataFrame, batch_id: int) -> None:
        if self.current.has(batch_id):
            return
        # Write the micro-batch only once: Spark cannot push filters into it, so each write would rescan all of it.
        self.history.append(batch.select(*EVENT_LOG_SCHEMA.names), batch_id)
        route_and_append(
            self.history.untimed(batch_id),
            {self.quarantine: F.isnull("process_id")},
            batch_id,
        )
        previous_version = self.current.version()
        if previous_version is not None and previous_version == self.summaries.version(
            up_to=batch_id - 1
        ):
            self._update(batch_id)
        else:
            self._rebuild(batch_id)

    def result(self) -> DataFrame:
        return self.current.read()

    def is_outdated(self) -> bool:
        """Return whether ``current`` was built with different dependencies, so even an empty batch must be processed."""
        return self.current.version() != self.summaries.version()

    def _update(self, batch_id: int) -> None:
        if not self.summaries.has(batch_id):
            self.summaries.upsert(
                self._summaries_of(*self._touched_events(batch_id)), batch_id
            )
        affected_processes = distinct_process_ids(self.summaries.written(batch_id))
        derived = self.derive(
            self.summaries.read_among(affected_processes, self.chained)
        )
        self.current.upsert(
            derived, batch_id, remove=affected_processes if self.withdraws else None
        )

    def _touched_events(self, batch_id: int) -> tuple[DataFrame, DataFrame]:
        """Return the batch's events plus the earlier events of the summaries it invalidates, and their row counts.

        New and earlier events are counted separately. Only keys that already have a summary need a history lookup.
        """
        load_id = F.col("load_id")
        period = F.col("period")
        columns = [*EVENT_COLUMNS, "period"]
        new_events = self.history.read_where(load_id == batch_id).select(*columns)
        existing_keys = self.summaries.stored_keys(batch_id - 1).filter(
            period.isin(self.history.periods(batch_id))
        )
        flagged_keys = existing_keys.distinct().withColumn("is_known", F.lit(True))
        affected_keys = pin(
            _sizes(new_events).join(flagged_keys, list(_PROCESS_PERIOD_KEY), "left")
        )
        stale_keys = Lookup(
            affected_keys.filter("is_known").select(*_PROCESS_PERIOD_KEY),
            _PROCESS_PERIOD_KEY,
        )
        event_counts = affected_keys.drop("is_known")
        if not stale_keys.row_count:
            return new_events, event_counts
        periods = stale_keys.table.agg(F.collect_set("period")).first()[0]
        prior_events = stale_keys.extract(
            self.history.read_where((load_id < batch_id) & period.isin(periods)).select(
                *columns
            )
        )
        return new_events.unionByName(prior_events), event_counts.unionByName(
            _sizes(prior_events)
        )

    def _rebuild(self, batch_id: int) -> None:
        events = self.history.read_where(F.lit(True))
        self.summaries.upsert(
            self._summaries_of(events, _sizes(events)), batch_id, self.summaries.read()
        )
        self.current.upsert(
            self.derive(self.summaries.read()), batch_id, remove=self.current.read()
        )

    def _summaries_of(self, events: DataFrame, event_counts: DataFrame) -> DataFrame:
        """Summarize events, sampling only the periods where ``event_counts`` shows that a process may need slicing."""
        # Halve the threshold: new and earlier events are counted separately, and one count is at least half the total.
        is_large = F.col("count") > get_int_conf(self.spark, SLICE_ROWS_CONF) // 2
        row_count, skewed_periods = event_counts.agg(
            F.sum("count"), F.collect_set(F.when(is_large, F.col("period")))
        ).first()
        events_to_sample = events.filter(F.col("period").isin(skewed_periods))
        slices = Slices.of(
            events_to_sample,
            "event_datetime",
            keys=_PROCESS_PERIOD_KEY,
            row_count=row_count or 0,
        )
        return self.summarize(events, slices)


class LiveMeasuresJob(HistoryJob):
    """Maintain one ``measure_milestones`` row per process. Each summary is that row computed over a single period."""

    def __init__(self, calendar: DataFrame, folder: str, *dependencies: object):
        self.clock = WorkingClock(calendar)
        super().__init__(
            calendar.sparkSession, folder, self.clock.open_days, *dependencies
        )

    def summarize(self, events: DataFrame, slices: Slices) -> DataFrame:
        return measure_milestones(events, self.clock, slices=slices)

    def derive(self, summaries: DataFrame) -> DataFrame:
        return SegmentMerger().join(summaries, _PROCESS_KEY, ["period"])


class LiveFactJob(LiveMeasuresJob):
    """Maintain one fact row per process. The load date is ``run_date`` if given, otherwise the row's last write date."""

    def __init__(self, calendar: DataFrame, folder: str, run_date: date | None = None):
        self.run_date = run_date
        super().__init__(calendar, folder)

    def derive(self, summaries: DataFrame) -> DataFrame:
        return add_load_date(to_kpi_minutes(super().derive(summaries)), self.run_date)


class LiveAlertsJob(LiveMeasuresJob):
    """Raise, update and withdraw alerts for spans that exceed their target as of the fixed time ``now``."""

    withdraws = True

    def __init__(self, calendar: DataFrame, folder: str, now: date | datetime):
        self.now = now
        super().__init__(calendar, folder, now)

    def summarize(self, events: DataFrame, slices: Slices) -> DataFrame:
        return super().summarize(filter_events_before(events, self.now), slices)

    def derive(self, summaries: DataFrame) -> DataFrame:
        return target_alerts(
            measure_spans_as_of(super().derive(summaries), self.clock, self.now)
        )


class LiveBlocksJob(HistoryJob):
    """Maintain each process's blocks, correcting those that late events extend, split or remove.

    A summary holds a period's first and last run of events and the blocks between them. These interior blocks do not
    depend on other periods, so ``current`` only stores the blocks produced by merging the boundary runs.
    """

    chained = AT_EDGE
    withdraws = True

    def summarize(self, events: DataFrame, slices: Slices) -> DataFrame:
        return status_runs(events, slices, f"{IS_BLOCK} or {AT_EDGE}").drop(
            "slice_no", "is_cut"
        )

    def derive(self, summaries: DataFrame) -> DataFrame:
        return blocks_from_runs(
            merge_runs_across_slices(
                summaries.filter(AT_EDGE).withColumnRenamed("period", "slice_no"),
                _PROCESS_KEY,
            )
        )

    def result(self) -> DataFrame:
        version = self.current.version()
        if version is None:
            return self.current.read()
        return self.current.read(version).union(
            blocks_from_runs(self.summaries.read(version).filter(f"not {AT_EDGE}"))
        )


def _sizes(events: DataFrame) -> DataFrame:
    """Count events by process and period."""
    return events.groupBy(*_PROCESS_PERIOD_KEY).count()
