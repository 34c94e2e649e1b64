"""Nightly job: ingest feed lines, corrections and calendar revisions, and publish all tables as one snapshot.

Every line, change and revision is recorded in the snapshot that ingested it. Inputs can therefore be incremental or
cumulative, and reruns and restarts are idempotent. A run recomputes only the processes that its batch can affect.
If there are few, their histories are extracted in one scan of the stored log. If there are many, the log is
filtered on each read, which is cheaper than copying it.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netclock.jobs.refresh import find_processes_open_on
from netclock.jobs.states import TABLES, PendingSnapshot, Snapshot, SnapshotStore
from netclock.operators.calendars import apply_calendar_revisions
from netclock.operators.changes import EVENT_KEY, apply_changes, change_rejection_reason
from netclock.operators.clock import WorkingClock
from netclock.operators.events import distinct_process_ids
from netclock.operators.kpis import kpi_fact
from netclock.operators.salting import SaltBuckets, Lookup
from netclock.operators.slices import Slices
from netclock.session import pin, run_concurrently
from netclock.sources.feed import VERDICT_OK, parse_lines
from netclock.sources.inputs import empty_table
from netclock.sources.schemas import (
    CALENDAR_REVISIONS_SCHEMA,
    CHANGES_SCHEMA,
    EVENT_LOG_SCHEMA,
    FEED_SCHEMA,
    KPI_FACT_SCHEMA,
)

_FIGURES = [
    name for name in KPI_FACT_SCHEMA.names if name not in ("process_id", "insert_date")
]


class NightlyWarehouse(SnapshotStore):
    """Snapshot store whose fact table has one row per process in the log, computed against the calendar.

    After ``max_nights`` runs, the next run compacts the snapshots first, limiting the directories that readers scan.
    """

    def __init__(self, spark: SparkSession, path: str, max_nights: int = 30):
        super().__init__(spark, path)
        self.max_nights = max_nights

    def start(self, log: DataFrame, calendar: DataFrame, run_date: date) -> Snapshot:
        """Publish the initial snapshot: copies of the log and calendar, and the fact table computed from them."""
        if self.folder.names():
            raise FileExistsError(f"{self.folder.path} has been started already.")
        inputs = {"log": log, "calendar": calendar}
        with self.publishing(None, is_whole=True) as pending:
            writes = {
                name: partial(pending.write, name, inputs.get(name))
                for name in TABLES
                if name != "fact"
            }
            stored = dict(zip(writes, run_concurrently(self.spark, *writes.values())))
            slices = Slices.of(
                stored["log"], "event_datetime", row_count=pending.row_count("log")
            )
            pending.write(
                "fact",
                kpi_fact(
                    stored["log"],
                    WorkingClock(stored["calendar"]),
                    run_date,
                    slices=slices,
                ),
            )
        return self.current()

    def run(
        self, feed: DataFrame, changes: DataFrame, revisions: DataFrame, run_date: date
    ) -> Snapshot:
        """Append valid feed lines to the log, merge the changes, apply the calendar revisions and update the fact
        table. Returns the published snapshot, or the previous one if there was no new input.

        Only new or changed fact rows get ``run_date`` as their ``insert_date``. The latest change to an event and
        the latest revision of a day take precedence, regardless of which run ingested them.
        """
        before = self.current()
        batch = _IncrementalBatch.new_to(before, feed, changes, revisions)
        if batch.is_empty():
            return before
        if len(before.folders) > self.max_nights:
            before = self.consolidate()
        with self.publishing(before) as pending:
            (clock, calendar_affected_ids), _ = run_concurrently(
                self.spark,
                lambda: _apply_calendar_revisions(before, batch.revisions, pending),
                lambda: batch.record(pending),
            )
            event_keys = batch.arrivals.select(*EVENT_KEY).union(
                batch.corrections.select(*EVENT_KEY)
            )
            affected = Lookup(
                distinct_process_ids(
                    event_keys.select("process_id").union(calendar_affected_ids)
                )
            )
            histories, slices = _merge_events(
                before,
                batch,
                Lookup(event_keys.distinct(), EVENT_KEY),
                affected,
                pending,
            )
            facts = before.read("fact"), kpi_fact(
                histories, clock, run_date, slices=slices
            )
            outcomes = fact_outcomes(*map(affected.narrow, facts))
            fact_changes = pin(
                outcomes.filter("outcome != 'unchanged'").join(
                    affected.table, "process_id", "left_semi"
                )
            )
            pending.write(
                "fact",
                fact_changes.filter("outcome != 'removed'").drop("outcome"),
                replacing=fact_changes,
            )
        return self.current()

    def consolidate(self) -> Snapshot:
        """Compact the current snapshot into a full snapshot without changing any rows."""
        snapshot = self.current()
        if len(snapshot.folders) == 1:
            return snapshot
        with self.publishing(snapshot, is_whole=True) as pending:
            run_concurrently(
                self.spark,
                *[partial(pending.write, name, snapshot.read(name)) for name in TABLES],
            )
        return self.current()


def fact_outcomes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Diff two fact tables, returning each process with its ``outcome`` and its ``after`` values (null if removed).

    The outcome is ``added``, ``removed``, ``changed`` if a milestone or KPI differs, or ``unchanged``.
    """
    old = before.select("process_id", F.struct(*_FIGURES).alias("old"))
    new = after.select("process_id", F.struct(*_FIGURES).alias("new"), "insert_date")
    outcome = (
        "case when old is null then 'added' when new is null then 'removed'"
        " when old = new then 'unchanged' else 'changed' end as outcome"
    )
    return old.join(new, "process_id", "full").selectExpr(
        "process_id", outcome, "new.*", "insert_date"
    )


def compare_states(before: Snapshot, after: Snapshot) -> DataFrame:
    """Return the ``fact_outcomes`` between any two snapshots, with each process's ``log_rows`` in ``after``."""
    outcomes = fact_outcomes(before.read("fact"), after.read("fact"))
    return outcomes.join(after.log_sizes(), "process_id", "left").fillna(0, "log_rows")


@dataclass(frozen=True)
class _IncrementalBatch:
    """Input not yet ingested by a snapshot: lines with their ``verdict``, changes with their ``fault``, and revisions."""

    lines: DataFrame
    changes: DataFrame
    revisions: DataFrame

    @classmethod
    def new_to(
        cls,
        snapshot: Snapshot,
        feed: DataFrame,
        changes: DataFrame,
        revisions: DataFrame,
    ) -> _IncrementalBatch:
        def filter_unprocessed(df: DataFrame, key: str, record_type: str) -> DataFrame:
            processed_ids = (
                snapshot.read(f"accepted_{record_type}")
                .select(key)
                .union(snapshot.read(f"rejected_{record_type}").select(key))
            )
            # IDs increase over time, so this range filter skips most files of already processed records.
            min_id, max_id = df.agg(F.min(key), F.max(key)).first()
            return df.join(
                processed_ids.filter(F.col(key).between(min_id, max_id)),
                key,
                "left_anti",
            )

        feed, changes = (
            feed.select(*FEED_SCHEMA.names),
            changes.select(*CHANGES_SCHEMA.names).distinct(),
        )
        new_inputs = run_concurrently(
            snapshot.spark,
            lambda: pin(parse_lines(filter_unprocessed(feed, "line_id", "lines"))),
            lambda: pin(
                filter_unprocessed(changes, "change_id", "changes").withColumn(
                    "fault", change_rejection_reason()
                )
            ),
            lambda: pin(
                revisions.select(*CALENDAR_REVISIONS_SCHEMA.names).subtract(
                    snapshot.read("revisions")
                )
            ),
        )
        return cls(*new_inputs)

    @property
    def arrivals(self) -> DataFrame:
        return self.lines.filter(F.col("verdict") == VERDICT_OK).select(
            *EVENT_LOG_SCHEMA.names
        )

    @property
    def corrections(self) -> DataFrame:
        return self.changes.filter("fault is null").select(*CHANGES_SCHEMA.names)

    def is_empty(self) -> bool:
        return (
            self.lines.isEmpty() and self.changes.isEmpty() and self.revisions.isEmpty()
        )

    def record(self, pending: PendingSnapshot) -> None:
        is_accepted = F.col("verdict") == VERDICT_OK
        pending.write(
            "accepted_lines", self.lines.filter(is_accepted).select("line_id")
        )
        pending.write(
            "rejected_lines",
            self.lines.filter(~is_accepted).select(*FEED_SCHEMA.names, "verdict"),
        )
        pending.write("accepted_changes", self.corrections)
        pending.write("rejected_changes", self.changes.filter("fault is not null"))
        pending.write("revisions", self.revisions)


def _apply_calendar_revisions(
    before: Snapshot, revisions: DataFrame, pending: PendingSnapshot
) -> tuple[WorkingClock, DataFrame]:
    """Write the revised calendar days. Returns the new clock and the processes with a span overlapping those days."""
    calendar = pin(
        apply_calendar_revisions(
            before.read("calendar"), before.read("revisions").union(revisions)
        )
    )
    pending.write(
        "calendar", calendar.join(revisions, "day_id", "left_semi"), replacing=revisions
    )
    fact = (
        empty_table(before.spark, KPI_FACT_SCHEMA)
        if revisions.isEmpty()
        else before.read("fact")
    )
    return WorkingClock(calendar), find_processes_open_on(fact, revisions)


def _merge_events(
    before: Snapshot,
    batch: _IncrementalBatch,
    event_keys: Lookup,
    affected: Lookup,
    pending: PendingSnapshot,
) -> tuple[DataFrame, Slices]:
    """Write the merged log rows for the batch's ``event_keys``.

    Returns the full updated histories of the processes that pass the ``affected`` filter, and their slices.
    """
    stored, changes = run_concurrently(
        before.spark,
        lambda: (
            before.read("log", affected)
            if affected.is_small
            else affected.narrow(before.read("log"))
        ),
        lambda: before.read("accepted_changes", event_keys).union(batch.corrections),
    )
    changed_keys = Lookup(changes.select(*EVENT_KEY).distinct(), EVENT_KEY)
    # Materialized histories are cheap to count. Otherwise use an upper bound to avoid another scan of the log.
    max_rows = (
        None
        if affected.is_small
        else before.row_bound("log") + batch.arrivals.count() + changed_keys.row_count
    )
    all_events = (
        stored.union(batch.arrivals).select(*EVENT_KEY).union(changed_keys.table)
    )
    (possible_matches, unmatched), slices = run_concurrently(
        before.spark,
        lambda: changed_keys.split(stored),
        lambda: Slices.of(all_events, "event_datetime", row_count=max_rows),
    )
    # All three joins use subsets of the same rows, so hot keys only need to be detected once.
    candidates = possible_matches.union(batch.arrivals)
    salt_buckets = (
        None
        if changed_keys.is_small
        else SaltBuckets.of(
            candidates, EVENT_KEY, None if changed_keys.spares_others else max_rows
        )
    )
    corrected = apply_changes(
        pin(changed_keys.matching(candidates, salt_buckets)), changes
    )
    added = pending.write(
        "log",
        corrected.unionByName(changed_keys.not_matching(batch.arrivals, salt_buckets)),
        changed_keys.table,
    )
    return (
        unmatched.union(
            changed_keys.not_matching(possible_matches, salt_buckets)
        ).union(added),
        slices,
    )
