"""Incrementally maintain one fact row per process as rows arrive, events are corrected and the calendar changes.

A late or corrected event can move a milestone or split a blocked interval, so an affected process is always
recomputed from its full history. Other processes are neither recomputed nor rewritten.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netclock.jobs.runs import fingerprint
from netclock.operators.calendars import (
    apply_calendar_revisions,
    build_full_day_calendar,
)
from netclock.operators.changes import apply_changes, filter_valid_changes
from netclock.operators.clock import WorkingClock
from netclock.operators.events import arrived, distinct_process_ids
from netclock.operators.kpis import kpi_fact, kpi_values
from netclock.operators.milestones import explode_per_kpi
from netclock.operators.salting import Lookup
from netclock.session import pin
from netclock.sources.schemas import (
    CALENDAR_SCHEMA,
    CALENDAR_REVISIONS_SCHEMA,
    EVENT_COLUMNS,
    KPI_FACT_SCHEMA,
)
from netclock.sources.tables import AppendOnlyTable, UpsertTable, SnapshotTable

# A table version is the load watermark, as yyyymmdd, followed by a restatement counter.
_VERSIONS_PER_LOAD = 1_000_000


class CurrentFact:
    """The fact table with one row per process. All methods are idempotent."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = UpsertTable(
            spark, f"{path}/current", KPI_FACT_SCHEMA, ["process_id"]
        )
        self._revisions = AppendOnlyTable(
            spark, f"{path}/revisions", CALENDAR_REVISIONS_SCHEMA
        )
        self.calendars = SnapshotTable(spark, f"{path}/calendars", CALENDAR_SCHEMA)

    def read(self) -> DataFrame:
        """Return the current rows. ``insert_date`` is the run date of the load or restatement that wrote the row."""
        return self._table.read()

    def loaded_until(self) -> date | None:
        """Return the run date of the last load. It is committed with that load's rows, so the two stay consistent."""
        version = self._table.version()
        return (
            version
            and datetime.strptime(
                f"{version // _VERSIONS_PER_LOAD:08d}", "%Y%m%d"
            ).date()
        )

    def refresh(self, log: DataFrame, calendar: DataFrame, run_date: date) -> None:
        """Load the rows inserted or updated before ``run_date``, recomputing the processes that have new rows.

        If the log stores ``arrival_date``, only the new dates are scanned to find those processes. One more scan
        extracts their histories, and the log is not read again.
        """
        watermark = self.loaded_until()
        if watermark and watermark >= run_date:
            return
        histories = arrived(log, None, run_date).select(*EVENT_COLUMNS)
        if watermark:
            histories = Lookup(
                distinct_process_ids(arrived(log, watermark, run_date))
            ).extract(histories)
        self.load(histories, calendar, run_date)

    def load(self, log: DataFrame, calendar: DataFrame, run_date: date) -> None:
        """Upsert the KPIs of every process in ``log``, unless this run date or a later one is already loaded."""
        version = int(run_date.strftime("%Y%m%d")) * _VERSIONS_PER_LOAD
        self._table.upsert(
            kpi_fact(log, WorkingClock(self.revised(calendar)), run_date), version
        )

    def revised(self, calendar: DataFrame) -> DataFrame:
        """Return the calendar with all stored revisions applied, so that later runs never revert one."""
        return (
            apply_calendar_revisions(calendar, self._revisions.read())
            if self._revisions.folder.names()
            else calendar
        )

    def restate_corrections(
        self, log: DataFrame, calendar: DataFrame, changes: DataFrame, run_date: date
    ) -> DataFrame:
        """Propagate the log ``changes`` to the fact table and return the KPIs that changed.

        A process with no remaining events is deleted from the table.
        """
        affected = Lookup(distinct_process_ids(filter_valid_changes(changes)))
        corrected = pin(
            apply_changes(affected.extract(log), changes).select(*EVENT_COLUMNS)
        )
        return self._restate(
            affected,
            kpi_fact(corrected, WorkingClock(self.revised(calendar)), run_date),
        )

    def restate_calendar(
        self, log: DataFrame, calendar: DataFrame, revisions: DataFrame, run_date: date
    ) -> DataFrame:
        """Store the revised calendar in ``calendars``, update the fact table and return the KPIs that changed."""
        self._revisions.append(revisions, fingerprint(revisions))
        revised_clock = WorkingClock(
            self.calendars.replace(run_date, self.revised(calendar))
        )
        affected = Lookup(find_processes_open_on(self.read(), revisions))
        return self._restate(
            affected,
            kpi_fact(
                affected.extract(log.select(*EVENT_COLUMNS)), revised_clock, run_date
            ),
        )

    def _restate(self, processes: Lookup, recomputed: DataFrame) -> DataFrame:
        """Replace the rows of ``processes`` with ``recomputed``, writing only those that differ."""
        if self._table.version() is None:
            raise FileNotFoundError(
                f"{self._table.folder.path} must be loaded before it can be restated."
            )
        measures = F.struct(
            *[
                name
                for name in KPI_FACT_SCHEMA.names
                if name not in ("process_id", "insert_date")
            ]
        )
        stored = processes.matching(self.read()).select(
            "process_id", measures.alias("old")
        )
        recomputed = recomputed.select(
            "process_id", measures.alias("new"), "insert_date"
        )
        diff = pin(
            stored.join(recomputed, "process_id", "full").filter(
                "old is distinct from new"
            )
        )
        if not diff.isEmpty():
            upserts = diff.filter("new is not null").select(
                "process_id", "new.*", "insert_date"
            )
            self._table.upsert(upserts, remove=diff.filter("new is null"))
        values = explode_per_kpi(
            lambda kpi: {
                "old_minutes": f"old.{kpi.name}",
                "new_minutes": f"new.{kpi.name}",
            }
        )
        return diff.select("process_id", values).filter(
            "old_minutes is distinct from new_minutes"
        )


def find_processes_open_on(fact: DataFrame, days: DataFrame) -> DataFrame:
    """Return the processes with a KPI span that overlaps any ``day_id`` in ``days``."""
    # With a calendar of only those days, a span overlaps one exactly when it has nonzero working time.
    spans = WorkingClock(build_full_day_calendar(days)).read(
        kpi_values(fact), opened="span_start", closed="span_end"
    )
    return distinct_process_ids(spans.filter("opened < closed"))
