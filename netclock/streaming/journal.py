"""A changelog of target alerts as time advances, in which an idle span can raise an alert without a new event.

Until its process receives a new event, an active alert cannot change, and a span can only run past its target. That
deadline is known in advance as a working clock reading. Each check therefore evaluates only the processes with new
events and the spans that are due, regardless of how many others the job has seen.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from netclock.functions.time import instant
from netclock.operators.deadlines import (
    find_idle_breaches,
    spans_within_target,
    target_alerts,
)
from netclock.operators.events import filter_timed_events
from netclock.operators.kpis import measure_spans_as_of
from netclock.sources.inputs import create_single_row_df
from netclock.sources.schemas import (
    EVENT_LOG_SCHEMA,
    FLAG,
    INT,
    LONG,
    TEXT,
    TIME,
    build_schema,
)
from netclock.sources.tables import AppendOnlyTable, UpsertTable
from netclock.streaming.histories import LiveMeasuresJob
from netclock.streaming.job import StreamJob
from netclock.streaming.periods import PeriodPartitionedTable, get_period_id

_SPAN_KEY_FIELDS = {"process_id": TEXT, "kpi_name": TEXT}
# A row becomes visible once both its event time and its ingestion time have passed.
_KNOWN_AT_SQL = "greatest(event_datetime, insert_date)"


class AlertJournalJob(StreamJob):
    """Record alert changes in ``journal``. The streaming query only stores rows. Each ``advance`` processes the newly
    visible ones and appends the alerts that were ``raised``, ``withdrawn`` or ``closed`` (while still active) since
    the previous check. ``waiting`` holds the open spans that are still within their target.
    """

    def __init__(self, calendar: DataFrame, folder: str):
        spark = calendar.sparkSession
        super().__init__(spark, folder)
        self.arrivals = PeriodPartitionedTable(
            spark, f"{folder}/arrivals", EVENT_LOG_SCHEMA, _KNOWN_AT_SQL
        )
        self.measures = LiveMeasuresJob(calendar, f"{folder}/measures")
        self.checks = AppendOnlyTable(
            spark,
            f"{folder}/checks",
            build_schema(check_no=LONG, checked_at=TIME, last_batch=LONG),
        )
        self.waiting = UpsertTable(
            spark,
            f"{folder}/waiting",
            build_schema(**_SPAN_KEY_FIELDS, origin=LONG, due_reading=LONG),
            _SPAN_KEY_FIELDS,
        )
        journal_schema = build_schema(
            checked_at=TIME,
            **_SPAN_KEY_FIELDS,
            alert_change=TEXT,
            net_minutes=INT,
            is_open=FLAG,
        )
        self.journal = AppendOnlyTable(spark, f"{folder}/journal", journal_schema)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return filter_timed_events(stream)

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self.arrivals.append(batch, batch_id)

    def advance(self, now: datetime) -> None:
        """Finish any interrupted check, then run a new one as of ``now`` unless that time was already reached."""
        last_check, previous_check = [
            *self.checks.read().orderBy(F.desc("check_no")).take(2),
            None,
            None,
        ][:2]
        if last_check and not self.journal.has(last_check.check_no):
            self._check(last_check, previous_check)
        if last_check is None or last_check.checked_at < now:
            check = Row(
                check_no=last_check.check_no + 1 if last_check else 0,
                checked_at=now,
                last_batch=self.arrivals.last_load(),
            )
            # Record the check before running it, so that a retry after an interruption sees the same input rows.
            literals = (
                f"{check.check_no}L as check_no",
                f"{check.last_batch}L as last_batch",
            )
            self.checks.append(
                create_single_row_df(
                    self.spark, instant(now).alias("checked_at"), *literals
                ),
                check.check_no,
            )
            self._check(check, last_check)

    def result(self) -> DataFrame:
        return self.journal.read()

    def standing(self) -> DataFrame:
        """Return the alerts that were active at the latest check, with each span's ``is_open`` flag."""
        return _get_active_alerts(self.journal.read())

    def _check(self, check: Row, previous_check: Row | None) -> None:
        check_no = check.check_no
        new_events = self.arrivals.read_where(_is_newly_known(check, previous_check))
        if self.measures.is_outdated() or not new_events.isEmpty():
            self.measures.store(new_events, check_no)
        clock_reading = self.measures.clock.reading_at(check.checked_at)
        pending_spans = self.waiting.read(check_no - 1)
        entries = find_idle_breaches(pending_spans, clock_reading).withColumn(
            "alert_change", F.lit("raised")
        )
        spans_to_upsert = pending_spans.limit(0)
        keys_to_delete = entries.select(*_SPAN_KEY_FIELDS)
        if self.measures.current.has(check_no):
            updated_measures = self.measures.current.written(check_no)
            # A process has at most one row per KPI and check, so none of these joins can be skewed.
            updated_ids = updated_measures.select("process_id")
            spans_to_upsert = spans_within_target(updated_measures, clock_reading)
            keys_to_delete = keys_to_delete.union(
                pending_spans.select(*_SPAN_KEY_FIELDS).join(
                    updated_ids, "process_id", "left_semi"
                )
            )
            alerts = target_alerts(
                measure_spans_as_of(
                    updated_measures, self.measures.clock, check.checked_at
                )
            )
            changes = _changes(
                _get_active_alerts(
                    self.journal.read().join(updated_ids, "process_id", "left_semi")
                ),
                alerts,
            )
            entries = entries.join(updated_ids, "process_id", "left_anti").unionByName(
                changes
            )
        self.waiting.upsert(spans_to_upsert, check_no, remove=keys_to_delete)
        self.journal.append(
            entries.withColumn("checked_at", instant(check.checked_at)), check_no
        )


def _get_active_alerts(entries: DataFrame) -> DataFrame:
    """Return the spans whose latest journal entry is not a withdrawal."""
    return (
        entries.groupBy(*_SPAN_KEY_FIELDS)
        .agg(F.max_by("is_open", "checked_at").alias("is_open"))
        .dropna()
    )


def _changes(previous_alerts: DataFrame, alerts: DataFrame) -> DataFrame:
    change_expr = (
        "case when was_open is null then 'raised' when is_open is null then 'withdrawn'"
        " when was_open and not is_open then 'closed' end as alert_change"
    )
    joined = alerts.join(
        previous_alerts.withColumnRenamed("is_open", "was_open"),
        list(_SPAN_KEY_FIELDS),
        "full",
    )
    return joined.selectExpr(*alerts.columns, change_expr).filter(
        "alert_change is not null"
    )


def _is_newly_known(check: Row, previous_check: Row | None) -> Column:
    """Match rows visible at this check but not the previous one. The period conditions are only for partition pruning."""
    known_at = F.expr(_KNOWN_AT_SQL)
    period = F.col("period")
    load_id = F.col("load_id")
    check_time = instant(check.checked_at)
    is_visible = (
        (load_id <= check.last_batch)
        & (period <= get_period_id(check_time))
        & (known_at < check_time)
    )
    if previous_check is None:
        return is_visible
    previous_time = instant(previous_check.checked_at)
    return is_visible & (
        (load_id > previous_check.last_batch)
        | (period >= get_period_id(previous_time)) & (known_at >= previous_time)
    )
