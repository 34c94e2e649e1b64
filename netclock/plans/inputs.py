"""Access to the input tables in a data directory, and the default run date for plans."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from netclock.operators.clock import WorkingClock
from netclock.sources.inputs import read_table

RUN_DATE = date(2024, 2, 1)


def _table(name: str) -> cached_property:
    return cached_property(lambda inputs: inputs.table(name))


@dataclass
class Inputs:
    """Lazily loaded input tables from a directory containing one ``<table>.parquet`` per table."""

    spark: SparkSession
    data_dir: str

    log = _table("process_tracking")
    calendar = _table("working_calendar")
    site_calendars = _table("site_calendars")
    revisions = _table("calendar_revisions")
    rules = _table("kpi_rules")
    feed = _table("tracking_feed")
    changes = _table("tracking_changes")
    spans = _table("process_spans")
    holds = _table("process_holds")
    outages = _table("system_outages")
    registry = _table("process_registry")

    def table(self, name: str) -> DataFrame:
        """Read a table with its declared schema."""
        return read_table(self.spark, self.data_dir, name)

    @cached_property
    def clock(self) -> WorkingClock:
        """The ``WorkingClock`` built from the shared working calendar."""
        return WorkingClock(self.calendar)
