"""Compute net working time between process milestones with Spark."""

from netclock.definitions import KPIS, MILESTONES, Kpi, Milestone
from netclock.jobs.load import backfill_kpi_fact, load_kpi_fact
from netclock.jobs.nightly import NightlyWarehouse
from netclock.jobs.refresh import CurrentFact
from netclock.jobs.warehouse import Warehouse
from netclock.operators.blocks import find_blocks
from netclock.operators.calendars import weekly_calendar
from netclock.operators.clock import WorkingClock
from netclock.operators.kpis import kpi_fact, kpi_values, measure_kpis
from netclock.operators.milestones import extract_milestones
from netclock.operators.overlaps import overlap_join
from netclock.operators.periods import measure_spans, merge_periods
from netclock.session import build_session
from netclock.sources.inputs import SchemaError, as_event_log, read_source

__all__ = [
    "KPIS",
    "MILESTONES",
    "CurrentFact",
    "Kpi",
    "Milestone",
    "NightlyWarehouse",
    "SchemaError",
    "Warehouse",
    "WorkingClock",
    "as_event_log",
    "backfill_kpi_fact",
    "build_session",
    "extract_milestones",
    "find_blocks",
    "kpi_fact",
    "kpi_values",
    "load_kpi_fact",
    "measure_kpis",
    "measure_spans",
    "merge_periods",
    "overlap_join",
    "read_source",
    "weekly_calendar",
]
