"""Row-level detail of the periods that make up each KPI, for reports that need more than the totals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netclock.definitions import KPIS, Kpi, get_kpi_milestones
from netclock.operators.blocks import find_blocks
from netclock.operators.clock import WorkingClock
from netclock.operators.milestones import (
    explode_per_kpi,
    compute_milestone_readings,
    span_bounds,
)
from netclock.operators.periods import BLOCK_COLUMNS, filter_valid_blocks
from netclock.operators.slices import Slices
from netclock.session import pin


def build_span_ledger(
    log: DataFrame,
    clock: WorkingClock,
    slices: Slices | None = None,
    kpis: Sequence[Kpi] = KPIS,
) -> DataFrame:
    """Return one row per measured span, plus one row flagged ``is_block`` for each block that overlaps it.

    ``opened`` and ``closed`` are the clock readings at the row's own bounds, clipped to the span. A span's
    net time is the duration of its own row minus that of its block rows. Every row also has the span's
    ``process_id``, ``kpi_name``, ``span_start``, ``span_end`` and the readings ``span_opened`` and ``span_closed``.
    """
    slices = slices or Slices.of(log, "event_datetime")
    milestone_readings = pin(
        compute_milestone_readings(log, clock, get_kpi_milestones(kpis))
    )
    spans = _measured_spans(milestone_readings, ["process_id"], kpis).selectExpr(
        "*", "false as is_block", "span_opened as opened", "span_closed as closed"
    )
    blocks = clock.read(
        find_blocks(log, slices), opened="start_blocking", closed="end_blocking"
    )
    clipped_blocks = clip_to_spans(
        blocks, "start_blocking", "end_blocking", milestone_readings, slices, kpis
    )
    return spans.unionByName(
        clipped_blocks.selectExpr("*", "true as is_block"), allowMissingColumns=True
    )


def clip_to_spans(
    periods: DataFrame,
    start_col: str,
    end_col: str,
    milestone_readings: DataFrame,
    slices: Slices,
    kpis: Sequence[Kpi] = KPIS,
) -> DataFrame:
    """Join each period to the measured spans of its process that it overlaps, clipping its readings to each span.

    ``periods`` must have the readings ``opened`` and ``closed``. ``milestone_readings`` is the output of
    ``compute_milestone_readings``.
    """
    joined = slices.assign(periods, start_col).join(
        slices.spread(milestone_readings), slices.partition
    )
    return (
        _measured_spans(joined, periods.columns, kpis)
        .filter(f"greatest(span_start, {start_col}) < least(span_end, {end_col})")
        .withColumns(
            {
                "opened": F.greatest("opened", "span_opened"),
                "closed": F.least("closed", "span_closed"),
            }
        )
    )


def union_blocks_and_holds(
    log: DataFrame, holds: DataFrame
) -> tuple[DataFrame, Slices]:
    """Return the union of the log's blocks and the valid holds, flagged by ``is_hold``, and its assigned slices."""
    order_by = ["start_blocking", "end_blocking"]
    blocks = pin(find_blocks(log).selectExpr(*BLOCK_COLUMNS, "false as is_hold"))
    periods = blocks.union(
        filter_valid_blocks(holds).selectExpr(*BLOCK_COLUMNS, "true as is_hold")
    )
    slices = Slices.of(periods, *order_by)
    return slices.fold_and_assign(periods, *order_by), slices


def _measured_spans(
    milestone_readings: DataFrame, keep: Sequence[str], kpis: Sequence[Kpi]
) -> DataFrame:
    def build_fields(kpi: Kpi) -> dict:
        readings = {
            "span_opened": f"{kpi.start.name}_reading",
            "span_closed": f"{kpi.end.name}_reading",
        }
        return span_bounds(kpi) | readings

    return milestone_readings.select(*keep, explode_per_kpi(build_fields, kpis)).filter(
        "span_start <= span_end"
    )
