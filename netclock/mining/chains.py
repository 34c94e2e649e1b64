"""Resolve resubmission chains by tracing each registered process back to its first attempt."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netclock.definitions import KPI_T3_T0, Kpi
from netclock.functions.time import to_minutes
from netclock.operators.clock import WorkingClock
from netclock.operators.milestones import compute_milestone_readings
from netclock.operators.salting import Lookup
from netclock.session import pin, materialize_as_parquet

_BROADCAST_ITERATIONS = 5


def find_roots(registry: DataFrame) -> DataFrame:
    """Return each process's ``root_process_id`` and the ``link_count`` to it. Both are null for cyclic chains.

    A root has no predecessor, or an unregistered one. Uses pointer jumping: each iteration moves a process to its
    ancestor's ancestor, so the iteration count is logarithmic in the longest chain. Every iteration resolves at
    least one process while acyclic chains remain. If none is resolved, the rest are in a cycle or lead into one.
    """
    registered_ids = Lookup(
        registry.selectExpr("process_id as ancestor"), ["ancestor"], stored=True
    )
    links = registry.selectExpr(
        "process_id",
        "previous_process_id as ancestor",
        "1L as link_count",
        "false as at_root",
    )
    pending = pin(registered_ids.matching(links.dropna()))
    pending_count = pending.count()

    resolved_dfs = []
    while pending_count:
        current_links = reduce(DataFrame.union, resolved_dfs, pending)
        ancestor_lookup = Lookup(
            current_links.toDF("ancestor", "next_ancestor", "next_links", "next_root"),
            ["ancestor"],
            stored=True,
        )
        # With a broadcast lookup, extra jumps need no shuffle and save whole iterations.
        for _ in range(_BROADCAST_ITERATIONS if ancestor_lookup.is_small else 1):
            pending = _jump_to_next_ancestor(pending, ancestor_lookup)
        updated_links = materialize_as_parquet(pending)
        resolved_dfs.append(updated_links.filter("at_root"))
        pending = updated_links.filter("not at_root")
        previous_count = pending_count
        pending_count = pending.count()
        if pending_count == previous_count:
            break

    final_links = reduce(DataFrame.union, resolved_dfs, pending)
    return registry.join(final_links, "process_id", "left").selectExpr(
        "process_id",
        "if(not at_root, null, coalesce(ancestor, process_id)) as root_process_id",
        "if(not at_root, null, coalesce(link_count, 0)) as link_count",
    )


def _jump_to_next_ancestor(pending: DataFrame, ancestor_lookup: Lookup) -> DataFrame:
    """Advance each process to its ancestor's ancestor. An ancestor with no ancestor of its own is the root."""
    return ancestor_lookup.join(pending, "left").selectExpr(
        "process_id",
        "coalesce(next_ancestor, ancestor) as ancestor",
        "link_count + coalesce(next_links, 0) as link_count",
        "coalesce(next_root, true) as at_root",
    )


def time_since_first_attempt(
    registry: DataFrame, log: DataFrame, clock: WorkingClock, kpi: Kpi = KPI_T3_T0
) -> DataFrame:
    """Extend ``find_roots`` with ``working_minutes`` from the root's start milestone to the process's end milestone.

    Blocked time is not deducted, since it applies to individual attempts.
    """
    start, end = kpi.start.name, kpi.end.name
    milestone_readings = pin(
        compute_milestone_readings(log, clock, [kpi.start, kpi.end])
    )
    root_starts = milestone_readings.selectExpr(
        "process_id as root_process_id", start, f"{start}_reading"
    )
    chains = Lookup(root_starts, ["root_process_id"], stored=True).join(
        pin(find_roots(registry)), "left"
    )
    return chains.join(
        milestone_readings.select("process_id", end, f"{end}_reading"),
        "process_id",
        "left",
    ).select(
        "process_id",
        "root_process_id",
        "link_count",
        to_minutes(
            f"if({end} >= {start}, {end}_reading - {start}_reading, null)"
        ).alias("working_minutes"),
        F.isnull("root_process_id").alias("is_circular"),
    )
