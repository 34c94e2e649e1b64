"""Definitions of process milestones and the KPIs measured between them."""

from __future__ import annotations

from collections.abc import Collection, Iterable
from dataclasses import dataclass, replace

from pyspark.sql import Column
from pyspark.sql import functions as F

from netclock.functions.sql import quoted


@dataclass(frozen=True)
class Milestone:
    """A point in a process, reached at its earliest event with the given action and any of the given statuses.

    ``name`` is used as a column name.
    """

    name: str
    content: str
    status: str | Collection[str]

    def __post_init__(self) -> None:
        if not isinstance(self.status, str):
            object.__setattr__(self, "status", tuple(sorted(set(self.status))))
        if not self.statuses:
            raise ValueError(f"The milestone {self.name} needs at least one status.")

    @property
    def statuses(self) -> tuple[str, ...]:
        """All statuses that match this milestone."""
        return (self.status,) if isinstance(self.status, str) else tuple(self.status)

    @property
    def condition(self) -> str:
        """SQL predicate matching log rows with this milestone's action and one of its statuses."""
        return f"(process_status in ({', '.join(map(quoted, self.statuses))}) and content = {quoted(self.content)})"


@dataclass(frozen=True)
class Kpi:
    """Net working time between two milestones, with a target duration in minutes."""

    name: str
    start: Milestone
    end: Milestone
    target_minutes: int


# The action and status codes that the tracking system writes to the event log.
BLOCKED_STATUS = "BLOCK"
T0 = Milestone("t0", "ACTION_2", "STATUS_1")
T1 = Milestone("t1", "ACTION_2", "STATUS_2")
T2 = Milestone("t2", "ACTION_2", "STATUS_3")
T3 = Milestone("t3", "ACTION_2", "STATUS_4")
T4 = Milestone("t4", "ACTION_3", "STATUS_5")
T5 = Milestone("t5", "ACTION_4", "STATUS_6")
MILESTONES = (T0, T1, T2, T3, T4, T5)

KPIS = (
    Kpi("kpi_t1_t0", T0, T1, target_minutes=240),
    Kpi("kpi_t2_t0", T0, T2, target_minutes=720),
    Kpi("kpi_t3_t0", T0, T3, target_minutes=1440),
    Kpi("kpi_t5_t4", T4, T5, target_minutes=480),
)
KPI_T1_T0, KPI_T2_T0, KPI_T3_T0, KPI_T5_T4 = KPIS

MILESTONE_NAMES = tuple(milestone.name for milestone in MILESTONES)
KPI_NAMES = tuple(kpi.name for kpi in KPIS)


def get_kpi_milestones(kpis: Iterable[Kpi]) -> tuple[Milestone, ...]:
    """Return the distinct start and end milestones of the KPIs, in order of first use."""
    return tuple(
        dict.fromkeys(milestone for kpi in kpis for milestone in (kpi.start, kpi.end))
    )


def build_standard_kpis(milestones: Iterable[Milestone] = ()) -> tuple[Kpi, ...]:
    """Return ``KPIS`` with the given milestones overriding the standard ones of the same name."""
    overrides = {milestone.name: milestone for milestone in milestones}
    if unknown := sorted(set(overrides) - set(MILESTONE_NAMES)):
        raise ValueError(f"The fact table has no milestone {', '.join(unknown)}.")
    return tuple(
        replace(
            k,
            start=overrides.get(k.start.name, k.start),
            end=overrides.get(k.end.name, k.end),
        )
        for k in KPIS
    )


def is_blocked() -> Column:
    """Return a null-safe check for the blocked status, which is false when the status is null."""
    return F.col("process_status").eqNullSafe(BLOCKED_STATUS)
