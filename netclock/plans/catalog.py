"""Registry for looking up plans by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from netclock.plans import (
    extracts,
    loads,
    measures,
    mining,
    models,
    reports,
    spans,
    streams,
    upkeep,
)

Plan = Callable[[SparkSession, str], DataFrame]


def all_plans() -> dict[str, Plan]:
    """Return every public function defined in the plan modules, keyed by name."""
    return {
        name: plan
        for module in (
            loads,
            upkeep,
            measures,
            spans,
            reports,
            mining,
            models,
            streams,
            extracts,
        )
        for name, plan in vars(module).items()
        if inspect.isfunction(plan)
        and plan.__module__ == module.__name__
        and not name.startswith("_")
    }
