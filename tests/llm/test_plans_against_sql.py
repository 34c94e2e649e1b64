"""Test that corpus plans with a reference SQL query return the same results as that query."""

from __future__ import annotations

import pytest

from netclock.llm import plans, plans_sql
from tests.comparing import assert_matches_sql


@pytest.mark.parametrize(
    "plan", [plans.benchmark_overlap, plans.benchmark_matches, plans.chat_perspectives]
)
def test_plan_matches_reference_sql(spark, small_dir, plan):
    assert_matches_sql(
        plan(spark, small_dir), small_dir, getattr(plans_sql, plan.__name__.upper())
    )
