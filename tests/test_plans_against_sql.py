"""Test that every plan with a reference SQL query returns the same result as that query."""

from __future__ import annotations

import importlib
import importlib.util
from concurrent.futures import ThreadPoolExecutor

import pytest

from netclock.plans.catalog import all_plans
from tests.comparing import assert_matches_sql

PLANS = all_plans()


def _find_reference_sql(plan_name: str) -> str | None:
    module_name = f"{PLANS[plan_name].__module__}_sql"
    return importlib.util.find_spec(module_name) and getattr(
        importlib.import_module(module_name), plan_name.upper(), None
    )


@pytest.fixture(scope="module")
def comparisons(request, spark, strained, small_dir, awkward_dir, empty_dir):
    """Run the selected comparisons concurrently, since a single one leaves most cores idle."""
    setups = {
        "usual": (spark, small_dir),
        "awkward": (strained, awkward_dir),
        "empty": (spark, empty_dir),
    }

    def check_plan(plan_name: str, setup: str) -> None:
        session, data_dir = setups[setup]
        assert_matches_sql(
            PLANS[plan_name](session, data_dir),
            data_dir,
            _find_reference_sql(plan_name),
        )

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(8)
    yield {
        (case["name"], case["setup"]): pool.submit(
            check_plan, case["name"], case["setup"]
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("setup", ["usual", "awkward", "empty"])
@pytest.mark.parametrize("name", [name for name in PLANS if _find_reference_sql(name)])
def test_plan_matches_reference_sql(comparisons, name, setup):
    comparisons[name, setup].result()
