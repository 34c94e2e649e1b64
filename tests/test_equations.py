"""Tests for the sparse linear system solver, using NumPy as the reference."""

from __future__ import annotations

import numpy as np
import pytest

from netclock.operators.equations import TERMS_SCHEMA, solve
from netclock.session import DENSE_UNKNOWNS_CONF
from tests.building import table


@pytest.mark.parametrize("dense_unknowns", [1_000, 40])
def test_solves_cyclic_system_with_hub_with_and_without_substitution(
    spark, dense_unknowns
):
    session = spark.newSession()
    session.conf.set(DENSE_UNKNOWNS_CONF, dense_unknowns)
    size, rng = 150, np.random.default_rng(0)
    coefficients = np.zeros((size, size))
    constants = rng.normal(size=size)
    terms = []
    for unknown in range(size):
        # The constant term has the same name as the hub variable ("0"); the solver must not confuse them.
        terms.append((str(unknown), "0", True, constants[unknown]))
        for operand, coefficient in zip(
            [unknown, (unknown + 1) % size, 0], rng.uniform(0, 0.33, 3)
        ):
            coefficients[unknown, operand] += coefficient
            terms.append((str(unknown), str(operand), False, coefficient))

    solution = sorted(
        solve(table(session, TERMS_SCHEMA, terms)).collect(),
        key=lambda term: int(term.unknown),
    )
    assert all(term.is_constant for term in solution)
    assert [term.factor for term in solution] == pytest.approx(
        np.linalg.solve(np.eye(size) - coefficients, constants)
    )
