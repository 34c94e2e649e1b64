"""Solver for sparse linear systems derived from event log aggregates.

A system is a table of terms ``(unknown, operand, is_constant, factor)``, where each unknown equals
the sum of ``factor * operand`` over its rows. An operand is another unknown, the unknown itself, or a
named constant, which lets one system have multiple right-hand sides.

There is one unknown per status or trait value. This is typically a few dozen, which are solved directly
on the driver. Free-text values can have much higher cardinality, in which case Spark first eliminates the
lowest-degree unknowns by substitution until the system is small enough.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from netclock.operators.salting import Lookup
from netclock.session import (
    DENSE_UNKNOWNS_CONF,
    pin,
    materialize_as_parquet,
    get_int_conf,
)
from netclock.sources.schemas import FLAG, TEXT, build_schema

TERMS_SCHEMA = build_schema(
    unknown=TEXT, operand=TEXT, is_constant=FLAG, factor=DoubleType()
)
_IS_SELF_REFERENCE = "(not is_constant and operand = unknown)"


def solve(terms_df: DataFrame) -> DataFrame:
    """Solve the system, returning terms whose operands are all constants. Omitted factors are zero.

    Every unknown must have a constant term. Elimination does no numerical pivoting, which is suitable
    for absorbing Markov chains and positive definite systems.
    """
    max_dense_unknowns = get_int_conf(terms_df.sparkSession, DENSE_UNKNOWNS_CONF)
    terms_df = pin(_collect_like_terms(terms_df))
    eliminated: list[Lookup] = []
    while terms_df.select("unknown").distinct().count() > max_dense_unknowns:
        pivots = Lookup(
            _select_independent_unknowns(terms_df, len(eliminated)), ["unknown"]
        )
        eliminated.append(
            _build_substitution_lookup(
                _eliminate_self_references(pivots.matching(terms_df))
            )
        )
        terms_df = materialize_as_parquet(
            _substitute(pivots.not_matching(terms_df), eliminated[-1])
        )

    solved_df = _solve_dense(terms_df)
    for substitutions in reversed(eliminated):
        pending_df = substitutions.table.drop("is_constant").toDF(*solved_df.columns)
        solved_df = materialize_as_parquet(
            solved_df.unionByName(
                _substitute(pending_df, _build_substitution_lookup(solved_df))
            )
        )
    return solved_df


def _collect_like_terms(terms_df: DataFrame) -> DataFrame:
    return terms_df.groupBy("unknown", "operand", "is_constant").agg(
        F.sum("factor").cast("double").alias("factor")
    )


def _select_independent_unknowns(terms_df: DataFrame, seed: int) -> DataFrame:
    """Return an independent set of unknowns with lower degree than all their neighbours, breaking ties by hash."""
    edges_df = terms_df.where("not is_constant and operand != unknown").selectExpr(
        "stack(2, unknown, operand, operand, unknown) as (unknown, neighbour)"
    )
    degrees = Lookup(
        edges_df.groupBy("unknown").agg(F.count("*").alias("degree")), ["unknown"]
    )
    priority = F.struct(
        "degree", F.xxhash64("unknown", F.lit(seed)).alias("luck"), "unknown"
    )
    min_neighbour_df = (
        degrees.join(edges_df)
        .groupBy("neighbour")
        .agg(F.min(priority))
        .toDF("unknown", "rival")
    )
    excluded_df = degrees.join(min_neighbour_df).where(F.col("rival") < priority)
    return terms_df.select("unknown").subtract(excluded_df.select("unknown"))


def _eliminate_self_references(terms_df: DataFrame) -> DataFrame:
    """Rewrite equations so that their unknown no longer appears among their operands."""
    self_factor = F.expr(f"sum(if({_IS_SELF_REFERENCE}, factor, 0))").over(
        Window.partitionBy("unknown")
    )
    return terms_df.withColumn("factor", F.col("factor") / (1 - self_factor)).where(
        f"not {_IS_SELF_REFERENCE}"
    )


def _build_substitution_lookup(terms_df: DataFrame) -> Lookup:
    """Build a lookup of terms keyed by their unknown, for joining to the operands of other equations."""
    keyed_df = terms_df.toDF(
        "operand", "inner_operand", "inner_is_constant", "inner_factor"
    )
    return Lookup(
        keyed_df.withColumn("is_constant", F.lit(False)), ["operand", "is_constant"]
    )


def _substitute(terms_df: DataFrame, substitutions: Lookup) -> DataFrame:
    expanded_df = substitutions.join(terms_df, "left").selectExpr(
        "unknown",
        "coalesce(inner_operand, operand) as operand",
        "coalesce(inner_is_constant, is_constant) as is_constant",
        "factor * coalesce(inner_factor, 1) as factor",
    )
    return _collect_like_terms(expanded_df)


def _solve_dense(terms_df: DataFrame) -> DataFrame:
    pdf = terms_df.toArrow().to_pandas()
    unknowns = pd.Index(pdf["unknown"].unique())
    coefficients, constants = (
        pdf[pdf["is_constant"] == flag]
        .pivot(index="unknown", columns="operand", values="factor")
        .reindex(unknowns)
        for flag in (False, True)
    )
    matrix = np.eye(len(unknowns)) - coefficients.reindex(columns=unknowns).to_numpy(
        float, na_value=0
    )
    solution = np.linalg.solve(matrix, constants.to_numpy(float, na_value=0))
    result_columns = {
        "unknown": pa.array(np.repeat(unknowns, constants.shape[1]), pa.string()),
        "operand": pa.array(np.tile(constants.columns, len(unknowns)), pa.string()),
        "is_constant": np.full(solution.size, True),
        "factor": solution.ravel(),
    }
    return terms_df.sparkSession.createDataFrame(pa.table(result_columns), TERMS_SCHEMA)
