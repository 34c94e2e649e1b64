"""Multiplicative effects of site, product and channel on a KPI, each controlling for the other two."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netclock.operators.equations import solve
from netclock.session import pin
from netclock.sources.schemas import DIMENSION_COLUMNS

_INTERCEPT = "intercept"


def estimate_attribute_effects(
    processes: DataFrame, kpi_name: str, penalty: float = 1.0
) -> DataFrame:
    """Return ``process_count`` and ``time_factor`` per attribute value, from fact rows with their registry attributes.

    Fits a ridge regression of ln(1 + KPI) on the attributes, with a positive L2 ``penalty`` on the
    effects but not on the intercept. It is solved exactly, from aggregates per attribute combination.
    """
    group_totals = pin(
        processes.filter(F.isnotnull(kpi_name))
        .groupBy(*DIMENSION_COLUMNS)
        .agg(
            F.count("*").alias("process_count"),
            F.sum(F.log1p(kpi_name)).alias("observed"),
        )
    )
    attribute_counts = (
        group_totals.unpivot(
            "process_count", list(DIMENSION_COLUMNS), "trait_name", "trait_value"
        )
        .groupBy("trait_name", "trait_value")
        .agg(F.sum("process_count").alias("process_count"))
        .withColumn("unknown", _effect_name(F.col("trait_name"), F.col("trait_value")))
    )
    # At the optimum, each effect is the sum of its groups' residuals divided by the penalty, and all residuals sum to zero.
    unknowns = [
        F.lit(_INTERCEPT),
        *[
            _effect_name(F.lit(dimension), F.col(dimension))
            for dimension in DIMENSION_COLUMNS
        ],
    ]
    residual_terms = [_build_term(F.lit("observed"), True, F.col("observed") / penalty)]
    residual_terms += [
        _build_term(unknown, False, -F.col("process_count") / penalty)
        for unknown in unknowns
    ]
    terms = group_totals.withColumn("unknown", F.explode(F.array(*unknowns))).select(
        "unknown", F.inline(F.array(*residual_terms))
    )
    intercept_term = group_totals.limit(1).select(
        F.lit(_INTERCEPT), F.lit(_INTERCEPT), F.lit(False), F.lit(1.0)
    )
    return attribute_counts.join(solve(terms.union(intercept_term)), "unknown").select(
        "trait_name",
        "trait_value",
        "process_count",
        F.exp("factor").alias("time_factor"),
    )


def _effect_name(attribute: Column, value: Column) -> Column:
    """Return ``attribute=value``. A null value gives just the attribute name, which cannot collide with other values."""
    return F.concat_ws("=", attribute, value)


def _build_term(operand: Column, is_constant: bool, factor: Column) -> Column:
    return F.struct(
        operand.alias("operand"),
        F.lit(is_constant).alias("is_constant"),
        factor.alias("factor"),
    )
