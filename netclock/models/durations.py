"""Models that predict a process's time to t3, first at its start and again at t1.

``processes`` are fact rows joined with their registry attributes. Each model is trained on processes that
reached t3 before the cutoff and scores those that reached the prediction point on or after it. Features are
hashed, so there is no vocabulary to store and unseen values have no effect.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netclock.definitions import KPI_T1_T0, KPI_T3_T0
from netclock.functions.time import instant
from netclock.session import pin
from netclock.sources.inputs import create_single_row_df
from netclock.sources.schemas import DIMENSION_COLUMNS

_NUM_HASHED_FEATURES = 1 << 14
# The ridge penalty has the weight of this many processes, so it only shrinks the coefficients of rare values.
_L2_PENALTY = 4

_FEATURES_AT_START = {
    **{
        dimension: f"coalesce('=' || {dimension}, 'unknown')"
        for dimension in DIMENSION_COLUMNS
    },
    "weekday": "dayname(date(t0))",
}
# Round the time to t1 so that near-identical processes aggregate into one weighted training row.
_FEATURES_AT_T1 = {
    **_FEATURES_AT_START,
    "time_to_t1": f"round(ln(1 + {KPI_T1_T0.name}), 1)",
}

_BREACH_LABEL_EXPR = f"{KPI_T3_T0.name} > {KPI_T3_T0.target_minutes}"
_REMAINING_MINUTES_EXPR = f"if(t3 >= t1, {KPI_T3_T0.name} - {KPI_T1_T0.name}, null)"


def train_breach_model(processes: DataFrame, cutoff: date) -> LogisticRegressionModel:
    """Fit a logistic regression that predicts whether the net time from t0 to t3 exceeds its target."""
    training_df = _build_training_set(
        processes,
        cutoff,
        _FEATURES_AT_START,
        F.expr(_BREACH_LABEL_EXPR),
        prior_labels=[0.0, 1.0],
    )
    return LogisticRegression(
        family="binomial", **_get_estimator_params(training_df)
    ).fit(training_df)


def predict_breaches(
    processes: DataFrame, cutoff: date, model: LogisticRegressionModel
) -> DataFrame:
    """Return ``breach_probability``, and ``breached`` where known, for processes started on or after the cutoff."""
    scoring_df = processes.filter(F.col("t0") >= instant(cutoff))
    return model.transform(
        _hash_features(
            _with_features(scoring_df, _FEATURES_AT_START), _FEATURES_AT_START
        )
    ).select(
        "process_id",
        F.expr(_BREACH_LABEL_EXPR).alias("breached"),
        vector_to_array("probability")[1].alias("breach_probability"),
    )


def train_remaining_model(processes: DataFrame, cutoff: date) -> LinearRegressionModel:
    """Fit a linear regression on the log-transformed net minutes from t1 to t3."""
    prior_label = math.log1p(KPI_T3_T0.target_minutes - KPI_T1_T0.target_minutes)
    training_df = _build_training_set(
        processes,
        cutoff,
        _FEATURES_AT_T1,
        F.log1p(F.expr(_REMAINING_MINUTES_EXPR)),
        prior_labels=[prior_label],
    )
    return LinearRegression(**_get_estimator_params(training_df)).fit(training_df)


def predict_remaining(
    processes: DataFrame, cutoff: date, model: LinearRegressionModel
) -> DataFrame:
    """Return ``predicted_minutes`` and ``actual_minutes`` for processes that reached t1 on or after the cutoff."""
    scoring_df = processes.filter(
        F.isnotnull(KPI_T1_T0.name) & (F.col("t1") >= instant(cutoff))
    )
    return model.transform(
        _hash_features(_with_features(scoring_df, _FEATURES_AT_T1), _FEATURES_AT_T1)
    ).selectExpr(
        "process_id",
        f"{_REMAINING_MINUTES_EXPR} as actual_minutes",
        "greatest(expm1(prediction), 0) as predicted_minutes",
    )


def _get_estimator_params(training_df: DataFrame) -> dict:
    process_count = training_df.agg(F.sum("weight")).first()[0]
    return {
        "weightCol": "weight",
        "regParam": _L2_PENALTY / process_count,
        "standardization": False,
        "tol": 1e-5,
    }


def _with_features(processes: DataFrame, features: Mapping[str, str]) -> DataFrame:
    return processes.withColumns(
        {name: F.expr(expression) for name, expression in features.items()}
    )


def _hash_features(df: DataFrame, features: Mapping[str, str]) -> DataFrame:
    return FeatureHasher(
        numFeatures=_NUM_HASHED_FEATURES, inputCols=list(features), outputCol="features"
    ).transform(df)


def _build_training_set(
    processes: DataFrame,
    cutoff: date,
    features: Mapping[str, str],
    label: Column,
    prior_labels: list[float],
) -> DataFrame:
    """Build weighted training rows. One null-feature row per prior label allows fitting without any history."""
    completed_df = _with_features(
        processes.filter(F.col("t3") < instant(cutoff)), features
    )
    labeled_df = completed_df.select(
        *features, label.cast("double").alias("label")
    ).filter("label is not null")
    prior_df = create_single_row_df(
        processes.sparkSession, F.explode(F.lit(prior_labels)).alias("label")
    )
    weighted_df = (
        labeled_df.unionByName(prior_df, allowMissingColumns=True)
        .groupBy(*labeled_df.columns)
        .count()
    )
    return pin(
        _hash_features(weighted_df, features).selectExpr(
            "features", "label", "count as weight"
        )
    )
