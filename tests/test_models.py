"""Test models and estimates against simple baselines on held-out data."""

from __future__ import annotations

from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from netclock.definitions import KPI_NAMES
from netclock.mining.stays import build_status_intervals
from netclock.models import durations, forecast, next_status, profiles
from netclock.operators.kpis import measure_kpis
from netclock.plans import models, reports
from netclock.plans.common_sql import HISTORY, KPIS
from netclock.plans.inputs import Inputs
from netclock.plans.mining_sql import STAYS
from netclock.reports.distributions import join_process_dimensions
from netclock.sources.schemas import (
    DAY,
    INT,
    LONG,
    TEXT,
    TIME,
    DIMENSION_COLUMNS,
    build_schema,
)
from tests.building import (
    history,
    create_log_df,
    create_office_calendar,
    collect_sorted_rows,
    table,
)
from tests.comparing import run_sql

CUTOFF = datetime(2023, 11, 1)


def load_processes(data_dir):
    return run_sql(
        data_dir, f"with {KPIS} from fact left join process_registry using (process_id)"
    ).to_pandas()


@pytest.fixture(scope="module")
def processes(medium_dir):
    return load_processes(medium_dir).fillna({"product": "unknown"})


def test_breach_model_beats_base_rate_and_matches_per_product_baseline(
    spark, medium_dir, processes
):
    scored = (
        models.predict_target_breach(spark, medium_dir)
        .toPandas()
        .merge(processes, on="process_id")
    )
    assert (
        len(scored) == (processes["t0"] >= CUTOFF).sum()
        and scored["breach_probability"].between(0, 1).all()
    )
    assert scored["breached"].isna().equals(scored["kpi_t3_t0"].isna())

    training = (
        processes[processes["t3"] < CUTOFF]
        .dropna(subset="kpi_t3_t0")
        .eval("late = kpi_t3_t0 > 1440")
    )
    labeled = scored.dropna(subset="breached")
    labels = (labeled["kpi_t3_t0"] > 1440).astype(float)
    brier_score = ((labeled["breach_probability"] - labels) ** 2).mean()
    assert brier_score < ((training["late"].mean() - labels) ** 2).mean()
    assert (
        brier_score
        <= 1.05
        * (
            (
                labeled["product"].map(training.groupby("product")["late"].mean())
                - labels
            )
            ** 2
        ).mean()
    )


def test_remaining_time_model_beats_median_baseline(spark, medium_dir, processes):
    processes = processes.eval("remaining = kpi_t3_t0 - kpi_t1_t0").query(
        "t3 >= t1 >= t0"
    )
    scored = models.predict_remaining_minutes(spark, medium_dir).toPandas()
    assert scored["predicted_minutes"].between(0, 1e9).all()
    labeled = scored.dropna().sort_values("process_id")
    finished = processes.query("t1 >= @CUTOFF").sort_values("process_id")
    assert list(labeled["actual_minutes"]) == list(finished["remaining"])

    log_actual = np.log1p(labeled["actual_minutes"])
    median = processes.query("t3 < @CUTOFF")["remaining"].median()
    assert (np.log1p(labeled["predicted_minutes"]) - log_actual).abs().mean() < (
        np.log1p(median) - log_actual
    ).abs().mean()


@pytest.mark.parametrize(
    ("train", "predict"),
    [
        (durations.train_breach_model, durations.predict_breaches),
        (durations.train_remaining_model, durations.predict_remaining),
    ],
)
def test_labels_after_cutoff_do_not_leak_into_predictions(
    spark, awkward_dir, train, predict
):
    inputs = Inputs(spark, awkward_dir)
    original_df = join_process_dimensions(
        measure_kpis(inputs.log, inputs.clock), inputs.registry
    ).checkpoint()
    altered_df = original_df.withColumn(
        "kpi_t3_t0", F.expr(f"if(t3 >= '{CUTOFF}', 99999, kpi_t3_t0)")
    )
    original_preds, altered_preds = (
        [row[-1] for row in collect_sorted_rows(predict(df, CUTOFF, train(df, CUTOFF)))]
        for df in (original_df, altered_df)
    )
    assert original_preds and original_preds == pytest.approx(altered_preds, rel=1e-9)


def create_synthetic_processes(spark, count):
    """Create `count` slow and `count` quick processes completed in June, plus edge cases.

    Four processes start after the cutoff, and one has no start time.
    """
    june = [datetime(2023, 6, 1)] * 3
    november = [datetime(2023, 11, 2)] * 2
    rows = [(f"s{n}", *june, 60, 5_000 + n, None, "slow") for n in range(count)]
    rows += [(f"q{n}", *june, 60, 100 + n, "", None) for n in range(count)]
    rows += [
        ("unmeasured", None, *june[1:]),
        ("reversed", *november, june[0], 60, None, "", "unseen"),
    ]
    rows += [
        ("slow", *november, None, 60, None, None, "slow"),
        ("quick", *november, None, 60, None, "", None),
    ]
    timestamp_fields = dict.fromkeys(["t0", "t1", "t3"], TIME)
    schema = build_schema(
        process_id=TEXT,
        **timestamp_fields,
        kpi_t1_t0=INT,
        kpi_t3_t0=INT,
        **dict.fromkeys(DIMENSION_COLUMNS, TEXT),
    )
    return table(spark, schema, [*rows, ("just started", november[0])])


def test_models_learn_synthetic_slow_product(spark):
    synthetic_df = create_synthetic_processes(spark, 60)
    probabilities = durations.predict_breaches(
        synthetic_df, CUTOFF, durations.train_breach_model(synthetic_df, CUTOFF)
    )
    probabilities = dict(
        collect_sorted_rows(probabilities, "process_id", "breach_probability")
    )
    assert (
        probabilities["quick"]
        < 0.2
        < probabilities["reversed"]
        < 0.8
        < probabilities["slow"]
        and len(probabilities) == 4
    )

    minutes = durations.predict_remaining(
        synthetic_df, CUTOFF, durations.train_remaining_model(synthetic_df, CUTOFF)
    )
    minutes = dict(
        collect_sorted_rows(
            minutes.where("actual_minutes is null"), "process_id", "predicted_minutes"
        )
    )
    assert (
        minutes["quick"] < 100 < minutes["reversed"] < 4_000 < minutes["slow"]
        and len(minutes) == 3
    )


def test_predictions_fall_back_to_kpi_targets_without_training_data(spark):
    synthetic_df = create_synthetic_processes(spark, 0)
    breach_df = durations.predict_breaches(
        synthetic_df, CUTOFF, durations.train_breach_model(synthetic_df, CUTOFF)
    )
    remaining_df = durations.predict_remaining(
        synthetic_df, CUTOFF, durations.train_remaining_model(synthetic_df, CUTOFF)
    )
    assert [
        row[-1]
        for row in collect_sorted_rows(breach_df) + collect_sorted_rows(remaining_df)
    ] == pytest.approx([0.5] * 4 + [1_200] * 3)


def test_next_status_model_beats_most_frequent_successor_baseline(spark, medium_dir):
    intervals = run_sql(medium_dir, f"with {STAYS} from stays").to_pandas()
    training = intervals[intervals["stay_end"] < CUTOFF].dropna()
    scored = models.predict_next_status(spark, medium_dir).toPandas()
    assert len(scored) == (intervals["stay_start"] >= CUTOFF).sum()
    assert scored["predicted_status"].isin(training["next_status"]).all()

    labeled = scored.dropna()
    most_frequent = training.groupby("process_status")["next_status"].agg(
        lambda statuses: statuses.mode()[0]
    )
    baseline_correct = (
        labeled["process_status"].map(most_frequent) == labeled["next_status"]
    ).sum()
    assert (
        labeled["predicted_status"] == labeled["next_status"]
    ).sum() > baseline_correct


def test_predicts_return_to_previous_status_after_block(any_spark):
    log_rows = [
        row
        for n in range(30)
        for kinds in ("t0 B t0", "t1 B t1")
        for row in history(f"{kinds} {n}", kinds)
    ]
    intervals_df = build_status_intervals(
        create_log_df(any_spark, log_rows + history("new", "t1 B t5", "03 10:00"))
    ).checkpoint()
    rules_df = next_status.train_next_status(
        intervals_df, date(2024, 1, 2)
    ).checkpoint()
    predictions_df = next_status.predict_next_status(
        intervals_df, date(2024, 1, 2), rules_df
    )
    assert collect_sorted_rows(
        predictions_df, "process_status", "predicted_status"
    ) == [
        ("BLOCK", "STATUS_2"),
        ("STATUS_2", "BLOCK"),
        ("STATUS_6", "BLOCK"),
    ]


def test_time_factors_match_closed_form_ridge_regression(any_spark, awkward_dir):
    measured = load_processes(awkward_dir).dropna(subset="kpi_t3_t0")
    features = [
        (dimension, value)
        for dimension in DIMENSION_COLUMNS
        for value in measured[dimension].unique()
    ]
    design = np.array(
        [
            [row[dimension] == value for dimension, value in features] + [1]
            for _, row in measured.iterrows()
        ],
        float,
    )
    penalty = np.diag([1] * len(features) + [0])
    coefficients = np.linalg.solve(
        design.T @ design + penalty, design.T @ np.log1p(measured["kpi_t3_t0"])
    )

    fitted = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(models.kpi_trait_factors(any_spark, awkward_dir))
    }
    assert fitted.keys() == set(features)
    for feature, count, coefficient in zip(features, design.sum(axis=0), coefficients):
        assert fitted[feature] == pytest.approx((count, np.exp(coefficient)), rel=1e-9)


def test_clustering_converges_and_beats_equal_size_buckets(
    spark, medium_dir, processes
):
    assignments = (
        models.cluster_process_profiles(spark, medium_dir)
        .toPandas()
        .sort_values(["kpi_t3_t0", "process_id"])
    )
    assert set(assignments["process_id"]) == set(
        processes.dropna(subset=list(KPI_NAMES))["process_id"]
    )
    assert set(assignments["cluster_no"]) == set(range(5))

    points = np.log1p(assignments[list(KPI_NAMES)].to_numpy(float))
    clusters = assignments["cluster_no"].to_numpy()
    centroids = np.array(
        [points[clusters == cluster_no].mean(axis=0) for cluster_no in range(5)]
    )
    assert (
        np.linalg.norm(points[:, None] - centroids, axis=2).argmin(axis=1) == clusters
    ).mean() >= 0.95
    baseline_sse = sum(
        ((bucket - bucket.mean(axis=0)) ** 2).sum()
        for bucket in np.array_split(points, 5)
    )
    assert ((points - centroids[clusters]) ** 2).sum() <= baseline_sse


def test_clustering_converges_on_low_variance_data(spark):
    minutes = np.random.default_rng(0).integers(2_400, 2_410, (2_000, 4)).tolist()
    schema = build_schema(process_id=TEXT, **dict.fromkeys(KPI_NAMES, INT))
    assignments = profiles.assign_profiles(
        table(spark, schema, [("p", *kpis) for kpis in minutes])
    ).toPandas()
    points = np.log1p(assignments[list(KPI_NAMES)].to_numpy(float))
    clusters = assignments["cluster_no"].to_numpy()
    centroids = np.array(
        [points[clusters == cluster_no].mean(axis=0) for cluster_no in range(5)]
    )
    assert (
        np.linalg.norm(points[:, None] - centroids, axis=2).argmin(axis=1) == clusters
    ).mean() >= 0.999


@pytest.mark.parametrize("distinct_points", [0, 1, 3])
def test_identical_points_share_cluster_with_few_distinct_points(
    spark, distinct_points
):
    rows = [
        (f"p{point} {copy}", *[10**point] * 4)
        for point in range(distinct_points)
        for copy in range(20)
    ]
    fact_df = table(
        spark,
        build_schema(process_id=TEXT, **dict.fromkeys(KPI_NAMES, INT)),
        [*rows, ("partial", 1, 2, 3)],
    )
    summary_df = profiles.summarize_profiles(profiles.assign_profiles(fact_df))
    actual = collect_sorted_rows(summary_df, "typical_kpi_t3_t0", "process_count")
    assert actual == [
        (pytest.approx(10**point), 20) for point in range(distinct_points)
    ]


def test_forecast_beats_yearly_mean_baseline(spark, medium_dir):
    site_starts = run_sql(
        medium_dir,
        f"""with {HISTORY}
            select site, count(*) filter (year(t0) = 2023) / 365 as flat,
                   count(*) filter (strftime(t0, '%Y%m') = '202401') as total
            from milestones join process_registry using (process_id)
            where site is not null group by site having flat > 0""",
    ).to_pandas()
    forecasts = (
        models.forecast_daily_starts(spark, medium_dir)
        .toPandas()
        .merge(site_starts, on="site", how="outer")
    )
    assert (
        len(forecasts) == 31 * len(site_starts)
        and forecasts["actual_starts"].sum() == site_starts["total"].sum()
    )
    assert forecasts["forecast_starts"].between(0, 1e9).all()
    mae = (
        forecasts[["forecast_starts", "flat"]]
        .sub(forecasts["actual_starts"], axis=0)
        .abs()
        .mean()
    )
    assert mae["forecast_starts"] < mae["flat"]


def test_forecast_uses_calendar_without_leaking_actuals(spark):
    weekdays = [date(2024, 1, 1) + timedelta(days=n) for n in range(14) if n % 7 < 5]
    starts = [("old", day, 10) for day in weekdays] + [
        ("old", date(2024, 1, 16), 500),
        ("new", date(2024, 1, 16), 3),
    ]
    starts = table(spark, build_schema(site=TEXT, day_id=DAY, starts=LONG), starts)
    forecast_df = forecast.forecast_starts(
        starts,
        create_office_calendar(spark),
        date(2024, 1, 15),
        date(2024, 1, 16),
        history_days=14,
    )
    assert collect_sorted_rows(forecast_df) == [
        ("old", date(2024, 1, 15), 0, 0),
        ("old", date(2024, 1, 16), 500, pytest.approx(10)),
    ]


@pytest.mark.parametrize("folder", ["awkward_dir", "medium_dir"])
def test_approximate_percentiles_are_within_rank_error_bound(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    groups = run_sql(
        data_dir,
        f"""with {KPIS}
            select kpi_name, date_trunc('month', span_end)::date as month,
                   list(net_minutes order by net_minutes) as minutes
            from kpi_values group by kpi_name, rollup (month)""",
    )
    groups = {
        (group["kpi_name"], group["month"]): group["minutes"]
        for group in groups.to_pylist()
    }
    estimates = collect_sorted_rows(reports.approx_kpi_percentiles(spark, data_dir))
    assert len(estimates) == 4 * len(groups)
    for kpi_name, month, percentile, count, estimate in estimates:
        minutes = groups[kpi_name, month]
        ranks = [
            rank for rank, value in enumerate(minutes, start=1) if value == estimate
        ]
        assert count == len(minutes)
        assert (
            min(abs(rank - percentile * count / 100) for rank in ranks)
            <= count / 100 + 1
        )
