"""KPI distribution reports. Inputs named ``values`` are the output of ``kpi_values`` for any fact table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from netclock.functions.time import month_start
from netclock.operators.quantiles import add_cumulative_counts, percentile, count_values
from netclock.operators.salting import Lookup
from netclock.session import pin
from netclock.sources.schemas import DIMENSION_COLUMNS

_MONTHLY_GROUP_KEYS = ("kpi_name", "end_month")


def join_process_dimensions(df: DataFrame, registry: DataFrame) -> DataFrame:
    """Join site, product and channel onto a DataFrame with few rows per process. Unregistered processes get nulls."""
    return df.join(
        registry.select("process_id", *DIMENSION_COLUMNS), "process_id", "left"
    )


def compute_monthly_summary(values: DataFrame) -> DataFrame:
    """Compute the count, mean, exact median and 90th percentile, and maximum per KPI and span end month."""
    value_counts = add_cumulative_counts(
        count_values(values, ["kpi_name", _end_month()]), _MONTHLY_GROUP_KEYS
    )
    return value_counts.groupBy(*_MONTHLY_GROUP_KEYS).agg(
        F.sum("frequency").alias("span_count"),
        F.expr("sum(net_minutes * frequency) / sum(frequency) as mean_minutes"),
        percentile(50).alias("p50_minutes"),
        percentile(90).alias("p90_minutes"),
        F.max("net_minutes").alias("max_minutes"),
    )


def compute_approx_percentiles(
    values: DataFrame, levels: Sequence[int] = (50, 90, 95, 99), accuracy: int = 1_000
) -> DataFrame:
    """Estimate percentiles per KPI and month, with a relative rank error of at most ``1 / accuracy``.

    Rows with a null month hold each KPI's overall percentiles.
    """
    percentiles = F.percentile_approx(
        "net_minutes", [level / 100 for level in levels], accuracy
    )
    return (
        values.withColumn("end_month", _end_month())
        .groupingSets([list(_MONTHLY_GROUP_KEYS), ["kpi_name"]], *_MONTHLY_GROUP_KEYS)
        .agg(
            F.count("*").alias("span_count"),
            F.map_from_arrays(F.lit(list(levels)), percentiles).alias("by_level"),
        )
        .select("*", F.explode("by_level").alias("percent_level", "approx_minutes"))
        .select(*_MONTHLY_GROUP_KEYS, "percent_level", "span_count", "approx_minutes")
    )


def build_compliance_cube(values: DataFrame) -> DataFrame:
    """Compute how often each KPI meets its target, for every combination of dimensions and all subtotals.

    ``rolled_up`` is a bitmask of the dimensions a row aggregates over: 4 for site, 2 for product and 1 for channel.
    """
    base_aggregates = values.groupBy("kpi_name", *DIMENSION_COLUMNS).agg(
        F.count("*").alias("spans"),
        F.expr("count_if(net_minutes <= target_minutes) as met"),
        F.sum("net_minutes").alias("minutes"),
    )
    cube = base_aggregates.cube("kpi_name", *DIMENSION_COLUMNS).agg(
        F.grouping_id().cast("int").alias("rolled_up"),
        F.sum("spans").alias("span_count"),
        F.sum("met").alias("met_count"),
        F.expr("sum(met) / sum(spans) as met_share"),
        F.expr("sum(minutes) / sum(spans) as mean_minutes"),
    )
    return cube.filter("kpi_name is not null").selectExpr(
        "kpi_name", "rolled_up", "* except (kpi_name, rolled_up)"
    )


def compute_change_attribution(
    values: DataFrame, segment_keys: Sequence[str] = ("site", "product")
) -> DataFrame:
    """Decompose the month-over-month change in each KPI's mean into mix and rate effects per segment.

    ``mix_minutes`` is due to the change in the segment's share of spans, and ``speed_minutes`` to the change in
    its mean. Across all segments, the two sum to the total change.
    """
    segment_stats = values.groupBy("kpi_name", _end_month(), *segment_keys).agg(
        F.count("*").alias("spans"), F.avg("net_minutes").alias("mean")
    )
    # Emit each row twice: as the current period for its own month, and as the baseline for the next month.
    stack_expr = "stack(2, end_month, 0L, null, spans, mean, add_months(end_month, 1), spans, mean, 0L, null)"
    month_window = "over (partition by kpi_name, end_month)"
    return (
        segment_stats.selectExpr(
            "kpi_name", *segment_keys, f"{stack_expr} as (end_month, n0, m0, n1, m1)"
        )
        .groupBy(*_MONTHLY_GROUP_KEYS, *segment_keys)
        .agg(*[F.max(name).alias(name) for name in ("n0", "m0", "n1", "m1")])
        .selectExpr(
            "*",
            f"try_divide(n0, sum(n0) {month_window}) as w0",
            f"try_divide(n1, sum(n1) {month_window}) as w1",
        )
        .dropna(subset=["w0", "w1"])
        .selectExpr(
            *_MONTHLY_GROUP_KEYS,
            *segment_keys,
            "n0 as previous_count",
            "n1 as span_count",
            "(w1 - w0) * coalesce((m0 + m1) / 2, m0, m1) as mix_minutes",
            "coalesce(m1 - m0, 0) * (w0 + w1) / 2 as speed_minutes",
        )
    )


def compute_rolling_trend(values: DataFrame, window_days: int = 28) -> DataFrame:
    """Compute the count, mean and exact median over a trailing window, per KPI and day on which spans ended.

    Only coarse histogram buckets are replicated across the windows that contain them. These locate the bucket
    holding each median, and exact values are then read from that bucket alone.
    """
    value_counts = count_values(
        values, ["kpi_name", F.to_date("span_end").alias("day")]
    )
    value_counts = pin(
        value_counts.withColumn("band", F.expr("int(4 * ln(1 + net_minutes))"))
    )
    window_keys = ["kpi_name", "end_day"]
    buckets = (
        value_counts.groupBy("kpi_name", "day", "band")
        .agg(
            F.sum("frequency").alias("frequency"),
            F.expr("sum(net_minutes * frequency) as minutes"),
        )
        .withColumn(
            "end_day", F.explode(F.sequence("day", F.date_add("day", window_days - 1)))
        )
        .groupBy(*window_keys, "band")
        .agg(
            F.sum("frequency").alias("frequency"),
            F.sum("minutes").alias("minutes"),
            F.expr("sum(if(day = end_day, frequency, 0)) as on_day"),
        )
    )
    window_stats = (
        add_cumulative_counts(buckets, window_keys, "band")
        .groupBy(*window_keys)
        .agg(
            F.sum("on_day").alias("day_count"),
            F.sum("frequency").alias("period_count"),
            F.expr("sum(minutes) / sum(frequency) as period_mean"),
            percentile(50, "band").alias("band"),
            F.expr("sum(if(up_to * 2 < total, frequency, 0)) as below_band"),
        )
    )
    median_bucket_counts = (
        window_stats.filter("day_count > 0")
        .withColumn(
            "day",
            F.explode(F.sequence(F.date_sub("end_day", window_days - 1), "end_day")),
        )
        .join(value_counts, ["kpi_name", "day", "band"])
        .groupBy(*window_stats.columns, "net_minutes")
        .agg(F.sum("frequency").alias("frequency"))
    )
    return (
        add_cumulative_counts(median_bucket_counts, window_keys)
        .filter("(below_band + up_to) * 2 >= period_count")
        .groupBy(*window_keys, "day_count", "period_count", "period_mean")
        .agg(F.min("net_minutes").alias("period_median"))
    )


def get_slowest_processes(values: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` slowest processes per KPI and month. Each task applies the limit before the shuffle."""
    slowest_first = Window.partitionBy(*_MONTHLY_GROUP_KEYS).orderBy(
        F.desc("net_minutes"), "process_id"
    )
    return (
        values.withColumn("end_month", _end_month())
        .select(
            *_MONTHLY_GROUP_KEYS,
            F.row_number().over(slowest_first).alias("rank_no"),
            "process_id",
            "net_minutes",
        )
        .filter(F.col("rank_no") <= top_n)
    )


def find_outliers(values: DataFrame, iqr_multiplier: int = 3) -> DataFrame:
    """Return the values more than ``iqr_multiplier`` interquartile ranges above Q3 for their KPI and product."""
    group_keys = ["kpi_name", "product"]
    values = pin(values.select("process_id", *group_keys, "net_minutes"))
    quartiles = (
        add_cumulative_counts(count_values(values, group_keys), group_keys)
        .groupBy(*group_keys)
        .agg(percentile(25).alias("q1_minutes"), percentile(75).alias("q3_minutes"))
    )
    upper_fence = f"q3_minutes + {iqr_multiplier} * bigint(q3_minutes - q1_minutes)"
    return (
        Lookup(quartiles, group_keys)
        .join(values)
        .filter(f"net_minutes > {upper_fence}")
    )


def compute_survival_curve(values: DataFrame) -> DataFrame:
    """Compute the Kaplan-Meier estimate of the share of spans still open after each duration.

    Expects the output of ``kpi_values_as_of``. Open spans are right-censored: they count as at risk for their
    duration so far, which avoids a bias toward fast spans.
    """
    duration_window = Window.partitionBy("kpi_name").orderBy("net_minutes")
    value_counts = values.groupBy("kpi_name", "net_minutes").agg(
        F.count("*").alias("frequency"), F.count("span_end").alias("completed")
    )
    return (
        add_cumulative_counts(value_counts, ["kpi_name"])
        .filter("completed > 0")
        .selectExpr(
            "kpi_name",
            "net_minutes",
            "total - up_to + frequency as at_risk",
            "completed",
        )
        .withColumn(
            "open_share",
            F.product(F.expr("1 - completed / at_risk")).over(duration_window),
        )
    )


def _end_month() -> Column:
    return month_start("span_end").alias("end_month")
