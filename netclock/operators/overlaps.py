"""Interval overlap join whose cost scales with input and output size rather than the number of pairs per key.

Keys with few periods are joined on the key and compared directly. That would be quadratic for hot keys,
so their periods are ranked by start instead. When two periods overlap, one contains the other's start,
and the starts that a period contains form a contiguous range of ranks. Binning the ranks into small
cells turns the match into an equi-join in which every cell that a period probes holds a match for it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netclock.operators.salting import SaltBuckets, Lookup, explode_range
from netclock.operators.slices import Slices
from netclock.session import (
    SKEW_THRESHOLD_ROWS_CONF,
    SLICE_ROWS_CONF,
    pin,
    get_int_conf,
)

_CELL_RANKS = 32
# Ends sort before starts at equal timestamps, so adjacent periods do not contain each other's start.
_ORDER = ("at", "is_start", "is_left", "tie")


def overlap_join(
    left: DataFrame,
    right: DataFrame,
    left_period: tuple[str, str],
    right_period: tuple[str, str],
    *,
    keys: Sequence[str] = ("process_id",),
    keep_unmatched: bool = False,
) -> DataFrame:
    """Join rows with the same non-null key whose periods overlap, i.e. each starts before the other ends.

    Each period is given as its start and end column names. The two sides must share no columns except the keys.
    Right periods that are empty, reversed or have a null bound never match. With ``keep_unmatched`` this
    is a left outer join. Materialize expensive inputs with ``pin`` first.
    """
    right = right.dropna(subset=list(keys)).filter(
        F.col(right_period[0]) < F.col(right_period[1])
    )
    overlap_condition = F.expr(
        f"{left_period[0]} < {right_period[1]} and {right_period[0]} < {left_period[1]}"
    )

    def join_directly(left: DataFrame, right: DataFrame) -> DataFrame:
        key_aliases = {key: f"_right_{key}" for key in keys}
        join_conditions = [
            *(F.col(key) == F.col(alias) for key, alias in key_aliases.items()),
            overlap_condition,
        ]
        joined = left.join(
            right.withColumnsRenamed(key_aliases),
            join_conditions,
            "left" if keep_unmatched else "inner",
        )
        return joined.drop(*key_aliases.values())

    hot_keys = _find_hot_keys(left, right, keys)
    if not hot_keys.row_count:
        return join_directly(left, right)

    endpoints = _explode_endpoints(
        hot_keys.matching(left), keys, left_period, is_left=True
    ).unionByName(
        _explode_endpoints(hot_keys.matching(right), keys, right_period, is_left=False),
        allowMissingColumns=True,
    )
    # Recheck the overlap: an empty or reversed left period can start inside a right one without overlapping it.
    hot_key_pairs = _join_by_rank(pin(endpoints), keys, keep_unmatched).filter(
        overlap_condition | F.isnull(right_period[0])
    )
    return join_directly(
        hot_keys.not_matching(left), hot_keys.not_matching(right)
    ).unionByName(hot_key_pairs)


def _find_hot_keys(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Lookup:
    """Find keys with too many periods on both sides to compare pairwise, or too many in total for one task."""
    spark = left.sparkSession
    tagged_keys = left.selectExpr(*keys, "true as is_left").union(
        right.selectExpr(*keys, "false as is_left")
    )
    key_counts = tagged_keys.groupBy(*keys).agg(
        F.expr("count_if(is_left) as lefts"), F.expr("count_if(not is_left) as rights")
    )
    is_hot = f"least(lefts, rights) > {get_int_conf(spark, SKEW_THRESHOLD_ROWS_CONF)} or lefts + rights > {get_int_conf(spark, SLICE_ROWS_CONF)}"
    return Lookup(key_counts.filter(is_hot), keys)


def _explode_endpoints(
    df: DataFrame, keys: Sequence[str], period: tuple[str, str], is_left: bool
) -> DataFrame:
    """Explode each period into a start row and an end row, both carrying the non-key columns as a struct."""
    start_col, end_col = period
    return df.select(
        *keys,
        F.struct(*[name for name in df.columns if name not in keys]).alias(
            "left_row" if is_left else "right_row"
        ),
        F.xxhash64(*df.columns).alias("tie"),
        F.lit(is_left).alias("is_left"),
        F.expr(
            f"stack(2, true, {start_col}, {end_col}, false, {end_col}, {start_col}) as (is_start, at, other_bound)"
        ),
    )


def _join_by_rank(
    endpoints: DataFrame, keys: Sequence[str], keep_unmatched: bool
) -> DataFrame:
    """Return the pairs in which one period contains the other's start."""
    slices = Slices.of(endpoints, *_ORDER, keys=keys)
    periods = pin(_rank_periods(endpoints, slices))

    cell_keys = [*keys, "cell_is_left", "cell"]
    candidates = periods.selectExpr(
        *keys,
        "is_left as cell_is_left",
        f"rank div {_CELL_RANKS} as cell",
        "struct(rank, left_row, right_row, copies) as resident",
    )
    probes = explode_range(
        periods.filter("contains_from < contains_to").withColumn(
            "cell_is_left", ~F.col("is_left")
        ),
        f"contains_from div {_CELL_RANKS}",
        f"(contains_to - 1) div {_CELL_RANKS}",
        "cell",
        longest=slices.row_count // _CELL_RANKS,
    )
    # Force a sort-merge join even if the candidates could be broadcast: the shuffle spreads the output across tasks.
    salt_buckets = SaltBuckets.of(probes, cell_keys)
    pairs = (
        salt_buckets.assign(probes)
        .join(salt_buckets.spread(candidates).hint("merge"), [*cell_keys, "lane"])
        .filter("contains_from <= resident.rank and resident.rank < contains_to")
        .selectExpr(
            *keys,
            "coalesce(left_row, resident.left_row) as left_row",
            "coalesce(right_row, resident.right_row) as right_row",
            "copies * resident.copies as copies",
        )
    )
    if keep_unmatched:
        pairs = pairs.union(
            periods.filter("is_left and not has_match").select(pairs.columns)
        )
    with_duplicates = explode_range(
        pairs,
        "1L",
        "copies",
        "copy_no",
        longest=0 if slices.piles is None else slices.row_count,
    )
    return with_duplicates.select(*keys, "left_row.*", "right_row.*")


def _rank_periods(endpoints: DataFrame, slices: Slices) -> DataFrame:
    """Return one row per distinct period with its ``rank`` on its own side and the other side's ranks it contains.

    ``has_match`` is true for a left period if any right period starts before its end and ends after its start.
    """
    running_totals = slices.preceding(
        slices.fold_and_assign(endpoints, *_ORDER),
        _ORDER,
        sums={
            "lefts": "int(is_start and is_left)",
            "rights": "int(is_start and not is_left)",
        },
        maxima={"reach": "if(is_start and not is_left, other_bound, null)"},
    )
    return running_totals.groupBy(*slices.keys, "is_left", "left_row", "right_row").agg(
        F.expr("min(if(is_left, lefts, rights)) filter (where is_start) as rank"),
        F.expr(
            "min(if(is_left, rights, lefts)) filter (where is_start) as contains_from"
        ),
        F.expr(
            "min(if(is_left, rights, lefts)) filter (where not is_start and other_bound < at) as contains_to"
        ),
        F.expr("sum(copies) filter (where is_start) as copies"),
        F.expr("bool_or(not is_start and reach > other_bound) is true as has_match"),
    )
