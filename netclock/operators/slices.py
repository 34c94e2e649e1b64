"""Skew-aware ordered operations that stay parallel when one process holds much of the data.

A window partitioned by process sends its whole history to one task. ``Slices`` samples a table,
finds the hot keys, and range-partitions their rows at sampled quantiles of the sort order. Windows
and joins then run per key *and slice*, and one small aggregate row per slice carries state across
boundaries. Every other key is a single slice, and without hot keys the query plans are unchanged.

The slice boundaries (``cuts``) only affect partitioning. Results do not depend on where they fall.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from netclock.functions.sql import as_column
from netclock.functions.time import coalesce_zero
from netclock.session import SLICE_ROWS_CONF, TASK_ROWS_CONF, pin, get_int_conf

# Slices grow beyond the configured size rather than exceed this count. It bounds the sample, the
# boundary table and the per-slice aggregates, regardless of the input size.
MAX_CUTS = 1 << 16
SAMPLES_PER_SLICE = 32

_MOST_NAMED_KEYS = 32


def key_hash(keys: Sequence[str]) -> Column:
    """Hash the key columns, including nulls, to a long. Colliding keys only end up partitioned the same way."""
    return F.xxhash64(*keys) if keys else F.lit(0).cast("long")


def sample_per_slice(rows: DataFrame, row_count: int) -> tuple[DataFrame, int] | None:
    """Return a bounded sample and the number of sampled rows per slice, or None if all rows fit in one slice."""
    rows_per_slice = _rows_per_slice(rows.sparkSession, row_count)
    if row_count <= rows_per_slice:
        return None
    stride = min(SAMPLES_PER_SLICE, rows_per_slice)
    return rows.sample(fraction=stride / rows_per_slice, seed=0), stride


@dataclass(frozen=True)
class Slices:
    """Range-partition boundaries for hot keys. Without key columns, the whole table is one ordered group."""

    keys: tuple[str, ...]
    row_count: int
    cuts: DataFrame | None = None
    most_cuts: int = 0
    order_width: int = 0
    piles: DataFrame | None = None
    subgroups: tuple[str, ...] = ()
    # The key values with the most boundaries, as strings. Only set for a single key column.
    largest: tuple[str, ...] = ()
    # Total number of slices across all hot keys.
    cut_slices: int = 0

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        *order: str,
        keys: Sequence[str] = ("process_id",),
        row_count: int | None = None,
    ) -> Slices:
        """Sample boundaries on ``order`` in one narrow scan. Pass ``row_count``, or an upper bound, to skip a count."""
        unsliced = cls(tuple(keys), rows.count() if row_count is None else row_count)
        key_name = (
            (F.col(keys[0]) if len(keys) == 1 else F.lit(None))
            .cast("string")
            .alias("name")
        )
        positions = rows.select(
            key_hash(keys).alias("_key_hash"),
            key_name,
            _position(order).alias("position"),
        )
        sample_result = sample_per_slice(positions, unsliced.row_count)
        if not sample_result:
            return unsliced
        sample, stride = sample_result
        key_window = Window.partitionBy("_key_hash").orderBy("position")
        boundaries_df = (
            sample.withColumn("rank", F.row_number().over(key_window))
            .filter(f"rank % {stride} = 0")
            .withColumn("previous", F.lag("position").over(key_window))
            .groupBy("_key_hash")
            .agg(
                F.expr("sort_array(collect_set(position)) as _cuts"),
                F.expr(
                    "collect_set(if(position = previous, xxhash64(_key_hash, position), null)) as piles"
                ),
                F.min("name").alias("name"),
            )
        )
        collected = boundaries_df.toArrow()
        if not collected.num_rows:
            return unsliced
        # Rebuild from the collected data so that the boundaries cannot change when a lost task is retried.
        literal_df = rows.sparkSession.createDataFrame(collected, boundaries_df.schema)
        boundary_counts = sorted(
            zip(map(len, collected["_cuts"]), collected["name"].to_pylist()),
            key=lambda x: -x[0],
        )
        return replace(
            unsliced,
            cuts=literal_df.select("_key_hash", "_cuts"),
            most_cuts=boundary_counts[0][0],
            cut_slices=sum(count + 1 for count, _ in boundary_counts),
            largest=tuple(
                name
                for _, name in boundary_counts[:_MOST_NAMED_KEYS]
                if name is not None
            ),
            order_width=len(order),
            piles=(
                literal_df.select(F.explode("piles").alias("_pile"))
                if any(map(len, collected["piles"]))
                else None
            ),
        )

    @property
    def any_cut(self) -> bool:
        """Whether any key has more than one slice."""
        return self.cuts is not None

    @property
    def group(self) -> list[str]:
        """The columns that identify one ordered group."""
        return [*self.keys, *self.subgroups]

    @property
    def partition(self) -> list[str]:
        """The columns that identify one slice of a group."""
        return [*self.group, "slice_no"] if self.any_cut else self.group

    @property
    def uncut(self) -> Slices:
        """A copy with the same grouping and no slice boundaries."""
        return Slices(self.keys, self.row_count, subgroups=self.subgroups)

    @property
    def only_cut(self) -> Slices:
        """A copy whose ``row_count`` is the estimated number of rows that ``of_cut_keys`` returns."""
        estimated_rows = self.cut_slices * _rows_per_slice(
            self.cuts.sparkSession, self.row_count
        )
        return replace(self, row_count=min(self.row_count, estimated_rows))

    def of_cut_keys(self, rows: DataFrame) -> DataFrame:
        """Filter to the rows of hot keys, without a shuffle. Requires at least one hot key."""
        return self._by_cut_keys(rows, "left_semi")

    def of_whole_keys(self, rows: DataFrame) -> DataFrame:
        """Filter out the rows of hot keys, without a shuffle."""
        # Also filter the largest keys by value, so their row groups are skipped instead of read by one task per bucket.
        for key_value in self.largest:
            rows = rows.filter(
                ~F.col(self.keys[0]).cast("string").eqNullSafe(key_value)
            )
        return self._by_cut_keys(rows, "left_anti") if self.any_cut else rows

    def per(self, *columns: str) -> Slices:
        """Return a copy with the same boundaries that also groups by ``columns``."""
        return replace(self, subgroups=columns)

    def window(self, *order: Column | str) -> WindowSpec:
        """Return a window partitioned by slice and sorted by ``order``."""
        return Window.partitionBy(*self.partition).orderBy(*order)

    def assign(self, rows: DataFrame, *order: str) -> DataFrame:
        """Add ``slice_no``, which is non-decreasing in ``order`` within a key, and the hot-key flag ``is_cut``.

        The leading ``order`` columns must match the boundaries' types; ``rows`` need not be the sampled table.
        """
        if not self.any_cut:
            return rows.withColumns({"slice_no": F.lit(0), "is_cut": F.lit(False)})
        rows = self._with_cuts(rows).withColumns(
            {
                "slice_no": F.lit(0),
                "is_cut": F.isnotnull("_cuts"),
                "_position": _position(order[: self.order_width]),
            }
        )
        # Binary search, unrolled so that it stays in whole-stage codegen.
        for bit in reversed(range(self.most_cuts.bit_length())):
            candidate_sql = f"slice_no + {1 << bit}"
            step_sql = f"if(try_element_at(_cuts, {candidate_sql}) <= _position, {candidate_sql}, slice_no)"
            rows = rows.withColumn("slice_no", F.expr(step_sql))
        # The explode is an optimizer barrier. Without it, a join or filter on slice_no would inline each step
        # into the next, and the expression would grow exponentially.
        return rows.drop("_key_hash", "_cuts", "_position").withColumn(
            "slice_no", F.explode(F.array("slice_no"))
        )

    def fold_and_assign(self, rows: DataFrame, *order: str) -> DataFrame:
        """Like ``assign``, for input with duplicates. ``copies`` is the number of input rows each row represents.

        A boundary cannot separate rows with the same sort key, so for sort keys that are frequent in the
        sample, duplicate rows are pre-aggregated before the shuffle.
        """
        default_copies = F.expr("1L as copies")
        if self.piles is None:
            return self.assign(rows.select("*", default_copies), *order)
        is_frequent = F.xxhash64(
            key_hash(self.keys), _position(order[: self.order_width])
        ) == F.col("_pile")
        frequent_df, other_df = (
            rows.join(F.broadcast(self.piles), is_frequent, how)
            for how in ("left_semi", "left_anti")
        )
        return self.assign(
            other_df.select("*", default_copies).union(
                frequent_df.groupBy(*rows.columns).count()
            ),
            *order,
        )

    def shuffle(self, sliced_df: DataFrame) -> DataFrame:
        """Repartition by slice, scaling the partition count so that task size does not grow with the table."""
        spark = sliced_df.sparkSession
        num_tasks = math.ceil(self.row_count / get_int_conf(spark, TASK_ROWS_CONF))
        num_cores = spark.sparkContext.defaultParallelism
        if num_tasks <= 1:
            return sliced_df.repartition(*self.partition)
        # By default, Spark sizes tasks by compressed bytes and never exceeds the session's shuffle partition count.
        return sliced_df.repartition(
            math.ceil(num_tasks / num_cores) * num_cores, *self.partition
        )

    def pin_if_cut(self, rows: DataFrame) -> DataFrame:
        """Materialize an expensive DataFrame if there are hot keys, since ``preceding`` would compute it twice."""
        return pin(rows) if self.any_cut else rows

    def spread(self, lookup_df: DataFrame) -> DataFrame:
        """Replicate each row once per slice of its key, so that a join on ``partition`` is salted."""
        if not self.any_cut:
            return lookup_df
        all_slices = F.expr(
            "explode(sequence(0, coalesce(array_size(_cuts), 0))) as slice_no"
        )
        return self._with_cuts(lookup_df).select(*lookup_df.columns, all_slices)

    def preceding(
        self,
        sliced_df: DataFrame,
        order: Sequence[str],
        *,
        sums: Mapping[str, Column | str] | None = None,
        maxima: Mapping[str, Column | str] | None = None,
        sizes_tasks: bool = False,
    ) -> DataFrame:
        """Add running ``sums`` and ``maxima`` over the preceding rows of each group, excluding the current row.

        On a group's first row, sums are 0 and maxima are null. ``order`` must be consistent with the order
        passed to ``assign``. If there are hot keys, the input is scanned twice. With ``sizes_tasks`` it is
        repartitioned by ``shuffle``, so that the number of rows each task sorts does not grow with the table.
        """
        sums, maxima = sums or {}, maxima or {}
        agg_exprs = {name: F.sum(as_column(value)) for name, value in sums.items()}
        agg_exprs |= {name: F.max(as_column(value)) for name, value in maxima.items()}
        preceding_rows = self.window(*order).rowsBetween(Window.unboundedPreceding, -1)
        within_slice = {
            name: agg_expr.over(preceding_rows) for name, agg_expr in agg_exprs.items()
        }
        partitioned_df = self.shuffle(sliced_df) if sizes_tasks else sliced_df
        within_slice = partitioned_df.withColumns(
            within_slice | {name: coalesce_zero(within_slice[name]) for name in sums}
        )
        if not self.any_cut:
            return within_slice

        slice_key = F.struct(*self.partition)
        preceding_slices = (
            Window.partitionBy(*self.group)
            .orderBy("slice_no")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        carryover_df = (
            sliced_df.filter("is_cut")
            .groupBy(*self.partition)
            .agg(*[agg_expr.alias(name) for name, agg_expr in agg_exprs.items()])
            .select(
                slice_key.alias("_slice"),
                *[
                    F.sum(name).over(preceding_slices).alias(f"_carried_{name}")
                    for name in sums
                ],
                *[
                    F.max(name).over(preceding_slices).alias(f"_carried_{name}")
                    for name in maxima
                ],
            )
        )
        return within_slice.join(
            F.broadcast(carryover_df), slice_key == F.col("_slice"), "left"
        ).selectExpr(
            *[f"`{column}`" for column in sliced_df.columns],
            *[f"{name} + coalesce(_carried_{name}, 0) as {name}" for name in sums],
            *[f"greatest({name}, _carried_{name}) as {name}" for name in maxima],
        )

    def _by_cut_keys(self, rows: DataFrame, how: str) -> DataFrame:
        return rows.join(
            F.broadcast(self.cuts.select("_key_hash")),
            key_hash(self.keys) == F.col("_key_hash"),
            how,
        )

    def _with_cuts(self, rows: DataFrame) -> DataFrame:
        if not self.keys:
            return rows.withColumn("_cuts", self.cuts.select("_cuts").scalar())
        return rows.join(
            F.broadcast(self.cuts), key_hash(self.keys) == F.col("_key_hash"), "left"
        )


def _rows_per_slice(spark: SparkSession, row_count: int) -> int:
    return max(get_int_conf(spark, SLICE_ROWS_CONF), row_count // MAX_CUTS)


def _position(order: Sequence[str]) -> Column:
    """Combine the ordering columns into a single sort key struct, in which nulls sort first."""
    return F.struct(*[F.col(column).alias(f"by_{i}") for i, column in enumerate(order)])
