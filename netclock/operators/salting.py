"""Skew-aware joins and explodes that stay parallel when a hot key or duplicate rows dominate a table."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netclock.functions.sql import identifier
from netclock.operators.slices import key_hash, sample_per_slice
from netclock.session import (
    BROADCAST_ROWS_CONF,
    SLICE_ROWS_CONF,
    broadcast_limit,
    pin,
    get_int_conf,
    get_shuffle_partitions,
)

_FIELD_BYTES = 8
_MOST_KEYS_PER_WORD = 32
_FEWEST_SALTS = 8
_MOST_SALTED_ROWS = 500_000_000


@dataclass(frozen=True)
class SaltBuckets:
    """The number of salt buckets for each hot key. Unlike slices, salt buckets are unordered."""

    keys: tuple[str, ...]
    row_count: int
    hot: DataFrame | None = None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str] = ("process_id",),
        row_count: int | None = None,
    ) -> SaltBuckets:
        """Allocate each key about one salt bucket per slice of rows, estimated from a bounded sample. Pass
        ``row_count``, or an upper bound on it, to avoid a count."""
        row_count = df.count() if row_count is None else row_count
        sample_result = sample_per_slice(
            df.select(key_hash(keys).alias("_key_hash")), row_count
        )
        if not sample_result:
            return cls(tuple(keys), row_count)
        sample, stride = sample_result
        hot_keys = (
            sample.groupBy("_key_hash")
            .agg(F.expr(f"count(*) div {stride} + 1 as _lanes"))
            .filter("_lanes > 1")
        )
        # Materialize so that the bucket counts cannot change when a lost task is retried.
        hot_keys = pin(hot_keys.coalesce(1))
        return cls(tuple(keys), row_count, None if hot_keys.isEmpty() else hot_keys)

    def assign(self, df: DataFrame) -> DataFrame:
        """Add each row's salt bucket as the ``lane`` column."""
        if self.hot is None:
            return df.withColumn("lane", F.lit(0))
        bucket = F.when(F.isnotnull("_lanes"), F.pmod(_salt(df), "_lanes")).otherwise(0)
        return self._with_lanes(df).select(
            *map(identifier, df.columns), bucket.alias("lane")
        )

    def spread(self, lookup_df: DataFrame) -> DataFrame:
        """Replicate each row once per salt bucket (``lane``) of its key."""
        if self.hot is None:
            return lookup_df.withColumn("lane", F.lit(0))
        all_buckets = F.expr("explode(sequence(0, coalesce(_lanes, 1) - 1)) as lane")
        return self._with_lanes(lookup_df).select(*lookup_df.columns, all_buckets)

    def _with_lanes(self, df: DataFrame) -> DataFrame:
        return df.join(
            F.broadcast(self.hot), key_hash(self.keys) == F.col("_key_hash"), "left"
        )


class Lookup:
    """A lookup table with few rows per key, for joining to DataFrames with potentially skewed keys.

    The table is materialized, unless already ``stored``, and its size is estimated. It is broadcast if it fits the
    session's broadcast threshold; otherwise a shuffle join with salted hot keys is used. Joins are null-safe.
    """

    def __init__(
        self,
        table: DataFrame,
        keys: Sequence[str] = ("process_id",),
        stored: bool = False,
    ):
        self.keys = tuple(keys)
        self.table = table if stored else pin(table)
        row_bytes_sql = " + ".join(
            [
                f"{_FIELD_BYTES}L",
                *[_estimated_bytes_sql(name, dtype) for name, dtype in table.dtypes],
            ]
        )
        self.row_count, size_bytes = self.table.selectExpr(
            "count(*)", f"coalesce(sum({row_bytes_sql}), 0)"
        ).first()
        self.is_small: bool = size_bytes <= broadcast_limit(table.sparkSession)

    @property
    def spares_others(self) -> bool:
        """Whether most unmatched rows skip the shuffle, because this table or its Bloom filter can be broadcast."""
        return self.is_small or self._key_filter is not None

    def join(
        self, df: DataFrame, how: str = "inner", salt_buckets: SaltBuckets | None = None
    ) -> DataFrame:
        """Join with ``df`` on the left. Salting scans it two more times unless ``salt_buckets`` is provided."""
        if self.is_small:
            return join_null_safe(df, F.broadcast(self.table), self.keys, how)
        # Use temporary names so that the caller's columns cannot collide with the join's internal columns.
        temp_names = [
            name if name in self.keys else f"_column_{i}"
            for i, name in enumerate(df.columns)
        ]
        joined = self._shuffled_join(
            df.toDF(*temp_names), how, salt_buckets or SaltBuckets.of(df, self.keys)
        )
        return joined.toDF(*df.columns, *joined.columns[len(temp_names) :])

    def matching(
        self, df: DataFrame, salt_buckets: SaltBuckets | None = None
    ) -> DataFrame:
        """Return the rows whose key is in this table (left semi join)."""
        return self.join(df, "left_semi", salt_buckets)

    def not_matching(
        self, df: DataFrame, salt_buckets: SaltBuckets | None = None
    ) -> DataFrame:
        """Return the rows whose key is not in this table (left anti join)."""
        return self.join(df, "left_anti", salt_buckets)

    def extract(self, df: DataFrame) -> DataFrame:
        """Materialize the ``matching`` rows. Use this when they are a small subset of ``df`` and are reused."""
        candidates, _ = self.split(df)
        return candidates if self.is_small else pin(self.matching(candidates))

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into candidate matches, materialized in one pass without a shuffle, and definite non-matches.

        If this table is too large even for a Bloom filter, every row is a candidate and ``df`` is returned unchanged.
        """
        if self.is_small:
            return pin(self.matching(df)), self.not_matching(df)
        if self._key_filter:
            return pin(self.possible_matches(df)), df.join(
                *self._key_filter, "left_anti"
            )
        return df, df.limit(0)

    def narrow(self, df: DataFrame) -> DataFrame:
        """Return ``matching`` if it needs no shuffle, else ``possible_matches``. A retained key keeps all its rows."""
        return self.matching(df) if self.is_small else self.possible_matches(df)

    def possible_matches(self, df: DataFrame) -> DataFrame:
        """Return the ``matching`` rows plus some false positives, using a Bloom filter on the keys to avoid a shuffle.

        The filter is a table of 64-bit words that stays within the broadcast threshold. If that leaves too
        few bits per key for it to be selective, all rows are returned.
        """
        return df.join(*self._key_filter, "left_semi") if self._key_filter else df

    def mark_possible_matches(self, df: DataFrame, name: str) -> DataFrame:
        """Add a boolean column ``name`` that flags the ``possible_matches``."""
        if not self._key_filter:
            return df.withColumn(name, F.lit(True))
        joined = df.join(*self._key_filter, "left")
        return joined.select(
            *map(identifier, df.columns), F.isnotnull("_word_no").alias(name)
        )

    def _shuffled_join(
        self, df: DataFrame, how: str, salt_buckets: SaltBuckets
    ) -> DataFrame:
        """Run a salted join on possible matches only, then union the other rows back if the join type keeps them."""
        salted = salt_buckets.assign(self.possible_matches(df))
        joined = join_null_safe(
            salted, salt_buckets.spread(self.table), [*self.keys, "lane"], how
        ).drop("lane")
        if how in ("inner", "left_semi") or not self._key_filter:
            return joined
        return joined.unionByName(
            df.join(*self._key_filter, "left_anti"), allowMissingColumns=True
        )

    @cached_property
    def _key_filter(self) -> tuple[DataFrame, Column] | None:
        """The Bloom filter's table of words, and the join condition that tests whether a row's key may be in it."""
        word_count = min(
            self.row_count // 4 + 1,
            broadcast_limit(self.table.sparkSession) // (3 * _FIELD_BYTES),
        )
        if word_count * _MOST_KEYS_PER_WORD <= self.row_count:
            return None
        hash_sql = f"xxhash64({', '.join(self.keys)})"
        word_index = F.expr(f"pmod(shiftright({hash_sql}, 18), {word_count})")
        bitmask = F.expr(
            " | ".join(
                f"shiftleft(1L, int(shiftright({hash_sql}, {shift}) & 63))"
                for shift in (0, 6, 12)
            )
        )
        words = self.table.groupBy(word_index.alias("_word_no")).agg(
            F.bit_or(bitmask).alias("_word")
        )
        # Materialize so that the filter is computed once and reused across joins.
        return F.broadcast(pin(words)), (word_index == F.col("_word_no")) & (
            bitmask.bitwiseAND(F.col("_word")) == bitmask
        )


def is_broadcast(table: DataFrame, max_rows: int) -> bool:
    """Return whether ``join_bounded`` broadcasts a table of at most ``max_rows`` rows."""
    return max_rows <= get_int_conf(table.sparkSession, BROADCAST_ROWS_CONF)


def join_bounded(
    df: DataFrame, table: DataFrame, max_rows: int, on: str | Column, how: str = "inner"
) -> DataFrame:
    """Join a narrow table of at most ``max_rows`` rows, such as one per day, scanning ``df`` only once.

    The table is broadcast if ``max_rows`` allows. Otherwise any key may be hot, including null, so ``df`` is salted
    and the table is replicated once per salt. ``on`` is a shared column name or an equi-join condition.
    """
    if is_broadcast(table, max_rows):
        return df.join(F.broadcast(table), on, how)
    num_salts = max(
        _FEWEST_SALTS,
        min(get_shuffle_partitions(df.sparkSession), _MOST_SALTED_ROWS // max_rows),
    )
    if isinstance(on, str):
        table = table.withColumnRenamed(on, "_table_key")
        on = F.col(on) == F.col("_table_key")
    salted = df.withColumn("_salt", F.pmod(_salt(df), F.lit(num_salts)))
    # Force a sort-merge join, because Spark's size estimate ignores the rows that generators add.
    replicated = table.selectExpr(
        "*", f"explode(sequence(0L, {num_salts - 1})) as _table_salt"
    ).hint("merge")
    joined = salted.join(replicated, on & (F.col("_salt") == F.col("_table_salt")), how)
    return joined.drop("_salt", "_table_salt", "_table_key")


def skewed_left_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Run a null-safe left join in which either side may have hot keys.

    Hot keys on the right are salted, and each left row is replicated for the non-empty salt buckets of its key.
    """
    right = pin(right)
    salt_buckets = SaltBuckets.of(right, keys)
    if salt_buckets.hot is None:
        return Lookup(right, keys, stored=True).join(left, "left")
    salted_right = Lookup(
        salt_buckets.assign(right).withColumnRenamed("lane", "_part"), [*keys, "_part"]
    )
    replicated_left = Lookup(
        salted_right.table.select(*salted_right.keys).distinct(), keys
    ).join(left, "left")
    return salted_right.join(
        pin(replicated_left.repartition(*replicated_left.columns)), "left"
    ).drop("_part")


def explode_range(
    df: DataFrame, first: str, last: str, name: str, longest: int
) -> DataFrame:
    """Explode each row into one row per integer ``name`` from ``first`` to ``last``. Requires ``first <= last``.

    If the ``longest`` possible range is too large for one task, ranges are split into pages and repartitioned first.
    """
    page_size = get_int_conf(df.sparkSession, SLICE_ROWS_CONF)
    if longest <= page_size:
        return df.selectExpr("*", f"explode(sequence({first}, {last})) as {name}")
    pages = df.selectExpr(
        "*", f"explode(sequence({first}, {last}, {page_size})) as _page"
    )
    return pages.repartition(*pages.columns).selectExpr(
        "* except (_page)",
        f"explode(sequence(_page, least(_page + {page_size - 1}, {last}))) as {name}",
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Run an equi-join in which null keys match each other, keeping the left side's key columns."""
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    join_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(key_aliases), join_conditions, how).drop(
        *key_aliases.values()
    )


def _salt(df: DataFrame) -> Column:
    """Hash a row's values and input partition ID, so duplicates get different salts that are stable on task retry."""
    hashable_cols = [
        identifier(name)
        for name, dtype in df.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    return F.xxhash64(F.spark_partition_id(), *hashable_cols)


def _estimated_bytes_sql(name: str, kind: str) -> str:
    """Build SQL that estimates a column's size in bytes per row. Nested values are measured as JSON."""
    if kind not in ("string", "binary") and "<" not in kind:
        return str(_FIELD_BYTES)
    value_sql = f"to_json({identifier(name)})" if "<" in kind else identifier(name)
    return f"{_FIELD_BYTES} + coalesce(octet_length({value_sql}), 0)"
