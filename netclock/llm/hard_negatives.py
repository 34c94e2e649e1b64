"""Hard negative mining for contrastive training: find rows with other labels that score close to an anchor's positives.

Each positive defines a score window below its own score, and an anchor's windows overlap. Their upper bounds split the
score range into disjoint slots, so a row is a candidate in one slot rather than in every window. Each task keeps the
top k per slot. The top k under a bound are those of its slot followed by the top k under the next lower bound, so a
single merge from the lowest slot upwards resolves all windows.

The search is exact: every anchor block is scored against every row block, first for positives and then for negatives.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from netclock.functions.sql import as_column
from netclock.llm.batches import distribute_package
from netclock.llm.expressions import column
from netclock.session import pin, get_shuffle_partitions

_SCORES_PER_BATCH = 1 << 20
_INT64_MAX = np.iinfo(np.int64).max
_MIN_SCORE = -_INT64_MAX - 1

# Maps (anchors, scores against a block, same-label mask) to the anchor index, row index and slot of each candidate.
_SlotAssigner = Callable[
    [pa.Table, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]
]


def mine_hard_negatives(
    df: DataFrame,
    is_anchor: Column | str,
    *,
    positives: int = 5,
    negatives: int = 5,
    percents: tuple[int, int] = (80, 100),
    scale: int = 256,
    block_values: int = 1 << 22,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> DataFrame:
    """Return the hard negatives for each anchor and positive pair.

    The output columns are ``anchor_id``, ``positive_id``, ``rank`` (1-based), ``negative_id``, ``positive_score`` and
    ``negative_score``.

    Anchors are the rows that satisfy ``is_anchor``. Each component x is quantized to ``floor(scale * x)``, and a row's
    score is its inner product with the anchor. An anchor's ``positives`` are the top-scoring other rows with the same
    label. Each positive gets up to ``negatives`` top-scoring rows with other labels whose scores lie between the two
    ``percents`` of its own score, inclusive. Ties are broken by the smaller id. ``block_values`` is the number of
    vector components per block and does not affect the result.

    Rows with a null id, label or vector, or with a null or non-finite component, are dropped. Rows are deduplicated by
    id, keeping the first by label and vector. Short vectors are zero-padded, and values that overflow 64 bits are
    clamped. Other columns are ignored, and empty input produces empty output.
    """
    if (
        min(positives, negatives, block_values) < 1
        or not 0 <= percents[0] <= percents[1] <= 100
    ):
        raise ValueError(
            "All counts must be positive, and the percents must rise from at least 0 to at most 100."
        )
    distribute_package(df.sparkSession)
    vector = column(vector_col).cast("array<double>")
    is_finite = F.forall(vector, lambda x: F.abs(x) < math.inf)
    point = F.struct(
        column(label_col).alias("label"),
        F.transform(vector, lambda x: F.floor(x * scale)).alias("vector"),
        as_column(is_anchor).alias("is_anchor"),
    )
    valid_df = df.where(
        column(id_col).isNotNull() & column(label_col).isNotNull() & is_finite
    )
    grouped_by_id = valid_df.select(
        column(id_col).alias("id"), point.alias("point")
    ).groupBy("id")
    points = pin(
        grouped_by_id.agg(F.min("point").alias("point")).select("id", "point.*")
    )

    cross_join = _BlockCrossJoin.of(points, block_values)
    anchors = points.where("is_anchor").drop("is_anchor")
    positives_df = cross_join.best_per_slot(
        anchors, partial(_assign_positive_slots, wanted=positives), positives
    )
    anchors = pin(anchors.join(_build_score_windows(positives_df, percents), "id"))
    return _select_window_negatives(
        anchors,
        cross_join.best_per_slot(anchors, _assign_negative_slots, negatives),
        negatives,
    )


@dataclass(frozen=True)
class _BlockCrossJoin:
    """Cross join of anchors and points, with one tile per pair of blocks. Ids are unique, so blocks are not skewed."""

    points: DataFrame
    width: int
    anchor_blocks: int
    point_blocks: int

    @classmethod
    def of(cls, points: DataFrame, block_values: int) -> _BlockCrossJoin:
        stats = points.selectExpr(
            "count(*)", "count_if(is_anchor)", "max(size(vector))"
        ).first()
        point_count, anchor_count, width = (stat or 1 for stat in stats)
        rows_per_block = max(1, block_values // width)
        anchor_blocks = math.ceil(anchor_count / rows_per_block)
        num_partitions = get_shuffle_partitions(points.sparkSession)
        return cls(
            points,
            width,
            anchor_blocks,
            math.ceil(
                max(point_count / rows_per_block, num_partitions / anchor_blocks)
            ),
        )

    def best_per_slot(
        self, anchors: DataFrame, assign_slots: _SlotAssigner, k: int
    ) -> DataFrame:
        """Return the top ``k`` candidates per ``anchor_id`` and ``slot``: ``id``, ``score`` and rank (``place``)."""
        schema = self.points.selectExpr(
            "id as anchor_id", "0L as slot", "id", "0L as score"
        ).schema.toNullable()
        arrow_schema = to_arrow_schema(schema)
        width = self.width

        def score_tile(anchor_block: pa.Table, point_block: pa.Table) -> pa.Table:
            top_k_tables = _top_k_per_slot(
                anchor_block, point_block.sort_by("id"), width, assign_slots, k
            )
            return pa.concat_tables([arrow_schema.empty_table(), *top_k_tables])

        anchor_tiles = self._in_tiles(
            anchors,
            "anchor_block",
            self.anchor_blocks,
            "point_block",
            self.point_blocks,
        )
        point_tiles = self._in_tiles(
            self.points,
            "point_block",
            self.point_blocks,
            "anchor_block",
            self.anchor_blocks,
        )
        top_k_df = anchor_tiles.cogroup(point_tiles).applyInArrow(score_tile, schema)
        # A slot may receive candidates from every tile, so merge them in two stages: salted, then unsalted.
        for salt in (
            [F.pmod(F.xxhash64("id"), F.lit(math.isqrt(self.point_blocks)))],
            [],
        ):
            rank = F.row_number().over(
                Window.partitionBy("anchor_id", "slot", *salt).orderBy(
                    F.desc("score"), "id"
                )
            )
            top_k_df = top_k_df.withColumn("place", rank).where(F.col("place") <= k)
        return top_k_df

    @staticmethod
    def _in_tiles(
        df: DataFrame,
        block_col: str,
        num_blocks: int,
        other_block_col: str,
        num_other_blocks: int,
    ) -> GroupedData:
        blocked_df = df.withColumn(
            block_col, F.pmod(F.xxhash64("id"), F.lit(num_blocks)).cast("int")
        )
        tiled_df = blocked_df.withColumn(
            other_block_col,
            F.explode(F.sequence(F.lit(0), F.lit(num_other_blocks - 1))),
        )
        # Re-alias the columns to avoid ambiguous references between the two sides of the cogroup.
        return tiled_df.toDF(*tiled_df.columns).groupBy("anchor_block", "point_block")


def _build_score_windows(positives: DataFrame, percents: tuple[int, int]) -> DataFrame:
    """Collect each anchor's positives into ``windows``, best first, with ``lower`` and ``upper`` score bounds."""
    lower, upper = (
        F.col("score").cast("decimal(19, 0)") * percent / 100 for percent in percents
    )
    bounds = F.ceil(lower).cast("long").alias("lower"), F.floor(upper).cast(
        "long"
    ).alias("upper")
    windows = F.sort_array(
        F.collect_list(F.struct("place", "id", "score", *bounds))
    ).alias("windows")
    return (
        positives.groupBy("anchor_id").agg(windows).withColumnRenamed("anchor_id", "id")
    )


def _select_window_negatives(
    anchors: DataFrame, candidates: DataFrame, k: int
) -> DataFrame:
    def merge_slot(acc: Column, slot: Column) -> Column:
        slot_candidates = F.filter("kept", lambda candidate: candidate["slot"] == slot)
        return F.concat(F.array(F.slice(F.concat(slot_candidates, acc[0]), 1, k)), acc)

    sorted_candidates = F.sort_array(
        F.collect_list(F.struct("slot", "place", "id", "score"))
    ).alias("kept")
    reversed_slots = F.sequence(F.size("windows") - 1, F.lit(0))
    suffix_top_k = F.aggregate(
        reversed_slots, F.array(F.slice("kept", 1, 0)), merge_slot
    )
    in_window = F.filter(
        F.get("suffixes", "slot"),
        lambda candidate: candidate["score"] >= F.col("positive.lower"),
    )
    return (
        candidates.groupBy("anchor_id")
        .agg(sorted_candidates)
        .join(anchors.selectExpr("id as anchor_id", "windows"), "anchor_id")
        .withColumn("suffixes", suffix_top_k)
        .select(
            "anchor_id", "suffixes", F.posexplode("windows").alias("slot", "positive")
        )
        .select(
            "anchor_id", "positive", F.posexplode(in_window).alias("before", "negative")
        )
        .selectExpr(
            "anchor_id",
            "positive.id as positive_id",
            "before + 1 as rank",
            "negative.id as negative_id",
            "positive.score as positive_score",
            "negative.score as negative_score",
        )
    )


def _top_k_per_slot(
    anchors: pa.Table, block: pa.Table, width: int, assign_slots: _SlotAssigner, k: int
) -> Iterator[pa.Table]:
    """Yield the top ``k`` rows of ``block`` for each anchor and slot. The block must be sorted by id."""
    if not len(anchors) or not len(block):
        return
    left, right = (
        _to_padded_matrix(table["vector"], width, 0) for table in (anchors, block)
    )
    # Float64 multiplication is fast, and exact up to 53 bits. Beyond that, fall back to Python integers.
    score_bound = width * math.prod(
        max(int(matrix.max()), -int(matrix.min())) for matrix in (left, right)
    )
    left, right = (
        matrix.astype(float if score_bound < 2**53 else object)
        for matrix in (left, right)
    )
    labels = block["label"].unique()
    anchor_labels, row_labels = (
        pc.index_in(table["label"], labels).fill_null(-1).to_numpy()
        for table in (anchors, block)
    )
    self_row_idx = pc.index_in(anchors["id"], block["id"]).fill_null(-1).to_numpy()

    batch_size = math.ceil(_SCORES_PER_BATCH / len(block))
    for batch in (
        slice(start, start + batch_size) for start in range(0, len(anchors), batch_size)
    ):
        scores = np.clip(left[batch] @ right.T, -_INT64_MAX, _INT64_MAX).astype(
            np.int64
        )
        candidates = np.stack(
            assign_slots(
                anchors[batch], scores, anchor_labels[batch, None] == row_labels
            )
        )
        anchor_idx, row_idx, slot = candidates = candidates[
            :, candidates[1] != self_row_idx[batch][candidates[0]]
        ]
        anchor_idx, row_idx, slot = candidates = candidates[
            :, np.lexsort((row_idx, -scores[anchor_idx, row_idx], slot, anchor_idx))
        ]
        is_top_k = np.ones(len(row_idx), bool)
        is_top_k[k:] = (anchor_idx[k:] != anchor_idx[:-k]) | (slot[k:] != slot[:-k])
        anchor_idx, row_idx, slot = candidates[:, is_top_k]
        anchor_ids = anchors["id"][batch].take(anchor_idx)
        ids = block["id"].take(row_idx)
        yield pa.table(
            {
                "anchor_id": anchor_ids,
                "slot": slot,
                "id": ids,
                "score": scores[anchor_idx, row_idx],
            }
        )


def _assign_positive_slots(
    anchors: pa.Table, scores: np.ndarray, agrees: np.ndarray, wanted: int
) -> tuple:
    """Assign slot 0 to same-label rows that may rank in the top ``wanted`` once the anchor itself is excluded."""
    kth = max(0, scores.shape[1] - wanted - 1)
    threshold = np.partition(np.where(agrees, scores, _MIN_SCORE), kth)[:, [kth]]
    anchor_idx, row_idx = np.nonzero(agrees & (scores >= threshold))
    return anchor_idx, row_idx, np.zeros_like(row_idx)


def _assign_negative_slots(
    anchors: pa.Table, scores: np.ndarray, agrees: np.ndarray
) -> tuple:
    """Assign each different-label row within any window to the slot of the lowest upper bound at or above its score."""
    windows = anchors["windows"].combine_chunks()
    max_windows = pc.max(windows.value_lengths()).as_py()
    lowers, uppers = (
        _to_padded_matrix(windows, max_windows, *args)
        for args in ((_INT64_MAX, "lower"), (_MIN_SCORE, "upper"))
    )
    anchor_idx, row_idx = np.nonzero(
        ~agrees
        & (scores <= uppers[:, :1])
        & (scores >= lowers.min(axis=1, keepdims=True))
    )
    candidate_scores = scores[anchor_idx, row_idx]
    slot = sum(upper[anchor_idx] >= candidate_scores for upper in uppers.T) - 1
    in_window = candidate_scores >= lowers[anchor_idx, slot]
    return anchor_idx[in_window], row_idx[in_window], slot[in_window]


def _to_padded_matrix(
    lists: pa.Array, width: int, fill_value: int, field: str | None = None
) -> np.ndarray:
    """Convert lists of integers, or of structs with an integer ``field``, to matrix rows padded with ``fill_value``."""
    values = pc.list_flatten(lists)
    matrix = np.full((len(lists), width), fill_value, np.int64)
    has_value = np.arange(width) < pc.list_value_length(lists).to_numpy()[:, None]
    matrix[has_value] = (values.field(field) if field else values).to_numpy()
    return matrix
