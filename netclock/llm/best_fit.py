"""Pack documents into as few training sequences as possible, without splitting any document that fits in one (Ding
et al., "Fewer Truncations Improve Language Modeling", 2024).

Documents are tokenized without a shuffle. Only the chunk lengths are hash-partitioned into pools of bounded size, so
each pool reflects the length distribution of the corpus. One task packs each pool with ``pack_bin_completion``. The
least-filled sequences of all pools are then pooled and repacked, so partitioning costs almost no packing efficiency.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_type

from netclock.llm.batches import sizes_to_offsets, distribute_package
from netclock.llm.bin_completion import pack_bin_completion
from netclock.llm.expressions import column, columns_except, text_of
from netclock.llm.tokenizing import encoder_for, read_tokenizer_json
from netclock.session import pin

_TOKENS_PER_BATCH = 4 << 20
_PLACEMENT_SCHEMA = (
    "piece_no long, length long, sequence_id long, offset long, is_emptiest boolean"
)


def chunk_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = 4096,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split the tokens into chunks.

    Returns one row per chunk: ``doc_id``, the zero-based ``piece`` index, its ``start`` offset in the document, its
    ``length``, ``loss_tokens`` (equal to ``length``), and ``ids`` as little-endian unsigned 32-bit integers.

    Every chunk except a document's last has ``capacity`` tokens, regardless of text length. Null text is treated as
    empty and yields one chunk containing only ``end_id``. Null IDs are passed through, duplicate rows produce
    duplicate chunks, other columns are ignored, and empty input produces empty output.
    """
    if capacity < 1:
        raise ValueError("A sequence must hold at least one token.")
    distribute_package(docs.sparkSession)
    tokenizer_json = read_tokenizer_json(tokenizer_path)
    texts = docs.select(column(id_col).alias("doc_id"), text_of(text_col).alias("text"))
    key_fields = [
        ("doc_id", to_arrow_type(texts.schema["doc_id"].dataType)),
        ("piece", pa.int32()),
    ]
    schema = pa.schema(
        [
            *key_fields,
            ("start", pa.int64()),
            ("length", pa.int64()),
            ("ids", pa.binary()),
        ]
    )

    def iter_chunks(batch: pa.RecordBatch) -> Iterator[tuple]:
        for doc_id, text_ids in zip(
            batch["doc_id"].to_pylist(),
            encoder_for(tokenizer_json).encode(batch["text"]),
        ):
            token_ids = np.append(text_ids, np.uint32(end_id)).astype("<u4", copy=False)
            for chunk_index, start in enumerate(range(0, len(token_ids), capacity)):
                chunk = token_ids[start : start + capacity]
                yield doc_id, chunk_index, start, len(chunk), chunk.tobytes()

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in batched(
                iter_chunks(batch), math.ceil(_TOKENS_PER_BATCH / capacity)
            ):
                yield pa.record_batch(list(zip(*rows)), schema=schema)

    return texts.mapInArrow(chunk_batches, from_arrow_schema(schema)).withColumn(
        "loss_tokens", F.col("length")
    )


def assign_sequences(
    chunks: DataFrame,
    capacity: int = 4096,
    *,
    pool_size: int = 8192,
    max_steps: int = 500_000,
) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset`` within that sequence, so that the total ``length`` per
    sequence is at most ``capacity``. The result can be passed to ``packing.assemble_sequences``.

    Each pool of about ``pool_size`` chunks is packed optimally unless the search exceeds ``max_steps``, and never
    uses more sequences than best-fit decreasing. Which chunks share a pool depends on the input partitioning.
    All columns are materialized and shuffled once, so drop any that are not needed.

    A chunk whose length is null, below 1 or at least ``capacity`` gets its own sequence. Chunks of equal length are
    assigned in input order, duplicate rows are placed separately, and empty input produces empty output. Existing
    columns with the same names as the output columns are replaced.
    """
    if min(capacity, pool_size) < 1:
        raise ValueError(
            "A sequence must hold at least one token, and a pool at least one piece."
        )
    distribute_package(chunks.sparkSession)
    row = F.struct(*columns_except(chunks, ["sequence_id", "offset"])).alias("row")
    # Materialize so the generated IDs stay stable if a lost task is retried.
    indexed = pin(
        chunks.select(
            F.monotonically_increasing_id().alias("piece_no"),
            F.col("length").cast("long"),
            row,
        )
    )
    is_packable = F.coalesce(F.col("length").between(1, capacity - 1), F.lit(False))
    unpacked = indexed.selectExpr("*", "piece_no as sequence_id", "0L as offset")
    placements = _repack_sequences(
        unpacked.where(is_packable).drop("row"),
        pool_size,
        partial(_pack_pool, capacity, max_steps),
    )
    packed = indexed.where(is_packable).join(placements.hint("merge"), "piece_no")
    output_cols = ["row.*", "sequence_id", "offset"]
    return packed.select(output_cols).union(
        unpacked.where(~is_packable).select(output_cols)
    )


def _repack_sequences(
    placements: DataFrame, pool_size: int, pack: Callable, most_pools: float = math.inf
) -> DataFrame:
    """Hash-partition the sequences into pools, repack each pool, then recurse on each pool's least-filled sequence."""
    pool_count = max(1, math.ceil(placements.count() / pool_size))
    if pool_count > most_pools:
        return placements
    pools = placements.withColumn(
        "pool", F.pmod(F.xxhash64("sequence_id"), F.lit(pool_count))
    ).groupBy("pool")
    packed = pools.applyInArrow(lambda pool: pack(pool), _PLACEMENT_SCHEMA)
    if pool_count == 1:
        return packed
    packed = pin(packed)
    repacked = _repack_sequences(
        packed.where("is_emptiest"), pool_size, pack, most_pools=pool_count / 2
    )
    return packed.where("not is_emptiest").union(repacked)


def _pack_pool(capacity: int, max_steps: int, pool: pa.Table) -> pa.Table:
    """Return a pool's placements in ``_PLACEMENT_SCHEMA``, repacked only if that reduces the sequence count.

    A sequence's ID is the ``piece_no`` of its first chunk.
    """
    pool = pool.sort_by([("length", "ascending"), ("piece_no", "ascending")])
    columns = {
        name: pool[name].to_numpy()
        for name in ("piece_no", "length", "sequence_id", "offset")
    }
    bins = pack_bin_completion(pool["length"].to_pylist(), capacity, max_steps)
    if len(bins) < len(pool["sequence_id"].unique()):
        lengths = np.concatenate(bins)
        bin_sizes = list(map(len, bins))
        chunk_ids = np.empty(len(pool), np.int64)
        chunk_ids[np.argsort(lengths, kind="stable")] = columns["piece_no"]
        bin_starts = np.repeat(sizes_to_offsets(bin_sizes)[:-1], bin_sizes)
        offsets = sizes_to_offsets(lengths)[:-1]
        columns = dict(
            zip(
                columns,
                (
                    chunk_ids,
                    lengths,
                    chunk_ids[bin_starts],
                    offsets - offsets[bin_starts],
                ),
            )
        )
    bin_indices = np.unique(columns["sequence_id"], return_inverse=True)[1]
    return pa.table(
        columns
        | {
            "is_emptiest": bin_indices
            == np.bincount(bin_indices, columns["length"]).argmin()
        }
    )
