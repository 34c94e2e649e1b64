"""Pack examples into training sequences using vector bin packing with the dot-product heuristic.

Each chunk of an example consumes capacity in three dimensions: tokens, segments (one per chunk) and loss tokens
(tokens that contribute to the loss). A sequence is filled greedily with the chunk whose demand vector has the largest
dot product with the remaining capacity (Panigrahy, Talwar, Uyeda and Wieder, "Heuristics for Vector Bin Packing",
2011).

Any examples can share a sequence, so each task packs its own partition, one bounded pool at a time, with no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from itertools import chain
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_type

from netclock.llm.batches import distribute_package
from netclock.llm.expressions import column, text_of
from netclock.llm.tokenizing import encoder_for, read_tokenizer_json

_SEQUENCES_PER_PARTITION = 1 << 32
_PIECES_PER_BATCH = 256
# Smaller than the default word cache because each worker also holds a pool of chunks in memory.
_WORD_CACHE_SIZE = 250_000
_INTEGER_COLUMNS = (
    "start",
    "length",
    "doc_tokens",
    "sequence_id",
    "offset",
    "loss_tokens",
)


@dataclass(frozen=True)
class SequenceLimits:
    """Capacity limits for one sequence. By default, all of its tokens may contribute to the loss."""

    tokens: int = 2048
    segments: int = 64
    loss_tokens: int | None = None

    def __post_init__(self) -> None:
        if min(self.vector) < 1:
            raise ValueError("Every limit of a sequence must be at least 1.")

    @property
    def vector(self) -> tuple[int, int, int]:
        """The capacity vector, in the same order as ``ExampleChunk.needs``."""
        return (
            self.tokens,
            self.segments,
            self.tokens if self.loss_tokens is None else self.loss_tokens,
        )


@dataclass(frozen=True, slots=True)
class ExampleChunk:
    """A contiguous slice of an example's token ids. The example's first ``prompt_tokens`` ids are loss-masked."""

    doc_id: Any
    doc_tokens: int
    prompt_tokens: int
    start: int
    ids: np.ndarray

    @property
    def loss_tokens(self) -> int:
        """The number of trailing tokens in this chunk that contribute to the loss."""
        return min(
            len(self.ids), max(0, self.start + len(self.ids) - self.prompt_tokens)
        )

    @property
    def needs(self) -> tuple[int, int, int]:
        """The demand vector: the tokens, segments and loss tokens this chunk consumes."""
        return len(self.ids), 1, self.loss_tokens

    def cut(self, capacity: Iterable[int]) -> tuple[ExampleChunk, ExampleChunk]:
        """Split the chunk into the longest prefix that fits in ``capacity`` and the remainder."""
        tokens, _, loss_tokens = capacity
        split = int(
            min(len(self.ids), tokens, len(self.ids) - self.loss_tokens + loss_tokens)
        )
        return replace(self, ids=self.ids[:split]), replace(
            self, start=self.start + split, ids=self.ids[split:]
        )


def pack_examples(
    examples: DataFrame,
    tokenizer_path: str,
    end_id: int,
    limits: SequenceLimits = SequenceLimits(),
    *,
    max_padding: int | None = None,
    pool_size: int = 4096,
    id_col: str = "doc_id",
    text_col: str = "text",
    prompt_col: str | None = None,
) -> DataFrame:
    """Tokenize examples and pack them into sequences, returning one row per chunk.

    Each row has ``doc_id``, the chunk's ``start`` and ``length`` within an example of ``doc_tokens`` tokens, its
    ``sequence_id`` and ``offset`` in that sequence, ``loss_tokens``, and ``ids`` as little-endian uint32 values.

    An example consists of its prompt (excluded from the loss), its text and ``end_id``. The last ``loss_tokens``
    tokens of a chunk contribute to the loss. Every token belongs to exactly one chunk. An example is split only if it
    exceeds the sequence limits or, when ``max_padding`` is set, to fill a sequence that would need more padding.

    Null texts and prompts are treated as empty, null ids are passed through, duplicate rows are packed separately,
    and other columns are ignored. Empty input produces empty output. Ties between chunks go to the lowest document id.
    Which examples share a sequence depends on the input partitioning, and each partition ends with one partially
    filled sequence.
    """
    if pool_size < 1 or (max_padding or 0) < 0:
        raise ValueError(
            "pool_size must be positive and max_padding must not be negative."
        )
    distribute_package(examples.sparkSession)
    tokenizer_json = read_tokenizer_json(tokenizer_path)
    prompt = text_of(prompt_col) if prompt_col else F.lit("")
    rows = examples.select(
        column(id_col).alias("doc_id"),
        prompt.alias("prompt"),
        text_of(text_col).alias("text"),
    )
    id_field = ("doc_id", to_arrow_type(rows.schema["doc_id"].dataType))
    schema = pa.schema(
        [
            id_field,
            *[(name, pa.int64()) for name in _INTEGER_COLUMNS],
            ("ids", pa.binary()),
        ]
    )

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[ExampleChunk]:
        encoder = encoder_for(tokenizer_json, _WORD_CACHE_SIZE)
        end_ids = np.array([end_id], np.uint32)
        for batch in batches:
            encoded = zip(
                batch["doc_id"].to_pylist(),
                encoder.encode(batch["prompt"]),
                encoder.encode(batch["text"]),
            )
            for doc_id, prompt_ids, text_ids in encoded:
                ids = np.concatenate([prompt_ids, text_ids, end_ids], dtype="<u4")
                yield ExampleChunk(doc_id, len(ids), len(prompt_ids), 0, ids)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for first in batches:
            sequences = pack_pieces(
                tokenize(chain([first], batches)), limits, max_padding, pool_size
            )
            yield from _to_record_batches(
                sequences,
                first["partition"][0].as_py() * _SEQUENCES_PER_PARTITION,
                schema,
            )

    # Sort so that a retried task produces the same sequences, even if its input comes from a shuffle.
    sorted_rows = rows.sortWithinPartitions(*rows.columns).withColumn(
        "partition", F.spark_partition_id()
    )
    return sorted_rows.mapInArrow(pack_partition, from_arrow_schema(schema))


def assemble_sequences(chunks: DataFrame, pad_id: int, length: int = 2048) -> DataFrame:
    """Assemble the output of ``pack_examples`` into one row per ``sequence_id``, with ``ids`` padded to ``length``,
    ``segment_lengths`` for resetting attention, and ``loss_mask``.

    The job fails if a sequence is longer than ``length``. Chunks are deduplicated, chunks with a null in a required
    column are dropped, and other columns are ignored. Empty input produces empty output.
    """
    parts = F.col("parts")
    required_cols = ("sequence_id", "offset", "length", "loss_tokens", "ids")
    remaining = length - F.aggregate(
        parts["length"], F.lit(0), lambda acc, x: acc + x.cast("int")
    )
    padding = F.when(remaining >= 0, remaining).otherwise(
        F.raise_error(f"A sequence has more than {length} tokens.")
    )
    token_ids = F.aggregate(
        parts["ids"], F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    masks = F.transform(
        parts,
        lambda part: F.concat(
            F.array_repeat(
                F.lit(False), (part["length"] - part["loss_tokens"]).cast("int")
            ),
            F.array_repeat(F.lit(True), part["loss_tokens"].cast("int")),
        ),
    )
    return (
        chunks.dropna(subset=required_cols)
        .groupBy("sequence_id")
        .agg(
            F.array_distinct(
                F.sort_array(F.collect_list(F.struct(*required_cols[1:])))
            ).alias("parts")
        )
        .select(
            "sequence_id",
            F.concat(
                token_ids,
                F.unhex(F.repeat(F.lit(pad_id.to_bytes(4, "little").hex()), padding)),
            ).alias("ids"),
            parts["length"].alias("segment_lengths"),
            F.concat(F.flatten(masks), F.array_repeat(F.lit(False), padding)).alias(
                "loss_mask"
            ),
        )
    )


def pack_pieces(
    examples: Iterable[ExampleChunk],
    limits: SequenceLimits,
    max_padding: int | None,
    pool_size: int,
) -> Iterator[list[ExampleChunk]]:
    """Pack a stream of examples into sequences. Each pool's last sequence is carried over and repacked in the next."""
    pool: list[ExampleChunk] = []
    for example in examples:
        chunk, remainder = example.cut(limits.vector)
        while len(chunk.ids):
            if len(chunk.ids) == limits.tokens:
                yield [chunk]
            else:
                pool.append(replace(chunk, ids=chunk.ids.copy()))
            if len(pool) >= pool_size:
                *completed, pool = _pack_pool(pool, limits, max_padding)
                yield from completed
            chunk, remainder = remainder.cut(limits.vector)
    yield from _pack_pool(pool, limits, max_padding)


def _pack_pool(
    pool: list[ExampleChunk], limits: SequenceLimits, max_padding: int | None
) -> Iterator[list[ExampleChunk]]:
    if not pool:
        return
    capacity = np.array(limits.vector, float)
    demands = np.array([chunk.needs for chunk in pool], float).T.copy()
    # Normalize each dimension by its capacity and weight it by the pool's mean demand.
    weights = demands.mean(axis=1) / capacity**3
    pending = np.ones(len(pool), bool)
    while pending.any():
        remaining, sequence = capacity.copy(), []
        while remaining[0] and remaining[1] and pending.any():
            scores = (weights * remaining) @ demands
            fits = pending & (demands[0] <= remaining[0]) & (demands[2] <= remaining[2])
            if fits.any():
                best_idx = np.where(fits, scores, -1).argmax()
                chunk, pending[best_idx] = pool[best_idx], False
            elif (
                max_padding is not None and remaining[0] > max_padding and remaining[2]
            ):
                best_idx = np.where(pending, scores, -1).argmax()
                chunk, pool[best_idx] = pool[best_idx].cut(remaining)
                demands[:, best_idx] = pool[best_idx].needs
            else:
                break
            sequence.append(chunk)
            remaining -= chunk.needs
        yield sequence


def _to_record_batches(
    sequences: Iterable[list[ExampleChunk]], first_id: int, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    rows = []
    for sequence_id, sequence in enumerate(sequences, first_id):
        offset = 0
        for chunk in sequence:
            int_values = (
                chunk.start,
                len(chunk.ids),
                chunk.doc_tokens,
                sequence_id,
                offset,
                chunk.loss_tokens,
            )
            rows.append((chunk.doc_id, *int_values, chunk.ids.tobytes()))
            offset += len(chunk.ids)
        if len(rows) >= _PIECES_PER_BATCH:
            yield pa.record_batch(list(zip(*rows)), schema=schema)
            rows = []
    if rows:
        yield pa.record_batch(list(zip(*rows)), schema=schema)
