"""Random-access token store, with grammar-based compression per shard.

A store is a directory with two Parquet tables:

``shards``
    One row per shard. Document ids ascend in ``(part, shard)`` order. ``doc_ids`` lists the shard's documents,
    ``token_bounds`` holds their token offsets within the partition, and ``symbol_bounds`` their offsets into
    ``symbols``. ``rules``, ``lengths`` and ``symbols`` are the arrays of a ``Grammar``, each stored as four byte
    planes, least significant first.
``parts``
    One row per partition, with its global token offset (``part_start``) and token count (``part_tokens``).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from netclock.llm.batches import sizes_to_offsets, distribute_package
from netclock.llm.expressions import column, text_of
from netclock.llm.grammar import Grammar, compress
from netclock.llm.tokenizing import encoder_for, read_tokenizer_json
from netclock.operators.salting import Lookup
from netclock.sources.folders import HadoopPath

_PLANE_SHIFTS = (0, 8, 16, 24)
_INT64_LIST_TYPE = pa.list_(pa.int64())
_SHARD_SCHEMA = pa.schema(
    [
        *[
            (name, pa.int64())
            for name in ("part", "shard", "first_token", "stop_token", "first_rule")
        ],
        *[
            (name, _INT64_LIST_TYPE)
            for name in ("doc_ids", "token_bounds", "symbol_bounds")
        ],
        *[(name, pa.binary()) for name in ("rules", "lengths", "symbols")],
    ]
)
_DOCUMENT_SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("start", pa.int64()),
        ("n_tokens", pa.int64()),
        ("ids", pa.binary()),
    ]
)

# Rows are 1-2 MB each, so the Parquet writer must check its buffer sizes after every row.
_LARGE_ROW_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
}


def write_tokens(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    *,
    shard_tokens: int = 1 << 19,
    min_uses: int = 4,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> None:
    """Write each document's token ids, followed by ``end_id``, in ascending order of the integer ``id_col``.

    ``path`` must not exist, and is published only once the write completes. A shard is closed after the document
    that brings it to ``shard_tokens`` tokens, so a very long document produces an oversized shard. Null text is
    treated as empty. Null document ids sort first, ties are broken by text hash, and duplicate rows are kept.
    Other columns are ignored, and empty input produces an empty store.
    """
    spark = docs.sparkSession
    target = HadoopPath(docs.sparkSession, path)
    if target.exists():
        raise FileExistsError(f"{target.path} exists already.")
    if min_uses < 2:
        raise ValueError("A rule must be used at least twice.")
    distribute_package(spark)
    tokenizer_json = read_tokenizer_json(tokenizer_path)

    def tokenize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int | None, np.ndarray]]:
        encoder = encoder_for(tokenizer_json)
        end_token = np.array([end_id], np.uint32)
        for batch in batches:
            for doc_id, token_ids in zip(
                batch["doc_id"].to_pylist(), encoder.encode(batch["text"])
            ):
                yield doc_id, np.concatenate([token_ids, end_token])

    def compress_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return _encode_shards(
            TaskContext.get().partitionId(),
            _split_into_shards(tokenize_batches(batches), shard_tokens),
            min_uses,
        )

    # Use the input partition id as the last key, so that even identical rows spread over several partitions.
    sort_cols = ["doc_id", "text_hash", "origin"]
    shards = (
        docs.select(
            column(id_col).cast("long").alias("doc_id"), text_of(text_col).alias("text")
        )
        .withColumns(
            {"text_hash": F.xxhash64("text"), "origin": F.spark_partition_id()}
        )
        .repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .select("doc_id", "text")
        .mapInArrow(compress_partition, from_arrow_schema(_SHARD_SCHEMA))
    )
    with target.publishing() as staging:
        shards.write.options(**_LARGE_ROW_WRITE_OPTIONS).parquet(f"{staging}/shards")
        parts = (
            _read_shards(spark, staging)
            .groupBy("part")
            .agg(F.max("stop_token").alias("part_tokens"))
        )
        part_start = F.sum("part_tokens").over(Window.orderBy("part")) - F.col(
            "part_tokens"
        )
        parts.withColumn("part_start", part_start).write.parquet(f"{staging}/parts")


def read_tokens(
    spark: SparkSession, path: str, start: int = 0, stop: int | None = None
) -> DataFrame:
    """Return one row per stored document: ``doc_id``, ``start`` (its global token offset), ``n_tokens``, and
    ``ids`` as little-endian unsigned 32-bit integers.

    If ``start`` or ``stop`` is given, only tokens in the range ``[start, stop)`` are decoded, and each row
    describes the portion of its document within that range.
    """
    distribute_package(spark)
    stop = np.iinfo(np.int64).max if stop is None else stop
    part_filter = f"part_start < {stop} and part_start + part_tokens > {start}"
    parts = Lookup(
        spark.read.parquet(f"{path}/parts").where(part_filter), ["part"], stored=True
    )
    first_part, last_part = parts.table.agg(F.min("part"), F.max("part")).first()
    shards = parts.join(
        _read_shards(spark, path).where(F.col("part").between(first_part, last_part))
    )

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_index in range(len(batch)):
                yield _decode_shard(
                    batch.slice(row_index, 1).to_pylist()[0], start, stop
                )

    shard_filter = (
        f"part_start + first_token < {stop} and part_start + stop_token > {start}"
    )
    return (
        shards.where(shard_filter)
        .mapInArrow(decode_batches, from_arrow_schema(_DOCUMENT_SCHEMA))
        .where("n_tokens > 0")
    )


def _read_shards(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(from_arrow_schema(_SHARD_SCHEMA)).parquet(f"{path}/shards")


def _split_into_shards(
    documents: Iterable[tuple], shard_tokens: int
) -> Iterator[list[tuple]]:
    shard, token_count = [], 0
    for doc_id, token_ids in documents:
        shard.append((doc_id, token_ids))
        token_count += len(token_ids)
        if token_count >= shard_tokens:
            yield shard
            shard, token_count = [], 0
    if shard:
        yield shard


def _encode_shards(
    partition_id: int, shards: Iterable[list[tuple]], min_uses: int
) -> Iterator[pa.RecordBatch]:
    first_token = 0
    for shard_index, shard in enumerate(shards):
        doc_ids, documents = map(list, zip(*shard))
        grammar, symbol_bounds = compress(documents, min_uses)
        token_bounds = first_token + sizes_to_offsets(
            [len(token_ids) for token_ids in documents]
        )
        arrays = [
            _to_byte_planes(values)
            for values in (grammar.rules, grammar.lengths, grammar.symbols)
        ]
        row = [
            partition_id,
            shard_index,
            first_token,
            token_bounds[-1],
            grammar.first_rule,
            doc_ids,
            token_bounds,
            symbol_bounds,
        ]
        yield pa.record_batch([[value] for value in row + arrays], schema=_SHARD_SCHEMA)
        first_token = token_bounds[-1]


def _decode_shard(shard: dict, start: int, stop: int) -> pa.RecordBatch:
    """Decode a shard's documents, clipped to the global token range ``[start, stop)``."""
    rules, lengths, symbols = (
        _from_byte_planes(shard[name]) for name in ("rules", "lengths", "symbols")
    )
    grammar = Grammar(shard["first_rule"], rules.reshape(-1, 2), lengths, symbols)
    offsets = shard["part_start"] + np.array(shard["token_bounds"])
    start_doc = np.searchsorted(offsets[1:], start, side="right")
    stop_doc = np.searchsorted(offsets[:-1], stop)
    stop_doc = max(start_doc, stop_doc)
    clipped_offsets = np.clip(
        offsets[start_doc : stop_doc + 1], start, max(start, stop)
    )
    doc_symbols = symbols[
        shard["symbol_bounds"][start_doc] : shard["symbol_bounds"][stop_doc]
    ]
    token_ids = grammar.expand(
        doc_symbols,
        clipped_offsets[0] - offsets[start_doc],
        clipped_offsets[-1] - offsets[start_doc],
    )
    doc_bytes = [
        doc_tokens.tobytes()
        for doc_tokens in np.split(token_ids, clipped_offsets[1:] - clipped_offsets[0])[
            :-1
        ]
    ]
    return pa.record_batch(
        [
            shard["doc_ids"][start_doc:stop_doc],
            clipped_offsets[:-1],
            np.diff(clipped_offsets),
            doc_bytes,
        ],
        schema=_DOCUMENT_SCHEMA,
    )


def _to_byte_planes(values: np.ndarray) -> bytes:
    """Split unsigned 32-bit integers into byte planes, so that the mostly zero high bytes compress well."""
    return b"".join(
        (values >> shift).astype(np.uint8).tobytes() for shift in _PLANE_SHIFTS
    )


def _from_byte_planes(content: bytes) -> np.ndarray:
    planes = np.frombuffer(content, np.uint8).reshape(len(_PLANE_SHIFTS), -1)
    return sum(
        plane.astype(np.uint32) << shift for plane, shift in zip(planes, _PLANE_SHIFTS)
    )
