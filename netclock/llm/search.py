"""Exact top-k lexical search with BM25 ranking in integer arithmetic.

The inverted index is partitioned by document into bounded-size shards, which each task builds from its own input.
The text is therefore never shuffled, and posting lists stay short even for frequent terms. Spark aggregates the
corpus statistics and joins each shard's posting lists with a block of queries. Each task finds the per-shard top-k
for its queries using ``intervals.PostingLists``, and those candidates are then ranked across shards.
"""

from __future__ import annotations

import math
import secrets
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema, to_arrow_type

from netclock.llm.batches import (
    sizes_to_offsets,
    get_byte_buffer,
    distribute_package,
    segment_sums,
    slice_by_bytes,
)
from netclock.llm.expressions import column, extract_terms, text_of
from netclock.llm.intervals import DOC_BITS, PostingLists
from netclock.llm.words import split_terms
from netclock.operators.salting import Lookup
from netclock.session import pin
from netclock.sources.schemas import LONG, build_schema

# Sentinel term whose posting list stores each document's length. Its row also holds the shard's ``doc_ids``.
ANY_TERM = ""

_POSTING_DTYPE = np.dtype([("doc", "<u2"), ("count", "<u4")])


@dataclass(frozen=True)
class Bm25Params:
    """BM25 parameters: term frequency saturation (k1, in tenths) and length normalisation (b, in percent)."""

    k1_tenths: int = 8
    b_percent: int = 90

    def __post_init__(self) -> None:
        if self.k1_tenths < 0 or not 0 <= self.b_percent <= 100:
            raise ValueError(
                "k1 must not be negative, and b must lie between 0 and 100 percent."
            )

    def damping(
        self, doc_lengths: np.ndarray, total_docs: int, total_terms: int
    ) -> np.ndarray:
        """Return ``k1 * (1 - b + b * length / avg_length)`` for each document length, in thousandths."""
        relative_lengths = (
            doc_lengths.astype(object) * (self.b_percent * total_docs) // total_terms
        )
        return self.k1_tenths * (
            100 - self.b_percent + relative_lengths.astype(np.int64)
        )


def build_index(
    docs: DataFrame,
    *,
    shard_bytes: int = 16 << 20,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Build an inverted index with one row per ``shard`` and ``term``, holding its ``postings``, document frequency
    (``n_docs``) and total term frequency (``n_uses``).

    Terms are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Each shard covers about
    ``shard_bytes`` of text, which does not affect search results. Write the index to a table to reuse it across
    searches; indexes of additional documents can be appended to that table.

    Texts are not truncated. Null texts and texts with no terms are excluded from the index and its statistics. Every
    other row is a document, including duplicates and rows with null ids. Other columns are ignored, and empty input
    gives an empty index.
    """
    distribute_package(docs.sparkSession)
    # A shard's id is the id of its first row. The random offset avoids collisions between separate builds.
    row_id = F.monotonically_increasing_id() + secrets.randbits(62)
    texts_df = docs.select(
        row_id.alias("row_no"),
        column(id_col).alias("doc_id"),
        text_of(text_col).alias("text"),
    )
    long_fields = [(name, pa.int64()) for name in ("shard", "n_docs", "n_uses")]
    doc_ids_type = pa.list_(to_arrow_type(texts_df.schema["doc_id"].dataType))
    schema = pa.schema(
        [
            *long_fields,
            ("term", pa.string()),
            ("postings", pa.binary()),
            ("doc_ids", doc_ids_type),
        ]
    )

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in (
                batch.slice(offset, 1 << DOC_BITS)
                for offset in range(0, len(batch), 1 << DOC_BITS)
            ):
                for shard_slice in slice_by_bytes(chunk["text"], shard_bytes):
                    yield pa.RecordBatch.from_pydict(
                        _build_shard_index(chunk[shard_slice]), schema
                    )

    return texts_df.mapInArrow(index_partition, from_arrow_schema(schema))


def search(
    index: DataFrame,
    queries: DataFrame,
    top: int = 10,
    bm25_params: Bm25Params = Bm25Params(),
    *,
    block_size: int = 1024,
    id_col: str = "item_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the ``top`` documents per query as ``item_id``, ``rank`` (1-based), ``doc_id`` and ``score``.

    ``index`` is the output of ``build_index``. With N documents, a term with document frequency df has an IDF of
    ``floor(1000 * ln((2N + 2) / (2df + 1)))``. The score is the sum, over the query's distinct terms, of the IDF times
    ``10**9 * tf // (1000 * tf + damping)``. Only positive scores are returned. Ties are broken by ascending id, nulls
    last. Each task processes about ``block_size`` queries at a time, which does not affect the results.

    Rows with the same id, including null, are merged into one query. Queries are not truncated, and null or empty
    queries match nothing. Other columns are ignored. The result is empty if there are no queries or no documents.
    """
    if min(top, block_size) < 1:
        raise ValueError("top and block_size must be positive.")
    distribute_package(index.sparkSession)
    query_key = F.struct(column(id_col).alias("id")).alias("item")
    query_terms_df = pin(
        queries.select(
            query_key, F.explode(extract_terms(text_of(text_col))).alias("term")
        ).distinct()
    )
    lookup_terms_df = query_terms_df.select(
        F.explode(F.array("term", F.lit(ANY_TERM))).alias("term")
    ).distinct()
    postings_df, _ = Lookup(lookup_terms_df, ["term"]).split(
        index.select("shard", "term", "n_docs", "n_uses", "postings", "doc_ids")
    )

    term_stats_df = pin(
        postings_df.groupBy("term").agg(
            F.sum("n_docs").alias("n_docs"), F.sum("n_uses").alias("n_uses")
        )
    )
    total_docs, total_terms = term_stats_df.where(F.col("term") == ANY_TERM).drop(
        "term"
    ).first() or (0, 0)
    idf = F.floor(1000 * F.ln(F.lit(2.0 * total_docs + 2) / (2 * F.col("n_docs") + 1)))
    block_terms_df = _group_queries_into_blocks(query_terms_df, block_size).join(
        term_stats_df.select("term", idf.alias("weight")), "term"
    )

    id_types = (
        query_terms_df.schema["item"].dataType["id"].dataType,
        index.schema["doc_ids"].dataType.elementType,
    )
    schema = build_schema(item_id=id_types[0], doc_id=id_types[1], score=LONG)
    empty_result = to_arrow_schema(schema).empty_table()

    def search_shard(shard: pa.Table) -> pa.Table:
        return (
            _search_shard(shard, top, bm25_params, total_docs, total_terms)
            if len(shard) > 1
            else empty_result
        )

    matched_df = Lookup(block_terms_df, ["term"]).join(
        postings_df.drop("n_docs", "n_uses")
    )
    candidates_df = matched_df.groupBy("shard", "block").applyInArrow(
        search_shard, schema
    )
    rank = F.row_number().over(
        Window.partitionBy("item_id").orderBy(
            F.desc("score"), F.asc_nulls_last("doc_id")
        )
    )
    return candidates_df.select("item_id", rank.alias("rank"), "doc_id", "score").where(
        F.col("rank") <= top
    )


def _group_queries_into_blocks(query_terms_df: DataFrame, block_size: int) -> DataFrame:
    """Hash queries into blocks and collect their ``items`` per ``block`` and ``term``. Every block needs ``ANY_TERM``."""
    block_count = max(
        1, math.ceil(query_terms_df.select("item").distinct().count() / block_size)
    )
    blocked_df = query_terms_df.withColumn(
        "block", F.pmod(F.xxhash64("item"), F.lit(block_count))
    )
    sentinel_df = blocked_df.select("block", F.lit(ANY_TERM).alias("term"))
    block_terms_df = blocked_df.unionByName(sentinel_df, allowMissingColumns=True)
    return block_terms_df.groupBy("block", "term").agg(
        F.collect_list("item").alias("items")
    )


def _build_shard_index(docs: pa.RecordBatch) -> dict:
    """Build the index columns for one shard. Shard-local document ids are assigned in ``doc_id`` order."""
    terms, term_offsets = split_terms(docs["text"])
    encoded_terms = terms.dictionary_encode()
    doc_lengths = np.diff(term_offsets)
    doc_order = pc.sort_indices(docs["doc_id"]).to_numpy()
    doc_order = doc_order[doc_lengths[doc_order] > 0]
    local_ids = np.zeros(len(docs), np.int64)
    local_ids[doc_order] = np.arange(len(doc_order))

    # Posting list 0 is reserved for ANY_TERM.
    term_doc_keys = (
        encoded_terms.indices.to_numpy().astype(np.int64) + 1
    ) << DOC_BITS | np.repeat(local_ids, doc_lengths)
    keys, term_freqs = np.unique(term_doc_keys, return_counts=True)
    keys = np.append(local_ids[doc_order], keys)
    term_freqs = np.append(doc_lengths[doc_order], term_freqs)
    postings = np.rec.fromarrays([keys % (1 << DOC_BITS), term_freqs], _POSTING_DTYPE)
    list_count = len(encoded_terms.dictionary) + 1
    list_offsets = sizes_to_offsets(np.bincount(keys >> DOC_BITS, minlength=list_count))
    buffers = [
        None,
        pa.py_buffer((list_offsets * _POSTING_DTYPE.itemsize).astype(np.int32)),
        pa.py_buffer(postings.tobytes()),
    ]
    doc_id_offsets = np.append(0, np.full(list_count, len(doc_order))).astype(np.int32)
    return {
        "shard": np.full(list_count, docs["row_no"][0].as_py()),
        "n_docs": np.diff(list_offsets),
        "n_uses": segment_sums(term_freqs, list_offsets),
        "term": pa.concat_arrays([pa.array([ANY_TERM]), encoded_terms.dictionary]),
        "postings": pa.Array.from_buffers(pa.binary(), list_count, buffers),
        "doc_ids": pa.ListArray.from_arrays(
            doc_id_offsets, docs["doc_id"].take(doc_order)
        ),
    }


def _search_shard(
    shard: pa.Table,
    top: int,
    bm25_params: Bm25Params,
    total_docs: int,
    total_terms: int,
) -> pa.Table:
    """Return the shard's top documents for each query in ``items`` that matches at least one of its terms."""
    is_sentinel = pc.field("term") == ANY_TERM
    sentinel_row = shard.filter(is_sentinel)
    term_rows = shard.filter(~is_sentinel)
    (length_postings, _), (postings, offsets) = _decode_postings(
        sentinel_row
    ), _decode_postings(term_rows)
    damping = bm25_params.damping(length_postings["count"], total_docs, total_terms)
    term_freqs = postings["count"].astype(np.int64)
    idfs = np.repeat(term_rows["weight"].to_numpy(), np.diff(offsets))
    impacts = idfs * (
        10**9 * term_freqs // (1000 * term_freqs + damping[postings["doc"]])
    )
    posting_lists = PostingLists(postings["doc"], impacts, offsets)

    queries_per_term = term_rows["items"].combine_chunks()
    query_ids = queries_per_term.flatten().field("id").dictionary_encode("encode")
    query_indices = query_ids.indices.to_numpy()
    sorted_terms = queries_per_term.value_parent_indices().to_numpy()[
        np.argsort(query_indices, kind="stable")
    ]
    terms_per_query = (
        sorted_terms[start:stop]
        for start, stop in pairwise(sizes_to_offsets(np.bincount(query_indices)))
    )
    top_docs, scores = zip(
        *[posting_lists.best(term_indices, top) for term_indices in terms_per_query]
    )
    return pa.table(
        {
            "item_id": query_ids.dictionary.take(
                np.repeat(np.arange(len(top_docs)), list(map(len, top_docs)))
            ),
            "doc_id": pc.list_flatten(sentinel_row["doc_ids"]).take(
                np.concatenate(top_docs)
            ),
            "score": np.concatenate(scores),
        }
    )


def _decode_postings(index_rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated postings and the offsets that delimit each posting list."""
    data, byte_offsets = get_byte_buffer(index_rows["postings"].combine_chunks())
    return data.view(_POSTING_DTYPE), byte_offsets // _POSTING_DTYPE.itemsize
