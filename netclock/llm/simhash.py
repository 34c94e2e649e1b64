"""Near-duplicate detection using SimHash (Charikar, 2002) and covering LSH (Pagh, 2016), which has no false negatives.

Each bit position is assigned a non-zero vector of ``radius + 1`` bits. Each such vector v defines a mask: the
positions whose vectors have an odd dot product with v. The vectors of at most ``radius`` positions cannot span the
space, so some v is orthogonal to all of them. Two fingerprints within the radius therefore match under some mask.

Oversized buckets are split recursively by applying the same scheme to their unmasked bits. Each bucket within the
size limit is searched in a single task, which emits one edge per member rather than one per pair.
"""

from __future__ import annotations

import random
from collections.abc import Iterator
from functools import reduce
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netclock.llm.batches import distribute_package, with_arrow_columns
from netclock.llm.components import find_connected_components
from netclock.llm.expressions import (
    column,
    text_of,
    unique_column_name,
    with_struct_fields,
)
from netclock.operators.salting import SaltBuckets, Lookup
from netclock.session import pin, get_shuffle_partitions

FINGERPRINT_BITS = 64
HASH_SEED = 42
MAX_HAMMING_DISTANCE = 8

_SLICE_BYTES = 4 << 20
_BUCKET_KEY = ("mask", "key")
_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(float)


def with_fingerprint(
    docs: DataFrame, shingle_words: int = 4, text_col: str = "text"
) -> DataFrame:
    """Add ``fingerprint``, a 64-bit SimHash with each bit set if it is set in over half of the shingles' XXH64 hashes.

    A-Z is lowercased and words are split on ASCII whitespace. Shingles are weighted by frequency, and a text with
    fewer than ``shingle_words`` words is a single shingle. Null or blank texts have fingerprint 0. An existing
    ``fingerprint`` column is overwritten.
    """
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word.")

    def compute_fingerprints(texts: pa.Array) -> dict:
        return {
            "fingerprint": [
                _compute_simhash(text, shingle_words)
                for text in texts.cast(pa.binary()).to_pylist()
            ]
        }

    schema = pa.schema([("fingerprint", pa.int64())])
    return with_arrow_columns(
        docs, compute_fingerprints, schema, text_of(text_col), slice_bytes=_SLICE_BYTES
    )


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    radius: int = 4,
    *,
    max_bucket_size: int = 2048,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Cluster near-duplicates, returning ``doc_id``, ``fingerprint`` and ``component_id`` for each input row.

    Fingerprints within Hamming distance ``radius`` are linked, and ``component_id`` is the smallest id in the
    connected component. ``max_bucket_size`` controls task size and does not affect the results.

    Null and blank texts share fingerprint 0 and are linked like any others. Rows with null ids are linked too, and
    ``component_id`` is null only if every id in the component is null. Sharing an id does not link two rows.
    Duplicate rows are preserved, other columns are ignored, and empty input gives empty output.
    """
    texts_df = docs.select(
        column(id_col).alias("doc_id"), column(text_col).alias("text")
    )
    fingerprints_df = pin(with_fingerprint(texts_df, shingle_words).drop("text"))
    distinct_df = pin(
        fingerprints_df.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    edges_df = link_fingerprints(
        distinct_df.select("fingerprint"), radius, max_bucket_size
    )
    roots_df = find_connected_components(edges_df).withColumnRenamed(
        "node", "fingerprint"
    )
    clustered_df = Lookup(roots_df, ["fingerprint"], stored=True).join(
        distinct_df, "left"
    )
    clustered_df = pin(
        clustered_df.withColumn("root", F.coalesce("root", "fingerprint"))
    )
    components_df = Lookup(
        clustered_df.groupBy("root").agg(F.min("first_id").alias("component_id")),
        ["root"],
    ).join(clustered_df)
    component_lookup = Lookup(
        components_df.select("fingerprint", "component_id"), ["fingerprint"]
    )
    return component_lookup.join(fingerprints_df).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    radius: int = 4,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep exactly one unchanged row, the one with the smallest id, per ``find_near_duplicates`` component.

    Null ids sort last. Ties are broken by text hash, and arbitrarily if both id and hash are equal.
    Duplicates are removed with an anti join on id and hash that shuffles little more than the dropped rows.
    """
    doc_id = column(id_col)
    text_hash = F.xxhash64(text_of(text_col))
    row_key = F.struct(
        doc_id.isNull().alias("unnamed"),
        doc_id.alias("id"),
        text_hash.alias("text_hash"),
    )
    key_col = unique_column_name(docs, "_identity")
    keyed_df = with_struct_fields(docs, F.struct(row_key.alias(key_col)))
    components_df = find_near_duplicates(
        keyed_df, shingle_words, radius, id_col=key_col, text_col=text_col
    )
    flagged_df = pin(
        components_df.select(
            F.col("doc_id").alias(key_col), F.expr("doc_id = component_id as is_first")
        )
    )
    duplicate_keys_df = pin(
        flagged_df.groupBy(key_col, "is_first")
        .count()
        .filter("count > 1 or not is_first")
    )
    salt_buckets = SaltBuckets.of(flagged_df, [key_col])
    deduplicated_df = Lookup(
        duplicate_keys_df.select(key_col), [key_col], stored=True
    ).join(keyed_df, "left_anti", salt_buckets)
    tied_keys_lookup = Lookup(
        duplicate_keys_df.filter("is_first").select(key_col), [key_col], stored=True
    )
    if tied_keys_lookup.row_count:
        deduplicated_df = deduplicated_df.union(
            tied_keys_lookup.join(keyed_df, "left_semi", salt_buckets).dropDuplicates(
                [key_col]
            )
        )
    return deduplicated_df.drop(key_col)


def link_fingerprints(
    fingerprints_df: DataFrame, radius: int = 4, max_bucket_size: int = 2048
) -> DataFrame:
    """Return edges (``fingerprint``, ``other``) between distinct fingerprints that give the same connected components
    as linking all pairs within ``radius``."""
    if not 0 <= radius <= MAX_HAMMING_DISTANCE or max_bucket_size < 2**radius:
        raise ValueError(
            f"The radius must lie between 0 and {MAX_HAMMING_DISTANCE}, and buckets must hold 2 ** radius rows."
        )
    distribute_package(fingerprints_df.sparkSession)

    @F.arrow_udf("array<long>")
    def refine_masks(masks: pa.Array) -> pa.Array:
        encoded_masks = masks.dictionary_encode()
        covering_masks = [
            build_covering_masks(radius, mask)
            for mask in encoded_masks.dictionary.to_pylist()
        ]
        return pa.array(covering_masks, pa.list_(pa.int64())).take(
            encoded_masks.indices
        )

    bucket_dfs = []
    # Repartition explicitly: sizing partitions by input bytes would give too few tasks for the exploded rows.
    repartitioned_df = fingerprints_df.repartition(
        get_shuffle_partitions(fingerprints_df.sparkSession), "fingerprint"
    )
    entries_df = repartitioned_df.withColumn(
        "mask", F.explode(F.lit(build_covering_masks(radius)).cast("array<long>"))
    )
    while True:
        candidates_df = _find_candidate_buckets(entries_df)
        buckets = candidates_df.filter(F.col("members") <= max_bucket_size).groupBy(
            *_BUCKET_KEY
        )
        bucket_dfs.append(
            buckets.agg(
                F.sort_array(F.collect_set("fingerprint")).alias("fingerprints")
            )
        )
        oversized_df = candidates_df.filter(F.col("members") > max_bucket_size)
        if not oversized_df.count():
            break
        refined_df = oversized_df.repartition("fingerprint").select(
            "fingerprint", F.explode(refine_masks("mask")).alias("mask")
        )
        # Deduplicate, since different parent masks can produce the same refined mask.
        entries_df = pin(refined_df.distinct())
    # Similar fingerprints collide in many hash tables, often producing identical buckets.
    distinct_buckets_df = (
        reduce(DataFrame.union, bucket_dfs).select("fingerprints").distinct()
    )
    return distinct_buckets_df.mapInArrow(
        lambda batches: _link_bucket_members(batches, radius),
        "fingerprint long, other long",
    )


def build_covering_masks(radius: int, base_mask: int = 0) -> list[int]:
    """Build covering LSH masks as signed longs.

    Any two values that match under ``base_mask`` and differ in at most ``radius`` bits match under at least one mask.
    Each mask is a strict superset of ``base_mask``, provided more than ``radius`` bits are free.
    """
    free_bits = [bit for bit in range(FINGERPRINT_BITS) if not base_mask >> bit & 1]
    vectors = list(range(1, 2 ** (radius + 1)))
    # Put the basis vectors first so that no mask is empty. Shuffling roughly balances the number of bits per mask.
    random.Random(radius).shuffle(vectors)
    vectors.sort(key=lambda vector: vector.bit_count() > 1)
    masks = {
        base_mask
        | sum(
            1 << bit
            for i, bit in enumerate(free_bits)
            if (vectors[i % len(vectors)] & mask_vector).bit_count() % 2
        )
        for mask_vector in vectors
    }
    return sorted(
        (mask + 2 ** (FINGERPRINT_BITS - 1)) % 2**FINGERPRINT_BITS
        - 2 ** (FINGERPRINT_BITS - 1)
        for mask in masks
    )


def _find_candidate_buckets(entries_df: DataFrame) -> DataFrame:
    """Return the (``fingerprint``, ``mask``) rows in non-singleton buckets, with the bucket size as ``members``."""
    entries_df = entries_df.withColumn("key", F.expr("fingerprint & mask"))
    bucket_sizes_df = (
        entries_df.groupBy(*_BUCKET_KEY)
        .agg(F.count("*").alias("members"))
        .filter("members > 1")
    )
    return pin(Lookup(bucket_sizes_df, _BUCKET_KEY).join(entries_df))


def _link_bucket_members(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        buckets = batch["fingerprints"]
        members = buckets.values.to_numpy()
        offsets = buckets.offsets.to_numpy()
        roots = members.copy()
        for start, stop in pairwise(offsets):
            roots[start:stop] = members[
                start
                + _label_bucket_components(members[start:stop].view(np.uint64), radius)
            ]
        has_edge = roots != members
        yield pa.record_batch(
            {"fingerprint": members[has_edge], "other": roots[has_edge]}
        )


def _label_bucket_components(members: np.ndarray, radius: int) -> np.ndarray:
    """Label each bucket member with the index of the first member of its connected component."""
    labels = np.arange(len(members))
    unvisited = np.arange(len(members))
    while len(unvisited) > 1:
        root, unvisited = unvisited[0], unvisited[1:]
        frontier = [root]
        while frontier and len(unvisited):
            within_radius = (
                np.bitwise_count(members[unvisited] ^ members[frontier.pop()]) <= radius
            )
            neighbours = unvisited[within_radius]
            unvisited = unvisited[~within_radius]
            labels[neighbours] = root
            frontier += neighbours.tolist()
    return labels


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    if not words:
        return 0
    shingles = map(
        b" ".join, zip(*[words[i:] for i in range(min(shingle_words, len(words)))])
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
    )
    # Derive the per-bit counts from a histogram of the values at each of the eight byte positions.
    byte_counts = np.bincount(
        (hashes.view(np.uint8).reshape(-1, 8) + np.arange(0, 2048, 256)).ravel(),
        minlength=2048,
    )
    majority_bits = 2 * (
        byte_counts.reshape(8, 256).astype(float) @ _BYTE_TO_BITS
    ) > len(hashes)
    return int.from_bytes(
        np.packbits(majority_bits, bitorder="little").tobytes(), "little", signed=True
    )
