"""Near-duplicate clustering of SimHash fingerprints using covering locality-sensitive hashing (LSH).

Following Pagh, "Locality-sensitive Hashing without False Negatives" (2016), each bit position is assigned a
non-zero vector over GF(2) of length radius + 1, and each non-zero vector v defines a mask of the positions whose
vector has an odd dot product with v. No ``radius`` positions can span the whole space, so some mask excludes them
all: two fingerprints within the Hamming radius are guaranteed to match under at least one mask.
"""

from collections.abc import Iterator
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    isnull,
    lower,
    lpad,
    posexplode,
    when,
    xxhash64,
)

from quern.llm.batches import map_texts
from quern.llm.components import find_component_roots
from quern.llm.rows import row_key, sanitized_text
from quern.operators.arrays import pickle_module_by_value
from quern.operators.blocks import block_count
from quern.operators.bounded import broadcast_if_small, array_literal
from quern.operators.relational import top_k_per_group, unique_column_name
from quern.operators.skew import salted_left_join
from quern.workspace import materialize

HASH_SEED = 42
HOT_BUCKET_THRESHOLD = 8192
_SHINGLES_PER_BATCH = 1 << 16


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Return the SimHash as a signed 64-bit integer: the bits set in over half of the shingles' XXH64 hashes."""
    words = text.lower().split()
    shingle_size = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(shingle_size)))
    )
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED))
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while len(hash_batch := np.fromiter(islice(hashes, _SHINGLES_PER_BATCH), "<u8")):
        bit_counts += (
            np.unpackbits(hash_batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
        num_shingles += len(hash_batch)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), "little", signed=True
    )


def covering_masks(radius: int, fixed_mask: int = 0) -> list[int]:
    """Return signed 64-bit masks containing ``fixed_mask``. For any ``radius`` other bits, some mask excludes them all."""
    vectors = range(1, 2 ** (radius + 1))
    free_bits = [bit for bit in range(64) if not fixed_mask >> bit & 1]
    masks = []
    for vector in vectors:
        mask_bits = [
            bit
            for i, bit in enumerate(free_bits)
            if (vectors[i % len(vectors)] & vector).bit_count() % 2
        ]
        masks.append(
            fixed_mask | sum(-(2**63) if bit == 63 else 2**bit for bit in mask_bits)
        )
    return masks


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union the sets of each pair in place. ``roots`` maps every node directly to the smallest node in its set."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def _spanning_links(
    buckets: np.ndarray, fingerprints: np.ndarray, radius: int
) -> pa.RecordBatch:
    """Link each non-root fingerprint to its component root, connecting pairs within ``radius`` in the sorted buckets."""
    same_as_next = buckets[1:] == buckets[:-1]
    has_collision = np.append(same_as_next, False) | np.append(False, same_as_next)
    buckets = buckets[has_collision]
    fingerprints = fingerprints[has_collision]
    unique_fingerprints, nodes = np.unique(fingerprints, return_inverse=True)
    roots = np.arange(len(unique_fingerprints))
    bits = fingerprints.view(np.uint64)
    bucket_ends = np.searchsorted(buckets, buckets, "right")
    indices, offset = np.arange(len(fingerprints)), 1
    while len(indices := indices[indices + offset < bucket_ends[indices]]):
        matches = indices[
            np.bitwise_count(bits[indices] ^ bits[indices + offset]) <= radius
        ]
        _union_sets(roots, nodes[matches], nodes[matches + offset])
        offset += 1
    is_non_root = roots != np.arange(len(roots))
    return pa.record_batch(
        {
            "a": unique_fingerprints[is_non_root],
            "b": unique_fingerprints[roots[is_non_root]],
        }
    )


def _link_sorted_buckets(
    radius: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    buffer = np.empty((2, 0), np.int64)
    for batch in filter(len, batches):
        buffer = np.hstack([buffer, [column.to_numpy() for column in batch.columns]])
        if last_bucket_start := np.searchsorted(buffer[0], buffer[0, -1]):
            yield _spanning_links(*buffer[:, :last_bucket_start], radius)
            buffer = buffer[:, last_bucket_start:]
    if buffer.size:
        yield _spanning_links(*buffer, radius)


def find_near_duplicate_links(
    fingerprints: DataFrame,
    radius: int,
    hot_bucket_threshold: int = HOT_BUCKET_THRESHOLD,
) -> DataFrame:
    """Return edges (a, b) with the same connected components as all ``fingerprint`` pairs within ``radius`` bits.

    Buckets with more than ``hot_bucket_threshold`` fingerprints are split by a second covering family over their
    unmasked bits. This adds no false negatives, and at radius 4 leaves at most 16 free bits, so no bucket
    can exceed 65,536 distinct fingerprints regardless of how many documents are similar.
    """
    masks = covering_masks(radius)
    bucket = xxhash64("mask", col("fingerprint").bitwiseAND(col("mask"))).alias(
        "bucket"
    )
    hash_tables = posexplode(array_literal(masks, "array<bigint>")).alias(
        "table", "mask"
    )
    # Set the partition count explicitly: AQE would size these tasks by their small input, not their exploded output.
    num_partitions = block_count(fingerprints.sparkSession)
    distinct_df = (
        fingerprints.select("fingerprint")
        .distinct()
        .repartition(num_partitions, xxhash64("fingerprint"))
    )
    entries_df = distinct_df.select("fingerprint", hash_tables).select("*", bucket)
    hot_buckets_df = materialize(
        entries_df.groupBy("bucket").count().where(col("count") > hot_bucket_threshold)
    )
    if not hot_buckets_df.isEmpty():
        refined_masks = array_literal(
            [covering_masks(radius, mask) for mask in masks], "array<array<bigint>>"
        )
        row_masks = when(isnull("count"), array("mask")).otherwise(
            refined_masks[col("table")]
        )
        entries_df = entries_df.join(
            broadcast_if_small(hot_buckets_df), "bucket", "left"
        )
        entries_df = entries_df.select("fingerprint", explode(row_masks).alias("mask"))
    return (
        entries_df.select(bucket, "fingerprint")
        .repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(partial(_link_sorted_buckets, radius), "a bigint, b bigint")
    )


def _cluster_documents(docs: DataFrame, shingle_words: int, radius: int) -> DataFrame:
    """Return each document's key and fingerprint, with the smallest fingerprint in its cluster as ``root``."""
    if shingle_words < 1 or not 0 <= radius <= 7:
        raise ValueError(
            "A shingle needs a word or more, and the radius must be from 0 to 7 bits."
        )

    def fingerprint_texts(texts: pa.Array) -> pa.Array:
        encoded = texts.cast(pa.large_binary()).to_pylist()
        return pa.array(
            [fingerprint(text, shingle_words) for text in encoded], pa.int64()
        )

    fingerprint_col = map_texts(sanitized_text(), "bigint", lambda: fingerprint_texts)
    fingerprints_df = materialize(
        docs.select(
            "doc_id", row_key().alias("key"), fingerprint_col.alias("fingerprint")
        )
    )
    roots_df = find_component_roots(
        find_near_duplicate_links(fingerprints_df, radius)
    ).withColumnRenamed("node", "fingerprint")
    return salted_left_join(fingerprints_df, roots_df, "fingerprint", "key").withColumn(
        "root", coalesce("root", "fingerprint")
    )


def near_duplicate_classes(
    docs: DataFrame, shingle_words: int = 4, radius: int = 4
) -> DataFrame:
    """Return only doc_id, fingerprint (16 hex digits) and component_id (the cluster's smallest id) for each row.

    Text is split on ASCII whitespace and A-Z are lowercased. A text shorter than a shingle is one shingle; null or
    blank text has fingerprint zero and is clustered like any other. Duplicate rows are preserved. Rows with a null
    id are clustered too, but component_id is null only if every id in the cluster is null.
    """
    clusters_df = materialize(_cluster_documents(docs, shingle_words, radius))
    component_ids_df = clusters_df.groupBy("root").agg(
        F.min("doc_id").alias("component_id")
    )
    fingerprint_hex = lower(lpad(F.hex("fingerprint"), 16, "0"))
    return salted_left_join(clusters_df, component_ids_df, "root", "key").select(
        "doc_id", fingerprint_hex.alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, radius: int = 4
) -> DataFrame:
    """Deduplicate to exactly one unmodified row per `near_duplicate_classes` cluster, keeping the smallest id."""
    key_col = unique_column_name(docs, "_key")
    rank_col = unique_column_name(docs, "_copy")
    canonical_keys_df = (
        _cluster_documents(docs, shingle_words, radius)
        .groupBy("root")
        .agg(F.min("key").alias(key_col))
    )
    canonical_df = docs.withColumn(key_col, row_key()).join(
        materialize(canonical_keys_df.select(key_col)), key_col, "left_semi"
    )
    return top_k_per_group(canonical_df, [key_col], [key_col], 1, rank_col).drop(
        key_col, rank_col
    )


pickle_module_by_value(__name__)
