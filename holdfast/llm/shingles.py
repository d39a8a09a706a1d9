"""Compute shingle sets and cheaply filter out those that cannot have a near-duplicate.

Sort all shingles by hash. If two sets share o shingles, the first k of these fall within each set's
prefix of length n - o + k, where n is that set's size. So a set has no match if fewer than k of its
prefix shingles appear in other sets' prefixes (the extended prefix filter of Wang, Li and Feng,
2012). With k = o / 8, the prefixes cover less than a third of all shingles.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.llm import arrays
from holdfast.session import get_shuffle_partitions

_WITNESS_FRACTION = Fraction(1, 8)
_SHINGLES_PER_BUCKET = 1 << 20
_WORD_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_NO_OWNER = 0


def compute_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's `width`-word shingles.

    A text with fewer words produces one shingle, and a text with no words produces none.
    """
    words = arrays.split_words(texts)
    word_bytes = arrays.as_list(words.distinct.cast(pa.large_binary()))
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
    )
    starts = arrays.lengths_to_offsets(np.maximum(words.counts, width))
    padded = np.zeros(starts[-1] + width, np.uint64)
    padded[arrays.concat_ranges(starts[:-1], words.counts)] = word_hashes[words.codes]
    shingle_hashes = np.zeros(starts[-1], np.uint64)
    for shift in range(width):
        shingle_hashes = (
            shingle_hashes * _WORD_HASH_MULTIPLIER
            + padded[shift : shift + len(shingle_hashes)]
        )
    shingle_hashes = arrays.splitmix64(shingle_hashes).view(np.int64)
    counts = np.where(words.counts > 0, np.diff(starts) - width + 1, 0)
    return [
        _sorted_unique(shingle_hashes[start : start + count])
        for start, count in zip(starts, counts)
    ]


def shingle_column(text: Column, width: int) -> Column:
    """Return the result of `compute_shingle_sets` as an array column."""

    @F.arrow_udf("array<bigint>")
    def compute_shingles(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in arrays.iter_text_chunks(batches):
            yield pa.array(compute_shingle_sets(texts, width), pa.list_(pa.int64()))
        arrays.release_memory()

    return compute_shingles(text)


def sketch_column(text: Column, width: int, threshold: Fraction) -> Column:
    """Return a set's 128-bit `fingerprint`, `size`, prefix (`leading`) and minimum prefix overlap (`witnesses`)."""

    @F.arrow_udf("fingerprint binary, size bigint, witnesses bigint, leading binary")
    def compute_sketches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in arrays.iter_text_chunks(batches):
            yield pa.array(
                [
                    _build_sketch(shingles, threshold)
                    for shingles in compute_shingle_sets(texts, width)
                ]
            )
        arrays.release_memory()

    return compute_sketches(text)


def find_candidate_fingerprints(sketches_df: DataFrame) -> DataFrame:
    """Return the fingerprints in the materialized `sketches_df` that may have a near-duplicate.

    Shingles are packed into buckets of bounded size for the shuffle, and deduplicated within each
    batch. There are no false negatives; hash collisions can only add false positives.
    """
    total_shingles = sketches_df.agg(F.sum("size")).first()[0] or 0
    buckets = max(
        4 * get_shuffle_partitions(sketches_df.sparkSession),
        total_shingles // _SHINGLES_PER_BUCKET,
    )
    keyed_df = sketches_df.withColumn("owner", F.xxhash64("fingerprint").bitwiseOR(1))
    bucketed_df = keyed_df.select("owner", "leading").mapInArrow(
        partial(_partition_shingles, buckets=buckets),
        "bucket bigint, keys binary, owners binary, known binary",
    )
    partial_counts_df = bucketed_df.groupBy("bucket").applyInArrow(
        _count_shared_in_bucket, "owner bigint, shared bigint"
    )
    shared_counts_df = partial_counts_df.groupBy("owner").agg(
        F.sum("shared").alias("shared")
    )
    thresholds_df = keyed_df.select("owner", "fingerprint", "witnesses").distinct()
    return (
        thresholds_df.join(shared_counts_df, "owner")
        .filter("shared >= witnesses")
        .select("fingerprint")
    )


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    ordered = np.sort(values)
    return np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])


def _build_sketch(shingles: np.ndarray, threshold: Fraction) -> dict:
    min_overlap = math.ceil(len(shingles) * threshold)
    min_prefix_overlap = math.ceil(min_overlap * _WITNESS_FRACTION)
    return {
        "fingerprint": xxhash.xxh3_128_digest(shingles.tobytes()),
        "size": len(shingles),
        "witnesses": min_prefix_overlap,
        "leading": shingles[
            : len(shingles) - min_overlap + min_prefix_overlap
        ].tobytes(),
    }


def _count_shared_keys(
    keys: np.ndarray, owners: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return distinct keys, their owners (`_NO_OWNER` if shared), and (owner, shared count) rows."""
    order = np.argsort(keys)
    keys, owners = keys[order], owners[order]
    starts, lengths = arrays.find_runs(keys)
    is_shared = np.minimum.reduceat(owners, starts) != np.maximum.reduceat(
        owners, starts
    )
    shared_counts = np.column_stack(
        np.unique(owners[np.repeat(is_shared, lengths)], return_counts=True)
    )
    return keys[starts], np.where(is_shared, _NO_OWNER, owners[starts]), shared_counts


def _partition_shingles(
    batches: Iterator[pa.RecordBatch], buckets: int
) -> Iterator[pa.RecordBatch]:
    """Emit one row per batch and bucket: each shingle's low 32 hash bits and owner, plus partial counts."""
    for batch in batches:
        data, offsets = arrays.to_byte_buffer(batch["leading"])
        owners = np.repeat(batch["owner"].to_numpy(), np.diff(offsets) // 8)
        keys, owners, partial_counts = _count_shared_keys(
            arrays.splitmix64(data.view(np.uint64)), owners
        )
        bucket = ((keys >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).view(
            np.int64
        )
        starts, lengths = arrays.find_runs(bucket)
        bucket_offsets = arrays.lengths_to_offsets(lengths)
        count_offsets = 2 * np.linspace(
            0, len(partial_counts), len(bucket_offsets)
        ).astype(np.int64)
        yield pa.record_batch(
            {
                "bucket": bucket[starts],
                "keys": arrays.to_binary_array(keys.astype(np.uint32), bucket_offsets),
                "owners": arrays.to_binary_array(owners, bucket_offsets),
                "known": arrays.to_binary_array(partial_counts.ravel(), count_offsets),
            }
        )
    arrays.release_memory()


def _count_shared_in_bucket(bucket: pa.Table) -> pa.Table:
    def unpack(column: str, dtype: type) -> np.ndarray:
        return arrays.to_byte_buffer(bucket[column].combine_chunks())[0].view(dtype)

    _, _, bucket_counts = _count_shared_keys(
        unpack("keys", np.uint32), unpack("owners", np.int64)
    )
    all_counts = np.concatenate(
        [bucket_counts, unpack("known", np.int64).reshape(-1, 2)]
    )
    owners, shared_counts = all_counts[all_counts[:, 0] != _NO_OWNER].T
    arrays.release_memory()
    return pa.table({"owner": owners, "shared": shared_counts})
