"""Compress embeddings to one byte per subvector using exact integer product quantisation.

Each training iteration scans all vectors. Tasks look up each subvector's nearest centroid in a
`Gnat` index and emit only per-centroid partial sums, so shuffle and collect sizes depend on the
codebook size, not on the number of vectors or duplicates. Integer arithmetic makes the result
independent of partitioning.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.llm import arrays
from holdfast.llm.frames import pack_record, unpack_record
from holdfast.llm.gnat import Gnat, widen_if_overflow

_MAX_QUANTIZED_VALUE = 2.0**62


@dataclass(frozen=True, eq=False)
class Codebooks:
    """Product quantisation codebooks, one per subspace.

    `entries` holds the integer centroids, with shape (subspace, centroid, dimension). A component
    x is quantised as floor(`scale` * x).
    """

    entries: np.ndarray
    scale: int

    @cached_property
    def _trees(self) -> list[Gnat]:
        return [Gnat(codebook) for codebook in self.entries]

    def cut(self, quantized: pa.ListArray) -> np.ndarray:
        """Zero-pad and split quantised vectors into a (subspace, vector, dimension) array."""
        parts, _, subvector_dim = self.entries.shape
        return _cut(quantized, parts, subvector_dim)

    def assign(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the nearest centroid indices per subspace and each vector's total squared error.

        `parts` is the output of `cut`.
        """
        codes, errors = zip(
            *(tree.nearest(part) for tree, part in zip(self._trees, parts))
        )
        errors = np.array(errors)
        may_overflow = int(errors.max(initial=0)) * len(errors) >= 2**63
        return np.array(codes), errors.sum(
            axis=0, dtype=object if may_overflow else None
        )


def train_codebooks(
    vectors: DataFrame,
    parts: int = 16,
    entries: int = 64,
    iterations: int = 2,
    scale: int = 256,
) -> Codebooks:
    """Split `embedding` into `parts` equal subvectors and train a k-means codebook for each.

    Centroids are initialised from the `entries` vectors with the smallest `vec_id` (nulls last,
    ties broken by vector). With fewer vectors, there are fewer centroids. Each iteration sets a
    centroid to the floored mean of its assigned subvectors; empty clusters keep their centroid.

    Null vectors and vectors with a null or non-finite component are skipped. The rest are
    zero-padded to the maximum length, rounded up to a multiple of `parts`. Scaled components are
    clamped to [-2**62, 2**62]. Rows are not deduplicated, and other columns are ignored.
    """
    if not 1 <= entries <= 256 or parts < 1:
        raise ValueError("A code has at least one part, and 1 to 256 entries for each.")
    valid_df = vectors.filter(_is_valid_embedding()).select(
        "vec_id", _quantize_embedding(scale).alias("levels")
    )
    (max_dim,) = valid_df.agg(F.max(F.size("levels"))).first()
    seeds = (
        valid_df.orderBy(F.asc_nulls_last("vec_id"), "levels").limit(entries).toArrow()
    )
    subvector_dim = max(-(-(max_dim or 0) // parts), 1)
    codebooks = Codebooks(
        _cut(seeds["levels"].combine_chunks(), parts, subvector_dim), scale
    )
    for _ in range(iterations if seeds.num_rows else 0):
        codebooks = _update_centroids(valid_df.select("levels"), codebooks)
    return codebooks


def encode_vectors(vectors: DataFrame, codebooks: Codebooks) -> DataFrame:
    """Add each `embedding`'s `code` (one byte per subvector) and `error` in squared scaled units.

    Each subvector maps to its nearest centroid, with ties going to the lowest index. `error` is
    null if it overflows 64 bits. Rows that `train_codebooks` would skip are dropped, short or empty
    vectors are zero-padded, and vectors longer than the codebooks support raise an error. Duplicate
    rows get identical codes, and empty input gives empty output. Other columns are preserved unless
    an output column overwrites them.
    """

    @F.arrow_udf("code binary, error long")
    def encode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for quantized in batches:
            codes, errors = codebooks.assign(codebooks.cut(quantized))
            offsets = np.arange(len(quantized) + 1) * len(codes)
            fits_int64 = errors < 2**63
            columns = {
                "code": arrays.to_binary_array(
                    codes.T.astype(np.uint8).ravel(), offsets
                ),
                "error": pa.array(
                    (errors * fits_int64).astype(np.int64), mask=~fits_int64
                ),
            }
            yield pa.record_batch(columns).to_struct_array()

    encoded_df = pack_record(
        vectors.filter(_is_valid_embedding()),
        result=encode_batches(_quantize_embedding(codebooks.scale)),
    )
    return unpack_record(encoded_df.select("record", "result.*"), "code", "error")


def decode_vectors(encoded_df: DataFrame, codebooks: Codebooks) -> DataFrame:
    """Add `restored`, the vector reconstructed from `code`, or null if the code is null."""
    centroids = (codebooks.entries.astype(np.float64) + 0.5) / codebooks.scale

    def lookup_centroid(codebook: Column, subspace: Column) -> Column:
        return codebook[
            F.conv(F.hex(F.substring("code", subspace + 1, 1)), 16, 10).cast("int")
        ]

    codebooks_col = F.from_json(
        F.lit(str(centroids.tolist())), "array<array<array<float>>>"
    )
    return encoded_df.withColumn(
        "restored", F.flatten(F.transform(codebooks_col, lookup_centroid))
    )


def _is_valid_embedding() -> Column:
    return F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))


def _quantize_embedding(scale: int) -> Column:
    def quantize(component: Column) -> Column:
        scaled = component.cast("double") * scale
        return F.floor(
            F.greatest(
                F.least(scaled, F.lit(_MAX_QUANTIZED_VALUE)),
                F.lit(-_MAX_QUANTIZED_VALUE),
            )
        )

    return F.transform("embedding", quantize)


def _cut(quantized: pa.ListArray, parts: int, subvector_dim: int) -> np.ndarray:
    lengths = quantized.value_lengths().to_numpy()
    if lengths.max(initial=0) > parts * subvector_dim:
        raise ValueError(
            f"The codebooks are for vectors of at most {parts * subvector_dim} components."
        )
    matrix = np.zeros((len(quantized), parts * subvector_dim), np.int64)
    matrix[np.arange(parts * subvector_dim) < lengths[:, None]] = (
        quantized.flatten().to_numpy()
    )
    return np.ascontiguousarray(
        widen_if_overflow(matrix).reshape(-1, parts, subvector_dim).swapaxes(0, 1)
    )


def _update_centroids(quantized_df: DataFrame, codebooks: Codebooks) -> Codebooks:
    """Run one k-means iteration. `cell` is a centroid component's flat index across codebooks."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals, counts = (
            np.zeros(codebooks.entries.shape, dtype) for dtype in (object, np.int64)
        )
        for batch in batches:
            parts = codebooks.cut(batch["levels"])
            for subspace, codes in enumerate(codebooks.assign(parts)[0]):
                order = codes.argsort()
                starts, lengths = arrays.find_runs(codes[order])
                centroid_ids = codes[order[starts]]
                totals[subspace, centroid_ids] += np.add.reduceat(
                    parts[subspace, order], starts
                ).astype(object)
                counts[subspace, centroid_ids] += lengths[:, None]
        flat_indices = np.flatnonzero(counts)
        sums = pa.array(totals.flat[flat_indices].tolist(), pa.decimal128(38, 0))
        yield pa.record_batch(
            {"cell": flat_indices, "total": sums, "count": counts.flat[flat_indices]}
        )

    partial_sums = quantized_df.mapInArrow(
        compute_partial_sums, "cell long, total decimal(38,0), count long"
    )
    centroids = codebooks.entries.astype(np.int64)
    for flat_index, total, count in (
        partial_sums.groupBy("cell").sum("total", "count").collect()
    ):
        centroids.flat[flat_index] = int(total) // count
    return replace(codebooks, entries=centroids)
