"""Check product quantization codes against a brute-force nearest-centroid search."""

import hashlib
import math
import random

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from holdfast.llm.gnat import Gnat
from holdfast.llm.vector_codes import decode_vectors, encode_vectors, train_codebooks
from tests.llm.corpus import with_conflicting_columns
from tests.support.data import assert_same_rows

SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32()), "label": pa.int32()}
)
INVALID_VECTORS = [
    None,
    [0.5, None],
    [math.nan] * 32,
    [0.0] * 31 + [math.inf],
    [-math.inf],
]


def to_arrow_table(rows):
    return pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)


def nearest(entries, query):
    squared_distances = (
        sum((a - b) ** 2 for a, b in zip(entry, query)) for entry in entries
    )
    return min((distance, index) for index, distance in enumerate(squared_distances))[
        ::-1
    ]


def reference_codes(rows, num_subspaces, entries, subspace_dim):
    """Return the expected codebooks and the id, code, error and label of each valid row."""
    valid_rows = [
        (vec_id, [math.floor(256 * x) for x in vector], label)
        for vec_id, vector, label in (
            row.values() for row in to_arrow_table(rows).to_pylist()
        )
        if vector is not None
        and all(x is not None and math.isfinite(x) for x in vector)
    ]
    padded_rows = [
        (
            vec_id,
            np.pad(
                quantized, (0, num_subspaces * subspace_dim - len(quantized))
            ).astype(int),
            label,
        )
        for vec_id, quantized, label in sorted(
            valid_rows, key=lambda r: (r[0] is None, r[0] or 0, r[1])
        )
    ]
    padded_rows = [
        (vec_id, quantized.reshape(num_subspaces, subspace_dim).tolist(), label)
        for vec_id, quantized, label in padded_rows
    ]
    codebooks = [
        [subvectors[subspace] for _, subvectors, _ in padded_rows[:entries]]
        for subspace in range(num_subspaces)
    ]
    for subspace, codebook in [*enumerate(codebooks)] * 2:
        assignments = [
            (nearest(codebook, subvectors[subspace])[0], subvectors[subspace])
            for _, subvectors, _ in padded_rows
        ]
        for index in dict(assignments):
            members = [subvector for code, subvector in assignments if code == index]
            codebook[index] = [sum(values) // len(members) for values in zip(*members)]
    encoded = (
        (vec_id, *zip(*map(nearest, codebooks, subvectors)), label)
        for vec_id, subvectors, label in padded_rows
    )
    return codebooks, [
        (vec_id, bytes(codes), sum(errors), label)
        for vec_id, codes, errors, label in encoded
    ]


def random_rows(count, dim):
    rng = random.Random(0)
    vectors = [[rng.gauss(0, 0.02) for _ in range(dim)] for _ in range(count)]
    vectors += [vectors[0]] * (count // 2) + INVALID_VECTORS
    rng.shuffle(vectors)
    return [
        (5 - n, vector, rng.choice([1, 1, 2, None])) for n, vector in enumerate(vectors)
    ]


@settings(deadline=None, max_examples=300, derandomize=True)
@given(
    st.data(),
    st.sampled_from([2, 50, 2**29, 2**62]),
    st.integers(1, 4),
    st.integers(2, 8),
)
def test_gnat_finds_nearest_entry_with_lowest_index(data, magnitude, dim, degree):
    component = st.integers(-2, 2) | st.sampled_from(
        [-magnitude, magnitude - 1, magnitude]
    )
    points = st.lists(
        st.lists(component, min_size=dim, max_size=dim), min_size=1, max_size=40
    )
    entries = data.draw(points)
    queries = data.draw(points)
    codes, errors = Gnat(np.array(entries), degree).nearest(np.array(queries))
    assert list(zip(codes, errors)) == [nearest(entries, query) for query in queries]


def test_gnat_prunes_most_entries():
    points = np.random.default_rng(0).normal(0, 32, (1064, 4)).astype(np.int64)
    tree = Gnat(points[:64])
    tree.nearest(points[64:])
    assert tree.comparisons < 0.5 * 64 * 1000


def test_codes_match_reference_for_edge_case_ids_dimensions_and_magnitudes(spark):
    edge_cases = [
        (None, [1.0] * 7),
        (-99, []),
        (-99, [-0.001]),
        (7, [1e7] * 5),
        (8, [-1e15, 3e12]),
    ]
    rows = random_rows(40, 6) + [(*row, 0) for row in edge_cases + edge_cases[:2]]
    vectors_df = with_conflicting_columns(
        spark.createDataFrame(to_arrow_table(rows)).repartition(3)
    )
    codebooks = train_codebooks(vectors_df, parts=3, entries=5)
    entries, expected_rows = reference_codes(rows, 3, 5, 3)
    assert codebooks.entries.tolist() == entries
    assert_same_rows(
        encode_vectors(vectors_df, codebooks).select(
            "vec_id", "code", "error", "record"
        ),
        [
            (vec_id, code, error if error < 2**63 else None, "mine")
            for vec_id, code, error, _ in expected_rows
        ],
    )


def test_vectors_in_codebook_round_trip_within_half_quantization_step(spark):
    vectors_df = spark.createDataFrame(to_arrow_table(random_rows(140, 8)))
    codebooks = train_codebooks(vectors_df, parts=2, entries=256)
    decoded_rows = decode_vectors(
        encode_vectors(vectors_df, codebooks), codebooks
    ).collect()
    assert len(decoded_rows) == 210
    for row in decoded_rows:
        assert row.error == 0 and row.restored == pytest.approx(
            row.embedding, abs=0.5 / 256
        )
