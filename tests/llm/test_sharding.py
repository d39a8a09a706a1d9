"""Test weighted shard assignment and the limits on data movement when the topology changes."""

import math
from collections import Counter
from dataclasses import replace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from holdfast.llm.sharding import (
    Shard,
    assign_shards,
    build_uniform_topology,
    shard_for_key,
    write_shards,
)
from tests.llm.corpus import EDGE_CASE_ROWS, documents, with_conflicting_columns
from tests.llm.plain import hashed_uniform
from tests.support.data import assert_same_rows

NUM_KEYS = 24_000


def collect_shard_assignments(spark, *topologies):
    return (
        spark.range(NUM_KEYS)
        .select(*(shard_for_key(F.col("id"), topology) for topology in topologies))
        .collect()
    )


def assert_proportional(assignments, topology):
    counts = Counter(assignments)
    total_weight = sum(shard.weight for shard in topology if shard.in_use)
    for shard in topology:
        expected = NUM_KEYS * shard.weight * shard.in_use / total_weight
        assert abs(counts[shard.number] - expected) <= 4.5 * expected**0.5


@pytest.mark.parametrize("shards", [1, 6, 11, 16, 24])
def test_adding_shard_rebalances_keys_only_to_new_shard(spark, shards):
    assignments = collect_shard_assignments(
        spark, build_uniform_topology(shards), build_uniform_topology(shards + 1)
    )
    assert {new for old, new in assignments if old != new} == {shards}
    assert_proportional([old for old, _ in assignments], build_uniform_topology(shards))
    assert_proportional(
        [new for _, new in assignments], build_uniform_topology(shards + 1)
    )


def test_keys_move_only_to_subtrees_with_increased_weight(spark):
    reweighted_topology = [
        replace(s, weight=3.0) if s.number == 17 else s
        for s in build_uniform_topology(36)
    ]
    assignments = collect_shard_assignments(
        spark, build_uniform_topology(36), reweighted_topology
    )
    assert_proportional([new for _, new in assignments], reweighted_topology)
    for old, new in {pair for pair in assignments if pair[0] != pair[1]}:
        subtree_size = next(size for size in (12, 4, 1) if old // size != new // size)
        assert new // subtree_size == 17 // subtree_size


def test_slots_are_contiguous_and_independent_of_partitioning(spark):
    docs = documents(
        spark,
        EDGE_CASE_ROWS + [(n % 150 * (n % 3 > 0), f"text {n}") for n in range(600)],
    )
    assigned = assign_shards(
        with_conflicting_columns(docs), build_uniform_topology(5), ties=["text"]
    ).collect()
    assert_same_rows([(row.doc_id, row.text) for row in assigned], docs)
    assert {(row.record, row.block, row["a.b"]) for row in assigned} == {
        ("mine", "mine", 1)
    }
    assert len({(row.doc_id, row.shard) for row in assigned}) == len(
        {row.doc_id for row in assigned}
    )
    for shard, size in Counter(row.shard for row in assigned).items():
        assert sorted(row.slot for row in assigned if row.shard == shard) == list(
            range(size)
        )
    reassigned_df = assign_shards(
        docs.repartition(7), build_uniform_topology(5), ties=["text"]
    )
    assert_same_rows(
        reassigned_df, [(row.doc_id, row.text, row.shard, row.slot) for row in assigned]
    )


def test_shards_are_written_in_slot_order(spark, tmp_path):
    docs = documents(spark, [(n, "text") for n in range(200)])
    write_shards(assign_shards(docs, build_uniform_topology(3)), f"{tmp_path}/shards")
    sizes = []
    for shard in range(3):
        files = sorted(tmp_path.glob(f"shards/shard={shard}/*.parquet"))
        slots = [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ]
        assert slots == list(range(len(slots)))
        sizes.append(len(slots))
    assert sum(sizes) == 200


def test_empty_input_returns_no_rows(spark):
    assert (
        assign_shards(documents(spark, []), build_uniform_topology(24)).collect() == []
    )


@pytest.mark.parametrize(
    "tree", [[], [Shard(0, 0, 0, 0.0)], [Shard(0, 0, 1), Shard(1, 0, 1)]]
)
def test_rejects_invalid_topology(spark, tree):
    with pytest.raises(ValueError):
        shard_for_key(F.col("id"), tree)


def test_assignments_match_reference_rendezvous_hashing(spark):
    topology = [
        replace(shard, weight=1 + shard.number % 5)
        for shard in build_uniform_topology(24)
    ]

    def select_shard(key):
        candidates, path = topology, ""
        for level in ("region", "rack", "number"):
            weights = Counter()
            for shard in candidates:
                weights[f"{path}/{getattr(shard, level)}"] += shard.weight
            uniform_hashes = {
                node: hashed_uniform(str(key).encode(), node.encode())
                for node in weights
            }
            path = min(
                weights,
                key=lambda node: -math.log(uniform_hashes[node]) / weights[node],
            )
            candidates = [
                shard
                for shard in candidates
                if path.endswith(f"/{getattr(shard, level)}")
            ]
        return (candidates[0].number,)

    assert collect_shard_assignments(spark, topology) == list(
        map(select_shard, range(NUM_KEYS))
    )
