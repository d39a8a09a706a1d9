"""Assign rows to shards using a weighted hash tree of regions, racks and shards.

Each key is routed down the tree by straw selection (Weil et al., "CRUSH", 2006). At each level every
child gets a straw value, an exponential variate hashed from the key and divided by the child's
weight, and the child with the lowest value is selected. A straw value is independent of other nodes,
so a row never moves between two subtrees whose weights are both unchanged.

A tree may also reserve inactive shards. A subtree containing them is penalized by the difference
between its lowest active straw value and its lowest overall. Since the exponential distribution is
memoryless, active shards still receive rows in proportion to their weights, and activating a shard
moves rows only into that shard.
"""

from __future__ import annotations

import json
import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.llm.frames import (
    pack_record,
    add_running_total,
    hash_uniform,
    unpack_record,
)
from holdfast.session import get_shuffle_partitions

_TOPOLOGY_LEVELS = ("region", "rack", "number")


@dataclass(frozen=True)
class Shard:
    """A leaf of the topology tree. A rack's or region's weight is the sum of its shard weights."""

    region: int
    rack: int
    number: int
    weight: float = 1.0
    in_use: bool = True


def build_uniform_topology(
    num_shards: int, racks_per_region: int = 3, shards_per_rack: int = 4
) -> list[Shard]:
    """Build equal-weight shards numbered from 0, padding the last region with inactive shards.

    Increasing `num_shards` by one moves rows only into the new shard.
    """
    shards_per_region = racks_per_region * shards_per_rack
    return [
        Shard(
            number // shards_per_region,
            number // shards_per_rack,
            number,
            in_use=number < num_shards,
        )
        for number in range(
            math.ceil(num_shards / shards_per_region) * shards_per_region
        )
    ]


def shard_for_key(key: Column, topology: Sequence[Shard]) -> Column:
    """Return the shard number for `key`. Keys are hashed as strings; null is a valid key."""
    if not any(shard.in_use for shard in topology) or any(
        shard.weight <= 0 for shard in topology
    ):
        raise ValueError("A tree needs a shard in use, and weights above zero.")
    if len({shard.number for shard in topology}) < len(topology):
        raise ValueError("Shard numbers must be unique.")
    key = key.cast("string")
    regions = F.from_json(
        F.lit(json.dumps(_build_subtrees(topology, _TOPOLOGY_LEVELS))),
        _subtree_schema(len(_TOPOLOGY_LEVELS)),
    )
    region = _select_node(key, regions, levels_below=2)
    rack = _select_node(key, region["children"], levels_below=1)
    return _select_node(key, rack["children"], levels_below=0)["id"]


def assign_shards(
    df: DataFrame,
    topology: Sequence[Shard],
    key: str = "doc_id",
    ties: Sequence[str] = (),
) -> DataFrame:
    """Add each row's `shard` and `slot`, a contiguous zero-based position within the shard.

    Slots are ordered by a hash of the `key` and `ties` columns, so each shard is deterministically
    shuffled. Rows with the same key, including null, share a shard but get distinct slots; pass
    tie-breaker columns in `ties` to order them and to spread a skewed key across tasks. Document
    text is not used, and empty input returns no rows. Other columns are preserved, except an
    existing `shard` or `slot`.
    """
    key_cols = [F.col(name) for name in (key, *ties)]
    sharded_df = pack_record(
        df,
        shard=shard_for_key(F.col(key), topology),
        draw=hash_uniform(*key_cols),
        tie=F.struct(*key_cols),
    )
    block = F.floor(F.col("draw") * get_shuffle_partitions(df.sparkSession))
    blocks_df = sharded_df.withColumn("block", block)
    indexed_df = add_running_total(
        blocks_df, ["shard"], ["draw", "tie"], F.lit(1), "slot"
    )
    return unpack_record(indexed_df, "shard", "slot")


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write `assign_shards` output to a new directory as `shard=<n>` partitions sorted by slot."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.mode("errorifexists").partitionBy("shard").parquet(path)


def _build_subtrees(
    shards: Sequence[Shard], levels: Sequence[str], parent_path: str = ""
) -> list[dict]:
    """Build the subtrees at the first of `levels`, each identified by its path from the root."""
    shards_by_node = defaultdict(list)
    for shard in shards if levels else ():
        shards_by_node[getattr(shard, levels[0])].append(shard)
    return [
        {
            "id": node_id,
            "path": f"{parent_path}/{node_id}",
            "weight": math.fsum(shard.weight for shard in node_shards),
            "full": all(shard.in_use for shard in node_shards),
            "children": _build_subtrees(
                node_shards, levels[1:], f"{parent_path}/{node_id}"
            ),
        }
        for node_id, node_shards in sorted(shards_by_node.items())
    ]


def _subtree_schema(depth: int) -> str:
    children_field = f", children: {_subtree_schema(depth - 1)}" if depth > 1 else ""
    return f"array<struct<id: int, path: string, weight: double, full: boolean{children_field}>>"


def _straw_draw(key: Column, node: Column) -> Column:
    return -F.log(hash_uniform(key, node["path"])) / node["weight"]


def _penalized_straw_draw(key: Column, node: Column, levels_below: int) -> Column:
    penalty = F.lit(math.inf)
    if levels_below:
        children = node["children"]
        remaining_levels = levels_below - 1
        penalized_draws = F.transform(
            children, lambda child: _penalized_straw_draw(key, child, remaining_levels)
        )
        raw_draws = F.transform(children, lambda child: _straw_draw(key, child))
        penalty = F.array_min(penalized_draws) - F.array_min(raw_draws)
    return _straw_draw(key, node) + F.when(node["full"], 0.0).otherwise(penalty)


def _select_node(key: Column, nodes: Column, levels_below: int) -> Column:
    def score_node(node: Column, index: Column) -> Column:
        straw = _penalized_straw_draw(key, node, levels_below)
        return F.struct(straw.alias("straw"), index.alias("index"))

    return F.get(nodes, F.array_min(F.transform(nodes, score_node))["index"])
