"""Connected components by randomised contraction.

Each iteration merges every node into its neighbour with the lowest hash. This shrinks any graph by
a constant factor, so even a long chain needs only a logarithmic number of iterations (Bögeholz,
Brand and Todor, "In-database connected component analysis", 2020).
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.operators.joins import lookup_join
from holdfast.session import SERIAL_ROWS, get_row_limit
from holdfast.sources.scratch import WorkingTable, materialize


def relabel_with_roots(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    """Replace each node in `column` with its root, leaving unmatched nodes unchanged."""
    joined = lookup_join(
        df, roots.selectExpr(f"node AS {column}", "root AS _root"), column
    )
    return joined.withColumn(column, F.coalesce("_root", column)).select(*df.columns)


def union_find_roots(edges: DataFrame) -> DataFrame:
    """Find each node's root using union-find in a single task. The graph must be small."""

    def union_find(edge_table: pa.Table) -> pa.Table:
        parent: dict[int, int] = {}

        def find_root(node: int) -> int:
            while parent.setdefault(node, node) != node:
                parent[node] = parent[parent[node]]
                node = parent[node]
            return node

        for a, b in zip(edge_table["a"].to_pylist(), edge_table["b"].to_pylist()):
            parent[find_root(a)] = find_root(b)
        return pa.table(
            {"node": list(parent), "root": [find_root(node) for node in parent]}
        )

    return edges.groupBy().applyInArrow(union_find, "node bigint, root bigint")


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` in the edge list (a, b) to `root`, its component's representative node.

    The final iterations would be dominated by overhead, so contraction stops once the edge count is
    at most an eighth of the original and at most `spark.holdfast.serialRows`.
    """
    state = WorkingTable()
    edges = state.save(edges.filter("a != b").distinct())
    serial_threshold = min(
        edges.count() // 8, get_row_limit(edges.sparkSession, SERIAL_ROWS)
    )
    root_mappings = []
    while not root_mappings or edges.count() > serial_threshold:
        neighbours = edges.selectExpr(
            "stack(4, a, a, a, b, b, a, b, b) AS (node, other)"
        )
        min_hash_neighbour = F.expr(
            f"min_by(other, xxhash64({len(root_mappings)}, other)) AS root"
        )
        root_mappings.append(
            materialize(neighbours.groupBy("node").agg(min_hash_neighbour))
        )
        contracted = relabel_with_roots(
            relabel_with_roots(edges, "a", root_mappings[-1]), "b", root_mappings[-1]
        ).filter("a != b")
        edges = state.save(
            contracted.selectExpr("least(a, b) AS a", "greatest(a, b) AS b").distinct()
        )
    roots = union_find_roots(edges)
    for mapping in reversed(root_mappings):
        roots = relabel_with_roots(mapping, "root", roots)
    return roots
