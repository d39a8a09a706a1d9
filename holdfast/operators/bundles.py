"""All-or-nothing allocation of housing capacity to ordered bundles of demands.

A bundle may span several houses, and a rejected bundle consumes no capacity, so each decision can
depend on any earlier one. Each iteration grants the bundles that fit even if all earlier pending
bundles are granted, and rejects those that do not fit even if none is. Resolved bundles are removed
from the working set, so it shrinks with each iteration.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import groupby
from operator import attrgetter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.operators.convergence import Progress, walk_earliest
from holdfast.operators.joins import lookup_join, union_by_name
from holdfast.operators.ordered import Timeline, before
from holdfast.sources.scratch import WorkingTable, materialize, scratch_scope


def _walk(pending_demands: DataFrame) -> DataFrame:
    """Sequentially resolve the earliest pending bundles in each connected component."""

    def allocate_chunk(chunk: Iterator[tuple]) -> Iterator[tuple]:
        allocated = Counter()
        for turn, rows in groupby(chunk, attrgetter("turn")):
            bundle = list(rows)
            if fits := all(allocated[d.place] + d.need <= d.free for d in bundle):
                allocated.update({d.place: d.need for d in bundle})
            yield turn, fits

    edges = pending_demands.select("turn", "place")
    return walk_earliest(
        pending_demands.drop("contested"),
        edges,
        allocate_chunk,
        "turn bigint, fits boolean",
    )


def allocate_bundles(demands: DataFrame) -> DataFrame:
    """Allocate bundles in `turn` order and return the `turn` of each granted bundle.

    `demands` has one row per bundle and `place`, with the required capacity (`need`) and the
    capacity available before any allocation (`free`).
    """
    state = WorkingTable()
    working_df = state.save(demands.withColumn("granted", F.lit(None).cast("boolean")))
    timeline = Timeline.of(working_df, ["place"], ["turn"])
    scan_steps = (
        {"_taken": before("sum", "IF(granted, need, 0)")},
        {"free": "free - _taken"},
        {"contested": before("sum", "IF(granted IS NULL AND need <= free, need, 0)")},
    )
    decision_expr = F.expr(
        "CASE WHEN bool_or(need > free) THEN false "
        "WHEN bool_and(contested + need <= free) THEN true END"
    )

    granted_dfs, progress = [], Progress()
    while True:
        with scratch_scope():
            scanned = timeline.scan(working_df, *scan_steps).filter("granted IS NULL")
            pending_demands = state.save(
                scanned.select("turn", "place", "need", "free", "contested")
            )
        decisions = pending_demands.groupBy("turn").agg(decision_expr.alias("granted"))
        if progress.has_stalled():
            with_fallback = decisions.join(_walk(pending_demands), "turn", "left")
            decisions = with_fallback.selectExpr(
                "turn", "coalesce(granted, fits) AS granted"
            )
        decisions = materialize(decisions)
        granted_dfs.append(decisions.filter("granted").select("turn"))
        if progress.is_done(decisions.filter("granted IS NULL"), "turn"):
            return union_by_name(granted_dfs)
        working_df = lookup_join(
            pending_demands, decisions.filter("granted IS NOT FALSE"), "turn", "inner"
        )
        if timeline.hot:
            timeline = Timeline.of(working_df, ["place"], ["turn"])
