"""Find the requests in a log that depend, directly or transitively, on a set of seed requests.

Each request holds shared or exclusive (`sole`) locks on keys. Two requests commute unless they lock
the same key and at least one lock is exclusive, in which case the later depends on the earlier. A
request with no dependency on a set can therefore be reordered before that set without changing any
result (Ammann, Jajodia and Liu, "Recovery from malicious transactions", 2002).

Each iteration expands the frontier by one hop. Locks are compared only with the earliest reached
lock on their key, which avoids a pairwise join on hot keys. Long dependency chains are traversed
sequentially within connected components.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from operator import attrgetter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.operators.convergence import (
    Progress,
    are_few,
    in_circles,
    in_stretches,
    walk_stretches,
)
from holdfast.operators.joins import flag_matches, lookup_join, union_by_name
from holdfast.operators.revisions import filter_by_keys
from holdfast.sources.scratch import WorkingTable, materialize, scratch_scope


def find_transitive_dependents(holds: DataFrame, seeds: DataFrame) -> DataFrame:
    """Return the `seq` of each request in `seeds` and of all their transitive dependents.

    `holds` must be materialized and list the locks as non-null `seq`, `key` and `sole` columns.
    Duplicate locks are allowed.
    """
    state, progress = WorkingTable(), Progress()
    reached = state.save(seeds.selectExpr("seq", "true AS is_new").distinct())
    while True:
        with scratch_scope():
            reached = state.save(
                _merge_frontier(reached, _next_in_line(holds, reached.filter("is_new")))
            )
            if progress.is_done(reached.filter("is_new")):
                return reached.select("seq")
            if progress.has_stalled():
                remaining_locks = holds.filter(F.col("seq") >= progress.frontier)
                reached = state.save(
                    union_by_name([reached, _walk(remaining_locks, reached)])
                )


def _merge_frontier(reached: DataFrame, dependents: DataFrame) -> DataFrame:
    old = reached.selectExpr("seq", "false is_new")
    new = dependents.selectExpr("seq", "true is_new")
    return (
        union_by_name([old, new])
        .groupBy("seq")
        .agg(F.bool_and("is_new").alias("is_new"))
    )


def _next_in_line(holds: DataFrame, newest: DataFrame) -> DataFrame:
    earliest_locks = filter_by_keys(holds, newest.select("seq")).groupBy("key")
    earliest_locks = earliest_locks.agg(
        F.expr("min(seq) any_from"), F.expr("min(IF(sole, seq, NULL)) sole_from")
    )
    return lookup_join(holds, earliest_locks, "key", "inner").filter(
        "seq > IF(sole, any_from, sole_from)"
    )


def _walk(holds: DataFrame, reached: DataFrame) -> DataFrame:
    """Find further dependents in each chunk of the components that have newly reached requests."""

    def find_chunk_dependents(chunk: Iterator[tuple]) -> Iterator[tuple]:
        locked_keys, exclusive_keys = set(), set()
        for seq, rows in groupby(chunk, attrgetter("seq")):
            locks = list(rows)
            if locks[0].is_reached or any(
                lock.key in (locked_keys if lock.sole else exclusive_keys)
                for lock in locks
            ):
                locked_keys.update(lock.key for lock in locks)
                exclusive_keys.update(lock.key for lock in locks if lock.sole)
                if not locks[0].is_reached:
                    yield seq, True

    is_small = are_few(holds)
    components = materialize(in_circles(holds, holds.select("seq", "key"), is_small))
    frontier_locks = filter_by_keys(components, reached.filter("is_new").select("seq"))
    frontiers = frontier_locks.groupBy("circle").agg(F.min("seq").alias("frontier"))
    remaining_locks = lookup_join(components, frontiers, "circle", "inner").filter(
        "seq >= frontier"
    )
    flagged_locks = flag_matches(remaining_locks, reached.select("seq"), "is_reached")
    chunks = in_stretches(flagged_locks, "seq", is_small)
    return walk_stretches(
        chunks, ["seq"], find_chunk_dependents, "seq bigint, is_new boolean"
    )
