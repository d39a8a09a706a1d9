"""Late-request handling for jobs whose keys are independent of each other.

A late request can only affect subsequent requests for the same item, resident or house. Only those
requests are rolled back, using the job's logs, and replayed through its `apply` function. The number
of rows revalidated and written depends on the affected keys, not on how late the request is.
"""

from __future__ import annotations

from collections import ChainMap
from collections.abc import Callable
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from holdfast.operators.joins import union_by_name
from holdfast.operators.merge import merge_changes
from holdfast.operators.revisions import filter_by_keys
from holdfast.schema import Tables
from holdfast.session import run_concurrently
from holdfast.sources.scratch import materialize
from holdfast.streaming.runner import Backlog, Correction, StreamJob

# Takes the current tables and a backlog; returns the backlog requests that late requests can affect.
ReplayScopeFn = Callable[[Tables, Backlog], DataFrame]
# Takes the current tables and the rows to retract per log; returns the changes that roll them back.
UndoFn = Callable[[Tables, Tables], Tables]


def scope_by_columns(*key_columns: str) -> ReplayScopeFn:
    """Build the replay scope for a job where only requests with equal `key_columns` interact.

    A request with a null key column matches no row, so it cannot change anything.
    """

    def get_affected_requests(tables: Tables, backlog: Backlog) -> DataFrame:
        return filter_by_keys(
            backlog.requests, materialize(backlog.fresh.select(*key_columns).distinct())
        )

    return get_affected_requests


def with_replay(job: StreamJob, reach: ReplayScopeFn, undo: UndoFn) -> StreamJob:
    """Return a copy of `job` that, on late data, undoes and replays the requests `reach` selects.

    For each keyed table, `undo` must return the same columns as the job's `apply`.
    """

    def correct(tables: Tables, backlog: Backlog) -> Correction:
        requests = materialize(reach(tables, backlog))
        spark = requests.sparkSession
        seqs = requests.select("seq")
        retracted = _stored(
            spark, {name: filter_by_keys(backlog.log(name), seqs) for name in job.logs}
        )
        reversals = _stored(spark, undo(tables, retracted))
        base_tables = {
            name: merge_changes(tables[name], reversals[name], *key)
            for name, key in job.keys.items()
        }
        replayed = dict(job.apply(ChainMap(base_tables, tables), requests))
        for name, key in job.keys.items():
            unmatched_reversals = reversals[name].join(
                replayed[name].select(*key), list(key), "left_anti"
            )
            replayed[name] = union_by_name([replayed[name], unmatched_reversals])
        return Correction(replayed, retracted=retracted)

    return replace(job, correct=correct)


def _stored(spark: SparkSession, tables: Tables) -> Tables:
    return run_concurrently(
        spark, {name: partial(materialize, df) for name, df in tables.items()}
    )
