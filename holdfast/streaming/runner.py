"""Run a job over the change feed in micro-batches with exactly-once semantics.

Each micro-batch is first landed in the job's `Inbox`, which deduplicates on seq. This handles
arbitrarily late redeliveries, batches retried after a crash and even a lost stream checkpoint. All
pending requests are then applied. A job's state spans several tables, so it is kept in a versioned
directory rather than a state store, and each batch commits one version.

A new request may also arrive after a higher seq has been applied. An order-dependent job then
retracts and replays the affected requests, so its result is independent of batch boundaries and
arrival order. A job without a `correct` function replays everything since the last stable version.

Keyed tables are written as periodic full snapshots with only changed rows in between, so the write
volume of a small batch does not grow with table size. Logs are append-only; a correction records
the seqs of superseded rows in `retracted`.
"""

from __future__ import annotations

from collections import ChainMap
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from holdfast.operators.joins import union_by_name
from holdfast.operators.merge import merge_changes
from holdfast.schema import Tables
from holdfast.sources.feed import stream_requests
from holdfast.sources.scratch import new_scratch_path, scratch_scope
from holdfast.sources.tables import TableFolder, to_change_rows
from holdfast.sources.versions import (
    Version,
    list_committed_paths,
    list_committed_versions,
    parse_version_number,
)
from holdfast.streaming.inbox import Inbox


class StableSnapshot(NamedTuple):
    """The latest `tables` with no request missing up to their last seq, and the `log`s since then."""

    tables: Tables
    log: Callable[[str], DataFrame]


class Backlog(NamedTuple):
    """The request log from the earliest late request onward.

    requests  all requests in this range, whether applied or not
    fresh     the requests not yet applied
    log       returns the named job log for this seq range
    settled   returns a snapshot from before all late requests, for tables that cannot be rolled back
    """

    requests: DataFrame
    fresh: DataFrame
    log: Callable[[str], DataFrame]
    settled: Callable[[], StableSnapshot]


class Correction(NamedTuple):
    """The `tables` to write, in the format `apply` returns, and the `retracted` rows of each log."""

    tables: Tables
    retracted: Tables


@dataclass(frozen=True)
class StreamJob:
    """Definition of a streaming job's input, processing and state.

    wanted   SQL predicate that selects the job's requests
    apply    takes the current tables and new, deduplicated requests; returns the tables to write
    opening  derives the initial state from the stored tables before the first batch
    keys     key columns of each table for which `apply` returns only the changed rows
    logs     append-only tables in which each row carries the seq that produced it
    ordered  whether the result depends on applying requests in seq order
    correct  takes the current tables and a backlog; returns only the changes late requests cause
    """

    wanted: str = "true"
    apply: Callable[[Tables, DataFrame], Tables] = lambda tables, requests: {}
    opening: Callable[[TableFolder], Tables] = lambda db: {}
    keys: Mapping[str, tuple[str, ...]] = field(default_factory=dict)
    logs: tuple[str, ...] = ()
    ordered: bool = True
    correct: Callable[[Tables, Backlog], Correction] | None = None


class StreamState:
    """A streaming job's tables, as of its last committed micro-batch."""

    def __init__(
        self,
        job: StreamJob,
        db: TableFolder,
        state_dir: str | None = None,
        full_every: int = 20,
    ) -> None:
        self.job = job
        self.spark = db.spark
        self.folder = state_dir or new_scratch_path(db.spark, "stream")
        self.full_every = full_every
        self.inbox = Inbox(db.spark, f"{self.folder}/requests.parquet")
        self._db = db
        self._resume()

    def __getitem__(self, name: str) -> DataFrame:
        """Return the latest committed version of a table, falling back to the source table."""
        return self._tables_in(self._in_use)[name]

    def log(self, name: str, since: int | None = None) -> DataFrame:
        """Return a log's non-retracted rows, optionally only those from seq `since` onward."""
        first_batch = 0 if since is None else self._first_batch_from(since)
        versions = list_committed_versions(self.spark, self.folder)
        versions = [
            version
            for version in versions
            if parse_version_number(version) >= first_batch
        ]
        df = self.spark.read.parquet(
            *(f"{self.folder}/{v}/{name}.parquet" for v in versions)
        )
        if paths := list_committed_paths(
            self.spark, self.folder, "retracted", versions
        ):
            retracted = self.spark.read.parquet(*paths).filter(F.col("log") == name)
            tombstones = retracted.selectExpr(
                "seq AS void_seq", "version AS void_before"
            )
            df = df.join(
                tombstones,
                F.expr("seq = void_seq AND version < void_before"),
                "left_anti",
            )
        return (df if since is None else df.filter(F.col("seq") >= since)).drop(
            "version"
        )

    def start(self, feed: DataFrame, **trigger: str | bool) -> StreamingQuery:
        """Start processing the streaming `feed`. `trigger` is passed to the stream writer."""
        self._resume()
        self._apply_landed()
        return self._start(feed, trigger, defer_late=False)

    def catch_up(self, feed: DataFrame) -> StreamState:
        """Process all available data in the streaming `feed`, then stop.

        Out-of-order batches are deferred and handled in a single replay at the end.
        """
        self._resume()
        self._start(feed, {"availableNow": True}, defer_late=True).awaitTermination()
        self._apply_landed()
        return self

    def apply_batch(self, batch: DataFrame, defer_late: bool = False) -> None:
        """Ingest one micro-batch and commit its changes atomically.

        With `defer_late`, a batch that requires a replay is only landed, and a later call
        applies it. A batch with no new requests commits nothing.
        """
        self.inbox.land(batch.filter(self.job.wanted), self._number, self._last_seq)
        self._apply_landed(defer_late)

    def _start(
        self, feed: DataFrame, trigger: Mapping, defer_late: bool
    ) -> StreamingQuery:
        writer = feed.writeStream.foreachBatch(
            lambda batch, _: self.apply_batch(batch, defer_late)
        )
        writer = writer.option("checkpointLocation", f"{self.folder}/_checkpoint")
        return (writer.trigger(**trigger) if trigger else writer).start()

    def _resume(self) -> None:
        """Restore state from the initial version, the latest full snapshot and all later versions."""
        self._number, self._last_seq, self._full_copy, self._in_use = 0, None, 0, []
        if versions := list_committed_versions(self.spark, self.folder):
            self._last_seq, self._full_copy = self._tables_in(versions)[
                "progress"
            ].first()
            self._advance(versions)

    def _advance(self, versions: list[str]) -> None:
        self._in_use = [
            v for v in versions if not 0 < parse_version_number(v) < self._full_copy
        ]
        self._number = parse_version_number(versions[-1]) + 1

    def _tables_in(self, versions: list[str]) -> Tables:
        return TableFolder(self.spark, self.folder, versions, fallback=self._db)

    def _first_batch_from(self, seq: int) -> int:
        return self.inbox.requests(seq).agg(F.min("batch")).first()[0]

    @scratch_scope()
    def _apply_landed(self, defer_late: bool = False) -> None:
        new_requests = self.inbox.batch(self._number)
        min_seq, max_seq = new_requests.agg(F.min("seq"), F.max("seq")).first()
        high_water_marks = [seq for seq in (self._last_seq, max_seq) if seq is not None]
        is_late = (
            self.job.ordered and len(high_water_marks) == 2 and min_seq < self._last_seq
        )
        if min_seq is None and self._number or is_late and defer_late:
            return
        tables = self._tables_in(self._in_use)
        last_seq = max(high_water_marks, default=None)
        is_snapshot_due = self._number >= self._full_copy + self.full_every
        if not self._number:
            self._commit(self._from_scratch([], new_requests), last_seq, in_full=True)
        elif is_late and self.job.correct is None:
            self._commit(self._going_back(min_seq), last_seq, in_full=True)
        else:
            change = self._corrected(tables, new_requests, min_seq if is_late else None)
            if is_snapshot_due:
                change = change._replace(tables=self._in_full(tables, change.tables))
            self._commit(change, last_seq, in_full=is_snapshot_due)

    def _corrected(
        self, tables: Tables, new_requests: DataFrame, min_late_seq: int | None
    ) -> Correction:
        if min_late_seq is None:
            return Correction(self.job.apply(tables, new_requests), {})
        requests = self.inbox.requests(min_late_seq).drop("batch")
        read_log = partial(self.log, since=min_late_seq)
        get_snapshot = partial(self._settled, min_late_seq)
        return self.job.correct(
            tables, Backlog(requests, new_requests, read_log, get_snapshot)
        )

    def _sound_before(self, since: int) -> tuple[list[str], int]:
        """Return the versions up to the last stable one before `since`, and the seq to replay from.

        A version is stable if no request up to its last seq landed in a later batch.
        """
        while True:
            first_batch = self._first_batch_from(since)
            later_requests = self.inbox.requests().filter(F.col("batch") >= first_batch)
            (min_seq,) = later_requests.agg(F.min("seq")).first()
            if min_seq == since:
                break
            since = min_seq
        versions = list_committed_versions(self.spark, self.folder)
        return [
            version
            for version in versions
            if parse_version_number(version) < first_batch
        ], since

    def _settled(self, before_seq: int) -> StableSnapshot:
        stable_versions, since = self._sound_before(before_seq)
        initial_tables = {} if stable_versions else dict(self.job.opening(self._db))
        return StableSnapshot(
            ChainMap(initial_tables, self._tables_in(stable_versions)),
            partial(self.log, since=since),
        )

    def _going_back(self, before_seq: int) -> Correction:
        """Replay all requests since the last stable version."""
        stable_versions, since = self._sound_before(before_seq)
        requests = self.inbox.requests(since).drop("batch")
        retracted = {name: self.log(name, since) for name in self.job.logs}
        return self._from_scratch(stable_versions, requests)._replace(
            retracted=retracted
        )

    def _from_scratch(self, versions: list[str], requests: DataFrame) -> Correction:
        """Build full tables by applying `requests` on top of `versions`, or else the initial state."""
        initial_tables = {} if versions else dict(self.job.opening(self._db))
        tables = ChainMap(initial_tables, self._tables_in(versions))
        return Correction(
            initial_tables | self._in_full(tables, self.job.apply(tables, requests)), {}
        )

    def _in_full(self, tables: Tables, outputs: Tables) -> dict[str, DataFrame]:
        table_keys = self.job.keys.items()
        snapshots = {
            name: merge_changes(tables[name], outputs[name], *key)
            for name, key in table_keys
        }
        return {**outputs, **snapshots}

    def _commit(self, change: Correction, last_seq: int | None, in_full: bool) -> None:
        to_write = dict(change.tables)
        version_col = F.lit(self._number).alias("version")
        snapshot_version = self._number if in_full else self._full_copy
        for name, key in () if in_full else self.job.keys.items():
            to_write[f"{name}_changes"] = to_change_rows(
                to_write.pop(name), key, self._number
            )
        for name in self.job.logs:
            to_write[name] = to_write[name].select("*", version_col)
        if change.retracted:
            to_write["retracted"] = union_by_name(
                df.select(F.lit(name).alias("log"), "seq", version_col)
                for name, df in change.retracted.items()
            )
        to_write["progress"] = self.spark.range(1, numPartitions=1).select(
            F.lit(last_seq).cast("bigint").alias("last_seq"),
            F.lit(snapshot_version).alias("full_copy"),
        )
        with Version(self.spark, self.folder, self._number) as version:
            version.write(to_write)
        self._last_seq, self._full_copy = last_seq, snapshot_version
        self._advance([*self._in_use, version.name])


def run_stream(
    spark: SparkSession,
    job: StreamJob,
    data_dir: str,
    state_dir: str | None = None,
    files_per_batch: int | None = None,
) -> StreamState:
    """Run `job` over all available feed data in `data_dir`, resuming from `state_dir`."""
    state = StreamState(job, TableFolder(spark, data_dir), state_dir)
    return state.catch_up(stream_requests(spark, data_dir, files_per_batch))
