"""Intermediate tables in the cluster's shared checkpoint directory.

Lineage is truncated by writing Parquet and reading it back. The resulting table survives executor
loss, supports column pruning, and gives the optimizer accurate size statistics, so that it is
broadcast in joins only when it really is small.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import singledispatch

from pyspark.sql import DataFrame, SparkSession

from holdfast.sources.files import resolve_hadoop_path

# Intermediate tables are short-lived and rarely reread, so prefer write speed over file size.
_FAST_WRITE_OPTIONS = {
    "parquet.enable.dictionary": "false",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
}
_scope: ContextVar[list[WorkingTable] | None] = ContextVar(
    "scratch_scope", default=None
)


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """The path of an unused folder under `spark.checkpoint.dir`."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="holdfast-"))
        checkpoint_dir = sc.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/holdfast-{sc.applicationId}/{prefix}-{uuid.uuid4().hex}"


@singledispatch
def write_parquet(rows: DataFrame, path: str, **options: str) -> DataFrame:
    """Write `rows` as Parquet to `path`, which must not exist, and read them back.

    Modules that implement other table layouts register overloads for their own `rows` types.
    """
    rows.write.mode("errorifexists").options(**options).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


class WorkingTable:
    """A checkpoint of a loop's state. Each save replaces the last, keeping storage bounded."""

    def __init__(self) -> None:
        self._saved = None
        if (scope := _scope.get()) is not None:
            scope.append(self)

    def save(self, rows: DataFrame) -> DataFrame:
        """Write `rows` to a new directory and read them back, deleting the previous checkpoint."""
        path = new_scratch_path(rows.sparkSession, "scratch")
        saved_df = write_parquet(rows, path, **_FAST_WRITE_OPTIONS)
        self.discard()
        file_system, hadoop_path = self._saved = resolve_hadoop_path(
            rows.sparkSession, path
        )
        file_system.deleteOnExit(hadoop_path)
        return saved_df

    def discard(self) -> None:
        """Delete the directory created by the last `save`."""
        if self._saved is not None:
            file_system, hadoop_path = self._saved
            file_system.cancelDeleteOnExit(hadoop_path)
            file_system.delete(hadoop_path, True)
            self._saved = None


class ScratchStore:
    """A store of intermediate tables, retained until the scope in which it was created exits."""

    def __init__(self) -> None:
        self._context = copy_context()

    def add(self, rows: DataFrame) -> DataFrame:
        """Write `rows` to a new directory and read them back."""
        return self._context.run(WorkingTable).save(rows)


def materialize(rows: DataFrame) -> DataFrame:
    """Compute `rows` once and keep them until the enclosing `scratch_scope` or application ends."""
    return WorkingTable().save(rows)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the intermediate tables created in a block or decorated function when it exits.

    Use it for one loop iteration, one micro-batch, or a job whose result is read from its output.
    """
    scoped_tables: list[WorkingTable] = []
    token = _scope.set(scoped_tables)
    try:
        yield
    finally:
        _scope.reset(token)
        for table in scoped_tables:
            table.discard()
