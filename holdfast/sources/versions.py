"""Versioned output folders with atomic multi-table commits.

A run writes its tables to its own subfolder and then adds a commit marker. Readers see only
committed versions, so an interrupted run leaves the earlier tables usable and a rerun supersedes
them. Nothing is renamed, overwritten or deleted, which also makes this safe on object stores. A
folder supports only one writer at a time.
"""

from __future__ import annotations

import re
import uuid
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from holdfast.schema import Tables
from holdfast.session import run_concurrently
from holdfast.sources.files import subfolders_holding, write_text
from holdfast.sources.scratch import new_scratch_path, write_parquet

_COMMIT_MARKER = "_COMMITTED"
_VERSION_NAME_PATTERN = re.compile(r"v(\d{10})-[0-9a-f]+")


def list_committed_versions(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of the committed versions in `folder`, oldest first."""
    return list(
        filter(
            _VERSION_NAME_PATTERN.fullmatch,
            subfolders_holding(spark, folder, _COMMIT_MARKER),
        )
    )


def parse_version_number(name: str) -> int:
    """Extract the version number from a version name."""
    return int(_VERSION_NAME_PATTERN.fullmatch(name)[1])


def list_committed_paths(
    spark: SparkSession, folder: str, table: str, versions: list[str]
) -> list[str]:
    """Return the path of `table` in each of the `versions` that contains it."""
    versions_with_table = (
        set(subfolders_holding(spark, folder, f"{table}.parquet")) if versions else ()
    )
    return [
        f"{folder}/{name}/{table}.parquet"
        for name in versions
        if name in versions_with_table
    ]


class Version:
    """The next version of an output folder. As a context manager it commits on success.

    Writers that track the version number can pass `number` to avoid listing the folder.
    """

    def __init__(
        self, spark: SparkSession, folder: str | None = None, number: int | None = None
    ) -> None:
        folder = folder or new_scratch_path(spark, "output")
        if number is None:
            committed_versions = list_committed_versions(spark, folder)
            number = (
                parse_version_number(committed_versions[-1]) + 1
                if committed_versions
                else 0
            )
        self.spark = spark
        self.folder = folder
        self.number = number
        self.name = f"v{self.number:010d}-{uuid.uuid4().hex[:8]}"
        self.path = f"{folder}/{self.name}"

    def write(self, tables: Tables) -> dict[str, DataFrame]:
        """Write the tables concurrently and return DataFrames backed by the written files."""
        writes = {
            name: partial(write_parquet, df, f"{self.path}/{name}.parquet")
            for name, df in tables.items()
        }
        return run_concurrently(self.spark, writes)

    def commit(self) -> None:
        """Atomically make everything written so far visible to readers."""
        write_text(self.spark, f"{self.path}/{_COMMIT_MARKER}")

    def __enter__(self) -> Version:
        return self

    def __exit__(self, error_type, error, traceback) -> None:
        if error_type is None:
            self.commit()
