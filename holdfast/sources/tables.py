"""Read the tables in a data folder using their declared schemas.

A table is read from the latest committed version that contains it, or else from `<name>.parquet`.
Streams write most versions of a table as `<name>_changes`, which are merged on read, so a stream's
state folder can be read like any other. Tables stored in `partitions` or `sections` also work.
"""

from __future__ import annotations

from collections import ChainMap
from collections.abc import Callable, Iterator, Sequence
from itertools import takewhile

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from holdfast.operators.joins import union_by_name
from holdfast.operators.merge import latest, merge_changes
from holdfast.schema import (
    DECLARED_COLUMNS,
    SITE_FOREIGN_KEYS,
    TOTALS,
    Tables,
    to_ddl,
    table_named,
)
from holdfast.sources.files import exists
from holdfast.sources.partitions import (
    Partitions,
    create_cross_version_reader,
    get_latest_partitions,
)
from holdfast.sources.scratch import materialize
from holdfast.sources.sections import SectionedTable
from holdfast.sources.versions import list_committed_versions


class SchemaError(ValueError):
    """Raised when a file is missing columns from its table's declared schema."""


class TableFolder(dict):
    """A lazily loaded mapping of table names to DataFrames for a data folder.

    All tables reflect a snapshot taken when the folder was opened; later commits are not visible.
    Declared tables have their declared columns and types, plus any totals stored with them. A
    missing column is an error, since Parquet would otherwise read it as all null.

    Callers that track `versions` may pass the ones to read, and a `fallback` for other tables.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        versions: Sequence[str] | None = None,
        fallback: Tables | None = None,
    ) -> None:
        super().__init__()
        self.spark = spark
        self.folder = folder
        self._versions = (
            list_committed_versions(spark, folder) if versions is None else versions
        )
        self._fallback = fallback
        self._partitions: dict[str, Partitions | None] = {}

    def __missing__(self, name: str) -> DataFrame:
        path = next(self._copies(name), None)
        if path is None and self._fallback is not None:
            return self._fallback[name]
        if partitions := self.partitions(name):
            df = partitions.rows.drop(partitions.column)
        elif sections := self.sections(name):
            df = union_by_name(sections.shares())
        else:
            df = _read_with_declared_schema(
                self.spark.read, name, [path or f"{self.folder}/{name}.parquet"]
            )
        newer_versions = takewhile(
            lambda v: f"{self.folder}/{v}" > (path or ""), reversed(self._versions)
        )
        self[name] = merge_change_files(
            df, list(self._copies(f"{name}_changes", newer_versions))
        )
        return self[name]

    def holds(self, name: str) -> bool:
        """Return whether the table exists in the folder."""
        return any(self._copies(name)) or exists(
            self.spark, f"{self.folder}/{name}.parquet"
        )

    def partitions(self, name: str) -> Partitions | None:
        """Return the table's partitions, or None if it is not partitioned by key."""
        if name not in self._partitions:
            partitions = None
            if folders := get_latest_partitions(self.spark, self._copies(name)):
                df = _read_with_declared_schema(
                    create_cross_version_reader(self.spark, self.folder), name, folders
                )
                partitions = Partitions(
                    df, table_named(name).key, len(folders), range(len(folders))
                )
            self._partitions[name] = partitions
        return self._partitions[name]

    def around(self, name: str, keys: DataFrame) -> DataFrame:
        """Return a superset of the rows matching `keys`, pruning partitions where possible."""
        partitions = self.partitions(name)
        return partitions.around(keys) if partitions else self[name]

    def sections(self, name: str) -> SectionedTable | None:
        """Return the table's sections, or None if it is not sectioned by parent."""
        path = next(self._copies(name), None)
        return path and SectionedTable.at(self.spark, path)

    def by_parent(
        self, child: str, parent: str, query: Callable[[Tables], DataFrame]
    ) -> DataFrame:
        """Run a `query` that processes each `parent` row and its `child` rows independently.

        On a sectioned table, it runs once for parents of bucketed rows and once for skewed parents.
        """
        sections = self.sections(child)
        foreign_key = SITE_FOREIGN_KEYS[child]
        if not (sections and sections.layout.crowded):
            return query(self)
        is_skewed = (
            sections.layout.section(F.col(foreign_key.parent_column))
            >= sections.layout.buckets
        )
        bucketed_parents, skewed_parents = (
            self[parent].filter(condition) for condition in (~is_skewed, is_skewed)
        )
        subsets = zip(
            sections.shares(), [bucketed_parents, materialize(skewed_parents)]
        )
        return union_by_name(
            query(ChainMap({child: child_df, parent: parent_df}, self))
            for child_df, parent_df in subsets
        )

    def _copies(
        self, name: str, versions: Iterator[str] | None = None
    ) -> Iterator[str]:
        """Lazily yield the table's path in each version that contains it, newest first."""
        paths = (
            f"{self.folder}/{v}/{name}.parquet"
            for v in versions or reversed(self._versions)
        )
        return (path for path in paths if exists(self.spark, path))


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a single table from a data folder."""
    return TableFolder(spark, folder)[name]


def to_change_rows(changes: DataFrame, keys: Sequence[str], version: int) -> DataFrame:
    """Format changed rows for `<name>_changes`: key columns, `version`, then value columns."""
    value_columns = (column for column in changes.columns if column not in keys)
    return changes.select(*keys, F.lit(version).alias("version"), *value_columns)


def merge_change_files(snapshot: DataFrame, paths: Sequence[str]) -> DataFrame:
    """Merge the latest change per key from the files at `paths` into a full table snapshot."""
    if not paths:
        return snapshot
    changes = snapshot.sparkSession.read.parquet(*paths)
    keys = changes.columns[: changes.columns.index("version")]
    return merge_changes(snapshot, latest(changes, *keys, by="version"), *keys)


def _read_with_declared_schema(
    reader: DataFrameReader, name: str, paths: Sequence[str]
) -> DataFrame:
    df = reader.parquet(*paths)
    if name not in DECLARED_COLUMNS:
        return df
    return reader.schema(_resolve_schema(name, paths[0], df.columns)).parquet(*paths)


def _resolve_schema(name: str, path: str, actual_columns: list[str]) -> str:
    missing = [
        column for column in DECLARED_COLUMNS[name] if column not in actual_columns
    ]
    if missing:
        raise SchemaError(f"{path} lacks the declared columns: {', '.join(missing)}")
    totals = {
        t.name: t.type for t in TOTALS if t.parent == name and t.name in actual_columns
    }
    return to_ddl({**DECLARED_COLUMNS[name], **totals})
