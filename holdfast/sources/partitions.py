"""Tables hash-partitioned by key, so that a batch reads and rewrites only affected partitions.

A version may contain a subset of a table's partitions. As with whole tables, each partition is
read from the latest version that contains it. The partition column name, such as `part_of_64`,
encodes the partition count, so readers need no metadata beyond the directory names.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from holdfast.operators.merge import merge_changes
from holdfast.session import PARTITION_ROWS, get_row_limit, get_shuffle_partitions
from holdfast.sources.files import list_entries, write_text
from holdfast.sources.scratch import write_parquet

_PARTITION_DIR_PATTERN = re.compile(r"part_of_(\d+)=(\d+)")
_MIN_PARTITIONS = 8


@dataclass(frozen=True)
class Partitions:
    """The `rows` in partitions `numbers` of a table hashed by `key` into `count` partitions."""

    rows: DataFrame
    key: str
    count: int
    numbers: Sequence[int]

    @classmethod
    def of(cls, df: DataFrame, key: str, estimated_rows: int) -> Partitions:
        """Partition a whole table, targeting `spark.holdfast.partitionRows` rows per partition."""
        num_partitions = math.ceil(
            estimated_rows / get_row_limit(df.sparkSession, PARTITION_ROWS)
        )
        num_partitions = max(num_partitions, _MIN_PARTITIONS)
        return cls(df, key, num_partitions, range(num_partitions))

    @property
    def column(self) -> str:
        return f"part_of_{self.count}"

    def number(self) -> Column:
        """Return an expression that computes a row's partition ID from its key."""
        return (
            F.pmod(F.xxhash64(self.key), F.lit(self.count))
            .cast("int")
            .alias(self.column)
        )

    def around(self, keys_df: DataFrame) -> DataFrame:
        """Read the partitions that the given keys hash to, using dynamic partition pruning."""
        partition_ids_df = (
            keys_df.dropna(subset=self.key).select(self.number()).distinct()
        )
        # Spark prunes only if the other join side has a filter. This side has at most `count` rows.
        broadcast_ids_df = F.broadcast(partition_ids_df.filter(F.col(self.column) >= 0))
        return self.rows.join(broadcast_ids_df, self.column, "left_semi").drop(
            self.column
        )

    def merged(self, changes_df: DataFrame) -> Partitions:
        """Merge `changes_df` into the stored rows and return only the affected partitions."""
        partition_ids = sorted(
            partition_id
            for (partition_id,) in changes_df.select(self.number()).distinct().collect()
        )
        existing_df = self.rows.filter(F.col(self.column).isin(partition_ids)).drop(
            self.column
        )
        return replace(
            self,
            rows=merge_changes(existing_df, changes_df, self.key),
            numbers=partition_ids,
        )


@write_parquet.register
def _write_partitions(table: Partitions, path: str) -> DataFrame:
    """Write a directory per partition, even if empty, so reads do not fall back to stale data."""
    if not table.numbers:
        return table.rows
    spark = table.rows.sparkSession
    with_partition_df = table.rows.select("*", table.number())
    repartitioned_df = with_partition_df.repartitionById(table.count, table.column)
    repartitioned_df.write.mode("errorifexists").partitionBy(table.column).parquet(path)
    expected_dirs = {f"{table.column}={partition_id}" for partition_id in table.numbers}
    if missing_dirs := sorted(expected_dirs.difference(list_entries(spark, path))):
        write_parquet(table.rows.limit(0), f"{path}/{missing_dirs.pop()}")
    for partition_dir in missing_dirs:
        write_text(spark, f"{path}/{partition_dir}/_EMPTY")
    return spark.read.schema(with_partition_df.schema).parquet(path).drop(table.column)


class ValuePartitionedTable(NamedTuple):
    """A table's `rows`, to be written partitioned by `column`."""

    rows: DataFrame
    column: str


@write_parquet.register
def _write_by_value(table: ValuePartitionedTable, path: str) -> DataFrame:
    """Write by value; range partitioning on the first two columns limits file count and skew."""
    df = table.rows
    sort_columns = [table.column, *table.rows.columns[:2]]
    repartitioned_df = df.repartitionByRange(
        get_shuffle_partitions(df.sparkSession), *sort_columns
    )
    repartitioned_df.sortWithinPartitions(*sort_columns).write.partitionBy(
        table.column
    ).parquet(path)
    return df


def get_latest_partitions(
    spark: SparkSession, version_paths: Iterable[str]
) -> list[str]:
    """Return each partition's latest path, given versions newest first; empty if unpartitioned."""
    latest_paths: dict[str, str] = {}
    for path in version_paths:
        matches = list(
            filter(
                None,
                map(
                    _PARTITION_DIR_PATTERN.fullmatch,
                    list_entries(spark, path, "part_of_*"),
                ),
            )
        )
        latest_paths = {
            match[0]: f"{path}/{match[0]}" for match in matches
        } | latest_paths
        if not latest_paths or matches and len(latest_paths) == int(matches[0][1]):
            return list(latest_paths.values())
    if latest_paths:
        raise FileNotFoundError(
            f"Partitions are missing beside {min(latest_paths.values())}."
        )
    return []


def create_cross_version_reader(spark: SparkSession, base_path: str) -> DataFrameReader:
    """Create a reader that combines partitions from versions under `base_path` into one table."""
    return spark.read.options(basePath=base_path, ignoreInvalidPartitionPaths=True)
