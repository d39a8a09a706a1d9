"""Child tables partitioned by parent key into numbered, independently readable sections.

Most parent keys are hashed into sections that are also Spark buckets, so aggregations and joins on
the parent key do not shuffle these rows. A bucket is read by a single task, so a hot key with too
many rows for one section is marked `crowded` and gets a dedicated section spread over many files.
Joins then broadcast the few hot parents instead of shuffling their child rows.

    weapons.parquet/_sections.json
    weapons.parquet/crowded=false/section_no=0/ ... section_no=15/
    weapons.parquet/crowded=true/section_no=16/
"""

from __future__ import annotations

import json
import math
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from holdfast.operators.joins import lookup_join
from holdfast.session import HOT_KEY_ROWS, PARTITION_ROWS, get_row_limit
from holdfast.sources.files import exists, qualify_path, read_text, write_text
from holdfast.sources.scratch import materialize, scratch_scope, write_parquet

_METADATA_FILE = "_sections.json"
_MIN_BUCKETS = 16
# With at least this many parent keys, no section may hold more than this fraction of them.
_MANY_PARENTS, _LARGEST_SHARE = 100, 0.25


@dataclass(frozen=True)
class SectionLayout:
    """`buckets` hash sections plus one per hot key in `crowded`, sorted by `parent` and `key`."""

    parent: str
    key: str
    buckets: int
    crowded: list[int | None]

    @classmethod
    @scratch_scope()
    def fitting(cls, df: DataFrame, parent_column: str, key: str) -> SectionLayout:
        """Compute the layout for `df`. It uses exact counts, so the result is deterministic."""
        spark = df.sparkSession
        parent_counts_df = materialize(df.groupBy(parent_column).count())
        total_rows, num_parents = parent_counts_df.agg(
            F.zeroifnull(F.sum("count")), F.count("*")
        ).first()
        num_buckets = max(
            math.ceil(total_rows / get_row_limit(spark, PARTITION_ROWS)), _MIN_BUCKETS
        )
        hot_keys_df = parent_counts_df.filter(
            F.col("count")
            > max(get_row_limit(spark, HOT_KEY_ROWS), total_rows / num_buckets)
        )
        layout = cls(
            parent_column,
            key,
            num_buckets,
            sorted((row[0] for row in hot_keys_df.collect()), key=str),
        )
        while (
            num_parents >= _MANY_PARENTS
            and layout._most_parents(parent_counts_df) > _LARGEST_SHARE * num_parents
        ):
            layout = replace(layout, buckets=layout.buckets + 1)
        return layout

    def section(self, parent_key: Column) -> Column:
        """Return the `section_no` for a parent key. Spark constant-folds it for a literal key."""
        bucket = F.pmod(F.hash(parent_key), F.lit(self.buckets))
        hot_keys = F.lit([str(key) for key in self.crowded]).cast("array<string>")
        hot_key_position = F.array_position(
            hot_keys, F.coalesce(parent_key.cast("string"), F.lit("None"))
        )
        section_no = F.when(
            hot_key_position > 0, self.buckets + hot_key_position - 1
        ).otherwise(bucket)
        return (section_no if self.crowded else bucket).cast("int").alias("section_no")

    def _most_parents(self, parents_df: DataFrame) -> int:
        section_counts_df = parents_df.groupBy(self.section(F.col(self.parent))).count()
        return section_counts_df.agg(F.max("count")).first()[0]


class ParentPartitionedTable(NamedTuple):
    """A table's `rows`, to be written in sections by `parent`, sorted by `parent` and `key`."""

    rows: DataFrame
    parent: str
    key: str


@write_parquet.register
def _write_sections(table: ParentPartitionedTable, path: str) -> DataFrame:
    df, parent_column, key = table
    spark = df.sparkSession
    layout = SectionLayout.fitting(*table)
    with_section_df = df.select("*", layout.section(F.col(parent_column)))
    sort_columns = ("section_no", parent_column, key)
    write_text(
        spark,
        f"{path}/{_METADATA_FILE}",
        json.dumps([df.schema.toDDL(), asdict(layout)]),
    )
    bucketed_df = with_section_df.filter(
        F.col("section_no") < layout.buckets
    ).repartition(layout.buckets, parent_column)
    writer = bucketed_df.write.partitionBy("section_no")
    writer = writer.bucketBy(layout.buckets, parent_column).sortBy(parent_column, key)
    with _temporary_catalog_name(spark) as table_name:
        writer.saveAsTable(
            table_name, "parquet", path=qualify_path(spark, f"{path}/crowded=false")
        )
    if layout.crowded:
        hot_rows_df = with_section_df.filter(F.col("section_no") >= layout.buckets)
        sorted_df = hot_rows_df.repartitionByRange(*sort_columns).sortWithinPartitions(
            *sort_columns
        )
        sorted_df.write.partitionBy("section_no").parquet(f"{path}/crowded=true")
    return SectionedTable(spark, path).listed()


class SectionedTable:
    """A reader for a table written to `path` as a `ParentPartitionedTable`."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark, self._path = spark, path
        self._schema, layout = json.loads(read_text(spark, f"{path}/{_METADATA_FILE}"))
        self.layout = SectionLayout(**layout)

    @classmethod
    def at(cls, spark: SparkSession, path: str) -> SectionedTable | None:
        """Open the table at `path`, or return None if it has no section metadata."""
        return cls(spark, path) if exists(spark, f"{path}/{_METADATA_FILE}") else None

    def children_of(self, parent_id: int | None) -> DataFrame:
        """Return the rows for one parent key, which may be null, scanning only its section."""
        parent_key = F.lit(parent_id).cast("bigint")
        section_df = self._files().filter(
            F.col("section_no") == self.layout.section(parent_key)
        )
        return section_df.filter(parent_key.eqNullSafe(F.col(self.layout.parent))).drop(
            "section_no"
        )

    def shares(self) -> list[DataFrame]:
        """Return the bucketed rows, read as a Spark bucketed table, then any hot key rows."""
        layout = self.layout
        path = qualify_path(self._spark, f"{self._path}/crowded=false")
        with _temporary_catalog_name(self._spark) as table_name:
            self._spark.sql(
                f"CREATE TABLE {table_name} ({self._schema}) USING parquet "
                f"OPTIONS (recursiveFileLookup true) CLUSTERED BY ({layout.parent}) "
                f"SORTED BY ({layout.parent}, {layout.key}) INTO {layout.buckets} BUCKETS "
                f"LOCATION {path!r}"
            )
            bucketed_df = self._spark.table(table_name)
        if not layout.crowded:
            return [bucketed_df]
        return [
            bucketed_df,
            self._files()
            .filter(F.col("section_no") >= layout.buckets)
            .drop("section_no"),
        ]

    def listed(self) -> DataFrame:
        """Return all rows with their `section_no` and 1-based file-order `position` within it."""
        df = self._files().select("*", "_metadata.file_name", "_metadata.row_index")
        file_row_counts_df = df.groupBy("section_no", "file_name").count()
        running_count = F.sum("count").over(
            Window.partitionBy("section_no").orderBy("file_name")
        )
        offsets_df = file_row_counts_df.select(
            "section_no", "file_name", (running_count - F.col("count")).alias("offset")
        )
        joined_df = lookup_join(
            df, materialize(offsets_df), ["section_no", "file_name"], "inner"
        )
        return joined_df.selectExpr(
            *df.columns[:-2], "offset + row_index + 1 AS position"
        )

    def _files(self) -> DataFrame:
        schema = f"{self._schema}, crowded string, section_no int"
        return self._spark.read.schema(schema).parquet(self._path).drop("crowded")


@contextmanager
def _temporary_catalog_name(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary catalog table name and drop the table on exit.

    Spark supports bucketing only for catalog tables. Dropping an external table keeps its files.
    """
    table_name = f"holdfast_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
