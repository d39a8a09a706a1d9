"""Jobs that partition tables by primary key for small batches, or by parent key for reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.operators.joins import union_by_name
from holdfast.operators.totals import with_totals
from holdfast.schema import SITE_FOREIGN_KEYS, TABLES, table_named
from holdfast.sources.partitions import Partitions
from holdfast.sources.sections import ParentPartitionedTable
from holdfast.sources.tables import TableFolder
from holdfast.sources.versions import Version


def partition_by_key(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the ten tables with totals, partitioned by key; return row counts per partition.

    When run in place on the result, `update_by_key`, `delete_rows` and `refresh_affected` read and
    write only the partitions affected by their batch.
    """
    db = TableFolder(spark, data_dir)
    tables = {table.name: db[table.name] for table in TABLES} | with_totals(db)
    partitioned = {
        t.name: Partitions.of(tables[t.name], t.key, db[t.name].count()) for t in TABLES
    }
    with Version(spark, output_dir) as version:
        written = version.write(partitioned)
    row_partitions = union_by_name(
        df.select(
            F.lit(name).alias("table_name"),
            partitioned[name].number().alias("partition_no"),
        )
        for name, df in written.items()
    )
    return row_partitions.groupBy(*row_partitions.columns).agg(
        F.count("*").alias("row_count")
    )


def store_children_by_parent(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write supplies, residents and workers partitioned by store, house and workplace respectively.

    A parent's rows can then be read from a single partition (section), and totals and reports avoid
    shuffling these tables. Returns the section number and position of each written row.
    """
    db = TableFolder(spark, data_dir)
    tables = {
        n: ParentPartitionedTable(db[n], fk.column, table_named(n).key)
        for n, fk in SITE_FOREIGN_KEYS.items()
    }
    with Version(spark, output_dir) as version:
        written = version.write(tables)
    return union_by_name(
        written[name].selectExpr(
            f"'{name}' AS table_name",
            f"{table.key} AS row_id",
            f"{table.parent} AS parent_key",
            "section_no",
            "position",
        )
        for name, table in tables.items()
    )


def children_of(
    spark: SparkSession, data_dir: str, table: str, parent: int | None = None
) -> DataFrame:
    """Return child rows whose store, house or workplace key is `parent`; None matches null keys."""
    db = TableFolder(spark, data_dir)
    if partitioned := db.sections(table):
        return partitioned.children_of(parent)
    return db[table].filter(F.col(SITE_FOREIGN_KEYS[table].column).eqNullSafe(parent))
