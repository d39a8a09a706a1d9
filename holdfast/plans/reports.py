"""Management reports on housing, workforce and stock."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from holdfast.operators import reports
from holdfast.operators.joins import union_by_name
from holdfast.operators.totals import with_totals
from holdfast.schema import TABLES, Tables
from holdfast.sources.scratch import scratch_scope
from holdfast.sources.tables import TableFolder
from holdfast.sources.versions import Version


def house_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every house with all its columns and its resident count."""
    db = TableFolder(spark, data_dir)
    return db.by_parent("residents", "houses", reports.house_scan)


def house_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each house's capacity and occupancy."""
    db = TableFolder(spark, data_dir)
    return db.by_parent("residents", "houses", reports.house_occupancy)


def residents_with_house(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return residents joined to their houses."""
    db = TableFolder(spark, data_dir)
    return db.by_parent("residents", "houses", reports.residents_with_house)


def workers_with_workplace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each assigned worker with the facility kind of their workplace."""
    db = TableFolder(spark, data_dir)
    return db.by_parent("workers", "facilities", reports.workers_with_workplace)


def weapons_by_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weapons joined to their warehouses."""
    db = TableFolder(spark, data_dir)
    return db.by_parent("weapons", "warehouses", reports.weapons_by_warehouse)


def medicines_by_clinic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each medicine with its clinic and that clinic's medicine count."""
    db = TableFolder(spark, data_dir)
    return db.by_parent("medicines", "clinics", reports.medicines_by_clinic)


def residents_per_house(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the residents in each house."""
    db = TableFolder(spark, data_dir)
    return db.by_parent("residents", "houses", reports.residents_per_house)


def facility_inventory(
    spark: SparkSession, data_dir: str, facility_ids: Sequence[int] | None = None
) -> DataFrame:
    """Return weapons, total food and medicines per store, optionally filtered to `facility_ids`."""
    return reports.facility_inventory(TableFolder(spark, data_dir), facility_ids)


def query_tables(spark: SparkSession, data_dir: str, sql: str) -> DataFrame:
    """Register the ten tables with their totals as temporary views and run a Spark SQL query."""
    db = TableFolder(spark, data_dir)
    tables_with_totals = with_totals(db)
    for table in TABLES:
        tables_with_totals.get(table.name, db[table.name]).createOrReplaceTempView(
            table.name
        )
    return spark.sql(sql)


@scratch_scope()
def write_reports(version: Version, db: Tables) -> DataFrame:
    """Write the eight reports and a `manifest` of their row counts."""
    written = version.write(reports.build_all_reports(db))
    row_counts = union_by_name(
        df.selectExpr(f"'{name}' AS report", "count(*) AS row_count")
        for name, df in written.items()
    )
    return version.write({"manifest": row_counts.repartition(1)})["manifest"]


def publish_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all eight reports from a single snapshot of the tables and return their manifest."""
    with Version(spark, output_dir) as version:
        return write_reports(version, TableFolder(spark, data_dir))
