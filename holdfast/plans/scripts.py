"""Jobs that import tables from and export tables to SQL scripts."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from holdfast.operators.joins import union_by_name
from holdfast.operators.referential import repair_database
from holdfast.operators.restoring import build_restore_steps
from holdfast.plans.publishing import reset_loaded_scripts, write_with_totals
from holdfast.schema import TABLES, table_named
from holdfast.sources.insert_script import (
    parse_inserted_rows,
    read_dump,
    parse_script_rows,
    write_insert_script,
)
from holdfast.sources.restore_script import read_steps, write_steps
from holdfast.sources.scratch import scratch_scope
from holdfast.sources.statements import read_statements
from holdfast.sources.tables import TableFolder, read_table
from holdfast.sources.versions import Version


@scratch_scope()
def import_script(
    spark: SparkSession,
    data_dir: str,
    table: str,
    output_dir: str | None = None,
    names: Mapping[str, str] | None = None,
) -> DataFrame:
    """Parse one table from the SQL files in `data_dir`, then write and return its typed rows."""
    parsed = parse_inserted_rows(read_dump(spark, data_dir), table_named(table), names)
    with Version(spark, output_dir) as version:
        return version.write({table: parsed})[table]


@scratch_scope()
def import_dump(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    names: Mapping[str, str] | None = None,
) -> DataFrame:
    """Import all ten tables from a database dump, recompute their totals and return row counts."""
    statements = read_dump(spark, data_dir)
    with Version(spark, output_dir) as version:
        tables = {
            table.name: parse_inserted_rows(statements, table, names)
            for table in TABLES
        }
        written = write_with_totals(version, {}, tables)
        version.write(reset_loaded_scripts(spark, output_dir))
    return union_by_name(
        df.selectExpr(f"'{name}' AS table_name", "count(*) AS row_count")
        for name, df in written.items()
    )


@scratch_scope()
def stage_script(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    names: Mapping[str, str] | None = None,
) -> DataFrame:
    """Stage a hand-written SQL script as `intake_rows` for the load jobs to validate and load."""
    intake_rows = parse_script_rows(read_statements(spark, data_dir), names)
    with Version(spark, output_dir) as version:
        return version.write({"intake_rows": intake_rows})["intake_rows"]


def export_script(
    spark: SparkSession, data_dir: str, table: str, script_dir: str
) -> DataFrame:
    """Export a table as INSERT statements to a new directory, `script_dir`; return the lines."""
    write_insert_script(
        read_table(spark, data_dir, table), table_named(table), script_dir
    )
    return spark.read.text(script_dir)


def export_restore_script(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a SQL script that restores the ten tables exactly in a database enforcing the rules.

    Numbered files are written to `script` in a new version of `output_dir`. Orphan rows, which the
    target database would reject, are written to `quarantine`, and totals are left for that database
    to compute. Returns each row of each statement as read back from the files, with its position
    in the script.
    """
    with Version(spark, output_dir) as version:
        with scratch_scope():
            tables, quarantine, _ = repair_database(TableFolder(spark, data_dir))
            version.write({"quarantine": quarantine})
            write_steps(build_restore_steps(tables), f"{version.path}/script")
        return read_steps(spark, f"{version.path}/script")
