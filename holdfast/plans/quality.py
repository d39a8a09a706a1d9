"""Data quality jobs: constraint checks on the load script, and stored table audit and repair."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from holdfast.operators import constraints, intake
from holdfast.operators.joins import union_by_name
from holdfast.operators.referential import repair_database
from holdfast.plans.publishing import KEY_MARKS, publish
from holdfast.sources.tables import TableFolder, read_table
from holdfast.sources.versions import Version


def typed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the script's raw numeric and date values; unparseable values become null."""
    return intake.parse_cells(read_table(spark, data_dir, "intake_rows")).select(
        "seq",
        "target",
        "capacity",
        "animal_count",
        "age",
        "ammo",
        "water_l",
        "weight_kg",
        "expires_on",
    )


def fill_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply column defaults to values omitted from the script, preserving explicit nulls."""
    return constraints.get_default_filled_cells(
        read_table(spark, data_dir, "intake_rows")
    ).drop("target")


def assign_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign sequential ids to keyless rows, above stored or explicit keys and high-water marks."""
    db = TableFolder(spark, data_dir)
    auto_key_rows = db["intake_rows"].filter(
        intake.targets_any(*intake.AUTO_KEY_TABLES)
    )
    return intake.assign_ids(
        auto_key_rows.select("seq", "target", intake.target_row_id()),
        _get_used_keys(db),
    )


def mark_keys(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Start tracking each auto-increment table's high-water mark so that keys are never reused.

    Run once in place. Every later batch job advances `key_marks` together with the tables, even for
    keys inserted and deleted within one feed, and new rows are assigned ids above the marks.
    """
    high_water_marks = intake.get_max_keys(_get_used_keys(TableFolder(spark, data_dir)))
    with Version(spark, output_dir) as version:
        return version.write({KEY_MARKS: high_water_marks})[KEY_MARKS]


def _get_used_keys(db: TableFolder) -> DataFrame:
    stored_keys = intake.get_stored_keys(db, intake.AUTO_KEY_TABLES)
    return (
        union_by_name([stored_keys, db[KEY_MARKS]])
        if db.holds(KEY_MARKS)
        else stored_keys
    )


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find NOT NULL violations in the script."""
    return constraints.find_missing_values(read_table(spark, data_dir, "intake_rows"))


def check_enum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invalid health and availability enum values in the script."""
    return constraints.find_unknown_labels(
        read_table(spark, data_dir, "intake_rows")
    ).drop("target")


def check_type_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find oversized strings, malformed or overflowing numbers and invalid dates in the script."""
    return constraints.find_type_errors(
        read_table(spark, data_dir, "intake_rows")
    ).drop("target")


def check_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find inserts whose primary key is missing, already exists or is duplicated in the script."""
    db = TableFolder(spark, data_dir)
    return constraints.find_primary_key_violations(db["intake_rows"], db)


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find new houses with a duplicate house number and identify the conflicting house."""
    db = TableFolder(spark, data_dir)
    return constraints.find_house_number_conflicts(db["intake_rows"], db["houses"])


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find script rows that reference a parent missing from both the stored tables and the load."""
    db = TableFolder(spark, data_dir)
    return constraints.find_foreign_key_violations(db["intake_rows"], db)


def integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit stored tables for orphans, over-capacity houses and enrolment or subtype anomalies."""
    return constraints.audit_integrity(TableFolder(spark, data_dir))


def repair_references(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Restore referential integrity by quarantining orphan rows and their dependents.

    A worker with a missing workplace is unassigned rather than removed. The ten tables are written
    with recomputed totals, and removed rows are written to `quarantine` in full. Returns each
    repair with its root cause.
    """
    db = TableFolder(spark, data_dir)
    tables, quarantine, repairs = repair_database(db)
    publish(db, {**tables, "quarantine": quarantine}, output_dir)
    return repairs.select(
        "table_name", "row_id", "action", "missing_id", "root_table", "root_id"
    )
