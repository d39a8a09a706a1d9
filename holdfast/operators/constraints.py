"""Find constraint violations in the load script and the stored tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.functions.cells import get_type_error, with_default, get_cell_text
from holdfast.functions.verdicts import Reason, first_matching_case
from holdfast.operators.intake import (
    AUTO_KEY_TABLES,
    value_by_target,
    is_raw_text_field,
    get_stored_keys,
    targets_any,
    target_row_id,
)
from holdfast.operators.joins import (
    flag_matches,
    flag_duplicates,
    ids,
    lookup_join,
    union_by_name,
)
from holdfast.operators.totals import get_houses_with_occupancy
from holdfast.operators.workforce import is_working_age
from holdfast.schema import (
    FOREIGN_KEYS,
    HOUSES,
    INTAKE_COLUMNS,
    SUBTYPES,
    TABLES,
    WORKERS,
    Field,
    Table,
    Tables,
    keys_from,
    table_named,
)

_ORPHAN_FINDINGS = {
    "facilities": "NO_FACILITY",
    "warehouses": "NO_WAREHOUSE",
    "clinics": "NO_CLINIC",
    "houses": "NO_HOUSE",
    "residents": "NO_RESIDENT",
}


def _explode_cells(
    intake: DataFrame,
    field_filter: Callable[[Field], bool],
    **column_builders: Callable[[Column, Field], Column],
) -> DataFrame:
    """Unpivot each intake row to one row per target field matching `field_filter`, in one scan."""

    def get_fields(table: Table) -> list[Field]:
        return [f for f in table.fields if f.cell in INTAKE_COLUMNS and field_filter(f)]

    def build_struct(field: Field) -> Column:
        values = (
            build(F.col(field.cell), field).alias(name)
            for name, build in column_builders.items()
        )
        return F.struct(F.lit(field.cell).alias("column_name"), *values)

    cell_structs = value_by_target(
        lambda table: F.array(*map(build_struct, get_fields(table))),
        filter(get_fields, TABLES),
    )
    return intake.select("seq", "target", F.inline(cell_structs))


def get_default_filled_cells(intake: DataFrame) -> DataFrame:
    """Return the filled `value` and a `was_omitted` flag for each cell that has a default."""
    return _explode_cells(
        intake,
        lambda field: field.default is not None,
        value=with_default,
        was_omitted=lambda cell, _: cell.isNull(),
    )


def find_missing_values(intake: DataFrame) -> DataFrame:
    """Return required cells that are still null after defaults are applied."""

    def is_missing(cell: Column, field: Field) -> Column:
        return (
            with_default(cell, field) if is_raw_text_field(field) else cell
        ).isNull()

    cells = _explode_cells(intake, lambda field: field.required, missing=is_missing)
    return cells.filter("missing").drop("missing")


def find_unknown_labels(intake: DataFrame) -> DataFrame:
    """Return cells whose lowercased `value` is not an allowed label for their column."""

    def get_unknown_label(cell: Column, field: Field) -> Column:
        return F.when(~F.lower(get_cell_text(cell)).isin(*field.labels), cell)

    return _explode_cells(
        intake, lambda field: bool(field.labels), value=get_unknown_label
    ).dropna(subset="value")


def find_type_errors(intake: DataFrame) -> DataFrame:
    """Return cells that violate their column's type or length, each with a `reason`."""
    cells = _explode_cells(
        intake,
        lambda field: is_raw_text_field(field) and not field.labels,
        reason=lambda cell, field: get_type_error(get_cell_text(cell), field),
    )
    return cells.dropna(subset="reason")


def find_primary_key_violations(intake: DataFrame, db: Tables) -> DataFrame:
    """Return inserts whose primary key is missing, already stored or used by an earlier row."""
    target_tables = [table for table in TABLES if table is not WORKERS]
    insert_keys = intake.filter(targets_any(*target_tables)).select(
        "seq", "target", target_row_id()
    )
    insert_keys = insert_keys.filter(
        F.col("row_id").isNotNull() | ~targets_any(*AUTO_KEY_TABLES)
    )
    with_duplicate_flag = flag_duplicates(
        insert_keys, ["target", "row_id"], "_repeated"
    )
    reason = first_matching_case(
        (F.col("row_id").isNull(), Reason.NULL_KEY),
        (F.col("_stored"), Reason.KEY_STORED),
        (F.col("_repeated"), Reason.KEY_REPEATED),
    )
    flagged_df = flag_matches(
        with_duplicate_flag, get_stored_keys(db, target_tables), "_stored"
    )
    return flagged_df.select(*insert_keys.columns, reason.alias("reason")).dropna(
        subset="reason"
    )


def find_house_number_conflicts(intake: DataFrame, houses: DataFrame) -> DataFrame:
    """Return new houses whose number is already in use, with the owning facility as `holder_id`."""
    new_houses = intake.filter(targets_any(HOUSES) & F.col("house_no").isNotNull())
    all_houses = union_by_name(
        [new_houses.select("seq", "house_no", "facility_id"), houses]
    )
    duplicate_numbers = (
        all_houses.groupBy("house_no")
        .agg(
            F.count("*").alias("claims"),
            F.expr("min(IF(seq IS NULL, facility_id, NULL)) AS stored_id"),
            F.min("seq").alias("first_seq"),
            F.min_by("facility_id", "seq").alias("first_id"),
        )
        .filter("claims > 1")
    )
    reason = first_matching_case(
        (F.col("stored_id").isNotNull(), Reason.NUMBER_STORED),
        (F.col("first_seq") < F.col("seq"), Reason.NUMBER_REPEATED),
    )
    return (
        lookup_join(new_houses, duplicate_numbers, "house_no", "inner")
        .select(
            "seq",
            "house_no",
            reason.alias("reason"),
            F.coalesce("stored_id", "first_id").alias("holder_id"),
        )
        .dropna(subset="reason")
    )


def find_foreign_key_violations(intake: DataFrame, db: Tables) -> DataFrame:
    """Return foreign key values in `intake` with no parent in the stored tables or in `intake`."""

    def build_references(table: Table) -> Column:
        intake_columns = {f.name: f.cell for f in table.fields}
        return F.array(
            *(
                F.expr(
                    f"struct('{key.parent}' AS parent_table, {intake_columns[key.column]} AS missing_id)"
                )
                for key in keys_from(table)
            )
        )

    parent_columns = {key.parent: key.parent_column for key in FOREIGN_KEYS}
    intake_parent_key = value_by_target(
        lambda table: F.col(parent_columns[table.name]),
        map(table_named, parent_columns),
    )
    parent_keys = union_by_name(
        [
            intake.select(
                F.col("target").alias("parent_table"),
                intake_parent_key.alias("missing_id"),
            ),
            *(
                db[parent].selectExpr(
                    f"'{parent}' AS parent_table", f"{column} AS missing_id"
                )
                for parent, column in parent_columns.items()
            ),
        ]
    )
    references = intake.select(
        "seq",
        "target",
        F.inline(value_by_target(build_references, filter(keys_from, TABLES))),
    )
    violations = lookup_join(
        references.dropna(),
        parent_keys.dropna().distinct(),
        parent_keys.columns,
        "left_anti",
    )
    return violations.select(*references.columns)


def audit_integrity(db: Tables) -> DataFrame:
    """Report orphaned rows in the stored tables and anomalies that the rules should make rare."""

    def build_findings(df: DataFrame, table: str, finding: str) -> DataFrame:
        return df.selectExpr(
            f"'{table}' AS table_name",
            f"{table_named(table).key} AS row_id",
            f"'{finding}' AS finding",
        )

    orphan_findings = []
    for key in FOREIGN_KEYS:
        parent_keys = ids(db[key.parent], key.parent_column, key.column)
        orphans = lookup_join(
            db[key.child].dropna(subset=key.column),
            parent_keys,
            key.column,
            "left_anti",
        )
        orphan_findings.append(
            build_findings(orphans, key.child, _ORPHAN_FINDINGS[key.parent])
        )

    residents = db["residents"]
    workers = db["workers"]
    over_capacity = get_houses_with_occupancy(db).filter(
        "resident_count > greatest(capacity, 0)"
    )
    subtypes = union_by_name(ids(db[table.name], "facility_id") for table in SUBTYPES)
    subtype_counts = db["facilities"].join(
        subtypes.groupBy("facility_id").count(), "facility_id"
    )
    not_enrolled = residents.filter(is_working_age()).join(
        workers, "resident_id", "left_anti"
    )
    under_age = residents.filter(~is_working_age()).join(
        workers, "resident_id", "left_semi"
    )
    return union_by_name(
        [
            *orphan_findings,
            build_findings(over_capacity, "houses", "OVER_CAPACITY"),
            build_findings(not_enrolled, "residents", "NOT_ENROLLED"),
            build_findings(under_age, "workers", "UNDER_AGE"),
            build_findings(
                subtype_counts.filter("count > 1"), "facilities", "SEVERAL_SUBTYPES"
            ),
        ]
    )
