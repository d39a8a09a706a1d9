"""Parse the load script's manually entered values into typed rows and assign their keys."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.functions.cells import (
    violates_constraints,
    parse_as_field_type,
    with_default,
)
from holdfast.functions.verdicts import any_of, first_matching_case
from holdfast.operators.joins import lookup_join, union_by_name
from holdfast.operators.ordered import Timeline, running_inclusive
from holdfast.schema import INTAKE_COLUMNS, TABLES, Field, Table, Tables

AUTO_KEY_TABLES = tuple(table for table in TABLES if table.auto_key)


def is_raw_text_field(field: Field) -> bool:
    """Return whether the load script provides the field as raw text that needs validation."""
    return INTAKE_COLUMNS.get(field.cell) == "string"


_FIELD_BY_CELL = {
    f.cell: f for table in TABLES for f in table.fields if is_raw_text_field(f)
}
_RAW_TEXT_FIELDS = {
    cell: _FIELD_BY_CELL[cell] for cell in INTAKE_COLUMNS if cell in _FIELD_BY_CELL
}


def targets_any(*tables: Table) -> Column:
    """Return a predicate matching rows whose target is one of `tables`."""
    return F.col("target").isin([table.name for table in tables])


def value_by_target(
    value_fn: Callable[[Table], Column], tables: Iterable[Table] = TABLES
) -> Column:
    """Return `value_fn` for the row's target table, or null if the target is not in `tables`."""
    return first_matching_case(
        *((F.col("target") == table.name, value_fn(table)) for table in tables)
    )


def target_row_id() -> Column:
    """Return the primary key that the row specifies for its target table, aliased as `row_id`."""
    return value_by_target(lambda table: F.col(table.fields[0].cell)).alias("row_id")


def get_stored_keys(db: Tables, tables: Iterable[Table]) -> DataFrame:
    """Return the primary keys of the stored `tables` as (target, row_id)."""
    return union_by_name(
        db[table.name].selectExpr(f"'{table.name}' AS target", f"{table.key} AS row_id")
        for table in tables
    )


def get_requested_new_keys(feed: DataFrame, tables: Iterable[Table]) -> DataFrame:
    """Return the keys that insert and rekey requests would add to `tables` as (target, row_id)."""
    key = F.when(F.col("op") == "rekey", F.col("new_facility_id")).otherwise(
        target_row_id()
    )
    requests = feed.filter(targets_any(*tables) & F.col("op").isin("insert", "rekey"))
    return requests.select("target", key.alias("row_id"))


def get_max_keys(keys: DataFrame) -> DataFrame:
    """Return the maximum row_id for each target."""
    return keys.groupBy("target").agg(F.max("row_id").alias("row_id"))


def fingerprint(intake: DataFrame) -> str:
    """Compute a digest of a script's rows that is independent of row order and file layout."""
    row_json = F.to_json(F.struct(*INTAKE_COLUMNS))
    hash_sums = (
        F.sum(F.xxhash64(F.lit(seed), row_json).cast("decimal(38,0)"))
        for seed in range(2)
    )
    return "".join(
        f"{int(total or 0) % 2**64:016x}" for total in intake.agg(*hash_sums).first()
    )


def parse_cells(intake: DataFrame) -> DataFrame:
    """Parse all numeric and date columns regardless of target. Unparseable values become null."""
    return intake.withColumns(
        {
            cell: parse_as_field_type(F.col(cell), f)
            for cell, f in _RAW_TEXT_FIELDS.items()
            if f.type != "string"
        }
    )


def parse_intake_rows(intake: DataFrame) -> DataFrame:
    """Fill defaults, parse values to their field types, and add `row_id` and `malformed`."""
    raw_values = {
        cell: with_default(F.col(cell), field)
        for cell, field in _RAW_TEXT_FIELDS.items()
    }
    filled = intake.withColumns(
        {f"_{cell}": raw_value for cell, raw_value in raw_values.items()}
    )
    parsed = filled.withColumns(
        {
            cell: parse_as_field_type(F.col(f"_{cell}"), field)
            for cell, field in _RAW_TEXT_FIELDS.items()
        }
    )

    def has_invalid_field(table: Table) -> Column:
        intake_fields = [f for f in table.fields if f.cell in INTAKE_COLUMNS]
        parse_failures = [
            F.expr(f"_{f.cell} IS NOT NULL AND {f.cell} IS NULL")
            for f in intake_fields
            if is_raw_text_field(f)
        ]
        return any_of(
            [
                *parse_failures,
                *(violates_constraints(F.col(f.cell), f) for f in intake_fields),
            ]
        )

    return parsed.select(
        *intake.columns,
        target_row_id(),
        value_by_target(has_invalid_field).alias("malformed"),
    )


def assign_ids(
    df: DataFrame, reserved_keys: DataFrame | None = None, among: Column | None = None
) -> DataFrame:
    """Assign consecutive IDs to rows with a null `row_id`, per target and in seq order.

    IDs start above 0 and above every key in `df` and `reserved_keys`, so they never collide with
    an explicit key. Only rows matching `among` are assigned an ID. Adds `was_assigned`.
    `df` is read several times and should be cheap to read.
    """
    keys = df.select("target", "row_id")
    max_keys = (
        (keys if reserved_keys is None else keys.unionByName(reserved_keys))
        .groupBy("target")
        .agg(F.expr("greatest(max(row_id), 0) AS _highest"))
    )
    needs_id = F.col("row_id").isNull() & targets_any(*AUTO_KEY_TABLES)
    df = df.withColumn("was_assigned", needs_id if among is None else needs_id & among)
    rows_to_assign = df.filter("was_assigned")
    ranked = Timeline.of(rows_to_assign, ["target"]).scan(
        rows_to_assign, {"_rank": running_inclusive("sum", "1")}, cheap=True
    )
    assigned = lookup_join(ranked, max_keys, "target").withColumn(
        "row_id", F.expr("_highest + _rank")
    )
    return df.filter("NOT was_assigned").unionByName(assigned.select(*df.columns))
