"""Column-level upserts of manually entered rows into facilities, farms and warehouses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.functions.cells import (
    violates_constraints,
    parse_as_field_type,
    with_default,
)
from holdfast.functions.verdicts import Reason, filter_accepted, any_of, verdict
from holdfast.operators.intake import targets_any
from holdfast.operators.joins import flag_matches, ids, lookup_join
from holdfast.schema import Field, Table


def _is_invalid_cell(field: Field) -> Column:
    """Check whether the cell, or its default if omitted, fails parsing or violates a constraint."""
    text = with_default(F.col(field.cell), field)
    value = parse_as_field_type(text, field)
    return text.isNotNull() & value.isNull() | violates_constraints(value, field)


def validate_details(
    stored: DataFrame, intake: DataFrame, table: Table, parents: DataFrame | None = None
) -> DataFrame:
    """Validate the intake rows for `table`, adding `reason` and `is_update` columns.

    A row is an update if its key exists at that point, and only its provided cells are validated.
    Otherwise it is an insert with defaults applied, and its key must be in `parents`, if given.
    There are no deletes, so a new key exists from its first valid insert onwards.
    """
    key, value_fields = table.key, table.fields[1:]
    df = flag_matches(
        intake.filter(targets_any(table)), ids(stored, key), "_stored", scatter="seq"
    )
    if parents is None:
        df = df.withColumn("_has_parent", F.lit(True))
    else:
        df = flag_matches(df, ids(parents, key), "_has_parent", scatter="seq")
    is_invalid_insert = any_of(map(_is_invalid_cell, value_fields))
    is_invalid_update = any_of(
        F.isnotnull(field.cell) & _is_invalid_cell(field) for field in value_fields
    )
    insertable = df.filter(
        F.col("_has_parent") & ~F.col("_stored") & ~is_invalid_insert
    )
    first_inserts = insertable.groupBy(key).agg(F.min("seq").alias("_first"))
    is_update = F.expr("_stored OR coalesce(_first < seq, false)")
    reason = verdict(
        (F.isnull(key), Reason.NULL_KEY),
        (
            F.when(is_update, is_invalid_update).otherwise(is_invalid_insert),
            Reason.BAD_ROW,
        ),
        (~is_update & ~F.col("_has_parent"), Reason.NO_PARENT),
    )
    joined = lookup_join(df, first_inserts, key, scatter="seq")
    return joined.select(*intake.columns, is_update.alias("is_update"), reason)


def upsert_details(stored: DataFrame, validated: DataFrame, table: Table) -> DataFrame:
    """Upsert the accepted rows into `stored`, adding `is_new` and `update_count` columns.

    Each column takes its latest provided value, falling back to the stored value for existing rows
    and to the default for new rows.
    """
    value_fields = table.fields[1:]

    def get_latest_non_null(field: Field) -> Column:
        return F.max_by(field.cell, F.when(F.isnotnull(field.cell), F.col("seq")))

    def merge_field(field: Field) -> Column:
        cell = F.col(f"_{field.name}")
        new_value = parse_as_field_type(with_default(cell, field), field)
        return F.when(cell.isNull() & F.col("_stored"), F.col(field.name)).otherwise(
            new_value
        )

    latest_values = (
        get_latest_non_null(field).alias(f"_{field.name}") for field in value_fields
    )
    changes = (
        filter_accepted(validated)
        .groupBy(table.key)
        .agg(F.count_if("is_update").alias("_n"), *latest_values)
    )
    joined = stored.withColumn("_stored", F.lit(True)).join(changes, table.key, "full")
    return joined.select(
        table.key,
        *(merge_field(field).alias(field.name) for field in value_fields),
        F.isnull("_stored").alias("is_new"),
        F.zeroifnull("_n").alias("update_count"),
    )
