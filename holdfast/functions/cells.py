"""Parse and validate raw cell values.

In the load script, a null cell means the column was omitted and the exact text `NULL` is an
explicit null. Spark's casts are too lenient (they trim whitespace and accept exponents or a bare
year), so a cell must match its type's pattern before it is cast.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from holdfast.functions.verdicts import Reason, any_of
from holdfast.schema import Field

EXPLICIT_NULL = "NULL"

# Accepted format for each type. Anchored with `\z` because `$` would allow a trailing newline.
_TYPE_PATTERNS = {
    "int": r"\A[+-]?[0-9]+\z",
    "bigint": r"\A[+-]?[0-9]+\z",
    "decimal": r"\A[+-]?[0-9]+(\.[0-9]+)?\z",
    "date": r"\A[1-9][0-9]{3}-[0-9]{2}-[0-9]{2}\z",
}


def _matches_type_pattern(text: Column, field: Field) -> Column:
    return text.rlike(_TYPE_PATTERNS[field.type.partition("(")[0]])


def get_cell_text(cell: Column) -> Column:
    """Return the cell's text, or null if the cell is omitted or an explicit null."""
    return F.when(cell != EXPLICIT_NULL, cell)


def with_default(cell: Column, field: Field) -> Column:
    """Return the cell's text, or the field's default if omitted. An explicit null stays null."""
    if field.default is None:
        return get_cell_text(cell)
    return F.when(cell.isNull(), field.default).otherwise(get_cell_text(cell))


def normalize_value(value: Column, field: Field) -> Column:
    """Normalize a value for storage: lowercase enum labels and leave other values unchanged."""
    return F.lower(value) if field.labels else value


def parse_as_field_type(text: Column, field: Field) -> Column:
    """Cast text to the field's type, returning null if it is malformed or out of range."""
    if field.type == "string":
        return normalize_value(text, field)
    return F.when(_matches_type_pattern(text, field), text.try_cast(field.type))


def get_type_error(text: Column, field: Field) -> Column:
    """Return the reason code for a type or length violation, or null for valid or null text."""
    if field.type == "string":
        return F.when(F.char_length(text) > field.max_length, Reason.TOO_LONG)
    if field.type == "date":
        reason = F.lit(Reason.BAD_DATE)
    else:
        reason = F.when(
            _matches_type_pattern(text, field), Reason.OUT_OF_RANGE
        ).otherwise(Reason.NOT_A_NUMBER)
    return F.when(text.isNotNull() & parse_as_field_type(text, field).isNull(), reason)


def violates_constraints(value: Column, field: Field) -> Column:
    """Return whether a typed value violates the field's not-null, length or enum constraint."""
    violations = []
    if field.required:
        violations.append(value.isNull())
    if field.max_length:
        violations.append(F.char_length(value) > field.max_length)
    if field.labels:
        violations.append(~F.lower(value).isin(*field.labels))
    return any_of(violations)
