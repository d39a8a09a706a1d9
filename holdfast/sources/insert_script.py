"""Read and write table dumps and load scripts as text files of multi-row INSERT statements.

`name_mapping` maps a table, column, `table.column` or label to its name in the script, wherever
that differs from the schema. Column lists may be in any order, or omitted.
"""

from __future__ import annotations

import math
import re
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from holdfast.functions.cells import EXPLICIT_NULL, parse_as_field_type
from holdfast.functions.literals import from_literal, to_literal
from holdfast.functions.verdicts import first_matching_case
from holdfast.operators.joins import lookup_join, union_by_name
from holdfast.schema import INTAKE_COLUMNS, TABLES, WORKERS, Field, Table
from holdfast.session import get_shuffle_partitions
from holdfast.sources.scratch import materialize
from holdfast.sources.statements import (
    WHITESPACE_OR_COMMENTS,
    POSITION_COLUMNS,
    explode_rows,
    parse_inserts,
    is_replace,
    read_statements,
    find_unsupported_statements,
    raise_parse_error,
)

NameMapping = Mapping[str, str]

_STORED_DATE_PATTERN = r"\A[+-]?[0-9]{4,7}-[0-9]{2}-[0-9]{2}\z"


def write_insert_script(
    df: DataFrame, table: Table, path: str, rows_per_statement: int = 500
) -> None:
    """Write `df` to the new directory `path` as INSERTs of about `rows_per_statement` rows each.

    Rows are assigned to statements by key hash, so statements are evenly sized and deterministic
    across retries. Even a small table is split into a few statements, each in its own file.
    """
    num_statements = max(math.ceil(df.count() / rows_per_statement), 4)
    row_literals = F.concat_ws(
        ", ", *(to_literal(F.col(f.name), f.type) for f in table.fields)
    )
    statement_text = F.concat(
        F.format_string(f"-- {table.name}, statement %d\n", F.col("statement") + 1),
        F.lit(f"INSERT INTO {table.name} ({', '.join(table.columns)}) VALUES\n("),
        F.array_join(F.sort_array(F.collect_list("cells")), "),\n("),
        F.lit(");"),
    )
    script_df = (
        df.withColumn("statement", F.pmod(F.xxhash64(table.key), F.lit(num_statements)))
        .repartitionByRange(
            max(get_shuffle_partitions(df.sparkSession), 4), "statement"
        )
        .select("statement", row_literals.alias("cells"))
        .groupBy("statement")
        .agg(statement_text.alias("value"))
    )
    script_df.select("value").write.mode("errorifexists").text(path)


def _get_source_name(name_mapping: NameMapping, table: Table, name: str) -> str:
    return name_mapping.get(
        f"{table.name}.{name}", name_mapping.get(name, name)
    ).lower()


def _position(name_mapping: NameMapping, table: Table, field: Field) -> Column:
    """Return the field's zero-based index in a statement's rows, or -1 if it is omitted."""
    column_index = (
        F.array_position(
            "columns", _get_source_name(name_mapping, table, field.name)
        ).cast("int")
        - 1
    )
    return F.coalesce(column_index, F.lit(table.fields.index(field)))


def _normalize_labels(
    text: Column, name_mapping: NameMapping, table: Table, field: Field
) -> Column:
    cases = [
        (F.lower(text) == _get_source_name(name_mapping, table, label), label)
        for label in field.labels
    ]
    return first_matching_case(*cases).otherwise(text) if cases else text


def _cast_stored_value(text: Column, field: Field) -> Column:
    """Cast a stored value to its type. Stored dates, unlike hand-entered ones, allow any year."""
    value = parse_as_field_type(text, field)
    if field.type == "date":
        value = F.when(text.rlike(_STORED_DATE_PATTERN), text.try_cast("date"))
    return F.when(
        text.isNotNull(),
        F.coalesce(value, raise_parse_error(f"Unreadable {field.name}")),
    )


def read_dump(spark: SparkSession, path: str) -> DataFrame:
    """Read a dump's statements, raising `ValueError` on any data change other than an insert."""
    statements_df = read_statements(spark, path)
    if (
        unsupported := find_unsupported_statements(statements_df)
        .selectExpr("file", "left(text, 500) AS text")
        .first()
    ):
        raise ValueError(
            f"Unsupported statement in {unsupported.file}: {unsupported.text.strip()}"
        )
    return statements_df


def parse_inserted_rows(
    statements_df: DataFrame, table: Table, name_mapping: NameMapping | None = None
) -> DataFrame:
    """Parse the rows inserted into `table` as typed columns, with defaults for omitted columns.

    Intended for dumps, whose rows were already validated, so an unparseable row raises an error.
    A REPLACE supersedes all earlier rows with the same key.
    """
    name_mapping = name_mapping or {}

    def extract_text(field: Field) -> Column:
        literal = F.get("literals", F.col(field.name))
        normalized = _normalize_labels(
            from_literal(literal, field.type), name_mapping, table, field
        )
        return F.when(literal.isNull(), F.lit(field.default)).otherwise(normalized)

    parsed_df = (
        parse_inserts(statements_df)
        .filter(F.col("table") == _get_source_name(name_mapping, table, table.name))
        .withColumns(
            {
                field.name: _position(name_mapping, table, field)
                for field in table.fields
            }
        )
        .withColumn(
            "width", F.coalesce(F.array_size("columns"), F.lit(len(table.fields)))
        )
        .transform(explode_rows)
        .withColumns({field.name: extract_text(field) for field in table.fields})
        .withColumns(
            {
                field.name: _cast_stored_value(F.col(field.name), field)
                for field in table.fields
            }
        )
        .withColumn("place", F.struct(*POSITION_COLUMNS, "nth"))
    )
    latest_replace_df = (
        parsed_df.filter("replaces")
        .groupBy(table.key)
        .agg(F.max("place").alias("replaced_at"))
    )
    joined_df = lookup_join(parsed_df, materialize(latest_replace_df), table.key)
    return joined_df.filter("(place < replaced_at) IS NOT TRUE").select(*table.columns)


def _rewrite_assignments_as_inserts(name_mapping: NameMapping) -> Column:
    """Return the statement text, rewriting an UPDATE of one worker's workplace as an INSERT."""
    table_name, key, workplace_column = (
        _get_source_name(name_mapping, WORKERS, n)
        for n in (WORKERS.name, *WORKERS.columns)
    )

    def build_equals_pattern(column: str) -> str:
        return rf"`?{re.escape(column)}`?\s*+=\s*+('?[+-]?\d++'?|NULL|DEFAULT)"

    prefix_pattern = (
        rf"(?i)\A{WHITESPACE_OR_COMMENTS}UPDATE\s++`?{re.escape(table_name)}`?"
    )
    update_pattern = rf"{prefix_pattern}\s++SET\s++{build_equals_pattern(workplace_column)}\s++WHERE\s++{build_equals_pattern(key)}{WHITESPACE_OR_COMMENTS}\z"
    insert_template = (
        f"INSERT INTO {table_name} ({workplace_column}, {key}) VALUES ($1, $2)"
    )
    return F.regexp_replace("text", update_pattern, insert_template)


def with_statement_id(statements_df: DataFrame) -> DataFrame:
    """Add `statement_id`: the row number, across all files, of the statement's first row.

    One window is partitioned by file split; the global window processes only one row per split.
    """
    row_count = F.array_size("rows")
    preceding_frame = (Window.unboundedPreceding, -1)
    split_counts_df = statements_df.groupBy("file", "split").agg(
        F.sum(row_count).alias("split_rows")
    )
    split_offset = F.sum("split_rows").over(
        Window.orderBy("file", "split").rowsBetween(*preceding_frame)
    )
    split_window = (
        Window.partitionBy("file", "split")
        .orderBy("piece", "part")
        .rowsBetween(*preceding_frame)
    )
    first_row_number = (
        F.zeroifnull("offset") + F.zeroifnull(F.sum(row_count).over(split_window)) + 1
    )
    joined_df = statements_df.join(
        split_counts_df.withColumn("offset", split_offset), ["file", "split"]
    )
    return joined_df.withColumn("statement_id", first_row_number)


def parse_script_rows(
    statements_df: DataFrame, name_mapping: NameMapping | None = None
) -> DataFrame:
    """Parse a hand-written script's inserts and workplace updates into unvalidated `intake_rows`.

    Any other statement that modifies data, including REPLACE, becomes one row whose target is the
    statement text, so the load quarantines it. Other DDL statements and queries are skipped, as
    are values supplied for aggregate columns, which the load recomputes.
    """
    name_mapping = name_mapping or {}
    fields_by_column = {
        column: [
            (table, f) for table in TABLES for f in table.fields if f.cell == column
        ]
        for column in INTAKE_COLUMNS
        if column not in ("seq", "statement_id", "target")
    }

    def is_table(table: Table) -> Column:
        return F.col("table") == _get_source_name(name_mapping, table, table.name)

    def get_column_index(column: str) -> Column:
        return first_matching_case(
            *(
                (is_table(t), _position(name_mapping, t, f))
                for t, f in fields_by_column[column]
            )
        )

    def extract_value(column: str) -> Column:
        (table, field), text = fields_by_column[column][0], F.get(
            "texts", F.col(column)
        )
        if INTAKE_COLUMNS[column] == "string":
            return _normalize_labels(text, name_mapping, table, field).alias(column)
        return _cast_stored_value(F.when(text != EXPLICIT_NULL, text), field).alias(
            column
        )

    def decode_literal(literal: Column) -> Column:
        text = F.coalesce(from_literal(literal, "string"), F.lit(EXPLICIT_NULL))
        return F.when(literal.isNotNull(), text)

    statements_df = statements_df.withColumn(
        "text", _rewrite_assignments_as_inserts(name_mapping)
    )
    non_replace_df = statements_df.filter(~is_replace())
    unsupported_df = union_by_name(
        [
            find_unsupported_statements(non_replace_df),
            statements_df.filter(is_replace()),
        ]
    ).withColumns(
        {
            "table": F.concat(F.btrim("text", F.lit(" \t\r\n")), F.lit(";")),
            "rows": F.lit(["()"]),
        }
    )
    writes_df = union_by_name(
        [parse_inserts(non_replace_df), unsupported_df.drop("text")]
    )
    target = first_matching_case(*((is_table(t), t.name) for t in TABLES)).otherwise(
        F.col("table")
    )
    declared_column_count = first_matching_case(
        *((is_table(t), len(t.fields)) for t in TABLES)
    )
    column_count = F.coalesce(F.array_size("columns"), declared_column_count)
    return (
        with_statement_id(materialize(writes_df))
        .withColumns(
            {
                "target": target,
                "width": column_count,
                **{c: get_column_index(c) for c in fields_by_column},
            }
        )
        .transform(explode_rows)
        .withColumn("texts", F.transform("literals", decode_literal))
        .withColumn("seq", F.col("statement_id") + F.col("nth"))
        .select("seq", "statement_id", "target", *map(extract_value, fields_by_column))
    )
