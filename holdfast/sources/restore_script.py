"""Ordered restore scripts of multi-row INSERTs and keyed UPDATEs and DELETEs, in numbered files."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import Literal, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.functions.literals import to_literal
from holdfast.functions.verdicts import first_matching_case
from holdfast.operators.joins import union_by_name
from holdfast.schema import Table
from holdfast.session import get_shuffle_partitions
from holdfast.sources.insert_script import with_statement_id
from holdfast.sources.scratch import materialize
from holdfast.sources.statements import (
    WHITESPACE_OR_COMMENTS,
    explode_rows,
    parse_inserts,
    read_statements,
)

_KEYED_STATEMENT_PATTERN = rf"\A{WHITESPACE_OR_COMMENTS}(UPDATE|DELETE) (?:FROM )?(\w+) (?:SET \w+ = (\S+) )?WHERE \w+ = (\S+)\z"


class RestoreStep(NamedTuple):
    """A DML action on a set of rows. An UPDATE sets the single non-key column of `table`."""

    action: Literal["INSERT", "UPDATE", "DELETE"]
    table: Table
    rows: DataFrame

    def line(self) -> Column:
        """Render one row as SQL: a VALUES tuple for an INSERT, otherwise a full statement."""
        table_name, (key, *value_columns) = self.table.name, self.table.columns
        literals = [
            to_literal(F.col(field.name), field.type) for field in self.table.fields
        ]
        if self.action == "INSERT":
            return F.concat(F.lit("("), F.concat_ws(", ", *literals), F.lit(")"))
        if self.action == "DELETE":
            return F.format_string(
                f"DELETE FROM {table_name} WHERE {key} = %s;", literals[0]
            )
        return F.format_string(
            f"UPDATE {table_name} SET {value_columns[0]} = %2$s WHERE {key} = %1$s;",
            *literals,
        )

    def text(self, lines: Column) -> Column:
        """Render consecutive `lines` as a SQL block with a header comment."""
        header = f"-- {self.action.lower()} {self.table.name}\n"
        if self.action != "INSERT":
            return F.concat(F.lit(header), F.array_join(lines, "\n"))
        header += (
            f"INSERT INTO {self.table.name} ({', '.join(self.table.columns)}) VALUES\n"
        )
        return F.concat(F.lit(header), F.array_join(lines, ",\n"), F.lit(";"))


def write_steps(
    steps: Sequence[RestoreStep], path: str, rows_per_statement: int = 500
) -> None:
    """Write the steps to files in the new directory `path`, ordered by step and then by key.

    The rows are shuffled once, and each INSERT contains at most `rows_per_statement` rows.
    """
    lines_df = union_by_name(
        step.rows.select(F.lit(step_index), step.table.key, step.line()).toDF(
            "step", "key", "line"
        )
        for step_index, step in enumerate(steps)
    )
    repartitioned_df = lines_df.repartitionByRange(
        get_shuffle_partitions(lines_df.sparkSession), "step", "key"
    )
    script_df = _batch_into_statements(
        repartitioned_df.sortWithinPartitions("step", "key"), rows_per_statement
    )
    text_cases = (
        (F.col("step") == n, step.text(F.col("lines"))) for n, step in enumerate(steps)
    )
    script_df.select(first_matching_case(*text_cases).alias("value")).write.mode(
        "errorifexists"
    ).text(path)


def _batch_into_statements(sorted_df: DataFrame, max_lines: int) -> DataFrame:
    """Group each step's consecutive lines into arrays of up to `max_lines`, without a shuffle."""

    def chunk_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            steps = batch["step"].to_numpy()
            index_in_step = np.arange(len(steps)) - np.searchsorted(steps, steps)
            chunk_starts = np.flatnonzero(index_in_step % max_lines == 0)
            offsets = np.append(chunk_starts, len(steps)).astype(np.int32)
            lines = pa.ListArray.from_arrays(offsets, batch["line"])
            yield pa.record_batch({"step": steps[chunk_starts], "lines": lines})

    return sorted_df.select("step", "line").mapInArrow(
        chunk_lines, "step int, lines array<string>"
    )


def read_steps(spark: SparkSession, path: str) -> DataFrame:
    """Parse a restore script into rows of table_name, row_id, action, literals and position."""
    statements_df = read_statements(spark, path)
    action, table_name, value, key = (
        F.regexp_extract("text", _KEYED_STATEMENT_PATTERN, group)
        for group in (1, 2, 3, 4)
    )
    keyed_statements_df = statements_df.filter(action != "").withColumns(
        {
            "action": action,
            "table": table_name,
            "rows": F.array(F.format_string("(%s, %s)", key, value)),
        }
    )
    writes_df = union_by_name(
        [
            parse_inserts(statements_df).withColumn("action", F.lit("INSERT")),
            keyed_statements_df.drop("text"),
        ]
    )
    exploded_df = explode_rows(
        with_statement_id(materialize(writes_df)).withColumn(
            "width", F.array_size("columns")
        )
    )
    return exploded_df.selectExpr(
        "table AS table_name",
        "try_cast(literals[0] AS bigint) AS row_id",
        "action",
        "IF(action = 'INSERT', array_join(literals, ','), get(literals, 1)) AS literals",
        "statement_id + nth AS position",
    )
