"""Helpers for writing, reading and comparing small tables without Spark."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from holdfast.schema import DECLARED_COLUMNS

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(10,3)": pa.decimal128(10, 3),
    "decimal(12,3)": pa.decimal128(12, 3),
    "decimal(20,3)": pa.decimal128(20, 3),
    "boolean": pa.bool_(),
}


def write_rows(path: Path, table_name: str, rows: Iterable[dict | tuple]) -> None:
    """Write tuples or dicts to Parquet using the table's schema. Missing fields become null."""
    columns = DECLARED_COLUMNS[table_name]
    schema = pa.schema(
        {column: ARROW_TYPES[data_type] for column, data_type in columns.items()}
    )
    records = [
        row if isinstance(row, dict) else dict(zip(columns, row)) for row in rows
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_tables(folder: Path, **tables: list) -> str:
    """Write every declared table to `folder`. Omitted tables are written empty."""
    for name in DECLARED_COLUMNS:
        write_rows(folder / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)


def read_tables(folder: str) -> dict[str, list[dict]]:
    return {
        name: pq.read_table(f"{folder}/{name}.parquet").to_pylist()
        for name in DECLARED_COLUMNS
    }


def log(*rows: dict) -> list[dict]:
    """Assign `seq` numbers from 1, defaulting each row's `statement_id` to the same number."""
    return [{"seq": seq, "statement_id": seq, **row} for seq, row in enumerate(rows, 1)]


def make_request(target: str, op: str, **fields) -> dict:
    return {"target": target, "op": op, **fields}


def run_sql(folder: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in DECLARED_COLUMNS:
            connection.execute(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
        return connection.sql(sql).to_arrow_table()


def to_tuples(rows: DataFrame | pa.Table | Iterable) -> list[tuple]:
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = rows.to_pylist()
    return [tuple(row.values() if isinstance(row, dict) else row) for row in rows]


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows are equal as multisets, reporting a sample of any differences."""
    actual_counts = Counter(to_tuples(actual))
    expected_counts = Counter(to_tuples(expected))
    extra = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert (
        not extra and not missing
    ), f"{len(extra)} unexpected, like {extra[:5]}; {len(missing)} missing, like {missing[:5]}"


def collect_column_by_seq(df: DataFrame, column: str = "reason") -> list:
    return [row[column] for row in sorted(df.collect(), key=lambda row: row.seq)]
