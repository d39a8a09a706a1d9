"""Column expressions and DataFrame transformations shared by the corpus operators."""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.session import get_shuffle_partitions

BROADCAST_ROWS = 500_000


def text_or_empty(column: str = "text") -> Column:
    """Cast the column to string, replacing nulls with an empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def valid_utf8_text() -> Column:
    """Return the full text with invalid UTF-8 sequences replaced so that Python can decode it."""
    return F.make_valid_utf8(text_or_empty())


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def collapse_whitespace(text: Column) -> Column:
    """Replace each run of ASCII whitespace with one space. The pattern skips single spaces."""
    return F.regexp_replace(text, r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")


def word_count(text: Column) -> Column:
    """Count the words separated by ASCII whitespace."""
    return F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long")


def record_key() -> Column:
    """Return a 16-byte MD5 hash of `doc_id` and `text`, shared only by duplicate rows."""
    return F.unhex(
        F.md5(F.concat(text_or_empty("doc_id"), F.lit(":"), text_or_empty()))
    )


def in_fold(n_folds: int, fold: int) -> Column:
    """Check if the `doc_id` string's CRC-32 modulo `n_folds` is `fold`. Null ids are in no fold."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % n_folds == fold, F.lit(False)
    )


def hash_uniform(*values: Column) -> Column:
    """Hash `values` to a deterministic pseudorandom number in the open interval (0, 1)."""
    return (F.shiftrightunsigned(F.xxhash64(*values), 12) + 0.5) / float(1 << 52)


def pack_record(rows: DataFrame, **extra_columns: Column) -> DataFrame:
    """Nest the input columns in a `record` struct to avoid name collisions with `extra_columns`."""
    aliased_columns = (column.alias(name) for name, column in extra_columns.items())
    return rows.select(F.struct("*").alias("record"), *aliased_columns)


def unpack_record(rows: DataFrame, *result_cols: str) -> DataFrame:
    """Undo `pack_record` and append `result_cols`, replacing input columns of the same name."""
    fields = rows.schema["record"].dataType.names
    input_cols = (
        F.col("record")[name].alias(name)
        for name in fields
        if name.lower() not in result_cols
    )
    return rows.select(*input_cols, *result_cols)


def broadcast_if_small(keys: DataFrame) -> DataFrame:
    """Add a broadcast hint if `keys` has at most `BROADCAST_ROWS` rows.

    Expects a materialized DataFrame with narrow, fixed-width rows.
    """
    return F.broadcast(keys) if keys.count() <= BROADCAST_ROWS else keys


def salted_join(rows: DataFrame, table: DataFrame, key: str, salt_by: str) -> DataFrame:
    """Inner join `rows` to a `table` that is unique on `key`, using salting to handle key skew.

    Rows with the same key are distributed across tasks by a hash of the `salt_by` column. The
    matching `table` row is replicated only for the salts that occur. Unlike AQE skew handling, this
    also works when the next step groups by the same key. `rows` is read twice, and null keys never
    match.
    """
    salt = F.pmod(F.xxhash64(salt_by), F.lit(get_shuffle_partitions(rows.sparkSession)))
    salted = rows.withColumn("_salt", salt)
    replicated = salted.select(key, "_salt").distinct().join(table, key)
    return salted.join(replicated, [key, "_salt"]).drop("_salt")


def add_running_total(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    amount: Column,
    output_col: str,
) -> DataFrame:
    """Add `output_col`, the running total of `amount` per `keys`, excluding the current row.

    Rows are ordered by the `block` column, then by `order`. Each block is sorted separately, and
    only a key's block totals are shuffled to a single task. `rows` is read twice. Keys and blocks
    must not be null.
    """

    def sum_preceding(
        value: Column, partition_by: Sequence[str], order_by: Sequence[str | Column]
    ) -> Column:
        window = Window.partitionBy(*partition_by).orderBy(*order_by)
        preceding_rows = window.rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum(value).over(preceding_rows), F.lit(0))

    block_keys = [*keys, "block"]
    totals = rows.groupBy(*block_keys).agg(F.sum(amount).alias("_total"))
    offsets = totals.select(
        *block_keys, sum_preceding(F.col("_total"), keys, ["block"]).alias("_offset")
    )
    local_sums = rows.withColumn(output_col, sum_preceding(amount, block_keys, order))
    joined = local_sums.join(offsets, block_keys)
    return joined.withColumn(output_col, F.col(output_col) + F.col("_offset")).drop(
        "_offset"
    )
