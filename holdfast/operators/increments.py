"""Daily increments of a replayed feed: the net changes to rows and totals over each day.

All ten tables share one aggregation and one window, using a common schema of `table_name`, `row_id`
and the columns of all tables. However often a row changes, it is reduced to one state per day before
sorting. Totals are keyed by `total` and `parent_key`, which for a house is its house number, so
renumbering a house needs no recount.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.functions.cells import normalize_value
from holdfast.operators.joins import union_by_name
from holdfast.operators.merge import latest, merge_changes
from holdfast.operators.ordered import before, count_boundaries_passed, scan
from holdfast.operators.patients import opening_count
from holdfast.operators.revisions import filter_by_keys
from holdfast.schema import KILOGRAMS_TYPE, TABLES, TOTALS, Table, Tables, Total

PATIENT_COUNT_COLUMN = "patient_count"
# Columns compared for change detection. The patient count is tracked as a total instead.
VALUES = {
    f.name: f.type
    for table in TABLES
    for f in table.fields[1:]
    if f.name != PATIENT_COUNT_COLUMN
}
ROW_INCREMENT_SCHEMA = {
    "table_name": "string",
    "row_id": "bigint",
    "change": "string",
    "changed_columns": "string",
    **VALUES,
    "batch_day": "date",
}
TOTAL_INCREMENT_SCHEMA = {
    "total": "string",
    "parent_key": "bigint",
    "value": KILOGRAMS_TYPE,
    "batch_day": "date",
}

_ROW = ["table_name", "row_id"]
_TOTAL = ["total", "parent_key"]
_DISTINCT_TOTALS = {total.name: total for total in TOTALS}.values()


def compute_batch_days(feed: DataFrame, first_day: date) -> DataFrame:
    """Return each `batch_day` (running max issue date, at least `first_day`) and its `first_seq`."""
    by_issue_day = feed.groupBy(
        F.greatest(F.to_date("issued_at"), F.lit(first_day)).alias("batch_day")
    )
    first_seqs = by_issue_day.agg(
        F.min(F.coalesce("seq", F.lit(-(2**63)))).alias("first_seq")
    )
    prior_max_step = {"reached": before("max", "batch_day")}
    days = scan(first_seqs, [], prior_max_step, order=["first_seq", "batch_day"])
    return days.filter("reached IS NULL OR batch_day > reached").drop("reached")


def with_batch_day(df: DataFrame, batch_days: DataFrame) -> DataFrame:
    """Add the `batch_day` that each seq belongs to. Collects one row per day to the driver."""
    day_starts = sorted(
        batch_days.select("first_seq", F.unix_date("batch_day")).collect()
    )
    epoch_days = F.expr(
        f"CAST(array({', '.join(str(day) for _, day in day_starts)}) AS array<int>)"
    )
    day_index = count_boundaries_passed("seq", [seq for seq, _ in day_starts[1:]])
    return df.withColumn(
        "batch_day", F.date_from_unix_date(F.get(epoch_days, day_index))
    )


def row_increments(db: Tables, history: Tables, batch_days: DataFrame) -> DataFrame:
    """Return the `ROW_INCREMENT_SCHEMA` columns for each row and day with a net change.

    `history` has each `db` row's state after each change; `batch_days` is from `compute_batch_days`.
    The structs `old` and `new` hold the before and after images, or null if the row is absent.
    """
    states = union_by_name(
        _to_common_schema(history[table.name], table, "seq") for table in TABLES
    )
    closing_states = latest(with_batch_day(states, batch_days), *_ROW, "batch_day")
    snapshots = {
        table: db[table.name].withColumn("is_deleted", F.lit(False)) for table in TABLES
    }
    stored = union_by_name(
        _to_common_schema(df, table) for table, df in snapshots.items()
    )
    previous_state = F.lag("new").over(Window.partitionBy(*_ROW).orderBy("batch_day"))
    opening_states = filter_by_keys(stored, states.select(*_ROW).distinct())
    images = union_by_name([opening_states, closing_states]).withColumn(
        "old", previous_state
    )
    column_diffs = (
        F.when(F.expr(f"NOT old.{c} <=> new.{c}"), c) for c in sorted(VALUES)
    )
    change_type = "IF(old IS NULL, 'INSERTED', IF(new IS NULL, 'DELETED', 'UPDATED'))"
    changed_columns = F.when(
        F.col("change") == "UPDATED", F.concat_ws(",", *column_diffs)
    )
    return (
        images.filter("batch_day IS NOT NULL AND NOT old <=> new")
        .withColumn("change", F.expr(change_type))
        .withColumn("changed_columns", changed_columns)
        .select("*", "new.*")
    )


def opening_totals(db: Tables) -> DataFrame:
    """Compute the opening `value` of each `total` per `parent_key` with child rows or patients."""
    contributions = [
        _get_total_contributions(db[total.child], total, "")
        for total in _DISTINCT_TOTALS
    ]
    contributions.append(
        _to_total_increments(
            db["clinics"], PATIENT_COUNT_COLUMN, "facility_id", opening_count()
        )
    )
    return (
        union_by_name(contributions)
        .groupBy(*_TOTAL)
        .agg(F.sum("value").cast(KILOGRAMS_TYPE).alias("value"))
    )


def total_increments(
    db: Tables, opening: DataFrame, row_changes: DataFrame, patient_deltas: DataFrame
) -> DataFrame:
    """Return the `TOTAL_INCREMENT_SCHEMA` columns for each total and day with a net change.

    Applies `row_changes` (from `row_increments`) and `patient_deltas` (batch_day, clinic_id, delta)
    to the `opening` totals. Worker counts are maintained only for farms and clinics.
    """
    deltas = [
        _to_total_increments(
            patient_deltas, PATIENT_COUNT_COLUMN, "clinic_id", F.col("delta")
        )
    ]
    for total in _DISTINCT_TOTALS:
        child_changes = row_changes.filter(F.col("table_name") == total.child)
        retractions = _get_total_contributions(child_changes, total, "old.").withColumn(
            "value", -F.col("value")
        )
        deltas += [retractions, _get_total_contributions(child_changes, total, "new.")]
    daily_deltas = (
        union_by_name(deltas)
        .groupBy(*_TOTAL, "batch_day")
        .agg(F.sum("value").alias("value"))
    )
    workplace_ids = union_by_name(
        db[name].selectExpr("facility_id AS staffed") for name in ("farms", "clinics")
    )
    applicable_deltas = daily_deltas.join(
        workplace_ids.distinct(), F.expr("parent_key = staffed"), "left"
    ).filter("value != 0 AND (total != 'worker_count' OR staffed IS NOT NULL)")
    running_sum = F.sum("value").over(Window.partitionBy(*_TOTAL).orderBy("batch_day"))
    running_totals = union_by_name([opening, applicable_deltas]).withColumn(
        "value", running_sum.cast(KILOGRAMS_TYPE)
    )
    return running_totals.dropna(subset="batch_day").select(*TOTAL_INCREMENT_SCHEMA)


def compute_closing_totals(opening: DataFrame, increments: DataFrame) -> DataFrame:
    """Upsert the latest `total_increments` row for each total into the `opening_totals`."""
    return merge_changes(opening, latest(increments, *_TOTAL, by="batch_day"), *_TOTAL)


def build_closing_table(
    table: Table, opening: DataFrame, increments: DataFrame, totals: DataFrame
) -> DataFrame:
    """Apply row `increments` and the `totals` from `compute_closing_totals` to an `opening` table."""
    table_changes = increments.filter(F.col("table_name") == table.name).selectExpr(
        f"row_id AS {table.key}",
        *(column for column in table.columns[1:] if column in VALUES),
        "change = 'DELETED' AS is_deleted",
        "batch_day",
    )
    merged = merge_changes(
        opening, latest(table_changes, table.key, by="batch_day"), table.key
    )
    join_keys = {t.name: t.parent_column for t in TOTALS} | {
        PATIENT_COUNT_COLUMN: "facility_id"
    }
    for name, dtype in (
        (name, dtype) for name, dtype in opening.dtypes if name in join_keys
    ):
        total_values = totals.filter(F.col("total") == name).withColumnRenamed(
            "parent_key", join_keys[name]
        )
        joined = merged.join(total_values, join_keys[name], "left")
        merged = joined.withColumn(name, F.zeroifnull("value").cast(dtype)).select(
            *opening.columns
        )
    return merged


def _to_common_schema(
    states: DataFrame, table: Table, *passthrough_columns: str
) -> DataFrame:
    normalized = {
        field.name: normalize_value(F.col(field.name), field)
        for field in table.fields[1:]
    }
    normalized = {
        name: value for name, value in normalized.items() if name in states.columns
    }
    values = (
        normalized.get(name, F.lit(None)).cast(dtype).alias(name)
        for name, dtype in VALUES.items()
    )
    return states.select(
        F.lit(table.name).alias("table_name"),
        F.col(table.key).alias("row_id"),
        F.when(~F.col("is_deleted"), F.struct(*values)).alias("new"),
        *passthrough_columns,
    )


def _to_total_increments(
    df: DataFrame, total_name: str, parent_key: str, value: Column
) -> DataFrame:
    columns = {
        "total": F.lit(total_name),
        "parent_key": F.col(parent_key),
        "value": value.cast(KILOGRAMS_TYPE),
    }
    increments = df.withColumns(columns).dropna(subset="parent_key")
    return increments.select(
        *(column for column in TOTAL_INCREMENT_SCHEMA if column in increments.columns)
    )


def _get_total_contributions(
    child_rows: DataFrame, total: Total, prefix: str
) -> DataFrame:
    amount = F.col(prefix + total.summed) if total.summed else F.lit(1)
    return _to_total_increments(
        child_rows, total.name, prefix + total.child_column, amount
    )
