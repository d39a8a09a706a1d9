"""Roll back selected requests across all ten tables, using before images of the changed rows.

A before image has the `seq` of a change, the `table_name` and `row_id` of an affected row, and
that row's previous column values, or `is_deleted` if the row did not exist. Cascades and
unassigned workers are included, so a request's images are sufficient to undo it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.operators.joins import union_by_name
from holdfast.operators.merge import to_stored_schema, latest, get_row_states
from holdfast.operators.ordered import Timeline, before
from holdfast.operators.replay import Rulings
from holdfast.operators.retraction import invert_images
from holdfast.operators.revisions import filter_by_keys
from holdfast.schema import RESIDENTS, SUPPLIES, TABLES, Table, Tables
from holdfast.sources.scratch import materialize

ROW_KEY_COLUMNS = ("table_name", "row_id")


def with_row_key(df: DataFrame, table: Table) -> DataFrame:
    """Rename the primary key to `row_id` and add `table_name`, forming a cross-table key."""
    return df.withColumnRenamed(table.key, "row_id").withColumn(
        "table_name", F.lit(table.name)
    )


def before_images(db: Tables, rulings: Rulings) -> DataFrame:
    """Return a before image for every change that `rulings` make to a row of `db`.

    Supply and resident change images already include the old values. For other tables, they come
    from the row's previous state.
    """
    tables_with_images = (*SUPPLIES, RESIDENTS)
    inverted_states = union_by_name(
        with_row_key(get_row_states(invert_images(rulings.images[t.name], t), t), t)
        for t in tables_with_images
    )
    history = rulings.history()
    other_tables = [table for table in TABLES if table not in tables_with_images]
    states = materialize(
        union_by_name(
            with_row_key(history[table.name], table) for table in other_tables
        )
    )
    stored = union_by_name(
        with_row_key(db[table.name].select(*table.columns), table)
        for table in other_tables
    )
    all_states = union_by_name(
        [states, filter_by_keys(stored, states.select(*ROW_KEY_COLUMNS))]
    ).fillna(False, "is_deleted")
    value_columns = ", ".join(
        column
        for column in all_states.columns
        if column not in ("seq", *ROW_KEY_COLUMNS)
    )
    lagged = Timeline.of(states, ROW_KEY_COLUMNS).scan(
        all_states, {"was": before("last", f"struct({value_columns})")}
    )
    previous_states = (
        lagged.dropna(subset="seq")
        .select("seq", *ROW_KEY_COLUMNS, "was.*")
        .fillna(True, "is_deleted")
    )
    return union_by_name(
        [previous_states, inverted_states.withColumn("seq", F.bitwise_not("seq"))]
    )


def build_undo_rows(images: DataFrame) -> dict[str, DataFrame]:
    """Return, per table, the changes that undo `images`, which must be their rows' latest."""
    earliest_images = materialize(
        latest(images.withColumn("seq", F.bitwise_not("seq")), *ROW_KEY_COLUMNS)
    )
    return {
        table.name: earliest_images.filter(
            F.col("table_name") == table.name
        ).selectExpr(f"row_id AS {table.key}", *table.columns[1:], "is_deleted")
        for table in TABLES
    }


def overlay_changes(earlier: DataFrame, later: DataFrame, key: str) -> DataFrame:
    """Merge two change sets on `key`, with `later` taking precedence."""
    return union_by_name([earlier.join(later.select(key), key, "left_anti"), later])


def diff_against_stored(
    stored: DataFrame, changes: DataFrame, table: Table
) -> DataFrame:
    """Return the `changes` that differ from `stored`, with the stored values as `old_` columns."""
    value_columns = table.columns[1:]
    matched = to_stored_schema(filter_by_keys(stored, changes.select(table.key)), table)
    old_rows = matched.selectExpr(
        table.key, "true AS was_there", *(f"{c} AS old_{c}" for c in value_columns)
    )
    values_match = " AND ".join(
        f"{column} <=> old_{column}" for column in value_columns
    )
    is_changed = f"IF(was_there, is_deleted OR NOT ({values_match}), NOT is_deleted)"
    return (
        changes.join(old_rows, table.key, "left").filter(is_changed).drop("was_there")
    )
