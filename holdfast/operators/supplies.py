"""Track weapon, food and medicine inventory across stores."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.functions.verdicts import filter_accepted
from holdfast.operators.joins import ids, lookup_join, union_by_name
from holdfast.operators.merge import is_malformed, validate_feed, flag_missing_parents
from holdfast.operators.totals import compute_running_total, with_total
from holdfast.schema import (
    FOOD_KG,
    FOODS,
    KILOGRAMS_TYPE,
    SUPPLIES,
    Table,
    Tables,
    Total,
    get_store_foreign_key,
    table_named,
)
from holdfast.session import run_concurrently
from holdfast.sources.feed import get_table_requests


def narrow_child_table(total: Total) -> Table:
    """Return the child table of `total`, pruned to the columns needed to compute it."""
    return table_named(total.child).only(
        *filter(None, (total.child_column, total.summed))
    )


def filter_to_known_stores(db: Tables, table: Table) -> DataFrame:
    """Return the items of a supply table that reference an existing store."""
    foreign_key = get_store_foreign_key(table)
    stores = ids(db[foreign_key.parent], foreign_key.parent_column, foreign_key.column)
    return lookup_join(db[table.name], stores, foreign_key.column, "left_semi")


def has_expired(today: date) -> Column:
    """Return whether an item expired before `today`. A null expiry date never expires."""
    return F.coalesce(F.col("expires_on") < today, F.lit(False))


def compute_expiry_losses(db: Tables, table: Table, today: date) -> DataFrame:
    """Count expired and remaining items per store, and sum their weights if `table` has them."""
    foreign_key = get_store_foreign_key(table)
    is_expired = has_expired(today)
    measures = {"items": (F.lit(1), "bigint")}
    if "weight_kg" in table.columns:
        measures["kg"] = (F.col("weight_kg"), KILOGRAMS_TYPE)
    aggregates, output_columns = [], []
    for unit, (amount, data_type) in measures.items():
        for name, condition in (
            (f"removed_{unit}", is_expired),
            (f"kept_{unit}", ~is_expired),
        ):
            aggregates.append(F.sum(F.when(condition, amount)).alias(name))
            output_columns.append(
                F.coalesce(name, F.lit(0)).cast(data_type).alias(name)
            )
    per_store = (
        db[table.name]
        .groupBy(F.col(foreign_key.column).alias("facility_id"))
        .agg(*aggregates)
    )
    stores = db[foreign_key.parent].join(per_store, "facility_id", "left")
    return stores.select(
        F.lit(table.name).alias("table_name"), "facility_id", *output_columns
    )


def build_food_ledger(db: Tables, feed: DataFrame) -> DataFrame:
    """Return each change to a warehouse's food weight, with the resulting running total."""
    food_table = narrow_child_table(FOOD_KG)
    images = validate_feed(db, food_table, feed)
    ledger = compute_running_total(
        images, with_total(db["warehouses"], db["foods"], FOOD_KG), FOOD_KG
    )
    return ledger.withColumnsRenamed(
        {"facility_id": "warehouse_id", "delta": "delta_kg"}
    )


def get_revised_lots(db: Tables, feed: DataFrame) -> DataFrame:
    """Return the stored lots that a batch deletes, moves or amends, for `build_revision_images`.

    Only the final state matters: any delete removes the lot, and otherwise the latest valid move
    and latest valid amend apply. This is a plain aggregation, unaffected by duplicate requests.
    """
    food_table = narrow_child_table(FOOD_KG)
    requests = get_table_requests(feed, food_table, "move", "amend", "delete").filter(
        ~is_malformed(food_table)
    )
    net_changes = (
        flag_missing_parents(requests, food_table, db)
        .filter("veto IS NULL")
        .groupBy("food_id")
        .agg(
            F.expr("bool_or(op = 'delete') AS is_deleted"),
            F.expr("max_by(warehouse_id, IF(op = 'move', seq, NULL)) AS moved_to"),
            F.expr("max_by(weight_kg, IF(op = 'amend', seq, NULL)) AS amended_kg"),
        )
    )
    revised = net_changes.join(db[FOODS.name], "food_id").withColumns(
        {
            "old_warehouse_id": F.col("warehouse_id"),
            "old_weight_kg": F.col("weight_kg"),
            "warehouse_id": F.coalesce("moved_to", "warehouse_id"),
            "weight_kg": F.coalesce("amended_kg", "weight_kg"),
        }
    )
    values_match = "old_warehouse_id <=> warehouse_id AND old_weight_kg <=> weight_kg"
    return revised.filter(f"is_deleted OR NOT ({values_match})").drop(
        "moved_to", "amended_kg"
    )


def compute_transfer_flows(db: Tables, feed: DataFrame) -> DataFrame:
    """Aggregate the transfers between each pair of stores by supply type and direction."""

    def get_transfers(table: Table) -> DataFrame:
        store_column = get_store_foreign_key(table).column
        images = validate_feed(
            db, table.only(store_column), feed, "insert", "move", "delete"
        )
        transfers = filter_accepted(images).filter(
            f"old_{store_column} != new_{store_column}"
        )
        return transfers.selectExpr(
            f"'{table.name}' AS target",
            f"least(old_{store_column}, new_{store_column}) AS low",
            f"greatest(old_{store_column}, new_{store_column}) AS high",
            f"old_{store_column} < new_{store_column} AS upward",
            f"{table.key} AS item_id",
        )

    transfers_by_table = run_concurrently(
        feed.sparkSession, {t.name: partial(get_transfers, t) for t in SUPPLIES}
    )
    # Aggregate both directions of a pair in one group to avoid a self-join for the net flow.
    per_item = (
        union_by_name(transfers_by_table.values())
        .groupBy("target", "low", "high", "item_id")
        .agg(F.expr("count_if(upward) AS up"), F.expr("count_if(NOT upward) AS down"))
    )
    per_pair = per_item.groupBy("target", "low", "high").agg(
        F.expr("count_if(up > 0) AS up_items"),
        F.expr("count_if(down > 0) AS down_items"),
        F.sum("up").alias("ups"),
        F.sum("down").alias("downs"),
    )
    return per_pair.selectExpr(
        "target",
        "stack(2, low, high, ups, up_items, ups - downs, "
        "high, low, downs, down_items, downs - ups) "
        "AS (from_facility_id, to_facility_id, transfer_count, item_count, net_transfers)",
    ).filter("transfer_count > 0")
