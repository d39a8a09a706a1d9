"""Stock jobs: expiry, ledgers, transfers, audit logs and delivery forecasts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from holdfast.functions.verdicts import filter_accepted
from holdfast.operators import analytics, supplies
from holdfast.operators.forecasts import forecast_deliveries
from holdfast.operators.joins import union_by_name
from holdfast.operators.merge import validate_feed
from holdfast.plans.publishing import publish
from holdfast.schema import FOODS, MEDICINES, WEAPONS
from holdfast.sources.tables import TableFolder

# As-of date of the initial table snapshot, used as the default date for expiry checks.
OPENING_DAY = date(2026, 1, 1)


def purge_expired_supplies(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    today: date = OPENING_DAY,
) -> DataFrame:
    """Remove expired food and medicines, refresh the totals, and return each store's loss."""
    db = TableFolder(spark, data_dir)
    perishable_tables = (FOODS, MEDICINES)
    not_expired = ~supplies.has_expired(today)
    publish(
        db,
        {table.name: db[table.name].filter(not_expired) for table in perishable_tables},
        output_dir,
    )
    return union_by_name(
        supplies.compute_expiry_losses(db, table, today) for table in perishable_tables
    )


def supply_inventory_by_type(
    spark: SparkSession, data_dir: str, today: date = OPENING_DAY
) -> DataFrame:
    """Return total and usable counts of weapons, food and medicines by store and type."""
    return analytics.inventory_by_type(TableFolder(spark, data_dir), today)


def medicines_first_to_expire(
    spark: SparkSession, data_dir: str, today: date = OPENING_DAY, per_clinic: int = 5
) -> DataFrame:
    """Return the medicines closest to expiry in each clinic."""
    return analytics.get_earliest_expiring_medicines(
        TableFolder(spark, data_dir), today, per_clinic
    )


def food_stock_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each warehouse's running food total after every change that affects it."""
    db = TableFolder(spark, data_dir)
    return supplies.build_food_ledger(db, db["change_requests"])


def supply_transfer_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate supply transfers between stores, resolving the source of each move."""
    db = TableFolder(spark, data_dir)
    return supplies.compute_transfer_flows(db, db["change_requests"])


def weapon_change_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an audit log of before/after images for weapon requests, with values as submitted."""
    db = TableFolder(spark, data_dir)
    unchecked_table = WEAPONS.unchecked("weapon_type", "ammo", "availability")
    images = validate_feed(db, unchecked_table, db["change_requests"])
    image_columns = (
        f"{prefix}_{column}"
        for prefix in ("old", "new")
        for column in WEAPONS.columns[1:]
    )
    return filter_accepted(images).select("seq", "op", "weapon_id", *image_columns)


def food_delivery_forecast(
    spark: SparkSession, data_dir: str, horizon_days: int = 14
) -> DataFrame:
    """Return forecast and actual food deliveries per warehouse for the last days of the feed."""
    db = TableFolder(spark, data_dir)
    deliveries = (
        db["change_requests"]
        .filter("target = 'foods' AND op = 'insert' AND issued_at IS NOT NULL")
        .selectExpr("seq", "facility_id", "date(issued_at) AS issued_on")
        .distinct()
    )
    return forecast_deliveries(deliveries, db["warehouses"], horizon_days)
