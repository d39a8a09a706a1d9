"""The eight management reports. Totals are recomputed, so stale stored totals never appear."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.operators.joins import ids, lookup_join, union_by_name, tiled_join
from holdfast.operators.totals import (
    get_houses_with_occupancy,
    get_totals_by_facility,
    with_total,
    with_totals,
)
from holdfast.schema import MEDICINE_COUNT, STOCK_TOTALS, Tables
from holdfast.sources.scratch import materialize


def house_scan(db: Tables) -> DataFrame:
    """Return every house with all its columns and its resident count."""
    return get_houses_with_occupancy(db)


def house_occupancy(db: Tables) -> DataFrame:
    """Return each house's capacity and occupancy, to identify vacancies."""
    return house_scan(db).selectExpr(
        "house_no", "capacity", "resident_count AS occupancy"
    )


def residents_per_house(db: Tables) -> DataFrame:
    """Return the resident count for each house, with 0 for empty houses."""
    return house_scan(db).selectExpr("house_no", "resident_count AS total_residents")


def residents_with_house(db: Tables) -> DataFrame:
    """Return the residents whose house exists."""
    matched = lookup_join(
        db["residents"], ids(db["houses"], "house_no"), "house_no", "left_semi"
    )
    return matched.select("resident_id", "age", "health", "house_no")


def workers_with_workplace(db: Tables) -> DataFrame:
    """Return each assigned worker with their age and workplace kind."""
    workplaces = db["facilities"].selectExpr(
        "facility_id AS workplace_id", "kind AS workplace_kind"
    )
    assigned = lookup_join(db["workers"], workplaces, "workplace_id", "inner")
    return assigned.join(db["residents"], "resident_id").select(
        "resident_id", "age", "workplace_kind"
    )


def weapons_by_warehouse(db: Tables) -> DataFrame:
    """Return the weapons whose warehouse exists."""
    warehouse_ids = ids(db["warehouses"], "facility_id", "warehouse_id")
    matched = lookup_join(db["weapons"], warehouse_ids, "warehouse_id", "left_semi")
    return matched.select("weapon_type", "ammo", "warehouse_id")


def medicines_by_clinic(db: Tables) -> DataFrame:
    """Return the medicines whose clinic exists, each with that clinic's medicine count."""
    clinics = with_total(db["clinics"], db["medicines"], MEDICINE_COUNT)
    counts = clinics.selectExpr("facility_id AS clinic_id", "medicine_count")
    matched = lookup_join(db["medicines"], counts, "clinic_id", "inner")
    return matched.select("purpose", "expires_on", "medicine_count", "clinic_id")


def facility_inventory(
    db: Tables, facility_ids: Sequence[int] | None = None
) -> DataFrame:
    """Return the inventory of all warehouses and clinics, or of `facility_ids` if given.

    A facility has one row per weapon or medicine, or a single row if it has neither. A warehouse's
    food total is repeated on each row. A facility with both has one row per weapon-medicine pair;
    only those facilities need the many-to-many join, which is tiled across tasks.
    """
    stock_totals = get_totals_by_facility(with_totals(db, STOCK_TOTALS), STOCK_TOTALS)
    if facility_ids is None:
        facility_totals = db["facilities"].join(stock_totals, "facility_id")
    else:
        selected = db["facilities"].filter(
            F.col("facility_id").isin(list(facility_ids))
        )
        facility_totals = selected.join(stock_totals, "facility_id", "left")
    facilities = materialize(
        facility_totals.fillna(0, ["weapon_count", "medicine_count"])
    )
    weapons = db["weapons"].withColumnRenamed("warehouse_id", "facility_id")
    medicines = db["medicines"].withColumnRenamed("clinic_id", "facility_id")
    has_weapons = F.col("weapon_count") > 0
    has_medicines = F.col("medicine_count") > 0
    mixed_facilities = facilities.filter(has_weapons & has_medicines)
    join_sizes = mixed_facilities.selectExpr(
        "facility_id", "weapon_count AS left_rows", "medicine_count AS right_rows"
    )
    inventory = union_by_name(
        [
            facilities.filter(~has_weapons & ~has_medicines),
            lookup_join(
                weapons,
                facilities.filter(has_weapons & ~has_medicines),
                "facility_id",
                "inner",
            ),
            lookup_join(
                medicines,
                facilities.filter(~has_weapons & has_medicines),
                "facility_id",
                "inner",
            ),
            tiled_join(
                lookup_join(weapons, mixed_facilities, "facility_id", "inner"),
                medicines,
                join_sizes,
                "facility_id",
            ),
        ]
    )
    return inventory.select(
        "kind", "weapon_type", "ammo", "food_kg", "purpose", "expires_on"
    )


def build_all_reports(db: Tables) -> dict[str, DataFrame]:
    """Build all eight reports, keyed by name."""
    reports = (
        house_scan,
        house_occupancy,
        residents_with_house,
        workers_with_workplace,
        weapons_by_warehouse,
        medicines_by_clinic,
        residents_per_house,
        facility_inventory,
    )
    return {report.__name__: report(db) for report in reports}
