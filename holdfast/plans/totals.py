"""Occupancy, staffing and stock totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.operators.joins import ids
from holdfast.operators.merge import merge_changes, build_revision_images
from holdfast.operators.supplies import get_revised_lots
from holdfast.operators.totals import (
    apply_deltas,
    net_change,
    get_totals_by_facility,
    with_total,
)
from holdfast.plans.publishing import publish, rewritten
from holdfast.schema import (
    CLINIC_WORKER_COUNT,
    FARM_WORKER_COUNT,
    FOOD_KG,
    FOODS,
    MEDICINE_COUNT,
    RESIDENT_COUNT,
    RESIDENTS,
    TOTALS,
    WEAPON_COUNT,
    Tables,
    Total,
)
from holdfast.sources.feed import get_requested_keys, get_table_requests
from holdfast.sources.partitions import Partitions
from holdfast.sources.scratch import materialize
from holdfast.sources.tables import TableFolder
from holdfast.sources.versions import Version


def _recompute_total(
    spark: SparkSession, data_dir: str, total: Total, *columns: str
) -> DataFrame:
    def compute_total(db: Tables) -> DataFrame:
        return with_total(
            db[total.parent].select("facility_id", *columns), db[total.child], total
        )

    return TableFolder(spark, data_dir).by_parent(
        total.child, total.parent, compute_total
    )


def farm_worker_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each farm with its worker count."""
    return _recompute_total(spark, data_dir, FARM_WORKER_COUNT, "animal_count", "crop")


def clinic_worker_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each clinic with its worker count."""
    return _recompute_total(spark, data_dir, CLINIC_WORKER_COUNT, "patient_count")


def clinic_medicine_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each clinic with its medicine count, including expired medicines."""
    return _recompute_total(spark, data_dir, MEDICINE_COUNT)


def warehouse_weapon_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each warehouse with its weapon count, including unavailable weapons."""
    return _recompute_total(spark, data_dir, WEAPON_COUNT)


def warehouse_food_kg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each warehouse with its exact total food weight."""
    return _recompute_total(spark, data_dir, FOOD_KG, "water_l")


def house_resident_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each house's residents before and after the requested deletes."""
    db = TableFolder(spark, data_dir)
    delete_keys = get_requested_keys(db["change_requests"], RESIDENTS, "delete")
    residents_to_delete = db["residents"].join(delete_keys, "resident_id", "left_semi")
    houses = with_total(db["houses"], db["residents"], RESIDENT_COUNT)
    houses = houses.withColumnRenamed("resident_count", "count_before")
    return with_total(houses, residents_to_delete, RESIDENT_COUNT).selectExpr(
        "facility_id",
        "house_no",
        "count_before",
        "count_before - resident_count AS resident_count",
    )


def refresh_totals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Recompute all totals, write them to the subtype tables and return them per facility."""
    db = TableFolder(spark, data_dir)
    totals = get_totals_by_facility(publish(db, {}, output_dir, TOTALS))
    return db["facilities"].select("facility_id").join(totals, "facility_id", "left")


def refresh_affected(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the food totals affected by a batch; return old and new values.

    The baseline is the stored totals, or a full recomputation if none are stored yet. Only deltas
    from the changed lots are applied, so no warehouse is re-aggregated. The lots' new warehouses
    and weights are written in the same commit. When run in place on tables partitioned by key (the
    layout this job writes), it reads and writes only the affected lot and warehouse partitions.
    """
    db = TableFolder(spark, data_dir)
    requests = get_table_requests(
        db["change_requests"], FOODS, "move", "amend", "delete"
    )
    pruned_tables = {
        "foods": db.around("foods", requests),
        "warehouses": db.around(
            "warehouses", ids(requests, "warehouse_id", "facility_id")
        ),
    }
    revised_lots = materialize(get_revised_lots(pruned_tables, db["change_requests"]))
    images = build_revision_images(revised_lots, FOODS)
    affected_keys = images.selectExpr(
        "explode(array(old_warehouse_id, new_warehouse_id)) AS facility_id"
    )
    with Version(spark, output_dir) as version:
        if has_stored_total := FOOD_KG.name in db["warehouses"].columns:
            baseline = db.around("warehouses", affected_keys)
        else:
            recomputed = with_total(db["warehouses"], db["foods"], FOOD_KG)
            (baseline,) = version.write({"opening_warehouses": recomputed}).values()
        with_old_total = baseline.withColumn("old_food_kg", F.col("food_kg"))
        updated = materialize(
            apply_deltas(
                with_old_total,
                "facility_id",
                net_change(images, FOOD_KG),
                affected_keys,
            )
        )
        if has_stored_total:
            warehouses = rewritten(db, "warehouses", updated, output_dir)
        else:
            merged = merge_changes(baseline, updated, "facility_id")
            warehouses = Partitions.of(merged, "facility_id", baseline.count())
        version.write(
            {
                "warehouses": warehouses,
                "foods": rewritten(db, "foods", revised_lots, output_dir),
            }
        )
    return updated.select("facility_id", "old_food_kg", "food_kg")
