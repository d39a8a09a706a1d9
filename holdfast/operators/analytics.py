"""Population, workforce and inventory reports."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.operators.joins import lookup_join, union_by_name
from holdfast.operators.supplies import has_expired, filter_to_known_stores
from holdfast.operators.totals import get_houses_with_occupancy, with_total
from holdfast.operators.workforce import is_working_age, with_employment
from holdfast.schema import (
    AVAILABLE,
    FOOD_KG,
    FOODS,
    HEALTHY,
    KILOGRAMS_TYPE,
    MEDICINES,
    SICK,
    WEAPONS,
    Table,
    Tables,
    get_store_foreign_key,
)


def population_census(residents: DataFrame, workers: DataFrame) -> DataFrame:
    """Count residents, workers and assigned workers by age group and health, with subtotals."""
    people = with_employment(residents, workers)
    group_totals = people.groupBy(
        F.when(is_working_age(), "working_age").otherwise("child").alias("age_group"),
        F.lower("health").alias("health"),
    ).agg(
        F.count("*").alias("resident_count"),
        F.count_if("is_worker").alias("worker_count"),
        F.count("workplace_id").alias("assigned_count"),
        F.sum("age").alias("years"),
    )
    measures = group_totals.columns[2:]
    grouping_sets = group_totals.selectExpr(
        "stack(4, 'detail', age_group, health, 'by_age', age_group, 'all', "
        "'by_health', 'all', health, 'total', 'all', 'all') AS (level, age_group, health)",
        *measures,
    )
    # The grand total is reported even when there are no residents.
    zero_total = residents.sparkSession.range(0, 1, 1, 1).selectExpr(
        "'total' AS level",
        "'all' AS age_group",
        "'all' AS health",
        *(f"0L AS {measure}" for measure in measures),
    )
    return (
        union_by_name([grouping_sets, zero_total])
        .groupBy("level", "age_group", "health")
        .agg(*(F.sum(measure).alias(measure) for measure in measures))
        .withColumn("mean_age", F.try_divide("years", "resident_count"))
        .drop("years")
    )


def workforce_by_facility(db: Tables) -> DataFrame:
    """Return each facility's total and healthy worker counts and its headcount rank by kind.

    The data is heavily skewed towards one kind, so ranks are computed from a headcount histogram.
    Each kind has at most about sqrt(2 * number of workers) distinct headcounts.
    """
    staff_stats = (
        db["workers"]
        .join(db["residents"], "resident_id")
        .groupBy(F.col("workplace_id").alias("facility_id"))
        .agg(
            F.count("*").alias("worker_count"),
            F.count_if(F.lower("health") == HEALTHY).alias("healthy_count"),
            F.avg("age").alias("mean_age"),
        )
    )
    facilities = (
        db["facilities"]
        .withColumn("kind", F.lower("kind"))
        .join(staff_stats, "facility_id", "left")
        .fillna(0, ["worker_count", "healthy_count"])
    )
    preceding_window = (
        Window.partitionBy("kind")
        .orderBy(F.desc("worker_count"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    histogram = facilities.groupBy("kind", "worker_count").count()
    rank = F.coalesce(F.sum("count").over(preceding_window), F.lit(0)) + 1
    ranks = histogram.select("kind", "worker_count", rank.alias("staff_rank"))
    ranked = lookup_join(facilities, ranks, ["kind", "worker_count"])
    return ranked.select(*facilities.columns, "staff_rank")


def inventory_by_type(db: Tables, today: date) -> DataFrame:
    """Count total and usable (available or unexpired) items by store, table and type."""
    is_unexpired = ~has_expired(today)
    is_available = F.lower("availability") == AVAILABLE

    def aggregate_by_type(
        table: Table, type_column: str, is_usable: Column, *extra_aggs: Column
    ) -> DataFrame:
        key = get_store_foreign_key(table)
        grouped = db[table.name].groupBy(
            F.col(key.column).alias("facility_id"),
            F.lit(table.name).alias("table_name"),
            F.expr(f"lower(coalesce({type_column}, '')) AS item_type"),
        )
        counts = grouped.agg(
            F.count("*").alias("item_count"),
            F.count_if(is_usable).alias("usable_count"),
            *extra_aggs,
        )
        return lookup_join(
            counts, db[key.parent].select("facility_id"), "facility_id", "inner"
        )

    return union_by_name(
        [
            aggregate_by_type(
                WEAPONS, "weapon_type", is_available, F.sum("ammo").alias("total_ammo")
            ),
            aggregate_by_type(
                FOODS, "food_type", is_unexpired, F.sum("weight_kg").alias("total_kg")
            ),
            aggregate_by_type(MEDICINES, "purpose", is_unexpired),
        ]
    )


def get_earliest_expiring_medicines(
    db: Tables, today: date, limit_per_clinic: int
) -> DataFrame:
    """Return each clinic's unexpired medicines that expire soonest, ranked by `use_order`.

    Spark pushes the rank limit below the shuffle, so each task emits at most `limit_per_clinic`
    rows per clinic, regardless of clinic size.
    """
    expiry_window = Window.partitionBy("clinic_id").orderBy("expires_on", "medicine_id")
    earliest_expiring = (
        db["medicines"]
        .filter(F.col("expires_on") >= today)
        .withColumn("use_order", F.row_number().over(expiry_window))
        .filter(F.col("use_order") <= limit_per_clinic)
    )
    return filter_to_known_stores(
        {"medicines": earliest_expiring, "clinics": db["clinics"]}, MEDICINES
    ).select("clinic_id", "use_order", "medicine_id", "purpose", "expires_on")


def settlement_summary(db: Tables) -> DataFrame:
    """Return one row of population, vacancy and supply totals, plus supplies per resident."""
    metric_types = {
        "resident_count": "bigint",
        "sick_count": "bigint",
        "free_places": "bigint",
        "animal_count": "bigint",
        "water_l": "decimal(22,3)",
        "food_kg": KILOGRAMS_TYPE,
    }
    metrics = union_by_name(
        [
            db["residents"].selectExpr(
                "1 AS resident_count", f"int(lower(health) = '{SICK}') AS sick_count"
            ),
            get_houses_with_occupancy(db).selectExpr(
                "greatest(capacity - resident_count, 0) AS free_places"
            ),
            db["farms"].select("animal_count"),
            with_total(db["warehouses"], db["foods"], FOOD_KG).select(
                "water_l", "food_kg"
            ),
        ]
    )
    totals = metrics.selectExpr(
        *(
            f"CAST(coalesce(sum({name}), 0) AS {dtype}) AS {name}"
            for name, dtype in metric_types.items()
        )
    )
    return totals.selectExpr(
        "*",
        "try_divide(double(water_l), resident_count) AS water_l_per_resident",
        "try_divide(double(food_kg), resident_count) AS food_kg_per_resident",
    )
