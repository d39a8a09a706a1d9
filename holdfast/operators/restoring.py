"""Build the statements that restore a consistent database exactly, with its row-level rules active.

Three rules would interfere with plain inserts:

- A house rejects residents beyond its capacity. An over-capacity house is inserted with its
  capacity raised to its resident count, and the original is restored after the residents load.
- Inserting an adult creates an unassigned worker. Adults' worker rows are therefore not
  inserted, but updated if they have a workplace, and deleted if they should not exist.
- Inserting a sick resident adds a patient to a clinic, so clinics are loaded after residents.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from holdfast.operators.totals import get_houses_with_occupancy
from holdfast.operators.workforce import is_working_age, with_employment
from holdfast.schema import (
    CLINICS,
    FACILITIES,
    FARMS,
    HOUSES,
    RESIDENTS,
    SUPPLIES,
    WAREHOUSES,
    WORKERS,
    Tables,
)
from holdfast.sources.restore_script import RestoreStep
from holdfast.sources.scratch import materialize


def build_restore_steps(db: Tables) -> list[RestoreStep]:
    """Return the steps that restore `db` into empty tables. `db` must satisfy all foreign keys."""
    houses = materialize(get_houses_with_occupancy(db))
    residents = materialize(with_employment(db["residents"], db["workers"]))
    is_over_capacity = F.expr(
        "resident_count > 0 AND (capacity >= resident_count) IS NOT TRUE"
    )
    load_capacity = F.when(is_over_capacity, F.col("resident_count")).otherwise(
        F.col("capacity")
    )
    adults = residents.filter(is_working_age())
    is_worker = F.col("is_worker")
    return [
        *(
            RestoreStep("INSERT", table, db[table.name])
            for table in (FACILITIES, FARMS, WAREHOUSES)
        ),
        RestoreStep("INSERT", HOUSES, houses.withColumn("capacity", load_capacity)),
        RestoreStep("INSERT", RESIDENTS, db["residents"]),
        RestoreStep("UPDATE", HOUSES.only("capacity"), houses.filter(is_over_capacity)),
        RestoreStep("INSERT", WORKERS, residents.filter(is_worker & ~is_working_age())),
        RestoreStep("UPDATE", WORKERS, adults.dropna(subset="workplace_id")),
        RestoreStep("DELETE", WORKERS, adults.filter(~is_worker)),
        *(
            RestoreStep("INSERT", table, db[table.name])
            for table in (CLINICS, *SUPPLIES)
        ),
    ]
