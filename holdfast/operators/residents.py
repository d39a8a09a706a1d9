"""Process resident changes and their effects on housing, worker enrolment and patients."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions.verdicts import Reason, is_ok
from holdfast.operators.housing import (
    admit_arrivals,
    build_resident_images,
    with_vacancy,
)
from holdfast.operators.joins import flag_matches, ids
from holdfast.operators.merge import build_change_images, validate_inserts
from holdfast.operators.patients import clinic_roster, assign_random_clinics
from holdfast.operators.totals import get_houses_with_occupancy
from holdfast.operators.workforce import derive_worker_changes, is_working_age
from holdfast.schema import RESIDENTS, SICK, WORKERS, Tables
from holdfast.sources.feed import get_table_requests
from holdfast.sources.scratch import materialize


def departures(residents: DataFrame, feed: DataFrame) -> DataFrame:
    """Return the `residents` deleted in `feed`, each with their first delete marked as accepted."""
    deletes = get_table_requests(feed, RESIDENTS.only(), "delete")
    first_deletes = deletes.groupBy("resident_id", "op").agg(F.min("seq").alias("seq"))
    return first_deletes.join(residents, "resident_id").withColumn(
        "reason", F.lit(Reason.OK)
    )


def register(db: Tables, arrivals: DataFrame) -> DataFrame:
    """Validate deduplicated resident inserts, adding `enrolled`, `is_patient` and `clinic_id`."""
    validated = admit_arrivals(
        validate_inserts(db["residents"], arrivals, RESIDENTS),
        get_houses_with_occupancy(db),
    )
    needs_clinic = is_ok() & (F.lower("health") == SICK)
    assigned = assign_random_clinics(
        validated, clinic_roster(db["clinics"]), needs_clinic
    )
    return flag_matches(assigned, ids(db["workers"], "resident_id"), "_works").select(
        *validated.columns,
        (is_ok() & is_working_age() & ~F.col("_works")).alias("enrolled"),
        F.col("clinic_id").isNotNull().alias("is_patient"),
        "clinic_id",
    )


def validate_resident_changes(
    db: Tables, houses: DataFrame, requests: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return change images for deduplicated resident `requests` and the derived worker changes."""
    resident_images = materialize(
        build_resident_images(db["residents"], with_vacancy(requests, houses))
    )
    worker_changes = derive_worker_changes(resident_images)
    return resident_images, materialize(
        build_change_images(db["workers"], worker_changes, WORKERS, worker_changes)
    )
