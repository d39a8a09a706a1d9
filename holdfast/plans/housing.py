"""Jobs for resident admissions and moves under house capacity limits, and worker enrolment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from holdfast.functions.verdicts import refused
from holdfast.operators import housing
from holdfast.operators.history import get_age_changes
from holdfast.operators.joins import union_by_name
from holdfast.operators.merge import append_accepted
from holdfast.operators.patients import with_patient_counts
from holdfast.operators.residents import register
from holdfast.operators.totals import get_houses_with_occupancy, compute_running_total
from holdfast.operators.workforce import (
    reaches_working_age,
    enrol_workers,
    is_working_age,
)
from holdfast.plans.publishing import publish
from holdfast.schema import RESIDENT_COUNT, RESIDENTS, Tables
from holdfast.sources.feed import get_distinct_requests, get_table_requests
from holdfast.sources.scratch import materialize, scratch_scope
from holdfast.sources.tables import TableFolder


def _get_housing_requests(db: Tables, op: str) -> DataFrame:
    return get_distinct_requests(db["change_requests"], RESIDENTS.only("house_no"), op)


def admit_residents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Admit arrivals in order up to each house's capacity, with a reason for each rejection."""
    db = TableFolder(spark, data_dir)
    return housing.admit_arrivals(
        _get_housing_requests(db, "insert").drop("op"), get_houses_with_occupancy(db)
    )


def admit_statements_atomically(spark: SparkSession, data_dir: str) -> DataFrame:
    """Admit each statement's arrivals atomically; a rejected statement consumes no capacity."""
    db = TableFolder(spark, data_dir)
    inserts = db["change_requests"].filter("target = 'residents' AND op = 'insert'")
    arrivals = inserts.select("seq", "statement_id", "house_no").distinct()
    return housing.admit_statements(arrivals, get_houses_with_occupancy(db))


def place_refused_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offer vacancies left after admission to rejected arrivals, nearly full houses first."""
    db = TableFolder(spark, data_dir)
    houses = materialize(get_houses_with_occupancy(db))
    admissions = housing.admit_arrivals(
        _get_housing_requests(db, "insert").drop("op"), houses
    )
    return housing.offer_remaining_vacancies(admissions, houses)


def move_residents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate moves between houses in order; each accepted move frees capacity for later ones."""
    db = TableFolder(spark, data_dir)
    return housing.move(
        _get_housing_requests(db, "move"),
        db["residents"],
        get_houses_with_occupancy(db),
    )


def house_occupancy_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each house's running occupancy after every accepted arrival, move and departure."""
    db = TableFolder(spark, data_dir)
    houses = materialize(get_houses_with_occupancy(db))
    requests = get_distinct_requests(
        db["change_requests"], RESIDENTS, "insert", "move", "delete"
    )
    images = housing.build_resident_images(
        db["residents"], housing.with_vacancy(requests, houses)
    )
    return compute_running_total(images, houses, RESIDENT_COUNT)


@scratch_scope()
def register_arrivals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Validate and admit new residents, enrol adults as workers and update patient counts."""
    db = TableFolder(spark, data_dir)
    arrivals = get_distinct_requests(db["change_requests"], RESIDENTS, "insert")
    validated = materialize(register(db, arrivals))
    patient_deltas = validated.filter("is_patient").selectExpr(
        "clinic_id", "1 AS delta"
    )
    tables = {
        "residents": append_accepted(db["residents"], validated, RESIDENTS),
        "workers": union_by_name(
            [db["workers"], validated.filter("enrolled").select("resident_id")]
        ),
        "clinics": with_patient_counts(db["clinics"], patient_deltas),
        "quarantine": refused(validated).select(*arrivals.columns, "reason"),
        "verdicts": validated.drop("op", "age", "health", "house_no"),
    }
    return publish(db, tables, output_dir, [RESIDENT_COUNT], strict=strict)["verdicts"]


def enrol_on_insert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the workers table after enrolling new residents of working age."""
    db = TableFolder(spark, data_dir)
    arrivals = get_table_requests(db["change_requests"], RESIDENTS, "insert")
    return enrol_workers(db["workers"], arrivals.filter(is_working_age()))


def enrol_on_age_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the workers table after enrolling residents who reach working age."""
    db = TableFolder(spark, data_dir)
    age_changes = get_age_changes(
        db["residents"], get_table_requests(db["change_requests"], RESIDENTS)
    )
    return enrol_workers(db["workers"], age_changes.filter(reaches_working_age()))
