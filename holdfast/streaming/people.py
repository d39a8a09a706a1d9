"""Streaming jobs that maintain resident, occupancy, staffing and patient tables.

Each public function processes all available feed data and returns the result. Calling it again
with the same `state_dir` resumes from the last committed batch.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.functions.verdicts import Reason, filter_accepted, refused
from holdfast.operators import patients
from holdfast.operators.history import get_health_changes
from holdfast.operators.housing import admit_with_departures
from holdfast.operators.joins import flag_matches, ids, union_by_name
from holdfast.operators.merge import (
    build_change_images,
    latest,
    merge_changes,
    build_upserts,
)
from holdfast.operators.residents import departures, validate_resident_changes
from holdfast.operators.retraction import (
    build_correction_upserts,
    revalidate_residents,
    roll_back_images,
    invert_images,
)
from holdfast.operators.revisions import filter_by_keys
from holdfast.operators.totals import (
    apply_deltas,
    net_change,
    get_houses_with_occupancy,
    get_totals_by_facility,
    with_totals,
)
from holdfast.operators.workforce import derive_worker_changes, build_worker_images
from holdfast.schema import (
    CLINIC_WORKER_COUNT,
    FARM_WORKER_COUNT,
    RESIDENT_COUNT,
    RESIDENTS,
    WORKERS,
    Tables,
)
from holdfast.sources.feed import get_table_requests
from holdfast.sources.scratch import materialize
from holdfast.streaming.redo import with_replay, scope_by_columns
from holdfast.streaming.runner import Backlog, Correction, StreamJob, run_stream

_STAFFING_TOTALS = (FARM_WORKER_COUNT, CLINIC_WORKER_COUNT)
_BY_FACILITY = ("facility_id",)
_BY_RESIDENT = ("resident_id",)
_ADMISSION_COUNTERS = ("admitted", "refused", "departed")


def _init_patient_state(clinics: DataFrame) -> Tables:
    roster = patients.clinic_roster(clinics)
    initial_clinics = clinics.withColumn(
        "patient_count", patients.opening_count().cast("int")
    )
    return {
        "clinics": initial_clinics,
        "clinic_roster": roster,
        "patient_queue": roster,
    }


def _record_patient_events(
    tables: Tables, events: DataFrame, queue: DataFrame | None = None
) -> Tables:
    queue = tables["patient_queue"] if queue is None else queue
    ledger = materialize(
        patients.patient_ledger(events, tables["clinic_roster"], queue)
    )
    return {
        "patient_ledger": ledger.drop("position"),
        "patient_queue": patients.advance_queue(queue, ledger),
    }


def _correct_patient_ledger(
    tables: Tables, backlog: Backlog, images: DataFrame
) -> tuple[DataFrame, Tables, DataFrame]:
    """Return the ledger rows retracted by `images`, the patient updates and their combined deltas."""
    retracted, events = patients.diff_ledger_tail(backlog.log("patient_ledger"), images)
    patient_updates = _record_patient_events(
        tables, events, patients.rewind_queue(tables["patient_queue"], retracted)
    )
    reversals = retracted.withColumn("delta", -F.col("delta"))
    return (
        retracted,
        patient_updates,
        union_by_name([reversals, patient_updates["patient_ledger"]]),
    )


def _get_patient_deltas(ledger: DataFrame) -> DataFrame:
    return ledger.selectExpr("clinic_id AS facility_id", "delta AS patient_count")


def _init_resident_state(db: Tables) -> Tables:
    totals = with_totals(db, (RESIDENT_COUNT, *_STAFFING_TOTALS))
    return {**totals, **_init_patient_state(totals["clinics"])}


def _apply_residents(tables: Tables, batch: DataFrame) -> Tables:
    requests = get_table_requests(batch, RESIDENTS)
    images, worker_images = validate_resident_changes(
        tables, tables["houses"], requests
    )
    patient_updates = _record_patient_events(
        tables, patients.get_patient_events(filter_accepted(images))
    )
    return {
        **patient_updates,
        **_build_resident_logs(images, worker_images),
        **_adjust_totals(
            tables, images, worker_images, patient_updates["patient_ledger"]
        ),
        "residents": build_upserts(images, RESIDENTS),
        "workers": build_upserts(worker_images, WORKERS),
    }


def _correct_residents(tables: Tables, backlog: Backlog) -> Correction:
    """Reprocess residents affected by late requests, including their worker and patient records."""
    requests, new_requests = (
        get_table_requests(df, RESIDENTS) for df in (backlog.requests, backlog.fresh)
    )
    logged_images = backlog.log("verdicts")
    images = revalidate_residents(
        tables["residents"], tables["houses"], logged_images, requests, new_requests
    )
    old_images, old_worker_images = (
        materialize(filter_by_keys(df, images.select("seq")))
        for df in (logged_images, backlog.log("enrolments"))
    )
    worker_changes = derive_worker_changes(images)
    base_workers = roll_back_images(tables["workers"], old_worker_images, WORKERS)
    worker_images = materialize(
        build_change_images(base_workers, worker_changes, WORKERS, worker_changes)
    )
    retracted_ledger, patient_updates, ledger = _correct_patient_ledger(
        tables, backlog, images
    )
    totals = _adjust_totals(
        tables,
        union_by_name([invert_images(old_images, RESIDENTS), images]),
        union_by_name([invert_images(old_worker_images, WORKERS), worker_images]),
        ledger,
    )
    upserts = {
        "residents": build_correction_upserts(old_images, images, RESIDENTS),
        "workers": build_correction_upserts(old_worker_images, worker_images, WORKERS),
    }
    return Correction(
        {
            **patient_updates,
            **_build_resident_logs(images, worker_images),
            **totals,
            **upserts,
        },
        retracted={
            **_build_resident_logs(old_images, old_worker_images),
            "patient_ledger": retracted_ledger,
        },
    )


def _build_resident_logs(images: DataFrame, worker_images: DataFrame) -> Tables:
    """Build the log rows. Verdicts and enrolments retain their change images to allow rollback."""
    quarantine = refused(images).select("seq", "op", *RESIDENTS.columns, "reason")
    return {
        "verdicts": images,
        "quarantine": quarantine,
        "enrolments": filter_accepted(worker_images),
    }


def _adjust_totals(
    tables: Tables, images: DataFrame, worker_images: DataFrame, ledger: DataFrame
) -> Tables:
    staffing_deltas = net_change(worker_images, FARM_WORKER_COUNT)
    return {
        "houses": apply_deltas(
            tables["houses"], "house_no", net_change(images, RESIDENT_COUNT)
        ),
        "farms": apply_deltas(tables["farms"], "facility_id", staffing_deltas),
        "clinics": apply_deltas(
            tables["clinics"],
            "facility_id",
            staffing_deltas,
            _get_patient_deltas(ledger),
        ),
    }


RESIDENT_CHANGES = StreamJob(
    wanted="target = 'residents'",
    opening=_init_resident_state,
    apply=_apply_residents,
    correct=_correct_residents,
    logs=("verdicts", "quarantine", "enrolments", "patient_ledger"),
    keys={
        "residents": _BY_RESIDENT,
        "workers": _BY_RESIDENT,
        "houses": _BY_FACILITY,
        "farms": _BY_FACILITY,
        "clinics": _BY_FACILITY,
    },
)


def apply_change_stream(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Validate resident changes against all rules, apply them and return each request's verdict.

    Residents, workers and the resident, worker and patient totals are written after each batch. A
    late request reprocesses only its own resident and those who gain or lose a bed as a result.
    """
    state = run_stream(spark, RESIDENT_CHANGES, data_dir, state_dir, files_per_batch)
    return state.log("verdicts").select("seq", "op", "resident_id", "reason")


def _init_admission_state(db: Tables) -> Tables:
    counters = dict.fromkeys(_ADMISSION_COUNTERS, F.expr("0L"))
    return {
        "house_totals": get_houses_with_occupancy(db).withColumns(counters),
        "homes": db["residents"].select("resident_id", "house_no"),
    }


def _apply_admissions(tables: Tables, batch: DataFrame) -> Tables:
    arrivals = batch.filter("op = 'insert'")
    departed = materialize(departures(tables["homes"], batch))
    occupancy_events = materialize(
        admit_with_departures(arrivals, departed, tables["house_totals"])
    )
    logs = {"doors": occupancy_events, "departures": departed}
    return logs | _adjust_occupancy(tables, logs, sign=1)


def _adjust_occupancy(tables: Tables, logs: Tables, sign: int) -> dict[str, DataFrame]:
    """Return the `house_totals` and `homes` changes that apply `logs`, or undo them if `sign` is -1."""
    counts = logs["doors"].selectExpr(
        "house_no", *(f"{sign} * {c} AS {c}" for c in _ADMISSION_COUNTERS)
    )
    deltas = counts.withColumn("resident_count", F.expr("admitted - departed"))
    is_deleted = F.lit(sign > 0).alias("is_deleted")
    return {
        "house_totals": apply_deltas(tables["house_totals"], "house_no", deltas),
        "homes": logs["departures"].select("resident_id", "house_no", is_deleted),
    }


def _get_same_house_requests(tables: Tables, backlog: Backlog) -> DataFrame:
    """Return the backlog requests for houses affected by new requests.

    Delete requests carry no house number, so it is looked up in `homes` as of before the backlog.
    """
    homes = union_by_name(
        [tables["homes"], backlog.log("departures").select("resident_id", "house_no")]
    )
    is_insert = F.col("op") == "insert"
    departed = filter_by_keys(
        homes, backlog.fresh.filter(~is_insert).select("resident_id")
    )
    affected_houses = materialize(
        union_by_name([backlog.fresh.filter(is_insert), departed])
        .select("house_no")
        .distinct()
    )
    affected_residents = filter_by_keys(homes, affected_houses).select("resident_id")
    inserts = backlog.requests.filter(is_insert)
    deletes = backlog.requests.filter(~is_insert)
    return union_by_name(
        [
            filter_by_keys(inserts, affected_houses),
            filter_by_keys(deletes, affected_residents),
        ]
    )


ADMISSIONS = with_replay(
    StreamJob(
        wanted="target = 'residents' AND op IN ('insert', 'delete')",
        opening=_init_admission_state,
        apply=_apply_admissions,
        logs=("doors", "departures"),
        keys={"house_totals": _BY_FACILITY, "homes": _BY_RESIDENT},
    ),
    reach=_get_same_house_requests,
    undo=partial(_adjust_occupancy, sign=-1),
)


def stream_admissions(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain occupancy per house as new residents arrive and stored residents leave.

    A late request replays only the subsequent arrivals and departures for the same house.
    """
    state = run_stream(spark, ADMISSIONS, data_dir, state_dir, files_per_batch)
    return state["house_totals"].select(
        "house_no", "admitted", "refused", "departed", "resident_count"
    )


def _init_staffing_state(db: Tables) -> Tables:
    return {
        "staffing": get_totals_by_facility(
            with_totals(db, _STAFFING_TOTALS), _STAFFING_TOTALS
        ),
        "resident_ids": ids(db["residents"], "resident_id"),
    }


def _apply_staffing(tables: Tables, batch: DataFrame) -> Tables:
    residents = tables["resident_ids"]
    departed = materialize(departures(residents, batch))
    workplaces = ids(tables["facilities"], "facility_id", "workplace_id")
    requests = flag_matches(
        get_table_requests(batch, WORKERS), workplaces, "workplace_found"
    )
    images = materialize(
        build_worker_images(tables["workers"], requests, residents, departed)
    )
    logs = {"postings": filter_accepted(images), "departures": departed}
    return logs | _update_staffing_tables(
        tables, images, departed.withColumn("is_deleted", F.lit(True))
    )


def _undo_staffing_changes(tables: Tables, void: Tables) -> Tables:
    restored_residents = void["departures"].withColumn("is_deleted", F.lit(False))
    return _update_staffing_tables(
        tables, invert_images(void["postings"], WORKERS), restored_residents
    )


def _update_staffing_tables(
    tables: Tables, images: DataFrame, residents: DataFrame
) -> dict[str, DataFrame]:
    return {
        "workers": build_upserts(images, WORKERS),
        "resident_ids": residents.select("resident_id", "is_deleted"),
        "staffing": apply_deltas(
            tables["staffing"], "facility_id", net_change(images, FARM_WORKER_COUNT)
        ),
    }


STAFFING = with_replay(
    StreamJob(
        wanted="target = 'workers' OR target = 'residents' AND op = 'delete'",
        opening=_init_staffing_state,
        apply=_apply_staffing,
        logs=("postings", "departures"),
        keys={
            "workers": _BY_RESIDENT,
            "resident_ids": _BY_RESIDENT,
            "staffing": _BY_FACILITY,
        },
    ),
    reach=scope_by_columns("resident_id"),
    undo=_undo_staffing_changes,
)


def stream_worker_counts(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain farm and clinic worker counts as workers are hired, reassigned, removed or leave.

    A late request replays only the subsequent requests for the same resident.
    """
    return run_stream(spark, STAFFING, data_dir, state_dir, files_per_batch)["staffing"]


def _init_ledger(db: Tables) -> Tables:
    health = db["residents"].selectExpr("resident_id", "lower(health) AS health")
    return {**_init_patient_state(db["clinics"]), "resident_health": health}


def _apply_ledger(tables: Tables, batch: DataFrame) -> Tables:
    requests = get_table_requests(batch, RESIDENTS.only("health"))
    changes = materialize(get_health_changes(tables["resident_health"], requests))
    events = patients.get_sick_arrivals(requests).unionByName(
        patients.get_patient_events(changes)
    )
    patient_updates = _record_patient_events(tables, events)
    return {
        **patient_updates,
        **_update_health_tables(tables, changes, patient_updates["patient_ledger"]),
    }


def _reprocess_ledger(tables: Tables, backlog: Backlog) -> Correction:
    """Recompute health for residents with late requests and rebuild the queue from where it diverges."""
    affected_requests = union_by_name(
        [scope_by_columns("resident_id")(tables, backlog), backlog.fresh]
    )
    requests = materialize(
        get_table_requests(affected_requests, RESIDENTS.only("health")).distinct()
    )
    old_changes = materialize(
        filter_by_keys(backlog.log("health_images"), requests.select("seq"))
    )
    reversals = old_changes.selectExpr(
        "~seq AS seq", "resident_id", "old_health AS health"
    )
    base_health = merge_changes(
        tables["resident_health"], latest(reversals, "resident_id"), "resident_id"
    )
    changes = materialize(get_health_changes(base_health, requests))
    arrivals = requests.filter("op = 'insert'").withColumn(
        "new_health", F.lower("health")
    )
    images = union_by_name([changes, arrivals]).withColumn("reason", F.lit(Reason.OK))
    retracted_ledger, patient_updates, ledger = _correct_patient_ledger(
        tables, backlog, images
    )
    return Correction(
        {**patient_updates, **_update_health_tables(tables, changes, ledger)},
        retracted={"health_images": old_changes, "patient_ledger": retracted_ledger},
    )


def _update_health_tables(
    tables: Tables, changes: DataFrame, ledger: DataFrame
) -> Tables:
    health_updates = changes.selectExpr("seq", "resident_id", "new_health AS health")
    return {
        "health_images": changes,
        "resident_health": latest(health_updates, "resident_id"),
        "clinics": apply_deltas(
            tables["clinics"], "facility_id", _get_patient_deltas(ledger)
        ),
    }


PATIENT_LEDGER = StreamJob(
    wanted="target = 'residents' AND op IN ('insert', 'set_health')",
    opening=_init_ledger,
    apply=_apply_ledger,
    correct=_reprocess_ledger,
    logs=("patient_ledger", "health_images"),
    keys={"resident_health": _BY_RESIDENT, "clinics": _BY_FACILITY},
)


def stream_patient_ledger(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Admit and discharge patients from streamed health changes and return the full ledger.

    The patient queue persists across batches, so the ledger is independent of batch boundaries.
    A late request recomputes its resident's health and rebuilds the queue only if an event changes.
    """
    state = run_stream(spark, PATIENT_LEDGER, data_dir, state_dir, files_per_batch)
    ledger = state.log("patient_ledger")
    return ledger.select("seq", "cause", "clinic_id", "delta", "patients_after")
