"""Streaming job that keeps all ten tables up to date while enforcing every rule.

Each batch logs the before image of every row it changes. A late-arriving request is handled by
rolling back only the requests that depend on it and re-evaluating them together with it.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.functions.verdicts import filter_accepted
from holdfast.operators import patients
from holdfast.operators.dependencies import find_transitive_dependents
from holdfast.operators.footprints import compute_lock_sets
from holdfast.operators.joins import ids, union_by_name
from holdfast.operators.merge import merge_changes, build_revision_images
from holdfast.operators.replay import Rulings, clinic_changes, replay, rule_on
from holdfast.operators.retraction import is_mostly_new
from holdfast.operators.revisions import filter_by_keys
from holdfast.operators.rewinding import (
    before_images,
    diff_against_stored,
    overlay_changes,
    build_undo_rows,
)
from holdfast.operators.totals import apply_deltas, net_change, with_total, with_totals
from holdfast.schema import (
    RESIDENT_COUNT,
    SUBTYPES,
    TABLES,
    TOTALS,
    Table,
    Tables,
    Total,
)
from holdfast.session import run_concurrently
from holdfast.sources.scratch import materialize
from holdfast.streaming.runner import Backlog, Correction, StreamJob, run_stream

_LOG_TABLES = ("verdicts", "quarantine", "before_images", "clinic_events")


def _init_all_state(db: Tables) -> Tables:
    roster = patients.clinic_roster(db["clinics"])
    return {**with_totals(db), "clinic_roster": roster, "patient_queue": roster}


def _recompute_changed_totals(
    changed: DataFrame, db: Tables, total: Total
) -> DataFrame:
    parent_keys = ids(changed, total.parent_column, total.child_column)
    return with_total(changed, filter_by_keys(db[total.child], parent_keys), total)


def _with_adjusted_totals(
    name: str, stored: DataFrame, changed: DataFrame, images: Tables
) -> DataFrame:
    """Return a subtype table's `changed` rows plus rows with totals adjusted by child `images`."""
    totals = [total for total in TOTALS if total.parent == name]
    deltas = (net_change(images[total.child], total) for total in totals)
    current = merge_changes(stored, changed, "facility_id")
    adjusted = materialize(apply_deltas(current, totals[0].parent_column, *deltas))
    unadjusted = changed.join(adjusted, "facility_id", "left_anti")
    return union_by_name([adjusted, unadjusted]).fillna(False, "is_deleted")


def _build_logs(db: Tables, rulings: Rulings) -> dict[str, DataFrame]:
    """Build the log tables. Clinic events are health events (`cause`) or closures (`facility_id`)."""
    health_events = patients.get_patient_events(
        filter_accepted(rulings.images["residents"])
    ).select("seq", "cause")
    closures = filter_by_keys(rulings.closed, db["clinics"].select("facility_id"))
    return {
        "verdicts": rulings.verdicts,
        "quarantine": rulings.quarantine,
        "before_images": before_images(db, rulings),
        "clinic_events": union_by_name(
            [health_events, closures.withColumnRenamed("closed_at", "seq")]
        ),
    }


def _apply_all(tables: Tables, batch: DataFrame) -> Tables:
    db = {table.name: tables[table.name] for table in TABLES}
    outcome = replay(db, batch, tables["clinic_roster"], tables["patient_queue"])
    changes = dict(outcome.changes)
    # A renumbered house also inherits any orphaned residents that reference its new number.
    changes["houses"] = _recompute_changed_totals(changes["houses"], db, RESIDENT_COUNT)
    steps = {
        "logs": partial(_build_logs, db, outcome),
        **_build_total_steps(db, changes, outcome.images),
    }
    results = run_concurrently(batch.sparkSession, steps)
    return {**changes, **results.pop("logs"), **results, "patient_queue": outcome.queue}


def _build_total_steps(
    db: Tables, changes: Tables, images: Tables
) -> dict[str, partial]:
    return {
        name: partial(_with_adjusted_totals, name, db[name], changes[name], images)
        for name in (table.name for table in SUBTYPES)
    }


def _correct_all(tables: Tables, backlog: Backlog) -> Correction:
    """Roll back and replay requests that depend on a late request, and return the rows that differ."""
    db = {table.name: tables[table.name] for table in TABLES}
    spark = backlog.fresh.sparkSession
    undo_log = backlog.log("before_images")
    requests = backlog.requests
    if not is_mostly_new(backlog.fresh, requests):
        lock_sets = materialize(compute_lock_sets(db, requests, undo_log))
        requests = materialize(
            filter_by_keys(
                requests, find_transitive_dependents(lock_sets, backlog.fresh)
            )
        )
    seqs = requests.select("seq")
    undo_rows = build_undo_rows(filter_by_keys(undo_log, seqs))
    rolled_back_db = {
        t.name: merge_changes(db[t.name][list(t.columns)], undo_rows[t.name], t.key)
        for t in TABLES
    }
    rulings = rule_on(rolled_back_db, requests)

    def compute_diff(table: Table) -> DataFrame:
        replayed_rows = overlay_changes(
            undo_rows[table.name], rulings.changes[table.name], table.key
        )
        return materialize(
            diff_against_stored(db[table.name], materialize(replayed_rows), table)
        )

    steps = {table.name: partial(compute_diff, table) for table in TABLES}
    results = run_concurrently(
        spark, {"logs": partial(_build_logs, rolled_back_db, rulings), **steps}
    )
    logs = results.pop("logs")
    changes = _with_revised_totals(db, results)
    queue = _recompute_patient_queue(tables, backlog, seqs, logs["clinic_events"])
    changes["clinics"] = _with_updated_patient_counts(
        db["clinics"], changes["clinics"], queue
    )
    return Correction(
        {**changes, **logs, "patient_queue": queue}, dict.fromkeys(_LOG_TABLES, seqs)
    )


def _with_revised_totals(db: Tables, diffs: Tables) -> dict[str, DataFrame]:
    """Convert table diffs to changed rows with updated totals. Restored sites are fully recounted."""
    images = {
        table.name: build_revision_images(diffs[table.name], table) for table in TABLES
    }
    changes = {t.name: diffs[t.name].select(*t.columns, "is_deleted") for t in TABLES}
    for total in TOTALS:
        changes[total.parent] = _recompute_changed_totals(
            changes[total.parent], db, total
        )
    return changes | run_concurrently(
        db["houses"].sparkSession, _build_total_steps(db, changes, images)
    )


def _recompute_patient_queue(
    tables: Tables, backlog: Backlog, seqs: DataFrame, replayed_events: DataFrame
) -> DataFrame:
    """Return the queue after replaying the events for `seqs`, rebuilding it only if any changed."""
    superseded_events = filter_by_keys(backlog.log("clinic_events"), seqs)
    if (
        union_by_name([superseded_events, replayed_events])
        .groupBy(*replayed_events.columns)
        .count()
        .filter("count = 1")
        .isEmpty()
    ):
        return tables["patient_queue"]
    baseline = backlog.settled()
    events = materialize(
        union_by_name(
            [baseline.log("clinic_events").join(seqs, "seq", "anti"), replayed_events]
        )
    )
    closures = events.dropna(subset="facility_id").selectExpr(
        "facility_id", "seq AS closed_at"
    )
    processed_queue = patients.process_queue_with_closures(
        events.dropna(subset="cause"),
        baseline.tables["clinics"].join(closures, "facility_id", "left"),
        tables["clinic_roster"],
        baseline.tables["patient_queue"],
    )
    return patients.get_remaining_queue(processed_queue)


def _with_updated_patient_counts(
    stored: DataFrame, changed: DataFrame, queue: DataFrame
) -> DataFrame:
    """Return the `changed` clinics plus those whose patient count differs in `queue`."""
    open_clinics = merge_changes(stored, changed, "facility_id").withColumn(
        "closed_at", F.lit(None)
    )
    return overlay_changes(
        changed, materialize(clinic_changes(open_clinics, queue)), "facility_id"
    )


ALL_CHANGES = StreamJob(
    opening=_init_all_state,
    apply=_apply_all,
    correct=_correct_all,
    keys={table.name: (table.key,) for table in TABLES},
    logs=_LOG_TABLES,
)


def stream_all_changes(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Apply requests to any table as they arrive, maintain all totals, and return each verdict.

    Verdicts, rows and totals are independent of batch boundaries. A batch writes only the rows it
    changes, and a late request replays only the subsequent requests that depend on it.
    """
    return run_stream(spark, ALL_CHANGES, data_dir, state_dir, files_per_batch).log(
        "verdicts"
    )
