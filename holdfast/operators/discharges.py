"""Assign each discharge to a clinic sampled uniformly from those with a patient at that time.

This is rejection sampling: each discharge has its own seeded sequence of clinics and takes the
first that has a patient. All discharges are attempted in parallel. A clinic accepts its earliest
claims, and the rest retry with their next candidate. Additional claims can only reduce occupancy,
so rejections are final and the result matches processing the discharges sequentially.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.operators.joins import lookup_join, union_by_name
from holdfast.operators.ordered import before, scan
from holdfast.operators.patients import DEFAULT_SEED
from holdfast.operators.revisions import RevisableTable, filter_by_keys
from holdfast.sources.scratch import WorkingTable, materialize, scratch_scope

_FIRST_DRAWS, _MOST_DRAWS = 8, 1024
# Rejected claims discharge no one, so occupancy is the running sum minus its lowest value so far.
_OCCUPANCY_WINDOW_EXPRS = (
    {"_net": before("sum", "step")},
    {"_lowest": before("min", "_net + step")},
    {"has_patient": "_net > least(_lowest, 0)"},
)


def resample_discharge_clinics(ledger: DataFrame, roster: DataFrame) -> DataFrame:
    """Uniformly resample each discharge's clinic in a `patient_ledger` initialised from `roster`.

    The expected number of draws per discharge is about total clinics / clinics with patients.
    """
    ledger = materialize(ledger)
    num_slots = max(roster.count(), 1)
    admissions = lookup_join(
        ledger.filter("delta = 1"), roster.select("clinic_id", "slot"), "clinic_id"
    )
    initial_occupancy = roster.selectExpr("slot", "patients AS step")
    inflows = materialize(
        union_by_name(
            [initial_occupancy, admissions.selectExpr("seq", "slot", "1L AS step")]
        )
    )
    claims = RevisableTable("seq")
    pending_state = WorkingTable()
    pending = pending_state.save(
        ledger.filter("delta = -1").selectExpr("seq", "-1 AS attempt")
    )
    claims.put(_assign_slot(pending, num_slots).limit(0))
    while not pending.isEmpty():
        with scratch_scope():
            current_events = union_by_name(
                [inflows, claims.rows.withColumn("step", F.lit(-1))]
            )
            draws = materialize(_draw_next_attempts(pending, current_events, num_slots))
            new_claims = _assign_slot(draws.filter("found").drop("found"), num_slots)
            claims.put(new_claims, pending.select("seq"))
            updated_events = union_by_name(
                [inflows, claims.rows.withColumn("step", F.lit(-1))]
            )
            occupancy = scan(
                filter_by_keys(updated_events, new_claims.select("slot").distinct()),
                ["slot"],
                *_OCCUPANCY_WINDOW_EXPRS,
            )
            rejected_claims = occupancy.filter("step = -1 AND NOT has_patient")
            retries = union_by_name([rejected_claims, draws.filter("NOT found")])
            pending = pending_state.save(retries.select("seq", "attempt"))
    sampled_clinics = lookup_join(claims.rows, roster, "slot").selectExpr(
        "seq", "clinic_id AS drawn"
    )
    joined = ledger.join(sampled_clinics, "seq", "left")
    return joined.withColumn("clinic_id", F.coalesce("drawn", "clinic_id")).select(
        *ledger.columns
    )


def _assign_slot(attempts: DataFrame, num_slots: int) -> DataFrame:
    attempt_hash = F.xxhash64(F.col("attempt") + DEFAULT_SEED, "seq")
    return attempts.withColumn("slot", F.pmod(attempt_hash, F.lit(num_slots)))


def _draw_next_attempts(
    pending: DataFrame, current_events: DataFrame, num_slots: int
) -> DataFrame:
    """Draw a batch of attempts per discharge and return the first `attempt` that finds a patient.

    If none does, return the batch's last attempt with `found` set to false.
    """
    next_attempts_sql = f"sequence(attempt + 1, attempt + least({_FIRST_DRAWS} + 3 * attempt, {_MOST_DRAWS}))"
    candidates = _assign_slot(
        pending.selectExpr(
            "seq", f"explode({next_attempts_sql}) AS attempt", "0L AS step"
        ),
        num_slots,
    )
    slot_events = filter_by_keys(
        current_events.drop("attempt"), candidates.select("slot").distinct()
    )
    occupancy = scan(
        union_by_name([slot_events, candidates]), ["slot"], *_OCCUPANCY_WINDOW_EXPRS
    ).dropna(subset="attempt")
    first_success = F.min(F.when(F.col("has_patient"), F.col("attempt")))
    return occupancy.groupBy("seq").agg(
        F.coalesce(first_success, F.max("attempt")).alias("attempt"),
        first_success.isNotNull().alias("found"),
    )
