"""Maintain clinic patient counts.

A sick arrival or a healthy resident who falls sick adds a patient to a clinic chosen uniformly at
random. A recovery removes one from a non-empty clinic. Patients are not linked to residents, so the
counts are modeled as a single FIFO queue: the k-th discharge is attributed to the clinic of the
k-th patient. That clinic always has a patient, and matching by rank avoids replaying the log.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.functions.verdicts import filter_accepted, first_matching_case
from holdfast.operators.joins import lookup_join, union_by_name
from holdfast.operators.ordered import (
    Timeline,
    as_of_join,
    before,
    scan,
    running_inclusive,
)
from holdfast.schema import HEALTHY, SICK
from holdfast.sources.scratch import WorkingTable, materialize, scratch_scope

ARRIVED_SICK = "ARRIVED_SICK"
FELL_SICK = "FELL_SICK"
RECOVERED = "RECOVERED"
DEFAULT_SEED = 0
_MAX_DRAWS_PER_ROUND = 64


def get_patient_events(changes: DataFrame) -> DataFrame:
    """Return the health changes that affect patient counts, labeled with their `cause`.

    A null `old_health` indicates an arrival.
    """
    old_health = F.col("old_health")
    new_health = F.col("new_health")
    cause = first_matching_case(
        (old_health.isNull() & (new_health == SICK), ARRIVED_SICK),
        ((old_health == HEALTHY) & (new_health == SICK), FELL_SICK),
        ((old_health == SICK) & (new_health == HEALTHY), RECOVERED),
    )
    return changes.select("seq", "resident_id", cause.alias("cause")).dropna(
        subset=["cause"]
    )


def get_sick_arrivals(requests: DataFrame) -> DataFrame:
    """Return an event for each distinct insert of a sick resident in `requests`."""
    arrivals = requests.filter(f"op = 'insert' AND lower(health) = '{SICK}'")
    return arrivals.select(
        "seq", "resident_id", F.lit(ARRIVED_SICK).alias("cause")
    ).distinct()


def opening_count() -> Column:
    """Return a clinic's stored patient count, clamped to a minimum of 0."""
    return F.expr("greatest(patient_count, 0L)")


def clinic_roster(clinics: DataFrame) -> DataFrame:
    """Index the clinics in id order. The result also serves as the initial patient queue.

    Columns: clinic_id, `slot` (zero-based index), `patients` (opening count) and `position` (queue
    offset of the clinic's first patient).
    """
    counts = clinics.select(
        F.expr("facility_id AS clinic_id"), opening_count().alias("patients")
    )
    step = {"slot": before("sum", "1"), "position": before("sum", "patients")}
    return materialize(scan(counts, [], step, order=["clinic_id"]))


def assign_random_clinics(
    events: DataFrame,
    roster: DataFrame,
    condition: Column | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Assign a random `clinic_id` to events matching `condition`, or null if there is no clinic.

    The assignment hashes the event's seq, so it is uniform and deterministic regardless of row
    order, partitioning or retries.
    """
    slot = F.pmod(F.xxhash64(F.lit(seed), "seq"), F.lit(max(roster.count(), 1)))
    assigned = events.withColumn(
        "slot", slot if condition is None else F.when(condition, slot)
    )
    return lookup_join(
        assigned, roster.select("slot", "clinic_id"), "slot", scatter="seq"
    ).drop("slot")


def patient_ledger(
    events: DataFrame,
    roster: DataFrame,
    queue: DataFrame | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Build a ledger entry per event with clinic_id, `delta` and running total `patients_after`.

    `queue` holds the patients before the first event and defaults to the roster. A recovery on an
    empty queue has delta 0; the number of such recoveries so far equals the largest deficit of the
    unclamped running total. `position` is the queue offset that an event enqueues or dequeues.
    """
    queue = (roster if queue is None else queue).filter("patients > 0")
    ((opening_total,),) = queue.selectExpr("coalesce(sum(patients), 0)").collect()
    assigned = assign_random_clinics(
        events, roster, F.col("cause") != RECOVERED, seed
    ).withColumn(
        "_step", F.expr(f"IF(cause = '{RECOVERED}', -1, int(clinic_id IS NOT NULL))")
    )
    running_totals = scan(
        assigned,
        [],
        {"_net": before("sum", "_step"), "_admitted": before("sum", "int(_step = 1)")},
        {"_lowest": before("min", f"{opening_total} + _net + _step")},
        {"_before": f"{opening_total} + _net - least(_lowest, 0)"},
        {"delta": "IF(_before + _step < 0, 0, _step)"},
    )
    ledger = materialize(
        running_totals.selectExpr(
            *events.columns,
            "clinic_id",
            "delta",
            "_before + delta AS patients_after",
            f"{opening_total} + _admitted - IF(delta = -1, _before, 0) AS position",
        )
    )
    discharges = as_of_join(
        ledger.filter("delta = -1").drop("clinic_id"),
        union_by_name([queue, ledger.filter("delta = 1")]),
        [],
        {"clinic_id": "last"},
        order="position",
    )
    return union_by_name([ledger.filter("delta != -1"), discharges])


def advance_queue(queue: DataFrame, ledger: DataFrame) -> DataFrame:
    """Apply `ledger` to `queue` and return the remaining patients for the next batch."""
    num_discharged = ledger.filter("delta = -1").count()
    admitted = ledger.filter("delta = 1").selectExpr(
        "clinic_id", "position", "1L AS patients"
    )
    return (
        union_by_name([queue, admitted])
        .selectExpr(
            "clinic_id",
            f"greatest(position - {num_discharged}, 0) AS position",
            f"least(patients, position + patients - {num_discharged}) AS patients",
        )
        .filter("patients > 0")
    )


def rewind_queue(queue: DataFrame, ledger: DataFrame) -> DataFrame:
    """Undo `advance_queue`: restore discharged patients to the front and remove admitted ones."""
    discharged = ledger.filter("delta = -1").selectExpr(
        "seq", "clinic_id", "1L AS patients"
    )
    queue_head = scan(discharged, [], {"position": before("sum", "1")}).drop("seq")
    counts = union_by_name(
        [queue.select("patients"), ledger.selectExpr("-delta AS patients")]
    )
    (opening_total,) = counts.selectExpr("coalesce(sum(patients), 0)").first()
    requeued = union_by_name(
        [
            queue_head,
            queue.withColumn("position", F.col("position") + discharged.count()),
        ]
    )
    truncated = requeued.withColumn(
        "patients", F.expr(f"least(patients, {opening_total} - position)")
    )
    return materialize(truncated.filter("patients > 0"))


def diff_ledger_tail(
    ledger: DataFrame, images: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the `ledger` rows invalidated by updated change `images`, and the replacement events.

    Patients share one queue, so both results start at the first differing event, if there is one.
    """
    old_events = ledger.select("seq", "resident_id", "cause")
    new_events = union_by_name(
        [
            old_events.join(images, "seq", "left_anti"),
            get_patient_events(filter_accepted(images)),
        ]
    )
    diff = (
        union_by_name([old_events, new_events])
        .groupBy("seq", "cause")
        .count()
        .filter("count = 1")
    )
    (first_diff_seq,) = diff.agg(F.min("seq")).first()
    is_in_tail = F.col("seq") >= F.lit(first_diff_seq)
    return materialize(ledger.filter(is_in_tail)), new_events.filter(is_in_tail)


def process_queue_with_closures(
    events: DataFrame, clinics: DataFrame, roster: DataFrame, queue: DataFrame
) -> DataFrame:
    """Compute discharges for each run of queued patients as `clinics` close at their `closed_at`.

    Closing a clinic removes its patients, and later recoveries skip them. `roster` may still list
    clinics that closed earlier. Clinic assignments and the queue never depend on later events, so
    the result is the same regardless of how the log is split into batches.
    """
    clinics = materialize(clinics.selectExpr("facility_id AS clinic_id", "closed_at"))
    closures = clinics.dropna().selectExpr("clinic_id", "closed_at AS seq")
    count_step = {
        "recoveries": before("sum", f"int(cause = '{RECOVERED}')"),
        "admissions": before("sum", f"int(cause != '{RECOVERED}')"),
    }
    running_counts = materialize(
        scan(union_by_name([events.select("seq", "cause"), closures]), [], count_step)
    )
    (tail_offset,) = queue.selectExpr("coalesce(max(position + patients), 0)").first()
    arrivals = admissions(running_counts, clinics).drop("clinic_id")
    admitted = _assign_open_clinics(arrivals, clinics, roster).selectExpr(
        "seq",
        "clinic_id",
        f"{tail_offset} + admissions position",
        "1L patients",
        "recoveries opens",
    )
    queued = queue.filter("patients > 0").select("clinic_id", "position", "patients")
    cutoffs = running_counts.filter("cause IS NULL").selectExpr(
        "clinic_id", "recoveries AS closes"
    )
    runs = lookup_join(
        union_by_name([queued, admitted]).fillna(0, "opens"), cutoffs, "clinic_id"
    )
    return _compute_discharges(
        runs, running_counts.filter(F.col("cause") == RECOVERED).count()
    )


def get_remaining_queue(processed_runs: DataFrame) -> DataFrame:
    """Return the patients still queued after `process_queue_with_closures`."""
    remaining = processed_runs.filter("closes IS NULL AND discharged < patients")
    return remaining.selectExpr(
        "clinic_id", "position", "patients - discharged AS patients"
    )


def patient_moves(processed_runs: DataFrame, events: DataFrame) -> DataFrame:
    """Return seq, clinic_id and `delta` for every admission and discharge in `processed_runs`."""
    recoveries = events.filter(F.col("cause") == RECOVERED).select("seq")
    discharge_ranges = processed_runs.filter("discharged > 0").selectExpr(
        "turn", "struct(clinic_id, turn + discharged AS stop) AS run"
    )
    ranked_recoveries = scan(recoveries, [], {"turn": before("sum", "1")})
    matched = as_of_join(
        ranked_recoveries, discharge_ranges, [], {"run": "last"}, order="turn"
    ).filter("turn < run.stop")
    admitted = processed_runs.dropna(subset="seq").selectExpr(
        "seq", "clinic_id", "1 AS delta"
    )
    return union_by_name(
        [admitted, matched.selectExpr("seq", "run.clinic_id", "-1 AS delta")]
    )


def admissions(events: DataFrame, clinics: DataFrame) -> DataFrame:
    """Return the events that admit a patient: non-recoveries until the last clinic closes."""
    max_closed_at = clinics.agg(
        F.max(F.coalesce("closed_at", F.lit(2**63 - 1)))
    ).scalar()
    return events.filter(
        (F.col("cause") != RECOVERED) & (F.col("seq") <= max_closed_at)
    )


def _assign_open_clinics(
    events: DataFrame, clinics: DataFrame, roster: DataFrame
) -> DataFrame:
    """Assign each event a clinic that is open at its seq, by rejection sampling from the roster."""
    num_slots = roster.count()
    candidates = roster.select("slot", "clinic_id").join(clinics, "clinic_id")
    pending = events
    assigned_dfs = []
    total_attempts = 0
    while not assigned_dfs or not pending.isEmpty():
        round_attempts = min(2 + 3 * total_attempts, _MAX_DRAWS_PER_ROUND)
        attempt = F.explode(
            F.sequence(
                F.lit(total_attempts), F.lit(total_attempts + round_attempts - 1)
            )
        ).alias("attempt")
        slot = F.pmod(
            F.xxhash64(F.col("attempt") + DEFAULT_SEED, "seq"), F.lit(max(num_slots, 1))
        )
        samples = lookup_join(
            pending.select("*", attempt).withColumn("slot", slot), candidates, "slot"
        )
        is_open = F.expr(
            "clinic_id IS NOT NULL AND (closed_at IS NULL OR seq < closed_at)"
        )
        first_open = F.min_by("clinic_id", F.when(is_open, F.col("attempt")))
        assignments = materialize(
            samples.groupBy(*events.columns).agg(first_open.alias("clinic_id"))
        )
        assigned_dfs.append(assignments.dropna(subset="clinic_id"))
        pending = assignments.filter("clinic_id IS NULL").drop("clinic_id")
        total_attempts = total_attempts + round_attempts
    return union_by_name(assigned_dfs)


def _compute_discharges(runs: DataFrame, num_recoveries: int) -> DataFrame:
    """Compute the `discharged` count for each run of queued patients by fixed-point iteration.

    Recoveries are indexed from 0, and a run can consume those in [`opens`, `closes`) once all
    earlier runs have finished. Only the consumption of runs at closing clinics has to be estimated,
    and each iteration corrects at least the first wrong estimate.
    """
    state = WorkingTable()
    df = state.save(runs.withColumn("uses", F.expr("IF(closes IS NULL, patients, 0)")))
    timeline = Timeline.of(df.withColumn("queue", F.lit(0)), ["queue"], ["position"])
    steps = (
        {"_used": before("sum", "uses")},
        {"_idle": running_inclusive("max", "opens - _used")},
        {"turn": "_used + _idle"},
        {
            "discharged": f"greatest(least(nvl(closes, {num_recoveries}) - turn, patients), 0)"
        },
        {"changed": "closes IS NOT NULL AND uses != discharged"},
        {"uses": "IF(changed, discharged, uses)"},
    )
    while True:
        with scratch_scope():
            estimates = df.select(*runs.columns, "uses", F.lit(0).alias("queue"))
            df = state.save(timeline.scan(estimates, *steps, cheap=True))
        if df.filter("changed").isEmpty():
            return df


def compute_patient_flows(clinics: DataFrame, ledger: DataFrame) -> DataFrame:
    """Add `opening_count`, `admitted` and `discharged` to `clinics`, and update `patient_count`."""
    flows = ledger.groupBy(F.col("clinic_id").alias("facility_id")).agg(
        F.expr("count_if(delta = 1) AS admitted"),
        F.expr("count_if(delta = -1) AS discharged"),
    )
    return (
        clinics.join(flows, "facility_id", "left")
        .fillna(0, ["admitted", "discharged"])
        .withColumn("opening_count", opening_count())
        .withColumn("patient_count", F.expr("opening_count + admitted - discharged"))
    )


def with_patient_counts(clinics: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return the clinic table with `patient_count` updated from `ledger`."""
    flows = compute_patient_flows(clinics, ledger)
    return flows.withColumn("patient_count", F.expr("int(patient_count)")).select(
        *clinics.columns
    )
