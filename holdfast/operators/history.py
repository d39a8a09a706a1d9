"""Change history of a single resident attribute, such as health or age, from the request log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.operators.joins import lookup_join, union_by_name
from holdfast.operators.merge import to_stored_schema, is_malformed
from holdfast.operators.ordered import Timeline, before, running_inclusive
from holdfast.schema import HEALTHY, RESIDENTS, SICK
from holdfast.sources.scratch import materialize

DELETED = "deleted"


def _with_previous_value(
    residents: DataFrame, updates: DataFrame, column: str
) -> DataFrame:
    """Deduplicate `updates` (seq, resident_id, new value) and add the previous value to each."""
    stored = to_stored_schema(residents, RESIDENTS.only(column)).withColumnRenamed(
        column, "_stored"
    )
    matched_updates = lookup_join(updates.distinct(), stored, "resident_id", "inner")
    with_previous = Timeline.of(updates, ["resident_id"]).scan(
        matched_updates, {"_previous": before("last", f"new_{column}")}
    )
    return with_previous.selectExpr(
        "seq",
        "resident_id",
        f"coalesce(_previous, _stored) AS old_{column}",
        f"new_{column}",
    )


def _get_health_updates(requests: DataFrame) -> DataFrame:
    valid = requests.filter(
        (F.col("op") == "set_health") & ~is_malformed(RESIDENTS.only("health"))
    )
    return valid.selectExpr("seq", "resident_id", "lower(health) AS new_health")


def get_health_changes(residents: DataFrame, requests: DataFrame) -> DataFrame:
    """Return valid set_health requests for stored residents, with `old_health` and `new_health`."""
    return _with_previous_value(residents, _get_health_updates(requests), "health")


def get_age_changes(residents: DataFrame, requests: DataFrame) -> DataFrame:
    """Return valid set_age requests for stored residents, with `old_age` and `new_age`."""
    valid = requests.filter(
        (F.col("op") == "set_age") & ~is_malformed(RESIDENTS.only("age"))
    )
    return _with_previous_value(
        residents, valid.selectExpr("seq", "resident_id", "age AS new_age"), "age"
    )


def build_health_intervals(residents: DataFrame, requests: DataFrame) -> DataFrame:
    """Build each resident's health status intervals, numbered from 0 for the stored status.

    Each actual status change closes an interval, and a resident's last change opens the current one.
    """
    changes = materialize(
        get_health_changes(residents, requests).filter("old_health != new_health")
    )
    closed_intervals = Timeline.of(changes, ["resident_id"]).scan(
        changes,
        {"ordinal": running_inclusive("sum", "1"), "from_seq": before("last", "seq")},
        cheap=True,
    )
    latest_changes = changes.groupBy("resident_id").agg(
        F.count("*").alias("changes"),
        F.max("seq").alias("from_seq"),
        F.max_by("new_health", "seq").alias("latest"),
    )
    return union_by_name(
        [
            closed_intervals.selectExpr(
                "resident_id",
                "int(ordinal - 1) AS spell_no",
                "old_health AS health",
                "from_seq",
                "seq AS to_seq",
                "false AS is_current",
            ),
            residents.join(latest_changes, "resident_id", "left").selectExpr(
                "resident_id",
                "int(coalesce(changes, 0)) AS spell_no",
                "coalesce(latest, lower(health)) AS health",
                "from_seq",
                "true AS is_current",
            ),
        ]
    )


def compute_patient_count_drift(residents: DataFrame, requests: DataFrame) -> DataFrame:
    """Compute the drift between the patient count and the sick count per health transition.

    The patient count only tracks transitions between healthy and sick. A resident's first delete
    is treated as their final transition, to the status `deleted`.
    """
    first_deletes = (
        requests.filter("op = 'delete'")
        .groupBy("resident_id")
        .agg(F.min("seq").alias("left_at"))
    )
    pre_delete_updates = lookup_join(
        _get_health_updates(requests), first_deletes, "resident_id"
    ).filter("left_at IS NULL OR seq < left_at")
    delete_events = first_deletes.selectExpr(
        "left_at AS seq", "resident_id", f"'{DELETED}' AS new_health"
    )
    updates = materialize(
        union_by_name([pre_delete_updates.drop("left_at"), delete_events])
    )
    transitions = (
        _with_previous_value(residents, updates, "health")
        .groupBy("old_health", "new_health")
        .agg(
            F.count("*").alias("change_count"),
            F.count_distinct("resident_id").alias("resident_count"),
        )
    )
    direction = F.expr(f"int(new_health = '{SICK}') - int(old_health = '{SICK}')")
    sick_effect = F.col("change_count") * direction
    is_tracked = F.expr(f"'{HEALTHY}' IN (old_health, new_health)")
    tally_effect = F.when(is_tracked, sick_effect).otherwise(0)
    return transitions.select(
        "*",
        tally_effect.alias("tally_effect"),
        sick_effect.alias("sick_effect"),
        (tally_effect - sick_effect).alias("drift"),
    )
