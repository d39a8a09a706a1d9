"""Worker enrolment: residents become unassigned workers at working age and remain enrolled."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.functions.verdicts import Reason, filter_accepted
from holdfast.operators.joins import flag_matches, ids, union_by_name
from holdfast.operators.merge import build_change_images
from holdfast.operators.ordered import as_of_join
from holdfast.schema import WORKERS, WORKING_AGE, Table


def is_working_age(column: str = "age") -> Column:
    """Return whether the age in `column` is at least `WORKING_AGE`."""
    return F.col(column) >= WORKING_AGE


def reaches_working_age() -> Column:
    """Return whether a change from `old_age` to `new_age` crosses into working age."""
    return ~is_working_age("old_age") & is_working_age("new_age")


def with_employment(residents: DataFrame, workers: DataFrame) -> DataFrame:
    """Add `is_worker` and `workplace_id` (null for non-workers) to `residents`."""
    joined = residents.join(
        workers.withColumn("_works", F.lit(True)), "resident_id", "left"
    )
    return joined.selectExpr(
        *residents.columns, "_works IS NOT NULL AS is_worker", "workplace_id"
    )


def enrol_workers(workers: DataFrame, candidates: DataFrame) -> DataFrame:
    """Append an unassigned worker for each candidate (seq, resident_id) missing from `workers`.

    `enrolled_seq` is the first seq at which a new worker qualified, and null for existing workers.
    """
    first_enrolments = (
        candidates.dropna(subset=["resident_id"])
        .groupBy("resident_id")
        .agg(F.min("seq").alias("enrolled_seq"))
    )
    return union_by_name(
        [workers, first_enrolments.join(workers, "resident_id", "left_anti")]
    )


def derive_worker_changes(resident_images: DataFrame) -> DataFrame:
    """Return the worker inserts and deletes implied by accepted changes to residents."""
    is_delete = F.col("op") == "delete"
    should_enrol = F.lit(False)
    if "new_age" in resident_images.columns:
        should_enrol = reaches_working_age() | (
            F.col("op") == "insert"
        ) & is_working_age("new_age")
    return (
        filter_accepted(resident_images)
        .filter(is_delete | should_enrol)
        .selectExpr(
            "seq",
            "IF(op = 'delete', 'delete', 'insert') AS op",
            "resident_id",
            "bigint(NULL) AS workplace_id",
            "string(NULL) AS veto",
            "true AS implied",
        )
    )


def build_worker_images(
    workers: DataFrame,
    requests: DataFrame,
    residents: DataFrame,
    resident_images: DataFrame,
    table: Table = WORKERS,
) -> DataFrame:
    """Build change images for worker requests interleaved with resident changes.

    The `workplace_found` column of `requests` indicates whether the workplace exists. An insert
    requires the resident to exist as of its seq. Changes derived from `resident_images` are
    included in the result, flagged as `implied`.
    """
    inserts_and_deletes = filter_accepted(resident_images).filter(
        "op IN ('insert', 'delete')"
    )
    requests_with_residency = as_of_join(
        flag_matches(requests, ids(residents, "resident_id"), "_stored"),
        inserts_and_deletes.selectExpr(
            "seq", "resident_id", "op = 'insert' AS _resident"
        ),
        ["resident_id"],
        {"_resident": "last"},
    )
    is_orphaned = F.expr(
        "op = 'insert' AND NOT coalesce(_resident, _stored) "
        "OR op != 'delete' AND workplace_id IS NOT NULL AND NOT workplace_found"
    )
    explicit_changes = requests_with_residency.select(
        "seq",
        "op",
        *table.columns,
        F.when(is_orphaned, Reason.NO_PARENT).alias("veto"),
        F.lit(False).alias("implied"),
    )
    return build_change_images(
        workers,
        union_by_name([explicit_changes, derive_worker_changes(resident_images)]),
        table,
    )
