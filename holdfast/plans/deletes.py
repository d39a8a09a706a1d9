"""Jobs that delete rows and update keys while preserving referential integrity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.functions.verdicts import filter_accepted, refused
from holdfast.operators import referential
from holdfast.operators.joins import union_by_name
from holdfast.operators.revisions import filter_by_keys
from holdfast.plans.publishing import publish, publish_revised
from holdfast.schema import (
    FACILITIES,
    HOUSES,
    RESIDENTS,
    SUPPLIES,
    Table,
    Tables,
    get_store_foreign_key,
)
from holdfast.sources.feed import get_distinct_requests, get_requested_keys
from holdfast.sources.scratch import materialize, scratch_scope
from holdfast.sources.tables import TableFolder


def _get_keys_to_delete(db: Tables, table: Table) -> DataFrame:
    return get_requested_keys(db["change_requests"], table.only(), "delete")


@scratch_scope()
def delete_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply the feed's supply deletes, refresh store totals and return the remaining items.

    When run in place on tables partitioned by key, which is how this job writes them, it reads and
    writes only the partitions of the affected items and stores.
    """
    db = TableFolder(spark, data_dir)

    def build_tombstones(table: Table) -> DataFrame:
        keys = _get_keys_to_delete(db, table)
        return filter_by_keys(db.around(table.name, keys), keys).withColumn(
            "is_deleted", F.lit(True)
        )

    published = publish_revised(
        db, {table.name: build_tombstones(table) for table in SUPPLIES}, output_dir
    )
    return union_by_name(
        published[table.name].selectExpr(
            f"'{table.name}' AS table_name",
            f"{table.key} AS item_id",
            f"{get_store_foreign_key(table).column} AS facility_id",
        )
        for table in SUPPLIES
    )


def delete_restrict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the blocked facility deletes, with each referencing table and its row count."""
    db = TableFolder(spark, data_dir)
    requested_keys = referential.filter_existing_keys(
        db, FACILITIES, _get_keys_to_delete(db, FACILITIES)
    )
    return referential.find_delete_blockers(db, requested_keys)


def delete_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every row removed by the facility and resident deletes, including cascades."""
    db = TableFolder(spark, data_dir)
    facilities = referential.find_deletable_facilities(
        db, _get_keys_to_delete(db, FACILITIES)
    )
    residents = referential.filter_existing_keys(
        db, RESIDENTS, _get_keys_to_delete(db, RESIDENTS)
    )
    return referential.cascade(db, FACILITIES, facilities).unionByName(
        referential.cascade(db, RESIDENTS, residents)
    )


def delete_set_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all workers, with `workplace_id` set to null where the feed deletes the facility."""
    db = TableFolder(spark, data_dir)
    deleted_facilities = referential.find_deletable_facilities(
        db, _get_keys_to_delete(db, FACILITIES)
    )
    return referential.unassign_workers(db["workers"], deleted_facilities)


def decommission_facilities(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Delete the requested facilities that are not in use and return each request's verdict.

    Deleting a facility cascades to its subtype rows and unassigns its workers. No totals change,
    since the remaining facilities are unaffected.
    """
    db = TableFolder(spark, data_dir)
    requests = get_distinct_requests(db["change_requests"], FACILITIES.only(), "delete")
    verdicts = materialize(referential.validate_facility_deletes(db, requests))
    tables = referential.apply_facility_deletes(db, filter_accepted(verdicts))
    publish(
        db,
        {**tables, "quarantine": refused(verdicts)},
        output_dir,
        totals=(),
        strict=strict,
    )
    return verdicts


def update_key_restrict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate facility id and house number changes, rejecting those of keys still referenced."""
    db = TableFolder(spark, data_dir)

    def validate_requests(
        table: Table, op: str, key_column: str, new_key_column: str
    ) -> DataFrame:
        raw_requests = db["change_requests"].filter(
            (F.col("target") == table.name) & (F.col("op") == op)
        )
        requests = raw_requests.selectExpr(
            "seq", table.key, f"{new_key_column} AS new_key"
        ).distinct()
        return referential.validate_key_changes(db, table, key_column, requests)

    rekey_verdicts = validate_requests(
        FACILITIES, "rekey", "facility_id", "new_facility_id"
    )
    return rekey_verdicts.unionByName(
        validate_requests(HOUSES, "renumber", "house_no", "house_no")
    )
