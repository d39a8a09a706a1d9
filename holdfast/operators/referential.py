"""Enforce referential integrity when stored rows are deleted or their keys change."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions.verdicts import Reason, is_ok, verdict
from holdfast.operators.joins import flag_matches, ids, lookup_join, union_by_name
from holdfast.operators.merge import merge_changes
from holdfast.schema import (
    FACILITIES,
    FOREIGN_KEYS,
    SUBTYPES,
    TABLES,
    ForeignKey,
    Table,
    Tables,
    keys_from,
    get_foreign_keys_to,
    table_named,
)
from holdfast.sources.scratch import materialize

REMOVED, UNASSIGNED = "REMOVED", "UNASSIGNED"


def _count_child_rows(db: Tables, fk: ForeignKey) -> DataFrame:
    parent_key = F.col(fk.column).alias(fk.parent_column)
    return db[fk.child].groupBy(parent_key).agg(F.count("*").alias("child_rows"))


def filter_existing_keys(db: Tables, table: Table, keys: DataFrame) -> DataFrame:
    """Filter the deduplicated `keys` to those that exist in `table`."""
    return keys.join(db[table.name], table.key, "left_semi")


def find_delete_blockers(db: Tables, facilities: DataFrame) -> DataFrame:
    """Find references that block deleting `facilities`: facility_id, `child_table`, `child_rows`.

    The delete would cascade to the facility's subtype rows, whose child rows restrict it.
    """
    blockers = union_by_name(
        db[fk.parent]
        .join(_count_child_rows(db, fk), fk.parent_column)
        .select("facility_id", F.lit(fk.child).alias("child_table"), "child_rows")
        for subtype in SUBTYPES
        for fk in get_foreign_keys_to(subtype, "restrict")
    )
    return facilities.select("facility_id").join(blockers, "facility_id")


def find_deletable_facilities(db: Tables, keys: DataFrame) -> DataFrame:
    """Filter the deduplicated facility `keys` to those that exist and have no delete blockers."""
    existing = filter_existing_keys(db, FACILITIES, keys)
    return existing.join(find_delete_blockers(db, keys), "facility_id", "left_anti")


def cascade(db: Tables, table: Table, deleted_keys: DataFrame) -> DataFrame:
    """List all rows removed by a cascading delete from `table`: table_name, row_id, `cascaded`."""

    def select_row_ids(df: DataFrame, table_name: str, id_column: str) -> DataFrame:
        return df.selectExpr(
            f"'{table_name}' AS table_name",
            f"{id_column} AS row_id",
            f"{table_name != table.name} AS cascaded",
        )

    candidates = union_by_name(
        [
            select_row_ids(db[table.name], table.name, table.key),
            *(
                select_row_ids(db[fk.child], fk.child, fk.column)
                for fk in get_foreign_keys_to(table, "cascade")
            ),
        ]
    )
    return candidates.join(ids(deleted_keys, table.key, "row_id"), "row_id").select(
        *candidates.columns
    )


def unassign_workers(workers: DataFrame, deleted_facilities: DataFrame) -> DataFrame:
    """Unassign the workers of `deleted_facilities`, recording each `lost_workplace_id`."""
    return flag_matches(
        workers, ids(deleted_facilities, "facility_id", "workplace_id"), "_lost"
    ).selectExpr(
        "resident_id",
        "IF(_lost, NULL, workplace_id) AS workplace_id",
        "IF(_lost, workplace_id, NULL) AS lost_workplace_id",
    )


def validate_facility_deletes(db: Tables, requests: DataFrame) -> DataFrame:
    """Validate distinct facility deletes in seq order, counting each accepted one's dependent rows.

    No delete unblocks another, so order matters only among requests for the same facility.
    """
    first_requests = requests.groupBy("facility_id").agg(
        F.min("seq").alias("first_seq")
    )
    existing = materialize(filter_existing_keys(db, FACILITIES, first_requests))
    (workplace_fk,) = get_foreign_keys_to(FACILITIES, "set_null")
    dependent_counts = union_by_name(
        [
            *(
                db[t.name].selectExpr("facility_id", "1L AS subtype_rows")
                for t in SUBTYPES
            ),
            _count_child_rows(db, workplace_fk).withColumnRenamed(
                "child_rows", "workers_unassigned"
            ),
        ]
    )
    facility_stats = (
        union_by_name(
            [
                existing,
                find_delete_blockers(db, existing),
                dependent_counts.join(existing, "facility_id"),
            ]
        )
        .groupBy("facility_id")
        .agg(
            F.min("first_seq").alias("first_seq"),
            *(
                F.sum(c).alias(c)
                for c in ("child_rows", "subtype_rows", "workers_unassigned")
            ),
        )
    )
    reason = verdict(
        (F.col("first_seq").isNull(), Reason.NOT_FOUND),
        (F.col("child_rows") > 0, Reason.RESTRICTED),
        (F.col("first_seq") < F.col("seq"), Reason.NOT_FOUND),
    )
    validated = lookup_join(requests, facility_stats, "facility_id").withColumn(
        "reason", reason
    )
    return validated.select(
        "seq",
        "facility_id",
        "reason",
        *(
            F.coalesce(F.when(is_ok(), F.col(column)), F.lit(0)).alias(column)
            for column in ("subtype_rows", "workers_unassigned")
        ),
    )


def apply_facility_deletes(
    db: Tables, deleted_facilities: DataFrame
) -> dict[str, DataFrame]:
    """Return the facility, subtype and worker tables after removing `deleted_facilities`."""
    deleted_keys = deleted_facilities.select("facility_id")
    tables = {
        table.name: db[table.name].join(deleted_keys, "facility_id", "left_anti")
        for table in (FACILITIES, *SUBTYPES)
    }
    return {
        **tables,
        "workers": unassign_workers(db["workers"], deleted_keys).drop(
            "lost_workplace_id"
        ),
    }


def validate_key_changes(
    db: Tables, table: Table, column: str, requests: DataFrame
) -> DataFrame:
    """Validate each request to set `column` to `new_key` independently against the stored tables.

    Foreign keys do not cascade on update, so a value referenced by child rows cannot change.
    """
    foreign_keys = [
        fk for fk in get_foreign_keys_to(table) if fk.parent_column == column
    ]
    referenced_keys = union_by_name(
        ids(db[fk.child], fk.column, "old_key") for fk in foreign_keys
    ).distinct()
    current_keys = db[table.name].selectExpr(table.key, f"{column} AS old_key")
    flagged = flag_matches(
        lookup_join(requests, current_keys, table.key), referenced_keys, "_has_children"
    )
    flagged = flag_matches(
        flagged, ids(db[table.name], column, "new_key").distinct(), "_taken"
    )
    reason = verdict(
        (F.col("old_key").isNull(), Reason.NOT_FOUND),
        (F.col("new_key").isNull(), Reason.NULL_KEY),
        (F.col("new_key") == F.col("old_key"), Reason.OK),
        (F.col("_has_children"), Reason.HAS_CHILDREN),
        (F.col("_taken"), Reason.KEY_TAKEN),
    )
    return flagged.select(
        "seq", F.lit(table.name).alias("target"), "old_key", "new_key", reason
    )


def find_orphans(db: Tables) -> dict[str, DataFrame]:
    """Find the rows in each child table that violate a foreign key, checking parent tables first.

    Each row has its own columns, the repair `action` (REMOVED or UNASSIGNED) and the `missing_id`
    it references. `root_table` and `root_id` identify the removed row that started the cascade, or
    the orphan itself if there is none.
    """
    orphans: dict[str, DataFrame] = {}
    for fk in FOREIGN_KEYS:
        child = table_named(fk.child)
        parent = table_named(fk.parent)
        child_rows = apply_orphan_repairs(db, child, orphans).dropna(subset=fk.column)
        parent_keys = ids(
            apply_orphan_repairs(db, parent, orphans), fk.parent_column, fk.column
        )
        unmatched = lookup_join(child_rows, parent_keys, fk.column, "left_anti")
        root = F.struct(
            F.lit(child.name).alias("root_table"), F.col(child.key).alias("root_id")
        )
        if fk.parent in orphans:
            removed_parents = orphans[fk.parent].groupBy(
                F.col(fk.parent_column).alias(fk.column)
            )
            root_causes = removed_parents.agg(
                F.min(F.struct("root_table", "root_id")).alias("_cause")
            )
            unmatched, root = lookup_join(
                unmatched, root_causes, fk.column
            ), F.coalesce("_cause", root)
        new_orphans = unmatched.select(
            *child.columns,
            F.lit(UNASSIGNED if fk.on_delete == "set_null" else REMOVED).alias(
                "action"
            ),
            F.col(fk.column).alias("missing_id"),
            *(root[field].alias(field) for field in ("root_table", "root_id")),
        )
        previous_orphans = [orphans[fk.child]] if fk.child in orphans else []
        orphans[fk.child] = union_by_name([*previous_orphans, materialize(new_orphans)])
    return orphans


def apply_orphan_repairs(db: Tables, table: Table, orphans: Tables) -> DataFrame:
    """Apply the repairs in `orphans` to `table`, returning only its declared columns."""
    df = db[table.name].select(*table.columns)
    if table.name not in orphans:
        return df
    set_null_columns = [
        fk.column for fk in keys_from(table) if fk.on_delete == "set_null"
    ]
    repairs = orphans[table.name].withColumn("is_deleted", F.col("action") == REMOVED)
    return merge_changes(df, repairs.drop(*set_null_columns), table.key)


def repair_database(db: Tables) -> tuple[dict[str, DataFrame], DataFrame, DataFrame]:
    """Return the ten tables without orphans, the removed rows with a `reason`, and all repairs."""
    orphans = find_orphans(db)
    repairs = union_by_name(
        df.selectExpr(
            f"'{name}' AS table_name", f"{table_named(name).key} AS row_id", "*"
        )
        for name, df in orphans.items()
    )
    tables = {table.name: apply_orphan_repairs(db, table, orphans) for table in TABLES}
    removed = repairs.filter(F.col("action") == REMOVED).drop("action")
    return tables, removed.withColumn("reason", F.lit(Reason.NO_PARENT)), repairs
