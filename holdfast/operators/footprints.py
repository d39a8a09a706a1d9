"""Lock sets: the keys a request to any of the ten tables may read or write, accepted or not.

Item or person   Exclusive for requests that reference it, and for a delete that unassigns them.
Facility id      Exclusive for requests to the facility; shared for workers joining or leaving.
Store inventory  Exclusive for a delete of the store; shared for items moving in or out.
House number     Exclusive for requests to the house, and for residents moving in or out.

A request specifies a row's destination but not its origin, so the origin is read from the before
images. On replay, the row comes either from that origin or from the destination of another replayed
request, which already locks that location.

Hot keys would link most of the log together but rarely affect an outcome. Locks are therefore
skipped for houses with capacity for all requests, and for the inventory of stores that can never
become empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.operators.joins import flag_matches, lookup_join, union_by_name
from holdfast.operators.ordered import as_of_join
from holdfast.operators.revisions import filter_by_keys
from holdfast.operators.rewinding import ROW_KEY_COLUMNS, with_row_key
from holdfast.schema import (
    HOUSES,
    RESIDENTS,
    SUPPLIES,
    WORKERS,
    Tables,
    get_store_foreign_key,
)
from holdfast.sources.feed import get_table_requests
from holdfast.sources.scratch import materialize

_IS_SITE = "target IN ('facilities', 'houses')"
_IS_PERSON = "target IN ('residents', 'workers')"
_ROW_ID = f"IF({_IS_SITE}, facility_id, IF({_IS_PERSON}, resident_id, item_id))"
_PARENT_ID = "coalesce(warehouse_id, clinic_id, house_no, workplace_id)"


def compute_lock_sets(
    db: Tables, requests: DataFrame, before_images: DataFrame
) -> DataFrame:
    """Return each request's locks for `find_transitive_dependents`: `seq`, `key` and `sole`.

    `sole` marks an exclusive lock. `requests` must be the complete log from some `seq` onwards and
    cheap to read. `before_images` and `db` reflect the requests applied so far, and the houses
    table in `db` must include `resident_count`.
    """
    flagged_requests = flag_matches(
        requests, _get_stores_with_untouched_items(db, requests), "lasts", scatter="seq"
    )
    is_noop = F.expr("target = 'facilities' AND lasts")
    write_requests = flagged_requests.filter(~is_noop)
    read_locks = flagged_requests.filter(is_noop).selectExpr(
        "seq", "'site' kind", "facility_id id", "false sole"
    )
    worker_locks = before_images.filter("table_name = 'workers'").selectExpr(
        "seq", "'person' AS kind", "row_id AS id", "true AS sole"
    )
    locks = union_by_name(
        [
            _get_referenced_locks(write_requests),
            _get_original_locations(db, write_requests, before_images),
            read_locks,
            worker_locks,
        ]
    )
    locks = materialize(locks.dropna(subset="id"))
    return lookup_join(
        locks, _get_contended_keys(locks, db["houses"]), ["kind", "id"], "left_semi"
    ).selectExpr("seq", "xxhash64(kind, id) AS key", "sole OR kind = 'number' AS sole")


def _parent_kind_expr(table_column: str) -> str:
    return f"decode({table_column}, 'residents', 'number', 'houses', 'number', 'workers', 'site', 'stock')"


def _get_referenced_locks(requests: DataFrame) -> DataFrame:
    def build_lock_expr(
        condition: str, kind: str, id_expr: str, exclusive: bool = True
    ) -> str:
        return f"struct({kind} AS kind, IF({condition}, {id_expr}, NULL) AS id, {exclusive} AS sole)"

    row_kind = f"CASE WHEN {_IS_SITE} THEN 'site' WHEN {_IS_PERSON} THEN 'person' ELSE target END"
    destination = "IF(target = 'residents', house_no, facility_id)"
    lock_exprs = (
        build_lock_expr("true", row_kind, _ROW_ID),
        build_lock_expr(
            "op IN ('insert', 'move', 'assign')",
            _parent_kind_expr("target"),
            destination,
            exclusive=False,
        ),
        build_lock_expr(
            "target = 'facilities' AND op = 'delete'", "'stock'", "facility_id"
        ),
        build_lock_expr(
            "target = 'facilities' AND op = 'rekey'", "'site'", "new_facility_id"
        ),
        build_lock_expr(
            "target = 'houses' AND op = 'renumber'", "'number'", "house_no"
        ),
    )
    return requests.selectExpr("seq", f"inline(array({', '.join(lock_exprs)}))")


def _get_original_locations(
    db: Tables, requests: DataFrame, before_images: DataFrame
) -> DataFrame:
    """Return locks on each row's origin, from its next before image or else its current state."""
    target_table_sql = f"IF({_IS_SITE}, 'houses', IF(op IN ('move', 'assign', 'delete'), target, NULL))"
    cascade_table_sql = "IF(target = 'residents' AND op = 'delete', 'workers', NULL)"
    row_key_exprs = (
        f"explode(array({target_table_sql}, {cascade_table_sql})) AS table_name",
        f"{_ROW_ID} AS row_id",
    )
    affected_rows = materialize(
        requests.selectExpr("seq", "~seq AS back", *row_key_exprs).dropna()
    )
    stored = union_by_name(
        with_row_key(db[t.name], t) for t in (*SUPPLIES, RESIDENTS, WORKERS, HOUSES)
    )
    history = filter_by_keys(
        union_by_name([before_images, stored]), affected_rows.select(*ROW_KEY_COLUMNS)
    ).selectExpr(
        *ROW_KEY_COLUMNS, "~seq AS back", f"struct({_PARENT_ID} AS id) AS origin"
    )
    return as_of_join(
        affected_rows, history, ROW_KEY_COLUMNS, {"origin": "last"}, order="back"
    ).selectExpr(
        "seq",
        f"{_parent_kind_expr('table_name')} AS kind",
        "origin.id",
        "table_name = 'houses' AS sole",
    )


def _get_stores_with_untouched_items(db: Tables, requests: DataFrame) -> DataFrame:
    """Return stores targeted by a delete or rekey that hold an item no request references."""
    requested_ids = (
        requests.filter("target = 'facilities'").select("facility_id").distinct()
    )
    store_id_dfs = []
    for table in SUPPLIES:
        key = get_store_foreign_key(table)
        stores = filter_by_keys(db[key.parent], requested_ids).selectExpr(
            f"facility_id AS {key.column}"
        )
        items = lookup_join(db[table.name], stores, key.column, "left_semi")
        untouched_items = items.join(
            get_table_requests(requests, table), table.key, "left_anti"
        )
        store_id_dfs.append(untouched_items.selectExpr(f"{key.column} AS facility_id"))
    return materialize(union_by_name(store_id_dfs).distinct())


def _get_contended_keys(locks: DataFrame, houses: DataFrame) -> DataFrame:
    """Return keys where request order matters. Each lock adds at most one resident to a house."""
    free_capacity = houses.groupBy(
        F.lit("number").alias("kind"), F.col("house_no").alias("id")
    )
    free_capacity = free_capacity.agg(F.expr("min(capacity - resident_count) AS free"))
    lock_stats = locks.groupBy("kind", "id").agg(
        F.expr("count(*) holds"), F.expr("bool_or(sole) sole")
    )
    return (
        lock_stats.filter("holds > 1")
        .join(free_capacity, ["kind", "id"], "left")
        .filter("sole OR holds > free")
    )
