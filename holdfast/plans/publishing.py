"""Helpers for committing a job's tables together with the totals derived from them."""

from __future__ import annotations

from collections import ChainMap
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from holdfast.operators.intake import (
    AUTO_KEY_TABLES,
    get_max_keys,
    get_requested_new_keys,
    get_stored_keys,
)
from holdfast.operators.joins import union_by_name
from holdfast.operators.merge import merge_changes, build_revision_images
from holdfast.operators.totals import apply_deltas, net_change, with_totals
from holdfast.schema import TOTALS, Tables, Total, table_named
from holdfast.session import run_concurrently
from holdfast.sources.partitions import Partitions
from holdfast.sources.scratch import materialize
from holdfast.sources.tables import TableFolder
from holdfast.sources.versions import Version

KEY_MARKS = "key_marks"
LOADED_SCRIPTS = "loaded_scripts"


class RowRejectedError(ValueError):
    """Raised when a row fails validation in strict mode. Nothing is committed."""

    def __init__(self, seq: int, reason: str) -> None:
        super().__init__(f"The row at seq {seq} was refused: {reason}")
        self.seq = seq
        self.reason = reason


def write_with_totals(
    version: Version,
    db: Tables,
    tables: Tables,
    totals: Sequence[Total] | None = None,
    strict: bool = False,
) -> dict[str, DataFrame]:
    """Write `tables`, then the parent tables with `totals` recomputed from the written data.

    `totals` defaults to those whose child table is in `tables`. If `strict` is set and `quarantine`
    is not empty, raises `RowRejectedError` for its first row instead of writing.
    """
    if strict:
        _raise_on_first_rejection(tables["quarantine"])
    if totals is None:
        totals = [total for total in TOTALS if total.child in tables]
    parents = {total.parent for total in totals}
    written = version.write(
        {name: df for name, df in tables.items() if name not in parents}
    )
    return written | version.write(with_totals(ChainMap(written, tables, db), totals))


def publish(
    db: TableFolder,
    tables: Tables,
    output_dir: str | None,
    totals: Sequence[Total] | None = None,
    strict: bool = False,
) -> dict[str, DataFrame]:
    """Commit `tables` and their totals as one new version of `output_dir`."""
    with Version(db.spark, output_dir) as version:
        written = write_with_totals(version, db, tables, totals, strict)
        version.write(advance_key_marks(db, written))
    return written


def advance_key_marks(db: TableFolder, written: Tables) -> dict[str, DataFrame]:
    """Return the key high-water marks, if tracked, updated from `written` and the change feed."""
    auto_key_tables = [table for table in AUTO_KEY_TABLES if table.name in written]
    if not auto_key_tables or not db.holds(KEY_MARKS):
        return {}
    used_keys = [db[KEY_MARKS], get_stored_keys(written, auto_key_tables)]
    if db.holds("change_requests"):
        used_keys.append(get_requested_new_keys(db["change_requests"], auto_key_tables))
    return {KEY_MARKS: get_max_keys(union_by_name(used_keys))}


def reset_loaded_scripts(
    spark: SparkSession, output_dir: str | None
) -> dict[str, DataFrame]:
    """Return an empty `loaded_scripts` table for a rebuild, if `output_dir` has that table."""
    output_db = output_dir and TableFolder(spark, output_dir)
    if output_db is None or not output_db.holds(LOADED_SCRIPTS):
        return {}
    return {LOADED_SCRIPTS: output_db[LOADED_SCRIPTS].limit(0)}


def rewritten(
    db: TableFolder, name: str, changed: DataFrame, output_dir: str | None
) -> Partitions:
    """Return the partitions to write to `output_dir` to merge the `changed` rows into a table.

    An in-place update of a partitioned table needs only the affected partitions; otherwise all
    partitions are returned.
    """
    if output_dir == db.folder and (partitions := db.partitions(name)):
        return partitions.merged(changed)
    key = table_named(name).key
    return Partitions.of(merge_changes(db[name], changed, key), key, db[name].count())


def publish_revised(
    db: TableFolder,
    revised: Tables,
    output_dir: str | None,
    quarantine: DataFrame | None = None,
    strict: bool = False,
) -> TableFolder:
    """Merge `revised` rows into child tables and commit them with their totals, partitioned by key.

    See `build_revision_images` for the format of `revised`. Totals last written together with their
    child tables in this layout are updated incrementally; all others are fully recomputed.
    """
    if strict:
        _raise_on_first_rejection(quarantine)
    totals = [total for total in TOTALS if total.child in revised]
    changed = dict(revised)
    parents_to_recompute = {
        total.parent for total in totals if not _is_total_maintained(db, total)
    }
    for parent in {total.parent for total in totals} - parents_to_recompute:
        parent_totals = [total for total in totals if total.parent == parent]
        images = (
            build_revision_images(revised[t.child], table_named(t.child))
            for t in parent_totals
        )
        net_changes = map(net_change, images, parent_totals)
        deltas = materialize(union_by_name(net_changes))
        changed[parent] = materialize(
            apply_deltas(db.around(parent, deltas), "facility_id", deltas)
        )
    rewrite_tasks = {
        name: partial(rewritten, db, name, df, output_dir)
        for name, df in changed.items()
    }
    tables = run_concurrently(db.spark, rewrite_tasks)
    children = {
        n: merge_changes(db[n], df, table_named(n).key) for n, df in revised.items()
    }
    recomputed = with_totals(
        ChainMap(children, db), [t for t in totals if t.parent in parents_to_recompute]
    )
    for parent, df in recomputed.items():
        tables[parent] = Partitions.of(df, "facility_id", db[parent].count())
    with Version(db.spark, output_dir) as version:
        version.write(
            tables if quarantine is None else {**tables, "quarantine": quarantine}
        )
    return TableFolder(db.spark, version.folder)


def _is_total_maintained(db: TableFolder, total: Total) -> bool:
    layouts = map(db.partitions, (total.parent, total.child))
    return all(layouts) and total.name in db[total.parent].columns


def _raise_on_first_rejection(quarantine: DataFrame) -> None:
    if first_rejection := quarantine.orderBy("seq").first():
        raise RowRejectedError(first_rejection.seq, first_rejection.reason)
