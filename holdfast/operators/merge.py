"""Apply ordered inserts, updates and deletes to a keyed table, processing all keys in parallel.

Whether a row exists at a given point in the log can be determined without a replay: it exists after
any valid insert, even one rejected as a duplicate, and does not exist after any delete. One running
aggregate can therefore validate every request, and a second provides each request's before image.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.functions.cells import violates_constraints, normalize_value
from holdfast.functions.verdicts import Reason, filter_accepted, any_of, verdict
from holdfast.operators.joins import flag_matches, flag_duplicates, ids, union_by_name
from holdfast.operators.ordered import ScanStep, Timeline, before
from holdfast.schema import ForeignKey, Table, Tables, keys_from
from holdfast.sources.feed import get_table_requests
from holdfast.sources.scratch import materialize


def _sets_column(table: Table, column: str) -> Column:
    return F.col("op").isin(table.ops_setting(column))


def is_malformed(table: Table) -> Column:
    """Check whether a request has an unknown op, a null key, or a constraint violation."""
    violations = [~F.col("op").isin(list(table.operations)), F.col(table.key).isNull()]
    for field in table.fields[1:]:
        violations.append(
            _sets_column(table, field.name)
            & violates_constraints(F.col(field.name), field)
        )
    return any_of(violations)


def needs_parent(table: Table, fk: ForeignKey) -> Column:
    """Check whether a request sets the foreign key to a non-null value, which requires a parent."""
    return _sets_column(table, fk.column) & F.col(fk.column).isNotNull()


def flag_missing_parents(
    requests: DataFrame, table: Table, db: Tables, fk_column: str | None = None
) -> DataFrame:
    """Add a `veto` column set to NO_PARENT where a request references a parent missing from `db`.

    Checks all of the table's foreign keys, or only the one on `fk_column` if given.
    """
    flagged, orphan_conditions = requests, []
    for fk in keys_from(table):
        if fk_column not in (None, fk.column):
            continue
        flag_column = f"_has_{fk.parent}"
        parent_keys = ids(db[fk.parent], fk.parent_column, fk.column)
        flagged = flag_matches(flagged, parent_keys, flag_column, scatter="seq")
        orphan_conditions.append(needs_parent(table, fk) & ~F.col(flag_column))
    veto = F.when(any_of(orphan_conditions), Reason.NO_PARENT)
    return flagged.select(*requests.columns, veto.alias("veto"))


def _build_verdict_steps(not_found_reason: str) -> tuple[ScanStep, ScanStep]:
    """Build the per-key scan steps that track row existence (`_present`) and derive `reason`."""
    is_valid = "_malformed IS NOT TRUE AND veto IS NULL"
    presence = f"IF({is_valid} AND op IN ('insert', 'delete'), op = 'insert', NULL)"
    reason = verdict(
        (F.col("_malformed"), Reason.BAD_ROW),
        (F.expr("op = 'insert' AND _present"), Reason.DUPLICATE_KEY),
        (F.expr("op != 'insert' AND _present IS NOT TRUE"), not_found_reason),
        (F.expr("veto IS NOT NULL"), F.col("veto")),
    )
    return {"_present": before("last", presence)}, {"reason": reason}


def _build_image_columns(table: Table) -> tuple[ScanStep, list[str]]:
    """Build the scan step for a row's previous values, and the `old_` and `new_` expressions.

    Columns set by the same ops are grouped into one struct. This also prevents an explicit null
    from being skipped as a missing value.
    """
    columns_by_ops = defaultdict(dict)
    for field in table.fields[1:]:
        ops = ", ".join(f"'{op}'" for op in ("insert", *table.ops_setting(field.name)))
        columns_by_ops[ops][field.name] = (
            f"lower({field.name})" if field.labels else field.name
        )

    is_upserted = f"reason = '{Reason.OK}' AND op != 'delete'"
    prev_values_step, image_exprs = {}, []
    for ops, values in columns_by_ops.items():
        prev = f"_was{len(prev_values_step)}"
        is_set = f"op IN ({ops})"
        struct_fields = ", ".join(
            f"{value} AS {name}" for name, value in values.items()
        )
        prev_values_step[prev] = before(
            "last", f"IF({is_upserted} AND {is_set}, struct({struct_fields}), NULL)"
        )
        for name, value in values.items():
            image_exprs.append(f"IF(_present, {prev}.{name}, NULL) AS old_{name}")
            image_exprs.append(
                f"IF({is_upserted}, IF({is_set}, {value}, {prev}.{name}), NULL) AS new_{name}"
            )
    return prev_values_step, image_exprs


def build_change_images(
    target: DataFrame,
    changes: DataFrame,
    table: Table,
    change_keys: DataFrame | None = None,
    not_found_reason: str = Reason.NOT_FOUND,
) -> DataFrame:
    """Validate deduplicated `changes` as if applied to `target` one at a time in seq order.

    `changes` has seq, op, the table's columns and `veto` (a rejection reason from another rule, or
    null). Each change is returned with its `reason` and, for every non-key column, `old_` (the
    before image, null if the row was absent) and `new_` (null if deleted or rejected). Only target
    rows referenced by a request are sorted, each treated as an insert that precedes the log.

    `change_keys` must be cheap to read and contain the seq and key of every change, possibly with
    duplicates. It is used to measure skew, so `changes` need not be materialized before the scan.
    """
    if change_keys is None:
        change_keys = changes = materialize(changes)
    referenced_rows = target.join(
        change_keys.select(table.key).distinct(), table.key, "left_semi"
    )
    change_log = union_by_name(
        [
            changes.withColumn("_malformed", is_malformed(table)),
            referenced_rows.selectExpr(*table.columns, "'insert' AS op"),
        ]
    )
    prev_values_step, image_exprs = _build_image_columns(table)
    validated = Timeline.of(change_keys, [table.key]).scan(
        change_log, *_build_verdict_steps(not_found_reason), prev_values_step
    )
    request_columns = [column for column in changes.columns if column != "veto"]
    return validated.filter("seq IS NOT NULL").selectExpr(
        *request_columns, "reason", *image_exprs
    )


def validate_changes(db: Tables, table: Table, requests: DataFrame) -> DataFrame:
    """Build change images for materialized, distinct `requests`, checking rules and foreign keys."""
    return build_change_images(
        db[table.name], flag_missing_parents(requests, table, db), table, requests
    )


def validate_feed(db: Tables, table: Table, feed: DataFrame, *ops: str) -> DataFrame:
    """Like `validate_changes`, for the requests to `table` in a feed that may have duplicates."""
    requests = get_table_requests(feed, table, *ops)
    return build_change_images(
        db[table.name],
        flag_missing_parents(requests.distinct(), table, db),
        table,
        requests,
    )


def validate_inserts(target: DataFrame, inserts: DataFrame, table: Table) -> DataFrame:
    """Add a `reason` to each insert in a deduplicated batch: BAD_ROW, DUPLICATE_KEY or OK.

    Within a batch, the first well-formed row for a key takes precedence, even if later rejected.
    """
    flagged = flag_duplicates(
        inserts, [table.key], "_repeated", among=~is_malformed(table)
    )
    reason = verdict(
        (is_malformed(table), Reason.BAD_ROW),
        (F.col("_stored") | F.col("_repeated"), Reason.DUPLICATE_KEY),
    )
    return flag_matches(flagged, ids(target, table.key), "_stored").select(
        *inserts.columns, reason
    )


def to_stored_schema(df: DataFrame, table: Table) -> DataFrame:
    """Select the table's columns from `df`, normalizing labels to lowercase."""
    return df.select(
        *(normalize_value(F.col(f.name), f).alias(f.name) for f in table.fields)
    )


def append_accepted(target: DataFrame, validated: DataFrame, table: Table) -> DataFrame:
    """Append the accepted inserts in `validated` to `target`."""
    return union_by_name([target, to_stored_schema(filter_accepted(validated), table)])


def latest(df: DataFrame, *keys: str, by: str = "seq") -> DataFrame:
    """Return the row with the highest `by` per key. Map-side aggregation reduces hot keys."""
    values = F.struct(*(column for column in df.columns if column not in (*keys, by)))
    return (
        df.groupBy(*keys)
        .agg(F.max_by(values, by).alias("_last"))
        .select(*keys, "_last.*")
    )


def get_row_states(images: DataFrame, table: Table) -> DataFrame:
    """Return the row state after each accepted change: seq, table columns and `is_deleted`."""
    new_values = (f"new_{column} AS {column}" for column in table.columns[1:])
    return filter_accepted(images).selectExpr(
        "seq", table.key, *new_values, "op = 'delete' AS is_deleted"
    )


def build_upserts(images: DataFrame, table: Table) -> DataFrame:
    """Return the final state of each row changed by `images`: table columns and `is_deleted`."""
    return latest(get_row_states(images, table), table.key)


def build_revision_images(revisions: DataFrame, table: Table) -> DataFrame:
    """Build change images for stored rows that are each revised once.

    `revisions` has the table's new values, `is_deleted`, and `old_` for any column that changed.
    """
    old_values = {
        f"old_{c}": F.col(c)
        for c in table.columns
        if f"old_{c}" not in revisions.columns
    }
    new_values = {
        f"new_{c}": F.when(~F.col("is_deleted"), F.col(c)) for c in table.columns
    }
    return revisions.withColumns(
        {**old_values, **new_values, "seq": F.lit(0), "reason": F.lit(Reason.OK)}
    )


def merge_changes(target: DataFrame, changes: DataFrame, *keys: str) -> DataFrame:
    """Upsert `changes` into `target`, deleting any rows flagged `is_deleted`."""
    unchanged = target.join(changes.select(*keys), list(keys), "left_anti")
    if "is_deleted" in changes.columns:
        changes = changes.filter(~F.col("is_deleted"))
    return union_by_name([unchanged, changes]).select(*target.columns)


def apply_images(target: DataFrame, images: DataFrame, table: Table) -> DataFrame:
    """Apply the accepted changes in `images` to `target`."""
    return to_stored_schema(
        merge_changes(target, build_upserts(images, table), table.key), table
    )


def patch_column(
    target: DataFrame, patches: DataFrame, key: str, column: str
) -> DataFrame:
    """Update `column` from each row's latest patch, which may set it to null.

    Adds `old_<column>` and the applied patch's `last_seq`. Patches for unknown keys are ignored.
    """
    latest_patches = patches.groupBy(key).agg(
        F.max("seq").alias("last_seq"), F.max_by(column, "seq").alias("_patched")
    )
    value = F.when(F.col("last_seq").isNull(), F.col(column)).otherwise(
        F.col("_patched")
    )
    joined = target.join(latest_patches, key, "left")
    return joined.withColumns({f"old_{column}": F.col(column), column: value}).drop(
        "_patched"
    )
