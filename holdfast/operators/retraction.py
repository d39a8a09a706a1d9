"""Merge late-arriving resident requests into an applied log, recomputing only affected residents.

Residents referenced by late requests are revalidated, while all others keep their logged changes.
If that takes or frees a bed and invalidates another resident's verdict, that resident is
revalidated too, until a fixed point is reached. All verdicts are then mutually consistent, which
is only true of those from a full in-order replay. No earlier snapshot is needed, because change
images can be inverted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions.verdicts import Reason, filter_accepted, is_ok
from holdfast.operators.convergence import Progress, are_few, in_circles
from holdfast.operators.housing import build_resident_images, with_vacancy
from holdfast.operators.joins import lookup_join, union_by_name
from holdfast.operators.merge import merge_changes, build_upserts
from holdfast.operators.ordered import as_of_join
from holdfast.operators.revisions import filter_by_keys
from holdfast.operators.totals import compute_total_deltas, net_change
from holdfast.schema import RESIDENT_COUNT, RESIDENTS, Table
from holdfast.sources.scratch import WorkingTable, materialize, scratch_scope

# If at least this fraction of requests is new, a full recompute is cheaper than an incremental one.
_FULL_RECOMPUTE_RATIO = 0.25


def is_mostly_new(new_requests: DataFrame, requests: DataFrame) -> bool:
    """Return whether enough of `requests` are new to justify a full recompute."""
    return new_requests.count() >= _FULL_RECOMPUTE_RATIO * requests.count()


def invert_images(images: DataFrame, table: Table) -> DataFrame:
    """Return change images that undo the accepted `images`, with their seq order reversed."""
    swapped_columns = (
        f"{source}_{column} AS {target}_{column}"
        for column in table.columns[1:]
        for source, target in (("old", "new"), ("new", "old"))
    )
    inverse_op = "decode(op, 'insert', 'delete', 'delete', 'insert', op) AS op"
    return filter_accepted(images).selectExpr(
        "~seq AS seq", inverse_op, table.key, "reason", *swapped_columns
    )


def roll_back_images(
    stored: DataFrame, retracted: DataFrame, table: Table
) -> DataFrame:
    """Undo the `retracted` images in `stored`. They must be the latest changes to their keys."""
    return merge_changes(
        stored, build_upserts(invert_images(retracted, table), table), table.key
    )


def build_correction_upserts(
    retracted: DataFrame, images: DataFrame, table: Table
) -> DataFrame:
    """Return the upserts that undo the `retracted` images and apply `images` instead."""
    restored = build_upserts(invert_images(retracted, table), table)
    changed = build_upserts(images, table)
    return union_by_name([restored.join(changed, table.key, "left_anti"), changed])


def revalidate_residents(
    residents: DataFrame,
    houses: DataFrame,
    logged_images: DataFrame,
    requests: DataFrame,
    new_requests: DataFrame,
) -> DataFrame:
    """Return new change images for `new_requests` and for all requests of affected residents.

    `requests` is the full log from some seq onward, and `logged_images` covers the requests already
    applied. `residents` and `houses`, including `resident_count`, are the state after those images.
    """
    requests = materialize(requests)
    logged_images = materialize(logged_images)
    net_deltas = net_change(logged_images, RESIDENT_COUNT).toDF("house_no", "since")
    requested_houses = filter_by_keys(
        houses, requests.select("house_no").distinct()
    ).join(net_deltas, "house_no", "left")
    opening_count = F.col("resident_count") - F.zeroifnull("since")
    opening_houses = materialize(
        requested_houses.withColumn("resident_count", opening_count)
    )
    keys_table = WorkingTable()
    images_table = WorkingTable()
    progress = Progress()
    is_full_recompute = is_mostly_new(new_requests, requests)
    affected_keys = keys_table.save(
        (requests if is_full_recompute else new_requests)
        .select("resident_id")
        .distinct()
    )
    while True:
        with scratch_scope():
            to_revalidate = union_by_name(
                [
                    filter_by_keys(requests, affected_keys),
                    new_requests.filter("resident_id IS NULL"),
                ]
            )
            retracted = filter_by_keys(logged_images, affected_keys)
            retained = logged_images.join(affected_keys, "resident_id", "left_anti")
            requests_with_vacancy = _with_free_beds(
                to_revalidate,
                opening_houses,
                compute_total_deltas(retained, RESIDENT_COUNT),
            )
            rolled_back = roll_back_images(residents, retracted, RESIDENTS)
            images = images_table.save(
                build_resident_images(rolled_back, requests_with_vacancy)
            )
            if is_full_recompute:
                return images
            stale_verdicts = materialize(
                _find_stale_verdicts(retained, retracted, images, opening_houses)
            )
            if progress.is_done(stale_verdicts):
                return images
            additional_keys = stale_verdicts.select("resident_id")
            if progress.has_stalled():
                additional_keys = _find_connected_residents(
                    additional_keys,
                    union_by_name([logged_images, images]),
                    progress.frontier,
                )
            affected_keys = keys_table.save(
                union_by_name([affected_keys, additional_keys]).distinct()
            )


def _with_free_beds(
    requests: DataFrame, opening_houses: DataFrame, deltas: DataFrame
) -> DataFrame:
    """Apply `with_vacancy`, then subtract the occupancy `deltas` up to and including each seq."""
    history = filter_by_keys(deltas, requests.select("house_no").distinct())
    requests_with_vacancy = with_vacancy(
        as_of_join(requests, history, ["house_no"], {"delta": "sum"}), opening_houses
    )
    return requests_with_vacancy.withColumn("free", F.expr("free - delta")).drop(
        "delta"
    )


def _find_stale_verdicts(
    retained: DataFrame,
    retracted: DataFrame,
    images: DataFrame,
    opening_houses: DataFrame,
) -> DataFrame:
    """Return `retained` bed requests whose verdict is invalid once `images` replace `retracted`."""
    old_deltas, new_deltas = (
        compute_total_deltas(df, RESIDENT_COUNT) for df in (retracted, images)
    )
    changed_deltas = (
        union_by_name([old_deltas, new_deltas])
        .groupBy(*new_deltas.columns)
        .count()
        .filter("count = 1")
    )
    is_move_in = is_ok() & F.expr(
        "new_house_no IS NOT NULL AND NOT new_house_no <=> old_house_no"
    )
    bed_requests = retained.filter(is_move_in | (F.col("reason") == Reason.HOUSE_FULL))
    affected = filter_by_keys(
        bed_requests, changed_deltas.select("house_no").distinct()
    )
    requests = materialize(affected.select("seq", "resident_id", "house_no", "reason"))
    requests_with_vacancy = _with_free_beds(
        requests,
        opening_houses,
        union_by_name([compute_total_deltas(retained, RESIDENT_COUNT), new_deltas]),
    )
    return requests_with_vacancy.filter(
        (F.col("free") + is_ok().cast("int") > 0) != is_ok()
    )


def _find_connected_residents(
    residents: DataFrame, images: DataFrame, min_seq: int
) -> DataFrame:
    """Expand `residents` to their connected components, linked by houses from `min_seq` onward.

    This covers a whole dependency chain in one iteration.
    """
    recent_images = images.filter(F.col("seq") >= min_seq).dropna(subset="resident_id")
    edges = recent_images.selectExpr(
        "resident_id", "explode(array(house_no, old_house_no))"
    ).dropna()
    components = materialize(
        in_circles(
            recent_images.select("resident_id").distinct(),
            edges,
            are_few(recent_images),
        )
    )
    affected_components = (
        filter_by_keys(components, residents).select("circle").distinct()
    )
    return lookup_join(components, affected_components, "circle", "left_semi").select(
        "resident_id"
    )
