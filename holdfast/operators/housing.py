"""House capacity checks: reject entry to a house that is missing, has null capacity or is full.

Functions in this module expect `houses` to include `resident_count` and requests to be distinct.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.functions.verdicts import (
    Reason,
    filter_accepted,
    first_matching_case,
    is_ok,
    refused,
    verdict,
)
from holdfast.operators.bundles import allocate_bundles
from holdfast.operators.joins import flag_matches, lookup_join, union_by_name
from holdfast.operators.merge import build_change_images, is_malformed
from holdfast.operators.ordered import (
    Timeline,
    as_of_join,
    before,
    scan,
    running_inclusive,
)
from holdfast.operators.places import allot_places, room_steps
from holdfast.schema import HOUSES, RESIDENTS
from holdfast.sources.scratch import materialize


def compute_vacancies(houses: DataFrame) -> DataFrame:
    """Compute `free` slots per house number: negative if over capacity, null if capacity is null."""
    free_slots = F.max(F.col("capacity") - F.col("resident_count"))
    return houses.groupBy("house_no").agg(
        free_slots.alias("free"), F.lit(True).alias("house_found")
    )


def with_vacancy(requests: DataFrame, houses: DataFrame) -> DataFrame:
    """Add `house_found` and `free` for the house that each request references."""
    return lookup_join(requests, compute_vacancies(houses), "house_no", scatter="seq")


def _build_rejection_rules(has_room: Column) -> tuple[tuple[Column, str], ...]:
    return (
        (F.expr("house_found IS NOT TRUE"), Reason.HOUSE_NOT_FOUND),
        (F.col("free").isNull(), Reason.CAPACITY_NULL),
        (~has_room, Reason.HOUSE_FULL),
    )


def admit_arrivals(arrivals: DataFrame, houses: DataFrame) -> DataFrame:
    """Admit arrivals in seq order until their house is full, and set each row's `reason`.

    There are no departures, so an arrival is admitted exactly when its house has fewer earlier
    arrivals than free slots. Rows that already have a non-OK reason keep it and use no slot.
    """
    columns = [column for column in arrivals.columns if column != "reason"]
    if "reason" not in arrivals.columns:
        arrivals = arrivals.withColumn("reason", F.lit(Reason.OK))
    prior_count_step = {"_ahead": before("sum", f"int(reason = '{Reason.OK}')")}
    ranked = scan(with_vacancy(arrivals, houses), ["house_no"], prior_count_step)
    reason = verdict(
        (~is_ok(), F.col("reason")),
        *_build_rejection_rules(F.col("_ahead") < F.col("free")),
    )
    return ranked.select(*columns, reason)


def admit_with_departures(
    arrivals: DataFrame, departures: DataFrame, houses: DataFrame
) -> DataFrame:
    """Flag each event at a known house with a 1 in `admitted`, `refused` or `departed`.

    Arrivals and departures have seq and house_no. Departures always succeed, so one scan suffices.
    """
    events = union_by_name(
        [
            arrivals.selectExpr("seq", "house_no", "true AS asks", "false AS leaves"),
            departures.selectExpr("seq", "house_no", "false AS asks", "true AS leaves"),
        ]
    )
    matched_events = with_vacancy(events, houses).filter("house_found")
    return scan(matched_events, ["house_no"], *room_steps()).selectExpr(
        "seq",
        "house_no",
        "int((asks AND has_room) IS TRUE) AS admitted",
        "int((asks AND NOT has_room) IS TRUE) AS refused",
        "int(leaves) AS departed",
    )


def admit_statements(arrivals: DataFrame, houses: DataFrame) -> DataFrame:
    """Admit each statement's arrivals atomically, ordering statements by their first seq.

    Returns one row per statement_id, with its `row_count` and the `reason` and `refused_seq` of
    its first rejected row.
    """
    statement_order = arrivals.groupBy("statement_id").agg(F.min("seq").alias("turn"))
    requests = materialize(
        with_vacancy(lookup_join(arrivals, statement_order, "statement_id"), houses)
    )
    demands = requests.groupBy("turn", F.col("house_no").alias("place")).agg(
        F.count("*").alias("need"), F.expr("coalesce(max(free), 0) AS free")
    )
    # A rejected statement fails at the first row with no free slot left, counting previously
    # accepted statements and the statement's own earlier rows.
    with_counts = Timeline.of(requests, ["house_no"], ["turn", "seq"]).scan(
        flag_matches(requests, allocate_bundles(demands), "granted"),
        {
            "_taken": before("sum", "int(granted)"),
            "_position": before("sum", "1"),
            "_previous_turn": before("last", "turn"),
        },
        {
            "_opening": running_inclusive(
                "last", "IF(_previous_turn <=> turn, NULL, _position)"
            )
        },
    )
    has_room = F.expr("granted OR _taken + _position - _opening < free")
    refused_seq = F.when(~is_ok(), F.col("seq"))
    return (
        with_counts.select(
            "statement_id", "seq", verdict(*_build_rejection_rules(has_room))
        )
        .groupBy("statement_id")
        .agg(
            F.count("*").alias("row_count"),
            F.coalesce(F.min_by("reason", refused_seq), F.lit(Reason.OK)).alias(
                "reason"
            ),
            F.min(refused_seq).alias("refused_seq"),
        )
    )


def offer_remaining_vacancies(admissions: DataFrame, houses: DataFrame) -> DataFrame:
    """Offer the slots left after `admit_arrivals` to the rejected arrivals.

    Houses are sorted ascending by free slots, then by house number, and the k-th rejected arrival
    gets the k-th slot. Each house is one row holding a slot range, however many slots it has.
    """
    admissions = materialize(admissions)
    admitted_counts = filter_accepted(admissions).groupBy("house_no").count()
    vacancies = materialize(
        compute_vacancies(houses)
        .join(admitted_counts, "house_no", "left")
        .selectExpr("house_no", "free - coalesce(count, 0) AS free")
        .filter("free > 0")
    )
    tiers = vacancies.groupBy("free").agg(F.sum("free").alias("places"))
    tiers = scan(tiers, [], {"tier_start": before("sum", "places")}, order=["free"])
    house_offsets = Timeline.of(vacancies, ["free"], ["house_no"]).scan(
        vacancies, {"offset": before("sum", "free")}, cheap=True
    )
    slot_ranges = lookup_join(house_offsets, tiers, "free").selectExpr(
        "tier_start + offset AS position",
        "named_struct('house_no', house_no, 'stop', tier_start + offset + free) AS run",
    )
    waitlist = scan(refused(admissions), [], {"position": before("sum", "1")})
    return as_of_join(
        waitlist, slot_ranges, [], {"run": "last"}, order="position"
    ).selectExpr(
        "seq",
        "resident_id",
        "house_no AS requested_house_no",
        "IF(position < run.stop, run.house_no, NULL) AS offered_house_no",
    )


def _build_claims(requests: DataFrame, residents: DataFrame) -> DataFrame:
    initial_houses = residents.selectExpr("resident_id", "house_no AS start")
    return lookup_join(requests, initial_houses, "resident_id").selectExpr(
        "seq",
        "resident_id AS holder",
        "op",
        "house_no AS place",
        "free",
        "start",
        "false AS pins",
    )


def build_bed_claims(requests: DataFrame, residents: DataFrame) -> DataFrame:
    """Convert well-formed insert, move and delete requests into claims for `allot_places`."""
    valid_requests = requests.filter("op IN ('insert', 'move', 'delete')").filter(
        ~is_malformed(RESIDENTS)
    )
    return _build_claims(valid_requests, residents)


def move(moves: DataFrame, residents: DataFrame, houses: DataFrame) -> DataFrame:
    """Validate moves in seq order. An accepted move immediately frees its old slot for later ones."""
    moves = materialize(with_vacancy(moves, houses))
    reason = verdict(
        (F.col("origin").isNull(), Reason.RESIDENT_NOT_FOUND),
        (F.col("origin") == F.col("house_no"), Reason.OK),
        *_build_rejection_rules(F.col("room")),
    )
    allocations = allot_places(_build_claims(moves, residents)).select(
        "seq", "origin", "room"
    )
    return moves.join(allocations, "seq").select(
        "seq",
        "resident_id",
        F.col("origin").alias("from_house_no"),
        F.col("house_no").alias("to_house_no"),
        reason,
    )


def build_resident_images(residents: DataFrame, requests: DataFrame) -> DataFrame:
    """Build change images for any mix of resident requests already enriched by `with_vacancy`."""
    requests = materialize(requests)
    return build_resident_images_from_claims(
        residents, requests, allot_places(build_bed_claims(requests, residents))
    )


def build_resident_images_from_claims(
    residents: DataFrame, requests: DataFrame, allocations: DataFrame
) -> DataFrame:
    """Like `build_resident_images`, but with the claims from `build_bed_claims` already resolved."""
    enters_house = F.expr("op = 'insert' OR op = 'move' AND origin != house_no")
    changes = requests.join(
        allocations.select("seq", "origin", "room"), "seq", "left"
    ).select(
        "seq",
        "op",
        *RESIDENTS.columns,
        F.when(
            enters_house, first_matching_case(*_build_rejection_rules(F.col("room")))
        ).alias("veto"),
    )
    return build_change_images(
        residents, changes, RESIDENTS, requests, Reason.RESIDENT_NOT_FOUND
    )


def build_house_images(
    houses: DataFrame, residents: DataFrame, requests: DataFrame
) -> DataFrame:
    """Build change images for capacity updates and renumber requests.

    Each house number is allocated as a resource with a capacity of one. A house cannot be renumbered
    while residents reference its number, even if it took that number from a house that no longer exists.
    """
    requests = materialize(requests)
    occupied_numbers = residents.select("house_no").distinct()
    flagged_houses = flag_matches(
        houses.select("facility_id", "house_no"), occupied_numbers, "pinned"
    )
    initial_numbers = flagged_houses.selectExpr(
        "facility_id", "IF(pinned, NULL, house_no) AS start"
    )
    renumbers = requests.filter((F.col("op") == "renumber") & ~is_malformed(HOUSES))
    renumbers = flag_matches(
        flag_matches(renumbers, occupied_numbers, "pins"),
        houses.select("house_no").distinct(),
        "held",
    )
    claims = lookup_join(renumbers, initial_numbers, "facility_id").selectExpr(
        "seq",
        "facility_id AS holder",
        "'move' AS op",
        "house_no AS place",
        "IF(held, 0L, 1L) AS free",
        "start",
        "pins",
    )
    rejection_reason = first_matching_case(
        (F.col("origin").isNull(), Reason.HAS_CHILDREN),
        (~F.col("room"), Reason.KEY_TAKEN),
    )
    rejections = allot_places(claims).select("seq", rejection_reason.alias("veto"))
    images = build_change_images(
        houses, requests.join(rejections, "seq", "left"), HOUSES
    )
    is_noop_renumber = F.expr("op = 'renumber' AND old_house_no = house_no")
    noop_overrides = {
        f"new_{c}": F.when(is_noop_renumber, F.col(f"old_{c}")).otherwise(
            F.col(f"new_{c}")
        )
        for c in HOUSES.columns[1:]
    }
    return images.withColumns(
        {
            **noop_overrides,
            "reason": F.when(is_noop_renumber, Reason.OK).otherwise(F.col("reason")),
        }
    )
