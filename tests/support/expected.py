"""Row-by-row reference implementations of the order-dependent jobs, one function per job."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

from tests.support.feed_model import (
    STORE_TABLE_BY_ITEM,
    FACILITY_SUBTYPES,
    Settlement,
    lower,
    get_distinct_requests,
)
from tests.support.script_model import LoadModel, parse_row

MODELS = {}


def _model(function):
    MODELS[function.__name__] = function
    return function


def _run_model_for_target(tables: dict, target: str) -> Settlement:
    return Settlement(tables).run(get_distinct_requests(tables, [target]))


def _images(
    state: Settlement, requests: list[dict]
) -> Iterator[tuple[dict, tuple, tuple]]:
    for r in requests:
        old = state.rows[r["target"]].get(r["item_id"])
        if state.apply(r) == "OK":
            yield r, old, state.rows[r["target"]].get(r["item_id"])


@_model
def apply_weapon_changes(tables):
    weapons = _run_model_for_target(tables, "weapons").table("weapons")
    return [
        (key, kind, ammo, lower(availability), warehouse_id)
        for key, kind, ammo, availability, warehouse_id in weapons
    ]


@_model
def apply_food_changes(tables):
    return _run_model_for_target(tables, "foods").table("foods")


@_model
def apply_medicine_changes(tables):
    return _run_model_for_target(tables, "medicines").table("medicines")


@_model
def apply_worker_changes(tables):
    return _run_model_for_target(tables, "workers").table("workers")


@_model
def apply_house_changes(tables):
    state = _run_model_for_target(tables, "houses")
    for key, house_no, capacity in state.table("houses"):
        occupancy = state.children["residents"][house_no]
        yield key, house_no, capacity, occupancy, capacity is not None and occupancy > capacity


@_model
def apply_resident_changes(tables):
    state = _run_model_for_target(tables, "residents")
    workers = state.rows["workers"]
    for key, age, health, house_no in state.table("residents"):
        yield key, age, lower(health), house_no, key in workers, *workers.get(
            key, (None,)
        )


@_model
def apply_change_stream(tables):
    state = Settlement(tables)
    requests = get_distinct_requests(tables, ["residents"])
    return [(r["seq"], r["op"], r["resident_id"], state.apply(r)) for r in requests]


@_model
def replay_all_changes(tables):
    state = Settlement(tables)
    return [
        (r["seq"], r["target"], r["op"], state.apply(r))
        for r in get_distinct_requests(tables)
    ]


@_model
def move_residents(tables):
    state = Settlement(tables)
    for r in get_distinct_requests(tables, ["residents"], "move"):
        old_house_no = state.rows["residents"].get(r["resident_id"], (None,))[-1]
        reason = state.apply(r)
        if reason == "BAD_ROW":
            reason = "RESIDENT_NOT_FOUND" if old_house_no is None else "HOUSE_NOT_FOUND"
        yield r["seq"], r["resident_id"], old_house_no, r["house_no"], reason


@_model
def house_occupancy_ledger(tables):
    state = Settlement(tables)
    for r in get_distinct_requests(tables, ["residents"]):
        old_house_no = state.rows["residents"].get(r["resident_id"], (None,))[-1]
        state.apply(r)
        new_house_no = state.rows["residents"].get(r["resident_id"], (None,))[-1]
        for house_no, delta in ((old_house_no, -1), (new_house_no, 1)):
            if old_house_no != new_house_no and house_no in state.numbers:
                yield r["seq"], house_no, delta, state.children["residents"][house_no]


@_model
def admit_statements_atomically(tables):
    state = Settlement(tables)
    statements = defaultdict(list)
    for r in get_distinct_requests(tables, ["residents"], "insert"):
        statements[r["statement_id"]].append(r)
    for statement_id, rows in statements.items():
        pending_admissions = Counter()
        for r in rows:
            reason = state.housing(r["house_no"], pending_admissions[r["house_no"]])
            if reason != "OK":
                yield statement_id, len(rows), reason, r["seq"]
                break
            pending_admissions[r["house_no"]] += 1
        else:
            state.children["residents"].update(pending_admissions)
            yield statement_id, len(rows), "OK", None


@_model
def weapon_change_images(tables):
    state = Settlement(tables, frozenset())
    null_image = (None,) * 4
    for r, old, new in _images(state, get_distinct_requests(tables, ["weapons"])):
        yield r["seq"], r["op"], r["item_id"], *(old or null_image), *(
            new or null_image
        )


@_model
def food_stock_ledger(tables):
    state = Settlement(tables, frozenset(["weight_kg"]))
    totals = state.food_kg()
    for r, old, new in _images(state, get_distinct_requests(tables, ["foods"])):
        deltas = Counter()
        for sign, image in ((-1, old), (1, new)):
            if image:
                deltas[image[-1]] += sign * image[1]
        for warehouse_id, delta in deltas.items():
            if delta and warehouse_id in state.rows["warehouses"]:
                totals[warehouse_id] += delta
                yield r["seq"], warehouse_id, delta, totals[warehouse_id]


@_model
def supply_transfer_flows(tables):
    flows = defaultdict(list)
    for r, old, new in _images(
        Settlement(tables, frozenset()),
        get_distinct_requests(tables, STORE_TABLE_BY_ITEM),
    ):
        if r["op"] == "move" and old[-1] != new[-1]:
            flows[r["target"], old[-1], new[-1]].append(r["item_id"])
    for (target, source, destination), items in flows.items():
        reverse_items = flows.get((target, destination, source), [])
        yield target, source, destination, len(items), len(set(items)), len(
            items
        ) - len(reverse_items)


@_model
def stream_supply_totals(tables):
    state = Settlement(tables, frozenset(["weight_kg"])).run(
        get_distinct_requests(tables, STORE_TABLE_BY_ITEM)
    )
    warehouses = state.rows["warehouses"]
    clinics = state.rows["clinics"]
    food_kg = state.food_kg()
    for key in {*warehouses, *clinics}:
        yield (
            key,
            state.children["weapons"][key] if key in warehouses else None,
            food_kg[key] if key in warehouses else None,
            state.children["medicines"][key] if key in clinics else None,
        )


@_model
def stream_worker_counts(tables):
    state = Settlement(tables).run(
        r
        for r in get_distinct_requests(tables, ["workers", "residents"])
        if r["target"] == "workers" or r["op"] == "delete"
    )
    workplace_ids = {*state.rows["farms"], *state.rows["clinics"]}
    return [(key, state.children["workers"][key]) for key in workplace_ids]


@_model
def stream_admissions(tables):
    state = Settlement(tables)
    counts = defaultdict(Counter)
    for r in get_distinct_requests(tables, ["residents"], "insert", "delete"):
        if r["op"] == "insert":
            admitted = state.housing(r["house_no"]) == "OK"
            state.children["residents"][r["house_no"]] += admitted
            counts[r["house_no"]]["admitted" if admitted else "refused"] += 1
        elif r["resident_id"] in state.rows["residents"]:
            counts[state.rows["residents"][r["resident_id"]][-1]]["departed"] += 1
            state.apply(r)
    for house_no in state.numbers:
        event_counts = (
            counts[house_no][event] for event in ("admitted", "refused", "departed")
        )
        yield house_no, *event_counts, state.children["residents"][house_no]


@_model
def contact_groups(tables):
    workplaces = {w["resident_id"]: w["workplace_id"] for w in tables["workers"]}
    locations_by_resident = {}
    residents_by_location = defaultdict(list)
    for r in tables["residents"]:
        key, workplace = r["resident_id"], workplaces.get(r["resident_id"])
        locations_by_resident[key] = [("house", r["house_no"])] + [
            ("work", workplace)
        ] * (workplace is not None)
        for location in locations_by_resident[key]:
            residents_by_location[location].append(key)
    sick_ids = {
        r["resident_id"] for r in tables["residents"] if lower(r["health"]) == "sick"
    }
    while locations_by_resident:
        component, stack = set(), [next(iter(locations_by_resident))]
        while stack:
            component.add(key := stack.pop())
            for location in locations_by_resident.pop(key, []):
                stack += residents_by_location.pop(location, [])
        summary = (min(component), len(component), len(component & sick_ids))
        yield from ((key, *summary) for key in component)


@_model
def build_database(tables):
    return LoadModel(tables["intake_rows"]).verdicts


@_model
def load_facilities(tables):
    loaded = LoadModel(tables["intake_rows"]).tables
    for key, facility in loaded["facilities"].items():
        fields = {
            c: v
            for subtype in FACILITY_SUBTYPES
            for c, v in loaded[subtype].get(key, {}).items()
        }
        details = map(
            fields.get, ("house_no", "capacity", "animal_count", "crop", "water_l")
        )
        yield key, facility["kind"], *(
            key in loaded[subtype] for subtype in FACILITY_SUBTYPES
        ), *details


@_model
def load_residents(tables):
    loaded = LoadModel(tables["intake_rows"]).tables
    for key, r in loaded["residents"].items():
        workplace = loaded["workers"].get(key, {}).get("facility_id")
        yield key, r["age"], r["health"], r["house_no"], r["age"] >= 15, workplace


@_model
def load_supplies(tables):
    loaded = LoadModel(tables["intake_rows"]).tables
    columns = (
        "facility_id",
        "item_type",
        "ammo",
        "availability",
        "weight_kg",
        "expires_on",
    )
    return [
        (t, key, *map(item.get, columns))
        for t in STORE_TABLE_BY_ITEM
        for key, item in loaded[t].items()
    ]


@_model
def load_statements_strict(tables):
    intake_rows = sorted(tables["intake_rows"], key=lambda r: r["seq"])
    facility_keys = {(r["target"], r["facility_id"]) for r in intake_rows}
    row_counts = Counter()
    invalid_seqs = defaultdict(list)
    seen = set()
    for r in (r for r in intake_rows if r["target"] in STORE_TABLE_BY_ITEM):
        is_duplicate = r["item_id"] is not None and (r["target"], r["item_id"]) in seen
        seen.add((r["target"], r["item_id"]))
        row_counts[r["statement_id"]] += 1
        if (
            parse_row(r) is None
            or is_duplicate
            or (STORE_TABLE_BY_ITEM[r["target"]], r["facility_id"]) not in facility_keys
        ):
            invalid_seqs[r["statement_id"]].append(r["seq"])
    return [
        (
            s,
            n,
            len(invalid_seqs[s]),
            min(invalid_seqs[s], default=None),
            not invalid_seqs[s],
        )
        for s, n in row_counts.items()
    ]


@_model
def extend_database(tables):
    return LoadModel(tables["intake_rows"], tables).verdicts


@_model
def merge_facility_details(tables):
    intake_rows = sorted(tables["intake_rows"], key=lambda r: r["seq"])
    merged = {}
    for name in ("facilities", "farms", "warehouses"):
        rows = merged[name] = {
            r["facility_id"]: {**r, "new": False, "n": 0} for r in tables[name]
        }
        for r in (
            r
            for r in intake_rows
            if r["target"] == name and r["facility_id"] is not None
        ):
            key, fields = r["facility_id"], parse_row(
                r, only_stated=r["facility_id"] in rows
            )
            if fields is not None and key in rows:
                rows[key] |= {**fields, "n": rows[key]["n"] + 1}
            elif fields is not None and (
                name == "facilities" or key in merged["facilities"]
            ):
                rows[key] = {**fields, "new": True, "n": 0}
        columns = ("kind", "animal_count", "crop", "water_l", "new", "n")
        yield from ((name, key, *map(row.get, columns)) for key, row in rows.items())


@_model
def repair_references(tables):
    foreign_keys = {name: ("facility_id", "facilities") for name in FACILITY_SUBTYPES}
    foreign_keys |= {
        name: (f"{store.removesuffix('s')}_id", store)
        for name, store in STORE_TABLE_BY_ITEM.items()
    }
    foreign_keys |= {
        "residents": ("house_no", "houses"),
        "workers": ("resident_id", "residents"),
    }
    valid_keys, root_causes = defaultdict(set), {}
    valid_keys["facilities"] = {row["facility_id"] for row in tables["facilities"]}
    for name, (column, parent) in foreign_keys.items():
        for row in tables[name]:
            key = next(iter(row.values()))
            referenced_key = row["house_no"] if name == "houses" else key
            if row[column] not in valid_keys[parent]:
                root_causes[name, referenced_key] = root_causes.get(
                    (parent, row[column]), (name, key)
                )
                yield name, key, "REMOVED", row[column], *root_causes[
                    name, referenced_key
                ]
                continue
            valid_keys[name].add(referenced_key)
            workplace = row.get("workplace_id")
            if workplace is not None and workplace not in valid_keys["facilities"]:
                yield name, key, "UNASSIGNED", workplace, name, key
