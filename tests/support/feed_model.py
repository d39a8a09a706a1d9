"""Sequential pure-Python reference model of the change rules, used to validate the Spark jobs."""

from __future__ import annotations

from collections import Counter, defaultdict, deque
from collections.abc import Iterable
from copy import copy
from decimal import Decimal
from itertools import count

import xxhash

HEALTH_STATUSES = ("healthy", "sick", "incapacitated")
FACILITY_SUBTYPES = ("houses", "farms", "clinics", "warehouses")
STORE_TABLE_BY_ITEM = {
    "weapons": "warehouses",
    "foods": "warehouses",
    "medicines": "clinics",
}
_DETAIL_COLUMNS = {
    "weapons": ("item_type", "ammo", "availability"),
    "foods": ("item_type", "weight_kg", "expires_on"),
    "medicines": ("item_type", "expires_on"),
}
_ALL_DETAIL_COLUMNS = frozenset(("item_type", "ammo", "availability", "weight_kg"))


def lower(text: str | None) -> str | None:
    return text and text.lower()


def get_distinct_requests(
    tables: dict, targets: Iterable[str] | None = None, *ops: str
) -> list[dict]:
    """Return requests deduplicated and sorted by seq, optionally filtered by target and op."""
    requests_by_seq = {request["seq"]: request for request in tables["change_requests"]}
    return [
        request
        for _, request in sorted(requests_by_seq.items())
        if (targets is None or request["target"] in targets)
        and (not ops or request["op"] in ops)
    ]


def sample_open_clinic(
    seq: int, clinic_ids: list[int], open_clinics: Iterable[int]
) -> int:
    """Deterministically sample clinics for `seq` until one is open, using Spark's chained xxHash."""
    for attempt in count():
        seed = xxhash.xxh64_intdigest(attempt.to_bytes(4, "little"), 42)
        digest = xxhash.xxh64_digest(seq.to_bytes(8, "little", signed=True), seed)
        clinic_id = clinic_ids[
            int.from_bytes(digest, "big", signed=True) % len(clinic_ids)
        ]
        if clinic_id in open_clinics:
            return clinic_id


class Settlement:
    """In-memory model of the settlement tables.

    Each table maps its primary key to the remaining columns. In child tables, the foreign key
    is the last column.
    """

    def __init__(
        self, tables: dict, validated_columns: frozenset = _ALL_DETAIL_COLUMNS
    ) -> None:
        self.checked = validated_columns
        self.rows = {
            table_name: {
                key: tuple(values) for key, *values in (row.values() for row in rows)
            }
            for table_name, rows in tables.items()
            if table_name not in ("intake_rows", "change_requests")
        }
        self.children = {
            table_name: Counter(row[-1] for row in self.rows[table_name].values())
            for table_name in (*STORE_TABLE_BY_ITEM, "residents", "workers")
        }
        self.numbers = {
            house_no: key for key, (house_no, _) in self.rows["houses"].items()
        }
        self.effects = Counter()
        self.roster = sorted(self.rows["clinics"])
        self.patients = deque(
            c for c in self.roster for _ in range(*self.rows["clinics"][c])
        )

    def table(self, table_name: str) -> list[tuple]:
        return [(key, *row) for key, row in self.rows[table_name].items()]

    def patient_counts(self) -> list[tuple]:
        counts = Counter(self.patients)
        return [(clinic_id, counts[clinic_id]) for clinic_id in self.rows["clinics"]]

    def food_kg(self) -> Counter:
        totals = Counter({key: Decimal(0) for key in self.rows["warehouses"]})
        for _, weight, _, warehouse_id in self.rows["foods"].values():
            totals[warehouse_id] += weight
        return totals

    def put(self, table_name: str, key: int, row: tuple | None) -> str:
        old_row = self.rows[table_name].pop(key, None)
        if old_row is not None:
            self.children[table_name][old_row[-1]] -= 1
        if row is not None:
            self.rows[table_name][key] = row
            self.children[table_name][row[-1]] += 1
        return "OK"

    def housing(self, house_no: int | None, extra_residents: int = 0) -> str:
        if house_no not in self.numbers:
            return "HOUSE_NOT_FOUND"
        capacity = self.rows["houses"][self.numbers[house_no]][1]
        if capacity is None:
            return "CAPACITY_NULL"
        return (
            "HOUSE_FULL"
            if self.children["residents"][house_no] + extra_residents >= capacity
            else "OK"
        )

    def apply(self, request: dict) -> str:
        if request["target"] in STORE_TABLE_BY_ITEM:
            return self._supplies(request)
        if request["target"] in ("residents", "workers", "houses", "facilities"):
            return getattr(self, f"_{request['target']}")(request)
        return "UNKNOWN_TARGET"

    def run(self, requests: Iterable[dict]) -> Settlement:
        for request in requests:
            self.apply(request)
        return self

    def run_statements(self, requests: Iterable[dict]) -> list[tuple]:
        """Apply each statement atomically and return one result per statement.

        Committed rows get new sequence numbers, which seed the clinic sampling.
        """
        statements = defaultdict(list)
        results = []
        committed_count = 0
        for request in requests:
            statements[request["statement_id"]].append(request)
        for statement_id, rows in statements.items():
            self.effects = Counter()
            snapshot = self._snapshot() if len(rows) > 1 else {}
            resequenced = enumerate(rows, committed_count)
            outcomes = (
                (self.apply({**row, "seq": seq}), row["seq"])
                for seq, row in resequenced
            )
            outcome = next((o for o in outcomes if o[0] != "OK"), ("OK", None))
            if outcome[0] == "OK":
                committed_count += len(rows)
            else:
                vars(self).update(snapshot)
            side_effects = self.effects["enrolled"], self.effects["admitted"]
            results.append((statement_id, len(rows), *outcome, *side_effects))
        return results

    def _snapshot(self) -> dict:
        state = {attr: copy(value) for attr, value in vars(self).items()}
        for attr in ("rows", "children"):
            state[attr] = {table: copy(value) for table, value in state[attr].items()}
        return state

    def _supplies(self, request: dict) -> str:
        target = request["target"]
        op = request["op"]
        item_id = request["item_id"]
        store_id = request["facility_id"]
        violations = {
            "item_type": len(request["item_type"] or "")
            > (255 if target == "medicines" else 100),
            "ammo": request["ammo"] is None,
            "availability": lower(request["availability"])
            not in ("available", "unavailable"),
            "weight_kg": request["weight_kg"] is None,
        }
        has_violations = any(
            violations[col] for col in _DETAIL_COLUMNS[target] if col in self.checked
        )
        if op not in ("insert", "move", "amend", "delete") or item_id is None:
            return "BAD_ROW"
        if (
            op in ("insert", "amend")
            and has_violations
            or op in ("insert", "move")
            and store_id is None
        ):
            return "BAD_ROW"
        old_row = self.rows[target].get(item_id)
        if (op == "insert") == (old_row is not None):
            return "DUPLICATE_KEY" if op == "insert" else "NOT_FOUND"
        if (
            op in ("insert", "move")
            and store_id not in self.rows[STORE_TABLE_BY_ITEM[target]]
        ):
            return "NO_PARENT"
        if op == "delete":
            return self.put(target, item_id, None)
        details = (
            old_row[:-1]
            if op == "move"
            else [request[col] for col in _DETAIL_COLUMNS[target]]
        )
        return self.put(
            target, item_id, (*details, old_row[-1] if op == "amend" else store_id)
        )

    def _residents(self, request: dict) -> str:
        op = request["op"]
        resident_id = request["resident_id"]
        health = (
            lower(request["health"])
            if lower(request["health"]) in HEALTH_STATUSES
            else None
        )
        values = (request["age"], health, request["house_no"])
        fields_by_op = {
            "insert": [0, 1, 2],
            "set_age": [0],
            "set_health": [1],
            "move": [2],
            "delete": [],
        }
        if (
            op not in fields_by_op
            or resident_id is None
            or any(values[i] is None for i in fields_by_op[op])
        ):
            return "BAD_ROW"
        if (op == "insert") == (resident_id in self.rows["residents"]):
            return "DUPLICATE_KEY" if op == "insert" else "RESIDENT_NOT_FOUND"
        if op == "delete":
            self.put("workers", resident_id, None)
            return self.put("residents", resident_id, None)
        old_row = self.rows["residents"].get(resident_id, (0, "healthy", None))
        new_row = tuple(
            values[i] if i in fields_by_op[op] else old_row[i] for i in range(3)
        )
        if new_row[2] != old_row[2] and self.housing(new_row[2]) != "OK":
            return self.housing(new_row[2])
        if old_row[0] < 15 <= new_row[0] and resident_id not in self.rows["workers"]:
            self.put("workers", resident_id, (None,))
            self.effects["enrolled"] += 1
        if {lower(old_row[1]), lower(new_row[1])} == {"healthy", "sick"}:
            if new_row[1] == "sick" and self.rows["clinics"]:
                self.patients.append(
                    sample_open_clinic(
                        request["seq"], self.roster, self.rows["clinics"]
                    )
                )
                self.effects["admitted"] += 1
            elif new_row[1] == "healthy" and self.patients:
                self.patients.popleft()
        return self.put("residents", resident_id, new_row)

    def _workers(self, request: dict) -> str:
        op = request["op"]
        resident_id = request["resident_id"]
        facility_id = request["facility_id"]
        if op not in ("insert", "assign", "delete") or resident_id is None:
            return "BAD_ROW"
        if (op == "insert") == (resident_id in self.rows["workers"]):
            return "DUPLICATE_KEY" if op == "insert" else "NOT_FOUND"
        if op == "delete":
            return self.put("workers", resident_id, None)
        if op == "insert" and resident_id not in self.rows["residents"]:
            return "NO_PARENT"
        if facility_id is not None and facility_id not in self.rows["facilities"]:
            return "NO_PARENT"
        return self.put("workers", resident_id, (facility_id,))

    def _houses(self, request: dict) -> str:
        facility_id = request["facility_id"]
        new_house_no = request["house_no"]
        if request["op"] not in ("set_capacity", "renumber") or facility_id is None:
            return "BAD_ROW"
        if facility_id not in self.rows["houses"]:
            return "NOT_FOUND"
        house_no, capacity = self.rows["houses"][facility_id]
        if request["op"] == "set_capacity":
            self.rows["houses"][facility_id] = (house_no, request["capacity"])
        elif new_house_no is None:
            return "NULL_KEY"
        elif new_house_no != house_no:
            if self.children["residents"][house_no]:
                return "HAS_CHILDREN"
            if new_house_no in self.numbers:
                return "KEY_TAKEN"
            self.numbers[new_house_no] = self.numbers.pop(house_no)
            self.rows["houses"][facility_id] = (new_house_no, capacity)
        return "OK"

    def _facilities(self, request: dict) -> str:
        key = request["facility_id"]
        new_key = request["new_facility_id"]
        if request["op"] not in ("delete", "rekey") or key is None:
            return "BAD_ROW"
        if key not in self.rows["facilities"]:
            return "NOT_FOUND"
        if request["op"] == "delete":
            return self._delete_facility(key)
        if new_key is None:
            return "NULL_KEY"
        if new_key != key:
            if self.children["workers"][key] or any(
                key in self.rows[s] for s in FACILITY_SUBTYPES
            ):
                return "HAS_CHILDREN"
            if new_key in self.rows["facilities"]:
                return "KEY_TAKEN"
            self.rows["facilities"][new_key] = self.rows["facilities"].pop(key)
        return "OK"

    def _delete_facility(self, key: int) -> str:
        house_no, _ = self.rows["houses"].get(key, (None, None))
        has_stock = any(
            key in self.rows[s] and self.children[c][key]
            for c, s in STORE_TABLE_BY_ITEM.items()
        )
        if has_stock or self.children["residents"][house_no]:
            return "RESTRICTED"
        self.numbers.pop(house_no, None)
        self.patients = deque(
            clinic_id for clinic_id in self.patients if clinic_id != key
        )
        for table_name in ("facilities", *FACILITY_SUBTYPES):
            self.rows[table_name].pop(key, None)
        for worker_id in [
            w for w, row in self.rows["workers"].items() if row == (key,)
        ]:
            self.put("workers", worker_id, (None,))
        return "OK"


def health_events(tables: dict, arrivals: bool) -> list[tuple[int, int, str]]:
    """Return (seq, resident_id, cause) for each event that affects the patient count."""
    health_by_resident = {
        row["resident_id"]: lower(row["health"]) for row in tables["residents"]
    }
    causes = {("healthy", "sick"): "FELL_SICK", ("sick", "healthy"): "RECOVERED"}
    events = []
    for request in get_distinct_requests(tables, ["residents"]):
        resident_id = request["resident_id"]
        status = lower(request["health"])
        if request["op"] == "insert" and status == "sick" and arrivals:
            events.append((request["seq"], resident_id, "ARRIVED_SICK"))
        elif (
            request["op"] == "set_health"
            and resident_id in health_by_resident
            and status in HEALTH_STATUSES
        ):
            if (health_by_resident[resident_id], status) in causes:
                events.append(
                    (
                        request["seq"],
                        resident_id,
                        causes[health_by_resident[resident_id], status],
                    )
                )
            health_by_resident[resident_id] = status
    return events


def check_ledger(tables: dict, events: list[tuple], ledger: list) -> dict[int, int]:
    """Assert that `ledger` is consistent with `events`; return each clinic's final patient count."""
    patient_counts = {
        c["facility_id"]: max(c["patient_count"], 0) for c in tables["clinics"]
    }
    total = sum(patient_counts.values())
    for (seq, _, cause), row in zip(
        events, sorted(ledger, key=lambda row: row.seq), strict=True
    ):
        delta = -(total > 0) if cause == "RECOVERED" else int(bool(patient_counts))
        total += delta
        assert (row.seq, row.delta, row.patients_after) == (seq, delta, total)
        assert (row.clinic_id is None) == (delta == 0)
        if delta:
            patient_counts[row.clinic_id] += delta
            assert patient_counts[row.clinic_id] >= 0
    return patient_counts
