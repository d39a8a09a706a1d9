"""Row-by-row pure-Python reference model of the script load, used to validate the Spark jobs."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from datetime import date
from decimal import ROUND_HALF_UP, Context, Decimal

from tests.support.feed_model import (
    HEALTH_STATUSES,
    STORE_TABLE_BY_ITEM,
    FACILITY_SUBTYPES,
)


def _require(condition: object) -> None:
    if not condition:
        raise ValueError


def _text_parser(max_length: int):
    return lambda cell: _require(len(cell) <= max_length) or cell


def _label_parser(*labels: str):
    return lambda cell: _require(cell.lower() in labels) or cell.lower()


def _parse_int(cell: str) -> int:
    _require(re.fullmatch(r"[+-]?[0-9]+", cell) and -(2**31) <= int(cell) < 2**31)
    return int(cell)


def _decimal_parser(precision: int):
    def parse_decimal(cell: str) -> Decimal:
        _require(re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", cell))
        value = Decimal(cell).quantize(
            Decimal("0.001"), ROUND_HALF_UP, Context(prec=len(cell) + 4)
        )
        _require(abs(value) < 10 ** (precision - 3))
        return value

    return parse_decimal


def _parse_date(cell: str) -> date:
    _require(re.fullmatch(r"[1-9][0-9]{3}-[0-9]{2}-[0-9]{2}", cell))
    return date.fromisoformat(cell)


# (parser, required, default) for each column of each target table, with parent tables first.
_KEY_COLUMN_SPEC = (int, True, None)
_COLUMN_SPECS = {
    "facilities": {"kind": (_text_parser(255), True, None)},
    "houses": {
        "facility_id": _KEY_COLUMN_SPEC,
        "house_no": _KEY_COLUMN_SPEC,
        "capacity": (_parse_int, False, None),
    },
    "farms": {
        "facility_id": _KEY_COLUMN_SPEC,
        "animal_count": (_parse_int, True, "0"),
        "crop": (_text_parser(255), False, None),
    },
    "clinics": {"facility_id": _KEY_COLUMN_SPEC},
    "warehouses": {
        "facility_id": _KEY_COLUMN_SPEC,
        "water_l": (_decimal_parser(12), True, "0"),
    },
    "weapons": {
        "facility_id": _KEY_COLUMN_SPEC,
        "item_type": (_text_parser(100), False, None),
        "ammo": (_parse_int, True, "0"),
        "availability": (_label_parser("available", "unavailable"), True, "available"),
    },
    "foods": {
        "facility_id": _KEY_COLUMN_SPEC,
        "item_type": (_text_parser(100), False, None),
        "weight_kg": (_decimal_parser(10), True, None),
        "expires_on": (_parse_date, False, None),
    },
    "medicines": {
        "facility_id": _KEY_COLUMN_SPEC,
        "item_type": (_text_parser(255), False, None),
        "expires_on": (_parse_date, False, None),
    },
    "residents": {
        "age": (_parse_int, True, None),
        "health": (_label_parser(*HEALTH_STATUSES), True, "healthy"),
        "house_no": _KEY_COLUMN_SPEC,
    },
    "workers": {"resident_id": _KEY_COLUMN_SPEC, "facility_id": (int, False, None)},
}


def parse_row(row: dict, only_stated: bool = False) -> dict | None:
    """Parse the target table's columns with defaults applied, or return None for a malformed row."""
    values = {}
    try:
        for column, (parse, required, default) in _COLUMN_SPECS[row["target"]].items():
            if only_stated and row[column] is None:
                continue
            cell = default if row[column] is None else row[column]
            values[column] = None if cell in (None, "NULL") else parse(cell)
            _require(values[column] is not None or not required)
    except ValueError:
        return None
    return values


def _get_raw_key(row: dict) -> int | None:
    if row["target"] in ("residents", "workers"):
        return row["resident_id"]
    return row["item_id" if row["target"] in STORE_TABLE_BY_ITEM else "facility_id"]


class LoadModel:
    """Expected load result: per-row outcomes in `verdicts`, parsed new rows by key in `tables`."""

    def __init__(self, intake_rows: list[dict], stored: dict | None = None) -> None:
        stored = defaultdict(list, stored or {})
        self.stored = {
            table: {next(iter(r.values())) for r in stored[table]}
            for table in _COLUMN_SPECS
        }
        self.tables: dict[str, dict] = defaultdict(dict)
        self.capacity = {
            house["house_no"]: house["capacity"] for house in stored["houses"]
        }
        self.occupancy = Counter(
            resident["house_no"] for resident in stored["residents"]
        )
        self.verdicts = [
            (row["seq"], row["target"], None, "UNKNOWN_TARGET")
            for row in intake_rows
            if row["target"] not in _COLUMN_SPECS
        ]
        auto_increment_rows = []
        for target in _COLUMN_SPECS:
            rows = sorted(
                (r for r in intake_rows if r["target"] == target),
                key=lambda r: r["seq"],
            )
            seen_keys = set(self.stored[target])
            max_key = max([0, *seen_keys, *(_get_raw_key(r) or 0 for r in rows)])
            for row in rows:
                key, values = _get_raw_key(row), parse_row(row)
                reason = self._judge(target, key, values, seen_keys)
                if reason == "OK" and key is None:
                    key = max_key = max_key + 1
                    auto_increment_rows.append((target, key, values))
                elif reason == "OK":
                    self.tables[target][key] = values
                self.verdicts.append((row["seq"], target, key, reason))
        for target, key, values in auto_increment_rows:
            self.tables[target][key] = values

    def _judge(
        self, target: str, key: int | None, values: dict | None, seen_keys: set
    ) -> str:
        if values is None:
            return "BAD_ROW"
        if key is not None and key in seen_keys and target != "workers":
            return "DUPLICATE_KEY"
        seen_keys.add(key)
        parent = (
            "facilities"
            if target in (*FACILITY_SUBTYPES, "workers")
            else STORE_TABLE_BY_ITEM.get(target)
        )
        foreign_key = values.get("facility_id")
        if (
            foreign_key is not None
            and foreign_key not in self.tables[parent]
            and foreign_key not in self.stored[parent]
        ):
            return "NO_PARENT"
        house_no = values.get("house_no")
        if target == "houses":
            if house_no in self.capacity:
                return "DUPLICATE_HOUSE_NO"
            self.capacity[house_no] = values["capacity"]
        if target == "residents":
            if house_no not in self.capacity:
                return "HOUSE_NOT_FOUND"
            if self.capacity[house_no] is None:
                return "CAPACITY_NULL"
            if self.occupancy[house_no] >= self.capacity[house_no]:
                return "HOUSE_FULL"
            self.occupancy[house_no] += 1
        if target == "workers" and key not in self.stored["workers"]:
            if self.tables["residents"].get(key, {"age": 0})["age"] < 15:
                return "NOT_A_WORKER"
        return "OK"
