"""Generate a small, dense synthetic dataset that exercises every rule and their interactions.

Keys are sampled from narrow ranges that include zero and negative numbers, with one hot key taking
a third of the samples. Any value may be null, malformed or a dangling reference.
"""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from holdfast.schema import INTAKE_COLUMNS, REQUEST_COLUMNS, TABLES

# Synthetic strings chosen to cover edge cases.
TEXTS = [
    *["rice", "Rice", "rice ", "", "NULL", "null"],
    *["it's", "a\\", "\\n", "x'),\n(1, 'y", "a;\n-- b's", "'", "\r\n"],
    *["caf\u00e9", "cafe\u0301", "/* (", "\N{EAR OF MAIZE}" * 100, None],
]
_LONG_TEXTS = ["x" * 101, "é" * 255, "y" * 256]
_HEALTH_LABELS = [
    "healthy",
    "healthy",
    "sick",
    "sick",
    "incapacitated",
    "SICK",
    "Healthy",
]
_AVAILABILITY_LABELS = ["available", "unavailable", "Available"]
_BAD_LABELS = [" sick", "", "síck", "NULL", None]
_BAD_NUMBERS = [
    *[
        "NULL",
        "null",
        "",
        " 4",
        "4\n",
        "1e2",
        "4.",
        ".5",
        "\N{ARABIC-INDIC DIGIT FOUR}",
    ],
    *["2147483648", "9" * 50, None],
]
_DECIMALS = (
    "0 +9.5 -0.7505 007.2504999 9999999.9994 9999999.9995 999999999.9995".split()
)
_DATES = [
    "2026-03-01",
    "2024-02-29",
    "1000-01-01",
    "0999-12-31",
    "2027-02-29",
    "2026-3-1",
    "2026",
]
_TARGET_WEIGHTS = {
    "residents": 12,
    "workers": 5,
    "weapons": 3,
    "foods": 4,
    "medicines": 3,
    "houses": 4,
    "facilities": 4,
    "farms": 0.1,
    "Foods": 0.1,
}


class _RandomValueGenerator(random.Random):
    def key(self, upper_bound: int, null_rate: float = 0.03) -> int | None:
        if self.random() < null_rate:
            return None
        return 1 if self.random() < 1 / 3 else self.randrange(-2, upper_bound)

    def some(self, upper_bound: int, fraction: float) -> list[int]:
        return [
            key
            for key in range(-2, upper_bound)
            if key == 1 or self.random() < fraction
        ]

    def mostly(self, common_values: list, edge_cases: list):
        return self.choice(edge_cases if self.random() < 0.08 else common_values)

    def weight(self) -> Decimal:
        return Decimal(self.choice([0, 1500, self.randrange(-2000, 90000)])).scaleb(-3)

    def day(self) -> date | None:
        return self.choice([None, date(2026, 1, 1) + timedelta(self.randrange(-2, 4))])

    def capacity(self) -> int | None:
        return self.mostly([1, 2, 3, 4, 25], [None, 0, -1, 2**31 - 1])


def _stored(
    rng: _RandomValueGenerator, num_facilities: int, num_residents: int, num_items: int
) -> dict[str, list]:
    house_ids = rng.some(num_facilities, 0.4)
    house_numbers = [
        1,
        *rng.sample(
            [n for n in range(-2, num_facilities * 2 // 3) if n != 1],
            len(house_ids) - 1,
        ),
    ]
    return {
        "facilities": [
            (f, rng.choice(TEXTS[:6])) for f in rng.some(num_facilities, 0.85)
        ],
        "houses": [
            (f, n, num_residents // 3 if n == 1 else rng.capacity())
            for f, n in zip(house_ids, house_numbers)
        ],
        "farms": [
            (f, rng.randrange(-1, 9), rng.choice(TEXTS))
            for f in rng.some(num_facilities, 0.15)
        ],
        "clinics": [
            (f, rng.choice([-3, 0, 0, 0, 2])) for f in rng.some(num_facilities, 0.25)
        ],
        "warehouses": [(f, rng.weight()) for f in rng.some(num_facilities, 0.3)],
        "weapons": [
            (
                i,
                rng.choice(TEXTS),
                rng.randrange(-1, 9),
                rng.choice(_AVAILABILITY_LABELS),
                rng.key(num_facilities, 0),
            )
            for i in rng.some(num_items, 0.6)
        ],
        "foods": [
            (i, rng.choice(TEXTS), rng.weight(), rng.day(), rng.key(num_facilities, 0))
            for i in rng.some(num_items, 0.6)
        ],
        "medicines": [
            (i, rng.choice(TEXTS), rng.day(), rng.key(num_facilities, 0))
            for i in rng.some(num_items, 0.6)
        ],
        "residents": [
            (
                r,
                rng.randrange(12, 18),
                rng.choice(_HEALTH_LABELS),
                rng.key(num_facilities // 2, 0),
            )
            for r in rng.some(num_residents, 0.5)
        ],
        "workers": [
            (r, rng.key(num_facilities, 0.2)) for r in rng.some(num_residents, 0.4)
        ],
    }


def _generate_requests(
    rng: _RandomValueGenerator,
    num_rows: int,
    num_facilities: int,
    num_residents: int,
    num_items: int,
) -> list[dict]:
    operations = {table.name: list(table.operations) for table in TABLES}
    operations["residents"] += ["insert", "move", "move", "set_health"]
    rows, seq = [], -50
    for row_index in range(num_rows):
        seq += rng.choice([1, 1, 7, 2**33])
        (target,) = rng.choices(list(_TARGET_WEIGHTS), list(_TARGET_WEIGHTS.values()))
        values = (
            seq,
            (row_index + rng.randrange(30)) // 25,
            rng.mostly(
                [datetime(2026, 1, 1) + timedelta(hours=rng.randrange(2000))], [None]
            ),
            target,
            rng.mostly(
                operations.get(target) or ["insert"], ["insert", "Delete", "move"]
            ),
            rng.key(num_facilities),
            rng.key(num_residents),
            rng.key(num_items),
            rng.key(num_facilities * 2 // 3),
            rng.key(num_facilities + 5),
            rng.capacity(),
            rng.mostly([13, 14, 15, 16], [None, -1]),
            rng.mostly(_HEALTH_LABELS, _BAD_LABELS),
            rng.mostly(TEXTS, _LONG_TEXTS),
            rng.mostly([0, 6, -1], [None]),
            rng.mostly(_AVAILABILITY_LABELS, _BAD_LABELS),
            rng.mostly([rng.weight()], [None]),
            rng.day(),
        )
        rows.append(dict(zip(REQUEST_COLUMNS, values, strict=True)))
    rows += rng.choices(rows, k=num_rows // 10)
    rng.shuffle(rows)
    return rows


def _generate_script(
    rng: _RandomValueGenerator,
    num_rows: int,
    num_facilities: int,
    num_residents: int,
    num_items: int,
) -> list[dict]:
    targets = [table.name for table in TABLES] + ["residents", "facilities"]
    rows = []
    for seq in rng.sample(range(-100, 100 * num_rows), num_rows):
        values = (
            seq,
            seq // 500,
            rng.mostly(targets, [*targets, "Houses"]),
            rng.key(num_facilities // 2, 0.1),
            rng.key(num_residents, 0.3),
            rng.key(num_items, 0.6),
            rng.key(num_facilities // 3),
            rng.mostly(TEXTS[:4], [*_LONG_TEXTS, "NULL", None]),
            rng.mostly(["2", "+3", "009", "30", None, "0"], _BAD_NUMBERS),
            rng.mostly(["7", "-2147483648", None], _BAD_NUMBERS),
            rng.mostly(TEXTS, _LONG_TEXTS),
            rng.mostly([*_DECIMALS, None], _BAD_NUMBERS),
            rng.mostly(["14", "15", "+40", "-3"], _BAD_NUMBERS),
            rng.mostly([*_HEALTH_LABELS, None], _BAD_LABELS),
            rng.mostly(TEXTS, _LONG_TEXTS),
            rng.mostly(["6", "0" * 40 + "1", None], _BAD_NUMBERS),
            rng.mostly([*_AVAILABILITY_LABELS, None], _BAD_LABELS),
            rng.mostly(_DECIMALS, _BAD_NUMBERS),
            rng.mostly([*_DATES[:3], "NULL", None], _DATES),
        )
        rows.append(dict(zip(INTAKE_COLUMNS, values, strict=True)))
    return rows


def generate_settlement(seed: int, rows: int = 1500) -> dict[str, list]:
    """Generate all twelve tables, with about `rows` rows each in the change feed and load script."""
    rng = _RandomValueGenerator(seed)
    sizes = (60, 90, 40)
    return {
        **_stored(rng, *sizes),
        "change_requests": _generate_requests(rng, rows, *sizes),
        "intake_rows": _generate_script(rng, rows, *sizes),
    }
