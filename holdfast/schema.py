"""Settlement table schemas, constraints and aggregates, from which every job derives its checks."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from typing import Literal

from pyspark.sql import DataFrame

Tables = Mapping[str, DataFrame]

WORKING_AGE = 15
HEALTHY, SICK, INCAPACITATED = HEALTH_LABELS = ("healthy", "sick", "incapacitated")
AVAILABLE, UNAVAILABLE = AVAILABILITY_LABELS = ("available", "unavailable")
KILOGRAMS_TYPE = "decimal(20,3)"


@dataclass(frozen=True)
class Field:
    """A column definition and its constraints."""

    name: str
    type: str
    required: bool = False
    default: str | None = None
    max_length: int | None = None
    labels: tuple[str, ...] = ()
    feed_name: str | None = None

    @property
    def cell(self) -> str:
        """This field's source column name in the load script and the change feed."""
        return self.feed_name or self.name


@dataclass(frozen=True, eq=False)
class Table:
    """The definition of a stored table. The first field is its primary key.

    `operations` maps each supported change feed operation to the columns that it sets.
    """

    name: str
    fields: tuple[Field, ...]
    auto_key: bool = False
    operations: Mapping[str, tuple[str, ...]] = field(default_factory=dict)

    @property
    def key(self) -> str:
        return self.fields[0].name

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.fields]

    def ops_setting(self, column: str) -> list[str]:
        """Return the operations that set `column`. Only an insert sets the primary key."""
        if column == self.key:
            return ["insert"]
        return [op for op, columns in self.operations.items() if column in columns]

    def only(self, *columns: str) -> Table:
        """Return a copy with only the key and `columns`; the rest are not kept or validated."""
        return replace(
            self,
            fields=tuple(f for f in self.fields if f.name in (self.key, *columns)),
            operations={
                op: tuple(c for c in op_columns if c in columns)
                for op, op_columns in self.operations.items()
            },
        )

    def unchecked(self, *columns: str) -> Table:
        """Return a copy without constraints on `columns`, so their values are accepted as is."""
        return replace(
            self,
            fields=tuple(
                Field(f.name, f.type, feed_name=f.feed_name) if f.name in columns else f
                for f in self.fields
            ),
        )


def _make_subtype_table(
    name: str, *fields: Field, **operations: tuple[str, ...]
) -> Table:
    return Table(
        name,
        (Field("facility_id", "bigint", required=True), *fields),
        False,
        operations,
    )


def _make_supply_table(
    name: str, key: str, detail_fields: tuple[Field, ...], store_key: str
) -> Table:
    detail_columns = tuple(f.name for f in detail_fields)
    return Table(
        name,
        (
            Field(key, "bigint", feed_name="item_id"),
            *detail_fields,
            Field(store_key, "bigint", required=True, feed_name="facility_id"),
        ),
        auto_key=True,
        operations={
            "insert": (*detail_columns, store_key),
            "move": (store_key,),
            "amend": detail_columns,
            "delete": (),
        },
    )


FACILITIES = Table(
    "facilities",
    (
        Field("facility_id", "bigint"),
        Field("kind", "string", required=True, max_length=255),
    ),
    auto_key=True,
    operations={"rekey": (), "delete": ()},
)
HOUSES = _make_subtype_table(
    "houses",
    Field("house_no", "bigint", required=True),
    Field("capacity", "int"),
    set_capacity=("capacity",),
    renumber=("house_no",),
)
FARMS = _make_subtype_table(
    "farms",
    Field("animal_count", "int", required=True, default="0"),
    Field("crop", "string", max_length=255),
)
CLINICS = _make_subtype_table(
    "clinics", Field("patient_count", "int", required=True, default="0")
)
WAREHOUSES = _make_subtype_table(
    "warehouses", Field("water_l", "decimal(12,3)", required=True, default="0.000")
)
WEAPONS = _make_supply_table(
    "weapons",
    "weapon_id",
    (
        Field("weapon_type", "string", max_length=100, feed_name="item_type"),
        Field("ammo", "int", required=True, default="0"),
        Field(
            "availability",
            "string",
            required=True,
            default=AVAILABLE,
            labels=AVAILABILITY_LABELS,
        ),
    ),
    "warehouse_id",
)
FOODS = _make_supply_table(
    "foods",
    "food_id",
    (
        Field("food_type", "string", max_length=100, feed_name="item_type"),
        Field("weight_kg", "decimal(10,3)", required=True),
        Field("expires_on", "date"),
    ),
    "warehouse_id",
)
MEDICINES = _make_supply_table(
    "medicines",
    "medicine_id",
    (
        Field("purpose", "string", max_length=255, feed_name="item_type"),
        Field("expires_on", "date"),
    ),
    "clinic_id",
)
RESIDENTS = Table(
    "residents",
    (
        Field("resident_id", "bigint"),
        Field("age", "int", required=True),
        Field("health", "string", required=True, default=HEALTHY, labels=HEALTH_LABELS),
        Field("house_no", "bigint", required=True),
    ),
    auto_key=True,
    operations={
        "insert": ("age", "health", "house_no"),
        "move": ("house_no",),
        "set_age": ("age",),
        "set_health": ("health",),
        "delete": (),
    },
)
WORKERS = Table(
    "workers",
    (
        Field("resident_id", "bigint", required=True),
        Field("workplace_id", "bigint", feed_name="facility_id"),
    ),
    operations={"insert": ("workplace_id",), "assign": ("workplace_id",), "delete": ()},
)

SUBTYPES = (HOUSES, FARMS, CLINICS, WAREHOUSES)
SUPPLIES = (WEAPONS, FOODS, MEDICINES)
TABLES = (FACILITIES, *SUBTYPES, *SUPPLIES, RESIDENTS, WORKERS)


@dataclass(frozen=True)
class ForeignKey:
    """A foreign key from `child.column` to `parent.parent_column`, with its ON DELETE action."""

    child: str
    column: str
    parent: str
    parent_column: str
    on_delete: Literal["cascade", "restrict", "set_null"]


FOREIGN_KEYS = (
    ForeignKey("houses", "facility_id", "facilities", "facility_id", "cascade"),
    ForeignKey("farms", "facility_id", "facilities", "facility_id", "cascade"),
    ForeignKey("clinics", "facility_id", "facilities", "facility_id", "cascade"),
    ForeignKey("warehouses", "facility_id", "facilities", "facility_id", "cascade"),
    ForeignKey("weapons", "warehouse_id", "warehouses", "facility_id", "restrict"),
    ForeignKey("foods", "warehouse_id", "warehouses", "facility_id", "restrict"),
    ForeignKey("medicines", "clinic_id", "clinics", "facility_id", "restrict"),
    ForeignKey("residents", "house_no", "houses", "house_no", "restrict"),
    ForeignKey("workers", "resident_id", "residents", "resident_id", "cascade"),
    ForeignKey("workers", "workplace_id", "facilities", "facility_id", "set_null"),
)
# The foreign key through which supplies, residents and workers each reference a site.
SITE_FOREIGN_KEYS = {fk.child: fk for fk in FOREIGN_KEYS if fk.on_delete != "cascade"}


@dataclass(frozen=True)
class Total:
    """An aggregate column on `parent`: a count of its `child` rows, or the sum of `summed`."""

    name: str
    parent: str
    parent_column: str
    child: str
    child_column: str
    summed: str | None = None

    @property
    def type(self) -> str:
        return KILOGRAMS_TYPE if self.summed else "bigint"


RESIDENT_COUNT = Total("resident_count", "houses", "house_no", "residents", "house_no")
FARM_WORKER_COUNT = Total(
    "worker_count", "farms", "facility_id", "workers", "workplace_id"
)
CLINIC_WORKER_COUNT = Total(
    "worker_count", "clinics", "facility_id", "workers", "workplace_id"
)
WEAPON_COUNT = Total(
    "weapon_count", "warehouses", "facility_id", "weapons", "warehouse_id"
)
FOOD_KG = Total(
    "food_kg", "warehouses", "facility_id", "foods", "warehouse_id", "weight_kg"
)
MEDICINE_COUNT = Total(
    "medicine_count", "clinics", "facility_id", "medicines", "clinic_id"
)

STOCK_TOTALS = (WEAPON_COUNT, FOOD_KG, MEDICINE_COUNT)
TOTALS = (
    RESIDENT_COUNT,
    FARM_WORKER_COUNT,
    CLINIC_WORKER_COUNT,
    MEDICINE_COUNT,
    WEAPON_COUNT,
    FOOD_KG,
)

# Load script schema: one record per statement row, with hand-entered values as raw strings.
INTAKE_COLUMNS = {
    "seq": "bigint",
    "statement_id": "bigint",
    "target": "string",
    "facility_id": "bigint",
    "resident_id": "bigint",
    "item_id": "bigint",
    "house_no": "bigint",
    "kind": "string",
    "capacity": "string",
    "animal_count": "string",
    "crop": "string",
    "water_l": "string",
    "age": "string",
    "health": "string",
    "item_type": "string",
    "ammo": "string",
    "availability": "string",
    "weight_kg": "string",
    "expires_on": "string",
}

# Change feed schema: requests apply in `seq` order, and rows with the same `seq` are duplicates.
REQUEST_COLUMNS = {
    "seq": "bigint",
    "statement_id": "bigint",
    "issued_at": "timestamp_ntz",
    "target": "string",
    "op": "string",
    "facility_id": "bigint",
    "resident_id": "bigint",
    "item_id": "bigint",
    "house_no": "bigint",
    "new_facility_id": "bigint",
    "capacity": "int",
    "age": "int",
    "health": "string",
    "item_type": "string",
    "ammo": "int",
    "availability": "string",
    "weight_kg": "decimal(10,3)",
    "expires_on": "date",
}

DECLARED_COLUMNS = {
    **{table.name: {f.name: f.type for f in table.fields} for table in TABLES},
    "intake_rows": INTAKE_COLUMNS,
    "change_requests": REQUEST_COLUMNS,
}


def to_ddl(columns: Mapping[str, str]) -> str:
    """Format column names and types as a DDL schema string."""
    return ", ".join(f"{name} {sql_type}" for name, sql_type in columns.items())


def table_named(name: str) -> Table:
    """Look up a table definition by name."""
    return {table.name: table for table in TABLES}[name]


def keys_from(table: Table) -> list[ForeignKey]:
    """Return the foreign keys from `table` to its parent tables."""
    return [fk for fk in FOREIGN_KEYS if fk.child == table.name]


def get_foreign_keys_to(table: Table, on_delete: str | None = None) -> list[ForeignKey]:
    """Return the foreign keys that reference `table`, optionally filtered by ON DELETE action."""
    return [
        fk
        for fk in FOREIGN_KEYS
        if fk.parent == table.name and on_delete in (None, fk.on_delete)
    ]


def get_store_foreign_key(supply_table: Table) -> ForeignKey:
    """Return the foreign key from a supply table to the warehouses or clinics storing its items."""
    (fk,) = keys_from(supply_table)
    return fk
