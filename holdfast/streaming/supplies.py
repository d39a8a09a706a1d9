"""Streaming jobs that maintain stock totals and daily delivery aggregates.

Each public function processes all available feed data and returns the result. Calling it again
with the same `state_dir` resumes from the last committed batch.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.functions.verdicts import filter_accepted
from holdfast.operators.merge import validate_changes, build_upserts
from holdfast.operators.retraction import invert_images
from holdfast.operators.supplies import narrow_child_table
from holdfast.operators.totals import (
    apply_deltas,
    net_change,
    get_totals_by_facility,
    with_totals,
)
from holdfast.schema import KILOGRAMS_TYPE, STOCK_TOTALS, Tables, Total
from holdfast.session import run_concurrently
from holdfast.sources.feed import create_empty_feed, get_table_requests
from holdfast.sources.scratch import materialize
from holdfast.sources.tables import TableFolder
from holdfast.streaming.redo import with_replay, scope_by_columns
from holdfast.streaming.runner import StreamJob, run_stream

_IS_SUPPLY = "target IN ('weapons', 'foods', 'medicines')"
_DELIVERY_GROUP_KEYS = ("facility_id", "issued_on")
_DELIVERY_METRIC_TYPES = {
    "weapon_items": "bigint",
    "food_items": "bigint",
    "medicine_items": "bigint",
    "food_kg": KILOGRAMS_TYPE,
}


def _item_table_name(total: Total) -> str:
    """Return the name of the state table holding the item columns that `total` depends on."""
    return f"counted_{total.child}"


def _images(total: Total) -> str:
    """Return the name of the log of accepted change images for the items in `total`."""
    return f"{total.child}_images"


def _init_stock(db: Tables) -> Tables:
    items = {
        _item_table_name(t): db[t.child].select(*narrow_child_table(t).columns)
        for t in STOCK_TOTALS
    }
    totals = get_totals_by_facility(with_totals(db, STOCK_TOTALS), STOCK_TOTALS)
    return {**items, "stock_totals": totals}


def _apply_stock(tables: Tables, batch: DataFrame) -> Tables:
    def validate_requests(total: Total) -> DataFrame:
        item_spec = narrow_child_table(total)
        current_tables = {
            total.child: tables[_item_table_name(total)],
            total.parent: tables[total.parent],
        }
        return materialize(
            validate_changes(
                current_tables, item_spec, get_table_requests(batch, item_spec)
            )
        )

    validation_tasks = {
        _images(total): partial(validate_requests, total) for total in STOCK_TOTALS
    }
    images = run_concurrently(batch.sparkSession, validation_tasks)
    return {
        name: filter_accepted(df) for name, df in images.items()
    } | _update_stock_tables(tables, images)


def _undo_stock(tables: Tables, void: Tables) -> Tables:
    images = {
        _images(t): invert_images(void[_images(t)], narrow_child_table(t))
        for t in STOCK_TOTALS
    }
    return _update_stock_tables(tables, images)


def _update_stock_tables(tables: Tables, images: Tables) -> dict[str, DataFrame]:
    deltas = [net_change(images[_images(total)], total) for total in STOCK_TOTALS]
    return {
        **{
            _item_table_name(t): build_upserts(
                images[_images(t)], narrow_child_table(t)
            )
            for t in STOCK_TOTALS
        },
        "stock_totals": apply_deltas(tables["stock_totals"], "facility_id", *deltas),
    }


STOCK = with_replay(
    StreamJob(
        wanted=_IS_SUPPLY,
        opening=_init_stock,
        apply=_apply_stock,
        logs=tuple(map(_images, STOCK_TOTALS)),
        keys={
            "stock_totals": ("facility_id",),
            **{
                _item_table_name(total): (narrow_child_table(total).key,)
                for total in STOCK_TOTALS
            },
        },
    ),
    reach=scope_by_columns("target", "item_id"),
    undo=_undo_stock,
)


def stream_supply_totals(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain stock totals per facility as supplies are delivered, moved, corrected and consumed.

    A late request replays only the subsequent requests for the same item.
    """
    return run_stream(spark, STOCK, data_dir, state_dir, files_per_batch)[
        "stock_totals"
    ]


def _sum_by_facility_and_day(metrics: DataFrame) -> DataFrame:
    sums = (
        F.sum(name).cast(data_type).alias(name)
        for name, data_type in _DELIVERY_METRIC_TYPES.items()
    )
    return metrics.groupBy(*_DELIVERY_GROUP_KEYS).agg(*sums)


def _aggregate_deliveries(requests: DataFrame) -> DataFrame:
    return _sum_by_facility_and_day(
        requests.selectExpr(
            "facility_id",
            "date(issued_at) AS issued_on",
            "int(target = 'weapons') AS weapon_items",
            "int(target = 'foods') AS food_items",
            "int(target = 'medicines') AS medicine_items",
            "IF(target = 'foods', coalesce(weight_kg, 0), 0) AS food_kg",
        )
    )


def _init_deliveries(db: TableFolder) -> Tables:
    return {"daily_deliveries": _aggregate_deliveries(create_empty_feed(db.spark))}


def _apply_deliveries(tables: Tables, batch: DataFrame) -> Tables:
    batch_totals = materialize(_aggregate_deliveries(batch))
    existing_totals = tables["daily_deliveries"].join(
        batch_totals, list(_DELIVERY_GROUP_KEYS), "left_semi"
    )
    return {
        "daily_deliveries": _sum_by_facility_and_day(
            batch_totals.unionByName(existing_totals)
        )
    }


DELIVERIES = StreamJob(
    wanted=f"{_IS_SUPPLY} AND op = 'insert' AND facility_id IS NOT NULL AND issued_at IS NOT NULL",
    opening=_init_deliveries,
    apply=_apply_deliveries,
    keys={"daily_deliveries": _DELIVERY_GROUP_KEYS},
    ordered=False,
)


def stream_daily_deliveries(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Aggregate delivery requests by facility and issue date.

    There is no watermark: a late request updates the totals for its date, however old.
    """
    return run_stream(spark, DELIVERIES, data_dir, state_dir, files_per_batch)[
        "daily_deliveries"
    ]
