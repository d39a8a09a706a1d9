"""Physical plans prune their scans and pre-aggregate hot keys before the shuffle."""

import re

import pytest

from tests.support.running import JOBS, final_plan, session_with


@pytest.fixture(scope="module")
def plan_of(spark, sample):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.maxMetadataStringLength": 2000,
    }
    session = session_with(spark, settings)
    return lambda name: final_plan(JOBS[name](session, sample)).split(
        "== Initial Plan =="
    )[0]


def find_table_scans(plan, table):
    return [line for line in plan.splitlines() if f"/{table}.parquet" in line]


@pytest.mark.parametrize(
    "name",
    [
        "typed_load",
        "fill_defaults",
        "check_not_null",
        "check_enum",
        "check_type_bounds",
    ],
)
def test_field_validation_uses_one_scan_without_shuffle_or_python_udf(plan_of, name):
    plan = plan_of(name)
    assert len(find_table_scans(plan, "intake_rows")) == 1
    assert not re.search("Exchange|Python", plan)


def test_totals_use_column_pruning_and_partial_aggregation(plan_of):
    plan = plan_of("warehouse_food_kg")
    (scan,) = find_table_scans(plan, "foods")
    assert scan.endswith("struct<weight_kg:decimal(10,3),warehouse_id:bigint>")
    assert "partial_sum" in plan
    assert "Broadcast" not in plan


def test_feed_scan_uses_predicate_pushdown_and_column_pruning(plan_of):
    (scan,) = find_table_scans(plan_of("enrol_on_insert"), "change_requests")
    assert "EqualTo(target,residents)" in scan and "EqualTo(op,insert)" in scan
    assert scan.endswith(
        "struct<seq:bigint,target:string,op:string,resident_id:bigint,age:int>"
    )


def test_top_n_medicines_uses_partial_window_group_limit(plan_of):
    assert re.search(
        r"WindowGroupLimit .* 5, Partial", plan_of("medicines_first_to_expire")
    )
