"""Sketches stay within their error bounds, and models beat their baselines on held-out data."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from statistics import mean

import pytest

from holdfast.plans import stock, summaries
from tests.support.data import (
    assert_same_rows,
    log,
    read_tables,
    make_request,
    write_tables,
)
from tests.support.feed_model import lower, get_distinct_requests


@pytest.fixture(scope="module")
def large_tables(large_sample):
    return read_tables(large_sample)


@pytest.fixture(scope="module", params=["large_sample", "crowded"])
def data(request, large_tables):
    data_dir = request.getfixturevalue(request.param)
    return data_dir, (
        large_tables if request.param == "large_sample" else read_tables(data_dir)
    )


def area_under_roc(scores, labels):
    negatives = sorted(score for score, label in zip(scores, labels) if not label)
    positives = [score for score, label in zip(scores, labels) if label]
    u_statistic = (
        sum(bisect_left(negatives, s) + bisect_right(negatives, s) for s in positives)
        / 2
    )
    return u_statistic / (len(positives) * len(negatives))


def test_active_resident_estimates_are_within_five_percent(spark, data):
    data_dir, tables = data
    residents_by_day = defaultdict(set)
    for r in get_distinct_requests(tables, ["residents", "workers"]):
        if r["resident_id"] is not None and r["issued_at"]:
            residents_by_day[r["issued_at"].date()].add(r["resident_id"])
    rows = summaries.approx_active_residents(spark, data_dir).collect()
    assert sorted(row.issued_on for row in rows) == sorted(residents_by_day)
    for day, *estimates in rows:
        weekly_residents = set().union(
            *(residents_by_day.get(day - timedelta(lag), ()) for lag in range(7))
        )
        assert estimates == pytest.approx(
            [len(residents_by_day[day]), len(weekly_residents)], rel=0.05, abs=2
        )


def test_quantiles_are_observed_weights_within_rank_tolerance(spark, data):
    data_dir, tables = data
    weights_by_type = defaultdict(list)
    for lot in tables["foods"]:
        weights_by_type[lower(lot["food_type"]) or ""].append(lot["weight_kg"])
    rows = summaries.approx_food_weight_quantiles(spark, data_dir).collect()
    assert_same_rows(
        [row[:2] for row in rows],
        [(food_type, len(w)) for food_type, w in weights_by_type.items()],
    )
    for food_type, count, *estimates in rows:
        sorted_weights = sorted(weights_by_type[food_type])
        tolerance = 0.01 * count + 1
        assert estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            min_rank = bisect_left(sorted_weights, estimate) + 1
            max_rank = bisect_right(sorted_weights, estimate)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * count <= max_rank + tolerance
            )


def test_busiest_facilities_include_heavy_hitters_and_exclude_rare_keys(spark, data):
    data_dir, tables = data
    request_counts = Counter(r["facility_id"] for r in tables["change_requests"])
    del request_counts[None]
    total = request_counts.total()
    estimates = dict(summaries.approx_busiest_facilities(spark, data_dir).collect())
    assert {
        key for key, count in request_counts.items() if count >= 0.002 * total
    } <= set(estimates)
    for key, estimate in estimates.items():
        assert (
            abs(estimate - request_counts[key]) <= 0.001 * total <= request_counts[key]
        )


def test_forecast_covers_every_warehouse_and_beats_recent_mean_baseline(spark, data):
    data_dir, tables = data
    warehouse_ids = {w["facility_id"] for w in tables["warehouses"]}
    delivery_counts = Counter(
        (r["facility_id"], r["issued_at"].date())
        for r in get_distinct_requests(tables, ["foods"], "insert")
        if r["facility_id"] in warehouse_ids and r["issued_at"]
    )
    days = [
        max(day for _, day in delivery_counts) - timedelta(lag)
        for lag in range(14 + 28)
    ]
    rows = stock.food_delivery_forecast(spark, data_dir).collect()
    assert_same_rows(
        [r[:3] for r in rows],
        [(w, d, delivery_counts[w, d]) for w in warehouse_ids for d in days[:14]],
    )
    assert all(0 <= row.predicted < math.inf for row in rows)
    if sum(row.actual for row in rows) >= 1000:
        baseline = {
            w: mean(delivery_counts[w, day] for day in days[14:]) for w in warehouse_ids
        }
        squared_error = sum((row.actual - row.predicted) ** 2 for row in rows)
        assert squared_error < 0.5 * sum(
            (row.actual - baseline[row.facility_id]) ** 2 for row in rows
        )


@pytest.mark.parametrize("history", [3, 30, 200])
def test_forecast_uses_full_history(spark, tmp_path, history):
    def make_delivery(warehouse_id, day):
        issued_at = datetime(2026, 1, 1) + timedelta(day)
        return make_request(
            "foods", "insert", facility_id=warehouse_id, issued_at=issued_at
        )

    feed = log(
        make_delivery(2, 0),
        *(make_delivery(1, day) for day in range(history + 14) for _ in range(9))
    )
    data_dir = write_tables(
        tmp_path, warehouses=[(1, 0), (2, 0), (3, 0)], change_requests=feed
    )
    for row in stock.food_delivery_forecast(spark, data_dir).collect():
        lower_bound, upper_bound = {1: (8.5, 9.5), 2: (0.001, 0.4), 3: (0, 0)}[
            row.facility_id
        ]
        assert lower_bound <= row.predicted <= upper_bound


def test_forecast_without_history_predicts_zero(spark, tmp_path):
    delivery = make_request(
        "foods", "insert", facility_id=1, issued_at=datetime(2026, 3, 1)
    )
    data_dir = write_tables(
        tmp_path, warehouses=[(1, 0)], change_requests=log(delivery)
    )
    rows = stock.food_delivery_forecast(spark, data_dir).collect()
    assert sorted((row.actual, row.predicted) for row in rows) == [(0, 0.0)] * 13 + [
        (1, 0.0)
    ]
