"""Pure-Python reference for daily increments: apply each day's requests and diff the snapshots."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import date
from itertools import accumulate, groupby

from holdfast.schema import TABLES
from tests.support.feed_model import Settlement, lower, get_distinct_requests


def requests_by_day(tables: dict) -> dict[date, list[dict]]:
    requests = get_distinct_requests(tables)
    start_date = date(2026, 1, 1)
    issue_dates = (
        max(r["issued_at"].date(), start_date) if r["issued_at"] else start_date
        for r in requests
    )
    daily_groups = groupby(
        zip(accumulate(issue_dates, max), requests), lambda pair: pair[0]
    )
    return {day: [request for _, request in pairs] for day, pairs in daily_groups}


def daily_increments(tables: dict) -> Iterator[tuple]:
    model = Settlement(tables)
    for day, requests in requests_by_day(tables).items():
        previous_snapshot = {name: dict(rows) for name, rows in model.rows.items()}
        model.run(requests)
        for table in TABLES:
            old, new = previous_snapshot[table.name], model.rows[table.name]
            for key in {key for key, _ in old.items() ^ new.items()}:
                field_values = zip(table.fields[1:], old.get(key, ()), new.get(key, ()))
                normalized = (
                    (f, *(map(lower, values) if f.labels else values))
                    for f, *values in field_values
                )
                changed_columns = [field.name for field, a, b in normalized if a != b]
                if key not in old or key not in new:
                    yield day, table.name, key, (
                        "DELETED" if key in old else "INSERTED"
                    ), None
                elif changed_columns:
                    yield day, table.name, key, "UPDATED", ",".join(
                        sorted(changed_columns)
                    )
