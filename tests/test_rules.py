"""Boundary tests for alert and stock transaction rules."""

from datetime import date, timedelta
from functools import partial

import pytest

from stockwarden.operators import (
    alert_queue,
    reorder,
    write_alerts,
)
from stockwarden.sources.schemas import (
    ALERTS,
    INVENTORY,
    PRODUCTS,
    REORDER_POINTS,
    STOCK_CHANGES,
    STOCK_COUNTS,
    STOCK_UPDATES,
)
from tests.tables import TODAY, frame, values

EXPIRY_DATES = [*(TODAY + timedelta(days) for days in (-1, 0, 1, 60, 61)), None]
OLD, NEW = date(2025, 1, 1), date(2025, 6, 1)
PICKABLE_BATCH = {
    "inventory_id": 9,
    "manufacturing_date": NEW,
    "expiry_date": TODAY,
    "new_quantity": 9,
}


@pytest.fixture
def rows(spark):
    return partial(frame, spark)


def test_receipt_expiry_alerts_ignore_quantity_and_status(rows):
    empty_batch = {"op": "INSERT", "new_quantity": 0, "new_status": "DAMAGED"}
    inserts = rows(
        STOCK_CHANGES, *({**empty_batch, "expiry_date": day} for day in EXPIRY_DATES)
    )
    alerts = write_alerts.generate_alerts(
        inserts, write_alerts.receipt_rules(), rows(PRODUCTS, {})
    )
    assert values(alerts, "seq", "severity") == [
        (1, "CRITICAL"),
        (3, "WARNING"),
        (4, "WARNING"),
    ]


def test_stock_alerts_repeat_and_only_stockouts_fire_without_threshold(rows):
    levels = [{"new_quantity": units} for units in (10, 9, 9, 0, -1)]
    null_reserved = {"new_quantity": 0, "new_reserved": None}
    without_threshold = [{"product_id": 2, "new_quantity": units} for units in (1, 0)]
    alerts = write_alerts.generate_alerts(
        rows(STOCK_CHANGES, *levels, null_reserved, *without_threshold),
        write_alerts.update_rules(),
        rows(PRODUCTS, {}, {}),
        rows(REORDER_POINTS, {}),
    )
    assert values(alerts, "seq", "recommended_action") == [
        (2, "Immediately reorder Fan. Recommended order: 11 units."),
        (3, "Immediately reorder Fan. Recommended order: 11 units."),
        (4, "URGENT: Place emergency order for Fan"),
        (8, "URGENT: Place emergency order for Fan"),
    ]


def test_discrepancy_requires_new_count_outside_tolerance(rows):
    changes = rows(
        STOCK_CHANGES,
        {"new_count_date": TODAY, "new_quantity": 5},
        {"new_count_date": TODAY, "new_quantity": 16},
        {"new_count_date": TODAY, "new_quantity": 60, "old_count_date": TODAY},
        {"new_count_date": OLD, "new_quantity": 60, "old_count_date": NEW},
    )
    alerts = write_alerts.generate_alerts(
        changes, [write_alerts.count_discrepancy_rule()], rows(PRODUCTS, {})
    )
    assert values(alerts, "message") == [
        "INVENTORY DISCREPANCY: Fan System: 10, Physical: 16"
    ]


@pytest.mark.parametrize(
    ("month", "point"), [(5, 60), (6, 113), (8, 113), (9, 90), (12, 60)]
)
def test_seasonal_review_scales_summer_only_and_rounds_half_away_from_zero(
    rows, month, point
):
    initial = {1: 75, 2: -75, 3: 75}
    reviewed = reorder.apply_seasonal_review(
        rows(
            REORDER_POINTS,
            *({"product_id": n, "reorder_point": p} for n, p in initial.items())
        ),
        rows(
            PRODUCTS,
            *({"seasonality": season} for season in ("SUMMER", "SUMMER", "WINTER"))
        ),
        date(2026, month, 1),
    )
    assert values(reviewed, "product_id", "reorder_point") == [
        (1, point),
        (2, -point),
        (3, 75),
    ]


def test_recent_alerts_sort_nulls_last_and_break_ties_by_highest_id(rows):
    alerts = rows(ALERTS, {}, {}, {"created_at": None})
    newest_first = values(
        alert_queue.get_most_recent_alerts(alerts, 10), "list_position", "alert_id"
    )
    assert newest_first == [(1, 2), (2, 1), (3, 3)]
    assert values(alert_queue.get_latest_by_type(alerts), "alert_id") == [2]


def test_seasonal_reviews_compound_monthly(rows):
    tables = rows(REORDER_POINTS, {"reorder_point": 100}), rows(
        PRODUCTS, {"seasonality": "SUMMER"}
    )
    projected = reorder.project_seasonal_reviews(*tables, rows(INVENTORY), TODAY, 12)
    points = [point for _, point in values(projected, "review_date", "reorder_point")]
    assert points == [80, 64, 51, 41, 33, 50, 75, 113, 136, 163, 196, 157]
