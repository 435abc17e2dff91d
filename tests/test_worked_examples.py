"""Boundary tests for reports, using small inputs and hand-calculated expected results."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from stockwarden.cli import COMMANDS
from tests.tables import NOON, TODAY, write_warehouse

SECOND = timedelta(seconds=1)
MIDNIGHT = NOON.replace(hour=0)


def hours_after_noon(hours: float) -> datetime:
    return NOON + timedelta(hours=hours)


def make_batch(month: int, **fields: object) -> dict:
    return {"manufacturing_date": date(2025, month, 1), **fields}


@pytest.fixture
def report(spark, tmp_path):
    """Return a helper that runs a command and collects sorted rows. Omitted tables are empty."""

    def run_report(name: str, *columns: str, **tables: list[dict]) -> list[tuple]:
        result_df = COMMANDS[name](spark, write_warehouse(tmp_path, **tables))
        columns = columns or result_df.columns
        rows = result_df.select(*columns).orderBy(*columns).toArrow().to_pylist()
        return [tuple(row.values()) for row in rows]

    return run_report


def test_pick_list_allocates_oldest_usable_batches_and_reports_shortfall(report):
    inventory = [
        make_batch(3, quantity=4, expiry_date=TODAY),
        make_batch(1, expiry_date=TODAY - timedelta(1)),
        make_batch(2, quantity=5, reserved_quantity=2),
        make_batch(1, reserved_quantity=None),
        make_batch(1, status="RESERVED"),
    ]
    first_pick = {"seq": 1, "quantity_delta": -3}
    second_pick = {"seq": 2, "quantity_delta": -6}
    updates = [
        second_pick,
        first_pick,
        first_pick,
        {"quantity_delta": -1, "set_quantity": 9},
    ]
    assert report("fifo_pick_list", inventory=inventory, stock_updates=updates) == [
        (1, 1, 1, 3, 3),
        (2, 1, 1, 1, 4),
        (2, 2, 1, None, 2),
    ]


def test_skipped_stock_counts_strictly_older_batches_at_pick_time(report):
    inventory = [
        make_batch(1, reserved_quantity=4),
        make_batch(1, status="DAMAGED"),
        make_batch(2),
        make_batch(2),
    ]
    pick = make_batch(2, inventory_id=3, expiry_date=TODAY, new_quantity=7)
    changes = [pick, make_batch(1, inventory_id=1, new_reserved=10), pick]
    assert report("fifo_skipped_stock", inventory=inventory, stock_changes=changes) == [
        (1, 3, 3, 2, 16, 1, 31),
        (3, 3, 3, 1, 10, 2, 31),
    ]


def test_backfill_evaluates_each_date_against_end_of_day_stock(report):
    batch = {"expiry_date": date(2026, 3, 3)}
    end_of_second_day = MIDNIGHT + timedelta(2) - SECOND
    daily_rows = report(
        "health_check_backfill",
        products=[{"seasonality": "SUMMER"}],
        reorder_points=[{"reorder_point": 11, "max_stock": 20}],
        inventory=[batch],
        stock_changes=[{**batch, "new_quantity": 21, "event_ts": end_of_second_day}],
    )
    counts = {f"{day:%m-%d}": tuple(alert_counts) for day, *alert_counts in daily_rows}
    assert len(counts) == 90
    assert [
        counts[day] for day in ("01-01", "01-02", "02-28", "03-02", "03-03", "03-04")
    ] == [
        (1, 0, 0, 0),
        (0, 1, 0, 1),
        (0, 1, 0, 1),
        (0, 1, 0, 0),
        (0, 0, 0, 0),
        (0, 0, 1, 0),
    ]


def test_low_stock_episode_ends_at_reorder_point(report):
    levels = [(9, 4), (4, 10), (10, 7)]
    changes = [
        {"old_quantity": old, "new_quantity": new, "event_ts": hours_after_noon(hour)}
        for hour, (old, new) in enumerate(levels)
    ]
    tables = {
        "reorder_points": [{}],
        "inventory": [{"quantity": 9}],
        "stock_changes": changes,
    }
    assert report("low_stock_episodes", **tables) == [
        (1, 1, None, hours_after_noon(1), 4),
        (1, 2, hours_after_noon(2), None, 7),
    ]


def test_restock_and_preceding_sales_must_be_strictly_after_alert(report):
    def make_entry(txn_type: str, hours: float, quantity: int) -> dict:
        return {
            "transaction_type": txn_type,
            "created_at": hours_after_noon(hours),
            "quantity": quantity,
        }

    receipts = [
        make_entry("RECEIVED", *args) for args in [(0, 1), (1, 0), (2.5, 30), (2.5, 40)]
    ]
    sales = [
        make_entry("SOLD", *args)
        for args in [(0, 100), (1, 2), (1, 2), (2.5, 100), (4, 7)]
    ]
    alerts = [
        {},
        {"created_at": hours_after_noon(3)},
        {"created_at": None},
        {"alert_type": "EXPIRY"},
    ]
    assert report(
        "restock_after_alert", alerts=alerts, stock_ledger=receipts + sales
    ) == [
        (1, 1, 3, hours_after_noon(2.5), 30, 2.5, 4),
        (2, 1, None, None, None, None, 7),
    ]


def test_alerts_exactly_one_day_apart_belong_to_same_incident(report):
    alerts = [
        {},
        {
            "created_at": hours_after_noon(24),
            "severity": "WARNING",
            "is_resolved": None,
        },
        {"created_at": hours_after_noon(48) + SECOND, "is_resolved": True},
        {"created_at": None},
    ]
    assert report("alert_incidents", alerts=alerts) == [
        (1, 1, "LOW_STOCK", NOON, hours_after_noon(24), 2, 1, 1),
        (
            3,
            1,
            "LOW_STOCK",
            hours_after_noon(48) + SECOND,
            hours_after_noon(48) + SECOND,
            1,
            1,
            0,
        ),
    ]


def test_resolution_times_interpolate_percentiles_and_exclude_negative_durations(
    report,
):
    alerts = [
        {"is_resolved": True, "resolved_at": hours_after_noon(hours)}
        for hours in (0, 4, 24, 44, -1)
    ]
    alerts += [{"resolved_at": hours_after_noon(1)}, {"severity": "INFO"}]
    assert report("alert_resolution_times", alerts=alerts) == [
        (TODAY, "LOW_STOCK", "CRITICAL", 6, 4, 3, 18.0, 14.0, pytest.approx(38.0)),
        (TODAY, "LOW_STOCK", "INFO", 1, 0, 0, None, None, None),
    ]


def test_changing_only_count_date_does_not_create_version(report):
    changes = [
        {"new_count_date": TODAY},
        {"new_reserved": None, "event_ts": hours_after_noon(1)},
        {"new_reserved": None},
        {"inventory_id": 2},
    ]
    assert report("batch_version_history", inventory=[{}], stock_changes=changes) == [
        (1, 1, 10, 0, "AVAILABLE", None, 2, None, hours_after_noon(1)),
        (1, 2, 10, None, "AVAILABLE", 2, None, hours_after_noon(1), None),
        (2, 1, 10, 0, "AVAILABLE", 4, None, NOON, None),
    ]


def test_change_feed_audit_classifies_missing_changes(report):
    changes = [
        {"new_quantity": 8},
        {"seq": 5, "old_quantity": 5},
        {"seq": 6, "op": "INSERT", "old_quantity": None},
        {"seq": 7, "inventory_id": 2},
        {"seq": 9, "inventory_id": 2},
    ]
    assert report("change_feed_audit", inventory=[{}], stock_changes=changes) == [
        (5, 1, "IMAGE_GAP", 1, -3),
        (6, 1, "ALREADY_EXISTS", 5, None),
        (7, 2, "UNKNOWN_BATCH", None, None),
    ]


def test_abc_cumulative_share_thresholds_are_inclusive(report):
    sales = [
        {"product_id": product_id, "quantity": units, "created_at": MIDNIGHT - SECOND}
        for product_id, units in [(1, 5), (2, 80), (3, 15), (4, -9)]
    ]
    assert report(
        "abc_classification", products=[{}] * 4, stock_ledger=[*sales, {}]
    ) == [
        (1, Decimal(50), 3, 1.0, "C"),
        (2, Decimal(800), 1, 0.8, "A"),
        (3, Decimal(150), 2, 0.95, "B"),
        (4, Decimal(0), 4, 1.0, "C"),
    ]


def test_intermittent_demand_smooths_sizes_and_intervals_separately(report):
    sales = [
        {"quantity": units, "created_at": NOON.replace(2024, 1, day)}
        for day, units in [(10, 4), (10, 6), (30, 20)]
    ]
    (actual,) = report("intermittent_demand_rate", stock_ledger=[*sales, {}])
    assert actual == pytest.approx((1, 2, 11.0, 11.0, 1.0))


def test_thresholds_may_be_equal_but_not_missing_or_out_of_order(report):
    thresholds = [
        {"product_id": 1, "min_stock": 10, "max_stock": 10},
        {"product_id": 2, "reorder_point": 0},
        {"product_id": 3, "min_stock": 11, "max_stock": 9},
    ]
    tables = {"products": [{}] * 4, "reorder_points": thresholds}
    assert report("threshold_audit", "product_id", "finding", **tables) == [
        (2, "NEVER_REORDERS"),
        (3, "REORDERS_ABOVE_CAPACITY"),
        (3, "REORDERS_BELOW_SAFETY_STOCK"),
        (3, "SAFETY_STOCK_ABOVE_CAPACITY"),
        (4, "NO_THRESHOLDS"),
    ]


def test_recounts_flag_discrepancies_above_tolerance_and_uncounted_stock(report):
    physical_counts = [(1, 10), (1, 15), (2, 10), (2, 16), (3, None)]
    assert report(
        "stock_take_recounts",
        products=[{}] * 4,
        inventory=[{"product_id": 3}],
        stock_counts=[
            {"product_id": product_id, "physical_count": n}
            for product_id, n in physical_counts
        ],
    ) == [
        (2, "COUNTS_DISAGREE", 2, 10, 16, 6, Decimal(60)),
        (3, "NOT_COUNTED", 0, None, None, 10, Decimal(100)),
    ]


def test_inventory_as_of_excludes_changes_at_midnight_cutoff(report):
    cutoff = MIDNIGHT.replace(month=2)
    changes = [
        {"new_quantity": 7, "event_ts": cutoff - SECOND},
        {"new_quantity": 3, "event_ts": cutoff},
        {"inventory_id": 2, "op": "INSERT", "event_ts": cutoff},
    ]
    tables = {"inventory": [{}], "stock_changes": changes}
    assert report("inventory_as_of", "inventory_id", "quantity", **tables) == [(1, 7)]
