"""Tests for persisted job output, crash recovery and idempotency."""

import pytest

from stockwarden.cli import COMMANDS
from stockwarden.plans.catalog.jobs import delete_products, upsert_products
from stockwarden.plans.ledger.reports import ledger_balance_audit
from stockwarden.plans.movements.captured import change_alerts, merge_change_feed
from stockwarden.plans.upkeep import show_table
from stockwarden.sources.schemas import (
    ALERTS,
    INVENTORY,
    STOCK_LEDGER,
    STOCK_UPDATES,
    STORED_TABLES,
)
from stockwarden.sources.warehouse import read
from tests.compare import assert_matches_sql
from tests.crashes import crash_in_run
from tests.tables import values, write_warehouse


def read_stored_tables(spark, folder):
    return [df.toArrow() for df in read(spark, folder, *STORED_TABLES.values())]


@pytest.mark.parametrize("name", ["handle_next_alert", "health_check_rerun"])
def test_workflow_resumes_after_each_crash_without_repeating_steps(
    spark, small, output, name
):
    for step in range(1, 4):
        with crash_in_run(step):
            COMMANDS[name](spark, small, output)
    for _ in range(2):
        assert_matches_sql(COMMANDS[name](spark, small, output), name, small)
    alert_ids = values(show_table(spark, output), "alert_id")
    assert len(set(alert_ids)) == len(alert_ids)


def test_ledger_repair_reconciles_stock_and_is_idempotent(spark, small, output):
    assert not COMMANDS["repair_ledger"](spark, small, output).isEmpty()
    assert (
        ledger_balance_audit(spark, output).dropna(subset="stored_quantity").isEmpty()
    )
    assert COMMANDS["repair_ledger"](spark, output, label="again").isEmpty()


def test_change_alerts_use_pre_merge_inventory_snapshot(spark, small, output):
    merge_change_feed(spark, small, output)
    assert_matches_sql(change_alerts(spark, output), "change_alerts", small)


def test_delete_cascades_unless_ledger_references_product_or_batch(
    spark, tmp_path, output
):
    child_rows = [{"product_id": product_id} for product_id in (1, 2, 3, 4)]
    source = write_warehouse(
        tmp_path / "opening",
        products=[{"sku": sku} for sku in "abcd"],
        inventory=child_rows,
        reorder_points=child_rows,
        alerts=child_rows,
        stock_ledger=[{"product_id": 1, "inventory_id": 2}],
        catalog_requests=[
            {"op": "DELETE", "sku": sku} for sku in ("a", "b", "C", "d ")
        ],
    )
    outcomes = values(delete_products(spark, source, output), "product_id", "outcome")
    assert outcomes == [(1, "BLOCKED"), (2, "BLOCKED"), (3, "DELETED")]
    for name in ("products", "inventory", "reorder_points", "alerts"):
        assert values(show_table(spark, output, table=name), "product_id") == [1, 2, 4]


def test_upsert_preserves_unspecified_columns_and_skips_invalid_requests(
    spark, tmp_path, output
):
    requests = [
        {"sku": "sku", "product_name": "Big fan"},
        {"sku": None},
        {"category": "TOY"},
    ]
    source = write_warehouse(
        tmp_path / "opening",
        products=[{"sub_category": "desk"}],
        catalog_requests=[{"op": "UPSERT", **request} for request in requests],
    )
    upsert_products(spark, source, output)
    products = show_table(spark, output, table="products")
    assert values(products, "sku", "product_name", "sub_category") == [
        ("SKU", "Big fan", "desk")
    ]
    skipped = show_table(spark, output, table="skipped_requests")
    assert values(skipped, "seq", "reason") == [(2, "REQUIRED"), (3, "DOMAIN")]
