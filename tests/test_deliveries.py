"""Tests for jobs that share an output directory and process their feed incrementally."""

from datetime import date

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from stockwarden.cli import COMMANDS
from stockwarden.plans.upkeep import show_table
from stockwarden.sources.schemas import (
    ALERT_RESOLUTIONS,
    BATCH_RECEIPTS,
    CATALOG_REQUESTS,
    STOCK_CHANGES,
    STOCK_COUNTS,
    STOCK_UPDATES,
)
from stockwarden.sources.warehouse import read
from tests.compare import assert_matches_sql, assert_same_table
from tests.tables import TODAY, values, write_table, write_warehouse

FEED_OPTION_NAMES = {
    ALERT_RESOLUTIONS: "calls",
    BATCH_RECEIPTS: "receipts",
    CATALOG_REQUESTS: "requests",
    STOCK_CHANGES: "changes",
    STOCK_COUNTS: "counts",
    STOCK_UPDATES: "updates",
}
OLD_BATCH = {"inventory_id": 1, "manufacturing_date": date(2025, 1, 1)}


@pytest.fixture
def deliver(spark, tmp_path_factory, output):
    """Run a job on one feed increment against a warehouse with one product and two batches."""
    batches = [OLD_BATCH, {"batch_number": "B2"}]
    source_dir = tmp_path_factory.mktemp("opening")
    source = write_warehouse(source_dir, products=[{}], inventory=batches, alerts=[{}])

    def run_job(name, feed, *rows, **options):
        path = write_table(
            tmp_path_factory.mktemp("delivery") / "rows.parquet", feed, rows
        )
        return COMMANDS[name](
            spark, source, output, **{FEED_OPTION_NAMES[feed]: path}, **options
        )

    return run_job


@pytest.fixture
def thirds(tmp_path):
    """Split a stored feed into three files, in arrival order or by `seq` range."""

    def split_feed(source, feed, sort_by_seq=False):
        rows = pq.read_table(f"{source}/{feed.name}.parquet")
        rows = rows.take(pc.sort_indices(rows["seq"])) if sort_by_seq else rows
        size = len(rows) // 3 + 1
        for index in range(3):
            pq.write_table(
                rows.slice(index * size, size), tmp_path / f"third-{index}.parquet"
            )
            yield {FEED_OPTION_NAMES[feed]: str(tmp_path / f"third-{index}.parquet")}

    return split_feed


@pytest.mark.parametrize(
    ("name", "feed"),
    [
        ("merge_change_feed", STOCK_CHANGES),
        ("batch_version_history", STOCK_CHANGES),
    ],
)
def test_incremental_loads_match_full_load(spark, medium, output, thirds, name, feed):
    for increment in thirds(medium, feed):
        result = COMMANDS[name](spark, medium, output, **increment)
    assert_matches_sql(result, name, medium)


def test_merge_in_reverse_order_matches_full_load(spark, awkward, tmp_path, thirds):
    full_dir = str(tmp_path / "whole")
    reversed_dir = str(tmp_path / "backwards")
    COMMANDS["merge_change_feed"](spark, awkward, full_dir)
    for increment in reversed(list(thirds(awkward, STOCK_CHANGES, sort_by_seq=True))):
        COMMANDS["merge_change_feed"](spark, awkward, reversed_dir, **increment)
    tables = (
        show_table(spark, folder, table="inventory")
        for folder in (reversed_dir, full_dir)
    )
    assert_same_table(*(table.toArrow() for table in tables))


@pytest.mark.parametrize("merging", [False, True])
def test_alerts_and_history_resume_from_last_increment(
    spark, awkward, output, thirds, merging
):
    alerts = []
    for increment in thirds(awkward, STOCK_CHANGES, sort_by_seq=True):
        alerts.append(COMMANDS["change_alerts"](spark, awkward, output, **increment))
        if merging:
            COMMANDS["merge_change_feed"](spark, awkward, output, **increment)
        history = COMMANDS["batch_version_history"](spark, awkward, output, **increment)
    assert_matches_sql(
        alerts[0].union(alerts[1]).union(alerts[2]), "change_alerts", awkward
    )
    assert_matches_sql(history, "batch_version_history", awkward)


def test_restatements_are_independent_of_increment_boundaries(
    spark, small, tmp_path, output
):
    (changes,) = read(spark, small, STOCK_CHANGES)
    changes_dir = str(tmp_path / "changes")
    for cutoff in ("2026-01-20", "2026-02-11", "2099-01-01"):
        changes.filter(changes["sent_at"] < cutoff).write.mode("append").parquet(
            changes_dir
        )
        log = COMMANDS["late_change_restatements"](
            spark, small, output, changes=changes_dir
        )
    assert_matches_sql(log, "late_change_restatements", small)
    closing_figures = show_table(spark, output, table="closing_figures")
    expected = COMMANDS["daily_stock_levels"](spark, small).select(
        *closing_figures.columns
    )
    assert_same_table(closing_figures.toArrow(), expected.toArrow())


def test_late_arriving_restock_does_not_restore_depleted_batch(deliver):
    pick = {"seq": 10, "inventory_id": 2, "expiry_date": TODAY, "new_quantity": 9}
    deliver("change_alerts", STOCK_CHANGES, {**OLD_BATCH, "seq": 9, "new_quantity": 0})
    assert deliver(
        "change_alerts", STOCK_CHANGES, {**OLD_BATCH, "seq": 5}, pick
    ).isEmpty()


def test_stale_upsert_is_recorded_but_not_applied(spark, deliver, output):
    def upsert(seq: int, sku: str) -> dict:
        return {"seq": seq, "op": "UPSERT", "sku": sku, "product_name": f"Fan {seq}"}

    deliver("upsert_products", CATALOG_REQUESTS, upsert(9, "SKU"))
    products = deliver(
        "upsert_products", CATALOG_REQUESTS, upsert(5, "sku"), upsert(6, "NEW")
    )
    assert values(products, "product_id", "product_name") == [
        (1, "Fan 9"),
        (2, "Fan 6"),
    ]
    stale_upserts = show_table(spark, output, table="upserts_set_aside")
    assert values(stale_upserts, "seq", "last_seq") == [(5, 9)]
