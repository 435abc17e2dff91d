"""Jobs that consume a change data capture (CDC) feed from another system."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwarden.operators import change_feed, fifo, ledger, restatement, write_alerts
from stockwarden.operators.rows import union_by_name, with_available
from stockwarden.policy import OPENING_DATE
from stockwarden.session import materialize
from stockwarden.sources.deliveries import apply_once, find_applied_run
from stockwarden.sources.runs import Writes, append, replace
from stockwarden.sources.schemas import (
    ALERTS,
    BIGINT,
    INVENTORY,
    PRODUCTS,
    REORDER_POINTS,
    STOCK_CHANGES,
    STOCK_LEDGER,
    memory,
)
from stockwarden.sources.warehouse import Warehouse

BATCH_VERSIONS = "batch_versions"
CLOSING_FIGURES = "closing_figures"
RESTATEMENTS = "restatements"

# State that the jobs persist between deliveries.
BATCH_STATES = "batch_states"
MERGE_WATERMARKS = memory(
    "merge_marks", inventory_id=BIGINT, last_seq=BIGINT, altered_seq=BIGINT
)
LAST_EVALUATED = memory(
    "last_judged", **{field.name: field.type for field in STOCK_CHANGES.fields}
)

_MERGE_JOB = "merge_changes"


def change_alerts(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    changes: str | None = None,
) -> DataFrame:
    """Run every write-time rule over the change feed and store the alerts in firing order.

    Returns the new alerts. The alerts and their ids are independent of row order within a delivery
    and of how the feed is split into consecutive deliveries. A late-arriving pick is evaluated
    against the stock as updated by the newer changes already delivered.
    """
    warehouse = Warehouse(spark, source, output)

    def build_writes(feed: DataFrame) -> Writes:
        inventory, events = _read_pre_merge_inventory(warehouse, changes), feed
        if warehouse.was_written(LAST_EVALUATED.name):
            prior_changes = warehouse.table(LAST_EVALUATED)
            inventory = change_feed.merge_changes(inventory, prior_changes)
            affected = prior_changes.join(
                feed.select("inventory_id").distinct(), "inventory_id", "semi"
            )
            # With a null old_quantity, prior changes are not picks but still supersede late changes.
            events = materialize(
                feed.unionByName(affected.withColumn("old_quantity", F.lit(None)))
            )

        def build_alerts() -> DataFrame:
            lookup_tables = warehouse.tables(PRODUCTS, REORDER_POINTS)
            picks = fifo.out_of_order_picks(events, inventory)
            return write_alerts.build_alert_rows(
                feed, picks, *lookup_tables, warehouse.highest_id(ALERTS)
            )

        state_upsert = warehouse.upsert(
            LAST_EVALUATED, change_feed.last_changes(events), "inventory_id"
        )
        return {ALERTS.name: append(build_alerts), LAST_EVALUATED.name: state_upsert}

    run = apply_once(warehouse, "change_alerts", {STOCK_CHANGES: changes}, build_writes)
    return warehouse.written(ALERTS.name, run).select(
        "alert_id", *write_alerts.REPORT_COLUMNS
    )


def movement_ledger(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    changes: str | None = None,
) -> DataFrame:
    """Post every captured change of a batch's quantity or status to the audit ledger.

    Returns the new ledger rows, each with the `seq` of its change.
    """
    warehouse = Warehouse(spark, source, output)

    def build_writes(feed: DataFrame) -> Writes:
        entries = ledger.book_changes(feed, warehouse.highest_id(STOCK_LEDGER))
        return {STOCK_LEDGER.name: append(entries)}

    run = apply_once(
        warehouse, "movement_ledger", {STOCK_CHANGES: changes}, build_writes
    )
    return warehouse.written(STOCK_LEDGER.name, run)


def merge_change_feed(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    changes: str | None = None,
) -> DataFrame:
    """Merge CDC inserts and updates into the inventory and return the updated table.

    The result is independent of arrival order and of how the changes are split into deliveries.
    """
    warehouse = Warehouse(spark, source, output)

    def build_writes(feed: DataFrame) -> Writes:
        inventory, watermarks = warehouse.tables(INVENTORY, MERGE_WATERMARKS)
        merged = change_feed.merge_changes(inventory, feed, watermarks)
        max_seqs = (F.max(name).alias(name) for name in ("last_seq", "altered_seq"))
        watermarks = (
            watermarks.union(change_feed.merge_marks(feed))
            .groupBy("inventory_id")
            .agg(*max_seqs)
        )
        return {
            INVENTORY.name: replace(with_available(merged)),
            MERGE_WATERMARKS.name: replace(watermarks),
        }

    run = apply_once(warehouse, _MERGE_JOB, {STOCK_CHANGES: changes}, build_writes)
    return warehouse.written(INVENTORY.name, run).select(
        "inventory_id",
        "product_id",
        "batch_number",
        "manufacturing_date",
        "expiry_date",
        "quantity",
        "reserved_quantity",
        "available_quantity",
        "warehouse_location",
        "status",
        "last_physical_count",
        "updated_at",
    )


def batch_version_history(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    changes: str | None = None,
) -> DataFrame:
    """Store every batch version with its validity interval (SCD Type 2) for point-in-time queries.

    History is rebuilt from the states of all deliveries so far, so late changes are ordered correctly.
    """
    warehouse = Warehouse(spark, source, output)

    def build_writes(feed: DataFrame) -> Writes:
        inventory = _read_pre_merge_inventory(warehouse, changes)
        prior_states = []
        if warehouse.was_written(BATCH_STATES):
            prior_states = [warehouse.written(BATCH_STATES)]
            known_ids = prior_states[0].select("inventory_id").distinct()
            inventory = inventory.join(known_ids, "inventory_id", "left_anti")
        states = materialize(change_feed.batch_states(inventory, feed))
        versions = change_feed.version_history(union_by_name(states, *prior_states))
        return {BATCH_STATES: append(states), BATCH_VERSIONS: replace(versions)}

    apply_once(warehouse, "version_history", {STOCK_CHANGES: changes}, build_writes)
    return warehouse.written(BATCH_VERSIONS)


def late_change_restatements(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    changes: str | None = None,
    first_day: date = OPENING_DATE,
    days: int = 90,
) -> DataFrame:
    """Update daily closing balances and log restatements of published days caused by late changes.

    Returns the full log. A change's send date is treated as its delivery date, and one run may
    cover any number of dates. The period's products and opening balances are fixed by its first
    run, and `closing_figures` forward-fills the latest balance over the remaining days.
    """
    warehouse = Warehouse(spark, source, output)
    period = first_day, first_day + timedelta(days - 1)

    def build_writes(feed: DataFrame) -> Writes:
        if warehouse.was_written(CLOSING_FIGURES):
            balances = warehouse.written(CLOSING_FIGURES)
        else:
            opening_tables = warehouse.table(PRODUCTS), _read_pre_merge_inventory(
                warehouse, changes
            )
            balances = restatement.build_baseline_balances(*opening_tables, *period)
        restated, log_entries = restatement.restate_balances(balances, feed, *period)
        return {CLOSING_FIGURES: replace(restated), RESTATEMENTS: append(log_entries)}

    apply_once(
        warehouse,
        "restating",
        {STOCK_CHANGES: changes},
        build_writes,
        first=first_day,
        days=days,
    )
    return warehouse.written(RESTATEMENTS)


def _read_pre_merge_inventory(warehouse: Warehouse, changes: str | None) -> DataFrame:
    """Read the inventory snapshot that precedes the feed, even if the feed is already merged."""
    merge_run = find_applied_run(warehouse, _MERGE_JOB, {STOCK_CHANGES: changes})
    return warehouse.table(INVENTORY, before=merge_run)
