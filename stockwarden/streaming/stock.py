"""Stateful inventory streaming jobs, which depend on the `seq` order of their feed.

Each micro-batch reads only the inventory batches of its products and writes only those it changes.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwarden.functions.changes import (
    IMAGE_COLUMN_SUFFIXES,
    new_available,
    available_delta,
)
from stockwarden.functions.stock import available_quantity
from stockwarden.operators import (
    change_feed,
    fifo,
    ledger,
    stock_levels,
    updates,
    write_alerts,
)
from stockwarden.operators.position import compute_live_totals, with_live_totals
from stockwarden.operators.rows import with_available
from stockwarden.scale.joins import KeyFilter, build_key_filter, lookup_join
from stockwarden.session import materialize
from stockwarden.sources.progress import admit, progress_name
from stockwarden.sources.runs import WriteMode, Write, Writes, append
from stockwarden.sources.schemas import (
    ALERTS,
    BIGINT,
    INVENTORY,
    PRODUCTS,
    REORDER_POINTS,
    STOCK_CHANGES,
    STOCK_LEDGER,
    STOCK_UPDATES,
    memory,
)
from stockwarden.sources.warehouse import Warehouse
from stockwarden.streaming.runner import REPLAY_OPTIONS, StreamOptions, run_stream
from stockwarden.streaming.sequencing import run_ordered_stream

PRODUCT_TOTALS = memory("product_totals", product_id=BIGINT, available=BIGINT)

# Maps each count column in the monitor summary to its alert type.
_ALERT_COUNTS = {
    "stock_alerts": "LOW_STOCK",
    "expiry_alerts": "EXPIRY",
    "fifo_alerts": "FIFO_WARNING",
    "discrepancy_alerts": "DISCREPANCY",
}


def stream_inventory_monitor(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    hold_back_hours: int | None = None,
    options: StreamOptions = REPLAY_OPTIONS,
) -> DataFrame:
    """Update inventory, ledger and alerts from the change feed, keeping them consistent.

    Returns the units on hand, ledger entry count and alert counts for each changed product.
    """
    warehouse = Warehouse(spark, source, output)
    job = "monitor"

    def process_batch(micro_batch_df: DataFrame) -> Writes:
        changes, writes = admit(warehouse, job, micro_batch_df, "product_id")
        batches = materialize(_read_changed_batches(warehouse, changes))

        def build_ledger_entries() -> DataFrame:
            after_id = warehouse.highest_id(STOCK_LEDGER)
            return ledger.book_changes(changes, after_id, has_copies=False)

        def build_alerts() -> DataFrame:
            product_filter = build_key_filter(changes, "product_id")
            violations = _find_fifo_violations(
                warehouse, changes, batches, product_filter
            )
            lookup_tables = warehouse.tables(
                PRODUCTS, REORDER_POINTS, matching=product_filter
            )
            after_id = warehouse.highest_id(ALERTS)
            return write_alerts.build_alert_rows(
                changes, violations, *lookup_tables, after_id, has_copies=False
            )

        appends = {
            STOCK_LEDGER.name: append(build_ledger_entries),
            ALERTS.name: append(build_alerts),
        }
        return {**writes, **appends, **_merge_inventory(warehouse, batches, changes)}

    _prepare_lookups(warehouse, options, "inventory_id", "product_id")
    run_ordered_stream(warehouse, job, process_batch, options, hold_back_hours)
    return _summarize_activity(warehouse, job)


def _summarize_activity(warehouse: Warehouse, job: str) -> DataFrame:
    runs = warehouse.runs_of(job)
    entries = warehouse.written(STOCK_LEDGER.name, *runs)
    ledger_counts = entries.groupBy("product_id").agg(F.count("*").alias("ledger_rows"))
    count_exprs = (
        F.count_if(F.col("alert_type") == alert_type).alias(name)
        for name, alert_type in _ALERT_COUNTS.items()
    )
    alert_counts = (
        warehouse.written(ALERTS.name, *runs).groupBy("product_id").agg(*count_exprs)
    )
    return (
        with_live_totals(
            warehouse.written(progress_name(job)), warehouse.table(INVENTORY)
        )
        .select("product_id", "on_hand")
        .join(ledger_counts, "product_id", "left")
        .join(alert_counts, "product_id", "left")
        .fillna(0)
    )


def stream_fifo_violations(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    hold_back_hours: int | None = None,
    options: StreamOptions = REPLAY_OPTIONS,
) -> DataFrame:
    """Alert on incoming picks that violate FIFO order. Returns all alerts so far.

    A change that is not newer than the last one applied for its product is treated as stale and
    not applied.
    """
    warehouse = Warehouse(spark, source, output)
    job = "fifo_alerts"

    def process_batch(micro_batch_df: DataFrame) -> Writes:
        changes, writes = admit(warehouse, job, micro_batch_df, "product_id")
        batches = materialize(_read_changed_batches(warehouse, changes))

        def build_alerts() -> DataFrame:
            product_filter = build_key_filter(changes, "product_id")
            violations = _find_fifo_violations(
                warehouse, changes, batches, product_filter
            )
            product_details = warehouse.table(PRODUCTS, matching=product_filter)
            fifo_alerts = write_alerts.generate_fifo_alerts(violations, product_details)
            return fifo_alerts.select(*write_alerts.REPORT_COLUMNS)

        return {
            **writes,
            job: append(build_alerts),
            **_merge_inventory(warehouse, batches, changes),
        }

    _prepare_lookups(warehouse, options, "inventory_id", "product_id")
    run_ordered_stream(warehouse, job, process_batch, options, hold_back_hours)
    return warehouse.written(job)


def stream_inventory_upsert(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    options: StreamOptions = REPLAY_OPTIONS,
) -> DataFrame:
    """Upsert changes that may be late or duplicated, and return the current inventory.

    Each inventory batch tracks its `last_seq`, so an older change never overwrites a newer one.
    """
    warehouse = Warehouse(spark, source, output)
    job = "inventory_upsert"

    def process_batch(micro_batch_df: DataFrame) -> Writes:
        changes, writes = admit(warehouse, job, micro_batch_df, "inventory_id")
        return {
            **writes,
            **_merge_inventory(
                warehouse, _read_changed_batches(warehouse, changes), changes
            ),
        }

    _prepare_lookups(warehouse, options, "inventory_id")
    run_stream(warehouse, job, {STOCK_CHANGES: "sent_at"}, process_batch, options)
    inventory = warehouse.table(INVENTORY)
    last_seqs = warehouse.written(progress_name(job))
    levels = inventory.select("inventory_id", "product_id", *IMAGE_COLUMN_SUFFIXES)
    return with_available(levels).join(last_seqs, "inventory_id", "left")


def stream_apply_updates(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    options: StreamOptions = REPLAY_OPTIONS,
) -> DataFrame:
    """Apply a stream of absolute and relative stock updates exactly once.

    Returns the stock level of each inventory batch after each update. Updates that match no batch
    are written to a separate table.
    """
    warehouse = Warehouse(spark, source, output)
    job = "batch_levels"

    def process_batch(micro_batch_df: DataFrame) -> Writes:
        pending_updates, writes = admit(warehouse, job, micro_batch_df, "product_id")
        stock = materialize(
            warehouse.table(
                INVENTORY, matching=build_key_filter(pending_updates, "product_id")
            )
        )
        changes = materialize(
            updates.derive_changes(pending_updates, stock, has_copies=False)
        )
        matched_batches = lookup_join(
            stock, changes.select("inventory_id").distinct(), "inventory_id", "semi"
        )
        levels = changes.select(
            "seq",
            "inventory_id",
            "old_quantity",
            "new_quantity",
            new_available().alias("new_available"),
            "new_status",
        )
        return {
            **writes,
            job: append(levels),
            f"{job}_unmatched": append(updates.unmatched(pending_updates, changes)),
            **_merge_inventory(warehouse, matched_batches, changes),
        }

    _prepare_lookups(warehouse, options, "product_id")
    run_stream(warehouse, job, {STOCK_UPDATES: "seq"}, process_batch, options)
    return warehouse.written(job)


def stream_reorder_crossings(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    hold_back_hours: int | None = None,
    options: StreamOptions = REPLAY_OPTIONS,
) -> DataFrame:
    """Emit one event when a product falls below its reorder point and one when it recovers.

    Returns all events so far. Unlike the per-batch alerts, they are based on the product's total,
    so each one is actionable for purchasing.
    """
    warehouse = Warehouse(spark, source, output)
    job = "reorder_crossings"

    def initialize_totals() -> Writes:
        totals = compute_live_totals(warehouse.table(INVENTORY)).select(
            *PRODUCT_TOTALS.columns
        )
        totals_write = Write(
            WriteMode.REPLACE, totals.repartitionByRange("product_id"), ["product_id"]
        )
        return {PRODUCT_TOTALS.name: totals_write}

    def process_batch(micro_batch_df: DataFrame) -> Writes:
        changes, writes = admit(warehouse, job, micro_batch_df, "product_id")
        deltas = changes.groupBy("product_id").agg(
            F.sum(available_delta()).alias("moved")
        )
        product_filter = build_key_filter(changes, "product_id")
        stored_totals, thresholds = warehouse.tables(
            PRODUCT_TOTALS, REORDER_POINTS, matching=product_filter
        )
        old_totals = materialize(
            deltas.join(stored_totals, "product_id", "left").fillna({"available": 0})
        )
        new_totals = old_totals.withColumn(
            "available", F.col("available") + F.col("moved")
        ).drop("moved")
        thresholds = thresholds.select("product_id", "reorder_point")
        opening_levels = old_totals.drop("moved").join(thresholds, "product_id")
        return {
            **writes,
            job: append(
                lambda: stock_levels.find_threshold_crossings(changes, opening_levels)
            ),
            PRODUCT_TOTALS.name: warehouse.upsert(PRODUCT_TOTALS, new_totals),
        }

    warehouse.run_once(f"{PRODUCT_TOTALS.name}/opening", initialize_totals)
    run_ordered_stream(warehouse, job, process_batch, options, hold_back_hours)
    return warehouse.written(job)


def _prepare_lookups(warehouse: Warehouse, options: StreamOptions, *keys: str) -> None:
    """Sort the inventory once for a live feed. A replay does a full scan per delivery anyway."""
    if options.inbox:
        warehouse.keep_sorted(INVENTORY, *keys)


def _read_changed_batches(warehouse: Warehouse, changes: DataFrame) -> DataFrame:
    """Read the stored inventory batches affected by `changes`."""
    return warehouse.table(
        INVENTORY, matching=build_key_filter(changes, "inventory_id")
    )


def _merge_inventory(
    warehouse: Warehouse, batches: DataFrame, changes: DataFrame
) -> Writes:
    merged = with_available(change_feed.merge_changes(batches, changes))
    return {INVENTORY.name: warehouse.upsert(INVENTORY, merged)}


def _find_fifo_violations(
    warehouse: Warehouse, changes: DataFrame, batches: DataFrame, products: KeyFilter
) -> DataFrame:
    """Find non-FIFO picks, given the changed `batches` and the unchanged stock of `products`."""
    unchanged_batches = warehouse.table(INVENTORY, matching=products).join(
        batches, "inventory_id", "left_anti"
    )
    stock = materialize(
        unchanged_batches.unionByName(batches).filter(available_quantity() > 0)
    )
    return fifo.out_of_order_picks(changes, stock, has_copies=False)
