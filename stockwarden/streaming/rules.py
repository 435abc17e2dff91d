"""Streaming jobs that process each change independently, so arrival order does not matter.

Alerts and ledger entries retain the `seq` of their source change. The output therefore doubles as
deduplication state, and duplicates are detected no matter how late they arrive.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwarden.functions.changes import requires_ledger_entry
from stockwarden.functions.values import any_of
from stockwarden.operators import ledger, stock_levels, write_alerts
from stockwarden.operators.write_alerts import REPORT_COLUMNS, WriteRule
from stockwarden.scale.joins import build_key_filter
from stockwarden.session import materialize
from stockwarden.sources.deliveries import drop_existing_keys
from stockwarden.sources.runs import Writes, append
from stockwarden.sources.schemas import (
    BIGINT,
    PRODUCTS,
    REORDER_POINTS,
    STOCK_CHANGES,
    TEXT,
    TIMESTAMP,
    Table,
    memory,
)
from stockwarden.sources.warehouse import Warehouse
from stockwarden.streaming.runner import REPLAY_OPTIONS, StreamOptions, run_stream

HOURLY_MOVEMENTS = memory(
    "hourly_movements",
    hour_start=TIMESTAMP,
    category=TEXT,
    timely_changes=BIGINT,
    late_changes=BIGINT,
    units_in=BIGINT,
    units_out=BIGINT,
)
COUNTED_CHANGES = "counted_changes"
LATE_CHANGES = "late_changes"
LEDGER_ENTRIES = "ledger_entries"

_FEEDS_BY_SENT_AT = {STOCK_CHANGES: "sent_at"}


def stream_receipt_alerts(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    options: StreamOptions = REPLAY_OPTIONS,
) -> DataFrame:
    """Alert on receipts of expired or near-expiry stock. Returns all alerts so far."""
    warehouse = Warehouse(spark, source, output)
    rules = write_alerts.receipt_rules()
    return _run_alert_stream(warehouse, "receipt_alerts", rules, [PRODUCTS], options)


def stream_stock_alerts(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    options: StreamOptions = REPLAY_OPTIONS,
) -> DataFrame:
    """Alert on low stock, stockouts and count discrepancies in updates. Returns alerts so far."""
    warehouse = Warehouse(spark, source, output)
    rules = write_alerts.update_rules()
    return _run_alert_stream(
        warehouse, "stock_alerts", rules, [PRODUCTS, REORDER_POINTS], options
    )


def _run_alert_stream(
    warehouse: Warehouse,
    job: str,
    rules: list[WriteRule],
    lookup_tables: list[Table],
    options: StreamOptions,
) -> DataFrame:
    def prepare(changes: DataFrame) -> DataFrame:
        return changes.filter(any_of(rule.screen for rule in rules))

    def process_batch(changes: DataFrame) -> Writes:
        new_changes = drop_existing_keys(warehouse, job, changes)
        alerts = write_alerts.generate_alerts(
            new_changes, rules, *warehouse.tables(*lookup_tables)
        )
        return {job: append(alerts.select(*REPORT_COLUMNS))}

    run_stream(warehouse, job, _FEEDS_BY_SENT_AT, process_batch, options, prepare)
    return warehouse.written(job)


def stream_movement_ledger(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    options: StreamOptions = REPLAY_OPTIONS,
) -> DataFrame:
    """Record each quantity or status change in the ledger once. Returns all entries so far."""
    warehouse = Warehouse(spark, source, output)

    def prepare(changes: DataFrame) -> DataFrame:
        return changes.filter(requires_ledger_entry())

    def process_batch(changes: DataFrame) -> Writes:
        new_changes = drop_existing_keys(warehouse, LEDGER_ENTRIES, changes)
        return {LEDGER_ENTRIES: append(ledger.book_changes(new_changes))}

    run_stream(
        warehouse, LEDGER_ENTRIES, _FEEDS_BY_SENT_AT, process_batch, options, prepare
    )
    return warehouse.written(LEDGER_ENTRIES)


def stream_hourly_movements(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    late_after_hours: int = 1,
    options: StreamOptions = REPLAY_OPTIONS,
) -> DataFrame:
    """Incrementally update and return hourly totals of inbound and outbound units per category.

    Changes that were sent late are counted and written to `late_changes`, but do not affect the
    unit totals. Each change is counted exactly once, no matter how far out of order it arrives.
    """
    warehouse = Warehouse(spark, source, output)
    allowed_delay = timedelta(hours=late_after_hours)
    keys = HOURLY_MOVEMENTS.columns[:2]
    metrics = HOURLY_MOVEMENTS.columns[2:]

    def process_batch(batch_df: DataFrame) -> Writes:
        changes = materialize(
            drop_existing_keys(warehouse, COUNTED_CHANGES, batch_df).distinct()
        )
        products = warehouse.table(PRODUCTS)
        deltas = materialize(
            stock_levels.aggregate_hourly_flows(changes, products, allowed_delay)
        )
        existing = warehouse.table(
            HOURLY_MOVEMENTS, matching=build_key_filter(deltas, *keys)
        )
        totals = (
            deltas.unionByName(existing)
            .groupBy(*keys)
            .agg(*(F.sum(c).alias(c) for c in metrics))
        )
        return {
            HOURLY_MOVEMENTS.name: warehouse.upsert(HOURLY_MOVEMENTS, totals, *keys),
            LATE_CHANGES: append(changes.filter(stock_levels.is_late(allowed_delay))),
            COUNTED_CHANGES: append(changes.select("seq")),
        }

    run_stream(
        warehouse, HOURLY_MOVEMENTS.name, _FEEDS_BY_SENT_AT, process_batch, options
    )
    return warehouse.table(HOURLY_MOVEMENTS)
