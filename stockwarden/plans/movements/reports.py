"""Reports on queued stock updates and the change data capture (CDC) feed."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from stockwarden.functions.changes import IMAGE_COLUMN_SUFFIXES
from stockwarden.functions.clock import start_of_day
from stockwarden.operators import (
    backfill,
    change_feed,
    counting,
    fifo,
    stock_levels,
    updates,
    write_alerts,
)
from stockwarden.operators.rows import with_available
from stockwarden.operators.write_alerts import REPORT_COLUMNS, WriteRule
from stockwarden.policy import (
    COUNT_TOLERANCE,
    EXPIRY_WINDOW_DAYS,
    FIRST_CLOSE,
    OPENING_DATE,
)
from stockwarden.sources.schemas import (
    INVENTORY,
    PRODUCTS,
    REORDER_POINTS,
    STOCK_CHANGES,
    STOCK_UPDATES,
    Table,
)
from stockwarden.sources.warehouse import read


def batch_stock_alerts(spark: SparkSession, source: str) -> DataFrame:
    """List the alerts for updates that leave a batch low on stock or out of stock."""
    rules = [write_alerts.low_stock_rule(), write_alerts.out_of_stock_rule()]
    return _build_alert_report(spark, source, rules, REORDER_POINTS)


def batch_low_stock(spark: SparkSession, source: str) -> DataFrame:
    """List the alerts for updates that leave a batch below its product's reorder point."""
    return _build_alert_report(
        spark, source, [write_alerts.low_stock_rule()], REORDER_POINTS
    )


def batch_out_of_stock(spark: SparkSession, source: str) -> DataFrame:
    """List the alerts for updates that leave a batch without available units."""
    return _build_alert_report(spark, source, [write_alerts.out_of_stock_rule()])


def receipt_expiry_alerts(
    spark: SparkSession, source: str, *, expiry_days: int = EXPIRY_WINDOW_DAYS
) -> DataFrame:
    """List the alerts for batches received expired or near expiry."""
    return _build_alert_report(spark, source, write_alerts.receipt_rules(expiry_days))


def received_expired(spark: SparkSession, source: str) -> DataFrame:
    """List the alerts for batches received expired, which should be returned to the supplier."""
    return _build_alert_report(spark, source, [write_alerts.received_expired_rule()])


def received_near_expiry(
    spark: SparkSession, source: str, *, expiry_days: int = EXPIRY_WINDOW_DAYS
) -> DataFrame:
    """List the alerts for batches received near expiry, which should be sold first."""
    return _build_alert_report(
        spark, source, [write_alerts.received_near_expiry_rule(expiry_days)]
    )


def count_discrepancy_alerts(
    spark: SparkSession, source: str, *, tolerance: int = COUNT_TOLERANCE
) -> DataFrame:
    """List the alerts for physical counts that adjust a batch by more than the tolerance."""
    return _build_alert_report(
        spark, source, [write_alerts.count_discrepancy_rule(tolerance)]
    )


def _build_alert_report(
    spark: SparkSession, source: str, rules: list[WriteRule], *more: Table
) -> DataFrame:
    changes, *lookup_dfs = read(spark, source, STOCK_CHANGES, PRODUCTS, *more)
    return write_alerts.generate_alerts(changes, rules, *lookup_dfs).select(
        *REPORT_COLUMNS
    )


def fifo_violation_alerts(spark: SparkSession, source: str) -> DataFrame:
    """List the warnings for perishable batches picked while older stock was available."""
    changes, inventory, products = read(
        spark, source, STOCK_CHANGES, INVENTORY, PRODUCTS
    )
    violations = fifo.out_of_order_picks(changes, inventory)
    return write_alerts.generate_fifo_alerts(violations, products).select(
        *REPORT_COLUMNS
    )


def fifo_skipped_stock(spark: SparkSession, source: str) -> DataFrame:
    """Report the stock each FIFO violation skipped and the batch that should have been picked."""
    return fifo.skipped_stock(*read(spark, source, STOCK_CHANGES, INVENTORY))


def derive_changes(spark: SparkSession, source: str) -> DataFrame:
    """Preview the before and after images of every batch affected by each queued update."""
    changes = updates.derive_changes(*read(spark, source, STOCK_UPDATES, INVENTORY))
    image_cols = (
        f"{prefix}_{suffix}"
        for suffix in IMAGE_COLUMN_SUFFIXES.values()
        for prefix in ("old", "new")
    )
    return changes.select("seq", "inventory_id", "event_ts", *image_cols)


def inventory_as_of(
    spark: SparkSession, source: str, *, day: date = FIRST_CLOSE
) -> DataFrame:
    """Rebuild the inventory snapshot as of the start of a day, for a point-in-time audit."""
    inventory, changes = read(spark, source, INVENTORY, STOCK_CHANGES)
    prior_changes = changes.filter(changes["event_ts"] < start_of_day(day))
    return with_available(change_feed.merge_changes(inventory, prior_changes))


def change_feed_audit(spark: SparkSession, source: str) -> DataFrame:
    """Find gaps in the change feed, where a row image is inconsistent with the previous state."""
    return change_feed.audit_feed(*read(spark, source, INVENTORY, STOCK_CHANGES))


def health_check_backfill(
    spark: SparkSession, source: str, *, first_day: date = OPENING_DATE, days: int = 90
) -> DataFrame:
    """Count the alerts that the daily health check would have raised on each day of a period."""
    tables = read(spark, source, PRODUCTS, INVENTORY, REORDER_POINTS, STOCK_CHANGES)
    return backfill.count_daily_findings(
        *tables, first_day, first_day + timedelta(days - 1)
    )


def daily_stock_levels(
    spark: SparkSession, source: str, *, first_day: date = OPENING_DATE, days: int = 90
) -> DataFrame:
    """Compute each product's end-of-day available stock, including days without changes."""
    tables = read(spark, source, PRODUCTS, INVENTORY, STOCK_CHANGES)
    return stock_levels.compute_daily_levels(
        *tables, first_day, first_day + timedelta(days - 1)
    )


def low_stock_episodes(spark: SparkSession, source: str) -> DataFrame:
    """Find when, for how long and by how much each product was below its reorder point."""
    changes, *opening_tables = read(
        spark, source, STOCK_CHANGES, REORDER_POINTS, INVENTORY
    )
    return stock_levels.low_stock_episodes(
        changes, stock_levels.compute_opening_levels(*opening_tables)
    )


def low_stock_false_alarms(spark: SparkSession, source: str) -> DataFrame:
    """Count the batch-level stock alerts raised while the product had sufficient total stock."""
    changes, *opening_tables = read(
        spark, source, STOCK_CHANGES, REORDER_POINTS, INVENTORY
    )
    return stock_levels.count_false_alarms(
        changes, stock_levels.compute_opening_levels(*opening_tables)
    )


def shrinkage_by_zone(
    spark: SparkSession, source: str, *, tolerance: int = COUNT_TOLERANCE
) -> DataFrame:
    """Aggregate the shrinkage found by physical counts, and its cost, by zone and month."""
    return counting.shrinkage(
        *read(spark, source, STOCK_CHANGES, INVENTORY, PRODUCTS), tolerance
    )
