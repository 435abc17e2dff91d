"""Reports on current stock."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stockwarden.operators import (
    allocation,
    counting,
    health,
    position,
    reorder,
    valuation,
)
from stockwarden.policy import COUNT_TOLERANCE, EXPIRY_WINDOW_DAYS, OPENING_DATE
from stockwarden.sources.schemas import (
    ALERTS,
    BATCH_RECEIPTS,
    INVENTORY,
    PRODUCTS,
    REORDER_POINTS,
    STOCK_COUNTS,
    STOCK_UPDATES,
)
from stockwarden.sources.warehouse import read


def stock_position(spark: SparkSession, source: str) -> DataFrame:
    """Compute each product's on-hand and available units across its live batches."""
    return position.stock_position(*read(spark, source, PRODUCTS, INVENTORY))


def product_batches(
    spark: SparkSession, source: str, *, product_id: int | None = None
) -> DataFrame:
    """List batches and their locations for one product, or for all products in the stock-take."""
    if product_id is None:
        return position.product_batches(*read(spark, source, INVENTORY, STOCK_COUNTS))
    (inventory,) = read(spark, source, INVENTORY)
    batches = inventory.filter(inventory["product_id"] == product_id)
    return position.product_batches(batches, batches)


def batch_plausibility_audit(spark: SparkSession, source: str) -> DataFrame:
    """Find schema-valid batches whose implausible values distort stock, expiry and FIFO checks."""
    return position.find_implausible_batches(*read(spark, source, INVENTORY, PRODUCTS))


def low_stock(
    spark: SparkSession, source: str, *, today: date = OPENING_DATE
) -> DataFrame:
    """Preview the alerts for products below their reorder point, without storing them."""
    tables = read(spark, source, PRODUCTS, INVENTORY, REORDER_POINTS)
    return health.of_rule(health.product_alerts(*tables, today), health.LOW_STOCK)


def seasonal_overstock(
    spark: SparkSession, source: str, *, today: date = OPENING_DATE
) -> DataFrame:
    """Preview the alerts for summer products above capacity in winter, without storing them."""
    tables = read(spark, source, PRODUCTS, INVENTORY, REORDER_POINTS)
    return health.of_rule(health.product_alerts(*tables, today), health.OVERSTOCK)


def near_expiry(
    spark: SparkSession,
    source: str,
    *,
    today: date = OPENING_DATE,
    expiry_days: int = EXPIRY_WINDOW_DAYS,
) -> DataFrame:
    """Preview the alerts for live batches near expiry, without storing them."""
    alerts = health.batch_alerts(
        *read(spark, source, PRODUCTS, INVENTORY), today, expiry_days
    )
    return health.of_rule(alerts, health.NEAR_EXPIRY)


def expired_stock(
    spark: SparkSession, source: str, *, today: date = OPENING_DATE
) -> DataFrame:
    """Preview the alerts for live batches that have expired, without storing them."""
    alerts = health.batch_alerts(
        *read(spark, source, PRODUCTS, INVENTORY), today, expiry_days=0
    )
    return health.of_rule(alerts, health.EXPIRED)


def reconcile_alerts(
    spark: SparkSession, source: str, *, tolerance: int = COUNT_TOLERANCE
) -> DataFrame:
    """Preview the stock-take's discrepancy alerts at a given tolerance, without storing them."""
    tables = read(spark, source, STOCK_COUNTS, PRODUCTS, INVENTORY)
    return counting.discrepancy_alerts(counting.reconcile(*tables, tolerance))


def stock_take_recounts(
    spark: SparkSession, source: str, *, tolerance: int = COUNT_TOLERANCE
) -> DataFrame:
    """List the products with missing or conflicting counts in the stock-take."""
    return counting.recount_list(
        *read(spark, source, STOCK_COUNTS, PRODUCTS, INVENTORY), tolerance
    )


def threshold_audit(spark: SparkSession, source: str) -> DataFrame:
    """Find products whose missing or misordered thresholds suppress or distort stock alerts."""
    return reorder.audit_thresholds(
        *read(spark, source, PRODUCTS, INVENTORY, REORDER_POINTS)
    )


def replenishment_orders(spark: SparkSession, source: str) -> DataFrame:
    """Build a priced purchase list for low-stock products, net of pending receipts."""
    tables = read(spark, source, PRODUCTS, INVENTORY, REORDER_POINTS, BATCH_RECEIPTS)
    return reorder.build_purchase_list(*tables)


def seasonal_reorder_year(
    spark: SparkSession, source: str, *, today: date = OPENING_DATE, months: int = 12
) -> DataFrame:
    """Project summer products' reorder points over a year of compounding monthly reviews."""
    tables = read(spark, source, REORDER_POINTS, PRODUCTS, INVENTORY)
    return reorder.project_seasonal_reviews(*tables, today, months)


def inventory_valuation(
    spark: SparkSession, source: str, *, today: date = OPENING_DATE
) -> DataFrame:
    """Report live stock value and age by zone and category, with subtotals and a grand total."""
    return valuation.compute_valuation(*read(spark, source, INVENTORY, PRODUCTS), today)


def expiry_exposure(
    spark: SparkSession,
    source: str,
    *,
    today: date = OPENING_DATE,
    expiry_days: int = EXPIRY_WINDOW_DAYS,
) -> DataFrame:
    """Compute the value of each product's live stock that is expired or near expiry."""
    return valuation.compute_expiry_exposure(
        *read(spark, source, INVENTORY, PRODUCTS), today, expiry_days
    )


def overstock_exposure(
    spark: SparkSession, source: str, *, today: date = OPENING_DATE
) -> DataFrame:
    """Report the value and weight of stock above capacity, along with inbound quantities."""
    tables = read(spark, source, PRODUCTS, INVENTORY, REORDER_POINTS, BATCH_RECEIPTS)
    return valuation.compute_overstock_exposure(*tables, today)


def cycle_count_plan(
    spark: SparkSession,
    source: str,
    *,
    today: date = OPENING_DATE,
    interval_days: int = 90,
) -> DataFrame:
    """List each zone's batches overdue for a cycle count, disputed and high-value ones first."""
    tables = read(spark, source, INVENTORY, PRODUCTS, ALERTS)
    return counting.cycle_count_queue(*tables, today, interval_days)


def audit_sample(
    spark: SparkSession, source: str, *, one_in: int = 20, seed: int = 0
) -> DataFrame:
    """Draw a reproducible sample of stocked batches, stratified by zone, for an audit count."""
    return counting.zone_sample(*read(spark, source, INVENTORY), one_in, seed)


def fifo_pick_list(
    spark: SparkSession, source: str, *, today: date = OPENING_DATE
) -> DataFrame:
    """Build a pick list that allocates each queued pick to batches in FIFO order."""
    return allocation.build_pick_list(
        *read(spark, source, STOCK_UPDATES, INVENTORY), today
    )
