"""Demand reports derived from the stock ledger."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stockwarden.functions.clock import past_months_range
from stockwarden.operators import allocation, backtest, baskets, demand
from stockwarden.policy import OPENING_DATE, RECENT_SALES_DAYS
from stockwarden.sources.schemas import (
    INVENTORY,
    PRODUCTS,
    REORDER_POINTS,
    STOCK_LEDGER,
)
from stockwarden.sources.warehouse import read


def rolling_demand(spark: SparkSession, source: str) -> DataFrame:
    """Report daily sales and rolling totals for each product."""
    return demand.compute_rolling_totals(*read(spark, source, STOCK_LEDGER))


def days_of_cover(
    spark: SparkSession,
    source: str,
    *,
    today: date = OPENING_DATE,
    sales_days: int = RECENT_SALES_DAYS,
) -> DataFrame:
    """Flag products that will stock out within their lead time at the recent sales rate."""
    tables = read(spark, source, PRODUCTS, INVENTORY, REORDER_POINTS, STOCK_LEDGER)
    return demand.days_of_cover(*tables, today, sales_days)


def dead_stock(
    spark: SparkSession,
    source: str,
    *,
    today: date = OPENING_DATE,
    max_idle_days: int = 180,
) -> DataFrame:
    """Find products with stock on hand but no recent sales."""
    tables = read(spark, source, PRODUCTS, INVENTORY, STOCK_LEDGER)
    return demand.find_dead_stock(*tables, today, max_idle_days)


def expiry_waste_projection(
    spark: SparkSession,
    source: str,
    *,
    today: date = OPENING_DATE,
    sales_days: int = RECENT_SALES_DAYS,
) -> DataFrame:
    """Project how much of each perishable batch will expire unsold, to allow timely markdowns."""
    tables = read(spark, source, INVENTORY, STOCK_LEDGER)
    return allocation.project_waste(*tables, today, sales_days)


def abc_classification(
    spark: SparkSession, source: str, *, today: date = OPENING_DATE, months: int = 12
) -> DataFrame:
    """Classify products as A, B or C by sales value."""
    tables = read(spark, source, PRODUCTS, STOCK_LEDGER)
    return demand.assign_abc_classes(*tables, *past_months_range(today, months))


def seasonal_demand_index(
    spark: SparkSession, source: str, *, today: date = OPENING_DATE, months: int = 24
) -> DataFrame:
    """Compare observed demand seasonality with the fixed seasonal factors used by the review."""
    tables = read(spark, source, STOCK_LEDGER, PRODUCTS)
    return demand.compute_seasonal_index(*tables, *past_months_range(today, months))


def demand_based_reorder_points(
    spark: SparkSession,
    source: str,
    *,
    today: date = OPENING_DATE,
    months: int = 12,
    service_factor: float = 1.65,
) -> DataFrame:
    """Propose reorder points that cover lead-time demand, at a 95% service level by default."""
    tables = read(spark, source, REORDER_POINTS, STOCK_LEDGER)
    return demand.propose_reorder_points(
        *tables, *past_months_range(today, months), service_factor
    )


def intermittent_demand_rate(
    spark: SparkSession,
    source: str,
    *,
    today: date = OPENING_DATE,
    months: int = 24,
    smoothing: float = 0.1,
) -> DataFrame:
    """Estimate each product's daily demand using Croston's method for intermittent demand."""
    tables = read(spark, source, STOCK_LEDGER)
    return demand.compute_croston_rates(
        *tables, *past_months_range(today, months), smoothing
    )


def reorder_policy_backtest(
    spark: SparkSession, source: str, *, today: date = OPENING_DATE
) -> DataFrame:
    """Backtest order-up-to levels of 1x and 2x the reorder point on the past 12 months' demand."""
    tables = read(spark, source, REORDER_POINTS, STOCK_LEDGER)
    return backtest.simulate_policies(
        *tables, *past_months_range(today, 12), multiples=(1, 2)
    )


def co_ordered_products(
    spark: SparkSession, source: str, *, min_shared: int = 3
) -> DataFrame:
    """Find the pairs of products that are ordered together, so they can be restocked together."""
    return baskets.find_co_ordered_pairs(
        baskets.build_order_lines(*read(spark, source, STOCK_LEDGER)), min_shared
    )


def slotting_groups(
    spark: SparkSession, source: str, *, min_shared: int = 3, one_in: int = 10
) -> DataFrame:
    """Group the products that are often ordered together, so each group can share a location."""
    order_lines = baskets.build_order_lines(*read(spark, source, STOCK_LEDGER))
    return baskets.build_slotting_groups(order_lines, min_shared, one_in)
