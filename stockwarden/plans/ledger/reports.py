"""Reports on the audit ledger."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stockwarden.functions.clock import month_start
from stockwarden.operators import ledger, sketches
from stockwarden.policy import OPENING_DATE
from stockwarden.sources.schemas import INVENTORY, PRODUCTS, STOCK_LEDGER
from stockwarden.sources.warehouse import read


def ledger_balance_audit(spark: SparkSession, source: str) -> DataFrame:
    """Find batches whose quantity does not match their ledger balance."""
    return ledger.unexplained_balances(*read(spark, source, STOCK_LEDGER, INVENTORY))


def ledger_double_postings(spark: SparkSession, source: str) -> DataFrame:
    """Find duplicate postings of the same movement under a new id."""
    return ledger.double_postings(*read(spark, source, STOCK_LEDGER))


def monthly_stock_rollforward(
    spark: SparkSession, source: str, *, today: date = OPENING_DATE, months: int = 24
) -> DataFrame:
    """Roll each product's stock forward from opening to closing balance for each past month."""
    first_month = month_start(today, -months)
    return ledger.monthly_statements(
        *read(spark, source, STOCK_LEDGER), first_month, months
    )


def expired_sales_trace(spark: SparkSession, source: str) -> DataFrame:
    """List orders fulfilled with expired stock, so they can be recalled."""
    return ledger.sales_past_expiry(*read(spark, source, STOCK_LEDGER, INVENTORY))


def return_rates(spark: SparkSession, source: str) -> DataFrame:
    """Report the return rate and time to return by product and month of sale."""
    return ledger.return_rates(*read(spark, source, STOCK_LEDGER))


def approx_age_at_sale(spark: SparkSession, source: str) -> DataFrame:
    """Estimate stock age at the time of sale, to monitor stock rotation."""
    return sketches.estimate_age_at_sale(
        *read(spark, source, STOCK_LEDGER, INVENTORY, PRODUCTS)
    )


def approx_busiest_products(
    spark: SparkSession, source: str, *, min_share: float = 0.002
) -> DataFrame:
    """Find the ledger's most frequent products (heavy hitters) in one scan with bounded memory."""
    return sketches.find_frequent_products(
        *read(spark, source, STOCK_LEDGER), min_share
    )
