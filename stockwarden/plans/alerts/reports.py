"""Reports on the stored alerts."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from stockwarden.operators import alert_history, alert_queue
from stockwarden.policy import OPENING_DATE
from stockwarden.sources.schemas import ALERTS, PRODUCTS, STOCK_LEDGER
from stockwarden.sources.warehouse import read


def active_alerts(
    spark: SparkSession, source: str, *, today: date = OPENING_DATE
) -> DataFrame:
    """List the open alerts as a work queue, most severe and then newest first."""
    return alert_queue.get_active_alerts(*read(spark, source, ALERTS, PRODUCTS), today)


def alert_summary(spark: SparkSession, source: str) -> DataFrame:
    """Count total and unresolved alerts by type and severity."""
    return alert_queue.summarize_by_type(*read(spark, source, ALERTS))


def product_alert_summary(spark: SparkSession, source: str) -> DataFrame:
    """Rank products by alert count to identify recurring problems."""
    return alert_queue.summarize_by_product(*read(spark, source, ALERTS, PRODUCTS))


def latest_alert_by_type(spark: SparkSession, source: str) -> DataFrame:
    """Return the latest alert of each type, to check that each rule is firing."""
    return alert_queue.get_latest_by_type(*read(spark, source, ALERTS))


def recent_alerts(spark: SparkSession, source: str, *, count: int = 10) -> DataFrame:
    """Return the most recent alerts, including resolved ones."""
    return alert_queue.get_most_recent_alerts(*read(spark, source, ALERTS), count)


def next_open_alert(spark: SparkSession, source: str) -> DataFrame:
    """Return the id of the first unresolved alert."""
    return alert_queue.get_next_open_alert_id(*read(spark, source, ALERTS))


def alert_incidents(spark: SparkSession, source: str) -> DataFrame:
    """Group repeated alerts for the same product and problem into distinct incidents."""
    return alert_history.group_into_incidents(*read(spark, source, ALERTS))


def alert_backlog_daily(
    spark: SparkSession, source: str, *, today: date = OPENING_DATE, days: int = 365
) -> DataFrame:
    """Report the backlog for each past day, comparing alerts raised with alerts resolved."""
    period = today - timedelta(days), today - timedelta(1)
    return alert_history.daily_backlog(*read(spark, source, ALERTS), *period)


def alert_resolution_times(spark: SparkSession, source: str) -> DataFrame:
    """Report the mean, median and 90th percentile of alert resolution time."""
    return alert_history.resolution_times(*read(spark, source, ALERTS))


def restock_after_alert(spark: SparkSession, source: str) -> DataFrame:
    """Measure the time from each low-stock alert to restock, and the units sold in between."""
    return alert_history.restocks_after_alerts(
        *read(spark, source, ALERTS, STOCK_LEDGER)
    )
