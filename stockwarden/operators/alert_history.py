"""Historical alert analysis: incidents, backlog, resolution times and restocking."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockwarden.functions.alerts import is_open
from stockwarden.functions.clock import (
    MICROS_PER_DAY,
    MICROS_PER_HOUR,
    days_since,
    micros_between,
    utc_date,
    utc_month,
)
from stockwarden.functions.stock import (
    has_positive_quantity,
    is_transaction_type,
    sum_if,
)
from stockwarden.operators.rows import union_by_name
from stockwarden.scale.joins import lookup_join
from stockwarden.scale.ordered import (
    with_window_measures,
    last_before,
    resolve_level,
    level_before,
    with_group_rank,
)
from stockwarden.scale.series import build_dense_series


def group_into_incidents(alerts: DataFrame) -> DataFrame:
    """Sessionize alerts into incidents by product and type, with a maximum gap of 24 hours.

    Same-day alerts always share an incident, so they are pre-aggregated. This limits each window
    partition to one row per day, regardless of how many alerts a product raises.
    """
    group_keys = ["product_id", "alert_type"]
    count_cols = ("alert_count", "critical_count", "unresolved")
    daily_totals = (
        alerts.filter(F.col("created_at").isNotNull())
        .groupBy(*group_keys, utc_date("created_at").alias("day"))
        .agg(
            F.min(F.struct("created_at", "alert_id")).alias("first"),
            F.max("created_at").alias("last_seen_at"),
            F.count("*").alias("alert_count"),
            F.count_if(F.col("severity") == "CRITICAL").alias("critical_count"),
            F.count_if(is_open()).alias("unresolved"),
        )
    )
    window = Window.partitionBy(*group_keys).orderBy("day")
    gap_micros = micros_between(F.lag("last_seen_at").over(window), "first.created_at")
    return (
        daily_totals.withColumn("starts_anew", gap_micros > MICROS_PER_DAY)
        .withColumn("incident", F.count_if("starts_anew").over(window))
        .groupBy(*group_keys, "incident")
        .agg(
            F.min_by("first.alert_id", "day").alias("first_alert_id"),
            F.min("first.created_at").alias("started_at"),
            F.max("last_seen_at").alias("last_seen_at"),
            *(F.sum(name).alias(name) for name in count_cols),
        )
        .select(
            "first_alert_id", *group_keys, "started_at", "last_seen_at", *count_cols
        )
    )


def daily_backlog(alerts: DataFrame, first_day: date, last_day: date) -> DataFrame:
    """Count raised, closed and still-open alerts per day, type and severity."""
    group_keys = ["alert_type", "severity"]
    is_closed = F.col("is_resolved") & F.col("resolved_at").isNotNull()
    closed_at = F.when(is_closed, F.greatest("created_at", "resolved_at"))
    event_times = alerts.filter(
        F.col("created_at").isNotNull() & (is_open() | is_closed)
    ).select(
        *group_keys,
        F.posexplode(F.array("created_at", closed_at)).alias("closed", "moment"),
    )
    events = event_times.select(
        *group_keys,
        days_since(first_day, utc_date("moment")).alias("period"),
        (1 - F.col("closed")).alias("raised"),
        "closed",
        (1 - 2 * F.col("closed")).alias("growth"),
    )
    return build_dense_series(
        events, group_keys, (last_day - first_day).days + 1, "growth"
    ).select(
        F.date_add(F.lit(first_day), "period").alias("backlog_date"),
        *group_keys,
        "raised",
        "closed",
        F.col("balance").alias("open_at_end"),
    )


def resolution_times(alerts: DataFrame) -> DataFrame:
    """Summarize alert resolution times per month, type and severity, with exact percentiles.

    Percentiles are computed from a distributed ranking because Spark's `percentile` would hold
    all durations of a group in one task's memory.
    """
    group_keys = ["month_start", "alert_type", "severity"]
    elapsed = micros_between("created_at", "resolved_at")
    durations = alerts.filter(F.col("created_at").isNotNull()).select(
        utc_month("created_at").alias("month_start"),
        "alert_type",
        "severity",
        "alert_id",
        F.when(F.col("is_resolved") & (elapsed >= 0), elapsed / MICROS_PER_HOUR).alias(
            "hours"
        ),
    )
    totals = durations.groupBy(*group_keys).agg(
        F.count("*").alias("alert_count"),
        F.count("hours").alias("timed_count"),
        F.count_if(F.col("hours") <= 24).alias("within_24h"),
        F.avg("hours").alias("mean_hours"),
    )
    ranked = with_group_rank(
        durations.dropna(subset="hours"), "rank", group_keys, ["hours", "alert_id"]
    )
    percentiles = ranked.groupBy(*group_keys).agg(
        _percentile("hours", 0.5).alias("median_hours"),
        _percentile("hours", 0.9).alias("p90_hours"),
    )
    return totals.join(percentiles, group_keys, "left")


def _percentile(col_name: str, quantile: float) -> Column:
    """Aggregate ranked rows to a percentile by interpolating between the two nearest ranks."""
    distance = F.abs(F.col("rank") - 1 - quantile * (F.col("group_size") - 1))
    return sum_if(distance < 1, (1 - distance) * F.col(col_name))


def restocks_after_alerts(alerts: DataFrame, ledger: DataFrame) -> DataFrame:
    """Find the product's next receipt after each low-stock alert and the units sold in between.

    Alerts, sales and receipts are unioned and scanned in reverse chronological order, which
    avoids a range join between alerts and later ledger rows.
    """
    low_stock_alerts = alerts.filter(
        (F.col("alert_type") == "LOW_STOCK") & F.col("created_at").isNotNull()
    )
    first_alert_times = low_stock_alerts.groupBy("product_id").agg(
        F.min("created_at").alias("since")
    )
    transactions = ledger.filter(
        is_transaction_type("SOLD", "RECEIVED") & has_positive_quantity()
    )
    movements = (
        lookup_join(transactions, first_alert_times, "product_id", "inner")
        .filter(F.col("created_at") > F.col("since"))
        .select(
            "product_id", "created_at", "transaction_type", "transaction_id", "quantity"
        )
    )
    events = union_by_name(
        low_stock_alerts.select("product_id", "created_at", "alert_id"), movements
    )
    # On timestamp ties, alerts sort first to exclude simultaneous transactions, and receipts sort
    # last so their reset discards simultaneous sales. Among tied receipts, the lowest id is used.
    tiebreaker = (
        F.when(is_transaction_type("RECEIVED"), 2)
        .when(is_transaction_type("SOLD"), 1)
        .otherwise(0)
    )
    receipt = F.when(
        is_transaction_type("RECEIVED"),
        F.struct("transaction_id", "created_at", "quantity"),
    )
    windowed = with_window_measures(
        events,
        ["product_id"],
        [F.desc("created_at"), tiebreaker, F.desc("transaction_id"), "alert_id"],
        restock=last_before(receipt),
        sold=level_before(
            reset=F.when(is_transaction_type("RECEIVED"), 0),
            delta=F.when(is_transaction_type("SOLD"), F.col("quantity")),
        ),
    )
    return windowed.filter(F.col("alert_id").isNotNull()).select(
        "alert_id",
        "product_id",
        F.col("restock.transaction_id").alias("restock_id"),
        F.col("restock.created_at").alias("restocked_at"),
        F.col("restock.quantity").alias("restock_units"),
        (micros_between("created_at", "restock.created_at") / MICROS_PER_HOUR).alias(
            "wait_hours"
        ),
        resolve_level("sold", F.lit(0)).alias("sold_meanwhile"),
    )
