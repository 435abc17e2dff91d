"""Backfill daily health check findings for a date range in one pass over the change feed.

To avoid rebuilding the inventory for every day, each batch state becomes a positive delta on its
start day and a negative delta on its end day. Running totals of the deltas give the daily values.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockwarden.functions.clock import days_since, start_of_day, utc_date
from stockwarden.functions.stock import (
    available_quantity,
    has_positive_quantity,
    is_active_batch,
    is_summer_product,
    or_zero,
)
from stockwarden.operators.change_feed import as_batches
from stockwarden.operators.health import is_low, is_over_capacity
from stockwarden.operators.rows import union_by_name
from stockwarden.policy import EXPIRY_WINDOW_DAYS, OFF_SEASON_MONTHS

_STATE_COLUMNS = (
    "product_id",
    "expiry_date",
    "quantity",
    "reserved_quantity",
    "status",
)
_STOCK_METRICS = ("available", "on_hand", "near_expiry", "expired")
_FINDING_TYPES = ("low_stock", "near_expiry", "expired", "overstock")


def count_daily_findings(
    products: DataFrame,
    inventory: DataFrame,
    reorder_points: DataFrame,
    changes: DataFrame,
    first_day: date,
    last_day: date,
    expiry_days: int = EXPIRY_WINDOW_DAYS,
) -> DataFrame:
    """Count alerts per rule at the end of each day from `first_day` to `last_day`, inclusive."""
    num_days = (last_day - first_day).days + 1
    stock_deltas = _compute_stock_deltas(
        _build_live_intervals(inventory, changes, first_day, num_days),
        first_day,
        expiry_days,
    )
    catalog = products.join(reorder_points, "product_id", "left")
    day_zero_row = products.sparkSession.range(1).select(F.lit(0).alias("day"))

    def sum_by_day(df: DataFrame) -> DataFrame:
        return df.groupBy("day").agg(
            *(or_zero(F.sum(name)).alias(name) for name in _FINDING_TYPES)
        )

    finding_deltas = _compute_finding_deltas(
        stock_deltas.filter(F.col("day") < num_days), catalog
    )
    daily_deltas = sum_by_day(union_by_name(finding_deltas, day_zero_row))
    carried_forward = daily_deltas.withColumn(
        "day", F.explode(F.sequence("day", F.lit(num_days - 1)))
    )
    check_date = F.date_add(F.lit(first_day), "day")
    is_off_season = F.month(check_date).isin(*OFF_SEASON_MONTHS)
    return (
        sum_by_day(carried_forward)
        .withColumn("overstock", F.when(is_off_season, F.col("overstock")).otherwise(0))
        .select(check_date.alias("check_date"), *_FINDING_TYPES)
    )


def _build_live_intervals(
    inventory: DataFrame, changes: DataFrame, first_day: date, num_days: int
) -> DataFrame:
    """Return each active batch state with its validity interval `[start, end)` in day offsets."""
    day = F.greatest(days_since(first_day, utc_date("event_ts")), F.lit(0))
    daily_states = (
        as_batches(
            changes.filter(
                F.col("event_ts") < start_of_day(first_day + timedelta(num_days))
            )
        )
        .groupBy("inventory_id", day.alias("day"))
        .agg(
            F.max("seq").alias("seq"),
            F.max_by(F.struct(*_STATE_COLUMNS), "seq").alias("state"),
        )
    )
    initial_states = inventory.select(
        "inventory_id", F.lit(-1).alias("day"), F.struct(*_STATE_COLUMNS).alias("state")
    )
    # Each batch has at most one row per day here. Use the highest seq so far, regardless of date.
    window = Window.partitionBy("inventory_id").orderBy("day")
    intervals = union_by_name(daily_states, initial_states).select(
        F.coalesce(F.max_by("state", "seq").over(window), "state").alias("state"),
        F.greatest("day", F.lit(0)).alias("start"),
        F.lead("day", default=num_days).over(window).alias("end"),
    )
    return intervals.select("state.*", "start", "end").filter(is_active_batch())


def _compute_stock_deltas(
    intervals: DataFrame, first_day: date, expiry_days: int
) -> DataFrame:
    """Convert batch state intervals to `_STOCK_METRICS` deltas with their product and day."""

    def build_interval_deltas(
        start: Column, end: Column, condition: Column, **amounts: Column
    ) -> list[Column]:
        start, end = F.greatest("start", start), F.least("end", end)
        metrics = {
            name: amounts.get(name, F.lit(0)).cast("long") for name in _STOCK_METRICS
        }

        def build_delta(day: Column, sign: int) -> Column:
            signed = ((value * sign).alias(name) for name, value in metrics.items())
            return F.when(
                condition & (start < end), F.struct(day.alias("day"), *signed)
            )

        return [build_delta(start, 1), build_delta(end, -1)]

    expiry_day = days_since(first_day, "expiry_date")
    is_perishable = has_positive_quantity() & expiry_day.isNotNull()
    full_interval = (F.col("start"), F.col("end"), F.lit(True))
    deltas = F.array(
        *build_interval_deltas(
            *full_interval,
            available=or_zero(available_quantity()),
            on_hand=F.col("quantity"),
        ),
        *build_interval_deltas(
            expiry_day - expiry_days, expiry_day, is_perishable, near_expiry=F.lit(1)
        ),
        *build_interval_deltas(
            expiry_day + 1, F.col("end"), is_perishable, expired=F.lit(1)
        ),
    )
    return intervals.select("product_id", F.inline(deltas))


def _compute_finding_deltas(stock_deltas: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compute each known product's daily deltas to the `_FINDING_TYPES` counts."""
    day_zero_rows = catalog.select("product_id", F.lit(0).alias("day"))
    daily_deltas = (
        union_by_name(stock_deltas, day_zero_rows)
        .groupBy("product_id", "day")
        .agg(*(or_zero(F.sum(name)).alias(name) for name in _STOCK_METRICS))
        .join(catalog, "product_id")
    )
    window = Window.partitionBy("product_id").orderBy("day")
    stock_levels = daily_deltas.withColumns(
        {name: F.sum(name).over(window) for name in ("available", "on_hand")}
    )

    def compute_flag_delta(condition: Column) -> Column:
        flag = or_zero(condition.cast("int"))
        return flag - F.lag(flag, default=0).over(window)

    return stock_levels.select(
        "day",
        compute_flag_delta(is_low()).alias("low_stock"),
        "near_expiry",
        "expired",
        compute_flag_delta(is_summer_product() & is_over_capacity()).alias("overstock"),
    )
