"""Available stock per product over time, derived from the change feed."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockwarden.functions.changes import is_update, new_available, available_delta
from stockwarden.functions.clock import (
    days_since,
    to_micros,
    micros_between,
    utc_date,
    utc_hour,
)
from stockwarden.functions.stock import or_zero, sum_if, as_bigint
from stockwarden.operators.health import is_low
from stockwarden.operators.position import stock_position, with_live_totals
from stockwarden.operators.rows import union_by_name, with_product
from stockwarden.scale.joins import lookup_join
from stockwarden.scale.ordered import with_window_measures, sum_before
from stockwarden.scale.series import build_dense_series


def compute_daily_levels(
    products: DataFrame,
    inventory: DataFrame,
    changes: DataFrame,
    first_day: date,
    last_day: date,
) -> DataFrame:
    """Compute each product's daily closing available stock from `first_day` through `last_day`."""
    deltas = changes.select(
        "seq",
        "product_id",
        days_since(first_day, utc_date("event_ts")).alias("period"),
        available_delta().alias("net_change"),
    ).distinct()
    daily_deltas = deltas.groupBy("product_id", "period").agg(
        F.count("*").alias("change_count"), F.sum("net_change").alias("net_change")
    )
    opening_levels = stock_position(products, inventory).select(
        "product_id",
        F.lit(-1).alias("period"),
        F.lit(0).alias("change_count"),
        F.col("available").alias("net_change"),
    )
    events = daily_deltas.join(products, "product_id", "left_semi").unionByName(
        opening_levels
    )
    num_days = (last_day - first_day).days + 1
    return build_dense_series(events, ["product_id"], num_days, "net_change").select(
        "product_id",
        F.date_add(F.lit(first_day), "period").alias("stock_date"),
        F.col("balance").alias("closing_available"),
        "change_count",
        "net_change",
    )


def compute_opening_levels(
    reorder_points: DataFrame, inventory: DataFrame
) -> DataFrame:
    """Return the `reorder_point` and `available` stock for each product that has thresholds."""
    totals = with_live_totals(reorder_points, inventory)
    return totals.select("product_id", "reorder_point", "available")


def compute_running_levels(
    changes: DataFrame, opening_levels: DataFrame, *extra_columns: Column | str
) -> DataFrame:
    """Compute stock before and after each distinct change to a product in `opening_levels`."""
    deltas = changes.select(
        "seq", "product_id", available_delta().alias("moved"), *extra_columns
    ).distinct()
    cumulative_deltas = with_window_measures(
        lookup_join(deltas, opening_levels, "product_id", "inner"),
        ["product_id"],
        ["seq"],
        earlier=sum_before(F.col("moved")),
    )
    prior_level = F.col("available") + F.col("earlier")
    level_columns = {
        "opening": F.col("available"),
        "before": prior_level,
        "available": prior_level + F.col("moved"),
    }
    return cumulative_deltas.withColumns(level_columns).drop("earlier", "moved")


def _is_below_reorder_point(level_col: str = "before") -> Column:
    return F.col(level_col) < F.col("reorder_point")


def find_threshold_crossings(
    changes: DataFrame, opening_levels: DataFrame
) -> DataFrame:
    """Find changes where stock falls below the reorder point or recovers to at least that level."""
    levels = compute_running_levels(
        changes.filter(available_delta() != 0), opening_levels, "event_ts"
    )
    return levels.filter(is_low() != _is_below_reorder_point()).select(
        "seq",
        "product_id",
        "event_ts",
        F.when(is_low(), "FELL").otherwise("RECOVERED").alias("crossing"),
        "available",
    )


def low_stock_episodes(changes: DataFrame, opening_levels: DataFrame) -> DataFrame:
    """Find each contiguous period in which a product's stock stayed below its reorder point."""
    levels = compute_running_levels(
        changes.filter(available_delta() != 0), opening_levels, "event_ts"
    )
    start_flag = (is_low() & ~_is_below_reorder_point()).cast("int")
    episode_levels = with_window_measures(
        levels.filter(is_low() | _is_below_reorder_point()),
        ["product_id"],
        ["seq"],
        fallen=sum_before(start_flag),
    )
    episode_events = episode_levels.select(
        "product_id",
        (_is_below_reorder_point("opening").cast("int") + F.col("fallen") + start_flag)
        .cast("int")
        .alias("episode_no"),
        F.when(~_is_below_reorder_point(), F.col("event_ts")).alias("started_at"),
        F.when(~is_low(), F.col("event_ts")).alias("ended_at"),
        "available",
    )
    initial_episodes = opening_levels.filter(is_low()).select(
        "product_id", F.lit(1).alias("episode_no"), "available"
    )
    return (
        union_by_name(episode_events, initial_episodes)
        .groupBy("product_id", "episode_no")
        .agg(
            F.max("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.min("available").alias("lowest_available"),
        )
    )


def count_false_alarms(changes: DataFrame, opening_levels: DataFrame) -> DataFrame:
    """Count batch-level alerts per product, and false positives where total stock sufficed."""
    batch_units = F.when(is_update(), new_available()).alias("batch_units")
    units = F.col("batch_units")
    is_batch_low = (units > 0) & (units < F.col("reorder_point"))
    is_batch_empty = units == 0
    return (
        compute_running_levels(changes, opening_levels, batch_units)
        .filter(is_batch_low | is_batch_empty)
        .groupBy("product_id")
        .agg(
            F.count_if(is_batch_low).alias("low_alerts"),
            F.count_if(is_batch_low & ~is_low()).alias("false_low"),
            F.count_if(is_batch_empty).alias("out_alerts"),
            F.count_if(is_batch_empty & (F.col("available") > 0)).alias("false_out"),
        )
    )


def is_late(allowed_lateness: timedelta) -> Column:
    """Return whether a change was sent more than `allowed_lateness` after its event time."""
    return micros_between("event_ts", "sent_at") > to_micros(allowed_lateness)


def aggregate_hourly_flows(
    changes: DataFrame, products: DataFrame, allowed_lateness: timedelta
) -> DataFrame:
    """Sum units in and out per hour and category from already deduplicated `changes`.

    Late changes are counted but excluded from the unit totals.
    """
    delta = as_bigint("new_quantity") - or_zero("old_quantity")
    is_on_time = ~is_late(allowed_lateness)
    return (
        with_product(changes, products, "category", how="left")
        .groupBy(
            utc_hour("event_ts").alias("hour_start"),
            F.coalesce("category", F.lit("UNKNOWN")).alias("category"),
        )
        .agg(
            F.count_if(is_on_time).alias("timely_changes"),
            F.count_if(~is_on_time).alias("late_changes"),
            sum_if(is_on_time & (delta > 0), delta).alias("units_in"),
            sum_if(is_on_time & (delta < 0), -delta).alias("units_out"),
        )
    )
