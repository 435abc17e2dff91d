"""Demand and inventory planning metrics derived from ledger sales.

Sales are pre-aggregated by product and day or month before any window or array operation, so
the largest group has one row per calendar day regardless of sales volume.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockwarden.functions.clock import (
    MONTHS,
    days_since,
    in_date_range,
    start_of_day,
    utc_date,
)
from stockwarden.functions.stock import (
    has_positive_quantity,
    is_sale,
    is_summer_product,
    lead_time,
    as_money,
    or_zero,
    season_factor,
    sum_if,
)
from stockwarden.operators.position import with_live_totals
from stockwarden.policy import RECENT_SALES_DAYS
from stockwarden.scale.ordered import with_window_measures, sum_before
from stockwarden.session import materialize

# A product gets the first class for which higher-ranked products account for less than this
# percentage of total sales value. All others are in class C.
ABC_THRESHOLDS = {"A": 80, "B": 95}


def filter_sales_between(ledger: DataFrame, start: date, end: date) -> DataFrame:
    """Return sales from `start` (inclusive) to `end` (exclusive)."""
    return ledger.filter(is_sale() & in_date_range("created_at", start, end))


def sum_daily_units(sales: DataFrame) -> DataFrame:
    """Sum the `units` sold per product and `sale_date`."""
    grouped = sales.groupBy("product_id", utc_date("created_at").alias("sale_date"))
    return grouped.agg(F.sum("quantity").alias("units"))


def sum_recent_sales(ledger: DataFrame, today: date, lookback_days: int) -> DataFrame:
    """Sum each product's `sold_units` over the `lookback_days` days before `today`."""
    sales = filter_sales_between(ledger, today - timedelta(lookback_days), today)
    return sales.groupBy("product_id").agg(F.sum("quantity").alias("sold_units"))


def sum_by_calendar_month(value: Column) -> Column:
    """Aggregate `value` by `month_no` into an array of twelve sums, January first."""
    return F.array(*(sum_if(F.col("month_no") == month, value) for month in MONTHS))


def with_month_no(sales: DataFrame) -> DataFrame:
    """Add the calendar month of each sale."""
    return sales.withColumn("month_no", F.month(utc_date("created_at")))


def compute_rolling_totals(ledger: DataFrame) -> DataFrame:
    """Compute rolling 7-day and 28-day unit totals per product and sale date."""
    window = Window.partitionBy("product_id").orderBy("day")
    daily_sales = sum_daily_units(ledger.filter(is_sale())).withColumn(
        "day", F.unix_date("sale_date")
    )
    return daily_sales.select(
        "product_id",
        "sale_date",
        "units",
        F.sum("units").over(window.rangeBetween(-6, 0)).alias("units_7d"),
        F.sum("units").over(window.rangeBetween(-27, 0)).alias("units_28d"),
        (F.col("day") - F.lag("day").over(window)).alias("days_since_last_sale"),
    )


def days_of_cover(
    products: DataFrame,
    inventory: DataFrame,
    reorder_points: DataFrame,
    ledger: DataFrame,
    today: date,
    lookback_days: int = RECENT_SALES_DAYS,
) -> DataFrame:
    """Compute days of cover at each product's recent sales rate and flag cover below lead time."""
    stock = (
        with_live_totals(products.select("product_id"), inventory)
        .join(reorder_points, "product_id", "left")
        .join(sum_recent_sales(ledger, today, lookback_days), "product_id", "left")
    )
    cover_days = lookback_days * F.greatest("available", F.lit(0)) / F.col("sold_units")
    return stock.select(
        "product_id",
        "available",
        or_zero("sold_units").alias("sold_units"),
        cover_days.alias("cover_days"),
        (cover_days < lead_time()).eqNullSafe(True).alias("runs_out_first"),
    )


def find_dead_stock(
    products: DataFrame,
    inventory: DataFrame,
    ledger: DataFrame,
    today: date,
    max_idle_days: int,
) -> DataFrame:
    """Find products with stock on hand that never sold or last sold over `max_idle_days` ago."""
    last_sales = (
        ledger.filter(is_sale() & (F.col("created_at") < start_of_day(today)))
        .groupBy("product_id")
        .agg(utc_date(F.max("created_at")).alias("last_sold"))
    )
    oldest_received = F.min(
        F.when(has_positive_quantity(), F.col("received_date"))
    ).alias("oldest_received")
    idle_days = F.datediff(F.lit(today), "last_sold")
    return (
        with_live_totals(products, inventory, oldest_received)
        .filter(F.col("on_hand") > 0)
        .join(last_sales, "product_id", "left")
        .filter(idle_days.isNull() | (idle_days > max_idle_days))
        .select(
            "product_id",
            "on_hand",
            "last_sold",
            idle_days.alias("idle_days"),
            as_money(F.col("on_hand") * F.col("unit_price")).alias("tied_up_value"),
            "oldest_received",
        )
    )


def assign_abc_classes(
    products: DataFrame, ledger: DataFrame, start: date, end: date
) -> DataFrame:
    """Rank all products by sales value over a period and classify them as A, B or C."""
    value = F.col("sales_value")
    product_sales = products.join(
        sum_recent_sales(ledger, end, (end - start).days), "product_id", "left"
    )
    revenue = as_money(F.greatest("unit_price", F.lit(0)) * or_zero("sold_units"))
    sales_values = materialize(
        product_sales.select("product_id", revenue.alias("sales_value"))
    )
    total = sales_values.agg(F.sum(value)).scalar()
    order_by = [value.desc(), "product_id"]
    ranked = with_window_measures(
        sales_values, [], order_by, ahead=sum_before(F.lit(1)), above=sum_before(value)
    )
    classes = (
        F.when(F.col("above") * 100 < total * threshold, name)
        for name, threshold in ABC_THRESHOLDS.items()
    )
    cumulative_value = (F.col("above") + value).cast("double")
    return ranked.select(
        "product_id",
        "sales_value",
        (F.col("ahead") + 1).alias("value_rank"),
        F.try_divide(cumulative_value, total.cast("double")).alias("cumulative_share"),
        F.coalesce(*classes, F.lit("C")).alias("abc_class"),
    )


def compute_seasonal_index(
    ledger: DataFrame, products: DataFrame, start: date, end: date
) -> DataFrame:
    """Compute calendar-month demand relative to the average, with the seasonal review's factor."""
    monthly_sales = (
        with_month_no(filter_sales_between(ledger, start, end))
        .groupBy("product_id", "month_no")
        .agg(F.sum("quantity").alias("units"))
    )
    group_totals = (
        monthly_sales.join(products.fillna({"seasonality": "UNKNOWN"}), "product_id")
        .groupBy("category", "seasonality")
        .agg(
            sum_by_calendar_month(F.col("units")).alias("months"),
            F.sum("units").alias("total"),
        )
    )
    month_no = F.col("index") + 1
    factor = F.when(is_summer_product(), season_factor(month_no)).otherwise(1)
    return group_totals.select(
        "*", F.posexplode("months").alias("index", "units")
    ).select(
        "category",
        "seasonality",
        month_no.alias("month_no"),
        "units",
        (12 * F.col("units") / F.col("total")).alias("demand_index"),
        factor.cast("decimal(3,2)").alias("rule_factor"),
    )


def propose_reorder_points(
    reorder_points: DataFrame,
    ledger: DataFrame,
    start: date,
    end: date,
    service_factor: float,
) -> DataFrame:
    """Derive safety stock and reorder points from daily demand's mean and standard deviation."""
    total_days = (end - start).days
    sale_days = F.count("*")
    # Days without sales need no rows: they enter the pooled sum of squares as a group of zeros.
    between_group_ss = (
        F.avg("units") ** 2 * sale_days * (total_days - sale_days) / total_days
    )
    total_ss = F.var_pop("units") * sale_days + between_group_ss
    demand_stats = (
        sum_daily_units(filter_sales_between(ledger, start, end))
        .groupBy("product_id")
        .agg(
            (F.sum("units") / total_days).alias("mean_daily"),
            F.sqrt(total_ss / (total_days - 1)).alias("sd_daily"),
        )
    )
    lead_days = F.greatest(lead_time(), F.lit(0))
    safety_stock = service_factor * F.col("sd_daily") * F.sqrt(lead_days)
    return (
        reorder_points.join(demand_stats, "product_id", "left")
        .fillna(0, ["mean_daily", "sd_daily"])
        .select(
            "product_id",
            "mean_daily",
            "sd_daily",
            safety_stock.alias("safety_stock"),
            (F.col("mean_daily") * lead_days + safety_stock).alias("proposed_point"),
            F.col("reorder_point").alias("current_point"),
        )
    )


def compute_croston_rates(
    ledger: DataFrame, start: date, end: date, alpha: float
) -> DataFrame:
    """Estimate daily demand by smoothing demand sizes and intervals separately (Croston, 1972)."""
    window = Window.partitionBy("product_id").orderBy("sale_date")
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    day_no = days_since(start, "sale_date") + 1
    daily_sales = sum_daily_units(filter_sales_between(ledger, start, end)).withColumns(
        {
            "gap": day_no - F.lag(day_no, default=0).over(window),
            "turn": F.row_number().over(window),
            "turns": F.count("*").over(unbounded_window),
        }
    )
    # Exponential smoothing unrolls to a weighted sum; the first observation has base weight 1.
    base_weight = F.when(F.col("turn") == 1, 1.0).otherwise(alpha)
    weight = base_weight * F.pow(1 - alpha, F.col("turns") - F.col("turn"))
    smoothed = daily_sales.groupBy("product_id").agg(
        F.count("*").alias("sale_days"),
        F.sum(weight * F.col("units")).alias("smoothed_size"),
        F.sum(weight * F.col("gap")).alias("smoothed_gap"),
    )
    return smoothed.withColumn(
        "daily_rate", F.col("smoothed_size") / F.col("smoothed_gap")
    )
