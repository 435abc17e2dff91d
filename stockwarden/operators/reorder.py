"""Reorder points: seasonal reviews, projections, threshold audits and purchase lists."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockwarden.functions.clock import month_start
from stockwarden.functions.stock import (
    has_positive_quantity,
    is_summer_product,
    lead_time,
    as_money,
    season_factor,
    as_bigint,
)
from stockwarden.operators.health import is_low
from stockwarden.operators.position import with_live_totals
from stockwarden.operators.rows import update_where, with_findings


def _scale_reorder_point(reorder_point: Column, review_date: Column) -> Column:
    """Multiply by the month's seasonal factor and round the exact result half away from zero."""
    return F.round(reorder_point * season_factor(F.month(review_date))).cast("long")


def apply_seasonal_review(
    reorder_points: DataFrame, products: DataFrame, today: date
) -> DataFrame:
    """Scale each summer product's current reorder point by the seasonal factor for `today`."""
    updates = {
        "reorder_point": _scale_reorder_point(
            F.col("reorder_point"), F.lit(today)
        ).cast("int"),
        "seasonal_multiplier": season_factor(F.lit(today.month)),
        "last_review_date": F.lit(today),
    }
    enriched = reorder_points.join(products, "product_id", "left")
    return update_where(enriched, is_summer_product(), updates).select(
        *reorder_points.columns
    )


def project_seasonal_reviews(
    reorder_points: DataFrame,
    products: DataFrame,
    inventory: DataFrame,
    start: date,
    months: int,
) -> DataFrame:
    """Project compounding monthly reviews of summer products' reorder points vs. current stock."""
    review_dates = F.lit([month_start(start, offset) for offset in range(months)])
    projected_points = F.aggregate(
        review_dates,
        F.array(as_bigint("reorder_point")),
        lambda acc, day: F.array_append(
            acc, _scale_reorder_point(F.element_at(acc, -1), day)
        ),
    )
    summer_points = reorder_points.join(
        products.filter(is_summer_product()), "product_id", "left_semi"
    )
    reviews = with_live_totals(summer_points, inventory).select(
        "product_id",
        "available",
        F.posexplode(F.slice(projected_points, 2, months)).alias(
            "review", "reorder_point"
        ),
    )
    review_date = review_dates[F.col("review")]
    return reviews.select(
        "product_id",
        review_date.alias("review_date"),
        season_factor(F.month(review_date)).alias("factor"),
        "reorder_point",
        is_low().alias("is_low"),
    )


def audit_thresholds(
    products: DataFrame, inventory: DataFrame, reorder_points: DataFrame
) -> DataFrame:
    """Find misconfigured thresholds that break stock alerts, one row per product and finding."""
    reorder_point = F.col("reorder_point")
    checks = {
        "NO_THRESHOLDS": reorder_point.isNull(),
        "NEVER_REORDERS": reorder_point <= 0,
        "REORDERS_BELOW_SAFETY_STOCK": reorder_point < F.col("min_stock"),
        "REORDERS_ABOVE_CAPACITY": reorder_point > F.col("max_stock"),
        "SAFETY_STOCK_ABOVE_CAPACITY": F.col("min_stock") > F.col("max_stock"),
    }
    stock = with_live_totals(
        products.join(reorder_points, "product_id", "left"), inventory
    )
    return with_findings(stock, checks).select(
        "product_id", "finding", "min_stock", "reorder_point", "max_stock", "available"
    )


def with_inbound(df: DataFrame, receipts: DataFrame) -> DataFrame:
    """Add each product's `inbound` units, summed over its deduplicated queued receipts."""
    queued = (
        receipts.filter(has_positive_quantity())
        .select("seq", "product_id", "quantity")
        .distinct()
    )
    inbound = queued.groupBy("product_id").agg(F.sum("quantity").alias("inbound"))
    return df.join(inbound, "product_id", "left").fillna({"inbound": 0})


def build_purchase_list(
    products: DataFrame,
    inventory: DataFrame,
    reorder_points: DataFrame,
    receipts: DataFrame,
) -> DataFrame:
    """Compute the order quantity and cost for each low-stock product, net of inbound units."""
    low_stock = with_live_totals(
        products.join(reorder_points, "product_id"), inventory
    ).filter(is_low())
    shortfall = F.col("reorder_point") - F.col("available")
    order_units = F.greatest(shortfall - F.col("inbound"), F.lit(0))
    return with_inbound(low_stock, receipts).select(
        "product_id",
        "available",
        shortfall.alias("shortfall"),
        "inbound",
        order_units.alias("order_units"),
        as_money(order_units * F.col("unit_price")).alias("order_value"),
        lead_time().alias("lead_time_days"),
        (F.col("available") < F.col("min_stock")).alias("below_safety_stock"),
    )
