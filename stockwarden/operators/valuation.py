"""Inventory valuation, expiry and overstock exposure, and write-offs of expired stock."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockwarden.functions.clock import days_since, start_of_day
from stockwarden.functions.stock import (
    available_quantity,
    has_positive_quantity,
    is_active_batch,
    as_money,
    or_zero,
    sum_if,
    zone_code,
)
from stockwarden.operators.health import is_low, is_off_season, is_over_capacity
from stockwarden.operators.ledger import SYSTEM_USER
from stockwarden.operators.position import compute_live_totals, with_live_totals
from stockwarden.operators.reorder import with_inbound
from stockwarden.operators.rows import prepare_inserts, update_where, with_product
from stockwarden.policy import EXPIRY_WINDOW_DAYS
from stockwarden.sources.schemas import STOCK_LEDGER


def compute_valuation(
    inventory: DataFrame, products: DataFrame, today: date
) -> DataFrame:
    """Compute value and mean age of active stock by zone and category, with subtotals and total."""
    quantity = F.col("quantity")
    price = F.col("unit_price")
    measures = {
        "batches": F.lit(1),
        "units": quantity,
        "stock_value": quantity * price,
        "reserved_value": or_zero("reserved_quantity") * price,
        "unit_days": quantity.cast("decimal(19,0)")
        * F.datediff(F.lit(today), "received_date"),
    }
    # Pre-aggregate so that the cube does not replicate every batch once per grouping set.
    aggregated = (
        with_product(
            inventory.filter(is_active_batch() & has_positive_quantity()),
            products,
            "category",
            "unit_price",
        )
        .groupBy(zone_code().alias("zone_code"), "category")
        .agg(*(F.sum(value).alias(name) for name, value in measures.items()))
    )
    cube = aggregated.cube("zone_code", "category").agg(
        F.grouping_id().cast("int").alias("summed_over"),
        *(F.sum(name).alias(name) for name in measures),
    )
    return cube.fillna("ALL", ["zone_code", "category"]).select(
        F.lit(["DETAIL", "ZONE", "CATEGORY", "TOTAL"])[F.col("summed_over")].alias(
            "grain"
        ),
        "zone_code",
        "category",
        "batches",
        "units",
        as_money(F.col("stock_value")).alias("stock_value"),
        as_money(F.col("reserved_value")).alias("reserved_value"),
        (F.col("unit_days").cast("double") / F.col("units")).alias("mean_age_days"),
    )


def compute_expiry_exposure(
    inventory: DataFrame,
    products: DataFrame,
    today: date,
    expiry_days: int = EXPIRY_WINDOW_DAYS,
) -> DataFrame:
    """Bucket each product's active perishable units by days to expiry and compute value at risk."""
    days_to_expiry = days_since(today, "expiry_date")
    buckets = {
        "expired_units": days_to_expiry < 0,
        "today_units": days_to_expiry == 0,
        "near_units": days_to_expiry.between(1, expiry_days),
        "later_units": days_to_expiry > expiry_days,
    }
    bucket_totals = (
        inventory.filter(
            is_active_batch()
            & has_positive_quantity()
            & F.col("expiry_date").isNotNull()
        )
        .groupBy("product_id")
        .agg(
            *(
                sum_if(condition, F.col("quantity")).alias(name)
                for name, condition in buckets.items()
            ),
            F.min(F.when(days_to_expiry >= 0, F.col("expiry_date"))).alias(
                "next_expiry"
            ),
        )
    )
    units_at_risk = F.col("expired_units") + F.col("today_units") + F.col("near_units")
    return bucket_totals.join(products, "product_id").select(
        "product_id",
        *buckets,
        as_money(units_at_risk * F.col("unit_price")).alias("value_at_risk"),
        "next_expiry",
    )


def compute_overstock_exposure(
    products: DataFrame,
    inventory: DataFrame,
    reorder_points: DataFrame,
    receipts: DataFrame,
    today: date,
) -> DataFrame:
    """Compute excess units, value and weight, plus inbound units, for products over capacity."""
    stock = with_live_totals(products.join(reorder_points, "product_id"), inventory)
    excess = F.col("on_hand") - F.col("max_stock")
    return with_inbound(stock.filter(is_over_capacity()), receipts).select(
        "product_id",
        "on_hand",
        excess.alias("excess_units"),
        as_money(excess * F.col("unit_price")).alias("excess_value"),
        as_money(excess * F.col("weight_kg")).alias("excess_kg"),
        "inbound",
        is_off_season(today).alias("off_season"),
    )


def _is_expired_stock(today: date) -> Column:
    return is_active_batch() & has_positive_quantity() & (F.col("expiry_date") < today)


def build_write_off_entries(
    inventory: DataFrame, products: DataFrame, today: date, after_id: int
) -> DataFrame:
    """Build a ledger entry for each active, non-empty, expired batch of a known product."""
    entries = with_product(inventory.filter(_is_expired_stock(today)), products).select(
        "product_id",
        "inventory_id",
        F.lit("EXPIRED").alias("transaction_type"),
        "quantity",
        F.lit(f"WRITE-OFF-{today:%Y%m%d}").alias("reference_number"),
        F.concat(F.lit("Expired batch written off: "), "batch_number").alias("notes"),
        F.lit(SYSTEM_USER).alias("performed_by"),
    )
    return prepare_inserts(
        entries, STOCK_LEDGER, ["inventory_id"], after_id, start_of_day(today)
    )


def apply_write_offs(inventory: DataFrame, entries: DataFrame) -> DataFrame:
    """Return the inventory with batches from `build_write_off_entries` zeroed and set to EXPIRED."""
    write_offs = entries.select(
        "inventory_id", F.col("created_at").alias("written_off_at")
    )
    updates = {
        "status": F.lit("EXPIRED"),
        "quantity": F.lit(0),
        "reserved_quantity": F.lit(0),
        "updated_at": F.col("written_off_at"),
    }
    joined = inventory.join(write_offs, "inventory_id", "left")
    is_written_off = F.col("written_off_at").isNotNull()
    return update_where(joined, is_written_off, updates).select(*inventory.columns)


def compute_write_off_losses(
    inventory: DataFrame, products: DataFrame, reorder_points: DataFrame, today: date
) -> DataFrame:
    """Compute write-off losses per product and flag those that push it below its reorder point."""
    is_expired = _is_expired_stock(today)
    losses = compute_live_totals(
        inventory,
        F.count_if(is_expired).alias("batches"),
        sum_if(is_expired, F.col("quantity")).alias("units"),
        sum_if(is_expired, available_quantity()).alias("available_lost"),
    ).filter(F.col("batches") > 0)
    available_after = F.col("available") - F.col("available_lost")
    becomes_low = (available_after < F.col("reorder_point")) & ~is_low()
    enriched = losses.join(products, "product_id").join(
        reorder_points, "product_id", "left"
    )
    return enriched.select(
        "product_id",
        "batches",
        "units",
        as_money(F.col("units") * F.col("unit_price")).alias("lost_value"),
        F.col("available").alias("available_before"),
        available_after.alias("available_after"),
        becomes_low.eqNullSafe(True).alias("becomes_low"),
    )
