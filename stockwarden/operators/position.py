"""Stock position per product and data quality checks on inventory batches."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockwarden.functions.clock import month_index
from stockwarden.functions.stock import available_quantity, is_active_batch, or_zero
from stockwarden.operators.rows import with_available, with_findings, with_product
from stockwarden.scale.joins import lookup_join

TOTAL_COLUMNS = ("live_batches", "on_hand", "available")


def compute_live_totals(inventory: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate active batches by product into `TOTAL_COLUMNS` and any `extra_aggs`."""
    return (
        inventory.filter(is_active_batch())
        .groupBy("product_id")
        .agg(
            F.count("*").alias("live_batches"),
            F.sum("quantity").alias("on_hand"),
            or_zero(F.sum(available_quantity())).alias("available"),
            *extra_aggs,
        )
    )


def with_live_totals(
    df: DataFrame, inventory: DataFrame, *extra_aggs: Column
) -> DataFrame:
    """Join `compute_live_totals` to `df` (one row per product); `TOTAL_COLUMNS` default to zero."""
    joined = df.join(compute_live_totals(inventory, *extra_aggs), "product_id", "left")
    return joined.withColumns({name: or_zero(name) for name in TOTAL_COLUMNS})


def stock_position(products: DataFrame, inventory: DataFrame) -> DataFrame:
    """Return the active batch count and the on-hand and available units for every product."""
    return with_live_totals(products.select("product_id"), inventory)


def product_batches(inventory: DataFrame, requested_products: DataFrame) -> DataFrame:
    """Return all batches, in any status, whose `product_id` is in `requested_products`."""
    product_ids = requested_products.select("product_id").distinct()
    return with_available(
        lookup_join(inventory, product_ids, "product_id", "left_semi")
    )


def find_implausible_batches(inventory: DataFrame, products: DataFrame) -> DataFrame:
    """Find schema-valid values that would mislead alert rules, one row per batch and finding."""
    join_keys = ["product_id", "batch_key"]
    batches = inventory.withColumn("batch_key", F.lower("batch_number"))
    duplicate_keys = batches.groupBy(*join_keys).count().filter(F.col("count") > 1)
    enriched = with_product(
        lookup_join(batches, duplicate_keys, join_keys),
        products,
        "shelf_life_months",
        how="left",
    )

    quantity = F.col("quantity")
    reserved = F.col("reserved_quantity")
    shelf_life = F.col("shelf_life_months")
    months_to_expiry = month_index("expiry_date") - month_index("manufacturing_date")
    checks = {
        "NEGATIVE_QUANTITY": quantity < 0,
        "OVER_RESERVED": (reserved > 0) & (reserved > quantity),
        "UNKNOWN_RESERVED": reserved.isNull(),
        "MADE_AFTER_RECEIPT": F.col("manufacturing_date") > F.col("received_date"),
        "MISSING_EXPIRY": shelf_life.isNotNull() & F.col("expiry_date").isNull(),
        "SHELF_LIFE_MISMATCH": months_to_expiry != shelf_life,
        "SHARED_BATCH_NUMBER": F.col("count").isNotNull(),
    }
    return with_findings(enriched, checks).select(
        "inventory_id", "finding", "product_id"
    )
