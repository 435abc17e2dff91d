"""Jobs that apply catalog requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwarden.operators import catalog
from stockwarden.operators.rows import with_available
from stockwarden.scale.joins import select_join_keys, lookup_join
from stockwarden.session import materialize
from stockwarden.sources.deliveries import apply_once
from stockwarden.sources.progress import admit
from stockwarden.sources.runs import Writes, append, replace
from stockwarden.sources.schemas import (
    ALERTS,
    CATALOG_REQUESTS,
    INVENTORY,
    PRODUCTS,
    REORDER_POINTS,
    STOCK_LEDGER,
)
from stockwarden.sources.warehouse import Warehouse

SKIPPED_REQUESTS = "skipped_requests"
DELETIONS = "deletions"


def upsert_products(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    requests: str | None = None
) -> DataFrame:
    """Upsert products from catalog requests, matching on SKU.

    Returns the full updated products table. Invalid requests are quarantined with a reason.
    Late requests superseded by an earlier delivery for the same SKU go to `upserts_set_aside`.
    """
    warehouse = Warehouse(spark, source, output)

    def build_writes(feed: DataFrame) -> Writes:
        validated = catalog.validate_upserts(feed)
        valid = validated.filter(F.col("reason").isNull()).withColumn(
            "sku_key", F.lower("sku")
        )
        accepted, writes = admit(warehouse, "upserts", valid, "sku_key")
        after_id = warehouse.highest_id(PRODUCTS)
        merged = catalog.upsert_products(warehouse.table(PRODUCTS), accepted, after_id)
        invalid = validated.filter(F.col("reason").isNotNull())
        return {
            **writes,
            PRODUCTS.name: replace(merged),
            SKIPPED_REQUESTS: append(invalid),
        }

    run = apply_once(
        warehouse, "upsert_products", {CATALOG_REQUESTS: requests}, build_writes
    )
    return warehouse.written(PRODUCTS.name, run).drop("sub_category", "weight_kg")


def delete_products(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    requests: str | None = None
) -> DataFrame:
    """Delete the requested products, cascading to their batches, reorder points and alerts.

    Returns the outcome for each requested product. Products referenced by the ledger are BLOCKED
    and keep all their rows, to preserve the audit trail.
    """
    warehouse = Warehouse(spark, source, output)

    def build_writes(feed: DataFrame) -> Writes:
        products, inventory, reorder_points, alerts, ledger = warehouse.tables(
            PRODUCTS, INVENTORY, REORDER_POINTS, ALERTS, STOCK_LEDGER
        )
        outcomes = materialize(
            catalog.validate_deletions(feed, products, inventory, ledger)
        )
        report = catalog.with_removed_counts(
            outcomes,
            batches_removed=inventory,
            reorder_rows_removed=reorder_points,
            alerts_removed=alerts,
        )
        cascade_tables = {
            PRODUCTS.name: products,
            INVENTORY.name: with_available(inventory),
            REORDER_POINTS.name: reorder_points,
            ALERTS.name: alerts,
        }
        deleted_ids = select_join_keys(
            outcomes.filter(catalog.is_deleted()), "product_id"
        )
        writes = {
            name: replace(lookup_join(rows, deleted_ids, "product_id", "left_anti"))
            for name, rows in cascade_tables.items()
        }
        return {**writes, DELETIONS: append(report)}

    run = apply_once(
        warehouse, "delete_products", {CATALOG_REQUESTS: requests}, build_writes
    )
    return warehouse.written(DELETIONS, run)
