"""Product catalog operations: upserts by SKU and cascading deletes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockwarden.functions.values import first_constraint_violation
from stockwarden.operators.rows import prepare_inserts, update_where
from stockwarden.scale.joins import lookup_join
from stockwarden.scale.ordered import with_window_measures, last_before
from stockwarden.session import materialize
from stockwarden.sources.schemas import PRODUCTS

_UPSERT_COLUMNS = (
    "product_name",
    "category",
    "unit_price",
    "shelf_life_months",
    "seasonality",
)


def validate_upserts(requests: DataFrame) -> DataFrame:
    """Deduplicate UPSERT requests and add a rejection `reason`: REQUIRED, DOMAIN or null."""
    fields = [PRODUCTS.field(name) for name in ("sku", *_UPSERT_COLUMNS)]
    upserts = requests.filter(F.col("op") == "UPSERT").distinct()
    return upserts.withColumn("reason", first_constraint_violation(fields))


def upsert_products(
    products: DataFrame, requests: DataFrame, after_id: int
) -> DataFrame:
    """Upsert the `requests` that passed `validate_upserts` into `products`, in `seq` order.

    A request updates every product with its SKU (case-insensitive), or inserts one if none match.
    `updated_at` changes only when a request actually modifies a value.
    """
    upserts = materialize(
        _aggregate_requests_by_sku(requests.filter(F.col("reason").isNull()))
    )
    existing = products.withColumn("sku_key", F.lower("sku"))

    first_differs = F.col("first.values") != F.struct(*_UPSERT_COLUMNS)
    updates = {name: F.col("last")[name] for name in _UPSERT_COLUMNS}
    updates["updated_at"] = F.coalesce(
        "revised_at", F.when(first_differs, F.col("first.event_ts")), "updated_at"
    )
    joined = lookup_join(existing, upserts, "sku_key")
    updated = update_where(joined, F.col("last").isNotNull(), updates).select(
        *PRODUCTS.columns
    )

    inserts = upserts.join(
        existing.select("sku_key").distinct(), "sku_key", "left_anti"
    ).select(
        "first.seq",
        "first.sku",
        "last.*",
        F.col("first.event_ts").alias("created_at"),
        F.coalesce("revised_at", "first.event_ts").alias("updated_at"),
    )
    return updated.unionByName(
        prepare_inserts(inserts, PRODUCTS, ["seq"], after_id, F.col("created_at"))
    )


def _aggregate_requests_by_sku(requests: DataFrame) -> DataFrame:
    """Return each SKU's `first` request, `last` values and the time of its latest revision."""
    normalized = requests.withColumns(
        {name: F.upper(name) for name in ("category", "seasonality")}
    )
    keyed = normalized.select(
        F.lower("sku").alias("sku_key"),
        "seq",
        "sku",
        "event_ts",
        F.struct(*_UPSERT_COLUMNS).alias("values"),
    )
    is_revision = F.col("values") != F.col("prior")
    return (
        with_window_measures(
            keyed, ["sku_key"], ["seq"], prior=last_before(F.col("values"))
        )
        .groupBy("sku_key")
        .agg(
            F.min_by(F.struct("seq", "sku", "event_ts", "values"), "seq").alias(
                "first"
            ),
            F.max_by("values", "seq").alias("last"),
            F.max_by("event_ts", F.when(is_revision, F.col("seq"))).alias("revised_at"),
        )
    )


def validate_deletions(
    requests: DataFrame, products: DataFrame, inventory: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Return the products matched by a DELETE request, each with an `outcome`.

    The outcome is BLOCKED if the ledger references the product or any of its batches, else DELETED.
    """
    skus = (
        requests.filter(F.col("op") == "DELETE")
        .select(F.lower("sku").alias("sku"))
        .distinct()
    )
    product_skus = products.select("product_id", F.lower("sku").alias("sku"))
    target_ids = lookup_join(product_skus, skus, "sku", "left_semi").select(
        "product_id"
    )
    ledger_batch_ids = ledger.select("inventory_id").distinct()
    referenced_batches = lookup_join(
        inventory, target_ids, "product_id", "left_semi"
    ).join(ledger_batch_ids, "inventory_id", "left_semi")
    referenced_ids = (
        ledger.select("product_id")
        .union(referenced_batches.select("product_id"))
        .distinct()
    )
    blocked = referenced_ids.withColumn("outcome", F.lit("BLOCKED"))
    return target_ids.join(blocked, "product_id", "left").fillna({"outcome": "DELETED"})


def is_deleted() -> Column:
    """Return whether `validate_deletions` marked the product as DELETED."""
    return F.col("outcome") == "DELETED"


def with_removed_counts(outcomes: DataFrame, **tables: DataFrame) -> DataFrame:
    """Add one column per entry in `tables`, counting the rows a product's deletion removes."""
    for name, df in tables.items():
        counts = df.groupBy("product_id").agg(F.count("*").alias(name))
        removed_count = F.when(is_deleted(), F.col(name))
        outcomes = outcomes.join(counts, "product_id", "left").withColumn(
            name, removed_count
        )
    return outcomes.fillna(0, list(tables))
