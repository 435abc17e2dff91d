"""Approximate ledger aggregations using fixed-size sketches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockwarden.functions.clock import month_label, utc_date, utc_month
from stockwarden.functions.stock import is_sale, is_transaction_type
from stockwarden.operators.rows import with_product
from stockwarden.scale.joins import lookup_join

# 2**14 HyperLogLog registers give distinct counts a standard error of 0.8%.
DISTINCT_PRECISION = 14

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000

_DISTINCT_COUNT_COLUMNS = {
    "order_count": "reference_number",
    "batch_count": "inventory_id",
    "product_count": "product_id",
}
_QUANTILES = {"p50_days": 0.5, "p90_days": 0.9, "p99_days": 0.99}


def build_monthly_sketches(ledger: DataFrame) -> DataFrame:
    """Count SOLD rows per month and build HLL sketches of their orders, batches and products."""
    # Hash values first because the sketch ignores empty strings.
    hashes = {
        name: F.when(F.col(column).isNotNull(), F.xxhash64(column))
        for name, column in _DISTINCT_COUNT_COLUMNS.items()
    }
    return (
        ledger.filter(is_transaction_type("SOLD") & F.col("created_at").isNotNull())
        .groupBy(month_label("created_at").alias("month"))
        .agg(
            F.count("*").alias("sold_rows"),
            *(
                F.hll_sketch_agg(hashes[name], DISTINCT_PRECISION).alias(name)
                for name in hashes
            ),
        )
    )


def estimate_distinct_activity(sketches: DataFrame) -> DataFrame:
    """Roll up `build_monthly_sketches` into approximate distinct counts by month, year and ALL."""
    periods = F.array("month", F.substring_index("month", "-", 1), F.lit("ALL"))
    return (
        sketches.withColumn("period_label", F.explode(periods))
        .groupBy("period_label")
        .agg(
            F.sum("sold_rows").alias("sold_rows"),
            *(
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in _DISTINCT_COUNT_COLUMNS
            ),
        )
    )


def estimate_age_at_sale(
    ledger: DataFrame, inventory: DataFrame, products: DataFrame
) -> DataFrame:
    """Estimate quantiles of the days from manufacture to sale, per category and month."""
    manufacturing_dates = inventory.select("inventory_id", "manufacturing_date")
    sales = lookup_join(
        ledger.filter(is_sale()), manufacturing_dates, "inventory_id", "inner"
    )
    age_days = F.datediff(utc_date("created_at"), "manufacturing_date")
    quantiles = F.percentile_approx(
        age_days, list(_QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        with_product(sales, products, "category")
        .groupBy("category", utc_month("created_at").alias("month_start"))
        .agg(
            F.count("*").alias("sale_count"),
            *(quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)),
        )
    )


def find_frequent_products(ledger: DataFrame, min_share: float) -> DataFrame:
    """Find all products with at least `min_share` of ledger rows, and none below half that share.

    A frequent-items sketch with m counters has an error below 4/m of the row count. It is sized to
    keep the error below `min_share` / 4, and the cutoff is midway between the two bounds.
    Per-partition sketches are merged in two stages so that no single task receives them all.
    """
    top_k = int(2 / min_share) + 1
    num_counters = int(16 / min_share) + 1
    num_partitions = int(ledger.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sketch = F.call_function(
        "approx_top_k_accumulate", F.col("product_id"), F.lit(num_counters)
    )
    buckets = ledger.withColumn("lot", F.spark_partition_id() % num_partitions).groupBy(
        "lot"
    )
    merge_expr = f"approx_top_k_combine(sketch, {num_counters})"
    # Group by a constant so that an empty ledger yields no rows instead of an empty sketch.
    summary = (
        buckets.agg(sketch.alias("sketch"), F.count("*").alias("rows"))
        .groupBy(F.lit(True))
        .agg(
            F.expr(f"approx_top_k_estimate({merge_expr}, {top_k})").alias("busiest"),
            F.sum("rows").alias("total_rows"),
        )
    )
    estimates = summary.select(
        F.inline("busiest").alias("product_id", "estimated_rows"), "total_rows"
    )
    return estimates.filter(
        F.col("estimated_rows") >= 0.75 * min_share * F.col("total_rows")
    )
