"""Market basket analysis: find products that are frequently ordered together."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockwarden.functions.stock import is_transaction_type
from stockwarden.scale.components import find_component_roots
from stockwarden.scale.joins import lookup_join
from stockwarden.session import materialize

# Orders with more products than this count as large and are split into blocks of about this size.
BLOCK_SIZE = 16
# Above this many products, probing an order for candidate pairs is cheaper than generating pairs.
_HUGE_ORDER_SIZE = 256
# A product's suffix orders are stored in one row. Orders beyond this cap generate pairs as usual.
_MAX_SUFFIX_ORDERS = 256

_PAIR_KEY = ("product_a", "product_b")
_LINE_KEY = ("order", "product_id")


def build_order_lines(ledger: DataFrame) -> DataFrame:
    """Return each order's distinct products with the order `size`, materialized for reuse."""
    sales = ledger.filter(
        is_transaction_type("SOLD") & F.col("reference_number").isNotNull()
    )
    return _with_order_sizes(
        sales.select("reference_number", "product_id").toDF(*_LINE_KEY).distinct()
    )


def _with_order_sizes(lines: DataFrame) -> DataFrame:
    sizes = lines.groupBy("order").agg(F.count("*").alias("size"))
    return materialize(lookup_join(lines, sizes, "order"))


def find_co_ordered_pairs(lines: DataFrame, min_shared: int) -> DataFrame:
    """Return product pairs that share at least `min_shared` orders, with their lift."""
    # Count orders without a large shuffle by dividing the line count per order size by that size.
    total_orders = (
        lines.groupBy("size")
        .count()
        .agg(F.sum(F.col("count") / F.col("size")))
        .scalar()
    )
    denominator = F.col("orders_a").cast("double") * F.col("orders_b")
    lift = F.col("shared_orders").cast("double") * total_orders / denominator
    return _find_frequent_pairs(lines, min_shared).withColumn("lift", lift)


def build_slotting_groups(lines: DataFrame, min_shared: int, one_in: int) -> DataFrame:
    """Group products into connected components of the co-occurrence graph.

    Two products have an edge if they share at least `min_shared` orders, and those make up at
    least `1 / one_in` of each product's orders.

    Products with too few orders are never paired. Products with identical order sets, detected by
    a 128-bit digest, are connected and have the same neighbors, so the lowest id represents them.
    """
    digest = F.struct(*(F.bit_xor(F.xxhash64(F.lit(seed), "order")) for seed in (0, 1)))
    products = lines.groupBy("product_id").agg(
        F.count("*").alias("orders"), digest.alias("digest")
    )
    products = materialize(products)
    eligible = products.filter(F.col("orders") >= min_shared)
    canonical_ids = eligible.groupBy("digest").agg(F.min("product_id").alias("low"))
    duplicate_edges = lookup_join(eligible, canonical_ids, "digest").select(
        "low", F.col("product_id").alias("high")
    )
    canonical_lines = lookup_join(
        lines,
        canonical_ids.select(F.col("low").alias("product_id")),
        "product_id",
        "semi",
    )
    edges = _find_frequent_pairs(
        _with_order_sizes(canonical_lines.select(*_LINE_KEY)), min_shared, one_in
    )
    roots = find_component_roots(
        duplicate_edges.filter("low < high").union(edges.select(*_PAIR_KEY))
    )
    sizes = roots.groupBy(F.col("root").alias("group_id")).agg(
        (F.count("*") + 1).alias("group_size")
    )
    product_roots = products.join(
        roots.withColumnRenamed("node", "product_id"), "product_id", "left"
    )
    members = product_roots.select(
        "product_id", F.coalesce("root", "product_id").alias("group_id")
    )
    return lookup_join(members, sizes, "group_id").fillna({"group_size": 1})


def _find_frequent_pairs(
    lines: DataFrame, min_shared: int, one_in: int | None = None
) -> DataFrame:
    """Find frequent pairs with exact counts, without generating every pair in large orders.

    Uses prefix filtering (Chaudhuri, Ganti and Kaushik, 2006). A product's suffix holds its
    `min_shared - 1` largest orders, if they are large; its other orders form the prefix. A pair
    that shares `min_shared` orders has the smallest of them in both prefixes, so candidates come
    from prefixes alone, and suffix orders are only probed for those candidates. A single order
    containing the whole catalog therefore generates no pairs. With `one_in`, a pair must also
    share at least `1 / one_in` of each product's orders, so a frequent product's suffix can be
    extended with huge orders, up to one fewer than that threshold.
    """

    def meets_threshold(shared_count: Column) -> Column:
        meets_ratio = one_in is None or shared_count * one_in >= F.greatest(
            "orders_a", "orders_b"
        )
        return (shared_count >= min_shared) & meets_ratio

    large_order_lines = lines.filter(F.col("size") > BLOCK_SIZE)
    # Spark also applies the rank limit before the shuffle, so a hot product shuffles few rows.
    largest_first = Window.partitionBy("product_id").orderBy(F.desc("size"), "order")
    sorted_orders = F.sort_array(F.collect_list(F.struct("place", "order")))["order"]
    suffix_orders = (
        large_order_lines.withColumn("place", F.row_number().over(largest_first))
        .filter(F.col("place") <= (_MAX_SUFFIX_ORDERS if one_in else min_shared - 1))
        .filter((F.col("place") < min_shared) | (F.col("size") > _HUGE_ORDER_SIZE))
        .groupBy("product_id")
        .agg(sorted_orders.alias("aside"))
    )
    min_by_ratio = F.ceil(F.col("orders") / one_in) if one_in else F.lit(1)
    suffix_length = F.least(
        F.greatest(F.lit(min_shared), min_by_ratio) - 1, F.lit(_MAX_SUFFIX_ORDERS)
    ).cast("int")
    products = materialize(
        lines.groupBy("product_id")
        .agg(F.count("*").alias("orders"))
        .join(suffix_orders, "product_id", "left")
        .withColumn("aside", F.coalesce(F.slice("aside", 1, suffix_length), F.array()))
    )

    suffix_lines = products.select("product_id", F.explode("aside").alias("order"))
    prefix_lines = lookup_join(large_order_lines, suffix_lines, _LINE_KEY, "left_anti")
    candidates = _count_co_occurrences(
        lines.filter(F.col("size").between(2, BLOCK_SIZE)).unionByName(prefix_lines)
    )
    for side in "ab":
        details = products.toDF(f"product_{side}", f"orders_{side}", f"aside_{side}")
        candidates = lookup_join(candidates, details, f"product_{side}")
    upper_bound = F.col("shared_orders") + F.size(F.array_union("aside_a", "aside_b"))
    viable_pairs = materialize(
        candidates.filter(meets_threshold(F.least(upper_bound, "orders_a", "orders_b")))
    )
    return _with_suffix_orders(viable_pairs, large_order_lines).filter(
        meets_threshold(F.col("shared_orders"))
    )


def _count_co_occurrences(lines: DataFrame) -> DataFrame:
    """Count shared orders per product pair in `lines`. No row holds more than two blocks."""
    block = F.pmod(F.xxhash64("product_id"), F.ceil(F.col("size") / BLOCK_SIZE)).alias(
        "block"
    )
    blocks = lines.groupBy("order", block).agg(
        F.collect_list("product_id").alias("these")
    )
    right_blocks = blocks.withColumnsRenamed({"block": "other_block", "these": "those"})
    left_blocks = blocks.filter(F.col("block") > 0).withColumn(
        "other_block", F.explode(F.sequence(F.lit(0), F.col("block") - 1))
    )
    block_pairs = lookup_join(
        left_blocks.hint("rebalance"), right_blocks, ["order", "other_block"], "inner"
    )
    self_pairs = blocks.withColumns(
        {"other_block": F.col("block"), "those": F.col("these")}
    )
    left, right = F.col("this"), F.col("that")
    return (
        block_pairs.unionByName(self_pairs)
        .withColumn("this", F.explode("these"))
        .withColumn("that", F.explode("those"))
        .filter((F.col("block") != F.col("other_block")) | (left < right))
        .groupBy(
            F.least(left, right).alias("product_a"),
            F.greatest(left, right).alias("product_b"),
        )
        .agg(F.count("*").alias("shared_orders"))
    )


def _with_suffix_orders(
    candidates: DataFrame, large_order_lines: DataFrame
) -> DataFrame:
    """Add to `shared_orders` each suffix order of one product that also contains the other."""
    pair_cols = [*_PAIR_KEY, "orders_a", "orders_b"]

    def build_probe_keys(orders: Column, other_product_col: str) -> Column:
        return F.transform(
            orders,
            lambda order: F.struct(
                order.alias("order"), F.col(other_product_col).alias("product_id")
            ),
        )

    probe_keys = F.concat(
        build_probe_keys(F.col("aside_a"), "product_b"),
        build_probe_keys(F.array_except("aside_b", "aside_a"), "product_a"),
    )
    matches = lookup_join(
        candidates.select(*pair_cols, F.inline(probe_keys)),
        large_order_lines,
        _LINE_KEY,
        "left_semi",
    )
    return (
        candidates.select(*pair_cols, "shared_orders")
        .unionByName(matches.select(*pair_cols, F.lit(1).alias("shared_orders")))
        .groupBy(*pair_cols)
        .agg(F.sum("shared_orders").alias("shared_orders"))
        .select(*_PAIR_KEY, "shared_orders", "orders_a", "orders_b")
    )
