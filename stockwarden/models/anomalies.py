"""Detect ledger movements that are anomalous for their product, staff member or batch.

Each signal is a surprisal in nats: the negative log-likelihood of the movement relative to a
typical one, which makes signals additive. Baselines with little history are shrunk towards a
pooled prior, so the first movements of a product or staff member are not all flagged.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockwarden.functions.clock import hour_of_day, utc_date
from stockwarden.functions.stock import (
    has_positive_quantity,
    is_transaction_type,
    as_money,
    or_zero,
    as_bigint,
)
from stockwarden.operators.rows import with_product
from stockwarden.scale.joins import broadcast_if_small, lookup_join
from stockwarden.scale.ordered import with_row_number
from stockwarden.session import materialize

# Weight of the prior, as a pseudo-count of movements per product or staff member.
PRIOR_MOVEMENTS = 10

# Lower bound on the standard deviation of log quantity.
MIN_SPREAD = 0.25

# Surprisal assigned to events that should never happen.
IMPOSSIBLE_EVENT_SCORE = 10.0

_QUANTITY_STATS_KEY = ("product_id", "transaction_type")
_ACTIVITY_KEY = ("transaction_type", "shift")


def detect_anomalous_movements(
    ledger: DataFrame, products: DataFrame, inventory: DataFrame, min_score: float
) -> DataFrame:
    """Return movements scoring at least `min_score`, with their rank and main anomaly reason."""
    movements = ledger.withColumns(
        {
            "staff": F.lower(F.trim("performed_by")),
            "shift": F.floor(hour_of_day("created_at") / 6),
            "size": F.when(has_positive_quantity(), F.log("quantity")),
        }
    )
    batches = inventory.select(
        "inventory_id", F.col("product_id").alias("owner"), "received_date"
    )
    baselines = with_product(
        _log_quantity_stats(movements), products, "unit_price", how="left"
    )
    enriched = lookup_join(movements, batches, "inventory_id")
    enriched = lookup_join(enriched, broadcast_if_small(baselines), _QUANTITY_STATS_KEY)
    enriched = lookup_join(
        enriched,
        broadcast_if_small(_staff_activity_scores(movements)),
        ["staff", *_ACTIVITY_KEY],
    )

    signals = _anomaly_signals()
    reasons = (
        F.struct(or_zero(signal).alias("surprise"), F.lit(name).alias("name"))
        for name, signal in signals.items()
    )
    scored = enriched.select(
        "transaction_id",
        "product_id",
        "inventory_id",
        "staff",
        "transaction_type",
        "created_at",
        "quantity",
        F.round(F.exp("usual_size"), 1).alias("usual_quantity"),
        as_money(F.abs(as_bigint("quantity")) * F.col("unit_price")).alias(
            "value_at_stake"
        ),
        sum(map(or_zero, signals.values())).alias("score"),
        F.greatest(*reasons)["name"].alias("main_reason"),
    )
    # Round away floating-point summation noise so that ties are broken by transaction ID.
    anomalies = materialize(
        scored.filter(F.col("score") >= min_score).withColumn(
            "score", F.round("score", 3)
        )
    )
    return with_row_number(
        anomalies, "suspicion_rank", [F.desc("score"), "transaction_id"]
    )


def _anomaly_signals() -> dict[str, Column]:
    z_score = (F.col("size") - F.col("usual_size")) / F.col("spread")
    quantity = F.col("quantity")
    violations = {
        "IMPOSSIBLE_QUANTITY": (quantity < 0)
        | ((quantity == 0) & ~is_transaction_type("ADJUSTED")),
        "WRONG_BATCH": ~F.col("owner").eqNullSafe(F.col("product_id")),
    }
    days_before_receipt = F.datediff("received_date", utc_date("created_at"))
    return {
        "OUTSIZED_QUANTITY": F.when(z_score > 0, z_score**2 / 2),
        "UNUSUAL_FOR_STAFF": F.col("out_of_habit"),
        "FREQUENT_LOSSES": F.when(
            is_transaction_type("DAMAGED", "EXPIRED"), F.col("above_peers")
        ),
        "BEFORE_RECEIPT": F.when(
            days_before_receipt > 0,
            IMPOSSIBLE_EVENT_SCORE / 2 + F.log(days_before_receipt),
        ),
        **{
            name: F.when(condition, IMPOSSIBLE_EVENT_SCORE)
            for name, condition in violations.items()
        },
    }


def _log_quantity_stats(movements: DataFrame) -> DataFrame:
    """Compute the smoothed mean and standard deviation of log quantity per product and type."""
    product_stats = materialize(
        movements.groupBy(*_QUANTITY_STATS_KEY).agg(
            F.count("size").alias("n"),
            or_zero(F.avg("size")).alias("mean"),
            or_zero(F.var_pop("size")).alias("variance"),
        )
    )
    n = F.col("n")
    mean = F.col("mean")
    variance = F.col("variance")
    prior_mean = F.try_divide(F.sum(n * mean), F.sum(n))
    prior_variance = (
        F.try_divide(F.sum(n * (variance + mean**2)), F.sum(n)) - prior_mean**2
    )
    prior_stats = product_stats.groupBy("transaction_type").agg(
        prior_mean.alias("wide_mean"), prior_variance.alias("wide_variance")
    )

    def shrink_to_prior(name: str) -> Column:
        return (n * F.col(name) + PRIOR_MOVEMENTS * F.col(f"wide_{name}")) / (
            n + PRIOR_MOVEMENTS
        )

    return lookup_join(product_stats, prior_stats, "transaction_type").select(
        *_QUANTITY_STATS_KEY,
        shrink_to_prior("mean").alias("usual_size"),
        F.sqrt(F.greatest(shrink_to_prior("variance"), F.lit(MIN_SPREAD**2))).alias(
            "spread"
        ),
    )


def _staff_activity_scores(movements: DataFrame) -> DataFrame:
    """Score shift rarity and excess activity relative to peers per staff member, type and shift."""
    counts = materialize(
        movements.groupBy("staff", *_ACTIVITY_KEY).agg(F.count("*").alias("n"))
    )
    n = F.col("n")
    peer_totals = counts.groupBy(*_ACTIVITY_KEY).agg(F.sum(n).alias("everyone"))
    staff_total = F.sum(n).over(Window.partitionBy("staff"))
    staff_shift_total = F.sum(n).over(Window.partitionBy("staff", "shift"))
    expected = (
        staff_total.cast("double") * F.col("everyone") / counts.agg(F.sum(n)).scalar()
    )
    # There are four shifts per day, so a shift with a quarter of a person's movements scores zero.
    shift_share = (staff_shift_total + PRIOR_MOVEMENTS / 4) / (
        staff_total + PRIOR_MOVEMENTS
    )
    return lookup_join(counts, peer_totals, _ACTIVITY_KEY).select(
        "staff",
        *_ACTIVITY_KEY,
        F.greatest(-F.log(4 * shift_share), F.lit(0)).alias("out_of_habit"),
        F.least(_poisson_surprise(n, expected), F.lit(IMPOSSIBLE_EVENT_SCORE)).alias(
            "above_peers"
        ),
    )


def _poisson_surprise(observed: Column, expected: Column) -> Column:
    return F.when(
        observed > expected,
        observed * F.log(observed / expected) - (observed - expected),
    ).otherwise(0)
