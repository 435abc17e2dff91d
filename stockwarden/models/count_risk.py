"""Predict whether a batch's physical count will reveal a discrepancy."""

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockwarden.functions.changes import is_new_count, quantity_delta
from stockwarden.functions.clock import utc_date
from stockwarden.functions.stock import zone_code
from stockwarden.models import classifier
from stockwarden.operators.counting import with_zone
from stockwarden.operators.rows import with_product
from stockwarden.policy import COUNT_TOLERANCE

FEATURES = ("zone_code", "category", "never_counted", "log_weeks_unchecked")


def past_counts(
    changes: DataFrame, inventory: DataFrame, tolerance: int = COUNT_TOLERANCE
) -> DataFrame:
    """Return distinct counts from the change feed with pre-count attributes and `is_discrepancy`."""
    counts = changes.filter(is_new_count()).select(
        "seq",
        "inventory_id",
        "product_id",
        utc_date("event_ts").alias("count_date"),
        F.col("old_count_date").alias("last_physical_count"),
        (F.abs(quantity_delta()) > tolerance).alias("is_discrepancy"),
    )
    return with_zone(counts.distinct(), inventory)


def planned_counts(inventory: DataFrame, count_date: date) -> DataFrame:
    """Prepare inventory batches for `score` as counts planned for `count_date`."""
    return inventory.withColumns(
        {"zone_code": zone_code(), "count_date": F.lit(count_date)}
    )


def train(counts: DataFrame, products: DataFrame) -> PipelineModel:
    """Train the discrepancy classifier on the output of `past_counts`."""
    examples = _with_features(counts, products).withColumnRenamed(
        "is_discrepancy", "label"
    )
    return classifier.fit(examples, FEATURES)


def score(model: PipelineModel, counts: DataFrame, products: DataFrame) -> DataFrame:
    """Add `risk`, the predicted probability of a discrepancy, to past or planned counts."""
    scored = classifier.with_probabilities(model, _with_features(counts, products))
    return scored.select(*counts.columns, F.col("chances")[1].alias("risk"))


def _with_features(counts: DataFrame, products: DataFrame) -> DataFrame:
    weeks_since_count = F.greatest(
        F.floor(F.datediff("count_date", "last_physical_count") / 7), F.lit(0)
    )
    return with_product(counts, products, "category", how="left").withColumns(
        {
            "never_counted": F.col("last_physical_count").isNull(),
            "log_weeks_unchecked": F.log1p(weeks_since_count),
        }
    )
