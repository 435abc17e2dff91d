"""Predict at creation time whether an alert will remain unresolved for more than 24 hours."""

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockwarden.functions.clock import (
    MICROS_PER_DAY,
    hour_of_day,
    micros_between,
    utc_date,
)
from stockwarden.models import classifier
from stockwarden.operators.rows import with_product

FEATURES = ("alert_type", "severity", "kind", "category", "weekday", "part_of_day")


def is_slow() -> Column:
    """Return whether an alert was not resolved within 24 hours of being raised."""
    within_24h = micros_between("created_at", "resolved_at").between(0, MICROS_PER_DAY)
    return ~(F.col("is_resolved") & within_24h).eqNullSafe(True)


def train(alerts: DataFrame, products: DataFrame) -> PipelineModel:
    """Train the classifier. Alerts must have a `created_at` and be at least 24 hours old."""
    return classifier.fit(
        _with_features(alerts, products).withColumn("label", is_slow()), FEATURES
    )


def score(model: PipelineModel, alerts: DataFrame, products: DataFrame) -> DataFrame:
    """Add `slow_probability` to each alert without using its resolution columns."""
    scored = classifier.with_probabilities(model, _with_features(alerts, products))
    return scored.select(*alerts.columns, F.col("chances")[1].alias("slow_probability"))


def _with_features(alerts: DataFrame, products: DataFrame) -> DataFrame:
    return with_product(alerts, products, "category", how="left").withColumns(
        {
            "kind": F.concat_ws("/", "alert_type", "severity"),
            "weekday": F.dayname(utc_date("created_at")),
            "part_of_day": F.floor(hour_of_day("created_at") / 6).cast("string"),
        }
    )
