"""Classify product seasonality and cluster products by their monthly sales profile."""

import math

from pyspark.ml import PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockwarden.functions.clock import MONTHS
from stockwarden.models import classifier
from stockwarden.operators.demand import sum_by_calendar_month, with_month_no
from stockwarden.session import materialize
from stockwarden.sources.schemas import SEASONALITIES

FEATURES = ("category", "cos_1", "sin_1", "cos_2", "sin_2")

# K-means converges to a local optimum, so fit with this many seeds and keep the best model.
_NUM_RESTARTS = 3


def sales_patterns(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Compute `sale_count` and seasonality features for each known product.

    The features are the first two Fourier harmonics of the sale month, which capture the timing
    and strength of seasonal peaks. They ignore quantity so that one large order cannot skew them.
    """
    angle = F.col("month_no") * (2 * math.pi / 12)
    harmonics = (
        F.round(F.avg(trig_fn(angle * frequency)), 2).alias(f"{name}_{frequency}")
        for frequency in (1, 2)
        for name, trig_fn in (("cos", F.cos), ("sin", F.sin))
    )
    sales_by_product = with_month_no(sales).groupBy("product_id")
    return sales_by_product.agg(F.count("*").alias("sale_count"), *harmonics).join(
        products.select("product_id", "category", "seasonality"), "product_id"
    )


def train(patterns: DataFrame) -> PipelineModel:
    """Train a classifier on the products that have a stored seasonality label."""
    label = F.array_position(F.lit(list(SEASONALITIES)), F.col("seasonality")) - 1
    training_data = patterns.withColumn("label", label).filter(F.col("label") >= 0)
    return classifier.fit(training_data, FEATURES, len(SEASONALITIES))


def classify(model: PipelineModel, patterns: DataFrame) -> DataFrame:
    """Return each product's stored and predicted seasonality, with the prediction's probability."""
    prediction = F.element_at(F.lit(list(SEASONALITIES)), _argmax("chances"))
    return classifier.with_probabilities(model, patterns).select(
        "product_id",
        "sale_count",
        F.col("seasonality").alias("stored_seasonality"),
        prediction.alias("predicted_seasonality"),
        F.array_max("chances").alias("confidence"),
    )


def agreement(predictions: DataFrame) -> DataFrame:
    """Compute the share of matching predictions per stored seasonality and overall (`ALL`)."""
    is_match = F.col("stored_seasonality") == F.col("predicted_seasonality")
    return (
        predictions.dropna(subset="stored_seasonality")
        .withColumn("agrees", is_match.cast("int"))
        .rollup("stored_seasonality")
        .agg(F.count("*").alias("products"), F.avg("agrees").alias("agreement"))
        .fillna({"stored_seasonality": "ALL"})
    )


def segment(sales: DataFrame, num_segments: int, min_sales: int) -> DataFrame:
    """Cluster products with enough sales by `profile`, each calendar month's share of units."""
    totals = (
        with_month_no(sales)
        .groupBy("product_id")
        .agg(
            F.count("*").alias("sale_count"),
            F.sum("quantity").alias("units"),
            sum_by_calendar_month(F.col("quantity")).alias("months"),
        )
    )
    profiles = materialize(
        totals.filter(F.col("sale_count") >= min_sales).select(
            "product_id",
            "units",
            _argmax("months").alias("peak_month"),
            F.transform("months", lambda units: units / F.col("units")).alias(
                "profile"
            ),
        )
    )
    if profiles.isEmpty():
        return profiles.withColumn("segment", F.lit(0))
    training_data = profiles.withColumn("features", array_to_vector("profile"))
    # The row solver also handles having fewer distinct profiles than segments.
    kmeans = KMeans(k=num_segments, tol=1e-3, solver="row", predictionCol="segment")
    models = (kmeans.setSeed(seed).fit(training_data) for seed in range(_NUM_RESTARTS))
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(training_data).drop("features")


def describe_segments(segmented: DataFrame) -> DataFrame:
    """Return the product count and mean profile of each segment."""
    mean_profile = F.array(*(F.avg(F.element_at("profile", month)) for month in MONTHS))
    return segmented.groupBy("segment").agg(
        F.count("*").alias("products"), mean_profile.alias("mean_profile")
    )


def _argmax(array_col: str) -> Column:
    """Return the 1-based index of the first occurrence of an array's maximum."""
    return F.array_position(array_col, F.array_max(array_col)).cast("int")
