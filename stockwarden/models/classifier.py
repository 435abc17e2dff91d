"""Logistic regression helpers shared by the classification models."""

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockwarden.functions.stock import or_zero
from stockwarden.operators.rows import union_by_name
from stockwarden.scale.ordered import with_window_measures, sum_before
from stockwarden.session import materialize

# Feature hashing avoids a pass to index categories and handles those unseen during training.
_HASH_BUCKETS = 4096


def fit(
    examples: DataFrame, feature_cols: Sequence[str], n_classes: int = 2
) -> PipelineModel:
    """Fit a logistic regression that predicts the zero-based class `label` from `feature_cols`.

    String features are treated as categorical. Duplicate examples are aggregated into one weighted
    row to keep training iterations cheap. One featureless example per class acts as a prior, so
    every class has a nonzero probability.
    """
    label = F.col("label").cast("double").alias("label")
    prior = examples.sparkSession.range(n_classes, numPartitions=1).toDF("label")
    labelled = union_by_name(examples.select(*feature_cols, label), prior.select(label))
    weighted = materialize(
        labelled.groupBy(*feature_cols, "label").agg(F.count("*").alias("weight"))
    )
    hasher = FeatureHasher(
        inputCols=feature_cols, outputCol="features", numFeatures=_HASH_BUCKETS
    )
    regression = LogisticRegression(
        weightCol="weight",
        regParam=1 / weighted.agg(F.sum("weight")).first()[0],
        standardization=False,
        maxIter=30,
        tol=1e-4,
    )
    return Pipeline(stages=[hasher, regression]).fit(weighted)


def with_probabilities(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add a `chances` column containing the array of predicted class probabilities."""
    probabilities = vector_to_array("probability").alias("chances")
    return model.transform(df).select(*df.columns, probabilities)


def evaluate_ranking(scored: DataFrame, label_col: str, score_col: str) -> DataFrame:
    """Return one row of metrics for `score_col` against `label_col`, including exact ROC AUC."""
    counts_by_score = scored.groupBy(score_col).agg(
        F.count_if(label_col).alias("hits"),
        F.count_if(~F.col(label_col)).alias("misses"),
    )
    positives = F.col("hits")
    negatives = F.col("misses")
    cumulative_counts = with_window_measures(
        counts_by_score, [], [score_col], misses_below=sum_before(negatives)
    )
    u_statistic = F.sum(positives * (F.col("misses_below") + negatives / 2))
    n_rows = F.sum(positives + negatives)
    return cumulative_counts.agg(
        or_zero(n_rows).alias("scored_rows"),
        F.try_divide(F.sum(positives), n_rows).alias("actual_share"),
        F.try_divide(F.sum((positives + negatives) * F.col(score_col)), n_rows).alias(
            "mean_score"
        ),
        F.try_divide(
            u_statistic, F.sum(positives).cast("double") * F.sum(negatives)
        ).alias("area_under_roc"),
    )
