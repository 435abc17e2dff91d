"""Machine learning jobs on the warehouse's historical data.

Supervised models are trained on earlier data and evaluated on a later holdout period. Their
predictions are stored together with an evaluation report.
"""

import uuid
from datetime import date, timedelta

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwarden.functions.clock import (
    in_date_range,
    start_of_day,
    month_start,
    past_months_range,
)
from stockwarden.models import (
    anomalies,
    classifier,
    count_risk,
    forecast,
    seasonality,
    slow_alerts,
)
from stockwarden.operators.demand import filter_sales_between
from stockwarden.policy import OPENING_DATE
from stockwarden.session import materialize
from stockwarden.sources.runs import replace
from stockwarden.sources.schemas import (
    ALERTS,
    INVENTORY,
    PRODUCTS,
    STOCK_CHANGES,
    STOCK_LEDGER,
)
from stockwarden.sources.warehouse import Warehouse, read

_LAST_QUARTER_START = month_start(OPENING_DATE, -3)
_THIRD_MONTH_START = month_start(OPENING_DATE, 2)


def demand_forecast(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    first_month: date = _LAST_QUARTER_START,
    months: int = 3,
) -> DataFrame:
    """Forecast each product's monthly sales and return the forecasts alongside the actuals.

    The report compares the forecast error against two naive baselines.
    """
    warehouse = Warehouse(spark, source, output)
    ledger, products = warehouse.tables(STOCK_LEDGER, PRODUCTS)
    start = month_start(first_month)
    end = month_start(first_month, months)
    forecasts = forecast.forecast(ledger, products, start, months)
    backtest = materialize(forecast.with_actuals(forecasts, ledger, start, end))
    result = backtest.select(
        "product_id", "month_start", "actual_units", "forecast_units"
    )
    return _publish(
        warehouse, "demand_forecast", result, forecast.compute_forecast_errors(backtest)
    )


def seasonality_classifier(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    today: date = OPENING_DATE,
    min_sales: int = 24,
) -> DataFrame:
    """Classify product seasonality from the last year of sales, to impute or validate labels.

    The model is trained on the preceding year. The report gives its agreement with the labels.
    """
    warehouse = Warehouse(spark, source, output)
    ledger, products = warehouse.tables(STOCK_LEDGER, PRODUCTS)

    def build_features(year_end: date, min_sale_count: int) -> DataFrame:
        sales = filter_sales_between(ledger, *past_months_range(year_end, 12))
        return seasonality.sales_patterns(sales, products).filter(
            F.col("sale_count") >= min_sale_count
        )

    model = seasonality.train(build_features(month_start(today, -12), min_sales // 2))
    classified = materialize(
        seasonality.classify(model, build_features(today, min_sales))
    )
    return _publish(
        warehouse, "seasonality", classified, seasonality.agreement(classified)
    )


def product_demand_segments(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    today: date = OPENING_DATE,
    segments: int = 4,
    min_sales: int = 24,
) -> DataFrame:
    """Cluster products by annual sales profile, so stock can be planned per segment.

    The report gives each segment's size and mean profile.
    """
    warehouse = Warehouse(spark, source, output)
    sales = filter_sales_between(
        warehouse.table(STOCK_LEDGER), *past_months_range(today, 24)
    )
    segmented = seasonality.segment(sales, segments, min_sales)
    report = seasonality.describe_segments(segmented)
    return _publish(warehouse, "demand_segments", segmented.drop("profile"), report)


def slow_alert_model(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    score_from: date = _LAST_QUARTER_START,
    today: date = OPENING_DATE,
) -> DataFrame:
    """Predict which alerts will stay open for over a day, so they can be escalated early.

    Saves the model and reports its ROC AUC. An alert's label is only known a day later, so the
    training and test sets each exclude their last day.
    """
    warehouse = Warehouse(spark, source, output)
    label_delay = timedelta(1)
    alerts, products = warehouse.tables(ALERTS, PRODUCTS)
    train_df = alerts.filter(
        F.col("created_at") < start_of_day(score_from - label_delay)
    )
    test_df = alerts.filter(
        in_date_range("created_at", score_from, today - label_delay)
    )
    model = slow_alerts.train(train_df, products)
    predictions = slow_alerts.score(model, test_df, products).select(
        "alert_id", slow_alerts.is_slow().alias("is_slow"), "slow_probability"
    )
    return _publish_scores(
        warehouse, "slow_alerts", model, predictions, "is_slow", "slow_probability"
    )


def count_discrepancy_risk(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    score_from: date = _THIRD_MONTH_START,
) -> DataFrame:
    """Predict which batch counts will show a discrepancy, so they can be prioritized.

    Saves the model and reports its ROC AUC.
    """
    warehouse = Warehouse(spark, source, output)
    changes, inventory, products = warehouse.tables(STOCK_CHANGES, INVENTORY, PRODUCTS)
    counts = materialize(count_risk.past_counts(changes, inventory))
    is_train = F.col("count_date") < score_from
    model = count_risk.train(counts.filter(is_train), products)
    predictions = count_risk.score(model, counts.filter(~is_train), products).select(
        "seq", "inventory_id", "is_discrepancy", "risk"
    )
    return _publish_scores(
        warehouse, "count_risk", model, predictions, "is_discrepancy", "risk"
    )


def unusual_movements(
    spark: SparkSession, source: str, *, min_score: float = 6.0
) -> DataFrame:
    """Rank anomalous ledger movements that may be theft or posting errors, each with a reason.

    A score of 6 means about 400 times less likely than a typical movement.
    """
    tables = read(spark, source, STOCK_LEDGER, PRODUCTS, INVENTORY)
    return anomalies.detect_anomalous_movements(*tables, min_score)


def saved_model(spark: SparkSession, output: str, name: str) -> PipelineModel:
    """Load the latest `slow_alerts` or `count_risk` model to score new rows without retraining."""
    warehouse = Warehouse(spark, output)
    report = warehouse.written(f"{name}_report", warehouse.runs_of(name)[-1])
    return PipelineModel.load(report.first()["model_path"])


def _publish(
    warehouse: Warehouse, name: str, result: DataFrame, report: DataFrame
) -> DataFrame:
    writes = {name: replace(result), f"{name}_report": replace(report)}
    return warehouse.written(name, warehouse.run_anew(name, lambda: writes))


def _publish_scores(
    warehouse: Warehouse,
    name: str,
    model: PipelineModel,
    predictions: DataFrame,
    outcome: str,
    score: str,
) -> DataFrame:
    model_path = str(warehouse.output / f"{name}_model/{uuid.uuid4().hex}")
    model.save(model_path)
    predictions = materialize(predictions)
    metrics = classifier.evaluate_ranking(predictions, outcome, score)
    return _publish(
        warehouse,
        name,
        predictions,
        metrics.withColumn("model_path", F.lit(model_path)),
    )
