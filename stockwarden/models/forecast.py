"""Forecast monthly demand per product as a recency-weighted level times a seasonal index.

Most products have too few sales to estimate their own seasonal indices, so these are pooled across
products with the same seasonality. A per-product adjustment, weighted by the product's sales
volume, captures deviations from the pooled indices and corrects for wrong or missing seasonality.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockwarden.functions.clock import (
    start_of_day,
    month_start,
    months_since,
    utc_date,
    utc_month,
)
from stockwarden.functions.stock import is_sale, or_zero, sum_if
from stockwarden.operators.demand import sum_by_calendar_month, filter_sales_between
from stockwarden.scale.joins import broadcast_if_small, lookup_join
from stockwarden.session import materialize

# Both constants were tuned on July to September 2025, before the evaluation quarter.
# Exponential decay for a product's level: the weight of each month relative to the next.
LEVEL_DECAY = 0.7

# Weight of the seasonal prior, as a pseudo-count of sales.
PRIOR_SALES = 10

# Naive baseline forecasts: each predicts the monthly mean over this many trailing months.
BASELINES = {"last_quarter": 3, "last_year": 12}


def forecast(
    ledger: DataFrame, products: DataFrame, first_month: date, horizon: int
) -> DataFrame:
    """Forecast `horizon` months for each known product, using only sales before `first_month`.

    Each row also includes the `BASELINES` forecasts.
    """
    history = _monthly_history(ledger, products, first_month)
    enriched = lookup_join(
        history, broadcast_if_small(_seasonal_indices(history)), "seasonality"
    )
    month, units = F.col("month"), F.col("units")
    seasonal_index = F.element_at("pattern", F.col("month_no"))
    recency_weight = F.pow(F.lit(LEVEL_DECAY), -month)
    recent_level = F.sum(recency_weight * units) / F.sum(
        recency_weight * seasonal_index
    )
    mean_level = F.sum(units) / F.sum(seasonal_index)
    prior = PRIOR_SALES * F.max("units_per_sale")

    def predict_month(months_ahead: int) -> Column:
        # Give the same calendar month full weight and its two adjacent months half weight.
        months_apart = F.abs(F.pmod(month - months_ahead + 6, F.lit(12)) - 6)
        weight = F.greatest(1 - months_apart / 2, F.lit(0))
        adjustment = (F.sum(weight * units) + prior) / (
            mean_level * F.sum(weight * seasonal_index) + prior
        )
        pooled_index = F.max(
            F.element_at("pattern", month_start(first_month, months_ahead).month)
        )
        return F.struct(
            F.lit(month_start(first_month, months_ahead)).alias("month_start"),
            F.round(recent_level * pooled_index * adjustment, 4).alias(
                "forecast_units"
            ),
        )

    forecasts = enriched.groupBy("product_id").agg(
        F.array(*map(predict_month, range(horizon))).alias("predictions"),
        *(
            (sum_if(month >= -lookback, units) / lookback).alias(name)
            for name, lookback in BASELINES.items()
        ),
    )
    return forecasts.select("product_id", F.inline("predictions"), *BASELINES)


def with_actuals(
    forecasts: DataFrame, ledger: DataFrame, start: date, end: date
) -> DataFrame:
    """Add the `actual_units` sold for each product and forecast month."""
    actuals = (
        filter_sales_between(ledger, start, end)
        .groupBy("product_id", utc_month("created_at").alias("month_start"))
        .agg(F.sum("quantity").alias("actual_units"))
    )
    forecasts_with_actuals = forecasts.join(
        actuals, ["product_id", "month_start"], "left"
    )
    return forecasts_with_actuals.fillna({"actual_units": 0})


def compute_forecast_errors(forecasts_with_actuals: DataFrame) -> DataFrame:
    """Compute the total absolute error of the forecast and of each baseline."""
    methods = {"forecast": "forecast_units", **{name: name for name in BASELINES}}
    total_errors = (
        F.sum(F.abs(F.col(column) - F.col("actual_units"))).alias(method)
        for method, column in methods.items()
    )
    return forecasts_with_actuals.agg(*total_errors).unpivot(
        [], list(methods), "method", "absolute_error"
    )


def _monthly_history(
    ledger: DataFrame, products: DataFrame, first_month: date
) -> DataFrame:
    """Return one row per product and `month` offset since its first sale, with the latest at -1."""
    monthly_sales = (
        ledger.filter(is_sale() & (F.col("created_at") < start_of_day(first_month)))
        .groupBy(
            "product_id",
            months_since(first_month, utc_date("created_at")).alias("month"),
        )
        .agg(F.sum("quantity").alias("units"), F.count("*").alias("sales"))
    )
    series = monthly_sales.groupBy("product_id").agg(
        F.map_from_entries(F.collect_list(F.struct("month", "units"))).alias("sold"),
        F.min("month").alias("since"),
        (F.sum("units") / -F.min("month")).alias("mean_units"),
        (F.sum("units") / F.sum("sales")).alias("units_per_sale"),
    )
    product_series = materialize(
        series.join(products.select("product_id", "seasonality"), "product_id")
    )
    product_months = product_series.withColumn(
        "month", F.explode(F.sequence("since", F.lit(-1)))
    )
    return product_months.withColumns(
        {
            "units": or_zero(F.try_element_at("sold", "month")),
            "month_no": F.month(F.add_months(F.lit(first_month), "month")),
        }
    ).drop("sold", "since")


def _seasonal_indices(history: DataFrame) -> DataFrame:
    """Compute the smoothed ratio of actual to mean sales per seasonality and calendar month."""
    totals = history.groupBy("seasonality").agg(
        sum_by_calendar_month(F.col("units")).alias("sold"),
        sum_by_calendar_month(F.col("mean_units")).alias("expected"),
        (PRIOR_SALES * F.avg("units_per_sale")).alias("prior"),
    )
    prior = F.col("prior")
    indices = F.zip_with(
        "sold", "expected", lambda sold, expected: (sold + prior) / (expected + prior)
    )
    return totals.select("seasonality", indices.alias("pattern"))
