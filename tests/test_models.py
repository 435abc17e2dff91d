"""Tests that evaluate the models on held-out data."""

import random
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from stockwarden.models import count_risk, forecast, slow_alerts
from stockwarden.plans import predictions
from stockwarden.plans.upkeep import show_table
from stockwarden.sources.schemas import (
    ALERTS,
    INVENTORY,
    PRODUCTS,
    SEASONALITIES,
    STOCK_LEDGER,
)
from stockwarden.sources.warehouse import read
from tests.compare import assert_same_table, connect
from tests.tables import NOON, TODAY, values, write_warehouse

SALES_SQL_FRAGMENT = (
    "FROM stock_ledger WHERE transaction_type = 'SOLD' AND quantity > 0"
)


def run_reference_query(folder: str, sql: str):
    """Compute reference results in SQL, independently of the code under test."""
    with connect(folder) as connection:
        return connection.sql(sql).df()


def area_under_roc(labels, scores) -> float:
    margins = scores[labels].to_numpy()[:, None] - scores[~labels].to_numpy()
    return float(np.mean(np.sign(margins)) + 1) / 2


def test_forecast_outperforms_both_baselines(spark, large, output):
    result = predictions.demand_forecast(spark, large, output).toPandas()
    errors = dict(show_table(spark, output, table="demand_forecast_report").collect())
    assert (
        np.isfinite(result.forecast_units).all() and (result.forecast_units >= 0).all()
    )
    assert set(result.groupby("product_id").size()) == {3}
    absolute_errors = abs(result.forecast_units - result.actual_units)
    assert errors["forecast"] == pytest.approx(absolute_errors.sum())
    expected = run_reference_query(
        large,
        f"""SELECT product_id, month,
            sum(quantity * (year(created_at) = 2025 AND month(created_at) = month)::INT) AS sold,
            sum(quantity * (created_at::DATE BETWEEN '2025-07-01' AND '2025-09-30')::INT) / 3
                AS last_quarter,
            sum(quantity * (created_at::DATE BETWEEN '2024-10-01' AND '2025-09-30')::INT) / 12
                AS last_year
        FROM (SELECT *, unnest([10, 11, 12]) AS month {SALES_SQL_FRAGMENT}) SEMI JOIN products USING (product_id)
        GROUP BY ALL HAVING min(created_at) < '2025-10-01' ORDER BY product_id, month""",
    )
    assert list(result.sort_values(["product_id", "month_start"]).actual_units) == list(
        expected.sold
    )
    for baseline in ("last_quarter", "last_year"):
        assert errors[baseline] == pytest.approx(
            abs(expected[baseline] - expected.sold).sum()
        )
    assert errors["forecast"] < 0.95 * min(errors["last_quarter"], errors["last_year"])


def test_future_sales_do_not_leak_into_forecast(spark, small):
    ledger, products = read(spark, small, STOCK_LEDGER, PRODUCTS)
    with_future, without_future = (
        forecast.forecast(df, products, date(2025, 10, 1), 3).toArrow()
        for df in (ledger, ledger.where("created_at < '2025-10-01'"))
    )
    assert_same_table(with_future, without_future)


def test_seasonality_classifier_generalizes_to_held_out_year(spark, large, output):
    result = predictions.seasonality_classifier(spark, large, output).toPandas()
    labelled = result.dropna()
    accuracy = (labelled.stored_seasonality == labelled.predicted_seasonality).mean()
    assert accuracy >= 0.8
    assert set(result.predicted_seasonality) == set(SEASONALITIES)
    assert result.sale_count.min() == 24 and result.confidence.between(1 / 3, 1).all()
    report = show_table(spark, output, table="seasonality_report")
    assert report.where(
        "stored_seasonality = 'ALL'"
    ).first().agreement == pytest.approx(accuracy)


@pytest.mark.parametrize("size", ["medium", "large"])
def test_segments_explain_variance_in_monthly_sales_profiles(
    request, spark, output, size
):
    folder = request.getfixturevalue(size)
    months = ", ".join(
        f"sum(quantity * (month(created_at) = {n})::INT)" for n in range(1, 13)
    )
    expected = run_reference_query(
        folder,
        f"""SELECT product_id, [{months}]::DOUBLE[] AS sold {SALES_SQL_FRAGMENT}
        AND year(created_at) IN (2024, 2025) GROUP BY ALL HAVING count(*) >= 24 ORDER BY 1""",
    )
    profiles = np.stack([sold / sold.sum() for sold in expected.sold])
    segments = predictions.product_demand_segments(spark, folder, output)
    result = segments.orderBy("product_id").toPandas()
    assert list(result.product_id) == list(expected.product_id)
    assert list(result.peak_month) == list(profiles.argmax(axis=1) + 1)

    def sum_squared_deviations(points: np.ndarray) -> float:
        return points.var(axis=0).sum() * len(points)

    clusters = [profiles[result.segment == segment_id] for segment_id in range(4)]
    assert sum(map(sum_squared_deviations, clusters)) <= 0.7 * sum_squared_deviations(
        profiles
    )
    report = sorted(show_table(spark, output, table="demand_segments_report").collect())
    for (_, count, centroid), cluster in zip(report, clusters, strict=True):
        assert count == len(cluster) > 0 and centroid == pytest.approx(
            cluster.mean(axis=0)
        )


def test_slow_alert_model_is_predictive_and_reloadable(spark, medium, output):
    scored = predictions.slow_alert_model(spark, medium, output)
    result = scored.toPandas()
    labels = run_reference_query(
        medium,
        """SELECT alert_id, (is_resolved AND resolved_at BETWEEN created_at
            AND created_at + INTERVAL 24 HOUR) IS NOT TRUE AS is_slow
        FROM alerts WHERE created_at::DATE BETWEEN '2025-10-01' AND '2025-12-30'""",
    )
    assert dict(zip(result.alert_id, result.is_slow)) == dict(
        zip(labels.alert_id, labels.is_slow)
    )
    auc = area_under_roc(result.is_slow, result.slow_probability)
    assert auc >= 0.75
    assert abs(result.slow_probability.mean() - result.is_slow.mean()) <= 0.05
    report = show_table(spark, output, table="slow_alerts_report").first()
    assert report.area_under_roc == pytest.approx(auc)

    alerts, products = read(spark, medium, ALERTS, PRODUCTS)
    unlabelled = alerts.drop("is_resolved", "resolved_at", "resolved_by")
    model = predictions.saved_model(spark, output, "slow_alerts")
    rescored = slow_alerts.score(
        model, unlabelled.join(scored, "alert_id", "semi"), products
    )
    columns = ["alert_id", "slow_probability"]
    assert_same_table(
        rescored.select(columns).toArrow(), scored.select(columns).toArrow()
    )


def test_count_risk_ranks_held_out_counts_and_scores_stored_batches(
    spark, large, output
):
    result = predictions.count_discrepancy_risk(spark, large, output).toPandas()
    labels = run_reference_query(
        large,
        """SELECT DISTINCT seq, abs(new_quantity - old_quantity) > 5 AS is_off FROM stock_changes
        WHERE op = 'UPDATE' AND old_quantity IS NOT NULL AND event_ts >= '2026-03-01'
            AND new_count_date > coalesce(old_count_date, DATE '0001-01-01')""",
    )
    assert sorted(zip(result.seq, result.is_discrepancy)) == sorted(
        zip(labels.seq, labels.is_off)
    )
    assert area_under_roc(result.is_discrepancy, result.risk) >= 0.7

    inventory, products = read(spark, large, INVENTORY, PRODUCTS)
    model = predictions.saved_model(spark, output, "count_risk")
    scored = count_risk.score(
        model, count_risk.planned_counts(inventory, TODAY), products
    )
    assert scored.where(F.col("risk").between(0, 1)).count() == inventory.count()


def test_flags_injected_anomalies_but_not_normal_movements(spark, tmp_path):
    # All data is synthetic, including the employee who records losses at night.
    rng = random.Random(4)
    normal_rows = [
        {
            "product_id": product,
            "inventory_id": product,
            "quantity": rng.randint(size, 2 * size),
        }
        | {"performed_by": f"staff-{rng.randrange(20)}"}
        for product, size in [(1, 3), (2, 400)] * 500
    ]
    night = NOON - timedelta(hours=10)
    anomalies = {
        "OUTSIZED_QUANTITY": [{"quantity": 500}],
        "IMPOSSIBLE_QUANTITY": [{"quantity": -4}],
        "WRONG_BATCH": [{"inventory_id": 2}],
        "BEFORE_RECEIPT": [{"created_at": NOON - timedelta(400)}],
        "FREQUENT_LOSSES": [{"transaction_type": "DAMAGED", "created_at": night}] * 8,
    }
    reasons = [reason for reason, rows in anomalies.items() for _ in rows]
    defaults = {"quantity": 4, "performed_by": "Staff-1 "}
    source = write_warehouse(
        tmp_path,
        products=[{}, {}],
        inventory=[{"product_id": 1}, {"product_id": 2}],
        stock_ledger=[defaults | row for rows in anomalies.values() for row in rows]
        + normal_rows,
    )
    flagged = predictions.unusual_movements(spark, source)
    assert values(flagged, "transaction_id", "main_reason") == list(
        enumerate(reasons, start=1)
    )
    assert values(flagged, "suspicion_rank") == list(range(1, len(reasons) + 1))
