"""Manual single-record entries that take plain arguments instead of a delivery.

The timestamp `at` defaults to the current time. Retries are idempotent only if `at` is provided.
"""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwarden.operators import alert_queue
from stockwarden.plans.stock.jobs import RECONCILIATION, reconciled
from stockwarden.policy import COUNT_TOLERANCE
from stockwarden.scale.joins import build_key_filter
from stockwarden.sources.runs import Writes, build_run_name
from stockwarden.sources.schemas import ALERTS, STOCK_COUNTS, Table
from stockwarden.sources.warehouse import Warehouse


def reconcile_product(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    product_id: int,
    physical_count: int,
    at: datetime | None = None,
    tolerance: int = COUNT_TOLERANCE,
) -> DataFrame:
    """Reconcile one product's physical count with recorded stock, and alert on a discrepancy.

    Returns the reconciliation report row, with the id of any new alert.
    """
    warehouse = Warehouse(spark, source, output)
    at = _to_utc(at)
    stock_count = _create_single_row_df(
        spark,
        STOCK_COUNTS,
        product_id=product_id,
        physical_count=physical_count,
        counted_at=at,
    )

    def build_writes() -> Writes:
        return reconciled(
            warehouse,
            stock_count,
            tolerance,
            build_key_filter(stock_count, "product_id"),
        )

    run_name = build_run_name("single_count", product_id, at)
    run = warehouse.run_once(
        run_name, build_writes, physical_count=physical_count, tolerance=tolerance
    )
    new_alert_id = warehouse.written(ALERTS.name, run).select("alert_id").scalar()
    report = warehouse.written(RECONCILIATION, run).drop("count_id")
    return report.withColumn("new_alert_id", new_alert_id)


def resolve_alert(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    alert_id: int,
    resolved_by: str,
    notes: str | None = None,
    at: datetime | None = None,
) -> DataFrame:
    """Mark one alert as resolved, without rewriting the others.

    Returns the alert, or an empty DataFrame if the id is unknown. Overwrites any earlier
    resolution. The `notes` are stored in the run metadata.
    """
    warehouse = Warehouse(spark, source, output)
    at = _to_utc(at)
    resolution = _create_single_row_df(
        spark, ALERTS, alert_id=alert_id, resolved_at=at, resolved_by=resolved_by
    )

    def build_writes() -> Writes:
        alert = warehouse.table(
            ALERTS, matching=build_key_filter(resolution, "alert_id")
        )
        return {
            ALERTS.name: warehouse.upsert(
                ALERTS, alert_queue.mark_resolved(alert, resolution)
            )
        }

    run_name = build_run_name("single_resolution", alert_id, at)
    run = warehouse.run_once(
        run_name, build_writes, resolved_by=resolved_by, notes=notes
    )
    return warehouse.written(ALERTS.name, run)


def _to_utc(at: datetime | None) -> datetime:
    at = at or datetime.now(UTC)
    return at.astimezone(UTC) if at.tzinfo else at.replace(tzinfo=UTC)


def _create_single_row_df(
    spark: SparkSession, table: Table, **given: object
) -> DataFrame:
    columns = (
        F.lit(given.get(f.name)).cast(f.type).alias(f.name) for f in table.fields
    )
    return spark.range(1, numPartitions=1).select(*columns)
