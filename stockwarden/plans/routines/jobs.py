"""Multi-step routines. Each step is a run, so a restart resumes after the last completed step."""

from datetime import date, datetime, time

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stockwarden.functions.alerts import is_open
from stockwarden.functions.stock import or_zero
from stockwarden.operators.rows import union_by_name, with_product
from stockwarden.plans.manual import reconcile_product, resolve_alert
from stockwarden.plans.movements.queued import post_updates
from stockwarden.plans.stock.jobs import check_health
from stockwarden.plans.stock.reports import product_batches
from stockwarden.policy import FIRST_CLOSE, OPENING_DATE
from stockwarden.sources.runs import Writes, append, build_run_name
from stockwarden.sources.schemas import ALERTS, PRODUCTS
from stockwarden.sources.warehouse import Warehouse, create_empty_df, read

HANDLED_ALERTS = "handled_alerts"

_CASE_SCHEMA = (
    "alert_id long, product_id long, batch_count long, batch_units long, system_count long, "
    "difference long, status string, alert_message string, new_alert_id long, "
    "resolved_at timestamp, resolved_by string, open_alerts long"
)


def health_check_rerun(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    today: date = FIRST_CLOSE,
    updates: str | None = None,
) -> DataFrame:
    """Run the health check before and after applying the queued updates, and compare the alerts.

    Returns the alerts from both runs, with `in_both_runs` flagging the issues found by both.
    """
    warehouse = Warehouse(spark, source, output)

    def run_health_check(label: str) -> DataFrame:
        run = check_health(warehouse, today, label=label)
        return warehouse.written(ALERTS.name, run).withColumn("run_label", F.lit(label))

    alerts_before = run_health_check("before")
    post_updates(warehouse, updates)
    alert_key = ("product_id", "inventory_id", "alert_type")
    in_both_runs = (F.count("*").over(Window.partitionBy(*alert_key)) == 2).alias(
        "in_both_runs"
    )
    return union_by_name(alerts_before, run_health_check("after")).select(
        "alert_id",
        "run_label",
        *alert_key,
        "severity",
        "message",
        "recommended_action",
        in_both_runs,
    )


def handle_next_alert(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    physical_count: int = 12,
    resolved_by: str = "duty-clerk",
    at: datetime = datetime.combine(OPENING_DATE, time()),
) -> DataFrame:
    """Process the first open alert: look up its product's batches, record a count and resolve it.

    Returns one summary row, or no rows if no known product has an open alert. Alert selection
    is idempotent per `at` timestamp, so a restart does not process a second alert.
    """
    warehouse = Warehouse(spark, source, output)

    def select_next_alert() -> Writes:
        alerts, products = warehouse.tables(ALERTS, PRODUCTS)
        open_alerts = with_product(alerts.filter(is_open()), products).select(
            "alert_id", "product_id"
        )
        return {HANDLED_ALERTS: append(open_alerts.orderBy("alert_id").limit(1))}

    selection_run = warehouse.run_once(
        build_run_name("next_alert", at), select_next_alert
    )
    if not (alert := warehouse.written(HANDLED_ALERTS, selection_run).first()):
        return create_empty_df(spark, StructType.fromDDL(_CASE_SCHEMA))

    output_path = str(warehouse.output)
    product_kwargs = {"product_id": alert.product_id}
    batches = product_batches(spark, output_path, **product_kwargs)
    reconciled = reconcile_product(
        spark, output_path, **product_kwargs, physical_count=physical_count, at=at
    )
    resolved = resolve_alert(
        spark, output_path, alert_id=alert.alert_id, resolved_by=resolved_by, at=at
    )
    (alerts,) = read(spark, output_path, ALERTS)
    remaining_alerts = alerts.filter(
        (F.col("product_id") == alert.product_id) & is_open()
    )
    totals = {
        "batch_count": batches.agg(F.count("*")).scalar(),
        "batch_units": batches.agg(or_zero(F.sum("quantity"))).scalar(),
        "open_alerts": remaining_alerts.agg(F.count("*")).scalar(),
    }
    return (
        resolved.join(reconciled, "product_id")
        .withColumns(totals)
        .to(StructType.fromDDL(_CASE_SCHEMA))
    )
