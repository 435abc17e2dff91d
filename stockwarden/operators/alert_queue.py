"""Alert lifecycle operations: raising, listing, summarizing, resolving and purging."""

from collections.abc import Mapping
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockwarden.functions.alerts import is_open, severity_rank
from stockwarden.functions.clock import utc_date
from stockwarden.functions.stock import has_positive_quantity, or_zero
from stockwarden.operators.position import compute_live_totals
from stockwarden.operators.rows import update_where, with_product
from stockwarden.policy import EXPIRY_WINDOW_DAYS
from stockwarden.scale.joins import lookup_join
from stockwarden.scale.ordered import with_row_number


def evaluate_rules(df: DataFrame, conditions: Mapping[int, Column]) -> DataFrame:
    """Evaluate all rules in one pass, returning each row once per matching `rule_no`."""
    matches = F.array(
        *(F.when(condition, rule_no) for rule_no, condition in conditions.items())
    )
    return df.withColumn("rule_no", F.explode(matches)).dropna(subset="rule_no")


def with_alert_details(
    matches: DataFrame, alerts_by_rule: Mapping[int, Column]
) -> DataFrame:
    """Add the type, severity and text columns of the rendered alert for each row's `rule_no`."""
    details = F.coalesce(
        *(
            F.when(F.col("rule_no") == rule_no, alert)
            for rule_no, alert in alerts_by_rule.items()
        )
    )
    return matches.withColumn("_alert", details).select(*matches.columns, "_alert.*")


def get_active_alerts(alerts: DataFrame, products: DataFrame, today: date) -> DataFrame:
    """Return open alerts with product details and age, ranked most severe first, then newest."""
    open_alerts = with_product(
        alerts.filter(is_open()), products, "product_name", "sku"
    )
    detail_cols = ["product_id", "product_name", "sku", "alert_type", "severity"]
    detail_cols += ["message", "recommended_action", "created_at"]
    order_by = [severity_rank(), F.desc_nulls_last("created_at"), F.desc("alert_id")]
    return with_row_number(
        open_alerts.select("alert_id", *detail_cols), "queue_position", order_by
    ).select(
        "alert_id",
        "queue_position",
        *detail_cols,
        F.datediff(F.lit(today), utc_date("created_at")).alias("days_old"),
    )


def get_latest_by_type(alerts: DataFrame) -> DataFrame:
    """Return the latest alert per type. Null timestamps count as oldest; ties use the higher id."""
    latest = F.max_by(F.struct(*alerts.columns), F.struct("created_at", "alert_id"))
    return alerts.groupBy("alert_type").agg(latest.alias("newest")).select("newest.*")


def get_most_recent_alerts(alerts: DataFrame, limit: int) -> DataFrame:
    """Return the `limit` most recent alerts, numbered from 1."""
    latest = alerts.orderBy(F.desc_nulls_last("created_at"), F.desc("alert_id")).limit(
        limit
    )
    entry = F.struct("created_at", "alert_id", F.struct(*alerts.columns).alias("alert"))
    sorted_entries = latest.agg(
        F.sort_array(F.collect_list(entry), asc=False).alias("entries")
    )
    return sorted_entries.select(F.posexplode("entries")).select(
        (F.col("pos") + 1).alias("list_position"), "col.alert.*"
    )


def get_next_open_alert_id(alerts: DataFrame) -> DataFrame:
    """Return the lowest open alert id, or an empty DataFrame if no alert is open."""
    return alerts.filter(is_open()).agg(F.min("alert_id").alias("alert_id")).dropna()


def summarize_by_type(alerts: DataFrame) -> DataFrame:
    """Count total and unresolved alerts per type and severity, most severe first."""
    return (
        alerts.groupBy("alert_type", "severity", severity_rank().alias("severity_rank"))
        .agg(
            F.count("*").alias("alert_count"), F.count_if(is_open()).alias("unresolved")
        )
        .orderBy("severity_rank", "alert_type")
    )


def summarize_by_product(alerts: DataFrame, products: DataFrame) -> DataFrame:
    """Count total and unresolved alerts per product with alerts, ranked by descending total."""
    counts = alerts.groupBy("product_id").agg(
        F.count("*").alias("total_alerts"), F.count_if(is_open()).alias("unresolved")
    )
    summary = products.select("product_id", "product_name").join(counts, "product_id")
    return with_row_number(
        summary, "list_position", [F.desc("total_alerts"), "product_id"]
    )


def apply_resolutions(alerts: DataFrame, events: DataFrame) -> DataFrame:
    """Apply the resolution event with the highest `seq` to each alert."""
    resolution = F.struct(F.col("event_ts").alias("resolved_at"), "resolved_by")
    latest_events = events.groupBy("alert_id").agg(
        F.max_by(resolution, "seq").alias("call")
    )
    return mark_resolved(alerts, latest_events.select("alert_id", "call.*"))


def mark_resolved(alerts: DataFrame, resolutions: DataFrame) -> DataFrame:
    """Mark the alerts in `resolutions` as resolved, using its `resolved_at` and `resolved_by`."""
    updates = resolutions.select(
        "alert_id", F.struct("resolved_at", "resolved_by").alias("outcome")
    )
    assignments = {
        "is_resolved": F.lit(True),
        "resolved_at": F.col("outcome.resolved_at"),
        "resolved_by": F.col("outcome.resolved_by"),
    }
    joined = alerts.join(updates, "alert_id", "left")
    return update_where(joined, F.col("outcome").isNotNull(), assignments).drop(
        "outcome"
    )


def find_cleared_alerts(
    alerts: DataFrame,
    inventory: DataFrame,
    reorder_points: DataFrame,
    today: date,
    expiry_days: int = EXPIRY_WINDOW_DAYS,
) -> DataFrame:
    """Find open stock and expiry alerts that no longer apply, with the current metric value."""
    is_expiring = has_positive_quantity() & (
        F.col("expiry_date") <= today + timedelta(expiry_days)
    )
    stock = compute_live_totals(inventory, F.count_if(is_expiring).alias("expiring"))
    # Map each alert type to its metric and the condition that clears it.
    clear_rules = {
        "LOW_STOCK": (
            or_zero("available"),
            or_zero("available") >= F.col("reorder_point"),
        ),
        "OVERSTOCK": (or_zero("on_hand"), or_zero("on_hand") <= F.col("max_stock")),
        "EXPIRY": (or_zero("expiring"), or_zero("expiring") == 0),
    }
    current_value = F.coalesce(
        *(
            F.when((F.col("alert_type") == alert_type) & is_cleared, metric)
            for alert_type, (metric, is_cleared) in clear_rules.items()
        )
    )
    open_alerts = alerts.filter(is_open() & F.col("alert_type").isin(*clear_rules))
    return (
        lookup_join(
            open_alerts, stock.join(reorder_points, "product_id", "full"), "product_id"
        )
        .select(
            "alert_id", "product_id", "alert_type", current_value.alias("current_value")
        )
        .filter(F.col("current_value").isNotNull())
    )


def drop_last_ids(alerts: DataFrame, num_ids: int) -> DataFrame:
    """Drop alerts in the top `num_ids` values of the id range. Id gaps mean fewer rows dropped."""
    max_id = alerts.agg(F.max("alert_id")).scalar()
    return alerts.filter(F.col("alert_id") <= max_id - num_ids)
