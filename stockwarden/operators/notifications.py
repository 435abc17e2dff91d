"""Notification throttling and escalation of unanswered alerts."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockwarden.functions.alerts import is_open
from stockwarden.functions.clock import to_micros, micros_between
from stockwarden.operators.rows import union_by_name
from stockwarden.scale.chains import find_reachable_nodes
from stockwarden.scale.joins import lookup_join
from stockwarden.scale.ordered import with_window_measures, last_before, sum_before
from stockwarden.session import materialize

THROTTLE_KEY = ("product_id", "alert_type")


def throttle(
    alerts: DataFrame, state: DataFrame, cooldown: timedelta
) -> tuple[DataFrame, DataFrame]:
    """Emit alerts created at least `cooldown` after the last notification for their throttle key.

    `state` holds each key's last `notified_at` and the number of alerts suppressed since (`held`).
    Returns the notified alerts, each with the number suppressed before it, and the updated state
    for the keys in `alerts`.

    Each alert has an edge to the alert that would be notified next. The notifications are the
    alerts reachable along these edges from the previous state.
    """
    if cooldown <= timedelta(0):
        raise ValueError("The quiet period must be positive.")
    dated_alerts = alerts.filter(F.col("created_at").isNotNull()).select(
        *THROTTLE_KEY, "alert_id", "created_at"
    )
    key_state = (
        dated_alerts.groupBy(*THROTTLE_KEY)
        .count()
        .join(state, list(THROTTLE_KEY), "left")
    )
    timeline = materialize(_build_throttle_timeline(dated_alerts, key_state, cooldown))
    edges = timeline.filter(F.col("alert_id").isNull() & F.col("node").isNotNull())

    # `remaining` counts the alerts after a notification, so its deltas give the suppressed counts.
    notified = timeline.dropna(subset="alert_id").join(
        find_reachable_nodes(edges).toDF("alert_id"), "alert_id", "left_semi"
    )
    previously_notified = key_state.dropna(subset="notified_at").withColumn(
        "remaining", F.col("held") + F.col("count")
    )
    history = union_by_name(
        notified.withColumnRenamed("created_at", "notified_at"), previously_notified
    )
    # Each window partition has at most one row per cooldown period.
    window = Window.partitionBy(*THROTTLE_KEY).orderBy("notified_at")
    suppressed_count = F.coalesce(
        F.lag("remaining").over(window) - F.col("remaining") - 1, F.lit(0)
    )
    notifications = history.select(
        "alert_id", *THROTTLE_KEY, "notified_at", suppressed_count.alias("held")
    )
    new_state = history.groupBy(*THROTTLE_KEY).agg(
        F.max("notified_at").alias("notified_at"), F.min("remaining").alias("held")
    )
    return notifications.dropna(subset="alert_id"), new_state


def _build_throttle_timeline(
    alerts: DataFrame, key_state: DataFrame, cooldown: timedelta
) -> DataFrame:
    """Combine alerts with candidate cooldown expiries, counting later alerts in `remaining`.

    Each expiry row holds the alert that would start the cooldown (`origin`, null if it comes from
    the previous state) and the first alert eligible for notification once it ends (`node`).
    """

    def cooldown_expiry(start_col: str) -> Column:
        return (F.unix_micros(start_col) + to_micros(cooldown)).alias("instant")

    expiries = alerts.select(
        *THROTTLE_KEY, F.col("alert_id").alias("origin"), cooldown_expiry("created_at")
    )
    initial_expiries = key_state.select(*THROTTLE_KEY, cooldown_expiry("notified_at"))
    return with_window_measures(
        union_by_name(
            alerts.withColumn("instant", F.unix_micros("created_at")),
            expiries,
            initial_expiries,
        ),
        THROTTLE_KEY,
        [F.desc_nulls_last("instant"), F.desc_nulls_last("alert_id"), "origin"],
        node=last_before(F.col("alert_id")),
        remaining=sum_before(F.col("alert_id").isNotNull().cast("int")),
    )


def filter_open_critical_alerts(alerts: DataFrame) -> DataFrame:
    """Return alerts subject to escalation: open, critical and with a non-null `created_at`."""
    is_urgent = (
        (F.col("severity") == "CRITICAL") & F.col("created_at").isNotNull() & is_open()
    )
    return alerts.filter(is_urgent).select("alert_id", "product_id", "created_at")


def evaluate_escalations(
    open_alerts: DataFrame, responses: DataFrame, timeout: timedelta
) -> DataFrame:
    """Match each alert to its first response within `timeout`, or mark it as escalated."""
    within_timeout = micros_between("created_at", "event_ts").between(
        0, to_micros(timeout)
    )
    first_responses = (
        lookup_join(
            responses, open_alerts.select("alert_id", "created_at"), "alert_id", "inner"
        )
        .filter(within_timeout)
        .groupBy("alert_id")
        .agg(F.min_by(F.struct("event_ts", "resolved_by"), "seq").alias("answer"))
    )
    return open_alerts.join(first_responses, "alert_id", "left").select(
        "alert_id",
        "product_id",
        F.col("answer.event_ts").alias("answered_at"),
        F.col("answer.resolved_by").alias("answered_by"),
        F.col("answer").isNull().alias("escalated"),
    )
