"""Streaming jobs for alert throttling and escalation."""

from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwarden.functions.clock import to_micros
from stockwarden.operators import notifications
from stockwarden.operators.notifications import THROTTLE_KEY
from stockwarden.operators.rows import union_by_name
from stockwarden.scale.joins import build_key_filter
from stockwarden.sources.deliveries import drop_existing_keys
from stockwarden.sources.runs import Writes, append, replace
from stockwarden.sources.schemas import (
    ALERT_RESOLUTIONS,
    ALERTS,
    BIGINT,
    TEXT,
    TIMESTAMP,
    memory,
)
from stockwarden.sources.warehouse import Warehouse
from stockwarden.streaming.runner import REPLAY_OPTIONS, StreamOptions, run_stream

NOTIFICATIONS = "notifications"
ESCALATIONS = "escalations"
LATE_RESOLUTIONS = "late_calls"

LAST_NOTIFIED = memory(
    "last_notified",
    product_id=BIGINT,
    alert_type=TEXT,
    notified_at=TIMESTAMP,
    held=BIGINT,
)

# Both tables grow as the stream runs. An alert is pending until the watermark passes its deadline.
URGENT_ALERTS = memory(
    "urgent_alerts", alert_id=BIGINT, product_id=BIGINT, created_at=TIMESTAMP
)
RECEIVED_RESOLUTIONS = memory(
    "received_calls", seq=BIGINT, event_ts=TIMESTAMP, alert_id=BIGINT, resolved_by=TEXT
)
# Single-row watermark in epoch microseconds. All earlier resolutions are assumed to have arrived.
RESOLUTION_WATERMARK = memory("call_clock", complete_before=BIGINT)


def stream_alert_throttle(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    quiet_hours: int = 24,
    options: StreamOptions = REPLAY_OPTIONS,
) -> DataFrame:
    """Throttle notifications to at most one per product and alert type in each quiet period.

    Returns all notifications so far, each with the number of alerts suppressed before it.
    """
    warehouse = Warehouse(spark, source, output)
    quiet_period = timedelta(hours=quiet_hours)

    def prepare(alerts: DataFrame) -> DataFrame:
        return alerts.select("alert_id", *THROTTLE_KEY, "created_at")

    def process_batch(alerts: DataFrame) -> Writes:
        state = warehouse.table(
            LAST_NOTIFIED, matching=build_key_filter(alerts, *THROTTLE_KEY)
        )
        sent, updated_state = notifications.throttle(alerts, state, quiet_period)
        column_renames = {"notified_at": "created_at", "held": "held_before"}
        return {
            NOTIFICATIONS: append(sent.withColumnsRenamed(column_renames)),
            LAST_NOTIFIED.name: warehouse.upsert(
                LAST_NOTIFIED, updated_state, *THROTTLE_KEY
            ),
        }

    run_stream(
        warehouse,
        NOTIFICATIONS,
        {ALERTS: "created_at"},
        process_batch,
        options,
        prepare,
    )
    return warehouse.written(NOTIFICATIONS)


def stream_alert_escalation(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    wait_days: int = 30,
    max_delay_days: int | None = None,
    options: StreamOptions = REPLAY_OPTIONS,
) -> DataFrame:
    """Escalate critical alerts that are not resolved within `wait_days`.

    Returns the outcomes so far. All pending alerts are evaluated when the streams end, as in a
    replay. To evaluate them sooner, set `max_delay_days`, the watermark delay for resolutions;
    those arriving behind the watermark are recorded in `late_calls`. All resolutions are retained,
    so alerts may arrive in any order and either stream may be arbitrarily far ahead.
    """
    warehouse = Warehouse(spark, source, output)
    wait = timedelta(wait_days)

    def prepare(alerts: DataFrame, resolutions: DataFrame) -> DataFrame:
        return union_by_name(
            notifications.filter_open_critical_alerts(alerts),
            resolutions.select(*RECEIVED_RESOLUTIONS.columns),
        )

    def flush_pending_alerts() -> Writes:
        alerts, resolutions = warehouse.tables(URGENT_ALERTS, RECEIVED_RESOLUTIONS)
        pending = alerts.filter(
            ~_is_before("created_at", _read_resolution_watermark(warehouse), wait)
        )
        outcomes = notifications.evaluate_escalations(pending, resolutions, wait)
        return {
            ESCALATIONS: append(outcomes),
            URGENT_ALERTS.name: replace(alerts.limit(0)),
        }

    # `wait_days` determines which alerts count as evaluated, so it must not change on restart.
    warehouse.run_once("escalation_terms/first", dict, wait_days=wait_days)
    feeds = {ALERTS: "created_at", ALERT_RESOLUTIONS: "event_ts"}
    process_batch = partial(_process_due_alerts, warehouse, wait, max_delay_days)
    run_stream(warehouse, ESCALATIONS, feeds, process_batch, options, prepare)
    if options.has_ended:
        warehouse.run_anew("end_of_waits", flush_pending_alerts)
    return warehouse.written(ESCALATIONS)


def _process_due_alerts(
    warehouse: Warehouse,
    wait: timedelta,
    max_delay_days: int | None,
    delivery: DataFrame,
) -> Writes:
    """Ingest alerts and resolutions, and evaluate alerts whose deadline the watermark has passed.

    Stored alerts and resolutions are read only for the time range being evaluated.
    """
    is_resolution = F.col("seq").isNotNull()
    alerts = delivery.filter(~is_resolution).select(*URGENT_ALERTS.columns)
    resolutions = delivery.filter(is_resolution).select(*RECEIVED_RESOLUTIONS.columns)
    resolutions = drop_existing_keys(
        warehouse, RECEIVED_RESOLUTIONS.name, resolutions
    ).distinct()

    watermark = prev_watermark = _read_resolution_watermark(warehouse)
    if max_delay_days is not None:
        batch_watermark = F.max(F.unix_micros("event_ts")) - to_micros(
            timedelta(max_delay_days)
        )
        watermark = delivery.agg(
            F.greatest(batch_watermark, F.lit(prev_watermark))
        ).first()[0]
    pending = warehouse.table(URGENT_ALERTS).filter(
        ~_is_before("created_at", prev_watermark, wait)
    )
    due_alerts = pending.unionByName(alerts).filter(
        _is_before("created_at", watermark, wait)
    )
    min_created_at = due_alerts.agg(F.min(F.unix_micros("created_at"))).first()[0]
    stored_resolutions = warehouse.table(RECEIVED_RESOLUTIONS).filter(
        ~_is_before("event_ts", min_created_at)
    )
    return {
        ESCALATIONS: append(
            notifications.evaluate_escalations(
                due_alerts, stored_resolutions.unionByName(resolutions), wait
            )
        ),
        URGENT_ALERTS.name: append(alerts),
        RECEIVED_RESOLUTIONS.name: append(resolutions),
        LATE_RESOLUTIONS: append(
            resolutions.filter(_is_before("event_ts", prev_watermark))
        ),
        RESOLUTION_WATERMARK.name: replace(
            warehouse.spark.range(1).select(
                F.lit(watermark).cast("long").alias(RESOLUTION_WATERMARK.key)
            )
        ),
    }


def _read_resolution_watermark(warehouse: Warehouse) -> int | None:
    return next(
        (micros for (micros,) in warehouse.table(RESOLUTION_WATERMARK).collect()), None
    )


def _is_before(
    name: str, cutoff_micros: int | None, by: timedelta = timedelta(0)
) -> Column:
    """Build a pushdown-friendly check that column `name` is more than `by` before the cutoff."""
    if cutoff_micros is None:
        return F.lit(False)
    return F.col(name) < F.timestamp_micros(F.lit(cutoff_micros - to_micros(by)))
