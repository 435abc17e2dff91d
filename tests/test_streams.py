"""Tests for streaming jobs with multiple deliveries, duplicates, late data and restarts."""

import os
import time
from datetime import date, timedelta
from functools import partial
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException

from stockwarden.cli import COMMANDS
from stockwarden.functions.changes import is_perishable_pick
from stockwarden.plans.upkeep import show_table
from stockwarden.sources.schemas import (
    ALERT_RESOLUTIONS,
    ALERTS,
    INVENTORY,
    STOCK_CHANGES,
    STOCK_UPDATES,
)
from stockwarden.sources.warehouse import read
from stockwarden.streaming.runner import StreamOptions
from tests.compare import assert_matches_sql
from tests.crashes import crash_in_run
from tests.tables import NOON, TODAY, values, write_table, write_warehouse

OLD_BATCH = {"inventory_id": 1, "manufacturing_date": date(2025, 1, 1)}


@pytest.fixture
def deliver(spark, tmp_path, output):
    """Return a helper that writes rows to the inbox and runs a job on all available input."""
    source = write_warehouse(
        tmp_path / "opening",
        products=[{}],
        reorder_points=[{"reorder_point": 15}],
        inventory=[OLD_BATCH, {"batch_number": "B2"}],
    )
    stream_dirs = {
        "inbox": str(tmp_path / "inbox"),
        "progress": str(tmp_path / "progress"),
    }
    file_ids = count()

    def run_job(name, feed, *rows, ended=False, **job_kwargs):
        write_table(
            tmp_path / "inbox" / feed.name / f"{next(file_ids)}.parquet", feed, rows
        )
        options = StreamOptions(**stream_dirs, ended=ended)
        return COMMANDS[name](spark, source, output, options=options, **job_kwargs)

    return run_job


@pytest.mark.parametrize(
    ("name", "deliveries"),
    [
        ("stream_inventory_monitor", 2),
        ("stream_hourly_movements", 4),
        ("stream_stock_alerts", 2),
    ],
)
def test_result_is_unaffected_by_batching_and_crashes(
    spark, awkward, output, name, deliveries
):
    options = StreamOptions(deliveries=deliveries)
    with crash_in_run(2):
        COMMANDS[name](spark, awkward, output, options=options)
    assert_matches_sql(
        COMMANDS[name](spark, awkward, output, options=options), name, awkward
    )


def test_buffering_reorders_late_changes(spark, deliver, output):
    def make_change(
        seq: int, offset_hours: int, delay_hours: int, **fields: object
    ) -> dict:
        event_ts = NOON + timedelta(hours=offset_hours)
        return dict(
            fields,
            seq=seq,
            event_ts=event_ts,
            sent_at=event_ts + timedelta(hours=delay_hours),
        )

    pick = {"inventory_id": 2, "expiry_date": TODAY, "new_quantity": 9}
    run_buffered = partial(
        deliver, "stream_fifo_violations", STOCK_CHANGES, hold_back_hours=5
    )
    assert run_buffered(
        make_change(1, 0, 0, **pick), make_change(3, 2, 0, **pick)
    ).isEmpty()
    assert values(
        run_buffered(make_change(2, 1, 5, **OLD_BATCH, new_quantity=0)), "seq"
    ) == [1]
    final_df = run_buffered(
        make_change(4, 6, 0, **OLD_BATCH), make_change(5, 7, 0, **pick), ended=True
    )
    assert values(final_df, "seq") == [1, 5]
    assert show_table(spark, output, table="fifo_alerts_set_aside").isEmpty()


def test_buffered_monitor_handles_feed_in_arrival_order(spark, medium):
    summary_df = COMMANDS["stream_inventory_monitor"](spark, medium, hold_back_hours=72)
    assert_matches_sql(summary_df, "stream_inventory_monitor", medium)


def test_ledger_records_late_changes_and_drops_duplicates(deliver):
    sale = {"seq": 5, "new_quantity": 4}
    late_receipt = {"seq": 1, "new_quantity": 12, "sent_at": NOON - timedelta(400)}
    deliver("stream_movement_ledger", STOCK_CHANGES, sale, sale)
    ledger_df = deliver("stream_movement_ledger", STOCK_CHANGES, sale, late_receipt)
    assert values(ledger_df, "seq", "transaction_type") == [
        (1, "RECEIVED"),
        (5, "SOLD"),
    ]


def test_stock_state_survives_restart_and_stale_changes_are_quarantined(
    spark, deliver, output
):
    pick = {"inventory_id": 2, "expiry_date": TODAY, "new_quantity": 9}
    emptied = {**OLD_BATCH, "seq": 3, "new_quantity": 0}
    refilled = {**OLD_BATCH, "seq": 2}
    deliver("stream_fifo_violations", STOCK_CHANGES, {**pick, "seq": 1}, emptied)
    alerts_df = deliver(
        "stream_fifo_violations", STOCK_CHANGES, refilled, emptied, {**pick, "seq": 4}
    )
    assert values(alerts_df, "seq") == [1]
    assert values(show_table(spark, output, table="fifo_alerts_set_aside"), "seq") == [
        2,
        3,
    ]


def test_late_change_does_not_overwrite_newer_record(deliver):
    deliver("stream_inventory_upsert", STOCK_CHANGES, {"seq": 7, "new_quantity": 70})
    late_changes = [{"seq": n, "inventory_id": n, "new_quantity": 5} for n in (1, 3)]
    inventory_df = deliver("stream_inventory_upsert", STOCK_CHANGES, *late_changes)
    expected = [(1, 70, 7), (2, 10, None), (3, 5, 3)]
    assert values(inventory_df, "inventory_id", "quantity", "last_seq") == expected


def test_duplicate_relative_update_is_applied_once(spark, deliver, output):
    pick = {"seq": 1, "quantity_delta": -4}
    unmatched = {"seq": 2, "product_id": None}
    deliver("stream_apply_updates", STOCK_UPDATES, pick, unmatched)
    levels_df = deliver(
        "stream_apply_updates", STOCK_UPDATES, pick, unmatched, {**pick, "seq": 3}
    )
    assert values(levels_df, "seq", "old_quantity", "new_quantity") == [
        (1, 10, 6),
        (3, 6, 2),
    ]
    assert values(show_table(spark, output, table="batch_levels_unmatched"), "seq") == [
        2
    ]


def test_product_totals_survive_restart(deliver):
    decrease = {"seq": 1, "new_quantity": 4}
    deliver("stream_reorder_crossings", STOCK_CHANGES, decrease)
    increase = {"seq": 2, "old_quantity": 4, "new_quantity": 5}
    crossings_df = deliver(
        "stream_reorder_crossings", STOCK_CHANGES, decrease, increase
    )
    assert values(crossings_df, "crossing", "available") == [
        ("FELL", 14),
        ("RECOVERED", 15),
    ]


def test_late_changes_are_counted_by_event_hour_and_stored_separately(
    spark, deliver, output
):
    on_time = {"seq": 1, "new_quantity": 4, "sent_at": NOON + timedelta(hours=1)}
    late = {
        "seq": 2,
        "new_quantity": 99,
        "sent_at": NOON + timedelta(hours=1, seconds=1),
    }
    deliver("stream_hourly_movements", STOCK_CHANGES, on_time)
    hourly_df = deliver("stream_hourly_movements", STOCK_CHANGES, on_time, late)
    assert values(hourly_df, "timely_changes", "late_changes") == [(1, 1)]
    assert values(hourly_df, "units_in", "units_out") == [(0, 6)]
    assert values(show_table(spark, output, table="late_changes"), "seq") == [2]


def test_suppressed_alerts_do_not_extend_throttle_window(deliver):
    def make_alerts(*hours):
        return [
            {"alert_id": hour, "created_at": NOON + timedelta(hours=hour)}
            for hour in hours
        ]

    deliver("stream_alert_throttle", ALERTS, *make_alerts(0, 1))
    deliver("stream_alert_throttle", ALERTS, *make_alerts(23))
    notifications_df = deliver(
        "stream_alert_throttle", ALERTS, *make_alerts(24, 47, 50)
    )
    assert values(notifications_df, "alert_id", "held_before") == [
        (0, 0),
        (24, 2),
        (50, 1),
    ]


@pytest.mark.parametrize("calls_first", [False, True])
def test_escalation_is_independent_of_stream_arrival_order(deliver, calls_first):
    deadline = NOON + timedelta(30)
    alerts = ALERTS, {}, {}, {"created_at": NOON + timedelta(20)}
    resolutions = (
        ALERT_RESOLUTIONS,
        {"alert_id": 1, "event_ts": deadline},
        {"alert_id": 2, "event_ts": deadline + timedelta(seconds=1)},
        {"alert_id": None, "event_ts": deadline + timedelta(10)},
    )
    first, second = (resolutions, alerts) if calls_first else (alerts, resolutions)
    assert deliver("stream_alert_escalation", *first, max_delay_days=7).isEmpty()
    partial_df = deliver("stream_alert_escalation", *second, max_delay_days=7)
    assert values(partial_df, "alert_id", "escalated") == [(1, False), (2, True)]
    final_df = deliver("stream_alert_escalation", ALERTS, ended=True)
    assert values(final_df, "alert_id", "escalated") == [
        (1, False),
        (2, True),
        (3, True),
    ]


@pytest.mark.parametrize("max_delay_days", [None, 7])
@pytest.mark.parametrize("calls_first", [False, True])
def test_resolution_is_retained_for_out_of_order_alert(
    deliver, calls_first, max_delay_days
):
    resolution = {"alert_id": 1, "event_ts": NOON + timedelta(hours=1)}
    resolutions = [(ALERT_RESOLUTIONS, resolution, {"event_ts": NOON + timedelta(99)})]
    alerts = [
        (ALERTS, {"alert_id": 2, "created_at": NOON + timedelta(10)}),
        (ALERTS, {}),
    ]
    for delivery in resolutions + alerts if calls_first else alerts + resolutions:
        deliver("stream_alert_escalation", *delivery, max_delay_days=max_delay_days)
    final_df = deliver("stream_alert_escalation", ALERTS, ended=True)
    assert values(final_df, "alert_id", "escalated") == [(1, False), (2, True)]


@pytest.mark.parametrize(("max_delay_days", "late"), [(None, []), (7, [2])])
def test_late_resolution_is_quarantined_only_if_max_delay_is_exceeded(
    spark, deliver, output, max_delay_days, late
):
    run_escalation = partial(
        deliver, "stream_alert_escalation", max_delay_days=max_delay_days
    )
    run_escalation(ALERTS, {})
    run_escalation(ALERT_RESOLUTIONS, {"event_ts": NOON + timedelta(400)})
    final_df = run_escalation(ALERT_RESOLUTIONS, {"seq": 2, "alert_id": 1}, ended=True)
    assert values(final_df, "escalated") == [bool(late)]
    assert values(show_table(spark, output, table="late_calls"), "seq") == late


def test_changes_are_counted_once_regardless_of_lateness(deliver):
    timestamps = [NOON, NOON - timedelta(400), NOON.replace(1969, 12, 31)]
    latest, *older = (
        {"seq": seq, "event_ts": ts, "sent_at": ts} for seq, ts in enumerate(timestamps)
    )
    deliver("stream_hourly_movements", STOCK_CHANGES, latest)
    deliver("stream_hourly_movements", STOCK_CHANGES, *older, *older)
    hourly_df = deliver(
        "stream_hourly_movements", STOCK_CHANGES, latest, *older, {**older[1], "seq": 9}
    )
    assert [
        count for _, count in values(hourly_df, "hour_start", "timely_changes")
    ] == [2, 1, 1]


def test_fifo_check_ignores_batch_reassigned_to_another_product(deliver):
    pick = {"inventory_id": 2, "expiry_date": TODAY, "new_quantity": 9}
    deliver(
        "stream_fifo_violations", STOCK_CHANGES, pick, {**OLD_BATCH, "product_id": 2}
    )
    alerts_df = deliver("stream_fifo_violations", STOCK_CHANGES, {**pick, "seq": 3})
    assert values(alerts_df, "seq") == [1]


def test_single_change_reads_small_fraction_of_inventory(
    spark, large, tmp_path, output
):
    def get_records_read() -> int:
        spark_context = spark.sparkContext._jsc.sc()
        spark_context.listenerBus().waitUntilEmpty()
        metrics = (
            spark_context.env().metricsSystem().getSourcesByName("executor").head()
        )
        return metrics.metricRegistry().counter("recordsRead").getCount()

    inventory_df, changes_df = read(spark, large, INVENTORY, STOCK_CHANGES)
    options = StreamOptions(str(tmp_path / "inbox"))
    for change in (
        changes_df.filter(is_perishable_pick())
        .distinct()
        .orderBy("seq")
        .limit(2)
        .toArrow()
        .to_pylist()
    ):
        inbox = tmp_path / "inbox" / STOCK_CHANGES.name
        write_table(inbox / f"{change['seq']}.parquet", STOCK_CHANGES, [change])
        records_read_before = get_records_read()
        COMMANDS["stream_fifo_violations"](spark, large, output, options=options)
    assert 0 < get_records_read() - records_read_before < inventory_df.count() / 5


def test_reads_old_files_but_fails_on_lost_checkpoint(spark, empty, tmp_path, output):
    def run_job(seq: int, mtime: float, checkpoint_dir: str):
        path = tmp_path / "inbox" / STOCK_CHANGES.name / f"{seq}.parquet"
        write_table(path, STOCK_CHANGES, [{"seq": seq, "new_quantity": 1}])
        os.utime(path, (mtime, mtime))
        options = StreamOptions(str(tmp_path / "inbox"), str(tmp_path / checkpoint_dir))
        return COMMANDS["stream_movement_ledger"](spark, empty, output, options=options)

    run_job(1, time.time(), checkpoint_dir="kept")
    assert values(run_job(2, mtime=0, checkpoint_dir="kept"), "seq") == [1, 2]
    with pytest.raises(StreamingQueryException, match="other progress"):
        run_job(3, time.time(), checkpoint_dir="new")


def test_trigger_interval_requires_inbox():
    with pytest.raises(ValueError, match="inbox"):
        StreamOptions(interval="1 minute")
