"""Buffer an out-of-order change feed to restore `seq` order, at the cost of added latency."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockwarden.functions.clock import MICROS_PER_HOUR, micros_between
from stockwarden.sources.runs import Writes, replace
from stockwarden.sources.schemas import STOCK_CHANGES, memory
from stockwarden.sources.warehouse import Warehouse
from stockwarden.streaming.runner import StreamOptions, run_stream


def run_ordered_stream(
    warehouse: Warehouse,
    job: str,
    process_batch: Callable[[DataFrame], Writes],
    options: StreamOptions,
    hold_back_hours: int | None,
) -> None:
    """Pass the change feed to `process_batch` in consecutive `seq` ranges.

    Without `hold_back_hours`, the feed must already arrive in order. With it, a change is buffered
    until the latest `sent_at` is more than that many hours past its event time, by which point all
    earlier changes should have arrived.
    """
    if hold_back_hours is None:
        run_stream(warehouse, job, {STOCK_CHANGES: "seq"}, process_batch, options)
        return
    buffer = memory(
        f"{job}_held_back", **{field.name: field.type for field in STOCK_CHANGES.fields}
    )

    def process_ready_changes(micro_batch_df: DataFrame) -> Writes:
        pending_df = warehouse.table(buffer).unionByName(micro_batch_df)
        max_sent_at = pending_df.agg(F.max("sent_at")).scalar()
        before_watermark_df = pending_df.filter(
            micros_between("event_ts", max_sent_at) > hold_back_hours * MICROS_PER_HOUR
        )
        is_ready = (
            F.col("seq") <= before_watermark_df.agg(F.max("seq")).first()[0]
        ).eqNullSafe(True)
        return {
            **process_batch(pending_df.filter(is_ready)),
            buffer.name: replace(pending_df.filter(~is_ready)),
        }

    def flush_buffer() -> Writes:
        pending_df = warehouse.table(buffer)
        return {**process_batch(pending_df), buffer.name: replace(pending_df.limit(0))}

    run_stream(
        warehouse, job, {STOCK_CHANGES: "sent_at"}, process_ready_changes, options
    )
    if options.has_ended:
        warehouse.run_anew(job, flush_buffer)
