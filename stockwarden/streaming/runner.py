"""Structured Streaming runner that commits the writes of each micro-batch exactly once."""

import uuid
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stockwarden.sources.files import Location
from stockwarden.sources.runs import Writes
from stockwarden.sources.schemas import Table
from stockwarden.sources.warehouse import Warehouse, create_empty_df

# Spark skips files more than maxFileAge older than the newest one. This value disables the limit.
_UNLIMITED_FILE_AGE = f"{2**62}ms"


@dataclass(frozen=True)
class StreamOptions:
    """Source, checkpoint and trigger settings for a streaming job.

    `inbox` is the input directory, with a subdirectory of Parquet files named after each feed. If
    unset, the warehouse's stored feed is replayed in `deliveries` chunks. `progress` is the
    checkpoint location. The job stops after processing all available data, unless a trigger
    `interval` such as "1 minute" is set. `max_bytes`, such as "50g", limits the size of a
    micro-batch read from an inbox. `ended` marks the input as complete, so the job need not wait
    for late rows.
    """

    inbox: str | None = None
    progress: str | None = None
    deliveries: int = 3
    interval: str | None = None
    max_bytes: str | None = None
    ended: bool = False

    @property
    def has_ended(self) -> bool:
        """Whether the feed ends after the available data. Always true for a replay."""
        return self.ended or self.inbox is None

    def __post_init__(self) -> None:
        if self.inbox is None and (self.interval or self.max_bytes):
            raise ValueError(
                "interval and max_bytes apply to an inbox, not to a replay."
            )
        if self.deliveries < 1:
            raise ValueError("A replay needs at least one delivery.")


REPLAY_OPTIONS = StreamOptions()


def run_stream(
    warehouse: Warehouse,
    job: str,
    feeds: Mapping[Table, str],
    process_batch: Callable[[DataFrame], Writes],
    options: StreamOptions,
    transform: Callable[..., DataFrame] = lambda stream_df: stream_df,
) -> None:
    """Stream `feeds` through `transform` and commit the writes returned by `process_batch`.

    `feeds` maps each feed to the column that orders its replay. Each micro-batch is committed as
    one warehouse run, so reprocessing it after a restart is idempotent.
    """
    spark = warehouse.spark
    job_dir = warehouse.output / f"_streams/{job}"
    inbox = Location(spark, options.inbox) if options.inbox else job_dir / "inbox"
    checkpoint = (
        Location(spark, options.progress) if options.progress else job_dir / "progress"
    )
    stream_df = transform(
        *(_read_stream(warehouse, feed, inbox, options) for feed in feeds)
    )
    empty_df = create_empty_df(spark, stream_df.schema)

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The union moves the rows out of the streaming session, which may lack AQE skew handling.
        rebound_df = empty_df.unionByName(batch_df)
        run_name = f"{_resolve_query_name(warehouse, job, checkpoint)}/{batch_id}"
        warehouse.run_once(run_name, lambda: process_batch(rebound_df))

    writer = stream_df.writeStream.foreachBatch(commit_batch)
    if options.interval:
        writer = writer.trigger(processingTime=options.interval)
    elif options.inbox:
        writer = writer.trigger(availableNow=True)
    else:
        _stage_deliveries(warehouse, feeds, job_dir, options.deliveries)
    query = writer.start(checkpointLocation=str(checkpoint))
    try:
        if options.inbox:
            query.awaitTermination()
        else:
            _replay_deliveries(query, feeds, job_dir)
    finally:
        query.stop()
    if not warehouse.runs_of(job):
        warehouse.run_once(f"{job}/nothing-delivered", lambda: process_batch(empty_df))


def _resolve_query_name(warehouse: Warehouse, job: str, checkpoint: Location) -> str:
    """Return the checkpoint's query name, raising if another query wrote this job's output."""
    name = f"{job}/query/{(checkpoint / 'metadata').read_json()['id']}"
    if len(warehouse.runs_of(f"{job}/query")) > len(warehouse.runs_of(name)):
        raise ValueError(
            f"{warehouse.output} was written with other progress than {checkpoint}."
        )
    return name


def _read_stream(
    warehouse: Warehouse, feed: Table, inbox: Location, options: StreamOptions
) -> DataFrame:
    feed_dir = inbox / feed.name
    feed_dir.make_folder()
    reader = warehouse.spark.readStream.options(
        recursiveFileLookup=True, maxFileAge=_UNLIMITED_FILE_AGE
    )
    if options.max_bytes:
        reader = reader.option("maxBytesPerTrigger", options.max_bytes)
    return reader.schema(feed.schema).parquet(str(feed_dir))


def _stage_deliveries(
    warehouse: Warehouse,
    feeds: Mapping[Table, str],
    job_dir: Location,
    num_deliveries: int,
) -> None:
    """Stage the stored feeds partitioned by delivery, skipping any that are already staged."""
    for feed, order_col in feeds.items():
        if not (job_dir / f"staged/{feed.name}").exists():
            temp_dir = job_dir / f"staged/_draft-{uuid.uuid4().hex}"
            feed_df = _with_delivery(warehouse.feed(feed), order_col, num_deliveries)
            feed_df.write.partitionBy("delivery").parquet(str(temp_dir))
            temp_dir.move_to(job_dir / f"staged/{feed.name}")


def _replay_deliveries(
    query: StreamingQuery, feeds: Mapping[Table, str], job_dir: Location
) -> None:
    """Move the staged deliveries into the job's inbox, waiting for the query to process each."""
    query.processAllAvailable()
    for name in sorted(
        {name for feed in feeds for name in (job_dir / f"staged/{feed.name}").names()}
    ):
        for feed in feeds:
            staged_dir = job_dir / f"staged/{feed.name}/{name}"
            if staged_dir.exists():
                staged_dir.move_to(
                    job_dir / f"inbox/{feed.name}/{name.replace('=', '-')}"
                )
        # Wait twice: a file listing that started before the move can end the first wait early.
        query.processAllAvailable()
        query.processAllAvailable()


def _with_delivery(df: DataFrame, order_col: str, num_deliveries: int) -> DataFrame:
    """Add a `delivery` bucket by approximate quantile of `order_col`, without shuffling rows."""
    percentiles = [index / num_deliveries for index in range(num_deliveries)]
    bounds = (
        df.agg(
            F.percentile_approx(order_col, percentiles, 100 * num_deliveries)
        ).first()[0]
        or []
    )
    exceeds_bound = (
        F.when(F.col(order_col) > bound, 1).otherwise(0) for bound in bounds[1:]
    )
    return df.withColumn(
        "delivery", F.format_string("%06d", sum(exceeds_bound, F.lit(0)))
    )
