"""Join events to their context counters without loading all counters into a single task.

Distinct events are stored in shards. Each shard is one `KEY_COUNTS_SCHEMA` row with the shard ID
in `bucket` (`lot` in lookup requests and responses). Counters are aggregated by context into as
many buckets as there are shards, so both grow in number rather than size as the corpus grows.
A shard requests each cell key once, regardless of how many of its events share it.
"""

import math
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from stockwarden.llm.batches import (
    Batches,
    to_binary_array,
    get_bytes_and_offsets,
    splitmix64,
)
from stockwarden.llm.context_mixing import (
    PREDICTORS,
    ContextCounters,
    compute_cell_keys,
    build_counters,
)
from stockwarden.llm.tallies import (
    KEY_COUNTS_SCHEMA,
    KeyCounts,
    added_up,
    key_counts_to_batch,
    merged,
    iter_key_counts,
)
from stockwarden.session import materialize

LOT_EVENTS = 1 << 19


def build_event_shards(
    df: DataFrame,
    event_extractor: Callable[[Batches], Iterator[np.ndarray]],
    num_partitions: int,
) -> DataFrame:
    """Count the events extracted from `df` in `num_partitions` tasks and materialize the shards.

    Each event belongs to exactly one shard. Events are partitioned and sorted by context hash, so
    the outcomes of a context are trained on together.
    """
    max_shard_events = LOT_EVENTS

    def partition_counts(batches: Batches) -> Batches:
        chunk_counts = (
            np.unique(events, return_counts=True) for events in event_extractor(batches)
        )
        for events, counts in merged(chunk_counts):
            yield key_counts_to_batch(
                events, counts, _context_hash(events) % num_partitions
            )

    def merge_counts(left: KeyCounts, right: KeyCounts) -> KeyCounts:
        return added_up(*map(np.concatenate, zip(left, right)))

    def reduce_to_shards(batches: Batches) -> Batches:
        partial_counts = merged(iter_key_counts(batches))
        if first := next(partial_counts, None):
            events, counts = reduce(merge_counts, partial_counts, first)
            hashes = _context_hash(events)
            order = np.argsort(hashes, kind="stable")
            for i, indices in enumerate(
                np.array_split(order, math.ceil(len(order) / max_shard_events))
            ):
                yield key_counts_to_batch(
                    events[indices],
                    counts[indices],
                    hashes[indices] % num_partitions + num_partitions * i,
                )

    partitioned_df = df.mapInArrow(partition_counts, KEY_COUNTS_SCHEMA).repartitionById(
        max(num_partitions, 1), "bucket"
    )
    return materialize(partitioned_df.mapInArrow(reduce_to_shards, KEY_COUNTS_SCHEMA))


def map_shards_with_counters(
    shards_df: DataFrame,
    training_df: DataFrame,
    func: Callable[[ContextCounters, np.ndarray, np.ndarray], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply `func` to each shard's counters, events and counts, and materialize the result.

    The counters are aggregated over all shards in `training_df`.
    """
    num_buckets = shards_df.count() + training_df.count()

    def emit_cell_counts(batches: Batches) -> Batches:
        for _, (events, counts) in _iter_shards(batches):
            for cell_keys in compute_cell_keys(events):
                cell_keys, totals = added_up(cell_keys, counts)
                yield key_counts_to_batch(
                    cell_keys, totals, _context_hash(cell_keys) % num_buckets
                )

    def emit_lookup_requests(batches: Batches) -> Batches:
        for shard_id, (events, _) in _iter_shards(batches):
            cell_keys, counts = np.unique(compute_cell_keys(events), return_counts=True)
            requests = key_counts_to_batch(
                cell_keys, counts, _context_hash(cell_keys) % num_buckets
            ).drop_columns("counts")
            yield requests.append_column("lot", pa.repeat(shard_id, len(requests)))

    def process_shard(shard: pa.Table, responses: pa.Table) -> pa.Table:
        events, counts = _rows_to_key_counts(shard)
        cell_keys, _ = np.unique(compute_cell_keys(events), return_counts=True)
        node_bytes, _ = get_bytes_and_offsets(
            responses.sort_by("bucket")["nodes"].combine_chunks()
        )
        # Responses preserve request order, so they can omit the cell keys.
        request_order = np.argsort(
            _context_hash(cell_keys) % num_buckets, kind="stable"
        )
        nodes = np.empty((len(cell_keys), 8), np.uint32)
        nodes[request_order] = node_bytes.view(np.uint32).reshape(-1, 8)
        return func(ContextCounters(cell_keys, nodes), events, counts)

    grouped_counts = training_df.mapInArrow(
        emit_cell_counts, KEY_COUNTS_SCHEMA
    ).groupBy("bucket")
    grouped_requests = shards_df.mapInArrow(
        emit_lookup_requests, "bucket int, keys array<long>, lot int"
    ).groupBy("bucket")
    responses_df = grouped_counts.cogroup(grouped_requests).applyInArrow(
        _lookup_counters, "lot int, bucket int, nodes binary"
    )
    cogrouped = shards_df.groupBy("bucket").cogroup(responses_df.groupBy("lot"))
    return materialize(cogrouped.applyInArrow(process_shard, schema))


def _context_hash(keys: np.ndarray) -> np.ndarray:
    return splitmix64(keys.view(np.uint64) >> 8)


def _iter_shards(batches: Batches) -> Iterator[tuple[pa.Scalar, KeyCounts]]:
    for batch in batches:
        yield from zip(
            batch["bucket"],
            iter_key_counts(batch.slice(i, 1) for i in range(len(batch))),
        )


def _rows_to_key_counts(table: pa.Table) -> KeyCounts:
    return tuple(
        table[name].combine_chunks().flatten().to_numpy() for name in ("keys", "counts")
    )


def _lookup_counters(offered: pa.Table, asked: pa.Table) -> pa.Table:
    """Build one bucket's counters from `offered` and look up each shard's cell keys in `asked`."""
    cell_keys = asked["keys"].combine_chunks()
    nodes = build_counters(*_rows_to_key_counts(offered)).along(
        cell_keys.flatten().to_numpy()
    )
    packed = to_binary_array(
        nodes.ravel(), 8 * nodes.itemsize * cell_keys.offsets.to_numpy()
    )
    return pa.table({"lot": asked["lot"], "bucket": asked["bucket"], "nodes": packed})
