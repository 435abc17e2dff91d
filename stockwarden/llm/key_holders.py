"""Find the 64-bit keys exclusive to each set, and the frequencies of keys shared between sets.

Most shingles in a corpus occur once, so a row-level aggregation reduces nothing and costs a hash
table entry per shingle. Instead, keys are shuffled as arrays into enough buckets to bound the
bucket size. Duplicate keys are combined map-side, so a hot key found in a third of all sets is sent
once per shard of about a million entries, and its sets are never collected in a single task.

`sets` must have one row per non-negative `node`, with a non-empty array of distinct `keys`.
`n_keys` is the approximate total key count. Neither it nor `keys_per_shard` affects the results.
"""

import math
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockwarden.llm.batches import (
    Batches,
    to_list_array,
    chunk_bounds,
    sizes_to_offsets,
    splitmix64,
    sum_per_list,
)
from stockwarden.llm.tallies import (
    KEY_COUNTS_SCHEMA,
    KeyCounts,
    key_counts_to_batch,
    merged,
    run_starts,
    iter_key_counts,
)

KEYS_PER_SHARD = 1 << 20

_SHARED = -1
_SHARDS_PER_CORE = 3
_RANKED_SCHEMA = "node long, size long, keys array<long>, holders long"


def count_exclusive_keys(
    sets: DataFrame, n_keys: int, keys_per_shard: int = KEYS_PER_SHARD
) -> DataFrame:
    """Count the keys exclusive to each `node` as `alone`, omitting nodes that have none."""
    n_buckets = _num_shards(sets, n_keys, keys_per_shard)

    def bucket_keys(batches: Batches) -> Batches:
        entries = (
            _explode_keys(batch.slice(start, stop - start), "node")
            for batch in batches
            for start, stop in chunk_bounds(
                batch["keys"].value_lengths().to_numpy(), keys_per_shard // 2
            )
        )
        for keys, holders in merged(entries, _find_exclusive_owners):
            yield key_counts_to_batch(keys, holders, _assign_buckets(keys, n_buckets))

    bucketed = sets.select("node", "keys").mapInArrow(bucket_keys, KEY_COUNTS_SCHEMA)
    partial_counts = bucketed.repartitionById(n_buckets, "bucket").mapInArrow(
        _count_exclusive_in_bucket, "node long, alone long"
    )
    return partial_counts.groupBy("node").agg(F.sum("alone").alias("alone"))


def find_shared_keys(
    sets: DataFrame, n_keys: int, keys_per_shard: int = KEYS_PER_SHARD
) -> DataFrame:
    """Return each `node` with its `size`, shared `keys` and their total frequency (`holders`).

    Keys are sorted by frequency and then by value, so the order is consistent across sets. Each
    shard's partial counts are summed by bucket and shuffled back to it. `sets` is read twice.
    """
    n_shards = _num_shards(sets, n_keys, keys_per_shard)

    def count_shard_keys(shard: pa.Table) -> pa.Table:
        keys, counts = np.unique(
            pc.list_flatten(shard["keys"]).to_numpy(), return_counts=True
        )
        batch = key_counts_to_batch(keys, counts, _assign_buckets(keys, n_shards))
        return pa.table(
            batch.append_column("lot", pa.repeat(shard["lot"][0], len(batch)))
        )

    sharded = sets.select("node", "keys", F.pmod(F.hash("node"), n_shards).alias("lot"))
    partial_counts = sharded.groupBy("lot").applyInArrow(
        count_shard_keys, f"{KEY_COUNTS_SCHEMA}, lot int"
    )
    totals = partial_counts.groupBy("bucket").applyInArrow(
        _shared_key_totals, KEY_COUNTS_SCHEMA
    )
    return (
        sharded.groupBy("lot")
        .cogroup(totals.groupBy("bucket"))
        .applyInArrow(_rank_shared_keys, _RANKED_SCHEMA)
    )


def _num_shards(sets: DataFrame, n_keys: int, keys_per_shard: int) -> int:
    cores = sets.sparkSession.sparkContext.defaultParallelism
    return max(_SHARDS_PER_CORE * cores, math.ceil(n_keys / keys_per_shard))


def _assign_buckets(keys: np.ndarray, n_buckets: int) -> np.ndarray:
    return splitmix64(keys.view(np.uint64)) % n_buckets


def _explode_keys(rows: pa.RecordBatch | pa.Table, owner_col: str) -> KeyCounts:
    """Flatten the keys of `rows`, pairing each with its row's `owner_col` value."""
    owners = np.repeat(
        rows[owner_col].to_numpy(), pc.list_value_length(rows["keys"]).to_numpy()
    )
    return pc.list_flatten(rows["keys"]).to_numpy(), owners


def _find_exclusive_owners(keys: np.ndarray, holders: np.ndarray) -> KeyCounts:
    """Return the sorted distinct keys, each with its sole owner or `_SHARED` if it has several."""
    order = np.argsort(keys)
    starts = run_starts(keys[order])
    first_idx = order[starts]
    return keys[first_idx], np.where(
        np.diff(starts, append=len(keys)) == 1, holders[first_idx], _SHARED
    )


def _count_exclusive_in_bucket(bucket: Batches) -> Batches:
    def merge_owners(left: KeyCounts, right: KeyCounts) -> KeyCounts:
        return _find_exclusive_owners(*map(np.concatenate, zip(left, right)))

    partials = merged(iter_key_counts(bucket), _find_exclusive_owners)
    if first := next(partials, None):
        _, holders = reduce(merge_owners, partials, first)
        nodes, exclusive_counts = np.unique(
            holders[holders != _SHARED], return_counts=True
        )
        yield pa.record_batch({"node": nodes, "alone": exclusive_counts})


def _shared_key_totals(bucket: pa.Table) -> pa.Table:
    """Sum the counts of a bucket's shared keys and route the totals to each contributing shard."""
    keys, shard_ids = _explode_keys(bucket, "lot")
    _, codes = np.unique(keys, return_inverse=True)
    counts = pc.list_flatten(bucket["counts"]).to_numpy()
    totals = np.bincount(codes, counts).astype(np.int64)[codes]
    is_shared = totals > 1
    return pa.table(
        key_counts_to_batch(keys[is_shared], totals[is_shared], shard_ids[is_shared])
    )


def _rank_shared_keys(own: pa.Table, totals: pa.Table) -> pa.Table:
    shared = pa.table(
        {name: pc.list_flatten(totals[name]) for name in ("counts", "keys")}
    )
    shared = shared.sort_by([("counts", "ascending"), ("keys", "ascending")])
    sets = own["keys"].combine_chunks()
    ranks = (
        pc.index_in(sets.flatten(), value_set=shared["keys"]).fill_null(-1).to_numpy()
    )
    is_shared = ranks >= 0
    ranks = (
        np.sort((sets.value_parent_indices().to_numpy() << 32 | ranks)[is_shared])
        & 0xFFFFFFFF
    )
    offsets = sizes_to_offsets(is_shared)[sets.offsets.to_numpy()]
    keys = to_list_array(shared["keys"].to_numpy()[ranks], offsets)
    columns = {
        "node": own["node"],
        "size": sets.value_lengths().cast(pa.int64()),
        "keys": keys,
        "holders": sum_per_list(shared["counts"].to_numpy()[ranks], keys),
    }
    return pa.table(columns)
