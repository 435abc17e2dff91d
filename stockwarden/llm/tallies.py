"""Count 64-bit keys across a shuffle, using arrays instead of one row per key.

A corpus has far more distinct contexts than documents. Each task pre-aggregates its counts and
emits one row per bucket with all its keys, since 16-byte rows cost more to shuffle than to compute.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa

from stockwarden.llm.batches import Batches, to_list_array

# Parallel arrays of keys and their occurrence counts.
KeyCounts = tuple[np.ndarray, np.ndarray]

KEY_COUNTS_SCHEMA = "bucket int, keys array<long>, counts array<long>"

_HELD_KEYS = 2_000_000


def added_up(keys: np.ndarray, counts: np.ndarray) -> KeyCounts:
    """Return the sorted distinct keys and the total count for each."""
    order = np.argsort(keys, kind="stable")
    group_starts = run_starts(keys[order])
    return keys[order[group_starts]], np.add.reduceat(counts[order], group_starts)


def merged(
    partial_counts: Iterable[KeyCounts], combine: Callable[..., KeyCounts] = added_up
) -> Iterator[KeyCounts]:
    """Merge partial counts in a bounded buffer. A key may appear in more than one result."""
    buffer: list[KeyCounts] = []
    for key_counts in partial_counts:
        buffer.append(key_counts)
        if sum(len(keys) for keys, _ in buffer) > _HELD_KEYS:
            buffer = [combine(*map(np.concatenate, zip(*buffer)))]
            if len(buffer[0][0]) > _HELD_KEYS // 2:
                yield buffer.pop()
    if buffer:
        yield combine(*map(np.concatenate, zip(*buffer)))


def key_counts_to_batch(
    keys: np.ndarray, counts: np.ndarray, buckets: np.ndarray
) -> pa.RecordBatch:
    """Build one `KEY_COUNTS_SCHEMA` row per bucket, preserving key order within each bucket."""
    order = np.sort(buckets.astype(np.int64) << 32 | np.arange(len(keys)))
    buckets = (order >> 32).astype(np.int32)
    order = order & 0xFFFFFFFF
    bucket_starts = run_starts(buckets)
    offsets = np.append(bucket_starts, len(keys))
    columns = (
        buckets[bucket_starts],
        to_list_array(keys[order], offsets),
        to_list_array(counts[order], offsets),
    )
    return pa.record_batch(list(columns), ["bucket", "keys", "counts"])


def iter_key_counts(batches: Batches) -> Iterator[KeyCounts]:
    """Yield the flattened keys and counts of each `KEY_COUNTS_SCHEMA` batch."""
    for batch in batches:
        yield batch["keys"].flatten().to_numpy(), batch["counts"].flatten().to_numpy()


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    return np.flatnonzero(np.append(len(values) > 0, values[1:] != values[:-1]))
