"""Pack short text segments into blocks to reduce per-row shuffle overhead.

Serializing and sorting a row costs Spark more than transferring its roughly 70 bytes, so each task
buffers its segments and emits one row per bucket. Blocks shrink as the bucket count grows, but
packing is vectorized with no per-block work, so at worst a block costs as much as a single row.
"""

import numpy as np
import pyarrow as pa

from stockwarden.llm.batches import (
    Batches,
    to_binary_array,
    sizes_to_offsets,
    get_bytes_and_offsets,
)

# A row with null `bytes` marks a span to remove: `size` bytes beginning at `start`.
SEGMENT_SCHEMA = (
    "anchor int, doc_id long, text_hash long, start int, size int, bytes binary"
)
BLOCK_SCHEMA = "bucket int, heads binary, bytes binary"

_NUMERIC_FIELDS = {
    "anchor": "<i4",
    "doc_id": "<i8",
    "text_hash": "<i8",
    "start": "<i4",
    "size": "<i4",
}
_HEADER_DTYPE = np.dtype([*_NUMERIC_FIELDS.items(), ("has_bytes", "?")])
_COALESCE_BYTES = 8 << 20


def pack_segments(segments: Batches, num_buckets: int) -> Batches:
    """Pack `SEGMENT_SCHEMA` rows into `BLOCK_SCHEMA` rows, hash-bucketed by anchor."""
    for batch in _coalesce_batches(segments):
        # Anchors are minima, so they skew low. Multiplicative hashing spreads them over 32 bits.
        hashes = batch["anchor"].to_numpy().view(np.uint32) * np.uint32(0x9E3779B1)
        bucket_ids = hashes.astype(np.int64) * num_buckets >> 32
        bucket_ids, sort_indices = np.divmod(
            np.sort(bucket_ids << 32 | np.arange(len(bucket_ids))), 1 << 32
        )
        sorted_batch = batch.take(sort_indices)

        headers = np.empty(len(sorted_batch), _HEADER_DTYPE)
        for name in _NUMERIC_FIELDS:
            headers[name] = sorted_batch[name].to_numpy()
        headers["has_bytes"] = (
            sorted_batch["bytes"].is_valid().to_numpy(zero_copy_only=False)
        )
        data, offsets = get_bytes_and_offsets(sorted_batch["bytes"])
        bucket_bounds = np.flatnonzero(np.diff(bucket_ids, prepend=-1, append=-1))
        columns = {
            "bucket": bucket_ids[bucket_bounds[:-1]].astype(np.int32),
            "heads": to_binary_array(
                headers.view(np.uint8), bucket_bounds * _HEADER_DTYPE.itemsize
            ),
            "bytes": to_binary_array(data, offsets[bucket_bounds]),
        }
        yield pa.record_batch(columns)


def segments_in(blocks: pa.RecordBatch) -> pa.RecordBatch:
    """Unpack `blocks` into `SEGMENT_SCHEMA` rows."""
    headers = get_bytes_and_offsets(blocks["heads"])[0].view(_HEADER_DTYPE)
    offsets = sizes_to_offsets(headers["size"] * headers["has_bytes"])
    payloads = to_binary_array(
        get_bytes_and_offsets(blocks["bytes"])[0], offsets, headers["has_bytes"]
    )
    return pa.record_batch(
        {**{name: headers[name].copy() for name in _NUMERIC_FIELDS}, "bytes": payloads}
    )


def _coalesce_batches(batches: Batches) -> Batches:
    buffer, buffered_bytes = [], 0
    for batch in filter(len, batches):
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= _COALESCE_BYTES:
            yield pa.concat_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)
