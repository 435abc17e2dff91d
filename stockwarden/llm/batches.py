"""Arrow and NumPy helpers for executor-side code."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterator[pa.RecordBatch]

CHUNK_BYTES = 4 << 20


def chunk_bounds(sizes: np.ndarray, limit: int) -> Iterable[tuple[int, int]]:
    """Split rows into (start, stop) ranges whose total size exceeds `limit` by at most one row."""
    boundaries = np.flatnonzero(np.diff(np.cumsum(sizes) // limit)) + 1
    return pairwise([0, *boundaries.tolist(), len(sizes)]) if len(sizes) else []


def split_batches(batches: Batches, column: str, limit: int = CHUNK_BYTES) -> Batches:
    """Split batches by the byte size of `column`, since row count does not bound memory usage."""
    for batch in batches:
        for start, stop in chunk_bounds(
            pc.binary_length(batch[column]).to_numpy(), limit
        ):
            yield batch.slice(start, stop - start)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert item sizes to start offsets, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges [start, start + size) into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def to_list_array(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat `values` and list `offsets`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_binary_array(
    data: np.ndarray, offsets: np.ndarray, is_valid: np.ndarray | None = None
) -> pa.Array:
    """Build a zero-copy binary array over `data` at `offsets`, null where `is_valid` is false."""
    validity = (
        None
        if is_valid is None
        else pa.py_buffer(np.packbits(is_valid, bitorder="little"))
    )
    buffers = [validity, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated bytes of `values`, and each value's offset."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def sliding_uint64_keys(data: np.ndarray) -> np.ndarray:
    """Pack the 8-byte window at each position into a uint64 that preserves lexicographic order."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), ">u8", padded, strides=(1,)).astype(np.uint64)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash uint64 values with the bijective SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def split_words(texts: pa.Array) -> pa.ListArray:
    """Split each text on ASCII whitespace, dropping empty strings."""
    parts = pc.ascii_split_whitespace(texts)
    words = parts.flatten()
    is_word = pc.binary_length(words).to_numpy() > 0
    return to_list_array(
        words.filter(is_word), sizes_to_offsets(is_word)[parts.offsets.to_numpy()]
    )


def sum_per_list(values: np.ndarray, lists: pa.ListArray) -> np.ndarray:
    """Sum `values` per list, where `values` is aligned with the flattened elements of `lists`."""
    row_indices = lists.value_parent_indices().to_numpy()
    return np.bincount(row_indices, values, len(lists)).astype(
        np.result_type(values, np.int64)
    )
