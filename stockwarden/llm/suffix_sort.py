"""Deep-shallow suffix sorting (Manzini and Ferragina, 2004), up to a fixed number of bytes.

Most suffixes differ within a few bytes and are sorted by multikey quicksort. Groups still tied at
the shallow depth tend to share a long prefix, which a blind trie skips in one step. Both phases
are vectorized with NumPy across all unresolved groups.
"""

import numpy as np

from stockwarden.llm.batches import sliding_uint64_keys

SHALLOW_BYTES = 16

_KEY_BYTES = 8


def sort_suffixes(
    data: np.ndarray, starts: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes of `data` at `starts` by their first `depth` bytes.

    Each suffix must be at least `depth` bytes long. Returns the sort order as indices into
    `starts`, and a mask marking each sorted suffix that differs from the previous one.
    """
    order, is_boundary = _multikey_quicksort(data, starts, min(depth, SHALLOW_BYTES))
    if depth > SHALLOW_BYTES:
        _blind_trie_sort(
            data[SHALLOW_BYTES:], starts, depth - SHALLOW_BYTES, order, is_boundary
        )
    return order, is_boundary


def tied_positions(is_boundary: np.ndarray) -> np.ndarray:
    """Return the positions that belong to groups with more than one suffix."""
    return np.flatnonzero(~(is_boundary & np.append(is_boundary[1:], True)))


def _multikey_quicksort(
    data: np.ndarray, starts: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Quicksort by the first 8-byte key, then break ties with each subsequent key."""
    words = sliding_uint64_keys(data)

    def get_keys(suffixes: np.ndarray, offset: int) -> np.ndarray:
        return words[suffixes + offset] >> 8 * max(0, offset + _KEY_BYTES - depth)

    keys = get_keys(starts, 0)
    order = np.argsort(keys, kind="quicksort")
    is_boundary = _key_boundaries(keys[order])
    for offset in range(_KEY_BYTES, depth, _KEY_BYTES):
        positions = tied_positions(is_boundary)
        _split_groups(
            order, is_boundary, positions, get_keys(starts[order[positions]], offset)
        )
    return order, is_boundary


def _blind_trie_sort(
    data: np.ndarray,
    starts: np.ndarray,
    depth: int,
    order: np.ndarray,
    is_boundary: np.ndarray,
) -> None:
    """Sort each tied group in place, in the leaf order of its blind trie.

    A blind trie stores only the depth and byte at which suffixes diverge. Each pass picks a pivot
    leaf in every unresolved subtrie. The other suffixes branch off the pivot's path at their first
    mismatch, and those with the same depth and byte form a subtrie for the next pass.
    """
    positions = tied_positions(is_boundary)
    while len(positions):
        suffix_bytes = np.lib.stride_tricks.sliding_window_view(data, depth)[
            starts[order[positions]]
        ]
        group_starts = np.flatnonzero(is_boundary[positions])
        group_sizes = np.diff(group_starts, append=len(positions))
        pivots = np.repeat(
            suffix_bytes[group_starts + group_sizes // 2], group_sizes, axis=0
        )
        mismatch_depth = (suffix_bytes != pivots).argmax(axis=1)
        mismatch_indices = np.arange(len(positions)) * depth + mismatch_depth
        branch_bytes = suffix_bytes.ravel()[mismatch_indices].astype(np.int64)
        side = np.sign(branch_bytes - pivots.ravel()[mismatch_indices])
        # Shallow branches sort first to the left of the pivot, and last to the right of it.
        keys = (side * (depth - mismatch_depth) << 8) + branch_bytes
        permutation = _split_groups(order, is_boundary, positions, keys)
        positions = positions[side[permutation] != 0]
        positions = positions[tied_positions(is_boundary[positions])]


def _split_groups(
    order: np.ndarray, is_boundary: np.ndarray, positions: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Sort the groups at `positions` by `keys`, mark new boundaries and return the permutation."""
    key_order = np.argsort(keys, kind="quicksort")
    group_ids = np.cumsum(is_boundary[positions])
    permutation = key_order[
        np.sort(group_ids[key_order] << 32 | np.arange(len(positions))) & 0xFFFFFFFF
    ]
    order[positions] = order[positions[permutation]]
    is_boundary[positions] |= _key_boundaries(keys[permutation])
    return permutation


def _key_boundaries(keys: np.ndarray) -> np.ndarray:
    is_boundary = np.ones(len(keys), bool)
    is_boundary[1:] = keys[1:] != keys[:-1]
    return is_boundary
