"""Convert texts to sets of hashed word shingles."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from stockwarden.llm.batches import splitmix64, split_words


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's `size`-word shingles.

    Only ASCII letters are lowercased. A text with fewer than `size` words yields a single shingle
    of all its words, and a text with no words yields none.
    """
    words = split_words(pc.ascii_lower(texts))
    encoded = words.flatten().cast(pa.binary()).dictionary_encode()
    distinct_words = encoded.dictionary.to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, distinct_words), np.uint64)

    # Zero-pad each text so that shingles do not cross document boundaries.
    offsets = words.offsets.to_numpy() + size * np.arange(len(words) + 1)
    padded = np.zeros(offsets[-1] + size, np.uint64)
    positions = np.arange(len(encoded)) + size * words.value_parent_indices().to_numpy()
    padded[positions] = word_hashes[encoded.indices.to_numpy()]
    hashes = np.zeros(offsets[-1], np.uint64)
    for shift in range(size):
        hashes = splitmix64(hashes + padded[shift : shift + len(hashes)])

    sets = []
    for start, stop in pairwise(offsets.tolist()):
        num_words = stop - start - size
        doc_hashes = np.sort(
            hashes[start : start + max(num_words - size + 1, min(num_words, 1))].view(
                np.int64
            )
        )
        sets.append(
            np.concatenate(
                [doc_hashes[:1], doc_hashes[1:][doc_hashes[1:] != doc_hashes[:-1]]]
            )
        )
    return sets
