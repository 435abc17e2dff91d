"""Byte-level BPE encoding and decoding that produces the same ids as the `tokenizers` library.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is the BPE
encoding of that pair's bytes (Berglund and van der Merwe, 2023). So among the tokens that end a
prefix, exactly one is compatible with the last token of the preceding prefix. An Aho-Corasick
automaton enumerates the candidates, dynamic programming records the valid one for each prefix, and
backtracking recovers the ids. Runtime is linear in the text length regardless of word length, and
no shuffle is required.
"""

import json
import re
from array import array
from collections.abc import Callable
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockwarden.llm.batches import (
    Batches,
    to_list_array,
    chunk_bounds,
    split_batches,
    sizes_to_offsets,
)
from stockwarden.llm.byte_level import piece_pattern, token_to_bytes
from stockwarden.llm.columns import sanitize_text

_NUM_BYTE_VALUES = 256
_CHUNK_TOKENS = 1 << 18
_PAIR_CACHE_SIZE = 1 << 17


class BytePairTokenizer:
    """A byte-level BPE tokenizer. Use `read_tokenizer` to load one from a file.

    `vocabulary` and `added` map tokens to ids, and `pattern` is the pre-tokenization regex.
    Internally, tokens are indexed by rank: first the 256 bytes, then one per entry in `merges`.
    """

    def __init__(
        self,
        vocabulary: dict[bytes, int],
        merges: list[tuple[bytes, bytes]],
        added: dict[bytes, int],
        pattern: str,
    ) -> None:
        self.added = added
        by_id = {
            token_id: token for token, token_id in [*vocabulary.items(), *added.items()]
        }
        self.spellings = pa.array(
            [by_id.get(token_id, b"") for token_id in range(max(by_id) + 1)]
        )

        ranks = {bytes([byte]): byte for byte in range(_NUM_BYTE_VALUES)}
        self.halves = [(byte, byte) for byte in range(_NUM_BYTE_VALUES)]
        for left, right in merges:
            if left + right in ranks or left not in ranks or right not in ranks:
                raise ValueError(
                    f"Merging {left} and {right} makes no new token from older ones."
                )
            ranks[left + right] = len(self.halves)
            self.halves.append((ranks[left], ranks[right]))
        self.merged = {
            pair: rank
            for rank, pair in enumerate(self.halves)
            if rank >= _NUM_BYTE_VALUES
        }
        self.ids = np.array([vocabulary[token] for token in ranks], np.int32)
        self._build_automaton(self._producible(ranks))

        self.pieces = re.compile(pattern)
        literals = sorted(
            (token.decode() for token in self.added), key=len, reverse=True
        )
        self.added_splitter = re.compile(
            f"({'|'.join(map(re.escape, literals)) or '(?!)'})"
        )

    def compatible(
        self, left: int, right: int, rank_limit: float = float("inf")
    ) -> bool:
        """Return whether two adjacent tokens stay separate under all merges below `rank_limit`.

        Undoes the tokens' own merges in descending rank order, checking at each step that no
        earlier merge would join the two parts at the boundary.
        """
        while self.merged.get((left, right), rank_limit) >= rank_limit:
            if left < _NUM_BYTE_VALUES and right < _NUM_BYTE_VALUES:
                return True
            if left > right:
                rank_limit, left = left, self.halves[left][1]
            else:
                # Add one because the leftmost occurrence of the same merge is applied first.
                rank_limit = right + 1
                right = self.halves[right][0]
        return False

    def _producible(self, ranks: dict[bytes, int]) -> dict[bytes, int]:
        """Return the reachable tokens: those whose bytes encode to the token itself."""
        reachable = set(range(_NUM_BYTE_VALUES))
        for (left, right), rank in self.merged.items():
            if (
                left in reachable
                and right in reachable
                and self.compatible(left, right, rank)
            ):
                reachable.add(rank)
        return {token: rank for token, rank in ranks.items() if rank in reachable}

    def _build_automaton(self, ranks: dict[bytes, int]) -> None:
        """Build the Aho-Corasick automaton.

        The current state is the longest suffix of the input that is a prefix of some token.
        """
        prefixes = {token[:end] for token in ranks for end in range(1, len(token) + 1)}
        states = {b"": 0}
        self.moves, self.fallback, self.endings = {}, [0], [()]
        for prefix in sorted(prefixes, key=lambda prefix: (len(prefix), prefix)):
            suffixes = (prefix[start:] for start in range(1, len(prefix) + 1))
            failure_state = next(
                states[suffix] for suffix in suffixes if suffix in states
            )
            states[prefix] = self.moves[states[prefix[:-1]] << 8 | prefix[-1]] = len(
                states
            )
            exact_match = ((ranks[prefix], len(prefix)),) if prefix in ranks else ()
            self.fallback.append(failure_state)
            self.endings.append(exact_match + self.endings[failure_state])

    def split(self, text: str) -> list[str]:
        """Pre-tokenize `text` into pieces that merges cannot cross, isolating each added token."""
        pieces = []
        for index, part in enumerate(self.added_splitter.split(text)):
            pieces += [part] if index % 2 else self.pieces.findall(part)
        return pieces

    def encode(
        self, texts: pa.Array, is_compatible: Callable[[int, int], bool]
    ) -> pa.ListArray:
        """Return the token ids of each text, encoding each distinct piece only once."""
        text_pieces = [
            pa.array(self.split(text), pa.string()) for text in texts.to_pylist()
        ]
        pieces = pa.concat_arrays(text_pieces).cast(pa.binary()).dictionary_encode()
        sort_order = pc.sort_indices(pieces.dictionary)
        distinct_pieces = pieces.dictionary.take(sort_order).to_numpy(
            zero_copy_only=False
        )
        ids = self._encode_sorted(distinct_pieces, is_compatible)
        ids = ids.take(pc.sort_indices(sort_order).take(pieces.indices))
        piece_offsets = sizes_to_offsets([len(part) for part in text_pieces])
        return to_list_array(ids.flatten(), ids.offsets.to_numpy()[piece_offsets])

    def _encode_sorted(
        self, pieces: np.ndarray, is_compatible: Callable[[int, int], bool]
    ) -> pa.ListArray:
        """Encode sorted pieces, reusing results for the prefix shared with the previous piece."""
        transitions = self.moves
        failure_links = self.fallback
        matches = self.endings
        tokens = array("i")
        offsets = array("i", [0])
        added_ids = {}
        # One entry per prefix: (last token, start offset of that token, automaton state).
        dp_table = [(0, 0, 0)]
        previous_piece = b""
        for piece in pieces:
            if piece in self.added:
                added_ids[len(tokens)] = self.added[piece]
                tokens.append(0)
                offsets.append(len(tokens))
                continue
            end = _common_prefix_length(previous_piece, piece)
            del dp_table[end + 1 :]
            state = dp_table[end][2]
            for byte in piece[end:]:
                while (next_state := transitions.get(state << 8 | byte)) is None:
                    state = failure_links[state]
                state, end = next_state, end + 1
                for token, length in matches[state]:
                    if length == end or is_compatible(dp_table[end - length][0], token):
                        dp_table.append((token, end - length, state))
                        break
            reversed_tokens = []
            while end:
                token, end, _ = dp_table[end]
                reversed_tokens.append(token)
            tokens.fromlist(reversed_tokens[::-1])
            offsets.append(len(tokens))
            previous_piece = piece
        ids = self.ids[np.asarray(tokens)]
        ids[list(added_ids)] = list(added_ids.values())
        return to_list_array(ids, np.asarray(offsets))


def read_tokenizer(path: str) -> BytePairTokenizer:
    """Load a `tokenizer.json`, raising ValueError unless it is plain byte-level BPE."""
    config = json.loads(Path(path).read_text(encoding="utf-8"))
    _require_plain_byte_level(config)
    model = config["model"]
    merges = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    )
    return BytePairTokenizer(
        vocabulary={
            token_to_bytes(token): token_id
            for token, token_id in model["vocab"].items()
        },
        merges=[
            (token_to_bytes(left), token_to_bytes(right)) for left, right in merges
        ],
        added={
            token["content"].encode(): token["id"] for token in config["added_tokens"]
        },
        pattern=piece_pattern(),
    )


def encode_documents(
    docs: DataFrame, tokenizer: BytePairTokenizer, round_trip: bool = False
) -> DataFrame:
    """Tokenize `text` and return `doc_id` and `ids` for each row of `docs`, preserving row order.

    Null or empty text yields no ids, and no truncation or padding is applied. Special tokens in the
    text are encoded as such, but none are inserted. Null and duplicate `doc_id`s pass through,
    other columns are dropped, and empty input yields empty output.

    `round_trip` adds a `decoded` column with the ids decoded back to text. This avoids the second
    Python worker per task that calling `decode_token_ids` would require.
    """

    def encode(batches: Batches) -> Batches:
        is_compatible = lru_cache(_PAIR_CACHE_SIZE)(tokenizer.compatible)
        for chunk in split_batches(batches, "text"):
            ids = tokenizer.encode(chunk["text"], is_compatible)
            decoded = (
                {"decoded": _decode_sequences(ids, tokenizer.spellings)}
                if round_trip
                else {}
            )
            yield pa.record_batch({"doc_id": chunk["doc_id"], "ids": ids, **decoded})

    schema = "doc_id long, ids array<int>" + (", decoded string" if round_trip else "")
    texts = docs.select(F.col("doc_id").cast("long"), sanitize_text().alias("text"))
    return texts.mapInArrow(encode, schema)


def decode_token_ids(ids: Column, tokenizer: BytePairTokenizer) -> Column:
    """Decode an array of token ids to text, including special tokens.

    Null and unknown ids are skipped, and a null array decodes to an empty string. Invalid UTF-8,
    such as a partial character at the end of a truncated sequence, is replaced with U+FFFD.
    """
    token_bytes = tokenizer.spellings

    @F.arrow_udf("string")
    def decode(sequences: pa.Array) -> pa.Array:
        return _decode_sequences(sequences, token_bytes)

    return decode(F.coalesce(ids.cast("array<int>"), F.array()))


def _decode_sequences(sequences: pa.ListArray, token_bytes: pa.Array) -> pa.Array:
    texts = []
    for start, stop in chunk_bounds(
        sequences.value_lengths().to_numpy(), _CHUNK_TOKENS
    ):
        ids = sequences[start:stop].flatten().fill_null(-1).to_numpy()
        tokens = token_bytes.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(token_bytes)))
        )
        offsets = sizes_to_offsets(sequences[start:stop].value_lengths().to_numpy())
        joined = pc.binary_join(to_list_array(tokens.fill_null(b""), offsets), b"")
        texts += [text.decode(errors="replace") for text in joined.to_pylist()]
    return pa.array(texts, pa.string())


def _common_prefix_length(first: bytes, second: bytes) -> int:
    size = min(len(first), len(second))
    diff_bits = int.from_bytes(first[:size]) ^ int.from_bytes(second[:size])
    return size - (diff_bits.bit_length() + 7) // 8


def _require_plain_byte_level(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported_flags = ("single_word", "lstrip", "rstrip")
    if (
        (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or config["normalizer"]
        or any(model.get(name) for name in unsupported_options)
        or any(
            token[name]
            for token in config["added_tokens"]
            for name in unsupported_flags
        )
    ):
        raise ValueError("Only plain byte-level BPE without a normalizer is supported.")
