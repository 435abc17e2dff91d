"""Count WordPiece tokens in a single pass without materializing them.

Greedy longest-match-first tokenization normally rescans a word after every token. Following Song
et al., "Fast WordPiece Tokenization" (2021), each node of the vocabulary trie instead stores a
failure link to follow on a mismatch, and the number of tokens emitted by following it.
"""

from collections import deque
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockwarden.llm.batches import Batches, split_batches, split_words, sum_per_list
from stockwarden.llm.columns import sanitize_text

CONTINUATION_PREFIX = "##"

_WORD_START, _PIECE_START = 0, 1
_SENTENCEPIECE_SPACE = "▁"
_PUNCTUATION = r"[\p{P}\p{Punct}]"
_CHUNK_BYTES = 16 << 20


def load_sentencepiece_vocab(path: str) -> list[str]:
    """Load a SentencePiece vocabulary in WordPiece format. Single characters can also start words."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    vocab = []
    for piece_id in range(model.get_piece_size()):
        if (
            model.is_control(piece_id)
            or model.is_unknown(piece_id)
            or model.is_byte(piece_id)
        ):
            continue
        piece = model.id_to_piece(piece_id)
        if piece.startswith(_SENTENCEPIECE_SPACE):
            vocab.append(piece[1:])
        else:
            vocab += (
                [CONTINUATION_PREFIX + piece, piece]
                if len(piece) == 1
                else [CONTINUATION_PREFIX + piece]
            )
    return sorted(
        {piece for piece in vocab if piece and _SENTENCEPIECE_SPACE not in piece}
    )


class PieceCounter:
    """A WordPiece trie with failure links. Continuation pieces are prefixed with `##`."""

    def __init__(self, vocab: Iterable[str]) -> None:
        self.children: list[dict[str, int]] = [{}, {}]
        terminal_nodes = set()
        for piece in vocab:
            terminal_nodes.add(self._insert(_WORD_START, piece))
            if piece.startswith(CONTINUATION_PREFIX):
                terminal_nodes.add(
                    self._insert(_PIECE_START, piece.removeprefix(CONTINUATION_PREFIX))
                )
        self.failure: list[int | None] = [None] * len(self.children)
        self.popped = [0] * len(self.children)
        queue = deque([_WORD_START, _PIECE_START])
        while queue:
            parent = queue.popleft()
            for character, node in self.children[parent].items():
                link = (
                    (_PIECE_START, 1)
                    if node in terminal_nodes
                    else self._link(parent, character)
                )
                self.failure[node], self.popped[node] = link
                queue.append(node)

    def _insert(self, node: int, characters: str) -> int:
        for character in characters:
            node = self.children[node].setdefault(character, len(self.children))
            if node == len(self.children):
                self.children.append({})
        return node

    def _link(self, parent: int, character: str) -> tuple[int | None, int]:
        """Follow `parent`'s failure links until `character` matches; return the node and pop count."""
        node = self.failure[parent]
        popped = self.popped[parent]
        while node is not None and character not in self.children[node]:
            node, popped = self.failure[node], popped + self.popped[node]
        return (None, 0) if node is None else (self.children[node][character], popped)

    def count(self, word: str) -> int:
        """Return the number of tokens in `word`, or zero if greedy matching cannot tokenize it."""
        children = self.children
        failure = self.failure
        popped = self.popped
        node, n_tokens = _WORD_START, 0
        for character in word:
            while (child := children[node].get(character)) is None:
                node, n_tokens = failure[node], n_tokens + popped[node]
                if node is None:
                    return 0
            node = child
        while node != _PIECE_START:
            node, n_tokens = failure[node], n_tokens + popped[node]
            if node is None:
                return 0
        return n_tokens


def count_tokens(
    docs: DataFrame, vocab: Iterable[str], split_punctuation: bool = False
) -> DataFrame:
    """Return `doc_id`, `n_words`, `n_tokens` and `n_unknown` for each row of `docs`.

    Words are split on ASCII whitespace; with `split_punctuation`, each punctuation mark is also a
    word. A word that `vocab` cannot tokenize counts as one unknown token, and word length is not
    limited. Null or empty text has zero counts. Null and duplicate `doc_id`s pass through, other
    columns are ignored, and empty input produces empty output.
    """
    counter = PieceCounter(vocab)

    def count_batch_tokens(batches: Batches) -> Batches:
        for chunk in split_batches(batches, "text", _CHUNK_BYTES):
            words = split_words(chunk["text"])
            encoded = words.flatten().dictionary_encode()
            distinct_words = encoded.dictionary.to_numpy(zero_copy_only=False)
            counts = np.fromiter(map(counter.count, distinct_words), np.int32)[
                encoded.indices.to_numpy()
            ]
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "n_words": words.value_lengths().cast(pa.int64()),
                    "n_tokens": sum_per_list(np.maximum(counts, 1), words),
                    "n_unknown": sum_per_list(counts == 0, words),
                }
            )

    text = sanitize_text()
    if split_punctuation:
        text = F.regexp_replace(text, _PUNCTUATION, " $0 ")
    texts = docs.select(F.col("doc_id").cast("long"), text.alias("text"))
    return texts.mapInArrow(
        count_batch_tokens, "doc_id long, n_words long, n_tokens long, n_unknown long"
    )
