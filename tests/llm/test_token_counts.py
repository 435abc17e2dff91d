import random

from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers.models import WordPiece

from stockwarden.llm.queries import WORD_PIECE_FILE, tokenizer_file
from stockwarden.llm.token_counts import (
    PieceCounter,
    count_tokens,
    load_sentencepiece_vocab,
)
from tests.llm.corpus import (
    create_documents_df,
    to_sorted_tuples,
    generate_text,
    with_edge_case_rows,
    split_words,
)


def build_wordpiece_model(pieces: list[str]) -> WordPiece:
    vocabulary = {piece: token_id for token_id, piece in enumerate(["[UNK]", *pieces])}
    return WordPiece(vocabulary, unk_token="[UNK]", max_input_chars_per_word=10**6)


STEMS = st.text("ab#", min_size=1, max_size=4)


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.sets(STEMS | STEMS.map("##{}".format), max_size=25), st.text("ab#", min_size=1)
)
def test_counts_match_greedy_wordpiece_tokenization(pieces, word):
    tokens = [
        token.value for token in build_wordpiece_model(sorted(pieces)).tokenize(word)
    ]
    assert PieceCounter(pieces).count(word) == (
        0 if tokens == ["[UNK]"] else len(tokens)
    )


def test_single_mismatch_can_emit_multiple_pieces():
    counter = PieceCounter(["a", "abcdx", "##b", "##c", "##cdy", "##dz"])
    assert [counter.count(word) for word in ("abcdz", "abcdx", "abcd", "b")] == [
        4,
        1,
        0,
        0,
    ]


def test_document_token_counts_match_tokenizers_library(spark):
    pieces = load_sentencepiece_vocab(tokenizer_file(WORD_PIECE_FILE))
    model = build_wordpiece_model(pieces)
    rows = with_edge_case_rows(
        ["Unbelievable, isn't it? \U0010fffd", generate_text(random.Random(2), 50_000)]
    )
    expected = []
    for doc_id, text in rows:
        tokens = [
            token.value for word in split_words(text) for token in model.tokenize(word)
        ]
        expected.append(
            (doc_id, len(split_words(text)), len(tokens), tokens.count("[UNK]"))
        )
    actual = count_tokens(create_documents_df(spark, rows), pieces).collect()
    assert to_sorted_tuples(actual) == to_sorted_tuples(expected)


def test_word_length_is_unlimited(spark):
    actual = count_tokens(
        create_documents_df(spark, [(1, "a" * 1_000_001)]), ["a", "##aa"]
    ).first()
    assert tuple(actual) == (1, 1, 500_001, 0)


def test_split_punctuation_counts_punctuation_as_separate_words(spark):
    docs_df = create_documents_df(spark, [(1, "go,go¿")])
    assert tuple(
        count_tokens(docs_df, ["go", ","], split_punctuation=True).first()
    ) == (1, 4, 4, 1)


def test_empty_input_returns_no_rows(spark):
    assert count_tokens(create_documents_df(spark, []), ["a"]).collect() == []
