import json
import random
import sys
from itertools import pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from stockwarden.llm import bpe
from stockwarden.llm.queries import BYTE_PAIR_FILE, tokenizer_file
from tests.llm.corpus import (
    create_documents_df,
    to_sorted_tuples,
    generate_text,
    with_edge_case_rows,
)


@pytest.fixture(scope="module")
def ours() -> bpe.BytePairTokenizer:
    return bpe.read_tokenizer(tokenizer_file(BYTE_PAIR_FILE))


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(tokenizer_file(BYTE_PAIR_FILE))


def encode_texts(tokenizer: bpe.BytePairTokenizer, texts: list[str]) -> list[list[int]]:
    return tokenizer.encode(pa.array(texts), tokenizer.compatible).to_pylist()


def reference_token_ids(library: Tokenizer, texts: list[str]) -> list[list[int]]:
    return [library.encode(text, add_special_tokens=False).ids for text in texts]


FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "\xa0",
    "\x1c",
    "\x85",
    "'s",
    "'LL",
    "'",
    "a",
    "the",
    "12",
    "²",
]
FRAGMENTS += ["!", "<|endoftext|>", "<|endof", "é", "😀", "𝒜", "中", "\u0301"]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=4)).map("".join)


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(TEXTS, min_size=1))
def test_token_ids_match_reference_tokenizer(ours, library, texts):
    assert encode_texts(ours, texts) == reference_token_ids(library, texts)


def test_character_classes_match_reference_across_unicode_planes(ours, library):
    code_points = [*range(0x3000), *range(0x3000, sys.maxunicode, 61)]
    text = "".join(
        f"a{chr(code)}'s1" for code in code_points if not 0xD800 <= code < 0xE000
    )
    assert encode_texts(ours, [text]) == reference_token_ids(library, [text])


@pytest.mark.parametrize("seed", range(20))
def test_random_merge_rules_match_naive_bpe(seed):
    rng = random.Random(seed)
    tokens, merges = [b"a", b"b"], []
    while len(merges) < 12:
        left = rng.choice(tokens)
        right = rng.choice(tokens)
        if left + right not in tokens:
            merges.append((left, right))
            tokens.append(left + right)
    all_tokens = [bytes([byte]) for byte in range(256)] + tokens[2:]
    vocabulary = {
        token: token_id for token_id, token in enumerate(reversed(all_tokens))
    }

    def naive_encode(text: str) -> list[int]:
        parts = [character.encode() for character in text]
        while candidates := [merge for merge in merges if merge in pairwise(parts)]:
            i = list(pairwise(parts)).index(candidates[0])
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return [vocabulary[part] for part in parts]

    texts = ["".join(rng.choices("ab", k=rng.randint(0, 30))) for _ in range(200)]
    tokenizer = bpe.BytePairTokenizer(vocabulary, merges, {}, ".+")
    assert encode_texts(tokenizer, texts) == [naive_encode(text) for text in texts]


def test_round_trips_edge_case_and_long_documents(spark, ours, library):
    long_texts = [
        generate_text(random.Random(1), 100_000),
        "ab" * 100_000,
        " " * 50_000 + "x",
    ]
    rows = with_edge_case_rows(["Hello  world<|endoftext|> it's\n\n", *long_texts])
    actual = bpe.encode_documents(
        create_documents_df(spark, rows), ours, round_trip=True
    ).collect()
    expected = [
        (doc_id, *reference_token_ids(library, [text or ""]), text or "")
        for doc_id, text in rows
    ]
    assert to_sorted_tuples(actual) == to_sorted_tuples(expected)


def test_decoding_invalid_sequences_matches_reference_tokenizer(spark, ours, library):
    partial_char_ids = reference_token_ids(library, ["😀"])[0][:1]
    sequences = [
        partial_char_ids,
        [50256, 31373],
        [60_000, 31373],
        [-1, None, 31373],
        [],
        None,
    ]
    df = spark.createDataFrame([(ids,) for ids in sequences], "ids array<int>")
    actual = [
        row[0] for row in df.select(bpe.decode_token_ids(F.col("ids"), ours)).collect()
    ]
    assert actual[:3] == library.decode_batch(sequences[:3], skip_special_tokens=False)
    assert actual[3:] == ["hello", "", ""]


def test_empty_input_returns_no_rows(spark, ours):
    assert bpe.encode_documents(create_documents_df(spark, []), ours).collect() == []


def test_rejects_unsupported_tokenizer_config(tmp_path):
    with open(tokenizer_file(BYTE_PAIR_FILE), encoding="utf-8") as file:
        lowercase_config = json.load(file) | {"normalizer": {"type": "Lowercase"}}
    (tmp_path / "lowering.json").write_text(json.dumps(lowercase_config))
    with pytest.raises(ValueError, match="byte-level"):
        bpe.read_tokenizer(str(tmp_path / "lowering.json"))
