import lzma
import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from stockwarden.llm import context_counts, context_mixing, tallies
from stockwarden.llm.context_mixing import (
    PREDICTORS,
    Mixer,
    compute_cell_keys,
    build_counters,
    extract_events,
)
from stockwarden.llm.lm_scoring import (
    LanguageModel,
    score_documents,
    train_language_model,
)
from stockwarden.llm.queries import read_table
from tests.llm.corpus import (
    create_documents_df,
    ascii_lower,
    generate_text,
    with_edge_case_rows,
    split_words,
)


@pytest.fixture(scope="module")
def corpus(spark, medium):
    return read_table(spark, medium)


@pytest.fixture(scope="module")
def model(corpus) -> LanguageModel:
    return train_language_model(corpus.filter("doc_id % 5 != 0"))


def build_all_counters(model: LanguageModel) -> context_mixing.ContextCounters:
    count_batches = tallies.iter_key_counts(model.counts.toArrow().to_batches())
    events, counts = map(np.concatenate, zip(*count_batches))
    return build_counters(
        compute_cell_keys(events).ravel(), np.tile(counts, PREDICTORS)
    )


def reference_bit_states(text: str):
    """Yield each bit of the text with the preceding context for each predictor."""
    data = text.encode() + b"\n"
    for offset, byte in enumerate(data):
        history = bytes(4) + data[:offset]
        contexts = [
            *(history[-order:] for order in range(1, 5)),
            data[:offset].rpartition(b" ")[2],
        ]
        for depth, bit in enumerate(bits := f"{byte:08b}"):
            yield int(bit), [
                (*context, bits[:depth]) for context in enumerate(contexts)
            ]


@pytest.mark.parametrize(
    "limits", [{}, {"max_common_events": 200}, {"max_common_events": 0}]
)
def test_context_mixing_scores_match_reference(strained, monkeypatch, limits):
    monkeypatch.setattr(context_counts, "LOT_EVENTS", 500)
    rng = random.Random(17)
    words = ["".join(rng.choices("abcdeé\0", k=rng.randint(1, 7))) for _ in range(900)]
    texts = [" ".join(rng.choices(words, k=rng.randint(0, 60))) for _ in range(40)]
    counts = Counter(
        (node, bit)
        for text in texts[:30]
        for bit, nodes in reference_bit_states(text)
        for node in nodes
    )
    # Truncate to the eight significant bits that a counter stores.
    counts = Counter(
        {key: n - n % (1 << max(n.bit_length() - 8, 0)) for key, n in counts.items()}
    )

    def compute_expected_score(text):
        odds_against = (
            math.prod(
                (counts[node, 1 - bit] + 0.2) / (counts[node, bit] + 0.2)
                for node in nodes
            )
            for bit, nodes in reference_bit_states(text)
        )
        return -sum(math.log10(1 + odds ** (1 / PREDICTORS)) for odds in odds_against)

    trained_model = train_language_model(
        create_documents_df(strained, list(enumerate(texts[:30])))
    )
    uniform_model = LanguageModel(
        trained_model.vocabulary, trained_model.counts, Mixer()
    )
    actual = score_documents(
        create_documents_df(strained, list(enumerate(texts))), uniform_model, **limits
    ).collect()
    assert [row.score for row in sorted(actual)] == pytest.approx(
        list(map(compute_expected_score, texts))
    )


def test_words_with_short_hash_collisions_are_counted_separately():
    rng = random.Random(18)
    words = {"".join(rng.choices("abcdefghijklmnop", k=9)) for _ in range(50_000)}
    [(events, _)] = extract_events(pa.array([f"{word}\n" for word in words]), 10**6)
    word_end_events = events[9::10]
    assert (
        len(set(word_end_events >> 40))
        < len(set(compute_cell_keys(word_end_events)[-1]))
        == len(words)
    )


def test_unigram_scores_match_reference(strained):
    rng = random.Random(12)
    train_rows = with_edge_case_rows(
        [generate_text(rng, 200).title() for _ in range(20)]
    )
    rows = [*train_rows, (99, generate_text(rng, 100_000)), (100, "x" * 100_000)]
    counts = Counter(
        token
        for _, text in train_rows
        for token in [*split_words(ascii_lower(text)), None]
    )
    total = counts.total()

    def compute_expected_row(doc_id, text):
        token_counts = [
            counts[token] for token in [*split_words(ascii_lower(text)), None]
        ]
        score = sum(
            math.log10((count + 1) / (total + len(counts) + 1))
            for count in token_counts
        )
        return (
            doc_id or 0,
            len(token_counts),
            sum(map(bool, token_counts)),
            total,
            score,
        )

    trained_model = train_language_model(create_documents_df(strained, train_rows))
    actual = score_documents(
        create_documents_df(strained, rows), trained_model, max_common_words=30
    ).collect()
    assert np.array(
        sorted((row.doc_id or 0, *row[1:5]) for row in actual)
    ) == pytest.approx(
        np.array(sorted(compute_expected_row(*row) for row in rows)), rel=1e-10
    )
    assert all(-math.inf < row.score < 0 for row in actual)


def test_next_byte_probabilities_sum_to_one(model):
    events, _ = next(extract_events(pa.array(["the and of zq\n"]), 100))
    counters = build_all_counters(model)
    for event in events:
        bits = model.mixer.bits(counters, event & ~0xFF | np.arange(256))
        assert np.exp2(-bits).sum() == pytest.approx(1, abs=1e-4)


def test_trained_mixer_outperforms_uniform_weights_and_lzma_on_held_out_text(
    corpus, model
):
    held_out_df = corpus.filter("doc_id % 5 = 0")

    def compute_total_bits(scorer: LanguageModel) -> float:
        return -score_documents(held_out_df, scorer).groupBy().sum("score").first()[
            0
        ] / math.log10(2)

    text = "\n".join(
        " ".join(split_words(ascii_lower(row.text))) for row in held_out_df.collect()
    )
    trained_bits = compute_total_bits(model)
    assert trained_bits < 0.97 * compute_total_bits(
        LanguageModel(model.vocabulary, model.counts, Mixer())
    )
    assert trained_bits < 0.95 * 8 * len(lzma.compress(text.encode()))


def test_scrambled_text_needs_more_bits_and_rows_are_scored_independently(
    spark, corpus, model
):
    text = corpus.filter("doc_id % 5 = 0 and n_chars > 500").first().text
    # Deliberately corrupted for this test.
    scrambled = "".join(random.Random(13).sample(text, len(text)))
    docs_df = create_documents_df(
        spark, list(enumerate([text, scrambled, text]))
    ).coalesce(1)
    original_row, scrambled_row, duplicate_row = sorted(
        score_documents(docs_df, model).collect()
    )
    assert scrambled_row.bits_per_byte > 1.5 * original_row.bits_per_byte
    assert original_row.score == pytest.approx(duplicate_row.score, rel=1e-9)


def test_events_are_independent_of_chunk_boundaries():
    texts = pa.array(
        [
            "a" * 40 + " word\n",
            "\n",
            "ab\n",
            generate_text(random.Random(14), 50) + "\n",
        ]
    )
    [(events, sizes)] = extract_events(texts, 10_000)
    chunks, chunk_sizes = zip(*extract_events(texts, 7))
    assert np.array_equal(np.concatenate(chunks), events) and np.array_equal(
        sum(chunk_sizes), sizes
    )


def test_cached_code_lengths_match_uncached(spark, model, monkeypatch):
    monkeypatch.setattr(context_mixing, "_REMEMBERED_BITS", 8)
    text = " ".join(
        split_words(ascii_lower("\0\0\0 " + generate_text(random.Random(15), 60_000)))
    )
    [(events, _)] = extract_events(pa.array([text + "\n"]), 10**6)
    uncached_bits = model.mixer.bits(build_all_counters(model), events).sum()
    actual = score_documents(create_documents_df(spark, [(1, text)]), model).first()
    assert actual.bits_per_byte * len(events) == pytest.approx(uncached_bits)


def test_merge_preserves_counts_when_buffer_limit_is_exceeded(monkeypatch):
    monkeypatch.setattr(tallies, "_HELD_KEYS", 40)
    key_batches = np.random.default_rng(16).integers(-50, 50, size=(30, 9))
    totals = Counter()
    for keys, counts in tallies.merged((keys, np.ones(9, int)) for keys in key_batches):
        totals.update(dict(zip(keys, counts)))
    assert totals == Counter(key_batches.ravel())


def test_empty_corpus_yields_eight_bits_per_byte_and_no_rows(spark):
    untrained_model = train_language_model(create_documents_df(spark, []))
    actual = score_documents(
        create_documents_df(spark, [(1, "two words")]), untrained_model
    ).first()
    assert tuple(actual) == pytest.approx((1, 3, 0, 0, 0.0, -80 * math.log10(2), 8.0))
    assert (
        score_documents(create_documents_df(spark, []), untrained_model).collect() == []
    )
