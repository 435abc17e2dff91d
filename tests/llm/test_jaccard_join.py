import random

import pytest

from stockwarden.llm import jaccard_join
from stockwarden.llm.jaccard_join import drop_near_duplicates, near_duplicate_groups
from tests.llm.corpus import (
    create_documents_df,
    to_sorted_tuples,
    generate_words,
    generate_text,
    with_edge_case_rows,
)
from tests.llm.plain import reference_similarity_groups


def run_jaccard_join(spark, rows: list[tuple], *options) -> list[tuple]:
    groups_df = near_duplicate_groups(create_documents_df(spark, rows), *options)
    return to_sorted_tuples(
        groups_df.select("doc_id", "n_shingles", "component_id").collect()
    )


def apply_random_edits(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    words = list(words)
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randint(0, 1)] = generate_words(rng, 1)
    return words


@pytest.mark.parametrize(("min_percent", "size"), [(75, 5), (40, 2)])
def test_groups_match_all_pairs_reference(strained, min_percent, size):
    rng = random.Random(min_percent)
    shared_prefix = generate_words(rng, 40)
    texts = [generate_words(rng, rng.randint(1, 120)) for _ in range(30)]
    texts += [
        shared_prefix + generate_words(rng, rng.randint(1, 25)) for _ in range(60)
    ]
    while len(texts) < 400:
        texts.append(apply_random_edits(rng, rng.choice(texts), rng.randint(0, 4)))
    rows = with_edge_case_rows([" ".join(words) for words in texts])
    assert run_jaccard_join(
        strained, rows, min_percent, size
    ) == reference_similarity_groups(rows, min_percent, size)


def test_later_passes_find_edges_missed_by_representative_document(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "_GROWTH", 4)
    rng = random.Random(9)
    token_sets = (rng.sample("abcdefghijklmnop", rng.randint(5, 9)) for _ in range(250))
    rows = list(enumerate(map(" ".join, token_sets)))
    assert run_jaccard_join(spark, rows, 75, 1) == reference_similarity_groups(
        rows, 75, 1
    )


def test_threshold_is_inclusive_and_ascii_case_and_whitespace_are_ignored(spark):
    texts = ["a b c d e f g h", "A  b\nc d e f g", "p q r s t u v", "p q r s t u"]
    actual = run_jaccard_join(spark, list(enumerate([*texts, "É x", "é x", "É X"])))
    assert actual == [
        (0, 4, 0),
        (1, 3, 0),
        (2, 3, 2),
        (3, 2, 3),
        (4, 1, 4),
        (5, 1, 5),
        (6, 1, 4),
    ]


def test_large_near_duplicate_cluster_needs_few_comparisons(spark, monkeypatch):
    pair_counts = []
    original_links = jaccard_join._links

    def links_spy(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_links(pairs_df, *args)

    monkeypatch.setattr(jaccard_join, "_links", links_spy)
    rng = random.Random(10)
    base_words = generate_words(rng, 200)
    rows = [
        (n, " ".join(apply_random_edits(rng, base_words, n % 4))) for n in range(3000)
    ]
    assert {row[2] for row in run_jaccard_join(spark, rows)} == {0}
    assert sum(pair_counts) < 5 * len(rows)


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    long_text = generate_text(random.Random(11), 100_000)
    rows = [
        (7, long_text),
        (3, f"{long_text} more"),
        (3, f"{long_text} more"),
        (None, long_text),
    ]
    rows += [(4, None), (5, None), (6, ""), (None, "no id"), (3, "same id")]
    docs_df = create_documents_df(spark, rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert to_sorted_tuples(
        row[:2] for row in deduplicated_df.collect()
    ) == to_sorted_tuples([rows[1], *rows[4:]])


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(create_documents_df(spark, [])).collect() == []
