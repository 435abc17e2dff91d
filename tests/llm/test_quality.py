import random
from collections import Counter

import pytest

from stockwarden.llm.quality import (
    estimate_beta_prior,
    evaluate_document_quality,
    filter_quality_documents,
)
from stockwarden.llm.queries import quality_verdicts, read_table
from tests.llm.corpus import (
    create_documents_df,
    to_sorted_tuples,
    generate_text,
    with_edge_case_rows,
)
from tests.llm.plain import reference_metrics

METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def test_metrics_match_reference(spark):
    rng = random.Random(3)
    fragments = [
        "a",
        "A",
        "b",
        "#",
        "<&>",
        "😀",
        " ",
        " ",
        " ",
        "\n",
        "\n",
        "\r",
        "\x0b",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 300))) for _ in range(300)]
    rows = with_edge_case_rows(
        [*texts, "a a a", "a a a a", generate_text(rng, 200_000), "b\n" * 200_000]
    )
    actual = (
        evaluate_document_quality(create_documents_df(spark, rows))
        .select("doc_id", *METRIC_COLUMNS)
        .collect()
    )
    assert to_sorted_tuples(actual) == to_sorted_tuples(
        (doc_id, *reference_metrics(text)) for doc_id, text in rows
    )


def test_reports_failed_rules_by_name(spark):
    words = [f"word{i}" for i in range(100)]
    # The all-caps and symbol-heavy texts below are synthetic low-quality examples.
    cases = {
        " ".join(words[:50]): [],
        " ".join(words[:49]): ["short"],
        " ".join(words[:75] + words[:25]): [],
        " ".join(words[:74] + words[:25]): ["repetitive"],
        " | ".join(words): ["symbols"],
        " ".join(words).upper(): ["capitals"],
        " ".join(words) + "\nmore" * 4: ["repeated_lines"],
    }
    result_df = evaluate_document_quality(
        create_documents_df(spark, [(n, text, None) for n, text in enumerate(cases)])
    )
    assert [
        (row.failed_rules, row.kept) for row in result_df.orderBy("doc_id").collect()
    ] == [(failed_rules, not failed_rules) for failed_rules in cases.values()]


def test_blocks_low_quality_host_only_with_sufficient_sample_size(strained):
    valid_text = generate_text(random.Random(4), 60)
    source_counts = {f"site{i}.example": (40, 2 + i % 5) for i in range(20)}
    source_counts |= {"https://WWW.Farm.example/a": (5, 45), "farm.example": (1, 0)}
    source_counts |= {"new.example": (1, 2)}
    rows = [
        (0, text, source)
        for source, (num_passing, num_failing) in source_counts.items()
        for text in [valid_text] * num_passing + ["too short"] * num_failing
    ]
    docs_df = create_documents_df(
        strained, [*rows, (None, valid_text, None), (1, None, None)]
    )
    filtered_df = filter_quality_documents(docs_df)
    assert filtered_df.columns == docs_df.columns
    expected = {
        source: num_passing
        for source, (num_passing, _) in source_counts.items()
        if "arm" not in source
    }
    assert Counter(row.source for row in filtered_df.collect()) == expected | {None: 1}


def test_recovers_beta_prior_from_simulated_hosts(spark):
    rng = random.Random(5)
    hosts = []
    for _ in range(3000):
        num_docs, failure_rate = rng.randint(1, 60), rng.betavariate(4, 16)
        hosts.append(
            (num_docs, sum(rng.random() < failure_rate for _ in range(num_docs)))
        )
    mean, strength = estimate_beta_prior(
        spark.createDataFrame(hosts, "documents long, failures long")
    )
    assert (mean, strength) == pytest.approx((0.2, 20), rel=0.15)


def test_quality_predictions_match_labels(spark, large):
    labelled_df = quality_verdicts(spark, large).join(
        read_table(spark, large, "labels"), "doc_id"
    )
    confusion_matrix = Counter(
        (row.quality, row.kept) for row in labelled_df.collect() if not row.base_failed
    )
    assert confusion_matrix[1, False] <= 0.002 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.02 * confusion_matrix[0, False]


def test_empty_input_returns_no_rows(spark):
    assert evaluate_document_quality(create_documents_df(spark, [])).collect() == []
    assert filter_quality_documents(create_documents_df(spark, [])).collect() == []
