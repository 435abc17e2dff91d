import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from stockwarden.llm.mixing import (
    ADDED_COLUMNS,
    mix_sources,
    poisson_quantile,
    repetition_rates,
)
from tests.llm.corpus import create_documents_df, with_edge_case_rows

SOURCES = ["web"] * 6000 + ["books"] * 1500 + [None] * 500
ROWS = [(doc_id, "123456789", source) for doc_id, source in enumerate(SOURCES)]


def test_poisson_quantiles_match_reference(spark):
    def reference_quantile(probability: float, mean: float) -> int:
        count, cdf = 0, math.exp(-mean)
        while cdf <= probability:
            count += 1
            cdf += math.exp(count * math.log(mean) - mean - math.lgamma(count + 1))
        return count

    cases = [
        (p, mean)
        for p in (1e-9, 0.3, 0.5, 0.999999)
        for mean in (0.0, 0.01, 1.0, 7.5, 2e3)
    ]
    cases_df = spark.createDataFrame(cases, "p double, mean double")
    actual = cases_df.select(poisson_quantile(F.col("p"), F.col("mean"))).collect()
    assert [row[0] for row in actual] == [reference_quantile(*case) for case in cases]


def test_rates_normalize_weights_over_present_sources(spark):
    rates_df = repetition_rates(
        create_documents_df(spark, ROWS), {"web": 3, None: 1, "absent": 9}, epochs=2
    )
    assert {row.source: tuple(row)[1:] for row in rates_df.collect()} == {
        "web": (60_000, 0.75, 2.0),
        "books": (15_000, 0.0, 0.0),
        None: (5_000, 0.25, 8.0),
    }


def test_default_weights_upsample_small_sources(spark):
    rates = repetition_rates(create_documents_df(spark, ROWS[:7500])).collect()
    assert {row.source: row.target_share for row in rates} == pytest.approx(
        {"web": 2 / 3, "books": 1 / 3}
    )


def test_mixture_matches_target_shares_and_is_shuffled(spark):
    mixed_rows = mix_sources(
        create_documents_df(spark, ROWS), {"web": 0.2, "books": 0.5, None: 0.3}
    ).collect()
    shares = {
        source: count / 8000
        for source, count in Counter(r.source for r in mixed_rows).items()
    }
    assert shares == pytest.approx({"web": 0.2, "books": 0.5, None: 0.3}, abs=0.025)
    assert [row.shuffle_key for row in mixed_rows] == sorted(
        row.shuffle_key for row in mixed_rows
    )
    assert 200 < sum(row.source == "books" for row in mixed_rows[:500]) < 300
    expected_copies = {
        (row.doc_id, index) for row in mixed_rows for index in range(row.n_copies)
    }
    assert sorted((row.doc_id, row.copy_index) for row in mixed_rows) == sorted(
        expected_copies
    )


def test_sampling_depends_only_on_seed(spark, strained):
    def collect_sample(session, seed):
        return mix_sources(
            create_documents_df(session, ROWS[5900:6100]), seed=seed
        ).collect()

    assert (
        collect_sample(spark, 1)
        == collect_sample(strained, 1)
        != collect_sample(spark, 2)
    )


def test_tiny_source_can_be_upsampled_thousands_of_times(spark):
    docs_df = create_documents_df(spark, [(1, "x" * 9998, "large"), (2, None, "tiny")])
    mixed_rows = (
        mix_sources(docs_df, {"large": 1, "tiny": 1}).filter("doc_id = 2").collect()
    )
    assert len(mixed_rows) == pytest.approx(5000, abs=300)
    assert sorted(row.copy_index for row in mixed_rows) == list(range(len(mixed_rows)))


def test_preserves_edge_case_rows_and_input_columns(spark):
    rows = with_edge_case_rows(["long " * 200_000])
    docs_df = create_documents_df(spark, rows)
    mixed_df = mix_sources(docs_df, epochs=20)
    assert mixed_df.columns == [
        name for name in docs_df.columns if name != "n_copies"
    ] + [*ADDED_COLUMNS]
    copy_counts = mixed_df.groupBy("doc_id", "text", "n_copies").count().collect()
    assert {
        (row.doc_id, row.text): row["count"] / row.n_copies for row in copy_counts
    } == Counter(rows)


def test_empty_input_or_unmatched_weights_return_no_rows(spark):
    assert mix_sources(create_documents_df(spark, [])).collect() == []
    assert (
        mix_sources(create_documents_df(spark, ROWS[:5]), {"absent": 1}).collect() == []
    )


def test_rejects_negative_weights(spark):
    with pytest.raises(ValueError, match="negative"):
        mix_sources(create_documents_df(spark, []), {"web": -1})
