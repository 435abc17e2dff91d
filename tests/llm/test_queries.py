"""Test the queries and pipeline on the sample tables against reference implementations."""

import html
import re
import zlib
from hashlib import sha256

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from stockwarden.llm import queries
from stockwarden.llm.__main__ import main
from tests.llm.corpus import (
    create_documents_df,
    to_sorted_tuples,
    with_edge_case_rows,
    split_words,
)
from tests.llm.plain import (
    PII_RULES,
    reference_similarity_groups,
    reference_metrics,
    reference_removals,
    reference_pii_spans,
)


def sha256_hex(value: str | bytes) -> str:
    return sha256(value.encode() if isinstance(value, str) else value).hexdigest()


@pytest.fixture(scope="module")
def rows(spark, small) -> list[tuple]:
    return sorted(
        map(tuple, queries.read_table(spark, small).select("doc_id", "text").collect())
    )


def test_bpe_round_trip_hashes_token_ids_and_text(spark, small, rows):
    tokenizer = Tokenizer.from_file(queries.tokenizer_file(queries.BYTE_PAIR_FILE))
    expected = []
    for doc_id, text in rows:
        token_ids = tokenizer.encode(text, add_special_tokens=False).ids
        expected.append(
            (
                doc_id,
                len(token_ids),
                sha256_hex(",".join(map(str, token_ids))),
                sha256_hex(text),
            )
        )
    assert (
        sorted(map(tuple, queries.bpe_round_trip(spark, small).collect())) == expected
    )


def test_repeated_passages_are_aggregated_per_document(spark, small, rows):
    expected = [
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(removed_spans),
            sha256_hex(retained_bytes),
        )
        for doc_id, size, removed_spans, retained_bytes in reference_removals(rows, 50)
    ]
    assert to_sorted_tuples(
        queries.repeated_passages(spark, small).collect()
    ) == to_sorted_tuples(expected)


def test_pii_spans_are_counted_and_listed(spark, small, rows):
    results = sorted(queries.personal_data_spans(spark, small).collect())
    for (doc_id, text), actual in zip(rows, results, strict=True):
        spans = reference_pii_spans(text)
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        counts = (sum(span[0] == kind for span in spans) for kind in PII_RULES)
        assert tuple(actual) == (
            doc_id,
            *counts,
            sha256_hex(serialized_spans),
            serialized_spans,
        )


def test_shingle_duplicates_match_all_pairs_reference(spark, small, rows):
    actual = queries.shingle_duplicates(spark, small).drop("kept").collect()
    assert to_sorted_tuples(actual) == reference_similarity_groups(rows)


def test_held_out_seventh_is_scored_but_excluded_from_training(spark, small, rows):
    held_out = [zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id, _ in rows]
    train_tokens = sum(
        len(split_words(text)) + 1
        for (_, text), is_held_out in zip(rows, held_out)
        if not is_held_out
    )
    actual = sorted(queries.language_model_scores(spark, small).collect())
    assert [row.held_out for row in actual] == held_out
    assert {row.train_tokens for row in actual} == {train_tokens}


def test_page_text_matches_article_content(spark, medium):
    def extract_article(page: str) -> str:
        blocks = re.split(
            "</?(?:h1|p|br)>", re.search("<article>(.*)</article>", page, re.S)[1]
        )
        texts = (
            " ".join(html.unescape(block.replace("<b>", "")).split())
            for block in blocks
        )
        return "\n".join(filter(None, texts))

    pages = queries.read_table(spark, medium, "pages").collect()
    expected = [
        (page_id, url, extract_article(page), len(extract_article(page)))
        for page_id, url, page in pages
    ]
    assert to_sorted_tuples(
        queries.page_texts(spark, medium).collect()
    ) == to_sorted_tuples(expected)


def test_cli_writes_result_to_parquet(spark, small, output, rows):
    main(["word_piece_counts", small, output], spark)
    actual = sorted(row[:2] for row in spark.read.parquet(output).collect())
    assert actual == [(doc_id, len(split_words(text))) for doc_id, text in rows]


def test_each_pipeline_stage_consumes_previous_stage_output(spark, small, output, rows):
    corpus_pipeline.run(spark, small, output)
    stage_dirs = (f"{output}/{name}" for name, _ in corpus_pipeline.STAGES)
    *stage_dfs, encoded_df = map(spark.read.parquet, stage_dirs)
    assert all(df.dtypes == queries.read_table(spark, small).dtypes for df in stage_dfs)
    filtered, deduplicated, redacted, mixed = (
        sorted(row[:2] for row in df.collect()) for df in stage_dfs
    )

    assert set(filtered) <= {row for row in rows if not reference_metrics(row[1])[-1]}
    assert len(filtered) > 0.7 * len(rows)
    component_ids = {
        component_id for _, _, component_id in reference_similarity_groups(filtered)
    }
    assert deduplicated == [row for row in filtered if row[0] in component_ids]
    for before, after in zip(deduplicated, redacted, strict=True):
        assert (before != after) == bool(
            reference_pii_spans(before[1])
        ) and not reference_pii_spans(after[1])
    assert set(mixed) < set(redacted) and len(mixed) > len(set(mixed))
    decoded_hashes = sorted(
        map(tuple, encoded_df.select("doc_id", "decoded_sha256").collect())
    )
    assert decoded_hashes == [(doc_id, sha256_hex(text)) for doc_id, text in mixed]


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows_and_empty_input(spark, name, stage):
    long_text = " ".join(f"word{i}" for i in range(20_000))
    edge_cases_df = create_documents_df(
        spark, [*with_edge_case_rows([long_text]), (99, long_text[:900], None)]
    )
    assert stage(spark, edge_cases_df, "").collect()
    assert stage(spark, create_documents_df(spark, []), "").collect() == []
