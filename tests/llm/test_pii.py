"""All addresses and numbers in these tests are synthetic or published test values."""

import random

from stockwarden.llm.pii import find_personal_data, redact_documents
from tests.llm.corpus import (
    create_documents_df,
    to_sorted_tuples,
    uses_python_udf,
    with_edge_case_rows,
)
from tests.llm.plain import PII_RULES, reference_pii_spans


def collect_pii_spans(spark, texts: list[str]) -> list[list]:
    spans_df = find_personal_data(create_documents_df(spark, list(enumerate(texts))))
    return [row.spans for row in sorted(spans_df.collect())]


def test_context_independent_spans_match_reference(spark):
    rng = random.Random(6)
    fragments = [
        "a@b.c",
        "@",
        "_x",
        ".",
        ".",
        "-",
        " ",
        "+",
        "+1 (",
        ")",
        "0",
        "1.2",
        "255",
    ]
    fragments += [
        "256",
        "007",
        "4111 1111 1111 1111",
        "555-0100",
        "10.0.0.1",
        "😀",
        "é",
        "\n",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 25))) for _ in range(3000)]
    rows = with_edge_case_rows(["a@b.c_d@e.f 1.2.3.4.5.6.7.8 000255.0.00.1", *texts])
    spans_df = find_personal_data(create_documents_df(spark, rows))
    assert not uses_python_udf(spans_df)
    actual = [
        (
            doc_id,
            [
                (span.kind, span.start, span.end)
                for span in spans
                if span.kind in PII_RULES
            ],
        )
        for doc_id, spans in spans_df.collect()
    ]
    assert to_sorted_tuples(actual) == to_sorted_tuples(
        (doc_id, reference_pii_spans(text)) for doc_id, text in rows
    )


def test_additional_pii_types_are_validated_by_checksum_and_context(spark):
    cases = {
        "pay to GB82 WEST 1234 5698 7654 32 now": [
            ("iban", "GB82 WEST 1234 5698 7654 32")
        ],
        "BE68 5390 0754 7034 EUR": [("iban", "BE68 5390 0754 7034")],
        "BE68 5390 0754 7034 ONLY": [("iban", "BE68 5390 0754 7034")],
        "MT84 MALT 0110 0001 2345 MTLC AST0 01S.": [
            ("iban", "MT84 MALT 0110 0001 2345 MTLC AST0 01S")
        ],
        "pay to GB83WEST12345698765432 now": [],
        "DNI 12345678Z": [("dni", "12345678Z")],
        "DNI 12345678A": [],
        "serial 12345678Z": [],
        "SSN: 078-05-1120": [("ssn", "078-05-1120")],
        "SSN: 666-05-1120": [],
        "see 078-05-1120": [],
        "Call (202) 555-0100.": [("local_phone", "(202) 555-0100")],
        "Téléphone 01 99 00 12 34": [("local_phone", "01 99 00 12 34")],
        "figures 202 555 0100": [],
        "call +1 (202) 555-0100": [],
    }
    for (text, expected), spans in zip(
        cases.items(), collect_pii_spans(spark, list(cases))
    ):
        assert [
            (s.kind, text[s.start : s.end]) for s in spans if s.kind not in PII_RULES
        ] == expected


def test_context_adjusts_score_without_dropping_ip_span(spark):
    spans_per_doc = collect_pii_spans(
        spark, ["server 10.0.0.1", "10.0.0.1", "version 10.0.0.1"]
    )
    assert [spans[0].score for spans in spans_per_doc] == [0.95, 0.6, 0.3]


def test_context_window_covers_forty_characters_including_other_matches(spark):
    # These numbers are synthetic test data.
    cases = {
        "SSN: 078-05-1120, 219-09-9999": "SSN: <SSN>, <SSN>",
        "Phone: 202-555-0100 or 202-555-0101": "Phone: <LOCAL_PHONE> or <LOCAL_PHONE>",
        "SSN: 666-05-1120, 219-09-9999": "SSN: 666-05-1120, <SSN>",
        f"SSN 078-05-1120 {'😀' * 23} 219-09-9999": f"SSN <SSN> {'😀' * 23} <SSN>",
        f"SSN 078-05-1120 {'😀' * 24} 219-09-9999": f"SSN <SSN> {'😀' * 24} 219-09-9999",
        f"078-05-1120 {'😀' * 24} 219-09-9999 SSN": f"078-05-1120 {'😀' * 24} <SSN> SSN",
        f"078-05-1120 {'😀' * 23} 219-09-9999 SSN": f"<SSN> {'😀' * 23} <SSN> SSN",
    }
    redacted_df = redact_documents(create_documents_df(spark, list(enumerate(cases))))
    assert [row.text for row in sorted(redacted_df.collect())] == list(cases.values())


def test_scans_long_runs_and_many_spans_without_truncation(spark):
    long_runs = [
        "a" * 300_000 + " @",
        "1" * 300_000,
        "1 " * 150_000,
        "x@" + "a." * 150_000,
    ]
    spans_per_doc = collect_pii_spans(spark, [*long_runs, "é a@b.example " * 30_000])
    assert [len(spans) for spans in spans_per_doc] == [0, 0, 0, 1, 30_000]
    assert spans_per_doc[-1][-1].end == 14 * 30_000 - 1


def test_redaction_replaces_only_pii_spans(spark):
    cases = {
        "😀 a@b.example\ufeff, 10.0.0.1": "😀 <EMAIL>\ufeff, <IP>",
        "+1 202 555 0100 or 4111111111111111@bank.example!": "<PHONE> or <EMAIL>!",
        "a@b.c_d@e.f": "<EMAIL><EMAIL>",
        "é a@b.example " * 30_000: "é <EMAIL> " * 30_000,
        "Version 2.0 of 1999": "Version 2.0 of 1999",
        "": "",
        None: None,
    }
    docs_df = create_documents_df(spark, list(enumerate(cases)))
    redacted_df = redact_documents(docs_df)
    assert redacted_df.columns == docs_df.columns and not uses_python_udf(redacted_df)
    assert [row.text for row in sorted(redacted_df.collect())] == list(cases.values())


def test_empty_input_returns_no_rows(spark):
    assert find_personal_data(create_documents_df(spark, [])).collect() == []
    assert redact_documents(create_documents_df(spark, [])).collect() == []
