import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stockwarden.llm.segment_blocks import SEGMENT_SCHEMA, pack_segments, segments_in
from stockwarden.llm.substring_dedup import remove_repeated_passages
from stockwarden.llm.suffix_sort import sort_suffixes
from tests.llm.corpus import (
    create_documents_df,
    to_sorted_tuples,
    generate_text,
    with_edge_case_rows,
)
from tests.llm.plain import reference_removals

BLOCKS = [b"\x00", b"\xff", b"a", b"ab" * 12, b"a" * 30, b"the same long passage"]


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.sampled_from(BLOCKS), max_size=30).map(b"".join), st.integers(1, 60))
def test_suffixes_are_sorted_lexicographically(data, depth):
    starts = np.arange(max(0, len(data) - depth + 1))
    order, is_group_start = sort_suffixes(np.frombuffer(data, np.uint8), starts, depth)
    windows = [data[start : start + depth] for start in order]
    assert sorted(order) == list(starts) and windows == sorted(windows)
    assert list(is_group_start) == [
        current != previous for current, previous in zip(windows, [None, *windows])
    ]


@given(
    st.lists(
        st.tuples(st.integers(-(2**31), 2**31 - 1), st.none() | st.binary(min_size=1))
    ),
    st.sampled_from([1, 7, 10**9]),
)
@settings(deadline=None, database=None)
def test_segment_packing_round_trips(contents, buckets):
    arrow_types = {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary()}
    schema = pa.schema(
        (name, arrow_types[dtype])
        for name, dtype in map(str.split, SEGMENT_SCHEMA.split(","))
    )
    rows = [
        (anchor, n, -n, 3, len(payload or "gone"), payload)
        for n, (anchor, payload) in enumerate(contents)
    ]
    batches = (pa.record_batch([[value] for value in row], schema) for row in rows)
    unpacked = [
        segments_in(blocks).to_pylist() for blocks in pack_segments(batches, buckets)
    ]
    assert to_sorted_tuples(
        tuple(row.values()) for row in sum(unpacked, [])
    ) == to_sorted_tuples(rows)


def run_substring_dedup(spark, rows: list[tuple], **options) -> list[tuple]:
    results = remove_repeated_passages(
        create_documents_df(spark, rows), **options
    ).collect()
    return to_sorted_tuples(
        (*row[:2], list(map(tuple, row.removed)), bytes(row.kept)) for row in results
    )


@pytest.mark.parametrize(
    "options",
    [
        {},
        {"waves": 1, "hot_anchor_rows": 2},
        {"min_bytes": 16},
        {"min_bytes": 70},
        {"waves": 1, "max_bucket_bytes": 0},
    ],
)
def test_removals_match_brute_force_reference(spark, options):
    session = spark.newSession()
    rng = random.Random(7)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "37")
    passages = [generate_text(rng, 30) for _ in range(8)] + ["=" * 200, "ab" * 100]

    def generate_fragment() -> str:
        start = rng.randint(0, 100)
        excerpt = rng.choice(passages)[start : start + rng.randint(20, 120)]
        return excerpt + generate_text(rng, rng.randint(0, 6))

    rows = with_edge_case_rows(
        [
            "".join(generate_fragment() for _ in range(rng.randint(1, 5)))
            for _ in range(300)
        ]
    )
    rng.shuffle(rows)
    assert run_substring_dedup(session, rows, **options) == reference_removals(
        rows, options.get("min_bytes", 50)
    )


def test_removal_requires_fifty_byte_match_in_one_earlier_document(spark):
    passage = "".join(chr(48 + offset) for offset in range(50))
    rows = [
        (1, passage[:25]),
        (2, passage[25:]),
        (3, passage * 2),
        (4, passage[:49] + "é"),
    ]
    rows.append((5, f"<{passage}|{passage}"))
    assert [row[2:] for row in run_substring_dedup(spark, rows)] == [
        *(([], text.encode()) for _, text in rows[:4]),
        ([(1, 51), (52, 102)], b"<|"),
    ]


def test_handles_megabyte_texts_and_many_duplicates(spark):
    long_text = random.Random(8).randbytes(600_000).hex()
    rows = [
        (1, long_text),
        (2, f"new {long_text}"),
        *((n, long_text[:90]) for n in range(3, 9000)),
    ]
    actual = (
        remove_repeated_passages(create_documents_df(spark, rows))
        .filter("length(kept) > 0")
        .collect()
    )
    assert {row.doc_id: bytes(row.kept) for row in actual} == {
        1: long_text.encode(),
        2: b"new ",
    }


def test_empty_input_returns_no_rows(spark):
    assert run_substring_dedup(spark, []) == []
