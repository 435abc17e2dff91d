import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from stockwarden.llm.key_holders import (
    KEYS_PER_SHARD,
    count_exclusive_keys,
    find_shared_keys,
)

KEY_SETS_SCHEMA = "node long, keys array<long>"


def generate_key_sets() -> list[tuple]:
    rng = random.Random(1)
    samples = (rng.sample(range(-4000, 4000), rng.randint(0, 40)) for _ in range(300))
    return list(enumerate([[2**63 - 1], *([-(2**63), *keys] for keys in samples)]))


@pytest.mark.parametrize(
    ("sets", "lot_keys"),
    [
        pytest.param(generate_key_sets(), 200, id="many lots"),
        pytest.param([(0, [7]), (1, [7])], KEYS_PER_SHARD, id="all shared"),
        pytest.param([(0, [7]), (1, [8, 9])], KEYS_PER_SHARD, id="nothing shared"),
        pytest.param([], KEYS_PER_SHARD, id="no sets"),
    ],
)
def test_exclusive_and_shared_keys_match_reference(spark, sets, lot_keys):
    key_counts = Counter(key for _, keys in sets for key in keys)
    args = spark.createDataFrame(sets, KEY_SETS_SCHEMA), key_counts.total(), lot_keys

    expected_exclusive = Counter(
        node for node, keys in sets for key in keys if key_counts[key] == 1
    )
    assert dict(count_exclusive_keys(*args).collect()) == expected_exclusive

    expected_shared = []
    for node, keys in sets:
        shared_keys = sorted(
            (key for key in sorted(keys) if key_counts[key] > 1), key=key_counts.get
        )
        expected_shared.append(
            (node, len(keys), shared_keys, sum(map(key_counts.get, shared_keys)))
        )
    assert sorted(map(tuple, find_shared_keys(*args).collect())) == expected_shared


def test_detects_shared_keys_across_buffer_flushes(spark):
    # Adjacent sets share ten keys, and the total key count exceeds what one task buffers.
    start = F.col("id") * 99_990
    key_sets_df = spark.range(0, 50, 1, 1).select(
        "id", F.sequence(start, start + 99_999)
    )
    actual = dict(
        count_exclusive_keys(key_sets_df.toDF("node", "keys"), 5_000_000).collect()
    )
    assert actual == {**dict.fromkeys(range(50), 99_980), 0: 99_990, 49: 99_990}
