"""Tests that the distributed primitives match sequential results and handle data skew."""

import random
import time
from collections import defaultdict
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from stockwarden.operators import allocation, baskets
from stockwarden.scale import joins, ordered
from stockwarden.scale.chains import find_reachable_nodes
from stockwarden.scale.components import find_component_roots
from stockwarden.scale.series import build_dense_series
from stockwarden.session import materialize
from stockwarden.sources.schemas import INVENTORY, STOCK_LEDGER
from tests.tables import NOON, TODAY, frame, values


def get_executed_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("session_name", ["spark", "strained"])
def test_window_measures_match_sequential_reference(request, session_name):
    rng = random.Random(5)
    keys = ["hot"] * 6 + [None, "warm", *"abcdefghijklmnopqrst"[:4]]
    events = [
        (
            rng.choice(keys),
            seq,
            rng.choice([None] * 30 + [7, -2]),
            rng.choice([None, 1, -3, 8]),
        )
        for seq in range(400)
    ] + [("lone", 0, None, None)]
    df = request.getfixturevalue(session_name).createDataFrame(
        rng.sample(events, len(events)), "key string, seq int, reset int, delta int"
    )
    result = ordered.with_window_measures(
        df,
        ["key"],
        ["seq"],
        total=ordered.sum_before(F.col("delta")),
        lowest=ordered.min_before(F.col("reset")),
        last=ordered.last_before(F.col("reset")),
        following=ordered.next_value(F.col("seq")),
        level=ordered.level_before(F.col("reset"), F.col("delta")),
    ).withColumn("level", ordered.resolve_level("level", F.lit(100)))

    events_by_key, expected = defaultdict(list), set()
    for event in events:
        events_by_key[event[0]].append(event)
    for key_events in events_by_key.values():
        total, resets, level = 0, [], 100
        for event, next_seq in zip(
            key_events, [*(seq for _, seq, *_ in key_events[1:]), None]
        ):
            last_reset = resets[-1] if resets else None
            expected.add(
                (*event, total, min(resets, default=None), last_reset, next_seq, level)
            )
            *_, reset, delta = event
            resets += [] if reset is None else [reset]
            total += delta or 0
            level = (level if reset is None else reset) + (delta or 0)
    assert {tuple(row) for row in result.collect()} == expected


def test_hot_key_is_split_across_partitions(strained):
    df = strained.range(4000).withColumn("key", F.lit(1))
    result = ordered.with_window_measures(
        df, ["key"], ["id"], earlier=ordered.sum_before(F.lit(1))
    )
    by_partition = result.select("*", F.spark_partition_id().alias("task")).groupBy(
        "task"
    )
    match_counts = by_partition.agg(
        F.count_if(F.col("earlier") == F.col("id")).alias("right")
    )
    assert sum(values(match_counts, "right")) == 4000
    assert match_counts.count() > 1


def test_row_numbers_are_contiguous_across_partitions(strained):
    df = ordered.with_row_number(
        strained.range(1000), "number", [F.desc("id")], after=2**40
    )
    assert values(df, "id", "number") == [(n, 2**40 + 1000 - n) for n in range(1000)]


def test_ranks_restart_for_each_key(strained):
    df = strained.range(300).withColumn("key", F.when(F.col("id") >= 10, "big"))
    ranks = ordered.with_group_rank(df, "rank", ["key"], ["id"])
    expected = [(n, n + 1, 10) if n < 10 else (n, n - 9, 290) for n in range(300)]
    assert values(ranks, "id", "rank", "group_size") == expected


def test_dense_series_fills_gaps_and_includes_opening_balance(spark):
    events = spark.createDataFrame(
        [
            ("a", -9, 5),
            ("a", 1, 2),
            ("a", 1, 1),
            ("a", 3, 99),
            ("b", 2, 4),
            ("c", 3, 1),
        ],
        "key string, period int, flow int",
    )
    assert values(
        build_dense_series(events, ["key"], 3, "flow"),
        "key",
        "period",
        "flow",
        "balance",
    ) == [
        ("a", 0, 0, 5),
        ("a", 1, 3, 8),
        ("a", 2, 0, 8),
        ("b", 0, 0, 0),
        ("b", 1, 0, 0),
        ("b", 2, 4, 4),
        *(("c", period, 0, 0) for period in range(3)),
    ]


def test_connected_components_handle_long_chain_and_star_graph(spark):
    chain = random.Random(2).sample(range(200), 200)
    edges = [sorted(pair) for pair in zip(chain, chain[1:])] + [
        (n, 999) for n in range(500, 600)
    ]
    roots = find_component_roots(spark.createDataFrame(edges, "low long, high long"))
    expected = dict.fromkeys(range(1, 200), 0) | dict.fromkeys(
        [*range(501, 600), 999], 500
    )
    assert values(roots, "node", "root") == sorted(expected.items())


def test_traversal_returns_only_nodes_reachable_from_roots(spark):
    edges = [(n, n + 3) for n in range(300)] + [(None, 1), (None, 1000), (500, 4)]
    reachable = find_reachable_nodes(
        spark.createDataFrame(edges, "origin long, node long")
    )
    assert values(reachable, "node") == [*range(1, 303, 3), 1000]


def test_waste_projection_across_partitions_matches_sequential_reference(spark):
    rng = random.Random(6)
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    stock = [(rng.randint(1, 9), rng.randint(-20, 900)) for _ in range(600)]
    batches = (
        {"quantity": units, "expiry_date": TODAY + timedelta(days)}
        for units, days in stock
    )
    two_per_day_sale = {"quantity": 180, "created_at": NOON - timedelta(1)}
    projected = allocation.project_waste(
        frame(session, INVENTORY, *batches),
        frame(session, STOCK_LEDGER, two_per_day_sale),
        TODAY,
    )
    sold = []
    for units, days in stock:
        sold.append(max(0, min(2 * days - sum(sold), units)))
    assert values(projected, "inventory_id", "projected_sold") == list(
        enumerate(sold, start=1)
    )


def test_lookup_join_allows_aqe_skew_handling_between_aggregations(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    facts = session.range(50_000, numPartitions=8).withColumn(
        "key", F.least("id", F.lit(100))
    )
    totals = facts.groupBy("key").agg(F.sum("id").alias("total"))
    result = (
        joins.lookup_join(facts, totals, "key")
        .groupBy("key")
        .agg(F.max(F.expr("total - id")))
    )
    assert "skew=true" in get_executed_plan(result)


@pytest.mark.parametrize(("limit", "is_broadcast"), [(10, True), (9, False)])
def test_broadcast_respects_row_count_threshold(
    strained, monkeypatch, limit, is_broadcast
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", limit)
    small_df = strained.range(10)
    for lookup_df in (
        joins.broadcast_if_small(small_df),
        joins.select_join_keys(small_df, "id"),
    ):
        joined_df = joins.lookup_join(strained.range(50), lookup_df, "id", "left_semi")
        assert ("BroadcastHashJoin" in get_executed_plan(joined_df)) == is_broadcast
        assert joined_df.count() == 10


def test_row_numbers_are_stable_after_shuffle_output_loss(strained):
    df = ordered.with_row_number(strained.range(5000), "number", [F.xxhash64("id")])
    expected = values(df, "id", "number")
    spark_env = strained.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert values(df, "id", "number") == expected


def test_co_ordered_pairs_count_full_catalog_orders_without_pair_explosion(spark):
    # Generating all product pairs for either large order would produce five billion rows.
    large_orders = spark.range(100_000).select(
        F.explode(F.lit(["large-1", "large-2"])), "id"
    )
    sales = large_orders.union(spark.createDataFrame([("small", 4), ("small", 9)]))
    lines = sales.toDF("reference_number", "product_id")
    ledger = lines.withColumn("transaction_type", F.lit("SOLD"))
    pairs = baskets.find_co_ordered_pairs(
        baskets.build_order_lines(ledger), min_shared=3
    )
    assert values(pairs, "product_a", "product_b", "shared_orders") == [(4, 9, 3)]


def test_identical_full_catalog_orders_form_one_group_without_pair_explosion(spark):
    sales = spark.range(100_000).select(
        F.explode(F.lit(["first", "second", "third"])), "id"
    )
    lines = sales.toDF("reference_number", "product_id")
    ledger = lines.withColumn("transaction_type", F.lit("SOLD"))
    groups = baskets.build_slotting_groups(
        baskets.build_order_lines(ledger), min_shared=3, one_in=10
    )
    member_counts = groups.groupBy("group_id", "group_size").count()
    assert values(member_counts, *member_counts.columns) == [(0, 100_000, 100_000)]


def test_large_orders_do_not_group_products_below_ten_percent_overlap(spark):
    # All products share 3 of their 40 orders. Adjacent pairs with IDs below 100 share a fourth.
    product = F.floor(F.col("id") / 40)
    index = F.col("id") % 40
    suffix = F.when(index < 3, 0).when(
        (index == 3) & (product < 100), F.floor(product / 2)
    )
    order_id = F.concat_ws("-", index, suffix.otherwise(product))
    lines = (
        spark.range(400_000)
        .select(order_id, product)
        .toDF("reference_number", "product_id")
    )
    ledger = lines.withColumn("transaction_type", F.lit("SOLD"))
    groups = baskets.build_slotting_groups(
        baskets.build_order_lines(ledger), min_shared=3, one_in=10
    )
    expected = [(n, n - n % 2, 2) if n < 100 else (n, n, 1) for n in range(10_000)]
    assert sorted(values(groups, "product_id", "group_id", "group_size")) == expected


def test_checkpoint_cleans_up_shuffle_files(spark):
    def list_shuffle_files() -> set[Path]:
        manager = spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager()
        return {
            file
            for root in manager.localDirsString()
            for file in Path(root).glob("*/shuffle_*")
        }

    files_before = list_shuffle_files()
    checkpointed_df = materialize(spark.range(1000).repartition(3))
    deadline = time.monotonic() + 5
    while list_shuffle_files() - files_before and time.monotonic() < deadline:
        time.sleep(0.05)
    assert not list_shuffle_files() - files_before and checkpointed_df.count() == 1000
